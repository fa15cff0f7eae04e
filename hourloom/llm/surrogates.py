"""Replacing personal data by consistent surrogates.

Entities (e-mail addresses, phone, card, account and identity numbers, IP
addresses, secrets, and persons) are found in whole texts. A person is found by
a title, a common first name or an introduction; the full, first and family
names of persons found are then replaced wherever the text has them, family
names by the family name's surrogate and first names by that of the person, so
that mentions of one person still belong together. Each entity is replaced
by a value made from a secret key and the entity itself: equal entities get
equal surrogates in every document, and the format stays: digits for digits,
letters for letters, the title's gender and the script of a name.

Surrogates could by chance equal one another or some other real entity. All
distinct entities are checked for that, and those that collide are given the
next surrogate of their own until none does. Only the few that needed a second
try are joined back; every other surrogate follows from the key alone.

Defined results: NULL text stays NULL; texts without entities are unchanged;
an entity is the same whatever its letter case, and numbers whatever their
separators; repeated rows are changed alike; an empty table gives no rows.
"""

from __future__ import annotations

import bisect
import hashlib
import hmac
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.common import written
from hourloom.session import configure
from hourloom.sources.tables import read_table

#: Titles that come before names, by the gender that they show.
TITLES = {
    "f": "Mrs Ms Miss Madam Frau Mme Madame Mlle Señora Sra Srta Doña Госпожа",
    "m": "Mr Mister Sir Herr Monsieur Señor Sr Don Господин",
    "n": "Dr Prof Professor Doctor Доктор",
}
GENDER = {t.lower(): g for g, titles in TITLES.items() for t in titles.split()}
#: Common first names that show a person when another name follows.
COMMON_NAMES = {
    "f": "Alice Amélie Ana Andrea Angela Anna Anne Barbara Brigitte Camille Carmen Catherine Chloé Christine Claire Claudia Cristina Elena Elisabeth "
    "Elizabeth Emily Emma Eva Françoise Hannah Heike Helen Isabel Isabelle Jane Jennifer Jessica Juana Karen Katharina Laura Linda Lisa Lucía Manon "
    "Margaret Maria María Marie Marta Martina Mary Monika Nathalie Nicole Olivia Patricia Pilar Rebecca Sabine Sandra Sarah Sophie Susan Susanne Ursula",
    "m": "Alejandro Andreas Andrew Antoine Antonio Bernd Carlos Charles Christian Christopher Daniel David Diego Edward Fernando François Frank George "
    "Hans Heinrich Henri Jacques James Javier Jean Jens John Jonathan Jorge José Joseph Juan Jürgen Klaus Laurent Louis Luis Manuel Markus Martin "
    "Matthew Matthias Michael Michel Miguel Nicolas Olivier Pablo Patrick Paul Pedro Peter Philippe Pierre Richard Robert Stefan Stephen Thomas "
    "Uwe Werner William Wolfgang",
}
#: First names of surrogates by script and gender; no name is in two lists.
FIRST_NAMES = {
    ("latin", "n"): "Alexis Jona Kai Kim Luca Noa Robin Sascha Toni Yael".split(),
    ("cyrillic", "n"): "Валя Женя Саша Шура".split(),
    ("latin", "f"): "Alma Berta Carla Dora Elsa Flora Greta Hilda Irma Julia Karla Lena Marta Nora Olga Petra Rosa Silva Thea Vera".split(),
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Martin Nils Oscar Paul Robert Simon Tom Victor".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Зоя Ирина Лидия Мария Нина Ольга".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Лев Марк Олег".split(),
}
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo".split(),
    "cyrillic": "ба бе бо да де до га го ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то ва ве во".split(),
}

NAME_GENDER = {n: g for g, names in COMMON_NAMES.items() for n in names.split()} | {n: g for (_, g), names in FIRST_NAMES.items() for n in names}

#: Words that open a sentence right after a name.
_NO_NAME = "He|She|It|They|The|We|You|And|But|Er|Sie|Es|Wir|Der|Die|Das|Und|Il|Elle|Ils|Le|La|Les|Et|El|Ella|Los|Las"
_NAME = rf"(?!(?:{_NO_NAME})\b)[^\W\d_a-zà-öø-ÿа-яё][^\W\d_]+"
#: Entities with digits, in order of precedence.
PATTERNS = {
    "secret": r"(?:(?<=[\"'=:\s])|^)(?:sk|pk|rk|ghp|gho|xox[abp]|AKIA)[-_]?[A-Za-z0-9_-]{16,}|(?<![0-9A-Za-z])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,}(?![0-9A-Za-z])",
    # only from the start of a run of its characters, which keeps long runs cheap
    "email": r"(?<![\w.%+-])[\w.%+-]++@[^\W_](?:[\w-]*[^\W_])?(?:\.[^\W_](?:[\w-]*[^\W_])?)+",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)|(?<![\w:])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![\w:])",
    # US, French, Spanish (citizens, foreigners), German (insurance, tax) and British numbers
    "identity": r"(?<![\w.+-])(?:\d{3}-\d{2}-\d{4}|[12] \d{2} \d{2} \d[\dAB] \d{3} \d{3}(?: \d{2})?|\d{8}-?[A-HJ-NP-TV-Z]|[XYZ]-?\d{7}-?[A-Z]"
    r"|\d{2} ?\d{6} ?[A-Z] ?\d{3}|[1-9]\d \d{3} \d{3} \d{3}|[A-Z]{2} ?\d{2} ?\d{2} ?\d{2} ?[A-D])(?![\w-]| \d)",
    # 11 to 15 digits after 00 are an international phone number
    "card": r"(?<![\d.+-])(?!00[1-9](?:[ -]?\d){8,12}(?![ -]?\d))\d(?:[ -]?\d){12,18}(?![\d-])",
    "phone": r"(?<![\w+.-])(?:(?:\+\d{1,3}[ .-]?)?\(\d{1,4}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}|\d{3}([ .-])\d{3}[ .-]\d{4}"
    # with a country code; French; German and British; Spanish
    r"|(?:\+|00)[1-9]\d{0,2}[ .-]?(?:\(0\) ?)?\d{1,4}(?:[ ./-]?\d{2,8}){1,5}|0[1-9](?:[ .-]?\d{2}){4}"
    r"|(?=(?:\D{0,3}\d){8})(?:0[1-9]\d{1,3}|\(0[1-9]\d{1,3}\))(?: ?[/-] ?| )\d{2,8}(?:[ -]\d{2,5}){0,3}|0[1-9]\d{8,9}"
    r"|(?:[6-9]\d{2}(?:[ -]?\d{3}){2}|[6-9]\d{2}(?: \d{2}){3}|[89]\d \d{3} \d{2} \d{2})(?! \d))(?![\w-])",
}
NUMBERED = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items()))
#: All kinds but names hold a digit or an @; what they span are neighbouring
#: tokens with digits. Looking only there is many times faster.
MARK = re.compile(r"[0-9@]")
STRETCH = re.compile(r"\S*(?: \S*[0-9]\S*| [A-Z]\b)*")
_TITLES = rf"(?:(?:{'|'.join(t for ts in TITLES.values() for t in ts.split())})\b\.? )+"
_NAMES = rf"{_NAME}(?:[ -]{_NAME})*"
TITLED = re.compile(_TITLES)
NAMED = re.compile(rf"{_TITLES}{_NAMES}")
# by first letter, which is much faster to search for
_FIRST = "|".join(f"{c}(?:{'|'.join(n[1:] for n in NAME_GENDER if n[0] == c)})" for c in sorted({n[0] for n in NAME_GENDER}))
FIRST_NAMED = re.compile(rf"(?:{_FIRST})(?:[ -]{_NAME})+")
#: What comes before a name, without a first letter that can be a capital.
INTRODUCTIONS = ("y name is ", "ein Name ist ", "ch heiße ", "e m'appelle ", "e m’appelle ", "on nom est ", "e llamo ", "i nombre es ", "Name: ", "Nom: ", "Nom : ", "Nombre: ")
INTRODUCED = re.compile(rf"(?:{'|'.join(INTRODUCTIONS)})(?P<name>{_NAMES})")


def split_name(mention: str) -> tuple[str, str, str]:
    """Title with its space, first names and family name, as far as given."""
    title = m[0] if (m := TITLED.match(mention)) else ""
    first, _, family = mention[len(title) :].rpartition(" ")
    return title, first, family


class People:
    """The persons of one text, by what their mentions say together."""

    def __init__(self, mentions: list[str]):
        self.families: set[str] = set()
        self.persons: dict[tuple[str, str], str] = {}
        self.by_first: dict[str, tuple[str, str]] = {}
        # fuller mentions first: they tell first names from family names
        for title, first, family in sorted(map(split_name, mentions), key=lambda n: not n[1]):
            if not first:
                if family not in self.by_first:
                    self.families.add(family)
                continue
            self.families.add(family)
            person = (first.split(" ")[0], family)
            self.by_first.setdefault(person[0], person)
            shown = {GENDER[t.lower().rstrip(".")] for t in title.split()} - {"n"}
            gender = min(shown, default=NAME_GENDER.get(person[0], "n"))
            if self.persons.get(person, "n") == "n" or shown:
                self.persons[person] = gender

    def mentions(self) -> re.Pattern:
        """What may name one of them: full, family and first names."""
        names = {*self.families, *self.by_first, *(" ".join(p) for p in self.persons)}
        return re.compile("|".join(re.escape(n) for n in sorted(names, key=lambda n: (-len(n), n))))

    def parts(self, mention: str) -> list[tuple[str, str]]:
        """A mention as entities of their own (kind and value), and what stays."""
        title, first, family = split_name(mention)
        person = (first.split(" ")[0], family) if first else None
        if not first and family in self.by_first and family not in self.families:
            person, family = self.by_first[family], ""
        out = [("", title)] if title else []
        if person:
            out.append(("first name", " ".join((self.persons.get(person, "n"), *person))))
        if person and family:
            out.append(("", " "))
        return [*out, ("family name", family)] if family else out


def find_people(text: str) -> list[tuple[int, int]]:
    """Where a text names persons, by cues and then by the names these gave."""
    found: list[tuple[int, int]] = []

    def add(spans: Iterator[tuple[int, int]]) -> None:
        taken = sorted(found)
        for start, end in spans:
            at = bisect.bisect_left(taken, (end, 0))
            free = at == 0 or taken[at - 1][1] <= start
            if free and not text[start - 1 : start].isalnum() and not text[end : end + 1].isalnum():
                found.append((start, end))

    add(m.span() for m in NAMED.finditer(text))
    if any(words in text for words in INTRODUCTIONS):
        add(m.span("name") for m in INTRODUCED.finditer(text))
    add(m.span() for m in FIRST_NAMED.finditer(text))
    if found:
        add(m.span() for m in People([text[a:b] for a, b in found]).mentions().finditer(text))
    return found


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the entities of a text, in order."""
    found, at = [], 0
    while (mark := MARK.search(text, at)) is not None:
        start = mark.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        # a number may open with a code in a token of its own, like "+1" or "(017)"
        # or like the two letters of "AB 12 34 56 C"
        if start - 3 >= at and re.fullmatch("[A-Z]{2} ", text[start - 3 : start]):
            start -= 3
        end = max(STRETCH.match(text, start).end(), mark.end())
        found.extend((m.start(), m.end(), m.lastgroup) for m in NUMBERED.finditer(text, start, end) if m.lastgroup != "card" or is_card(m[0]))
        at = end
    numbered = list(found)
    for start, end in find_people(text):
        at = bisect.bisect_left(numbered, (end,))
        if at == 0 or numbered[at - 1][1] <= start:
            found.append((start, end, "person"))
    return sorted(found)


def entity_parts(text: str, found: list[tuple[int, int, str]]) -> list[list[tuple[str, str]]]:
    """For each entity found the parts that are replaced by themselves, as kind
    and value; parts without a kind stay."""
    people = People([text[a:b] for a, b, kind in found if kind == "person"])
    return [people.parts(text[a:b]) if kind == "person" else [(kind, text[a:b])] for a, b, kind in found]


def canonical(kind: str, value: str) -> str:
    """What makes two mentions the same entity."""
    if kind in ("card", "phone", "account", "identity"):
        return re.sub(r"[^0-9A-Za-z]", "", value).lower()
    return value.lower()


class Keyed:
    """A stream of numbers that follows from a key and an entity."""

    def __init__(self, key: bytes, *parts: object):
        self.key, self.seed, self.n, self.left = key, json.dumps(parts).encode(), 0, 0

    def below(self, n: int) -> int:
        if self.left < 1 << 32:
            self.left = int.from_bytes(hmac.digest(self.key, self.seed + self.n.to_bytes(4, "big"), hashlib.sha256), "big")
            self.n += 1
        self.left, out = divmod(self.left, n)
        return out


def _refill(value: str, draw: Keyed, hexadecimal: bool = False) -> str:
    """New digits for digits and letters for letters, in the same case."""
    letters = "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz"
    out, first = [], True
    for c in value:
        if c.isdigit():
            out.append(str(draw.below(9) + 1 if first else draw.below(10)))
            first = False
        elif c.isalpha():
            new = letters[draw.below(len(letters))]
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    return "".join(out)


def _check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def is_card(value: str) -> bool:
    """Whether a long number has a card's check digit; order numbers, book
    numbers and time stamps mostly don't."""
    digits = re.sub(r"\D", "", value)
    return _check_digit(digits[:-1]) == digits[-1]


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of an entity as it is written in ``value``."""
    draw = Keyed(key, kind, canonical(kind, value), attempt)
    if kind == "email":
        local, domain = value.split("@", 1)
        made = _refill(local.lower(), draw) + "@" + "".join(chr(97 + draw.below(26)) for _ in range(8)) + ".example.org"
        return made.upper() if value.isupper() else made
    if kind == "ip" and ":" not in value:
        return ".".join(str(1 + draw.below(254)) for _ in range(4))
    if kind in ("secret", "ip"):
        return _refill(value, draw, hexadecimal=re.fullmatch("[0-9a-fA-F:]+", value) is not None)
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        made = str(draw.below(9) + 1) + "".join(str(draw.below(10)) for _ in digits[2:])
        new = iter(made + _check_digit(made))
        return re.sub(r"\d", lambda _: next(new), value)
    if kind == "phone":
        # the country code, the zero before an area, or the first of nine digits
        country = re.match(r"\+\d{1,3}(?=\D)|00\d{2}|\(?0|[6-9](?=(?:\D?\d){8}$)", value)
        kept = country[0] if country else ""
        return kept + _refill(value[len(kept) :], draw)
    if kind == "account":
        return value[:2] + _refill(value[2:], draw)
    if kind == "identity":
        kept = 2 if re.match("[12] ", value) else 0  # the holder's sex
        new = iter(_refill(re.sub(r"\D", "", value[kept:]), draw))
        return value[:kept] + re.sub(r"\d", lambda _: next(new), value[kept:])
    if kind == "person":
        return "".join(made_part(k, v, key) for k, v in People([value]).parts(value))
    script = "cyrillic" if re.search("[А-Яа-яЁё]", value) else "latin"
    # later attempts get longer names, so that there are always enough
    made = "".join(SYLLABLES[script][draw.below(len(SYLLABLES[script]))] for _ in range(4 + attempt // 8)).capitalize()
    if kind == "family name":
        return made
    gender, _, family = value.split(" ")
    first = FIRST_NAMES[script, gender]
    return f"{gender} {first[draw.below(len(first))] if attempt < 8 else made} {family}"


def made_part(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """What stands in the new text for a part of an entity."""
    made = surrogate(kind, value, key, attempt) if kind else value
    return made.split(" ")[1] if kind == "first name" else made


def replace(text: str, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str, int]:
    """The text with surrogates, and how many entities were replaced."""

    out, at, found = [], 0, find_entities(text)
    for (start, end, _), parts in zip(found, entity_parts(text, found), strict=True):
        out += [text[at:start], *(made_part(k, v, key, attempts.get((k, canonical(k, v)), 0)) for k, v in parts)]
        at = end
    return "".join([*out, text[at:]]), len(found)


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [
            (i, kind, canonical(kind, value), value)
            for i, text in zip(pdf["doc_id"], pdf["text"], strict=True)
            for parts in entity_parts(text, find_entities(text))
            for kind, value in parts
            if kind
        ]
        yield pd.DataFrame(rows, columns=["doc_id", "kind", "entity", "written"])


def later_attempts(entities: DataFrame, key: bytes) -> DataFrame:
    """Entities whose first surrogate is taken, with the attempt that is free.

    ``entities`` has distinct rows of kind, entity and one way it is written.
    """

    def make(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        rows = zip(kinds, values, attempts, strict=True)
        return pd.Series([canonical(k, surrogate(k, v, key, a)) for k, v, a in rows], dtype=object)

    tried = entities.withColumn("attempt", F.lit(0))
    while True:
        made = written(tried.withColumn("made", F.pandas_udf(make, "string")("kind", "written", "attempt")), "surrogates")
        # of entities with one surrogate the earliest attempt keeps it
        holders = made.groupBy("kind", "made").agg(F.min(F.struct("attempt", "entity")).alias("holder"), F.count(F.lit(1)).alias("n"))
        shared = holders.filter("n > 1").select("kind", "made", F.col("holder.entity").alias("holder"))
        real = made.select("kind", F.col("entity").alias("made")).join(made.select("kind", "made").distinct(), ["kind", "made"], "left_semi")
        taken = written(shared.union(real.withColumn("holder", F.lit(None).cast("string"))), "taken_surrogates")
        if taken.isEmpty():
            return made.filter("attempt > 0").select("kind", "entity", "attempt")
        losers = made.join(taken, ["kind", "made"]).filter(~F.col("entity").eqNullSafe(F.col("holder"))).select("kind", "entity").distinct()
        tried = made.join(losers.withColumn("again", F.lit(1)), ["kind", "entity"], "left").select(
            "kind", "entity", "written", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")
        )


def pseudonymize(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace all entities; returns ``row`` (a struct of the input), text and
    n_entities."""
    secret = key.encode()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = written(texts.mapInPandas(_find, f"doc_id {id_type}, kind string, entity string, written string"), "entities")
    entities = found.groupBy("kind", "entity").agg(F.min("written").alias("written"))
    again = written(
        found.join(later_attempts(entities, secret), ["kind", "entity"])
        .groupBy("doc_id")
        .agg(F.to_json(F.collect_set(F.struct("kind", "entity", "attempt"))).alias("again")),
        "later_attempts",
    )

    def rewrite(texts: pd.Series, again: pd.Series) -> pd.DataFrame:
        out = []
        for t, a in zip(texts, again, strict=True):
            attempts = {(x["kind"], x["entity"]): x["attempt"] for x in json.loads(a)} if a else {}
            out.append((None, 0) if t is None else replace(t, secret, attempts))
        return pd.DataFrame(out, columns=["text", "n"])

    changed = (
        docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("row_id"))
        .join(again, F.col("row_id").eqNullSafe(F.col("doc_id")), "left")
        .select("row", F.pandas_udf(rewrite, "text string, n long")(F.col("row")[text], F.col("again")).alias("new"))
    )
    return changed.select("row", F.col("new.text").alias("text"), F.col("new.n").alias("n_entities"))


#: Key of the registered job; a deployment passes its own secret.
EXAMPLE_KEY = "replace-this-key"


def pseudonymous_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    configure(spark)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, EXAMPLE_KEY).select("row.doc_id", "text", "n_entities")
