import pytest

from hourloom.llm import surrogates

KEY = b"key of the test"


# all made up: no person, address or number here is real
@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("write to jo.doe@mail.example.com today", ["email"]),
        ("call +1 (017) 555-7713, or 555-010-1234.", ["phone", "phone"]),
        ("from 10.20.30.40 to 2001:0db8:0000:0000:0000:ff00:0042:8329", ["ip", "ip"]),
        ("card 4111 1111 1111 1111 and 4111111111111111", ["card", "card"]),
        ('token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', ["secret"]),
        ("account DE89 3704 0044 0532 0130 00", ["account"]),
        ("Mrs. Jane Doe met Herr Schmidt and Доктор Иванов", ["person"] * 3),
        ("On 2026-02-25 12:30, version 2.0.1 had 100 000 000 users in 2019 2020.", []),
        ("order 2123465659789240, book 978-3-16-148410-0, at 1767225600000", []),
    ],
)
def test_entities_are_found_and_replaced(text, kinds):
    assert [kind for *_, kind in surrogates.find_entities(text)] == kinds
    new, n = surrogates.replace(text, KEY, {})
    assert n == len(kinds)
    for start, end, _ in surrogates.find_entities(text):
        assert text[start:end] not in new
    assert [kind for *_, kind in surrogates.find_entities(new)] == kinds, "surrogates look like what they replace"


def test_gender_script_and_format():
    new = surrogates.surrogate("person", "Mrs Jane Doe", KEY)
    assert new.split()[1] in surrogates.FIRST_NAMES["latin", "f"]
    assert set(surrogates.surrogate("person", "Господин Иванов", KEY).split()[1].lower()) <= set("".join(surrogates.SYLLABLES["cyrillic"]))
    card = surrogates.surrogate("card", "4111-1111-1111-1111", KEY)
    digits = card.replace("-", "")
    assert card[4] == card[9] == "-" and surrogates._check_digit(digits[:-1]) == digits[-1]
    assert digits == surrogates.surrogate("card", "4111111111111111", KEY), "one number, however it is written"


def test_collisions_are_resolved(spark, monkeypatch):
    """With few possible surrogates, distinct entities still stay distinct."""
    real = surrogates.surrogate

    def few(kind, value, key, attempt=0):
        return f"10.0.0.{surrogates.Keyed(key, value, attempt).below(40)}" if kind == "ip" else real(kind, value, key, attempt)

    monkeypatch.setattr(surrogates, "surrogate", few)
    rows = [("ip", f"10.0.0.{i}", f"10.0.0.{i}") for i in range(12)]
    later = surrogates.later_attempts(spark.createDataFrame(rows, "kind string, entity string, written string"), KEY)
    attempts = {r.entity: r.attempt for r in later.collect()}
    made = [few("ip", e, KEY, attempts.get(e, 0)) for _, e, _ in rows]
    assert len(set(made)) == 12 and not set(made) & {e for _, e, _ in rows}


def test_odd_rows(odd_docs, no_docs):
    out = surrogates.pseudonymize(odd_docs, "k").collect()
    assert len(out) == 11
    assert all(r.text == r.row.text and r.n_entities == 0 for r in out)
    assert surrogates.pseudonymize(no_docs, "k").count() == 0


# all made up: none of these numbers is known to be anyone's
@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("phone", ["06 12 34 56 78", "0612345678", "+33 6 12 34 56 78", "0033 6 12 34 56 78"]),
        ("phone", ["030 1234567", "0171 2345678", "0171/2345678", "(030) 1234567", "+49 30 1234567", "+49 (0)30 1234567"]),
        ("phone", ["612 345 678", "612345678", "612 34 56 78", "91 234 56 78", "+34 612 345 678"]),
        ("phone", ["020 7946 0958", "07700 900123", "+44 20 7946 0958"]),
        ("identity", ["123-45-6789", "1 85 05 78 006 084 36", "12345678Z", "X1234567L", "12 345678 W 123", "12 345 678 901", "AB 12 34 56 C"]),
    ],
)
def test_numbers_of_all_languages(kind, values):
    for value in values:
        text = f"see {value}, please"
        assert [(text[a:b], k) for a, b, k in surrogates.find_entities(text)] == [(value, kind)]
        new, _ = surrogates.replace(text, KEY, {})
        assert value not in new
        assert [k for *_, k in surrogates.find_entities(new)] == [kind], new


def test_mentions_of_a_person_belong_together():
    """Made-up persons."""
    new, n = surrogates.replace("Dr Anna Weber called. Weber said that Anna is in. Mr Smith met Mr John Smith. Anna Weber left.", KEY, {})
    words = new.replace(".", "").split()
    first, family = words[1:3]
    assert n == 6 and {"Anna", "Weber", "John", "Smith"}.isdisjoint(words)
    assert words[4] == family and words[7] == first and words[-3:-1] == [first, family]
    assert words[11] == words[15] != family
    for text in ("My name is Zoltan Kovacs.", "Je m'appelle Zoltan Kovacs.", "Yesterday Peter Kovacs called."):
        assert "Kovacs" not in surrogates.replace(text, KEY, {})[0]


@pytest.mark.parametrize("token", ["a", "1", "a@", "a.", "Ab1-", "+1"])
def test_long_tokens_take_linear_time(token):
    """A quadratic search would take hours for these made-up texts."""
    text = token * (1_000_000 // len(token)) + " jo.doe@mail.example.com"
    assert surrogates.find_entities(text)[-1][2] == "email"
