"""Packing tokenized examples into fixed-length training sequences.

Vector bin packing: a sequence has limits on tokens, segments and tokens that
bear loss, and each example takes some of all three. The next example for an
open sequence is the one that fits and has the largest dot product of its
needs with what the sequence has left. When none fits, the rest of the
sequence is filled by cutting the head off a waiting example, so only the last
sequence of a partition is padded.

Each partition packs its own examples from a pool of bounded size, without a
shuffle; a lost task is run again on its own.

Defined results: NULL text counts as empty; an empty example is its end token;
repeated rows are packed as often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.common import text_or_empty
from hourloom.session import configure
from hourloom.sources.tables import read_table


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], dtype=float)


#: Id that ends every example.
END_ID = 1
#: Examples that wait for a place at one time, in each task.
POOL = 512
#: Word parts whose tokens a Python worker keeps in each of two tables, at
#: about 160 bytes each: 50 MB in all.
MEMO_PARTS = 150_000
#: Rows tokenized at a time, fewer if they hold more than so many bytes: words
#: that they share are looked up once.
ROWS, ROWS_BYTES = 4096, 16 << 20
#: How the vocabulary marks a token that ends a word.
WORD_END = "</w>"
_LETTERS = r"A-Za-zÀ-ÖØ-öø-ÿ"
#: Signs without the apostrophe, which may start an English ending as in "it's",
#: and without "<", which may start a control token.
_SIGNS = r"!-&(-/:;=-@\[-`{-~"
#: A part that is one word to the tokenizer.
PLAIN = re.compile(rf"[{_LETTERS}]+|[0-9]|[{_SIGNS}]+")
#: The parts of a word. From a character on that could join its neighbours
#: (combining marks, other scripts), the rest of the word is one part.
PARTS = re.compile(rf"(?:[{_LETTERS}]++|[0-9]|[{_SIGNS}]++(?!['<]))(?=[ -~{_LETTERS}]|\Z)|.+", re.DOTALL)
OUTPUT = "doc_id {id}, start long, length long, token_bytes binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"


@dataclass
class Waiting:
    """An example or what is left of it. ``loss`` says which tokens bear loss;
    None stands for all of them."""

    key: object
    ids: np.ndarray
    loss: np.ndarray | None
    total: int
    start: int = 0

    def loss_tokens(self, length: int) -> int:
        """How many of the next tokens bear loss."""
        return length if self.loss is None else int(self.loss[:length].sum())

    def cut(self, length: int) -> None:
        """Take tokens off the front."""
        self.ids, self.start = self.ids[length:], self.start + length
        if self.loss is not None:
            self.loss = self.loss[length:]


def fitting_head(item: Waiting, tokens: int, loss_tokens: int) -> int:
    """Most tokens from the start of an example that keep within both limits."""
    n = min(tokens, len(item.ids))
    if item.loss is None:
        return min(n, loss_tokens)
    if item.loss_tokens(n) > loss_tokens:
        n = int(np.searchsorted(np.cumsum(item.loss[:n]), loss_tokens, side="right"))
    return n


def pack(examples: Iterable[Waiting], limits: Limits, pool_size: int = POOL) -> Iterator[tuple[int, int, Waiting, int, int]]:
    """Pieces as (sequence, offset, example, length, loss-bearing tokens), each
    taken from the front of the example as it then stands."""
    size = limits.vector()
    source, pool = iter(examples), []
    # what each waiting example needs, and that as shares of a whole sequence
    needs, shares = np.empty((3, pool_size)), np.empty((pool_size, 3))

    def place(k: int) -> None:
        item = pool[k]
        length = len(item.ids)
        needs[:, k] = length, 1, item.loss_tokens(length)
        shares[k] = needs[:, k] / size

    sequence, left = 0, size.copy()
    more = True
    while True:
        while more and len(pool) < pool_size:
            item = next(source, None)
            if more := item is not None:
                pool.append(item)
                place(len(pool) - 1)
        if not pool:
            return
        n = len(pool)
        fits = needs[0, :n] <= left[0]
        fits &= needs[1, :n] <= left[1]
        fits &= needs[2, :n] <= left[2]
        match = shares[:n] @ (left / size)
        match[~fits] = -1
        k = int(match.argmax())
        if match[k] >= 0:
            length = len(pool[k].ids)
        else:
            k = int(needs[0, :n].argmax())
            length = fitting_head(pool[k], int(left[0]), int(left[2])) if left[1] >= 1 else 0
        if length:
            item = pool[k]
            bearing = item.loss_tokens(length)
            yield sequence, int(size[0] - left[0]), item, length, bearing
            left -= (length, 1, bearing)
            item.cut(length)
            if len(item.ids):
                place(k)
            else:
                last = pool.pop()
                if k < len(pool):
                    pool[k], needs[:, k], shares[k] = last, needs[:, n - 1], shares[n - 1]
        if not length or left[0] == 0:
            sequence, left = sequence + 1, size.copy()


def _parts_of_words(words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """The parts of words, and each word's place among them."""
    plain = pc.match_substring_regex(words, f"^[0-9{_LETTERS}{_SIGNS}]+$")
    # the signs that need a look at what follows are in none of these
    spaced = pc.replace_substring_regex(words.filter(plain), f"({PLAIN.pattern})", r"\1 ")
    parts = pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(spaced))
    other = pa.array([PARTS.findall(w) for w in words.filter(pc.invert(plain)).to_pylist()], parts.type)
    is_plain = plain.to_numpy(zero_copy_only=False)
    place = np.where(is_plain, np.cumsum(is_plain), len(parts) + np.cumsum(~is_plain)) - 1
    return pa.concat_arrays([parts, other]), place


def _joined(values: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given groups one after another, and where each group
    ends there. Both times ``ends`` begins with 0."""
    sizes = np.diff(ends)[groups]
    joined = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(joined[-1], dtype=np.int32)
    at += np.repeat((ends[groups] - joined[:-1]).astype(np.int32), sizes)
    return values[at], joined


class WordTokens:
    """Token ids of texts, for a tokenizer that marks the ends of words.

    No token spans white space, nor a change between letters, digits and other
    signs. So each distinct word is tokenized once, from parts that many words
    share, and what is tokenized at a time is bounded however long a text is.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        if not self.ends_word.any():
            raise ValueError(f"the tokenizer's vocabulary has no tokens that end in {WORD_END}")
        normalizer, pre_tokenizer = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.normalized = normalizer.normalize_str if normalizer else str
        # whether words of these letters reach the model as the normalizer leaves them
        letters = self.normalized(ascii_letters)
        self.letters_stay = pre_tokenizer is not None and [piece for piece, _ in pre_tokenizer.pre_tokenize_str(letters)] == [letters]
        self.id_bytes = [i.to_bytes(4, "little") for i in range(len(self.ends_word))]
        # of parts met since the table was last full, and before
        self.parts: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self.parts) > MEMO_PARTS:
            self.older, self.parts = self.parts, {}
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        split, place = _parts_of_words(coded.dictionary)
        parts = split.flatten().dictionary_encode()
        ids = self._of_parts(parts.dictionary.to_pylist())
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4)])
        # the ids of each distinct word, then those of the words in the order of the texts
        of_words, ends = _joined(np.frombuffer(b"".join(ids), dtype="<u4"), ends, parts.indices.to_numpy())
        of_texts, ends = _joined(of_words, ends[split.offsets.to_numpy()], place[coded.indices.to_numpy()])
        return np.split(of_texts, ends[words.offsets.to_numpy()[1:-1]]) if len(texts) else []

    def _of_parts(self, parts: list[str]) -> list[bytes]:
        known = self.parts
        new = [p for p in parts if p not in known]
        known.update((p, self.older[p]) for p in new if p in self.older)
        self._learn([p for p in new if p not in known])
        return [known[p] for p in parts]

    def _learn(self, parts: list[str]) -> None:
        letters, plain, other = [], [], []
        for p in parts:
            (letters if self.letters_stay and p.isascii() and p.isalpha() else plain if PLAIN.fullmatch(p) else other).append(p)
        # most parts are such words: the model alone takes half the time of the whole tokenizer
        model, id_bytes = self.tokenizer.model, self.id_bytes
        for part, word in zip(letters, self.normalized(" ".join(letters)).split(" ") if letters else [], strict=True):
            self.parts[part] = b"".join([id_bytes[token.id] for token in model.tokenize(word)])
        for at in range(0, len(plain), 1 << 10):
            some = plain[at : at + (1 << 10)]
            # one word each, so the ends of words part the ids again
            [ids] = self._ids([" ".join(some)])
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            raw, start = ids.tobytes(), 0
            for part, end in zip(some, (ends * ids.itemsize).tolist(), strict=True):
                self.parts[part] = raw[start:end]
                start = end
        self.parts.update((p, ids.tobytes()) for p, ids in zip(other, self._ids(other), strict=True))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small batches put together, up to ``ROWS`` and ``ROWS_BYTES``."""
    held, rows, size = [], 0, 0
    for batch in batches:
        if held and (rows + batch.num_rows > ROWS or size + batch.nbytes > ROWS_BYTES):
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, rows, size = [], 0, 0
        held.append(batch)
        rows, size = rows + batch.num_rows, size + batch.nbytes
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


@lru_cache(maxsize=1)
def _word_tokens(definition: str) -> WordTokens:
    """One per Python worker, which runs many tasks."""
    return WordTokens(definition)


def pack_texts(
    docs: DataFrame,
    tokenizer_file: str,
    limits: Limits = Limits(),
    doc_id: str = "doc_id",
    segments: str | Column | None = None,
) -> DataFrame:
    """Tokenize and pack every row of ``docs``.

    The tokenizer is one that marks the ends of words and parts letters, single
    digits and runs of other signs.

    ``segments`` is an array of structs (text, loss), as chat formatting gives
    it; without it the column ``text`` is one segment that bears loss. Returns
    one row per piece: the example's id, the piece's start and length in
    tokens, its ids as little-endian unsigned 32-bit numbers, its loss-bearing
    tokens, the example's length, and its sequence and place there.
    """
    if segments is None:
        segments = F.array(F.struct(text_or_empty().alias("text"), F.lit(True).alias("loss")))
    elif isinstance(segments, str):
        segments = F.col(segments)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(doc_id).alias("doc_id"), segments.alias("segments"))
    schema = OUTPUT.format(id=rows.schema["doc_id"].dataType.simpleString())

    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[Waiting]:
        end = np.array([END_ID], dtype="<u4")
        tokens = _word_tokens(definition)
        for batch in gathered(batches):
            for at in range(0, batch.num_rows, ROWS):
                some = batch.slice(at, ROWS)
                segs = some.column(1).flatten()
                ids = iter(tokens.encode(pc.struct_field(segs, "text").fill_null("")))
                bears = iter(pc.struct_field(segs, "loss").fill_null(False).to_pylist())
                counts = pc.list_value_length(some.column(1)).fill_null(0).to_pylist()
                for key, n in zip(some.column(0).to_pylist(), counts, strict=True):
                    parts = [(next(ids), next(bears)) for _ in range(n)]
                    all_ids = np.concatenate([*(x for x, _ in parts), end])
                    loss = None
                    if not parts or not all(bears_loss for _, bears_loss in parts):
                        loss = np.concatenate([*(np.full(len(x), bears_loss) for x, bears_loss in parts), [bool(parts) and parts[-1][1]]])
                    yield Waiting(key, all_ids, loss, len(all_ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        out, held = [], 0
        types = None

        def batch() -> pa.RecordBatch:
            columns = [pa.array(c, type=t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=names)

        names = ["doc_id", "start", "length", "token_bytes", "loss_tokens", "doc_tokens", "sequence_id", "offset"]

        def typed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal types
            for b in source:
                types = [b.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
                yield b

        for sequence, offset, item, n, bearing in pack(examples(typed(batches)), limits):
            out.append((item.key, item.start, n, item.ids[:n].tobytes(), bearing, item.total, first + sequence, offset))
            held += n
            if held > 1 << 20:
                yield batch()
                out, held = [], 0
        if out:
            yield batch()

    return rows.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    configure(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return with_digests(pack_texts(read_table(spark, base_dir, "documents"), tokenizer))


def with_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their token ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )
