import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hourloom.llm import chat, packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def examples(rng, n, longest):
    for k in range(n):
        size = int(rng.integers(1, longest))
        loss = rng.random(size) < rng.random() if k % 3 else None
        yield packing.Waiting(k, np.arange(size, dtype="<u4"), loss, size)


def test_limits_hold_and_nothing_is_lost():
    limits = packing.Limits(tokens=100, segments=4, loss_tokens=60)
    taken, use = {}, {}
    for sequence, offset, item, n, bearing in packing.pack(examples(np.random.default_rng(3), 500, 250), limits, pool_size=32):
        tokens, segments, loss = use.get(sequence, (0, 0, 0))
        assert offset == tokens
        use[sequence] = tokens + n, segments + 1, loss + bearing
        assert bearing == (n if item.loss is None else item.loss[:n].sum())
        taken.setdefault(item.key, []).append(item.ids[:n])
    assert all(t <= 100 and s <= 4 and b <= 60 for t, s, b in use.values())
    assert len(taken) == 500
    for parts in taken.values():
        ids = np.concatenate(parts)
        assert (ids == np.arange(len(ids))).all()


def test_texts_are_cut_without_loss(odd_docs, no_docs, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = packing.pack_texts(odd_docs, tokenizer_file).collect()
    by_doc, length = {}, {}
    for r in sorted(pieces, key=lambda r: (r.doc_id or 0, r.start)):
        by_doc.setdefault(r.doc_id, []).append(r)
        length[r.sequence_id] = length.get(r.sequence_id, 0) + r.length
    for doc in odd_docs.filter("doc_id != 9 OR doc_id IS NULL").collect():
        ids = np.frombuffer(b"".join(r.token_bytes for r in by_doc[doc.doc_id]), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, packing.END_ID]
        assert by_doc[doc.doc_id][0].doc_tokens == len(ids)
    assert len(by_doc[9]) == 2
    assert max(length.values()) == 2048
    assert packing.pack_texts(no_docs, tokenizer_file).count() == 0


def test_checksums(odd_docs, tokenizer_file):
    pieces = packing.pack_texts(odd_docs, tokenizer_file)
    raw = {(r.sequence_id, r.offset): r.token_bytes for r in pieces.collect()}
    digests = packing.with_digests(pieces).collect()
    assert {(r.sequence_id, r.offset): r.ids_crc32 for r in digests} == {k: zlib.crc32(v) for k, v in raw.items()}


def test_little_padding(spark, sf001):
    r = packing.packed_documents(spark, sf001).selectExpr("sum(length) / count(DISTINCT sequence_id) / 2048 AS full").first()
    assert r.full > 0.98


def test_only_learned_segments_bear_loss(spark, tokenizer_file):
    # made-up turns
    turns = spark.createDataFrame([(1, 0, "user", "hello there"), (1, 1, "assistant", "good day")], "conv_id long, turn int, role string, text string")
    pieces = packing.pack_texts(chat.format_conversations(turns), tokenizer_file, doc_id="conv_id", segments="segments").collect()
    assert [r.loss_tokens for r in pieces] == [2]


def test_words_are_tokenized_as_in_their_text(tokenizer_file):
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    texts = ["don't stop: naïve  café\n12.5 <|endoftext|> e\u0301 \u0301x ΣΑΣ ΟΔΟΣ\tİ", "a\u00a0b\x1cc\u2003d\r\ne\x85f \x0b\x0c", "", " \n"]
    rng = random.Random(5)
    signs = "ab'sRE.,<|>-1 2\u00e9\u0338\u0301\u00df\u0130\u4e2d\u00bd\n\t\r\x0b\x01\u00a0\u00d7"
    texts += ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(20_000)]
    found = packing.WordTokens(definition).encode(pa.array(texts))
    expected = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in found] == [e.ids for e in expected]


def test_small_batches_are_tokenized_together():
    small = [pa.RecordBatch.from_pydict({"n": range(k * 1000, (k + 1) * 1000)}) for k in range(11)]
    together = list(packing.gathered(small))
    assert [b.num_rows for b in together] == [4000, 4000, 3000]
    assert [n for b in together for n in b.column("n").to_pylist()] == list(range(11_000))


def test_words_of_letters_need_the_model_only(tokenizer_file, monkeypatch):
    with open(tokenizer_file, encoding="utf-8") as f:
        tokens = packing.WordTokens(f.read())
    whole = tokens.tokenizer.encode_batch_fast(["Packing words, Words"], add_special_tokens=False)[0].ids
    seen = []
    monkeypatch.setattr(tokens, "_ids", lambda texts, ids=tokens._ids: seen.extend(texts) or ids(texts))
    assert tokens.encode(pa.array(["Packing words, Words"]))[0].tolist() == whole
    assert [t for t in seen if t] == [","]
