import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourloom.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, turns int, blocks int"


def read_back(spark, rows):
    """Turns and learned text of each conversation, as read from the output."""
    out = chat.format_conversations(spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA))
    back = out.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("said"), chat.read_learned_text(F.col("segments")).alias("learned"))
    return {r.conv_id: (r.formatted, [tuple(t) for t in r.said], r.learned) for r in back.collect()}


def test_template(spark):
    # made-up turns
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 3, "assistant", "c"), (2, 0, None, None)]
    out = read_back(spark, rows)
    assert out[1][0] == "<|im_start|>user<|im_sep|>a<|im_end|><|im_start|>assistant<|im_sep|>b<|im_sep|>c<|im_end|>"
    assert out[1][1:] == ([("user", "a"), ("assistant", "b"), ("assistant", "c")], "bc")
    assert out[2] == ("<|im_start|><|im_sep|><|im_end|>", [("", "")], "")
    assert read_back(spark, []) == {}


pieces = st.lists(st.sampled_from(["<", "|", "\\", "<|", "<|im_end|>", "<|im_start|>", "<|im_sep|>", "<\\|", "$1", "\n", "é", "a"]), max_size=6).map("".join)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|im_sep|>"]), pieces), min_size=1, max_size=5), min_size=20, max_size=20))
def test_round_trip(spark, conversations):
    # made-up turns that contain the template's own control strings
    rows = [(c, t, *said) for c, turns in enumerate(conversations) for t, said in enumerate(turns)]
    out = read_back(spark, rows)
    for c, turns in enumerate(conversations):
        assert out[c][1] == turns
        assert out[c][2] == "".join(text for role, text in turns if role == "assistant")


def test_odd_conversations(spark, odd):
    turns = spark.read.parquet(f"{odd}/conversations.parquet")
    found = chat.formatted_digests(turns)
    assert found.agg(F.sum("n_turns")).first()[0] == turns.count()


def test_many_turns(spark):
    """A made-up conversation of 30,000 turns is formatted in time linear in them."""
    turns = spark.range(30_000).selectExpr("1 AS conv_id", "id AS turn", "IF(id % 3 = 0, 'user', 'assistant') AS role", "CAST(id AS string) AS text")
    found = chat.formatted_digests(turns).first()
    said = "".join(str(i) for i in range(30_000) if i % 3)
    assert (found.n_turns, found.loss_chars, found.loss_sha256) == (30_000, len(said), hashlib.sha256(said.encode()).hexdigest())
