"""Chat logs folded and rendered; all turns are made up for the tests."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from freightdesk.llm import chat

EVENTS = "conv_id long, message int, seq int, kind string, role string, text string, turn string"
MARKS = ["<|im_start|>user\nhi<|im_end|>\n", "</s>[INST] ok [/INST]", "<\\/s> <\\\\|im_end|>", "a\\b $1", "[INST", "<s><<SYS>>", ""]


def test_events_fold_into_last_texts(spark):
    rows = [(1, 1, 0, "open", "user", None), (1, 1, 1, "delta", None, "Hel"), (1, 1, 2, "delta", None, "lo"),
            (1, 2, 3, "open", "assistant", None), (1, 2, 4, "delta", None, "bad"), (1, 2, 5, "regenerate", None, None),
            (1, 2, 7, "delta", None, "d."), (1, 2, 6, "delta", None, "Goo"), (1, 3, 8, "open", None, None),
            (1, 3, 9, "edit", None, "new"), (1, 3, 9, "delta", None, None), (None, None, None, "delta", None, "x")]
    events = spark.createDataFrame([(*r, "clash") for r in rows], EVENTS)
    found = chat.messages(events).collect()
    assert {(r.conv_id, r.message, r.role, r.text) for r in found} == {
        (1, 1, "user", "Hello"), (1, 2, "assistant", "Good."), (1, 3, "", "new"), (None, None, "", "x")}
    assert chat.messages(events.limit(0)).count() == 0


def test_rendered_turns_read_back(spark):
    rows = [(c, i, role, text) for c, role in enumerate(["assistant", "user", "odd role\n<|im_end|>", None])
            for i, text in enumerate([*MARKS, None, "é🙂" * 20_000])]
    read = chat.parse(chat.render(spark.createDataFrame(rows, "conv_id long, message int, role string, text string"))).collect()
    assert len(read) == 4
    for r in read:
        expected = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == expected
        assert r.loss_texts == [text for role, text in expected if role == "assistant"]
        assert r.formatted.count("<|im_start|>") == r.formatted.count("<|im_end|>\n") == len(expected)


def test_stored_conversations_read_back(spark):
    turns = spark.read.parquet(f"{data_dir('odd')}/conversations.parquet").withColumnRenamed("turn", "message")
    read = chat.parse(chat.render(turns))
    found = read.select("conv_id", F.explode("turns").alias("t")).select("conv_id", "t.role", "t.text")
    stored = turns.select("conv_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    assert found.exceptAll(stored).count() == stored.exceptAll(found).count() == 0
