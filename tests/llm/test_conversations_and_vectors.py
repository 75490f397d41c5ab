"""Conversation repair in small chunks, and hard negatives in small blocks.  All turns and vectors are made up for the tests."""

import random

from pyspark.sql import functions as F

from tripframe.llm.conversation_repair import repair_conversations, repair_summary
from tripframe.llm.hard_negatives import hard_negatives

TURNS = "conv_id long, turn long, role string, text string"


def test_chunks_that_cut_conversations_change_nothing(spark):
    rng = random.Random(11)
    turns = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice(["Yes.", "No", "", f"Word {t}."])) for c in (1, 2, None) for t in range(40)]
    df = spark.createDataFrame(turns, TURNS)
    whole, cut = (sorted(map(str, repair_summary(repair_conversations(df, chunk=n)).collect())) for n in (4096, 7))
    assert whole == cut and len(whole) == 3


def test_cheapest_edits_of_a_short_conversation(spark):
    turns = [(1, 0, "user", "Hello."), (1, 1, "user", "And so?"), (1, 2, "assistant", " "), (1, 3, "assistant", "Fine.")]
    steps = repair_conversations(spark.createDataFrame(turns, TURNS)).orderBy("place").collect()
    assert [(s.edit, s.role, s.fault) for s in steps] == [("D", None, None), ("K", "user", None), ("D", None, "blank"), ("K", "assistant", None)]
    assert repair_conversations(spark.createDataFrame([], TURNS)).collect() == []


def test_small_blocks_hide_no_hard_negative(spark):
    rng = random.Random(13)
    rows = [(i, [rng.choice((-1.0, 0.5, 1.0)) for _ in range(4)], rng.randrange(3)) for i in range(120)] + [(500, None, 1), (501, [float("nan")] * 4, 1), (502, [1.0] * 4, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    small, large = (sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0, block=n).collect())) for n in (3, 4096))
    assert small == large and small
    assert hard_negatives(df.where("false"), F.lit(True)).collect() == []
