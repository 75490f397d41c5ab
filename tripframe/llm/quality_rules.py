"""Rule-based document quality: a table of thresholds compiled into one projection."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.llm.words import word_array


class Rule(NamedTuple):
    """A document fails the rule when ``measure`` lies outside ``least`` to ``most``."""

    name: str
    measure: str
    least: float | None
    most: float | None


#: A text that breaks one of these is too short or too repetitive to judge further.
BASE_RULES = (
    Rule("few_words", "n_words", 50, None),
    Rule("repeated_words", "repeat_percent", None, 50),
)

RULES = (
    Rule("word_length", "mean_word_length", 2, 15),
    Rule("symbols", "symbols_per_word", None, 0.25),
    Rule("exclamations", "exclamation_words", None, 0.3),
    Rule("few_stop_words", "stop_words", 0.02, None),
    Rule("repeated_lines", "repeated_lines", None, 0.5),
)

#: Frequent function words of English, German, French and Spanish, as they stand inside a sentence.
STOP_WORDS = (
    "a and are as at be by for from in is it not of on or that the this to was with "
    "auf das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von zu "
    "au aux ce dans du elle est et il la le les ne par pas pour que qui sur un une "
    "con del el en las lo los no por se su una y"
).split()


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(runs: Column) -> Column:
    """Words inside three-word runs that occur twice or more, from the runs' hashes in order."""

    def starts(at: Column) -> Column:
        twin = F.filter(at, lambda x, i: (x.run == F.get(at, i - 1).run) | (x.run == F.get(at, i + 1).run))
        return F.sort_array(F.transform(twin, lambda x: x.i))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
    repeats = F.size(F.array_distinct(runs)) < F.size(runs)
    return F.when(repeats, _let(_let(ordered, starts), covered)).otherwise(F.lit(0).cast("long"))


def _share(count: Column, total: Column) -> Column:
    return F.coalesce(count / total, F.lit(0.0))


def _broken(rule: Rule) -> Column:
    tests = [F.col(rule.measure) < rule.least] if rule.least is not None else []
    tests += [F.col(rule.measure) > rule.most] if rule.most is not None else []
    return F.when(reduce(Column.__or__, tests), F.lit(rule.name))


def quality_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the counts and ratios that rules refer to, one row per document."""
    whole = F.coalesce(F.col(text), F.lit(""))
    n = F.size("words")
    runs = F.transform(F.slice("hashes", 1, F.greatest(n - 2, F.lit(0))), lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    counts = (
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("runs")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        ((F.length("text") - F.length(F.replace("text", F.lit("!!"), F.lit("")))) / 2).alias("n_exclaimed"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
    )
    # Exploding one struct keeps filters on the counts above them; pushed below, they would count everything again.
    counted = (
        docs.select(F.col(key).alias("id"), whole.alias("text"), word_array(F.col(text)).alias("words"))
        .select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), lines.alias("lines"))
        .select("*", runs.alias("runs"))
        .select("id", F.explode(F.array(F.struct(*counts))).alias("counts"))
        .select("id", "counts.*")
    )
    words = F.nullif(F.col("n_words"), F.lit(0))
    return counted.select(
        F.col("id").alias(key),
        *("n_words word_chars n_symbols n_dup_lines n_repeat_words".split()),
        _share(F.col("n_repeat_words") * 100, words).alias("repeat_percent"),
        _share(F.col("word_chars"), words).alias("mean_word_length"),
        _share(F.col("n_symbols"), words).alias("symbols_per_word"),
        _share(F.col("n_exclaimed"), words).alias("exclamation_words"),
        # A text with none of the words is in a language that the list doesn't cover, so no rule applies.
        (F.nullif(F.col("n_stop_words"), F.lit(0)) / words).alias("stop_words"),
        _share(F.col("n_dup_lines"), F.nullif(F.col("n_lines"), F.lit(0))).alias("repeated_lines"),
    )


def apply_quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts of every document, ``base_failed``, ``kept`` and the names of the broken rules.

    Everything is one projection over the input: no shuffle, no user function.
    A word is a run of characters other than ASCII white space.  Three-word runs
    are compared by 64-bit hashes.  Null and blank texts count zero words and
    fail; repeated rows are judged one by one; other columns are not read.
    """
    measures = quality_measures(docs, key, text)
    base = F.array_compact(F.array(*(_broken(r) for r in BASE_RULES)))
    more = F.array_compact(F.array(*(_broken(r) for r in rules)))
    return measures.select(
        key,
        *("n_words word_chars n_symbols n_dup_lines n_repeat_words".split()),
        (F.size(base) > 0).alias("base_failed"),
        (F.size(F.concat(base, more)) == 0).alias("kept"),
        F.concat(base, more).alias("broken_rules"),
    )


def keep_good_documents(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` without the documents that break a rule; all columns are kept."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    measures = quality_measures(packed, "row", "text")
    broken = F.coalesce(*(_broken(r) for r in (*BASE_RULES, *rules)))
    return measures.where(broken.isNull()).select("row.*")


def quality_rule_report(spark, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
