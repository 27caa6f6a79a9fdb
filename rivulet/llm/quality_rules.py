"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one measure of a text: its length, symbols, stop words or lines.  The
measures and the verdict are built-in expressions over the row itself, so the rules run
inside the scan, without a shuffle, on texts of any length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text import SPACE, words_of
from rivulet.sources.tables import table_path

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on are by this be from or an "
    "der die das und ist von den mit zu ein eine nicht auf im für des dem sich als auch "
    "le la les et des est une un du que dans qui par pour sur pas au avec ce "
    "el los las de que y en por con para una del se no su al lo como").split()

SYMBOLS = r"[^#*$%&|<>]+"


@dataclass(frozen=True)
class Rule:
    """A text fails unless ``low <= measure <= high``; a bound of None is open."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Ratios are per word, but for dup_line_ratio, which is per line.
RULES = (
    Rule("n_words", low=50),
    Rule("repeat_ratio", high=0.5),
    Rule("mean_word_length", low=2, high=12),
    Rule("symbol_ratio", high=0.3),
    Rule("stop_word_ratio", low=0.05),
    Rule("dup_line_ratio", high=0.5),
)


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in ``words``.

    Windows are sorted by hash, so equal ones are neighbours: the cost grows with
    n log n.  A singleton array binds each intermediate result, so that it is computed
    once per row.
    """
    def bind(value: Column, use) -> Column:
        return F.transform(F.array(value), use)[0]

    windows = bind(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))
    starts = bind(F.sort_array(windows), lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False))
                 | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))),
        lambda x: x["i"])))
    return bind(starts, lambda s: F.aggregate(
        F.transform(s, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - x, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, x: total + x))


def with_measures(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of each text, counts first, then ratios."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    base = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"), lines.alias("lines"))
    counts = base.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(*dict.fromkeys(STOP_WORDS)))).cast("long").alias("n_stop_words"))
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counts.select(
        "*", per("n_repeat_words", "n_words").alias("repeat_ratio"),
        per("word_chars", "n_words").alias("mean_word_length"),
        per("n_symbols", "n_words").alias("symbol_ratio"),
        per("n_stop_words", "n_words").alias("stop_word_ratio"),
        per("n_dup_lines", "n_lines").alias("dup_line_ratio"))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """The names of the measures that break a rule, as one array expression."""
    def broken(rule: Rule) -> Column:
        value, bad = F.col(rule.measure), F.lit(False)
        if rule.low is not None:
            bad = bad | (value < rule.low)
        if rule.high is not None:
            bad = bad | (value > rule.high)
        return F.when(bad, F.lit(rule.measure))
    return F.array_compact(F.array(*[broken(rule) for rule in rules]))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measures, failed rules and verdict for each row of ``docs`` (``doc_id``, ``text``).

    A null text has no words and fails the length rule.  Rows with repeated or null ids
    are judged one by one; other columns are not read; an empty table gives no rows.
    """
    return with_measures(docs).withColumn("failed", failed_rules(rules)).withColumn(
        "kept", F.size("failed") == 0)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict for every document.

    base_failed marks texts of under 50 words and texts of which more than half the words
    lie in repeated three-word windows, whatever the other rules say.
    """
    judged = apply_quality_rules(spark.read.parquet(table_path(base_dir, "documents")))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & F.col("kept")).alias("kept"), "failed")
