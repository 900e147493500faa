"""Quality rules: a threshold table compiled into one Spark projection.

Every measure and every rule is a column expression over the document's own
text, so a document is judged inside the task that reads it: no shuffle, no
user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from albaran.llm.text import WORD, documents, filled, without_spaces

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was with be as by this are at from or an "
    "de la le et les des en un une que est pour dans par sur pas qui "
    "der die das und den von zu mit ist ein eine im auf nicht "
    "el los las y se del por con una para su al lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """A document breaks the rule when the measure leaves [low, high]."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: The threshold table. Measures are the columns made by ``measures``.
RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 15.0),
    Rule("symbols", "symbols_per_word", high=0.3),
    Rule("stop_words", "stop_word_share", low=0.02),
    Rule("repeated_lines", "dup_line_share", high=0.4),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_window_words(words: str) -> Column:
    """Number of words that lie in a three-word window found twice or more.

    Windows are sorted by hash with their positions, so equal ones become
    neighbours; ``words`` names a column holding the document's words.
    """
    w = F.col(words)
    windows = F.transform(
        w, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("at"))
    )
    return F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))))


def _covered(windows: str) -> Column:
    s = F.col(windows)
    same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
    repeated = F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1))
    return F.size(
        F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    ).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """One row per document with its counts and ratios.

    Null text has no words; ratios of a document without words are 0.
    Lines are split at line feeds; lines without a word are not compared.
    """
    t = F.col("t")
    split = docs.select("doc_id", filled("text").alias("t")).select(
        "doc_id",
        F.regexp_extract_all(t, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD)).alias("lines"),
        F.length(without_spaces(t)).cast("long").alias("word_chars"),
        (F.length(t) - F.length(F.translate(t, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        repeated_window_words("words").alias("windows"),
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.col("n_lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _covered("windows").alias("n_repeat_words"),
        F.size(F.filter("words", lambda x: F.lower(x).isin(*STOP_WORDS))).alias("n_stop_words"),
        "n_lines",
    )
    ratio = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    return counted.select(
        "*",
        ratio("word_chars", "n_words").alias("mean_word_chars"),
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("n_stop_words", "n_words").alias("stop_word_share"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_share"),
    )


def broken(rule: Rule) -> Column:
    value, out = F.col(rule.measure), F.lit(False)
    if rule.low is not None:
        out = out | (value < rule.low)
    if rule.high is not None:
        out = out | (value > rule.high)
    return out


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures, the names of broken rules, and whether the document is kept.

    ``base_failed``: under 50 words, or over half of the words repeated.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    names = F.array_compact(F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules]))
    return (
        measures(docs)
        .select("*", base.alias("base_failed"), names.alias("broken_rules"))
        .select("*", (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"))
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document."""
    return judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken_rules",
    )
