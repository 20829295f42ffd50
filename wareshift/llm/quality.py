"""Quality rules: one projection that measures every text and judges it.

``measure`` adds the statistics of a text as native Spark expressions;
``RULES`` is a table of thresholds over them and ``verdict`` compiles that
table into a single boolean expression.  There is no shuffle, so a document's
cost depends on its own length alone.

A null or empty text has no words: all its counts are 0 and it is rejected by
the minimum length.  Repeated rows are judged alike.  Columns of the input
that share a name with a statistic are replaced by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.llm.filters import keep_rows

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on",
    "or", "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "der", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von",
    "zu",
    "avec", "dans", "de", "des", "du", "est", "et", "la", "le", "les", "par", "pour", "que", "qui",
    "sur", "un", "une",
    "como", "con", "del", "el", "en", "es", "las", "los", "no", "para", "por", "se", "su", "una", "y",
)


@dataclass(frozen=True)
class Rule:
    """``numerator / denominator`` must lie between ``low`` and ``high`` (inclusive)."""

    name: str
    numerator: str
    denominator: str
    low: float | None = None
    high: float | None = None

    def holds(self) -> Column:
        top, bottom = F.col(self.numerator).cast("double"), F.col(self.denominator).cast("double")
        checks = F.lit(True)
        if self.low is not None:
            checks = checks & (top >= bottom * F.lit(float(self.low)))
        if self.high is not None:
            checks = checks & (top <= bottom * F.lit(float(self.high)))
        return checks


RULES = (
    Rule("mean word length", "word_chars", "n_words", low=2, high=15),
    Rule("symbols per word", "n_symbols", "n_words", high=0.3),
    Rule("share of stop words", "n_stop_words", "n_words", low=0.02),
    Rule("share of repeated lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("share of words in repeated passages", "n_repeat_words", "n_words",
         high=MAX_REPEATED_PERCENT / 100),
)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics of ``text`` (all bigint) to every row.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_stop_words``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those
    equal to an earlier line) and ``n_repeat_words`` (words inside a window of
    eight words that occurs at least twice in the text).  Windows are compared
    by 64-bit hashes.
    """
    stats = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines",
             "n_repeat_words")
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = (docs.withColumn("_words", F.array_remove(F.split(body, SPACE), ""))
                .withColumn("_lines", lines)
                .withColumn("_symbols", F.regexp_count(body, F.lit(SYMBOLS))))
    step = step.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    last = F.size("_words") - F.lit(WINDOW)
    step = step.withColumn("_windows", F.when(
        last >= 0,
        F.transform(F.sequence(F.lit(0), last),
                    lambda i: F.xxhash64(*[F.col("_hashes")[i + k] for k in range(WINDOW)]))))
    # Only texts with some window twice pay for finding out where those windows are.
    step = step.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    at = F.col("_sorted")

    def twin(x: Column, k: Column) -> Column:
        before = (k > 0) & (F.get(at, k - 1)["h"] == x["h"])
        return before | F.coalesce(F.get(at, k + 1)["h"] == x["h"], F.lit(False))

    step = step.withColumn("_starts", F.sort_array(F.transform(F.filter(at, twin), lambda x: x["i"])))
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"),
                                i.alias("last")),
        lambda acc: acc["n"])
    values = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.col("_symbols"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    kept = [c for c in docs.columns if c.lower() not in stats]
    return step.select(*[F.col(f"`{c}`") for c in kept],
                       *[values[s].cast("bigint").alias(s) for s in stats])


def base_failed() -> Column:
    """Too few words, or too many of them in passages that repeat."""
    return ((F.col("n_words") < MIN_WORDS)
            | (F.lit(100) * F.col("n_repeat_words") > F.lit(MAX_REPEATED_PERCENT) * F.col("n_words")))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True when the measured text passes the base limits and every rule."""
    passed = ~base_failed()
    for rule in rules:
        passed = passed & rule.holds()
    return passed


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes, with the columns of ``docs`` unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    judged = measure(docs.select(row, F.col(f"`{text}`").alias("body")), "body")
    return keep_rows(judged, verdict(rules)).select("row.*")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every row of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return measure(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), verdict().alias("kept"), "n_stop_words", "n_lines")
