"""Find credentials in texts, also those that only their surroundings give away.

Strong patterns count wherever they stand:

* ``assign``: a password, secret, token or API key set to 12 characters or more
* ``access``: an access key id (``AKIA...``) of 18 characters or more
* ``hex``: 16 or more hexadecimal digits in a row

Weak candidates prove nothing alone: a short value set to one of those names
(``weak``) or a bare mixed-case string of 40 characters (``key``).  They are
linked by an interval join: each opens a scope of ``SCOPE`` characters to both
sides, and it is reported only if a complementary part of a credential, an
access id, a user name or an endpoint, lies within.

Everything is native Spark SQL.  Spans are in code points, end exclusive.  A
null or empty text has no spans.  Rows that repeat id and text get equal
results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareshift.operators import meeting_pairs
from wareshift.session import cut_lineage

SCOPE = 200
VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN = rf"((?i:password|passwd|secret|token|api_?key)){VALUE}"

#: Kind, pattern, and a test on the match, in the order of reports.  The parts that only link have no rank.
STRONG = ("assign", "access", "hex")
WEAK = ("weak", "key")
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "key": r"(?<![A-Za-z0-9+/=])(?=[A-Za-z0-9+/]*[a-z])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[0-9])"
           r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "user": rf"(?i:user(?:name|_?id)?|login|client_?id|account){VALUE}",
    "endpoint": r"""[a-z][a-z0-9+]{1,9}://[^\s"'<>]+|(?i:host(?:name)?|endpoint|server)""" + VALUE,
}
#: One look that tells whether a text can hold any strong or weak span.
ANY = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{16}|[A-Za-z0-9+/]{40}"
LEAST_VALUE, LEAST_WEAK_VALUE = 12, 6


def _matches(texts: DataFrame, kind: str) -> DataFrame:
    """Every match of one pattern with its span: the gaps between matches give the places."""
    pattern = F.lit(PATTERNS[kind])
    found = (texts.where(F.col("text").rlike(PATTERNS[kind]))
                  .select("id", "digest", F.regexp_extract_all("text", pattern, F.lit(0)).alias("hits"),
                          F.split("text", PATTERNS[kind], -1).alias("gaps"))
                  .select("id", "digest", F.posexplode(F.arrays_zip("hits", "gaps")).alias("at", "part"))
                  .where(F.col("part.hits").isNotNull()))
    until = Window.partitionBy("id", "digest").orderBy("at")
    end = F.sum(F.length("part.gaps") + F.length("part.hits")).over(until)
    return found.select("id", "digest", F.lit(kind).alias("kind"), (end - F.length("part.hits")).alias("start"),
                        end.alias("end"), F.col("part.hits").alias("hit"))


def find_spans(docs: DataFrame) -> DataFrame:
    """``(id, digest, kind, start, end)`` of every credential in ``docs`` (``id, digest, text``)."""
    texts = docs.where(F.col("text").rlike(ANY)).dropDuplicates(["id", "digest"])
    found = None
    for kind in PATTERNS:
        part = _matches(texts, kind)
        found = part if found is None else found.unionByName(part)
    value = F.length(F.regexp_extract("hit", ASSIGN, 2))
    kind = (F.when((F.col("kind") == "assign") & (value < LEAST_WEAK_VALUE), None)
             .when((F.col("kind") == "assign") & (value < LEAST_VALUE), "weak").otherwise(F.col("kind")))
    found = cut_lineage(found.withColumn("kind", kind).where("kind is not null")
                             .select(F.xxhash64("id", "digest").alias("doc"), "id", "digest", "kind",
                                     F.col("start").cast("bigint"), F.col("end").cast("bigint")))
    weak = found.where(F.col("kind").isin(*WEAK)).select(
        "doc", "id", "digest", "kind", "start", "end",
        F.greatest(F.lit(0), F.col("start") - SCOPE).alias("from"), (F.col("end") + SCOPE).alias("to"))
    parts = found.where(F.col("kind").isin("access", "user", "endpoint")).select(
        "doc", F.col("start").alias("part_from"), F.col("end").alias("part_to"))
    linked = meeting_pairs(weak, parts, ["doc"], ("from", "to"), ("part_from", "part_to"), 4 * SCOPE)
    spans = ["id", "digest", "kind", "start", "end"]
    return found.where(F.col("kind").isin(*STRONG)).select(spans).unionByName(linked.select(spans).distinct())


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.sort_array(spans), lambda s: s["label"]), ",")


def scan(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, a count per strong kind, and the spans.

    ``base_spans`` lists the strong spans and ``spans`` all of them, as
    ``kind:start:end`` by start, joined by commas.
    """
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    docs = docs.select("id", F.xxhash64("text").alias("digest"), "text")
    order = F.array_position(F.array(*[F.lit(k) for k in STRONG + WEAK]), F.col("kind"))
    span = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("label"))
    strong = F.col("kind").isin(*STRONG)
    found = (find_spans(docs).groupBy(F.col("id").alias("at_id"), F.col("digest").alias("at_digest"))
             .agg(*[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in STRONG],
                  _listed(F.collect_list(F.when(strong, span))).alias("base_spans"),
                  _listed(F.collect_list(span)).alias("spans")))
    joined = docs.select("id", "digest").join(
        found, F.col("id").eqNullSafe(F.col("at_id")) & (F.col("digest") == F.col("at_digest")), "left")
    return joined.select(F.col("id").alias(id_column),
                         *[F.coalesce(f"n_{k}", F.lit(0)).cast("bigint").alias(f"n_{k}") for k in STRONG],
                         *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_spans", "spans")])


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every text of ``documents``."""
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")
