"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same expected number of times,
the source's target over its size.  The whole part is taken outright.  The
fractions are rounded in pairs: of two documents one gains and the other loses
words at random until one fraction is 0 or 1, so a pair's expected words stay
as they were and its actual words stay in sum.  The document still open meets
the next one.  Groups of about ``FAN_IN`` documents do this side by side and
hand on one open document each; groups of those follow, up to one per source.
That last one goes to the nearer side, so a source misses its target by at most
half a document.

All draws are hashes of a seed, so reruns agree.  Rows that share id, source
and size are one unit and are all taken equally often.  A null source is a
source of its own and sorts last.  Texts without words (null or empty) have
size 0; they take the whole part only and count no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.operators import dense_sequence
from wareshift.session import cut_lineage

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
FAN_IN = 128
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``(source, source_size, ...)``.

    The weights repeat over the sources in order of their names.  Together the
    targets come to ``share`` of all sizes; none exceeds ``most`` times its
    source's size, and what that leaves over is shared by weight again.
    """
    ranked = dense_sequence(sources.withColumn("_last", F.col("source").isNull()), ["_last", "source"])
    weight = F.array(*[F.lit(float(w)) for w in weights])[((F.col("seq") - 1) % len(weights)).cast("int")]
    ranked = cut_lineage(ranked.select(*sources.columns, weight.alias("weight"),
                                       (F.col("source_size") * most).cast("double").alias("cap")))
    wanted = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    rate, full = 0.0, -1
    while True:
        at_cap = F.col("cap") <= F.col("weight") * rate
        state = ranked.agg(F.count_if(at_cap), F.sum(F.when(at_cap, F.col("cap")).otherwise(0.0)),
                           F.sum(F.when(at_cap, 0.0).otherwise(F.col("weight")))).first()
        if state[0] == full or not state[2]:
            break
        full, rate = state[0], (wanted - state[1]) / state[2]
    return ranked.withColumn("target", F.least("cap", F.col("weight") * F.lit(rate))).drop("weight", "cap")


def _draw(*parts: Column | str) -> Column:
    """A number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _meet(state: Column, new: Column) -> Column:
    """One pairing: ``state.open`` meets ``new``; one of them is settled and joins ``state.done``."""
    old = state["open"]
    up_room, down_room = old["words"] * (1 - old["part"]), old["words"] * old["part"]
    new_up, new_down = new["words"] * (1 - new["part"]), new["words"] * new["part"]
    rise, fall = F.least(up_room, new_down), F.least(down_room, new_up)
    rises = _draw(old["draw"], new["draw"]) * (rise + fall) < fall
    rises = rises | (rise + fall == 0)
    # The old document settles when its own room is the smaller one.
    old_settles = F.when(rises, up_room <= new_down).otherwise(down_room <= new_up)
    moved = F.when(rises, rise).otherwise(-fall)
    left_new = new.withField("part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), new["part"] - moved / new["words"])))
    left_old = old.withField("part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), old["part"] + moved / old["words"])))
    settled = F.when(old_settles, old.withField("part", F.when(rises, 1.0).otherwise(0.0))) \
               .otherwise(new.withField("part", F.when(rises, 0.0).otherwise(1.0)))
    return F.when(old.isNull(), F.struct(new.alias("open"), state["done"].alias("done"))).otherwise(
        F.struct(F.when(old_settles, left_new).otherwise(left_old).alias("open"),
                 F.concat(state["done"], F.array(settled)).alias("done")))


def copies(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """How often to take each document: ``(id, source, size)`` to ``copies``.

    Returns one row per distinct id, source and size with ``rows`` (how many
    rows of ``docs`` it stands for), ``source_size``, ``target`` and ``copies``.
    """
    units = docs.groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    units = cut_lineage(units)
    sources = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                          F.count(F.lit(1)).alias("units"))
    targets = cut_lineage(source_targets(sources, **shares))
    per_row = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    named = targets.withColumnRenamed("source", "of")
    spread = units.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("share", per_row)
    open_ = spread.select(
        "source", F.ceil(F.col("units") / FAN_IN).alias("groups"),
        F.struct(F.xxhash64(F.lit(seed), "id", "size").alias("draw"),
                 (F.col("size") * F.col("rows")).cast("double").alias("words"),
                 (F.col("share") - F.floor("share")).alias("part"),
                 F.floor("share").alias("whole"), "id", "size", "rows", "source_size", "target").alias("unit"))
    idle = (F.col("unit.words") == 0) | (F.col("unit.part") == 0)
    settled = open_.where(idle).select("source", F.col("unit").withField("part", F.lit(0.0)).alias("unit"))
    open_ = open_.where(~idle)
    groups, level = targets.agg(F.max(F.ceil(F.col("units") / FAN_IN))).first()[0] or 0, 0
    while groups:
        level += 1
        gathered = (open_.groupBy("source", "groups", F.pmod(F.xxhash64("unit.draw", F.lit(level)), "groups").alias("at"))
                         .agg(F.sort_array(F.collect_list("unit")).alias("members")))
        kind = open_.schema["unit"].dataType.simpleString()
        start = F.struct(F.lit(None).cast(kind).alias("open"), F.array().cast(f"array<{kind}>").alias("done"))
        paired = cut_lineage(gathered.select("source", "groups", F.aggregate("members", start, _meet).alias("state")))
        settled = settled.unionByName(paired.select("source", F.explode("state.done").alias("unit")))
        open_ = paired.select("source", F.ceil(F.col("groups") / FAN_IN).alias("groups"),
                              F.col("state.open").alias("unit"))
        groups = 0 if groups == 1 else -(-groups // FAN_IN)
    last = F.round("unit.part")
    settled = settled.unionByName(open_.select("source", F.col("unit").withField("part", last).alias("unit")))
    return settled.select("unit.id", "source", "unit.size", "unit.rows", "unit.source_size", "unit.target",
                          (F.col("unit.whole") + F.col("unit.part")).cast("bigint").alias("copies"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each of all ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = copies(docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")))
    each = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("rows")))
    return (mixed.withColumn("_row", each)
                 .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                         (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"))
