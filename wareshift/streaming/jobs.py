"""Streaming jobs: stock merge, shift and assignment admission, access audit.

Each ``*_stream`` function starts a query and returns it; ``run_*`` helpers
run one to the end of the available input (``availableNow``) and read the
resulting table.  Output layout under ``out``:

* ``<out>/checkpoint`` – the query's progress;
* ``<out>/accepted/batch=N`` (or ``current``/``verdicts``) – one folder per
  micro-batch, or step of one, replaced when it is replayed;
* ``<out>/quarantine/batch=N`` – rejected rows with reasons and codes.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.session import cut_lineage_sized
from pyspark.sql import types as T

from wareshift.operators import latest_per_key
from wareshift.plans import access as ac
from wareshift.plans import loading as ld
from wareshift.sources.raw import RAW_SCHEMAS
from wareshift.sources.snapshots import folders_in, path_exists, remove_folder
from wareshift.streaming.common import batch_folder, read_batches, run_to_end, stream_table

STOCK_ROW = T.StructType([
    T.StructField("warehouse_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("op", T.StringType()),
    T.StructField("counted_at", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())])
SHIFT_ACCEPTED = T.StructType([
    T.StructField("shift_id", T.LongType()), T.StructField("begin_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()), T.StructField("warehouse_id", T.LongType()),
    T.StructField("batch_id", T.LongType())])
ASSIGN_ACCEPTED = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("shift_id", T.LongType()),
    T.StructField("batch_id", T.LongType())])


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


# ---------------------------------------------------------------- stock feed

def stock_merge_stream(spark: SparkSession, folder: str, warehouses: DataFrame, products: DataFrame,
                       out: str, max_files: int | None = None, available_now: bool = True):
    """Validate each micro-batch of the stock feed and merge it into the current stock table.

    A micro-batch writes a new version of the table from the last one and its own rows, so readers always
    find a whole one and the stream may run on for ever.  Removed pairs stay in it as such, so that an old count
    cannot bring them back.  Ordering is by ``counted_at`` then ``batch_id``, never by arrival, so late rows and
    repeated rows change nothing.  Versions that this run wrote are removed once two newer ones exist.
    """
    wh = cut_lineage_sized(warehouses.select("warehouse_id").distinct())
    pr = cut_lineage_sized(products.select("product_id").distinct())
    written: list[str] = []

    def merge(batch: DataFrame, number: int) -> None:
        judged = cut_lineage_sized(ld.stock_judgements(batch, wh, pr))
        valid = judged.where(F.size("reasons") == 0).select(*STOCK_ROW.fieldNames())
        last = _last_stock(spark, out, before=number)
        latest = latest_per_key(valid.unionByName(last), ["warehouse_id", "product_id"], ["counted_at", "batch_id"],
                                ["op", "quantity"])
        _write_batch(latest.select(*STOCK_ROW.fieldNames()), f"{out}/current", number)
        _write_batch(judged.where(F.size("reasons") > 0), f"{out}/quarantine", number)
        written.append(batch_folder(f"{out}/current", number))
        if len(written) > 2:
            remove_folder(spark, written.pop(0))

    writer = stream_table(spark, folder, "stock", max_files).writeStream.foreachBatch(merge).option(
        "checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _last_stock(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The last whole version of the table, removed pairs included."""
    whole = [path for path in folders_in(spark, f"{out}/current") if path_exists(spark, f"{path}/_SUCCESS")
             and (before is None or path.rsplit("/", 1)[-1] < batch_folder("", before)[1:])]
    return spark.read.schema(STOCK_ROW).parquet(max(whole)) if whole else spark.createDataFrame([], STOCK_ROW)


def current_stock_table(spark: SparkSession, out: str) -> DataFrame:
    return (_last_stock(spark, out).where(F.col("op") != "D")
            .select("warehouse_id", "product_id", F.col("quantity").cast("smallint").alias("quantity"), "counted_at"))


# ---------------------------------------------------------------- shifts and assignments

REPLACED = T.StructType([T.StructField("key", T.LongType()), T.StructField("since", T.LongType())])
ADMITTED = T.StructType([T.StructField("until", T.LongType())])
STEPS = 1_000_000  # room for the steps of one micro-batch in their numbers
STEP_ROWS = 1_000_000
FEW_STEPS = 8  # about; each looks through what was accepted before, so their number must not grow with the micro-batch


def _conflict_key(accepted: T.StructType) -> str:
    """Only rows that share this column can rule one another out."""
    return "warehouse_id" if "warehouse_id" in accepted.names else "employee_id"


def _steps(rows: DataFrame, step_rows: int) -> Iterator[tuple[int, int]]:
    """Runs of whole load batches, first and last id, of about ``step_rows`` rows, or more to need few steps."""
    step_rows = max(step_rows, -(-rows.count() // FEW_STEPS))
    first, size = None, 0
    for row in rows.groupBy("batch_id").count().orderBy("batch_id").toLocalIterator():  # one row per load date
        if first is not None and size + row["count"] > step_rows:
            yield first, last
            first, size = None, 0
        first, last, size = row.batch_id if first is None else first, row.batch_id, size + row["count"]
    if first is not None:
        yield first, last


def _admission_stream(spark: SparkSession, folder: str, name: str, accepted: T.StructType, judge, out: str,
                      max_files: int | None, available_now: bool, step_rows: int):
    """Admit load batches as a whole and in order, whatever files they arrive in.

    Each micro-batch is staged, then admitted in steps of whole load batches.  A step counts once it is noted
    under ``admitted``, so after a stop the stream goes on at the first load batch not noted.  A load batch that
    arrives in pieces or late can change what later ones of the same warehouse or employee were told; those rows,
    and no others, are judged again, and ``replaced`` notes since which load batch their former verdicts are void.
    """
    key, schema = _conflict_key(accepted), RAW_SCHEMAS[name]

    def admit(batch: DataFrame, number: int) -> None:
        steps = read_batches(spark, f"{out}/admitted", ADMITTED, numbered=True).where(F.floor(F.col("batch") / STEPS) == number)
        done, until = steps.agg(F.count("until"), F.max("until")).first()
        if not done:
            _write_batch(batch, f"{out}/staged", number)
        own = spark.read.schema(schema).parquet(batch_folder(f"{out}/staged", number))
        own = own.where(F.col("batch_id") > until) if done else own
        for step, (first, last) in enumerate(_steps(own, step_rows), done):
            place = number * STEPS + step
            rows = own.where(F.col("batch_id").between(first, last))
            if place == 0:  # nothing came before
                replaced, result = spark.createDataFrame([], REPLACED), judge(rows, None)
            else:
                since = rows.groupBy(F.col(key).alias("key")).agg(F.min("batch_id").alias("since"))
                reached = F.col(key).eqNullSafe(F.col("key")) & (F.col("batch_id") >= F.col("since"))
                staged = read_batches(spark, f"{out}/staged", schema, numbered=True)
                again = staged.where((F.col("batch") < number) & (F.col("batch_id") >= first)).join(since, reached)
                again = cut_lineage_sized(again.select(*schema.names, "key", "since"))
                replaced = again.select("key", "since").distinct()
                history = accepted_table(spark, out, accepted).join(replaced, reached, "left_anti")
                result = judge(rows.unionByName(again.select(*schema.names)), history)
            _write_batch(result.accepted, f"{out}/accepted", place)
            _write_batch(result.rejected, f"{out}/quarantine", place)
            _write_batch(replaced, f"{out}/replaced", place)
            _write_batch(spark.createDataFrame([(last,)], ADMITTED), f"{out}/admitted", place)

    writer = stream_table(spark, folder, name, max_files).writeStream.foreachBatch(admit).option(
        "checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def shift_admission_stream(spark: SparkSession, folder: str, warehouses: DataFrame, out: str,
                           max_files: int | None = None, available_now: bool = True, step_rows: int = STEP_ROWS):
    """Admit shifts under the duration and overlap rules as their load batches arrive."""
    wh = cut_lineage_sized(warehouses.select("warehouse_id").distinct())
    return _admission_stream(
        spark, folder, "work_shift", SHIFT_ACCEPTED,
        lambda rows, history: ld.shift_result(cut_lineage_sized(ld.judge_shifts(rows, wh, history=history))),
        out, max_files, available_now, step_rows)


def assignment_admission_stream(spark: SparkSession, folder: str, employees: DataFrame, shifts: DataFrame,
                                out: str, max_files: int | None = None, available_now: bool = True,
                                step_rows: int = STEP_ROWS):
    """Admit assignments under the minimum-rest rule as their load batches arrive."""
    emp = cut_lineage_sized(employees.select("employee_id").distinct())
    sh = cut_lineage_sized(shifts.select("shift_id", "begin_ts", "end_ts"))
    return _admission_stream(
        spark, folder, "shift_assignment", ASSIGN_ACCEPTED,
        lambda rows, history: ld.assignment_result(cut_lineage_sized(ld.judge_assignments(rows, emp, sh, history=history))),
        out, max_files, available_now, step_rows)


def accepted_table(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Accepted rows of every load batch, as the last step that judged them left them."""
    rows = read_batches(spark, f"{out}/accepted", schema, numbered=True)
    noted = read_batches(spark, f"{out}/admitted", ADMITTED, numbered=True).select("batch")
    later = read_batches(spark, f"{out}/replaced", REPLACED, numbered=True).join(noted, "batch", "left_semi").select(
        "key", "since", F.col("batch").alias("by"))
    replaced = (F.col(_conflict_key(schema)) == F.col("key")) & (F.col("since") <= F.col("batch_id")) & (F.col("batch") < F.col("by"))
    return rows.join(noted, "batch", "left_semi").join(later, replaced, "left_anti").select(*schema.fieldNames())


# ---------------------------------------------------------------- access log

VERDICT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("user_name", T.StringType()), T.StructField("action", T.StringType()),
    T.StructField("schema_name", T.StringType()), T.StructField("object_name", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("verdict", T.StringType())])

def access_audit_stream(spark: SparkSession, folder: str, lookup: DataFrame, out: str,
                        max_files: int | None = None, available_now: bool = True):
    """Judge each request once as the log streams in, appending verdicts.

    A retry repeats its request exactly, so a request that already has a
    verdict is found among the verdicts of the same time span, however late
    it comes; there is no time limit.  A replayed micro-batch that had been
    written in full is left as it is.
    """
    def judge(batch: DataFrame, number: int) -> None:
        if path_exists(spark, f"{batch_folder(f'{out}/verdicts', number)}/_SUCCESS"):
            return
        firsts = batch.where(F.col("request_id").isNotNull()).dropDuplicates(["request_id"])
        since, until = firsts.agg(F.min("logged_at"), F.max("logged_at")).first()
        if since is None:
            return
        judged = (read_batches(spark, f"{out}/verdicts", VERDICT_SCHEMA, exclude=number)
                  .where(F.col("logged_at").between(since, until)).select("request_id"))
        new = ac.judge(ac.normalise_requests(firsts.join(judged, "request_id", "left_anti")), lookup)
        _write_batch(new.select(*VERDICT_SCHEMA.fieldNames()), f"{out}/verdicts", number)

    writer = stream_table(spark, folder, "access_log", max_files).writeStream.foreachBatch(judge).option(
        "checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


COUNT_SCHEMA = T.StructType([
    T.StructField("log_date", T.DateType()), T.StructField("user_name", T.StringType()),
    T.StructField("verdict", T.StringType()), T.StructField("requests", T.LongType())])


def daily_counts_stream(spark: SparkSession, verdicts: str, out: str, available_now: bool = True):
    """Count verdicts per day as they are appended, one additive partial per micro-batch.

    Verdicts are already unique per request, so partial counts add up;
    late rows simply land in a later partial for their own day.
    """
    src = spark.readStream.schema(VERDICT_SCHEMA).parquet(verdicts)

    def count(batch: DataFrame, batch_id: int) -> None:
        part = (batch.groupBy(F.to_date("logged_at").alias("log_date"), "user_name", "verdict")
                     .agg(F.count(F.lit(1)).alias("requests")))
        _write_batch(part, f"{out}/partials", batch_id)

    writer = src.writeStream.foreachBatch(count).option("checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_counts_table(spark: SparkSession, out: str) -> DataFrame:
    parts = read_batches(spark, f"{out}/partials", COUNT_SCHEMA)
    return (parts.groupBy("log_date", "user_name", "verdict")
                 .agg(F.sum("requests").cast("bigint").alias("requests")))


BURST_SCHEMA = T.StructType([
    T.StructField("user_name", T.StringType()), T.StructField("first", T.TimestampNTZType()),
    T.StructField("last", T.TimestampNTZType()), T.StructField("requests", T.LongType()),
    T.StructField("refused", T.LongType())])


def session_bursts_stream(spark: SparkSession, verdicts: str, out: str, available_now: bool = True):
    """Sum up verdicts as they are appended, in pieces that ``sessions_table`` joins to sessions.

    A late request may join two sessions, or belong between them, at any time; its
    piece is simply one more of its user's.
    """
    def summed(batch: DataFrame, number: int) -> None:
        _write_batch(ac.request_bursts(batch), f"{out}/bursts", number)

    writer = spark.readStream.schema(VERDICT_SCHEMA).parquet(verdicts).writeStream.foreachBatch(summed).option(
        "checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def sessions_table(spark: SparkSession, out: str) -> DataFrame:
    return ac.access_sessions(read_batches(spark, f"{out}/bursts", BURST_SCHEMA))


__all__ = ["stock_merge_stream", "current_stock_table", "shift_admission_stream", "assignment_admission_stream",
           "accepted_table", "access_audit_stream", "daily_counts_stream", "daily_counts_table",
           "session_bursts_stream", "sessions_table", "run_to_end"]
