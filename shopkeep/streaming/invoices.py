"""Structured Streaming jobs over arriving invoice lines.

The invoice table's folder is read as a file stream: every new Parquet file
is a batch of arriving lines.  Each job keeps its progress (offsets and
aggregation state) in a checkpoint under the shared work folder, so a
stopped query restarts where it stopped without counting a line twice or
losing one; sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer that replaces the output of its batch id, so a
replayed batch rewrites rather than duplicates.

Jobs run with ``availableNow``: they process everything that has arrived and
stop, which is how a scheduled incremental job runs; the same queries run
continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.functions.dates import hour_of, invoice_time, invoice_time_duckdb
from shopkeep.functions.money import line_total, sum_or_zero
from shopkeep.operators.profile import drop_duplicate_rows
from shopkeep.session import job_dir, path_exists
from shopkeep.sources.tables import INVOICE_COLUMNS, INVOICE_SCHEMA, table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: str,
                 files_per_batch: int = 1000) -> DataFrame:
    """A delivered table as a stream of arriving Parquet files.

    A table stored as a folder streams its files; a table stored as a
    single file streams that file from its folder (matched by name), so
    later deliveries of the same name are picked up too.
    """
    path = table_path(data_dir, name)
    reader = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def invoice_stream(spark: SparkSession, data_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Invoice lines as a stream of arriving files."""
    return table_stream(spark, data_dir, "invoice_lines", INVOICE_SCHEMA, files_per_batch)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``batch_id=<id>``, replacing an earlier
    attempt of the same batch."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored output with its known schema; empty when nothing arrived."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def streaming_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales kept current as lines arrive; late lines update their day.

    Each day is a partition of the stored result.  A batch hands over only the
    days that its lines changed and rewrites those, which it would do again
    in the same way if it were stopped and repeated.
    """
    base = job_dir(spark, "streaming_daily_sales", table_path(data_dir, "invoice_lines"))
    lines = invoice_stream(spark, data_dir)
    daily = (lines.select(F.to_date(invoice_time()).alias("day"), line_total().alias("t"))
             .where(F.col("day").isNotNull())
             .groupBy("day").agg(sum_or_zero(F.col("t")).alias("sales"),
                                 F.count(F.lit(1)).alias("lines")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(f"{base}/sales_by_day"))

    run_to_end(daily.writeStream.outputMode("update").foreachBatch(write)
               .option("checkpointLocation", f"{base}/sales_by_day_checkpoint")
               .trigger(availableNow=True).start())
    return _read_or_empty(spark, f"{base}/sales_by_day", "day date, sales double, lines bigint").select("day", "sales", "lines")


def streaming_hourly_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per country in one-hour windows of invoice time, maintained as
    lines stream in; late lines count in their own window."""
    base = job_dir(spark, "streaming_hourly_country_sales", table_path(data_dir, "invoice_lines"))
    lines = invoice_stream(spark, data_dir)
    hourly = (lines.select(hour_of(invoice_time()).alias("window_start"),
                           "Country", line_total().alias("t"))
              .where(F.col("window_start").isNotNull() & F.col("Country").isNotNull())
              .groupBy("window_start", "Country")
              .agg(sum_or_zero(F.col("t")).alias("sales"), F.count(F.lit(1)).alias("lines")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/hourly_country_sales")

    run_to_end(hourly.writeStream.outputMode("complete").foreachBatch(write)
               .option("checkpointLocation", f"{base}/checkpoint")
               .trigger(availableNow=True).start())
    return _read_or_empty(spark, f"{base}/hourly_country_sales",
                          "window_start timestamp_ntz, Country string, sales double, lines bigint")


def unseen_lines(lines: DataFrame, seen: DataFrame) -> DataFrame:
    """The rows of ``lines`` that ``seen`` lacks, comparing all invoice columns, nulls equal."""
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in INVOICE_COLUMNS]
    return lines.alias("new").join(seen.alias("old"), same, "left_anti")


def streaming_line_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line passes once; repeats of lines already seen, however
    far apart, are dropped.

    The stored lines are the memory of the stream: a batch drops its own
    repeats and is joined with what earlier batches stored, which takes a fraction
    of the time of looking up each line in a state store.  A batch that is
    repeated after a stop compares with the same lines and replaces its output.
    """
    base = job_dir(spark, "streaming_line_dedupe", table_path(data_dir, "invoice_lines"))
    place, schema = f"{base}/lines_by_batch", INVOICE_SCHEMA + ", batch_id long"

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = drop_duplicate_rows(batch)
        if path_exists(batch.sparkSession, place):
            earlier = batch.sparkSession.read.schema(schema).parquet(place).where(F.col("batch_id") < batch_id)
            lines = unseen_lines(lines, earlier)
        _replace_batch(lines, place, batch_id)

    run_to_end(invoice_stream(spark, data_dir).writeStream.foreachBatch(write)
               .option("checkpointLocation", f"{base}/lines_by_batch_checkpoint")
               .trigger(availableNow=True).start())
    return _read_or_empty(spark, place, schema).select(*INVOICE_COLUMNS)


def bad_line_reasons(lines: DataFrame) -> DataFrame:
    """Add ``reasons``: why a line cannot feed the metrics (may be empty)."""
    checks = F.array(
        F.when(invoice_time().isNull(), F.lit("bad_date")),
        F.when(F.col("UnitPrice").isNull(), F.lit("no_price")),
        F.when(F.col("Description").isNull(), F.lit("no_description")))
    return lines.withColumn("reasons", F.filter(checks, lambda r: r.isNotNull()))


def streaming_bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route lines that cannot feed the metrics to a quarantine as they arrive.

    Good lines go on to the typed lines table; bad lines land in the
    quarantine once per reason.  Both writes replace their batch id, so a
    replayed batch never duplicates rows.
    """
    base = job_dir(spark, "streaming_bad_line_quarantine", table_path(data_dir, "invoice_lines"))
    flagged = bad_line_reasons(invoice_stream(spark, data_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(F.size("reasons") == 0).drop("reasons")
        _replace_batch(good.withColumn("TotalPrice", line_total())
                       .withColumn("invoice_ts", invoice_time()), f"{base}/typed_lines", batch_id)
        bad = batch.where(F.size("reasons") > 0).select(*INVOICE_COLUMNS,
                                                        F.explode("reasons").alias("reason"))
        _replace_batch(bad, f"{base}/quarantine", batch_id)
        batch.unpersist()

    run_to_end(flagged.writeStream.foreachBatch(write)
               .option("checkpointLocation", f"{base}/checkpoint")
               .trigger(availableNow=True).start())
    return _read_or_empty(spark, f"{base}/quarantine", INVOICE_SCHEMA + ", reason string").select(
        *INVOICE_COLUMNS, "reason")


def watermarked_hourly_sales(spark: SparkSession, data_dir: str, delay: str = "2 hours") -> DataFrame:
    """Hourly sales emitted once per hour, after the watermark passes it.

    Lines arriving more than ``delay`` behind the latest invoice time seen
    are dropped, which bounds the state to the open windows.  Windows still
    open when the input ends are not emitted.
    """
    base = job_dir(spark, "watermarked_hourly_sales", table_path(data_dir, "invoice_lines"))
    lines = invoice_stream(spark, data_dir)
    timed = (lines.select(invoice_time().cast("timestamp").alias("event_time"), line_total().alias("t"))
             .where(F.col("event_time").isNotNull())
             .withWatermark("event_time", delay))
    hourly = (timed.groupBy(F.window("event_time", "1 hour"))
              .agg(sum_or_zero(F.col("t")).alias("sales"), F.count(F.lit(1)).alias("lines"))
              .select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("window.end").cast("timestamp_ntz").alias("window_end"),
                      "sales", "lines"))
    run_to_end(hourly.writeStream.format("parquet").outputMode("append")
               .option("path", f"{base}/hourly_sales")
               .option("checkpointLocation", f"{base}/checkpoint")
               .trigger(availableNow=True).start())
    return spark.read.schema("window_start timestamp_ntz, window_end timestamp_ntz, sales double, "
                             "lines bigint").parquet(f"{base}/hourly_sales")


# ------------------------------------------------ reference SQL (DuckDB)
# What each stream holds once every arrived line has been processed.

_TS = invoice_time_duckdb()
_T = "(CAST(Quantity AS DOUBLE) * UnitPrice)"

STREAMING_DAILY_SALES_SQL = f"""
SELECT CAST({_TS} AS DATE) AS day, coalesce(sum({_T}), 0.0) AS sales, count(*) AS lines
FROM invoice_lines WHERE {_TS} IS NOT NULL GROUP BY 1
"""

STREAMING_HOURLY_COUNTRY_SALES_SQL = f"""
SELECT date_trunc('hour', {_TS}) AS window_start, Country, coalesce(sum({_T}), 0.0) AS sales,
       count(*) AS lines
FROM invoice_lines WHERE {_TS} IS NOT NULL AND Country IS NOT NULL GROUP BY 1, 2
"""

STREAMING_LINE_DEDUPE_SQL = "SELECT DISTINCT * FROM invoice_lines"

STREAMING_BAD_LINE_QUARANTINE_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       'bad_date' AS reason FROM invoice_lines WHERE {_TS} IS NULL
UNION ALL
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       'no_price' FROM invoice_lines WHERE UnitPrice IS NULL
UNION ALL
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       'no_description' FROM invoice_lines WHERE Description IS NULL
"""
