"""Invoice-line checks, typed lines and distribution figures.

Jobs here validate a delivery (quality counts, unreadable dates), store the
typed lines (line total, parsed time, calendar day) and describe invoice
values (exact and sketched quantiles, time-of-week and monthly trends).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.functions.dates import invoice_time, invoice_time_duckdb, month_text
from shopkeep.functions.money import is_cancellation, line_total, sum_or_zero
from shopkeep.operators.profile import drop_duplicate_rows
from shopkeep.operators.ranks import nearest_rank, values_at_ranks
from shopkeep.plans.sales import invoice_totals_of
from shopkeep.session import cut_lineage, job_dir
from shopkeep.sinks.current import merge_new_files
from shopkeep.sources.tables import INVOICE_COLUMNS, bind_invoice_columns, invoice_lines, table_path

QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def priced_lines_of(lines: DataFrame) -> DataFrame:
    """Add ``TotalPrice``, the parsed ``invoice_ts`` and its ``invoice_day``."""
    return (lines.withColumn("TotalPrice", line_total())
            .withColumn("invoice_ts", invoice_time())
            .withColumn("invoice_day", F.to_date("invoice_ts")))


def priced_invoice_lines(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Store the typed lines partitioned by month of ``invoice_day``.

    Lines without a readable date land in the ``invoice_month=__HIVE_DEFAULT_PARTITION__``
    folder, their own partition.  The lines are range-partitioned by (month,
    invoice) before the write: every task writes a contiguous slice, so a
    month is spread over as many tasks as its size needs and each task
    writes into one or two month folders.  Returns the stored lines.
    """
    target = location or job_dir(spark, "priced_invoice_lines",
                                 table_path(data_dir, "invoice_lines")) + "/lines"
    priced = priced_lines_of(invoice_lines(spark, data_dir))
    (priced.withColumn("invoice_month", month_text(F.col("invoice_day")))
     .repartitionByRange("invoice_month", "InvoiceNo")
     .write.mode("overwrite").partitionBy("invoice_month").parquet(target))
    stored = spark.read.schema(priced.schema).parquet(target)
    return stored.select(*INVOICE_COLUMNS, "TotalPrice", "invoice_ts", "invoice_day")


def dedupe_invoice_lines(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Store one row per distinct line (all eight columns, nulls equal),
    replacing the previous version, and return it."""
    target = location or job_dir(spark, "dedupe_invoice_lines",
                                 table_path(data_dir, "invoice_lines")) + "/distinct_lines"
    drop_duplicate_rows(invoice_lines(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def invoice_date_failures(spark: SparkSession, data_dir: str,
                          quarantine: str | None = None) -> DataFrame:
    """Unreadable ``InvoiceDate`` values with their line counts and shares.

    The lines themselves are written to a quarantine folder.
    """
    lines = invoice_lines(spark, data_dir)
    bad = lines.where(invoice_time().isNull())
    target = quarantine or job_dir(spark, "invoice_date_failures",
                                   table_path(data_dir, "invoice_lines")) + "/quarantine"
    bad.write.mode("overwrite").parquet(target)
    total = lines.count()
    per_value = (spark.read.parquet(target).groupBy("InvoiceDate")
                 .agg(F.count(F.lit(1)).alias("lines")))
    return per_value.select("InvoiceDate", "lines",
                            (F.col("lines") / F.lit(total).cast("double")).alias("share"))


def invoice_lines_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts over the lines, one row per check, zeros included.

    One scan computes every null count and rule count; a second aggregate
    over the distinct lines gives the repeated-line count.
    """
    lines = invoice_lines(spark, data_dir)
    price = F.col("UnitPrice")
    checks = [
        ("lines", F.count(F.lit(1))),
        *[(f"null_{c.lower()}", F.count_if(F.col(c).isNull())) for c in INVOICE_COLUMNS],
        ("unreadable_date", F.count_if(invoice_time().isNull())),
        ("cancellation_lines", F.count_if(is_cancellation())),
        ("negative_quantity_other", F.count_if((F.col("Quantity") < 0)
                                               & ~F.coalesce(is_cancellation(), F.lit(False)))),
        ("zero_price", F.count_if(price == 0)),
        ("negative_price", F.count_if(price < 0)),
    ]
    counts = lines.agg(*[expr.alias(name) for name, expr in checks])
    distinct = drop_duplicate_rows(lines).count()
    both = counts.withColumn("distinct_lines", F.lit(distinct).cast("long"))
    rows = [F.struct(F.lit(name).alias("check"), F.col(name).cast("bigint").alias("lines"))
            for name, _ in checks]
    rows.insert(1, F.struct(F.lit("repeated_lines").alias("check"),
                            (F.col("lines") - F.col("distinct_lines")).cast("bigint").alias("lines")))
    return both.select(F.inline(F.array(*rows)))


def invoice_total_quantiles(spark: SparkSession, data_dir: str,
                            probs: tuple[float, ...] = QUANTILE_PROBS) -> DataFrame:
    """Exact nearest-rank quantiles t(ceil(p x n)) of invoice totals.

    The totals are never gathered in one task: a quantile sketch brackets
    each rank, and only the rows inside the brackets are sorted.
    """
    # Summed once: sums of fractions can differ in the last digit between passes.
    totals = cut_lineage(invoice_totals_of(invoice_lines(spark, data_dir)))
    targets = [(str(p), p, nearest_rank(p)) for p in probs]
    picked = values_at_ranks(totals, "total", targets)
    return picked.select(F.col("target").cast("double").alias("p"), "value")


def approx_invoice_total_quantiles(spark: SparkSession, data_dir: str,
                                   probs: tuple[float, ...] = QUANTILE_PROBS,
                                   accuracy: int = 10_000) -> DataFrame:
    """Sketched quantiles of invoice totals; rank error at most n/accuracy."""
    totals = invoice_totals_of(invoice_lines(spark, data_dir))
    got = totals.agg(F.count(F.lit(1)).alias("n"),
                     F.percentile_approx("total", list(probs), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))
    return got.where(F.col("n") > 0).select(F.inline(pairs)).select(
        F.col("p").cast("double").alias("p"), F.col("value").cast("double").alias("value"))


def hourly_weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales value and line count by weekday (1 = Monday) and hour."""
    ts = invoice_time()
    lines = invoice_lines(spark, data_dir).select(ts.alias("ts"), line_total().alias("t"))
    return (lines.where(F.col("ts").isNotNull())
            .groupBy(F.weekday("ts").alias("wd"), F.hour("ts").alias("hour"))
            .agg(sum_or_zero(F.col("t")).alias("sales"), F.count(F.lit(1)).alias("lines"))
            .select((F.col("wd") + 1).cast("int").alias("weekday"), F.col("hour").cast("int"),
                    "sales", "lines"))


def monthly_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, distinct invoices and distinct customers per month and country.

    Lines are first summed per (month, country, invoice, customer), which
    collapses them to about one row per invoice with map-side combining and
    spreads a busy country over many tasks; the exact distinct counts then
    run on that much smaller table.
    """
    lines = invoice_lines(spark, data_dir).select(
        month_text(invoice_time()).alias("month"), "Country", "InvoiceNo", "CustomerID",
        line_total().alias("t"))
    per_invoice = (lines.where(F.col("month").isNotNull() & F.col("Country").isNotNull())
                   .groupBy("month", "Country", "InvoiceNo", "CustomerID")
                   .agg(F.sum("t").alias("s")))
    return (per_invoice.groupBy("month", "Country")
            .agg(sum_or_zero(F.col("s")).alias("sales"),
                 F.count_distinct("InvoiceNo").alias("invoices"),
                 F.count_distinct("CustomerID").alias("customers")))


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str,
                                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country (1% relative
    standard deviation; small counts are exact in its sparse mode)."""
    lines = invoice_lines(spark, data_dir)
    return (lines.where(F.col("Country").isNotNull()).groupBy("Country")
            .agg(F.approx_count_distinct("CustomerID", rsd).cast("double").alias("customers")))


# ------------------------------------------------ reference SQL (DuckDB)

_T = "(CAST(Quantity AS DOUBLE) * UnitPrice)"
_TS = invoice_time_duckdb()

INVOICE_DATE_FAILURES_SQL = f"""
SELECT InvoiceDate, count(*) AS lines, count(*) / (SELECT count(*) FROM invoice_lines) AS share
FROM invoice_lines WHERE {_TS} IS NULL GROUP BY InvoiceDate
"""

INVOICE_LINES_QUALITY_SQL = f"""
SELECT "check", CAST(lines AS BIGINT) AS lines FROM (
  SELECT count(*) AS lines,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS repeated_lines,
    count(*) FILTER (WHERE InvoiceNo IS NULL) AS null_invoiceno,
    count(*) FILTER (WHERE StockCode IS NULL) AS null_stockcode,
    count(*) FILTER (WHERE Description IS NULL) AS null_description,
    count(*) FILTER (WHERE Quantity IS NULL) AS null_quantity,
    count(*) FILTER (WHERE InvoiceDate IS NULL) AS null_invoicedate,
    count(*) FILTER (WHERE UnitPrice IS NULL) AS null_unitprice,
    count(*) FILTER (WHERE CustomerID IS NULL) AS null_customerid,
    count(*) FILTER (WHERE Country IS NULL) AS null_country,
    count(*) FILTER (WHERE {_TS} IS NULL) AS unreadable_date,
    count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS cancellation_lines,
    count(*) FILTER (WHERE Quantity < 0 AND NOT coalesce(starts_with(InvoiceNo, 'C'), false))
        AS negative_quantity_other,
    count(*) FILTER (WHERE UnitPrice = 0) AS zero_price,
    count(*) FILTER (WHERE UnitPrice < 0) AS negative_price
  FROM invoice_lines)
UNPIVOT (lines FOR "check" IN (lines, repeated_lines, null_invoiceno, null_stockcode,
  null_description, null_quantity, null_invoicedate, null_unitprice, null_customerid,
  null_country, unreadable_date, cancellation_lines, negative_quantity_other, zero_price,
  negative_price))
"""

INVOICE_TOTAL_QUANTILES_SQL = f"""
WITH t AS (SELECT InvoiceNo, coalesce(sum({_T}), 0.0) AS total
           FROM invoice_lines WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo),
r AS (SELECT total, row_number() OVER (ORDER BY total) AS k, count(*) OVER () AS n FROM t),
p AS (SELECT unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS p)
SELECT CAST(p.p AS DOUBLE) AS p, r.total AS value
FROM p JOIN r ON r.k = greatest(1, CAST(ceil(CAST(p.p AS DECIMAL(12,6)) * r.n) AS BIGINT))
"""

HOURLY_WEEKDAY_SALES_SQL = f"""
SELECT CAST(isodow({_TS}) AS INTEGER) AS weekday, CAST(hour({_TS}) AS INTEGER) AS hour,
       coalesce(sum({_T}), 0.0) AS sales, count(*) AS lines
FROM invoice_lines WHERE {_TS} IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_SALES_BY_COUNTRY_SQL = f"""
SELECT strftime({_TS}, '%Y-%m') AS month, Country, coalesce(sum({_T}), 0.0) AS sales,
       count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers
FROM invoice_lines WHERE {_TS} IS NOT NULL AND Country IS NOT NULL GROUP BY 1, 2
"""

PRICED_INVOICE_LINES_SQL = f"""
SELECT *, CAST(Quantity AS DOUBLE) * UnitPrice AS TotalPrice, {_TS} AS invoice_ts,
       CAST({_TS} AS DATE) AS invoice_day
FROM invoice_lines
"""

DEDUPE_INVOICE_LINES_SQL = "SELECT DISTINCT * FROM invoice_lines"


# ---------------------------------------------------------------- merged totals

def invoice_summary_of(lines: DataFrame) -> DataFrame:
    """Per invoice: total, line count and smallest customer id."""
    return (lines.where(F.col("InvoiceNo").isNotNull()).groupBy("InvoiceNo")
            .agg(sum_or_zero(line_total()).alias("total"), F.count(F.lit(1)).alias("lines"),
                 F.min("CustomerID").alias("customer_id")))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One row per invoice from summaries of parts of its lines."""
    return summaries.groupBy("InvoiceNo").agg(F.sum("total").alias("total"), F.sum("lines").alias("lines"), F.min("customer_id").alias("customer_id"))


def upsert_invoice_totals(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Keep a stored table of invoice totals current as files of lines arrive.

    The lines of new files are summed per invoice and added to what is stored;
    lines seen before are not read again.
    """
    source = table_path(data_dir, "invoice_lines")
    base = location or job_dir(spark, "upsert_invoice_totals", source)
    return merge_new_files(spark, source, "InvoiceNo", lambda rows: invoice_summary_of(bind_invoice_columns(rows)), merge_summaries, base)


UPSERT_INVOICE_TOTALS_SQL = f"""
SELECT InvoiceNo, coalesce(sum({_T}), 0.0) AS total, count(*) AS lines, min(CustomerID) AS customer_id
FROM invoice_lines WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo
"""


def country_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country spellings that differ only by case or surrounding whitespace.

    One row per spelling of a country key (lower-cased, stripped) that has
    two or more spellings, with its line count and the number of spellings.
    """
    from shopkeep.functions.text import strip_whitespace
    lines = invoice_lines(spark, data_dir).where(F.col("Country").isNotNull())
    per = lines.groupBy(F.lower(strip_whitespace("Country")).alias("country_key"), "Country") \
        .agg(F.count(F.lit(1)).alias("lines"))
    counts = per.groupBy("country_key").agg(F.count(F.lit(1)).alias("variants"))
    return (per.join(counts, "country_key").where(F.col("variants") >= 2)
            .select("country_key", "Country", "lines", F.col("variants").cast("bigint")))


COUNTRY_SPELLING_VARIANTS_SQL = r"""
WITH p AS (SELECT lower(regexp_replace(Country, '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g'))
                  AS country_key, Country, count(*) AS lines
           FROM invoice_lines WHERE Country IS NOT NULL GROUP BY 1, 2),
v AS (SELECT country_key, count(*) AS variants FROM p GROUP BY 1)
SELECT country_key, Country, lines, variants FROM p JOIN v USING (country_key) WHERE variants >= 2
"""
