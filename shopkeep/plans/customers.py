"""Customer analytics over invoice lines.

Recency/frequency/spend, monthly cohorts, new versus returning buyers,
country history with validity periods, and a latest-country table kept
current by merge.  A single wholesale customer can own a large share of all
lines, so every job first reduces lines to small per-customer (or
per-customer-and-month, per-customer-and-hour) summaries with map-side
partial aggregation before any window runs over a customer.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.functions.dates import invoice_time, invoice_time_duckdb
from shopkeep.functions.money import is_cancellation, line_total, sum_or_zero
from shopkeep.plans.reviews import review_rows
from shopkeep.session import job_dir
from shopkeep.sinks.current import merge_new_files
from shopkeep.sources.csv_text import parse_files, records_with
from shopkeep.sources.tables import bind_invoice_columns, invoice_lines, read_table, table_path


def purchase_lines(lines: DataFrame) -> DataFrame:
    """Lines with a customer, a purchase (not ``C``) invoice and a readable time."""
    return (lines.withColumn("ts", invoice_time())
            .where(F.col("CustomerID").isNotNull() & ~is_cancellation() & F.col("ts").isNotNull()))


def month_index(ts: F.Column) -> F.Column:
    """Calendar months since year 0, so month differences are subtractions."""
    return F.year(ts) * 12 + F.month(ts) - 1


# ---------------------------------------------------------------- RFM

def customer_rfm_of(lines: DataFrame, as_of: datetime.date | None = None) -> DataFrame:
    """Recency (days to ``as_of``), frequency and spend per customer.

    ``as_of`` defaults to the day after the latest readable invoice day of
    the delivery.  Spend covers all lines, cancellations included.
    """
    known = lines.where(F.col("CustomerID").isNotNull()).withColumn("ts", invoice_time())
    # Per (customer, invoice) first: the distinct-invoice count becomes a
    # plain count of purchase rows, and a busy customer's lines are spread
    # over tasks by invoice before its single summary row is formed.
    per_invoice = known.groupBy("CustomerID", "InvoiceNo").agg(
        F.max("ts").alias("last_ts"), F.sum(line_total()).alias("spend"))
    purchase = ~is_cancellation()
    per_customer = per_invoice.groupBy("CustomerID").agg(
        F.max(F.when(purchase, F.col("last_ts"))).alias("last_purchase"),
        F.count_if(purchase).alias("frequency"),
        sum_or_zero(F.col("spend")).alias("monetary"))
    if as_of is None:
        as_of = lines.agg(F.date_add(F.max(F.to_date(invoice_time())), 1)).first()[0]
    return per_customer.select(
        "CustomerID", "last_purchase",
        F.datediff(F.lit(as_of).cast("date"), F.to_date("last_purchase")).cast("int")
        .alias("recency_days"),
        F.col("frequency").cast("bigint"), "monetary")


def customer_rfm(spark: SparkSession, data_dir: str,
                 as_of: datetime.date | None = None) -> DataFrame:
    """Recency, frequency and spend per customer, as of a date."""
    return customer_rfm_of(invoice_lines(spark, data_dir), as_of)


# ---------------------------------------------------------------- cohorts

def active_months(lines: DataFrame) -> DataFrame:
    """``CustomerID, m, cohort_m``: each month a customer bought in, with the
    month of its first purchase.

    One shuffle by customer: the distinct (customer, month) pairs are
    reduced map-side, collected into each customer's month set (at most one
    entry per calendar month, so even the busiest customer is small), and
    the cohort is the smallest month of that set.
    """
    months = (purchase_lines(lines)
              .groupBy("CustomerID").agg(F.collect_set(month_index(F.col("ts"))).alias("ms")))
    return months.select("CustomerID", F.explode("ms").alias("m"), F.array_min("ms").alias("cohort_m"))


def _month_label(m: F.Column) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(m / 12).cast("int"), (m % 12 + 1).cast("int"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly customer cohort that buys in each later month.

    The cohort size is the month-0 count of the same small aggregate, read
    with a window per cohort instead of a self-join.
    """
    act = active_months(invoice_lines(spark, data_dir))
    counts = (act.groupBy("cohort_m", (F.col("m") - F.col("cohort_m")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_m"))
    return (counts.withColumn("cohort_size", size)
            .select(_month_label(F.col("cohort_m")).alias("cohort"),
                    F.col("months_since").cast("int"), F.col("customers").cast("bigint"),
                    F.col("cohort_size").cast("bigint"),
                    (F.col("customers") / F.col("cohort_size")).alias("retention")))


def new_vs_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, buying customers that are new and that are returning."""
    lines = invoice_lines(spark, data_dir)
    act = active_months(lines)
    counts = act.groupBy("m").agg(
        F.count_if(F.col("m") == F.col("cohort_m")).alias("new_customers"),
        F.count_if(F.col("m") != F.col("cohort_m")).alias("returning_customers"))
    sales = (purchase_lines(lines).groupBy(month_index(F.col("ts")).alias("m"))
             .agg(sum_or_zero(line_total()).alias("sales")))
    return (counts.join(sales, "m", "left")
            .select(_month_label(F.col("m")).alias("month"),
                    F.col("new_customers").cast("bigint"),
                    F.col("returning_customers").cast("bigint"), "sales"))


# ---------------------------------------------------------------- country history

def seen_countries(lines: DataFrame) -> DataFrame:
    """When each customer was seen in which country: ``CustomerID, ts, InvoiceNo, Country``."""
    return (lines.withColumn("ts", invoice_time())
            .where(F.col("CustomerID").isNotNull() & F.col("Country").isNotNull() & F.col("ts").isNotNull())
            .select("CustomerID", "ts", "InvoiceNo", "Country").distinct())


def country_runs(seen: DataFrame) -> DataFrame:
    """Runs of consecutive lines with the same country, per customer.

    Lines are ordered by (time, InvoiceNo, Country).  To keep a hot customer
    from landing in one task, the order is split by hour: each
    (customer, hour) slice finds its own country changes, and a small
    window over the per-hour summaries supplies the country that precedes
    each slice.  Only run starts, which are few, are numbered per customer.
    """
    keyed = seen.withColumn("slot", F.date_trunc("hour", "ts"))
    order = ["ts", "InvoiceNo", "Country"]
    in_slot = Window.partitionBy("CustomerID", "slot").orderBy(*order)
    keyed = keyed.withColumn("prev_in_slot", F.lag("Country").over(in_slot))
    slots = keyed.groupBy("CustomerID", "slot").agg(
        F.max(F.struct(*order)).getField("Country").alias("slot_last"))
    by_slot = Window.partitionBy("CustomerID").orderBy("slot")
    slots = slots.withColumn("before_slot", F.lag("slot_last").over(by_slot)).drop("slot_last")
    prev = F.coalesce(F.col("prev_in_slot"), F.col("before_slot"))
    starts = (keyed.join(slots, ["CustomerID", "slot"])
              .where(F.col("prev_in_slot").isNull() & (F.col("before_slot").isNull()
                                                       | (F.col("before_slot") != F.col("Country")))
                     | (F.col("prev_in_slot").isNotNull() & (prev != F.col("Country"))))
              .select("CustomerID", "Country", F.col("ts").alias("valid_from"), "InvoiceNo"))
    per_customer = Window.partitionBy("CustomerID").orderBy("valid_from", "InvoiceNo", "Country")
    return starts.select(
        "CustomerID",
        F.row_number().over(per_customer).cast("int").alias("run"),
        "Country", "valid_from",
        F.lead("valid_from").over(per_customer).alias("valid_to"),
        F.lead("valid_from").over(per_customer).isNull().alias("is_current"))


def with_runs(rows: DataFrame) -> DataFrame:
    """What is stored of a history: when customers were seen, and behind that the runs it makes.

    A late line can split a run, so its customer's runs are made anew; they are
    told from the rest by their number.
    """
    columns = ["CustomerID", "ts", "InvoiceNo", "Country", "run", "valid_to", "is_current"]
    seen = rows.where("run is null").select(*columns[:4]).distinct()
    return rows.select(*columns).where(F.lit(False)).unionByName(seen, allowMissingColumns=True).unionByName(
        country_runs(seen).withColumnRenamed("valid_from", "ts"), allowMissingColumns=True)


def customer_country_history(spark: SparkSession, data_dir: str,
                             location: str | None = None) -> DataFrame:
    """History of each customer's country, one row per unbroken stay.

    The history is stored with the lines it follows from, reduced to time and
    country.  A new file, however old its lines are, touches only the parts of
    the store that hold its customers.
    """
    source = table_path(data_dir, "invoice_lines")
    base = location or job_dir(spark, "customer_country_history", source)
    summarise = lambda rows: seen_countries(bind_invoice_columns(rows)).select(
        "*", F.lit(None).cast("int").alias("run"), F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(None).cast("boolean").alias("is_current"))
    stored = merge_new_files(spark, source, "CustomerID", summarise, with_runs, base)
    return stored.where("run is not null").select("CustomerID", "run", "Country", F.col("ts").alias("valid_from"), "valid_to", "is_current")


# ---------------------------------------------------------------- latest country

def latest_country_of(lines: DataFrame) -> DataFrame:
    """Latest country and last-seen time per customer from one batch of lines.

    The latest line is the greatest (time, InvoiceNo, Country); ``max`` of a
    struct is a mergeable aggregate, so partial results combine map-side.
    """
    known = (lines.withColumn("ts", invoice_time())
             .where(F.col("CustomerID").isNotNull() & F.col("Country").isNotNull()
                    & F.col("ts").isNotNull()))
    best = known.groupBy("CustomerID").agg(F.max(F.struct("ts", "InvoiceNo", "Country")).alias("b"))
    return best.select("CustomerID", F.col("b.Country").alias("Country"),
                       F.col("b.ts").alias("last_seen"), F.col("b.InvoiceNo").alias("last_invoice"))


def merge_latest(found: DataFrame) -> DataFrame:
    """The latest of several findings about each customer."""
    best = found.groupBy("CustomerID").agg(F.max(F.struct("last_seen", "last_invoice", "Country")).alias("b"))
    return best.select("CustomerID", "b.Country", "b.last_seen", "b.last_invoice")


def customer_latest_country(spark: SparkSession, data_dir: str,
                            location: str | None = None) -> DataFrame:
    """Keep a stored customer table current: latest country and last-seen time.

    What new files tell is compared with what is stored, so an older batch that
    arrives late never overwrites a newer country.
    """
    source = table_path(data_dir, "invoice_lines")
    base = location or job_dir(spark, "customer_latest_country", source)
    stored = merge_new_files(spark, source, "CustomerID", lambda rows: latest_country_of(bind_invoice_columns(rows)), merge_latest, base)
    return stored.select("CustomerID", "Country", "last_seen")


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What invoices, order exports, reviews and customer files know about each customer, one row each.

    Every source is summed per customer before they meet, so no customer's
    rows of one source are multiplied by those of another.  The email is the
    last one given, by file name and row.
    """
    lines = invoice_lines(spark, data_dir).where(F.col("CustomerID").isNotNull())
    per_invoice = lines.groupBy("CustomerID", "InvoiceNo").agg(sum_or_zero(line_total()).alias("sales"))
    bought = per_invoice.groupBy(F.col("CustomerID").alias("customer_id")).agg(
        F.count_if(~is_cancellation()).alias("invoices"), F.sum("sales").alias("sales"))
    exports = read_table(spark, data_dir, "order_exports").select("customer_id", "order_id").distinct()
    orders = exports.groupBy("customer_id").agg(F.count("order_id").alias("orders"))
    written = review_rows(spark, data_dir).select(F.col("customer_id").cast("bigint"), "review_id").distinct()
    reviews = written.groupBy("customer_id").agg(F.count("review_id").alias("reviews"))
    listed = records_with(parse_files(read_table(spark, data_dir, "csv_files")), ["customer_id", "email"])
    known = F.when(F.col("customer_id").rlike(r"^[0-9]+\z"), F.col("customer_id").try_cast("bigint"))
    emails = listed.groupBy(known.alias("customer_id")).agg(
        F.max_by("email", F.when(F.col("email").isNotNull(), F.struct("file_name", "row"))).alias("email"))
    parts = [bought, orders, reviews, emails]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("customer_id IS NOT NULL")
    return together.groupBy("customer_id").agg(
        F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoices"), sum_or_zero(F.col("sales")).alias("sales"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        F.max("email").alias("email"))


# ------------------------------------------------ reference SQL (DuckDB)

_TS = invoice_time_duckdb()
_T = "(CAST(Quantity AS DOUBLE) * UnitPrice)"
_PURCHASE = f"CustomerID IS NOT NULL AND NOT starts_with(InvoiceNo, 'C') AND {_TS} IS NOT NULL"

CUSTOMER_RFM_SQL = f"""
WITH ref AS (SELECT max(CAST({_TS} AS DATE)) + 1 AS as_of FROM invoice_lines),
c AS (
  SELECT CustomerID,
    max(CASE WHEN NOT starts_with(InvoiceNo, 'C') THEN {_TS} END) AS last_purchase,
    count(DISTINCT CASE WHEN NOT starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS frequency,
    coalesce(sum({_T}), 0.0) AS monetary
  FROM invoice_lines WHERE CustomerID IS NOT NULL GROUP BY CustomerID)
SELECT CustomerID, last_purchase,
       CAST(date_diff('day', CAST(last_purchase AS DATE), ref.as_of) AS INTEGER) AS recency_days,
       frequency, monetary
FROM c, ref
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT CustomerID, strftime({_TS}, '%Y-%m') AS month,
                  year({_TS}) * 12 + month({_TS}) - 1 AS m
           FROM invoice_lines WHERE {_PURCHASE}),
f AS (SELECT CustomerID, min(m) AS cm FROM a GROUP BY CustomerID),
c AS (SELECT f.cm, a.m - f.cm AS months_since, count(*) AS customers
      FROM a JOIN f USING (CustomerID) GROUP BY 1, 2),
s AS (SELECT cm, customers AS cohort_size FROM c WHERE months_since = 0)
SELECT printf('%04d-%02d', CAST(floor(c.cm / 12) AS INTEGER), CAST(c.cm % 12 + 1 AS INTEGER)) AS cohort,
       CAST(months_since AS INTEGER) AS months_since, customers, cohort_size,
       customers / cohort_size AS retention
FROM c JOIN s USING (cm)
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH a AS (SELECT DISTINCT CustomerID, strftime({_TS}, '%Y-%m') AS month
           FROM invoice_lines WHERE {_PURCHASE}),
f AS (SELECT CustomerID, min(month) AS first_month FROM a GROUP BY CustomerID),
s AS (SELECT strftime({_TS}, '%Y-%m') AS month, coalesce(sum({_T}), 0.0) AS sales
      FROM invoice_lines WHERE {_PURCHASE} GROUP BY 1)
SELECT a.month, count(*) FILTER (WHERE a.month = f.first_month) AS new_customers,
       count(*) FILTER (WHERE a.month <> f.first_month) AS returning_customers, s.sales
FROM a JOIN f USING (CustomerID) JOIN s USING (month) GROUP BY a.month, s.sales
"""

CUSTOMER_COUNTRY_HISTORY_SQL = f"""
WITH l AS (SELECT DISTINCT CustomerID, {_TS} AS ts, InvoiceNo, Country FROM invoice_lines
           WHERE CustomerID IS NOT NULL AND Country IS NOT NULL AND {_TS} IS NOT NULL),
p AS (SELECT *, lag(Country) OVER (PARTITION BY CustomerID ORDER BY ts, InvoiceNo, Country) AS prev
      FROM l),
s AS (SELECT CustomerID, Country, ts AS valid_from, InvoiceNo FROM p
      WHERE prev IS NULL OR prev <> Country)
SELECT CustomerID,
       CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY valid_from, InvoiceNo, Country) AS INTEGER) AS run,
       Country, valid_from,
       lead(valid_from) OVER (PARTITION BY CustomerID ORDER BY valid_from, InvoiceNo, Country) AS valid_to,
       lead(valid_from) OVER (PARTITION BY CustomerID ORDER BY valid_from, InvoiceNo, Country) IS NULL AS is_current
FROM s
"""

CUSTOMER_LATEST_COUNTRY_SQL = f"""
SELECT CustomerID, arg_max(Country, (ts, InvoiceNo, Country)) AS Country, max(ts) AS last_seen
FROM (SELECT CustomerID, Country, InvoiceNo, {_TS} AS ts FROM invoice_lines
      WHERE CustomerID IS NOT NULL AND Country IS NOT NULL AND {_TS} IS NOT NULL)
GROUP BY CustomerID
"""


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a customer's consecutive purchase days, to time reminders.

    Purchase lines are reduced to distinct (customer, day) first, so the
    per-customer window orders at most one row per calendar day.  One row
    per customer with a purchase: ``purchase_days``, and the mean, shortest
    and longest gap in days (null with a single purchase day).
    """
    days = (purchase_lines(invoice_lines(spark, data_dir))
            .select("CustomerID", F.to_date("ts").alias("day")).distinct())
    w = Window.partitionBy("CustomerID").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return gaps.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.avg("gap").alias("mean_gap_days"),
        F.min("gap").cast("int").alias("min_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"))


PURCHASE_INTERVALS_SQL = f"""
WITH d AS (SELECT DISTINCT CustomerID, CAST({_TS} AS DATE) AS day FROM invoice_lines WHERE {_PURCHASE}),
g AS (SELECT CustomerID, day - lag(day) OVER (PARTITION BY CustomerID ORDER BY day) AS gap FROM d)
SELECT CustomerID, count(*) AS purchase_days, avg(gap) AS mean_gap_days,
       CAST(min(gap) AS INTEGER) AS min_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY CustomerID
"""
