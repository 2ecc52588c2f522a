"""Cleaning the order export.

The export is a typed table of orders as a CSV reader produced it: repeated
rows, gaps in most columns, case and space variants.  The cleaning job
normalises names, drops exact repeats, fills numeric gaps with exact medians
and text gaps with ``Unknown``, publishes CSV and Parquet and can append the
result to an all-text landing table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.operators import profile
from shopkeep.session import cut_lineage, job_dir
from shopkeep.sinks.publish import publish
from shopkeep.sinks.tables import append_text_table as append_text
from shopkeep.sinks.tables import name_at
from shopkeep.sources.tables import read_table, table_path

log = logging.getLogger("shopkeep.orders")


def order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_exports")


def distinct_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with normalised names and exact repeats reduced to one."""
    return profile.drop_duplicate_rows(profile.normalize_columns(order_exports(spark, data_dir)))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct row of the export, names and columns unchanged."""
    return profile.drop_duplicate_rows(order_exports(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and the rows that repeat an earlier one."""
    return profile.duplicate_counts(order_exports(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column after removing repeated rows."""
    return profile.null_profile(distinct_exports(spark, data_dir))


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and value count of each numeric column, after dedupe.

    The distinct rows are checkpointed once: the exact-rank search reads
    them three times.
    """
    return profile.column_medians(cut_lineage(distinct_exports(spark, data_dir)))


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based medians (rank error below 0.01%) of each numeric column."""
    return profile.approx_column_medians(distinct_exports(spark, data_dir))


def conflicting_versions_of(distinct: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys held by two or more distinct rows and the columns that differ.

    A column differs when its minimum and maximum differ or when some but
    not all of the rows are null; all of it is one aggregate per key.
    """
    others = [c for c in distinct.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(others):
        col = F.col(f"`{c}`")
        differs = ((F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))) | (F.min(col) != F.max(col))
        aggs.append(F.when(differs, F.lit(c)).alias(f"d{i}"))
    grouped = distinct.groupBy(key).agg(*aggs).where(F.col("versions") >= 2)
    differing = F.array_compact(F.array(*[F.col(f"d{i}") for i in range(len(others))]))
    return grouped.select(key, F.col("versions").cast("bigint").alias("versions"),
                          F.array_sort(differing).alias("columns"))


def conflicting_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders exported more than once with different content."""
    return conflicting_versions_of(distinct_exports(spark, data_dir))


def clean_order_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       string_fill: str | None = profile.UNKNOWN) -> DataFrame:
    """Clean the export and publish it as CSV and Parquet.

    Logs the number of repeated rows removed and the nulls per column.
    Returns the cleaned rows (read back from the published Parquet).
    """
    raw = profile.normalize_columns(order_exports(spark, data_dir))
    distinct = cut_lineage(profile.drop_duplicate_rows(raw))
    log.info("removed %d duplicate rows", raw.count() - distinct.count())
    cleaned = profile.fill_gaps(distinct, string_fill=string_fill)
    out = out_dir or job_dir(spark, "clean_order_export", table_path(data_dir, "order_exports"))
    publish(cleaned, f"{out}/cleaned_order_exports.csv", "csv")
    return spark.read.parquet(publish(cleaned, f"{out}/cleaned_order_exports.parquet", "parquet"))


def cleaned_export_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned export as a lazy DataFrame, without publishing it."""
    raw = profile.normalize_columns(order_exports(spark, data_dir))
    distinct = cut_lineage(profile.drop_duplicate_rows(raw))
    return profile.fill_gaps(distinct)


def append_text_table(spark: SparkSession, data_dir: str, location: str | None = None,
                      name: str | None = None) -> DataFrame:
    """Append the cleaned export to an all-text table; each run adds its rows.

    Without a ``name`` the table is named after its location.  Returns the
    rows this run appended.
    """
    target = location or job_dir(spark, "append_text_table",
                                 table_path(data_dir, "order_exports")) + "/order_exports_text"
    cleaned = cut_lineage(cleaned_export_frame(spark, data_dir))
    return append_text(cleaned, target, name=name or name_at("order_exports_text", target))


# ------------------------------------------------ reference SQL (DuckDB)

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM order_exports"

DUPLICATE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_exports)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_exports)) AS BIGINT)
           AS duplicates
FROM order_exports
"""

_NULL_COUNTS = """
SELECT name AS "column", missing, rows FROM (
  SELECT count(*) AS rows,
         count(*) - count(order_id) AS order_id, count(*) - count(customer_id) AS customer_id,
         count(*) - count(order_date) AS order_date, count(*) - count(ship_city) AS ship_city,
         count(*) - count(ship_country) AS ship_country, count(*) - count(unit_count) AS unit_count,
         count(*) - count(order_total) AS order_total, count(*) - count(priority) AS priority,
         count(*) - count(coupon) AS coupon, count(*) - count(legacy_ref) AS legacy_ref
  FROM (SELECT DISTINCT * FROM order_exports))
UNPIVOT (missing FOR name IN (order_id, customer_id, order_date, ship_city, ship_country,
                               unit_count, order_total, priority, coupon, legacy_ref))
"""

NULL_PROFILE_SQL = f"""
SELECT "column", CAST(missing AS BIGINT) AS missing, missing / rows AS share
FROM ({_NULL_COUNTS}) WHERE missing > 0
"""

COLUMN_MEDIANS_SQL = """
SELECT "column", median, CAST("values" AS BIGINT) AS "values" FROM (
  SELECT 'order_id' AS "column", median(CAST(order_id AS DOUBLE)) AS median, count(order_id) AS "values" FROM d
  UNION ALL SELECT 'customer_id', median(CAST(customer_id AS DOUBLE)), count(customer_id) FROM d
  UNION ALL SELECT 'unit_count', median(unit_count), count(unit_count) FROM d
  UNION ALL SELECT 'order_total', median(order_total), count(order_total) FROM d
  UNION ALL SELECT 'legacy_ref', median(legacy_ref), count(legacy_ref) FROM d)
"""
COLUMN_MEDIANS_SQL = ("WITH d AS (SELECT DISTINCT * FROM order_exports) " + COLUMN_MEDIANS_SQL)

CONFLICTING_ORDER_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_exports),
g AS (
  SELECT order_id, count(*) AS versions,
    list_sort(list_filter([
      CASE WHEN count(DISTINCT coalesce(CAST(customer_id AS VARCHAR), '<null>')) > 1 THEN 'customer_id' END,
      CASE WHEN count(DISTINCT coalesce(order_date, '<null>')) > 1 THEN 'order_date' END,
      CASE WHEN count(DISTINCT coalesce(ship_city, '<null>')) > 1 THEN 'ship_city' END,
      CASE WHEN count(DISTINCT coalesce(ship_country, '<null>')) > 1 THEN 'ship_country' END,
      CASE WHEN count(DISTINCT coalesce(CAST(unit_count AS VARCHAR), '<null>')) > 1 THEN 'unit_count' END,
      CASE WHEN count(DISTINCT coalesce(CAST(order_total AS VARCHAR), '<null>')) > 1 THEN 'order_total' END,
      CASE WHEN count(DISTINCT coalesce(priority, '<null>')) > 1 THEN 'priority' END,
      CASE WHEN count(DISTINCT coalesce(coupon, '<null>')) > 1 THEN 'coupon' END,
      CASE WHEN count(DISTINCT coalesce(CAST(legacy_ref AS VARCHAR), '<null>')) > 1 THEN 'legacy_ref' END
    ], lambda x: x IS NOT NULL)) AS columns
  FROM d GROUP BY order_id)
SELECT order_id, CAST(versions AS BIGINT) AS versions, columns FROM g WHERE versions >= 2
"""

CLEAN_ORDER_EXPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_exports),
m AS (SELECT median(CAST(customer_id AS DOUBLE)) AS c, median(unit_count) AS u,
             median(order_total) AS t, median(legacy_ref) AS l FROM d)
SELECT order_id, coalesce(CAST(customer_id AS DOUBLE), m.c) AS customer_id,
       coalesce(order_date, 'Unknown') AS order_date, coalesce(ship_city, 'Unknown') AS ship_city,
       coalesce(ship_country, 'Unknown') AS ship_country, coalesce(unit_count, m.u) AS unit_count,
       coalesce(order_total, m.t) AS order_total, coalesce(priority, 'Unknown') AS priority,
       coalesce(coupon, 'Unknown') AS coupon, coalesce(legacy_ref, m.l) AS legacy_ref
FROM d, m
"""
