"""Landed CSV files of one kind merged into one typed table."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.plans.landing_csv import csv_files
from shopkeep.session import cut_lineage, job_dir
from shopkeep.sinks.publish import stored_by
from shopkeep.sources.csv_text import VALUE_COUNTS, held_by_double, inferred_type, missing_to_null, parse_files, value_counts
from shopkeep.sources.tables import table_path


def merge_csv_frame(files: DataFrame, out: str) -> DataFrame:
    """Merge the accepted files of ``files`` (``file_name, content``) that have the same column names.

    The order of columns does not matter, and records that are equal as text
    count once.  Each dataset is stored under ``out`` as typed Parquet;
    columns of whole numbers stay whole there even if some are missing, and
    columns with a number that a DOUBLE would round are kept as text.
    Returns one row per dataset and column.
    """
    accepted = parse_files(files).where(F.col("status") == "published").withColumn("columns", F.array_sort("names"))
    accepted = accepted.withColumn("dataset", F.array_join("columns", ","))
    places = F.transform("columns", lambda c: F.array_position("names", c).cast("int"))
    records = cut_lineage(accepted.select("dataset", places.alias("places"), F.explode("rows").alias("record")).select(
        "dataset", F.transform("places", lambda p: missing_to_null(F.element_at("record", p))).alias("cells")).distinct())
    kinds = accepted.groupBy("dataset").agg(F.first("columns").alias("columns"), F.count(F.lit(1)).alias("files"))
    counts = (records.select("dataset", F.posexplode("cells").alias("place", "value"))
              .groupBy("dataset", "place").agg(*value_counts(F.col("value")), F.count_if(~held_by_double(F.col("value"))).alias("inexact")))
    columns = cut_lineage(kinds.select("dataset", "files", F.posexplode("columns").alias("place", "column"))
                          .join(counts, ["dataset", "place"], "left").fillna(0, [*VALUE_COUNTS, "inexact"])
                          .withColumn("type", inferred_type()))
    whole = (F.col("type") == "DOUBLE") & (F.col("present") > 0) & (F.col("ints") == F.col("present"))
    stored_as = (F.when(whole, F.lit("BIGINT")).when((F.col("type") == "DOUBLE") & (F.col("inexact") > 0), F.lit("STRING"))
                 .otherwise(F.col("type")))
    tables = columns.groupBy("dataset").agg(
        F.array_sort(F.collect_list(F.struct("place", "column", stored_as.alias("type")))).alias("columns")).collect()

    with stored_by(records.withColumn("k", F.sha2("dataset", 256)), "k", out) as parts:
        def store(table) -> None:
            key = hashlib.sha256(table["dataset"].encode()).hexdigest()
            cells = [F.col("cells")[c["place"]].try_cast(c["type"]).alias(c["column"]) for c in table["columns"]]
            parts.where(F.col("k") == key).select(*cells).write.mode("overwrite").parquet(f"{out}/dataset={key[:16]}")

        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(store, tables))
    return columns.select("dataset", "column", "type", F.col("missing").cast("bigint"), "files",
                          (F.col("missing") + F.col("present")).alias("rows"))


def merge_csv_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the landed CSV files that share their columns, one typed table per kind of file."""
    out = out_dir or job_dir(spark, "merge_csv_tables", table_path(data_dir, "csv_files"))
    return merge_csv_frame(csv_files(spark, data_dir), out)
