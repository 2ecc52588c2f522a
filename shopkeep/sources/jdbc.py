"""Relational databases over JDBC.

``read_query`` reads a query's result split across tasks by a numeric
column (each task reads one range of it, with one connection per task);
``list_tables`` lists the tables of one schema from the standard
``information_schema``; ``write_table`` appends or replaces a table by
column name with batched inserts.  Credentials and locations are arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopkeep.sinks.tables import check_table_name


def read_query(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None, partitions: int = 1,
               properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """The result of ``query`` as a DataFrame.

    With ``partition_column`` and bounds, the range is split into
    ``partitions`` strides read in parallel; rows outside the bounds still
    land in the first or last stride.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", query).load()
    return (reader.option("dbtable", f"({query}) AS q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", lower).option("upperBound", upper)
            .option("numPartitions", partitions).load())


def list_tables(spark: SparkSession, url: str, schema: str,
                properties: dict[str, str] | None = None) -> DataFrame:
    """Names of the tables in ``schema``."""
    check_table_name(schema)
    query = ("SELECT table_name FROM information_schema.tables "
             f"WHERE table_schema = '{schema}'")
    return read_query(spark, url, query, properties=properties)


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append to or replace ``table``; Spark commits once per partition."""
    check_table_name(table.split(".")[-1])
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
