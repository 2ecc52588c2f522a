"""Reading the delivered Parquet tables.

Each table lives at ``<data_dir>/<name>.parquet``.  Readers return lazy
DataFrames, so column pruning and filter push-down reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity",
                   "InvoiceDate", "UnitPrice", "CustomerID", "Country")

INVOICE_SCHEMA = ("InvoiceNo STRING, StockCode STRING, Description STRING, Quantity BIGINT, "
                  "InvoiceDate STRING, UnitPrice DOUBLE, CustomerID BIGINT, Country STRING")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one delivered table."""
    return spark.read.parquet(table_path(data_dir, name))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines bound to their eight columns and types, by name."""
    df = read_table(spark, data_dir, "invoice_lines")
    return bind_invoice_columns(df)


def bind_invoice_columns(df: DataFrame) -> DataFrame:
    """Select the eight invoice columns by name and give them their types.

    Text columns stay text, ``Quantity`` and ``CustomerID`` become BIGINT and
    ``UnitPrice`` DOUBLE; values that cannot be read become null.
    """
    from pyspark.sql import functions as F
    types = dict(part.strip().split(" ") for part in INVOICE_SCHEMA.split(","))
    cols = []
    for name in INVOICE_COLUMNS:
        target = types[name].lower()
        current = dict(df.dtypes)[name]
        c = F.col(name)
        if current != target:
            c = F.expr(f"try_cast(`{name}` AS {types[name]})")
        cols.append(c.alias(name))
    return df.select(*cols)
