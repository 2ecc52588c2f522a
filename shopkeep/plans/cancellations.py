"""Matching cancellations to the purchases they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.functions.dates import invoice_time
from shopkeep.functions.money import is_cancellation
from shopkeep.session import cut_lineage, job_dir
from shopkeep.sources.tables import invoice_lines, table_path


def matched_events(lines: DataFrame) -> DataFrame:
    """Purchases with what was returned, and cancellations with what found no purchase.

    Lines are summed per customer, invoice and code first.  Read in order of
    time, a customer's purchases of a code pile up and each cancellation takes
    from the top.  So a purchase keeps what the pile never sinks below again,
    and a cancellation is unmatched as far as the sum of all quantities
    reaches a new low under zero.  Both are running minima, one forwards and
    one backwards.
    """
    cancels = F.coalesce(is_cancellation(), F.lit(False))
    counts = F.when(cancels, F.col("Quantity") < 0).otherwise(F.col("Quantity") > 0)
    events = (lines.where(F.col("CustomerID").isNotNull() & counts)
              .groupBy("CustomerID", "StockCode", "InvoiceNo", cancels.alias("cancels"))
              .agg(F.sum("Quantity").alias("change"), F.min(invoice_time()).alias("at"))
              .where(F.col("at").isNotNull()))
    keys, order = ["CustomerID", "StockCode"], ["at", "cancels", "InvoiceNo"]
    onwards = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backwards = (Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    piled = (events.withColumn("total", F.sum("change").over(onwards))
             .withColumn("low", F.least(F.min("total").over(onwards), F.lit(0)))
             .withColumn("low_before", F.lag("low", 1, 0).over(Window.partitionBy(*keys).orderBy(*order)))
             .withColumn("height", F.col("total") - F.col("low"))
             .withColumn("stays", F.min("height").over(backwards)))
    kept = F.greatest(F.col("stays") - (F.col("height") - F.col("change")), F.lit(0))
    return piled.select("CustomerID", "InvoiceNo", "StockCode", "cancels", "change",
                        F.when(~F.col("cancels"), F.col("change") - kept).alias("returned"),
                        F.when(F.col("cancels"), F.col("low_before") - F.col("low")).alias("unmatched"))


def match_cancellations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per purchase of a code on an invoice: quantity bought and quantity returned later.

    Cancelled quantities without a purchase are stored under ``unmatched``.
    """
    out = out_dir or job_dir(spark, "match_cancellations", table_path(data_dir, "invoice_lines"))
    events = cut_lineage(matched_events(invoice_lines(spark, data_dir)))
    (events.where("unmatched > 0").select("CustomerID", "InvoiceNo", "StockCode", "unmatched")
     .write.mode("overwrite").parquet(f"{out}/unmatched"))
    return events.where(~F.col("cancels")).select(
        "CustomerID", "InvoiceNo", "StockCode", F.col("change").alias("bought"), "returned")
