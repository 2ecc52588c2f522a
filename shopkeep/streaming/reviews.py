"""Ingesting review files as they land, each exactly once.

Each new row of the review-file table is a landed file.  The stream applies
the same parsing, rejection, cleaning and scoring as the batch review job
(``plans.reviews``) -- all of it works row by row within a file, so it needs
no streaming state.  The checkpoint records which input files were
processed; every micro-batch replaces its own output folder, so a replay
after a stop writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.plans.reviews import REVIEW_COLUMNS, parse_reviews, review_rows_of
from shopkeep.session import job_dir, path_exists
from shopkeep.sources.tables import table_path
from shopkeep.streaming.invoices import _replace_batch, run_to_end, table_stream

ROW_SCHEMA = ("file_name string, position int, review_id bigint, stock_code string, "
              "customer_id bigint, rating string, created_at string, helpful_votes bigint, "
              "text string, sentiment_score double")


def streaming_review_ingest(spark: SparkSession, data_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Cleaned review rows of every file that has landed, each file once."""
    base = job_dir(spark, "streaming_review_ingest", table_path(data_dir, "review_files"))
    files = table_stream(spark, data_dir, "review_files", "file_name string, content string",
                         files_per_batch)
    parsed = parse_reviews(files)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _replace_batch(review_rows_of(batch).select(*REVIEW_COLUMNS), f"{base}/rows", batch_id)
        _replace_batch(batch.where(F.col("reason").isNotNull()).select("file_name", "reason"),
                       f"{base}/rejected", batch_id)
        batch.unpersist()

    run_to_end(parsed.writeStream.foreachBatch(write)
               .option("checkpointLocation", f"{base}/checkpoint")
               .trigger(availableNow=True).start())
    if not path_exists(spark, f"{base}/rows"):
        return spark.createDataFrame([], ROW_SCHEMA)
    return spark.read.schema(ROW_SCHEMA).parquet(f"{base}/rows").select(*REVIEW_COLUMNS)
