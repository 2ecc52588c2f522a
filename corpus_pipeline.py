"""Prepare a text corpus for language-model training, stage by stage.

Documents with failing quality rules go first, so that later stages neither
count nor compare them.  Lines that many documents share are dropped next;
what then remains of pages that differed only in such lines is found as near
duplicates.  Documents that repeat benchmark passages go, and the rest is
mixed to the wanted share of each source.

Null, empty and very short texts fail the quality rules and go with them.  A
missing language or source is a value like any other.  Repeated rows are near
duplicates of each other.  A document whose lines all stand in others as well
stays with an empty text.  An empty table gives an empty corpus.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.decontamination import find_leaks
from shopkeep.llm.line_dedup import drop_shared_lines
from shopkeep.llm.mixing import mix_sources
from shopkeep.llm.quality_rules import passes, rule_ledger
from shopkeep.llm.simhash import drop_near_duplicates
from shopkeep.llm.texts import word_count
from shopkeep.session import job_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail none of the quality rules."""
    return rule_ledger(docs).where(passes()).select(COLUMNS)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that others share; ``n_chars`` follows the text."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    found = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the mix takes, with how many copies of each."""
    sized = docs.withColumn("n_words", word_count(F.col("text")))
    return mix_sources(sized, "n_words").where("copies > 0").select(*COLUMNS, "n_words", "copies")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``; each stage's result is kept as Parquet."""
    folder = f"{job_dir(spark, 'corpus', data_dir)}/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
