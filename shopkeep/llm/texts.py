"""Small column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The six ASCII whitespace characters that separate words.
WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_RUN = r"[\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter alone."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; null and blank texts have none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITESPACE))
    return F.filter(F.split(bare, WHITESPACE_RUN), lambda word: word != "")


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def keep_columns(docs: DataFrame, added: list[str]) -> list[str]:
    """Input columns that survive when ``added`` replaces columns of the same name."""
    taken = {name.lower() for name in added}
    return [c for c in docs.columns if c.lower() not in taken]
