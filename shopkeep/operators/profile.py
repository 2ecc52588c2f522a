"""Row deduplication, null profiles, medians and gap filling.

All statistics are computed in single aggregate passes over the data; only
one-row results (counts, medians) reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.functions.text import normalize_name
from shopkeep.operators.ranks import exact_medians

log = logging.getLogger("shopkeep.cleaning")

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)

UNKNOWN = "Unknown"


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case each top-level name and turn each space into ``_``.

    Names are not trimmed.  Two names that become equal are refused, since
    the result could not tell them apart.
    """
    names = [normalize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {df.columns}")
    return df.toDF(*names)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column (nulls equal).

    Rows are shuffled before they are compared.  A task that compared the rows
    it scans would hold nearly all of them, since few rows are repeats, and
    would need memory by the size of the files.
    """
    # Grouping rewrites fractions (-0.0 equals 0.0), so a shuffle by them would be followed by another.
    keys = [F.col(f"`{f.name}`") for f in df.schema if not _has_fractions(f.dataType)]
    return (df.repartition(*keys) if keys else df).dropDuplicates()


def _has_fractions(dtype: T.DataType) -> bool:
    return any(kind in dtype.simpleString() for kind in ("float", "double"))


def duplicate_counts(df: DataFrame) -> DataFrame:
    """``rows``, ``distinct_rows`` and ``duplicates`` in one shuffle."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return grouped.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicates"))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def null_counts(df: DataFrame) -> DataFrame:
    """Long table ``(column, missing, rows)`` from one aggregate pass."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("missing"))
             for i, c in enumerate(df.columns)]
    return one.select(F.inline(F.array(*pairs)), "rows")


def null_profile(df: DataFrame) -> DataFrame:
    """Columns with at least one null: ``column, missing, share``."""
    counts = null_counts(df)
    return (counts.where(F.col("missing") > 0)
            .select("column", F.col("missing").cast("bigint").alias("missing"),
                    (F.col("missing") / F.col("rows")).alias("share")))


def numeric_long(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Unpivot numeric columns to ``(column, value DOUBLE)``."""
    numeric = columns if columns is not None else [
        f.name for f in df.schema.fields if is_numeric(f.dataType)]
    if not numeric:
        return df.sparkSession.createDataFrame([], "column string, value double")
    cols = [F.col(f"`{c}`").cast("double") for c in numeric]
    return df.select(*[c.alias(n) for c, n in zip(cols, numeric)]).unpivot(
        [], numeric, "column", "value")


def column_medians(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact median and non-null count of each numeric column.

    A column without values has a null median and a count of 0.
    """
    numeric = columns if columns is not None else [
        f.name for f in df.schema.fields if is_numeric(f.dataType)]
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in numeric], "column string")
    found = exact_medians(numeric_long(df, numeric), "value", ["column"], few_groups=True)
    return (names.join(found, on="column", how="left")
            .select("column", "median", F.coalesce("values", F.lit(0)).cast("bigint").alias("values")))


def approx_column_medians(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median of each numeric column from a quantile sketch (rank error
    at most 1/accuracy of the count), plus the exact count of values."""
    numeric = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in numeric], "column string")
    found = (numeric_long(df, numeric).where(F.col("value").isNotNull())
             .groupBy("column")
             .agg(F.percentile_approx("value", 0.5, accuracy).alias("median"),
                  F.count(F.lit(1)).alias("values")))
    return (names.join(found, on="column", how="left")
            .select("column", "median", F.coalesce("values", F.lit(0)).cast("bigint").alias("values")))


def fill_gaps(df: DataFrame, string_fill: str | None = UNKNOWN,
              exclude: tuple[str, ...] = ()) -> DataFrame:
    """Fill numeric gaps with the column's exact median and text gaps with
    ``string_fill``.

    Only columns that hold a null are touched; filled numeric columns become
    DOUBLE (a median of 1.5 must not be truncated) and a column without any
    value stays null.  Columns without gaps keep their values and type.
    Rows made equal by filling are kept.
    """
    counts = {r["column"]: r["missing"] for r in null_counts(df).collect()}
    gapped = [c for c in df.columns if counts.get(c, 0) > 0 and c not in exclude]
    for c in gapped:
        log.info("column %s has %d missing values", c, counts[c])
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    numeric = [c for c in gapped if is_numeric(types[c])]
    medians = {}
    if numeric:
        medians = {r["column"]: r["median"] for r in column_medians(df, numeric).collect()}
    cols = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        if c in numeric:
            col = F.coalesce(col.cast("double"), F.lit(medians.get(c)).cast("double"))
        elif c in gapped and isinstance(types[c], T.StringType) and string_fill is not None:
            col = F.coalesce(col, F.lit(string_fill))
        cols.append(col.alias(c))
    return df.select(*cols)


def clean_table(df: DataFrame, string_fill: str | None = UNKNOWN,
                exclude: tuple[str, ...] = ()) -> DataFrame:
    """Normalise names, drop exact repeats, then fill gaps.

    The deduplicated rows are checkpointed once, because the null profile,
    the medians and the fill each read them.
    """
    from shopkeep.session import cut_lineage
    named = normalize_columns(df)
    distinct = cut_lineage(drop_duplicate_rows(named))
    return fill_gaps(distinct, string_fill=string_fill, exclude=exclude)
