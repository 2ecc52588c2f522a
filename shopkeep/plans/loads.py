"""Table loads: a typed measure table, a document table and raw copies.

* The measure table has a key, a name of at most 100 characters and an
  exact decimal value.  Rows that would break a rule are listed before the
  load (``constraint_violations``) and quarantined by it
  (``load_measure_table``); new rows can be given fresh serial keys that
  continue from the largest stored key (``assign_serial_ids``).
* The document table stores each valid JSON metadata document whole in a
  VARIANT column; ``metadata_key_profile`` describes which key paths occur.
* ``raw_load`` replaces two raw tables with the delivered rows unchanged,
  and ``list_schema_tables`` lists the tables of the schema it loads into.

Tables are Parquet tables registered in the session catalog; their files
live under the job folder (``session.job_dir``) or a given location.  A table that is not given a name is
named after its location, so each delivery has tables of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.functions.text import strip_whitespace
from shopkeep.operators.serials import assign_serials
from shopkeep.session import cut_lineage, job_dir, path_exists, ship_library, spread
from shopkeep.sinks.tables import check_table_name, name_at
from shopkeep.sources.json_docs import inspect_metadata_documents, profile_metadata_documents
from shopkeep.sources.tables import read_table, table_path

NAME_LIMIT = 100
#: Different ids up to which a load goes to every task that reads the stored ones (16 MB).
SMALL_LOAD = 1_000_000
VALUE_TYPE = "decimal(38,18)"
# A plain decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent; no grouping commas or spaces.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def measure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measure_rows")


def _magnitude(value: Column) -> Column:
    """The power of ten just above a plain decimal, from its text alone; null for zero.

    An exponent may ask for a number with a billion digits, so it is read
    before any such number is built.
    """
    whole = F.regexp_extract(value, r"^[+-]?0*([0-9]*)", 1)
    zeros = F.regexp_extract(value, r"^[+-]?0*\.(0*)", 1)
    exponent = F.regexp_extract(value, r"[eE]([+-]?)0*([0-9]*)\z", 2)
    size = F.when(F.char_length(exponent) > 15, F.lit(10**15)).otherwise(F.coalesce(exponent.try_cast("bigint"), F.lit(0)))
    shift = F.when(value.rlike(r"[eE]-"), -size).otherwise(size)
    digits = F.when(whole != "", F.char_length(whole)).otherwise(-F.char_length(zeros))
    return F.when(value.rlike(r"^[^eE]*[1-9]"), digits + shift)


def exact_value(value: Column) -> Column:
    """The value as DECIMAL(38,18), rounded half away from zero; null when
    the text is not a plain decimal or needs more than 20 integer digits."""
    size = _magnitude(value)
    return F.when(value.rlike(DECIMAL_TEXT), F.when(size.isNull() | (size < -18), F.lit(0).cast(VALUE_TYPE))
                  .when(size <= 20, value.try_cast(VALUE_TYPE)))


def bad_value(value: Column) -> Column:
    return (value != "") & exact_value(value).isNull()


def ids_in_use(rows: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """The different ids of ``rows`` that ``stored_ids`` has too.

    The stored table is read only between the smallest and the largest new id,
    which its file statistics narrow down: fresh serial ids read next to
    nothing.  Unless the load is large, the stored rows are not shuffled.
    """
    new = cut_lineage(rows.where(F.col("id").isNotNull()).select("id").distinct())
    found = new.agg(F.count("id").alias("ids"), F.min("id").alias("low"), F.max("id").alias("high")).first()
    near = stored_ids.select("id").where(F.col("id").between(F.lit(found["low"]), F.lit(found["high"])))
    return near.join(F.broadcast(new) if found["ids"] <= SMALL_LOAD else new, "id", "left_semi").distinct()


def rule_checks(rows: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """Distinct rows with their copy count and one flag per rule."""
    distinct = rows.groupBy("id", "name", "value").agg(F.count(F.lit(1)).alias("copies"))
    per_id = distinct.groupBy(F.col("id").alias("_id")).agg(F.count(F.lit(1)).alias("_rows_with_id"))
    checked = (distinct.join(per_id, distinct["id"].eqNullSafe(per_id["_id"]), "left")
               .drop("_id"))
    if stored_ids is not None:
        known = ids_in_use(rows, stored_ids).select(F.col("id").alias("_sid"), F.lit(True).alias("_stored"))
        checked = checked.join(known, checked["id"] == known["_sid"], "left").drop("_sid")
    else:
        checked = checked.withColumn("_stored", F.lit(False))
    return checked.select(
        "id", "name", "value", "copies",
        F.col("id").isNull().alias("null_id"),
        (F.col("_rows_with_id") >= 2).alias("repeated_id"),
        F.coalesce(F.col("_stored"), F.lit(False)).alias("stored_id"),
        F.coalesce(F.char_length("name") > NAME_LIMIT, F.lit(False)).alias("long_name"),
        F.coalesce(bad_value(F.col("value")), F.lit(False)).alias("bad_value"))


RULES = ("null_id", "repeated_id", "stored_id", "long_name", "bad_value")


def violations_of(rows: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct raw row and rule it breaks."""
    checked = rule_checks(rows, stored_ids)
    broken = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return checked.select("id", "name", "value", F.explode(broken).alias("rule"),
                          F.col("copies").cast("bigint"))


def constraint_violations(spark: SparkSession, data_dir: str,
                          stored_ids: DataFrame | None = None) -> DataFrame:
    """Raw measure rows that would break the key, length or number rules."""
    return violations_of(measure_rows(spark, data_dir), stored_ids)


def _create_table(spark: SparkSession, name: str, columns: str, location: str) -> None:
    """Create the declared table unless it exists; loads then overwrite its
    rows with ``insertInto``, so an existing table is never dropped."""
    check_table_name(name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")


def load_measure_table(spark: SparkSession, data_dir: str, table: str | None = None,
                       location: str | None = None) -> DataFrame:
    """Load accepted measure rows into the typed table; quarantine the rest.

    Exact repeats count once.  The typed table declares ``name VARCHAR(100)``
    so Spark itself refuses an over-long name on insert.
    """
    base = location or job_dir(spark, "load_measure_table", table_path(data_dir, "measure_rows"))
    table = table or name_at("measures", base)
    checked = cut_lineage(rule_checks(measure_rows(spark, data_dir)))
    rules = [r for r in RULES if r != "stored_id"]
    rejected = F.array(*[F.when(F.col(r), F.lit(r)) for r in rules])
    reasons = F.filter(rejected, lambda x: x.isNotNull())
    flagged = checked.withColumn("reasons", reasons)
    accepted = flagged.where(F.size("reasons") == 0).select(
        "id", "name", F.when(F.col("value") != "", exact_value(F.col("value"))).alias("value"))
    _create_table(spark, table, f"id BIGINT, name VARCHAR({NAME_LIMIT}), value DECIMAL(38,18)",
                  f"{base}/{table}")
    accepted.write.insertInto(table, overwrite=True)
    quarantine = flagged.where(F.size("reasons") > 0).select(
        "id", "name", "value", "copies", F.array_join("reasons", ",").alias("reason"))
    quarantine.write.mode("overwrite").parquet(f"{base}/{table}_quarantine")
    return spark.table(table).select("id", "name", F.col("value").cast(VALUE_TYPE).alias("value"))


# ---------------------------------------------------------------- serial keys

def assign_serial_ids(spark: SparkSession, data_dir: str, start: int | None = None,
                      location: str | None = None) -> DataFrame:
    """Append the raw rows to the stored table with fresh serial keys.

    ``start`` defaults to the largest key already stored (0 for a new
    table).  Returns the rows this run appended.
    """
    target = location or job_dir(spark, "assign_serial_ids",
                                 table_path(data_dir, "measure_rows")) + "/serial_table"
    if start is None:
        start = 0
        if path_exists(spark, target):
            stored_max = spark.read.parquet(target).agg(F.max("serial_id")).first()[0]
            start = int(stored_max or 0)
    rows = measure_rows(spark, data_dir).select("name", "value")
    numbered = cut_lineage(assign_serials(rows, start).select("serial_id", "name", "value"))
    numbered.write.mode("append").parquet(target)
    return numbered


# ---------------------------------------------------------------- documents

def metadata_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metadata_docs")


def inspected_metadata(spark: SparkSession, data_dir: str, inspect=inspect_metadata_documents) -> DataFrame:
    """Every document with its strict-JSON inspection, checkpointed."""
    ship_library(spark)
    docs = spread(metadata_docs(spark, data_dir))
    return cut_lineage(docs.select("doc_id", "metadata",
                                   inspect(F.col("metadata")).alias("m")))


def load_metadata_documents(spark: SparkSession, data_dir: str, table: str | None = None,
                            location: str | None = None) -> DataFrame:
    """Store valid documents whole in a VARIANT column; quarantine the rest.

    The text as delivered is kept beside it, since a VARIANT holds numbers
    only as precisely as Spark can.
    """
    base = location or job_dir(spark, "load_metadata_documents", table_path(data_dir, "metadata_docs"))
    table = table or name_at("metadata_documents", base)
    docs = inspected_metadata(spark, data_dir)
    valid = docs.where(F.col("m.valid"))
    # try_parse_json: a valid document whose number Spark cannot hold (such
    # as 1e400) is stored as null rather than failing the load.
    stored = valid.select("doc_id", F.try_parse_json(strip_whitespace(F.col("metadata"))).alias("metadata"),
                          F.col("metadata").alias("original"))
    _create_table(spark, table, "doc_id BIGINT, metadata VARIANT, original STRING", f"{base}/{table}")
    stored.write.insertInto(table, overwrite=True)
    (docs.where(~F.col("m.valid")).select("doc_id", "metadata")
     .write.mode("overwrite").parquet(f"{base}/{table}_quarantine"))
    return valid.select("doc_id", F.col("m.json_type").alias("json_type"),
                        F.col("m.keys").alias("keys"), F.col("m.source").alias("source"))


def metadata_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key paths and value types of the valid object documents, with the
    number of documents in which each occurs."""
    docs = inspected_metadata(spark, data_dir, profile_metadata_documents).where(
        F.col("m.valid") & (F.col("m.json_type") == "object"))
    paths = docs.select("doc_id", F.explode("m.paths").alias("p"))
    return (paths.groupBy(F.col("p.path").alias("path"), F.col("p.type").alias("type"))
            .agg(F.count_distinct("doc_id").alias("documents")))


# ---------------------------------------------------------------- raw copies

RAW_SCHEMA = "shopkeep_raw"


def raw_load(spark: SparkSession, data_dir: str, schema: str = RAW_SCHEMA,
             location: str | None = None) -> DataFrame:
    """Replace ``raw_measures`` and ``raw_metadata`` with the delivered rows,
    unchanged, and report the rows each table holds."""
    base = location or job_dir(spark, "raw_load", data_dir)
    check_table_name(schema)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{base}/{schema}'")
    loads = [("raw_measures", measure_rows(spark, data_dir)),
             ("raw_metadata", metadata_docs(spark, data_dir))]
    for name, df in loads:
        (df.write.mode("overwrite").format("parquet")
         .option("path", f"{base}/{schema}/{name}").saveAsTable(f"{schema}.{name}"))
    counts = [spark.table(f"{schema}.{name}").select(F.lit(name).alias("table_name"),
                                                     F.count(F.lit(1)).alias("row_count"))
              .groupBy("table_name").agg(F.sum("row_count").cast("bigint").alias("row_count"))
              for name, _ in loads]
    result = counts[0].unionByName(counts[1])
    return result


def list_schema_tables(spark: SparkSession, data_dir: str, schema: str = RAW_SCHEMA) -> DataFrame:
    """Tables present in one schema of the catalog; none when there is no such schema."""
    if not spark.catalog.databaseExists(check_table_name(schema)):
        return spark.createDataFrame([], "schema string, table_name string")
    return spark.sql(f"SHOW TABLES IN {schema}").select(
        F.col("namespace").alias("schema"), F.col("tableName").alias("table_name"))


# ------------------------------------------------ reference SQL (DuckDB)

CONSTRAINT_VIOLATIONS_SQL = r"""
WITH d AS (SELECT id, name, value, count(*) AS copies FROM measure_rows GROUP BY ALL),
k AS (SELECT id, count(*) AS n FROM d GROUP BY id),
c AS (
  SELECT d.*, k.n,
    coalesce(value <> '' AND NOT (regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND TRY_CAST(value AS DECIMAL(38,18)) IS NOT NULL), false) AS bad_value
  FROM d JOIN k ON d.id IS NOT DISTINCT FROM k.id)
SELECT id, name, value, rule, CAST(copies AS BIGINT) AS copies FROM (
  SELECT *, 'null_id' AS rule FROM c WHERE id IS NULL
  UNION ALL SELECT *, 'repeated_id' FROM c WHERE n >= 2
  UNION ALL SELECT *, 'long_name' FROM c WHERE length(name) > 100
  UNION ALL SELECT *, 'bad_value' FROM c WHERE bad_value)
"""

LOAD_MEASURE_TABLE_SQL = r"""
WITH d AS (SELECT DISTINCT id, name, value FROM measure_rows),
k AS (SELECT id, count(*) AS n FROM d GROUP BY id)
SELECT d.id, d.name,
       CASE WHEN d.value <> '' THEN TRY_CAST(d.value AS DECIMAL(38,18)) END AS value
FROM d JOIN k ON d.id IS NOT DISTINCT FROM k.id
WHERE d.id IS NOT NULL AND k.n < 2 AND coalesce(length(d.name) <= 100, true)
  AND (d.value IS NULL OR d.value = ''
       OR (regexp_full_match(d.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND TRY_CAST(d.value AS DECIMAL(38,18)) IS NOT NULL))
"""
