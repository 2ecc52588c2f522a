"""Stored results per key that grow with the files of a table.

Only new files are read.  Their rows are summarised per key and merged into
what is stored for those keys.  The store is dealt into buckets by key, and a
run reads and writes only the buckets that its keys fall into.

Each bucket has two sides.  A run writes to the side not in use, and ends with a
note of which side counts from now on.  So a run that stops anywhere leaves the
last result in force and the next run does its work again, and no more than one
older copy of a bucket is ever kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.session import cut_lineage, path_exists

#: Parts of a store that are rewritten by themselves; more of them suit a larger store.
BUCKETS = 64

ABOUT_FILE = ["path", "length", "modificationTime"]


def _versions(spark: SparkSession, state: str) -> tuple[int, list[int]]:
    """The number of the last version begun under ``state``, and those that were finished."""
    if not path_exists(spark, state):
        return 0, []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(state)
    entries = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    begun = sorted(int(entry.getPath().getName()[1:]) for entry in entries)
    return begun[-1] if begun else 0, [v for v in begun if path_exists(spark, f"{state}/v{v}/sides/_SUCCESS")]


def _in_force(sides: dict[int, int]) -> F.Column:
    """Rows on the side in use of the buckets given; Spark then lists and reads only those."""
    chosen = F.lit(False)
    for side in (0, 1):
        if buckets := [bucket for bucket, used in sides.items() if used == side]:
            chosen = chosen | ((F.col("side") == side) & F.col("bucket").isin(buckets))
    return chosen


def merge_new_files(spark: SparkSession, source: str, key: str, summarise: Callable[[DataFrame], DataFrame],
                    merge: Callable[[DataFrame], DataFrame], location: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge the files that the Parquet table ``source`` has gained into the store at ``location``.

    ``summarise`` turns raw rows into summaries with a column ``key``.
    ``merge`` takes stored and new summaries together and returns what is to be
    stored, in the same columns; it must treat each key by itself.  ``buckets``
    counts for a new store.  If a file seen before has changed or gone, the
    store is made afresh from all files.
    """
    rows = spark.read.parquet(source)
    state, place = f"{location}/state", f"{location}/rows"
    files = cut_lineage(spark.read.format("binaryFile").load(source).select(*ABOUT_FILE))
    last, finished = _versions(spark, state)
    sides, since = {}, last + 1
    if finished:
        noted = spark.read.parquet(f"{state}/v{finished[-1]}/sides").collect()
        sides, since, buckets = {r["bucket"]: r["side"] for r in noted if r["bucket"] >= 0}, noted[0]["since"], noted[0]["buckets"]
    known = [f"{state}/v{v}/files" for v in finished if v >= since]
    fresh, used = files, {}
    if known:
        seen = spark.read.parquet(*known)
        if seen.join(files, ABOUT_FILE, "left_anti").isEmpty():
            fresh, used = files.join(seen, ABOUT_FILE, "left_anti"), sides
        else:
            since = last + 1
    new_files = [r["path"] for r in fresh.select("path").collect()] if used else None
    if new_files != []:
        read = rows if new_files is None else spark.read.schema(rows.schema).parquet(*new_files)
        bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")
        summaries = cut_lineage(summarise(read).select("*", bucket))
        touched = [r["bucket"] for r in summaries.select("bucket").distinct().collect()]
        summaries = summaries.drop("bucket")
        if earlier := {b: used[b] for b in touched if b in used}:
            summaries = summaries.unionByName(_stored(spark, place, summaries).where(_in_force(earlier)).drop("side", "bucket"))
        turned = {b: 1 - sides.get(b, 1) for b in touched}
        side = F.element_at(F.create_map(*[F.lit(x) for pair in turned.items() for x in pair]), F.col("bucket")) if turned else F.lit(0)
        (merge(summaries).select("*", bucket).select("*", side.alias("side")).repartition("bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("side", "bucket").parquet(place))
        sides = used | turned
        fresh.write.parquet(f"{state}/v{last + 1}/files")
        # A line for no bucket keeps the settings of an empty store.
        spark.createDataFrame([(b, s, since, buckets) for b, s in [(-1, 0), *sides.items()]], "bucket int, side int, since int, buckets int") \
            .coalesce(1).write.parquet(f"{state}/v{last + 1}/sides")
    return _stored(spark, place, merge(summarise(rows))).where(_in_force(sides)).drop("side", "bucket")


def _stored(spark: SparkSession, place: str, like: DataFrame) -> DataFrame:
    """All that is stored at ``place``, whose rows have the columns of ``like``."""
    parts = [T.StructField(name, T.IntegerType()) for name in ("side", "bucket")]
    return spark.read.schema(T.StructType([*like.schema.fields, *parts])).parquet(place)
