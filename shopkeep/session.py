"""Session construction and the shared work folder.

Jobs that write tables, checkpoints or streaming state put them under one
shared root.  On a cluster that root is the folder named by
``spark.checkpoint.dir`` (a shared filesystem such as HDFS or an object store),
read from the session.  When the session names none, as in local runs, the
root falls back to a folder under the warehouse directory, and the
SparkContext's checkpoint folder is set only if it has none.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "shopkeep",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session configured for these jobs.

    Adaptive execution stays on so shuffle partitions are coalesced and
    skewed joins split at run time; the UI is off for batch use; the session
    clock is UTC so no job depends on the host zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # Checkpoints go when nothing refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


WORK_DIR_CONF = "spark.shopkeep.workDir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables, checkpoints and state.

    In order: the session setting ``spark.shopkeep.workDir`` (a runtime
    setting, so one session can point jobs elsewhere), the cluster's
    ``spark.checkpoint.dir``, else the folder ``_shopkeep`` under the
    session's warehouse directory, which is shared storage on a cluster.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shopkeep"
        if root.startswith("file:") and not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError(f"a cluster cannot share {root}; name a shared folder in {CHECKPOINT_CONF}")
    _ensure_rdd_checkpoint_dir(spark, root)
    return root.rstrip("/")


def _ensure_rdd_checkpoint_dir(spark: SparkSession, root: str) -> None:
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")


def job_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """Folder for one job's durable outputs, keyed by its inputs.

    The key is a short digest of the input locations, so running the same job
    on two data folders never mixes their tables or streaming checkpoints.
    """
    digest = hashlib.sha1("|".join(keys).encode()).hexdigest()[:12] if keys else "default"
    return f"{work_root(spark)}/{job}/{digest}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query made in the block as soon as it has run.

    Otherwise they stay until the driver happens to collect garbage, so a job
    of many steps would need disk for the shuffles of all of them at once.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    A reliable checkpoint survives the loss of executors, unlike a local
    checkpoint or a cache, and fixes the row-to-partition layout for jobs that
    number rows in two passes.  What was shuffled for it is removed.
    """
    work_root(df.sparkSession)
    with brief_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a query of its own takes the setting


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side existence checks."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop filesystem."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))
    except Exception:
        return os.path.exists(local_path(path))


_SHIPPED: set[str] = set()


def _package_archive() -> bytes:
    """This package's source files as zip bytes, built in memory."""
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(package_dir)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Jobs that run Python inside tasks (``mapInPandas``, pandas UDFs) pickle
    functions of this package by reference, so workers must import it.  The
    package is zipped in memory, written once into the shared work folder
    (named by its content digest) and added with ``addPyFile``, which
    distributes it to every executor, including ones started later.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    data = _package_archive()
    digest = hashlib.sha1(data).hexdigest()[:16]
    target = f"{work_root(spark)}/lib/shopkeep-{digest}.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        out = fs.create(hpath, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Documents stored one per row (landed files) are parsed by Python
    workers, and a small table written as one row group scans as a single
    task; redistributing such input before the parse uses every core.
    Large inputs already scan in many partitions and pass through unchanged.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if current < cores else df
