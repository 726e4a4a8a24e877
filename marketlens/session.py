"""Session helpers: a tuned local session for tools and tests, and durable
materialisation that cuts lineage in the cluster's checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.marketlens.output.dir"
#: Lets Spark delete a query's shuffle files as soon as the query has ended.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "marketlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports rely on.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time; the session zone is pinned to UTC although every
    time computation works on zone-free timestamps.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Skip capturing the Python call site of every DataFrame call; it only
        # enriches error messages and costs about a millisecond per call when
        # reports are planned.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder, taken from the running context or from
    ``spark.checkpoint.dir``; None when neither names one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


_STORED: list[str] = []


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the cluster's checkpoint folder.

    Only a local session, whose executors share the driver's disk, may run
    without one; it gets a temporary folder of its own. On a cluster a missing
    folder is an error, as executors could not read each other's files.
    """
    folder = checkpoint_dir(spark)
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not re.match(r"local(\[|$)", master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every executor of {master} can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as a Parquet table of its own under
    :func:`scratch_root`, and return a DataFrame that reads it.

    Every call writes a new folder, so nothing of an earlier run is reused
    when the sources have changed, and a lost executor loses no stored rows.
    Shuffle files of the computation are deleted once the table is written.
    :func:`release_materialized` deletes the folders.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/marketlens-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP_CONF, "false")
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP_CONF, before)
    _STORED.append(path)
    return spark.read.schema(df.schema).parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    _STORED.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def discard(stored: DataFrame) -> None:
    """Delete one intermediate table, as returned by :func:`materialize`, that
    nothing will read again."""
    names = {file.rsplit("/", 2)[-2] for file in stored.inputFiles()}
    for path in [p for p in _STORED if p.rsplit("/", 1)[-1] in names]:
        _delete(stored.sparkSession, path)


def release_materialized(spark: SparkSession) -> int:
    """Delete the intermediate tables this process has written and return
    their number. Call it once results that read them are stored."""
    count = len(_STORED)
    for path in list(_STORED):
        _delete(spark, path)
    return count


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables: ``spark.marketlens.output.dir``
    when set, else the session's warehouse folder."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")
