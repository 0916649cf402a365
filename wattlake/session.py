"""Session settings the operators rely on.

All timestamps are UTC instants, and every day, week, month and hour bucket
is a UTC bucket, so the session time zone must be UTC.  Adaptive query
execution re-plans joins (broadcast when a side turns out small), coalesces
small shuffle partitions and splits skewed join partitions at run time.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Runtime settings every query relies on: UTC buckets, and no constraint
# propagation, whose cost grows quickly with the number of derived columns
# in the wide feature plans.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.constraintPropagation.enabled": "false",
}

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "wattlake",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution.

    On a cluster pass the cluster's master and a partition count sized so
    that one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {**RUNTIME_SETTINGS, **SCALE_SETTINGS,
                "spark.sql.shuffle.partitions": str(shuffle_partitions),
                "spark.ui.enabled": "false",
                "spark.ui.showConsoleProgress": "false",
                "spark.driver.memory": "8g"}
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Apply the runtime settings: UTC time zone, no constraint propagation."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local session without one gets a fresh folder of its own; on a
    cluster the folder must be configured, since executors need shared
    storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="wattlake-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back.

    Used where one intermediate feeds several branches that must see the
    same rows in the same partitions, and to cut long lineages.  The files
    live on shared storage, so a lost executor does not force recomputing
    them.
    """
    checkpoint_root(df.sparkSession)
    # Persisted first, so writing the checkpoint does not compute ``df`` a second time.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = kept.checkpoint(eager=True)
    kept.unpersist()
    return written


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as compressed Parquet to the checkpoint folder and read it back.

    Later steps read only the columns that they need, and Spark knows the size of the
    table: a small one, such as figures of groups, is broadcast to the rows that it is joined to.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any storage that Spark reads."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``, on any storage that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def files_state(df: DataFrame) -> str | None:
    """Digest of the names, sizes and times of the files that ``df`` reads; None if it reads none."""
    sc = df.sparkSession.sparkContext
    paths = [sc._jvm.org.apache.hadoop.fs.Path(name) for name in sorted(df.inputFiles())]
    found = [path.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(path) for path in paths]
    state = "\n".join(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in found)
    return hashlib.sha1(state.encode()).hexdigest()[:16] if found else None


def work_root(spark: SparkSession) -> str:
    """Folder for durable job state: model store, manifests, stream checkpoints.

    ``wattlake.work.dir`` names it; otherwise it lies in the folder that
    ``spark.checkpoint.dir`` names, so later sessions with the same settings
    find it.  Only a local session with neither starts afresh each time.
    """
    configured = spark.conf.get("wattlake.work.dir", None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return shared.rstrip("/") + "/wattlake-work"
