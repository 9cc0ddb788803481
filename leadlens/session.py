"""Session defaults and the shared work folder.

Jobs that store tables or cut lineage write under the folder the cluster names
in ``spark.checkpoint.dir``. A session without that setting (a laptop, a test)
uses a folder below its warehouse (``spark.sql.warehouse.dir``), which is shared too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock, adaptive execution with skew-join
# splitting and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the defaults above; ``conf`` overrides or adds settings."""
    builder = SparkSession.builder.master(master).appName("leadlens")
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; without one, a folder in the warehouse."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    spark.sparkContext.setCheckpointDir(configured)
    return (spark.sparkContext.getCheckpointDir() or configured).rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run of one job.

    What is written there is deleted when the application ends.
    """
    root = f"{shared_dir(spark)}/{spark.sparkContext.applicationId}"
    files, at = _files(spark, root)
    if files.mkdirs(at):
        files.deleteOnExit(at)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under the shared folder and read it back.

    This cuts the lineage like a checkpoint, but the data is computed once, stored
    columnar, and later scans get column pruning, filter pushdown and a free row count.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    _made.add(path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored._work_path = path
    return stored


def discard(stored: DataFrame) -> None:
    """Delete what :func:`materialize` wrote for ``stored`` once nothing reads it any more."""
    path = getattr(stored, "_work_path", None)
    if path in _made:
        files, at = _files(stored.sparkSession, path)
        files.delete(at, True)
        _made.discard(path)


#: Work folders that this process made and has not deleted yet.
_made: set[str] = set()


def _files(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at
