"""Session defaults and the shared work folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "shiftlens", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Stream state then spills to disk instead of filling the executors' memory.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a local session
    without the setting gets a fresh folder of its own, which is then also registered as the
    checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="shiftlens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    return f"{work_root(spark)}/shiftlens/{job}/{uuid.uuid4().hex}"


def small_table(df: DataFrame) -> DataFrame:
    """Collect fitted state with one row per feature and return it as a local relation.

    The local relation has a known, small size, so joins against it are broadcast and it is computed
    once instead of once per consumer. Tables that grow with the data go through :func:`materialize`.
    """
    # An Arrow table becomes a LocalRelation whose size the optimizer knows, unlike a list of Rows,
    # which becomes an RDD scan of unknown size that is read back through Python workers.
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the shared checkpoint folder, for jobs that read it several times.

    A lost executor then costs a re-read rather than a recomputation. Spark deletes the files when
    nothing refers to the table any more (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names (local, HDFS, object store)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def data_version(spark: SparkSession, path: str) -> str:
    """A text that changes when files are added to, removed from or replaced in ``path``.

    Object stores keep no modification time for folders, so folders go by their size and file count.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    summary, status = files.getContentSummary(jpath), files.getFileStatus(jpath)
    changed = 0 if status.isDirectory() else status.getModificationTime()
    return f"{summary.getLength()}-{summary.getFileCount()}-{changed}"
