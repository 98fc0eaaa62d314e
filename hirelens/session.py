"""Session helpers: building a session, the shared work folder, reliable checkpoints and the broadcast row limit."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Sides with at most this many rows may be broadcast once their rows are counted.
BROADCAST_ROW_LIMIT = 200_000


def build_session(master: str | None = None, app_name: str = "hirelens", **conf: str) -> SparkSession:
    """Create or reuse a session with settings suited to these jobs.

    AQE stays on so shuffle partitions coalesce at run time and skewed join
    partitions are split; the UI is off because jobs run unattended.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Coalesce shuffle output to the advisory partition size rather than keeping
        # many tiny partitions for parallelism.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Let Spark delete reliable checkpoint files once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  Only
    when that is unset does it fall back to ``_checkpoints`` below the
    session's warehouse folder (``spark.sql.warehouse.dir``, also shared
    storage on a cluster), and registers that as the checkpoint folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, its lineage cut.

    Unlike a local checkpoint, the data survives the loss of the executor that
    computed it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared work folder, named for its purpose."""
    return f"{work_dir(spark).rstrip('/')}/hirelens/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its Hadoop file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
