"""Session settings and the shared work folder.

``build_session`` gives the settings the jobs are tuned for: adaptive query
execution (runtime coalescing, skew-join splitting, broadcast decided from
real shuffle sizes), UTC session time, and size-checked broadcasts.

``work_dir`` returns a folder under the cluster's shared checkpoint location
(``spark.checkpoint.dir``).  Jobs that must materialize intermediate results
or write outputs without an explicit target use it, so nothing lands on a
machine-local folder of one executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on; a cluster's own spark-defaults may add more.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A join side is broadcast only below a size threshold; larger sides use
    # a sort-merge join.  At planning time sizes come from file statistics of
    # compressed files, so that check stays at Spark's conservative 10 MB;
    # adaptive execution checks again against the real shuffle output.
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    # Streaming merges cut lineage with checkpoint(); let Spark remove the
    # checkpoint files it wrote once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "erpmeld",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to the data: roughly input bytes / 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if absent.

    The cluster's ``spark.checkpoint.dir`` wins.  Only a local session
    without one gets a fresh folder of its own; a cluster session without one
    is an error, because a local temporary folder is not shared by executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        configured = tempfile.mkdtemp(prefix="erpmeld-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint location."""
    return f"{checkpoint_root(spark)}/erpmeld/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder of :func:`work_dir` and read back."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
