"""Session helpers: building a session, reading the landed tables, and
choosing the shared folder where jobs put the tables they write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tracelake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    The jobs themselves never depend on the session time zone; UTC is set
    here only so that `show()` renders timestamps the way the data means them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads one landed table `<base>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's `spark.checkpoint.dir`. Only in a local run without
    one is a fresh folder made and registered; on a cluster a machine-local
    folder would not be shared, so the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tracelake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "tracelake", f"{job}-{uuid.uuid4().hex[:12]}")


def drop_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the calling job wrote itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stream_path(path: str) -> str:
    """A glob that names exactly `path`: a file stream takes no single file, only a folder or a glob."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
