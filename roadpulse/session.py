"""Session construction and the shared folders jobs write to.

Jobs write their tables under an *output root*: the session setting
``spark.roadpulse.output.dir`` when present, else the warehouse folder the cluster
names in ``spark.sql.warehouse.dir``. Iterative jobs cut their lineage with
``DataFrame.checkpoint()`` into ``spark.checkpoint.dir`` (read from the
session); when a session has no checkpoint folder the same effect comes from a
table written under the output root.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.roadpulse.output.dir"

# Stream state (deduplication ids, window partials, tracks) lives in RocksDB on executor disks rather than in executor
# memory, and a micro-batch adds only its changes to the checkpoint.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "roadpulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings every job relies on (UTC, ANSI, adaptive plans)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        **DISK_STATE,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All timestamps are read and written as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def keep_state_on_disk(spark: SparkSession) -> None:
    """For streams whose state grows with the number of keys; sessions from elsewhere may keep it in memory."""
    for key, value in DISK_STATE.items():
        spark.conf.set(key, value)


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str | None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under the output root when none is set.

    Iterative MLlib fits (boosted trees) checkpoint their running predictions
    every few rounds so that long boosting runs keep a short lineage.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    path = f"{output_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame, label: str = "step") -> DataFrame:
    """Materialise ``df`` in shared storage and return a frame reading it back.

    Uses the session's checkpoint folder when one is set (reliable checkpoint,
    survives executor loss); otherwise writes a Parquet table under the output
    root. Never a machine-local folder.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    return written(df, label)


def written(df: DataFrame, label: str = "step", compression: str | None = None) -> DataFrame:
    """Write ``df`` as a table in shared storage and return a frame reading it back.

    For loops of many rounds: a checkpoint keeps what Spark knows about the values of its columns, and
    this knowledge grows with each round until planning takes longer than the work.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark) or output_root(spark)}/_lineage/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` in one file-system rename (atomic for a folder on HDFS)."""
    jvm = spark.sparkContext._jvm
    hsrc, hdst = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fs = hsrc.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.rename(hsrc, hdst))


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest published version of the table or model at ``path``; None if there is none."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    names = [entry.getPath().getName() for entry in fs.listStatus(hpath)]
    versions = [name for name in names if name.startswith("v-")]
    return f"{path}/{max(versions)}" if versions else None


def publish_version(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Write a new version of a table or model beside the older ones and publish it by one rename.

    Readers keep the files they began with, and a failed write leaves the last version in place.
    """
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write(f"{path}/_{name}")
    rename_path(spark, f"{path}/_{name}", f"{path}/v-{name}")
    return f"{path}/v-{name}"


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Sizes and times of a folder's tables; differs once rows have landed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    for entry in fs.listStatus(hpath):
        size = fs.getContentSummary(entry.getPath()).getLength() if entry.isDirectory() else entry.getLen()
        entries.append((entry.getPath().getName(), size, entry.getModificationTime()))
    return tuple(sorted(entries))
