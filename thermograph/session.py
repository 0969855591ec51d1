"""Session conventions shared by every job.

All landed times are UTC, so sessions built here pin the session time zone to
UTC. Jobs that write tables keep them under a shared folder: the one the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session (tests,
a laptop) that has no such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "thermograph", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a fresh temporary folder is made and set, so
    that local runs behave like cluster runs. On a cluster the setting is
    required: a machine-local folder would not survive the loss of an
    executor.
    """
    conf_value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if conf_value:
        path = conf_value
    else:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster"
            )
        path = tempfile.mkdtemp(prefix="thermograph-")
        spark.conf.set(CHECKPOINT_DIR_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder, on any file system Spark can reach."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under a path, sorted; none if the path does not exist."""
    fs, hpath = _fs_path(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hpath)) if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _fs_path(spark, path)
    with_bytes = fs.open(hpath)
    try:
        return bytes(with_bytes.readAllBytes()).decode("utf-8")
    finally:
        with_bytes.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file so that readers find either all of it or no file; refuse if it exists."""
    fs, target = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{os.path.dirname(path)}/.{os.path.basename(path)}-{uuid.uuid4().hex[:12]}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(path)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run (staging copies only)."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under a path."""
    fs, hpath = _fs_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to a fresh Parquet folder in the shared folder and read it back.

    This cuts the lineage in one job (a reliable checkpoint would compute the
    input twice unless it were cached), and the copy survives the loss of any
    executor.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    # The copy serves this session only; it goes when the session's JVM ends.
    fs, hpath = _fs_path(spark, path)
    fs.deleteOnExit(hpath)
    return spark.read.schema(df.schema).parquet(path)
