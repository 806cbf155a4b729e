"""Session helpers: UTC time, literal instants and the shared work folder."""

from __future__ import annotations

import atexit
import datetime as dt
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Dates and hours of the logs are UTC calendar values; every job calls this
    so a cluster default zone cannot shift a day or an hour boundary.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def write_side_by_side(spark: SparkSession, folders: int) -> None:
    """Let a task write to so many partition folders at once; otherwise it first sorts all its rows by folder."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    spark.conf.set(key, str(max(folders, int(spark.conf.get(key)))))


def instant(value) -> dt.datetime:
    """Normalise a datetime or ISO text to an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_lit(value) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session zone."""
    return F.lit(instant(value))


def _context(spark: SparkSession):
    """The SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def task_slots(spark: SparkSession) -> int:
    """Tasks the cluster runs at once (the shuffle partition count without a context)."""
    sc = _context(spark)
    if sc is not None:
        return sc.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    checkpoint folder already set on the context). Only a local session with
    neither gets a fresh private folder, as tests do.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not base and sc is not None:
        base = sc.getCheckpointDir()
    if not base:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="logpulse-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base


_CREATED: set[str] = set()


def _hadoop_path(spark: SparkSession, path: str):
    """The Hadoop path and the file system that Spark itself would use for it."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a folder, on whatever file system its path names, if it is absent."""
    hadoop_path, fs = _hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file."""
    hadoop_path, fs = _hadoop_path(spark, path)
    file = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
    finally:
        file.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole, under its name, or not at all."""
    hadoop_path, fs = _hadoop_path(spark, path)
    part, _ = _hadoop_path(spark, f"{path}.{uuid.uuid4().hex[:12]}.part")
    file = fs.create(part, False)
    file.write(bytearray(text.encode()))
    file.close()
    if not fs.rename(part, hadoop_path):
        raise FileExistsError(path)


def delete_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the caller made itself."""
    hadoop_path, fs = _hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty subfolder of the shared folder for one job run."""
    path = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    ensure_dir(spark, path)
    _CREATED.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder made by ``run_dir`` in this process; any other path is left alone."""
    if path in _CREATED:
        _CREATED.discard(path)
        delete_dir(spark, path)


def stage_table(df, name: str):
    """Write ``df`` once as Parquet under the shared folder and return a read of it.

    Used where a plan would otherwise compute the same input twice: the
    write runs the plan a single time (``DataFrame.checkpoint`` would run it
    once for its count and again to save it), and the result survives the
    loss of an executor. ``release`` deletes the files once nothing reads
    them any more; those never released go when the session's process ends.
    """
    spark = df.sparkSession
    folder = run_dir(spark, name)
    df.write.mode("overwrite").parquet(f"{folder}/table")
    staged = spark.read.schema(df.schema).parquet(f"{folder}/table")
    staged.staged_in = folder
    atexit.register(_remove_quietly, spark, folder)
    return staged


def release(*staged) -> None:
    """Delete the files of tables made by ``stage_table``."""
    for df in staged:
        remove_run_dir(df.sparkSession, df.staged_in)


def _remove_quietly(spark: SparkSession, folder: str) -> None:
    try:
        remove_run_dir(spark, folder)
    except Exception:  # the session was stopped before the process ended
        pass
