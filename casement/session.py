"""Session helpers: shared storage location and the few settings the jobs rely on.

Jobs that write (tables, models, stream checkpoints) put their output under the
shared folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
visible to every executor, so on a cluster it has to be configured; only a
``local[...]`` session without the setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a fresh folder is created once per session and
    registered as the checkpoint directory.  On a cluster an unset value is an
    error, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder (for "
            "example on HDFS or object storage) before running jobs that write"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FALLBACK:
        path = tempfile.mkdtemp(prefix="casement-")
        spark.sparkContext.setCheckpointDir(path)
        _LOCAL_FALLBACK[app] = path
    return _LOCAL_FALLBACK[app]


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable sub-folder of the shared folder for one job's output."""
    return "/".join([shared_dir(spark), "casement", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder for one run's output.  Jobs never replace or delete the
    output of an earlier run; each run writes next to it."""
    import uuid

    return job_dir(spark, *parts, "run-" + uuid.uuid4().hex[:12])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate to the shared folder and return the stored table.

    For what several later steps read.  Unlike cached data it outlives lost
    executors and leaves nothing in the memory of a long session."""
    path = run_dir(df.sparkSession, "steps", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows that one task gets from a shuffle of a whole table.
SHUFFLED_ROWS = 200_000


@contextmanager
def parts_for(table: DataFrame) -> Iterator[None]:
    """Inside the block, shuffles have a partition for every ``SHUFFLED_ROWS`` rows of ``table``, or more if the session says so.

    For jobs that move whole rows of a table of any size and run inside the block."""
    conf, name = table.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, str(max(int(before), -(-table.count() // SHUFFLED_ROWS))))
    try:
        yield
    finally:
        conf.set(name, before)


@contextmanager
def separate_session(spark: SparkSession) -> Iterator[SparkSession]:
    """A new session with settings, views and functions of its own, active inside the block."""
    fresh = spark.newSession()
    fresh.createDataFrame([], "x int")  # makes its session the active one
    try:
        yield fresh
    finally:
        spark.createDataFrame([], "x int")


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return fs.exists(jpath)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Short digest naming data derived from ``path``: the names, sizes and
    modification times of its files, as the file system that holds them tells."""
    fs, jpath = _file_system(spark, path)
    h = hashlib.sha1(path.encode())
    if fs.exists(jpath):
        found = []
        todo = [fs.getFileStatus(jpath)]
        while todo:
            status = todo.pop()
            if status.isDirectory():
                todo += list(fs.listStatus(status.getPath()))
            else:
                found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
        h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]


def finished_run(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """The first sub-folder of ``folder`` (by name) whose writer finished, told by
    ``marker``; None if there is none.  What a crashed run left is passed over."""
    fs, jpath = _file_system(spark, folder)
    if not fs.exists(jpath):
        return None
    runs = sorted(str(s.getPath()) for s in fs.listStatus(jpath) if s.isDirectory())
    return next((r for r in runs if fs.exists(_file_system(spark, f"{r}/{marker}")[1])), None)


def mark_finished(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> None:
    """Leave the marker that ``finished_run`` looks for, after everything else is written."""
    fs, jpath = _file_system(spark, f"{folder}/{marker}")
    fs.create(jpath).close()


BROADCAST_ROWS_CONF = "casement.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df, max_rows: int | None = None):
    """Mark ``df`` for broadcast when a count shows it has at most
    ``max_rows`` rows; otherwise leave it to a shuffle join (where adaptive
    execution can still split skewed partitions).  Use on tables derived from
    the data whose size is small in practice but not bounded by the schema."""
    from pyspark.sql import functions as F

    if max_rows is None:
        value = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
        max_rows = int(value) if value else DEFAULT_BROADCAST_ROWS
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
