"""Session settings the jobs rely on and the shared work folder they use."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the folder must be set: it is where stored warehouse
    state, stream progress and cut lineages live, and it has to survive
    the loss of any executor. Only a local-mode session without one gets
    a fresh folder of its own, as in tests.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    local = tempfile.mkdtemp(prefix="wxstar-")
    sc.setCheckpointDir(local)
    return local


# Bumped whenever the stored layout or the meaning of stored rows changes,
# so state written by an older build is never read as current.
STORAGE_VERSION = "7"


def input_state(spark: SparkSession, path: str) -> str:
    """What file metadata tells of ``path``: length and modification time, and
    for a folder also its number of files and what lies right under it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return "absent"
    status = fs.getFileStatus(hpath)
    if not status.isDirectory():
        return f"{status.getLen()}:{status.getModificationTime()}"
    total = fs.getContentSummary(hpath)
    newest = max(s.getModificationTime() for s in [status, *fs.listStatus(hpath)])
    return f"{total.getLength()}:{total.getFileCount()}:{newest}"


def day_files(spark: SparkSession, path: str) -> dict[dt.date, str] | None:
    """What file metadata tells of each landed_date folder of ``path``; null if
    the table isn't partitioned so. One folder is listed for each date."""
    if not path_exists(spark, path) or not is_folder(spark, path):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    names = [s.getPath().getName() for s in hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)]
    days = [n.removeprefix("landed_date=") for n in names if re.fullmatch(r"landed_date=\d{4}-\d\d-\d\d", n)]
    return {dt.date.fromisoformat(d): input_state(spark, f"{path}/landed_date={d}") for d in days} or None


def stored_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder under the checkpoint folder that keeps ``purpose`` for the
    table at ``source``, whatever the table holds at the moment."""
    tag = hashlib.sha1(f"{STORAGE_VERSION}\x00{source}".encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/wxstar/{purpose}/{tag}"


def work_dir(spark: SparkSession, purpose: str, *inputs: str) -> str:
    """A folder under the checkpoint folder for ``purpose`` on ``inputs``.

    The same inputs, unchanged, map to the same folder, so what was stored
    is found again; a changed input or a new storage version gets a new one.
    """
    parts = [STORAGE_VERSION] + [f"{p}|{input_state(spark, p)}" for p in inputs]
    tag = hashlib.sha1("\x00".join(parts).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/wxstar/{purpose}/{tag}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark)}/wxstar/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked through Hadoop."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def table_path(sf_dir: str, name: str) -> str:
    """Path of one input table in a folder of Parquet tables."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def ship_by_value(module) -> None:
    """Pickle ``module``'s functions and classes by value when Spark sends
    them to Python workers, so executors need no installed copy of it."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
