"""Session helpers: time zone, shared work folder and run folders."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All day, hour and month boundaries in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder that checkpoints and written tables go under.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. Only a local session without that setting gets a
    fresh private folder, so that tests and single-machine runs work too.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="repolens-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, name: str) -> str:
    """Create a catalog database for one run, stored under its run folder.

    Jobs land tables under their fixed names (for example
    ``commits_exploded``); a database per run keeps reruns from appending
    to tables that another run's checkpoint does not know about.
    """
    folder = run_dir(spark, name)
    db = os.path.basename(folder).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{folder}'")
    return db


def job_folder(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Where a job keeps its files and checkpoints.

    In a folder given by the caller, which several jobs may share, each job has a
    fixed place and resumes where it stopped; without one every run starts anew.
    """
    return f"{folder.rstrip('/')}/{name}" if folder else run_dir(spark, name)


def job_database(spark: SparkSession, name: str, database: str | None = None) -> str:
    """The catalog database of a job's tables: the caller's own, created if
    missing, or a new one for this run."""
    if database is None:
        return run_database(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return database


def local_session(cores: int = 8, app: str = "repolens", conf: dict[str, str] | None = None) -> SparkSession:
    """A local session configured the way the library expects."""
    builder = SparkSession.builder
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one small file from the driver to any store that Spark can reach."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(context._jsc.hadoopConfiguration()).create(target, True)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever store the path names."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()).exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, in whichever store the path names, unless it exists."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(context._jsc.hadoopConfiguration()).mkdirs(target)


def rename_folder(spark: SparkSession, path: str, to: str) -> None:
    """Give a folder another name; in one step where the store can do that."""
    context = spark.sparkContext
    paths = [context._jvm.org.apache.hadoop.fs.Path(p) for p in (path, to)]
    if not paths[0].getFileSystem(context._jsc.hadoopConfiguration()).rename(*paths):
        raise OSError(f"cannot rename {path} to {to}")


_SHIPPED_CONF = "spark.repolens.shippedTo"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Jobs that run Python inside tasks (the Avro payload decoder, Unicode
    normalisation) need the package on every executor. It is zipped once
    per session into the shared work folder and added with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_CONF, None):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as target:
        for folder, _, names in os.walk(package_dir):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    target.write(path, os.path.relpath(path, parent))
    archive = f"{run_dir(spark, 'pyfiles')}/repolens.zip"
    write_bytes(spark, archive, packed.getvalue())
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, archive)
