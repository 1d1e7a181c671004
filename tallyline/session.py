"""Session helpers: shared working folders and a local session for tests."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Job-owned tables, stream checkpoints and lineage checkpoints live below
    it, so every executor (and a restarted driver) can reach them.  A
    machine-local temporary folder would not survive the loss of a node.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            try:
                spark.sparkContext.setCheckpointDir(root)
            except Exception:
                pass
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share (for example on HDFS or object storage)"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path below :func:`shared_root`."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` as Parquet and return the stored copy, which cuts its lineage."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, a path or a URI of a scheme that Arrow knows, and its path there."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return (fs.LocalFileSystem(), folder) if "://" not in folder else fs.FileSystem.from_uri(folder)


def exists(folder: str) -> bool:
    files, path = file_system(folder)
    return files.get_file_info(path).type != fs.FileType.NotFound


def move(folder: str, target: str) -> None:
    """Give a finished folder its final name, which must be free."""
    if exists(target):
        raise FileExistsError(f"cannot move {folder} to {target}")
    files, path = file_system(folder)
    destination = file_system(target)[1]
    files.create_dir(destination.rstrip("/").rpartition("/")[0] or "/")
    files.move(path, destination)


def discard(folder: str) -> None:
    """Delete a folder that the caller made itself, under a name of its own, and needs no more."""
    if exists(folder):
        files, path = file_system(folder)
        files.delete_dir(path)


def local_session(
    app_name: str = "tallyline",
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session configured like the cluster defaults this library expects.

    AQE is on so that shuffle partitions coalesce, skewed join partitions are
    split, and joins whose measured size is small are switched to broadcast at
    run time.  ``checkpoint_dir`` is applied only when the session has none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
