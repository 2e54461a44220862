"""Datasets that keep one name while every run replaces their content.

Each run writes a version folder of its own. Once it is complete, an empty
marker file whose name carries a number and the version's name makes it the
current one. Creating a file is atomic on every store, so readers see the old
version or the new one, never a mixture, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MARKERS = "_versions"


def child_names(spark: SparkSession, location: str) -> list[str]:
    """Sorted names of the files and folders in a folder, without hidden ones; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(location)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in store.listStatus(folder)] if store.exists(folder) else []
    return sorted(name for name in names if name[:1] not in "_.")


def _markers(spark: SparkSession, location: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/{MARKERS}")
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in store.listStatus(folder)] if store.exists(folder) else []
    return store, folder, max(names, default=None)


def new_version(location: str) -> str:
    """A folder for the next version of the dataset at ``location``."""
    return f"{location.rstrip('/')}/version-{uuid.uuid4().hex}"


def make_current(spark: SparkSession, location: str, version: str) -> None:
    """Let readers of ``location`` see ``version``, a complete folder from :func:`new_version`."""
    store, folder, last = _markers(spark, location)
    number = int(last.partition(".")[0]) + 1 if last else 1
    marker = spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}.{version.rpartition('/')[2]}")
    store.mkdirs(folder)
    if not store.createNewFile(marker):
        raise OSError(f"could not publish {version}")


def current_version(spark: SparkSession, location: str) -> str:
    """The folder that holds the current content of ``location``."""
    last = _markers(spark, location)[2]
    if last is None:
        raise FileNotFoundError(f"{location} has no published version")
    return f"{location.rstrip('/')}/{last.partition('.')[2]}"
