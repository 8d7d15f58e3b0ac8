"""Session and scratch-space helpers.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared storage
on a cluster; only a local-mode session without the setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from sphaera.sources import fs


def build_session(master: str = "local[*]", app_name: str = "sphaera", **conf: str) -> SparkSession:
    """A session with the settings these jobs assume: UTC time, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Streaming deduplication and aggregates keep one entry per key; RocksDB keeps that state off-heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``. When it is unset, a local-mode session gets
    a new temporary folder (as in tests); a cluster session raises, since a
    machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="sphaera-ckpt-")
            spark.conf.set("spark.checkpoint.dir", root)
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


_temporary: ContextVar[list[str] | None] = ContextVar("temporary_run_dirs", default=None)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/sphaera/{name}-{uuid.uuid4().hex[:12]}"
    made = _temporary.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def temporary_run_dirs(spark: SparkSession) -> Iterator[None]:
    """Removes, at its end, the folders that :func:`new_run_dir` named within it.

    What is to stay must be written to a folder named before, or counted and
    collected; a DataFrame that still reads from within cannot be used afterwards.
    """
    made: list[str] = []
    outer = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for path in made:
            fs.delete(spark, path)
