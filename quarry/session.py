"""Session-level helpers: shared scratch space for checkpoints and side outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and side outputs of this session.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or one set
    with ``SparkContext.setCheckpointDir``). Only a local-mode session without
    that setting gets a fresh temporary folder, because there every task runs
    on this machine; a cluster session without it is an error, since a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the checkpoint root, for one side output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


#: What the current job of this thread has written so far, if it keeps count.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def scratch_scope() -> Iterator[list[str]]:
    """Collect the paths that :func:`materialize` writes inside the block,
    so the job that made them can remove them with :func:`remove_paths`."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)


def remove_paths(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders this run wrote itself (never a path from an argument)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        path.getFileSystem(conf).delete(path, True)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a parquet table below the checkpoint root and read it back.

    Iterative jobs call this once per round: the result is a fresh scan with
    no lineage, so plans stay small (a reliable ``checkpoint`` would carry the
    statistics and constraints of the plan it replaces, which grow round after
    round), and a lost executor only costs the current round.
    """
    path = scratch_path(df.sparkSession, label)
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
