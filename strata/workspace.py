"""Where jobs put the tables, checkpoints and models they write.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can
reach; jobs write their intermediate and output tables below it, so that a
lost executor never takes written data with it.  A local session without
that setting gets a fresh folder of its own.

Results are computed lazily, so the tables they read must outlive the function
that made them.  A job that writes its result wraps the work in
:func:`temporary_tables`, which removes those tables once they are not needed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one for local sessions that lack it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="strata-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root, for one run of one job."""
    return f"{shared_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once below the shared folder and return it as read back.

    For results that later steps read more than once: they are computed a
    single time, and a lost executor does not lose them.
    """
    return stored_in_turn([df], name)


def stored_in_turn(parts: Iterable[DataFrame], name: str) -> DataFrame:
    """Like :func:`stored` for a table in one or more parts, computed one after another."""
    path = None
    for df in parts:
        if path is None:
            path = fresh_dir(df.sparkSession, name)
            made = _temporary.get()
            if made is not None:
                made.append(path)
        df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove on leaving, also after an error, the tables that :func:`stored` wrote within.

    Write or collect results before leaving: what still reads those tables
    fails afterwards.  Of nested blocks, each removes its own tables.
    """
    made: list[str] = []
    outer = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small result once and keep it in the shared checkpoint folder.

    Meant for results of bounded size (a top-k, a per-group summary) that a
    plan reads several times: they are computed once, stored reliably (a lost
    executor does not lose them) and their lineage is cut.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
