"""Materialize intermediate results in a scratch directory shared by all executors.

Writing a result there truncates its lineage and lets it survive executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hoopline.files import Location, ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ScratchFolder]] = ContextVar("made_in_block")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` and use it for checkpoints if no directory is set yet.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hoopline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def allocate_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Return a unique scratch folder under the shared checkpoint directory."""
    return ScratchFolder.within(Location(spark, ensure_checkpoint_dir(spark)))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. Use this for results that are joined later.

    The optimizer gets accurate size statistics, so it broadcasts a small set of keys in the
    initial plan and avoids shuffling the large table that they filter.
    """
    return materialize_with_cleanup(rows.sparkSession, lambda: rows)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediates that it materialized."""
    folder = allocate_scratch_folder(spark)
    _register_for_cleanup(folder)
    with tidying_up():
        df = build_df()
        df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and order.

    This is cheaper than ``materialize`` for results that are read back in full. It also retains
    the optimizer's size estimate, which iterative self-joins would square on each iteration.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _register_for_cleanup(ScratchFolder.of_checkpoint(checkpointed_df))
    return checkpointed_df


@contextmanager
def tidying_up() -> Iterator[None]:
    """On exit, delete everything the block materialized or checkpointed. Wrap a whole job in it.

    Data from other threads is deleted only if the block started them via ``run_concurrently``.
    """
    created_folders: list[ScratchFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def _register_for_cleanup(folder: ScratchFolder) -> None:
    _scoped_folders.get([]).append(folder)


@contextmanager
def spilled(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, reading it back via ``spark``."""
    folder = allocate_scratch_folder(spark)
    try:
        rows.write.parquet(folder.path)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()
