"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from regiondex.session import checkpoint_dir
from regiondex.sources.folders import remove_own

#: Paths of the tables that ``stored`` made within ``temporary_tables``.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, path: str) -> DataFrame:
    """``df``, written to a new folder and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps read the files instead of running the plan again, also after
    an executor is lost. Within ``temporary_tables`` the files go at its end;
    otherwise they stay until the shared folder is cleared.
    """
    path = new_folder(df.sparkSession, name)
    if (made := _made.get()) is not None:
        made.append(path)
    return written(df, path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables that operators make in this block when it ends.

    Write the result within the block: it can't be computed from them afterwards.
    """
    made: list[str] = []
    before = _made.set(made)
    try:
        yield
    finally:
        _made.reset(before)
        for path in made:
            remove_own(spark, path)


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint a small table between the steps of a loop."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
