"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from activity_lake.session import shared_dir

_watching: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the shared folder and read it back.

    Later stages start from the written rows, so a lost executor repeats
    none of the work before them, and joins on the result can be split by
    adaptive execution when one key is hot.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    for paths in _watching:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_tables() -> Iterator[list[str]]:
    """The paths that `stored` writes within the block, in order."""
    paths: list[str] = []
    _watching.append(paths)
    try:
        yield paths
    finally:
        _watching.pop()


def remove_tables(spark: SparkSession, paths: Iterable[str]) -> None:
    """Delete tables that `stored` wrote in this run and that no result needs any more."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    for path in map(hadoop.Path, paths):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
