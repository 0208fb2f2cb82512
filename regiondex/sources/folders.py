"""Folders of the storage that Spark reads and writes, whatever it is."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    storage, place = _at(spark, path)
    return storage.exists(place)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder, sorted; none where it is absent."""
    storage, place = _at(spark, path)
    return sorted(s.getPath().getName() for s in storage.listStatus(place)) if storage.exists(place) else []


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    storage, place = _at(spark, path)
    storage.delete(place, True)
