"""Folders in any store that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _in_store(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    store, place = _in_store(spark, path)
    return store.exists(place)


def is_whole(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write of this folder came to its end."""
    return exists(spark, f"{folder}/_SUCCESS")


def remove_made(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has itself written in this run."""
    store, place = _in_store(spark, folder)
    store.delete(place, True)
