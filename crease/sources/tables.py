"""Input tables of a data folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ball-by-ball delivery table."""
    return read_table(spark, data_dir, "deliveries")


def match_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published version of every match sheet."""
    return read_table(spark, data_dir, "match_info")


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player register."""
    return read_table(spark, data_dir, "players")


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team register: one row per name a franchise has used."""
    return read_table(spark, data_dir, "teams")


def delivery_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines of ball files received but not yet loaded."""
    return read_table(spark, data_dir, "delivery_feed")
