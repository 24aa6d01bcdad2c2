"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import prepare_session, table_path
from tidewater.sources.tables import read_table
from tidewater.sources.topics import read_topic


def load(spark: SparkSession, data_dir: str, table: str,
         columns: list[str] | None = None) -> DataFrame:
    """A table of the data folder, pruned to ``columns``."""
    prepare_session(spark)
    return read_table(spark, table_path(data_dir, table), columns)


def load_topic(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A message topic of the data folder, as a table."""
    prepare_session(spark)
    return read_topic(spark, table_path(data_dir, table))
