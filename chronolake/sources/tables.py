"""Readers for the raw input tables of a dataset folder (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronolake.settings import FEED_SCHEMAS, MESSAGE_SCHEMA, SEND_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw nested route records; the schema is the file's own."""
    return spark.read.parquet(table_path(tables_dir, "routes"))


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """A raw sensor feed with its declared schema; ``t`` stays stored text."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(table_path(tables_dir, feed))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log with its declared schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, "messages"))


def read_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of attempts to send readings with its declared schema."""
    return spark.read.schema(SEND_SCHEMA).parquet(table_path(tables_dir, "sends"))
