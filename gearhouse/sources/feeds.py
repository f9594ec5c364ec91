"""Readers for the raw feeds: CSV files as the source systems export them, or
Parquet extracts with the same columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gearhouse.sources.schemas import FEEDS, bronze_schema


def read_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed CSV scan of one feed.

    One header line is skipped, fields bind by position to the declared
    schema, an empty field is NULL, padding inside fields is kept, quotes
    are not special, and any line that does not parse fails the read
    (``FAILFAST``).  Dates are ``yyyy-MM-dd``; timestamps are ``yyyy-MM-dd``
    (read as midnight) or ``yyyy-MM-dd HH:mm:ss``.  CRLF line ends and a
    missing final newline are accepted.
    """
    return (
        spark.read.schema(bronze_schema(table))
        .option("header", True)
        .option("sep", ",")
        .option("quote", "")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss]")
        .csv(path)
    )


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one extract stored as ``<source_dir>/<table>.parquet``.

    The six feeds are read with their declared schema (nothing is inferred);
    other tables with the schema stored in the files.
    """
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    if table in FEEDS:
        return spark.read.schema(bronze_schema(table)).parquet(path)
    return spark.read.parquet(path)


def read_extracts(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = FEEDS) -> dict[str, DataFrame]:
    """Read the six raw extracts from Parquet, as the bronze layer holds them."""
    return {t: read_table(spark, source_dir, t) for t in tables}


def read_feeds(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read CSV feeds given as ``{table: path}``."""
    return {t: read_feed(spark, paths[t], t) for t in FEEDS}
