"""Landed order feeds.

A landing area holds one table per feed, one row per order record of a
landed file, each row tagged with its ``source_file`` and ``landed_at``:

* ``feed_india``: the sixteen CSV fields as text, bound by position;
* ``feed_usa``: typed Parquet fields, bound by name (older files spell the
  buyer field ``custome_name``);
* ``feed_france``: one row per JSON file, its whole text in ``body``.

Plus the ``*_dim_prior`` dimensions and ``load_log`` left by earlier runs, the
field names found in each landed file (``file_header``) and those declared for
each feed (``feed_layout``).  Every
table is read with its declared schema, never an inferred one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesloom import schemas


@dataclass(frozen=True)
class Landing:
    """A landing area: a folder with one Parquet table per feed."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def read(self, spark: SparkSession, table: str, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path(table))


def read_feed_india(spark: SparkSession, landing: Landing) -> DataFrame:
    return landing.read(spark, "feed_india", schemas.FEED_INDIA_SCHEMA)


def read_feed_usa(spark: SparkSession, landing: Landing) -> DataFrame:
    return landing.read(spark, "feed_usa", schemas.FEED_USA_SCHEMA)


def read_feed_france(spark: SparkSession, landing: Landing) -> DataFrame:
    return landing.read(spark, "feed_france", schemas.FEED_FRANCE_SCHEMA)


def read_dim_prior(spark: SparkSession, landing: Landing, dimension: str, key: str, attrs: list[str]) -> DataFrame:
    """The keys and attributes of a dimension (``dim_product``, say) as an
    earlier run left it."""
    table = f"{dimension.removeprefix('dim_')}_dim_prior"
    return landing.read(spark, table, f"{key} bigint, " + ", ".join(f"{a} string" for a in attrs))


def read_file_header(spark: SparkSession, landing: Landing) -> DataFrame:
    return landing.read(spark, "file_header", "source_file string, feed string, landed_at timestamp, fields array<string>")


def read_feed_layout(spark: SparkSession, landing: Landing) -> DataFrame:
    return landing.read(spark, "feed_layout", "feed string, position int, field_name string")


def read_load_log(spark: SparkSession, landing: Landing) -> DataFrame:
    return landing.read(spark, "load_log", schemas.LOAD_LOG_SCHEMA)
