"""A landing folder of order files as senders deliver them.

``FileLanding`` reads the three formats side by side and gives the same feed
tables as ``Landing``, so every job that loads feeds also loads files:

* ``india/``: CSV, bound by position, the header line skipped;
* ``usa/``: typed Parquet, bound by field name (older files name the buyer
  ``Custome Name``);
* ``france/``: JSON, one whole text per file.

Each file lies in a folder ``source_file=<name>``, with the name escaped as
Spark escapes partition values, so any name comes back exactly.  A file's
modification time is its landing time.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesloom import schemas
from salesloom.sources.csv_files import read_india_csv

FOLDERS = {"feed_india": "india", "feed_usa": "usa", "feed_france": "france"}
LANDED_AT = "_metadata.file_modification_time AS landed_at"

# Field names of landed USA files and the feed columns they fill.
USA_FILE_FIELDS = {
    "custome_name": "Custome Name",
    "phone": "Phone",
    **{column: key for key, column in schemas.FRANCE_KEYS if column != "contact_number"},
}


def read_usa_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed USA Parquet files by field name; a field a file lacks is NULL."""
    fields = [T.StructField(USA_FILE_FIELDS.get(f.name, f.name), f.dataType)
              for f in schemas.FEED_USA_SCHEMA if f.name != "landed_at"]
    files = spark.read.schema(T.StructType(fields)).parquet(path)
    return files.selectExpr(*[f"`{name}` AS {column}" for column, name in USA_FILE_FIELDS.items()],
                            "source_file", LANDED_AT)


def read_france_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed France JSON files, the whole text of each in ``body``."""
    files = spark.read.schema("value string, source_file string").option("wholetext", True).text(path)
    return files.selectExpr("source_file", LANDED_AT, "value AS body")


@dataclass(frozen=True)
class FileLanding:
    """A landing area that holds the order files themselves."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{FOLDERS[table]}"

    def read(self, spark: SparkSession, table: str, schema) -> DataFrame:
        if table == "feed_india":
            files = read_india_csv(spark, self.path(table)).selectExpr("*", LANDED_AT)
        elif table == "feed_usa":
            files = read_usa_files(spark, self.path(table))
        else:
            files = read_france_files(spark, self.path(table))
        return files.select(*schema.fieldNames())
