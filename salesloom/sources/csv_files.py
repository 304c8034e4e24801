"""Landed CSV files, read by position.

A landed India file has one header line and sixteen comma-separated
fields.  Text is quoted with double quotes where needed, inner quotes are
doubled, fields may span lines, a NULL is an unquoted empty field and
empty text is a quoted empty field.  The reader applies an explicit
all-text schema (never inference) and fails on malformed records.

Spark's CSV reader turns a field equal to ``nullValue`` into NULL whether
it was quoted or not, so ``nullValue`` is set to a character that text
never holds; the parser then returns it only for unquoted empty fields,
while a quoted empty field stays empty text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesloom.schemas import INDIA_FIELDS

NULL_MARK = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "emptyValue": "",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

INDIA_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in INDIA_FIELDS])


def read_india_csv(spark: SparkSession, path: str, partition_column: str | None = "source_file") -> DataFrame:
    """Read landed India CSV files under ``path`` by position.

    Files laid out one folder per landed file (``source_file=<name>``)
    yield that name as ``source_file``; otherwise ``source_file`` is the
    file's path."""
    fields = list(INDIA_CSV_SCHEMA.fields)
    if partition_column:
        fields.append(T.StructField(partition_column, T.StringType()))
        return spark.read.schema(T.StructType(fields)).options(**CSV_OPTIONS).csv(path)
    df = spark.read.schema(INDIA_CSV_SCHEMA).options(**CSV_OPTIONS).csv(path)
    return df.selectExpr("*", "_metadata.file_path AS source_file")
