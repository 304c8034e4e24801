"""France JSON files.

A well-formed France file is a JSON array of order objects keyed
``Order ID`` .. ``Delivery Address``.  Keys match with exact case; a
missing key or JSON null gives NULL; strings give their content, numbers
their text exactly as written (``112.80`` stays ``112.80``), true/false
their words and nested values their JSON text.  A body that is not a JSON
array (a truncated upload, say) yields no records and is reported as bad.

Spark's JSON readers normalise number text (``112.80`` becomes ``112.8``),
so bodies are parsed by an Arrow UDF that keeps each number's literal text.
Each task parses whole files from its own partition, one after the other;
files are independent, so the work spreads with the number of files.
"""

import json
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.schemas import FRANCE_KEYS, RAW_FIELDS

# Ship this module's code with the UDF, so executors need no install of
# the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_TYPE = T.StructType([T.StructField(name, T.StringType()) for _, name in FRANCE_KEYS])
RECORDS_TYPE = T.ArrayType(RECORD_TYPE)
RECORDS_ARROW = pa.list_(pa.struct([(name, pa.string()) for _, name in FRANCE_KEYS]))


class _Number(str):
    """Text of a JSON number, kept exactly as written."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _field_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    text = str(value) if isinstance(value, str) else _dump(value)
    # Half of a surrogate pair, which JSON can escape, is no character.
    return text.encode("utf-8", "replace").decode()


def _dump(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    if value is None:
        return "null"
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, list):
        return "[" + ",".join(_dump(v) for v in value) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(v) for k, v in value.items()) + "}"


def parse_body(body):
    """A list of record dicts for a JSON-array body, None otherwise."""
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_float=_Number, parse_int=_Number,
                         parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(doc, list):
        return None
    records = []
    for element in doc:
        if isinstance(element, dict):
            records.append({name: _field_text(element.get(key)) for key, name in FRANCE_KEYS})
        else:
            records.append({name: None for _, name in FRANCE_KEYS})
    return records


def parsed_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The 16-field records of each body.  Parsed records take many times the
    memory of their text, so each body is handed on before the next is read."""
    for bodies in batches:
        for body in bodies:
            yield pa.array([parse_body(body.as_py())], RECORDS_ARROW)


parse_france_body = F.arrow_udf(parsed_bodies, RECORDS_TYPE)


def object_keys(body):
    """The distinct keys of the objects in a JSON array, or None if the text
    is no JSON array or holds no object."""
    try:
        records = json.loads(body or "", parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    objects = [r for r in records if isinstance(r, dict)] if isinstance(records, list) else []
    keys = dict.fromkeys(k.encode("utf-8", "replace").decode() for r in objects for k in r)
    return list(keys) if objects else None


@F.pandas_udf(T.ArrayType(T.StringType()))
def keys_of_objects(bodies: pd.Series) -> pd.Series:
    return bodies.map(object_keys)


def records_of(body: Column) -> Column:
    """The records of a France body (NULL when it is not a JSON array)."""
    return parse_france_body(body)


def spread_files(france: DataFrame) -> DataFrame:
    """Spread France files over tasks before parsing.

    A France table is few rows of long values, so its scan yields few
    splits and the parse would run in one or two tasks.  The shuffle moves
    only the France bodies, and adaptive execution sizes its partitions by
    bytes: small ones are joined, large ones split."""
    return france.hint("rebalance")


def france_order_records(france: DataFrame) -> DataFrame:
    """One text row per order object of every valid France body, with its
    file and 1-based position in the array."""
    france = spread_files(france)
    exploded = france.select(
        "source_file", "landed_at",
        F.posexplode(records_of(F.col("body"))).alias("pos", "rec"),
    )
    return exploded.select(
        "source_file",
        (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col(f"rec.{c}").alias(c) for c in RAW_FIELDS],
        "landed_at",
    )


def france_file_status(france: DataFrame) -> DataFrame:
    """Per France file: number of array elements (NULL when the body is
    not a JSON array) and whether it parses."""
    recs = records_of(F.col("body"))
    return spread_files(france).select(
        "source_file", "landed_at",
        F.size(recs).cast("long").alias("order_rows"),
    ).select(
        "source_file", "landed_at",
        F.when(F.col("order_rows") >= 0, F.col("order_rows")).alias("order_rows"),
        F.coalesce(F.col("order_rows") >= 0, F.lit(False)).alias("valid"),
    )
