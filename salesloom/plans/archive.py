"""France's orders from one JSON file of any size.

The file is a single array.  Spark reads it in splits, in pieces that end at
commas, so no task needs more than its own split.  Whether a comma ends an
element depends on everything before it: on open quotes and brackets.  So a
task notes what its split does to them, once for a start outside a text and
once for a start inside one.  Running totals over these notes, one row for
each split, then tell how each split really starts.  Elements that cross a
border between chunks of text are put together by their place in the array.

Elements are the parts between the array's own commas, and each must be JSON
by itself.  That holds exactly if the whole file is one JSON array.
"""

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.plans import job
from salesloom.schemas import RAW_FIELDS
from salesloom.sources import Warehouse
from salesloom.sources.france import RECORD_TYPE, RECORDS_TYPE, parse_body

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ESCAPED = re.compile(rb"\\.", re.DOTALL)
# What a byte outside a text adds to the depth of open brackets.
DEPTH = np.zeros(256, np.int64)
DEPTH[list(b"[{")], DEPTH[list(b"]}")] = 1, -1
MARKS = DEPTH != 0
MARKS[list(b'",')] = True
# Stands for the depth of the outermost comma where there is none.
NO_COMMA = 1 << 40

CHUNKS = "split long, chunk long, text binary, bytes long, file_bytes long, state array<array<long>>"
ELEMENTS = f"place long, split long, chunk long, part binary, record {RECORD_TYPE.simpleString()}, broken boolean"
RECORD_ARROW = pa.struct([(name, pa.string()) for name in RECORD_TYPE.names])


def commas(text: bytes, inside: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """The commas outside texts, with the brackets open at each, counted from
    the start; and whether the end is inside a text, and the depth there."""
    codes = np.frombuffer(ESCAPED.sub(b"__", text), np.uint8)
    at = np.flatnonzero(MARKS[codes])
    codes = codes[at]
    quoted = (np.cumsum(codes == ord('"')) + inside) % 2 == 1
    depth = np.cumsum(np.where(quoted, 0, DEPTH[codes]))
    found = (codes == ord(",")) & ~quoted
    return at[found], depth[found], int(quoted[-1]) if len(at) else inside, int(depth[-1]) if len(at) else 0


def follow(state: list[int], text: bytes) -> list[int]:
    """The state after ``text``: inside a text or not, depth, depth of the
    outermost comma so far, and the number of commas there."""
    inside, depth, outermost, count = state
    _, depths, inside, change = commas(text, inside)
    if len(depths):
        least = depth + int(depths.min())
        here = int((depths == depths.min()).sum())
        count = here + count * (least == outermost) if least <= outermost else count
        outermost = min(least, outermost)
    return [inside, depth + change, outermost, count]


def chunks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces (value, split, file_bytes) to chunks of text, each with the
    state before it for both possible starts of its split, and one row
    without text for the state at a split's end."""
    names = ["split", "chunk", "text", "bytes", "file_bytes", "state"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64()))]

    def row(*values):
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    split = None
    for batch in batches:
        splits = batch["split"].to_numpy()
        edges = np.flatnonzero(np.diff(splits, prepend=-1, append=-1)).tolist() if len(splits) else []
        for first, end in zip(edges, edges[1:]):
            if splits[first] != split:
                if split is not None:
                    yield row(split, chunk, None, size, file_bytes, states)
                split, chunk, size = int(splits[first]), 0, 0
                states = [[0, 0, NO_COMMA, 0], [1, 0, NO_COMMA, 0]]
            file_bytes = batch["file_bytes"][first].as_py()
            text = b",".join(batch["value"].slice(first, end - first).to_pylist())
            if split or chunk:  # a comma comes before every piece but the file's first
                text = b"," + text
            yield row(split, chunk, text, len(text), file_bytes, states)
            states = [follow(state, text) for state in states]
            chunk, size = chunk + 1, size + len(text)
    if split is not None:
        yield row(split, chunk, None, size, file_bytes, states)


def array_items(text: bytes) -> list | None:
    """The records of a JSON array, None if the text isn't one."""
    try:
        return parse_body(text.decode())
    except UnicodeDecodeError:
        return None


def elements_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks with their true state to the records of the elements inside,
    and the parts of elements at both ends."""
    for batch in batches:
        for chunk in batch.to_pylist():
            text, place = chunk["text"], chunk["place"]
            at, depths, _, _ = commas(text, chunk["inside"])
            borders = at[depths + chunk["depth"] == 1].tolist()
            parts, records = [(place, text)], []
            if borders:
                parts = [(place, text[:borders[0]]), (place + len(borders), text[borders[-1] + 1:])]
            if len(borders) > 1:
                records = array_items(b"[" + text[borders[0] + 1:borders[-1]] + b"]") or []
            broken = len(records) != max(len(borders) - 1, 0)
            places = [p for p, _ in parts] + list(range(place + 1, place + 1 + len(records)))
            none = [None] * len(records)
            yield pa.RecordBatch.from_arrays([
                pa.array(places, pa.int64()), pa.array([chunk["split"]] * len(places), pa.int64()),
                pa.array([chunk["chunk"]] * len(places), pa.int64()), pa.array([t for _, t in parts] + none, pa.binary()),
                pa.array([None] * len(parts) + records, RECORD_ARROW), pa.array([broken] * len(places), pa.bool_()),
            ], ["place", "split", "chunk", "part", "record", "broken"])


@F.pandas_udf(RECORDS_TYPE)
def joined_element(parts: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
    """The record of an element in several parts, as a list of one.  The
    array's own brackets belong to its first and last element."""
    return pd.Series([array_items((b"" if opens else b"[") + b"".join(texts) + (b"" if closes else b"]"))
                      for texts, opens, closes in zip(parts, first, last)], dtype=object)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    pieces = spark.read.option("lineSep", ",").text(path).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_bytes"))
    return pieces.mapInArrow(chunks_of, CHUNKS)


def split_starts(chunks: DataFrame) -> DataFrame:
    """How each split starts: inside a text or not, the depth, and the place
    in the array.  One row for each split, so one task can add them up."""
    before = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    ends = chunks.where("text IS NULL").select("split", "bytes", "file_bytes", "state")
    known = ends.withColumn("inside", (F.coalesce(F.sum(F.expr("state[0][0]")).over(before), F.lit(0)) % 2).cast("int"))
    known = known.withColumn("own", F.expr("state[inside]"))
    known = known.withColumn("depth", F.coalesce(F.sum(F.expr("own[1]")).over(before), F.lit(0)))
    known = known.withColumn("borders", F.expr("IF(depth + own[2] = 1, own[3], 0)"))
    return known.withColumn("place", F.coalesce(F.sum("borders").over(before), F.lit(0)))


def whole_array(starts: DataFrame) -> int | None:
    """The place of the array's last element, or None if quotes, brackets or
    a comma at the end show that the file is no whole array."""
    found = starts.agg(
        F.sum("borders").alias("last"),
        F.expr("sum(state[0][0]) % 2 = 0 AND sum(own[1]) = 0 AND min(depth + own[2]) >= 1"
               " AND sum(bytes) = max(file_bytes)").alias("whole")).first()
    return found["last"] if found["whole"] else None


def archive_records(warehouse: Warehouse, path: str) -> DataFrame | None:
    """One row per element of the JSON array in the uncompressed file
    ``path``: its ``position`` from 1 and its fields, read as in
    the France feed.  None if the file is not one valid JSON array."""
    # Written once, since a later scan could split the file elsewhere.
    chunks = warehouse.overwrite(read_chunks(warehouse.spark, path), "staging", "france_archive_chunks")
    starts = warehouse.overwrite(split_starts(chunks), "staging", "france_archive_splits")
    last = whole_array(starts)
    if last is None:
        return None
    placed = (chunks.where("text IS NOT NULL").select("split", "chunk", "text", "state")
              .join(starts.select("split", "inside", "depth", "place"), "split")
              .withColumn("own", F.expr("state[inside]"))
              .selectExpr("split", "chunk", "text", "own[0] AS inside", "depth + own[1] AS depth",
                          "place + IF(depth + own[2] = 1, own[3], 0) AS place"))
    elements = warehouse.overwrite(placed.mapInArrow(elements_of, ELEMENTS), "staging", "france_archive_elements")
    parts = elements.where("part IS NOT NULL").groupBy("place").agg(
        F.array_sort(F.collect_list(F.struct("split", "chunk", "part"))).alias("parts"))
    ends = [F.col("place") == 0, F.col("place") == last]
    joined = warehouse.overwrite(parts.select("place", joined_element(F.col("parts.part"), *ends).alias("records")),
                                 "staging", "france_archive_joined")
    # Only an array without elements has a place with nothing in it.
    empty = "size(records) = 0" + (" AND place > 0" if last == 0 else "")
    if not (elements.where("broken").isEmpty() and joined.where(f"records IS NULL OR {empty}").isEmpty()):
        return None
    records = elements.where("part IS NULL").select("place", "record").unionByName(
        joined.select("place", F.explode("records").alias("record")))
    return records.select((F.col("place") + 1).alias("position"), *[f"record.{c}" for c in RAW_FIELDS])


@job
def france_archive_load(spark: SparkSession, path: str) -> DataFrame:
    """Load France's orders from one JSON file into a raw table, in as many
    tasks as the file has splits.  A file that is not one valid JSON array
    is named in quarantine and gives no rows."""
    warehouse = Warehouse.of(spark)
    records = archive_records(warehouse, path)
    bad = spark.createDataFrame([(path, "not_a_json_array")] if records is None else [], "path string, reason string")
    warehouse.overwrite(bad, "quarantine", "bad_france_archives")
    if records is None:
        records = spark.createDataFrame([], "position long, " + ", ".join(f"{c} string" for c in RAW_FIELDS))
    return warehouse.overwrite(records, "raw", "raw_france_archive")
