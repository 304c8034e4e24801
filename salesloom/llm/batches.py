"""Helpers shared by the operators that work on Arrow batches."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 500_000

# Each byte of a word in lower case, every other byte as a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
              for b in range(256))


def table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{landing_dir}/{name}.parquet")


def utf8(column) -> Column:
    """A text column as its UTF-8 bytes, NULL as none, so that a task reads
    the bytes in place and ill-formed text cannot fail it."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def text_chunks(batches: Iterable[pa.Array]) -> Iterator[list[bytes]]:
    """Consecutive lists of the batches' binary values, each list of about
    ``CHUNK_BYTES`` or one longer value, which bounds a task's memory
    whatever the length of the texts."""
    for batch in batches:
        held, size = [], 0
        for value in batch:
            text = value.as_py() or b""
            held.append(text)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield held
                held, size = [], 0
        if held:
            yield held


def folded_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of digits, letters and characters
    beyond ASCII, with A-Z in lower case."""
    return text.translate(_FOLD).split()


def sample_rows(rows: DataFrame, at_most: int, total: int) -> DataFrame:
    """About ``at_most`` of ``total`` rows, chosen by a hash of the whole
    row, so that a rerun or a retried task takes the same ones."""
    if total <= at_most:
        return rows
    parts = 1 << 30
    return rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) < int(parts * at_most / total))
