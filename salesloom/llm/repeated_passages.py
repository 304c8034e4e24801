"""Removal of passages that an earlier document has, by recompression.

Words are compressed round by round, the same way everywhere: a run of one
repeated word becomes one symbol, then neighbours become pairs wherever a
left-hand symbol meets a right-hand one.  A symbol's name is a hash of what
it stands for, and the name alone decides its side in each round, so all
tasks name alike without a shared dictionary.  Whatever surrounds a window
of ``WINDOW`` words can only change symbols at its ends.  The others are the
same in every copy.

1. Reveal: each window is filed under a few neighbouring symbols of its
   interior.  The next windows mostly agree on them, so there are few such
   files.  Only windows in a file that several documents share can repeat.
2. Verify: these windows are compared by a 64-bit hash of all symbols that
   make them up.  The first document with a window keeps it.

Documents are compared in chunks of a few megabytes.  A chunk settles by
itself what its own documents share, and sends each name once, packed with
others, to the part of all names where it meets those of other chunks.  So a
passage in any number of documents costs one name for each chunk, and texts
move once.
"""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.batches import table

WINDOW = 13
# Bytes of text that are compared in one task at a time.
CHUNK_BYTES = 2_000_000
# Neighbouring symbols that a window is filed under.
FILED = 3
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _named(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A name for each ordered pair of numbers."""
    mixed = (first ^ (second + _ODD) * _ODD) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD
    return mixed ^ (mixed >> np.uint64(29))


def _runs(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One symbol for each run of equal names, where it starts and how long
    it is, and the run of each name."""
    starts = np.flatnonzero(np.append(True, names[1:] != names[:-1])[:len(names)])
    lengths = np.diff(np.append(starts, len(names)))
    symbols = np.where(lengths > 1, _named(names[starts], lengths.astype(np.uint64)), names[starts])
    return symbols, starts, lengths, np.repeat(np.arange(len(starts)), lengths)


def _paired(symbols: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols with each left-hand one and a right-hand one after it made
    one; which were right-hand; and the new place of each."""
    right = (symbols >> np.uint64(7 * level % 61) & np.uint64(1)).astype(bool)
    joins = np.append(False, ~right[:-1] & right[1:])[:len(symbols)]
    place, seconds = np.cumsum(~joins) - 1, np.flatnonzero(joins)
    paired = symbols[~joins]
    paired[place[seconds]] = _named(symbols[seconds - 1], symbols[seconds])
    return paired, right, place


def filing_symbols(names: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """The symbol under which each window is filed: of every ``FILED``
    neighbouring symbols that any copy of the window must hold too, those
    with the least hash, which the next window most likely has as well."""
    symbols, _, _, run = _runs(names)
    first, end = run[starts] + 1, run[starts + window - 1]
    inside = first < end
    first, end = first[inside], end[inside]
    symbols, right, place = _paired(symbols, 1)
    # A symbol at the end may pair with one outside the window.
    first, end = first + right[first], end - ~right[end - 1]
    inside[inside] = kept = first < end
    first, end = place[first[kept]], place[end[kept] - 1] + 1
    filed = names[starts]
    for size in range(1, FILED + 1):
        joined = symbols if size == 1 else _named(joined[:-1], symbols[size - 1:])
        held = end - first >= size
        if not held.any():
            break
        at, last = first[held], end[held] - size
        least = joined[at]
        for step in range(1, int((last - at).max()) + 1 if size == FILED else 1):
            least = np.minimum(least, joined[np.minimum(at + step, last)])
        filed[np.flatnonzero(inside)[held]] = least
    return filed


def window_names(names: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """A name for each window, the same for equal ones: a 64-bit hash of all
    symbols that make it up, taken off its ends level by level."""
    covered = np.zeros(len(names) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    covered = np.cumsum(covered)[:-1] > 0
    starts = np.cumsum(covered)[starts] - 1
    names = names[covered]
    found, still = np.zeros(len(starts), np.uint64), np.arange(len(starts))

    def take(gone, symbols: np.ndarray) -> None:
        found[still] = _named(found[still], np.where(gone, symbols, np.uint64(0)))

    # Runs at a window's ends may go on outside it.
    symbols, begins, lengths, run = _runs(names)
    first, end = run[starts], run[starts + window - 1]
    take(True, _named(names[starts], (np.minimum(begins[first] + lengths[first], starts + window) - starts).astype(np.uint64)))
    take(first != end, _named(names[starts + window - 1],
                              (starts + window - np.maximum(begins[end], starts)).astype(np.uint64)))
    first, level = first + 1, 0
    while len(still := still[inside := first < end]):
        level += 1
        first, end = first[inside], end[inside]
        before = symbols
        symbols, right, place = _paired(before, level)
        gone_first, gone_last = right[first], ~right[end - 1]
        take(gone_first, before[first])
        take(gone_last, before[end - 1])
        first, end = first + gone_first, end - gone_last
        left = first < end
        still, first, end = still[left], place[first[left]], place[end[left] - 1] + 1
    return found


class Texts:
    """Several texts as one row of words, and the windows inside each."""

    def __init__(self, texts: list[bytes], window: int):
        words = [text.split() for text in texts]
        self.window = window
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(self.sizes)
        count = int(self.sizes.sum())
        self.names = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, count)
        self.starts = np.flatnonzero(np.arange(count) + window <= np.repeat(self.ends, self.sizes))
        self.filed = filing_symbols(self.names, self.starts, window)

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """The text in which each window lies."""
        return np.searchsorted(self.ends, starts, side="right")

    def named(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows filed under the symbols ``shared``, and their names."""
        starts = self.starts[np.isin(self.filed, shared)]
        return starts, window_names(self.names, starts, self.window)


def _lists(values: np.ndarray, owners: np.ndarray, count: int) -> pa.ListArray:
    """The values of each owner below ``count``; owners are in order."""
    offsets = np.searchsorted(owners, np.arange(count + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(np.int64, copy=False)


class Chunk:
    """The documents (doc_id, text) of one chunk, and what they share."""

    def __init__(self, docs: pa.Table, window: int):
        self.ids = docs["doc_id"].to_numpy()
        self.texts = docs["text"].to_pylist()
        self.own = Texts([text or b"" for text in self.texts], window)

    def holders(self, names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct names of the windows at ``starts``, and the least and
        greatest document with each."""
        docs = self.ids[self.own.owners(starts)]
        # The next window mostly has the same.
        new = np.append(True, (names[1:] != names[:-1]) | (docs[1:] != docs[:-1]))[:len(names)]
        names, docs = names[new], docs[new]
        order = np.lexsort((docs, names))
        names, docs = names[order], docs[order]
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1])[:len(names)])
        return names[first], docs[first], docs[np.append(first[1:], len(names))[:len(first)] - 1]

    def candidates(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows that may repeat, and their names, given the symbols
        ``shared`` with other chunks."""
        symbols, least, most = self.holders(self.own.filed, self.own.starts)
        return self.own.named(np.append(symbols[least < most], shared))


def _dealt(chunk: int, parts: int, names: np.ndarray, docs: np.ndarray | None = None) -> pa.Table:
    """The names of a chunk, with a document for each, as one row for each
    part of all names."""
    part = (names % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part = part[order]
    return pa.table({"chunk": pa.array([chunk] * parts, pa.int64()), "part": pa.array(range(parts), pa.int64()),
                     "names": _lists(names[order], part, parts),
                     "docs": pa.nulls(parts, pa.list_(pa.int64())) if docs is None else _lists(docs[order], part, parts)})


def _met(rows: pa.Table) -> pa.Table:
    """Per chunk, its names that other chunks have too or, where they come
    with documents, that a smaller document of another chunk has."""
    names, docs = _flat(rows["names"]), _flat(rows["docs"])
    owners = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["names"]).to_numpy())
    order = np.lexsort((docs, names)) if len(docs) else np.argsort(names)
    names, owners = names[order], owners[order]
    again = np.append(False, names[1:] == names[:-1])[:len(names)]
    met = again if len(docs) else again | np.append(again[1:], False)[:len(names)]
    names, owners = names[met], owners[met]
    order = np.argsort(owners, kind="stable")
    return pa.table({"chunk": rows["chunk"], "earlier": pa.array([len(docs) > 0] * len(rows)),
                     "names": _lists(names[order], owners[order], len(rows))})


def cut_words(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the words marked as gone and the space after each."""
    at = [m.start() for m in WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    kept, upto = [], 0
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(text[upto:at[first]])
        upto = at[end]
    return b"".join([*kept, text[upto:]])


def remove_repeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents (doc_id, text) without the words of any ``window``
    consecutive words that a document with a smaller id has too.

    Returns doc_id, text, n_words (before) and n_removed.  Windows are judged
    on the input, not on what is left of it.  Words are runs without ASCII
    white space, compared as they are.  NULL texts stay NULL, without words.
    Rows of one id count as one document.  Rows without an id come neither
    before nor after others, and stay whole."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK_BYTES + 1
    parts = max(256, chunks // 64)

    def filed(key: tuple, rows: pa.Table) -> pa.Table:
        own = Chunk(rows, window)
        return _dealt(key[0].as_py(), parts, own.holders(own.own.filed, own.own.starts)[0])

    def compared(key: tuple, rows: pa.Table, met: pa.Table) -> pa.Table:
        own = Chunk(rows, window)
        starts, names = own.candidates(_flat(met["names"]).view(np.uint64))
        return _dealt(key[0].as_py(), parts, *own.holders(names, starts)[:2])

    def cut(rows: pa.Table, met: pa.Table) -> pa.Table:
        chunk, earlier = Chunk(rows, window), met["earlier"]
        own = chunk.own
        starts, names = chunk.candidates(_flat(met.filter(pc.invert(earlier))["names"]).view(np.uint64))
        known, least, _ = chunk.holders(names, starts)
        repeated = np.isin(names, _flat(met.filter(earlier)["names"]).view(np.uint64))
        repeated |= chunk.ids[own.owners(starts)] > least[np.searchsorted(known, names)]
        gone = np.zeros(len(own.names) + 1, np.int64)
        np.add.at(gone, starts[repeated], 1)
        np.add.at(gone, starts[repeated] + window, -1)
        marks = np.split(np.cumsum(gone)[:-1] > 0, own.ends[:-1])
        removed = [int(mark.sum()) for mark in marks]
        left = [cut_words(text, mark) if n else text for text, mark, n in zip(chunk.texts, marks, removed)]
        return pa.table({"doc_id": rows["doc_id"], "text": pa.array(left, pa.binary()),
                         "n_words": pa.array(own.sizes), "n_removed": pa.array(removed, pa.int64())})

    def by_part(names: DataFrame) -> DataFrame:
        return names.groupBy("part").applyInArrow(_met, "chunk long, earlier boolean, names array<long>")

    # All three steps group the same columns of the texts, so these move once.
    texts = (docs.where("doc_id IS NOT NULL")
             .select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"), "doc_id", F.col("text").cast("binary").alias("text"))
             .groupBy("chunk"))
    dealt = "chunk long, part long, names array<long>, docs array<long>"
    shared = by_part(texts.applyInArrow(filed, dealt))
    repeated = by_part(texts.cogroup(shared.groupBy("chunk")).applyInArrow(compared, dealt))
    kept = (texts.cogroup(shared.union(repeated).groupBy("chunk"))
            .applyInArrow(cut, "doc_id long, text binary, n_words long, n_removed long"))
    whole = docs.where("doc_id IS NULL").select(
        "doc_id", "text", F.coalesce(F.regexp_count("text", F.lit(WORD.pattern.decode())), F.lit(0)).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_removed"))
    return kept.withColumn("text", F.col("text").cast("string")).union(whole)


def unrepeated_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All documents without passages of thirteen words or more that an
    earlier document has, as a digest of the words left."""
    kept = remove_repeated(table(spark, landing_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D ]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
