"""SimHash near-duplicates through a Gray-ordered hierarchical index.

A text's fingerprint holds, for each of 64 bits, whether more than half of
its word shingles' hashes have the bit.  Fingerprints link when at most
``max_bits`` bits differ, and documents follow links transitively.

Distinct fingerprints are indexed, not documents, so a group of copies of
any size is one entry.  With ``max_bits`` = 2, two linked fingerprints
agree on at least two of their four quarters; each fingerprint is posted
under its six pairs of quarters, which finds every link.  Inside a bucket
of postings, fingerprints are sorted by Gray rank.  That order keeps equal
leading bits together, so runs of fingerprints form the nodes of a tree
whose upper nodes hold the bit patterns their members share.  The search
walks pairs of nodes from the top, adds up the bits in which the patterns
differ, and drops a pair of whole groups once the sum passes the limit.
A bucket returns a spanning set of links, at most one per posting.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.batches import table, text_chunks, utf8
from salesloom.operators.components import connected_components
from salesloom.sources.warehouse import checkpoint_root

SEED = 42
QUARTERS = 4
LEVEL_BITS = 8
BUCKET_POSTINGS = 16_384
PAIRS_AT_ONCE = 1 << 20
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a text.  Words are runs without
    ASCII white space, A-Z in lower case.  A text of fewer words than a
    shingle is one shingle; without words the fingerprint is zero."""
    words = text.lower().split()
    if not words:
        return 0
    shift = [words[i:] for i in range(min(shingle_words, len(words)))]
    ones, total = np.zeros(64, np.int64), len(shift[-1])
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shift)), (SEED for _ in range(total)))
    for start in range(0, total, HASHES_AT_ONCE):
        part = np.fromiter(hashes, np.dtype("<u8"), count=min(HASHES_AT_ONCE, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text"):
    """A column with the fingerprint of each text, as a signed long."""
    @F.arrow_udf("long")
    def of_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches):
            found = [fingerprint(text, shingle_words) for text in texts]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return of_batch(utf8(docs[text]))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The rank of each 64-bit code in Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Start of each run of equal rows, and the end of the last."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.append(np.flatnonzero(new), len(new))


def close_pairs(keys: np.ndarray, codes: np.ndarray, max_bits: int):
    """Pairs (i, j) of rows sorted by (key, Gray rank) with equal keys and
    at most ``max_bits`` differing bits, in bounded blocks.

    Level by level, a node is a run of rows that share their key and
    leading bits.  Pairs of nodes carry the bits differing so far."""
    tree = [_runs(keys)]
    for depth in range(LEVEL_BITS, 65, LEVEL_BITS):
        tree.append(_runs(keys, codes >> np.uint64(64 - depth)))
    top = np.flatnonzero(np.diff(tree[0]) > 1)
    todo = [(0, top, top, np.zeros(len(top), np.int64))]
    while todo:
        level, a, b, differ = todo.pop()
        if level == len(tree) - 1:
            apart = a != b
            yield tree[level][a[apart]], tree[level][b[apart]]
            continue
        nodes, below = tree[level], tree[level + 1]
        first = np.searchsorted(below, nodes)
        width_a, width_b = first[a + 1] - first[a], first[b + 1] - first[b]
        ends = np.cumsum(width_a * width_b)
        cuts = [0, *np.searchsorted(ends, np.arange(PAIRS_AT_ONCE, ends[-1] if len(ends) else 0, PAIRS_AT_ONCE)), len(a)]
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            counts = (width_a * width_b)[low:high]
            pair = np.repeat(np.arange(low, high), counts)
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
            child_a = first[a[pair]] + nth // width_b[pair]
            child_b = first[b[pair]] + nth % width_b[pair]
            bits = np.uint64(64 - LEVEL_BITS * (level + 1))
            pattern = ((codes[below[child_a]] ^ codes[below[child_b]]) >> bits) & np.uint64((1 << LEVEL_BITS) - 1)
            total = differ[pair] + np.bitwise_count(pattern)
            kept = (total <= max_bits) & (child_a <= child_b)
            if kept.any():
                todo.append((level + 1, child_a[kept], child_b[kept], total[kept]))


def spanning_links(keys: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (code, code) that connect what the close pairs connect, at
    most one per row."""
    order = np.lexsort((gray_rank(codes), keys))
    keys, codes = keys[order], codes[order]
    label = np.arange(len(codes))
    for i, j in close_pairs(keys, codes, max_bits):
        while len(i):
            a, b = label[i], label[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(label, up := label[label]):
                label = up
    child = np.flatnonzero(label != np.arange(len(codes)))
    return codes[child], codes[label[child]]


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of column
    ``fingerprint`` that connect all at most ``max_bits`` bits apart."""
    if not 0 <= max_bits < QUARTERS:
        raise ValueError(f"max_bits must be from 0 to {QUARTERS - 1}")
    width = 64 // QUARTERS
    masks = []
    for same in combinations(range(QUARTERS), QUARTERS - max_bits):
        mask = sum(((1 << width) - 1) << (width * q) for q in same)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    postings = distinct.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("mask", "pattern"))
    buckets = distinct.count() * len(masks) // BUCKET_POSTINGS + 1

    def links(bucket: pa.Table) -> pa.Table:
        codes = bucket["fingerprint"].to_numpy().view(np.uint64)
        patterns = bucket["pattern"].to_numpy().view(np.uint64)
        masks_of = bucket["mask"].to_numpy()
        found = [spanning_links(patterns[m], codes[m], max_bits)
                 for m in (masks_of == k for k in np.unique(masks_of))]
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
        return pa.table({"a": a, "b": b})

    return (postings.groupBy(F.pmod(F.xxhash64("mask", "pattern"), F.lit(buckets)).alias("bucket"))
            .applyInArrow(links, "a long, b long"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``near_duplicates`` and the key of each one's component,
    its least fingerprint, which components without any id have too."""
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                         fingerprints(docs, shingle_words, text).alias("fingerprint")).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    component = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    named = classes.join(component, classes["fingerprint"] == component["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    members = named.select("fingerprint", "component").join(least, "component")
    return marked.join(members, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with its fingerprint and component.

    Returns one row per input row: ``doc_id``, ``text_hash`` (which tells
    rows with one id and different texts apart), ``fingerprint`` (signed
    long) and ``component_id``, the smallest document id reachable over
    links, the document's own included.  NULL texts are as empty ones,
    whose fingerprint is zero and links like any other.  A NULL id counts
    for a component only if it has no other."""
    return _grouped(docs, shingle_words, max_bits, doc_id, text).select("doc_id", "text_hash", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each component the row
    with the least ``doc_id`` stays, with all its columns.  Unrelated texts
    stay whether they share an id or have none."""
    first = (_grouped(docs, shingle_words, max_bits).groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("kept"))
             .select("kept.*"))
    # The whole row as one column, since its own may have any name.  Join and
    # deduplication use the same keys, so the rows move once.
    key = [F.col("doc_id").isNull().alias("no_id"), F.coalesce(F.col("doc_id"), F.lit(0)).alias("id")]
    rows = docs.select(*key, F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    names = ["no_id", "id", "text_hash"]
    return rows.join(first.select(*key, "text_hash"), names, "left_semi").dropDuplicates(names).select("row.*")


def document_fingerprints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, links
    at two or fewer differing bits."""
    groups = near_duplicates(table(spark, landing_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
