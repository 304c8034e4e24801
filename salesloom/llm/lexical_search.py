"""Ranked lexical search by sequential reads of impact-sorted lists.

Each query term has a list of the documents that hold it, highest impact on
the score first.  All lists of a query are read front to back, with no
lookup by document.  What was read of a document is the lower end of its
score; adding the impact last read in each list where it has not turned up
yet gives the upper end.  Reading ends once every document that can still
reach the best has a final score, so membership, ties and scores are exact.

The lists are built in shards of at most ``SHARD_DOCS`` documents, where
their texts lie: the best of all documents are among the best of the shards,
so only those move.  Queries are taken in blocks of about ``BLOCK_TERMS``
terms, each one pass over the documents, so what a task holds is bounded.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.llm.batches import folded_words, table, text_chunks, utf8

SHARD_DOCS = 16_384
SHARD_POSTINGS = 2_000_000
BLOCK_TERMS = 200_000
FIRST_READ = 64
# Keys of the corpus totals among the document counts of terms.
DOCUMENTS, WORDS = -1, -2


def term_counts(texts: list[bytes], terms: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text, and as (text, term, count) how often each
    text holds each of ``terms``."""
    words = [folded_words(text) for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.fromiter(map(terms.get, chain.from_iterable(words), repeat(-1)), np.int64, sizes.sum())
    held = codes >= 0
    pairs, counts = np.unique(np.repeat(np.arange(len(texts)), sizes)[held] * len(terms) + codes[held], return_counts=True)
    return sizes, pairs // max(len(terms), 1), pairs % max(len(terms), 1), counts


def corpus_counts(docs: DataFrame, terms: dict[bytes, int]) -> dict[int, int]:
    """How many texts hold each term, how many hold any word at all, and
    how many words they have together."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, words = np.zeros(len(known.value), np.int64), 0, 0
        for texts in text_chunks(batch.column(0) for batch in batches):
            sizes, _, held, _ = term_counts(texts, known.value)
            holders += np.bincount(held, minlength=len(holders))
            documents += int((sizes > 0).sum())
            words += int(sizes.sum())
        found = np.flatnonzero(holders)
        yield pa.record_batch({"term": pa.array([DOCUMENTS, WORDS, *found.tolist()], pa.int64()),
                               "n": pa.array([documents, words, *holders[found].tolist()], pa.int64())})

    counts = docs.select(utf8("text").alias("text")).mapInArrow(count, "term long, n long")
    return {r.term: r.n for r in counts.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, found: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents (numbers below ``documents``) with the ``found``
    highest sums of impacts above zero, and all that tie with the last;
    with their scores, in no order.

    ``lists`` has, per term, documents and their impacts, highest first."""
    lower = np.zeros(documents, np.int64)
    unread = np.ones((len(lists), documents), bool)
    at, step = 0, FIRST_READ
    while True:
        last = np.zeros(len(lists), np.int64)
        for term, (holders, impacts) in enumerate(lists):
            read = slice(at, at + step)
            lower[holders[read]] += impacts[read]
            unread[term, holders[read]] = False
            if at + step < len(holders):
                last[term] = impacts[at + step - 1]
        limit = max(np.partition(lower, -found)[-found], 1) if found < documents else 1
        # Documents that miss the limit with all they could still gain are out.
        near = np.flatnonzero(lower + last.sum() >= limit)
        gain = last @ unread[:, near]
        near, gain = near[lower[near] + gain >= limit], gain[lower[near] + gain >= limit]
        if not gain.any():
            return near, lower[near]
        at, step = at + step, 2 * step


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The queries (item_id, text) with their distinct terms, in blocks of a
    bounded number of terms or one larger query.  Rows of one id are one
    query; those without any term are left out."""
    block, size = [], 0
    texts = queries.groupBy("item_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    for row in texts.select("item_id", utf8("text").alias("text")).toLocalIterator():
        if terms := sorted(set(folded_words(bytes(row.text)))):
            if block and size + len(terms) > BLOCK_TERMS:
                yield block
                block, size = [], 0
            block.append((row.item_id, terms))
            size += len(terms)
    yield block


def _search_block(docs: DataFrame, queries: list[tuple[int, list[bytes]]], found: int) -> DataFrame:
    """The best documents of each shard for each query."""
    terms = {term: code for code, term in enumerate(sorted({t for _, own in queries for t in own}))}
    counts = corpus_counts(docs, terms)
    total, words = counts.get(DOCUMENTS, 0), max(counts.get(WORDS, 0), 1)
    weights = np.array([floor(1000 * log((2 * total + 2) / (2 * counts.get(c, 0) + 1))) for c in range(len(terms))], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((terms, weights, [(i, [terms[t] for t in own]) for i, own in queries]))

    def search(ids: pa.Array, postings: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        terms, _, asked = shared.value
        holders, codes, impacts = (np.concatenate(column) for column in zip(*postings))
        order = np.lexsort((-impacts, codes))
        holders, impacts = holders[order], impacts[order]
        ends = np.searchsorted(codes[order], np.arange(len(terms) + 1))
        hits = {"item_id": [], "doc_id": [], "score": []}
        for item_id, own in asked:
            lists = [(holders[ends[c]:ends[c + 1]], impacts[ends[c]:ends[c + 1]]) for c in own if ends[c] < ends[c + 1]]
            if lists:
                best, scores = best_documents(lists, len(ids), found)
                named = sorted((-score, doc is None, doc) for score, doc in zip(scores.tolist(), ids.take(pa.array(best)).to_pylist()))
                for score, _, doc in named[:found]:
                    hits["item_id"].append(item_id)
                    hits["doc_id"].append(doc)
                    hits["score"].append(-score)
        return pa.record_batch({name: pa.array(values, pa.int64()) for name, values in hits.items()})

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, _ = shared.value
        ids, postings, documents, posted = [], [], 0, 0
        for batch in batches:
            at = 0
            for texts in text_chunks([batch.column(1)]):
                sizes, holders, codes, tf = term_counts(texts, terms)
                length = 10 + 90 * sizes * total // words
                impacts = weights[codes] * (1_000_000_000 * tf // (1000 * tf + 8 * length[holders]))
                ids.append(batch.column(0).slice(at, len(texts)))
                postings.append((holders + documents, codes, impacts))
                at, documents, posted = at + len(texts), documents + len(texts), posted + len(holders)
                if documents >= SHARD_DOCS or posted >= SHARD_POSTINGS:
                    yield search(pa.concat_arrays(ids), postings)
                    ids, postings, documents, posted = [], [], 0, 0
        if ids:
            yield search(pa.concat_arrays(ids), postings)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
            .mapInArrow(shards, "item_id long, doc_id long, score long"))


def search(docs: DataFrame, queries: DataFrame, found: int = 10) -> DataFrame:
    """The ``found`` best rows of ``docs`` (doc_id, text) for each query
    (item_id, text): item_id, rank from 1, doc_id, score.

    A word is a run of digits, letters and characters beyond ASCII, A-Z in
    lower case.  Rare words weigh more, and repeats in long texts less.
    Only scores above zero count; ties go to the smaller ``doc_id``, rows
    without an id last.  NULL texts hold nothing; each row of ``docs`` is
    ranked on its own, also if it repeats; rows of one ``item_id`` are one
    query.  A query that matches nothing has no rows."""
    hits = reduce(DataFrame.unionAll, (_search_block(docs, block, found) for block in query_blocks(queries)))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= found)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_rankings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, landing_dir, "documents"), table(spark, landing_dir, "benchmark"))
