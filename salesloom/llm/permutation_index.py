"""Nearest neighbours through a permutation index.

Near vectors see a set of pivots in nearly the same order.  So each vector
is represented by its ``PREFIX`` nearest pivots in order, and posted, with
the place the pivot has in that order, in the inverted file of each.  A
query reads the files of its own nearest pivots, ranks what it meets by
footrule distance (how far the pivots' places moved), and the best
``RERANKED`` are ranked again by true distance.  The last distance among
their nearest is a limit: by the triangle inequality, a vector is farther
than that when its distance to some pivot differs by more from the query's.
Every vector not ruled out this way is measured too, so results are exact.

The index is dealt by hash into shards of about ``SHARD_VECTORS`` vectors,
each with inverted files of its own; every query visits every shard in
blocks of at most ``QUERY_BLOCK``, and its best finds are merged.  Equal
vectors are one entry that keeps the few smallest ids that any query can
ask for, so a vector with any number of copies stays small.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.llm.batches import sample_rows, table
from salesloom.sources.warehouse import checkpoint_root

PIVOTS = 256
PREFIX = 64
SHARD_VECTORS = 8192
QUERY_BLOCK = 16_384
RERANKED = 2000
# Pivots whose distances may rule a vector out, the query's nearest.
BOUNDING = 16
# Rounding of a pivot distance, as a share of the longest vector.
ROUNDING = 1e-5


def spread_pivots(drawn: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` of the drawn vectors, each the farthest from those
    before it, so that a group of near copies does not use them up."""
    chosen, apart = [], np.full(len(drawn), np.inf)
    while len(chosen) < min(PIVOTS, len(drawn)):
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((drawn - drawn[chosen[-1]]) ** 2).sum(axis=1))
    return drawn[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each vector to each pivot."""
    squares = (vectors ** 2).sum(axis=1)[:, None] - 2 * vectors @ pivots.T + (pivots ** 2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


def pivot_order(apart: np.ndarray) -> np.ndarray:
    """The nearest ``PREFIX`` pivots of each vector, nearest first."""
    return np.argsort(apart, axis=1, kind="stable")[:, :PREFIX]


class InvertedFiles:
    """Per pivot, the vectors that have it among their nearest, and where."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        self.vectors, self.pivots = vectors, pivots
        apart = pivot_distances(vectors, pivots)
        self.apart = np.ascontiguousarray(apart.T)
        order = pivot_order(apart)
        posted = np.argsort(order, axis=None, kind="stable")
        ends = np.cumsum(np.bincount(order.ravel(), minlength=len(pivots)))[:-1]
        self.files = list(zip(np.split(posted // order.shape[1], ends), np.split(posted % order.shape[1], ends)))

    def distances(self, entries: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.vectors[entries] - query) ** 2).sum(axis=1))

    def search(self, queries: np.ndarray, found: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query, the nearest ``found`` entries and their distances."""
        results = []
        prefix, first = min(PREFIX, len(self.pivots)), min(max(RERANKED, found), len(self.vectors))
        longest = np.sqrt(max((m ** 2).sum(axis=1).max(initial=0) for m in (self.vectors, queries, self.pivots)))
        seen = pivot_distances(queries, self.pivots)
        for query, own, nearest in zip(queries, seen, pivot_order(seen)):
            # A pivot that only one of the two has counts as moved to the
            # end; the sum falls by what shared pivots spare.
            spared = np.zeros(len(self.vectors), np.int64)
            for place, pivot in enumerate(nearest):
                entries, places = self.files[pivot]
                spared[entries] += 2 * prefix - place - places - np.abs(place - places)
            ranked = np.argpartition(-spared, first - 1)
            best, others = ranked[:first], ranked[first:]
            distance = self.distances(best, query)
            if len(others):
                limit = np.partition(distance, found - 1)[found - 1] + ROUNDING * longest
                for pivot in nearest[:BOUNDING]:
                    others = others[~(np.abs(self.apart[pivot, others] - own[pivot]) > limit)]
                best = np.concatenate([best, others])
                distance = np.concatenate([distance, self.distances(others, query)])
            nearest_first = np.lexsort((best, distance))[:found]
            results.append((best[nearest_first], distance[nearest_first]))
        return results


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) that take part: with an id, and a vector
    that is not zero and has finite components only.  Repeated ids keep
    their least vector."""
    finite = ("vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0)"
              " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    return vectors.where(finite).groupBy("vec_id").agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding"))


def nearest(vectors: DataFrame, is_query, neighbours: int = 10) -> DataFrame:
    """The nearest vectors of each row of ``vectors`` (vec_id, embedding)
    for which the column ``is_query`` holds, itself aside.

    Returns query_id, rank from 1, vec_id and the Euclidean distance as
    score, ties to the smaller vec_id; all candidates when there are fewer
    than ``neighbours``.  Only vectors of one length are comparable, so each
    is searched among those of its own."""
    checkpoint_root(vectors.sparkSession)
    rows = usable(vectors).checkpoint()
    lengths = [r[0] for r in rows.select(F.size("embedding")).distinct().collect()]
    return reduce(DataFrame.unionAll, (_nearest_alike(rows.where(F.size("embedding") == length), is_query, neighbours)
                                       for length in sorted(lengths) or [0]))


def _nearest_alike(rows: DataFrame, is_query, neighbours: int) -> DataFrame:
    """``nearest`` for usable vectors of one length."""
    queries = rows.where(is_query)
    # A query may leave out itself, so one more id than it returns.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    entries = (rows.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= neighbours + 1)
               .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    total, different = rows.agg(F.count(F.lit(1)), F.countDistinct(F.xxhash64("embedding"))).first()
    drawn = sample_rows(rows.select("embedding"), 4 * PIVOTS, different).distinct().collect()
    pivots = spread_pivots(np.array(sorted(r.embedding for r in drawn)))
    shards = total // SHARD_VECTORS + 1
    blocks = queries.count() // QUERY_BLOCK + 1

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if shard.num_rows and asked.num_rows:
            ids = shard["ids"].to_pylist()
            order = sorted(range(len(ids)), key=lambda i: ids[i][0])
            matrix = [np.array(t["embedding"].combine_chunks().flatten()).reshape(t.num_rows, -1) for t in (shard, asked)]
            index = InvertedFiles(matrix[0][order], pivots)
            for query, (entries, distances) in zip(asked["query_id"].to_pylist(), index.search(matrix[1], neighbours + 1)):
                hits = [(d, i) for e, d in zip(entries.tolist(), distances.tolist()) for i in ids[order[e]] if i != query]
                for distance, vec_id in sorted(hits)[:neighbours]:
                    found["query_id"].append(query)
                    found["vec_id"].append(vec_id)
                    found["score"].append(distance)
        return pa.table(found, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    index = entries.select("ids", "embedding", F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("shard"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding",
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    hits = (index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
            .applyInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten nearest vectors of each hundredth embedding, by id."""
    return nearest(table(spark, landing_dir, "embeddings"), F.col("vec_id") % 100 == 0)
