"""Language identification by multinomial naive Bayes.

Texts are lower-cased and reduced to letters with single spaces between
words.  Their character n-grams are hashed into a fixed number of buckets.
A model is one matrix of log-probabilities, bucket by language, small
enough to broadcast; numpy sums the rows of a batch's n-grams per text.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.batches import table, text_chunks, utf8

NGRAMS = (2, 3)
BUCKETS = 1 << 15
UNKNOWN = "und"
GRAMS_AT_ONCE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letters_of(text: str) -> np.ndarray:
    """Code points of a text in lower case, each run of other characters
    than letters as one space, with a space at both ends; empty when the
    text has no letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return codes[:0]
    kept = letter.copy()
    kept[0] = True
    kept[1:] |= letter[:-1]
    return np.where(letter, codes, 32)[kept]


def grams_of(codes: np.ndarray) -> np.ndarray:
    """Buckets of all n-grams."""
    codes = codes.astype(np.uint64)
    found = []
    for n in NGRAMS:
        gram = np.full(max(0, len(codes) - n + 1), n, np.uint64)
        for i in range(n):
            gram = gram * np.uint64(1_000_003) + codes[i:len(codes) - n + 1 + i]
        found.append((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKETS.bit_length() + 1))
    return np.concatenate(found).astype(np.int64)


class LanguageModel:
    """Log-probabilities (bucket by language) and log-priors."""

    def __init__(self, languages: list[str], counts: np.ndarray, documents: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.weights = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)
        self.prior = np.log(documents / documents.sum())

    def predict(self, text: str) -> tuple[int, float]:
        """The likeliest language's position and its probability; -1 for a
        text without letters."""
        codes = letters_of(text)
        if not len(codes) or not self.languages:
            return -1, 0.0
        total = self.prior.copy()
        for start in range(0, len(codes), GRAMS_AT_ONCE):
            grams = grams_of(codes[start:start + GRAMS_AT_ONCE + max(NGRAMS) - 1])
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return best, float(1 / np.exp(total - total[best]).sum())


def rows_per_language(counts: list[int], train_rows: int) -> int:
    """How many rows of each language to learn from, where smaller ones
    give all they have and leave the rest to the others."""
    left, counts = train_rows, sorted(counts)
    for nth, size in enumerate(counts):
        share = left // (len(counts) - nth)
        if size > share:
            return max(share, 1)
        left -= size
    return max(counts, default=0)


def train(labelled: DataFrame, train_rows: int | None = None) -> LanguageModel:
    """Learn from all rows (text, lang) with both set.

    With ``train_rows`` at most about so many are read, chosen by a hash of
    the row, as many of each language where it has them; how common a
    language is comes from all rows.  Tasks count n-grams; the driver gets one count per language and
    bucket.  Without labelled rows the model knows no language and finds
    ``und`` everywhere."""
    labelled = sample = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    total = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if train_rows and sum(total.values()) > train_rows:
        share, parts = rows_per_language(list(total.values()), train_rows), 1 << 30
        taken = F.create_map(*[F.lit(x) for language, size in total.items() for x in (language, parts * min(share, size) // size)])
        sample = labelled.where(F.pmod(F.xxhash64(*labelled.columns), F.lit(parts)) < taken[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch["lang"].to_pylist()
            texts = chain.from_iterable(text_chunks([batch["text"]]))
            for language, text in zip(languages, texts):
                held = counts.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
                codes = letters_of(text.decode("utf-8", "replace"))
                held[:BUCKETS] += np.bincount(grams_of(codes), minlength=BUCKETS)
                held[BUCKETS] += 1
        for language, held in counts.items():
            used = np.flatnonzero(held)
            yield pa.RecordBatch.from_pydict({"lang": [language] * len(used), "bucket": used, "n": held[used]})

    rows = (sample.select("lang", utf8("text").alias("text")).mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[rows["bucket"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    return LanguageModel(languages, counts[:BUCKETS], np.array([total[language] for language in languages], float))


def identify(docs: DataFrame, model: LanguageModel):
    """A column struct<lang, score> with the language of column ``text``
    and its probability; ``und`` and 0 for NULL texts and those without a
    letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        names = [*known.languages, UNKNOWN]
        for texts in text_chunks(batches):
            found = [known.predict(text.decode("utf-8", "replace")) for text in texts]
            yield pa.StructArray.from_arrays([pa.array([names[i] for i, _ in found], pa.string()),
                                              pa.array([score for _, score in found], pa.float64())],
                                             names=["lang", "score"])

    return predict(utf8(docs["text"]))


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told, with their columns.  A
    model that has learned no language rejects nothing."""
    if not model.languages:
        return docs
    return docs.where(identify(docs, model)["lang"] != UNKNOWN)


def _remainder(parts: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def language_model(docs: DataFrame) -> LanguageModel:
    """A model from the documents outside the held-out third."""
    return train(docs.where(F.coalesce(_remainder(3), F.lit(0)) != 1).select("doc_id", "text", "lang"))


def document_languages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, landing_dir, "documents")
    found = docs.withColumn("found", identify(docs, language_model(docs)))
    return found.select("doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
