"""Toxicity scores from a convolutional text classifier.

A word's vector is the sum of two hashed embeddings, of the whole word and
of its first letters, so inflected forms share what their stem has learned.
Filters of several widths slide over the words; the strongest response of
each filter in a text feeds a logistic output.  Embeddings start from the
log-odds of their words among toxic texts, which points max pooling at
telling words from the first step.

All labelled texts train the network.  They are dealt to learners, which
start each epoch from the same weights, go through their own texts with
numpy and are averaged at its end.  So a task holds one network and a few
texts at a time, and the driver one network, however many labels there are.

Languages differ in how high clean texts score, so each language gets its
own threshold, set on rows kept out of training.  Scores are shifted to
put every threshold at 0.5.
"""

from collections.abc import Iterator
from copy import deepcopy
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.batches import folded_words, table, text_chunks, utf8
from salesloom.llm.language_id import LanguageModel, language_model

BUCKETS = 1 << 17
STEM_BYTES = 4
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
LEARNER_ROWS = 5_000
EPOCHS = 4
BATCH = 32
RATE = 0.05
CALIBRATION_SHARE = 5
CALIBRATION_LEAST = 20
# Logits are counted in steps of one part in this many.
LOGIT_PARTS = 64
# Bits that mark labelled documents, 64 to a row.
MARKS = 1 << 24
REMEMBERED_WORDS = 200_000


class WordBuckets(dict):
    """The two buckets of each word, packed in one integer.  Bucket 0 pads."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        whole = 1 + crc32(word) % (BUCKETS - 1)
        stem = 1 + crc32(word[:STEM_BYTES], 1) % (BUCKETS - 1)
        self[word] = whole | stem << 32
        return self[word]

    def of(self, words: list[bytes]) -> np.ndarray:
        """Buckets (words + padding, 2) of one text; the padding keeps
        filters from reaching into the next text."""
        found = np.zeros(len(words) + max(WIDTHS), np.int64)
        found[:len(words)] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return found.view(np.int32).reshape(-1, 2)


class ToxicityModel:
    """The network, the language model and the languages' thresholds.
    Before training the thresholds are so high that every text scores 0."""

    def __init__(self, languages: LanguageModel, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.embedding = (draw.normal(size=(BUCKETS, SIZE)) * 0.05).astype(np.float32)
        self.filters = {w: (draw.normal(size=(w, SIZE, FILTERS)) * 0.1).astype(np.float32) for w in WIDTHS}
        for kernel in self.filters.values():
            kernel[:, 0] += 1 / len(kernel)
        self.output = np.full(len(WIDTHS) * FILTERS, 0.3, np.float32)
        self.bias = np.full(1, -1, np.float32)
        self.languages = languages
        self.thresholds = np.full(len(languages.languages) + 1, 500.0)

    def parts(self) -> list[np.ndarray]:
        """The weights that training changes."""
        return [self.embedding, *self.filters.values(), self.output, self.bias]

    def start(self, seen: np.ndarray) -> None:
        """Set the embeddings to the log-odds of their words, from how many
        texts of each label (2, buckets) hold them.  All hold bucket 0."""
        odds = np.log((seen + 1) / (seen[:, :1] + 2))
        self.embedding[:, 0] = (odds[1] - odds[0]) / 2
        self.embedding[0] = 0

    def learn(self, texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, squares: list[np.ndarray], seed: int) -> None:
        """Train on texts as word buckets with labels 0 and 1, which count
        by ``weight``.  ``squares`` sums the squared gradients of each part."""
        order = np.random.default_rng(seed).permutation(len(texts))
        for start in range(0, len(order), BATCH):
            chosen = order[start:start + BATCH]
            self._step([texts[i] for i in chosen], toxic[chosen], weight, squares)

    def _step(self, texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, squares: list[np.ndarray]) -> None:
        buckets = np.concatenate(texts)
        words = self.embedding[buckets[:, 0]] + self.embedding[buckets[:, 1]]
        ends = np.cumsum([len(t) for t in texts])
        best, at = [], []
        for width, kernel in self.filters.items():
            response = sum(words[k:len(words) - width + 1 + k] @ kernel[k] for k in range(width))
            top = np.stack([e - len(t) + response[e - len(t):e - width + 1].argmax(axis=0) for t, e in zip(texts, ends)])
            at.append(top)
            best.append(np.maximum(response[top, np.arange(FILTERS)], 0))
        pooled = np.concatenate(best, axis=1)
        error = 1 / (1 + np.exp(-(pooled @ self.output + self.bias))) - toxic
        error = (error * weight[toxic] / len(texts)).astype(np.float32)
        to_pooled = error[:, None] * self.output * (pooled > 0)
        self._descend(self.output, pooled.T @ error, squares[-2])
        self.bias -= np.float32(RATE) * error.sum()
        to_embedding, touched = [], []
        for nth, (width, kernel) in enumerate(self.filters.items()):
            signal, top = to_pooled[:, nth * FILTERS:(nth + 1) * FILTERS], at[nth]
            change = np.empty_like(kernel)
            for k in range(width):
                change[k] = np.einsum("tfs,tf->sf", words[top + k], signal)
                to_embedding.append((signal[..., None] * kernel[k].T).reshape(-1, SIZE))
                touched.append(buckets[top + k].reshape(-1, 2))
            self._descend(kernel, change, squares[1 + nth])
        rows, gradient = np.concatenate(touched), np.concatenate(to_embedding)
        used, where = np.unique(rows, return_inverse=True)
        total = np.zeros((len(used), SIZE), np.float32)
        np.add.at(total, where.reshape(-1, 2), gradient[:, None])
        total[used == 0] = 0
        squares[0][used] += total ** 2
        self.embedding[used] -= RATE * total / np.sqrt(squares[0][used])

    @staticmethod
    def _descend(weights: np.ndarray, gradient: np.ndarray, squares: np.ndarray) -> None:
        squares += gradient ** 2
        weights -= RATE * gradient / np.sqrt(squares)

    def responses(self) -> np.ndarray:
        """What each bucket adds to each filter at each place in its window,
        so that scoring only looks up and adds."""
        return np.concatenate([self.embedding @ kernel[k] for kernel in self.filters.values() for k in range(len(kernel))],
                              axis=1)

    def logits(self, texts: list[np.ndarray], responses: np.ndarray) -> np.ndarray:
        buckets = np.concatenate(texts)
        added = responses[buckets[:, 0]] + responses[buckets[:, 1]]
        starts = np.cumsum([0, *(len(t) for t in texts[:-1])])
        pooled, column = [], 0
        for width in WIDTHS:
            total = np.zeros((len(added), FILTERS), np.float32)
            for k in range(width):
                total[:len(added) - k] += added[k:, column:column + FILTERS]
                column += FILTERS
            pooled.append(np.maximum(np.maximum.reduceat(total, starts), 0))
        return np.concatenate(pooled, axis=1) @ self.output + self.bias

    def calibrate(self, logits: np.ndarray, toxic: np.ndarray, language: np.ndarray, texts: np.ndarray) -> None:
        """Set the threshold of each language, and a common one for texts of
        no or a rare language, to the logit with the fewest errors.  Each
        entry stands for a number of ``texts``."""
        common = self._threshold(logits, toxic, texts)
        self.thresholds = np.full(len(self.languages.languages) + 1, common)
        for nth in range(len(self.languages.languages)):
            own = language == nth
            if min(np.bincount(toxic[own], texts[own], minlength=2)) >= CALIBRATION_LEAST:
                self.thresholds[nth] = self._threshold(logits[own], toxic[own], texts[own])

    @staticmethod
    def _threshold(logits: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
        if not len(logits):
            return 0.0
        order = np.argsort(logits)
        edges = np.concatenate([[logits[order[0]] - 1], logits[order], [logits[order[-1]] + 1]])
        label, texts = toxic[order], texts[order]
        missed = np.concatenate([[0], np.cumsum(label * texts)])
        false = np.concatenate([[0], np.cumsum((1 - label) * texts)])
        errors = (missed + false[-1] - false).astype(float)
        errors[edges[1:] == edges[:-1]] = np.inf
        least = np.flatnonzero(errors == errors.min())
        widest = least[np.argmax(edges[least + 1] - edges[least])]
        return float((edges[widest] + edges[widest + 1]) / 2)


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(b.as_buffer(), np.int32).reshape(-1, 2) for b in batch["buckets"]]


def _maybe_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents (doc_id, text) whose id has the hash of a labelled one,
    so that the join moves few texts without a label.  The table of hashes
    stays small enough to broadcast, however many labels there are."""
    mark = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(MARKS))
    bit = F.expr("shiftleft(1L, cast(mark % 64 AS int))")
    marks = labels.select(mark.alias("mark")).groupBy((F.col("mark") / 64).cast("int").alias("part")).agg(F.bit_or(bit).alias("bits"))
    return (docs.select("doc_id", "text", mark.alias("mark")).withColumn("part", (F.col("mark") / 64).cast("int"))
            .join(F.broadcast(marks), "part").where(F.col("bits").bitwiseAND(bit) != 0).select("doc_id", "text"))


def _prepared(docs: DataFrame, labels: DataFrame, languages: LanguageModel, learners: int) -> DataFrame:
    """The labelled texts as word buckets, one partition for each learner, in
    an order that a rerun or a retried task finds again.  The language is
    only told for texts kept aside."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    @F.arrow_udf("binary")
    def buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordBuckets()
        for texts in text_chunks(batches):
            yield pa.array([words.of(folded_words(t)).tobytes() for t in texts], pa.binary())

    @F.arrow_udf("int")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches):
            yield pa.array([shared.value.predict(t.decode("utf-8", "replace"))[0] for t in texts], pa.int32())

    # Dealt by the key of the join, the texts move once.
    rows = _maybe_labelled(docs, labels).repartition(learners, "doc_id").join(labels.repartition(learners, "doc_id"), "doc_id")
    return rows.select(
        "toxic", utf8("text").alias("text"), F.xxhash64("doc_id", "text").alias("place"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE)) == 0).alias("aside"),
    ).coalesce(learners).sortWithinPartitions("place", "toxic").select(
        "toxic", "aside", buckets("text").alias("buckets"),
        language(F.when(F.col("aside"), F.col("text")).otherwise(F.lit(b""))).alias("language"))


def _words_seen(rows: DataFrame) -> np.ndarray:
    """How many texts of each label hold each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(_texts(batch), batch["toxic"].to_numpy()):
                seen[label, np.unique(text)] += 1
        label, bucket = np.nonzero(seen)
        yield pa.RecordBatch.from_pydict({"toxic": label, "bucket": bucket, "n": seen[label, bucket]})

    found = (rows.select("toxic", "buckets").mapInArrow(count, "toxic long, bucket long, n long")
             .groupBy("toxic", "bucket").agg(F.sum("n").alias("n")).toPandas())
    seen = np.zeros((2, BUCKETS))
    seen[found["toxic"], found["bucket"]] = found["n"]
    return seen


def _train_epoch(rows: DataFrame, model: ToxicityModel, squares: list[np.ndarray], weight: np.ndarray, epoch: int) -> None:
    """Let every learner go through its texts, and average what they found
    for each row of weights over those that changed it."""
    shared = rows.sparkSession.sparkContext.broadcast((model, squares))

    def flat(parts: list[np.ndarray]) -> np.ndarray:
        values = np.concatenate([part.ravel() for part in parts])
        return np.pad(values, (0, -len(values) % SIZE)).reshape(-1, SIZE)

    columns = [f"{kind}{i}" for kind in ("weight", "squares") for i in range(SIZE)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, own_squares = deepcopy(shared.value)
        before = flat(own.parts())
        for batch in batches:
            own.learn(_texts(batch), batch["toxic"].to_numpy(), weight, own_squares, epoch)
        after = flat(own.parts())
        at = np.flatnonzero((after != before).any(axis=1))
        found = np.concatenate([after[at], flat(own_squares)[at]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, found.T.copy())], names=["at", *columns])

    found = (rows.select("toxic", "buckets").mapInArrow(learn, ", ".join(["at long", *[f"{c} float" for c in columns]]))
             .groupBy("at").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toPandas())
    for parts, own in ((model.parts(), columns[:SIZE]), (squares, columns[SIZE:])):
        values = flat(parts)
        values[found["at"]] = found[own]
        for part, new in zip(parts, np.split(values.ravel(), np.cumsum([part.size for part in parts]))):
            part[...] = new.reshape(part.shape)
    shared.destroy()


def _logit_counts(rows: DataFrame, model: ToxicityModel):
    """How many texts of each language and label have each logit, rounded."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def logit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        responses = shared.value.responses()
        for batch in batches:
            texts = [np.frombuffer(b.as_buffer(), np.int32).reshape(-1, 2) for b in batch]
            yield pa.array([float(shared.value.logits([t], responses)[0]) for t in texts], pa.float64())

    return (rows.select("language", "toxic", (F.round(logit("buckets") * LOGIT_PARTS) / LOGIT_PARTS).alias("logit"))
            .groupBy("language", "toxic", "logit").count().toPandas())


def train(docs: DataFrame, labels: DataFrame, languages: LanguageModel) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    All labels are used, those of both kinds with equal weight in total.  A
    fifth of them only sets the thresholds.  Without rows of both labels
    nothing counts as toxic."""
    labels = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    model = ToxicityModel(languages)
    if set(totals) != {0, 1}:
        return model
    # Every epoch reads the word buckets again.
    rows = _prepared(docs, labels, languages, -(-sum(totals.values()) // LEARNER_ROWS)).persist(StorageLevel.DISK_ONLY)
    try:
        learned = rows.where("NOT aside")
        seen = _words_seen(learned)
        model.start(seen)
        weight = seen[:, 0].sum() / 2 / seen[:, 0].clip(1)
        squares = [np.full_like(part, 1e-2) for part in model.parts()]
        for epoch in range(EPOCHS):
            _train_epoch(learned, model, squares, weight, epoch)
        found = _logit_counts(rows.where("aside"), model)
        if seen.any() or len(found):
            model.calibrate(*(found[c].to_numpy() for c in ("logit", "toxic", "language", "count")))
    finally:
        rows.unpersist()
    return model


def toxicity(docs: DataFrame, model: ToxicityModel):
    """A column with the toxicity of column ``text``, from 0 to 1; from 0.5
    on a text counts as toxic.  NULL texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, words = shared.value, WordBuckets()
        responses = known.responses()
        for texts in text_chunks(batches):
            logits = known.logits([words.of(folded_words(t)) for t in texts], responses)
            language = [known.languages.predict(t.decode("utf-8", "replace"))[0] for t in texts]
            yield pa.array(1 / (1 + np.exp(known.thresholds[language] - logits.astype(np.float64))))

    return score(utf8(docs["text"]))


def keep_clean(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.5, with their columns."""
    return docs.where(toxicity(docs, model) < 0.5)


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labelled documents outside the held-out fifth."""
    return train(docs, labels.where(~_held_out()), language_model(docs))


def document_toxicity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels of four fifths."""
    docs = table(spark, landing_dir, "documents")
    model = toxicity_model(docs, table(spark, landing_dir, "labels"))
    return docs.select("doc_id", _held_out().alias("held_out"), toxicity(docs, model).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
