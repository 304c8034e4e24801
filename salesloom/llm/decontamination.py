"""Benchmark decontamination with a generalised suffix automaton.

The normalised words of all benchmark items build one automaton that
accepts every run of consecutive words of any item.  A document's words
stream through it while it tracks the longest run that ends at each word.
Wherever that run holds a whole window (``WINDOW_WORDS`` consecutive words
of an item, or a shorter item as a whole), the window's words are hit.

Runs of words that no item uses cannot hold a window and are passed over
without stepping the automaton.  Items are packed into automata of at most
``BLOCK_WORDS`` words, so what a task holds has a fixed bound; a larger
benchmark takes one pass over the documents for each automaton, and cutting
takes further passes over the documents that were cut.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from salesloom.llm.batches import folded_words, table, text_chunks, utf8
from salesloom.sources.warehouse import checkpoint_root

WINDOW_WORDS = 10
BLOCK_WORDS = 200_000
MAX_COVERAGE = 0.5

# Finds the words that folded_words returns.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class ItemAutomaton:
    """Suffix automaton over the words of several items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW_WORDS):
        self.items = [item_id for item_id, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        self.next, self.link, self.length = [{}], [-1], [0]
        coded = [[self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words] for _, words in items]
        for words in coded:
            state = 0
            for word in words:
                state = self._extend(state, word)
        windows = self._windows(coded, window)
        self.shortest = min((n for found in windows.values() for n, _ in found), default=window)
        # Per state, the windows that end wherever the state is reached,
        # longest first: its own and those of its suffixes.
        self.ending: list[list] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            above = self.ending[self.link[state]]
            self.ending[state] = sorted(windows[state], reverse=True) + above if state in windows else above

    def _add(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            target = self.next[last][word]
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state != -1:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def _windows(self, coded: list[list[int]], window: int) -> dict[int, list]:
        """Per state, (words, items) of the windows it stands for."""
        owners: dict[tuple[int, int], set[int]] = {}
        for item, words in enumerate(coded):
            state, size = 0, min(window, len(words))
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= size:
                    holder = state
                    while self.length[self.link[holder]] >= size:
                        holder = self.link[holder]
                    owners.setdefault((holder, size), set()).add(item)
        found: dict[int, list] = {}
        for (state, size), items in owners.items():
            found.setdefault(state, []).append((size, sorted(items)))
        return found

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Merged spans (first word, word after the last) that windows
        cover, and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        if len(words) < self.shortest:
            return spans, items
        codes = np.full(len(words) + 2, -1)
        codes[1:-1] = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(codes >= 0))
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= self.shortest
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            state = length = 0
            for at, word in enumerate(codes[start + 1:end + 1].tolist(), start + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state = self.next[state][word]
                length += 1
                whole = [w for w in self.ending[state] if w[0] <= length]
                if whole:
                    first = at - whole[0][0]
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, at))
                    for _, owners in whole:
                        items.update(owners)
        return spans, items


def item_blocks(items: DataFrame, window: int = WINDOW_WORDS) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items (item_id, text) for one automaton after the other, each of
    a bounded number of words.  Items without words have no window."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string").alias("item_id"), utf8("text").alias("text")).toLocalIterator():
        words = folded_words(bytes(row.text))
        # An item too long for one block goes on in the next, overlapping
        # by a window less one word, so every window lies in some block.
        while words:
            room = max(BLOCK_WORDS - size, window)
            block.append((row.item_id or "", words[:room]))
            size += min(room, len(words))
            words = words[room - window + 1:] if len(words) > room else []
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    yield block


NO_SPANS = "CAST(array() AS array<struct<first: int, end: int>>)"
LEAKS = "struct<n_words: long, spans: array<struct<first: int, end: int>>, items: array<string>>"
_LEAKS = pa.struct([("n_words", pa.int64()),
                    ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                    ("items", pa.list_(pa.string()))])


def _leaks(docs: DataFrame, automaton: ItemAutomaton, text: str = "text"):
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    @F.arrow_udf(LEAKS)
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in text_chunks(batches):
            rows = []
            for text in texts:
                words = folded_words(text)
                spans, items = known.scan(words)
                rows.append((len(words), [{"first": a, "end": b} for a, b in spans],
                             sorted({known.items[i] for i in items})))
            yield pa.StructArray.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _LEAKS)],
                                             fields=list(_LEAKS))

    return leaks(utf8(docs[text]))


def benchmark_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its leaked passages.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a
    window) and items, the sorted ids of the items whose windows occur.
    NULL and empty texts have no words and no hits."""
    checkpoint_root(docs.sparkSession)
    found = docs.select("doc_id", "text", F.expr(NO_SPANS).alias("spans"),
                        F.expr("CAST(array() AS array<string>)").alias("items"))
    for nth, block in enumerate(item_blocks(items, window)):
        found = found.checkpoint() if nth else found
        found = found.withColumn("leaks", _leaks(found, ItemAutomaton(block, window))).select(
            "doc_id", "text", "leaks.n_words", F.concat("spans", "leaks.spans").alias("spans"),
            F.array_union("items", "leaks.items").alias("items"))
    hit = F.expr("""aggregate(array_sort(spans), named_struct('upto', 0, 'n', 0L),
        (a, s) -> named_struct('upto', greatest(a.upto, s.end), 'n', a.n + greatest(s.end - greatest(a.upto, s.first), 0)),
        a -> a.n)""")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.array_sort("items").alias("items"))


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of each span and what lies between them."""
    at = [m.span() for m in WORD.finditer(text)]
    kept, upto = [], 0
    for first, end in spans:
        kept.append(text[upto:at[first][0]])
        upto = at[end - 1][1]
    return b"".join([*kept, text[upto:]])


def _cut_by_one(docs: DataFrame, automaton: ItemAutomaton) -> DataFrame:
    """``docs`` (a column ``row``) and ``_clean``: the text of the row
    without any window, NULL if it had none, and the share of its words that
    were cut."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    @F.arrow_udf("struct<text: string, coverage: double>")
    def cleaned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in text_chunks(batches):
            cut, coverage = [], []
            for text in texts:
                words = before = folded_words(text)
                changed = False
                while spans := known.scan(words)[0]:
                    text, changed = cut_spans(text, spans), True
                    words = folded_words(text)
                cut.append(text.decode("utf-8", "replace") if changed else None)
                coverage.append(1 - len(words) / len(before) if changed else 0.0)
            yield pa.StructArray.from_arrays([pa.array(cut, pa.string()), pa.array(coverage, pa.float64())],
                                             names=["text", "coverage"])

    # Else the filter and the new columns would each clean the texts.
    return docs.withColumn("_clean", cleaned.asNondeterministic()(utf8("row.text")))


@F.arrow_udf(BinaryType())
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without their spans, which may overlap."""
    cut = []
    for text, found in zip(texts, spans):
        merged: list[tuple[int, int]] = []
        for first, end in sorted((s["first"], s["end"]) for s in found.as_py()):
            if merged and merged[-1][1] >= first:
                first, end = merged[-1][0], max(end, merged.pop()[1])
            merged.append((first, end))
        cut.append(cut_spans(text.as_py(), merged))
    return pa.array(cut, pa.binary())


def _cut_by_many(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """As ``_cut_by_one``, for items of several automata.  All of them see
    the same text before anything is cut from it, and see again what was
    cut, so the result does not depend on how items are dealt."""
    columns, settled = docs.columns, []
    todo = docs.select("*", utf8("row.text").alias("_now"), F.lit(0).cast("long").alias("_before"))
    while not settled or not todo.isEmpty():
        todo = todo.withColumn("_spans", F.expr(NO_SPANS))
        for block in item_blocks(items, window):
            todo = todo.withColumn("_leaks", _leaks(todo, ItemAutomaton(block, window), "_now")).select(
                *columns, "_now", F.greatest("_before", "_leaks.n_words").alias("_before"),
                F.col("_leaks.n_words").alias("_left"), F.concat("_spans", "_leaks.spans").alias("_spans")).checkpoint()
        settled.append(todo.where(F.size("_spans") == 0).select(*columns, F.when(F.col("_left") < F.col("_before"), F.struct(
            F.make_valid_utf8(F.col("_now").cast("string")).alias("text"), (1 - F.col("_left") / F.col("_before")).alias("coverage")))
            .otherwise(F.struct(F.lit(None).cast("string").alias("text"), F.lit(0.0).alias("coverage"))).alias("_clean")))
        todo = todo.where(F.size("_spans") > 0).select(*columns, _without("_now", "_spans").alias("_now"), "_before")
    return reduce(DataFrame.unionAll, settled)


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                 max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without benchmark passages, with the same columns.

    Every span covered by windows is cut from its text, again until the
    joined remainder holds none; ``n_chars``, if there, follows.  A document
    of which more than ``max_coverage`` of the words are cut is dropped.
    Texts without a hit, NULL ones too, stay as they are."""
    checkpoint_root(docs.sparkSession)
    blocks = item_blocks(items, window)
    first, more = next(blocks), next(blocks, None)
    # The whole row as one column, since its own may have any name.
    rows = docs.select(F.struct("*").alias("row"))
    marked = _cut_by_many(rows, items, window) if more else _cut_by_one(rows, ItemAutomaton(first, window))
    new = {"text": F.coalesce("_clean.text", "row.text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("_clean.text").isNull(), F.col("row.n_chars")).otherwise(
            F.length("_clean.text").cast(docs.schema["n_chars"].dataType))
    return marked.where(F.col("_clean.coverage") <= max_coverage).select(
        *[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_leaks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Benchmark passages of ten words in all documents."""
    found = benchmark_leaks(table(spark, landing_dir, "documents"), table(spark, landing_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
