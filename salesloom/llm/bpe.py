"""BPE encoding that speculates and verifies, and decoding.

A vocabulary with word-end symbols encodes each word on its own, so every
distinct word is encoded once and texts are gathered from the results.
For a new word, greedy longest match proposes tokens.  The proposal equals
what the merge rules give if every adjacent pair of tokens is compatible:
no merge across their border comes before the merges that built the two.
numpy checks all pairs of a batch of words together; only words with an
incompatible pair are merged rule by rule.
"""

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.batches import table, text_chunks, utf8

WORD_END = "</w>"
PIECE = regex.compile(r"\p{L}+|'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\s\p{L}\p{N}]+")
REMEMBERED_WORDS = 300_000
NEVER = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it
    is printable in Latin-1, else the next character from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens and merge rules of a ``tokenizers`` file for a lower-case BPE
    with word ends.  Base tokens have no merge; the others' rule gives
    their rank and their two parts."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"not a BPE vocabulary with word end {WORD_END}")
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        size = 1 + max(chain(self.ids.values(), self.special.values()))
        self.tokens = [""] * size
        for token, token_id in chain(self.ids.items(), self.special.items()):
            self.tokens[token_id] = token
        self.rank = np.full(size, -1, np.int32)
        self.left, self.right = np.arange(size), np.arange(size)
        rules = []
        for rank, (left, right) in enumerate(model["merges"]):
            pair, merged = (self.ids[left], self.ids[right]), self.ids[left + right]
            rules.append((pair[0] * size + pair[1], rank, merged))
            if self.rank[merged] < 0:
                self.rank[merged], self.left[merged], self.right[merged] = rank, *pair
        self._pairs, self._ranks, self._merged = np.array(sorted(rules) or [(-1, NEVER, -1)]).T
        # The longest token that starts with each two symbols.
        self._reach: dict[str, int] = {}
        for token in self.ids:
            body = len(token.removesuffix(WORD_END))
            self._reach[token[:2]] = max(body, self._reach.get(token[:2], 1))
        self._symbol = str.maketrans({chr(b): s for b, s in enumerate(byte_symbols())})

    def pieces(self, text: str) -> list[str]:
        # A capital sigma has one lower-case form here, wherever it stands.
        return PIECE.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def symbols(self, word: str) -> str:
        return word.encode("utf-8", "replace").decode("latin-1").translate(self._symbol)

    def _rule(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the merge rule for each pair; ``NEVER`` where
        there is none."""
        pair = np.where(right < 0, -2, left * len(self.tokens) + right)
        where = np.searchsorted(self._pairs, pair).clip(max=len(self._pairs) - 1)
        return np.where(self._pairs[where] == pair, self._ranks[where], NEVER), self._merged[where]

    def propose(self, symbols: str) -> list[int]:
        """Greedy longest match from the left."""
        found, at, size = [], 0, len(symbols)
        while at < size:
            for end in range(min(size, at + self._reach.get(symbols[at:at + 2], 1)), at, -1):
                token = self.ids.get(symbols[at:end] + WORD_END if end == size else symbols[at:end])
                if token is not None:
                    break
            found.append(token)
            at = end
        return found

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge rule breaks up each pair of adjacent tokens.

        Walks back through the merges that built the two tokens, the later
        one first, and looks for a rule that joins the parts at the border
        before either is built into more.  Of equal ranks the merge further
        left comes first."""
        fine = np.ones(len(left), bool)
        at, left, right = np.arange(len(left)), left.copy(), right.copy()
        left_until, right_until = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while len(at):
            rule, _ = self._rule(left, right)
            broken = (rule < left_until) & (rule <= right_until) & (rule < NEVER)
            fine[at[broken]] = False
            rank_left, rank_right = self.rank[left], self.rank[right]
            undo_left = rank_left > rank_right
            left_until = np.where(undo_left, rank_left, left_until)
            right_until = np.where(undo_left, right_until, rank_right)
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
            more = ~broken & ((rank_left >= 0) | (rank_right >= 0))
            at, left, right = at[more], left[more], right[more]
            left_until, right_until = left_until[more], right_until[more]
        return fine

    def merge(self, words: list[str]) -> list[list[int]]:
        """Apply the merge rules to words of symbols: in each word, over and
        over, the rule of least rank wherever it fits, from the left.

        All words take their steps together, one after another in one row
        of tokens, each word closed by -1; finished words leave the row."""
        found: list[list[int]] = [[] for _ in words]
        parts = np.fromiter(chain.from_iterable(
            chain(map(self.ids.__getitem__, w[:-1]), (self.ids[w[-1] + WORD_END], -1)) for w in words), np.int64)
        owner, starts = np.arange(len(words)), np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
        rank, merged = self._rule(parts, np.append(parts[1:], -1))
        while len(owner):
            least = np.minimum.reduceat(rank, starts)
            sizes = np.diff(starts, append=len(parts))
            done = least == NEVER
            if done.any():
                for i, start, size in zip(owner[done].tolist(), starts[done].tolist(), sizes[done].tolist()):
                    found[i] = parts[start:start + size - 1].tolist()
                rest = np.repeat(~done, sizes)
                parts, rank, merged = parts[rest], rank[rest], merged[rest]
                owner, least, sizes = owner[~done], least[~done], sizes[~done]
                if not len(owner):
                    break
            at = np.flatnonzero(rank == np.repeat(least, sizes))
            # A rule that overlaps itself takes every other place of a run.
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            parts[at] = merged[at]
            kept = np.ones(len(parts), bool)
            kept[at + 1] = False
            parts, rank, merged = parts[kept], rank[kept], merged[kept]
            at -= np.arange(len(at))
            sizes = np.add.reduceat(kept, np.cumsum(sizes) - sizes, dtype=np.int64)
            starts = np.cumsum(sizes) - sizes
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed], merged[changed] = self._rule(parts[changed], parts[changed + 1])
        return found

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The tokens of each word."""
        symbols = [self.symbols(w) for w in words]
        found = [self.propose(s) for s in symbols]
        flat = np.fromiter(chain.from_iterable(found), np.int64)
        word = np.repeat(np.arange(len(found)), [len(f) for f in found])
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, where = np.unique(flat[inside] * len(self.tokens) + flat[inside + 1], return_inverse=True)
        fine = self.compatible(pairs // len(self.tokens), pairs % len(self.tokens))[where]
        failed = np.unique(word[inside[~fine]]).tolist()
        for i, tokens in zip(failed, self.merge([symbols[i] for i in failed])):
            found[i] = tokens
        return found


class Encoder:
    """Encodes texts, remembering the tokens of words it has met.

    A vocabulary gives its ``special`` tokens, the ``pieces`` of a text that
    are encoded on their own, and ``encode_words`` for such pieces."""

    def __init__(self, vocabulary, remembered: int = REMEMBERED_WORDS):
        self.vocabulary, self.remembered = vocabulary, remembered
        names = sorted(vocabulary.special, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._tokens, self._ends = array("i"), array("q", [0])
        for name, token in self.vocabulary.special.items():
            self._remember([" " + name], [[token]])

    def _remember(self, words: list[str], tokens: list[list[int]]) -> None:
        self._known.update(zip(words, count(len(self._ends) - 1)))
        self._ends.extend(islice(accumulate(map(len, tokens), initial=len(self._tokens)), 1, None))
        self._tokens.extend(chain.from_iterable(tokens))

    def _pieces(self, text: str) -> list[str]:
        """The words of a text.  A special token's string is one piece of
        its own, told from words by a leading space."""
        if self._special and "<" in text and len(parts := self._special.split(text)) > 1:
            return [w for i, part in enumerate(parts)
                    for w in ([" " + part] if i % 2 else self.vocabulary.pieces(part))]
        return self.vocabulary.pieces(text)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the texts, and the offsets where each text's begin
        and the last ends."""
        if len(self._known) > self.remembered:
            self._forget()
        pieces = [self._pieces(t) for t in texts]
        new = list(set().union(*pieces).difference(self._known))
        if new:
            self._remember(new, self.vocabulary.encode_words(new))
        total = sum(map(len, pieces))
        word = np.fromiter(map(self._known.__getitem__, chain.from_iterable(pieces)), np.int64, total)
        tokens = np.frombuffer(self._tokens, np.int32) if self._tokens else np.zeros(0, np.int32)
        ends = np.frombuffer(self._ends, np.int64)
        first, length = ends[word], ends[word + 1] - ends[word]
        upto = np.concatenate([[0], np.cumsum(length)])
        found = tokens[np.arange(upto[-1]) + np.repeat(first - upto[:-1], length)]
        return found, upto[np.cumsum([0, *map(len, pieces)])]

    def decode(self, tokens: list[int]) -> str:
        """The tokens' own strings with a space between, as a vocabulary
        without a decoder gives them."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, tokens))


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer file's text; a Python worker keeps it,
    with the words it has met, from task to task."""
    return Encoder(Vocabulary(definition))


def encode_and_decode(docs: DataFrame, definition: str):
    """A column struct<ids: array<int>, decoded: string> with the tokens of
    column ``text`` and the text they decode to.  ``definition`` is the text
    of a tokenizer file.  NULL and empty texts have no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(shared.value)
        for texts in text_chunks(batches):
            tokens, offsets = own.encode([t.decode("utf-8", "replace") for t in texts])
            decoded = [own.decode(tokens[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens, pa.int32())),
                 pa.array(decoded, pa.string())], names=["ids", "decoded"])

    return encoded(utf8(docs["text"]))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that
    the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per row of ``docs`` the number of tokens, and digests of the token
    ids and of the decoded text."""
    found = docs.select("doc_id", encode_and_decode(docs, definition).alias("t"))
    return found.select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2(F.col("t.decoded"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every document encoded with the word vocabulary, and decoded."""
    return token_digests(table(spark, landing_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
