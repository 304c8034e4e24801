"""Token ids in compressed files, coded by static range asymmetric numerals.

Documents lie in ascending order of their id.  A file holds whole
documents of about ``FILE_TOKENS`` tokens and one frequency table, which
all its blocks share.  A block is coded on its own, in ``LANES``
interleaved states that numpy steps together.  The file's last part lists
a checkpoint for each block (where it starts, its tokens, its checksum),
so blocks can be decoded side by side or one alone.
"""

import json
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesloom.llm.batches import table, text_chunks, utf8
from salesloom.llm.bpe import Encoder, byte_symbols, tokenizer_file
from salesloom.llm.files import new_file, new_folder, open_file

END_OF_TEXT = 2
FILE_TOKENS = 1 << 22
BLOCK_TOKENS = 1 << 19
LANES = 2048
SCALE_BITS = 18
LOW_BITS = 31
MAGIC = b"TOKENS01"

REMEMBERED_WORDS = 1_500_000


# The pieces that a byte-level vocabulary encodes on their own: letters,
# digits or other signs, each with a space before, the endings of English
# contractions, and white space.  Texts in Latin-1 have a pattern of their
# own, which is faster.
PIECE = regex.compile(r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LETTER, _NUMERAL, _SPACE = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"
LATIN_PIECE = re.compile(rf" ?[{_LETTER}]+|'(?:s|t|re|ve|m|ll|d)| ?[{_NUMERAL}]+| ?[^{_SPACE}{_LETTER}{_NUMERAL}]+"
                         rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class ByteLevel:
    """The model of a byte-level tokenizer file, piece by piece."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._symbol = str.maketrans({chr(b): s for b, s in enumerate(byte_symbols())})
        self.special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()}

    def pieces(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return PIECE.findall(text)
        return LATIN_PIECE.findall(text)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        # The byte 0xFF stands in no UTF-8 text, so it can part the words.
        joined = "\udcff".join(words).encode("utf-8", "surrogateescape").decode("latin-1").translate(self._symbol)
        return [[t.id for t in tokens] for tokens in map(self._tokenizer.model.tokenize, joined.split("\xff"))]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    return Encoder(ByteLevel(definition), REMEMBERED_WORDS)


class Frequencies:
    """Symbols with frequencies that add up to 2**SCALE_BITS."""

    def __init__(self, symbols: np.ndarray, shares: np.ndarray):
        self.symbols, self.shares = symbols, shares
        self._share, self._start = shares.astype(np.uint64), (np.cumsum(shares) - shares).astype(np.uint64)

    @classmethod
    def of(cls, tokens: np.ndarray) -> "Frequencies":
        counts = np.bincount(tokens)
        symbols = np.flatnonzero(counts)
        if len(symbols) > 1 << SCALE_BITS - 1:
            raise ValueError("too many different tokens for the frequency scale")
        shares = np.maximum(1, (counts[symbols] << SCALE_BITS) // len(tokens))
        while over := int(shares.sum()) - (1 << SCALE_BITS):
            if over < 0:
                shares[shares.argmax()] -= over
            else:  # rare symbols were rounded up: the others give way in proportion
                cut = -(-(shares - 1) * over // (shares - 1).sum())
                order = np.argsort(-shares, kind="stable")
                taken = np.minimum(np.cumsum(cut[order]), over)
                shares[order] -= np.diff(taken, prepend=0)
        return cls(symbols, shares)

    def encode(self, tokens: np.ndarray) -> bytes:
        """The lanes' last states, then the 32-bit words in reading order."""
        rank_of = np.zeros(self.symbols[-1] + 1, np.int32)
        rank_of[self.symbols] = np.arange(len(self.symbols))
        ranks = rank_of[tokens]
        states, words = np.full(LANES, 1 << LOW_BITS, np.uint64), []
        for start in range((len(ranks) - 1) // LANES * LANES, -1, -LANES):
            rank = ranks[start:start + LANES]
            state, share = states[:len(rank)], self._share[rank]
            full = state >= share << np.uint64(32 + LOW_BITS - SCALE_BITS)
            words.append(state[full].astype("<u4"))
            state = np.where(full, state >> np.uint64(32), state)
            whole = state // share
            states[:len(rank)] = (whole << np.uint64(SCALE_BITS)) + state - whole * share + self._start[rank]
        return states.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))

    def decode(self, coded: bytes, length: int) -> np.ndarray:
        states = np.frombuffer(coded, "<u8", LANES).copy()
        words, at = np.frombuffer(coded, "<u4", offset=8 * LANES).astype(np.uint64), 0
        slots = np.repeat(np.arange(len(self.shares), dtype=np.int32), self.shares)
        ranks = np.empty(length, np.int32)
        for start in range(0, length, LANES):
            state = states[:min(LANES, length - start)]
            slot = state & np.uint64((1 << SCALE_BITS) - 1)
            rank = slots[slot]
            ranks[start:start + LANES] = rank
            state = self._share[rank] * (state >> np.uint64(SCALE_BITS)) + slot - self._start[rank]
            low = np.flatnonzero(state < 1 << LOW_BITS)
            state[low] = state[low] << np.uint64(32) | words[at:at + len(low)]
            at += len(low)
            states[:len(state)] = state
        return self.symbols[ranks]


def write_file(folder: str, doc_ids: list, tokens: list[np.ndarray]) -> str:
    """Write whole documents to one new file; returns its name."""
    name, file = new_file(folder, ".tokens")
    lengths, tokens = np.array([len(t) for t in tokens], "<i8"), np.concatenate(tokens)
    table, at, blocks = Frequencies.of(tokens), 0, []
    for start in range(0, len(tokens), BLOCK_TOKENS):
        part = tokens[start:start + BLOCK_TOKENS]
        coded = table.encode(part)
        file.write(coded)
        blocks.append((at, len(coded), len(part), zlib.crc32(coded)))
        at += len(coded)
    parts = {"lengths": lengths, "symbols": table.symbols.astype("<i4"), "shares": table.shares.astype("<i4")}
    packed = {k: zlib.compress(v.tobytes()) for k, v in parts.items()} | {"doc_ids": zlib.compress(json.dumps(doc_ids).encode())}
    head = json.dumps({"blocks": blocks, "parts": {k: len(v) for k, v in packed.items()}}).encode()
    last = head + b"".join(packed.values())
    file.write(last + struct.pack("<QI", len(last), len(head)) + MAGIC)
    file.close()
    return name


class TokenFile:
    """A file of tokens: its documents' ids and lengths, and its blocks."""

    def __init__(self, folder: str, name: str):
        self._file = open_file(folder, name)
        size = self._file.size()
        length, head, magic = struct.unpack("<QI8s", self._file.read_at(20, size - 20))
        if magic != MAGIC:
            raise ValueError(f"{name} is not a token file")
        last = self._file.read_at(length, size - 20 - length)
        said, parts = json.loads(last[:head]), {}
        for part, packed in said["parts"].items():
            parts[part] = zlib.decompress(last[head:head + packed])
            head += packed
        self.doc_ids, self.lengths = json.loads(parts["doc_ids"]), np.frombuffer(parts["lengths"], "<i8")
        self.blocks = said["blocks"]
        self._table = Frequencies(*(np.frombuffer(parts[k], "<i4").astype(np.int64) for k in ("symbols", "shares")))

    def block(self, number: int) -> np.ndarray:
        """The tokens of one block, from its checkpoint on."""
        at, size, length, checksum = self.blocks[number]
        coded = self._file.read_at(size, at)
        if zlib.crc32(coded) != checksum:
            raise ValueError(f"block {number} is damaged")
        return self._table.decode(coded, length)


def write_tokens(docs: DataFrame, folder: str, definition: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) with a byte-level tokenizer file's
    text and write the tokens, each document's closed by ``END_OF_TEXT``, in
    ascending order of doc_id; equal ids follow their texts.  Returns the
    list of files (file, part, start in the part, tokens)."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = "file string, part int, start long, tokens long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, start = encoder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def flush():
            return pa.RecordBatch.from_pydict({"file": [write_file(folder, doc_ids, held)], "part": pa.array([part], pa.int32()),
                                               "start": [start], "tokens": [size]})

        for batch in batches:
            ids = iter(batch["doc_id"].to_pylist())
            for texts in text_chunks([batch["text"]]):
                tokens, offsets = own.encode([t.decode("utf-8", "replace") for t in texts])
                for a, b in zip(offsets, offsets[1:]):
                    doc_ids.append(next(ids))
                    held.append(np.append(tokens[a:b], np.int32(END_OF_TEXT)))
                    size += len(held[-1])
                    if size >= FILE_TOKENS:
                        yield flush()
                        start, doc_ids, held, size = start + size, [], [], 0
        if held:
            yield flush()

    ordered = (docs.select("doc_id", utf8("text").alias("text")).repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """Each document's doc_id, start (the tokens of all documents before it)
    and tokens as little-endian unsigned 32-bit integers."""
    totals = dict(files.groupBy("part").agg(F.sum("tokens")).collect())
    before = dict(zip(sorted(totals), accumulate((totals[p] for p in sorted(totals)), initial=0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, part, start in zip(*(batch[c].to_pylist() for c in ("file", "part", "start"))):
                file = TokenFile(folder, name)
                start, done, held = before[part] + start, 0, np.zeros(0, np.int64)
                for number in range(len(file.blocks)):
                    held = np.concatenate([held, file.block(number)])
                    ends = np.cumsum(file.lengths[done:])
                    whole = int(np.searchsorted(ends, len(held), side="right"))
                    if not whole:
                        continue
                    upto = np.concatenate([[0], ends[:whole]])
                    tokens = held[:upto[-1]].astype("<u4").tobytes()
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(file.doc_ids[done:done + whole], pa.int64()), "start": start + upto[:-1],
                        "tokens": pa.array([tokens[4 * a:4 * b] for a, b in zip(upto, upto[1:])], pa.binary())})
                    start, done, held = start + upto[-1], done + whole, held[upto[-1]:]

    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, tokens binary")


def stored_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every document's tokens, written to token files and read back."""
    folder = new_folder(spark, "tokens")
    files = write_tokens(table(spark, landing_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_tokens(files, folder).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
