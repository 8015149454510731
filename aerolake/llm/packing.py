"""Packing of tokenized documents into fixed-length training sequences, in document order.

The token stream of each partition is cut into windows by dynamic programming. Cuts are offered at the ends
of documents and sentences, and every few tokens inside text without either; the chosen cuts minimise padding
plus a penalty for each cut inside a document. A monotone queue keeps the best start for the next cut, so the
work grows with the number of offered cuts.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources.tables import read_table

WINDOW = 2048
END_OF_DOCUMENT = 1
SEGMENT = 1 << 19
#: Spacing of cuts offered where a text has no sentence ends.
STRIDE = 64
SENTENCE_PENALTY, WORD_PENALTY = 16.0, 96.0

#: The vocabulary's rule for cutting text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in the sense of that rule, which excludes the separators 28 to 31.
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{10000,}")
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level encoding whose base64 tokens and ranks are given, one pair per line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=tokens,
                             special_tokens={"<|endoftext|>": len(tokens)})


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text of any kind; a special token's string gives that token.

    The rule for cutting text gives up on very long white space. All of it but the last character is one piece,
    which can be merged on its own.
    """
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        parts, done = [], 0
        for blank in LONG_BLANKS.finditer(text):
            end = blank.end() - (blank.end() < len(text))
            parts.append(encoding.encode_to_numpy(text[done : blank.start()], allowed_special="all"))
            parts.append(np.array(encoding._encode_single_piece(text[blank.start() : end]), dtype=np.uint32))
            done = end
        return np.concatenate([*parts, encoding.encode_to_numpy(text[done:], allowed_special="all")])


def sentence_ends(encoding: tiktoken.Encoding) -> np.ndarray:
    """For every token, whether its last character ends a sentence or line."""
    found = np.zeros(encoding.n_vocab, dtype=bool)
    for token in range(encoding.n_vocab):
        found[token] = encoding.decode_single_token_bytes(token).rstrip(b" \"')")[-1:] in (b".", b"!", b"?", b"\n")
    return found


def offered_cuts(ids: np.ndarray, document_ends: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, from 0 to its end, and the penalty of each."""
    penalty = np.full(len(ids) + 1, np.inf)
    penalty[1:][ends[ids]] = SENTENCE_PENALTY
    penalty[document_ends] = 0.0
    penalty[[0, len(ids)]] = 0.0
    at = np.flatnonzero(penalty < np.inf)
    for low in at[:-1][np.diff(at) > STRIDE]:
        high = at[np.searchsorted(at, low, "right")]
        penalty[low + STRIDE : high : STRIDE] = WORD_PENALTY
    at = np.flatnonzero(penalty < np.inf)
    return at, penalty[at]


def best_cuts(at: np.ndarray, penalty: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The offered positions that split the stream into windows at the least padding plus penalty."""
    places, costs = at.tolist(), penalty.tolist()
    before, queue = [0] * len(places), deque([(0.0, 0, 0)])
    for i in range(1, len(places)):
        place = places[i]
        while place - queue[0][1] > window:
            queue.popleft()
        best, _, before[i] = queue[0]
        # Kept per start: its cost plus its position, so starts compare alike for every later cut.
        total = best + window + costs[i]
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, place, i))
    cuts, i = [places[-1]], len(places) - 1
    while i:
        i = before[i]
        cuts.append(places[i])
    return np.array(cuts[::-1])


def closing_cuts(start: int, end: int, window: int = WINDOW) -> list[int]:
    """Ends of the last sequences: a rest under one window goes into lengths that are powers of two."""
    cuts = []
    while end - start >= window:
        cuts.append(start := start + window)
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        cuts.append(start)
    return cuts


class Packer:
    """Packs one partition's documents segment by segment; an unfinished window moves to the next segment."""

    def __init__(self, encoding: tiktoken.Encoding, sequence: int = 0) -> None:
        self.encoding, self.ends, self.sequence = encoding, sentence_ends(encoding), sequence
        self.parts: list[np.ndarray] = []
        self.documents: list = []
        self.bounds = [0]
        self.size = 0

    def add(self, doc_id, text: str | None) -> None:
        ids = np.append(encode(self.encoding, text or ""), END_OF_DOCUMENT)
        self.parts.append(ids.astype("<u4"))
        self.documents.append(doc_id)
        self.size += len(ids)
        self.bounds.append(self.bounds[-1] + len(ids))

    def flush(self, last: bool) -> pa.RecordBatch:
        """Rows for all full windows so far; with `last`, for everything left."""
        ids, bounds = np.concatenate(self.parts), np.array(self.bounds)
        cuts = best_cuts(*offered_cuts(ids, bounds[1:], self.ends))
        cuts = np.append(cuts[:-1], closing_cuts(int(cuts[-2]), int(cuts[-1]))) if last else cuts[:-1]
        # A document carried over from the last segment starts before position 0.
        edges = np.unique(np.concatenate((cuts, bounds[(bounds > 0) & (bounds < cuts[-1])])))
        low, high = edges[:-1], edges[1:]
        document = np.searchsorted(bounds, low, "right") - 1
        window = np.searchsorted(cuts, low, "right") - 1
        batch = pa.RecordBatch.from_arrays([
            pa.array([self.documents[i] for i in document], pa.int64()),
            pa.array(low - bounds[document]), pa.array(high - low),
            pa.array(bounds[document + 1] - bounds[document]),
            pa.array(self.sequence + window), pa.array(low - cuts[window]),
            pa.array([ids[a:b].tobytes() for a, b in zip(low, high, strict=True)], pa.binary()),
        ], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        self.sequence += len(cuts) - 1
        done = int(cuts[-1])
        first = int(np.searchsorted(bounds, done, "right")) - 1
        self.parts, self.size = [ids[done:]], len(ids) - done
        self.documents, self.bounds = self.documents[first:], (bounds[first:] - done).tolist()
        return batch


def pack_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Cut every document's tokens into pieces and place them in sequences of at most 2048 tokens.

    `ranks` is the content of the encoding's rank file. Each text (null counts as empty) is followed by the
    end-of-document token. Returns one row per piece: `doc_id`, `start` (tokens of the document before it),
    `length`, `doc_tokens`, `sequence_id`, `offset` in the sequence, and `ids` (little-endian 32-bit).
    A sequence shorter than 2048 is to be padded, unless its length is a power of two. Repeated rows are
    packed as documents of their own; other input columns are ignored; an empty table gives no rows. Very long
    texts are tokenized whole and cut like others.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(load_encoding(ranks), TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                packer.add(doc_id, text.as_py())
                if packer.size >= SEGMENT:
                    yield packer.flush(last=False)
        if packer.size:
            yield packer.flush(last=True)

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file `byte_bpe_50k.tiktoken` of a folder, by default that of `TOKENIZER_DIR`."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents; the pieces' tokens are returned as a checksum."""
    pieces = pack_documents(read_table(spark, source_dir, "documents"), read_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
