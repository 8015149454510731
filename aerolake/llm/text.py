"""Vectorised views of text batches: bytes, words and hashes of any substring."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

_BASE = 0x9E3779B97F4A7C15
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(33))
_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}

_BYTES = np.arange(256)
#: Letters and digits; every byte of a character beyond ASCII counts as a letter.
WORD_BYTES = (
    ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
    | ((_BYTES >= 128) & (_BYTES < 255))
)
#: Everything but white space and the separator between texts.
CHUNK_BYTES = ~((_BYTES == 255) | (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Follows each text; no UTF-8 text holds this byte.
SEPARATOR = 255


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them can serve as a hash."""
    first, second, shift = _MIX
    values = (values ^ (values >> shift)) * first
    values = (values ^ (values >> shift)) * second
    return values ^ (values >> shift)


def _powers(base: int, size: int) -> np.ndarray:
    """Powers of an odd number modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:size]


class HashedText:
    """The UTF-8 bytes of some texts, each followed by a separator, with constant-time substring hashes.

    `starts` and `ends` bound each text in `data`. Null texts count as empty. `lower` folds the case of all
    letters, `ascii_lower` only that of A-Z.
    """

    def __init__(self, texts: Sequence[str | None], lower: bool = True, ascii_lower: bool = False) -> None:
        parts = [(t.lower() if lower else t).encode("utf-8", "replace") if t else b"" for t in texts]
        if ascii_lower:
            parts = [part.lower() for part in parts]
        between = bytes([SEPARATOR])
        self.data = np.frombuffer(between.join(parts) + between, dtype=np.uint8)
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        self.starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1])).astype(np.int64)
        self.ends = self.starts + sizes
        self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[self.data] * _powers(_BASE, len(self.data)), out=self._sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One 64-bit hash per substring; equal bytes give equal hashes."""
        inverse = _powers(pow(_BASE, -1, 2**64), len(self.data) + 1)
        return mix((self._sums[end] - self._sums[start]) * inverse[start])

    def words(self, letters: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and the index of each text's first word (one more at the end)."""
        inside = np.zeros(len(self.data) + 1, dtype=np.int8)
        inside[1:] = letters[self.data]
        edges = np.flatnonzero(np.diff(inside))
        start, end = edges[0::2], edges[1::2]
        return start, end, np.append(np.searchsorted(start, self.starts), len(start))


def text_blocks(
    frames: Iterator[pd.DataFrame], column: str = "text", size: int = 1 << 20
) -> Iterator[pd.DataFrame]:
    """Cut frames so that each holds about `size` characters; a longer text comes alone and whole."""
    for frame in frames:
        if len(frame):
            lengths = frame[column].str.len().fillna(0).to_numpy(dtype=np.int64) + 1
            block = np.cumsum(lengths) // size
            for _, part in frame.groupby(block, sort=False):
                yield part


def keep_rows(
    documents: DataFrame, decide: Callable[[list[str | None]], np.ndarray], size: int = 1 << 20
) -> DataFrame:
    """The rows for whose texts `decide` returns true, with every column as it was."""

    def keep(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            block = np.cumsum([len(text or "") + 1 for text in texts]) // size
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(texts)]
            parts = [decide(texts[low:high]) for low, high in zip(cuts, cuts[1:], strict=False) if high > low]
            if parts:
                yield batch.filter(pa.array(np.concatenate(parts).astype(bool)))

    return documents.mapInArrow(keep, documents.schema)
