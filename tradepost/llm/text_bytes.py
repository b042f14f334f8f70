"""Texts of an Arrow column as one flat byte array, cut into words with numpy.

A batch of texts is viewed as a single ``uint8`` array without copying, and
words are found, lower-cased and hashed for all rows at once.  UTF-8 makes this
exact: every byte of a non-ASCII character is at least 0x80.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in runs of whole rows of about this many bytes, so that
#: the arrays of eight bytes per text byte stay in the processor's cache.
RUN_BYTES = 1 << 20
RUN_ROWS = 1000

#: Separators are space and the control characters tab to carriage return.
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[[0x20, *range(0x09, 0x0E)]] = False

#: Letters a-z and A-Z, digits and every non-ASCII character make words.
WORD = np.zeros(256, dtype=bool)
WORD[0x30:0x3A] = WORD[0x41:0x5B] = WORD[0x61:0x7B] = WORD[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_STEP = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset at which each begins (one more
    than there are texts).  Nulls count as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(texts: pa.Array, size: int = RUN_BYTES, rows: int = RUN_ROWS) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer text is a range of its own."""
    offsets = flat(texts)[1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), first + rows, len(texts))
        yield first, last
        first = last


def words(data: np.ndarray, offsets: np.ndarray, made_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end, and the index of each text's first word (one
    more than there are texts).  No word reaches over the end of a text."""
    inside = made_of[data]
    begins, ends = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = offsets[:-1][offsets[:-1] < len(data)]
        begins[cuts] = inside[cuts]
        cuts = offsets[1:][offsets[1:] > 0] - 1
        ends[cuts] = inside[cuts]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _grown_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            steps = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands.

    The hash is a polynomial in the word's bytes, read off one running sum
    over all bytes."""
    up, down = _grown_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins])


def run_hashes(codes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """One hash for the ``size`` words that end at each position; ``codes``: a hash per word."""
    out = codes[ends].copy()
    for back in range(1, size):
        out = mix(out) + codes[ends - back]
    return mix(out)


def ragged_index(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``begins[i] .. begins[i] + lengths[i] - 1`` of all i, one after another."""
    shift = begins - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(int(lengths.sum()))


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text; ``starts`` as ``words`` gives them."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]
