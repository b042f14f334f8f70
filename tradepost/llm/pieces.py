"""Texts cut at spaces where a byte-level pre-tokenizer always cuts.

A single space between two visible characters begins a new pre-token, whatever
stands around it.  Cutting there gives pieces (mostly a word with its space)
whose tokens do not depend on their neighbours, and a batch of texts repeats
most of its pieces: each different one is tokenized once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tradepost.llm.text_bytes import flat


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct pieces (binary), the index of each piece of the texts among
    them, and the index of each text's first piece (one more than texts).

    Non-ASCII white space begins with one of the bytes C2, E1, E2, E3.  A space
    next to any character that begins so is no cut, which costs some repeats
    and never changes a token."""
    data, offsets = flat(texts)
    n = len(data)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        wide = np.isin(data, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8))
        visible = (data > 0x20) & (data != 0x7F)
        before = visible.copy()
        before[1:] &= ~wide[:-1]
        before[2:] &= ~wide[:-2]
        after = visible & ~wide
        cut[1 : n - 1] = (data[1:-1] == 0x20) & before[:-2] & after[2:]
        ends = offsets[1:-1]
        cut[ends[(ends > 0) & (ends < n)]] = True
    cut[0], cut[n] = n > 0, False
    begins = np.flatnonzero(cut)
    bounds = np.append(begins, n).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(begins, offsets)
