"""Hashes of word shingles, computed for whole Arrow batches with numpy.

Words are runs of characters other than ASCII white space, with A-Z read as
lower case.  A document's shingles are its distinct runs of five words; one
with fewer words has its whole sequence as its only shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes hashed at a time; a longer text is hashed in several steps.
STEP_BYTES = 1 << 21

_random = np.random.default_rng(5)
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_PLACE = _random.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    factors = np.full(STEP_BYTES + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_powers_of_base: list[np.ndarray] = []


def _step(data: np.ndarray, starts_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and hash of each word of ``data``; at ``starts_text`` a word ends even without white space."""
    if not _powers_of_base:
        _powers_of_base.extend([_powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))])
    up, down = _powers_of_base
    word = _IS_WORD[data]
    before = np.concatenate([[False], word[:-1]])
    before[starts_text] = False
    starts = np.flatnonzero(word & ~before)
    after = np.concatenate([word[1:], [False]])
    after[starts_text[starts_text > 0] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * up[:len(data)])])
    return starts, mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and 64-bit hash of every word of the texts that ``offsets`` delimit in ``data``."""
    found, at, total = [], int(offsets[0]), int(offsets[-1])
    while at < total:
        end = min(at + STEP_BYTES, total)
        if end < total:
            # Stop where a text or a word ends; a word longer than a step is hashed in parts.
            text_end = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            gaps = np.flatnonzero(~_IS_WORD[data[max(at, end - 4096):end]])
            end = text_end if text_end > at else max(at, end - 4096) + int(gaps[-1]) + 1 if len(gaps) else end
        first, last = np.searchsorted(offsets, [at, end])
        starts, hashes = _step(data[at:end], np.unique(offsets[first:last]) - at)
        found.append((starts + at, hashes))
        at = end
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(part) for part in zip(*found))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if offsets else [0]
    return np.frombuffer(data or b"", np.uint8), np.asarray(offsets)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted, distinct 64-bit hashes of its shingles."""
    data, offsets = text_buffers(texts)
    if not len(texts):
        return
    starts, words = word_hashes(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        n = last - first
        width = min(n, SHINGLE_WORDS)
        if not n:
            yield words[:0]
            continue
        sums = np.full(n - width + 1, np.uint64(width))
        for i in range(width):
            sums += words[first + i:last - width + 1 + i] * _PLACE[i]
        sums = np.sort(mix(sums))
        yield sums[np.concatenate([[True], sums[1:] != sums[:-1]])]
