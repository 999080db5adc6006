"""Word and shingle fingerprints of whole text columns.

A word is a run of letters and digits: ASCII letters are lower-cased, every character beyond ASCII belongs
to a word, and everything else separates words.  Words become 64-bit fingerprints by array arithmetic over the
bytes of many texts at once, so no Python code runs for each word, and memory stays at a few times `CHUNK_BYTES`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    """A random odd code for each byte of a word, equal for both cases of a letter; 0 for separators."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
    codes[65:91] = codes[97:123]
    is_word = np.zeros(256, bool)
    is_word[48:58] = is_word[65:91] = is_word[97:123] = is_word[128:] = True
    return np.where(is_word, codes, np.uint64(0))


_CODES = _byte_codes()
_IS_WORD = _CODES != 0
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each text begins; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), starts


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the texts begins and ends; `starts` has one more entry than there are texts and begins at 0."""
    n = len(data)
    inside = _IS_WORD[data]
    edges = starts[:-1][starts[:-1] < n]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = starts[1:][starts[1:] > 0] - 1
    ends[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def fingerprint_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of the texts, in order, and where each text's words begin.

    `starts` has one more entry than there are texts; `data` begins at `starts[0]`.
    """
    starts = starts - starts[0]
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    begin, end = word_bounds(data, starts)
    powers, inverse = _powers_up_to(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * powers, out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverse[begin]), np.searchsorted(begin, starts)


def word_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of a text column in bounded pieces: (index of the first text, fingerprints, word starts).

    A piece holds whole texts of about `CHUNK_BYTES` together; a longer text is a piece of its own.
    """
    data, starts = text_bytes(texts)
    first, n = 0, len(starts) - 1
    while first < n:
        last = int(np.searchsorted(starts, starts[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), n)
        hashes, words = fingerprint_words(data[starts[first]:starts[last]], starts[first:last + 1])
        yield first, hashes, words
        first = last


def run_hashes(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """One fingerprint for the `length` consecutive words from each position in `at`."""
    out = hashes[at] + np.uint64(length)
    for i in range(1, length):
        out = out * _BASE + hashes[at + i]
    return mix(out)


def shingles(hashes: np.ndarray, words: np.ndarray, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of `length` words inside each text, and the text of each.

    A text with fewer words, but not none, is one shingle.
    """
    counts = np.diff(words)
    text = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(hashes))
    full = position + length <= words[1:][text]
    values, owner = run_hashes(hashes, position[full], length), text[full]
    for size in range(1, length):
        short = np.flatnonzero(counts == size)
        if len(short):
            values = np.concatenate([values, run_hashes(hashes, words[short], size)])
            owner = np.concatenate([owner, short])
    return values, owner
