"""Words and shingles of many texts at once, as arrays of 64-bit hashes.

A word is a run of characters other than the space and U+0009 to U+000D. Only the
letters A to Z are put in lower case. Hashes depend on the words alone, so they
agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

#: Texts are handled in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20

IS_GAP = np.zeros(256, dtype=bool)
IS_GAP[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BYTE_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    values = values + np.uint64(seed * 0xD1342543DE82EF95 % (1 << 64))
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    table = np.full(n, MULTIPLIER)
    table[:1] = 1
    return np.multiply.accumulate(table)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each span; spans are in order, hold bytes and don't overlap."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    # Position of each byte in its span; bytes between spans don't count.
    inside = np.repeat(starts, lengths)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(inside)) - np.repeat(first, lengths)
    values = BYTE_VALUE[data[inside + place]] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, first))


class Words(NamedTuple):
    """The words of a block of texts, in order."""

    data: np.ndarray  #: the texts' bytes, each text followed by a space
    text_starts: np.ndarray  #: where each text begins in ``data``, and where the last one ends
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  #: index of the first word of each text, and the number of words


def find_words(texts: list[str | None]) -> Words:
    """The words of some texts; null counts as empty."""
    encoded = [(text or "").encode() for text in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), dtype=np.uint8)
    text_starts = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    gap = IS_GAP[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if len(gap) and not gap[0]:
        edges = np.append(0, edges)
    starts, ends = edges[0::2], edges[1::2]
    hashes = span_hashes(LOWER[data], starts, ends)
    return Words(data, text_starts, starts, ends, hashes, np.searchsorted(starts, text_starts))


def shingle_hashes(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words, and where those of each text begin.

    The hashes stay in text order, one for each word that has enough successors.
    A text with fewer words gives one hash of all of them, one without words none.
    """
    n_words = np.diff(words.first)
    n = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    # Index of the first word of each shingle.
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    end = np.repeat(words.first[1:], n)
    padded = np.append(words.hashes, np.zeros(size, dtype=np.uint64))
    total = np.zeros(len(at), dtype=np.uint64)
    for k, factor in enumerate(powers(size)):
        total += np.where(at + k < end, padded[at + k], np.uint64(0)) * factor
    return mix(total), first


def blocks(texts: Iterable[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Cut a list of texts into blocks of bounded bytes, each with its first index."""
    begin, block, size = 0, [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield begin, block
            begin, block, size = begin + len(block), [], 0
    if block:
        yield begin, block


def shingle_sets(texts: list[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    for _, block in blocks(texts):
        hashes, first = shingle_hashes(find_words(block), size)
        for begin, end in zip(first, first[1:]):
            yield np.unique(hashes[begin:end])
