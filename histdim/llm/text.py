"""Words, word hashes and Arrow batch handling shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return.  In UTF-8 those six bytes never occur inside another character, so splitting the encoded text
gives the same words as splitting the characters, several times faster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Rows handled at once in Python, so that a batch of long texts is never expanded as a whole.
SLICE_ROWS = 256


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased; none for a null text."""
    return (text or "").encode().lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, equal on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)], np.uint64)
    hashes = hash_words(words)
    last = len(words) - size + 1
    mixed = hashes[:last].copy()
    for k in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k : last + k]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def places(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all elements of segments with these beginnings and lengths."""
    return np.arange(lengths.sum()) + np.repeat(begins - np.cumsum(lengths) + lengths, lengths)


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
