"""Finding benchmark items in training documents with a BM25 index of the items.

The index holds the test items and every passage of every document is a query.  Term weights are
divided by the item's score for its own text, so 1 means that a passage holds all of an item's words
and one threshold fits items of any length.  Block-max WAND finds all items above the threshold and
skips those whose upper bounds cannot reach it.  A hit counts only if the passage also repeats runs of
words from both parts of the item, its question and its answer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histdim.llm.text import hash_words

#: BM25 constants, blocks of items in an index, and bytes of item texts in one index.
K1, B, BLOCKS, INDEX_BYTES = 1.2, 0.75, 256, 4_000_000

#: Items of fewer words must be repeated whole; with fewer than the second number, they must be the whole document.
SHORT, TINY = 12, 5

HITS = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
_HITS = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case, so that copies in capitals are found too."""
    return (text or "").lower().encode().split()


def runs_of(hashes: np.ndarray, size: int = 3) -> set[tuple]:
    """Runs of ``size`` words; the whole sequence if it is shorter."""
    items = hashes.tolist()
    return set(zip(*(items[k:] for k in range(min(size, len(items)))))) if items else set()


@dataclass
class ItemIndex:
    """Postings of each term (item numbers in order, and their weights) and the greatest weight per block.

    Blocks are ranges of item numbers, the same for all terms, so the sum of a passage's block maxima
    bounds the score of every item in a block.
    """

    item_ids: list[int]
    parts: list[tuple[set, set]]
    lengths: list[int]
    longest: int
    terms: np.ndarray
    postings: list[tuple[list[int], list[float]]]
    block_items: int
    block_max: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int, str]]) -> ItemIndex:
        """Index (id, text) pairs; an item without words is never found."""
        items = sorted((item, text) for item, text in items if item is not None and words_of(text))
        hashes = [hash_words(words_of(text)) for _, text in items]
        halves = [(runs_of(h[: (len(h) + 1) // 2]), runs_of(h[(len(h) + 1) // 2 :])) if len(h) >= SHORT else (runs_of(h, len(h)),) * 2 for h in hashes]
        lengths = list(map(len, hashes))
        counts = [Counter(h.tolist()) for h in hashes]
        seen = Counter(term for count in counts for term in count)
        mean = sum(lengths) / max(1, len(lengths))
        postings: dict[int, tuple[list[int], list[float]]] = {term: ([], []) for term in sorted(seen)}
        for number, count in enumerate(counts):
            norm = K1 * (1 - B + B * len(hashes[number]) / mean)
            weights = {t: np.log1p((len(items) - seen[t] + 0.5) / (seen[t] + 0.5)) * n * (K1 + 1) / (n + norm) for t, n in count.items()}
            total = sum(weights.values())
            for term, weight in weights.items():
                postings[term][0].append(number)
                postings[term][1].append(float(weight / total))
        block_items = len(items) // BLOCKS + 1
        block_max = np.zeros((len(postings) + 1, len(items) // block_items + 1), np.float32)
        for row, (numbers, weights) in enumerate(postings.values()):
            np.maximum.at(block_max[row], np.array(numbers) // block_items, weights)
        terms = np.array(list(postings), np.uint64)
        return cls([item for item, _ in items], halves, lengths, max(lengths, default=1), terms, list(postings.values()), block_items, block_max)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The term number of each word hash; the last row, without weight, for words of no item."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, len(self.terms))

    def search(self, rows: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All items (number, score) that score at least ``threshold`` for distinct term numbers."""
        bounds = self.block_max[rows].sum(axis=0)
        return [hit for block in np.flatnonzero(bounds >= threshold - 1e-4) for hit in self._search_block(rows, int(block), threshold)]

    def _search_block(self, rows: np.ndarray, block: int, threshold: float) -> list[tuple[int, float]]:
        last = (block + 1) * self.block_items
        lists = []  # next item, greatest weight, position and postings of each term with items in the block
        for row in rows[self.block_max[rows, block] > 0].tolist():
            numbers, weights = self.postings[row]
            at = bisect_left(numbers, block * self.block_items)
            lists.append([numbers[at], float(self.block_max[row, block]), at, numbers, weights])
        found = []
        while lists:
            lists.sort(key=itemgetter(0))
            reach = accumulate(entry[1] for entry in lists)
            pivot = next((entry[0] for entry, bound in zip(lists, reach) if bound >= threshold - 1e-4), None)
            if pivot is None:
                break
            score = 0.0
            for entry in lists:
                if entry[0] > pivot:
                    break
                at = bisect_left(entry[3], pivot, entry[2])
                if at < len(entry[3]) and entry[3][at] == pivot:
                    score += entry[4][at]
                    at += 1
                entry[2], entry[0] = at, entry[3][at] if at < len(entry[3]) else last
            if score >= threshold:
                found.append((pivot, score))
            lists = [entry for entry in lists if entry[0] < last]
        return found


def contained_items(text: str | None, index: ItemIndex, threshold: float, overlap: float) -> dict[int, tuple]:
    """The items found in a text, each with its best score and overlaps."""
    hashes = hash_words(words_of(text))
    if not len(hashes) or not len(index.terms):
        return {}
    rows, found = index.rows(hashes), {}
    # Passages of twice the longest item, half overlapping, so that every item lies whole in one of them.
    for start in range(0, max(1, len(hashes) - index.longest), index.longest):
        passage = hashes[start : start + 2 * index.longest]
        runs: dict[int, set] = {}
        for number, score in index.search(np.unique(rows[start : start + len(passage)]), threshold):
            length = index.lengths[number]
            if length < TINY and length != len(hashes):
                continue
            size = 3 if length >= SHORT else length
            if size not in runs:
                runs[size] = runs_of(passage, size)
            shares = [len(part & runs[size]) / len(part) for part in index.parts[number]]
            if min(shares) >= overlap and score > found.get(number, (0,))[0]:
                found[number] = (float(score), *shares)
    return found


def benchmark_hits(documents: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """Every pair of a document (``doc_id``, ``text``) and an item (``item_id``, ``text``) found in it.

    A hit scores at least ``threshold``, and the passage repeats at least the share ``overlap`` of the
    three-word runs in either half of the item.  An item of fewer than twelve words must be repeated whole and
    in order, and one of fewer than five is found only in documents that say nothing else, because such
    phrases are common.  Null and empty texts, items without words and items
    with a null id give no hits; equal items all do.  Items are indexed in blocks of bounded size, and
    every block is searched with all documents.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // INDEX_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    rows = documents.select(F.col("doc_id").cast("long"), "text")

    def hits(number: int) -> DataFrame:
        chosen = items.where(block == number).select(F.col("item_id").cast("long"), "text").distinct().collect()
        shared = rows.sparkSession.sparkContext.broadcast(ItemIndex.build([(r["item_id"], r["text"]) for r in chosen]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                out = [
                    (doc_id.as_py(), index.item_ids[number], *values)
                    for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for number, values in contained_items(text.as_py(), index, threshold, overlap).items()
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 5, _HITS)], schema=_HITS)

        return rows.mapInArrow(search, HITS)

    return reduce(DataFrame.unionByName, map(hits, range(blocks)))


def drop_contaminated(documents: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """The documents in which no item is found; rows with a null ``doc_id`` stay."""
    hits = benchmark_hits(documents, items, threshold, overlap)
    return documents.join(hits.select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)
