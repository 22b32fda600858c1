"""Ranked lexical search: the best documents for each of many queries, over blocked posting lists.

The texts are read once, to write how often each document uses the queries' terms.  With the term
weights known, every task indexes its share of these rows and searches it for all queries:

* documents are assigned to the most similar of some sample documents, and each term's posting list is
  kept in that order, so that neighbours in a list use the same terms;
* a list is cut into blocks, each with a summary: for every term the most that any document of the
  block gains from it.  A query's terms summed over the summary bound the scores in the block;
* lists are visited from the term that can add most to the one that can add least.  A block is skipped
  only if its bound is below the lowest of the best scores found so far, and a query is done with the
  task's documents when all terms still to come cannot reach that score together.

No document that belongs into the result can be missed.  Each task returns the best of its documents
for each query, and Spark ranks those.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histdim.llm.components import written
from histdim.llm.text import places, slices
from histdim.llm.workers import remove_folder
from histdim.session import scratch_dir

#: Term uses that are searched for together; more queries are searched for in several passes.
PASS_TERMS = 200_000
#: Postings, and pairs of a document and a query, that a task indexes at once.
INDEX_POSTINGS, INDEX_PAIRS = 1_000_000, 50_000_000
#: Postings of one block.
BLOCK = 32
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_NO_ID = np.iinfo(np.int64).max
POSTINGS = "doc_id bigint, n_terms bigint, terms array<int>, uses array<int>"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode().translate(_PLAIN).split()


def query_passes(items: DataFrame) -> Iterator[dict]:
    """The distinct terms of each ``item_id``, a bounded number at a time."""
    block, last, size = {}, None, 0
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if size > PASS_TERMS and row["item_id"] != last:
            yield block
            block, size = {}, 0
        last = row["item_id"]
        new = set(terms_of(row["text"])) - block.setdefault(last, set())
        block[last] |= new
        size += len(new)
    if block:
        yield block


def term_uses(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: how many terms it has and how often it uses each of the numbered ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lengths, terms, uses = [], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found))
                uses.append(list(found.values()))
            columns = [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(uses, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_terms", "terms", "uses"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, POSTINGS)


class BestDocuments:
    """The ``most`` best documents of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.ids = [np.zeros(0, np.int64)] * queries
        self.scores = [np.zeros(0, np.int64)] * queries
        self.least = np.ones(queries, np.int64)  # a score below this cannot enter

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.least[query]
        ids, scores = (np.concatenate([old, new[enough]]) for old, new in ((self.ids[query], ids), (self.scores[query], scores)))
        order = np.lexsort((ids, -scores))[: self.most]
        self.ids[query], self.scores[query] = ids[order], scores[order]
        if len(order) == self.most:
            self.least[query] = scores[order[-1]]


def by_similarity(doc: np.ndarray, term: np.ndarray, gain: np.ndarray, docs: int) -> np.ndarray:
    """Document numbers so ordered that documents close to the same sample document lie together."""
    width = 64
    vectors = np.bincount(doc * width + term % width, gain, docs * width).reshape(docs, width)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
    centres = vectors[:: max(1, docs // 64)]
    return np.argsort((vectors @ centres.T).argmax(axis=1), kind="stable")


def search_documents(ids: np.ndarray, counts: np.ndarray, term: np.ndarray, gain: np.ndarray, queries: list[np.ndarray], vocabulary: int, best: BestDocuments) -> None:
    """Enter the documents into ``best``; document i has the next ``counts[i]`` of ``term`` (below ``vocabulary``) and ``gain``."""
    order = by_similarity(np.repeat(np.arange(len(ids)), counts), term, gain, len(ids))
    moved = places((np.cumsum(counts) - counts)[order], counts[order])
    ids, counts, term, gain = ids[order], counts[order], term[moved], gain[moved]
    begins = np.cumsum(counts) - counts
    lists = np.argsort(term, kind="stable")
    members = np.repeat(np.arange(len(ids)), counts)[lists]
    present, first = np.unique(term[lists], return_index=True)
    ends = np.append(first[1:], len(lists))
    highest = np.zeros(vocabulary, np.int64)
    highest[present] = np.maximum.reduceat(gain[lists], first)
    rest = np.array([highest[q].sum() for q in queries])
    askers: list[list[int]] = [[] for _ in range(vocabulary)]
    for number, query in enumerate(queries):
        for t in query:
            askers[t].append(number)
    seen = np.zeros((len(queries), len(ids)), bool)
    column, asked = np.full(vocabulary, -1), np.zeros(vocabulary, np.int64)
    for k in np.argsort(-highest[present], kind="stable"):
        t = present[k]
        asking = [q for q in askers[t] if rest[q] >= best.least[q]]
        rest[askers[t]] -= highest[t]
        if not asking:
            continue
        docs = members[first[k] : ends[k]]
        wanted = np.unique(np.concatenate([queries[q] for q in asking]))
        column[wanted] = np.arange(len(wanted))
        at = places(begins[docs], counts[docs])
        # One column more takes what no query asks for: column -1 is the last one of the block before.
        width = len(wanted) + 1
        summary = np.zeros((-(-len(docs) // BLOCK), width), np.int64)
        np.maximum.at(summary.reshape(-1), np.repeat(np.arange(len(docs)) // BLOCK * width, counts[docs]) + column[term[at]], gain[at])
        for q in asking:
            asked[queries[q]] = 1
            bounds = summary[:, column[queries[q]]].sum(axis=1)
            falling, done, step = np.argsort(-bounds), 0, 1
            while done < len(falling) and bounds[falling[done]] >= best.least[q]:
                chosen = falling[done : done + step]
                chosen = chosen[bounds[chosen] >= best.least[q]]
                done, step = done + step, 4 * step
                new = docs[places(chosen * BLOCK, np.minimum(BLOCK, len(docs) - chosen * BLOCK))]
                new = new[~seen[q, new]]
                seen[q, new] = True
                own = places(begins[new], counts[new])
                scores = np.bincount(np.repeat(np.arange(len(new)), counts[new]), gain[own] * asked[term[own]], len(new))
                best.add(q, ids[new], scores.astype(np.int64))
            asked[queries[q]] = 0
        column[wanted] = -1


def _searched(documents: DataFrame, block: dict, most: int, item_type: str) -> DataFrame:
    """Ranked documents for one pass of queries."""
    spark = documents.sparkSession
    numbers = {t: i for i, t in enumerate(sorted(set().union(*block.values())))}
    items, queries = list(block), [np.array(sorted(map(numbers.get, terms)), np.int64) for terms in block.values()]
    folder = scratch_dir(spark, "postings")
    term_uses(documents, numbers).write.parquet(folder)
    postings = spark.read.schema(POSTINGS).parquet(folder)
    total, length = postings.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = {r["term"]: r["count"] for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([floor(1000 * log((2 * total + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(queries), most)
        held, size, rows = [], 0, 0

        def index() -> None:
            ids, n, counts, term, uses = (np.concatenate([h[i] for h in held]) for i in range(5))
            norm = np.repeat(50 + 50 * n * total // max(1, length), counts)
            gain = weights[term] * (1_000_000_000 * uses // (1000 * uses + 20 * norm))
            search_documents(ids, counts, term, gain, queries, len(numbers), best)
            held.clear()

        for batch in slices(batches, 2048):
            term, uses = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "uses"))
            ids, n = (batch[c].fill_null(_NO_ID).to_numpy() for c in ("doc_id", "n_terms"))
            counts = batch["terms"].value_lengths().to_numpy().astype(np.int64)
            held.append((ids, n, counts, term, uses))
            size, rows = size + len(term), rows + len(ids)
            if size > INDEX_POSTINGS or rows * len(queries) > INDEX_PAIRS:
                index()
                size, rows = 0, 0
        if held:
            index()
        number = np.repeat(np.arange(len(queries)), [len(s) for s in best.scores])
        ids, scores = (np.concatenate(x) for x in (best.ids, best.scores))
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], names=["query", "doc_id", "score"])

    found = postings.where("size(terms) > 0").mapInArrow(search, "query bigint, doc_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= most)
    named = spark.createDataFrame(list(enumerate(items)), f"query bigint, item_id {item_type}")
    result = written(ranked.join(named, "query").select("item_id", "rank", "doc_id", "score"), "ranked")
    remove_folder(spark, folder)
    return result


def ranked_documents(documents: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Gives ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, which is above 0; equal scores are
    ranked by ``doc_id``, a null one last.  A term in ``df`` of all ``N`` documents that have terms weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``.  A document that uses it ``tf`` times and has ``n`` terms,
    ``L / N`` being the average, gains that weight times ``1e9 tf div (1000 tf + 20 m)`` with
    ``m = 50 + 50 n N div L``, all in whole numbers.  Each distinct term of an item counts once.

    Rows that share an ``item_id`` are one item with all their terms.  Null texts have no terms, and
    items without any, or whose terms no document has, are absent.  Each document row is ranked by itself, also if a ``doc_id`` repeats.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    found = [_searched(documents, block, most, kind) for block in query_passes(items) if any(block.values())]
    if not found:
        return documents.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionByName, found)
