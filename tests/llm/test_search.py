"""Ranked search against scoring every document for every item."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np

from histdim.llm import search
from histdim.llm.workers import ship_library

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, most):
    uses = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in uses]
    total, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in uses for t in c)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    rows = []
    for item_id, asked in wanted.items():
        scored = []
        for (doc_id, c), n in zip(uses, sizes):
            m = 50 + 50 * n * total // max(1, length)
            score = sum(floor(1000 * log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, rank, None if none else doc_id, -score) for rank, (score, none, doc_id) in enumerate(sorted(scored)[:most], 1)]
    return sorted(rows, key=str)


def corpus(size, seed=1):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "日本", "W1", "x-y", "a_b", "it's"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randrange(80)))) for i in range(size)]
    items = [(i, " ".join(draw.choices(words, weights, k=draw.randrange(1, 25)))) for i in range(30)]
    docs += [(size + i, docs[i % 7][1]) for i in range(40)] + [(None, "w3 w4 w250"), (-5, None), (-6, ""), (5, "w250")]
    return docs, items + [(3, "w250"), (None, "w7 w299"), (90, None), (91, "?!"), (92, "unheard")]


def check(spark, docs, items, most):
    ship_library(spark)
    texts = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, score int, terms string").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, rank int")
    found = search.ranked_documents(texts, asked, most)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items, most)


def test_ranking_equals_scoring_everything(spark):
    docs, items = corpus(1500)
    check(spark, docs, items, 50)
    check(spark, docs, items, 3)


def test_small_indexes_and_several_passes(spark, monkeypatch):
    monkeypatch.setattr(search, "PASS_TERMS", 60)
    check(spark, *corpus(200, seed=4), 5)


def test_tables_without_rows_or_terms(spark):
    check(spark, [], [(1, "a")], 5)
    check(spark, [(1, "a")], [], 5)
    check(spark, [(1, None)], [(1, "a"), (2, None)], 5)


def test_most_blocks_are_skipped_without_losing_a_document(monkeypatch):
    draw = np.random.default_rng(2)
    counts = draw.integers(5, 30, 4000)
    topics = [draw.choice(400, 40, replace=False) for _ in range(30)]
    term = np.concatenate([draw.choice(topics[draw.integers(30)], n, replace=False) for n in counts])
    gain = draw.integers(500, 1000, len(term)) * (1 + term)
    queries = [np.sort(draw.choice(topics[i], 6, replace=False)) for i in range(20)]
    best, scored = search.BestDocuments(20, 10), []
    add = best.add
    monkeypatch.setattr(best, "add", lambda q, ids, scores: (scored.append(len(ids)), add(q, ids, scores)))
    search.search_documents(np.arange(4000), counts, term, gain, queries, 400, best)
    owner = np.repeat(np.arange(4000), counts)
    holding = 0
    for q, query in enumerate(queries):
        asked = np.isin(term, query)
        scores = np.bincount(owner[asked], gain[asked], 4000).astype(int)
        holding += (scores > 0).sum()
        assert best.ids[q].tolist() == np.lexsort((np.arange(4000), -scores))[:10].tolist()
    assert sum(scored) < holding / 2
