"""Periodic runs against a search that tries every period at every word."""

import random

from pyspark.sql import functions as F

from histdim.llm.periodic import collapse_runs
from histdim.llm.workers import ship_library


def plain_runs(words, least_words=6, least_repeats=4):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_words, least_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(spark, texts, **rules):
    ship_library(spark)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = {r["doc_id"]: r["c"] for r in rows.select("doc_id", collapse_runs(F.col("text"), **rules).alias("c")).collect()}
    assert len(found) == len(texts)
    total = 0
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words, **rules)
        assert [tuple(r) for r in found[i]["runs"]] == runs, text
        assert (found[i]["n_words"], found[i]["text"]) == (len(words), plain_collapse(words, runs))
        total += len(runs)
    return total


def test_runs_equal_those_of_a_plain_search(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices("ab" if i % 2 else "abcd", k=draw.randrange(60))) for i in range(400)]
    for i in range(200):
        unit = draw.choices("abcdefgh", k=draw.randrange(1, 14))
        body = (unit * 9)[: draw.randrange(3 * len(unit), 9 * len(unit))]
        texts.append(" ".join(draw.choices("abc", k=i % 7) + body + draw.choices("abc", k=i % 5)))
    assert check(spark, texts) > 200
    assert check(spark, texts[::3], least_words=4, least_repeats=3) > 100


def test_odd_texts(spark):
    texts = [None, "", " \n\t ", "a", "a " * 5, "a " * 6, "\x0bé\x1fé é\r é é é é\x1fé", "x y\nx\ty x  y x y"]
    texts += [" ".join(f"w{i}" for i in range(3000)) + " on and on" * 3000, "one two three " * 5000]
    assert check(spark, texts[:8]) == 2
    ship_library(spark)
    rows = spark.createDataFrame([(t,) for t in texts[8:]], "text string").coalesce(1)
    long, whole = (r["c"] for r in rows.select(collapse_runs(F.col("text")).alias("c")).collect())
    assert [tuple(r) for r in long["runs"]] == [(3000, 9000, 3)] and long["text"].endswith("w2999 on and on")
    assert [tuple(r) for r in whole["runs"]] == [(0, 15000, 3)] and whole["text"] == "one two three"


def test_an_empty_table_stays_empty(spark):
    rows = spark.createDataFrame([], "text string, runs int")
    assert rows.select("runs", collapse_runs(F.col("text")).alias("c")).collect() == []
