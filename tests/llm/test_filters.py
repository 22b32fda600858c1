"""Quality ledger, line removal, near-duplicates and benchmark search against plain versions."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from histdim.llm import decontamination, ledger, line_dedup, near_dedup, queries
from histdim.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_ledger_measures_whole_texts(docs, texts):
    rows = {r["doc_id"]: r for r in ledger.quality_ledger(docs).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = WORD.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i : i + 3])] > 1}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = rows[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))


def test_policies_and_ablations_agree_with_the_ledger(docs):
    rows = ledger.quality_ledger(docs)
    kept = {r["doc_id"] for r in ledger.keep_documents(docs, "web-1").collect()}
    assert kept == {r["doc_id"] for r in rows.where(ledger.passes(F.col("failures"), "web-1")).collect()} == {13, 14}
    assert ledger.keep_documents(docs, "base").columns == docs.columns
    few = {r["rule"]: r for r in ledger.ablations(rows, "base").collect()}["few_words"]
    assert few["failed"] == 14 and few["failed_alone"] == 13
    assert [r["failed"] for r in ledger.ablations(rows.limit(0), "base").collect()] == [0, 0]


def test_documents_are_kept_by_one_mask_test_of_their_failures(docs):
    plan = ledger.keep_documents(docs, "web-2")._jdf.queryExecution().optimizedPlan().toString()
    assert f"& {ledger.mask('web-2')}) = 0" in plan and plan.count("_measures(") == 1


def test_a_short_repeated_line_does_not_fail_a_long_text(spark):
    body = [" ".join(f"word{i}x{k}" for k in range(60)) for i in range(2)]
    texts = [(1, f"{body[0]}\nread more here\nread more here"), (2, f"{body[0]}\n{body[1]}\n {body[1]}\n{body[1]}")]
    rows = ledger.quality_ledger(spark.createDataFrame(texts, "doc_id bigint, text string"))
    found = {r["doc_id"]: r for r in rows.withColumn("kept", ledger.passes(F.col("failures"), "web-2")).collect()}
    assert (found[1]["n_dup_chars"], found[2]["n_dup_chars"]) == (12, len(body[1].replace(" ", "")))
    assert found[1]["kept"] and not found[2]["kept"]


def test_document_quality_keeps_clean_texts_with_a_short_repeated_line(spark, workdir):
    text = " ".join(f"word{k}" for k in range(60)) + "\nread more here\nread more here"
    spark.createDataFrame([(1, text)], "doc_id bigint, text string").write.parquet(f"{workdir}/documents.parquet")
    assert [r["kept"] for r in queries.document_quality(spark, workdir).collect()] == [True]


def test_shared_lines_stay_in_one_document(docs, texts):
    rows = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(docs).collect()}
    assert rows[0]["text"] == "" and rows[0]["n_dropped"] == 1
    assert rows[3]["text"] == texts[0] and rows[3]["n_dropped"] == 1
    assert rows[4]["text"] == "first\nlast" and rows[4]["n_lines"] == 4
    assert rows[5]["text"] == texts[5]
    assert rows[6]["text"] == "" and rows[6]["n_lines"] == 1
    assert rows[13]["text"] == texts[13]


def brute_groups(texts, size, percent):
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = set(zip(*(words[k:] for k in range(size)))) or ({tuple(words)} if words else set())
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


def found_groups(frame, size):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(frame, size).collect()}


def test_near_duplicates_equal_all_pairs(docs, texts):
    assert found_groups(docs, 2) == brute_groups(texts, 2, 80)


def test_near_duplicates_in_a_large_group_of_near_copies(spark, docs):
    pick = random.Random(4)
    base = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(f"n{pick.randrange(40)}" if pick.random() < pick.choice((0.02, 0.08)) else w for w in base) for i in range(150)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert found_groups(frame, 2) == brute_groups(texts, 2, 80)


def test_near_duplicates_of_an_empty_table(docs):
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_likelihood_estimate_is_close():
    pick = near_dedup.np.random.default_rng(1)
    values = pick.integers(0, 2**63, 3000).astype("uint64")
    left, right = values[:2000], values[500:]
    found = near_dedup.likely_similarity(near_dedup.registers(left), near_dedup.registers(right), 2000, 2500)
    assert found == pytest.approx(0.5, abs=near_dedup.SLACK)


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(30, 40), (40, 30), (50, 50), (41, 40)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == dict.fromkeys(range(21), 0) | {30: 30, 40: 30, 41: 30}


def test_benchmark_items_are_found_and_clean_documents_left(spark, docs):
    pick = random.Random(9)
    words = [f"v{i}" for i in range(400)]
    items = [(i, " ".join(pick.choice(words) for _ in range(30))) for i in range(300)]
    clean = [(i, " ".join(pick.choice(words) for _ in range(500))) for i in range(20)]
    leaked = [(100 + i, f"{clean[i][1]} {items[7 * i][1].upper()} {clean[i + 1][1]}") for i in range(10)]
    half = [(200, " ".join(items[5][1].split()[:15]))]
    found = decontamination.benchmark_hits(
        spark.createDataFrame([*clean, *leaked, *half, (300, None), (301, "")], "doc_id bigint, text string"),
        spark.createDataFrame([*items, (None, "a b"), (999, None)], "item_id bigint, text string"),
    )
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(100 + i, 7 * i) for i in range(10)}


def test_short_items_need_their_whole_sequence(spark):
    items = spark.createDataFrame([(1, "photosynthesis"), (2, "who wrote the old song of seven rivers")], "item_id bigint, text string")
    texts = ["Photosynthesis", "plants live on photosynthesis", "ask who wrote the old song of seven rivers today",
             "seven old rivers of song the who wrote", "photosynthesis photosynthesis"]
    found = decontamination.benchmark_hits(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), items)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 1), (2, 2)]


def test_similarities_that_the_bands_would_miss_are_refused(docs):
    with pytest.raises(ValueError, match="80"):
        near_dedup.near_duplicates(docs, percent=60)


def test_index_search_equals_scoring_every_item():
    pick = random.Random(2)
    items = [(i, " ".join(f"t{int(pick.paretovariate(0.7)) % 300}" for _ in range(12))) for i in range(700)]
    index = decontamination.ItemIndex.build(items)
    for _, text in items[:40]:
        rows = decontamination.np.unique(index.rows(decontamination.hash_words(decontamination.words_of(text))))
        totals = defaultdict(float)
        for row in rows.tolist():
            for number, weight in zip(*index.postings[row]):
                totals[number] += weight
        assert dict(index.search(rows, 0.5)) == pytest.approx({n: s for n, s in totals.items() if s >= 0.5})
