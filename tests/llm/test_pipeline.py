"""The corpus pipeline over a small invented corpus with one case for each stage."""

import random

import corpus_pipeline

NOTICE = "This notice stands at the foot of many pages of the site."


def prose(seed, words=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "ta", "re", "su"], k=draw.randint(1, 4))) for _ in range(words))


def test_each_stage_removes_its_own_case(spark, workdir, vocabularies):
    item = prose(99, 40)
    texts = {
        1: prose(1),
        2: prose(2) + "\n" + NOTICE,
        3: prose(3) + "\n" + NOTICE,
        4: prose(4) + "\n" + NOTICE,
        5: "too short",
        6: (prose(6, 12) + "\n") * 9,  # the same line over and over
        7: None,
        8: prose(8, 45) + "\n" + NOTICE,  # too short without the notice
        9: prose(1).replace(prose(1).split()[60], "changed", 1),  # a near copy of 1
        10: prose(10, 60) + " " + item + " " + prose(11, 60),  # holds a benchmark item
        11: prose(12, 700),
        12: prose(13) + "\n" + NOTICE,
    }
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{workdir}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, workdir).write.parquet(f"{workdir}/stage{number}")
        columns, docs = docs.columns, spark.read.parquet(f"{workdir}/stage{number}")
        assert docs.columns == columns
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept == [{1, 2, 3, 4, 8, 9, 10, 11, 12}, {1, 2, 3, 4, 9, 10, 11, 12}, {1, 2, 3, 4, 10, 11, 12}, {1, 2, 3, 4, 11, 12}]
    last = {r["doc_id"]: r for r in docs.collect()}
    assert {i: r["text"] for i, r in last.items()} == {i: prose(i) for i in (1, 2, 3, 4)} | {11: texts[11], 12: texts[12]}
    assert all(r["n_chars"] == len(r["text"]) for r in last.values())
    packed = corpus_pipeline.run(spark, workdir).collect()
    assert {r["doc_id"] for r in packed} == set(last)
    for i in last:
        assert sum(len(r["ids"]) // 4 for r in packed if r["doc_id"] == i) == next(r["doc_tokens"] for r in packed if r["doc_id"] == i)
