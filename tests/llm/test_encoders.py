"""Packing, token files, token counts, sharding and the trained classifiers."""

import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from histdim.llm import language, packing, sharding, token_files, tokens, toxicity, viterbi
from histdim.llm.curve import hilbert_keys


def encoded(path, texts, end):
    tokenizer = Tokenizer.from_file(path)
    return {k: struct.pack(f"<{len(e.ids) + 1}I", *e.ids, end) for k, e in ((k, tokenizer.encode(t or "", add_special_tokens=False)) for k, t in texts.items())}


def test_packed_pieces_restore_every_document(docs, texts, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    expected, pieces, sequences = encoded(path, texts, 0), defaultdict(list), defaultdict(list)
    for r in packing.pack_sequences(docs, path, size=64).collect():
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], len(r["ids"]) // 4))
    assert {k: b"".join(ids for _, ids in sorted(v)) for k, v in pieces.items()} == expected
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0, *(n for _, n in held)])[:-1].tolist()
        size = sum(n for _, n in held)
        assert size <= 64 and size & (size - 1) == 0


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, docs, texts, vocabularies, workdir, bits):
    path = f"{vocabularies}/word_bpe_49k.json"
    token_files.write_token_files(docs, path, workdir, bits=bits)
    start = 0
    expected = encoded(path, texts, 1)
    rows = {r["doc_id"]: r for r in token_files.read_token_files(spark, workdir, bits=bits).collect()}
    for doc_id in sorted(expected):
        assert (rows[doc_id]["start"], bytes(rows[doc_id]["ids"])) == (start, expected[doc_id])
        start += len(expected[doc_id]) // 4


@pytest.mark.parametrize("file, kind", [("byte_bpe_50k.json", tokens.ByteBpe), ("word_bpe_49k.json", tokens.WordBpe)])
def test_ids_equal_a_plain_call_of_the_library(vocabularies, monkeypatch, file, kind):
    monkeypatch.setattr(tokens, "CACHE_PARTS", 300)
    path, pick = f"{vocabularies}/{file}", random.Random(9)
    encoder, plain = kind(path), Tokenizer.from_file(path)
    letters = [*"abzA.,!?'’ıİßéêक़ড়ਖ਼שׁ日本ﬁ½²①\u0307\u0301\u200d🙂 \n\t\x1c0", "क़,", "BELLİ,", "<|endoftext|>", "</s>", "<UNK>", "n't", " the ", "x" * 50]
    letters += [f" {''.join(map(chr, range(i, i + 7)))} " for i in range(0xC0, 0x250, 7)] + [" Ciónue", " Straße", " ÉTÉ ", " wordsWith"]
    for _ in range(300):
        texts = ["".join(pick.choices(letters, k=pick.randrange(25))) for _ in range(8)] + [None, ""]
        expected = [struct.pack(f"<{len(ids)}I", *ids) for ids in (plain.encode(t or "", add_special_tokens=False).ids for t in texts)]
        assert encoder.encode(texts) == expected
        assert len(encoder.cache) < 900


@pytest.mark.parametrize("bits", [False, True])
def test_planes_restore_blocks_of_any_length(bits):
    for count in (1, 7, 8, 100, 257):
        ids = np.random.default_rng(count).integers(0, 2**32, count, dtype=np.uint32).tobytes()
        assert token_files.join_planes(*token_files.shuffle_planes(ids, bits, 64), count, bits, 64) == ids


def test_unigram_counts_equal_the_tokenizer():
    pick = random.Random(6)
    pieces = {"".join(pick.choice("abc▁") for _ in range(pick.randint(1, 4))): -float(pick.randint(1, 4)) for _ in range(40)}
    pieces.pop("c", None)  # so that some characters are unknown
    counter = viterbi.UnigramCounter(list(pieces.items()))
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False))
    for _ in range(3000):
        word = "".join(pick.choice("abcd") for _ in range(pick.randint(1, 12)))
        assert counter.count(word)[0] == len(tokenizer.encode(word).ids), word


def test_long_words_are_counted_like_short_ones():
    counter = viterbi.UnigramCounter([("ab", -1.0), ("abc", -1.5), ("a", -2.0), ("c", -2.0)])
    parts, score = counter.count("abcx" * 3000)
    assert parts == 6000 and score == pytest.approx(3000 * (-1.5 + counter.unknown))
    assert counter.count_text("abc" * 100)[0] == 101 and not counter.cache  # the space mark is unknown here


def test_curve_visits_neighbours():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(points, 3)
    path = points[keys.argsort()]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_curve_expression_equals_the_array_version(spark):
    points = np.random.default_rng(1).integers(0, 16, (50, 3))
    frame = spark.createDataFrame([(p,) for p in points.tolist()], "x array<bigint>")
    found = {tuple(r["x"]): r["curve"] for r in sharding.hilbert_index(frame, 3).collect()}
    assert found == {tuple(p): k for p, k in zip(points.tolist(), hilbert_keys(points, 4).tolist())}


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(1000).select("id", F.expr("if(id % 3 = 0, 7, id % 11)").alias("a"), F.expr("if(id % 5 = 0, null, id)").alias("b"))
    slots = defaultdict(list)
    for r in sharding.curve_shards(rows.unionAll(rows.limit(3)), ["a", "b"], 7).collect():
        slots[r["shard"]].append(r["slot"])
    sizes = {len(v) for v in slots.values()}
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1 and all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert sharding.curve_shards(rows.limit(0), ["a"], 7).count() == 0


def test_shards_hold_narrow_ranges_of_whole_values(spark):
    url = F.concat(F.lit("https://"), F.lpad((F.col("id") % 16).cast("string"), 2, "0"), F.lit(".example"))
    rows = spark.range(1600).select("id", F.when(F.col("id") > 0, url).alias("x"), F.lit(1).alias("part"), F.lit("old").alias("shard"))
    ranked = sharding.with_text_rank(rows, "x", "place")
    assert ranked.where("place is null").count() == 1 and ranked.where("x is not null and place <> cast(substr(x, 9, 2) as int)").isEmpty()
    held = sharding.curve_shards(ranked, ["place"], 16).groupBy("shard").agg(F.count_distinct("x").alias("n"), F.first("part").alias("part")).collect()
    assert len(held) == 16 and max(r["n"] for r in held) <= 2 and {r["part"] for r in held} == {1}


def test_sharding_runs_without_python_on_the_executors(spark):
    plan = sharding.curve_shards(spark.range(100), ["id"], 4)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def sentences(kind, count, seed):
    """Made-up sentences of one of two invented languages."""
    pick = random.Random(seed)
    parts = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ör", "ung", "eil"]}[kind]
    return [" ".join("".join(pick.choices(parts, k=3)) for _ in range(25)) for _ in range(count)]


def test_language_model_tells_held_out_rows_apart(spark, docs):
    model = language.fit(sentences("aa", 80, 1) + sentences("bb", 80, 2), ["aa"] * 80 + ["bb"] * 80)
    rows = [(x, "aa") for x in sentences("aa", 30, 3)] + [(x, "bb") for x in sentences("bb", 30, 4)] + [(None, "und"), ("", "und"), ("12 !?", "und"), ("½ ² ①", "und")]
    frame = spark.createDataFrame(rows, "text string, lang string").withColumn("found", language.predict_language(F.col("text"), model))
    assert frame.where("found.language <> lang").count() == 0
    assert language.fit([], []) is None


def test_toxicity_model_scores_held_out_rows(spark, docs):
    pick = random.Random(8)
    insults = ["zonk", "blarg"]  # invented insults

    def rows(count, seed):
        plain = sentences("aa", count, seed)
        return [(f"{t} {pick.choice(insults)}{pick.choice(['', 'en', 'er'])} {t[:20]}" if i % 4 == 0 else t, int(i % 4 == 0)) for i, t in enumerate(plain)]

    train, held = rows(300, 1), rows(80, 2)
    model = toxicity.fit([t for t, _ in train], [y for _, y in train], ["aa"] * len(train))
    frame = spark.createDataFrame([*held, (None, 0), ("", 0)], "text string, toxic int").withColumn("score", toxicity.toxicity_score(F.col("text"), model))
    right = frame.where("(score >= 0.5) = (toxic = 1)").count()
    assert right >= 0.95 * (len(held) + 2) and frame.where("score between 0 and 1").count() == len(held) + 2
    assert toxicity.fit(["a"], [0], ["aa"]) is None


def test_checksums_of_ids_match_the_library(spark):
    ids = struct.pack("<3I", 1, 2, 70000)
    assert spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
