"""Training samples have the documented size, however large the table is."""

from collections import Counter

from pyspark.sql import functions as F

from histdim.llm.language import train_language_model
from histdim.llm.samples import bounded_sample, equal_share, grouped_sample


def test_samples_of_large_tables_are_full(spark):
    assert len(bounded_sample(spark.range(5_000_000), "id", 3)) == 3
    assert len({r["id"] for r in bounded_sample(spark.range(5_000_000), "id", 3_000)}) == 3_000


def test_samples_of_small_tables_hold_every_row(spark):
    assert sorted(r["id"] for r in bounded_sample(spark.range(40), "id", 40)) == list(range(40))
    assert bounded_sample(spark.range(0), "id", 3) == []


def test_groups_share_a_sample_equally():
    assert equal_share([5, 1000, 2000], 105) == 50
    assert equal_share([5, 7], 100) == 7


def test_every_group_gives_its_rows(spark):
    rows = spark.range(100_000).withColumn("g", F.when(F.col("id") < 7, "rare").when(F.col("id") % 2 == 0, "a").otherwise("b"))
    assert Counter(r["g"] for r in grouped_sample(rows, "id", "g", 207, 5)) == {"rare": 7, "a": 100, "b": 100}
    assert Counter(r["g"] for r in grouped_sample(rows, "id", "g", 3, 5)) == {"rare": 5, "a": 5, "b": 5}
    assert grouped_sample(rows.limit(0), "id", "g", 3, 5) == []


def test_a_rare_language_is_learned_from_a_large_table(spark):
    # Invented sentences stand in for the documents.
    text = F.when(F.col("id") < 20, "hyvää huomenta kaikille ystäville").otherwise("good morning to all of our friends")
    rows = spark.range(200_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") < 20, "fi").otherwise("en").alias("lang"))
    assert train_language_model(rows).languages == ["en", "fi"]
