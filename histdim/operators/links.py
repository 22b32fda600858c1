"""Groups of accounts that are linked by shared values, directly or through other accounts.

Accounts that hold the same value are not paired with one another: each is linked with the smallest id
that holds the value, so a value shared by a million accounts makes a million links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histdim.schema import ACCOUNTS, DimensionSpec
from histdim.session import checkpoint_root


def value_links(held: DataFrame) -> DataFrame:
    """Links (``node``, ``root``) from each ``id`` to the smallest id that holds the same ``value``."""
    smallest = held.groupBy("value").agg(F.min("id").alias("root"))
    return held.join(smallest, "value").where("id <> root").select(F.col("id").alias("node"), "root").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest id (``root``) that each linked ``node`` can reach; groups' smallest ids are left out.

    ``links`` lead from an id to a smaller one.  In each round every id that is linked with several smaller
    ones keeps the smallest and links the others with it, and then takes over where that one leads, so
    chains become half as long.  Rounds end when every id has one link and it leads to the end of its
    chain.  Their number grows with the logarithm of the longest chain.  Each is kept in the checkpoint
    folder, so a lost executor repeats one round at most.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    while True:
        smallest = links.groupBy("node").agg(F.min("root").alias("least"))
        joined = links.join(smallest, "node")
        others = joined.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        ends = smallest.select(F.col("node").alias("least"), F.col("least").alias("end"))
        moved = smallest.join(ends, "least", "left").select("node", F.coalesce("end", "least").alias("root"), F.col("end").isNotNull().alias("moved"))
        following = moved.unionByName(others.distinct().withColumn("moved", F.lit(True))).checkpoint()
        links = following.select("node", "root").distinct()
        if following.where("moved").isEmpty():
            return links


def linked_accounts(dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """Each current account with its group's smallest id (``group_id``) and number of accounts (``members``).

    Accounts are linked when current versions of theirs hold the same phone number, the same e-mail address
    in any case or the same family account, or when one is the other's family account.  NULL and empty
    values link nothing.  An account without links is a group of its own; rows without an id are left out.
    """
    current = dim.where(F.col(spec.current) & F.col(spec.key).isNotNull())
    # An account holds its own id as a family, like those that name it as their family account.
    kinds = {"phone": F.col("phone_number"), "email": F.lower("email"), "family": F.col("family_account_id"), "own": F.col(spec.key)}
    values = F.array(*[F.when(value != "", F.struct(F.lit("family" if kind == "own" else kind).alias("kind"), value.alias("text"))) for kind, value in kinds.items()])
    held = current.select(F.col(spec.key).alias("id"), F.explode(values).alias("value")).where("value is not null").distinct()
    groups = connected_groups(value_links(held))
    accounts = current.select(F.col(spec.key).alias("id")).distinct()
    grouped = accounts.join(groups.withColumnRenamed("node", "id"), "id", "left").select("id", F.coalesce("root", "id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("members"))
    return grouped.join(sizes, "group_id").select("id", "group_id", "members")
