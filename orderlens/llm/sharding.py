"""Rendezvous hashing of record keys over weighted shards.

Every (key, shard) pair has a score that depends on nothing else, and a record goes
to its highest-scoring shard. Adding a shard therefore moves records only into the new
shard, and a shard's share of the records follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.numbering import running_total


def _score(key: Column, shard: int, weight: float) -> Column:
    # The hash's top 53 bits as a number strictly between 0 and 1.
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return F.lit(-float(weight)) / F.log(uniform)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to len(weights) - 1, of a record key.

    Keys are compared as text, so 7 and '7' share a shard. Null keys all go to one shard.
    Equal scores fall to the lower shard number. Weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    text = key.cast("string")
    scored = [
        F.struct(_score(text, i, w).alias("score"), F.lit(-i).alias("order")) for i, w in enumerate(weights)
    ]
    best = scored[0] if len(scored) == 1 else F.greatest(*scored)
    return -best["order"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], shard: str = "shard") -> DataFrame:
    """Add the ``shard`` column; no shuffle, and every row and column stays."""
    return df.withColumn(shard, rendezvous_shard(F.col(key), weights))


def number_slots(df: DataFrame, shard: str, identity: list[str], slot: str = "slot") -> DataFrame:
    """Add each row's gapless position, from 0, inside its shard.

    The order follows a hash of the ``identity`` columns, so it is the same in every run;
    repeated rows get neighbouring slots. Shards are numbered in slices, never in one task.
    """
    return running_total(
        df.withColumn("_one", F.lit(1)), [shard], F.xxhash64(*identity), identity, "_one", slot
    ).drop("_one")
