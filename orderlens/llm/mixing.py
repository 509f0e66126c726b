"""Mix sources to target weights, cut exactly at each source's word budget.

Documents get hash-random keys. Within a source they are taken in key order until the
source's budget is used up; a budget above the source's size starts another epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.numbering import running_total
from orderlens.operators.joins import broadcast_if_small
from orderlens.session import materialize

SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; a null text has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")).cast("long")


def source_targets(
    sizes: DataFrame, source: str, size: str, weights: Sequence[float], share: float, max_epochs: float
) -> DataFrame:
    """Each source's target size.

    ``sizes`` has one row per source. Sources in code-point order, null last, take the
    ``weights`` in turn. Together they get ``share`` of the total size. No target exceeds
    ``max_epochs`` times its source; what that cuts off is shared again by weight.
    """
    order = Window.orderBy(F.col(source).asc_nulls_last())
    rank = F.row_number().over(order) - 1
    weighted = sizes.withColumn("_cap", F.col(size) * F.lit(float(max_epochs))).withColumn(
        "_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    )
    # Sources fill up in the order of cap per weight. Once those before a source are full, the rest
    # of the budget is shared at one level per weight; the first level that fits under the next
    # source's cap is the final one.
    full = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col(source).asc_nulls_last())
    everything = Window.partitionBy()
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum(size).over(everything) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    )
    levels = weighted.withColumn("_level", level).withColumn("_order", F.row_number().over(full))
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.struct("_order", "_level"))
    shared = F.min(fits).over(everything)["_level"] * F.col("_weight")
    target = F.least(F.col("_cap"), F.coalesce(shared, F.col("_cap")))
    return levels.withColumn("target", target).drop("_cap", "_weight", "_level", "_order")


def mix_sources(
    df: DataFrame,
    source: str,
    size: str,
    identity: list[str],
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``: how much of each row the mix takes.

    Whole epochs take every row in full; the last, partial epoch takes rows in the order of a
    seeded hash of the ``identity`` columns and cuts the row at which the budget ends, so each
    source's taken sum is its rounded target. Null sizes count as zero and are never taken.
    A null source is a source of its own. An empty input gives an empty result. The added columns replace those of the
    same name.
    """
    rows = df.drop("source_size", "target", "taken").withColumn("_size", F.coalesce(F.col(size), F.lit(0)).cast("long")).withColumn(
        "_source", F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    )
    totals = rows.groupBy("_source", F.col(source).alias("_name")).agg(F.sum("_size").alias("source_size"))
    targets = materialize(source_targets(totals, "_name", "source_size", weights, share, max_epochs).drop("_name"))
    placed = running_total(
        rows, ["_source"], F.xxhash64(F.lit(seed), *identity), identity, "_size", "_before"
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    partial = F.greatest(F.lit(0), F.least(F.col("_size"), rest - F.col("_before")))
    return (
        placed.join(broadcast_if_small(targets), "_source")
        .withColumn("taken", (epochs * F.col("_size") + partial).cast("long"))
        .drop("_source", "_size", "_before")
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word and the white space after it."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(pieces, F.lit(1), (n + leading).cast("int")), "")


def repeat_taken(df: DataFrame, text: str, size: str, taken: str = "taken") -> DataFrame:
    """One row for every epoch that takes a row; a partly taken row keeps its first words only."""
    whole = F.floor(F.col(taken) / F.col(size)).cast("int")
    left = F.col(taken) - whole * F.col(size)
    epochs = F.concat(
        F.array_repeat(F.lit(None).cast("long"), whole), F.when(left > 0, F.array(left)).otherwise(F.array())
    )
    return (
        df.where(F.col(taken) > 0)
        .withColumn("_words", F.explode(epochs))
        .withColumn(text, F.when(F.col("_words").isNull(), F.col(text)).otherwise(first_words(F.col(text), F.col("_words"))))
        .drop("_words")
    )
