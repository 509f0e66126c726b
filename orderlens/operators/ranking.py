"""Exact global ranks and quantiles without a single-partition window.

A global ``row_number()`` or an exact ``percentile`` sends every value to one
task. These operators reach the same exact answers with bounded tasks:

1. ``value_spans`` counts rows per distinct value (a partially aggregated
   group-by, so a value held by a third of the rows is pre-summed map-side),
   splits the distinct values into order-preserving buckets at approximate
   quantile edges, and derives each value's starting position from bucket
   offsets (one row per bucket) plus a running sum inside its bucket.
2. ``exact_quantiles`` finds the values at the interpolation positions by a
   range join of a handful of target positions against those spans.
3. ``keys_at_ranks`` finds the full sort key (value, unique id) at given ranks.
   Inside a value shared by many rows it buckets the ids the same way, so no
   task ever sorts more than about 1/``buckets`` of a group.

Only edge arrays, per-bucket offsets and a few target rows are broadcast; their
sizes are fixed by ``buckets`` and the number of targets.

Each operator can rank many groups, such as months, in one pass: ``by`` names
their non-null columns. What is broadcast is then repeated for each group.

Below ``SINGLE_TASK_ROWS`` values (checked with a bounded count) the same exact
answers come from Spark's ``percentile`` on unscaled integers and one ordered
window: a proven-small input is cheaper in one task than in a dozen stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 128
APPROX_ACCURACY = 10000
SINGLE_TASK_ROWS = 1_000_000
_EDGE = T.DecimalType(38, 6)


def fits_one_task(df: DataFrame, limit: int | None = None) -> bool:
    """True when ``df`` is proven (by counting) to hold at most the single-task bound."""
    bound = SINGLE_TASK_ROWS if limit is None else limit
    return bound > 0 and df.count() <= bound


def _scale_of(df: DataFrame, value: str) -> int:
    data_type = df.schema[value].dataType
    return data_type.scale if isinstance(data_type, T.DecimalType) else 0


def _bucket_index(value: Column, edges: Column) -> Column:
    """Number of edges strictly below the value: an order-preserving bucket id."""
    return F.size(F.filter(edges, lambda e: e < value))


def _edge_probs(buckets: int) -> list[float]:
    return [i / buckets for i in range(1, buckets)]


def attach_small(df: DataFrame, small: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each row beside its group's rows of a small frame; without groups, beside all of them."""
    return df.join(F.broadcast(small), list(by)) if by else df.crossJoin(F.broadcast(small))


def value_spans(
    df: DataFrame, value: str, buckets: int = DEFAULT_BUCKETS, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Per distinct non-null value: ``_c`` rows hold it, ``_start`` rows hold a smaller one."""
    held = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(held.alias("_c"))
    edges = counts.groupBy(*by).agg(F.percentile_approx(value, _edge_probs(buckets), APPROX_ACCURACY).alias("_edges"))
    bucketed = (
        attach_small(counts, edges, by)
        .withColumn("_b", F.coalesce(_bucket_index(F.col(value), F.col("_edges")), F.lit(0)))
        .drop("_edges")
    )
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy(*by, "_b")
        .agg(F.sum("_c").alias("_bc"))
        .withColumn("_boff", F.coalesce(F.sum("_bc").over(before), F.lit(0)))
        .drop("_bc")
    )
    inside = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.join(F.broadcast(offsets), [*by, "_b"])
        .withColumn("_start", F.col("_boff") + F.coalesce(F.sum("_c").over(inside), F.lit(0)))
        .select(*by, value, "_c", "_start")
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    buckets: int = DEFAULT_BUCKETS,
    single_task_rows: int | None = None,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles at zero-based position (n - 1) * p.

    Returns rows (``by``, p double, edge decimal(38, 6)); no rows when no value is non-null.
    Edges are exact for probabilities that are multiples of 1/4. ``weight`` names a column that says how many rows each
    row stands for, so that values counted before need not be counted again.
    """
    present = df.where(F.col(value).isNotNull())
    if fits_one_task(present, single_task_rows):
        scale = _scale_of(df, value)
        unscaled = (F.col(value) * F.lit(10**scale)).cast("long") if scale else F.col(value).cast("long")
        edges = present.groupBy(*by).agg(
            F.percentile(unscaled, [float(p) for p in probs], F.col(weight) if weight else 1).alias("_e"), F.count(F.lit(1)).alias("_n")
        ).where(F.col("_n") > 0)
        return edges.select(*by, F.posexplode("_e").alias("_i", "_v")).select(
            *by,
            F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
            (F.col("_v").cast(_EDGE) / F.lit(10**scale)).cast(_EDGE).alias("edge"),
        )
    spans = value_spans(df, value, buckets, by, weight)
    total = spans.groupBy(*by).agg(F.sum("_c").alias("_n")).where(F.col("_n") > 0)
    p_dec = T.DecimalType(12, 10)
    targets = (
        total.select(*by, F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"), "_n")
        .withColumn("_pos", (F.col("_n") - 1).cast(T.DecimalType(20, 0)) * F.col("p").cast(p_dec))
        .withColumn("_lo", F.floor("_pos"))
        .withColumn("_hi", F.ceil("_pos"))
        .withColumn("_frac", F.col("_pos") - F.col("_lo"))
    )
    ends = targets.select(
        *by, "p", "_frac", F.explode(F.array(F.struct(F.lit(0).alias("_side"), F.col("_lo").alias("_at")),
                                        F.struct(F.lit(1).alias("_side"), F.col("_hi").alias("_at")))).alias("_e")
    ).select(*by, "p", "_frac", "_e._side", "_e._at")
    hits = attach_small(spans, ends, by).where(
        (F.col("_at") >= F.col("_start")) & (F.col("_at") < F.col("_start") + F.col("_c"))
    )
    dec = T.DecimalType(38, 6)
    picked = hits.groupBy(*by, "p", "_frac").agg(
        F.max(F.when(F.col("_side") == 0, F.col(value).cast(dec))).alias("_vlo"),
        F.max(F.when(F.col("_side") == 1, F.col(value).cast(dec))).alias("_vhi"),
    )
    edge = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")
    return picked.select(*by, "p", edge.cast(dec).alias("edge"))


def keys_at_ranks(
    df: DataFrame,
    value: str,
    key: str,
    targets: DataFrame,
    buckets: int = DEFAULT_BUCKETS,
    single_task_rows: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """The sort key (value, key) at given 1-based ranks, ordering by value then key.

    ``targets`` has columns ``by``, ``_t`` (a label) and ``_r`` (rank, 1..n); it must be
    small. ``key`` must be unique among a group's rows. Returns (``by``, _t, value, key).
    """
    if fits_one_task(df, single_task_rows):
        in_order = Window.partitionBy(*by).orderBy(value, key)
        ranked = df.select(*by, value, key).withColumn("_r", F.row_number().over(in_order))
        return ranked.join(F.broadcast(targets), [*by, "_r"]).select(*by, "_t", value, key)
    spans = value_spans(df, value, buckets, by)
    hit = attach_small(spans, targets, by).where(
        (F.col("_r") > F.col("_start")) & (F.col("_r") <= F.col("_start") + F.col("_c"))
    ).select(*by, "_t", F.col(value).alias("_v"), (F.col("_r") - F.col("_start")).alias("_j"))
    same_value = hit.withColumn(value, F.col("_v"))
    members = df.select(*by, value, key).join(F.broadcast(same_value), [*by, value]).select(*by, "_t", "_j", key)
    id_edges = members.groupBy(*by, "_t").agg(
        F.percentile_approx(key, _edge_probs(buckets), APPROX_ACCURACY).alias("_kedges")
    )
    bucketed = members.join(F.broadcast(id_edges), [*by, "_t"]).withColumn(
        "_kb", F.coalesce(_bucket_index(F.col(key), F.col("_kedges")), F.lit(0))
    ).drop("_kedges")
    before = Window.partitionBy(*by, "_t").orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1)
    chosen_bucket = (
        bucketed.groupBy(*by, "_t", "_j", "_kb")
        .agg(F.count(F.lit(1)).alias("_kc"))
        .withColumn("_koff", F.coalesce(F.sum("_kc").over(before), F.lit(0)))
        .where((F.col("_j") > F.col("_koff")) & (F.col("_j") <= F.col("_koff") + F.col("_kc")))
        .select(*by, "_t", "_kb", "_koff")
    )
    within = Window.partitionBy(*by, "_t").orderBy(key)
    found = (
        bucketed.join(F.broadcast(chosen_bucket), [*by, "_t", "_kb"])
        .withColumn("_pos", F.col("_koff") + F.row_number().over(within))
        .where(F.col("_pos") == F.col("_j"))
        .select(*by, "_t", key)
    )
    return found.join(F.broadcast(hit.select(*by, "_t", "_v")), [*by, "_t"]).select(*by, "_t", F.col("_v").alias(value), key)


def count_keys_below(row_value: Column, row_key: Column, cuts: Column) -> Column:
    """How many (value, key) cut points the row's sort key lies strictly above.

    ``cuts`` is an array of structs with fields ``v`` and ``k``.
    """
    return F.size(
        F.filter(
            cuts,
            lambda c: (row_value > c["v"]) | ((row_value == c["v"]) & (row_key > c["k"])),
        )
    )


def collect_cuts(cut_rows: DataFrame, value: str, key: str, by: Sequence[str] = ()) -> DataFrame:
    """One row, or one for each group, holding the cut points as an array of (v, k) structs, in label order."""
    return cut_rows.groupBy(*by).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("_t"), F.col(value).alias("v"), F.col(key).alias("k")))),
            lambda s: F.struct(s["v"].alias("v"), s["k"].alias("k")),
        ).alias("_cuts")
    )
