"""RFM (recency, frequency, monetary) customer metrics, quartile scores and segments.

Per customer, over completed orders: recency is the number of days from its
latest completed order to the snapshot (the latest order date of any status plus
one day), frequency its distinct completed orders, monetary its completed spend.

Scores follow quartile binning with right-closed bins whose first bin includes
the minimum: ``bin(x) = 1 + [x > q1] + [x > q2] + [x > q3]`` with q1..q3 the
linearly interpolated quartiles over customers. Recency is reversed (most recent
scores 4). The frequency score bins the customer's unique rank by
(frequency, customer_id): ``max(1, ceil(4 (rank - 1) / (n - 1)))``, which equals
``1 + [rank > c1] + [rank > c2] + [rank > c3]`` with ``ck = 1 + floor(k (n - 1) / 4)``;
so only the three sort keys at those ranks are needed, found by ``keys_at_ranks``.
When the customers are proven few enough for one task, one aggregate and one
ordered window give the same exact scores with far fewer stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.fact import completed
from orderlens.operators.cleaning import is_completed
from orderlens.session import materialize
from orderlens.operators.ranking import attach_small, collect_cuts, count_keys_below, exact_quantiles, fits_one_task, keys_at_ranks

HIGH, MEDIUM, LOW = "High Value", "Medium Value", "Low Value"
QUARTILES = (0.25, 0.5, 0.75)
EDGE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
MEASURES = ("recency", "frequency", "monetary")


def snapshot_date(fact: DataFrame) -> DataFrame:
    """One row: the latest order date of any status plus one day."""
    return fact.agg(F.date_add(F.max("order_date"), 1).alias("snapshot_date"))


def totals_of_customers(fact: DataFrame, *keys: str) -> DataFrame:
    """What ``metrics_of_customers`` needs, per customer and, where given, further keys."""
    done = is_completed()
    return fact.groupBy("customer_id", *keys).agg(
        F.max("order_date").alias("order_date"),
        F.count(F.when(done, 1)).alias("_completed"),
        F.max(F.when(done, F.col("order_date"))).alias("_last"),
        F.count_distinct(F.when(done, F.col("order_id"))).alias("frequency"),
        F.coalesce(F.sum(F.when(done, F.col("net_sales"))), F.lit(0).cast(T.DecimalType(28, 2))).alias("monetary"),
    )


def rfm_metrics(fact: DataFrame) -> DataFrame:
    """(customer_id, recency, frequency, monetary) per non-null customer with a completed order.

    monetary stays decimal here so that quartiles and bins are exact. One pass over the orders: the latest order
    date of any status is kept per customer, and the snapshot date is taken from those.
    """
    return metrics_of_customers(materialize(totals_of_customers(fact)))


def metrics_of_customers(per_customer: DataFrame) -> DataFrame:
    """The metrics from one row per customer: ``order_date`` (its latest of any status), ``_completed`` (orders), ``_last``
    (latest completed date), ``frequency`` and ``monetary``."""
    return (
        per_customer.where(F.col("customer_id").isNotNull() & (F.col("_completed") > 0))
        .crossJoin(F.broadcast(snapshot_date(per_customer)))
        .select("customer_id", F.datediff("snapshot_date", "_last").alias("recency"), "frequency", "monetary")
    )


def _cents(col: str) -> F.Column:
    return (F.col(col) * 100).cast("long")


def _quantiles_in_one_task(metrics: DataFrame, probs) -> DataFrame:
    """All three measures' exact quantiles in one aggregate (monetary in whole cents)."""
    p = [float(x) for x in probs]
    wide = metrics.agg(
        F.percentile("recency", p).alias("recency"),
        F.percentile("frequency", p).alias("frequency"),
        F.percentile(_cents("monetary"), p).alias("monetary"),
    )
    dec = T.DecimalType(38, 6)
    parts = []
    for m in MEASURES:
        scale = 100 if m == "monetary" else 1
        parts.append(
            wide.where(F.col(m).isNotNull()).select(F.lit(m).alias("measure"), F.posexplode(m).alias("_i", "_v")).select(
                "measure",
                F.element_at(F.array(*[F.lit(x) for x in p]), F.col("_i") + 1).alias("p"),
                (F.col("_v").cast(dec) / F.lit(scale)).cast(dec).alias("edge"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quartile_edges(metrics: DataFrame, probs=EDGE_PROBS) -> DataFrame:
    """Exact interpolated quantiles of each measure: rows (measure, p, edge decimal)."""
    if fits_one_task(metrics):
        return _quantiles_in_one_task(metrics, probs)
    parts = [
        exact_quantiles(metrics.select(m), m, probs).select(F.lit(m).alias("measure"), "p", "edge")
        for m in MEASURES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _quartile_row(metrics: DataFrame, measure: str, by: Sequence[str] = ()) -> DataFrame:
    """One row, or one for each group, holding q1, q2, q3 of a measure as an array."""
    edges = exact_quantiles(metrics.select(*by, measure), measure, QUARTILES, by=by)
    return edges.groupBy(*by).agg(F.transform(F.array_sort(F.collect_list(F.struct("p", "edge"))), lambda s: s["edge"]).alias(f"_q_{measure}"))


def _bin(x, edges) -> F.Column:
    return F.lit(1) + F.size(F.filter(edges, lambda q: x > q))


def frequency_cut_ranks(n: F.Column) -> list[F.Column]:
    return [F.lit(1) + F.floor((n - 1) * k / 4).cast("long") for k in (1, 2, 3)]


def _frequency_cuts(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row, or one for each group, with the (frequency, customer_id) keys at the three cut ranks."""
    n = metrics.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    targets = n.select(
        *by, F.explode(F.array(*[F.struct(F.lit(i).alias("_t"), r.alias("_r")) for i, r in enumerate(frequency_cut_ranks(F.col("_n")))])).alias("_x")
    ).select(*by, "_x._t", "_x._r")
    cuts = keys_at_ranks(metrics.select(*by, "frequency", "customer_id"), "frequency", "customer_id", targets, by=by)
    return collect_cuts(cuts, "frequency", "customer_id", by)


def _score_in_one_task(metrics: DataFrame, by: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Scores from one aggregate of both quartile sets and one ordered window (small inputs)."""
    quarts = [float(x) for x in QUARTILES]
    edges = metrics.groupBy(*by).agg(
        F.percentile("recency", quarts).alias("_q_recency"),
        F.percentile(_cents("monetary"), quarts).alias("_q_cents"),
        F.count(F.lit(1)).alias("_n"),
    )
    in_order = Window.partitionBy(*by).orderBy("frequency", "customer_id")
    ranked = metrics.withColumn("_rank", F.row_number().over(in_order))
    n, rank = F.col("_n"), F.col("_rank")
    f = F.when(n == 1, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(F.lit(4) * (rank - 1) / (n - 1))))
    r = F.when(F.col("recency").isNotNull(), F.lit(5) - _bin(F.col("recency"), F.col("_q_recency")))
    m = _bin(_cents("monetary"), F.col("_q_cents"))
    return _finish(attach_small(ranked, edges, by), r, f, m, [*by, *keep])


def _finish(scored: DataFrame, r: F.Column, f: F.Column, m: F.Column, keep: Sequence[str] = ()) -> DataFrame:
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return (
        scored.withColumn("r_score", r.cast("int"))
        .withColumn("f_score", f.cast("int"))
        .withColumn("m_score", m.cast("int"))
        .withColumn("rfm_score", total.cast("int"))
        .withColumn("segment", band(F.col("rfm_score")))
        .select(
            *keep,
            "customer_id",
            F.col("recency").cast("int").alias("recency"),
            F.col("frequency").cast("long").alias("frequency"),
            F.col("monetary").cast("double").alias("monetary"),
            "r_score",
            "f_score",
            "m_score",
            "rfm_score",
            "segment",
        )
    )


def score(metrics: DataFrame, by: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Add r/f/m scores, their sum and the value segment.

    ``by`` names non-null columns whose groups, such as months, are each scored on their own customers, all in one pass.
    These columns and those in ``keep`` stand first in the result.
    """
    if fits_one_task(metrics):
        return _score_in_one_task(metrics, by, keep)
    scored = metrics
    for edges in (_quartile_row(metrics, "recency", by), _quartile_row(metrics, "monetary", by), _frequency_cuts(metrics, by)):
        scored = scored.join(F.broadcast(edges), list(by) or None, "left")
    r = F.when(F.col("recency").isNotNull(), F.lit(5) - _bin(F.col("recency"), F.col("_q_recency")))
    m = _bin(F.col("monetary"), F.col("_q_monetary"))
    f = F.lit(1) + F.coalesce(count_keys_below(F.col("frequency"), F.col("customer_id"), F.col("_cuts")), F.lit(0))
    return _finish(scored, r, f, m, [*by, *keep])


def band(rfm_score: F.Column) -> F.Column:
    """>= 10 High Value; 7 to 9 Medium Value; anything else (or null) Low Value."""
    return (
        F.when(rfm_score >= 10, F.lit(HIGH))
        .when(rfm_score.between(7, 9), F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )


def customer_segments(fact: DataFrame) -> DataFrame:
    return score(materialize(rfm_metrics(fact)))


def spend_terciles(metrics: DataFrame) -> DataFrame:
    """High, Medium and Low Value by thirds of spend (monetary desc, customer_id asc).

    With n = 3k + r the groups hold k + [r >= 1], k + [r >= 2] and k customers, so
    the cut ranks are ceil(n / 3) and ceil(2n / 3).
    """
    if fits_one_task(metrics):
        ranked = metrics.withColumn(
            "_rank", F.row_number().over(Window.orderBy(F.desc("monetary"), F.asc("customer_id")))
        ).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
        rank, n = F.col("_rank"), F.col("_n")
        segment = F.when(rank <= F.ceil(n / 3), F.lit(HIGH)).when(rank <= F.ceil(n * 2 / 3), F.lit(MEDIUM)).otherwise(F.lit(LOW))
        return ranked.select(
            "customer_id",
            F.col("recency").cast("int").alias("recency"),
            F.col("frequency").cast("long").alias("frequency"),
            F.col("monetary").cast("double").alias("monetary"),
            segment.alias("segment"),
        )
    keyed = metrics.withColumn("_neg_monetary", -F.col("monetary"))
    n = keyed.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    targets = n.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("_t"), F.ceil(F.col("_n") / 3).cast("long").alias("_r")),
                F.struct(F.lit(1).alias("_t"), F.ceil(F.col("_n") * 2 / 3).cast("long").alias("_r")),
            )
        ).alias("_x")
    ).select("_x._t", "_x._r")
    cuts = collect_cuts(
        keys_at_ranks(keyed.select("_neg_monetary", "customer_id"), "_neg_monetary", "customer_id", targets),
        "_neg_monetary",
        "customer_id",
    )
    above = count_keys_below(F.col("_neg_monetary"), F.col("customer_id"), F.col("_cuts"))
    segment = F.when(above == 0, F.lit(HIGH)).when(above == 1, F.lit(MEDIUM)).otherwise(F.lit(LOW))
    return keyed.join(F.broadcast(cuts), how="left").select(
        "customer_id",
        F.col("recency").cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
        segment.alias("segment"),
    )
