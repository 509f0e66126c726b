"""Customer segmentation reports built on RFM metrics."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import exact_mean, money, pct
from orderlens.operators import rfm
from orderlens.plans import duckdb_sql as q
from orderlens.session import materialize


def customer_segments(fact: DataFrame) -> DataFrame:
    """RFM metrics, quartile scores, total score and value segment per customer."""
    return rfm.customer_segments(fact)


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per occurring segment, most frequent first."""
    return segments.groupBy("segment").count().orderBy(F.desc("count"), "segment")


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Customers, revenue, mean spend and revenue share per segment."""
    dec = F.col("monetary").cast("decimal(28,2)")
    per = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(dec).alias("_rev"),
        exact_mean(dec).alias("avg_monetary"),
    )
    total = segments.agg(F.sum(dec).alias("_total"))
    return (
        per.crossJoin(F.broadcast(total))
        .select(
            "segment",
            "customers",
            money(F.col("_rev")).alias("revenue"),
            "avg_monetary",
            pct(F.col("_rev"), F.col("_total")).alias("revenue_share_pct"),
        )
        .orderBy(F.desc("revenue"))
    )


def segment_by_country(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers per (country, segment); a repeated customer key counts once per copy."""
    return (
        segments.select("customer_id", "segment")
        .join(customers.select("customer_id", "country"), "customer_id", "left")
        .groupBy("country", "segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def rfm_quartile_edges(fact: DataFrame) -> DataFrame:
    """Exact quantiles at 0, .25, .5, .75, 1 of recency, frequency and monetary."""
    return rfm.quartile_edges(materialize(rfm.rfm_metrics(fact))).select(
        "measure", "p", F.col("edge").cast("double").alias("edge")
    )


def approx_rfm_quartile_edges(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartile edges (rank error far below 1%) from bounded-memory sketches, in one pass."""
    metrics = rfm.rfm_metrics(fact)
    probs = list(rfm.QUARTILES)
    sketches = metrics.agg(*[F.percentile_approx(m, probs, accuracy).alias(m) for m in rfm.MEASURES])
    parts = [
        sketches.where(F.col(m).isNotNull())
        .select(F.lit(m).alias("measure"), F.posexplode(m).alias("_i", "_edge"))
        .select(
            "measure",
            F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
            F.col("_edge").cast("double").alias("edge"),
        )
        for m in rfm.MEASURES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def spend_terciles(fact: DataFrame) -> DataFrame:
    """High, Medium and Low Value by thirds of completed spend."""
    return rfm.spend_terciles(materialize(rfm.rfm_metrics(fact)))


# The same reports in SQL (DuckDB over the raw tables), stating what each returns.

_METRICS = """
snap AS (SELECT max(order_date) + 1 AS s FROM fact),
metrics AS (
    SELECT customer_id,
           (SELECT s FROM snap) - max(order_date) AS recency,
           count(DISTINCT order_id) AS frequency,
           coalesce(sum(net_sales), 0) AS monetary
    FROM done WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

SCORED_CTES = (
    _METRICS
    + """,
qs AS (
    SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS qr,
           quantile_cont(CAST(monetary * 100 AS BIGINT), [0.25, 0.5, 0.75]) AS qm
    FROM metrics
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS rnk, count(*) OVER () AS n
    FROM metrics
),
scored AS (
    SELECT customer_id, recency, frequency, CAST(monetary AS DOUBLE) AS monetary,
           CASE WHEN recency IS NULL THEN NULL ELSE 5 - (1 + (recency > qr[1])::INT + (recency > qr[2])::INT + (recency > qr[3])::INT) END AS r_score,
           CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(4.0 * (rnk - 1) / (n - 1)) AS INT)) END AS f_score,
           1 + (monetary * 100 > qm[1])::INT + (monetary * 100 > qm[2])::INT + (monetary * 100 > qm[3])::INT AS m_score
    FROM ranked, qs
),
segments AS (
    SELECT *, r_score + f_score + m_score AS rfm_score,
           CASE WHEN r_score + f_score + m_score >= 10 THEN 'High Value'
                WHEN r_score + f_score + m_score BETWEEN 7 AND 9 THEN 'Medium Value'
                ELSE 'Low Value' END AS segment
    FROM scored
)"""
)

CUSTOMER_SEGMENTS_SQL = q.with_fact_ctes(
    SCORED_CTES,
    "SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, segment FROM segments",
)

SEGMENT_COUNTS_SQL = q.with_fact_ctes(SCORED_CTES, "SELECT segment, count(*) AS count FROM segments GROUP BY segment")

SEGMENT_REVENUE_SQL = q.with_fact_ctes(
    SCORED_CTES,
    f"""SELECT segment, count(*) AS customers,
       {q.money('sum(CAST(monetary AS DECIMAL(28,2)))')} AS revenue,
       {q.mean_round('CAST(monetary AS DECIMAL(28,2))')} AS avg_monetary,
       {q.round_div('sum(CAST(monetary AS DECIMAL(28,2)))', '(SELECT sum(CAST(monetary AS DECIMAL(28,2))) FROM segments)', 2, 100)} AS revenue_share_pct
FROM segments GROUP BY segment""",
)

SEGMENT_BY_COUNTRY_SQL = q.with_fact_ctes(
    SCORED_CTES,
    """SELECT c.country, s.segment, count(*) AS customers
FROM segments s LEFT JOIN shop_customers c ON s.customer_id = c.customer_id
GROUP BY c.country, s.segment""",
)

RFM_QUARTILE_EDGES_SQL = q.with_fact_ctes(
    _METRICS,
    """SELECT measure, p, edge FROM (
  SELECT 'recency' AS measure, unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS p,
         unnest(quantile_cont(recency, [0.0, 0.25, 0.5, 0.75, 1.0])) AS edge FROM metrics
  UNION ALL
  SELECT 'frequency', unnest([0.0, 0.25, 0.5, 0.75, 1.0]),
         unnest(quantile_cont(frequency, [0.0, 0.25, 0.5, 0.75, 1.0])) FROM metrics
  UNION ALL
  SELECT 'monetary', unnest([0.0, 0.25, 0.5, 0.75, 1.0]),
         unnest(quantile_cont(CAST(monetary * 100 AS BIGINT), [0.0, 0.25, 0.5, 0.75, 1.0])) / 100.0 FROM metrics
) WHERE edge IS NOT NULL""",
)

SPEND_TERCILES_SQL = q.with_fact_ctes(
    _METRICS
    + """,
ranked AS (
    SELECT *, row_number() OVER (ORDER BY monetary DESC, customer_id) AS rnk, count(*) OVER () AS n FROM metrics
)""",
    """SELECT customer_id, recency, frequency, CAST(monetary AS DOUBLE) AS monetary,
       CASE WHEN rnk <= ceil(n / 3.0) THEN 'High Value'
            WHEN rnk <= ceil(2 * n / 3.0) THEN 'Medium Value'
            ELSE 'Low Value' END AS segment
FROM ranked""",
)


def rfm_segment_migration(fact: DataFrame, rows: DataFrame, days_back: int = 90) -> DataFrame:
    """How customers moved between value segments from a cutoff to now.

    The cutoff defaults to ``days_back`` days before the latest order date in the
    landed rows. Segments are scored twice, on fact rows dated up to the cutoff
    and on all fact rows; a customer missing from one run has 'None' there.
    The fact rows are read once: each customer's orders up to the cutoff and after it are summed apart.
    """
    cutoff = rows.agg(F.date_sub(F.max("order_date"), days_back).alias("_cutoff"))
    early = F.coalesce(F.col("order_date") <= F.col("_cutoff"), F.lit(False))
    dated = fact.crossJoin(F.broadcast(cutoff)).withColumn("_early", early)
    parts = materialize(rfm.totals_of_customers(dated, "_early"))
    # An order has one date, so no order is counted in both parts.
    whole = parts.groupBy("customer_id").agg(
        *[F.max(c).alias(c) for c in ("order_date", "_last")],
        *[F.sum(c).alias(c) for c in ("_completed", "frequency")],
        F.sum("monetary").cast("decimal(28,2)").alias("monetary"),
    )

    def segmented(totals: DataFrame, name: str) -> DataFrame:
        scored = rfm.score(materialize(rfm.metrics_of_customers(totals)))
        return scored.select("customer_id", F.col("segment").alias(name))

    before, after = segmented(parts.where("_early"), "before_segment"), segmented(whole, "after_segment")
    moved = before.join(after, "customer_id", "full")
    return moved.groupBy(
        F.coalesce("before_segment", F.lit("None")).alias("before_segment"),
        F.coalesce("after_segment", F.lit("None")).alias("after_segment"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def _renamed(sql: str, names: list[str], suffix: str) -> str:
    for name in names:
        sql = re.sub(rf"\b{name}\b", name + suffix, sql)
    return sql


_STAGES = ["fact", "done", "snap", "metrics", "qs", "ranked", "scored", "segments"]

RFM_SEGMENT_MIGRATION_SQL = q.with_fact_ctes(
    "cut AS (SELECT max(order_date) - 90 AS c FROM order_rows),\n"
    "fact_b AS (SELECT * FROM fact WHERE order_date <= (SELECT c FROM cut)),\n"
    "done_b AS (SELECT * FROM fact_b WHERE order_status = 'Completed'),"
    + _renamed(SCORED_CTES, _STAGES, "_b")
    + ","
    + SCORED_CTES,
    """SELECT coalesce(b.segment, 'None') AS before_segment, coalesce(a.segment, 'None') AS after_segment,
       count(*) AS customers
FROM segments_b b FULL OUTER JOIN segments a ON a.customer_id = b.customer_id
GROUP BY 1, 2""",
)


def customer_churn_risk(fact: DataFrame, gaps: DataFrame, factor: int = 2) -> DataFrame:
    """Per RFM segment: repeat customers, and how many have been away longer than ``factor``
    times their usual gap between purchases.

    ``gaps`` holds one row per customer with at least two purchase days (``mean_gap_days``).
    """
    scored = rfm.customer_segments(fact).select("customer_id", "recency", "segment")
    joined = scored.join(gaps.select("customer_id", "mean_gap_days"), "customer_id")
    away = F.col("recency") > F.lit(factor) * F.col("mean_gap_days")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("repeat_customers"),
        F.count(F.when(away, 1)).alias("at_risk"),
    ).withColumn("at_risk_pct", pct(F.col("at_risk"), F.col("repeat_customers")))


CUSTOMER_CHURN_RISK_SQL = q.with_fact_ctes(
    SCORED_CTES
    + """,
days AS (
    SELECT DISTINCT customer_id, order_date FROM orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
gaps AS (
    SELECT customer_id, avg(gap) AS mean_gap FROM (
        SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
        FROM days) WHERE gap IS NOT NULL GROUP BY customer_id
),
joined AS (SELECT s.segment, s.recency > 2 * g.mean_gap AS away FROM segments s JOIN gaps g USING (customer_id))""",
    f"""SELECT segment, count(*) AS repeat_customers, count(*) FILTER (WHERE away) AS at_risk,
       {q.round_div('count(*) FILTER (WHERE away)', 'count(*)', 2, 100)} AS at_risk_pct
FROM joined GROUP BY segment""",
)
