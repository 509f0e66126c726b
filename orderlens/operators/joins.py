"""Join helpers: size-checked broadcasts and joins that spread hot keys.

A dimension is broadcast only after checking its rows and bytes. Beyond those bounds both
sides are shuffled in one pass: rows of keys that hold a large share of the facts, and rows without a key,
are spread over many partitions, and only the hot keys' dimension rows are repeated to meet them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 2 million narrow dimension rows stay well under 100 MB per executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Counted anew each time, because files behind a path can change."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


# A broadcast dimension may hold so many bytes, names and other texts included.
BROADCAST_BYTES = 512 << 20


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether both the rows and their bytes stay within the bounds, from one pass over the table."""
    texts = [F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    size = sum(texts, F.lit(8 * len(df.columns)).cast("long"))
    found = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()
    return found["rows"] <= max_rows and found["bytes"] <= max_bytes


# A key is hot when it holds at least this share of the rows.
HOT_KEY_SHARE = 0.001


def hot_keys(rows: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """The non-null keys that hold about ``share`` of the rows or more, from a heavy-hitter sketch.

    The sketch keeps a fixed number of counters for each task and shuffles nothing else, so it costs one scan of the key
    column. At most 2 / share keys reach the driver. A key near the limit may be missing or extra.
    """
    most = int(2 / share)
    top = F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(8 * most)).alias("top")
    found = rows.where(F.col(key).isNotNull()).agg(top, F.count(F.lit(1)).alias("total")).first()
    return [k["item"] for k in found["top"] or [] if k["count"] >= share * found["total"]]


# A hot key's rows are spread over so many partitions.
SPREAD = 64


def left_join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    share: float = HOT_KEY_SHARE,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Left equi-join of facts to a dimension, safe when a few keys, or missing ones, hold most facts.

    A small dimension is broadcast. Otherwise the facts get a salt: 0 for ordinary keys, and one of ``SPREAD``
    values for hot and null keys. The dimension rows of hot keys are repeated for every salt. Hot keys are looked for in
    ``key_rows``, by default the facts: give the rows that the facts were made from, so that the facts are computed once.
    """
    if fits_broadcast(dimension, max_broadcast_rows):
        return facts.join(F.broadcast(dimension), key, "left")
    hot = F.coalesce(F.col(key).isin(hot_keys(facts if key_rows is None else key_rows, key, share)), F.lit(False))
    spread = F.pmod(F.xxhash64(*facts.columns), F.lit(SPREAD)).cast("int")
    salted = facts.withColumn("_salt", F.when(hot | F.col(key).isNull(), spread).otherwise(0))
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return salted.join(dimension.withColumn("_salt", F.explode(salts)), [key, "_salt"], "left").drop("_salt")
