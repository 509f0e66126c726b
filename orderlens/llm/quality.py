"""Quality rules: base text measures, and line frequency across the documents of a host.

A line that many different documents of one host share is page furniture. Such lines are removed,
and a document that consisted mostly of them is rejected. Documents of one near-duplicate group are
counted as one, so a text is never rejected only because it was copied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.simhash import fingerprint, near_links
from orderlens.operators.joins import broadcast_if_small
from orderlens.session import materialize

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
NOT_SYMBOLS = bytes(b for b in range(256) if b not in SYMBOLS)
# Odd multipliers that mix a window's word hashes in order.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


@dataclass(frozen=True)
class QualityLimits:
    """When a text or a line fails.

    ``min_words`` and ``max_repeat_percent`` are the base rules. A line is removed when more than
    ``line_documents`` different documents of its host, and more than ``line_percent`` of them, hold it.
    A document is then rejected if under ``min_words`` or ``min_left_percent`` of its words are left.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    line_documents: int = 20
    line_percent: float = 1.0
    min_left_percent: int = 20


def repeated_windows(words: list[bytes]) -> tuple[int, int]:
    """Words inside windows that occur twice or more, and the smallest window hash (a near-copy key)."""
    if len(words) < WINDOW_WORDS:
        return 0, xxhash.xxh64_intdigest(b" ".join(words)) >> 1
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(words) - WINDOW_WORDS + 1
    windows = np.zeros(n, dtype=np.uint64)
    for i, m in enumerate(MIX):
        windows += codes[i : i + n] * m
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    equal = ranked[1:] == ranked[:-1]
    key = int(ranked[0] >> np.uint64(1))
    if not equal.any():
        return 0, key
    repeated = np.zeros(n, dtype=bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW_WORDS, -1)
    return int((np.cumsum(covered) > 0).sum()), key



def text_measures(text: str | None) -> dict:
    """Measures of one text; a null text has no words and no lines.

    Words are separated by ASCII white space, lines by a line feed. ``lines`` and ``line_words`` hold
    the hash of each different line with a word, white space inside it made equal, and its words in all
    its occurrences.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines: dict[int, int] = {}
    seen: set[bytes] = set()
    duplicates = 0
    for line in data.split(b"\n"):
        own = line.split()
        if own:
            duplicates += line in seen
            seen.add(line)
            code = xxhash.xxh64_intdigest(b" ".join(own)) >> 1
            lines[code] = lines.get(code, 0) + len(own)
    joined = b"".join(words)
    return {
        "n_words": len(words),
        "word_chars": len(joined.decode("utf-8", "surrogatepass")),
        "n_symbols": len(data.translate(None, NOT_SYMBOLS)),
        "n_dup_lines": duplicates,
        "n_repeat_words": repeated_windows(words)[0],
        "fingerprint": fingerprint(text),
        "lines": list(lines),
        "line_words": list(lines.values()),
    }


MEASURES = (
    "id {id}, host {host}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "fingerprint long, lines array<long>, line_words array<long>"
)


def measure_texts(df: DataFrame, id_column: str, host: str, text: str) -> DataFrame:
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([text_measures(t) for t in batch["text"]])
            yield pd.concat([batch[["id", "host"]].reset_index(drop=True), found], axis=1)

    kinds = {"id": df.schema[id_column].dataType.simpleString(), "host": df.schema[host].dataType.simpleString()}
    rows = df.select(F.col(id_column).alias("id"), F.col(host).alias("host"), F.col(text).alias("text"))
    return rows.mapInPandas(measured, MEASURES.format(**kinds))


def near_copies(measures: DataFrame) -> DataFrame:
    """(fingerprint, group) of every fingerprint that has near copies, grouped as the near-duplicate operator does."""
    stars = connected_components(near_links(materialize(measures.select("fingerprint").distinct())))
    return stars.select(F.col("node").alias("fingerprint"), F.col("root").alias("group"))


def with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each fingerprint's group; one without near copies is its own."""
    return df.join(broadcast_if_small(groups), "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))


def frequent_lines(measures: DataFrame, limits: QualityLimits) -> DataFrame:
    """(host, line) of every line above the limits. Documents without a host form one host."""
    used = measures.select("host", "fingerprint", F.explode("lines").alias("line")).distinct()
    groups = near_copies(measures)
    lines = with_group(used, groups).select("host", "group", "line").distinct()
    counts = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    counts = counts.where(F.col("documents") > limits.line_documents)
    documents = with_group(measures.select("host", "fingerprint").distinct(), groups).select("host", "group").distinct()
    hosts = documents.groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"))
    hosts = broadcast_if_small(materialize(hosts.withColumnRenamed("host", "own")))
    return (
        counts.join(hosts, F.col("host").eqNullSafe(F.col("own")))
        .where(F.col("documents") * 100 > F.col("host_documents") * limits.line_percent)
        .select("host", "line")
    )


def judge_documents(
    df: DataFrame, id_column: str, host: str, text: str, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """One row per document: its measures, ``removed_lines`` (hashes), ``base_failed`` and ``kept``.

    Rows that repeat an id are each judged by their own text.
    """
    measures = materialize(measure_texts(df, id_column, host, text).withColumn("row", F.monotonically_increasing_id()))
    frequent = materialize(frequent_lines(measures, limits))
    frequent = frequent.select(F.col("host").alias("own"), F.col("line").alias("frequent"))
    pairs = measures.select("row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
    same = F.col("host").eqNullSafe(F.col("own")) & (F.col("l.lines") == F.col("frequent"))
    removed = (
        pairs.join(broadcast_if_small(frequent), same)
        .groupBy("row")
        .agg(F.sum("l.line_words").alias("removed_words"), F.collect_list("frequent").alias("removed_lines"))
    )
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    depleted = (left < limits.min_words) | (100 * left < limits.min_left_percent * F.col("n_words"))
    return (
        measures.join(removed, "row", "left")
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<long>")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~depleted)
        .drop("row", "removed_words", "lines", "line_words")
    )


def clean_documents(
    df: DataFrame, id_column: str, host: str, text: str, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """The kept documents, with their frequent lines removed from the text; all columns stay.

    Every row is judged by its own text, also if it has no id or shares it. Equal rows have equal verdicts.
    """
    parts = [F.col(name) for name in (id_column, host, text)]
    keyed = df.withColumn("_key", F.xxhash64(*parts, *[p.isNull() for p in parts]))
    verdicts = judge_documents(keyed, "_key", host, text, limits).where("kept")
    verdicts = verdicts.groupBy(F.col("id").alias("_key")).agg(F.first("removed_lines").alias("_removed"))
    joined = keyed.join(verdicts, "_key").drop("_key")

    @F.pandas_udf("string")
    def without(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([drop_lines(t, set(r)) for t, r in zip(texts, removed)], dtype=object)

    shorter = F.when(F.size("_removed") > 0, without(F.col(text), F.col("_removed"))).otherwise(F.col(text))
    return joined.withColumn(text, shorter).drop("_removed")


def drop_lines(text: str | None, removed: set[int]) -> str | None:
    """The text without the lines whose hashes are given."""
    if text is None or not removed:
        return text
    lines = text.split("\n")
    return "\n".join(
        line for line in lines
        if xxhash.xxh64_intdigest(b" ".join(line.encode("utf-8", "surrogatepass").split())) >> 1 not in removed
    )
