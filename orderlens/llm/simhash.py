"""SimHash near-duplicate groups through one-wildcard signatures.

Two fingerprints that differ in at most d bits, cut into d // 2 + 1 segments, differ by at
most one bit in some segment. Each fingerprint is therefore indexed under its segments with
one bit wildcarded, an equality join finds the candidates, and their distance is verified.
A signature also holds one equal piece of the other bits, which keeps the groups small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.session import materialize

BITS = 64
# The eight bits of each byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The text's 64-bit SimHash, signed: a bit is set if over half the shingle hashes set it.

    Words are lower-cased in A-Z and separated by ASCII white space. A text of fewer words is one
    shingle; a null text or one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, seed) for s in shingles], dtype="<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(df: DataFrame, id_column: str, text: str, shingle_words: int = 4) -> DataFrame:
    """(id, fingerprint) for every row."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "fingerprint": np.array(found, dtype=np.int64)})

    kind = df.schema[id_column].dataType.simpleString()
    rows = df.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return rows.mapInPandas(hashed, f"id {kind}, fingerprint long")


def _pieces(bits: list[int], n: int) -> list[list[int]]:
    cut = [round(i * len(bits) / n) for i in range(n + 1)]
    return [bits[a:b] for a, b in zip(cut, cut[1:])]


def signature_masks(max_distance: int) -> list[int]:
    """The bits that each signature keeps, as signed 64-bit masks.

    With s segments and d differing bits, either some segment is equal, and then one of d + 1
    pieces of the other bits is too; or every segment differs, at least 2s - d of them by just one
    bit, and beside that segment one of d pieces of the other bits is equal.
    """
    segments = _pieces(list(range(BITS)), max_distance // 2 + 1)
    single = 2 * len(segments) - max_distance
    kept = []
    for i, segment in enumerate(segments):
        others = [b for b in range(BITS) if b not in segment]
        for piece in _pieces(others, max_distance + 1) if others else [[]]:
            kept.append(segment + piece)
        if max_distance and i <= len(segments) - single:
            for wildcard in segment:
                rest = [b for b in segment if b != wildcard]
                kept += [rest + piece for piece in (_pieces(others, max_distance) if others else [[]])]
    return [int(np.array([sum(1 << b for b in bits)], dtype=np.uint64).view(np.int64)[0]) for bits in kept]


def near_links(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Every pair (a, b), a < b, of distinct fingerprints that differ in at most max_distance bits, once.

    ``fingerprints`` has one column, ``fingerprint``, without repeats.
    """
    masks = F.array(*[F.lit(m) for m in signature_masks(max_distance)])
    signatures = fingerprints.select("fingerprint", F.posexplode(masks).alias("kind", "mask")).select(
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("kept"), F.col("kind"), "fingerprint"
    )
    left = signatures.withColumnRenamed("fingerprint", "a")
    right = signatures.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))

    def first_shared(differing: Column) -> Column:
        equal = F.transform(masks, lambda m: m.bitwiseAND(differing) == 0)
        return F.array_position(equal, True) - 1

    # A pair shares many signatures; only the first of them reports it.
    near = (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_distance)
    once = F.when(near, first_shared(differing) == left["kind"]).otherwise(False)
    return left.join(right, (left["kept"] == right["kept"]) & (left["kind"] == right["kind"]) & near & once).select("a", "b")


def near_duplicate_groups(
    df: DataFrame, id_column: str, text: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """(id, fingerprint, component_id) for every row.

    Texts whose fingerprints differ in at most ``max_distance`` bits are linked; the component is
    named by the smallest id reachable. Equal texts share a fingerprint and are linked once, so large
    groups of copies cost no pairs. Texts without words have fingerprint zero and link like others.
    """
    rows = materialize(add_fingerprints(df, id_column, text, shingle_words))
    first = materialize(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    stars = connected_components(near_links(first.select("fingerprint"), max_distance))
    linked = first.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint")
    roots = linked.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    linked = linked.join(roots, "root").select("fingerprint", "linked_id")
    named = materialize(
        first.join(linked, "fingerprint", "left").select(
            "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")
        )
    )
    return rows.join(named, "fingerprint").select("id", "fingerprint", "component_id")
