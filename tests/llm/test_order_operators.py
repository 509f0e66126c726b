"""Sharding, mixing and components on small invented rows, against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.mixing import mix_sources, repeat_taken, word_count
from orderlens.llm.numbering import running_total
from orderlens.llm.sharding import assign_shards, number_slots

DOCUMENTS = "doc_id long, text string, source string"


def test_running_total_counts_each_row_once(spark):
    rows = [(i, "hot" if i % 3 else None, i % 5) for i in range(500)] + [(7, "hot", 1)] * 3
    df = spark.createDataFrame(rows, "id long, grp string, n long")
    for bits in (1, 10):
        out = running_total(df, ["grp"], F.xxhash64("id"), ["id", "n"], "n", "before", bits).collect()
        for group in (None, "hot"):
            own = sorted((r["before"], r["n"]) for r in out if r["grp"] == group)
            total = 0
            for before, n in own:
                assert before == total or n == 0
                total += n
            assert total == sum(r[2] for r in rows if r[1] == group)


def test_new_shard_takes_rows_only_into_itself(spark):
    df = spark.range(3000).withColumnRenamed("id", "key")
    out = assign_shards(assign_shards(df, "key", [1] * 5), "key", [1] * 6, "grown").collect()
    assert all(r["grown"] in (r["shard"], 5) for r in out)
    assert 350 < sum(r["grown"] == 5 for r in out) < 650
    heavy = assign_shards(df, "key", [3, 1]).where("shard = 0").count()
    assert 2100 < heavy < 2400


def test_slots_are_gapless_with_null_and_repeated_keys(spark):
    rows = [(None, "a"), (None, "a"), (1, "b"), (1, "b"), *((i, "c") for i in range(2, 60))]
    df = assign_shards(spark.createDataFrame(rows, "key long, slot_text string"), "key", [1, 1, 1])
    by_shard: dict[int, list[int]] = {}
    for r in number_slots(df, "shard", ["key", "slot_text"]).collect():
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert sum(map(len, by_shard.values())) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())


def test_shards_need_positive_weights(spark):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), "id", [1, 0])


def expected_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    """Share by weight, cap, and share the excess again until nothing is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, target, free = share * sum(sizes.values()), {}, set(names)
    while free:
        level = budget / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = most * sizes[s]
            budget -= target[s]
        free -= full
    return target


def test_mix_meets_every_target(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 30), rng.choice(["a", "a", "a", "b", "c", "é", None])) for i in range(400)]
    rows += [(400, None, "b"), (401, 0, "empty")]
    df = spark.createDataFrame(rows, "doc_id long, size long, source string")
    out = mix_sources(df, "source", "size", ["doc_id", "size"]).collect()
    sizes: dict = {}
    for _, size, source in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    targets = expected_targets(sizes)
    taken: dict = {}
    for r in out:
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["taken"] <= 2 * (r["size"] or 0)
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    assert len(out) == len(rows)
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in targets)
    again = mix_sources(df.repartition(7), "source", "size", ["doc_id", "size"]).collect()
    assert {(r["doc_id"], r["taken"]) for r in again} == {(r["doc_id"], r["taken"]) for r in out}


def test_mix_of_nothing_is_empty(spark):
    df = spark.createDataFrame([], "doc_id long, size long, source string")
    assert mix_sources(df, "source", "size", ["doc_id"]).count() == 0


def test_taken_words_become_rows(spark):
    rows = [(1, " one two\tthree", 3, 7), (2, "x y", 2, 0), (3, "x y", 2, 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, size long, taken long")
    out = sorted((r["doc_id"], r["text"]) for r in repeat_taken(df, "text", "size").collect())
    assert out == [(1, " one "), (1, " one two\tthree"), (1, " one two\tthree"), (3, "x y")]


def test_word_count_uses_ascii_white_space(spark):
    df = spark.createDataFrame([("a b c\x0bd",), ("",), (" \n",), (None,)], "text string")
    assert [r[0] for r in df.select(word_count(F.col("text"))).collect()] == [3, 0, 0, 0]


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(180)] + [(1000 + i, 1001 + i) for i in range(40)]
    root = {n: n for pair in links for n in pair}

    def find(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    df = spark.createDataFrame(links + [(5, 5), (None, 4)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(df).collect()}
    assert got == {n: find(n) for pair in links if pair[0] != pair[1] for n in pair}
    assert connected_components(df.limit(0)).count() == 0
