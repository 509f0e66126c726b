"""Language mixtures, phrase collocations and ranked search on invented texts, against plain Python."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import collocations, languages, ranked_search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = {"xx": ["ka", "lo", "mi", "ñu"], "yy": ["ster", "ung", "böt", "af"], "zz": ["ока", "мир", "да"]}


def invented(rng: random.Random, language: str, n: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(invented(rng, lang, 60), lang) for lang in SYLLABLES for _ in range(40)] + [(None, "xx"), ("kalomi", None), ("", "yy")]
    return languages.fit_languages(spark.createDataFrame(rows, "text string, lang string").coalesce(3), "text", "lang")


def test_languages_and_their_shares_are_found(spark, model):
    rng = random.Random(2)
    mixed = invented(rng, "xx", 70) + ", " + invented(rng, "zz", 30)
    texts = [invented(rng, "xx", 30), invented(rng, "yy", 3).upper(), mixed, None, "", "12 - 7!", invented(rng, "zz", 200_000)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("language", F.lit("clash"))
    got = [r["f"] for r in df.select("id", languages.identify_languages(F.col("text"), model).alias("f")).orderBy("id").collect()]
    assert [g["language"] for g in got] == ["xx", "yy", "xx", "und", "und", "und", "zz"]
    assert got[2]["shares"] == pytest.approx({"xx": 0.7, "zz": 0.3}, abs=0.02)
    assert got[0]["shares"] == {"xx": 1.0} and got[3]["shares"] == {} and got[5]["share"] == 0


def test_shares_reach_the_likeliest_mixture():
    rng = np.random.default_rng(3)
    evidence = np.log(rng.random((200, 2)))
    found = languages.language_shares(evidence, np.array([200]), penalty=0)[0]
    grid = np.linspace(0, 1, 1001)
    totals = np.log(np.exp(evidence) @ np.array([grid, 1 - grid])).sum(axis=0)
    assert found[0] == pytest.approx(grid[totals.argmax()], abs=0.02)
    assert set(languages.language_shares(evidence, np.array([200]), penalty=100)[0]) == {0, 1}


def test_no_languages_and_no_documents(spark):
    df = spark.createDataFrame([("text", None)], "text string, lang string")
    model = languages.fit_languages(df, "text", "lang")
    assert df.select(languages.identify_languages(F.col("text"), model)["language"]).first()[0] == "und"
    assert df.limit(0).select(languages.identify_languages(F.col("text"), model)["share"]).count() == 0


def plain_collocations(rows, least, best):
    f: Counter = Counter()
    n: Counter = Counter()
    for group, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[group or "und"] += len(words)
            for k in range(1, 6):
                f.update((group or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if len(p[1]) > 1 and a >= least}
    inside = Counter()
    for (g, w), a in candidates.items():
        for k in range(2, len(w)):
            for i in range(len(w) - k + 1):
                inside[g, w[i : i + k]] = max(inside[g, w[i : i + k]], a)
    result = []
    for group in n:
        scored = []
        for (g, w), a in candidates.items():
            if g == group and inside[g, w] < a:
                cuts = [(1000 * a * n[g] // (f[g, w[:k]] * f[g, w[k:]]), k) for k in range(1, len(w))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(w).encode(), f[g, w[:k]], f[g, w[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            result.append((group, rank, phrase.decode(), -a, l, r, n[group], -score))
    return sorted(result)


@pytest.mark.parametrize("full", [1 << 20, 50])
def test_collocations_match_plain_counting(spark, monkeypatch, full):
    # Small containers and tries burst and send out subtrees all the time.
    monkeypatch.setattr(collocations, "FULL", full)
    monkeypatch.setattr(collocations, "BURST", 1 << 14 if full > 50 else 3)
    rng = random.Random(5)
    words = ["a", "B", "the", "É", "new", "york", "x y", "\x00", "of"]
    fixed = ["new york city hall now", "a a a a a", "of THE"]

    def text() -> str:
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        return "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for p in parts)

    rows = [(rng.choice(["en", "en", "de", None]), text()) for _ in range(300)] + [("en", None), ("fr", "alone"), ("en", "")]
    df = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1)).repartition(5)
    got = collocations.collocations(df, "lang", "text", least=20, best=15)
    expected = plain_collocations(rows, 20, 15)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 30
    assert collocations.collocations(df.limit(0), "lang", "text").count() == 0


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 100)
    rows = [("en", "one two three. four five " * 200 + "six " * 300)]
    got = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), "lang", "text")
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 100, 2000)


def plain_search(documents, items, k=10):
    words = [re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", (t or "").translate(LOWER)) for _, t in documents]
    n, length = sum(map(bool, words)), sum(map(len, words))
    counts, result = [Counter(w) for w in words], []
    df = Counter(t for c in counts for t in c)
    for item, text in items:
        asked = set(re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", (text or "").translate(LOWER)))
        scored = []
        for (doc, _), w, c in zip(documents, words, counts):
            m = 100 - 90 + 90 * len(w) * n // length
            total = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in asked if c[t]
            )
            if total > 0:
                scored.append((-total, doc is None, doc or 0, doc))
        result += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return result


@pytest.mark.parametrize("at_once", [256, 3])
def test_search_matches_plain_scoring(spark, monkeypatch, at_once):
    for name in ("AT_ONCE", "SEGMENT_DOCUMENTS", "QUERIES_AT_ONCE"):
        monkeypatch.setattr(ranked_search, name, at_once)
    rng = random.Random(7)
    words = [a + b for a in "bcdfgklmnprst" for b in ("a", "É", "in", "1", "ou")]

    def text(most: int) -> str:
        return "".join(rng.choice(words[: rng.randint(1, len(words))]) + rng.choice([" ", ", ", "-", " \n"]) for _ in range(rng.randint(0, most)))

    documents = [(i + 2**60, text(rng.choice([5, 50, 400]))) for i in range(400)]
    documents += [(9, "same words"), (7, "Same, words!"), (None, "same words"), (8, None), (6, "")] + [(i, "same") for i in range(100, 130)]
    items = [(i, text(30)) for i in range(12)] + [(20, "same words"), (21, None), (22, "!"), (23, "unheard"), (24, "same")]
    df = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, ranked_search.search(df, "doc_id", "text", queries, "item_id", "text").collect()))
    assert got == sorted(plain_search(documents, items))
    assert ranked_search.search(df.limit(0), "doc_id", "text", queries, "item_id", "text").count() == 0
    assert ranked_search.search(df, "doc_id", "text", queries.limit(0), "item_id", "text").count() == 0
