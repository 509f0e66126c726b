"""Near duplicates, benchmark passages, quality rules and toxicity on invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import decontamination, quality, simhash, toxicity

WORDS = [a + b for a in "bcdfgklm" for b in ("a", "e", "i", "o", "un", "ar", "É")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_signatures_cover_every_near_pair():
    rng = random.Random(1)
    for distance in (1, 2, 3, 4, 5):
        masks = [m & (2**64 - 1) for m in simhash.signature_masks(distance)]
        for _ in range(3000):
            differing = sum(1 << b for b in rng.sample(range(64), rng.randint(1, distance)))
            assert any(differing & m == 0 for m in masks)


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(2)
    base = [prose(rng, 120) for _ in range(20)]
    texts = base + [t + " end" for t in base[:8]] + [base[0]] * 5 + ["", None, "one two", "Ein Wort"]
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("clash"))
    got = {r["id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(df, "doc_id", "text").collect()}
    prints = np.array([simhash.fingerprint(t) for _, t in rows], dtype=np.int64).view(np.uint64)
    ids = np.array([i for i, _ in rows])
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    component = ids
    for _ in rows:
        component = np.array([component[n].min() for n in near])
    assert got == {int(i): (int(p), int(c)) for i, p, c in zip(ids, prints.view(np.int64), component)}
    assert simhash.near_duplicate_groups(df.limit(0), "doc_id", "text").count() == 0


def test_rows_without_or_with_shared_ids_stay_unless_copied(spark):
    rng = random.Random(11)
    a, b, c, d, e = (prose(rng, 60) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (3, e), (2, e), (None, e)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    found = sorted(((r["doc_id"], r["text"]) for r in kept), key=str)
    assert found == sorted([(None, a), (None, b), (1, c), (1, d), (2, e)], key=str)


def words_of(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return "".join(c if c.isdigit() and c.isascii() or "a" <= c <= "z" or ord(c) > 127 else " " for c in lowered).split(" ")


def test_contamination_matches_brute_force(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, n)) for i, n in enumerate([40, 13, 14, 12, 7, 5, 3, 1, 0, 60])] + [(20, None), (21, "ba " * 30)]
    documents = [(i, prose(rng, rng.randint(0, 80))) for i in range(60)]
    for i in range(60, 90):
        words = items[rng.choice([0, 1, 2, 3, 4, 9])][1].split()
        start = rng.randint(0, max(0, len(words) - 13))
        documents.append((i, prose(rng, 30) + ", " + " ".join(words[start : start + rng.randint(10, 20)]).upper() + "! " + prose(rng, 9)))
    documents += [(90, None), (91, ""), (92, "Ba " * 50), (93, items[0][1]), (93, "another text under the same id")]

    passages: dict[tuple, set[str]] = {}
    for item, text in items:
        words = [w for w in words_of(text) if w]
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if words else 0):
            passages.setdefault(tuple(words[i : i + n]), set()).add(str(item))
    expected = []
    for doc_id, text in documents:
        words, hit, found = [w for w in words_of(text) if w], set(), set()
        for n in {len(p) for p in passages}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in passages:
                    hit |= set(range(i, i + n))
                    found |= passages[tuple(words[i : i + n])]
        expected.append((doc_id, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))

    df = spark.createDataFrame(documents, "doc_id long, text string").withColumn("items", F.lit(1))
    known = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(df, "doc_id", "text", known, "item_id", "text").collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], sorted(r["items"]), r["contaminated"]) for r in got) == sorted(expected)
    clean = decontamination.contamination(df, "doc_id", "text", known.limit(0), "item_id", "text").collect()
    assert len(clean) == len(documents) and not any(r["contaminated"] for r in clean)


def test_passages_shared_by_many_items_are_looked_up_once(spark):
    template = "choose the best answer to the question below and explain in one sentence why it is right"
    items = [(i, f"{template} item{i} has words of its own number{i}") for i in range(300)]
    df = spark.createDataFrame([(1, " x ".join([template] * 200)), (2, items[7][1]), (3, "clean")], "doc_id long, text string")
    known = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.find_passages(df, "doc_id", "text", known, "item_id", "text").collect()}
    assert sorted(got) == [1, 2]
    n = len(template.split())
    assert sorted(got[1]["hit_positions"]) == [i for i in range(200 * (n + 1) - 1) if i % (n + 1) < n]
    assert sorted(got[1]["items"], key=int) == sorted(got[2]["items"], key=int) == [str(i) for i in range(300)]
    assert len(got[2]["hit_positions"]) == len(items[7][1].split())


def test_text_measures():
    found = quality.text_measures("a b c d e x\na b c d e\n\na b c d e\n# ok|é")
    assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"]) == (18, 21, 2, 1)
    assert found["n_repeat_words"] == 15
    empty = quality.text_measures(None)
    assert empty["n_words"] == empty["n_repeat_words"] == 0 and empty["lines"] == []


def test_repeated_windows_match_brute_force():
    rng = random.Random(6)
    for _ in range(300):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 40))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        assert quality.repeated_windows(words)[0] == len(covered)


def test_shared_lines_go_and_copies_stay(spark):
    rng = random.Random(7)
    menu, text = "home  news sport weather", prose(rng, 60)
    rows = [(i, "h", menu + "\n" + prose(rng, 40)) for i in range(40)]
    rows += [(100 + i, "h", text) for i in range(50)]
    rows += [(200, "h", "home news sport weather\nonly a few words of its own"), (201, None, None), (202, "h", menu + "\n" + menu)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    judged = {r["id"]: r for r in quality.judge_documents(df, "doc_id", "source", "text").collect()}
    assert [i for i in judged if not judged[i]["kept"]] == [i for i in judged if i in (200, 201, 202)]
    cleaned = {r["doc_id"]: r["text"] for r in quality.clean_documents(df, "doc_id", "source", "text").collect()}
    assert len(cleaned) == 90 and cleaned[100] == text and "sport" not in cleaned[0]


def test_texts_that_share_a_long_line_count_one_by_one(spark):
    rng = random.Random(12)
    notice = prose(rng, 80)
    rows = [(i, "h", notice + "\n" + prose(rng, 12)) for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    judged = quality.judge_documents(df, "doc_id", "source", "text").collect()
    assert len(judged) == 100 and not any(r["kept"] for r in judged)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_automaton_finds_terms_within_one_edit():
    terms = ["rotter", "rotten", "bad", "kettle"]
    automaton = toxicity.LexiconAutomaton([*terms, "zork*"])
    rng = random.Random(8)
    for _ in range(4000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "e", "t", "x"])
        word = "".join(word)
        near = [distance(word, t) for t in terms if distance(word, t) <= (len(t) >= 5)]
        found = automaton.match(word)
        assert (found[1] if found else None) == (min(near) if near else None), word
    assert automaton.match("zorkish") == ("zork*", 0) and automaton.match("zor") is None


def test_toxicity_tells_insults_from_quotations(spark):
    # Invented insults, so that no real one is needed.
    rng = random.Random(9)
    rows = [(i, prose(rng, 40) + (f" {rng.choice(['gronkel', 'flimpet'])} " if i % 5 == 0 else " ") + prose(rng, 20)) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(300, None), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, "doc_id", "text", labels, "doc_id", "toxic")
    assert set(model.terms) == {"gronkel", "flimpet"}
    scored = documents.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).where("doc_id >= 300").collect()
    assert all((r["s"] >= 0.7) == (r["doc_id"] % 5 == 0) for r in scored)
    cases = ["you gronkle, you gronkell", 'she said "gronkel" to him', None, ""]
    abuse, quoted, null, empty = model.scores(np.array([model.features(t) for t in cases]))
    assert abuse > 0.7 > quoted and null == empty < 0.3


def test_misspelt_words_of_a_stem_are_found(spark):
    # Invented insults with a common stem, and a harmless word one edit away from one of them.
    rng = random.Random(10)
    insults = ["gronkel", "gronkish", "gronkard", "flimpet"]
    rows = [(i, prose(rng, 40) + (f" {rng.choice(insults)} " if i % 4 == 0 else " climpet ") + prose(rng, 20)) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, "doc_id", "text", labels, "doc_id", "toxic")
    assert set(insults) < set(model.terms) and any(t.endswith("*") for t in model.terms)
    assert model.harmless == ["climpet"]
    found = ["gromkel", "kronkish", "gronkling", "vlimpet", "limpet", "flimpett"]
    harmful = model.scores(np.array([model.features(f"you {w}") for w in found]))
    assert (harmful > 0.7).all(), dict(zip(found, harmful))
    assert model.scores(np.array([model.features("you climpet")])) < 0.3


def test_toxicity_without_toxic_examples(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, "doc_id", "text", labels, "doc_id", "toxic")
    assert documents.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).where("s < 0.5").count() == 2
