"""Token files, page text, chat formatting and language-model scores."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import chat_roles, html_wrappers, lm_scoring, token_files
from orderlens.session import fresh_work_dir


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("width", [1, 7, 8, 15, 16, 17, 32])
def test_packing_is_a_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1001, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, width)
    assert len(packed) == (1001 * width + 7) // 8
    for start, n in ((0, 1001), (13, 5), (1000, 1), (7, 0)):
        assert token_files.unpack(packed, width, n, start).tolist() == ids[start : start + n].tolist()


def test_piecewise_ids_equal_whole_text_ids(tokenizer_path):
    encoder, rng = token_files.WordwiseEncoder(tokenizer_path), random.Random(1)
    parts = [" ", " ", "\n", ".", ",", "a", "Be", "é", "'s", "!", "_", "1", "\t", "word", "<|endoftext|>", "́", " ", "\0", "..."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_keep_document_order(spark, tokenizer_path):
    from tokenizers import Tokenizer

    rows = [(i * 7 % 101, f"document {i} has words\n" * (i % 5)) for i in range(101)] + [(200, None)]
    folder = fresh_work_dir(spark, "token-test")
    df = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_blocks(df, "doc_id", "text", tokenizer_path, folder, block_ids=64)
    got = sorted(tuple(r) for r in token_files.document_tokens(token_files.read_token_blocks(spark, folder)).collect())
    tokenizer, start, expected = Tokenizer.from_file(tokenizer_path), 0, []
    for doc_id, text in sorted(rows):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/">Home</a><li>News</ul></nav><div class="cookie-notice">We use cookies</div><div class="ad">Buy</div>
<article class="post"><h1>{title}</h1><p>First &amp; <b>bold</b>
 text<p>Second{extra}<div class="share">Share</div></article><section id="comments"><p>Nice!</p></section><footer>&copy; me</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = [(i, "http://Site.example/a", PAGE.format(title=f"Title {i}", extra="<ul><li>x<li>y</ul>" * (i % 2))) for i in range(4)]
    pages += [(10, "http://site.example/b", None), (11, None, "<div>no &lt;article&gt;<br>here</div>"), (12, "http://x.example", "<p")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_wrappers.extract_main_text(df, "url", "html").collect()}
    assert got[0] == "Title 0\nFirst & bold text\nSecond"
    assert got[1] == "Title 1\nFirst & bold text\nSecond\nx\ny"
    assert got[10] == "" and got[11] == "no <article>\nhere"
    assert html_wrappers.extract_main_text(df.limit(0), "url", "html").count() == 0


def test_each_page_has_its_own_article_container(spark):
    story = "A long story that fills the page."
    teasers = '<div class="related"><article>Other</article></div>'
    bodies = [
        f"<article>{story}</article><div>aside</div>",
        f"<main>{story}</main><div>aside</div>",
        f"<div>{story}</div>",
        f'<div class="content has-sidebar"><article>{story}</article><div class="sidebar">links</div></div><p>aside</p>',
        f"<article>{story}</article>{teasers * 20}",
        f"<main>{story}</main>{teasers}",
    ]
    rows = [(i, url, f"<body>{b}</body>") for url in ("http://h.example/a", None) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = html_wrappers.extract_main_text(df, "url", "html").collect()
    assert {(r["page_id"], r["url"]): r["text"] for r in found} == {(i, url): story for i, url, _ in rows}


def test_aligned_wrappers_mark_optional_and_repeated_groups(spark):
    pages = [("h", "<div><p>a<p>b</div>"), ("h", "<div><p>a</p></div><h2>c</h2>")]
    got = html_wrappers.infer_wrappers(spark.createDataFrame(pages, "host string, page string"), "host", "page").collect()
    assert {(r["slot"], r["optional"], r["repeated"]) for r in got} == {("/div/p", False, True), ("/h2", True, False)}


def shop_pages(articles: list[str]) -> list[str]:
    """Made-up pages whose notice and menu have no telling name."""
    return [f'<div class="c1">Home</div><div class="c2"><p>{a}</p><p>Prices include tax.</p></div>' for a in articles]


def test_text_that_different_pages_share_is_template(spark):
    rng = random.Random(5)
    articles = [" ".join(rng.choice("red green blue cyan pink gold grey teal".split()) for _ in range(20)) for _ in range(40)]
    pages = [("http://shop.example", page, a) for page, a in zip(shop_pages(articles), articles)]
    # Copies of one article share their text, but they are not different pages.
    pages += [("http://copies.example", f"<p>{articles[0]}</p><p>{articles[1]}</p>", f"{articles[0]}\n{articles[1]}")] * 30
    # Too few pages, or none of a known site, tell nothing about a template.
    pages += [("http://small.example", page, f"Home\n{a}\nPrices include tax.") for page, a in zip(shop_pages(articles[:3]), articles)]
    pages += [(None, page, f"Home\n{a}\nPrices include tax.") for page, a in zip(shop_pages(articles), articles)]
    # A closing word that half of the articles use is their own.
    pages += [("http://half.example", f"<p>{a}</p>" + "<h2>Outlook</h2>" * (i % 3 == 0), a + "\nOutlook" * (i % 3 == 0)) for i, a in enumerate(articles)]
    df = spark.createDataFrame(pages, "url string, html string, expected string").repartition(3)
    for row in html_wrappers.extract_main_text(df, "url", "html").collect():
        assert row["text"] == row["expected"], row["url"]


def test_broken_and_deep_markup_takes_linear_time():
    deep = "<article>" + "<div>a" * 5000 + "</div>" * 5000 + "<p>end</article>menu"
    assert [text for _, text in html_wrappers.article_blocks(deep)] == ["a"] * 5000 + ["end"]
    assert html_wrappers.article_blocks("<p>text</p>" + "<a " * 350_000) == [("/p", "text")]
    assert html_wrappers.article_blocks("<a " * 350_000 + "don't >text") == [("/a", "text")]
    assert len(html_wrappers.article_blocks("<td><b>x" * 100_000)) == 100_000
    assert html_wrappers.article_blocks("a<!-- b > c") == [("", "a")]


def cheapest(roles: list[int]) -> float:
    """Brute force over every way through the turns."""
    costs = {chat_roles.START: 0.0}
    for role in roles:
        after: dict[int, float] = {}
        for a, b, cost, _, _ in chat_roles.STEPS[role]:
            if a in costs:
                after[b] = min(after.get(b, np.inf), costs[a] + cost)
        costs = after
    return min(c + chat_roles.LEAVE[s] for s, c in costs.items())


def test_stretches_chain_to_the_cheapest_legal_repair():
    for roles in itertools.product(range(4), repeat=5):
        for cut in (0, 2, 5):
            parts = [list(roles[:cut]), list(roles[cut:])]
            states = chat_roles.chain_stretches([(i, chat_roles.stretch_costs(p)) for i, p in enumerate(parts)])
            total, written = chat_roles.LEAVE[states[1][1]], [0]
            for i, part in enumerate(parts):
                total += chat_roles.stretch_costs(part)[states[i]]
                for role, action, inserted in chat_roles.trace(part, *states[i]):
                    written += inserted if action == "merge" else [*inserted, role]
            assert total == cheapest(list(roles))
            assert all(b in chat_roles.NEXT[a] for a, b in zip(written, written[1:]))


def test_rendered_turns_make_the_conversation(spark):
    # Invented chat turns with faulty roles.
    rows = [
        (1, 0, "system", "be brief"), (1, 1, "user", "hi"), (1, 1, "user", "hi"), (1, 2, "human", "there"), (1, 3, "assistant", "hello"),
        (2, 0, "assistant", "hello"), (2, 1, "user", None), (3, 0, None, "odd role"), (3, None, "user", "first"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts: dict[int, str] = {}
    for r in chat_roles.repair_roles(df, "conv_id", "turn", "role", "text").orderBy("position").collect():
        parts[r["conv_id"]] = parts.get(r["conv_id"], "") + r["rendered"]
    end = chat_roles.END
    assert parts[1] == f"<|system|>\nbe brief{end}<|user|>\nhi\nthere{end}<|assistant|>\nhello{end}"
    assert parts[2] == f"<|user|>\n{end}<|assistant|>\nhello{end}<|user|>\n{end}<|assistant|>\n{end}"
    assert parts[3] == f"<|user|>\nfirst{end}<|assistant|>\nodd role{end}"
    assert chat_roles.repair_roles(df.limit(0), "conv_id", "turn", "role", "text").count() == 0


def test_training_gradient_is_right():
    rng = np.random.default_rng(2)
    weights = lm_scoring.new_weights(1).astype(np.float64)
    context, target = rng.integers(0, 40, (300, 4)), rng.integers(0, 200, 300)
    # With huge squares, one step is the gradient on a known scale.
    moved, scale = weights.copy(), 1e8
    lm_scoring.train_step(moved, np.full_like(weights, scale**2), context, target, scale)
    gradient = weights - moved
    for at in [*np.argsort(-abs(gradient))[:20], *rng.integers(0, len(weights), 20)]:
        sides = []
        for shift in (-0.01, 0.01):
            near = weights.copy()
            near[at] += shift
            sides.append(-lm_scoring.log_probabilities(near, context, target).astype(np.float64).mean())
        assert gradient[at] == pytest.approx((sides[1] - sides[0]) / 0.02, abs=2e-4)


def test_every_word_is_cut_into_known_pieces(spark):
    rows = [("the cat " * 5 + " ".join(f"walk{e} talk{e}" for e in ("ing", "ed", "er")) * 2,), ("É\x00 ",), (None,)]
    vocabulary = lm_scoring.learn_vocabulary(spark.createDataFrame(rows, "text string"), "text")
    tokenizer = lm_scoring.Tokenizer([v for v in vocabulary if v[:1] == b"p" or v in (b"wthe", b"wcat")])
    kept = [v for v in vocabulary if v[:1] == b"p" or v in (b"wthe", b"wcat")]
    for text in ("The cat", "stalking walkers", "öß \x00"):
        ids = np.frombuffer(tokenizer.tokenize(text), dtype=np.uint16)
        assert b"".join(kept[i][1:] for i in ids) == b"".join(lm_scoring.words_of(text))
    assert len(np.frombuffer(tokenizer.tokenize("the cat"), dtype=np.uint16)) == 2


def test_probabilities_sum_to_one():
    weights, context = lm_scoring.new_weights(3), np.tile([[1, 2, 3, 4]], (lm_scoring.VOCABULARY, 1))
    found = lm_scoring.log_probabilities(weights, context, np.arange(lm_scoring.VOCABULARY))
    assert np.exp(found.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_ordered_text_scores_above_shuffled_text(spark):
    rng = random.Random(11)
    phrases = ["the cat sat on a mat", "my dog ran to our park", "rain fell over that old town"]
    training = spark.createDataFrame([(" ".join(rng.choice(phrases) for _ in range(30)),) for _ in range(300)], "text string")
    # Neither text is among those trained on.
    ordered = " ".join(rng.choice(phrases) for _ in range(30))
    shuffled = ordered.split()
    rng.shuffle(shuffled)
    rows = [(0, ordered), (1000, " ".join(shuffled)), (1001, None), (1002, " ")]
    df = spark.createDataFrame(rows, "id long, text string").withColumn("tokens", F.lit(0))
    found = lm_scoring.pseudo_likelihood(df, "id", "text", rounds=20, training=training.coalesce(1))
    got = {r["id"]: r for r in found.collect()}
    assert got[0]["mean_log_likelihood"] > got[1000]["mean_log_likelihood"] + 1
    assert got[1001]["mean_log_likelihood"] is None and got[1002]["log_likelihood"] == 0
    assert lm_scoring.pseudo_likelihood(df.limit(0), "id", "text").count() == 0


def test_gibberish_scores_below_rare_words_of_the_same_ending(spark):
    rng = random.Random(13)
    # More different words than the vocabulary holds, all built from a few syllables.
    syllables = ["ka", "lo", "mi", "ren", "sta", "vor", "dun"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(5)) + "ing"
    training = spark.createDataFrame([(" ".join(word() for _ in range(40)),) for _ in range(400)], "text string")
    unseen = " ".join(word() for _ in range(40))
    garbled = " ".join("".join(rng.choice("bcfghjpqwxyz") for _ in w[:-3]) + "ing" for w in unseen.split())
    df = spark.createDataFrame([(1, unseen), (2, garbled)], "id long, text string")
    found = lm_scoring.pseudo_likelihood(df, "id", "text", training=training.coalesce(1))
    got = {r["id"]: r["log_likelihood"] for r in found.collect()}
    assert got[1] > got[2] + 100


def test_every_word_is_trained_on(spark):
    rows = [(i, "alone" if i % 2 else "word | " * 20) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, text string").coalesce(1)
    got = {r["id"]: r["mean_log_likelihood"] for r in lm_scoring.pseudo_likelihood(df, "id", "text", rounds=5).collect()}
    assert got[0] > -1 and got[1] > -3
