"""Find benchmark passages in training documents by winnowing.

Both sides keep the smallest k-gram hash of every run of w neighbouring k-grams. Any shared
span of k + w - 1 words then has a kept hash in common, at the same place in the span, so an
equality join of the kept hashes finds every such span. Each hit is extended to the length of the
passage, and the document's words there are compared with the benchmark's distinct passages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, fits_broadcast
from orderlens.session import materialize

# What separates words, after and before lower-casing.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOT_CASED_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A text has fewer words than this many bits can number.
PLACE_BITS = 30
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. The much faster lower() does the same where no other capital occurs."""
    other_capital = text.rlike(r"[\p{javaUpperCase}\p{javaTitleCase}&&[^A-Z]]")
    return F.when(other_capital, F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def word_array(text: Column) -> Column:
    """Lower-cased runs of digits, letters and non-ASCII characters; none for a null text."""
    return _between(ascii_lower(text), NOT_WORD)


def _between(text: Column, separator: str) -> Column:
    # Splitting takes a third of the time of extracting every match.
    return F.coalesce(F.array_remove(F.split(text, separator), ""), F.array().cast("array<string>"))


def tier_starts(window: int) -> list[int]:
    """Shortest passage of each length tier: the window, then halves of it down to one word."""
    starts = [window]
    while starts[-1] > 1:
        starts.append((starts[-1] + 1) // 2)
    return starts


def winnowed(words: Column, shortest: int) -> Column:
    """Kept k-grams as (position, hash), such that equal spans of ``shortest`` words share one.

    The first of equal smallest hashes is kept. Texts shorter than ``shortest`` keep none.
    """
    k = (shortest + 1) // 2
    w = shortest - k + 1

    # Place and hash share one number, the hash in its upper 34 bits: the smallest number then names the first
    # smallest hash. Texts that share a hash by chance are told apart when the hit is extended.
    place = F.lit((1 << PLACE_BITS) - 1)

    def keep(words: Column) -> Column:
        def numbered(_: Column, i: Column) -> Column:
            return F.xxhash64(F.slice(words, i + 1, k)).bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("long"))

        return _let(F.transform(F.slice(words, F.lit(1), F.size(words) - k + 1), numbered), smallest)

    def smallest(grams: Column) -> Column:
        runs = F.slice(grams, F.lit(1), F.size(grams) - w + 1)
        return F.array_distinct(F.transform(runs, lambda _, i: F.array_min(F.slice(grams, i + 1, w))))

    def located(number: Column) -> Column:
        at = number.bitwiseAND(place).cast("int")
        return F.struct(at.alias("position"), number.bitwiseAND(F.bitwise_not(place)).alias("hash"))

    return F.when(F.size(words) >= shortest, F.transform(keep(words), located))


def _benchmark_passages(items: DataFrame, id_column: str, text: str, window: int) -> DataFrame:
    """One row per distinct passage: its words joined by spaces, its length and tier, and the ids, as text, of its items."""
    words = items.select(
        F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("item"), word_array(F.col(text)).alias("words")
    ).where(F.size("words") > 0)
    words = words.distinct().withColumn("length", F.least(F.size("words"), F.lit(window)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    passages = F.transform(starts, lambda i: F.array_join(F.slice("words", i, F.col("length")), " "))
    tier = F.array_max(F.filter(F.array(*[F.lit(t) for t in tier_starts(window)]), lambda t: t <= F.col("length")))
    distinct = words.select("item", "length", F.explode(passages).alias("passage")).groupBy("passage", "length")
    return distinct.agg(F.array_sort(F.collect_set("item")).alias("items")).withColumn("tier", tier)


def find_passages(
    documents: DataFrame, doc_id: str, text: str, items: DataFrame, item_id: str, item_text: str, window: int = 13
) -> DataFrame:
    """Documents that hold benchmark passages, with the passages.

    A passage is a run of ``window`` consecutive words of an item, or a whole item with fewer words.
    One row per document with a hit: ``doc_id``, ``text_hash`` (of its text, which tells documents
    with a repeated id apart), ``hit_positions`` (0-based positions of all words inside a passage)
    and ``items`` (ids, as text, whose passages occur). Null texts and texts without words never hit.

    A passage that many items share is looked up once, and its items are attached once per document.
    """
    known = materialize(_benchmark_passages(items, item_id, item_text, window).withColumn("held_by", F.xxhash64("items")))
    tiers = sorted(r["tier"] for r in known.select("tier").distinct().collect())
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    words = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), word_array(F.col("text")).alias("words"))

    seeds = None
    for tier in tiers:
        # A passage's first kept k-gram is also kept by every document that holds the passage.
        first = _let(F.split("passage", " "), lambda x: winnowed(x, tier)[0])
        kept = known.where(F.col("tier") == tier).select("length", first.alias("kept"))
        kept = kept.select("length", F.col("kept.position").alias("offset"), F.col("kept.hash").alias("hash")).distinct()
        prints = words.select("doc_id", "text_hash", F.explode(_let(F.col("words"), lambda x: winnowed(x, tier))))
        prints = prints.select("doc_id", "text_hash", F.col("col.position").alias("at"), F.col("col.hash").alias("hash"))
        # Where the passage would start in the document.
        found = prints.join(broadcast_if_small(materialize(kept)), "hash").where("at >= offset").select(
            "doc_id", "text_hash", F.struct((F.col("at") - F.col("offset")).alias("start"), "length").alias("seed")
        )
        seeds = found if seeds is None else seeds.unionByName(found)
    if seeds is None:
        empty = texts.limit(0)
        return empty.select(
            "doc_id", F.lit(0).cast("long").alias("text_hash"),
            F.array().cast("array<int>").alias("hit_positions"), F.array().cast("array<string>").alias("items"),
        )
    # A document's seeds are bounded by its own length, however many items there are, so they may meet in one row.
    seeds = materialize(seeds.groupBy("doc_id", "text_hash").agg(F.collect_set("seed").alias("seeds")))

    def extended(words: Column, seeds: Column) -> Column:
        """The document's own words around each seed, as long as the passage that may stand there."""
        inside = F.filter(seeds, lambda s: s["start"] + s["length"] <= F.size(words))
        passage = lambda s: F.array_join(F.slice(words, s["start"] + 1, s["length"]), " ")
        return F.transform(inside, lambda s: F.struct(s["start"], s["length"], passage(s).alias("passage")))

    candidates = seeds.select(F.col("doc_id").alias("seed_id"), F.col("text_hash").alias("seed_hash"), "seeds")
    n_seeds = seeds.agg(F.coalesce(F.sum(F.size("seeds")), F.lit(0))).first()[0]
    if n_seeds <= DEFAULT_BROADCAST_ROWS:
        candidates = F.broadcast(candidates)
    same_document = F.col("doc_id").eqNullSafe(F.col("seed_id")) & (F.col("text_hash") == F.col("seed_hash"))
    spans = texts.withColumn("text_hash", F.xxhash64("text")).join(candidates, same_document).select(
        "doc_id", "text_hash", F.inline(_let(word_array(F.col("text")), lambda w: extended(w, F.col("seeds"))))
    )
    passages = known.select("passage", "held_by")
    hits = spans.join(F.broadcast(passages) if fits_broadcast(passages) else passages, "passage")
    # Passages held by the same items meet first, so that a long shared template brings its items once.
    hits = hits.groupBy("doc_id", "text_hash", "held_by").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    hits = hits.join(known.select("held_by", "items").distinct(), "held_by").groupBy("doc_id", "text_hash").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items")
    )
    covered = F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    return hits.select(
        "doc_id",
        "text_hash",
        F.array_distinct(F.flatten(covered)).alias("hit_positions"),
        F.array_distinct("items").alias("items"),
    )


def contamination(
    documents: DataFrame, doc_id: str, text: str, items: DataFrame, item_id: str, item_text: str, window: int = 13,
    limit_percent: int = 5,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    A document is contaminated if passages cover at least one word and ``limit_percent`` of its words.
    """
    hits = materialize(find_passages(documents, doc_id, text, items, item_id, item_text, window))
    hits = hits.select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), F.size("hit_positions").alias("n_hit"), "items"
    )
    counted = documents.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.size(_between(F.col(text), NOT_CASED_WORD)).cast("long").alias("n_words"),
    )
    same_document = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(broadcast_if_small(hits), same_document, "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= limit_percent * F.col("n_words"))).alias("contaminated"),
    )
