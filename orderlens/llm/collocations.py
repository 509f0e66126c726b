"""Phrases whose words occur together more often than their parts would by chance.

Each task counts phrases in a trie over word numbers: shallow nodes lead to hash containers of phrase endings, and a
container that grows too large bursts into one container for each next word. When the trie is full, whole subtrees leave
it as sorted runs of (phrase, count), which the shuffle brings together by phrase and adds up.

A phrase can only be frequent if all its parts are. So words are counted first, then hashes of pairs of frequent words,
and only phrases made of frequent pairs go through the trie. What is frequent is sent to the tasks as a bit table of
fixed size. Phrases may share a hash or a bit, which costs time but never changes a count.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize

# Bits of the table that tells frequent words and pairs: 1 MB.
TABLE_BITS = 23
# A container with more endings bursts; a trie with more phrases sends subtrees out.
BURST, FULL = 1 << 14, 1 << 20
# Phrases in a sorted run, at least, unless the trie has no more; and pairs whose hashes are counted at once.
RUN, PAIRS = 1 << 15, 1 << 22
# Texts are split into words about so many bytes at a time.
CHUNK_BYTES = 1 << 22

# Ends of pieces become a byte that no UTF-8 text holds; A to Z become lower case.
_END = b"\xff"
_PLAIN = bytes(255 if chr(c) in ".,;:!?\n\v\f\r" else 32 if c == 9 else c for c in range(256)).lower()


class PhraseTrie:
    """Counts phrases, given as rows of word numbers. An ending is the packed numbers that follow a container's path."""

    def __init__(self, ending_words: int) -> None:
        self.children: dict[int, PhraseTrie | Counter[bytes]] = {}
        self.ending_words = ending_words

    def add(self, phrases: np.ndarray) -> None:
        """Count every row of a 2-D array of 32-bit word numbers."""
        phrases = phrases[np.argsort(phrases[:, 0], kind="stable")]
        first, starts = np.unique(phrases[:, 0], return_index=True)
        endings = np.ascontiguousarray(phrases[:, 1:]).view(f"V{4 * (phrases.shape[1] - 1)}").ravel().tolist()
        for word, start, end in zip(first.tolist(), starts.tolist(), [*starts[1:].tolist(), len(phrases)]):
            self._count(word, Counter(endings[start:end]))

    def _count(self, word: int, endings: Counter[bytes]) -> None:
        child = self.children.get(word)
        if isinstance(child, PhraseTrie):
            child._count_endings(endings)
            return
        if child is None:
            self.children[word] = child = endings
        else:
            for ending, n in endings.items():
                child[ending] += n
        if len(child) > BURST and self.ending_words > 1:
            self.children[word] = node = PhraseTrie(self.ending_words - 1)
            node._count_endings(child)

    def _count_endings(self, endings: Counter[bytes]) -> None:
        by_word: dict[int, Counter[bytes]] = {}
        for ending, n in endings.items():
            # The number 0 stands for no further word.
            by_word.setdefault(int.from_bytes(ending[:4], "little"), Counter())[ending[4:]] = n
        for word, rest in by_word.items():
            self._count(word, rest)

    def __len__(self) -> int:
        return sum(map(len, self.children.values()))

    def take_subtrees(self, most: int) -> Iterator[list[tuple[bytes, int]]]:
        """Remove the largest subtrees until at most ``most`` phrases are left. Phrases are packed word numbers."""
        left = len(self)
        for word in sorted(self.children, key=lambda w: -len(self.children[w])):
            if left <= most:
                return
            taken = list(_phrases(word.to_bytes(4, "little"), self.children.pop(word)))
            left -= len(taken)
            yield taken


def _phrases(path: bytes, tree: PhraseTrie | Counter[bytes]) -> Iterator[tuple[bytes, int]]:
    if isinstance(tree, PhraseTrie):
        for word, child in tree.children.items():
            yield from _phrases(path + word.to_bytes(4, "little") if word else path, child)
    else:
        for ending, n in tree.items():
            yield path + ending, n


def word_hash(word: bytes, group: str) -> int:
    return zlib.crc32(word, zlib.crc32(group.encode("utf-8", "surrogatepass")))


def joint_hash(*hashes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of a word, or of words in a row, from their hashes. Its upper bits are the place in the bit table."""
    mixed = np.zeros(len(hashes[0]), dtype=np.uint64)
    for h in hashes:
        mixed = (mixed ^ h.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes >> np.uint32(32 - TABLE_BITS)
    return (table[places >> np.uint32(3)] >> (7 - (places & np.uint32(7))).astype(np.uint8) & 1).astype(bool)


class _Words:
    """Numbers the words of one group that may be frequent, from 1. All others, and ends of pieces, are 0."""

    def __init__(self, group: str, frequent: np.ndarray) -> None:
        self.group, self.frequent = group, frequent
        self.words, self.hashes = [b""], [0]
        self.numbers = {_END: 0}

    def number(self, words: list[bytes]) -> np.ndarray:
        new = list(set(words).difference(self.numbers))
        hashes = [word_hash(w, self.group) for w in new]
        for word, h, known in zip(new, hashes, in_table(self.frequent, joint_hash(np.array(hashes, dtype=np.int64)))):
            self.numbers[word] = len(self.words) if known else 0
            if known:
                self.words.append(word)
                self.hashes.append(h)
        return np.fromiter(map(self.numbers.__getitem__, words), dtype=np.uint32, count=len(words))


def _chunks(texts: pd.Series) -> Iterator[list[bytes]]:
    """The words of the texts, with an end mark between pieces. Long texts are cut between pieces only."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        plain = text.encode("utf-8", "surrogatepass").translate(_PLAIN)
        while len(plain) > CHUNK_BYTES and (cut := plain.find(_END, CHUNK_BYTES)) >= 0:
            yield plain[:cut].replace(_END, b" \xff ").split()
            plain = plain[cut:]
        held.append(plain)
        size += len(plain)
        if size >= CHUNK_BYTES:
            yield _END.join(held).replace(_END, b" \xff ").split()
            held, size = [], 0
    yield _END.join(held).replace(_END, b" \xff ").split()


def _runs(group: str, counts: dict[bytes, int]) -> pd.DataFrame:
    """A sorted run of counted phrases."""
    phrases = sorted(counts)
    return pd.DataFrame({"group": group, "phrase": phrases, "f": [counts[p] for p in phrases]})


_COUNTS = "group string, phrase binary, f long"


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("group", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("f").alias("f"))


def count_words(texts: DataFrame) -> DataFrame:
    """(group, phrase, f) of every word."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, Counter[bytes]] = {}
        for batch in batches:
            for group, rows in batch.groupby("group")["text"]:
                total = totals.setdefault(group, Counter())
                for words in _chunks(rows):
                    total.update(words)
                if len(total) > FULL:
                    total.pop(_END, None)
                    yield _runs(group, totals.pop(group))
        for group, total in totals.items():
            total.pop(_END, None)
            yield _runs(group, total)

    return _summed(texts.mapInPandas(counted, _COUNTS))


def frequent_pairs(texts: DataFrame, frequent_words: np.ndarray, least: int) -> np.ndarray:
    """A bit table of the pairs of frequent words whose hash occurs often enough."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, _Words] = {}
        held: list[np.ndarray] = []

        def run() -> pd.DataFrame:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pd.DataFrame({"pair": pairs.view(np.int32), "f": n})

        for batch in batches:
            for group, rows in batch.groupby("group")["text"]:
                words = known.setdefault(group, _Words(group, frequent_words))
                for chunk in _chunks(rows):
                    numbers = words.number(chunk)
                    at = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
                    hashes = np.array(words.hashes)
                    held.append(joint_hash(hashes[numbers[at]], hashes[numbers[at + 1]]))
                    if sum(map(len, held)) > PAIRS:
                        yield run()
        if held:
            yield run()

    counts = texts.mapInPandas(counted, "pair int, f long").groupBy("pair").agg(F.sum("f").alias("f"))
    return _bit_table(counts.where(F.col("f") >= least).select(F.shiftrightunsigned("pair", 32 - TABLE_BITS).alias("place")))


def _bit_table(places: DataFrame) -> np.ndarray:
    """At most 2^TABLE_BITS places reach the driver."""
    bits = np.zeros(1 << TABLE_BITS, dtype=bool)
    bits[places.distinct().toPandas()["place"].to_numpy(dtype=np.int64)] = True
    return np.packbits(bits)


def count_phrases(texts: DataFrame, max_words: int, frequent_words: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """(group, phrase, f) of the phrases of two words and more whose words and pairs may be frequent."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[_Words, PhraseTrie]] = {}

        def runs(words: _Words, trie: PhraseTrie, most: int) -> Iterator[pd.DataFrame]:
            counts: dict[bytes, int] = {}
            for subtree in trie.take_subtrees(most):
                for packed, n in subtree:
                    counts[b" ".join([words.words[i] for i in np.frombuffer(packed, np.uint32).tolist()])] = n
                if len(counts) > RUN:
                    yield _runs(words.group, counts)
                    counts = {}
            yield _runs(words.group, counts)

        for batch in batches:
            for group, rows in batch.groupby("group")["text"]:
                words, trie = known.setdefault(group, (_Words(group, frequent_words), PhraseTrie(max_words - 1)))
                for chunk in _chunks(rows):
                    numbers = words.number(chunk)
                    for phrases in _windows(numbers, np.array(words.hashes), max_words, pairs):
                        trie.add(phrases)
                    if len(trie) > FULL:
                        yield from runs(words, trie, FULL // 2)
        for words, trie in known.values():
            yield from runs(words, trie, 0)

    return _summed(texts.mapInPandas(counted, _COUNTS))


def _windows(numbers: np.ndarray, hashes: np.ndarray, max_words: int, pairs: np.ndarray) -> Iterator[np.ndarray]:
    """The phrases of each length, as rows of word numbers."""
    linked = (numbers[:-1] > 0) & (numbers[1:] > 0)
    at = np.flatnonzero(linked)
    linked[at] = in_table(pairs, joint_hash(hashes[numbers[at]], hashes[numbers[at + 1]]))
    starts = np.flatnonzero(linked)
    for length in range(2, max_words + 1):
        if length > 2:
            starts = starts[starts + length - 2 < len(linked)]
            starts = starts[linked[starts + length - 2]]
        if len(starts):
            yield numbers[starts[:, None] + np.arange(length)]


def word_table(words: DataFrame) -> np.ndarray:
    """A bit table of the words."""

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [word_hash(w.encode("utf-8", "surrogatepass"), group) for group, w in zip(batch["group"], batch["phrase"])]
            yield pd.DataFrame({"place": joint_hash(np.array(hashes, dtype=np.int64)) >> np.uint32(32 - TABLE_BITS)})

    return _bit_table(words.select("group", "phrase").mapInPandas(placed, "place long"))


def frequent_phrases(df: DataFrame, group: str, text: str, max_words: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """(group, phrase, words, f) of every phrase of up to ``max_words`` words with ``least`` occurrences, and (group, n)."""
    texts = df.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col(text).alias("text")).where("text IS NOT NULL")
    words = materialize(count_words(texts))
    totals = words.groupBy("group").agg(F.sum("f").alias("n"))
    frequent = words.where(F.col("f") >= least)
    table = word_table(frequent)
    phrases = count_phrases(texts, max_words, table, frequent_pairs(texts, table, least)).where(F.col("f") >= least)
    return frequent.unionByName(phrases).withColumn("words", F.size(F.split("phrase", " "))), totals


def _part(first: Column | int, length: Column | int) -> Column:
    """Words of the phrase in ``w``, counted from 1."""
    return F.array_join(F.slice("w", first, length), " ")


def collocations(
    df: DataFrame, group: str, text: str, max_words: int = 5, least: int = 100, best: int = 2000, absorbed_percent: int = 100
) -> DataFrame:
    """(group, rank, phrase, a, l, r, n, score): each group's best phrases of 2 to ``max_words`` words.

    Words are separated by blanks and tabs; phrases don't cross punctuation (``.,;:!?``) or line ends. Only A to Z are
    lower-cased. A phrase that occurs a times, cut into parts that occur l and r times among the group's n words, scores
    1000 * a * n / (l * r), rounded down; its lowest-scoring cut counts. A phrase that mostly occurs inside a longer
    frequent one (``absorbed_percent`` of its occurrences) is left out. Rows without a group form the group ``und``. Null
    texts have no words, and an empty table gives an empty result.
    """
    found, totals = frequent_phrases(df, group, text, max_words, least)
    found = materialize(found)
    candidates = found.where("words > 1").withColumn("w", F.split("phrase", " ")).withColumnRenamed("f", "a")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("group", "phrase", "a", "cut", _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    left = found.select("group", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = found.select("group", F.col("phrase").alias("right"), F.col("f").alias("r"))
    scored = cuts.join(left, ["group", "left"]).join(right, ["group", "right"]).join(totals, "group")
    # Products of counts pass 64 bits, so they are decimals; their whole quotient is exact.
    score = F.expr("(CAST(1000 * CAST(a AS DECIMAL(18, 0)) AS DECIMAL(22, 0)) * CAST(n AS DECIMAL(15, 0))) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    lowest = scored.withColumn("score", score).groupBy("group", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("s"))
    # A part occurs at least as often as the phrase around it. So a phrase absorbed by a much longer one is also
    # absorbed by one that is a single word longer.
    longer = candidates.where("words > 2").select("group", F.col("a").alias("f"), F.explode(F.array(_part(1, F.col("words") - 1), _part(2, F.col("words") - 1))).alias("phrase"))
    longer = longer.groupBy("group", "phrase").agg(F.max("f").alias("f"))
    kept = lowest.join(longer, ["group", "phrase"], "left").where(F.coalesce(100 * F.col("f") < absorbed_percent * F.col("s.a"), F.lit(True)))
    order = Window.partitionBy("group").orderBy(F.desc("s.score"), F.desc("s.a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("group", "rank", "phrase", "s.a", "s.l", "s.r", "s.n", "s.score")
