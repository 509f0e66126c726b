"""Toxicity scores from a learned lexicon, matched with tolerance for misspellings.

The lexicon holds words and word stems that mark toxic documents among labelled ones. It is stored as a
trie, and a Levenshtein automaton runs over the trie, so one walk along a word finds every term within one
edit. The words around a match tell quotation from abuse. A small logistic model turns the matches into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.quality import repeated_windows
from orderlens.operators.joins import broadcast_if_small
from orderlens.session import materialize

# The classifier is fitted on at most about this many labelled documents, chosen by a hash of their ids.
FIT_DOCUMENTS = 20_000
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Shorter terms must match exactly.
FUZZY_LENGTH = 5
CONTEXT_WORDS = 6
WORD = re.compile(r"[^\W\d_]+")
QUOTES = re.compile("[\"“”„«»‹›]")
# Words that introduce somebody else's words, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says wrote writes called quote quoted quotes word term phrase insult sagte schrieb nannte zitat wort begriff "
    "dit écrit appelé citation mot terme dijo escribió llamó cita palabra término".split()
)


class LexiconAutomaton:
    """Finds the lexicon terms within one edit of a word, at any letter.

    A term ending in ``*`` is a stem and matches every word that starts with it. States are sets of (trie node,
    edits) and are built when first reached, so most words are settled after a few letters.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[str, int]] = {}
        self.stems: dict[int, tuple[str, int]] = {}
        for term in terms:
            letters, node = term.rstrip("*"), 0
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            allowed = int(len(letters) >= FUZZY_LENGTH and not term.endswith("*"))
            (self.stems if term.endswith("*") else self.ends)[node] = (term, allowed)
        self.states: list[frozenset[tuple[int, int]]] = [frozenset({(0, 0)})]
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[str, int]] = [{}]
        self.found: list[tuple[str, int] | None] = [None]
        self.stem_found: list[str | None] = [None]

    def _accepted(self, state: frozenset[tuple[int, int]]) -> tuple[str, int] | None:
        found = []
        for node, edits in state:
            for end, cost in [(node, edits), *((c, edits + 1) for c in self.children[node].values())]:
                term, allowed = self.ends.get(end, ("", -1))
                if cost <= allowed:
                    found.append((cost, term))
        return min(found)[::-1] if found else None

    def _move(self, number: int, letter: str) -> int:
        after = set()
        for node, edits in self.states[number]:
            below = self.children[node]
            if letter in below:
                after.add((below[letter], edits))
            if edits == 0:
                after.add((node, 1))
                for child in below.values():
                    after.add((child, 1))
                    if letter in self.children[child]:
                        after.add((self.children[child][letter], 1))
        state = frozenset(after)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            self.found.append(self._accepted(state))
            self.stem_found.append(next((self.stems[n][0] for n, e in sorted(state) if n in self.stems and e == 0), None))
        self.moves[number][letter] = self.numbers[state]
        return self.numbers[state]

    def match(self, word: str) -> tuple[str, int] | None:
        """(term, edits) of the closest term, or None."""
        number, moves = 0, self.moves
        for letter in word:
            following = moves[number].get(letter)
            number = self._move(number, letter) if following is None else following
            if self.stem_found[number]:
                return self.stem_found[number], 0
            if not self.states[number]:
                return None
        return self.found[number]


@dataclass
class ToxicityModel:
    """Lexicon terms with their weights, and the logistic model over the match features."""

    terms: dict[str, float]
    harmless: list[str]
    coefficients: list[float]
    automaton: LexiconAutomaton | None = field(default=None, repr=False)

    def features(self, text: str | None) -> list[float]:
        """Damped weights of abusive matches, of the misspelt ones among them and of quoted ones; density."""
        if self.automaton is None:
            self.automaton = LexiconAutomaton(list(self.terms))
        lowered = (text or "").lower()
        words = WORD.findall(lowered)
        matches = {w: m for w in set(words) if (m := self.automaton.match(w))}
        for word in matches.keys() & set(self.harmless):
            del matches[word]
        exact = misspelt = quoted = 0.0
        if matches:
            for i, found in enumerate(WORD.finditer(lowered)):
                if found[0] in matches:
                    term, edits = matches[found[0]]
                    weight = self.terms[term]
                    if is_quoted(lowered, found.start(), found.end(), words[max(0, i - CONTEXT_WORDS) : i]):
                        quoted += weight
                    elif edits:
                        misspelt += weight
                    else:
                        exact += weight
        total = exact + misspelt + quoted
        return [np.log1p(exact + misspelt), np.log1p(misspelt), np.log1p(quoted), min(1.0, 10 * total / max(1, len(words)))]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.coefficients[0] + features @ np.array(self.coefficients[1:]))))


def is_quoted(text: str, start: int, end: int, before: list[str]) -> bool:
    """Whether a match stands between quotation marks of its line that reporting words introduce,
    or directly between two marks."""
    line_start, line_end = text.rfind("\n", 0, start) + 1, text.find("\n", end)
    left = text[max(line_start, start - 200) : start]
    right = text[end : min(line_end if line_end >= 0 else len(text), end + 200)]
    opened, closed = len(QUOTES.findall(left)) % 2 == 1, QUOTES.search(right) is not None
    alone = bool(QUOTES.match(left[-1:]) and QUOTES.match(right[:1]))
    return opened and closed and (alone or not REPORTING.isdisjoint(before))


# What the coefficients are drawn to where the labelled documents say nothing: intercept, abusive, misspelt
# (as bad as any other match), quoted (harmless), density.
PRIOR = np.array([-4.0, 3.0, 0.0, 0.0, 0.0])


def fit_logistic(features: np.ndarray, labels: np.ndarray, strength: float = 1.0, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps, with the coefficients drawn towards PRIOR."""
    x = np.column_stack([np.ones(len(features)), features.reshape(len(features), len(PRIOR) - 1)])
    beta = PRIOR.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (p - labels) + strength * (beta - PRIOR)
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(beta)), gradient)
        beta = beta - np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-8:
            break
    return beta


def learn_lexicon(examples: DataFrame) -> tuple[dict[str, float], list[str]]:
    """(terms with weights, harmless words) from ``examples`` (text, toxic), near copies counted once.

    A term stays if toxic documents hold it so much more often than chance that no term of the whole
    vocabulary would by luck. A stem also needs two toxic words of its own; these enter the lexicon beside it,
    since a stem matches exactly only. Harmless words, which clean documents use at least as often as toxic ones,
    never match. The lexicon is bounded by the vocabulary of the examples.
    """

    def words_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                key = repeated_windows((text or "").encode("utf-8", "surrogatepass").split())[1]
                rows.append((key, toxic, list(set(WORD.findall((text or "").lower())))))
            yield pd.DataFrame(rows, columns=["copy_key", "toxic", "words"])

    documents = materialize(
        examples.mapInPandas(words_of, "copy_key long, toxic int, words array<string>").dropDuplicates(["copy_key"])
    )
    share = documents.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return {}, []
    toxic, n = F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")
    used = documents.select("copy_key", "toxic", F.explode("words").alias("word"))
    words = materialize(used.groupBy("word").agg(toxic, n).where("toxic >= 2 or n >= 5"))
    harmless = words.where("n >= 5 and 2 * toxic <= n").select("word")
    marked = words.where("toxic >= 2 and toxic > 0.8 * n").select("word", F.col("word").alias("marked"))
    telling = used.join(broadcast_if_small(harmless), "word", "left_anti").join(broadcast_if_small(marked), "word", "left")
    stems = [F.when(F.length("word") > k, F.concat(F.substring("word", 1, k), F.lit("*"))) for k in STEM_LENGTHS]
    terms = telling.select("copy_key", "toxic", "marked", F.explode(F.array("word", *stems)).alias("term")).where("term is not null")
    first, last = F.min("marked").alias("first"), F.max("marked").alias("last")
    held = terms.groupBy("term", "copy_key", "toxic").agg(first, last)
    counts = held.groupBy("term").agg(toxic, n, F.min("first").alias("first"), F.max("last").alias("last"))
    counts = counts.where("toxic > 2 and toxic > 0.8 * n and (first != last or term = first)")
    # e^-14 stays small against the number of different terms in the sample.
    evidence = F.col("toxic") * F.log(F.col("toxic") / F.col("n") / F.lit(float(share)))
    found = [r["term"] for r in counts.where(evidence > 14).select("term").collect()]
    stems = []
    for term in sorted((t for t in found if t.endswith("*")), key=lambda t: (len(t), t)):
        if not any(term.startswith(stem.rstrip("*")) for stem in stems):
            stems.append(term)
    covered = reduce(or_, [F.col("word").startswith(stem.rstrip("*")) for stem in stems], F.lit(False))
    own_words = [r["word"] for r in marked.where(covered).select("word").collect()]
    chosen = sorted({*stems, *own_words, *(t for t in found if not t.endswith("*"))})
    automaton = LexiconAutomaton(chosen)

    def matching(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[automaton.match(w) is not None for w in batch["word"]]]

    return dict.fromkeys(chosen, 1.0), sorted(r["word"] for r in harmless.mapInPandas(matching, "word string").collect())


def fit_toxicity(
    documents: DataFrame, id_column: str, text: str, labels: DataFrame, label_id: str, label: str,
    max_documents: int = FIT_DOCUMENTS,
) -> ToxicityModel:
    """Fit lexicon and classifier on the labelled documents, at most about ``max_documents`` of them.

    Null labels and labels without a document are left out. Without toxic examples every text scores low.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(label_id).alias("_id"), F.col(label).cast("int").alias("toxic"))
    share = max_documents / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = documents.join(broadcast_if_small(materialize(chosen)), F.col(id_column) == F.col("_id"))
    examples = materialize(examples.select(F.col(text).alias("text"), "toxic"))
    model = ToxicityModel(*learn_lexicon(examples), PRIOR.tolist())

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"features": [model.features(t) for t in batch["text"]], "toxic": batch["toxic"].to_numpy()})

    rows = examples.mapInPandas(measured, "features array<double>, toxic int").collect()
    if rows:
        features, toxic = np.array([r["features"] for r in rows]), np.array([r["toxic"] for r in rows], dtype=float)
        model.coefficients = fit_logistic(features, toxic).tolist()
    return ToxicityModel(model.terms, model.harmless, model.coefficients)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1, higher for toxic texts; null and empty texts score like texts without matches."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            features = np.array([model.features(t) for t in texts]).reshape(len(texts), len(PRIOR) - 1)
            yield pd.Series(model.scores(features))

    return score(text)
