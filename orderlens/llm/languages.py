"""Language identification of documents that may mix languages.

Every word gets a likelihood under each language from its runs of three letters. Expectation-maximisation then
estimates which share of a document's words each language wrote. Languages enter a document's mixture one by one, as
long as the likelihood rises by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# Letter runs are counted in so many buckets: 1 MB of model for each language.
BUCKET_BITS = 18
# A run's count under each language starts from this, so that unseen runs stay possible.
SMOOTHING = 0.5
# No single word speaks against a language by more than this (natural logarithm): it may be a name or a quotation.
MOST_EVIDENCE = 10.0
# What one more language must add to the log-likelihood, times the logarithm of the number of words.
PENALTY = 2.0
STEPS = 30
# Texts are worked on in groups of about so many characters.
GROUP_CHARS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihood[bucket, language]`` of a run of letters."""

    languages: list[str]
    log_likelihood: np.ndarray


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each letter with its neighbours, where each word starts in these, and each word's text.

    Words are runs of letters. What stands beside a word counts as one blank.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    at = np.flatnonzero(letter)
    mixed = codes[at - 1] * np.uint32(0x9E3779B1) ^ codes[at] * np.uint32(0x85EBCA77) ^ codes[at + 1] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    first = np.flatnonzero(~letter[at - 1])
    ends = 1 + np.cumsum([len(t) + 1 for t in lowered])
    return mixed >> np.uint32(32 - BUCKET_BITS), first, np.searchsorted(ends, at[first], side="right")


def _groups(texts: pd.Series) -> Iterator[slice]:
    """Slices of neighbouring texts with about GROUP_CHARS characters each."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= GROUP_CHARS:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def fit_languages(df: DataFrame, text: str, language: str) -> LanguageModel:
    """Count the letter runs of each language in all rows that have a text and a language."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, texts in batch.groupby("language")["text"]:
                total = totals.setdefault(name, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                for group in _groups(texts):
                    total += np.bincount(letter_runs(list(texts.iloc[group]))[0], minlength=len(total))
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"language": name, "bucket": used, "n": total[used]})

    rows = df.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    counts = rows.mapInPandas(counted, "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    # At most one row for each bucket and language.
    found = counts.toPandas()
    languages = sorted(found["language"].unique())
    table = np.full((1 << BUCKET_BITS, len(languages)), SMOOTHING)
    table[found["bucket"], np.searchsorted(languages, found["language"])] += found["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, axis=0)


def _estimate(likelihood: np.ndarray, starts: np.ndarray, sizes: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation from the given shares; languages with a share of 0 stay out."""
    for _ in range(STEPS):
        joint = likelihood * np.repeat(shares, sizes, axis=0)
        shares = _sums(joint / joint.sum(axis=1, keepdims=True), starts) / sizes[:, None]
    return shares, _sums(np.log((likelihood * np.repeat(shares, sizes, axis=0)).sum(axis=1)), starts)


def language_shares(evidence: np.ndarray, sizes: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Each document's share of words per language.

    ``evidence`` holds the log-likelihood of every word under every language; ``sizes`` counts the words of each
    document, one at least. A document starts with its single likeliest language. By Jensen's inequality, adding
    languages raises the log-likelihood by at most n * log(gain), where gain is the largest mean ratio of a language's
    likelihood to the mixture's; so most documents need no further estimate.
    """
    evidence = evidence - evidence.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(evidence, -MOST_EVIDENCE)).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    single = _sums(np.log(likelihood), starts)
    shares = np.zeros_like(single)
    shares[np.arange(len(sizes)), single.argmax(axis=1)] = 1
    best, open_ = single.max(axis=1), np.arange(len(sizes))
    for _ in range(evidence.shape[1] - 1):
        n = sizes[open_]
        # The words of the documents that may still gain.
        words = np.repeat(starts[open_] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        ours, begin = likelihood[words], np.cumsum(n) - n
        mixture = (ours * np.repeat(shares[open_], n, axis=0)).sum(axis=1, keepdims=True)
        gain = _sums(ours / mixture, begin) / n[:, None]
        added = np.where(shares[open_] > 0, 0, gain).argmax(axis=1)
        least = penalty * np.log(n + 1)
        hopeful = n * np.log(gain.max(axis=1)) > least
        if not hopeful.any():
            break
        ours, n, open_, added, least = ours[np.repeat(hopeful, n)], n[hopeful], open_[hopeful], added[hopeful], least[hopeful]
        trial = shares[open_] / 2
        trial[np.arange(len(open_)), added] += 0.5
        trial, found = _estimate(ours, np.cumsum(n) - n, n, trial)
        better = found - best[open_] > least
        open_ = open_[better]
        shares[open_], best[open_] = trial[better], found[better]
        if not len(open_):
            break
    return shares


def identify_languages(text: Column, model: LanguageModel) -> Column:
    """A struct of the ``language`` that wrote most of the text, its ``share`` of the words, and all ``shares`` by language.

    A text that is null or has no letter is ``und`` with share 0 and no shares, and so is every text if the model knows
    no language. Of languages with equal shares, the first by name is taken.
    """
    names = model.languages

    @F.pandas_udf("language string, share double, all array<double>")
    def identified(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        shares = np.zeros((len(texts), max(1, len(names))))
        for group in _groups(texts) if names else ():
            buckets, first, owner = letter_runs(list(texts.iloc[group]))
            if len(first):
                evidence = _sums(model.log_likelihood[buckets], first)
                owners, sizes = np.unique(owner, return_counts=True)
                shares[group.start + owners] = language_shares(evidence, sizes)
        top = shares.argmax(axis=1)
        share = shares.max(axis=1)
        found = np.where(share > 0, np.array(names or [UNKNOWN], dtype=object)[top], UNKNOWN)
        return pd.DataFrame({"language": found, "share": share, "all": list(shares)})

    found = identified(text)
    by_name = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), found["all"]) if names else F.create_map().cast("map<string,double>")
    return F.struct(
        found["language"].alias("language"),
        F.least(found["share"], F.lit(1.0)).alias("share"),
        F.map_filter(by_name, lambda _, share: share > 0).alias("shares"),
    )
