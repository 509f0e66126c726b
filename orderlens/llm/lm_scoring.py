"""Masked pseudo-likelihood of documents under a bidirectional window network.

A small network predicts every token from the two tokens on either side. A document's score is the sum of the
log-probabilities of its tokens, each given its neighbours. Frequent words are tokens; all others are split into pieces
learned from the words of all documents, so that each letter of every word counts. Every document takes part in training:
each task trains on its own documents, and the tasks' weights are averaged after every round.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize

CLASSES = 64
PER_CLASS = 32
VOCABULARY = CLASSES * PER_CLASS
# The vocabulary holds so many words, every single byte, and pieces of words of up to so many bytes.
WORDS, LONGEST_PIECE = 1280, 5
OFFSETS = (-2, -1, 1, 2)
PAD = VOCABULARY
HIDDEN = 24
BATCH = 8192
# Each round trains on every token of every document.
ROUNDS = 2
# Sums of weights meet in so many groups before they reach the driver.
GROUPS = 64

SHAPES = {
    "context": (len(OFFSETS), VOCABULARY + 1, HIDDEN),
    "hidden_bias": (HIDDEN,),
    "class_weights": (HIDDEN, CLASSES),
    "class_bias": (CLASSES,),
    "word_weights": (CLASSES, HIDDEN, PER_CLASS),
    "word_bias": (CLASSES, PER_CLASS),
}


def split_weights(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Named views into one flat array of weights."""
    parts, at = {}, 0
    for name, shape in SHAPES.items():
        n = int(np.prod(shape))
        parts[name] = flat[at : at + n].reshape(shape)
        at += n
    return parts


def new_weights(seed: int = 0) -> np.ndarray:
    n = sum(int(np.prod(s)) for s in SHAPES.values())
    flat = np.random.default_rng(seed).normal(0, 0.1, n).astype(np.float32)
    for name in ("hidden_bias", "class_bias", "word_bias"):
        split_weights(flat)[name][...] = 0
    return flat


class Tokenizer(dict):
    """Packed token ids of words, found once for each. Words outside the vocabulary are cut into their longest pieces."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        super().__init__()
        self.words = {token[1:]: i for i, token in enumerate(vocabulary) if token[:1] == b"w"}
        self.pieces = {token[1:]: i for i, token in enumerate(vocabulary) if token[:1] == b"p"}

    def __missing__(self, word: bytes) -> bytes:
        ids = [self.words[word]] if word in self.words else []
        at = 0 if not ids else len(word)
        while at < len(word):
            length = next(n for n in range(LONGEST_PIECE, 0, -1) if word[at : at + n] in self.pieces)
            ids.append(self.pieces[word[at : at + length]])
            at += min(length, len(word) - at)
        self[word] = packed = np.array(ids, dtype=np.uint16).tobytes()
        return packed

    def tokenize(self, text: str | None) -> bytes:
        """Packed ids of the text's words, which ASCII white space separates."""
        return b"".join(map(self.__getitem__, words_of(text)))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def contexts(tokens: np.ndarray) -> np.ndarray:
    """The neighbours of every word; beyond the text's ends there is padding."""
    reach = max(OFFSETS)
    padded = np.full(len(tokens) + 2 * reach, PAD, dtype=np.uint16)
    padded[reach : reach + len(tokens)] = tokens
    return np.stack([padded[reach + o : reach + o + len(tokens)] for o in OFFSETS], axis=1)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _softmax(x: np.ndarray) -> np.ndarray:
    # Small values need no shift against overflow.
    if x.max() > 40 or x.min() < -40:
        x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def _hidden(w: dict[str, np.ndarray], context: np.ndarray) -> np.ndarray:
    total = w["hidden_bias"] + w["context"][0].take(context[:, 0], axis=0)
    for i in range(1, len(OFFSETS)):
        total += w["context"][i].take(context[:, i], axis=0)
    return np.tanh(total)


def log_probabilities(flat: np.ndarray, context: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each word's log-probability given its neighbours: its class, then the word within the class."""
    w = split_weights(flat)
    kind, member = np.divmod(target.astype(np.intp), PER_CLASS)
    order = np.argsort(kind.astype(np.uint8), kind="stable")
    kind, member, hidden = kind[order], member[order], _hidden(w, context[order])
    found = np.take_along_axis(_log_softmax(hidden @ w["class_weights"] + w["class_bias"]), kind[:, None], 1)[:, 0]
    edges = np.searchsorted(kind, np.arange(CLASSES + 1))
    for c in range(CLASSES):
        rows = slice(edges[c], edges[c + 1])
        if edges[c] < edges[c + 1]:
            inside = _log_softmax(hidden[rows] @ w["word_weights"][c] + w["word_bias"][c])
            found[rows] += np.take_along_axis(inside, member[rows, None], 1)[:, 0]
    result = np.empty(len(target), dtype=np.float32)
    result[order] = found
    return result


def train_step(flat: np.ndarray, squares: np.ndarray, context: np.ndarray, target: np.ndarray, rate: float) -> None:
    """One Adagrad step on a batch, in place."""
    w, gradient = split_weights(flat), np.zeros_like(flat)
    g = split_weights(gradient)
    kind, member = np.divmod(target.astype(np.intp), PER_CLASS)
    order = np.argsort(kind.astype(np.uint8), kind="stable")
    kind, member, context = kind[order], member[order], context[order]
    n, hidden = len(target), _hidden(w, context)
    error = _softmax(hidden @ w["class_weights"] + w["class_bias"])
    error[np.arange(n), kind] -= 1
    g["class_weights"][...], g["class_bias"][...] = hidden.T @ error, error.sum(axis=0)
    back = error @ w["class_weights"].T
    edges = np.searchsorted(kind, np.arange(CLASSES + 1))
    for c in range(CLASSES):
        rows = slice(edges[c], edges[c + 1])
        if edges[c] < edges[c + 1]:
            error = _softmax(hidden[rows] @ w["word_weights"][c] + w["word_bias"][c])
            error[np.arange(len(error)), member[rows]] -= 1
            g["word_weights"][c], g["word_bias"][c] = hidden[rows].T @ error, error.sum(axis=0)
            back[rows] += error @ w["word_weights"][c].T
    back *= 1 - hidden**2
    g["hidden_bias"][...] = back.sum(axis=0)
    for i in range(len(OFFSETS)):
        # The errors of each neighbour token, summed in sorted order.
        by_token = np.argsort(context[:, i], kind="stable")
        tokens = context[by_token, i]
        starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        g["context"][i][tokens[starts]] = np.add.reduceat(back[by_token], starts, axis=0)
    gradient /= n
    step = gradient * gradient
    squares += step
    np.sqrt(squares, out=step)
    step += 1e-6
    np.divide(gradient, step, out=step)
    step *= rate
    flat -= step


def learn_vocabulary(df: DataFrame, text: str) -> list[bytes]:
    """The most frequent words of all documents (marked w), and the pieces that save most in the others (marked p)."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch["text"]:
                counts.update(words_of(text))
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for word, n in zip(batch["word"], batch["n"]):
                for length in range(2, LONGEST_PIECE + 1):
                    for at in range(len(word) - length + 1):
                        counts[word[at : at + length]] += n
                if len(counts) > 1_000_000:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    schema = "word binary, n long"
    counts = df.select(F.col(text).alias("text")).mapInPandas(counted, schema).groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts)
    words = [bytes(r["word"]) for r in counts.orderBy(F.desc("n"), "word").limit(WORDS).collect()]
    # A word that occurs once tells nothing about how words are built.
    others = counts.where(F.col("n") > 1).mapInPandas(cut, schema).groupBy("word").agg(F.sum("n").alias("n"))
    saved = F.col("n") * (F.length("word") - 1)
    pieces = others.orderBy(saved.desc(), "word").limit(VOCABULARY - WORDS - 256).collect()
    single = [bytes([i]) for i in range(256)]
    return [b"w" + w for w in words] + [b"p" + p for p in [*[bytes(r["word"]) for r in pieces], *single]]


def train(tokens: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Weights trained on ``tokens`` (a binary column of 16-bit ids), averaged over all tasks by words seen."""
    weights = new_weights()
    for number in range(rounds):
        start, rate = weights, 0.1 / (1 + number) ** 0.5

        def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            flat, squares, seen = start.copy(), np.full_like(start, 1e-4), 0
            held: list[tuple[np.ndarray, np.ndarray]] = []
            waiting = 0

            def step() -> None:
                context, target = (np.concatenate(x) for x in zip(*held))
                for i in range(0, len(target), BATCH):
                    train_step(flat, squares, context[i : i + BATCH], target[i : i + BATCH], rate)

            for batch in batches:
                for packed in batch["tokens"]:
                    ids = np.frombuffer(packed, dtype=np.uint16)
                    if len(ids):
                        held.append((contexts(ids), ids))
                        waiting += len(ids)
                    if waiting >= BATCH:
                        step()
                        seen, waiting, held = seen + waiting, 0, []
            if held:
                step()
            if seen + waiting:
                part = TaskContext.get().partitionId() % GROUPS
                yield pd.DataFrame({"part": [part], "seen": [seen + waiting], "weights": [flat.tobytes()]})

        def averaged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, seen = np.zeros(len(start), dtype=np.float64), 0
            for batch in batches:
                for packed, n in zip(batch["weights"], batch["seen"]):
                    total += np.frombuffer(packed, dtype=np.float32).astype(np.float64) * n
                    seen += n
            if seen:
                yield pd.DataFrame({"part": [0], "seen": [seen], "weights": [(total / seen).astype(np.float32).tobytes()]})

        schema = "part int, seen long, weights binary"
        sums = tokens.mapInPandas(trained, schema).repartition(GROUPS, "part").mapInPandas(averaged, schema).collect()
        if sums:
            seen = np.array([r["seen"] for r in sums], dtype=np.float64)
            found = np.stack([np.frombuffer(bytes(r["weights"]), dtype=np.float32) for r in sums])
            weights = (seen @ found / seen.sum()).astype(np.float32)
    return weights


def pseudo_likelihood(
    df: DataFrame, id_column: str, text: str, rounds: int = ROUNDS, training: DataFrame | None = None
) -> DataFrame:
    """(id, n_tokens, log_likelihood, mean_log_likelihood) for every document.

    The model is trained on the ``text`` column of ``training``, by default on the same documents. A null text or one
    without words has no tokens, a sum of 0 and a null mean. An empty table gives an empty result.
    """
    vocabulary = learn_vocabulary(df if training is None else training, text)
    kind = df.schema[id_column].dataType.simpleString()
    tokens = materialize(_encoded(df.select(F.col(id_column).alias("id"), F.col(text).alias("text")), vocabulary))
    learned = tokens
    if training is not None:
        learned = materialize(_encoded(training.select(F.lit(0).alias("id"), F.col(text).alias("text")), vocabulary))
    weights = train(learned.select("tokens"), rounds)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, sums = [], []
            for chunk in np.array_split(np.arange(len(batch)), max(1, len(batch) // 64)):
                ids = [np.frombuffer(p, dtype=np.uint16) for p in batch["tokens"].iloc[chunk]]
                sizes += [len(i) for i in ids]
                sums += _sums(weights, ids)
            n = np.array(sizes, dtype=np.int64)
            total = np.array(sums, dtype=np.float64)
            mean = pd.Series(total / np.maximum(n, 1), dtype="Float64").mask(n == 0)
            yield pd.DataFrame(
                {"id": batch["id"].to_numpy(), "n_tokens": n, "log_likelihood": total, "mean_log_likelihood": mean}
            )

    return tokens.mapInPandas(scored, f"id {kind}, n_tokens long, log_likelihood double, mean_log_likelihood double")


def _encoded(rows: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "tokens": [tokenizer.tokenize(t) for t in batch["text"]]})

    return rows.mapInPandas(encoded, f"id {rows.schema['id'].dataType.simpleString()}, tokens binary")


def _sums(weights: np.ndarray, documents: list[np.ndarray], step: int = 1 << 15) -> list[float]:
    """Summed log-probability of each document, computed over steps of the joined words."""
    lengths = np.array([len(d) for d in documents])
    if not lengths.sum():
        return [0.0] * len(documents)
    context, target = np.concatenate([contexts(d) for d in documents]), np.concatenate(documents)
    found = [log_probabilities(weights, context[i : i + step], target[i : i + step]) for i in range(0, len(target), step)]
    running = np.concatenate([[0.0], np.cumsum(np.concatenate(found), dtype=np.float64)])
    ends = np.cumsum(lengths)
    return (running[ends] - running[ends - lengths]).tolist()
