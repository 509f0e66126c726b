"""Ranked full-text search with a length-stratified index.

A document's score falls with its length through a whole-number normaliser m. Documents of equal m form a stratum, in
which a term's impact depends on its number of occurrences alone and is computed once for each. The largest impacts of a
stratum bound what any of its documents can score, so strata are visited from the highest bound down and left out for
queries that already have better documents.

Every task indexes and searches its own documents; only its best documents for each query are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize

# The documents are searched once for each block of so many queries.
QUERIES_AT_ONCE = 500
# A task's documents are indexed in segments of so many.
SEGMENT_DOCUMENTS = 1 << 14
# Strata whose bounds, or documents whose scores, are computed at once.
AT_ONCE = 256

# Letters A to Z in lower case; ASCII characters that are neither letters nor digits become blanks.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The runs of ASCII letters, digits and characters beyond ASCII; only A to Z are lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def count_terms(df: DataFrame, doc_id: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts): a document's number of terms, and how often it holds each term of the vocabulary."""

    @F.pandas_udf("n long, terms binary, counts binary")
    def counted(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = terms(text)
            counts = Counter(map(vocabulary.get, words))
            counts.pop(None, None)
            found = np.fromiter(counts, np.int32, len(counts)), np.fromiter(counts.values(), np.int32, len(counts))
            rows.append((len(words), found[0].tobytes(), found[1].tobytes()))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return df.select(F.col(doc_id).alias("id"), counted(F.col(text)).alias("f")).select("id", "f.*")


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.int32), minlength=size)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"term": used, "df": total[used]})

    found = counted.select("terms").mapInPandas(summed, "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    result = np.zeros(size, dtype=np.int64)
    result[found["term"]] = found["df"]
    return result


@dataclass(frozen=True)
class QueryTerms:
    """The terms of some queries, one after another, with their weights. Every query has at least one."""

    query: np.ndarray
    sizes: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def only(self, chosen: np.ndarray) -> QueryTerms:
        held = np.repeat(chosen, self.sizes)
        return QueryTerms(self.query[chosen], self.sizes[chosen], self.term[held], self.weight[held])

    def scores(self, impacts: np.ndarray) -> np.ndarray:
        """The weighted sum of each query's terms (row) from impacts by term (row)."""
        return np.add.reduceat(impacts[self.term] * self.weight[:, None], np.cumsum(self.sizes) - self.sizes, axis=0)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before."""
    return np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)])


class StratifiedIndex:
    """Postings of some documents, ordered by stratum, term and number of occurrences."""

    def __init__(self, normaliser: np.ndarray, held: list[np.ndarray], occurrences: list[np.ndarray], vocabulary: int) -> None:
        document = np.repeat(np.arange(len(held)), [len(h) for h in held])
        term, tf = np.concatenate(held), np.concatenate(occurrences).astype(np.int64)
        self.vocabulary = vocabulary
        self.normalisers, stratum = np.unique(normaliser, return_inverse=True)
        order = np.lexsort((tf, term, stratum[document]))
        self.document, self.term, tf = document[order], term[order], tf[order]
        stratum = stratum[self.document]
        self.starts = np.searchsorted(stratum, np.arange(len(self.normalisers) + 1))
        # One impact for each stratum, term and number of occurrences.
        new = _starts(stratum, self.term, tf)
        impact = 1_000_000_000 * tf[new] // (1000 * tf[new] + 8 * self.normalisers[stratum[new]])
        self.impact = impact[np.cumsum(new) - 1]
        # The last posting of a term within a stratum has its largest impact.
        last = np.roll(_starts(stratum, self.term), -1)
        self.top = stratum[last], self.term[last], self.impact[last]

    def bounds(self, queries: QueryTerms) -> np.ndarray:
        """The most that any document of a stratum (column) can score for a query (row)."""
        parts = []
        for first in range(0, len(self.normalisers), AT_ONCE):
            rows = slice(*np.searchsorted(self.top[0], [first, first + AT_ONCE]))
            impacts = np.zeros((self.vocabulary, min(AT_ONCE, len(self.normalisers) - first)), dtype=np.int64)
            impacts[self.top[1][rows], self.top[0][rows] - first] = self.top[2][rows]
            parts.append(queries.scores(impacts))
        return np.concatenate(parts, axis=1)

    def stratum_scores(self, stratum: int, queries: QueryTerms) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Some documents of the stratum at a time, and their scores for each query (row)."""
        rows = slice(self.starts[stratum], self.starts[stratum + 1])
        documents, at = np.unique(self.document[rows], return_inverse=True)
        for first in range(0, len(documents), AT_ONCE):
            ours = (at >= first) & (at < first + AT_ONCE)
            impacts = np.zeros((self.vocabulary, min(AT_ONCE, len(documents) - first)), dtype=np.int64)
            impacts[self.term[rows][ours], at[ours] - first] = self.impact[rows][ours]
            yield documents[first : first + AT_ONCE], queries.scores(impacts)

    def search(self, queries: QueryTerms, k: int, least: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Each query's k best documents with their scores, and all that tie with the last of them.

        ``least`` holds the k-th best score that each query already has elsewhere, 1 at first, and is raised in place.
        """
        bounds = self.bounds(queries)
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for s in np.argsort(-bounds.max(axis=0), kind="stable"):
            active = bounds[:, s] >= least[queries.query]
            if not active.any():
                continue
            asked = queries.only(active)
            for documents, scores in self.stratum_scores(s, asked):
                for i in np.flatnonzero(scores.max(axis=1) >= least[asked.query]):
                    query, good = int(asked.query[i]), scores[i] >= least[asked.query[i]]
                    ids, best = documents[good], scores[i][good]
                    if query in found:
                        ids, best = np.concatenate([found[query][0], ids]), np.concatenate([found[query][1], best])
                    if len(best) >= k:
                        least[query] = max(least[query], np.partition(best, -k)[-k])
                    kept = best >= least[query]
                    found[query] = ids[kept], best[kept]
        return found


def search(documents: DataFrame, doc_id: str, text: str, queries: DataFrame, query_id: str, query_text: str, k: int = 10) -> DataFrame:
    """(query_id, rank, id, score): the k best documents of every query with a score above 0.

    With N documents that hold a term, L terms in them and a document of n terms, the normaliser is
    m = 10 + 90 * n * N div L. Each of the query's terms adds its weight, floor(1000 * ln((2 N + 2) / (2 df + 1))), times
    10^9 tf div (1000 tf + 8 m). Equal scores rank by id, null ids last. A null text has no terms; a query without terms,
    or an empty table, gives no rows. Queries that repeat an id are each answered.
    """
    spark = documents.sparkSession
    kind = documents.schema[doc_id].dataType.simpleString()
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text"))
    result = None
    for block in batched(asked.toLocalIterator(), QUERIES_AT_ONCE):
        wanted = [sorted(set(terms(q["text"]))) for q in block]
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
        counted = materialize(count_terms(documents, doc_id, text, vocabulary))
        total = counted.where("n > 0").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
        frequencies = document_frequencies(counted, len(vocabulary))
        weight = [math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * int(df) + 1))) for df in frequencies]
        best = _best_documents(counted, kind, wanted, vocabulary, weight, total["documents"], total["terms"], k)
        names = spark.createDataFrame(
            [(i, q["query_id"]) for i, q in enumerate(block)], f"query int, query_id {queries.schema[query_id].dataType.simpleString()}"
        )
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        # One name for each query of the block.
        answers = ranked.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score")
        result = answers if result is None else result.unionByName(answers)
    if result is None:
        return spark.createDataFrame([], f"query_id {queries.schema[query_id].dataType.simpleString()}, rank int, id {kind}, score long")
    return result


def _best_documents(
    counted: DataFrame, kind: str, wanted: list[list[bytes]], vocabulary: dict[bytes, int], weight: list[int], n: int, length: int | None, k: int
) -> DataFrame:
    """(query, id, score) of the best documents of every task."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [[vocabulary[t] for t in held] for held in wanted]
        asked = np.array([i for i, held in enumerate(ids) if held])
        terms_in_row = np.concatenate([held for held in ids if held])
        queries = QueryTerms(asked, np.array([len(ids[i]) for i in asked]), terms_in_row, np.array(weight)[terms_in_row])
        least = np.ones(len(wanted), dtype=np.int64)
        for table in _segments(batches):
            held = [np.frombuffer(t, np.int32) for t in table["terms"].to_pylist()]
            occurrences = [np.frombuffer(c, np.int32) for c in table["counts"].to_pylist()]
            normaliser = 10 + 90 * table["n"].to_numpy() * n // length
            index = StratifiedIndex(normaliser, held, occurrences, len(vocabulary))
            for query, (rows, scores) in index.search(queries, k, least).items():
                found = pa.Table.from_arrays(
                    [pa.array(np.full(len(rows), query, dtype=np.int32)), table["id"].take(pa.array(rows)), pa.array(scores)],
                    ["query", "id", "score"],
                )
                yield from found.combine_chunks().to_batches()

    matching = counted.where(F.length("terms") > 0)
    return matching.mapInArrow(searched, f"query int, id {kind}, score long")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SEGMENT_DOCUMENTS:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)
