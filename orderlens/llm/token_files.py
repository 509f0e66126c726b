"""Token ids as fixed-width bit-packed blocks.

Every id takes the fewest bits that hold the vocabulary's largest id. A block is one row of a
Parquet table: its part (the files' order), its place in the part, the ids and lengths of its
documents, and the packed bits. Spark commits the files, so a lost executor leaves no partial
output, and any store that Spark reaches will do. A block unpacks with numpy alone, and the
offsets lead from a position in the whole stream to its block and bit.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from array import array
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 16
# A Python worker remembers the ids of up to twice as many different words, from task to task.
REMEMBERED = 350_000
# A full stop or comma in front of white space, but not behind a word.
PUNCTUATION_RUN = re.compile(r"[.,]\s(?<=[\W_]..)", re.S)
# Texts with these are not cut: runs of white space, and white space other than spaces and line feeds.
UNCUT = ("  ", " \n", "\n ", "\n\n\n", "\0", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"))


BLOCKS = "part int, block int, doc_ids array<long>, lengths array<int>, n_ids long, width int, bits binary"


def id_width(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as consecutive ``width``-bit numbers, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, n: int, start: int = 0) -> np.ndarray:
    """Ids ``start`` to ``start + n`` of a block; reads only the bytes that hold them."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, dtype=f"<u{width // 8}", count=n, offset=start * width // 8).astype(np.uint32)
    first, last = start * width // 8, ((start + n) * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(packed, dtype=np.uint8)[first:last], bitorder="little")
    skip = start * width - first * 8
    values = bits[skip : skip + n * width].reshape(n, width).astype(np.uint32)
    return (values << np.arange(width, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


class WordwiseEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of each word.

    The tokenizer cuts a text into pieces before it merges bytes: at a space (which goes with the word after
    it), at a line feed, and between a word and the punctuation behind it. No merge crosses pieces, so the ids of a
    text are those of its pieces in a row. Where white space or punctuation runs on, a text is cut less, or not at
    all, because such runs are pieces of their own.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Special tokens inside a text end the text before them.
        self.uncut = (*UNCUT, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values()))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [self.pieces(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        new = []
        for piece in set().union(*pieces):
            if piece in self.known:
                continue
            if piece in self.older:
                self.known[piece] = self.older[piece]
            else:
                new.append(piece)
        for i in range(0, len(new), 50_000):
            some = new[i : i + 50_000]
            for piece, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[piece] = array("I", found.ids).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, ps)), dtype="<u4") for ps in pieces]

    def pieces(self, text: str) -> list[str]:
        if text.endswith("\n\n") or any(mark in text for mark in self.uncut):
            return [text]
        cut = text.replace(" ", "\0 ").replace("\n", "\0\n\0")
        if not PUNCTUATION_RUN.search(text):
            cut = cut.replace(".\0", "\0.\0").replace(",\0", "\0,\0")
        return cut.split("\0")


def _encoder(path: str) -> WordwiseEncoder:
    """The worker's encoder, kept from task to task: a module outlives the functions of a single task."""
    memory = sys.modules.setdefault("_token_encoders", ModuleType("_token_encoders"))
    if path not in vars(memory):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        vars(memory)[path] = WordwiseEncoder(path)
    return vars(memory)[path]


def write_token_blocks(
    df: DataFrame, doc_id: str, text: str, tokenizer_path: str, folder: str, end_id: int = 0, block_ids: int = BLOCK_IDS
) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of ``doc_id``.

    A null text counts as empty and has only its end id. Null document ids come first; equal ones
    are ordered by their texts' hashes. A block ends with the document that fills it, so a long document
    makes a long block. ``tokenizer_path`` must exist on every executor.
    """
    from tokenizers import Tokenizer

    width = id_width(Tokenizer.from_file(tokenizer_path).get_vocab_size())

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, number = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        n = 0

        def block() -> pd.DataFrame:
            lengths = [len(t) for t in tokens]
            packed = pack(np.concatenate(tokens), width)
            row = (part, number, list(ids), lengths, sum(lengths), width, packed)
            return pd.DataFrame([row], columns=["part", "block", "doc_ids", "lengths", "n_ids", "width", "bits"])

        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.iloc[start : start + 256]
                keys = [None if pd.isna(k) else int(k) for k in some["doc_id"]]
                for key, found in zip(keys, encoder.encode([t or "" for t in some["text"]])):
                    ids.append(key)
                    tokens.append(np.concatenate([found, end]))
                    n += len(found) + 1
                    if n >= block_ids:
                        yield block()
                        ids, tokens, n, number = [], [], 0, number + 1
        if ids:
            yield block()

    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInPandas(blocks, BLOCKS).write.parquet(folder)


def read_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks with ``start``: the number of ids before each in the whole stream."""
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_part_start"))
    offsets = blocks.select("part", "block", "n_ids")
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.withColumn("_start", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
    offsets = offsets.join(parts, "part").select("part", "block", (F.col("_start") + F.col("_part_start")).alias("start"))
    return blocks.join(offsets, ["part", "block"])


def document_tokens(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, unpacked from its block.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = unpack(row.bits, row.width, row.n_ids).astype("<u4")
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(row.doc_ids, dtype="Int64") if len(row.doc_ids) else [],
                        "start": row.start + starts,
                        "n_tokens": row.lengths,
                        "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)],
                    }
                )

    return blocks.mapInPandas(unpacked, "doc_id long, start long, n_tokens long, ids_crc32 long")
