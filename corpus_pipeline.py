"""From raw documents to sharded training data, one operator after another.

Each stage takes (spark, docs, folder), works on everything that the stage before kept, and returns a
DataFrame; ``run`` writes it as Parquet and reads it back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontamination, mixing, quality, sharding, simhash
from orderlens.llm.queries import SHARDS, read
from orderlens.operators.joins import broadcast_if_small
from orderlens.session import fresh_work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that are page furniture of their source."""
    return _documents(quality.clean_documents(docs, "doc_id", "source", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, a null id coming last.

    Different texts stay apart even if they share an id or have none.
    """
    path = fresh_work_dir(spark, "numbered")
    # Written once, so that every later read sees the same row numbers.
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = simhash.near_duplicate_groups(numbered, "_row", "text", shingle_words=4, max_distance=4)
    members = groups.withColumnRenamed("id", "_row").join(numbered.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first._row")
    return numbered.join(kept, "_row", "left_semi").select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up 5% or more, each judged by its own text."""
    found = decontamination.contamination(docs, "doc_id", "text", read(spark, folder, "benchmark"), "item_id", "text")
    contaminated = found.where("contaminated").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(broadcast_if_small(contaminated), same, "left_anti").select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or cut each source's documents to its share of the mix."""
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    mixed = mixing.mix_sources(sized, "source", "size", ["doc_id", "size"])
    return _documents(mixing.repeat_taken(mixed, "text", "size"))


def shard_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard and its slot in it."""
    placed = sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS)
    return sharding.number_slots(placed, "shard", ["doc_id", "n_chars"])


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
    ("shards", shard_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each stage's result stays under the checkpoint folder."""
    docs, written = read(spark, folder, "documents"), fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{written}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
