"""Headed CSV and Parquet folders: typed reads and writes that never expose partial output.

Reads declare their schema and check the header against it, so a missing or
misnamed column fails the read instead of shifting values. A write goes to a fresh
staging folder beside the target and takes its place once Spark has committed every
file; the earlier folder is kept next to it. Sets of reports that must change together
are published through ``releases``. The library deletes nothing but its own staging
folders. Text is written verbatim: surrounding blanks are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.tables import MissingColumnsError

# A null marker that never occurs in text: unquoted blank fields are null, while a
# quoted empty field ("") stays an empty string.
_NO_NULL_TEXT = "\u0001"


# Inner quotes are doubled, and quoted text may hold line breaks.
_QUOTING = {"escape": '"', "multiLine": True}


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType, line_order: str | None = None) -> DataFrame:
    """Read headed CSV files, finding the declared columns by header name, in any order.

    An unquoted empty field is null. A missing column or a malformed value fails the read. ``line_order`` names an
    added column that sorts rows as they stand: by file name, then by line.
    """
    reader = spark.read.option("header", True).options(**_QUOTING)
    declared = {field.name: field for field in schema.fields}
    header = reader.csv(path).columns
    missing = [name for name in declared if name not in header]
    if missing:
        raise MissingColumnsError(f"{path} lacks required columns: {', '.join(missing)}")
    rows = (
        reader.schema(T.StructType([declared.get(name, T.StructField(name, T.StringType())) for name in header]))
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", _NO_NULL_TEXT)
        .csv(path)
    )
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
    return rows.select(*declared, *([place.alias(line_order)] if line_order else []))


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds a path, and the path as Hadoop's own."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def publish_folder(spark: SparkSession, staged: str, target: str) -> None:
    """Move a fully written staging folder to a target path that does not exist yet."""
    fs, target_path = file_system(spark, target)
    _, staged_path = file_system(spark, staged)
    parent = target_path.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    # Some stores would move the folder into an existing target and report success.
    if fs.exists(target_path) or not fs.rename(staged_path, target_path):
        raise OSError(f"could not move {staged} to {target}")


def staging_path(target: str) -> str:
    base = target.rstrip("/")
    head, _, name = base.rpartition("/")
    return f"{head}/_staging-{name}-{uuid.uuid4().hex[:12]}"


def _drop_own_staging(spark: SparkSession, staged: str) -> None:
    fs, hpath = file_system(spark, staged)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_folder(df: DataFrame, path: str, fmt: str, options: dict | None = None) -> None:
    """Write ``df`` as a folder at ``path`` so that readers never see a partial result.

    The rows are written beside the target first. Only a complete folder takes its place; the earlier one is then
    kept next to it under a ``_replaced-`` name, for its owner to remove. A failed write changes nothing.
    """
    spark = df.sparkSession
    staged = staging_path(path)
    try:
        df.write.mode("error").options(**(options or {})).format(fmt).save(staged)
    except Exception:
        _drop_own_staging(spark, staged)
        raise
    earlier = staging_path(path).replace("/_staging-", "/_replaced-") if path_exists(spark, path) else None
    if earlier:
        publish_folder(spark, path, earlier)
    try:
        publish_folder(spark, staged, path)
    except Exception:
        if earlier:
            publish_folder(spark, earlier, path)
        raise


def write_headed_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV folder (no index column), replacing earlier content.

    ``single_file`` coalesces to one part file; use it only for reports of bounded size.
    """
    out = df.coalesce(1) if single_file else df
    write_folder(
        out,
        path,
        "csv",
        {
            "header": True,
            "dateFormat": "yyyy-MM-dd",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "escape": _QUOTING["escape"],
        },
    )


def write_parquet_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table folder, replacing earlier content."""
    write_folder(df, path, "parquet")


def write_and_read_back(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write a headed CSV folder and return its rows, read back with the same schema."""
    write_headed_csv(df, path, single_file)
    return (
        df.sparkSession.read.schema(df.schema)
        .option("header", True)
        .options(**_QUOTING)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", _NO_NULL_TEXT)
        .csv(path)
    )
