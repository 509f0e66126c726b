"""The inputs themselves: a profile of every column, and one trusted row per customer."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.functions.dates import utc_date
from orderlens.operators.joins import broadcast_if_small
from orderlens.operators.ranking import exact_quantiles
from orderlens.session import materialize
from orderlens.sources.csv_files import write_parquet_table

_FIGURES = {
    "minimum": "double",
    "maximum": "double",
    "mean": "double",
    "median": "double",
    "earliest": "date",
    "latest": "date",
    "top_value": "string",
    "top_count": "bigint",
}


def _column_profile(table: DataFrame, table_name: str, field: T.StructField) -> DataFrame:
    """One row of figures, from the column's distinct values and how many rows hold each."""
    values = table.groupBy(F.col(field.name).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    v, n = F.col("v"), F.col("n")
    figures: dict[str, Column] = {}
    if isinstance(field.dataType, (T.IntegralType, T.DecimalType)):
        # The median is found from the counted values too, so the table is read and shuffled once.
        values = materialize(values)
        total = F.sum(v.cast("decimal(28,4)") * n).cast("double")
        figures = {
            "minimum": F.min(v).cast("double"),
            "maximum": F.max(v).cast("double"),
            "mean": total / F.sum(F.when(v.isNotNull(), n)),
        }
    elif isinstance(field.dataType, (T.DateType, T.TimestampType)):
        day = utc_date(v) if isinstance(field.dataType, T.TimestampType) else v
        figures = {"earliest": F.min(day), "latest": F.max(day)}
    else:
        top = F.min(F.when(v.isNotNull(), F.struct((-n).alias("n"), v)))
        figures = {"top_value": top["v"], "top_count": -top["n"]}
    profile = values.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).alias("nulls"),
        F.count(v).alias("distinct_values"),
        *[figure.alias(name) for name, figure in figures.items()],
    )
    if "mean" in figures:
        middle = exact_quantiles(values, "v", [0.5], weight="n")
        profile = profile.join(F.broadcast(middle.select(F.col("edge").alias("median"))), how="left")
    return profile.select(
        F.lit(table_name).alias("table_name"),
        F.lit(field.name).alias("column_name"),
        "rows",
        "nulls",
        "distinct_values",
        *[(F.col(c) if c in profile.columns else F.lit(None)).cast(t).alias(c) for c, t in _FIGURES.items()],
    )


def input_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Fill, distinct values, range, mean, median and commonest text of every column of the named tables.

    Each column is read on its own, which costs one pass over a columnar file in all.
    """
    profiles = [_column_profile(df, name, field) for name, df in tables.items() for field in df.schema.fields]
    return reduce(DataFrame.unionByName, profiles)


# Spellings that other cases of the same word take.
COUNTRIES = ["USA", "Canada", "UK", "Germany", "India"]
SEGMENT_LABELS = ["New", "Returning", "Loyal"]
MASTER_COLUMNS = ["customer_name", "segment_label", "country", "signup_date"]


def _spelled(column: str, known: list[str]) -> Column:
    text = F.trim(column)
    return reduce(lambda other, word: F.when(F.lower(text) == word.lower(), F.lit(word)).otherwise(other), known, text)


def customer_master(customers: DataFrame) -> DataFrame:
    """One row per customer: each attribute its rows agree on, null where they hold several values.

    ``conflicts`` counts the attributes with several values. Nulls agree with everything.
    """
    tidy = customers.select(
        "customer_id",
        F.trim("customer_name").alias("customer_name"),
        _spelled("segment_label", SEGMENT_LABELS).alias("segment_label"),
        _spelled("country", COUNTRIES).alias("country"),
        "signup_date",
    )
    spans = tidy.groupBy("customer_id").agg(
        *[F.min(c).alias(f"_low_{c}") for c in MASTER_COLUMNS], *[F.max(c).alias(f"_high_{c}") for c in MASTER_COLUMNS]
    )
    agreed = {c: F.col(f"_low_{c}") == F.col(f"_high_{c}") for c in MASTER_COLUMNS}
    conflicts = sum((F.when(~same, 1).otherwise(0) for same in agreed.values()), F.lit(0))
    return spans.select(
        "customer_id",
        *[F.when(same, F.col(f"_low_{c}")).alias(c) for c, same in agreed.items()],
        conflicts.cast("int").alias("conflicts"),
    )


def write_customer_master(customers: DataFrame, out_dir: str) -> DataFrame:
    """Write the master table, and beside it the input rows of customers with conflicts for review."""
    spark, target = customers.sparkSession, os.path.join(out_dir, "customer_master")
    write_parquet_table(customer_master(customers), target)
    master = spark.read.parquet(target)
    disputed = master.where("conflicts > 0").select("customer_id")
    review = customers.join(broadcast_if_small(disputed), "customer_id", "left_semi")
    write_parquet_table(review, os.path.join(out_dir, "customer_review"))
    return master


# The same results in SQL (DuckDB over the raw tables).


def _spelled_sql(column: str, known: list[str]) -> str:
    cases = " ".join(f"WHEN lower(trim({column}, ' ')) = '{w.lower()}' THEN '{w}'" for w in known)
    return f"CASE {cases} ELSE trim({column}, ' ') END AS {column}"


CUSTOMER_MASTER_SQL = f"""
WITH tidy AS (
    SELECT customer_id, trim(customer_name, ' ') AS customer_name, {_spelled_sql('segment_label', SEGMENT_LABELS)},
           {_spelled_sql('country', COUNTRIES)}, signup_date
    FROM shop_customers
)
SELECT customer_id, {', '.join(f'CASE WHEN count(DISTINCT {c}) = 1 THEN max({c}) END AS {c}' for c in MASTER_COLUMNS)},
       CAST({' + '.join(f'(count(DISTINCT {c}) > 1)::INT' for c in MASTER_COLUMNS)} AS INT) AS conflicts
FROM tidy GROUP BY customer_id"""


def _profile_sql(table: str, field: T.StructField) -> str:
    c, kind = field.name, field.dataType
    number, day, text = ["NULL"] * 4, ["NULL"] * 2, ["NULL"] * 2
    if isinstance(kind, (T.IntegralType, T.DecimalType)):
        exact = f"CAST({c} AS DECIMAL(28,4))"
        number = [f"min({c})", f"max({c})", f"CAST(sum({exact}) AS DOUBLE) / count({c})", f"median(CAST({c} AS DOUBLE))"]
    elif isinstance(kind, (T.DateType, T.TimestampType)):
        day = [f"CAST(min({c}) AS DATE)", f"CAST(max({c}) AS DATE)"]
    else:
        top = f"FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1"
        text = [f"(SELECT {c} {top})", f"(SELECT count(*) {top})"]
    figures = [f"CAST({f} AS {t})" for f, t in zip(number + day + text, ["DOUBLE"] * 4 + ["DATE"] * 2 + ["VARCHAR", "BIGINT"])]
    return (
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*), count(*) - count({c}), "
        f"count(DISTINCT {c}), {', '.join(figures)} FROM {table}"
    )


INPUT_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(table, field)
    for table in ("order_rows", "shop_customers", "shop_products")
    for field in schemas.TABLE_SCHEMAS[table].fields
)
