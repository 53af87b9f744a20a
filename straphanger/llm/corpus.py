"""Corpus table schemas, and the id and text handling rules shared by all operators.

A document is a row with an integer ``doc_id`` and a ``text``. Operators ignore other columns unless
documented otherwise, and those columns may have any name.

- A null text is treated as an empty string.
- Rows with a null id are dropped.
- Rows are deduplicated by id, keeping the one whose text sorts last.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    to_json,
    transform,
)

from straphanger.operators.joins import join_lookup
from straphanger.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep, for each id, the row whose content sorts last.

    The content is shuffled only if there are duplicate ids.
    """
    df = df.withColumn(key, col(key).cast("bigint")).filter(col(key).isNotNull())
    id_counts = df.groupBy(key).agg(count("*").alias("copies"))
    if (id_counts.agg(F.max("copies")).first()[0] or 0) <= 1:
        return df
    rank_col = unique_column_name(df, "place")
    tiebreak_cols = [quoted(name) for name in df.columns if name != content_col]
    dedup_window = Window.partitionBy(key).orderBy(
        desc(content_col), to_json(struct(*tiebreak_cols))
    )
    return (
        df.withColumn(rank_col, row_number().over(dedup_window))
        .filter(f"{rank_col} = 1")
        .drop(rank_col)
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string.

    The input must already have unique ids.
    """
    return documents.select("doc_id", coalesce("text", lit("")).alias("text"))


def join_annotations(
    df: DataFrame, annotations_df: DataFrame, how: str = "left", key: str = "doc_id"
) -> DataFrame:
    """Join narrow annotations to wide rows, using a shuffle hash join to avoid sorting ``df``."""
    return df.join(annotations_df.hint("shuffle_hash"), key, how)


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, *on: str, how: str = "inner"
) -> DataFrame:
    """Join skewed data to a lookup table of any size, so that Spark can split the hot keys."""
    return join_lookup(df, lookup_df, on, how, lookup_bytes=sys.maxsize)


def exclude_ids(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_ids``, preserving column order."""
    remaining_df = join_annotations(
        documents, excluded_ids.select("doc_id"), "left_anti"
    )
    return remaining_df.select(*map(quoted, documents.columns))


def total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it per element."""
    return transform(array(value), lambda x: func(x))[0]
