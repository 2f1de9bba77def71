"""Document keys, and helpers for joining per-document results back to their rows.

A document table has an integer ``doc_id`` and a ``text``. All operators handle edge cases the same way:

- Null text is treated as an empty string.
- Rows with the same ``doc_id`` and ``text`` are one document, and each gets that document's result.
- Rows with the same id but different text are distinct documents, ordered by text hash.
- Null ids sort last.
- Other columns are never read implicitly. An output column overwrites any column of the same name;
  functions that only filter rows or edit text leave all other columns unchanged.
- Empty input produces an empty result with the usual schema.

Per-document results grow with the corpus, so they are never broadcast: they are joined back to
their texts with the same shuffle join regardless of size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.text import quoted
from legwork.operators.rows import top_n_per_key

DOCUMENT_KEY = ("id", "text_hash")
_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> list[Column]:
    """Return the non-null :data:`DOCUMENT_KEY` columns that identify and order documents."""
    key_exprs = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)), F.xxhash64(
        text_or_empty()
    )
    return [expr.alias(name) for expr, name in zip(key_exprs, DOCUMENT_KEY)]


def join_texts(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` from ``docs`` onto a DataFrame with one row per :data:`DOCUMENT_KEY`."""
    texts_df = docs.select(*document_key(), text_or_empty().alias("text"))
    return texts_df.join(keys_df.hint("merge"), list(DOCUMENT_KEY)).dropDuplicates(
        list(DOCUMENT_KEY)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into top-level columns."""
    temp_col = unique_column_name(df, "_record")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = {
        field: F.col(temp_col)[field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_col)


def apply_results(
    docs: DataFrame, results: DataFrame, func: Callable[[DataFrame, Column], DataFrame]
) -> DataFrame:
    """Left-join ``results`` (at most one row per :data:`DOCUMENT_KEY`) onto ``docs`` and apply ``func``.

    ``func`` receives the rows of ``docs`` and a struct column with each row's result, null if unmatched.
    Column names in ``results`` never collide with those in ``docs``.
    """
    (keyed_df, keys), result_col = _with_key(docs), unique_column_name(docs, "_found")
    struct_df = results.select(
        *DOCUMENT_KEY, F.struct(*results.drop(*DOCUMENT_KEY).columns)
    ).toDF(*keys, result_col)
    return func(
        keyed_df.join(struct_df.hint("merge"), keys, "left").drop(*keys),
        F.col(result_col),
    ).drop(result_col)


def select_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``docs`` to the keys in ``keys_df`` and deduplicate, keeping the first row ordered by non-text columns."""
    keyed_df, keys = _with_key(docs)
    rank_col = unique_column_name(docs, "_rank")
    tiebreaker = F.struct(*map(quoted, docs.drop("text").columns)).cast("string")
    matched_df = keyed_df.join(
        keys_df.select(*DOCUMENT_KEY).toDF(*keys).hint("merge"), keys, "left_semi"
    )
    return top_n_per_key(matched_df, keys, [tiebreaker], 1, rank_col).drop(
        *keys, rank_col
    )


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Overwrite ``text`` where ``new_text`` is not null, and update ``n_chars`` if that column exists."""
    temp_col = unique_column_name(docs, "_edited")
    new_values = {"text": F.col(temp_col), "n_chars": F.length(temp_col)}
    updates = {
        column: F.coalesce(value, column)
        for column, value in new_values.items()
        if column in docs.columns
    }
    return docs.withColumn(temp_col, new_text).withColumns(updates).drop(temp_col)


def _with_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the document key columns under non-colliding names, and return the DataFrame and those names."""
    key_names = [unique_column_name(docs, f"_{name}") for name in DOCUMENT_KEY]
    return docs.withColumns(dict(zip(key_names, document_key()))), key_names
