"""Shared DataFrame helpers for the corpus operators. They leave the caller's unrelated columns unchanged."""

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.functions import verbatim
from morrowatt.llm.hashing import iter_chunks
from morrowatt.workspace import shuffle_cleanup, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1


def word_count(text_col: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def doc_key_columns() -> dict[str, Column]:
    """Return a two-column key that identifies and orders documents, even with null or duplicate ids."""
    return {
        "doc_order": F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)),
        "text_hash": F.xxhash64("text"),
    }


def select_with_doc_key(docs: DataFrame, *cols: str | Column) -> DataFrame:
    """Select the :func:`doc_key_columns` followed by ``cols``."""
    return docs.select(
        *(column.alias(name) for name, column in doc_key_columns().items()), *cols
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tiebreaker."""
    return F.xxhash64(F.struct(*map(verbatim, df.columns)).cast("string"))


def uniform(*cols: Column) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: str | Column = "text",
) -> Column:
    """Apply ``func`` as an Arrow UDF over small batches of whole texts, treating nulls as empty strings."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk)
                for chunk in iter_chunks(texts.cast(pa.string()).fill_null(""))
            ]
        )

    return F.arrow_udf(compute, return_type)(text_col)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = temp_column_name("record")
    staged = df.withColumn(temp_col, struct_col)
    return staged.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in staged.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: dict[str, Column], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` with null-safe equality. ``keys`` maps its join columns to expressions over ``df``."""
    left_aliases, right_aliases = (
        {name: temp_column_name(name) for name in names}
        for names in (keys, lookup_df.columns)
    )
    # Compute the join keys up front to avoid shuffling text that is only needed to derive them.
    keyed_df = df.withColumns({left_aliases[name]: key for name, key in keys.items()})
    join_conditions = [
        F.col(left_aliases[name]).eqNullSafe(F.col(right_aliases[name]))
        for name in keys
    ]
    joined_df = keyed_df.join(
        lookup_df.toDF(*right_aliases.values()), join_conditions, how
    )
    lookup_cols = {
        name: F.col(right_aliases[name])
        for name in lookup_df.columns
        if name not in keys
    }
    return joined_df.withColumns(lookup_cols).drop(
        *left_aliases.values(), *right_aliases.values()
    )


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary, allowing for heavily skewed keys.

    AQE only optimises a skewed join when both sides are freshly shuffled. Joining on a struct of the keys prevents
    Spark from sharing a partitioning with an upstream or downstream aggregation.
    """
    join_key = temp_column_name("key")
    left, right = (
        side.withColumn(join_key, F.struct(*keys)) for side in (df, summary_df)
    )
    return left.join(right.drop(*keys), join_key, how).drop(join_key)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, clean up its shuffle files, and read it back."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column],
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, ordered by ``bucket`` and then ``order_by``.

    To limit each sort to one bucket, buckets are numbered independently and offset by the preceding buckets' sizes.
    """
    bucket_col = temp_column_name("cell")
    row_number_col = temp_column_name("within")
    offset_col = temp_column_name("before")
    bucketed_df = df.withColumn(bucket_col, bucket)
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(bucket_col))
    offsets_df = (
        bucketed_df.groupBy(*keys, bucket_col)
        .count()
        .select(*keys, bucket_col, (running_count - F.col("count")).alias(offset_col))
    )
    numbered_df = bucketed_df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*keys, bucket_col).orderBy(*order_by))
        - 1,
    )
    key_aliases = [temp_column_name(key) for key in (*keys, bucket_col)]
    join_conditions = [
        F.col(key) == F.col(alias)
        for key, alias in zip((*keys, bucket_col), key_aliases)
    ]
    joined_df = numbered_df.join(
        offsets_df.toDF(*key_aliases, offset_col), join_conditions, "left"
    )
    return joined_df.withColumn(
        output_col, F.col(offset_col) + F.col(row_number_col)
    ).drop(bucket_col, row_number_col, offset_col, *key_aliases)
