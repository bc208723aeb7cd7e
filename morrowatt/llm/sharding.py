"""Assign records to shards with weighted rendezvous hashing, using only built-in Spark SQL functions."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.functions import verbatim
from morrowatt.llm.frames import add_row_numbers, temp_column_name, store, uniform

Shards = int | Mapping[int, float]

CELL_ROWS = 10_000


def rendezvous_shard(
    shards: Shards, keys: Sequence[str] = ("doc_id",), seed: int = 0
) -> Column:
    """Return each record's shard id. ``shards`` is a number of equal shards, or a mapping from shard id to weight.

    Each shard scores ``weight / -ln(u)``, where ``u`` is a hash of the key and the shard id. The highest score is
    selected, with ties going to the higher id, so shards receive records in proportion to their weights. Scores are
    independent, so adding, removing or reweighting a shard only moves records into or out of that shard.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    key_hash = F.xxhash64(F.lit(seed), *(F.col(name).cast("string") for name in keys))

    def score_shard(shard: Column, weight: Column) -> Column:
        return F.struct(
            (weight / -F.log(uniform(key_hash, shard))).alias("bid"),
            shard.alias("shard"),
        )

    scores = F.zip_with(
        F.lit(list(weights)),
        F.lit([float(weight) for weight in weights.values()]),
        score_shard,
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    docs: DataFrame,
    shards: Shards,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
    rows_per_bucket: int = CELL_ROWS,
    spread_copies: bool = False,
) -> DataFrame:
    """Add ``shard``, from :func:`rendezvous_shard`, and ``slot``, a contiguous zero-based row number within the shard.

    Slots are ordered by a hash of the key and text, which gives each shard a deterministic pseudorandom order. Rows
    are numbered in hash-range buckets of about ``rows_per_bucket`` rows, so no task sorts a whole shard or all rows
    of one key.

    Null keys are treated like any other key. Duplicate rows share a shard and get adjacent slots, unless
    ``spread_copies`` salts the hash with each duplicate's index to spread them across training batches. Texts,
    including nulls, and all other columns pass through.
    """
    salt_cols = [temp_column_name("copy")] if spread_copies else []
    rows = _number_duplicates(docs, *salt_cols, rows_per_bucket) if salt_cols else docs
    sharded = rows.withColumn("shard", rendezvous_shard(shards, keys, seed))
    max_shard_rows = (
        sharded.groupBy("shard").count().agg(F.max("count")).first()[0] or 1
    )
    n_buckets = max(
        max_shard_rows // rows_per_bucket,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    sort_key = F.xxhash64(F.lit(seed), *keys, "text", *salt_cols)
    bucket = F.shiftright(sort_key, 64 - n_buckets.bit_length())
    return add_row_numbers(
        sharded, "slot", ["shard"], bucket, [sort_key, *map(F.col, keys)]
    ).drop(*salt_cols)


def _number_duplicates(docs: DataFrame, output_col: str, block_rows: int) -> DataFrame:
    """Add a zero-based index within each group of identical rows.

    Duplicates are collapsed into counts before the shuffle and exploded after it. Large groups are split into
    blocks so that multiple tasks can explode them in parallel.
    """
    count_col = temp_column_name("n_copies")
    start_col = temp_column_name("first")
    counts = store(
        docs.groupBy(*map(verbatim, docs.columns)).agg(F.count("*").alias(count_col))
    )
    blocks = counts.withColumn(
        start_col,
        F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(block_rows))),
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_small = F.col(count_col) <= block_rows
    blocks = blocks.where(is_small).union(
        blocks.where(~is_small).repartition(n_partitions, start_col, "text")
    )
    indices = F.sequence(
        start_col, F.least(F.col(start_col) + block_rows, count_col) - 1
    )
    return blocks.withColumn(output_col, F.explode(indices)).drop(count_col, start_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files by name yields slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
