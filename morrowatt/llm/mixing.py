"""Mix sources to target weights by upsampling or downsampling whole documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.frames import (
    join_lookup,
    add_row_numbers,
    temp_column_name,
    store,
    uniform,
    word_count,
)
from morrowatt.workspace import release


def source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return a stored ``(source, source_size)`` DataFrame with the word count, or the sum of ``size``, per source.

    Null is treated as its own source.
    """
    total_size = F.coalesce(F.sum(word_count() if size is None else size), F.lit(0))
    return store(docs.groupBy("source").agg(total_size.alias("source_size")))


def cycle_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    order = F.col("source").asc_nulls_last()
    partitioned = store(
        sizes.repartitionByRange(order).withColumn("range", F.spark_partition_id())
    )
    ranked = add_row_numbers(partitioned, "rank", [], F.col("range"), [order])
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("rank") % len(weights)).cast("int"),
    )
    return ranked.select(*sizes.columns, weight.alias("weight"))


def repetition_rates(
    sources: DataFrame, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add ``target`` and ``rate``, given one row per ``source`` with its ``source_size`` and ``weight``.

    ``budget`` times the total size is allocated by weight. Each target is capped at ``max_rate`` times the source
    size, and the excess is redistributed until no source exceeds its cap. A source with zero size or without a
    positive weight gets a target of zero. The rate is the target divided by the size.
    """
    sources = store(
        sources.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    size = F.col("source_size")
    weight = F.col("weight")
    total_budget = budget * (sources.agg(F.sum(size)).first()[0] or 0)
    # The allocation per unit of weight only grows as more sources are capped. Each iteration aggregates three values.
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_rate * size <= size_per_weight * weight
        aggs = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, capped_size, uncapped_weight = sources.agg(*aggs).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight, (total_budget - max_rate * capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped
    target = F.least(max_rate * size, size_per_weight * weight)
    rate = F.when(
        size > 0, F.least(size_per_weight * weight / size, F.lit(float(max_rate)))
    ).otherwise(0.0)
    rates = store(sources.withColumns({"target": target, "rate": rate}))
    release(sources)
    return rates


def repeat_documents(
    docs: DataFrame, rates: DataFrame, seed: int = 0, copy_column: str | None = None
) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability equal to the rate's fractional part.

    Sampling uses a hash of ``seed``, id and text, so it is deterministic across reruns, task retries and duplicate
    rows. Null ids and null or empty texts are sampled like any others. Sources missing from ``rates`` are dropped.
    All columns pass through unchanged. If given, ``copy_column`` holds the zero-based index of each copy.

    Spark broadcasts the rates if they are small enough. Otherwise it shuffles and splits skewed sources automatically.
    """
    rate_col = temp_column_name("rate")
    index_col = temp_column_name("copy")
    with_rates = join_lookup(
        docs,
        rates.select("source", F.col("rate").alias(rate_col)),
        {"source": F.col("source")},
        "inner",
    )
    min_copies = F.floor(rate_col)
    n_copies = min_copies + (
        uniform(F.lit(seed), F.col("doc_id"), F.col("text"))
        < F.col(rate_col) - min_copies
    ).cast("int")
    repeated = with_rates.where(n_copies > 0).withColumn(
        index_col, F.explode(F.sequence(F.lit(0), n_copies - 1))
    )
    return (
        repeated.withColumn(copy_column, F.col(index_col)) if copy_column else repeated
    ).drop(rate_col, index_col)
