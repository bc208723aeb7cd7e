"""Exact prefix and positional filters for set similarity joins.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). All sets use one global order,
rarest element first. The overlap of two sets is at most the number of elements either has from their first common
element onward, so each position in a set has a ``reach``: the size of the largest set that could still match. At that
element, the smaller set of a similar pair has ``reach >= size``, which makes it an *index entry*. Entries with a
smaller reach are *probe-only*.

Sets that share only boilerplate have only probe-only entries for its elements, so they never form candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.frames import join_group_summary


def prefix_entries(
    sets: DataFrame, threshold: Fraction, *passthrough_cols: str | Column
) -> DataFrame:
    """Return ``(*passthrough_cols, rank, size, reach)`` for each element that can be a similar pair's first in common.

    ``sets`` must have ``size``, ``n_shared`` and the ``prefix`` column from :func:`filter_prefix`. All but the last
    ``n_shared`` elements of a set must be known to be unique to that set.
    """
    entries = sets.select("*", F.posexplode("prefix").alias("place", "rank"))
    scaled_overlap = (F.col("n_shared") - F.col("place")) * (
        threshold.numerator + threshold.denominator
    )
    max_match_size = F.call_function(
        "div", scaled_overlap, F.lit(threshold.numerator)
    ) - F.col("size")
    return entries.select(
        *passthrough_cols, "rank", "size", max_match_size.alias("reach")
    )


def filter_prefix(threshold: Fraction) -> Column:
    """Return the prefix of a set's shared ``ranks``. Any similar set must contain at least one of its elements."""
    min_overlap = F.ceil(F.col("size") * threshold.numerator / threshold.denominator)
    return F.slice("ranks", 1, (F.col("n_shared") - min_overlap + 1).cast("int")).alias(
        "prefix"
    )


def is_index_entry() -> Column:
    return F.col("reach") >= F.col("size")


def filter_candidate_entries(
    entries: DataFrame, id_col: str, *aggregates: Column
) -> DataFrame:
    """Keep the entries that could match an index entry for the same element, and add per-element ``aggregates``.

    Elements whose entries all have the same value in ``id_col`` are dropped.
    """
    index_size = F.when(is_index_entry(), F.col("size"))
    index_reach = F.when(is_index_entry(), F.col("reach"))
    bounds = F.min(index_size).alias("least_size"), F.max(index_reach).alias(
        "most_reach"
    )
    elements = entries.groupBy("rank").agg(
        *bounds, (F.min(id_col) != F.max(id_col)).alias("mixed"), *aggregates
    )
    joined = join_group_summary(
        entries,
        elements.where(F.col("mixed") & F.col("least_size").isNotNull()),
        ["rank"],
    )
    within_bounds = (F.col("least_size") <= F.col("reach")) & (
        F.col("size") <= F.col("most_reach")
    )
    return joined.where(within_bounds).drop("least_size", "most_reach", "mixed")
