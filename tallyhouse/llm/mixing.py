"""Mix sources to target weights using whole documents, by solving a subset sum for each budget.

Each source is repeated in full as many times as its target allows. The remaining budget is fitted
on the source's histogram of document lengths, never on individual documents: proportional
allocation across lengths covers most of it, and a bounded knapsack fills the remainder. A seeded
ordering then determines which documents of each length are selected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    lit,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import WORD_PATTERN, count_matches, null_to_empty
from tallyhouse.llm.tables import content_hash, salt_hot_doc_ids
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.slicing import slice_groups
from tallyhouse.operators.windows import with_sliced_windows, row_number
from tallyhouse.sources.parquet import set_aside

#: Approximate number of tokens per budget left to the knapsack; it solves smaller budgets in full.
KNAPSACK_TOKENS = 65_536

_MIN_SLICE_ROWS = 200


def compute_document_sizes(docs_df: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize ``doc_id``, ``source``, ``size`` and ``content_hash`` for every row.

    ``size`` defaults to the word count. Null and negative sizes are treated as 0.
    """
    size = count_matches(null_to_empty("text"), WORD_PATTERN) if size is None else size
    size = greatest(size.cast("long"), lit(0)).alias("size")
    return set_aside(docs_df.select("doc_id", "source", size, content_hash(docs_df)))


def plan_mix(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` to each row of ``sizes_df``.

    ``sizes_df`` comes from ``compute_document_sizes``, and ``tables.take_copies`` turns the plan
    into documents. The total size of each source's copies equals its rounded target, or the nearest
    sum the knapsack can reach. The plan depends on the rows and the seed, not on partitioning.

    A null source is treated as a regular source. Duplicate rows and rows with a null id count as
    separate documents. Documents of size 0 are included only in full passes over their source.
    Empty input produces an empty plan, and other input columns are ignored.
    """
    # JSON-encode the source to get a non-null join and sort key.
    source_key = to_json(array("source")).alias("key")
    histogram_df = sizes_df.groupBy("source", "size").count()
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets_df = compute_source_targets(
        totals_df, weights_df, budget_share, max_repeats
    )

    def compute_quotas(histogram: pa.Table) -> pa.Table:
        return _fit_source_lengths(histogram.sort_by("size"), seed)

    quotas_df = set_aside(
        lookup_join(histogram_df, targets_df, ["source"])
        .select(source_key, "size", "count", "source_size", "target")
        .groupBy("key")
        .applyInArrow(
            compute_quotas,
            "key string, size long, source_size long, target double, passes long, extra long",
        )
    )
    salted_df = salt_hot_doc_ids(
        sizes_df.select("doc_id", "source", "size", "content_hash")
    )
    id_columns = ["doc_id", "content_hash", "copy"]
    hashed_df = salted_df.select(
        "*", source_key, xxhash64(lit(seed), *id_columns).alias("draw")
    )
    slices = slice_groups(
        hashed_df, ["key", "size"], ["draw", *id_columns], _MIN_SLICE_ROWS
    )
    ranked_df = with_sliced_windows(slices, place=row_number())
    plan_df = salted_join(
        ranked_df, quotas_df, ["key", "size"], spread_by="place", keys_like=hashed_df
    )
    copies = col("passes") + (col("place") <= col("extra")).cast("long")
    return plan_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "content_hash",
    )


def compute_source_targets(
    totals_df: DataFrame, weights_df: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` to ``totals_df(source, source_size)``.

    The budget is ``budget_share`` of the total size, allocated by ``weights_df(source, weight)``.
    Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed
    until no target exceeds its cap. Sources without a positive weight get a target of 0. Multiple
    weights for the same source are summed.
    """
    summed_weights_df = weights_df.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = set_aside(lookup_join(totals_df, summed_weights_df, ["source"]))
    weight = greatest("weight", lit(0.0))
    cap = max_repeats * col("source_size")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget, uncapped_weight = sources_df.agg(
            budget_share * F.sum("source_size")
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= scale:
            target = least(weight * scale, cap.cast("double"))
            return sources_df.select("source", "source_size", target.alias("target"))
        scale = remaining_budget / uncapped_weight


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each size to select so their total is closest to ``budget``."""
    fraction = max(budget - KNAPSACK_TOKENS, 0) / max(int(sizes @ counts), 1)
    allocated, carry = np.zeros_like(counts), 0.0
    # Allocate the longest documents first so that shorter ones absorb the rounding remainder.
    for i in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        carry += fraction * counts[i] * sizes[i]
        allocated[i] = min(counts[i], carry // sizes[i])
        carry -= allocated[i] * sizes[i]
    return allocated + _bounded_knapsack(
        sizes, counts - allocated, budget - int(sizes @ allocated), seed
    )


def _bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts whose total size is closest to ``budget``; ties go to the smaller total.

    Each count is split into bundles of 1, 2, 4, ... documents. The dynamic programming table
    records the bundle that first reached each sum, which is enough to backtrack the solution.
    """
    max_sum = min(2 * budget, budget + int(sizes.max(initial=0)))
    bundles = [
        (i, num_docs)
        for i in np.random.default_rng(seed).permutation(len(sizes))
        for num_docs in _bundle_sizes(int(counts[i]))
        if 0 < num_docs * sizes[i] <= max_sum
    ]
    reachable = np.arange(max_sum + 1) == 0
    backpointers = np.zeros(max_sum + 1, np.int32)
    for bundle_index, (i, num_docs) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = num_docs * sizes[i]
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros_like(counts)
    while remaining:
        i, num_docs = bundles[backpointers[remaining]]
        selected_counts[i] += num_docs
        remaining -= num_docs * sizes[i]
    return selected_counts


def _bundle_sizes(count: int) -> list[int]:
    """Split ``count`` into powers of two and a remainder, whose subset sums cover 0..``count``."""
    powers = [1 << bit for bit in range((count + 1).bit_length() - 1)]
    return [*powers, count - sum(powers)]


def _fit_source_lengths(histogram: pa.Table, seed: int) -> pa.Table:
    """Compute one source's full ``passes`` and the number of ``extra`` documents per length.

    The histogram is small: a source has at most about ``sqrt(2 * source_size)`` distinct lengths.
    """
    source_size = histogram["source_size"][0].as_py()
    target = histogram["target"][0].as_py()
    passes, budget = divmod(round(target), max(source_size, 1))
    extra = fit_budget(
        histogram["size"].to_numpy(), histogram["count"].to_numpy(), budget, seed
    )
    return (
        histogram.drop_columns("count")
        .append_column("passes", pa.array(np.full(len(extra), passes)))
        .append_column("extra", pa.array(extra))
    )
