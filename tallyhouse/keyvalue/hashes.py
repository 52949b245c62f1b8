"""Hash keys: compute final field values from HSET and HINCRBY commands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from tallyhouse.functions.numbers import parse_integer, widen_to_decimal
from tallyhouse.keyvalue.commands import (
    get_argument,
    explode_argument_pairs,
    filter_after_last_delete,
)
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.slicing import desc
from tallyhouse.operators.windows import first_per_group, running_sum, with_windows
from tallyhouse.plans.lineage import materialize

_FIELD_KEY = ["cache_key", "field"]
_OVERFLOW_THRESHOLD = 10**18


def hash_fields(log: DataFrame) -> DataFrame:
    """Return the final ``value`` for each ``cache_key`` and ``field``.

    The value is the latest HSET plus any later HINCRBY increments. Increments apply only to
    integers of up to 18 digits, and a missing field is treated as 0.
    """
    commands = materialize(
        filter_after_last_delete(log, "HSET", "HINCRBY").select(
            "cache_key", "seq", "cmd", "args"
        )
    )
    hset_pairs = explode_argument_pairs(
        commands.filter(col("cmd") == "HSET"), "field", "value"
    )
    latest_hsets = first_per_group(
        hset_pairs, _FIELD_KEY, [desc("seq"), desc("pair_no")]
    ).select(*_FIELD_KEY, "value", col("seq").alias("assigned_seq"))
    increments = commands.filter(col("cmd") == "HINCRBY").select(
        "cache_key",
        "seq",
        get_argument(0, of=2).alias("field"),
        widen_to_decimal(parse_integer(get_argument(1, of=2))).alias("step"),
    )
    valid_increments = (
        salted_join(
            increments.dropna(), latest_hsets, _FIELD_KEY, "left", spread_by="seq"
        )
        .filter(col("assigned_seq").isNull() | (col("seq") > col("assigned_seq")))
        .withColumn("start", parse_integer(coalesce("value", lit("0"))))
        .dropna(subset=["start"])
    )
    return latest_hsets.join(
        _compute_field_totals(valid_increments), _FIELD_KEY, "full"
    ).select(*_FIELD_KEY, coalesce(col("total").cast("string"), "value").alias("value"))


def _compute_field_totals(increments: DataFrame) -> DataFrame:
    """Sum each field's increments into ``total``, stopping at the first value over 18 digits."""
    start = col("start")
    totals = materialize(
        increments.groupBy(*_FIELD_KEY, "start").agg(
            (start + F.sum("step")).alias("total"),
            (F.abs(start) + F.sum(F.abs("step")) >= _OVERFLOW_THRESHOLD).alias(
                "may_outgrow"
            ),
        )
    )
    overflow_candidates = totals.filter("may_outgrow")
    if overflow_candidates.isEmpty():
        return totals

    candidate_increments = materialize(
        lookup_join(increments, overflow_candidates, _FIELD_KEY, "left_semi")
    )
    running_sums = with_windows(
        candidate_increments, _FIELD_KEY, ["seq"], so_far=running_sum(col("step"))
    )
    running_values = running_sums.select(
        *_FIELD_KEY, "seq", (start + col("so_far")).alias("stuck_at")
    )
    overflowed = running_values.filter(F.abs("stuck_at") >= _OVERFLOW_THRESHOLD)
    return totals.join(
        first_per_group(overflowed, _FIELD_KEY, ["seq"]), _FIELD_KEY, "left"
    ).withColumn("total", coalesce("stuck_at", "total"))


def collect_field_maps(fields: DataFrame) -> DataFrame:
    """Return one row per hash, with a field-to-value map ``fields`` and a ``field_count``.

    Use this as a lookup view rather than persisting it: a filter on ``cache_key`` is pushed down
    to the scan of the long-format table, so only the requested hashes are aggregated.
    """
    entries = sort_array(collect_list(struct("field", "value")))
    return fields.groupBy("cache_key").agg(
        map_from_entries(entries).alias("fields"), count("*").alias("field_count")
    )
