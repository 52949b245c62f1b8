"""Sorted sets, as used for leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall

from tallyhouse.keyvalue.commands import (
    explode_argument_pairs,
    filter_after_last_delete,
)
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.slicing import desc
from tallyhouse.operators.windows import first_per_group, row_number, with_windows

_SCORE_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def board_scores(log: DataFrame) -> DataFrame:
    """Return the latest ``score`` and its raw ``score_text`` per ``cache_key`` and ``member``.

    A ZADD with any malformed score is ignored entirely.
    """
    scores = F.filter("args", lambda _, index: index % 2 == 0)
    valid = filter_after_last_delete(log, "ZADD").filter(
        forall(scores, lambda text: text.rlike(_SCORE_PATTERN))
    )
    pairs = explode_argument_pairs(valid, "score_text", "member")
    return first_per_group(
        pairs, ["cache_key", "member"], [desc("seq"), desc("pair_no")]
    ).select(
        "cache_key",
        "member",
        col("score_text").try_cast("double").alias("score"),
        "score_text",
    )


def with_leaderboard_ranks(scores: DataFrame) -> DataFrame:
    """Add zero-based ``rank`` (ascending by score, then member) and ``reverse_rank`` per key."""
    member_counts = scores.groupBy("cache_key").count()
    ranked = with_windows(
        scores, ["cache_key"], ["score", "member"], number=row_number()
    )
    return salted_join(
        ranked, member_counts, ["cache_key"], spread_by="member", keys_like=scores
    ).select(
        *scores.columns,
        (col("number") - 1).alias("rank"),
        (col("count") - col("number")).alias("reverse_rank"),
    )
