"""Filter a command log and extract command arguments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    get,
    lit,
    sequence,
    shiftright,
    size,
    upper,
    when,
)

from tallyhouse.operators.joins import salted_join
from tallyhouse.plans.lineage import materialize

DELETE_COMMANDS = ("DEL", "UNLINK")


def filter_commands(log: DataFrame, *names: str) -> DataFrame:
    """Uppercase ``cmd`` and keep the commands in ``names``, which must be uppercase."""
    return log.withColumn("cmd", upper("cmd")).filter(col("cmd").isin(*names))


def filter_after_last_reset(commands: DataFrame, resets: DataFrame) -> DataFrame:
    """Drop the ``commands`` that precede the last of ``resets`` for the same key."""
    last_resets = resets.groupBy("cache_key").agg(F.max("seq").alias("_reset_seq"))
    is_current = col("_reset_seq").isNull() | (col("seq") >= col("_reset_seq"))
    joined = salted_join(commands, last_resets, ["cache_key"], "left", spread_by="seq")
    return joined.filter(is_current).select(commands.columns)


def filter_after_last_delete(log: DataFrame, *names: str) -> DataFrame:
    """Return the commands in ``names``, excluding those before their key's last delete."""
    return filter_after_last_reset(
        filter_commands(log, *names), filter_commands(log, *DELETE_COMMANDS)
    )


def split_by_replay_need(
    commands: DataFrame, is_relevant: Column, can_skip_replay: Column
) -> tuple[DataFrame, DataFrame]:
    """Split commands by key into those that can skip sequential replay and those that need it.

    Both conditions are aggregates over a key's commands. Keys that do not satisfy
    ``is_relevant`` are excluded from both results.
    """
    key_flags = commands.groupBy("cache_key").agg(
        when(is_relevant, can_skip_replay).alias("_is_plain")
    )
    flagged = materialize(
        salted_join(commands, key_flags.dropna(), ["cache_key"], spread_by="seq")
    )
    fast_path_df = flagged.filter("_is_plain")
    replay_df = flagged.filter("NOT _is_plain")
    return fast_path_df.drop("_is_plain"), replay_df.drop("_is_plain")


def explode_argument_pairs(
    commands: DataFrame, first_column: str, second_column: str
) -> DataFrame:
    """Explode ``args`` into one row per pair; ``seq`` and ``pair_no`` define their order.

    Commands with an odd argument count or a null argument produce no rows.
    """
    arg_count = size("args")
    is_paired = (
        (arg_count > 0)
        & (arg_count % 2 == 0)
        & (size(array_compact("args")) == arg_count)
    )
    return (
        commands.filter(is_paired)
        .withColumn("pair_no", explode(sequence(lit(0), shiftright(arg_count, 1) - 1)))
        .select(
            "cache_key",
            "seq",
            "pair_no",
            get("args", 2 * col("pair_no")).alias(first_column),
            get("args", 2 * col("pair_no") + 1).alias(second_column),
        )
    )


def get_argument(index: int, of: int) -> Column:
    """Return the argument at ``index``, or null unless the command has exactly ``of`` arguments."""
    return when(size("args") == of, get("args", index))
