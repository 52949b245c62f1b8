"""Compact a command log into the fewest commands that rebuild the same state."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyhouse.functions.dates import SECOND_US
from tallyhouse.functions.numbers import floor_div, widen_to_decimal
from tallyhouse.keyvalue.boards import board_scores
from tallyhouse.keyvalue.hashes import hash_fields
from tallyhouse.keyvalue.lists import list_elements
from tallyhouse.keyvalue.sets import set_members
from tallyhouse.keyvalue.strings import get_live_strings
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.windows import row_number, with_windows
from tallyhouse.plans.lineage import materialize

CHUNK_ELEMENTS = 10_000
#: The SET option that specifies the expiry time in Unix epoch milliseconds.
ABSOLUTE_EXPIRY_OPTION = "PXAT"

_COMMAND_KEY = ["cache_key", "cmd"]


def rewrite_log(
    log: DataFrame, as_of: datetime, chunk_size: int = CHUNK_ELEMENTS
) -> DataFrame:
    """Return the commands, numbered by ``seq``, that rebuild the state of ``log`` at ``as_of``.

    Each key gets exactly one command per data type it holds. To limit row size, a command's
    ``arg_count`` arguments are split into rows of up to ``chunk_size`` elements, with a
    zero-based index in ``chunk``.
    """
    chunk_dfs = [
        _build_string_commands(log, as_of),
        _build_collection_chunks(log, chunk_size),
    ]
    chunks = materialize(union_all(chunk_dfs))
    commands = materialize(
        chunks.groupBy(_COMMAND_KEY).agg(F.sum(size("args")).alias("arg_count"))
    )
    numbered = with_windows(commands, [], _COMMAND_KEY, seq=row_number())
    return lookup_join(chunks, numbered, _COMMAND_KEY).select(
        "seq", "chunk", "cmd", "cache_key", "arg_count", "args"
    )


def to_replayable_log(commands: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add ``ts`` to unchunked commands from rewritten files so they can be replayed as a log.

    A SET with an absolute expiry becomes a SET with ``EX 1`` issued one second before it expires.
    """
    has_deadline = (col("cmd") == "SET") & (get("args", 1) == ABSOLUTE_EXPIRY_OPTION)
    deadline_us = (get("args", 2).try_cast("decimal(22,3)") * 1000).try_cast("bigint")
    issued_at = when(has_deadline, timestamp_micros(deadline_us - SECOND_US))
    args = when(has_deadline, array(get("args", 0), lit("EX"), lit("1")))
    return commands.withColumns(
        {"ts": issued_at.otherwise(loaded_at), "args": args.otherwise(col("args"))}
    )


def _build_string_commands(log: DataFrame, as_of: datetime) -> DataFrame:
    """Build one SET per live string key, omitting decimals from whole-millisecond deadlines."""
    deadline_ms = (
        (widen_to_decimal(unix_micros("expires_at")) / 1000)
        .cast("decimal(22,3)")
        .cast("string")
    )
    expiry_args = array(
        lit(ABSOLUTE_EXPIRY_OPTION), regexp_replace(deadline_ms, r"\.000$", "")
    )
    args = concat(
        array("value"), when(deadline_ms.isNull(), array()).otherwise(expiry_args)
    )
    return get_live_strings(log, as_of).select(
        "cache_key", lit("SET").alias("cmd"), lit(0).alias("chunk"), args.alias("args")
    )


def _build_collection_chunks(log: DataFrame, chunk_size: int) -> DataFrame:
    def with_command(df: DataFrame, cmd: str, *args: Column | str) -> DataFrame:
        return df.withColumns({"cmd": lit(cmd), "args": array(*args)})

    elements = union_all(
        [
            with_command(hash_fields(log), "HSET", "field", "value"),
            with_command(set_members(log), "SADD", "member"),
            with_command(board_scores(log), "ZADD", "score_text", "member"),
            with_command(list_elements(log), "RPUSH", "value"),
        ]
    ).select("cache_key", "cmd", "pos", "args")
    numbered = with_windows(
        materialize(elements), _COMMAND_KEY, ["pos", "args"], number=row_number()
    )
    sorted_elements = sort_array(collect_list(struct("number", "args")))
    chunk = floor_div(col("number") - 1, chunk_size).alias("chunk")
    return numbered.groupBy(*_COMMAND_KEY, chunk).agg(
        flatten(sorted_elements["args"]).alias("args")
    )
