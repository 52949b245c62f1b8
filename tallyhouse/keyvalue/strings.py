"""String keys: values, counters and locks, with conditional writes and expiry."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    get,
    lit,
    nullif,
    size,
    struct,
    timestamp_micros,
    try_add,
    try_multiply,
    unix_micros,
    upper,
    when,
)

from tallyhouse.functions.dates import SECOND_US, micros_between
from tallyhouse.functions.logic import is_true
from tallyhouse.functions.numbers import ceil_div, parse_integer
from tallyhouse.keyvalue.commands import (
    DELETE_COMMANDS,
    filter_after_last_reset,
    get_argument,
    filter_commands,
    split_by_replay_need,
)
from tallyhouse.keyvalue.counters import (
    DEFAULT_CAP,
    COUNTER_COMMANDS,
    CounterEffect,
    CounterEffectAccumulator,
    apply_counter_effect,
)
from tallyhouse.keyvalue.takeovers import NO_EXPIRY, Entry, LockTakeoverAccumulator
from tallyhouse.operators.folds import Rule, Trial, fold_by_key
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.windows import running_max, running_sum, with_windows
from tallyhouse.plans.lineage import materialize, with_columns_evaluated_once

LOCK_COMMANDS = ("SET", "EXPIRE", "DELIFEQ", *DELETE_COMMANDS)
WRITE_COMMANDS = (*LOCK_COMMANDS, *COUNTER_COMMANDS)
#: Operations that overwrite all previous state of a key.
RESET_OPS = ("SET", "DEL")
OPERATION_SCHEMA = """
    cache_key string, seq bigint, now_us bigint, op string, operand string, deadline_us bigint"""

TTL_NO_EXPIRY = -1
TTL_MISSING_KEY = -2

_KEY_COLUMNS = ["cache_key"]
_CONDITIONAL_OPS = ("NX", "XX", "DELIFEQ")
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,18}")
_ABSENT_ENTRY: Entry = (None, NO_EXPIRY)

#: Summary of a slice's speculative replay: its counter effect (None if the initial value was
#: replaced), its final entry for each request that may acquire the lock first, and whether all
#: its writes are lock requests.
_ReplaySummary = tuple[CounterEffect | None, list[tuple[int, Entry]], bool]


def parse_string_operations(log: DataFrame, *command_names: str) -> DataFrame:
    """Parse the commands in ``command_names`` into ``OPERATION_SCHEMA``, dropping malformed ones.

    ``op`` is the command, except that a conditional SET maps to NX or XX and UNLINK maps to DEL.
    Deadlines are clamped to the timestamp range, which ends in the year 294247.
    """
    cmd = col("cmd")
    condition, set_ttl_seconds, is_valid_set = _parse_set_options(col("options"))
    ttl_seconds = when(cmd == "SET", set_ttl_seconds).when(
        cmd == "EXPIRE", parse_integer(get_argument(0, of=1))
    )
    op = (
        when(cmd == "SET", when(is_valid_set, coalesce(condition, cmd)))
        .when(cmd == "EXPIRE", when(ttl_seconds.isNotNull(), cmd))
        .when(cmd == "DELIFEQ", when(get_argument(0, of=1).isNotNull(), cmd))
        .when(cmd.isin(*DELETE_COMMANDS), "DEL")
        .otherwise(cmd)
    )
    now_us = unix_micros("ts")
    deadline_us = when(ttl_seconds.isNull(), NO_EXPIRY).otherwise(
        coalesce(
            try_add(now_us, try_multiply(ttl_seconds, lit(SECOND_US))),
            when(ttl_seconds > 0, NO_EXPIRY - 1).otherwise(-NO_EXPIRY),
        )
    )
    options = array(*(upper(get("args", index)) for index in (1, 2, 3)))
    commands = filter_commands(log, *command_names).withColumn("options", options)
    return (
        with_columns_evaluated_once(commands, op=op, deadline_us=deadline_us)
        .dropna(subset=["op", "deadline_us"])
        .withColumns({"now_us": now_us, "operand": get("args", 0)})
        .select("cache_key", "seq", "now_us", "op", "operand", "deadline_us")
    )


def _parse_set_options(options: Column) -> tuple[Column, Column, Column]:
    """Parse up to three SET option tokens into a condition, TTL in seconds and validity flag."""
    condition = get(array_intersect(options, lit(["NX", "XX"])), 0)
    ttl_index = nullif(array_position(options, "EX"), lit(0)).cast("int")
    ttl_seconds = parse_integer(get(options, ttl_index))
    parsed_arg_count = (
        1 + condition.isNotNull().cast("int") + 2 * ttl_seconds.isNotNull().cast("int")
    )
    return (
        condition,
        ttl_seconds,
        get("args", 0).isNotNull() & (size("args") == parsed_arg_count),
    )


class _StringRule(Rule):
    """Base rule for replaying string operations. Subclasses define the output rows."""

    inputs = ("seq", "now_us", "op", "operand", "deadline_us")
    initial = _ABSENT_ENTRY

    def __init__(self, cap: int = DEFAULT_CAP) -> None:
        self.cap = cap

    def step(self, state: Entry, row: tuple) -> tuple[Entry, tuple | None]:
        seq, now_us, op, operand, deadline_us = row
        before = state if now_us < state[1] else _ABSENT_ENTRY
        after = self._written(before, op, operand, deadline_us)
        return after or state, self.report(seq, op, before[0], after is not None)

    def report(
        self, seq: int, op: str, value_before: str | None, applied: bool
    ) -> tuple | None:
        return None

    def _written(
        self, entry: Entry, op: str, operand: str, deadline_us: int
    ) -> Entry | None:
        """Return the entry after applying an operation, or None if it is a no-op."""
        value, current_deadline_us = entry
        if op in COUNTER_COMMANDS:
            count = _parse_counter(value)
            if count is None or (op == "CAPINCR" and count >= self.cap):
                return None
            return str(count - 1 if op == "DECR" else count + 1), current_deadline_us
        if op == "SET" or op == ("NX" if value is None else "XX"):
            return operand, deadline_us
        if op == "DEL" or (op == "DELIFEQ" and value == operand):
            return _ABSENT_ENTRY
        if op == "EXPIRE" and value is not None:
            return value, deadline_us
        return None

    def rehearse(
        self, state: Entry, rows: Iterable[tuple]
    ) -> tuple[Entry, _ReplaySummary]:
        counter_acc = CounterEffectAccumulator(self.cap)
        takeover_acc = LockTakeoverAccumulator()
        only_lock_requests = True
        writes = (row for row in rows if row[2] != "GET")
        for row in writes:
            _, now_us, op, operand, deadline_us = row
            before, state = state, self._after(row, state)
            if op in RESET_OPS:
                return super().rehearse(state, writes)[0], (None, [], False)
            if op == "NX":
                takeover_acc.request(now_us, (operand, deadline_us))
            else:
                takeover_acc.apply(functools.partial(self._after, row))
                only_lock_requests = False
            if now_us >= before[1] or (
                op not in COUNTER_COMMANDS and state[0] != before[0]
            ):
                counter_acc = None
            elif counter_acc and op in COUNTER_COMMANDS:
                counter_acc.add(op)
        return state, (
            counter_acc and counter_acc.effect(),
            takeover_acc.outcomes(),
            only_lock_requests,
        )

    def forecast(self, trial: Trial, start: Entry) -> Entry:
        counter_effect, takeovers, only_lock_requests = trial.notes
        value, deadline_us = start
        sets_deadline = trial.end[1] != trial.start[1]
        if counter_effect is None or not sets_deadline:
            for now_us, final_entry in takeovers:
                if value is None or now_us >= deadline_us:
                    return final_entry
        if counter_effect is None:
            return start if only_lock_requests else trial.end
        count = _parse_counter(value)
        if count is not None and (
            any(counter_effect) or trial.end[0] != trial.start[0]
        ):
            value = str(apply_counter_effect(count, counter_effect))
        return (
            _ABSENT_ENTRY
            if value is None
            else (value, trial.end[1] if sets_deadline else deadline_us)
        )

    def _after(self, row: tuple, state: Entry) -> Entry:
        return self.step(state, row)[0]


def _parse_counter(value: str | None) -> int | None:
    if value is None:
        return 0
    return int(value) if _INTEGER_PATTERN.fullmatch(value) else None


class _FinalEntryRule(_StringRule):
    outputs = "value string, deadline_us bigint"

    def finish(self, state: Entry) -> Entry:
        return state


class _ConditionalWriteRule(_StringRule):
    outputs = "seq bigint, condition string, value_before string, applied boolean"

    def report(
        self, seq: int, op: str, value_before: str | None, applied: bool
    ) -> tuple | None:
        return (seq, op, value_before, applied) if op in _CONDITIONAL_OPS else None


class _ReadRule(_StringRule):
    outputs = "seq bigint, value string"

    def report(
        self, seq: int, op: str, value_before: str | None, applied: bool
    ) -> tuple | None:
        return (seq, value_before) if op == "GET" else None


def compute_final_entries(operations: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Return each key's final ``value`` (null if deleted) and ``expires_at``.

    Operations before a key's last reset are ignored. Keys whose operations are order-independent
    are aggregated, and only the remaining keys are replayed.
    """
    operations = materialize(operations)
    ops_since_reset = filter_after_last_reset(
        operations, operations.filter(col("op").isin(*RESET_OPS))
    )
    aggregated = materialize(_aggregate_counter_entries(ops_since_reset))
    replay_keys = aggregated.filter("NOT is_right").select(_KEY_COLUMNS)
    replay_ops = salted_join(
        ops_since_reset,
        replay_keys,
        _KEY_COLUMNS,
        "semi",
        spread_by="seq",
        keys_like=operations,
    )
    replayed = fold_by_key(
        materialize(replay_ops), _KEY_COLUMNS, ["seq"], _FinalEntryRule(cap)
    )
    entries = aggregated.filter("is_right").drop("is_right").unionByName(replayed)
    expires_at = timestamp_micros(nullif("deadline_us", lit(NO_EXPIRY)))
    return entries.select("cache_key", "value", expires_at.alias("expires_at"))


def _aggregate_counter_entries(ops_since_reset: DataFrame) -> DataFrame:
    """Sum each key's single SET value, if any, and its INCR and DECR deltas.

    ``is_right`` marks the result as valid. It is false if the key has other operations, expires
    before a counter update or may overflow 18 digits.
    """
    op, delta = col("op"), _uncapped_delta()
    set_value = F.max(when(op == "SET", col("operand")))
    deadline_us = F.min(when(op == "SET", col("deadline_us")).otherwise(NO_EXPIRY))
    start = parse_integer(coalesce(set_value, lit("0")))
    expires_before_update = F.max(when(delta.isNotNull(), col("now_us"))) >= deadline_us
    may_overflow = F.abs(start) + F.count(delta) >= 10**18
    is_valid = bool_and(op.isin(*RESET_OPS) | delta.isNotNull()) & ~is_true(
        expires_before_update | may_overflow
    )
    return ops_since_reset.groupBy(_KEY_COLUMNS).agg(
        coalesce((start + F.sum(delta)).cast("string"), set_value).alias("value"),
        deadline_us.alias("deadline_us"),
        is_valid.alias("is_right"),
    )


def _uncapped_delta() -> Column:
    return when(col("op") == "INCR", 1).when(col("op") == "DECR", -1)


def entries_to_operations(entries: DataFrame, seq: Column) -> DataFrame:
    """Convert each entry to an operation that restores it, so replay can resume from that state."""
    return entries.select(
        "cache_key",
        seq.alias("seq"),
        lit(0).cast("bigint").alias("now_us"),
        when(col("value").isNull(), "DEL").otherwise("SET").alias("op"),
        col("value").alias("operand"),
        coalesce(unix_micros("expires_at"), lit(NO_EXPIRY)).alias("deadline_us"),
    )


def is_live(as_of: datetime) -> Column:
    """Return whether an entry exists at ``as_of``. A key is expired at or after its deadline."""
    return col("value").isNotNull() & ~is_true(col("expires_at") <= as_of)


def get_live_strings(
    log: DataFrame, as_of: datetime, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Run ``compute_final_entries`` on the whole log and keep the entries live at ``as_of``."""
    return compute_final_entries(
        parse_string_operations(log, *WRITE_COMMANDS), cap
    ).filter(is_live(as_of))


def look_up_with_ttl(
    keys: DataFrame, live_entries: DataFrame, as_of: datetime
) -> DataFrame:
    """Look up the ``value`` and remaining ``ttl_seconds``, rounded up, for each ``cache_key``."""
    remaining_seconds = ceil_div(micros_between(lit(as_of), "expires_at"), SECOND_US)
    ttl = when(col("value").isNull(), TTL_MISSING_KEY).otherwise(
        coalesce(remaining_seconds, lit(TTL_NO_EXPIRY))
    )
    return keys.join(live_entries, "cache_key", "left").select(
        *keys.columns, "value", ttl.alias("ttl_seconds")
    )


def conditional_writes(log: DataFrame) -> DataFrame:
    """Return ``value_before`` and an ``applied`` flag for each SET NX, SET XX and DELIFEQ."""
    operations = materialize(parse_string_operations(log, *LOCK_COMMANDS))
    _, lock_ops = split_by_replay_need(
        operations, bool_or(col("op").isin(*_CONDITIONAL_OPS)), lit(False)
    )
    return fold_by_key(lock_ops, _KEY_COLUMNS, ["seq"], _ConditionalWriteRule())


def compute_read_results(log: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Compute the ``value`` each GET returned when it ran, or null for a cache miss.

    Keys written only by SET and DEL, or only by INCR and DECR, use a window instead of a replay.
    """
    op = col("op")
    can_use_window = bool_and(op.isin("GET", *RESET_OPS)) | bool_and(
        op.isin("GET", "INCR", "DECR")
    )
    operations = materialize(parse_string_operations(log, "GET", *WRITE_COMMANDS))
    window_ops, replay_ops = split_by_replay_need(
        operations, bool_or(op == "GET"), can_use_window
    )

    reset = when(op.isin(*RESET_OPS), struct("seq", "op", "operand", "deadline_us"))
    running_state = with_windows(
        window_ops,
        _KEY_COLUMNS,
        ["seq"],
        reset=running_max(reset),
        total=running_sum(_uncapped_delta()),
    )
    is_set = (col("reset.op") == "SET") & (col("now_us") < col("reset.deadline_us"))
    value = when(is_set, col("reset.operand")).otherwise(col("total").cast("string"))
    window_results = running_state.filter(op == "GET").select(
        "cache_key", "seq", value.alias("value")
    )
    return window_results.unionByName(
        fold_by_key(replay_ops, _KEY_COLUMNS, ["seq"], _ReadRule(cap))
    )
