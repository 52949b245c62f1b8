"""Quota counters, which a request increments only while they are below a cap."""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, least, lit, when

from tallyhouse.functions.numbers import parse_integer
from tallyhouse.keyvalue.commands import (
    DELETE_COMMANDS,
    get_argument,
    filter_commands,
    split_by_replay_need,
)
from tallyhouse.operators.folds import Rule, Trial, fold_by_key
from tallyhouse.operators.windows import row_number, with_windows

DEFAULT_CAP = 100
COUNTER_COMMANDS = ("INCR", "DECR", "CAPINCR")

_MAX_THRESHOLD_RUNS = 1_024

#: The net INCR/DECR delta, and the CAPINCR thresholds run-length encoded as (highest, length).
CounterEffect = tuple[int, list[tuple[int, int]]]


class CounterEffectAccumulator:
    """Accumulates the net effect of a sequence of ``COUNTER_COMMANDS`` for any start value.

    A CAPINCR is accepted if and only if the counter started below some threshold. It maps the
    two start values on either side of the cap to the same value, which consumes that threshold.
    Each INCR or DECR shifts the next threshold by one position among the unused thresholds.
    """

    def __init__(self, cap: int) -> None:
        self._shift = self._applied_shift = 0
        self._used: list[int] = []
        self._lower: list[int] = []
        self._higher: list[int] = []
        self._untouched_lower = itertools.count(cap, -1)
        self._untouched_higher = itertools.count(cap + 1)

    def add(self, cmd: str) -> None:
        if cmd != "CAPINCR":
            self._shift += 1 if cmd == "INCR" else -1
            return
        for _ in range(self._shift - self._applied_shift):
            self._higher.append(self._take_lower())
        for _ in range(self._applied_shift - self._shift):
            self._lower.append(
                self._higher.pop() if self._higher else next(self._untouched_higher)
            )
        self._applied_shift = self._shift
        self._used.append(self._take_lower())

    def effect(self) -> CounterEffect:
        """Return a bounded-size summary, approximated as one run if there are too many runs."""
        runs: list[tuple[int, int]] = []
        for threshold in sorted(self._used):
            length = runs.pop()[1] if runs and runs[-1][0] == threshold - 1 else 0
            runs.append((threshold, length + 1))
        if len(runs) > _MAX_THRESHOLD_RUNS:
            runs = [(runs[-1][0], len(self._used))]
        return self._shift, runs

    def _take_lower(self) -> int:
        return self._lower.pop() if self._lower else next(self._untouched_lower)


def apply_counter_effect(start: int, effect: CounterEffect) -> int:
    """Return the final counter value after applying ``effect`` to ``start``."""
    delta, runs = effect
    return (
        start
        + delta
        + sum(min(max(highest - start, 0), length) for highest, length in runs)
    )


class _QuotaRule(Rule):
    inputs = ("seq", "cmd", "assigned")
    outputs = "seq bigint, accepted boolean, value_after bigint"
    initial = 0

    def __init__(self, cap: int) -> None:
        self.cap = cap

    def step(self, state: int, row: tuple) -> tuple[int, tuple | None]:
        seq, cmd, assigned = row
        if cmd == "CAPINCR":
            accepted = state < self.cap
            return state + accepted, (seq, accepted, state + accepted)
        if cmd == "INCR":
            return state + 1, None
        return (state - 1 if cmd == "DECR" else assigned), None

    def rehearse(
        self, state: int, rows: Iterable[tuple]
    ) -> tuple[int, CounterEffect | None]:
        accumulator = CounterEffectAccumulator(self.cap)
        rows = iter(rows)
        for row in rows:
            state = self.step(state, row)[0]
            if row[1] not in COUNTER_COMMANDS:
                return super().rehearse(state, rows)
            accumulator.add(row[1])
        return state, accumulator.effect()

    def forecast(self, trial: Trial, start: int) -> int:
        return (
            trial.end
            if trial.notes is None
            else apply_counter_effect(start, trial.notes)
        )


def compute_quota_outcomes(log: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Return the ``accepted`` flag and resulting counter value (``value_after``) per CAPINCR.

    Counters start at 0. INCR and DECR ignore the cap, a SET with a single integer argument assigns
    that value, and a delete resets to 0. A key with only CAPINCR requests accepts the first
    ``cap`` of them, so only keys that also have other commands are replayed.
    """
    cmd = col("cmd")
    assigned = when(cmd == "SET", parse_integer(get_argument(0, of=1))).otherwise(0)
    commands = filter_commands(
        log, "SET", *COUNTER_COMMANDS, *DELETE_COMMANDS
    ).withColumn("assigned", assigned)
    is_request = cmd == "CAPINCR"
    valid = commands.select("cache_key", *_QuotaRule.inputs).dropna(subset=["assigned"])
    fast_path_df, replay_df = split_by_replay_need(
        valid, bool_or(is_request), bool_and(is_request)
    )
    fast_path_outcomes = with_windows(
        fast_path_df, ["cache_key"], ["seq"], number=row_number()
    ).select(
        "cache_key",
        "seq",
        (col("number") <= cap).alias("accepted"),
        least("number", lit(max(cap, 0))).alias("value_after"),
    )
    return fast_path_outcomes.unionByName(
        fold_by_key(replay_df, ["cache_key"], ["seq"], _QuotaRule(cap))
    )
