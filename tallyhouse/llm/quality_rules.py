"""Heuristic quality rules, with each document's failures recorded as a bitmask in a ledger table.

``build_ledger`` is the only step that reads texts. It computes text metrics and sets a bit for each
failed rule. Policies and ablations are evaluated on that bitmask, so trying a new policy on a
stored ledger scans a single integer column. Only built-in Spark functions are used.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    transform,
    when,
)

from tallyhouse.functions.logic import bind
from tallyhouse.llm.expressions import WORD_PATTERN, count_matches, make_struct, total
from tallyhouse.llm.tables import select_id_and_text
from tallyhouse.plans.lineage import with_columns_evaluated_once
from tallyhouse.sources.parquet import publish

WINDOW_WORDS = 5


def _is_above_percent(numerator: str, percent: int, denominator: str) -> Column:
    return 100 * col(numerator) > percent * col(denominator)


def _is_below_percent(numerator: str, percent: int, denominator: str) -> Column:
    return 100 * col(numerator) < percent * col(denominator)


#: Failure condition per rule. Order sets the bit positions in stored ledgers, so only append rules.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: col("n_words") < 10,
    "repeated_passages": lambda: _is_above_percent("n_repeat_words", 20, "n_words"),
    "symbol_heavy": lambda: _is_above_percent("n_symbols", 25, "n_words"),
    "shouting": lambda: _is_above_percent("n_capitals", 50, "word_chars"),
    "broken_encoding": lambda: _is_above_percent("n_broken_chars", 1, "word_chars"),
    "repeated_lines": lambda: _is_above_percent("n_dup_lines", 30, "n_lines"),
    "short_words": lambda: _is_below_percent("word_chars", 250, "n_words"),
    "long_words": lambda: _is_above_percent("word_chars", 1200, "n_words"),
    "digit_heavy": lambda: _is_above_percent("n_digits", 30, "word_chars"),
    "bullet_list": lambda: _is_above_percent("n_bullet_lines", 90, "n_lines"),
    "trailing_ellipses": lambda: _is_above_percent("n_ellipsis_lines", 30, "n_lines"),
    "unfinished_lines": lambda: _is_below_percent("n_finished_lines", 12, "n_lines"),
}


def get_rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules. An unknown name raises ``ValueError``."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Reject a document that fails any ``hard`` rule, or more than ``tolerance`` ``soft`` rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        soft_failures = bit_count(failures.bitwiseAND(get_rule_mask(self.soft)))
        return (failures.bitwiseAND(get_rule_mask(self.hard)) == 0) & (
            soft_failures <= self.tolerance
        )


BASE_POLICY = Policy(1, hard=("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    hard=(*BASE_POLICY.hard, "symbol_heavy", "shouting", "broken_encoding"),
    soft=(
        "repeated_lines",
        "short_words",
        "long_words",
        "digit_heavy",
        "bullet_list",
        "trailing_ellipses",
        "unfinished_lines",
    ),
    tolerance=1,
)


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return ``doc_id``, full-text metrics and the ``failures`` bitmask, without a shuffle.

    The ledger is written to ``path`` if given. There is one output row per input row, including
    duplicates and null ids, so empty input produces an empty ledger. A null text is treated as
    empty: all its metrics are 0 and it fails ``too_few_words``. Other input columns are ignored.
    """
    text = col("text")
    tokenized_df = with_columns_evaluated_once(
        select_id_and_text(docs),
        words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    metrics = _build_text_metrics(text, col("words"), col("lines"))
    metrics_df = with_columns_evaluated_once(
        tokenized_df, **{name: metric.cast("long") for name, metric in metrics.items()}
    )
    failure_bits = (
        shiftleft(condition().cast("long"), bit)
        for bit, condition in enumerate(RULES.values())
    )
    failures = functools.reduce(lambda mask, bit: mask.bitwiseOR(bit), failure_bits)
    ledger = metrics_df.select("doc_id", *metrics, failures.alias("failures"))
    return ledger if path is None else publish(ledger, path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and ``policy_version`` to the ledger, overwriting existing values."""
    policy_columns = {
        "kept": policy.keeps(col("failures")),
        "policy_version": lit(policy.version),
    }
    return ledger.withColumns(policy_columns)


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Count each rule's failures and the extra documents and words ``policy`` keeps without it.

    ``fails_with`` is the bitmask of rules failed by at least one document that fails this rule, and
    ``implies`` is the bitmask of rules failed by all of them. The ledger is first aggregated to one
    row per distinct bitmask. An empty ledger produces no rows.
    """
    mask_counts = ledger.groupBy("failures").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_bits = map_from_arrays(
        lit(list(RULES)), lit([get_rule_mask([rule]) for rule in RULES])
    )
    failures, bit = col("failures"), col("bit")
    fails_rule = failures.bitwiseAND(bit) != 0
    is_regained = (
        fails_rule & ~policy.keeps(failures) & policy.keeps(failures.bitwiseXOR(bit))
    )
    return (
        mask_counts.select("*", explode(rule_bits).alias("rule", "bit"))
        .groupBy("rule", "bit")
        .agg(
            F.sum(when(fails_rule, col("docs")).otherwise(0)).alias("failed_docs"),
            F.sum(when(is_regained, col("docs")).otherwise(0)).alias("regained_docs"),
            F.sum(when(is_regained, col("words")).otherwise(0)).alias("regained_words"),
            bit_or(when(fails_rule, failures)).alias("fails_with"),
            bit_and(when(fails_rule, failures)).alias("implies"),
        )
    )


def _build_text_metrics(
    text: Column, words: Column, lines: Column
) -> dict[str, Column]:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": size(lines),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_digits": count_matches(text, "[0-9]"),
        "n_broken_chars": count_matches(text, r"[\x00-\x08�]"),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•]\s"),
        "n_ellipsis_lines": count_matching_lines(r"^(?s:.*+)(?<=\.\.\.\r?|…\r?)"),
        "n_finished_lines": count_matching_lines(r"""^(?s:.*+)(?<=[.!?。"”]\s?)"""),
    }


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by n-grams of ``WINDOW_WORDS`` words that occur more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_ngrams, i - 1).window, get(sorted_ngrams, i + 1).window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(WINDOW_WORDS))

        return total(transform(starts, count_new_words))

    def count_repeated_words(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: make_struct(window=ngram, start=i)
        )
        # Most texts have no repeats, so a hash-based check lets them skip the sort.
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        covered_count = bind(
            bind(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
        )
        return when(has_repeats, covered_count).otherwise(0)

    starts = sequence(lit(1), greatest(size(words) - (WINDOW_WORDS - 1), lit(1)))
    ngrams = transform(
        starts, lambda i: concat_ws(" ", F.slice(words, i, WINDOW_WORDS))
    )
    return bind(ngrams, count_repeated_words)
