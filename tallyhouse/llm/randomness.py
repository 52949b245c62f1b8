"""Column expressions that test whether strings look randomly generated.

The null hypothesis is that a string's characters were drawn independently and uniformly from
the alphabet of its encoding. Keys and tokens pass; names, paths and counters fail.
"""

from __future__ import annotations

import functools
import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    cbrt,
    coalesce,
    concat_ws,
    create_map,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    octet_length,
    position,
    replace,
    signum,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from tallyhouse.functions.logic import bind
from tallyhouse.llm.expressions import total

#: The character classes of each encoding, from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/" + digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_" + digits, ascii_uppercase, ascii_lowercase),
}

# Treat numbers and lowercase, uppercase or capitalized words as plain text, not encoded bytes.
_PLAIN_TEXT_PATTERN = "^(?:[^A-Za-z]*+|[^a-z0-9]*+|[A-Z]?[^A-Z0-9]*+)$"


def infer_encoding(value: Column) -> Column:
    """Return the name of the smallest encoding that matches ``value``, or null for plain text."""
    encoding = when(value.rlike(_PLAIN_TEXT_PATTERN), lit(None))
    for name, classes in ENCODINGS.items():
        encoding = encoding.when(
            value.rlike(f"^[{re.escape(''.join(classes))}]++$"), name
        )
    return encoding


def log_p_values(value: Column, encoding: Column) -> Column:
    """Return a struct with the natural logarithm of each randomness test's p-value.

    Pearson's chi-squared statistic over the alphabet is split into two independent components:
    ``class_mix`` between the character classes and ``uniformity`` within them. The first has
    power even on strings shorter than their alphabet. ``runs`` is a runs test on the lower and
    upper halves of the alphabet, and ``serial`` tests the correlation of adjacent characters.
    """
    map_args = (
        lit(arg) for name, sets in ENCODINGS.items() for arg in (name, list(sets))
    )

    def run_tests(classes: Column, alphabet: Column, scores: Column) -> Column:
        between = _chi_squared(value, classes, F.length(alphabet))
        within = _chi_squared(value, split(alphabet, ""), F.length(alphabet)) - between
        return struct(
            _log_chi_squared_tail(between, F.size(classes) - 1).alias("class_mix"),
            _log_chi_squared_tail(within, F.length(alphabet) - F.size(classes)).alias(
                "uniformity"
            ),
            _serial_correlation_log_p(transform(scores, lambda x: signum(x))).alias(
                "runs"
            ),
            _serial_correlation_log_p(scores).alias("serial"),
        )

    def run_tests_for_classes(classes: Column) -> Column:
        return bind(
            concat_ws("", classes),
            lambda alphabet: bind(
                _standard_scores(value, alphabet),
                functools.partial(run_tests, classes, alphabet),
            ),
        )

    return bind(create_map(*map_args)[encoding], run_tests_for_classes)


def combined_p_value(test_results: Column) -> Column:
    """Combine four log p-values into one p-value using Fisher's method with Brown's correction.

    The runs and serial correlation tests are dependent, so the four tests count as two: half the
    statistic is compared to a chi-squared distribution with 4 degrees of freedom, which is
    conservative.
    """
    statistic = bind(
        test_results, lambda t: -(t.class_mix + t.uniformity + t.runs + t.serial) / 2
    )
    return bind(statistic, lambda s: exp(-s) * (1 + s))


def false_discovery_cutoff(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value that the Benjamini-Hochberg step-up procedure rejects.

    Returns -1 if no value in the ``p_values`` array is rejected at false discovery rate ``fdr``.
    """

    def find_cutoff(sorted_p: Column) -> Column:
        rejected = F.filter(
            sorted_p, lambda p, i: p <= fdr * (i + 1) / F.size(sorted_p)
        )
        return coalesce(array_max(rejected), lit(-1.0))

    return bind(sort_array(p_values), find_cutoff)


def _standard_scores(value: Column, alphabet: Column) -> Column:
    """Return the z-score of each character's alphabet position under the null hypothesis."""
    size = F.length(alphabet)
    mean = (size + 1) / 2
    stddev = sqrt((size * size - 1) / 12)
    return transform(
        split(value, ""), lambda c: (position(c, alphabet) - mean) / stddev
    )


def _chi_squared(value: Column, bins: Column, alphabet_size: Column) -> Column:
    """Compute Pearson's statistic for ``bins``, an array of strings that partition the alphabet."""
    length = octet_length(value)

    def compute_term(bin_chars: Column) -> Column:
        counts = transform(
            split(bin_chars, ""), lambda c: length - octet_length(replace(value, c))
        )
        expected = length / alphabet_size * F.length(bin_chars)
        return (total(counts) - expected) ** 2 / expected

    return total(transform(bins, compute_term))


def _serial_correlation_log_p(scores: Column) -> Column:
    """Return the two-sided log p-value for zero lag-1 autocorrelation of the standard scores.

    For scores of 1 and -1 this is a runs test, since the products of adjacent scores sum to
    ``length + 1 - 2 * runs``.
    """

    def z_score(x: Column) -> Column:
        products = transform(
            F.slice(x, 2, F.size(x)), lambda x_next, i: x_next * get(x, i)
        )
        return F.abs(total(products)) / sqrt(greatest(F.size(x) - 1, lit(1)))

    return least(math.log(2) + bind(bind(scores, z_score), _log_normal_tail), lit(0.0))


def _log_chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared log survival function with the Wilson-Hilferty transform."""
    variance = 2 / (9 * dof)
    return bind(
        (cbrt(statistic / dof) - 1 + variance) / sqrt(variance), _log_normal_tail
    )


def _log_normal_tail(z: Column) -> Column:
    """Return the log of the Börjesson-Sundberg normal tail estimate (relative error under 0.3%)."""
    divisor = math.sqrt(2 * math.pi) * (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
    log_tail = -z * z / 2 - log(divisor)
    return when(z >= 0, log_tail).otherwise(log1p(-exp(log_tail)))
