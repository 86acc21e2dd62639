"""Statistical randomness tests for encoded tokens, implemented as built-in column expressions.

The null hypothesis is that a token's symbols were drawn independently and uniformly from its encoding's alphabet, as
in a generated key. The tests follow Knuth, The Art of Computer Programming, section 3.3.2.
"""

import math
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    call_function,
    cbrt,
    exp,
    get,
    greatest,
    lit,
    log,
    position,
    replace,
    size,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from kinfold.llm.columns import let, record

# Character classes of each encoding, ordered from smallest alphabet to largest.
ENCODINGS = {
    "base16": (digits, "abcdef"),
    "base16-upper": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "base36-upper": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}


def infer_encoding(token: Column) -> Column:
    """Return the `name` and `classes` of the smallest encoding that matches `token`, or null if there is none.

    A token matches if it uses only the encoding's alphabet and contains every one of its character classes, so plain
    words, numbers and runs of dashes have no encoding.
    """
    encodings = array(
        *(
            record(name=lit(name), classes=lit(list(classes)))
            for name, classes in ENCODINGS.items()
        )
    )

    def matches_token(encoding: Column) -> Column:
        counts = _count_by_class(token, encoding["classes"])
        return let(
            counts,
            lambda counts: (_sum_of_powers(counts) == F.length(token))
            & (array_min(counts) > 0),
        )

    return get(F.filter(encodings, matches_token), 0)


def randomness_p_value(token: Column, classes: Column) -> Column:
    """Return the probability that a random token of this length and encoding looks at least as patterned as `token`.

    The p-value is small for names and paths. Fisher's method combines four nearly independent tests: chi-squared
    uniformity between and within character classes, a runs test on the classes, and the serial correlation of adjacent
    symbols.
    """

    def combined_p_value(symbols: Column, counts: Column) -> Column:
        z_between, z_within = _uniformity_z_scores(token, classes, counts)
        p_values = [_normal_upper_tail(z_between), _normal_upper_tail(z_within)]
        p_values += [
            2 * _normal_upper_tail(F.abs(z))
            for z in (
                _runs(symbols, classes, counts),
                _serial_correlation_z_score(symbols, classes),
            )
        ]
        neg_log_sum = -reduce(
            add, (log(greatest(p_value, lit(1e-50))) for p_value in p_values)
        )
        return let(
            neg_log_sum,
            lambda x: exp(-x)
            * reduce(add, (x**k / math.factorial(k) for k in range(len(p_values)))),
        )

    counts = _count_by_class(token, classes)
    return let(
        split(token, ""),
        lambda symbols: let(counts, lambda counts: combined_p_value(symbols, counts)),
    )


def _uniformity_z_scores(
    token: Column, classes: Column, counts: Column
) -> tuple[Column, Column]:
    """Split Pearson's chi-squared statistic over the alphabet into between-class and within-class z-scores."""
    length = F.length(token)
    alphabet_size = F.length(array_join(classes, ""))

    def within_class_chi_squared(char_class: Column, count: Column) -> Column:
        symbol_counts = transform(
            split(char_class, ""),
            lambda symbol: length - F.length(replace(token, symbol)),
        )
        return (
            _sum_of_powers(symbol_counts, power=2) * F.length(char_class) / count
            - count
        )

    between = _sum_of_powers(
        zip_with(
            classes, counts, lambda char_class, count: count**2 / F.length(char_class)
        )
    )
    within = _sum_of_powers(zip_with(classes, counts, within_class_chi_squared))
    return (
        _chi_squared_to_z_score(
            between * alphabet_size / length - length, size(classes) - 1
        ),
        _chi_squared_to_z_score(within, alphabet_size - size(classes)),
    )


def _runs(symbols: Column, classes: Column, counts: Column) -> Column:
    """Return the multi-class Wald-Wolfowitz z-score, comparing the run count with that of a randomly permuted token."""
    symbol_classes = transform(
        symbols,
        lambda symbol: F.filter(
            classes, lambda char_class: char_class.contains(symbol)
        )[0],
    )
    run_count = let(
        symbol_classes,
        lambda labels: size(
            F.filter(labels, lambda label, i: ~label.eqNullSafe(get(labels, i - 1)))
        ),
    )
    n, sum_squares, sum_cubes = (_sum_of_powers(counts, power) for power in (1, 2, 3))
    variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n**2 * (n - 1))
    return (run_count - (n + 1 - sum_squares / n)) / sqrt(greatest(variance, lit(1e-9)))


def _serial_correlation_z_score(symbols: Column, classes: Column) -> Column:
    """Return the z-score of the circular lag-1 correlation of the symbols' positions in the alphabet."""

    def z_score(values: Column) -> Column:
        n = size(values).cast("double")
        lag_product_sum = _sum_of_powers(
            transform(values, lambda value, i: value * values[(i + 1) % size(values)])
        )
        correlation = (n * lag_product_sum - _sum_of_powers(values) ** 2) / (
            n * _sum_of_powers(values, power=2) - _sum_of_powers(values) ** 2
        )
        return (correlation + 1 / (n - 1)) * (n - 1) / sqrt(n * (n - 3) / (n + 1))

    positions = let(
        array_join(classes, ""),
        lambda alphabet: transform(symbols, lambda s: position(s, alphabet)),
    )
    return let(positions, z_score)


def _count_by_class(token: Column, classes: Column) -> Column:
    stripped_tokens = transform(
        classes,
        lambda char_class: call_function("translate", token, char_class, lit("")),
    )
    return transform(
        stripped_tokens, lambda stripped: F.length(token) - F.length(stripped)
    )


def _sum_of_powers(values: Column, power: int = 1) -> Column:
    return aggregate(
        values, lit(0.0), lambda acc, x: acc + (x if power == 1 else x**power)
    )


def _chi_squared_to_z_score(chi_squared: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty cube-root transform."""
    variance = 2 / (9 * degrees_of_freedom)
    return (cbrt(chi_squared / degrees_of_freedom) - 1 + variance) / sqrt(variance)


def _normal_upper_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper-tail probability to within 0.3% (Börjesson and Sundberg, 1979)."""

    def upper_tail(z: Column) -> Column:
        tail_probability = exp(-z * z / 2) / (
            math.sqrt(2 * math.pi) * (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z > 0, tail_probability).otherwise(1 - tail_probability)

    return let(z_score, upper_tail)
