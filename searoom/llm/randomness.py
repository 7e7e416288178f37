"""Statistical tests for whether a token was sampled uniformly from its encoding's alphabet.

Generated keys pass these tests; words, identifiers and paths do not. Results are reported as
negative log p-values, ``-ln(p)``, which stay finite for long tokens.
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    cbrt,
    coalesce,
    col,
    concat_ws,
    create_map,
    exp,
    greatest,
    least,
    lit,
    log,
    log2,
    octet_length,
    position,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
)

from searoom.llm.expressions import let, sum_over_range

MIN_TOKEN_LENGTH = 20

# Alphabet and detection regex for each encoding; the first match is used. Single-case tokens
# without a digit are far more likely to be words than base32 or base36.
ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase
ENCODINGS = {
    "hex": (digits + "abcdef", "[0-9a-f]+"),
    "upper_hex": (digits + "ABCDEF", "[0-9A-F]+"),
    "base32": (ascii_uppercase + "234567", "(?=.*[2-7])[A-Z2-7]+"),
    "base36": (digits + ascii_lowercase, "(?=.*[0-9])[0-9a-z]+"),
    "upper_base36": (digits + ascii_uppercase, "(?=.*[0-9])[0-9A-Z]+"),
    "base62": (ALPHANUMERIC, "[0-9A-Za-z]+"),
    "base64": (ALPHANUMERIC + "+/", ".+"),
}
CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/]")

# Negative log p-values are floored to discrete steps so a small histogram summarizes all tokens.
STEPS_PER_UNIT, MAX_STEP = 8, 400


def _detect_encoding(token: Column) -> Column:
    candidates = []
    for name, (alphabet, pattern) in ENCODINGS.items():
        probs = [
            len(re.findall(regex, alphabet)) / len(alphabet)
            for regex in CHARACTER_CLASSES
        ]
        encoding = struct(
            lit(name).alias("name"),
            lit(alphabet).alias("alphabet"),
            lit(probs).alias("class_shares"),
            lit(sum(prob**2 for prob in probs)).alias("two_alike"),
            lit(sum(prob**3 for prob in probs)).alias("three_alike"),
        )
        candidates.append(when(token.rlike(f"^{pattern}$"), encoding))
    return coalesce(*candidates)


def _normal_neg_log_p(z_score: Column) -> Column:
    """Approximate the upper-tail normal ``-ln(p)`` (Boerjesson and Sundberg, 1979)."""

    def neg_log_tail(z: Column) -> Column:
        scale = 0.661 * z + 0.339 * sqrt(z * z + 5.51)
        return z * z / 2 + log(scale * math.sqrt(2 * math.pi))

    return let(greatest(z_score, lit(0.0)), neg_log_tail)


def _two_sided_neg_log_p(z_score: Column) -> Column:
    return _normal_neg_log_p(F.abs(z_score)) - math.log(2)


def _chi_squared_neg_log_p(statistic: Column, dof: Column) -> Column:
    """Approximate the upper-tail chi-squared ``-ln(p)`` (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * dof)
    return _normal_neg_log_p((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _symbol_uniformity_test(token: Column, encoding: Column) -> Column:
    """Run a chi-squared test that all symbols of the alphabet are equally frequent.

    For tokens shorter than the alphabet, the statistic has a heavier tail than its asymptotic
    distribution, so it is compared to a chi-squared distribution matching its first three moments.
    """
    length = octet_length(token)
    n_symbols = octet_length(encoding["alphabet"])

    def squared_count(index: Column) -> Column:
        symbol = substring(encoding["alphabet"], index + 1, 1)
        return (length - octet_length(replace(token, symbol))) ** 2

    statistic = (
        sum_over_range(lit(0), n_symbols, squared_count) * n_symbols / length - length
    )
    scale = 1 + (n_symbols - 6) / (2 * length)
    dof = (n_symbols - 1) * (1 - 1 / length) / scale**2
    return _chi_squared_neg_log_p((statistic - n_symbols + 1) / scale + dof, dof)


def _class_uniformity_test(token: Column, encoding: Column) -> Column:
    """Run a chi-squared test on character class counts, which has more power on short tokens."""
    length = octet_length(token)
    probs = encoding["class_shares"]
    statistic = -length
    for index, regex in enumerate(CHARACTER_CLASSES):
        count = length - octet_length(regexp_replace(token, f"{regex}+", ""))
        statistic += coalesce(try_divide(count**2, length * probs[index]), lit(0.0))
    return _chi_squared_neg_log_p(statistic, size(array_remove(probs, 0.0)) - 1)


def _runs_test(token: Column, encoding: Column) -> Column:
    """Test whether the number of character class runs is consistent with a random token."""
    runs = regexp_count(
        token, lit("|".join(f"{regex}+" for regex in CHARACTER_CLASSES))
    )
    n_pairs = octet_length(token) - 1
    p2 = encoding["two_alike"]
    p3 = encoding["three_alike"]
    variance = n_pairs * p2 * (1 - p2) + 2 * (p3 - p2 * p2) * (n_pairs - 1)
    deviation = greatest(F.abs(runs - 1 - n_pairs * (1 - p2)) - 0.5, lit(0.0))
    return _two_sided_neg_log_p(deviation / sqrt(variance))


def _serial_correlation_test(token: Column, encoding: Column) -> Column:
    """Test for lag-1 autocorrelation in the symbols' alphabet positions."""
    alphabet = encoding["alphabet"]
    n_symbols = octet_length(alphabet)
    n_pairs = octet_length(token) - 1
    centred = transform(
        split(token, ""),
        lambda symbol: position(symbol, alphabet) - (n_symbols + 1) / 2,
    )
    lag_sum = let(
        centred, lambda x: sum_over_range(lit(0), n_pairs, lambda i: x[i] * x[i + 1])
    )
    return _two_sided_neg_log_p(
        lag_sum / ((n_symbols * n_symbols - 1) / 12 * sqrt(n_pairs))
    )


RANDOMNESS_TESTS = (
    _symbol_uniformity_test,
    _class_uniformity_test,
    _runs_test,
    _serial_correlation_test,
)


def run_randomness_tests(token: Column) -> Column:
    """Return a token's ``encoding``, ``length_class`` and ``step`` (higher means less random).

    The tests are not independent, so they are combined with a Bonferroni correction. Token length
    doubles with each length class. URL-safe base64 is treated as base64, and padding is ignored.
    """

    def run_tests(normalized: Column, encoding: Column) -> Column:
        neg_log_p = greatest(
            *[test(normalized, encoding) for test in RANDOMNESS_TESTS]
        ) - math.log(len(RANDOMNESS_TESTS))
        step = least(greatest(neg_log_p * STEPS_PER_UNIT, lit(0)), lit(MAX_STEP))
        return struct(
            encoding["name"].alias("encoding"),
            log2(octet_length(normalized) / MIN_TOKEN_LENGTH)
            .cast("int")
            .alias("length_class"),
            step.cast("int").alias("step"),
        )

    return let(
        translate(token, "-_=", "+/"),
        lambda normalized: let(
            _detect_encoding(normalized),
            lambda encoding: run_tests(normalized, encoding),
        ),
    )


def _stratum_key(result: Column) -> Column:
    return concat_ws("/", result["encoding"], result["length_class"])


def compute_rejection_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the lowest step that marks a ``token`` as non-random, per encoding and length class.

    Applies the Benjamini-Hochberg (1995) procedure within each stratum, so the expected fraction
    of rejected tokens that are actually random is at most ``false_discovery_rate``. The rate is
    halved with each length class, as the tests gain power. All tokens contribute through a
    histogram; the result has at most one entry per encoding and power-of-two length class.
    """
    histogram = tokens.groupBy(
        run_randomness_tests(col("token")).alias("findings")
    ).count()
    result = col("findings")
    stratum = Window.partitionBy(_stratum_key(result))
    rank = F.sum("count").over(stratum.orderBy(result["step"].desc()))
    alpha = false_discovery_rate / 2 ** result["length_class"]
    p_value = exp(-result["step"] / STEPS_PER_UNIT)
    thresholds = (
        histogram.withColumn(
            "passes", p_value <= alpha * rank / F.sum("count").over(stratum)
        )
        .filter("passes")
        .groupBy(_stratum_key(result))
        .agg(F.min(result["step"]))
    )
    return dict(thresholds.collect())


def looks_random(token: Column, thresholds: dict[str, int]) -> Column:
    """Check whether a token passes the tests, given ``compute_rejection_thresholds`` output."""
    if not thresholds:
        return lit(True)
    lookup = create_map(
        *[lit(item) for entry in sorted(thresholds.items()) for item in entry]
    )

    def is_below_threshold(result: Column) -> Column:
        threshold = try_element_at(lookup, _stratum_key(result))
        return coalesce(result["step"] < threshold, lit(True))

    return let(run_randomness_tests(token), is_below_threshold)
