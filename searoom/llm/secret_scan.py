"""Detect and redact credentials using known patterns and token randomness tests.

The corpus is scanned twice and never shuffled. The first pass calibrates the randomness test
thresholds from all candidate tokens; the second finds the spans within each row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    col,
    concat,
    decode,
    encode,
    explode,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from searoom.llm.expressions import let, running_totals
from searoom.llm.randomness import (
    MIN_TOKEN_LENGTH,
    compute_rejection_thresholds,
    looks_random,
)
from searoom.llm.rows import select_id_and_text

# Secret kind -> (regex, minimum secret length). Each regex ends with the secret as group 1.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = [*SECRET_PATTERNS, RANDOM_KIND]
CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}={{0,2}})"
)

FALSE_DISCOVERY_RATE = 0.01
MASK = "[REDACTED]"
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column],
    group: int = 1,
) -> Column:
    """Return the spans of capture ``group`` whose text satisfies ``predicate``.

    Each end offset is the cumulative length of the text consumed through that match.
    """
    consumed = regexp_extract_all(text, lit(rf"(?s)\G.*?{pattern}"), 0)
    end_offsets = running_totals(transform(consumed, lambda segment: length(segment)))

    def build_span(secret: Column, end: Column) -> Column:
        start = end - length(secret)
        rank = lit(SECRET_KINDS.index(kind))
        span = struct(start.alias("start"), rank.alias("rank"), end.alias("end"))
        return when(predicate(secret), span)

    def build_spans(secrets: Column) -> Column:
        spans = array_compact(zip_with(secrets, end_offsets, build_span))
        return when(size(secrets) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), group), build_spans)


def _secret_spans(
    text: Column, thresholds: dict[str, int], whole_matches: bool = False
) -> Column:
    def find_spans(kind: str, pattern: str, min_length: int) -> Column:
        def is_long_enough(candidate: Column) -> Column:
            secret = (
                regexp_extract(candidate, pattern, 1) if whole_matches else candidate
            )
            return length(secret) >= min_length

        return _match_spans(
            text, kind, pattern, is_long_enough, group=0 if whole_matches else 1
        )

    known_spans = [
        find_spans(kind, pattern, min_length)
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
    ]
    random_spans = _match_spans(
        text,
        RANDOM_KIND,
        CANDIDATE_PATTERN,
        lambda token: looks_random(token, thresholds),
    )
    return transform(
        sort_array(concat(*known_spans, random_spans)),
        lambda span: struct(
            lit(SECRET_KINDS)[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def _calibrate_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Compute thresholds from distinct tokens so heavily duplicated text cannot bias them."""
    tokens = explode(regexp_extract_all("text", lit(CANDIDATE_PATTERN), 1)).alias(
        "token"
    )
    return compute_rejection_thresholds(
        select_id_and_text(docs).select(tokens).distinct(), false_discovery_rate
    )


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each document's secret ``spans`` (kind, start, end), sorted by start and then kind.

    Offsets are zero-based code point positions with an exclusive end. An assignment's span covers
    its value, or everything from the keyword through the value if ``whole_matches`` is set.
    Spans of different kinds may overlap; the randomness tests only add spans, of kind ``random``.

    Returns one row per input row, including duplicates and null ids. Null or empty text has no
    spans, and long text is never truncated. Other columns are ignored.
    """
    spans = _secret_spans(
        col("text"), _calibrate_thresholds(docs, false_discovery_rate), whole_matches
    )
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace spans with ``mask``, merging those that overlap or are adjacent.

    With starts and ends sorted independently, each unmasked gap runs from an end to the next start.
    """
    starts = concat(array(lit(0)), sort_array(spans["end"]))
    stops = concat(spans["start"], array(octet_length(text)))
    gaps = F.filter(
        arrays_zip(starts.alias("start"), stops.alias("stop")),
        lambda gap, i: (gap["start"] < gap["stop"]) | (i == 0) | (i == size(spans)),
    )

    # UTF-32 is fixed-width, so slicing does not need to scan the preceding characters.
    def extract_gap(utf32: Column, gap: Column) -> Column:
        content = substring(
            utf32, 4 * gap["start"] + 1, 4 * (gap["stop"] - gap["start"])
        )
        return decode(concat(lit(BYTE_ORDER_MARK), content), "UTF-32")

    encoded = encode(text, "UTF-32")
    segments = let(
        encoded, lambda utf32: transform(gaps, lambda gap: extract_gap(utf32, gap))
    )
    return when(size(spans) > 0, array_join(segments, mask)).otherwise(text)


def redact_secrets(
    docs: DataFrame,
    mask: str = MASK,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Return all rows, replacing each text region detected by ``find_secrets`` with ``mask``.

    Texts without a secret, null texts and all other columns are unchanged.
    """
    text = col("text").cast("string")
    secret_spans = _secret_spans(
        text, _calibrate_thresholds(docs, false_discovery_rate)
    )
    return docs.withColumn(
        "text", let(secret_spans, lambda spans: _mask_spans(text, spans, mask))
    )
