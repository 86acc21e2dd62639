"""Secret scanning: known patterns, and any encoded token that a randomness battery cannot tell from a generated key.

The battery's p-values are uniform for real keys and near zero for names, paths and other patterned tokens. So the
discoveries are the tokens cleared as patterned, and a false discovery is a secret let through. The Benjamini-Hochberg
procedure bounds their share over the whole corpus. It runs apart for each encoding and band of lengths, since the tests
gain power with length. Only built-in functions are used, and no text is shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log10,
    log2,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
)

from kinfold.llm.columns import append_struct_fields, let, record, sanitize_text
from kinfold.llm.randomness import infer_encoding, randomness_p_value
from kinfold.llm.spans import pattern_spans, replace_spans, running


@dataclass(frozen=True)
class SecretPattern:
    """A known form of secret: a match of `pattern` whose value has at least `min_length` characters.

    The value is the part named by `group`, which must end the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"
CANDIDATE_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"
MIN_KEY_BITS = 96
FALSE_DISCOVERY_RATE = 0.05
# P-values are rounded up to a twentieth of a decade, which makes their histogram small and the control no weaker.
P_VALUE_BINS_PER_DECADE = 20
MAX_P_VALUE_BIN = 15 * P_VALUE_BINS_PER_DECADE


def scan_secrets(
    docs: DataFrame, *, text_col: str = "text", fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Append `secrets`, a list of (`kind`, `start`, `end`) in code points, the end exclusive; empty for a null text.

    The kinds are those of `KNOWN_PATTERNS`, which may overlap each other, and `random` for a token that the battery
    does not clear and no known secret covers. The list is sorted by start, then by kind in that order. The texts are
    read twice: first for the thresholds, in which a repeated row counts each time, and then for the spans.

    A span is a whole match, so that of an assignment starts at its keyword.
    """
    text = sanitize_text(text_col)
    return append_struct_fields(
        docs,
        struct(
            find_secret_spans(text, compute_fdr_thresholds(docs, text, fdr)).alias(
                "secrets"
            )
        ),
    )


def redact_secrets(
    docs: DataFrame,
    *,
    text_col: str = "text",
    fdr: float = FALSE_DISCOVERY_RATE,
    replacement: str = "[SECRET]"
) -> DataFrame:
    """Put `replacement` for each secret that `scan_secrets` finds; of an assignment, only for its value.

    All rows stay, and null texts stay null.
    """
    text = sanitize_text(text_col)
    thresholds = compute_fdr_thresholds(docs, text, fdr)
    redacted = let(
        text,
        lambda text: replace_spans(
            text, find_secret_spans(text, thresholds, values_only=True), replacement
        ),
    )
    return docs.withColumn(text_col, when(col(text_col).isNotNull(), redacted))


def compute_fdr_thresholds(docs: DataFrame, text: Column, fdr: float) -> dict[str, int]:
    """For each stratum that clears any token, the least p-value `step` that Benjamini-Hochberg clears.

    Every candidate of the corpus is counted. What is shuffled and collected is bounded by strata times steps.
    """
    tested = docs.select(inline(score_candidate_tokens(text)))
    histogram = tested.groupBy("stratum", "step").count()
    stratum = Window.partitionBy("stratum")
    share_as_small = F.sum("count").over(stratum.orderBy(desc("step"))) / F.sum(
        "count"
    ).over(stratum)
    cleared = histogram.withColumn("bound", fdr * share_as_small).filter(
        F.pow(10, -col("step") / P_VALUE_BINS_PER_DECADE) <= col("bound")
    )
    return dict(cleared.groupBy("stratum").min("step").collect())


def score_candidate_tokens(text: Column) -> Column:
    """The encoded tokens long enough for a key: their spans, `stratum`, and p-value as a number of `step`s below 1."""

    def judge(span: Column, encoding: Column) -> Column:
        token = span["value"]
        classes = encoding["classes"]
        band = floor(2 * log2(length(token)))
        p_value = greatest(randomness_p_value(token, classes), lit(1e-300))
        step = greatest(
            least(
                floor(-P_VALUE_BINS_PER_DECADE * log10(p_value)), lit(MAX_P_VALUE_BIN)
            ),
            lit(0),
        )
        stratum = concat_ws("/", encoding["name"], band.cast("string"))
        bits = length(token) * log2(length(array_join(classes, "")))
        return when(
            bits >= MIN_KEY_BITS,
            record(start=span["start"], end=span["end"], stratum=stratum, step=step),
        )

    candidates = pattern_spans(text, CANDIDATE_TOKEN_PATTERN)
    judged = transform(
        candidates,
        lambda span: let(
            infer_encoding(span["value"]), lambda found: judge(span, found)
        ),
    )
    return F.filter(judged, lambda token: token.isNotNull())


def find_secret_spans(
    text: Column, thresholds: Mapping[str, int], *, values_only: bool = False
) -> Column:
    """The list that `scan_secrets` describes, given the result of `clearing_steps`, or that of just the values."""
    kinds = lit([*(known.kind for known in KNOWN_PATTERNS), RANDOM_KIND])
    random = len(KNOWN_PATTERNS)
    cleared_from = map_from_arrays(
        lit(["", *thresholds]), lit([0, *thresholds.values()])
    )

    def matches(text: Column, known: SecretPattern) -> Column:
        spans = pattern_spans(text, known.pattern, known.group)
        kept = F.filter(spans, lambda span: length(span["value"]) >= known.min_length)
        if values_only and known.group:
            return transform(
                kept,
                lambda span: record(
                    start=span["end"] - length(span["value"]), end=span["end"]
                ),
            )
        return kept

    def is_uncleared(token: Column) -> Column:
        return token["step"] < coalesce(
            cleared_from[token["stratum"]], lit(MAX_P_VALUE_BIN + 1)
        )

    def sortable(spans: Column, kind: int) -> Column:
        return transform(
            spans,
            lambda span: record(start=span["start"], kind=lit(kind), end=span["end"]),
        )

    def sorted_spans(text: Column) -> Column:
        by_kind = [
            *(matches(text, known) for known in KNOWN_PATTERNS),
            F.filter(score_candidate_tokens(text), is_uncleared),
        ]
        return sort_array(
            concat(*(sortable(spans, kind) for kind, spans in enumerate(by_kind)))
        )

    def without_covered(spans: Column) -> Column:
        return let(
            array_prepend(running(spans["end"], greatest), 0),
            lambda reached: F.filter(
                spans,
                lambda span, at: (span["kind"] != random) | (span["end"] > reached[at]),
            ),
        )

    found = let(let(text, sorted_spans), without_covered)
    return transform(
        found,
        lambda span: record(
            kind=kinds[span["kind"]], start=span["start"], end=span["end"]
        ),
    )
