"""Detect and redact credentials using known patterns and a randomness score.

All logic is built from column expressions over a single text, so scanning needs no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foregauge.llm.corpus import text_or_empty, refresh_char_count
from foregauge.llm.expressions import let, running_totals, map_adjacent_pairs
from foregauge.llm.randomness import CHARACTER, RandomnessModel

# Known patterns: assignments to sensitive names, cloud access keys and long hex strings.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_STRING = "[0-9a-f]{24,}"
MIN_ASSIGNED_VALUE_LENGTH = 6

# Candidate strings to score with the randomness model.
CANDIDATE_KEY = f"{CHARACTER}{{20,}}={{0,2}}"
# Long identifiers outnumber keys by thousands to one, so the threshold must be well above zero.
EVIDENCE_THRESHOLD_NATS = 8.0

KINDS = ["assign", "access", "hex", "random"]
SPAN_FIELDS = ["kind", "start", "end", "value_start"]


def secret_spans(
    text: Column, model: RandomnessModel, threshold: float = EVIDENCE_THRESHOLD_NATS
) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``value_start`` of every match.

    Offsets are zero-based, in code points, and ``end`` is exclusive. An assignment span starts at
    the name, and its secret at ``value_start``; for other kinds the whole span is secret. A string
    is ``random`` if it scores at least ``threshold`` nats. Each kind is matched independently, so
    spans of different kinds may overlap or coincide. Spans are sorted by start, then ``KINDS`` order.
    """

    def get_assigned_value_length(match: Column) -> Column:
        length = F.length(F.regexp_extract(match, ASSIGNMENT, 2))
        return F.when(length >= MIN_ASSIGNED_VALUE_LENGTH, length)

    def get_length_if_random(match: Column) -> Column:
        return F.when(model.log_likelihood_ratio(match) >= threshold, F.length(match))

    spans = F.concat(
        _match_spans(text, "assign", ASSIGNMENT, get_assigned_value_length),
        _match_spans(text, "access", ACCESS_KEY, F.length),
        _match_spans(text, "hex", HEX_STRING, F.length),
        _match_spans(text, "random", CANDIDATE_KEY, get_length_if_random),
    )
    return F.transform(
        F.sort_array(spans),
        lambda span: F.struct(*[span[name].alias(name) for name in SPAN_FIELDS]),
    )


def scan_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return each row's ``doc_id`` and :func:`secret_spans` as ``spans`` (empty for null text)."""
    return docs.select("doc_id", secret_spans(text_or_empty(), model).alias("spans"))


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each contiguous range of secret text with ``mask``, keeping all rows and columns.

    Only the value of an assignment is masked. Null texts and texts without secrets are unchanged.
    """
    text = F.col("text")
    redacted = let(
        secret_spans(text_or_empty(), model),
        lambda spans: F.when(
            F.size(spans) > 0, _mask_spans(text, spans, mask)
        ).otherwise(text),
    )
    return refresh_char_count(docs.withColumn("text", redacted))


def _match_spans(
    text: Column, kind: str, pattern: str, get_secret_length: Callable[[Column], Column]
) -> Column:
    """Return a span per match. ``get_secret_length`` sizes its secret suffix; null drops the match."""

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(KINDS.index(kind)).alias("order"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
            (end - get_secret_length(match)).alias("value_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.when(F.size(matches) > 0, running_totals(lengths)).otherwise(F.array())
        spans = F.zip_with(matches, ends, build_span)
        return F.filter(spans, lambda span: span["value_start"].isNotNull())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the non-secret segments of ``text`` with ``mask``.

    With starts and ends sorted separately, these segments are exactly the gaps between end k and
    start k + 1. Slicing uses a character array, because each substring call rescans from the start.
    """
    starts = F.sort_array(spans["value_start"])
    boundaries = F.arrays_zip(
        F.concat(F.array(F.lit(-1)), starts, F.array(F.length(text) + 1)).alias(
            "start"
        ),
        F.concat(F.array(F.lit(-1)), F.sort_array(spans["end"])).alias("end"),
    )

    def extract_unmasked_segments(chars: Column) -> Column:
        def extract_gap(prev_span: Column, next_span: Column) -> Column:
            gap_start = F.greatest(prev_span["end"], F.lit(0))
            segment = F.slice(
                chars,
                (gap_start + 1).cast("int"),
                (next_span["start"] - gap_start).cast("int"),
            )
            return F.when(
                prev_span["end"] < next_span["start"], F.array_join(segment, "")
            )

        return let(boundaries, lambda bounds: map_adjacent_pairs(bounds, extract_gap))

    return F.array_join(
        let(F.regexp_extract_all(text, F.lit("(?s)."), 0), extract_unmasked_segments),
        mask,
    )
