"""Detect and redact credentials using built-in Spark functions, without a shuffle.

Three regexes match known secret formats. Any other long run of key-like characters is flagged if
character-level Markov models rate it far more likely to be random than to be an identifier.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exists,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
    zip_with,
)

from cotejo.llm.corpus import text_or_empty
from cotejo.llm.expressions import let, prefix_scan
from cotejo.llm.markov import RandomnessModel

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "[0-9a-f]{32,}"
_CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"
_SPAN_OUTPUT_FIELDS = ("kind", "start", "end")
_SPANS_SCHEMA = "array<struct<start int, rank int, end int, kind string>>"


def _running_max_end(spans: Column) -> Column:
    """For spans sorted by start, return the maximum end before each span, then the overall maximum."""
    return prefix_scan(concat(array(lit(0)), spans["end"]), greatest)


def _find_match_spans(
    text: Column,
    rank: int,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of matches passing ``predicate``, located by summing gap and match lengths."""

    def build_span(match: Column, end: Column) -> Column:
        fields = struct(end - length(match), lit(rank), end, lit(kind))
        return when(predicate(match), fields)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = array_compact(
            zip_with(matches, prefix_scan(lengths, add), build_span)
        ).cast(_SPANS_SCHEMA)
        return when(exists(matches, predicate), spans).otherwise(
            array().cast(_SPANS_SCHEMA)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def find_secret_spans(
    text: Column, model: RandomnessModel, min_log_ratio: float = 12.0
) -> Column:
    """Return a text's secrets as an array of ``(kind, start, end)``, in code points, end exclusive.

    Matches of each kind are leftmost-first and non-overlapping. Spans are sorted by start and then
    by kind, in this order:

    - ``assign``: a password, secret, token or API key assigned a value of 8 or more characters,
      spanning from the name to the end of the value;
    - ``access``: an access key id of 16 or more characters;
    - ``hex``: 32 or more lower-case hexadecimal digits;
    - ``random``: 16 or more key-like characters with a log-likelihood ratio of at least
      ``min_log_ratio``, unless an earlier span already covers them.
    """
    rules = zip(
        (*PATTERN_KINDS, RANDOM_KIND),
        (_ASSIGNMENT_PATTERN, _ACCESS_KEY_PATTERN, _HEX_PATTERN, _CANDIDATE_PATTERN),
        (
            lambda match: length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 8,
            isnotnull,
            isnotnull,
            lambda match: model.log_likelihood_ratio(match) >= min_log_ratio,
        ),
    )

    def filter_span(span: Column, prev_end: Column) -> Column:
        should_keep = (span["kind"] != RANDOM_KIND) | (span["end"] > prev_end)
        return when(
            should_keep,
            struct(*(span[name].alias(name) for name in _SPAN_OUTPUT_FIELDS)),
        )

    spans_by_kind = (
        _find_match_spans(text, rank, *rule) for rank, rule in enumerate(rules)
    )
    sorted_spans = sort_array(concat(*spans_by_kind))
    return let(
        sorted_spans,
        lambda spans: array_compact(
            zip_with(spans, _running_max_end(spans), filter_span)
        ),
    )


def redact_spans(text: Column, spans: Column, marker: str = "[SECRET]") -> Column:
    """Replace each group of overlapping spans in the text with a single marker."""

    def replace_spans(sorted_spans: Column, utf32: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            start = coalesce(span["start"], (length(utf32) / 4).cast("int"))
            segment = substring(utf32, 4 * prev_end + 1, 4 * (start - prev_end))
            # Decoding strips one leading byte order mark, so prepend one to preserve any in the text.
            segment = decode(concat(lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")
            return when(
                span["start"] >= prev_end, concat(segment, lit(marker))
            ).otherwise(segment)

        return array_join(
            zip_with(sorted_spans, _running_max_end(sorted_spans), build_segment), ""
        )

    def redact(sorted_spans: Column) -> Column:
        # Fixed-width UTF-32 is sliced in constant time, whereas UTF-8 is rescanned for every segment.
        redacted = let(
            encode(text, "UTF-32"), lambda utf32: replace_spans(sorted_spans, utf32)
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    return let(spans, redact)


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row by applying ``find_secret_spans`` to its full text.

    A null or empty text has no spans. Spans with the same start are ordered by kind. Null ids and
    duplicate rows pass through, other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    return docs.select(
        "doc_id", find_secret_spans(text_or_empty(), model).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace the secrets in ``text`` with the marker, preserving all rows and columns.

    Null texts and texts without secrets are unchanged.
    """
    text = col("text")
    return docs.withColumn(
        "text", redact_spans(text, find_secret_spans(text_or_empty(), model), marker)
    )
