"""Detect and mask personally identifiable information (PII) using only Spark SQL expressions, with no shuffle.

A regular expression finds candidate spans, a validator filters them, and nearby context words raise
or lower each valid span's score. The patterns are possessive and anchored at the start of a run to
avoid catastrophic backtracking and stack overflows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from hirelens.llm.frames import text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.1
NEGATIVE_CONTEXT_WORDS = "order|invoice|serial|version|isbn|tracking|part|sample"

_SPANS_TYPE = "array<struct<start:int,end:int,kind:string,score:double>>"
_BLOCK_CHARS = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)` with `value` evaluated once; a lambda would otherwise re-evaluate it per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan with `combine`, doubling the stride to avoid quadratic array appends."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals,
            lambda total, idx: when(
                idx >= stride, combine(total, totals[idx - stride])
            ).otherwise(total),
        )

    return _let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), floor(log2(size(arr) + 1))), arr, scan_step
        ),
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, idx: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + idx % 2)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda a, b: a + b,
        )
        % 10
        == 0
    )


def passes_mod97(account: Column) -> Column:
    """Check the IBAN checksum of an uppercase alphanumeric string: rotated left by four, it must equal 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_card(match: Column) -> Column:
    return _let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


def _is_iban(match: Column) -> Column:
    return _let(
        replace(match, lit(" ")),
        lambda account: F.length(account).between(15, 34) & passes_mod97(account),
    )


def _is_ipv4_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    `marker` is a prefilter: a substring the text must contain, or None to require a digit. `score` is
    the base score of a validated span, and `context` is a regex alternation of words that boost it.
    """

    kind: str
    pattern: str
    marker: str | None
    confirm: Callable[[Column], Column]
    score: float
    context: str


_PHONE_CONTEXT_WORDS = "phone|telephone|tel|mobile|cell|call|fax"

# The first five meet MIN_SCORE even with the context penalty. The last two need the context boost.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
        confirm=isnotnull,
        score=0.9,
        context="email|mail|contact|write",
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        marker=None,
        confirm=_is_ipv4_address,
        score=0.65,
        context="ip|address|host|server|client|login",
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        marker=None,
        confirm=_is_card,
        score=0.7,
        context="card|credit|debit|visa|mastercard|amex|payment",
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        marker="+",
        confirm=lambda match: F.length(_extract_digits(match)).between(9, 15),
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="iban",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        marker=None,
        confirm=_is_iban,
        score=0.8,
        context="iban|account|bank|transfer",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        marker=None,
        confirm=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        score=0.4,
        context="ssn|social security|taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![\w+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        marker=None,
        confirm=lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        score=0.35,
        context=_PHONE_CONTEXT_WORDS,
    ),
)


def find_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in a text as structs of `start`, `end`, `kind` and `score`.

    Spans are ordered by recognizer, then start. Offsets are zero-based code point positions, and `end`
    is exclusive. Spans of the same kind never overlap; spans of different kinds may. A match that fails
    validation is dropped entirely. A null or empty text has no spans.
    """
    text = text_or_empty(text)

    def run_recognizers(has_digit: Column) -> Column:
        return concat(
            *(
                when(
                    text.contains(r.marker) if r.marker else has_digit,
                    _find_validated_spans(text, r),
                ).otherwise(_empty_spans())
                for r in recognizers
            )
        )

    return F.filter(
        _let(text.rlike("[0-9]"), run_recognizers),
        lambda span: span["score"] >= min_score,
    )


def _empty_spans() -> Column:
    return array().cast(_SPANS_TYPE)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's validated spans, deriving offsets and context from the gaps between matches."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, idx: Column) -> Column:
            context_chars = lit(CONTEXT_CHARS)
            context = concat_ws(
                " ", right(gaps[idx], context_chars), left(gaps[idx + 1], context_chars)
            )
            fields = struct(
                (end - F.length(matches[idx])).alias("start"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                _let(
                    context, lambda words: _score_with_context(words, recognizer)
                ).alias("score"),
            )
            return when(recognizer.confirm(matches[idx]), fields)

        end_offsets = _prefix_scan(
            transform(
                matches, lambda match, idx: F.length(gaps[idx]) + F.length(match)
            ),
            lambda a, b: a + b,
        )
        return F.filter(
            transform(end_offsets, build_span), lambda span: span.isNotNull()
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = _let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(_empty_spans())

    return _let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score_with_context(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{words})\b").cast("int")

    adjusted_score = (
        recognizer.score
        + CONTEXT_BOOST * contains_any(recognizer.context)
        - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return least(F.round(adjusted_score, 2), lit(1.0))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a tag for its kind, such as `[EMAIL]`. Null text stays null.

    Overlapping spans are merged and tagged with the kind of the first.
    """

    def apply_masks(sorted_spans: Column, blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Indexing UTF-8 by code point requires a linear scan, so start from the nearest block.
            length = end - start
            covering_blocks = F.slice(
                blocks,
                (start / _BLOCK_CHARS).cast("int") + 1,
                (length / _BLOCK_CHARS).cast("int") + 2,
            )
            return substr(
                array_join(covering_blocks, ""), start % _BLOCK_CHARS + 1, length
            )

        def build_segment(prev_end: Column, idx: Column) -> Column:
            span = get(sorted_spans, idx)
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            tail = when(span.isNull(), slice_text(prev_end, F.length(text)))
            return tail.when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        return array_join(
            transform(
                _prefix_scan(concat(lit([0]), sorted_spans["end"]), greatest),
                build_segment,
            ),
            "",
        )

    def mask_if_needed(sorted_spans: Column) -> Column:
        blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
        return when(
            size(sorted_spans) > 0,
            _let(blocks, lambda bound_blocks: apply_masks(sorted_spans, bound_blocks)),
        ).otherwise(text)

    return _let(sort_array(spans), mask_if_needed)


def with_spans(
    documents: DataFrame, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a `spans` column with the result of `find_spans` to every row, including duplicates."""
    return documents.withColumn("spans", find_spans(text, min_score=min_score))


def redact(
    documents: DataFrame, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Mask PII in the `text` column. No rows are dropped, and texts without PII are unchanged."""
    return documents.withColumn(
        text, mask_spans(col(text), find_spans(text, min_score=min_score))
    )
