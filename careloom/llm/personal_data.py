"""Detect and mask personal data (PII) with built-in Spark functions, in one pass without a shuffle.

A regular expression finds candidate spans of each kind, a validator such as a checksum confirms
them, and context words around a span raise or lower its score.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    forall,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from careloom.llm.columns import let
from careloom.llm.texts import text_or_empty

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.4

# Words that suggest a value is a placeholder or some other sort of number.
NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "example",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "version",
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits ends in a valid Luhn check digit."""

    def luhn_term(char: Column, i: Column) -> Column:
        weighted = (F.ascii(char) - ord("0")) * (1 + i % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN, without spaces, has valid mod-97 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        as_digit = remainder * 10 + F.ascii(char) - ord("0")
        as_letter = remainder * 100 + F.ascii(char) - ord("A") + 10
        return when(char <= "9", as_digit).otherwise(as_letter) % 97

    rotated = concat(substr(iban, lit(5)), F.left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: let(
        _extract_digits(value),
        lambda digits: length(digits).between(min_digits, max_digits)
        & passes_luhn(digits),
    )


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_iban(value: Column) -> Column:
    iban = replace(value, lit(" "))
    return length(iban).between(15, 34) & passes_mod_97(iban)


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII.

    ``pattern`` is matched left to right without overlaps; a match that fails ``confirms`` is
    dropped and its substrings are not retried. Every match must contain a digit or an ``@``.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting_words: tuple[str, ...]


# Possessive quantifiers and lookbehinds keep matching linear and stack-safe on very long inputs.
# These four score high enough to be reported regardless of context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        0.8,
        ("contact", "email", "mail", "write"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.65,
        ("address", "client", "host", "ip", "server"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(16, 19),
        0.75,
        ("card", "credit", "debit", "mastercard", "payment", "visa"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
        0.65,
        ("call", "fax", "mobile", "phone", "tel", "telephone"),
    ),
)

# Of these, only the IBAN scores high enough to be reported without a supporting context word.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        0.8,
        ("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        "short_card",
        r"(?<![0-9])(?<![0-9][ -])[34](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
        _make_card_validator(13, 15),
        0.3,
        ("amex", "card", "credit", "diners", "payment", "visa"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        0.3,
        ("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        0.3,
        ("call", "fax", "mobile", "phone", "tel", "telephone"),
    ),
)


def detect_and_mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``pii_spans`` and ``masked_text`` columns, computed from each row's full ``text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score`` of
    at least ``min_score``. Spans are ordered as in ``recognizers``, then by start; spans of
    different kinds may overlap. ``masked_text`` replaces each span with ``[KIND]``, and overlapping
    spans are merged into one placeholder, named after the span that starts first.

    A null or empty text has no spans and is left unchanged. Rows are processed independently, so
    duplicates are preserved and empty input produces empty output. Other columns pass through, null
    or not, except that existing columns with either output name are overwritten.
    """
    text = text_or_empty()
    candidates = concat(
        *(_find_validated_spans(text, recognizer) for recognizer in recognizers)
    )
    spans = when(
        text.rlike("[0-9@]"),
        F.filter(candidates, lambda span: span["score"] >= min_score),
    ).otherwise(array().cast(SPANS_TYPE))
    spans_col = col("pii_spans")
    masked = when(size(spans_col) > 0, _mask_spans(text, spans_col)).otherwise(
        col("text")
    )
    return docs.withColumn("pii_spans", spans).withColumn("masked_text", masked)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return scored spans for valid matches, deriving offsets and context from the gaps between."""

    def build_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_span(end: Column, i: Column) -> Column:
            span = struct(
                lit(recognizer.kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return when(recognizer.confirms(values[i]), span)

        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return F.filter(
            transform(_prefix_scan(lengths, add), build_span),
            lambda span: span.isNotNull(),
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    gap_texts = split(text, recognizer.pattern)
    return let(struct(matches.alias("values"), gap_texts.alias("gaps")), build_spans)


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    def adjust_score(context: Column) -> Column:
        def contains_any(words: Sequence[str]) -> Column:
            return context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")

        bonus = POSITIVE_CONTEXT_BONUS * contains_any(recognizer.supporting_words)
        penalty = NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
        return F.round(least(recognizer.score + bonus - penalty, lit(1.0)), 2)

    width = lit(CONTEXT_CHARS)
    return let(
        concat_ws(" ", F.right(before, width), F.left(after, width)), adjust_score
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers.

    Each step doubles the stride (a Hillis-Steele scan). Appending to an accumulator instead would
    copy it for every element, which is quadratic in the number of matches in a text.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0))),
        )

    def scan(arr: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(arr) + 1))), arr, scan_step)

    return let(values, scan)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with ``[KIND]`` placeholders, merging those that overlap.

    UTF-32 is fixed-width, so the text can be sliced by code point without scanning from its start.
    """

    def build_masked_text(fields: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = substring(fields["wide"], 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), encoded), "UTF-32")

        def mask_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(fields["covered"], i - 1), lit(0))
            mask = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), mask),
            )

        masked_prefix = array_join(transform(fields["spans"], mask_segment), "")
        return concat(
            masked_prefix, slice_text(array_max(fields["covered"]), length(text))
        )

    sorted_spans = array_sort(spans, lambda left, right: left["start"] - right["start"])
    parts = struct(
        encode(text, "UTF-32").alias("wide"),
        sorted_spans.alias("spans"),
        _prefix_scan(sorted_spans["end"], greatest).alias("covered"),
    )
    return let(parts, build_masked_text)
