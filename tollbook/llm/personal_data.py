"""Detect personal data (PII) by regex matching, validation and context scoring, using only Spark SQL functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.functions.binding import let
from tollbook.llm.checksums import (
    extract_digits,
    passes_luhn,
    passes_mod_11,
    passes_mod_97,
    passes_routing_check,
)
from tollbook.llm.corpus import drop_null_ids, select_texts
from tollbook.llm.expressions import cumulative_sums

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

# Keywords suggesting that a nearby number is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "version|release|build|isbn|serial|invoice|order|tracking|sku|dummy|placeholder"
)
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Maps each IBAN length to the country codes that use it.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|BH|DE|GB|GE|IE|ME|RS",
    23: "AE|GI|IL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|CY|HU|LB|PL",
    29: "BR|EG|QA|UA",
    30: "JO|KW",
    31: "MT",
}


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of personal data.

    Leftmost non-overlapping matches of ``pattern`` are kept if they pass ``check``. ``score`` is the base score,
    boosted when a ``context`` keyword is nearby. ``cue`` is a cheaper prefilter regex that every match must contain.
    """

    kind: str
    cue: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str


def _digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(extract_digits(value)).between(min_digits, max_digits)


def _iban_pattern() -> str:
    alternatives = []
    for length, countries in _IBAN_COUNTRIES.items():
        n_groups, remainder = divmod(length - 4, 4)
        alternatives.append(
            f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n_groups}}}"
            + f" ?[A-Z0-9]{{{remainder}}}" * (remainder > 0)
        )
    return rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(alternatives)})\b"


# Possessive quantifiers and lookbehinds don't change the matches; they keep matching linear on long alphanumeric runs.
# These four have base scores high enough that negative context cannot push them below MIN_SCORE.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.9,
        "e-?mail|mail|contact|write|courriel|correo",
    ),
    Recogniser(
        "ip",
        r"[0-9]\.[0-9]",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        0.7,
        "ip|address|host|client|login",
    ),
    Recogniser(
        "card",
        "[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        lambda value: F.when(_digit_count_between(value, 12, 19), passes_luhn(value)),
        0.8,
        "card|credit|debit|visa|mastercard|amex|carte|karte|tarjeta",
    ),
    Recogniser(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _digit_count_between(value, 9, 15),
        0.75,
        "phone|telephone|tel|call|mobile|fax|telefon",
    ),
)

# Except for IBAN, the recognisers added here are prone to false positives, so they require a context keyword.
RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        _iban_pattern(),
        passes_mod_97,
        0.85,
        "iban|account|bank|transfer|konto",
    ),
    Recogniser(
        "ssn",
        "[0-9]-[0-9]{2}-",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        0.4,
        "ssn|social security|taxpayer",
    ),
    Recogniser(
        "routing",
        "[0-9]{9}",
        r"(?<![\w+-])[0-9]{9}(?![\w-])",
        passes_routing_check,
        0.3,
        "routing|aba|rtn",
    ),
    Recogniser(
        "health_id",
        "[0-9]{4}",
        r"(?<![\w+-])[0-9]{3} ?[0-9]{3} ?[0-9]{4}(?![\w-])",
        passes_mod_11,
        0.3,
        "nhs|patient",
    ),
    Recogniser(
        "local_phone",
        "[0-9][ .-][0-9]{4}",
        r"(?<![\w+-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        F.isnotnull,
        0.35,
        "phone|telephone|tel|call|mobile|fax",
    ),
)


def _contains_keyword(context: Column, keywords: str) -> Column:
    return context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")


def _match_spans(text: Column, recogniser: Recogniser, rank: int) -> Column:
    """Return the spans of validated matches.

    Spark does not report match offsets, so they are derived from cumulative match and gap lengths.
    """

    def build_span(match: Column, before: Column, after: Column, end: Column) -> Column:
        context = F.concat_ws(
            " ",
            F.right(before, F.lit(CONTEXT_CHARS)),
            F.left(after, F.lit(CONTEXT_CHARS)),
        )
        score_adjustment = let(
            context,
            lambda ctx: CONTEXT_BOOST * _contains_keyword(ctx, recogniser.context)
            - NEGATIVE_CONTEXT_PENALTY
            * _contains_keyword(ctx, _NEGATIVE_CONTEXT_WORDS),
        )
        score = F.round(F.least(recogniser.score + score_adjustment, F.lit(1.0)), 2)
        return F.struct(
            end - F.length(match), F.lit(rank), end, F.lit(recogniser.kind), score
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_valid_spans(ends: Column) -> Column:
            return F.transform(
                matches,
                lambda match, i: F.when(
                    recogniser.check(match),
                    build_span(match, gaps[i], gaps[i + 1], ends[i]),
                ),
            )

        return let(
            cumulative_sums(
                F.transform(
                    matches, lambda match, i: F.length(gaps[i]) + F.length(match)
                )
            ),
            build_valid_spans,
        )

    def locate_if_matched(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split(text, recogniser.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    spans = F.when(
        text.rlike(recogniser.cue),
        let(
            F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), locate_if_matched
        ),
    )
    return F.coalesce(
        F.array_compact(spans.cast(_SPANS_TYPE)), F.array().cast(_SPANS_TYPE)
    )


def personal_data_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans as structs of ``kind``, ``start``, ``end`` and ``score``. See :func:`find_personal_data`."""
    spans = F.concat(
        *[
            _match_spans(text, recogniser, rank)
            for rank, recogniser in enumerate(recognisers)
        ]
    )
    return F.transform(
        F.sort_array(F.filter(spans, lambda span: span["score"] >= min_score)),
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end", "score")]
        ),
    )


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` that score at least ``min_score``.

    Offsets are zero-based code point indices with exclusive ends. Spans of different kinds may overlap. They
    are sorted by start, with ties broken by the order of ``recognisers``. The context window extends up to
    ``CONTEXT_CHARS`` on each side and stops at an adjacent match of the same pattern. Null and empty texts have
    no spans. Duplicate input rows produce duplicate output rows. No shuffle is required.
    """
    return select_texts(docs).select(
        "doc_id",
        personal_data_spans(F.col("text"), recognisers, min_score).alias("spans"),
    )


def redact_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``<email>``.

    Overlapping spans are merged into one placeholder. Null texts are preserved.
    """
    text = F.col("text")

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substr(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = F.when(
            span["start"] >= acc["end"],
            F.concat(gap, F.lit("<"), span["kind"], F.lit(">")),
        ).otherwise("")
        return F.struct(
            F.concat(acc["text"], segment).alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    redacted = F.aggregate(
        personal_data_spans(text, recognisers, min_score),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )
    return drop_null_ids(docs).withColumn("text", redacted)
