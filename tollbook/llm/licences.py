"""Rule-based licence detection by sentence matching (German, Manabe and Inoue, 2010), using only Spark SQL functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.functions.binding import let
from tollbook.llm.corpus import select_texts
from tollbook.llm.licence_rules import (
    CATEGORIES,
    KEYWORD_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
)

UNKNOWN = "_"

# Don't split on a single newline (notices are line-wrapped), the full stop in "v. 2", or a colon within a grant.
_SENTENCE_END = r"[.!?:](?<!\b[vV]\.)(?<!-Identifier:| software:)\s|\n[ \t\r#*/;-]*+\n"
# SPDX tags and copyright lines count as separate sentences even without a full stop.
_STANDALONE_LINE = r"(?im)^([ \t#*/;-]*+(?:spdx-license-identifier:|copyright (?:\(c\) |© )?\d{4}|all rights reserved).*+)$"


def normalise_sentence(sentence: Column) -> Column:
    """Lowercase, collapse non-alphanumeric runs to single spaces, and replace "licence" with "license"."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.replace(words, F.lit("licence"), F.lit("license"))


def _first_match(value: Column, patterns: Sequence[tuple[str, str]]) -> Column:
    return F.coalesce(
        *[F.when(value.rlike(pattern), name) for name, pattern in patterns]
    )


def sentence_sequence(
    text: Column,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    cue: str = KEYWORD_PATTERN,
) -> Column:
    """Encode a text as a string of ``<id>`` sentence tokens, collapsing consecutive unknown sentences into one ``<_>``."""

    def classify_sentence(sentence: Column) -> Column:
        sentence_id = let(
            normalise_sentence(sentence),
            lambda words: _first_match(words, list(sentence_patterns.items())),
        )
        # Fragments without letters, such as clause numbers, are not sentences and get no ID.
        return F.coalesce(
            F.when(sentence.rlike(f"(?i){cue}"), sentence_id),
            F.when(sentence.rlike(r"\p{L}"), UNKNOWN),
        )

    sentences = F.split(
        F.regexp_replace(text, _STANDALONE_LINE, "\n\n$1\n\n"), _SENTENCE_END
    )
    joined = F.concat(
        F.lit("<"),
        F.array_join(F.transform(sentences, classify_sentence), "><"),
        F.lit(">"),
    )
    collapsed = F.regexp_replace(joined, f"(?:<{UNKNOWN}>)++", f"<{UNKNOWN}>")
    return F.when(text.rlike(f"(?i){cue}"), collapsed).otherwise("")


def _rule_pattern(rule: str) -> str:
    token_patterns = [
        f"(?:<{token.rstrip('?')}>){'?' * token.endswith('?')}"
        for token in rule.split()
    ]
    # "All rights reserved" directly before a licence is part of the copyright notice and does not restrict the grant.
    return "(?:<Reserved>(?:<Copyright>|<Reserved>)*+)?" + "".join(token_patterns)


def scan_licences(
    docs: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    cue: str = KEYWORD_PATTERN,
) -> DataFrame:
    """Return each row's ``doc_id``, ``licences``, most restrictive ``category`` and matched ``sentence_ids``.

    Rules are matched left to right against the sequence of sentence IDs. If several rules match at the same
    sentence, the first listed takes precedence. Licences are deduplicated and listed in order of appearance.
    Null or empty texts, and texts without a notice, get empty arrays and the category ``none``. Duplicate
    input rows produce duplicate output rows. No shuffle is required.
    """
    patterns = [(licence, _rule_pattern(rule)) for licence, rule in rules]
    matches = F.regexp_extract_all(
        "sequence", F.lit("|".join(pattern for _, pattern in patterns)), 0
    )
    anchored_patterns = [(licence, f"^{pattern}$") for licence, pattern in patterns]
    detected = (
        select_texts(docs)
        .select(
            "doc_id",
            sentence_sequence(F.col("text"), sentence_patterns, cue).alias("sequence"),
        )
        .select(
            "doc_id",
            F.array_distinct(
                F.transform(
                    matches, lambda match: _first_match(match, anchored_patterns)
                )
            ).alias("licences"),
            F.regexp_extract_all("sequence", F.lit(f"<([^>{UNKNOWN}][^>]*)>"), 1).alias(
                "sentence_ids"
            ),
        )
    )
    categories = [
        F.when(F.arrays_overlap("licences", F.lit(list(licences))), name)
        for name, licences in CATEGORIES.items()
    ]
    category = F.coalesce(
        *categories, F.when(F.size("licences") > 0, "unrecognised"), F.lit("none")
    )
    return detected.select(
        "doc_id", "licences", category.alias("category"), "sentence_ids"
    )
