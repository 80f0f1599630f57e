"""Tests for personal data (PII) detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus, make_documents_df
from tests.support import get_data_dir, collect_sorted_rows
from tollbook.llm.personal_data import find_personal_data, redact_personal_data
from tollbook.llm.queries import document_licences, personal_data_counts


def reference_luhn_check(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and reference_luhn_check(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_pii_types_match_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [*"@.+- ()_a1😀é\n", "a@b.c", "0255.", "256.", "1.2.3.4"]
    fragments += ["4111 1111-1111 1111", "+1 (555) 010-0199", "000000"]
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 a@b.c " * 1000,
        *["".join(rng.choices(fragments, k=25)) for _ in range(500)],
    ]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(personal_data_counts(spark, str(tmp_path)).collect())
    assert len(actual) == len(texts)
    for text, row in zip(texts, actual):
        spans = reference_spans(text or "")
        expected = [":".join(map(str, span)) for span in spans]
        assert [
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in REFERENCE_RULES
        ] == expected, text
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]


def test_validates_checksums_and_scores_by_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [("iban", 4, 31, 0.85)],
        "IBAN: GB82WEST12345698765432": [("iban", 6, 28, 1.0)],
        "IBAN: GB83WEST12345698765432": [],
        "my SSN is 123-45-6789": [("ssn", 10, 21, 0.75)],
        "part 123-45-6789": [],
        "SSN 666-45-6789": [],
        "SSN" + " " * 50 + "123-45-6789": [],
        "123456780 (routing)": [("routing", 0, 9, 0.65)],
        "123456781 (routing)": [],
        "NHS 943 476 5919": [("health_id", 4, 16, 0.65)],
        "NHS 943 476 5918": [],
        "call (555) 010-0199": [("local_phone", 5, 19, 0.7)],
        "version 1.2.3.4": [("ip", 8, 15, 0.5)],
        "card 4111111111111111": [("card", 5, 21, 1.0)],
        "card 4111111111111112": [],
    }
    actual = sorted(find_personal_data(make_corpus(spark, list(cases))).collect())
    assert {
        text: list(map(tuple, row.spans)) for text, row in zip(cases, actual)
    } == cases


def test_long_runs_avoid_stack_overflow_and_excessive_backtracking(spark):
    texts = [
        prefix + " @ 1.1 a@b.c"
        for prefix in ("7" * 300_000, "1 " * 150_000, "a" * 300_000)
    ] + ["x@y" + ".z" * 100_000]
    actual = sorted(find_personal_data(make_corpus(spark, texts)).collect())
    assert [[(span.kind, span.end) for span in row.spans] for row in actual] == [
        [("email", len(t))] for t in texts
    ]


def test_redaction_duplicate_rows_and_empty_input(spark):
    rows = [{"doc_id": 1, "text": "😀 a@1.2.3.4 or 10.0.0.1."}] * 2 + [{"doc_id": 2}]
    redacted_df = redact_personal_data(make_documents_df(spark, rows))
    assert collect_sorted_rows(redacted_df, "text", "spans") == [
        ("😀 <email> or <ip>.", "other")
    ] * 2 + [(None, "other")]
    assert find_personal_data(make_documents_df(spark, rows)).count() == 3
    assert find_personal_data(make_corpus(spark, [])).isEmpty()


def test_query_plans_have_no_python_udfs_or_shuffles(spark, capsys):
    for query in (personal_data_counts, document_licences):
        query(spark, get_data_dir("sf0.001")).explain()
        assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)
