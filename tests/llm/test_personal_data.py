"""Tests for PII detection and masking. All addresses, numbers and credentials here are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    make_edge_case_documents,
    read_rows,
)
from tiffin.llm import queries
from tiffin.llm.personal_data import find_personal_data, mask_personal_data, find_spans

FRAGMENTS = [
    *"@@..--++  ()a1é",
    "0",
    "255",
    "256",
    "b.c",
    "1.2",
    "+1",
    "4111",
    "4111111111111111",
    "555 0100",
    "🙂",
]


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_parsers_match_reference_patterns(text):
    assert find_spans(text) == plain.find_pii_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a@b.c@d.e, a@b.c_x@d.e", ["a@b.c", "a@b.c", "_x@d.e"]),
        ("999.1.2.3.4 and 1.2.3.4.5.6.7.0008", ["1.2.3.4", "5.6.7.0008"]),
        ("4111-1111 1111-1111 but 4111111111111112", ["4111-1111 1111-1111"]),
        ("call +1 (555) 555-0100. Not +1 555", ["+1 (555) 555-0100"]),
        (
            "(see https://example.org/~ann?id=7). Not http:// or http://x",
            ["https://example.org/~ann?id=7"],
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 OK, IBAN GB83WEST12345698765432",
            ["GB82 WEST 1234 5698 7654 32"],
        ),
        (
            "Account no. 12345678, SSN: 000-12-3456, account 12, discount 12345678",
            ["12345678", "000-12-3456"],
        ),
        (
            'db_password=hunter2. token = "0a1b2c3d"; my secret: patience',
            ["hunter2", "0a1b2c3d"],
        ),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    assert [text[start:end] for _, start, end in find_spans(text)] == expected


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "a@",
        "1",
        "1.",
        "1.1 ",
        "+1",
        "token=",
        "IBAN ",
        "IBAN",
        "a@b.c_",
        "http://",
    ],
)
def test_adversarial_input_is_parsed_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 20_000 + "1" * 20_000 + ".1.1.1@")
    assert time.process_time() - start_time < 5


def test_handles_edge_cases_and_uses_code_point_offsets(spark):
    documents = [*make_edge_case_documents(), (20, "🙂 é ann@example.org")]
    expected = [
        (doc_id, [("email", 4, 19)] if doc_id == 20 else []) for doc_id, _ in documents
    ]
    assert_rows_equal(find_personal_data(make_documents_df(spark, documents)), expected)
    assert_rows_equal(find_personal_data(make_documents_df(spark, [])), [])


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    documents_df = make_documents_df(
        spark,
        [
            *make_edge_case_documents(),
            (20, "root@10.0.0.1 or 10.0.0.2, http://example.org é"),
        ],
    )
    masked_df = mask_personal_data(documents_df, keep=["url"])
    assert masked_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        masked_df.select("doc_id", "text"),
        [*make_edge_case_documents(), (20, "[EMAIL] or [IP], http://example.org é")],
    )


def test_personal_data_report_matches_reference(spark, medium):
    expected = []
    for doc_id, text in read_rows(medium):
        spans = plain.find_pii_spans(text)
        counts = [
            sum(span[0] == pii_type for span in spans) for pii_type in plain.PATTERNS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                plain.sha256_hex(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert_rows_equal(queries.personal_data(spark, medium).drop("spans"), expected)
