"""Tests for macro payload validation. All payloads are synthetic, some intentionally malformed."""

from quoteloom.sources.macro_documents import (
    good_observations,
    parse_documents,
    rejected_records,
)
from tests.builders import document, frame
from tests.comparison import collect_sorted_rows


def build_observations_payload(*entries):
    return '{"observations": [' + ", ".join(entries) + "]}"


def valued(value):
    return '{"date": "2024-01-01", "value": ' + value + "}"


def parse_payloads(spark, payloads):
    documents = [
        document(doc_id, "X", payload) for doc_id, payload in enumerate(payloads)
    ]
    return parse_documents(frame(spark, "macro_feed", documents))


def test_parses_valid_quoted_and_unquoted_values(spark):
    cases = {
        '"2.71"': 2.71,
        "2.71": 2.71,
        "-1E+21": -1e21,
        "123456789012345678901234567890": 1.2345678901234568e29,
        '"\\u0031"': 1.0,
        '"."': None,
        "null": None,
        '7, "notes": {"value": ["x"]}': 7.0,
    }
    payload = (
        '\n{"count": [{}], '
        + build_observations_payload(*map(valued, cases))[1:]
        + "\r\n"
    )
    observations_df = good_observations(parse_payloads(spark, [payload]))
    assert collect_sorted_rows(observations_df, "entry_no", "valor") == list(
        enumerate(cases.values(), 1)
    )


def test_rejected_records_include_entry_number_and_reason(spark):
    errors_by_payload = {
        build_observations_payload(valued("1"), valued('"1d"')): [(2, "bad_value")],
        build_observations_payload('{"date": "2024-01-01"}', "{}"): [
            (1, "bad_value"),
            (2, "bad_date"),
        ],
        build_observations_payload(valued("true")): [(1, "bad_value")],
        build_observations_payload(valued("NaN")): [(0, "bad_payload")],
        build_observations_payload(valued("01")): [(0, "bad_payload")],
        build_observations_payload(valued("1"), ""): [(0, "bad_payload")],
        build_observations_payload(valued('"x"'), "[]"): [(0, "bad_payload")],
        build_observations_payload()
        + ","
        + build_observations_payload(): [(0, "bad_payload")],
        build_observations_payload().replace("obs", "Obs"): [(0, "bad_payload")],
        build_observations_payload()
        + ',{"end_of_payload":true}] junk': [(0, "bad_payload")],
        build_observations_payload(valued("1e400"), valued('"1e400"')): [
            (1, "bad_value"),
            (2, "bad_value"),
        ],
        build_observations_payload(): [],
    }
    rejected = collect_sorted_rows(
        rejected_records(parse_payloads(spark, errors_by_payload)),
        "doc_id",
        "entry_no",
        "reason",
    )
    assert rejected == [
        (doc_id, *error)
        for doc_id, errors in enumerate(errors_by_payload.values())
        for error in errors
    ]
