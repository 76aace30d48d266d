"""Tests for secret scanning. All credentials are fake."""

import math
import random
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quoteloom.llm.secret_scan import find_secrets, iter_window_entropies
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents

RANDOM_KEY = "q7Zt0xKp3VbN9sLw2RfYh6JdC1mGu8Ea"


def scan(spark, texts, **options):
    rows_by_id = collect_by_doc_id(find_secrets(documents(spark, texts), **options))
    return [
        [
            (span.kind, text[span.start : span.end])
            for span in rows_by_id[doc_id].secrets
        ]
        for doc_id, text in enumerate(texts)
    ]


@given(st.text("abc012", max_size=60), st.integers(1, 12))
def test_sliding_window_entropy_matches_brute_force(candidate, window):
    expected = [
        -sum(
            n / window * math.log2(n / window)
            for n in Counter(candidate[i:][:window]).values()
        )
        for i in range(len(candidate) - window + 1)
    ]
    assert list(iter_window_entropies(candidate, window)) == pytest.approx(
        expected, abs=1e-9
    )


def test_known_pattern_boundary_cases(spark):
    cases = {
        '🙂é Api_Key" : "abcdef"': [("assign", 'Api_Key" : "abcdef')],
        "password=abcde": [],
        "token=token :abcdef": [],
        "toKen=abcdef ſecret=abcdef": [],
        f"AKIA{'A' * 16} AKIA{'A' * 15}": [("access", f"AKIA{'A' * 16}")],
        f"{'a' * 24} {'a' * 23}": [("hex", "a" * 24)],
        f"{'0' * 23}apikey=123456": [
            ("hex", f"{'0' * 23}a"),
            ("assign", "apikey=123456"),
        ],
    }
    assert scan(spark, list(cases)) == list(cases.values())


def test_entropy_scan_detects_keys_without_known_pattern(spark):
    upper_key = "Q7ZT0XKP3VBN9SLW2RFY"
    hex_key = "9F3A61C0B7E45D28A1F07C93"
    padded = f"{'A' * 500_000}{RANDOM_KEY}{'A' * 500_000}"
    *unpadded_matches, [(kind, matched_text)] = scan(
        spark, [f"é {RANDOM_KEY}.", upper_key, hex_key, padded]
    )
    assert unpadded_matches == [
        [("entropy_mixed", RANDOM_KEY)],
        [("entropy_upper", upper_key)],
        [("entropy_hex", hex_key)],
    ]
    assert (
        kind == "entropy_mixed"
        and RANDOM_KEY in matched_text
        and len(matched_text) < 2 * len(RANDOM_KEY)
    )


def test_entropy_scan_detects_mixed_case_keys_of_at_least_twenty_characters(spark):
    keys = [RANDOM_KEY[:length] for length in range(20, 24)]
    texts = [f"use {key}{'=' * (-len(key) % 4)} here" for key in keys]
    *key_matches, identifier_matches = scan(spark, [*texts, "quickBrownFoxJumpsOver"])
    assert key_matches == [[("entropy_mixed_short", key)] for key in keys]
    assert identifier_matches == []


def test_recall_on_random_keys(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(200)
    ]
    assert sum(map(bool, scan(spark, keys))) >= 198


def test_allow_list_suppresses_entropy_matches_but_not_known_patterns(spark):
    benign_texts = [
        "the-quick-brown-fox-jumps-over-a-lazy-dog/2024",
        "quickBrownFoxJumpsOverTheLazyDog",
        "3f2b8c1e-9a47-4d06-b5e3-7c1f0a9d2e68",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert not any(scan(spark, benign_texts))
    assert all(scan(spark, benign_texts[:2] + benign_texts[3:], allow_list=[]))
    custom_list_matches = scan(
        spark, [RANDOM_KEY, f"token={RANDOM_KEY}"], allow_list=["q7.*"]
    )
    assert custom_list_matches == [[], [("assign", f"token={RANDOM_KEY}")]]


def test_handles_edge_case_rows(spark):
    assert not any(scan(spark, EDGE_CASE_TEXTS))
    duplicate_rows = find_secrets(documents(spark, [(None, RANDOM_KEY)] * 2)).collect()
    assert duplicate_rows == [(None, [("entropy_mixed", 0, 32)])] * 2
    assert scan(spark, []) == []
