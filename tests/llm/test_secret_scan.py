"""Test secret detection and redaction. All keys, tokens and passwords here are synthetic."""

import random
import string

import pytest

from morrowatt.llm.secret_scan import SecretScanner
from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, random_sentence
from tests.support import collect_sorted_rows

RANDOM_KEY = "q7Zr2LmX9vKp4TbW8nYc1HsD6fGj"


def scan_secrets(spark, texts, scanner=SecretScanner()):
    rows = collect_sorted_rows(
        scanner.scan(create_documents_df(spark, enumerate(texts))), "doc_id", "secrets"
    )
    return [[tuple(span.values()) for span in spans] for _, spans in rows]


def test_known_patterns_match_leftmost_with_code_point_offsets(spark):
    rng = random.Random(1)
    fragments = [
        "PassWord",
        "api_key",
        "apikey",
        "token",
        "toKen",
        "ſecret",
        "=",
        " : ",
        '"',
        "𝒳é ",
        "\n",
    ]
    fragments += [
        "AKIA",
        "A1" * 6,
        "0f" * 8,
        "0f" * 16,
        "short",
        "long.enough",
        "token=",
        "secret: '",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(600)]
    pattern_matches = [
        [span for span in spans if not span[0].startswith("entropy")]
        for spans in scan_secrets(spark, texts)
    ]
    assert pattern_matches == list(map(brute_force.known_secrets, texts))
    assert {kind for spans in pattern_matches for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "alphabet",
    [
        string.digits,
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits,
    ],
)
def test_detects_random_strings_of_each_alphabet_with_high_recall(spark, alphabet):
    rng = random.Random(2)
    findings = scan_secrets(
        spark, [f"use {''.join(rng.choices(alphabet, k=32))} here" for _ in range(300)]
    )
    assert sum(map(bool, findings)) >= 0.95 * 300


@pytest.mark.parametrize("length", [20, 24, 32, 40])
def test_detects_full_span_of_random_keys_with_high_recall(spark, length):
    rng = random.Random(length)
    alphabet = string.ascii_letters + string.digits
    findings = scan_secrets(
        spark,
        [f"use {''.join(rng.choices(alphabet, k=length))} here" for _ in range(5000)],
    )
    assert sum(map(bool, findings)) >= 0.99 * 5000
    assert (
        sum([span[1:] for span in spans] == [(4, 4 + length)] for spans in findings)
        >= 0.98 * 5000
    )


def test_prose_and_allow_listed_strings_are_not_flagged(spark):
    benign_texts = [
        random_sentence(random.Random(3), 5000),
        "Donaudampfschifffahrtsgesellschaftskapitän and AbstractSingletonProxyFactoryBean",
        "3f2b8c1e-9d4a-4e7f-b6a5-0c1d2e3f4a5b",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "/usr/local/share/Quick-brown-fox/v12/jumps",
        "10" * 15 + " " + "aB3" * 30,
    ]
    assert scan_secrets(spark, benign_texts) == [[]] * len(benign_texts)


def test_reports_only_high_entropy_span_of_candidate(spark):
    [[(kind, start, end)]] = scan_secrets(
        spark, ["é " + "x" * 100_000 + RANDOM_KEY + "x" * 100]
    )
    assert kind == "entropy_base64"
    assert 99_995 <= start <= 100_002 and 100_030 <= end <= 100_037


def test_allow_list_does_not_suppress_known_patterns(spark):
    texts = [RANDOM_KEY, f"token={RANDOM_KEY}"]
    assert scan_secrets(spark, texts) == [
        [("entropy_base64", 0, 28)],
        [("assign", 6, 34)],
    ]
    assert scan_secrets(spark, texts, SecretScanner(allow_list=["^q7Z"])) == [
        [],
        [("assign", 6, 34)],
    ]


def test_redaction_masks_overlapping_findings_once(spark):
    docs = create_documents_df(
        spark, [(1, f"é token: {'ab12' * 9} and {RANDOM_KEY}."), (2, None)]
    )
    redacted_df = SecretScanner().redact(docs, "*")
    assert collect_sorted_rows(redacted_df, "doc_id", "redacted_text") == [
        (1, "é token: * and *."),
        (2, ""),
    ]
