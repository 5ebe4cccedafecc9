"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import hashlib
import random
import zlib

from fitloom.llm.checksums import (
    BASE58_ALPHABET,
    BASE62_ALPHABET,
    has_valid_bech32_checksum,
)
from fitloom.llm.secrets import SecretScanner
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secre",
        "secret",
        "token",
        "toKen",
        "api_key",
        "APIKEY",
        "AKIA",
        "akia",
    ),
    *(
        "=",
        ":",
        " ",
        "  ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "abc",
        "0123456789ab",
        "ABCDEFGH",
        "x+/_.-",
    ),
]


def spelled(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def detect_secrets(spark, texts):
    rows = sorted(
        SecretScanner().scan(create_documents_df(spark, enumerate(texts))).collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]


def test_anchored_search_matches_brute_force_scan(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(1_500)] + [
        generate_text(0, 30_000) + " token=abcdef"
    ]
    rows = SecretScanner().scan(create_documents_df(spark, enumerate(texts))).collect()
    assert all(row.spans == brute_force.find_secret_spans(row.text) for row in rows)
    assert {span.kind for row in rows for span in row.spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_only_tokens_with_valid_checksums(spark):
    body = "MadeUpForTheTest" + "X" * 14
    body_with_checksum = body + spelled(zlib.crc32(body.encode()), BASE62_ALPHABET, 6)
    key = bytes.fromhex("0488ade4") + bytes(74)
    wallet_key = spelled(
        int.from_bytes(key + hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]),
        BASE58_ALPHABET,
        111,
    )
    valid = {
        "github": f"ghp_{body_with_checksum}",
        "npm": f"npm_{body_with_checksum}",
        "wallet": wallet_key,
    }
    corrupted = [token[:10] + "z" + token[11:] for token in valid.values()]
    detected = detect_secrets(
        spark, [f"é {token}." for token in [*valid.values(), *corrupted]]
    )
    assert detected == [[pair] for pair in valid.items()] + [[]] * 3


def test_bech32_checksum_accepts_spec_test_vectors():
    assert has_valid_bech32_checksum("A12UEL5L") and has_valid_bech32_checksum(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert not has_valid_bech32_checksum("A12UEL5M")


def test_pem_blocks_require_end_marker(spark):
    block = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: made up\n-----END RSA PRIVATE KEY-----"
    assert detect_secrets(spark, [f"x\n{block}\ny", block[:-10]]) == [
        [("pem", block)],
        [],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, odd_docs):
    scanner = SecretScanner()
    text = f"😀 token = '{'ab' * 20}' and AKIA{'X' * 16}."
    redacted = (
        create_documents_df(spark, [(0, text)])
        .select(scanner.redacted("text"))
        .first()[0]
    )
    assert redacted == "😀 [REDACTED]' and [REDACTED]."
    assert all(
        before == after
        for before, after in odd_docs.select("text", scanner.redacted("text")).collect()
    )


def test_scan_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert [row.spans for row in SecretScanner().scan(odd_docs).collect()] == [
        []
    ] * len(EDGE_CASE_ROWS)
    assert SecretScanner().scan(no_docs).collect() == []
