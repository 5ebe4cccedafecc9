"""Detect and redact credentials in a single scan, without a shuffle.

An Aho-Corasick automaton finds the keywords that secrets start with. Each rule's regex runs only at those positions,
anchored at the keyword, and a match must then pass the rule's validator, such as a checksum test. Bare hex strings
have no keyword, so the automaton also scans a character-class view of the text in which all lowercase hex digits map
to the same symbol.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from fitloom.functions.columns import ColumnOrName, as_column
from fitloom.llm.batches import make_sliced_udf, sanitize_utf8
from fitloom.llm.checksums import (
    has_valid_base58_checksum,
    has_valid_bech32_checksum,
    has_valid_crc32,
)

PLACEHOLDER = "[REDACTED]"
HEX_DIGIT = "H"
CHAR_CLASS_TABLE = bytes(
    ord(HEX_DIGIT) if code in b"0123456789abcdef" else 0 for code in range(256)
)
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match must start with one of ``keywords``, each either lowercase ASCII text or a run of ``HEX_DIGIT``.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool


SECRET_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule(
        "access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretRule("hex", (HEX_DIGIT * 24,), r"[0-9a-f]+"),
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36,}",
        lambda match: has_valid_crc32(match[0]),
    ),
    SecretRule(
        "npm",
        ("npm_",),
        r"\bnpm_[A-Za-z0-9]{36}\b",
        lambda match: has_valid_crc32(match[0]),
    ),
    SecretRule(
        "age",
        ("age-secret-key-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        lambda match: has_valid_bech32_checksum(match[0]),
    ),
    SecretRule(
        "wallet",
        ("xprv",),
        r"\bxprv[1-9A-HJ-NP-Za-km-z]{107}\b",
        lambda match: has_valid_base58_checksum(match[0]),
    ),
    SecretRule(
        "pem",
        ("-----begin ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----(?:[^-]|-(?!----))++-----END \1-----",
    ),
)


class SecretScanner:
    """Find secrets matching ``rules`` in texts of any length, without truncation.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped but still
    consumes its input. Matches of different kinds may overlap. Rows are processed independently, so duplicate rows
    get identical results and empty input returns an empty DataFrame.
    """

    def __init__(self, rules: Sequence[SecretRule] = SECRET_RULES):
        self._rules = tuple(rules)
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def scan(
        self, docs: DataFrame, text: str = "text", output: str = "spans"
    ) -> DataFrame:
        """Add or replace the ``output`` column with an array of (kind, start, end) spans, one per detected secret.

        Positions are zero-based code point offsets with exclusive ends. Spans are sorted by start, then by rule
        order. Null or empty text gives an empty array.
        """

        def scan_batch(texts: pa.Array) -> pa.Array:
            return pa.array(map(self._spans, texts.to_pylist()), SPANS_TYPE)

        scan_udf = make_sliced_udf(
            scan_batch, "array<struct<kind: string, start: int, end: int>>"
        )
        return docs.withColumn(output, scan_udf(sanitize_utf8(text)))

    def redacted(self, text: ColumnOrName, placeholder: str = PLACEHOLDER) -> Column:
        """Replace each secret, or group of overlapping secrets, with ``placeholder``. Nulls are preserved."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                (self._redact(value, placeholder) for value in texts.to_pylist()),
                pa.string(),
            )

        return when(
            as_column(text).isNotNull(),
            make_sliced_udf(redact_batch, "string")(sanitize_utf8(text)),
        )

    @cached_property
    def _keywords(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(self._rules):
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (rule_idx, len(keyword))]
                )
        automaton.make_automaton()
        return automaton

    def _spans(self, text: str) -> list[Span]:
        # Encode one byte per code point so that offsets in both views match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        hits = [
            (last_idx + 1 - length, rule_idx)
            for view in (ascii_bytes.lower(), ascii_bytes.translate(CHAR_CLASS_TABLE))
            for last_idx, rule_entries in self._keywords.iter(view.decode())
            for rule_idx, length in rule_entries
        ]
        spans, last_end_by_rule = [], defaultdict(int)
        for start, rule_idx in sorted(hits):
            if start >= last_end_by_rule[rule_idx] and (
                match := self._patterns[rule_idx].match(text, start)
            ):
                last_end_by_rule[rule_idx] = match.end()
                if self._rules[rule_idx].is_valid(match):
                    spans.append((self._rules[rule_idx].kind, *match.span()))
        return spans

    def _redact(self, text: str, placeholder: str) -> str:
        segments, cursor = [], 0
        for _, start, end in self._spans(text):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return placeholder.join([*segments, text[cursor:]])
