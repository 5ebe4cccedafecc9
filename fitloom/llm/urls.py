"""Filter pages by URL using allow/block rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and the path, so it generalises to
unseen sites whose names resemble labelled ones. Filtering reads only the URL column and requires no shuffle.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, regexp_extract

from fitloom.functions.columns import ColumnOrName
from fitloom.functions.randomness import splitmix64
from fitloom.llm.batches import build_list_array, make_sliced_udf, sanitize_utf8
from fitloom.llm.text import lower_ascii, with_struct_fields
from fitloom.operators.regression.sparse import SparseModel, fit_sparse
from fitloom.operators.sparse import SPARSE_ROW_TYPE
from fitloom.plans.bounded import collect_at_most

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
MAX_RULES = 1_000_000
# Neither character can occur in a host or a path, so they are safe to use as start and end markers.
OPENING, CLOSING = "?", "#"


class UrlRule(NamedTuple):
    """A rule that applies to ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


class RuleSet:
    """Rules indexed by host and path. Matching a URL takes one lookup per domain suffix and rule path length."""

    def __init__(self, rules: Iterable[UrlRule] = ()):
        self._verdicts: dict[tuple[str, str], str] = {}
        self._path_lengths: dict[str, set[int]] = {}
        for verdict, host, path in sorted(rules):
            if verdict not in (ALLOW, BLOCK) or not host:
                raise ValueError(
                    f"a rule must {ALLOW} or {BLOCK} a host: {verdict} {host}{path}"
                )
            host = host.encode().lower().decode()
            self._verdicts[host, path] = verdict
            self._path_lengths.setdefault(host, set()).add(len(path))
        self._most_labels = max(
            (host.count(".") + 1 for host in self._path_lengths), default=0
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load ``verdict``, ``host`` and ``path`` rows. A null path matches all paths; other nulls drop the row."""
        rules = (
            table.dropna(subset=["verdict", "host"])
            .select("verdict", "host", sanitize_utf8("path"))
            .distinct()
        )
        return cls(
            UrlRule(*row) for row in collect_at_most(rules, MAX_RULES, "URL rules")
        )

    def match(self, host: str, path: str) -> tuple[str, str] | tuple[None, None]:
        """Return the longest matching rule, as its concatenated host and path, and its verdict.

        Ties go to the rule with the longer host. If two rules conflict, block takes precedence over allow.
        """
        labels = host.rsplit(".", self._most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        candidates = (
            (domain, path[:length])
            for domain in domains
            for length in self._path_lengths.get(domain, ())
        )
        if not (matches := [rule for rule in candidates if rule in self._verdicts]):
            return None, None
        longest = max(matches, key=lambda rule: len(rule[0]) + len(rule[1]))
        return "".join(longest), self._verdicts[longest]


@dataclass(frozen=True)
class UrlParams:
    """Character n-grams of the given ``sizes`` are hashed into ``buckets``. A score >= ``threshold`` blocks a URL."""

    sizes: Sequence[int] = (3, 4, 5)
    buckets: int = 2**17
    penalty: float = 0.02
    tolerance: float = 1e-5
    threshold: float = 0.5


@dataclass(frozen=True)
class UrlFilter:
    rules: RuleSet
    model: SparseModel
    params: UrlParams

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        rules: RuleSet = RuleSet(),
        url: str = "url",
        label: str = "blocked",
        params: UrlParams = UrlParams(),
    ) -> Self:
        """Train on all URLs labelled 1 (block) or 0 (allow). Other labels are ignored.

        URLs are deduplicated by host and path, and count as blocked if any duplicate is labelled 1. If either class
        has no examples, including for an empty table, every URL scores 0 and only the rules can block.
        """
        valid_rows = labelled.filter(col(label).isin(0, 1)).select(
            _extract_address(url), col(label).cast("int")
        )
        examples = (
            valid_rows.toDF("address", "label")
            .groupBy("address")
            .agg(F.max("label").alias("label"))
        )
        if examples.select("label").distinct().count() < 2:
            return cls(
                rules, SparseModel("gaussian", 0.0, np.zeros(params.buckets)), params
            )
        features = make_sliced_udf(
            partial(extract_address_features, params=params), SPARSE_ROW_TYPE
        )("address")
        fit_result = fit_sparse(
            examples,
            features,
            "label",
            params.buckets,
            "binomial",
            params.penalty,
            params.tolerance,
        )
        return cls(rules, fit_result.model, params)

    def judge(self, pages: DataFrame, url: str = "url") -> DataFrame:
        """Add ``host``, ``path``, the matched ``rule`` (null if none), the ``verdict`` and the classifier ``score``.

        Existing columns with those names are overwritten. A URL that is null or has no ``://`` gets an empty host and
        path, which match no rule and get the baseline score. URLs are never truncated, duplicate rows are preserved
        and get identical results, and empty input gives empty output.
        """
        classify_udf = make_sliced_udf(
            self._judge_stretch,
            "host string, path string, rule string, verdict string, score double",
        )
        return with_struct_fields(pages, classify_udf(_extract_address(url)))

    def allows(self, url: ColumnOrName) -> Column:
        """Return a boolean column that is true where ``judge`` would allow the URL."""
        verdict_udf = make_sliced_udf(
            lambda addresses: self._judge_stretch(addresses).field("verdict"), "string"
        )
        return verdict_udf(_extract_address(url)) == ALLOW

    def _judge_stretch(self, addresses: pa.Array) -> pa.StructArray:
        hosts, paths = _split_host_and_path(addresses)
        matches = zip(*map(self.rules.match, hosts.to_pylist(), paths.to_pylist()))
        rules, rule_verdicts = (pa.array(column, pa.string()) for column in matches)
        scores = self.model.predict_batch(
            extract_address_features(addresses, self.params)
        )
        verdicts = pc.coalesce(
            rule_verdicts,
            pc.if_else(pc.greater_equal(scores, self.params.threshold), BLOCK, ALLOW),
        )
        fields = {
            "host": hosts,
            "path": paths,
            "rule": rules,
            "verdict": verdicts,
            "score": scores,
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def extract_address_features(addresses: pa.Array, params: UrlParams) -> pa.StructArray:
    """Return sparse rows with one entry per lowercased character n-gram. Hosts and paths are hashed separately.

    Each value is ``1 / sqrt(n)`` for a host or path with ``n`` n-grams, so that a long path cannot outweigh its host.
    """
    ngrams = [
        _hash_char_ngrams(part, seed, params)
        for seed, part in enumerate(_split_host_and_path(addresses))
    ]
    row_indices, buckets, values = map(np.concatenate, zip(*ngrams))
    order = np.argsort(row_indices, kind="stable")
    offsets = np.searchsorted(row_indices[order], np.arange(len(addresses) + 1))
    columns = [
        build_list_array(entries[order], offsets) for entries in (buckets, values)
    ]
    return pa.StructArray.from_arrays(columns, ["positions", "values"])


def _hash_char_ngrams(
    parts: pa.Array, seed: int, params: UrlParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash bucket and value of every n-gram."""
    padded = pc.binary_join_element_wise(OPENING, pc.ascii_lower(parts), CLOSING, "")
    code_points = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), "<u4")
    char_rows = np.repeat(
        np.arange(len(parts), dtype=np.int32), pc.utf8_length(padded).to_numpy()
    )
    hashes = splitmix64(np.full(len(code_points), seed), 0)
    ngrams = []
    for size in range(1, max(params.sizes) + 1):
        last_chars = code_points[size - 1 :]
        hashes = splitmix64(hashes[: len(last_chars)], last_chars)
        if size in params.sizes:
            is_same_row = char_rows[: len(last_chars)] == char_rows[size - 1 :]
            ngrams.append(
                (
                    char_rows[size - 1 :][is_same_row],
                    (hashes[is_same_row] % params.buckets).astype(np.int64),
                )
            )
    row_indices, buckets = map(np.concatenate, zip(*ngrams))
    return row_indices, buckets, np.bincount(row_indices)[row_indices] ** -0.5


def _extract_address(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host and the path, from after the first ``://`` up to any query or fragment."""
    host, path = (
        regexp_extract(sanitize_utf8(url), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return concat(lower_ascii(host), path)


def _split_host_and_path(addresses: pa.Array) -> list[pa.Array]:
    return pc.extract_regex(addresses, r"(?s)^(?P<host>[^/]*)(?P<path>.*)").flatten()
