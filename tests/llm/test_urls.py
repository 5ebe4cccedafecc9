"""Tests for URL filtering. All URLs and labels are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm import jobs
from fitloom.llm.tables import URL_LABELS, URL_RULES
from fitloom.llm.urls import (
    ALLOW,
    BLOCK,
    RuleSet,
    UrlFilter,
    UrlParams,
    UrlRule,
    extract_address_features,
)
from fitloom.plans.bounded import create_small_dataframe
from tests.helpers import to_pandas, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns

RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "com", "/en/archive/of/old/pages"),
    UrlRule(BLOCK, "test", "/a/"),
    UrlRule(ALLOW, "x.test", "/"),
    UrlRule(ALLOW, "both.invalid"),
    UrlRule(BLOCK, "both.invalid"),
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/no-scheme",
    "://",
    "https://example.com",
    "https://example.com?/en/",
    "https://example.com/en",
    "https://example.com/EN/",
    "HTTPS://Blog.EXAMPLE.com/en/1?next=http://other.test/a/#top",
    "https://notexample.com/en/",
    "https://a.b.c.www.example.com/en/#x?y",
    "https://www.example.com/en/archive/of/old/pages/1",
    "https://user@example.com:8080/en/",
    "https://ÉTÉ.漢字.com/😀\n/x",
    "http://x.test/a/",
    "ftp://both.invalid",
    "ftp://both.invalid",
    f"https://{'sub.' * 50_000}example.com/en/{'long/' * 200_000}",
]
SPAM_WORDS = "casino poker pills jackpot betting replica".split()
BENIGN_WORDS = "library weather museum recipes garden railway".split()


def generate_labeled_urls(count: int, seed: int) -> list[tuple[str, int]]:
    """Generate labeled URLs with a spam or benign keyword between random letters in the host or path."""
    rng, rows = np.random.default_rng(seed), []
    for i in range(count):
        noise = [
            "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 3)) for _ in range(3)
        ]
        padded_keyword = (
            noise[0] + rng.choice(SPAM_WORDS if i % 2 else BENIGN_WORDS) + noise[1]
        )
        host, path = (
            (padded_keyword, noise[2]) if i % 4 < 2 else (noise[2], padded_keyword)
        )
        rows.append((f"https://{host}.example/{path}", i % 2))
    return rows


def create_pages_df(spark, urls):
    return create_small_dataframe(spark, enumerate(urls), "doc_id bigint, url string")


@pytest.fixture(scope="module")
def url_filter(spark):
    edge_case_rows = [(None, 0), (None, None), ("https://casino.example/", 7)]
    return UrlFilter.fit(
        create_small_dataframe(
            spark, generate_labeled_urls(240, 0) + edge_case_rows, URL_LABELS.schema
        ),
        RuleSet(RULES),
    )


def test_host_and_path_char_ngrams_are_hashed_separately():
    addresses = ["abcab.ü/ABC/abc😀", "", "/abc", "abc", "a"]
    rows = extract_address_features(
        pa.array(addresses), UrlParams(buckets=2**40)
    ).to_pylist()
    bucket_by_ngram: dict[tuple, int] = {}
    for address, row in zip(addresses, rows):
        ngrams, values = [], []
        for part_index, part in enumerate(brute_force.split_url(f"://{address}")):
            delimited = f"?{part.lower()}#"
            part_ngrams = [
                (part_index, delimited[i : i + size])
                for size in (3, 4, 5)
                for i in range(len(delimited) - size + 1)
            ]
            ngrams, values = ngrams + part_ngrams, values + [
                len(part_ngrams) ** -0.5 for _ in part_ngrams
            ]
        assert row["values"] == pytest.approx(values)
        assert row["positions"] == [
            bucket_by_ngram.setdefault(*pair)
            for pair in zip(ngrams, row["positions"], strict=True)
        ]
    assert len(set(bucket_by_ngram.values())) == len(bucket_by_ngram)


def test_unseen_urls_are_classified_by_host_or_path_keywords(spark, url_filter):
    urls, labels = zip(*generate_labeled_urls(400, 1))
    classified = to_pandas(url_filter.judge(create_pages_df(spark, urls)), "doc_id")
    assert (
        (classified.verdict == BLOCK) == labels
    ).mean() > 0.98 and classified.rule.isna().all()


def test_edge_case_url_parsing_and_rules_match_brute_force(spark, url_filter):
    pages = with_conflicting_columns(create_pages_df(spark, EDGE_CASE_URLS))
    classified = url_filter.judge(pages)
    rows = sorted(classified.collect())
    assert [
        row.url for row in rows
    ] == EDGE_CASE_URLS and "Exchange" not in get_physical_plan(classified)
    for row in rows:
        rule, verdict = brute_force.find_matching_rule(row.url, RULES)
        assert (row.host, row.path, row.rule) == (
            *brute_force.split_url(row.url),
            rule,
        ) and 0 <= row.score <= 1
        assert row.verdict == (verdict or (BLOCK if row.score >= 0.5 else ALLOW))
    assert len({row.rule for row in rows}) == 7
    allowed_rows = pages.where(url_filter.allows("url")).collect()
    assert sorted(row.doc_id for row in allowed_rows) == [
        row.doc_id for row in rows if row.verdict == ALLOW
    ]


@pytest.mark.parametrize("labelled", [[], [("https://casino.example/", 1)]])
def test_only_rules_block_when_training_data_lacks_a_class(spark, labelled):
    untrained = UrlFilter.fit(
        create_small_dataframe(spark, labelled, URL_LABELS.schema), RuleSet(RULES)
    )
    classified = to_pandas(
        untrained.judge(
            create_pages_df(
                spark, ["https://casino.example/", "https://example.com/en/"]
            )
        ),
        "doc_id",
    )
    assert (
        list(classified.verdict) == [ALLOW, BLOCK]
        and untrained.judge(create_pages_df(spark, [])).collect() == []
    )


def test_rule_requires_host_and_valid_verdict():
    for rule in UrlRule("deny", "example.com"), UrlRule(BLOCK, ""):
        with pytest.raises(ValueError, match="a rule must"):
            RuleSet([rule])


def test_report_reads_rules_and_labels_from_tables(spark, tiny_dir, tmp_path):
    rules = [
        (BLOCK, "NET", None),
        (BLOCK, "net", None),
        (None, "org", "/"),
        (ALLOW, None, "/"),
    ]
    create_small_dataframe(spark, rules, URL_RULES.schema).write.parquet(
        f"{tmp_path}/url_rules.parquet"
    )
    create_small_dataframe(
        spark, generate_labeled_urls(40, 0), URL_LABELS.schema
    ).write.parquet(f"{tmp_path}/url_labels.parquet")
    report = jobs.url_verdicts(spark, tiny_dir, str(tmp_path))
    rule_counts = Counter(
        (row.host.endswith(".net"), row.rule) for row in report.collect()
    )
    assert set(rule_counts) == {
        (True, "net"),
        (False, None),
    } and "html" not in get_physical_plan(report)
