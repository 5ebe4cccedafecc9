"""Tests for license scanning. The text surrounding the notices is synthetic."""

import re
import textwrap
from collections import Counter

import numpy as np
import pytest

from fitloom.llm.license_notices import LICENSE_PHRASES, NOTICE_TEMPLATES
from fitloom.llm.licenses import scan_licenses
from fitloom.llm.set_join import containment_join
from fitloom.plans.bounded import create_small_dataframe
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text


@pytest.mark.parametrize("percent", [35, 80, 100])
def test_containment_join_finds_all_matching_pairs(spark, percent):
    rng = np.random.default_rng(percent)
    blocks = [set(rng.zipf(1.3, rng.integers(1, 60)) % 25) for _ in range(400)]
    templates = blocks[:25]
    block_rows, template_rows = (
        [(i, str(token)) for i, tokens in enumerate(side) for token in tokens]
        for side in (blocks, templates)
    )
    pairs = containment_join(
        create_small_dataframe(
            spark, [*block_rows, *block_rows[:50], (3, None)], "block int, token string"
        ),
        ["block"],
        create_small_dataframe(spark, template_rows, "template int, token string"),
        percent,
    )
    assert sorted(pairs.collect()) == [
        (
            block_id,
            template_id,
            len(block_tokens & template_tokens) / len(template_tokens),
        )
        for block_id, block_tokens in enumerate(blocks)
        for template_id, template_tokens in enumerate(templates)
        if 100 * len(block_tokens & template_tokens) >= percent * len(template_tokens)
    ]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(pairs))


def build_expected_row(doc_id, text):
    phrase_hits = brute_force.find_phrase_positions(text, LICENSE_PHRASES)
    matches = brute_force.find_notice_matches(text, NOTICE_TEMPLATES, 80, 256)
    starts = [start for start, _ in phrase_hits]
    phrase_labels = {label for _, label in phrase_hits}
    labels = [
        ",".join(sorted(label_set))
        for label_set in (
            phrase_labels,
            phrase_labels | {label for _, label, _ in matches},
        )
    ]
    stats = (
        len(brute_force.tokenize_license_text(text)),
        len(phrase_hits),
        min(starts, default=None),
        max(starts, default=None),
    )
    return (
        doc_id,
        *stats,
        *labels,
        max((score for *_, score in matches), default=0),
        tuple(sorted(matches)),
    )


def test_license_scan_matches_brute_force(spark, odd_docs):
    modified_notice = textwrap.fill(
        dict(NOTICE_TEMPLATES)["isc"].upper().replace("FEE", "CHARGE"),
        30,
        subsequent_indent=" * ",
    )
    texts = [
        generate_text(i, 37 * i) + f" {notice} " + generate_text(i, 40)
        for i, (_, notice) in enumerate(NOTICE_TEMPLATES)
    ]
    texts += [
        "MIT-license, mit\nLicense; the apache_license émit license general public",
        generate_text(0, 30_000) + modified_notice,
    ]
    extra_rows = list(enumerate(texts, start=100))
    rows = scan_licenses(
        odd_docs.unionByName(
            create_documents_df(spark, extra_rows), allowMissingColumns=True
        )
    ).collect()
    expected = Counter(build_expected_row(*row) for row in EDGE_CASE_ROWS + extra_rows)
    assert Counter((*row[:-1], tuple(row.matches)) for row in rows) == expected
    (modified_row,) = (row for row in rows if row.doc_id == extra_rows[-1][0])
    assert modified_row.labels == "isc" and 0.8 < modified_row.score < 1


def test_scan_accepts_empty_input_and_rejects_oversized_notices(no_docs):
    assert scan_licenses(no_docs).collect() == []
    with pytest.raises(ValueError, match="half a block"):
        scan_licenses(no_docs, block_words=16)
