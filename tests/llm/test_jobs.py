"""Tests for the report jobs and the corpus pipeline on the standard tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from fitloom.llm import jobs, sql
from fitloom.llm.quality import QualityModel
from fitloom.llm.tables import DOCUMENTS, LABELS
from fitloom.plans.lineage import stage_table
from tests.helpers import to_pandas
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS


def read_table(table_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{table_dir}/{name}.parquet").sort_values(
        "doc_id", ignore_index=True
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_verdicts_match_labels(spark, data_dir):
    verdicts = (
        to_pandas(jobs.quality_verdicts(spark, data_dir))
        .merge(read_table(data_dir, "labels"))
        .query("not base_failed")
    )
    assert (verdicts.kept == verdicts.quality).all() and (
        verdicts.quality == 0
    ).sum() > 20


def test_quality_verdicts_match_held_out_labels(spark, data_dir):
    docs = DOCUMENTS.read(spark, data_dir)
    positive_labels = LABELS.read(spark, data_dir).where("quality = 1")
    model = QualityModel.fit_to_ids(docs, positive_labels.where("doc_id % 3 > 0"))
    held_out = to_pandas(
        model.assess(docs.where("doc_id % 3 = 0")).where("not base_failed")
    ).merge(read_table(data_dir, "labels"))
    assert (held_out.kept == held_out.quality).mean() > 0.97 and (
        held_out.quality == 0
    ).sum() > 5


def test_toxicity_on_held_out_documents(spark, large_dir):
    scored = to_pandas(jobs.toxicity_scores(spark, large_dir))
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(read_table(large_dir, "labels"))
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.88
        and held_out.predicted[held_out.toxic == 0].mean() < 0.005
    )


def test_secret_digests_match_brute_force_scan(spark, data_dir):
    texts = read_table(data_dir, "documents").text
    spans = [
        ",".join(
            ":".join(map(str, span)) for span in brute_force.find_secret_spans(text)
        )
        for text in texts
    ]
    assert any(spans) and list(
        to_pandas(jobs.secret_spans(spark, data_dir), "doc_id").base_sha256
    ) == [*map(sha256, spans)]


def test_token_digests_match_full_text_encoding(
    spark, tiny_dir, byte_encoder, word_encoder
):
    texts = read_table(tiny_dir, "documents").text
    digests = to_pandas(jobs.bpe_round_trip(spark, tiny_dir), "doc_id")
    assert list(digests.ids_sha256) == [
        sha256(",".join(map(str, byte_encoder.tokenizer.encode(t).ids))) for t in texts
    ]
    assert list(digests.decoded_sha256) == [*map(sha256, texts)]

    ids_with_eos = [
        np.array([*word_encoder.tokenizer.encode(text).ids, 1], "<u4") for text in texts
    ]
    assert list(
        to_pandas(jobs.token_file_export(spark, tiny_dir), "start").ids_crc32
    ) == [*map(zlib.crc32, ids_with_eos)]


def test_every_document_has_sketch_and_license_findings(spark, tiny_dir):
    texts = read_table(tiny_dir, "documents").text
    sketches = to_pandas(jobs.document_sketches(spark, tiny_dir), "doc_id").sketch.map(
        tuple
    )
    assert (
        sketches.groupby(texts).nunique().max() == 1
        and sketches.nunique() > 0.9 * texts.nunique()
    )
    has_license_label = (
        to_pandas(jobs.license_findings(spark, tiny_dir), "doc_id").labels != ""
    )
    assert has_license_label.any() and list(has_license_label) == list(
        texts.str.contains("licens|rights reserved", case=False)
    )


def test_packing_has_low_padding_overhead(spark, data_dir):
    pieces = to_pandas(jobs.packed_pieces(spark, data_dir))
    assert pieces.length.sum() > 0.997 * 2048 * pieces.sequence_id.nunique()


def run_pipeline_stages(spark, docs, table_dir: str) -> list[pd.DataFrame]:
    results, columns = [], docs.columns
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage_table(run_stage(spark, docs, table_dir))
        results.append(to_pandas(docs, "doc_id"))
    return results


def test_each_pipeline_stage_produces_expected_output(spark, data_dir):
    high_quality, non_toxic, deduplicated, redacted, pieces = run_pipeline_stages(
        spark, DOCUMENTS.read(spark, data_dir), data_dir
    )
    labels = read_table(data_dir, "labels")
    before = high_quality.merge(labels)
    after = non_toxic.merge(labels)
    assert before.quality.all() and after.toxic.sum() < 0.2 * before.toxic.sum()
    assert (after.toxic == 0).sum() >= 0.99 * (before.toxic == 0).sum()
    assert (
        not non_toxic.text.is_unique
        and deduplicated.text.is_unique
        and list(redacted.doc_id) == list(deduplicated.doc_id)
    )
    assert any(map(brute_force.find_secret_spans, deduplicated.text)) and not any(
        map(brute_force.find_secret_spans, redacted.text)
    )
    assert list(redacted.n_chars) == list(redacted.text.str.len()) and set(
        pieces.doc_id
    ) == set(redacted.doc_id)


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [("quality", 9), ("toxicity", 21), ("near_duplicates", 18), ("secrets", 21)],
)
def test_stage_filters_edge_case_rows_unmodified_and_accepts_empty_input(
    spark, tiny_dir, odd_docs, no_docs, name, n_rows
):
    run_stage = dict(corpus_pipeline.STAGES)[name]
    result = run_stage(spark, odd_docs, tiny_dir)
    input_rows = Counter(odd_docs.collect())
    output_rows = Counter(result.collect())
    assert (
        result.columns == odd_docs.columns
        and output_rows <= input_rows
        and output_rows.total() == n_rows
    )
    if name == "quality":
        assert all(
            brute_force.statistics(row.text)["base_failed"] != (row in output_rows)
            for row in input_rows
        )
    if name == "near_duplicates":
        assert sorted(row.doc_id for row in input_rows - output_rows) == [
            -5,
            6,
            EDGE_CASE_ROWS[len(EDGE_CASE_TEXTS) - 2][0],
        ]
    assert run_stage(spark, no_docs, tiny_dir).collect() == []


def test_packing_stage_includes_every_edge_case_row(
    spark, tiny_dir, odd_docs, no_docs, byte_encoder
):
    pieces = corpus_pipeline.pack_sequences(spark, odd_docs, tiny_dir).collect()
    token_counts = [
        (doc_id, len(byte_encoder.tokenizer.encode(text or "").ids) + 1)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
    ) == Counter(token_counts)
    assert sum(piece.length for piece in pieces) == sum(
        count for _, count in token_counts
    )
    assert corpus_pipeline.pack_sequences(spark, no_docs, tiny_dir).collect() == []
