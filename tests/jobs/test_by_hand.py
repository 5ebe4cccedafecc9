"""Test jobs against hand-computed results on small tables, and check the bounds of the approximate AUC."""

from datetime import UTC, datetime

import numpy as np
import pandas as pd
from pytest import approx

from fitloom.jobs.chat.conversations import MESSAGES, session_store_merge
from fitloom.jobs.heart.cleaning import class_balance, heart_file_ingest
from fitloom.jobs.heart.exams import EXAMS, LINES
from fitloom.jobs.phrases.sequences import PHRASES
from fitloom.jobs.phrases.transformer import (
    cross_attention,
    decoder_loss,
    decoder_one_hot_loss,
    masked_attention,
)
from fitloom.jobs.quotes.forecasts import QUOTES, series_windows
from fitloom.jobs.scores.evaluation import (
    fold_score_summary,
    roc_auc_approx,
    roc_operating_points,
)
from fitloom.jobs.scores.log import SCORES
from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.tables import Table
from fitloom.sources.weights import build_tensors_table
from tests import brute_force

TOKENS = ["<EOS>", "<UNK>", "x", "y"]


def make_date(day: int) -> datetime:
    return datetime(2024, 3, day, tzinfo=UTC)


def write(spark, directory, table: Table, rows) -> str:
    create_small_dataframe(spark, rows, table.schema).write.parquet(
        f"{directory}/{table.name}.parquet"
    )
    return str(directory)


def test_class_balance(spark, tmp_path):
    outcomes = [(1, 0), (1, 0), (1, 0), (1, 4), (1, 9), (2, 0), (None, 1)]
    rows = [
        {"exam_id": exam_id, "clinic_id": clinic_id, "hd": hd}
        for exam_id, (clinic_id, hd) in enumerate(outcomes)
    ]
    balance_df = class_balance(spark, write(spark, tmp_path, EXAMS, rows))
    assert sorted(balance_df.collect()) == [
        (1, 4, 1, 0.25, 3, 0.2),
        (2, 1, 0, 0, None, 0.2),
    ]


def test_folds_are_weighted_equally_regardless_of_size(spark, tmp_path):
    rows = [
        (1, "a", 0, 1, 0.9),
        (2, "a", 1, 1, 0.5),
        (2, "a", 1, 1, 0.5),
        (3, "a", 1, 0, 0.5),
    ]
    rows += [(4, "a", None, 0, 0.9), (1, "b", 0, 0, 0.1)]
    summary_df = fold_score_summary(spark, write(spark, tmp_path, SCORES, rows))
    assert sorted(summary_df.collect()) == [
        ("a", 2, 0.75, 0.25, False),
        ("b", 1, 1, 0, True),
    ]


def write_uniform_attention_decoder(spark, directory) -> None:
    """Write decoder weights that give uniform attention and token probabilities 0.1, 0.2, 0.3, 0.4 for any input."""
    tensors = {
        "embed": np.eye(4, 8),
        "output": np.zeros((4, 8)),
        "bias": np.log([[1], [2], [3], [4]]),
    }
    tensors |= {"query": np.zeros((8, 8)), "key": np.eye(8), "value": 2 * np.eye(8)}
    build_tensors_table(spark, "decoder", tensors, {"embed": TOKENS}).write.parquet(
        f"{directory}/net_weights.parquet"
    )


def test_ingest_deduplicates_lines_and_sets_status_by_most_severe_error(
    spark, tmp_path
):
    # Synthetic lines; all but the first have a deliberate defect.
    valid_line = "63.0,1,1,145,233,1,2,150,0, 2.3,3,0.0,6,0"
    lines = [
        valid_line,
        valid_line.replace("233", "?"),
        valid_line.replace(",6,", ",5,"),
        valid_line.replace("233", "1e2"),
        valid_line + ",",
        "",
    ]
    rows = [
        (line_id, "made_up.data", make_date(1), line)
        for line_id, line in enumerate(lines)
    ]
    actual = sorted(
        heart_file_ingest(
            spark, write(spark, tmp_path, LINES, rows + rows[:1])
        ).collect()
    )
    assert [row.status for row in actual] == [
        "complete",
        "incomplete",
        "invalid",
        "invalid",
        "malformed",
        "malformed",
    ]
    assert [(row.chol, row.oldpeak, row.thal) for row in actual[:3]] == [
        (233, 2.3, 6),
        (None, 2.3, 6),
        (None,) * 3,
    ]


def test_session_merge_keeps_highest_message_id_regardless_of_arrival_order(
    spark, tmp_path
):
    # Synthetic chat messages: (message_id, turn, text, day received).
    messages = [
        (7, 0, "edited", 1),
        (1, 0, "late original", 9),
        (2, 1, "first", 1),
        (8, 1, None, 5),
        (2, 1, "first", 9),
    ]
    rows = [
        (message_id, "s", turn, "human", text, make_date(1), make_date(received_day))
        for message_id, turn, text, received_day in messages
    ]
    stored = sorted(
        session_store_merge(spark, write(spark, tmp_path, MESSAGES, rows)).collect()
    )
    assert [(row.turn, row.message_id, row.text) for row in stored] == [
        (0, 7, "edited"),
        (1, 8, None),
    ]


def test_windows_skip_nulls_and_duplicates_and_break_timestamp_ties_by_id(
    spark, tmp_path
):
    quotes = [
        (9, 1, 0.1),
        (3, 2, 0.3),
        (2, 2, 0.2),
        (2, 2, 0.2),
        (4, 3, None),
        (5, 4, 0.4),
        (1, 5, 0.5),
        (6, 6, 0.6),
    ]
    rows = [
        (quote_id, 1, make_date(quoted_day), make_date(9), price)
        for quote_id, quoted_day, price in quotes
    ]
    windows_df = series_windows(
        spark,
        write(
            spark, tmp_path, QUOTES, [*rows, (7, 2, make_date(7), make_date(9), 0.9)]
        ),
    )
    actual = sorted(windows_df.drop("company_id", "quoted_at").collect())
    assert actual == [(1, 0.1, 0.2, 0.3, 0.4, 0.5), (6, 0.2, 0.3, 0.4, 0.5, 0.6)]


def test_operating_points_exclude_range_endpoints(spark, tmp_path):
    scores = [(1, tenths / 10) for tenths in range(1, 11)] + [(0, 0.35), (0, 0.95)]
    rows = [
        (case_id, "a", 0, *label_and_score)
        for case_id, label_and_score in enumerate(scores)
    ]
    points_df = roc_operating_points(
        spark, write(spark, tmp_path, SCORES, rows)
    ).select("threshold", "tpp", "fpp")
    assert sorted(points_df.collect()) == [
        approx((0.325, 70, 100)),
        approx((0.375, 70, 50)),
    ]


def test_decoder_losses_with_fixed_token_probabilities(spark, tmp_path):
    write_uniform_attention_decoder(spark, tmp_path)
    input_dir = write(spark, tmp_path, PHRASES, [(1, "x y", "x unknown")])
    assert decoder_loss(spark, input_dir).first() == (
        1,
        5,
        approx(-np.log([0.4, 0.1, 0.3, 0.2, 0.1]).mean()),
        1,
    )
    smoothed_loss = -np.log([0.1, 0.2, 0.3, 0.4]) @ [0.025, 0.025, 0.925, 0.025]
    assert decoder_one_hot_loss(spark, input_dir).first() == (
        1,
        2,
        approx(-np.log(0.3)),
        approx(smoothed_loss),
    )


def test_masked_attention_ignores_future_tokens(spark, tmp_path):
    write_uniform_attention_decoder(spark, tmp_path)
    rows = sorted(
        masked_attention(
            spark, write(spark, tmp_path, PHRASES, [(1, "x y y", None)])
        ).collect()
    )
    assert [row.self_weight for row in rows] == approx([1, 1 / 2, 1 / 3])
    assert rows[0].attention == approx([0, 2, 2, 2, 0, 2, 0, 2])


def test_cross_attention_is_uniform_over_prompt_for_zero_query(spark, tmp_path):
    write_uniform_attention_decoder(spark, tmp_path)
    (row,) = cross_attention(
        spark, write(spark, tmp_path, PHRASES, [(1, "x y", "x")])
    ).collect()
    positional_encoding_sum = np.ravel(
        [(np.sin(angle), 1 + np.cos(angle)) for angle in (1, 0.1, 0.01, 0.001)]
    )
    assert row.top_weight == 0.5 and row.attention == approx(
        positional_encoding_sum + [0, 0, 1, 1, 0, 0, 0, 0]
    )


def test_approximate_auc_bounds_contain_exact_auc(spark, data_dir):
    scores = pd.read_parquet(f"{data_dir}/model_scores.parquet").drop_duplicates()
    valid_by_model = dict(
        list(
            scores[scores.label.isin([0, 1]) & np.isfinite(scores.score)].groupby(
                "model"
            )
        )
    )
    for row in roc_auc_approx(spark, data_dir).collect():
        cases = valid_by_model.pop(row.model)
        assert (row.positives, row.negatives) == (
            cases.label.sum(),
            (cases.label == 0).sum(),
        )
        if row.positives and row.negatives:
            exact_auc = brute_force.auc(cases.label, cases.score)
            assert (
                row.auc_low - 1e-12
                <= exact_auc
                <= row.auc_high + 1e-12
                <= row.auc_low + 0.004
            )
            assert row.auc == approx(exact_auc, abs=0.002)
        else:
            assert row.auc is row.auc_low is row.auc_high is None
    assert not valid_by_model
