"""Streaming results must match batch results despite restarts, out-of-order rows and duplicates."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from fitloom.jobs.chat import sql as chat_sql
from fitloom.jobs.chat.conversations import (
    assemble_prompts_stream,
    session_history_stream,
)
from fitloom.jobs.heart.logistic import heart_risk_stream
from fitloom.jobs.quotes import sql as quotes_sql
from fitloom.jobs.quotes.forecasts import lstm_forecast_stream
from fitloom.jobs.scores import sql as scores_sql
from fitloom.jobs.scores.evaluation import confusion_stream
from tests.helpers import assert_same_rows, run_sql


def run_incrementally(spark, job, source_dir: str, table_name: str, work_dir):
    """Run the job after each of three overlapping batches, simulating a crash before the second checkpoint commit."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    input_dir = work_dir / f"{table_name}.parquet"
    input_dir.mkdir()
    for static_table in ("net_weights.parquet", "heart_exams.parquet"):
        (work_dir / static_table).symlink_to(f"{source_dir}/{static_table}")
    shuffled_indices = np.random.default_rng(0).permutation(len(table))
    for batch_id, batch_indices in enumerate(np.array_split(shuffled_indices, 3)):
        pq.write_table(
            table.take(np.r_[batch_indices, shuffled_indices[:50]]),
            input_dir / f"{batch_id}.parquet",
        )
        result_df = job(spark, work_dir, work_dir / "output")
        if batch_id == 1:
            for commit_file in work_dir.glob("output/*_progress/commits/*1*"):
                commit_file.unlink()
    return result_df


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        pytest.param(
            session_history_stream,
            "chat_messages",
            chat_sql.SESSION_HISTORY_STREAM,
            id="sessions",
        ),
        pytest.param(
            assemble_prompts_stream,
            "chat_messages",
            chat_sql.ASSEMBLE_PROMPTS,
            id="prompts",
        ),
        pytest.param(
            lstm_forecast_stream,
            "company_quotes",
            quotes_sql.LSTM_FORECAST_STREAM,
            id="forecasts",
        ),
        pytest.param(
            confusion_stream,
            "model_scores",
            scores_sql.CONFUSION_STREAM,
            id="confusion",
        ),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, odd_dir, tmp_path, job, table, query
):
    assert_same_rows(
        run_incrementally(spark, job, odd_dir, table, tmp_path), run_sql(odd_dir, query)
    )


def test_restarted_scoring_appends_each_line_exactly_once(spark, odd_dir, tmp_path):
    restarted_df = run_incrementally(
        spark, heart_risk_stream, odd_dir, "heart_lines", tmp_path
    )
    assert_same_rows(restarted_df, heart_risk_stream(spark, odd_dir).toArrow())
