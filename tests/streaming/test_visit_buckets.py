"""Tests for visit expiry with bucketed state. All chat messages are synthetic."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from fitloom.jobs.chat import sql
from fitloom.jobs.chat.conversations import MESSAGES
from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.outputs import OutputFolder
from fitloom.streaming.publish import publish_stream
from fitloom.streaming.visits import get_current_visits, build_visit_fragments
from tests.helpers import assert_same_rows, run_sql


def test_sessions_in_same_state_bucket_expire_independently(spark, tmp_path):
    timeout = timedelta(minutes=30)
    timestamps = [
        datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=i) for i in range(100)
    ]
    rows = [
        (i, f"s{i // 2}", i % 2, "human", str(i), ts, ts)
        for i, ts in enumerate(timestamps)
    ]
    pq.write_table(
        create_small_dataframe(spark, rows, MESSAGES.schema).toArrow(),
        tmp_path / "chat_messages.parquet",
    )
    stream_df = build_visit_fragments(
        MESSAGES.read_stream(spark, tmp_path), timeout, timeout, buckets=2
    )
    fragments_df = publish_stream(
        stream_df, OutputFolder(spark, tmp_path / "out"), "pieces"
    )
    assert_same_rows(
        get_current_visits(fragments_df, timeout),
        run_sql(tmp_path, sql.SESSION_EXPIRY_STREAM),
    )
    state_df = spark.read.format("statestore").load(f"{tmp_path}/out/pieces_progress")
    ids_by_bucket = [
        row[0] for row in state_df.select("value.groupState.message_id").collect()
    ]
    assert len(ids_by_bucket) == 2 and sorted(ids_by_bucket[0] + ids_by_bucket[1]) == [
        *range(68, 100)
    ]
    assert fragments_df.filter("event = 'expired'").count() == 34
