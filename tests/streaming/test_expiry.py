"""Tests for idle session expiry. All chat messages are synthetic."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from fitloom.jobs.chat import sql
from fitloom.jobs.chat.conversations import MESSAGES, idle_sessions_stream
from fitloom.plans.bounded import create_small_dataframe
from tests.helpers import assert_same_rows, run_sql
from tests.streaming.test_streams import run_incrementally

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def test_evicts_idle_sessions_from_state_and_reports_late_messages(spark, tmp_path):
    (tmp_path / "chat_messages.parquet").mkdir()

    def process_batch(*messages: tuple[int, str, int, int]) -> tuple[dict, list]:
        """Ingest (message ID, session ID, turn, minute) tuples and return the sessions and state store keys."""
        timestamps = [NOON + timedelta(minutes=minute) for *_, minute in messages]
        rows = [
            (*message[:3], "human", f"text {message[0]}", ts, ts)
            for message, ts in zip(messages, timestamps)
        ]
        batch_path = tmp_path / "chat_messages.parquet" / f"{messages[0][0]}.parquet"
        pq.write_table(
            create_small_dataframe(spark, rows, MESSAGES.schema).toArrow(), batch_path
        )
        sessions_df = idle_sessions_stream(
            spark, tmp_path, tmp_path / "out", ttl_minutes=30, lateness_minutes=10
        )
        state_df = spark.read.format("statestore").load(
            f"{tmp_path}/out/session_events_progress"
        )
        return {row.session_id: row for row in sessions_df.collect()}, sorted(
            state_df.select("key.*").collect()
        )

    busy_messages = [(100 + turn, "busy", turn, 20) for turn in range(130)]
    sessions, state_keys = process_batch(
        (1, "idle", 0, 0), (2, "idle", 1, 5), (3, "talking", 0, 45), *busy_messages
    )
    assert state_keys == [
        ("busy", 0),
        ("busy", 1),
        ("busy", 2),
        ("idle", 0),
        ("talking", 0),
    ]
    assert not any(session.is_expired for session in sessions.values())

    sessions, state_keys = process_batch((4, "talking", 2, 61), (3, "talking", 0, 45))
    assert (
        state_keys == [("talking", 0)]
        and sessions["idle"].is_expired
        and sessions["busy"].n_messages == 130
    )

    sessions, state_keys = process_batch(
        (5, "idle", 0, 6),
        (6, "talking", 1, 50),
        (2, "idle", 1, 5),
        (7, "busy", 130, 60),
    )
    assert state_keys == [("busy", 2), ("talking", 0)]
    assert [message.text for message in sessions["idle"].history] == [
        "text 5",
        "text 2",
    ]
    summaries = {
        name: (session.n_messages, session.is_expired, session.n_late)
        for name, session in sessions.items()
    }
    assert summaries == {
        "idle": (2, True, 1),
        "talking": (3, False, 1),
        "busy": (131, False, 0),
    }
    events = (
        spark.read.parquet(f"{tmp_path}/out/session_events")
        .filter("message_id < 100")
        .collect()
    )
    published = {
        kind: sorted(row.message_id for row in events if row.event == kind)
        for kind in ("late", "expired")
    }
    assert published == {"late": [2, 5, 6], "expired": [1, 2, 2, 5]}


def test_restarts_and_late_data_do_not_affect_history_or_expiry(
    spark, odd_dir, tmp_path
):
    sessions_df = run_incrementally(
        spark, idle_sessions_stream, odd_dir, "chat_messages", tmp_path
    )
    assert_same_rows(
        sessions_df.drop("n_late"),
        run_sql(odd_dir, sql.IDLE_SESSIONS_STREAM).drop_columns("n_late"),
    )
    assert (
        sessions_df.filter("n_late > 0").count()
        > sessions_df.filter("not is_expired").count()
        > 0
    )
