"""Tests for sessionizing streamed messages into visits. All chat messages are synthetic."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from fitloom.jobs.chat import sql
from fitloom.jobs.chat.conversations import MESSAGES, session_expiry_stream
from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.outputs import OutputFolder
from tests.helpers import assert_same_rows, run_sql
from tests.streaming.test_streams import run_incrementally

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
MICROSECOND_IN_MINUTES = 1 / 60e6


def test_late_message_merges_two_visits_evicted_from_state(spark, tmp_path):
    (tmp_path / "chat_messages.parquet").mkdir()

    def process_batch(*messages: tuple) -> tuple[list, list]:
        """Ingest (ID, session, turn, sent minute, received minute) tuples and return the visits and message IDs in state."""
        rows = [
            (
                message_id,
                session_id,
                turn,
                "human",
                str(message_id),
                *(NOON + timedelta(minutes=minute) for minute in minutes),
            )
            for message_id, session_id, turn, *minutes in messages
        ]
        batch_path = tmp_path / "chat_messages.parquet" / f"{messages[0][0]}.parquet"
        pq.write_table(
            create_small_dataframe(spark, rows, MESSAGES.schema).toArrow(), batch_path
        )
        visits = sorted(
            session_expiry_stream(
                spark, tmp_path, tmp_path / "out", idle_minutes=20
            ).collect()
        )
        state_df = spark.read.format("statestore").load(
            f"{tmp_path}/out/visit_pieces_progress"
        )
        ids_in_state = sorted(
            row[0]
            for row in state_df.selectExpr(
                "explode(value.groupState.message_id)"
            ).collect()
        )
        return [
            (
                row.n_messages,
                row.n_late,
                row.expired,
                [message.text for message in row.history],
            )
            for row in visits
        ], ids_in_state

    just_past_timeout = (3, "a", 2, 60 + MICROSECOND_IN_MINUTES, 61)
    visits, ids_in_state = process_batch(
        (1, "a", 0, 0, 0), (2, "a", 1, 40, 40), just_past_timeout, (4, "b", 0, 80, 80)
    )
    assert visits == [
        (1, 0, True, ["1"]),
        (1, 0, True, ["2"]),
        (1, 0, False, ["3"]),
        (1, 0, False, ["4"]),
    ]
    assert ids_in_state == [3, 4]
    visits, ids_in_state = process_batch(
        (5, "a", 0, 20, 90), (1, "a", 0, 0, 0), (6, "b", 1, 100, 100)
    )
    assert visits == [
        (3, 1, True, ["5", "2"]),
        (1, 0, True, ["3"]),
        (2, 0, False, ["4", "6"]),
    ] and ids_in_state == [4, 6]

    fragments = (
        spark.read.parquet(f"{tmp_path}/out/visit_pieces")
        .select("event", "messages.message_id")
        .collect()
    )
    published = {
        kind: sorted(ids for event, ids in fragments if event == kind)
        for kind in ("expired", "correction")
    }
    assert published == {"expired": [[1], [2], [3]], "correction": [[1, 5]]}
    assert [
        row.message_id
        for row in OutputFolder(spark, tmp_path / "out").read("late_messages").collect()
    ] == [5]


def test_restarts_and_out_of_order_redeliveries_do_not_affect_visits(
    spark, odd_dir, tmp_path
):
    visits_df = run_incrementally(
        spark, session_expiry_stream, odd_dir, "chat_messages", tmp_path
    )
    assert_same_rows(visits_df, run_sql(odd_dir, sql.SESSION_EXPIRY_STREAM))
