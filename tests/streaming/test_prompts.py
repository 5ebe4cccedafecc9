"""Tests for streaming prompt assembly on skewed synthetic chat data: one session has a third of the messages."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql import functions as F
from pyspark.sql.functions import size

from fitloom.jobs.chat import sql
from fitloom.jobs.chat.conversations import MESSAGES, assemble_prompts_stream
from fitloom.operators.sessions import TURNS_PER_TASK
from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.outputs import OutputFolder
from fitloom.streaming.keyed import build_session_segments
from fitloom.streaming.publish import publish_stream
from tests.helpers import assert_same_rows, run_sql


def append_messages(spark, data_dir, messages: list[tuple], first_id: int) -> None:
    rows = [
        (message_id, *message, None, None)
        for message_id, message in enumerate(messages, start=first_id)
    ]
    create_small_dataframe(spark, rows, MESSAGES.schema).coalesce(1).write.parquet(
        f"{data_dir}/chat_messages.parquet", "append"
    )


def test_long_session_is_segmented_and_recomputed_from_first_changed_turn(
    spark, tmp_path
):
    turns = [("long", turn) for turn in range(200) if turn != 150] + [
        (f"s{n // 4}", n % 4) for n in range(398)
    ]
    append_messages(
        spark,
        tmp_path,
        [
            (name, turn, ["human", "ai"][turn % 2], f"text {turn}")
            for name, turn in turns
        ],
        0,
    )
    folder = OutputFolder(spark, tmp_path / "output")
    assert_same_rows(
        assemble_prompts_stream(spark, tmp_path, folder.path),
        run_sql(tmp_path, sql.ASSEMBLE_PROMPTS),
    )

    # Simulate a run that updates the segments with this batch but stops before writing any prompts.
    append_messages(
        spark,
        tmp_path,
        [("long", 150, "system", "late"), ("long", 160, "ai", None)],
        1_000,
    )
    segments_df = publish_stream(
        build_session_segments(MESSAGES.read_stream(spark, tmp_path)),
        folder,
        "prompt_stretches",
    )
    assert segments_df.agg(F.max(size("history"))).first()[0] == TURNS_PER_TASK
    assert segments_df.filter("revision > 1").select(
        "session_id", "first_changed"
    ).collect() == [("long", 150)]

    append_messages(spark, tmp_path, [("s7", 3, "human", "edited")], 2_000)
    assert_same_rows(
        assemble_prompts_stream(spark, tmp_path, folder.path),
        run_sql(tmp_path, sql.ASSEMBLE_PROMPTS),
    )
    written_keys = folder.read("prompts").select("session_id", "turn").collect()
    assert sorted(written_keys) == [
        *(("long", turn) for turn in range(150, 200)),
        ("s7", 3),
    ]


def test_follow_callback_runs_while_stream_is_active(spark, tmp_path):
    append_messages(spark, tmp_path, [("only", 0, "human", "hello")], 0)
    stream_df = MESSAGES.read_stream(spark, tmp_path)
    folder = OutputFolder(spark, tmp_path / "output")
    rows_received = Event()

    def on_publish(df) -> None:
        if df.count():
            rows_received.set()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            publish_stream, stream_df, folder, "copy", "1 second", follow=on_publish
        )
        received_before_timeout = rows_received.wait(60)
        for query in spark.streams.active:
            query.stop()
        assert received_before_timeout and future.result().count() == 1
