"""Chat session history, prompts and replies. All messages are synthetic test data."""

import pytest

from fitloom.operators.sessions import (
    ResponderError,
    generate_session_replies,
    build_prompts,
    get_latest_messages,
    with_history,
)
from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.outputs import OutputFolder


def create_messages_df(spark, *messages: tuple[str, int, str]):
    rows = [
        (message_id, session_id, turn, "human", text)
        for message_id, (session_id, turn, text) in enumerate(messages)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "message_id bigint, session_id string, turn int, role string, text string",
    )


def make_echo_responder(prefix: str):
    """Return a responder that replies with `prefix` followed by all human messages in the prompt."""
    return lambda prompt: prefix + "".join(
        text for role, text in prompt if role == "human"
    )


def test_history_is_complete_when_session_is_split_across_tasks(spark):
    turns = [-4, 0, 1, 2, 5, 6, 40]
    messages_df = get_latest_messages(
        create_messages_df(
            spark, ("other", 3, "x"), *(("long", turn, str(turn)) for turn in turns)
        )
    )
    rows = sorted(
        with_history(messages_df, turns_per_task=2)
        .filter("session_id = 'long'")
        .collect()
    )
    assert [[int(message.text) for message in row.history] for row in rows] == [
        turns[:end] for end in range(7)
    ]


def test_prompt_starts_with_latest_preceding_system_message(spark):
    messages = [
        ("human", "a"),
        ("ai", "b"),
        ("system", "old"),
        ("system", "new"),
        ("human", None),
        ("system", "late"),
    ]
    rows = [(turn, "s", turn, *message) for turn, message in enumerate(messages)]
    messages_df = create_small_dataframe(
        spark,
        rows,
        "message_id bigint, session_id string, turn int, role string, text string",
    )
    assert sorted(
        build_prompts(get_latest_messages(messages_df), "usual").collect()
    ) == [
        ("s", 0, 2, "system: usual\nhuman: a"),
        ("s", 4, 4, "system: new\nhuman: a\nai: b\nhuman: "),
    ]


def test_incremental_run_generates_replies_from_first_new_or_edited_turn(
    spark, tmp_path
):
    folder = OutputFolder(spark, tmp_path)
    initial_messages = [("s", 0, "a"), ("s", 2, "b"), ("s", 4, "c"), ("t", 0, "d")]
    generate_session_replies(
        create_messages_df(spark, *initial_messages), make_echo_responder("1:"), folder
    )
    result_df = generate_session_replies(
        create_messages_df(
            spark, *initial_messages, ("s", 2, "B"), ("t", 9, "e"), ("u", 0, None)
        ),
        make_echo_responder("2:"),
        folder,
    )
    assert [row.reply for row in sorted(result_df.collect())] == [
        "1:a",
        "2:aB",
        "2:aBc",
        "1:d",
        "2:de",
        "2:",
    ]


def test_committed_sessions_are_preserved_after_failure(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    messages_df = create_messages_df(spark, *((f"s{i}", 0, "a") for i in range(20)))

    def fail_after_first_commit(prompt):
        if (tmp_path / "history" / "v000001" / "_SUCCESS").exists():
            raise ConnectionError("the model is unreachable")
        return "1:a"

    with pytest.raises(ResponderError, match="unreachable"):
        generate_session_replies(
            messages_df, fail_after_first_commit, folder, inputs_per_commit=10
        )
    replies = [
        row.reply
        for row in generate_session_replies(
            messages_df, make_echo_responder("2:"), folder, inputs_per_commit=10
        ).collect()
    ]
    assert len(replies) == 20 and set(replies) == {"1:a", "2:a"}


def test_commits_are_sharded_across_tables_and_all_read_on_rerun(
    spark, tmp_path, monkeypatch
):
    folder = OutputFolder(spark, tmp_path)
    initial_messages = [(f"s{i:02}", 0, "a") for i in range(36)]
    listed_tables = []
    original_versions = folder.versions
    monkeypatch.setattr(
        folder,
        "versions",
        lambda name: listed_tables.append(name) or original_versions(name),
    )
    generate_session_replies(
        create_messages_df(spark, *initial_messages),
        make_echo_responder("1:"),
        folder,
        inputs_per_commit=4,
    )
    assert (
        folder.names() == ["history", "history_1", "history_2"]
        and listed_tables.count("history") == 1
    )
    edits = [(session_id, 0, "b") for session_id, *_ in initial_messages[::2]]
    result_df = generate_session_replies(
        create_messages_df(spark, *initial_messages, *edits),
        make_echo_responder("2:"),
        folder,
    )
    assert [row.reply for row in sorted(result_df.collect())] == ["2:b", "1:a"] * 18
