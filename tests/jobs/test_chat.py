"""Test the chat agent job across multiple runs with default settings. The messages written here are synthetic."""

import uuid

import pytest

from fitloom.jobs.chat import sql
from fitloom.jobs.chat.conversations import MESSAGES, chat_agent_job
from fitloom.operators.sessions import ResponderError
from fitloom.plans.bounded import create_small_dataframe
from tests.helpers import assert_same_rows, run_sql


def test_retry_after_responder_failure_skips_answered_turns(spark, data_dir, tmp_path):
    calls_dir = tmp_path / "calls"
    expected = run_sql(data_dir, sql.CHAT_AGENT_JOB)
    calls_dir.mkdir()

    def make_responder(max_calls: int):
        def reply(prompt):
            if len(list(calls_dir.iterdir())) >= max_calls:
                raise ConnectionError("the model is unreachable")
            (calls_dir / uuid.uuid4().hex).touch()
            return f"{len(prompt)}:{sum(len(text) for _, text in prompt)}"

        return reply

    with pytest.raises(ResponderError, match="unreachable"):
        chat_agent_job(spark, data_dir, tmp_path / "output", make_responder(700))
    assert_same_rows(
        chat_agent_job(spark, data_dir, tmp_path / "output", make_responder(10_000)),
        expected,
    )
    assert len(list(calls_dir.iterdir())) == expected.num_rows


def test_single_message_batches_resume_from_stored_history(spark, tmp_path):
    def process_message(
        message_id: int, turn: int, role: str, text: str
    ) -> dict[int, str]:
        message = {
            "message_id": message_id,
            "session_id": "s",
            "turn": turn,
            "role": role,
            "text": text,
        }
        input_dir = f"{tmp_path}/{message_id}"
        create_small_dataframe(spark, [message], MESSAGES.schema).write.parquet(
            f"{input_dir}/chat_messages.parquet"
        )
        return {
            row.turn: row.reply
            for row in chat_agent_job(spark, input_dir, tmp_path / "output").collect()
        }

    assert process_message(1, 0, "human", "hi") == {0: "2:33"}
    assert process_message(2, 1, "human", "yo") == {0: "2:33", 1: "4:39"}
    assert process_message(4, 0, "system", "now an instruction") == {1: "2:33"}
    assert process_message(3, 0, "human", "an older edit, late") == {1: "2:33"}
