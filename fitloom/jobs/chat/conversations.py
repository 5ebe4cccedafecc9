"""Build histories, prompts and replies from a chat log with edited, redelivered and late-arriving messages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, timestamp_micros, unix_micros

from fitloom.operators.sessions import (
    INPUTS_PER_COMMIT,
    TURN_KEY,
    Responder,
    generate_session_replies,
    build_prompts,
    get_latest_messages,
    with_history,
)
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.store import KeyedStore
from fitloom.sources.tables import Table
from fitloom.streaming.expiry import build_session_events, get_session_states
from fitloom.streaming.keyed import build_session_segments, assemble_sessions
from fitloom.streaming.prompts import publish_prompts
from fitloom.streaming.publish import publish_stream
from fitloom.streaming.visits import (
    get_current_visits,
    late_messages,
    build_visit_fragments,
)

MESSAGES = Table(
    "chat_messages",
    "message_id bigint, session_id string, turn int, role string, text string, "
    "sent_at timestamp, received_at timestamp",
)


def session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with the ordered history of earlier messages in its session."""
    messages = with_history(get_latest_messages(MESSAGES.read(spark, data_dir)))
    return messages.select(
        *TURN_KEY, "role", size("history").alias("n_earlier"), "history"
    )


def assemble_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the model prompt for every human message: a system message, the history, then the input."""
    return build_prompts(get_latest_messages(MESSAGES.read(spark, data_dir)))


def chat_agent_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    responder: Responder | None = None,
    inputs_per_commit: int = INPUTS_PER_COMMIT,
) -> DataFrame:
    """Reply to every human message with ``responder``, storing each session's inputs and replies as its ``history``.

    Without a responder this is a dry run: each reply is the prompt's message and character counts, such as "2:33".
    Reruns with the same output directory process only unanswered messages, including after a responder failure.
    """
    messages = MESSAGES.read(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    return generate_session_replies(
        messages,
        responder or _format_prompt_size,
        output,
        inputs_per_commit=inputs_per_commit,
    )


def session_store_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Upsert the chat log into the ``messages`` table in ``num_batches`` successive batches by ``received_at``.

    New turns are inserted and edits overwrite the stored version. Stale or duplicate messages are ignored.
    """
    messages = MESSAGES.read(spark, data_dir)
    received_at = col("received_at")
    store = KeyedStore(
        OutputFolder(spark, output_dir), "messages", TURN_KEY, "message_id"
    )
    min_ts, max_ts = (
        micros or 0
        for micros in messages.agg(
            *map(unix_micros, (F.min(received_at), F.max(received_at)))
        ).first()
    )
    bounds = [
        timestamp_micros(lit(min_ts + (max_ts + 1 - min_ts) * i // num_batches))
        for i in range(num_batches + 1)
    ]
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        batch_df = messages.filter((received_at >= start) & (received_at < end))
        store.merge(batch_df.select(*TURN_KEY, "message_id", "role", "text", "sent_at"))
    return store.read()


def session_history_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, every: str = ""
) -> DataFrame:
    """Incrementally update each session's history as messages arrive.

    Publishes the changed segments of each session to ``session_changes``. Resumes from the last checkpoint and
    returns all sessions.
    """
    changes = build_session_segments(MESSAGES.read_stream(spark, data_dir))
    return assemble_sessions(
        publish_stream(
            changes, OutputFolder(spark, output_dir), "session_changes", every
        )
    )


def session_expiry_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    idle_minutes: int = 30,
    late_minutes: int = 30,
    every: str = "",
) -> DataFrame:
    """Split sessions into visits at inactivity gaps over ``idle_minutes``, and publish each visit as it expires.

    Publishes ``visit_pieces`` partitioned by event type: received and late messages, expired visits, and visit
    corrections. Resumes from the last checkpoint. Once caught up, it writes ``late_messages`` (delivery delay over
    ``late_minutes``) and the corrected ``visits``, including those still open.
    """
    output = OutputFolder(spark, output_dir)
    idle_timeout = timedelta(minutes=idle_minutes)
    fragment_stream = build_visit_fragments(
        MESSAGES.read_stream(spark, data_dir),
        idle_timeout,
        timedelta(minutes=late_minutes),
    )
    fragments = publish_stream(
        fragment_stream, output, "visit_pieces", every, ["event"]
    )
    return output.write_all(
        visits=get_current_visits(fragments, idle_timeout),
        late_messages=late_messages(fragments),
    )["visits"]


def idle_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ttl_minutes: int = 120,
    lateness_minutes: int = 1_440,
    every: str = "",
) -> DataFrame:
    """Maintain session histories on a stream, evicting a session's state once it has been idle for ``ttl_minutes``.

    Publishes ``session_events`` partitioned by event type: received messages, messages more than
    ``lateness_minutes`` late, and the messages of expired sessions. Resumes from the last checkpoint and returns all
    sessions, active or expired, with their full histories.
    """
    durations = (
        timedelta(minutes=minutes) for minutes in (ttl_minutes, lateness_minutes)
    )
    events = build_session_events(MESSAGES.read_stream(spark, data_dir), *durations)
    return get_session_states(
        publish_stream(
            events, OutputFolder(spark, output_dir), "session_events", every, ["event"]
        )
    )


def assemble_prompts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, every: str = ""
) -> DataFrame:
    """Incrementally update the model prompt for every human message, with no limit on message lateness.

    Publishes changed turn segments to ``prompt_stretches``. Upserts new and corrected prompts into ``prompts``, with
    null for turns that have no prompt. Resumes from the last checkpoint and returns all current prompts.
    """
    return publish_prompts(
        MESSAGES.read_stream(spark, data_dir), OutputFolder(spark, output_dir), every
    )


def _format_prompt_size(prompt: Sequence[tuple[str, str]]) -> str:
    return f"{len(prompt)}:{sum(len(text) for _, text in prompt)}"
