"""Chat session histories, prompts and replies. Messages have ``session_id``, ``turn``, ``role`` and ``text``."""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    floor,
    isnotnull,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from fitloom.functions.columns import ColumnOrName
from fitloom.functions.randomness import random_uniform
from fitloom.operators.prepare import concat_rows
from fitloom.plans.joins import join_summary
from fitloom.plans.lineage import stage_partitioned
from fitloom.plans.parallel import (
    run_concurrently,
    group_with_fixed_partitions,
    get_shuffle_partitions,
)
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.store import KeyedStore, get_latest_per_key

SYSTEM, HUMAN, AI = "system", "human", "ai"
DEFAULT_SYSTEM_MESSAGE = "You are a helpful AI assistant."
TURN_KEY = ["session_id", "turn"]
TURNS_PER_TASK = 64
INPUTS_PER_COMMIT = 100_000
MAX_WRITERS = 8
MIN_COMMITS_PER_WRITER = 3

# Takes a prompt as (role, text) pairs and returns the reply. Must not mutate the prompt or keep a reference to it.
Responder = Callable[[Sequence[tuple[str, str]]], str]


class ResponderError(RuntimeError):
    """Raised when the responder fails. Replies generated before the failure are persisted."""


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by session and turn, keeping the highest ``message_id``. Null text becomes an empty string."""
    latest_df = get_latest_per_key(
        messages.select(*TURN_KEY, "message_id", "role", "text"), TURN_KEY, "message_id"
    )
    return latest_df.select(*TURN_KEY, "role", coalesce("text", lit("")).alias("text"))


def with_history(
    messages: DataFrame, turns_per_task: int = TURNS_PER_TASK
) -> DataFrame:
    """Add a ``history`` column to deduplicated messages, with the role and text of all earlier turns in the session.

    Total history size is quadratic in session length. To avoid task skew, each session is split into chunks of
    turns. Each chunk is replicated to the later chunks, so that every chunk can build its own histories.
    """
    chunk_id = floor(col("turn") / turns_per_task).alias("stretch")
    num_partitions = get_shuffle_partitions(messages.sparkSession)
    chunk_turns = sort_array(
        collect_list(struct("turn", struct("role", "text").alias("message")))
    ).alias("own")
    chunks_df = messages.select("*", chunk_id).repartition(
        num_partitions, "session_id", "stretch"
    )
    chunks_df = chunks_df.groupBy("session_id", "stretch").agg(chunk_turns)
    chunk_ids_df = (
        messages.groupBy("session_id")
        .agg(collect_set(chunk_id).alias("all"))
        .filter(size("all") > 1)
    )
    joined_df = join_summary(
        chunks_df, chunk_ids_df, ["session_id"], size("all"), "left"
    )
    turns_df = expand_histories(joined_df, coalesce("all", array("stretch")))
    return turns_df.select(*TURN_KEY, "message.*", "history")


def expand_histories(chunks_df: DataFrame, target_chunk_ids: Column) -> DataFrame:
    """Return one row per turn in each session's ``target_chunk_ids``, with the ``history`` that precedes the turn.

    ``chunks_df`` has one row per ``session_id`` and ``stretch`` (the chunk ID). Its ``own`` column is the chunk's
    ordered array of turn structs, each containing a ``message``. The struct fields become columns of the result.
    """
    replicated_df = chunks_df.withColumn(
        "to",
        explode(
            F.filter(target_chunk_ids, lambda chunk_id: chunk_id >= col("stretch"))
        ),
    )
    sorted_chunks = sort_array(collect_list(struct("stretch", "own")))["own"]
    grouped_df = group_with_fixed_partitions(replicated_df, "session_id", "to").agg(
        flatten(sorted_chunks)["message"].alias("so_far"),
        element_at(sorted_chunks, -1).alias("own"),
    )
    chunk_offset = (size("so_far") - size("own")).alias("earlier")
    turns_df = grouped_df.select(
        "session_id", "so_far", chunk_offset, posexplode("own").alias("place", "this")
    )
    history = F.slice("so_far", 1, col("earlier") + col("place"))
    return turns_df.select("session_id", "this.*", history.alias("history"))


def build_prompts(
    messages: DataFrame, system_message: str = DEFAULT_SYSTEM_MESSAGE
) -> DataFrame:
    """Build each human message's ``prompt`` (one "role: text" line per message) and its count ``n_messages``.

    A prompt starts with the most recent preceding system message in the session, falling back to ``system_message``.
    """
    human_df = with_history(messages).filter(col("role") == HUMAN)
    return with_prompt(human_df, "history", system_message).select(
        *TURN_KEY, "n_messages", "prompt"
    )


def with_prompt(
    messages: DataFrame, history: ColumnOrName, system_message: str
) -> DataFrame:
    """Add ``n_messages`` and ``prompt`` columns built from ``history``. Both are null for non-human messages."""

    def format_line(role: Column | str, text: Column) -> Column:
        return concat(lit(role), lit(": "), text)

    system_messages = F.filter(history, lambda message: message["role"] == SYSTEM)
    system_text = coalesce(
        try_element_at(system_messages, lit(-1))["text"], lit(system_message)
    )
    dialogue = F.filter(history, lambda message: message["role"] != SYSTEM)
    lines = concat(
        array(format_line(SYSTEM, system_text)),
        transform(
            dialogue, lambda message: format_line(message["role"], message["text"])
        ),
        array(format_line(HUMAN, col("text"))),
    )
    prompt_cols = {
        "n_messages": array_size("_lines"),
        "prompt": array_join("_lines", "\n"),
    }
    return (
        messages.withColumn("_lines", when(col("role") == HUMAN, lines))
        .withColumns(prompt_cols)
        .drop("_lines")
    )


def generate_session_replies(
    messages: DataFrame,
    responder: Responder,
    folder: OutputFolder,
    system_message: str = DEFAULT_SYSTEM_MESSAGE,
    inputs_per_commit: int = INPUTS_PER_COMMIT,
) -> DataFrame:
    """Generate a reply to the latest version of each human message, given the session's earlier inputs and replies.

    ``messages`` may be incremental: its sessions resume from the ``history`` table in ``folder``. A stored reply is
    reused as long as its prompt is unchanged, so ``responder`` is only called from the first turn that is new,
    edited or no longer human onwards.

    Sessions are processed in parallel and committed in batches of about ``inputs_per_commit`` inputs. When there are
    many commits, they are split across writers that commit concurrently to ``history``, ``history_1`` and so on. If
    the responder raises, all replies generated so far are committed before ``ResponderError`` is raised. A killed
    application or a retried task only repeats the responder calls of in-flight commits.
    """
    table_names = [
        "history",
        *(f"history_{writer_id}" for writer_id in range(1, MAX_WRITERS)),
    ]
    stores = [KeyedStore(folder, name, TURN_KEY, "commit") for name in table_names]
    errors = []
    # A run commits each session once, so a single version number orders its rows after those of all earlier runs.
    commit_version = lit(sum(store.merges for store in stores))
    num_commits = max(
        1, math.ceil(messages.filter(col("role") == HUMAN).count() / inputs_per_commit)
    )
    num_writers = min(MAX_WRITERS, math.ceil(num_commits / MIN_COMMITS_PER_WRITER))
    bucket_id = floor(random_uniform("session_id", seed="commits") * num_commits)
    read_bucket = stage_partitioned(
        _merge_session_turns(messages, stores).withColumn("share", bucket_id), "share"
    )

    def run_writer(writer_id: int) -> None:
        for turns_df in map(
            read_bucket,
            takewhile(lambda _: not errors, range(writer_id, num_commits, num_writers)),
        ):
            sorted_df = turns_df.repartition(
                get_shuffle_partitions(folder.spark), "session_id"
            ).sortWithinPartitions(*TURN_KEY)
            changes_df = sorted_df.mapInArrow(
                partial(_generate_replies, responder, system_message), turns_df.schema
            )
            observation = Observation()
            observed_df = changes_df.observe(
                observation, F.max("error").alias("error")
            ).drop("is_new", "error")
            stores[writer_id].append(observed_df.withColumn("commit", commit_version))
            errors.extend(filter(None, observation.get.values()))

    run_concurrently(folder.spark, run_writer, range(num_writers))
    if errors:
        raise ResponderError(errors[0])
    return (
        _read_stored_turns(stores)
        .filter(isnotnull("input"))
        .select(*TURN_KEY, "input", "reply")
    )


def _read_stored_turns(stores: Sequence[KeyedStore]) -> DataFrame:
    return get_latest_per_key(
        concat_rows(*(store.read() for store in stores if store.merges)),
        TURN_KEY,
        "commit",
    )


def _merge_session_turns(
    messages: DataFrame, stores: Sequence[KeyedStore]
) -> DataFrame:
    """Return each turn's latest version (incoming or stored) and any stored reply, for the sessions in ``messages``.

    Non-human turns have a null ``input``. They are stored as tombstones, so an older human version cannot reappear.
    """
    input_text = when(col("role") == HUMAN, coalesce("text", lit(""))).alias("input")
    null_reply_cols = {name: lit(None).cast("string") for name in ("reply", "context")}
    versions_df = messages.select(
        *TURN_KEY, "message_id", input_text, lit(True).alias("is_new")
    ).withColumns(null_reply_cols)
    if any(store.merges for store in stores):
        stored_df = _read_stored_turns(stores).join(
            messages.select("session_id").distinct(), "session_id", "left_semi"
        )
        versions_df = versions_df.unionByName(
            stored_df.drop("commit").withColumn("is_new", lit(False))
        )
    version = struct("message_id", "input")
    latest_version = max_by(version, struct("message_id", "is_new"))
    stored_version = F.max(when(~col("is_new"), version))
    merged_df = versions_df.groupBy(*TURN_KEY).agg(
        latest_version.alias("latest"),
        (~latest_version.eqNullSafe(stored_version)).alias("is_new"),
        *(F.max(name).alias(name) for name in null_reply_cols),
    )
    return merged_df.select(
        *TURN_KEY,
        "latest.*",
        *null_reply_cols,
        "is_new",
        lit(None).cast("string").alias("error"),
    )


def _generate_replies(
    responder: Responder, system_message: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Generate replies for sorted turns and yield the changed rows. Only the current session's prompt stays in memory.

    A reply's ``context`` is the hash of its prompt. If the responder fails, the task records the ``error`` and stops.
    """
    session_id, prompt, prompt_hash = object(), [], hashlib.md5()

    def append_message(role: str, text: str) -> None:
        prompt.append((role, text))
        prompt_hash.update(ascii(prompt[-1]).encode())

    for batch in batches:
        changed_turns = []
        for turn in batch.to_pylist():
            if turn["session_id"] != session_id:
                session_id, prompt, prompt_hash = turn["session_id"], [], hashlib.md5()
                append_message(SYSTEM, system_message)
            if turn["input"] is not None:
                append_message(HUMAN, turn["input"])
                if turn["context"] != prompt_hash.hexdigest():
                    try:
                        turn |= {
                            "reply": responder(prompt),
                            "context": prompt_hash.hexdigest(),
                            "is_new": True,
                        }
                    except Exception as error:
                        failed_turn = turn | {
                            "reply": None,
                            "context": None,
                            "error": repr(error),
                        }
                        yield pa.RecordBatch.from_pylist(
                            [*changed_turns, failed_turn], batch.schema
                        )
                        return
                append_message(AI, turn["reply"])
            changed_turns += [turn] * turn["is_new"]
        yield pa.RecordBatch.from_pylist(changed_turns, batch.schema)
