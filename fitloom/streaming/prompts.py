"""Incremental prompt generation from a stream of chat messages.

State is keyed by segment of turns, so a message updates only its own segment and no state row has to hold a whole
session. Prompts depend on all earlier segments, so they are built from the published segments. Only changed sessions
are rebuilt, starting at their first changed turn, and each segment's prompts are built as a separate group. The
trade-off is one scan of the published segments per prompt update.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    struct,
    when,
    zip_with,
)

from fitloom.operators.sessions import (
    DEFAULT_SYSTEM_MESSAGE,
    TURN_KEY,
    expand_histories,
    with_prompt,
)
from fitloom.plans.joins import join_summary
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.store import KeyedStore, get_latest_per_key
from fitloom.streaming.keyed import (
    SEGMENT_KEY,
    build_session_segments,
    get_turn_segment,
)
from fitloom.streaming.publish import REVISION, publish_stream


def publish_prompts(
    messages_df: DataFrame,
    folder: OutputFolder,
    trigger_interval: str = "",
    system_message: str = DEFAULT_SYSTEM_MESSAGE,
) -> DataFrame:
    """Upsert prompts from a message stream into the ``prompts`` store, and return all prompts once the stream stops.

    The result matches ``build_prompts``. In the store, a null prompt is a tombstone for an earlier one. Each stored row
    records the revision of its source segment, so a run interrupted between writing ``prompt_stretches`` and updating
    the store can resume without losing or duplicating rows.
    """
    store = KeyedStore(folder, "prompts", TURN_KEY, REVISION)

    def upsert_prompts(segments_df: DataFrame) -> None:
        store.append(
            compute_prompt_changes(
                segments_df, store.read() if store.merges else None, system_message
            )
        )

    publish_stream(
        build_session_segments(messages_df),
        folder,
        "prompt_stretches",
        trigger_interval,
        follow=upsert_prompts,
    )
    return (
        store.read()
        .filter(isnotnull("prompt"))
        .select(*TURN_KEY, "n_messages", "prompt")
    )


def compute_prompt_changes(
    segments_df: DataFrame, stored_df: DataFrame | None, system_message: str
) -> DataFrame:
    """Return the upserts that sync the stored prompts, if any, with the published ``build_session_segments`` output.

    A row's ``revision`` is the number of changes to its session's segments so far.
    """
    changes_df = segments_df
    unprocessed_turn = col("first_changed")
    if stored_df is not None:
        processed_df = stored_df.groupBy("session_id", get_turn_segment("turn")).agg(
            F.max("stretch_revision").alias("seen")
        )
        changes_df = segments_df.join(processed_df, SEGMENT_KEY, "left")
        unprocessed_turn = when(
            col(REVISION) > coalesce("seen", lit(0)), unprocessed_turn
        )
    agg_exprs = (
        F.min(unprocessed_turn).alias("since"),
        count("*").alias("changes"),
        collect_set("stretch").alias("all"),
    )
    stale_sessions_df = (
        changes_df.groupBy("session_id").agg(*agg_exprs).filter(isnotnull("since"))
    )
    latest_df = get_latest_per_key(
        join_summary(segments_df, stale_sessions_df, ["session_id"], "changes"),
        SEGMENT_KEY,
        REVISION,
    )

    def build_turn_struct(turn: Column, message: Column) -> Column:
        revision = when(turn >= col("since"), col("changes")).alias(REVISION)
        segment_revision = col(REVISION).alias("stretch_revision")
        return struct(
            turn.alias("turn"), message.alias("message"), revision, segment_revision
        )

    segments_to_rebuild = F.filter(
        "all", lambda segment: segment >= get_turn_segment("since")
    )
    turns_df = expand_histories(
        latest_df.withColumn("own", zip_with("turns", "history", build_turn_struct)),
        segments_to_rebuild,
    )
    prompts_df = with_prompt(
        turns_df.filter(isnotnull(REVISION)).select("*", "message.*"),
        "history",
        system_message,
    )
    return prompts_df.select(
        *TURN_KEY, REVISION, "stretch_revision", "n_messages", "prompt"
    )
