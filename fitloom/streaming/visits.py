"""Sessionize a stream of chat messages into visits: runs of a session's messages with no gap above the idle timeout.

The state holds only open visits. Processing uses event time: once the maximum ``sent_at`` passes a visit's end plus
the idle timeout, the complete visit is emitted and evicted from the state.

Each output row is a visit fragment: a time range and some of its messages. Fragments within the idle timeout of each
other are merged, and their messages are deduplicated. A message that arrives after its visit was evicted can therefore
be emitted as a correction, which extends or merges visits that are no longer in the state. The merged visits are
unaffected by arrival order and redelivery.

The overhead of a stateful function call far exceeds the cost of processing a short session. Sessions are therefore
hashed into buckets, so all open sessions in a bucket share one call and one state row.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fitloom.streaming.expiry import (
    EXPIRED,
    LATE,
    MICROS_PER_MILLI,
    RECEIVED,
    with_watermark_column,
)

CORRECTION = "correction"
VISIT_KEY = ["session_id", "started_at"]
NUM_STATE_BUCKETS = 2**10
MESSAGES_SCHEMA = (
    "sent_at array<bigint>, message_id array<bigint>, turn array<int>, role array<string>, text array<string>, "
    "is_late array<boolean>"
)
STATE_SCHEMA = f"session_id array<string>, {MESSAGES_SCHEMA}"
FRAGMENT_SCHEMA = f"session_id string, event string, started_at bigint, ended_at bigint, {MESSAGES_SCHEMA}"


class _Message(NamedTuple):
    sent_at: int
    message_id: int
    turn: int
    role: str
    text: str
    is_late: bool


def build_visit_fragments(
    messages_df: DataFrame,
    idle: timedelta,
    late_threshold: timedelta,
    buckets: int = NUM_STATE_BUCKETS,
) -> DataFrame:
    """Build a stream of fragments, each with its visit's time range so far, its ``messages`` and an ``event`` type.

    New messages in an open visit are emitted as received, or as late if delivery took longer than ``late_threshold``.
    An evicted visit is emitted as expired, and a visit that has already timed out on arrival as a correction.
    The number of ``buckets`` does not affect the output, but must stay the same when resuming from a checkpoint.
    """
    is_late = unix_micros("received_at") - col("sent_at") > _to_micros(late_threshold)
    watermarked_df = with_watermark_column(messages_df, timedelta(0)).withColumn(
        "is_late", is_late
    )
    bucket = pmod(xxhash64("session_id"), lit(buckets)).alias("bucket")
    by_bucket = watermarked_df.select(
        bucket, "session_id", "clock", *_Message._fields
    ).groupBy("bucket")
    fragments_df = by_bucket.applyInPandasWithState(
        partial(_update_visit_state, _to_micros(idle)),
        FRAGMENT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    time_range = (
        timestamp_micros(name).alias(name) for name in ("started_at", "ended_at")
    )
    timestamped_df = fragments_df.withColumn(
        "sent_at", transform("sent_at", lambda micros: timestamp_micros(micros))
    )
    return timestamped_df.select(
        "session_id",
        *time_range,
        arrays_zip(*_Message._fields).alias("messages"),
        "event",
    )


def get_current_visits(fragments_df: DataFrame, idle: timedelta) -> DataFrame:
    """Merge published fragments into visits, with all corrections applied.

    ``history`` holds the edit with the highest message ID for each turn in the visit. A visit is ``expired`` once any
    session has a message sent more than ``idle`` after the visit's end.
    """
    assigned_df = fragments_df.join(
        _get_merged_visit_starts(fragments_df, idle), VISIT_KEY
    )
    messages_df = assigned_df.select(
        "session_id", col("visit").alias("started_at"), inline("messages")
    ).distinct()
    turns_df = messages_df.groupBy(*VISIT_KEY, "turn").agg(
        F.max("sent_at").alias("ended_at"),
        count("*").alias("n_messages"),
        count_if("is_late").alias("n_late"),
        max_by(struct("turn", "role", "text"), "message_id").alias("said"),
    )
    visits_df = turns_df.groupBy(*VISIT_KEY).agg(
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).cast("int").alias(name) for name in ("n_messages", "n_late")),
        sort_array(collect_list("said")).alias("history"),
    )
    is_expired = _exceeds_idle_gap(
        col("ended_at"), fragments_df.agg(F.max("ended_at")).scalar(), idle
    ).alias("expired")
    return visits_df.select(*visits_df.columns[:-1], is_expired, "history")


def late_messages(fragments_df: DataFrame) -> DataFrame:
    """Return the distinct messages that were emitted as late."""
    return (
        fragments_df.where(col("event") == LATE)
        .select("session_id", inline("messages"))
        .drop("is_late")
        .distinct()
    )


def _get_merged_visit_starts(fragments_df: DataFrame, idle: timedelta) -> DataFrame:
    """Map each fragment start to its merged ``visit`` start. The window processes only time ranges, not messages."""
    time_ranges_df = fragments_df.groupBy(*VISIT_KEY).agg(
        F.max("ended_at").alias("ended_at")
    )
    window = Window.partitionBy("session_id").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = coalesce(
        _exceeds_idle_gap(previous_max_end, col("started_at"), idle), lit(True)
    )
    flagged_df = time_ranges_df.withColumn(
        "opening", when(is_new_visit, col("started_at"))
    )
    return flagged_df.select(*VISIT_KEY, F.max("opening").over(window).alias("visit"))


def _exceeds_idle_gap(earlier: Column, later: Column, idle: timedelta) -> Column:
    return unix_micros(later) - unix_micros(earlier) > _to_micros(idle)


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _update_visit_state(
    idle: int, _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored_rows = set(zip(*state.get)) if state.exists else set()
    column_names = ["session_id", *_Message._fields]
    all_rows = stored_rows.union(
        *(
            zip(*(batch[name].tolist() for name in column_names))
            for batch in batches
            if len(batch)
        )
    )
    fragments = []
    open_visit_rows = []
    expiry_times = []
    for session_id, visit in _group_into_visits(all_rows, idle):
        new_messages = [
            message for message in visit if (session_id, *message) not in stored_rows
        ]
        events = {LATE: [message for message in new_messages if message.is_late]}
        if (
            expiry_millis := (visit[-1].sent_at + idle) // MICROS_PER_MILLI
        ) < state.getCurrentWatermarkMs():
            events[CORRECTION if len(new_messages) == len(visit) else EXPIRED] = visit
        else:
            events[RECEIVED] = [
                message for message in new_messages if not message.is_late
            ]
            open_visit_rows += [(session_id, *message) for message in visit]
            expiry_times.append(expiry_millis)
        time_range = visit[0].sent_at, visit[-1].sent_at
        fragments += [
            (session_id, event, *time_range, *map(list, zip(*messages)))
            for event, messages in events.items()
            if messages
        ]
    if open_visit_rows:
        state.update(tuple(map(list, zip(*open_visit_rows))))
        state.setTimeoutTimestamp(max(min(expiry_times), 1))
    else:
        state.remove()
    if fragments:
        yield pd.DataFrame(
            fragments,
            columns=[
                "session_id",
                "event",
                "started_at",
                "ended_at",
                *_Message._fields,
            ],
        )


def _group_into_visits(
    rows: Iterable[tuple], idle: int
) -> Iterator[tuple[str, list[_Message]]]:
    """Group ``(session_id, *message_fields)`` rows into ``(session_id, visit)`` pairs."""
    sessions = defaultdict(list)
    for row in rows:
        sessions[row[0]].append(_Message._make(row[1:]))
    return (
        (session_id, visit)
        for session_id, messages in sessions.items()
        for visit in _split_at_idle_gaps(sorted(messages), idle)
    )


def _split_at_idle_gaps(messages: list[_Message], idle: int) -> list[list[_Message]]:
    starts = [
        i
        for i in range(len(messages))
        if not i or messages[i].sent_at - messages[i - 1].sent_at > idle
    ]
    return [messages[start:end] for start, end in pairwise([*starts, len(messages)])]
