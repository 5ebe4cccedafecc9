"""Streaming chat sessions with a time to live (TTL) that bounds state size by evicting idle state.

Processing uses event time. The watermark is the maximum ``sent_at`` of earlier batches minus the allowed lateness.
Session state is split into segments of turns, so a whole session never has to fit in one task. A segment expires when
the watermark passes its latest message time plus the TTL; a session is idle once its most recent segment has expired.

No message is dropped. Messages behind the watermark are emitted as late and are still included in the history.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fitloom.operators.sessions import TURNS_PER_TASK, get_latest_messages

RECEIVED = "received"
LATE = "late"
EXPIRED = "expired"
MESSAGE_FIELDS = ["turn", "message_id", "role", "text", "sent_at"]
STATE_SCHEMA = (
    "last_at bigint, turn array<int>, message_id array<bigint>, role array<string>, text array<string>, "
    "sent_at array<bigint>"
)
EVENT_SCHEMA = (
    "session_id string, event string, last_at bigint, turn int, message_id bigint, role string, text string, "
    "sent_at bigint"
)
MICROS_PER_MILLI = 1_000


def with_watermark_column(
    messages_df: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    """Add a watermarked ``clock`` column without dropping late messages, and convert ``sent_at`` to microseconds."""
    # Spark drops rows whose event time is behind the watermark, so duplicate each message. The copy with a timestamp
    # advances the watermark and is filtered out before the shuffle; the copy with a null clock is kept.
    duplicated_df = messages_df.withColumn(
        "clock", explode(array("sent_at", lit(None)))
    )
    watermarked_df = duplicated_df.withWatermark(
        "clock", f"{_to_millis(allowed_lateness)} milliseconds"
    ).where("clock is null")
    return watermarked_df.withColumns(
        {"text": coalesce("text", lit("")), "sent_at": unix_micros("sent_at")}
    )


def build_session_events(
    messages_df: DataFrame, ttl: timedelta, allowed_lateness: timedelta
) -> DataFrame:
    """Build a stream of messages tagged with an ``event`` type and their segment's latest event time, ``last_at``.

    Each message is emitted as received or late on arrival, unless it is already in the state. When a segment is
    evicted, its current messages are emitted again as expired.
    """
    watermarked_df = with_watermark_column(messages_df, allowed_lateness).select(
        "session_id", "clock", *MESSAGE_FIELDS
    )
    by_segment = watermarked_df.withColumn(
        "stretch", floor(col("turn") / TURNS_PER_TASK)
    ).groupBy("session_id", "stretch")
    events_df = by_segment.applyInPandasWithState(
        partial(_update_session_state, _to_millis(ttl)),
        EVENT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return events_df.withColumns(
        {name: timestamp_micros(name) for name in ("last_at", "sent_at")}
    )


def get_session_states(events_df: DataFrame) -> DataFrame:
    """Return each session's full ``history``, last activity time and status from ``build_session_events`` output.

    ``is_expired`` marks sessions evicted from the state, and ``n_late`` counts messages that never arrived on time.
    """
    deliveries_df = events_df.groupBy("session_id", "message_id").agg(
        F.max("last_at").alias("last_at"),
        F.max(when(col("event") == EXPIRED, col("last_at"))).alias("expired_at"),
        bool_or(col("event") == RECEIVED).alias("was_on_time"),
    )
    status_df = deliveries_df.groupBy("session_id").agg(
        F.max("last_at").alias("last_sent_at"),
        F.max("expired_at").eqNullSafe(F.max("last_at")).alias("is_expired"),
        count_if(~col("was_on_time")).alias("n_late"),
    )
    history = sort_array(
        collect_list(struct("turn", struct("role", "text").alias("message")))
    )["message"]
    agg_exprs = (
        size(history).alias("n_messages"),
        F.max("turn").alias("last_turn"),
        history.alias("history"),
    )
    histories_df = (
        get_latest_messages(events_df.where(col("event") != EXPIRED))
        .groupBy("session_id")
        .agg(*agg_exprs)
    )
    return histories_df.join(status_df, "session_id")


def _to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def _update_session_state(
    ttl_millis: int, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    last_at, *columns = state.get if state.exists else (None,)
    latest_by_turn = {message[0]: message for message in zip(*columns)}
    watermark = state.getCurrentWatermarkMs()

    def build_output(events: list[tuple]) -> pd.DataFrame:
        rows = [(key[0], event, last_at, *message) for event, message in events]
        return pd.DataFrame(
            rows, columns=["session_id", "event", "last_at", *MESSAGE_FIELDS]
        )

    for batch in batches:
        new_messages = sorted(
            set(zip(*(batch[name].tolist() for name in MESSAGE_FIELDS)))
            - set(latest_by_turn.values())
        )
        for message in new_messages:
            latest_by_turn[message[0]] = max(
                message, latest_by_turn.get(message[0], message)
            )
            last_at = message[-1] if last_at is None else max(last_at, message[-1])
        if new_messages:
            yield build_output(
                [
                    (LATE if msg[-1] < watermark * MICROS_PER_MILLI else RECEIVED, msg)
                    for msg in new_messages
                ]
            )
    if (expiry_millis := last_at // MICROS_PER_MILLI + ttl_millis) < watermark:
        state.remove()
        yield build_output([(EXPIRED, message) for message in latest_by_turn.values()])
    else:
        state.update((last_at, *map(list, zip(*latest_by_turn.values()))))
        state.setTimeoutTimestamp(expiry_millis)
