"""Per-key change streams for session histories, time series tails and confusion matrices.

Each operator emits a key's new value with an incremented ``revision`` whenever a batch changes it. Updates are
idempotent and order-independent, so late and redelivered rows need no watermark and no data is lost. Rows are
pre-aggregated within each task before the shuffle, so a hot key does not overload a single task.
"""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    floor,
    get,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fitloom.operators.metrics import CONFUSION_MATRIX_CELLS
from fitloom.operators.sessions import TURN_KEY, TURNS_PER_TASK
from fitloom.streaming.publish import REVISION, get_current_rows

SEGMENT_KEY = ["session_id", "stretch"]
UNCHANGED = "unchanged"


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per key, however late duplicates arrive. Batches are also deduplicated before the shuffle."""

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (batch.drop_duplicates(list(key_cols)) for batch in batches)

    return stream.mapInPandas(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates(list(key_cols))


def get_turn_segment(turn_col: str) -> Column:
    return floor(col(turn_col) / TURNS_PER_TASK).alias("stretch")


def build_session_segments(messages_df: DataFrame) -> DataFrame:
    """Build the ``history`` per ``session_id`` and segment (``stretch``), keeping each turn's highest ``message_id``.

    A message updates only its own segment, so its cost is independent of session length. ``turns`` holds the turn
    numbers of the history's messages, and ``first_changed`` is the first turn that differs from the previous revision.
    """
    changes_df = _merge_keyed_state(
        _select_turns(messages_df).select("*", get_turn_segment("turn")),
        SEGMENT_KEY,
        _deduplicate_edits,
        _get_latest_edits,
    )
    last_turn = element_at("turn", -1).alias("last_turn")
    history = arrays_zip("role", "text").alias("history")
    turns = col("turn").alias("turns")
    first_changed = get("turn", UNCHANGED).alias("first_changed")
    return changes_df.select(
        *SEGMENT_KEY, REVISION, last_turn, history, turns, first_changed
    )


def assemble_sessions(changes_df: DataFrame) -> DataFrame:
    """Aggregate ``build_session_segments`` output into ``n_messages``, ``last_turn`` and ``history`` per session."""
    history = flatten(sort_array(collect_list(struct("stretch", "history")))["history"])
    agg_exprs = (
        size(history).alias("n_messages"),
        F.max("last_turn").alias("last_turn"),
        history.alias("history"),
    )
    return (
        get_current_rows(changes_df, *SEGMENT_KEY).groupBy("session_id").agg(*agg_exprs)
    )


def track_series_tails(
    df: DataFrame,
    series_col: str,
    time_col: str,
    id_col: str,
    value_col: str,
    length: int,
) -> DataFrame:
    """Track the last ``length`` IDs and values of each series as arrays ordered by time and then ID, oldest first."""

    def get_batch_tails(rows: pd.DataFrame) -> pd.DataFrame:
        return (
            rows.drop_duplicates()
            .sort_values([time_col, id_col])
            .groupby(series_col)
            .tail(length)
        )

    series_df = df.select(
        series_col, unix_micros(time_col).alias(time_col), id_col, value_col
    )
    return _merge_keyed_state(
        series_df,
        [series_col],
        get_batch_tails,
        lambda records: sorted(set(records))[-length:],
    ).drop(time_col, UNCHANGED)


def compute_running_confusion_matrix(
    df: DataFrame, by: str, id_cols: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn`` and ``fn`` per group, deduplicating on ``id_cols`` with no time limit."""
    cell_indicators = [
        ((col(label_col) == label) & (col(prediction_col) == prediction))
        .cast("bigint")
        .alias(name)
        for name, (label, prediction) in CONFUSION_MATRIX_CELLS.items()
    ]
    totals_df = _merge_keyed_state(
        df.select(by, *id_cols, label_col, prediction_col)
        .dropDuplicates([by, *id_cols])
        .select(by, *cell_indicators),
        [by],
        reduce=lambda rows: rows.groupby(by, as_index=False, dropna=False).sum(),
        merge=lambda rows: [tuple(map(sum, zip(*rows, strict=True)))],
    )
    return totals_df.withColumns(
        {name: col(name)[0] for name in CONFUSION_MATRIX_CELLS}
    ).drop(UNCHANGED)


def _select_turns(messages_df: DataFrame) -> DataFrame:
    return messages_df.select(
        *TURN_KEY, "message_id", "role", coalesce("text", lit("")).alias("text")
    )


def _deduplicate_edits(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values("message_id").drop_duplicates(TURN_KEY, keep="last")


def _get_latest_edits(rows: list[tuple]) -> list[tuple]:
    return list({row[0]: row for row in sorted(rows)}.values())


def _merge_keyed_state(
    df: DataFrame,
    key_cols: list[str],
    reduce: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[list], list],
) -> DataFrame:
    """Update each key's state by applying ``merge`` to its stored and new rows, storing each column as an array.

    ``reduce`` pre-aggregates a batch with mixed keys before the shuffle; it must not change the result of ``merge``.
    The ``UNCHANGED`` column counts the leading rows that match the previous state.
    """
    value_fields = [field for field in df.schema if field.name not in key_cols]
    value_cols = [field.name for field in value_fields]
    arrays_ddl = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in value_fields
    )
    state_schema = f"{REVISION} bigint, {arrays_ddl}"

    def update_state(
        group_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        revision, *columns = state.get if state.exists else (0,)
        merged_rows = stored_rows = list(zip(*columns, strict=True))
        for batch in batches:
            merged_rows = merge(
                [
                    *merged_rows,
                    *zip(*(batch[name].tolist() for name in value_cols), strict=True),
                ]
            )
        if merged_rows != stored_rows:
            new_state = (revision + 1, *map(list, zip(*merged_rows, strict=True)))
            state.update(new_state)
            num_unchanged = next(
                (
                    i
                    for i, (old, new) in enumerate(zip(stored_rows, merged_rows))
                    if old != new
                ),
                len(stored_rows),
            )
            yield pd.DataFrame(
                [(*group_key, num_unchanged, *new_state)],
                columns=[*key_cols, UNCHANGED, REVISION, *value_cols],
            )

    reduced_df = df.mapInPandas(
        lambda batches: map(reduce, batches), df.schema.toNullable()
    )
    output_schema = f"{df.select(*key_cols).schema.toNullable().toDDL()}, {UNCHANGED} int, {state_schema}"
    return reduced_df.groupBy(*key_cols).applyInPandasWithState(
        update_state, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
