"""Write a stream to a table with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fitloom.sources.outputs import OutputFolder
from fitloom.sources.store import get_latest_per_key

REVISION = "revision"
POLL_SECONDS = 1


def publish_stream(
    stream: DataFrame,
    folder: OutputFolder,
    name: str,
    every: str = "",
    partition_by: Sequence[str] = (),
    follow: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Append a stream to the Parquet table ``name`` and return the full table once the query stops.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such as "1 minute".
    The checkpoint is stored next to the table, so a restart neither loses nor duplicates rows. The ``follow`` callback
    receives the full table when the query stops and, with a trigger interval, whenever the source offsets advance.
    """

    def read_table() -> DataFrame:
        return folder.spark.read.schema(stream.schema).parquet(f"{folder.path}/{name}")

    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", f"{folder.path}/{name}_progress"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.start(
        f"{folder.path}/{name}", partitionBy=list(partition_by) or None
    )
    last_offsets = None
    try:
        while not query.awaitTermination(POLL_SECONDS):
            if follow and every and (progress := query.lastProgress):
                if (
                    offsets := [source.endOffset for source in progress.sources]
                ) != last_offsets:
                    follow(read_table())
                    last_offsets = offsets
    finally:
        query.stop()
    if follow:
        follow(read_table())
    return read_table()


def get_current_rows(changes_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the row with the latest revision for each key in a published changelog."""
    return get_latest_per_key(changes_df, key_cols, REVISION).drop(REVISION)
