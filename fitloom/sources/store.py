"""A keyed table maintained through incremental upserts."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from fitloom.functions.columns import all_of
from fitloom.sources.outputs import OutputFolder

COMPACTED_TOGETHER = 8


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Map-side aggregation mitigates key skew."""
    value_struct = struct(*(name for name in df.columns if name not in key))
    return (
        df.groupBy(*key)
        .agg(max_by(value_struct, version_col).alias("_row"))
        .select(*key, "_row.*")
        .select(*df.columns)
    )


class KeyedStore:
    """A table with one row per ``key``, where a row is replaced only by one with a higher ``version_col``.

    A merge appends only new and updated rows in one atomic write, so the write size scales with the batch
    rather than the store. An interrupted merge has no visible effect and is safe to retry.

    Every 8th write compacts the previous 7, every 64th the previous 63, and so on. Reads skip superseded writes,
    so both read and write amplification grow logarithmically with the number of merges.
    The folder is listed only when the store is opened.
    """

    def __init__(
        self, folder: OutputFolder, name: str, key: Sequence[str], version_col: str
    ):
        self._folder = folder
        self._name = name
        self._key = list(key)
        self._version = version_col
        self._writes = folder.versions(name)
        self._unused = itertools.count(folder.next_version(name))

    @property
    def merges(self) -> int:
        return len(self._writes)

    def read(self) -> DataFrame:
        return get_latest_per_key(
            self._read(_get_active_writes(self.merges)), self._key, self._version
        )

    def merge(self, batch_df: DataFrame) -> None:
        changes_df = get_latest_per_key(batch_df, self._key, self._version)
        if num_merges := self.merges:
            stored_df = self._read(
                _get_active_writes(num_merges), batch_df.schema
            ).alias("stored")
            same_key = all_of(
                col(f"load.{name}").eqNullSafe(col(f"stored.{name}"))
                for name in self._key
            )
            not_newer = col(f"load.{self._version}") <= col(f"stored.{self._version}")
            changes_df = changes_df.alias("load").join(
                stored_df, same_key & not_newer, "left_anti"
            )
        self.append(changes_df)

    def append(self, changes_df: DataFrame) -> None:
        """Upsert rows that are known to be newer, skipping the check against stored rows that ``merge`` performs."""
        num_merges = self.merges
        if writes_to_compact := _get_active_writes(num_merges) - _get_active_writes(
            num_merges + 1
        ):
            changes_df = get_latest_per_key(
                changes_df.union(self._read(writes_to_compact, changes_df.schema)),
                self._key,
                self._version,
            )
        self._folder.write(self._name, changes_df, version := next(self._unused))
        self._writes.append(version)

    def _read(
        self, write_numbers: set[int], schema: StructType | None = None
    ) -> DataFrame:
        return self._folder.read_versions(
            self._name,
            [self._writes[number - 1] for number in sorted(write_numbers)],
            schema,
        )


def _get_active_writes(num_merges: int) -> set[int]:
    """Return the 1-based numbers of the writes that have not been superseded by compaction."""
    active_writes, span = set(), 1
    while num_merges:
        while num_merges % (span * COMPACTED_TOGETHER) == 0:
            span *= COMPACTED_TOGETHER
        active_writes.add(num_merges)
        num_merges -= span
    return active_writes
