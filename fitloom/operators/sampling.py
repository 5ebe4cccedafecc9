"""Splits, samples, folds and batches of exact sizes.

A hash digest of each row's unique id defines a random order, so a split only needs the cutoff digest at which each
quota is reached. The cutoff is found by counting digests by prefix, which avoids sorting or shuffling the rows.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, substring

from fitloom.functions.randomness import DEFAULT_SEED, Seed, random_digest, random_long
from fitloom.operators.prepare import recode
from fitloom.plans.bounded import collect_at_most
from fitloom.plans.ranges import RangePartitionedWindow

MAX_CLASSES = 1_000
DIGEST_DIGITS = 32
INITIAL_PREFIX_DIGITS = 2
DIGITS_PER_PASS = 3
MAX_PREFIX_COUNTS = 2_000_000


@dataclass(frozen=True)
class RandomSplit:
    """A random split. ``part`` is each row's zero-based split index; ``sizes`` maps each class to its row count."""

    part: Column
    sizes: dict[Any, int]


@dataclass
class _CutoffSearch:
    """Search state for a class's cutoff digest, the ``rank``-th of the ``rows`` digests that start with ``prefix``."""

    label: Any
    rank: int
    rows: int
    prefix: str = ""

    def narrow(self, counts: dict[Any, list[tuple[str, int]]]) -> None:
        for prefix, row_count in counts[self.label]:
            if prefix.startswith(self.prefix):
                if self.rank <= row_count:
                    self.prefix, self.rows = prefix, row_count
                    return
                self.rank -= row_count


def exact_random_split(
    df: DataFrame,
    row_id: str,
    quotas: Callable[[int], Sequence[int]],
    label: str | None,
    seed: Seed,
) -> RandomSplit:
    """Randomly split each class at the exact cumulative row counts given by ``quotas(class_size)``."""
    digest = random_digest(row_id, seed)
    stratum = col(label) if label else lit(0)
    digests_df = df.select(stratum.alias("label"), digest.alias("digest"))
    prefix_length = INITIAL_PREFIX_DIGITS
    counts = _prefix_counts(digests_df, prefix_length)
    sizes = {
        value: sum(row_count for _, row_count in prefixes)
        for value, prefixes in counts.items()
    }
    cutoffs = {
        value: [_CutoffSearch(value, min(quota, size), size) for quota in quotas(size)]
        for value, size in sizes.items()
    }
    pending = [
        cutoff for cutoff in itertools.chain(*cutoffs.values()) if cutoff.rank > 0
    ]
    while True:
        for cutoff in pending:
            cutoff.narrow(counts)
        pending = [cutoff for cutoff in pending if cutoff.rank < cutoff.rows]
        if not pending:
            break
        if prefix_length == DIGEST_DIGITS:
            raise ValueError(f"{row_id} must be unique")
        candidates_df = digests_df.filter(
            substring("digest", 1, prefix_length).isin(
                [cutoff.prefix for cutoff in pending]
            )
        )
        use_full_digest = max(cutoff.rows for cutoff in pending) <= 16**DIGITS_PER_PASS
        prefix_length = (
            DIGEST_DIGITS
            if use_full_digest
            else min(DIGEST_DIGITS, prefix_length + DIGITS_PER_PASS)
        )
        counts = _prefix_counts(candidates_df, prefix_length)

    def split_index(class_cutoffs: list[_CutoffSearch]) -> Column:
        upper_bounds = [
            cutoff.prefix.ljust(DIGEST_DIGITS, "f") if cutoff.rank else ""
            for cutoff in class_cutoffs
        ]
        return sum(((digest > bound).cast("int") for bound in upper_bounds), lit(0))

    return RandomSplit(
        recode(stratum, {value: split_index(cutoffs[value]) for value in cutoffs}).cast(
            "int"
        ),
        sizes,
    )


def fraction_to_count(row_count: int, fraction: float) -> int:
    """Return ``fraction`` of ``row_count``, rounded up. Uses exact arithmetic to avoid floating-point error."""
    return math.ceil(Fraction(str(fraction)) * row_count)


def held_out_flag(
    df: DataFrame,
    row_id: str,
    fraction: float = 0.25,
    label: str | None = None,
    seed: Seed = DEFAULT_SEED,
) -> Column:
    """Return a column that is true for a random ``fraction`` of rows, rounded up, stratified by ``label`` if given."""
    return (
        exact_random_split(
            df, row_id, lambda size: [fraction_to_count(size, fraction)], label, seed
        ).part
        == 0
    )


def with_test_flag(
    df: DataFrame,
    row_id: str,
    fraction: float = 0.25,
    label: str | None = None,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Add the ``held_out_flag`` as ``is_test``."""
    return df.withColumn("is_test", held_out_flag(df, row_id, fraction, label, seed))


def downsample(
    df: DataFrame, row_id: str, label: str, per_class: int, seed: Seed = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``per_class`` rows per class, keeping smaller classes whole. Adds the original ``class_size``."""
    split = exact_random_split(df, row_id, lambda _: [per_class], label, seed)
    return df.filter(split.part == 0).withColumn(
        "class_size", recode(label, split.sizes).cast("bigint")
    )


def random_folds(
    df: DataFrame,
    row_id: str,
    k: int,
    label: str | None = None,
    seed: Seed = DEFAULT_SEED,
) -> Column:
    """Assign each row a random fold from 0 to k - 1. Within a class, fold sizes differ by at most one."""

    def fold_boundaries(size: int) -> list[int]:
        return [-(-size * fold // k) for fold in range(1, k)]

    return exact_random_split(df, row_id, fold_boundaries, label, f"{seed}:folds").part


def training_folds(
    df: DataFrame, row_id: str, percent: int, k: int, seed: Seed = DEFAULT_SEED
) -> Column:
    """Assign ``percent`` of the rows, rounded down, to random folds 0 to k - 1, and the rest to test fold k."""

    def fold_boundaries(size: int) -> list[int]:
        return [size * percent // 100 * fold // k for fold in range(1, k + 1)]

    return exact_random_split(df, row_id, fold_boundaries, None, seed).part


def with_ordered_folds(
    df: DataFrame, row_id: str, folds: dict[str, int], label: str | None = None
) -> DataFrame:
    """Add a column per ``folds`` entry that splits each class, in id order, into that many equal contiguous folds."""
    window = RangePartitionedWindow(df, [row_id], [label] if label else [])
    if label:
        class_size = recode(
            label,
            dict(collect_at_most(df.groupBy(label).count(), MAX_CLASSES, "classes")),
        )
    else:
        class_size = lit(df.count())
    indexed_df = window.with_columns(
        _place=window.row_number() - 1, _size=class_size.cast("bigint")
    )
    fold_columns = {
        name: expr(f"int({k} * _place div _size)") for name, k in folds.items()
    }
    return indexed_df.withColumns(fold_columns).drop("_place", "_size")


def with_round_robin_folds(df: DataFrame, row_id: str, k: int) -> DataFrame:
    """Add a ``fold`` column that assigns rows to ``k`` folds round-robin, in id order."""
    window = RangePartitionedWindow(df, [row_id])
    return window.with_columns(fold=((window.row_number() - 1) % k).cast("int"))


def epoch_shuffle_key(epoch: Column, row_id: str, seed: Seed) -> Column:
    """Return a random sort key that reshuffles the rows for each epoch."""
    return random_long(epoch, row_id, seed=seed)


def with_batches(
    df: DataFrame, row_id: str, batch_size: int, epochs: int, seed: Seed = DEFAULT_SEED
) -> DataFrame:
    """Return one row per ``epoch`` and example, with its position and batch in both id order and shuffled order."""

    def explode_epochs(examples_df: DataFrame) -> DataFrame:
        exploded_df = examples_df.withColumn(
            "epoch", explode(sequence(lit(0), lit(epochs - 1)))
        )
        return exploded_df.withColumn(
            "_draw", epoch_shuffle_key(col("epoch"), row_id, seed)
        )

    id_window = RangePartitionedWindow(df, [row_id])
    shuffled_window = RangePartitionedWindow(
        explode_epochs(df), ["_draw", row_id], ["epoch"]
    )
    tagged_df = shuffled_window.tag(
        explode_epochs(id_window.with_columns(position=id_window.row_number() - 1))
    )
    return tagged_df.withColumn(
        "shuffled_position", shuffled_window.row_number() - 1
    ).select(
        "epoch",
        *df.columns,
        "position",
        expr(f"position div {batch_size}").alias("batch"),
        "shuffled_position",
        expr(f"shuffled_position div {batch_size}").alias("shuffled_batch"),
    )


def _prefix_counts(
    digests_df: DataFrame, prefix_length: int
) -> dict[Any, list[tuple[str, int]]]:
    counts_df = digests_df.groupBy(
        "label", substring("digest", 1, prefix_length)
    ).count()
    counts = defaultdict(list)
    for label, prefix, row_count in collect_at_most(
        counts_df, MAX_PREFIX_COUNTS, "digest prefixes; use fewer classes"
    ):
        counts[label].append((prefix, row_count))
    return {label: sorted(prefixes) for label, prefixes in counts.items()}
