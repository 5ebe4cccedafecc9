"""Synthetic rows that preserve each column's marginal distribution but make the columns independent.

A classifier that separates them from the real rows learns the table's structure without labels (Breiman 2001).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

from fitloom.functions.randomness import DEFAULT_SEED, Seed, random_long
from fitloom.plans.lineage import stage_table
from fitloom.plans.parallel import get_shuffle_partitions
from fitloom.plans.ranges import RangePartitionedWindow

TASK_CELLS = 2**20


def with_synthetic_rows(
    df: DataFrame, row_id: str, columns: Sequence[str], seed: Seed = DEFAULT_SEED
) -> DataFrame:
    """Return the real rows plus one synthetic row for each, distinguished by ``is_real``.

    The result has ``row_id``, which must be unique in the input, and the numeric ``columns`` cast to double.

    Each synthetic value is sampled independently, with replacement, from its column. Sampling picks a donor row
    number, so the lookup join is not skewed by repeated values. Cells compress well in a shuffle but need far more
    memory in a task, so the partition count is based on the number of cells rather than on shuffle bytes.
    """
    real_df = stage_table(
        df.select(row_id, *(col(name).cast("double") for name in columns))
    )
    window = RangePartitionedWindow(real_df, [row_id])
    row_count = max(real_df.count(), 1)
    indexed_df = window.with_columns(_donor=window.row_number() - 1)
    donors_df = indexed_df.select(
        "_donor", posexplode(array(*columns)).alias("_place", "_value")
    )
    positions_df = real_df.select(
        row_id, explode(sequence(lit(0), lit(len(columns) - 1))).alias("_place")
    )
    sampled_df = positions_df.withColumn(
        "_donor",
        pmod(random_long(row_id, "_place", seed=f"{seed}:twins"), lit(row_count)),
    )
    pivot_exprs = (
        F.max(when(col("_place") == i, col("_value"))).alias(name)
        for i, name in enumerate(columns)
    )
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(row_count * len(columns) / TASK_CELLS),
    )
    join_keys = ["_donor", "_place"]
    joined_df = sampled_df.repartition(num_partitions, *join_keys).join(
        donors_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    synthetic_df = (
        joined_df.repartition(num_partitions, row_id).groupBy(row_id).agg(*pivot_exprs)
    )
    return real_df.withColumn("is_real", lit(True)).unionByName(
        synthetic_df.withColumn("is_real", lit(False))
    )
