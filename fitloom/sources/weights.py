"""Neural network weights stored as a table with one row per matrix row."""

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.plans.bounded import collect_at_most, create_small_dataframe
from fitloom.sources.tables import Table

MAX_WEIGHT_ROWS = 1_000_000
NET_WEIGHTS = Table(
    "net_weights",
    "weight_key string, model string, tensor string, row_no int, row_name string, weights array<double>",
)


def read_tensors(
    weights_df: DataFrame, model: str
) -> tuple[dict[str, np.ndarray], dict[str, list[str]]]:
    """Return a model's weight matrices and their row names, both keyed by tensor name."""
    model_df = weights_df.filter(col("model") == model).select(
        "tensor", "row_no", "row_name", "weights"
    )
    rows = sorted(collect_at_most(model_df, MAX_WEIGHT_ROWS, "weight rows"))
    if not rows:
        raise KeyError(f"no stored weights for the model {model}")
    rows_by_tensor = {
        name: list(group)
        for name, group in itertools.groupby(rows, lambda row: row.tensor)
    }
    matrices = {
        name: np.array([row.weights for row in group])
        for name, group in rows_by_tensor.items()
    }
    return matrices, {
        name: [row.row_name for row in group] for name, group in rows_by_tensor.items()
    }


def build_tensors_table(
    spark: SparkSession,
    model: str,
    tensors: Mapping[str, np.ndarray],
    row_names: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Build a weights table in the format expected by ``read_tensors``. Row names default to dim0, dim1, ..."""
    rows = []
    for name, matrix in tensors.items():
        for row_index, weights in enumerate(matrix):
            row_name = (
                row_names[name][row_index] if name in row_names else f"dim{row_index}"
            )
            rows.append(
                (
                    f"{model}/{name}/{row_index}",
                    model,
                    name,
                    row_index,
                    row_name,
                    weights,
                )
            )
    return create_small_dataframe(spark, rows, NET_WEIGHTS.schema)
