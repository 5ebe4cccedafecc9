import re

import numpy as np

from fitloom.operators import synthetic
from fitloom.plans.parallel import get_shuffle_partitions
from tests.helpers import get_physical_plan, create_df_from_arrays


def test_partition_count_scales_with_input_size_without_changing_synthetic_rows(
    spark, monkeypatch
):
    num_partitions = get_shuffle_partitions(spark) + 3
    df = create_df_from_arrays(
        spark, a=np.arange(5.0 * num_partitions), b=np.arange(5 * num_partitions) % 7
    )
    expected = sorted(synthetic.with_synthetic_rows(df, "id", ["a", "b"]).collect())
    monkeypatch.setattr(synthetic, "TASK_CELLS", 10)
    result_df = synthetic.with_synthetic_rows(df, "id", ["a", "b"])
    assert (
        len(
            re.findall(
                rf"hashpartitioning\(.*, {num_partitions}\)",
                get_physical_plan(result_df),
            )
        )
        == 3
    )
    assert sorted(result_df.collect()) == expected
