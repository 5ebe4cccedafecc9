import numpy as np

from fitloom.operators.neural.batches import TrainingConfig, BatchTrainer
from tests.helpers import get_physical_plan, create_df_from_arrays


def test_each_lane_has_its_own_partition_sorted_by_hash_only(spark):
    with BatchTrainer(
        create_df_from_arrays(spark, x=np.arange(500.0)),
        "id",
        TrainingConfig(0.1, lanes=11),
    ) as trainer:
        ordered_df = trainer._in_order(0, 0)
        assignments = ordered_df.selectExpr("spark_partition_id()", "_lane").collect()
        assert set(map(tuple, assignments)) == {(lane, lane) for lane in range(11)}
        assert "Sort [xxhash64" in get_physical_plan(ordered_df)
