import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lag, lit, row_number

from fitloom.plans.ranges import RangePartitionedWindow
from tests.helpers import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    """Return data with a hot key (half the rows), null, empty and rare keys, tied timestamps and some null values."""
    return spark.range(600).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot é' WHEN id % 7 = 0 THEN NULL WHEN id % 5 = 0 THEN '' "
        "ELSE string(id % 61) END g",
        "timestamp_micros(pmod(hash(id), 40)) AS time",
        "if(id % 11 = 0, NULL, pmod(hash(id, 1), 100) / 8) AS value",
    )


@pytest.mark.parametrize("by", [[], ["g"]])
@pytest.mark.parametrize("ranges", [1, 7, 400])
def test_range_partitioned_window_matches_native_window(rows, by, ranges):
    window = Window.partitionBy(*by).orderBy("time", "id")
    expected_df = rows.select(
        "*",
        row_number().over(window).alias("place"),
        coalesce(F.sum("value").over(window), lit(0)).alias("total"),
        array(*(lag("value", offset).over(window) for offset in (1, 2, 3))).alias(
            "lags"
        ),
    )
    range_window = RangePartitionedWindow(rows, ["time", "id"], by, ranges)
    (total,) = range_window.running_sums("value")
    result_df = range_window.with_columns(
        place=range_window.row_number(),
        total=total,
        lags=array(range_window.lags("value", 3)),
    )
    assert_same_rows(result_df, expected_df.toArrow())


@pytest.mark.parametrize("pieces", [2, 50])
def test_hot_key_is_partitioned_evenly_with_single_shuffle(spark, pieces):
    range_window = RangePartitionedWindow(
        spark.range(100_000, numPartitions=pieces).withColumn("g", lit("only")),
        ["id"],
        ["g"],
    )
    sizes = [
        row["count"]
        for row in range_window.rows.groupBy(range_window.rows.columns[-1])
        .count()
        .collect()
    ]
    assert len(sizes) >= 32 and max(sizes) < 6_000
    plan = get_physical_plan(range_window.with_columns(place=range_window.row_number()))
    assert plan.count("Exchange") == 1 and "SinglePartition" not in plan


def test_empty_input(rows):
    range_window = RangePartitionedWindow(rows.limit(0), ["id"], ranges=5)
    assert range_window.with_columns(place=range_window.row_number()).collect() == []
