"""Table definition and readers for the log of external classifier scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.columns import is_finite
from fitloom.operators.prepare import binarize
from fitloom.sources.tables import Table

SCORES = Table(
    "model_scores", "case_id bigint, model string, fold int, label int, score double"
)
DECISION_THRESHOLD = 0.5


def prepare_valid_scores(scores_df: DataFrame) -> DataFrame:
    return scores_df.filter(col("label").isin(0, 1) & is_finite("score")).withColumn(
        "predicted", binarize("score", DECISION_THRESHOLD)
    )


def read_scored_cases(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read valid cases and deduplicate them per model, selecting only the required columns before the shuffle."""
    return (
        prepare_valid_scores(SCORES.read(spark, data_dir))
        .select("model", "case_id", "label", *columns)
        .distinct()
    )
