"""Logistic regression on one-hot encoded cases and models, to separate case difficulty from model quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.jobs.scores.log import read_scored_cases
from fitloom.operators.regression.sparse import fit_sparse
from fitloom.operators.sparse import SparseEncoder
from fitloom.plans.bounded import create_small_dataframe
from fitloom.plans.lineage import stage_table
from fitloom.sources.outputs import OutputFolder

CATEGORICAL_COLUMNS = ["model", "case_id"]


def score_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the model and case of each valid score as positions in a sparse vector of size ``width``.

    The first run saves the ``features`` table. Later runs with the same output folder reuse it, so unseen models and
    cases get no position.
    """
    folder = OutputFolder(spark, output_dir)
    outcomes = _read_outcomes(spark, data_dir)
    if not folder.versions("features"):
        folder.write(
            "features", SparseEncoder.fit(outcomes, CATEGORICAL_COLUMNS).features
        )
    encoder = SparseEncoder.from_table(folder.read("features"))
    width = lit(encoder.width).cast("bigint").alias("width")
    return encoder.transform(outcomes).select(
        *CATEGORICAL_COLUMNS, "correct", "features.positions", width
    )


def case_difficulty_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 1.0,
) -> DataFrame:
    """Decompose the log odds of a correct prediction into a per-model and a per-case ``effect``.

    This makes models evaluated on different cases comparable. Cases with the lowest effects are candidates for review.
    Writes ``features``, ``model``, ``training_log`` and ``effects``.
    """
    outcomes = _read_outcomes(spark, data_dir)
    encoder = SparseEncoder.fit(outcomes, CATEGORICAL_COLUMNS)
    model = fit_sparse(
        stage_table(encoder.transform(outcomes)),
        "features",
        "correct",
        encoder.width,
        "binomial",
        penalty,
    )
    return OutputFolder(spark, output_dir).write_all(
        features=encoder.features,
        model=model.to_table(spark),
        training_log=create_small_dataframe(
            spark, enumerate(model.objectives), "pass int, objective double"
        ),
        effects=model.effects(encoder),
    )["effects"]


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    is_correct = (col("label") == col("predicted")).cast("int").alias("correct")
    return stage_table(
        read_scored_cases(spark, data_dir, "predicted").select(
            *CATEGORICAL_COLUMNS, is_correct
        )
    )
