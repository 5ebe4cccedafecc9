"""Penalized logistic regression for credit card default."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, exp, lit, log, when

from fitloom.jobs.credit import accounts
from fitloom.operators.regression.penalized import paths_to_dataframe
from fitloom.operators.regression.penalized_logistic import cross_validate_logistic
from fitloom.operators.sampling import training_folds
from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.outputs import OutputFolder

TRAIN_PERCENT = 66
NUM_FOLDS = 10


def credit_penalized_logistic_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = 0.5,
) -> DataFrame:
    """Fit an elastic-net logistic model of default probability on 66% of the accounts, and evaluate it on the rest.

    Selects the largest penalty whose cross-validated deviance is within one standard error of the minimum. Writes
    ``set_aside``, ``counts``, ``cv_curve``, ``coefficients``, ``predictions`` and ``test_deviance``.
    """
    output = OutputFolder(spark, output_dir)
    valid_df = accounts.read_valid_accounts(spark, data_dir)
    folds_df = valid_df.withColumn(
        "fold", training_folds(valid_df, "account_id", TRAIN_PERCENT, NUM_FOLDS)
    )
    train_df = folds_df.filter(col("fold") < NUM_FOLDS)
    encoder = accounts.fit_encoder(train_df)
    cv_path = cross_validate_logistic(train_df, "account_id", "label", encoder, alpha)
    model, penalty = (
        steps[cv_path.validated.one_se_step]
        for steps in (cv_path.models, cv_path.validated.penalties)
    )

    scored_df = folds_df.select(
        "account_id",
        "label",
        (col("fold") == NUM_FOLDS).alias("is_test"),
        (1 / (1 + exp(-model.predict(encoder.vector())))).alias("probability"),
        lit(float(penalty)).alias("lambda_1se"),
        lit(int(np.count_nonzero(model.slopes))).alias("nonzero"),
    )
    predictions = output.write("predictions", scored_df)
    likelihood = when(col("label") == 1, col("probability")).otherwise(
        1 - col("probability")
    )
    deviance = coalesce(-2 * log(likelihood), lit(np.inf))
    coefficient_rows = zip(
        ["intercept", *encoder.names], model.coefficients, strict=True
    )
    output.write_all(
        **accounts.build_rejection_tables(accounts.ACCOUNTS.read(spark, data_dir)),
        cv_curve=paths_to_dataframe(spark, [cv_path.validated]).withColumnRenamed(
            "cv_mse", "cv_deviance"
        ),
        coefficients=create_small_dataframe(
            spark, coefficient_rows, "feature string, coefficient double"
        ),
        test_deviance=predictions.filter("is_test").agg(
            count("*").alias("n"), avg(deviance).alias("mean_deviance")
        ),
    )
    return predictions
