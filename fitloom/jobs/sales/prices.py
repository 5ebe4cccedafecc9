"""Regression of line item price on quantity and one-hot encoded parts and suppliers."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from fitloom.functions.columns import is_finite
from fitloom.operators.errors import FitError
from fitloom.operators.regression.sparse import SparseModel, fit_standardized_ridge
from fitloom.operators.sparse import SparseEncoder
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import Table

LINE_ITEMS = Table(
    "lineitem",
    "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_suppkey bigint, l_quantity double, "
    "l_extendedprice double",
)
TARGET_COLUMN = "l_extendedprice"
# The constant intercept column takes position 0, so feature indices line up with coefficient indices.
NUMERIC_COLUMNS = ["intercept", "l_quantity"]
CATEGORICAL_COLUMNS = ["l_partkey", "l_suppkey"]


def sparse_factor_ridge_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 0.1,
) -> DataFrame:
    """Fit a ridge regression of price on quantity, part and supplier, without dropping or merging categorical levels.

    ``penalty`` applies to standardised features; coefficients are reported on the original scale. Writes line items
    with a finite quantity and price to ``encoded`` as sparse vectors, and each level's position and coefficient to
    ``model``. Both tables are empty if there are no valid line items.
    """
    folder = OutputFolder(spark, output_dir)
    line_items = _read_line_items(spark, data_dir).filter(
        is_finite("l_quantity", TARGET_COLUMN)
    )
    encoder = SparseEncoder.fit(line_items, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)
    encoded_df = folder.write(
        "encoded",
        encoder.transform(line_items).drop(*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS),
    )
    model = SparseModel("gaussian", 0.0, np.empty(0))
    if n_rows := encoded_df.count():
        model = fit_standardized_ridge(
            encoded_df, "features", TARGET_COLUMN, encoder.width, penalty
        )
    model_df = encoder.features.join(model.to_table(spark), "position").select(
        "position",
        "column_name",
        col("level").cast("bigint"),
        coalesce("occurrences", lit(n_rows)).alias("n_rows"),
        when(col("position") == 0, model.intercept)
        .otherwise(col("coefficient"))
        .alias("coefficient"),
    )
    return folder.write("model", model_df)


def price_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str = "",
) -> DataFrame:
    """Encode each line item and predict its price with a saved model, or null if the quantity is not finite.

    ``model_dir`` is the output folder of a ``sparse_factor_ridge_job`` run; if omitted, the model is fitted first.
    Writes ``predictions``, and the parts and suppliers missing from the model as ``unseen_levels``. Unseen levels are
    encoded as all zeros.
    """
    folder = OutputFolder(spark, output_dir)
    line_items = _read_line_items(spark, data_dir)
    if not model_dir:
        sparse_factor_ridge_job(spark, data_dir, folder.path)
    encoder = _load_encoder(OutputFolder(spark, model_dir or folder.path).read("model"))
    predictions = encoder.with_weighted_sums(
        line_items, "coefficient", "predicted"
    ).drop("intercept")
    return folder.write_all(
        predictions=predictions,
        unseen_levels=encoder.unseen_levels(line_items, CATEGORICAL_COLUMNS),
    )["predictions"]


def _read_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return LINE_ITEMS.read(spark, data_dir).withColumn("intercept", lit(1.0))


def _load_encoder(model_df: DataFrame) -> SparseEncoder:
    if model_df.isEmpty():
        raise FitError("the saved model was fitted on no rows")
    levels_df = model_df.withColumns(
        {"level": col("level").cast("string"), "occurrences": col("n_rows")}
    )
    return SparseEncoder.from_table(levels_df)
