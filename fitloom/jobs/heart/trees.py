"""Heart disease classification trees: pruning, feature importance and batch scoring with saved models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, lit, size, when

from fitloom.functions.columns import all_of
from fitloom.jobs.heart import exams
from fitloom.operators.encode import FeatureEncoder
from fitloom.operators.metrics import confusion_counts
from fitloom.operators.prepare import (
    binarize,
    concat_rows,
    drop_missing,
    filter_incomplete_rows,
)
from fitloom.operators.profile import missing_counts
from fitloom.operators.sampling import random_folds, with_ordered_folds, with_test_flag
from fitloom.operators.trees.exact_splits import ABSENT, HELD_OUT, TRAINING
from fitloom.operators.trees.forest import (
    DEFAULT_DEPTH,
    Forest,
    ForestTrainer,
    Predictors,
)
from fitloom.operators.trees.gini import grow_gini_trees
from fitloom.operators.trees.pruning import GiniTrees, predict_with_tree
from fitloom.plans.lineage import stage_table
from fitloom.sources.outputs import OutputFolder

NOMINAL_COLUMNS = ("cp", "restecg", "slope", "thal")
FEATURE_ENCODER = FeatureEncoder(
    [name for name in exams.PREDICTORS if name not in NOMINAL_COLUMNS],
    {name: exams.VALID_CODES[name] for name in NOMINAL_COLUMNS},
)
DEFAULT_ALPHA = 0.014225
NUM_FOLDS = 5
FOLD_TREE_IDS = range(1, NUM_FOLDS + 1)


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unpruned Gini tree on the complete exams and return its node table."""
    return _fit_trees(exams.read_complete_exams(spark, data_dir)).node_table()


def tree_pruning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost-complexity pruning path of the full tree."""
    return (
        _fit_trees(exams.read_complete_exams(spark, data_dir))
        .pruning_path()
        .select("step", "alpha", "leaves", "impurity")
    )


def tree_pruned_predict(
    spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Prune the full tree at ``alpha`` and classify every exam whose predictors are valid."""
    valid_df = drop_missing(
        exams.read_validated_exams(spark, data_dir), exams.PREDICTORS
    )
    return _predict(
        valid_df,
        _fit_trees(exams.read_complete_exams(spark, data_dir)).node_table(alpha=alpha),
        "exam_id",
    )


def tree_feature_importance(
    spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Rank features by Gini importance for both the full tree and the tree pruned at ``alpha``."""
    trees = _fit_trees(exams.read_complete_exams(spark, data_dir))
    importances = {
        "full": trees.feature_importance(),
        "pruned": trees.feature_importance(alpha=alpha),
    }
    return concat_rows(
        *(df.select(lit(name).alias("tree"), "*") for name, df in importances.items())
    )


def tree_pruning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test accuracy at each pruning alpha, using a random 75/25 train/test split."""
    split_df = with_test_flag(exams.read_complete_exams(spark, data_dir), "exam_id")
    return _fit_trees(split_df, is_test=col("is_test")).pruning_path().drop("impurity")


def tree_pruning_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the pruning alpha by stratified five-fold cross-validation."""
    folds_df = with_ordered_folds(
        exams.read_complete_exams(spark, data_dir),
        "exam_id",
        {"fold": NUM_FOLDS},
        "label",
    )
    trees = _fit_trees(stage_table(folds_df), folds=NUM_FOLDS)
    return trees.cross_validate(trees.pruning_path(), FOLD_TREE_IDS)


def heart_tree_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a tree on 75% of the exams, prune it by cross-validation and evaluate it on the test set.

    Writes ``set_aside``, ``missing_counts``, ``unpruned_nodes``, ``unpruned_confusion``, ``accuracy_by_alpha``,
    ``cross_validation``, ``pruned_nodes``, ``pruned_confusion`` and ``predictions``.
    """
    output_folder = OutputFolder(spark, output_dir)
    validated_df = exams.read_validated_exams(spark, data_dir)
    split_df = with_test_flag(
        stage_table(exams.read_complete_exams(spark, data_dir)), "exam_id"
    )
    split_df = split_df.withColumn(
        "fold",
        random_folds(split_df.filter("not is_test"), "exam_id", NUM_FOLDS, "label"),
    )
    trees = _fit_trees(split_df, is_test=col("is_test"), folds=NUM_FOLDS)
    pruning_path_df = trees.pruning_path()
    cv_results_df = trees.cross_validate(pruning_path_df, FOLD_TREE_IDS)
    best_row = cv_results_df.filter("is_best").first()
    alpha = best_row.alpha if best_row else 0.0

    unpruned_df = trees.node_table()
    pruned_df = trees.node_table(alpha=alpha)
    scored_df = _predict(split_df, pruned_df, "exam_id", "label", "is_test").drop(
        "probability"
    )
    predictions_df = output_folder.write(
        "predictions", scored_df.withColumn("alpha", lit(alpha))
    )
    output_folder.write_all(
        set_aside=filter_incomplete_rows(validated_df, exams.FIELDS),
        missing_counts=missing_counts(validated_df, exams.FIELDS),
        unpruned_nodes=unpruned_df,
        unpruned_confusion=confusion_counts(
            _predict(split_df.filter("is_test"), unpruned_df, "label"),
            "label",
            "predicted",
        ),
        accuracy_by_alpha=pruning_path_df,
        cross_validation=cv_results_df,
        pruned_nodes=pruned_df,
        pruned_confusion=confusion_counts(
            predictions_df.filter("is_test"), "label", "predicted"
        ),
    )
    return predictions_df


def heart_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str = "",
    alpha: float = DEFAULT_ALPHA,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Train and save a pruned tree and a random forest, then score raw exam lines with the saved models.

    Training writes ``tree``, ``tree_levels``, ``forest`` and ``levels``. If ``model_dir`` is the output folder of a
    previous training run, training is skipped and the raw lines are the only input data read. Scoring writes
    ``quarantine``, ``scores``, ``tree_confusion`` and ``forest_confusion``.
    """
    output_folder = OutputFolder(spark, output_dir)
    if not model_dir:
        train_df = stage_table(
            exams.read_complete_exams(spark, data_dir).select(
                "exam_id", "label", *exams.PREDICTORS
            )
        )
        predictors = Predictors.fit(
            train_df, "label", exams.NUMERIC_COLUMNS, exams.CATEGORICAL_COLUMNS
        )
        with ForestTrainer(train_df, "exam_id", "label", predictors) as trainer:
            forest_tables = trainer.grow(depth=depth).to_tables(spark)
        output_folder.write_all(
            tree=_fit_trees(train_df).node_table(alpha=alpha),
            tree_levels=FEATURE_ENCODER.to_table(spark),
            **forest_tables,
        )

    model_folder = OutputFolder(spark, model_dir or output_folder.path)
    forest = Forest.from_tables(
        model_folder.read("forest"), model_folder.read("levels")
    )
    encoder = FeatureEncoder.from_table(model_folder.read("tree_levels"))
    lines_df = exams.parse_lines(
        exams.LINES.read(spark, data_dir).select("line_id", "line").distinct()
    )
    is_valid = (size("pieces") == len(exams.FIELDS)) & all_of(
        map(isnotnull, exams.PREDICTORS)
    )
    status = when(is_valid, "scored").otherwise("rejected")
    lines_df = stage_table(
        lines_df.withColumns({"status": status, "label": binarize("hd")}).drop(
            "pieces", "values"
        )
    )
    valid_df, rejected_df = (
        lines_df.filter(col("status") == name) for name in ("scored", "rejected")
    )
    votes_df = valid_df.withColumns(
        {"features": encoder.vector(), "vote": forest.vote()}
    )
    predictions_df = predict_with_tree(
        votes_df, model_folder.read("tree"), encoder.names
    ).select(
        *("line_id", "status", "label", "leaf", "probability", "predicted", "vote"),
        binarize("vote", 0.5).alias("forest_predicted"),
    )
    scores_df = output_folder.write(
        "scores",
        predictions_df.unionByName(
            rejected_df.select("line_id", "status"), allowMissingColumns=True
        ),
    )
    output_folder.write_all(
        quarantine=rejected_df.select("line_id", "line"),
        tree_confusion=confusion_counts(scores_df, "label", "predicted"),
        forest_confusion=confusion_counts(scores_df, "label", "forest_predicted"),
    )
    return scores_df


def _fit_trees(
    exams_df: DataFrame, is_test: Column | bool = False, folds: int = 0
) -> GiniTrees:
    """Fit the main tree and one tree per cross-validation fold.

    Tree 0 holds out the test set. Tree f + 1 holds out ``fold`` f and excludes the test set entirely.
    """
    is_test = lit(is_test)
    roles = [when(is_test, HELD_OUT)]
    roles += [
        when(is_test, ABSENT).when(col("fold") == fold, HELD_OUT)
        for fold in range(folds)
    ]
    columns = {
        "features": FEATURE_ENCODER.vector(),
        "roles": array(*(role.otherwise(TRAINING) for role in roles)),
    }
    return grow_gini_trees(
        exams_df.withColumns(columns), FEATURE_ENCODER.names, trees=folds + 1
    )


def _predict(df: DataFrame, nodes_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    features_df = df.select(
        *passthrough_cols, FEATURE_ENCODER.vector().alias("features")
    )
    return predict_with_tree(features_df, nodes_df, FEATURE_ENCODER.names).drop(
        "features"
    )
