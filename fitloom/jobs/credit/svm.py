"""RBF-kernel SVM classifiers for credit default."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, isnull, lit, when

from fitloom.functions.columns import nested_literal
from fitloom.jobs.credit import accounts
from fitloom.jobs.credit.cleaning import ACCOUNTS_PER_CLASS
from fitloom.operators.encode import FeatureEncoder
from fitloom.operators.grids import build_axes_by_step, build_scoring_grid
from fitloom.operators.metrics import (
    CONFUSION_MATRIX_CELLS,
    binary_scores,
    confusion_counts,
)
from fitloom.operators.pca import PrincipalComponents
from fitloom.operators.prepare import valid_code_or_null, binarize
from fitloom.operators.roc import RocAnalysis
from fitloom.operators.sampling import (
    downsample,
    held_out_flag,
    random_folds,
    with_test_flag,
)
from fitloom.operators.selection import GridSearch, best_candidate_index, expand_grid
from fitloom.operators.svm.landmarks import (
    DEFAULT_LANDMARKS,
    fit_kernel_classifier,
    held_out_margins,
    kernel_grid_search,
)
from fitloom.operators.svm.model import KernelClassifier
from fitloom.plans.bounded import create_small_dataframe
from fitloom.plans.lineage import stage_table
from fitloom.plans.parallel import run_concurrently, repartition_small_input
from fitloom.sources.outputs import OutputFolder

# Cost and gamma grids for the full-feature model and the model on two principal components.
GAMMAS = ["scale", "1", "0.1", "0.01", "0.001", "0.0001"]
PARAM_GRID = {"cost": [0.5, 1.0, 10.0, 100.0], "gamma": GAMMAS}
PCA_PARAM_GRID = {"cost": [1.0, 10.0, 100.0, 1000.0], "gamma": GAMMAS}
COST, GAMMA = 100.0, 0.001
SCORERS = (
    "accuracy",
    "balanced_accuracy",
    "f1_binary",
    "f1_micro",
    "f1_macro",
    "f1_weighted",
    "roc_auc",
)
TIGHT_HINGE_SMOOTHING = 0.002
NUM_FOLDS = 5
PCA_ENCODER = FeatureEncoder(["pc1", "pc2"], {})


def svm_all_accounts(
    spark: SparkSession,
    data_dir: str,
    cost: float = COST,
    gamma: float = GAMMA,
    landmarks: int = DEFAULT_LANDMARKS,
) -> DataFrame:
    """Fit the classifier on a 75% training split of the valid accounts and score both splits."""
    split_df = with_test_flag(
        accounts.read_valid_accounts(spark, data_dir), "account_id"
    )
    return _predict(
        split_df,
        _fit_classifier(split_df.filter("not is_test"), cost, gamma, landmarks),
    )


def svm_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landmarks: int = DEFAULT_LANDMARKS,
) -> DataFrame:
    """Grid-search cost and gamma by accuracy, using stratified 5-fold cross-validation on the valid accounts.

    Refits the best candidate on all valid accounts and writes its ``model`` and ``levels``.
    """
    folds_df = _with_folds(accounts.read_valid_accounts(spark, data_dir))
    search = kernel_grid_search(
        folds_df,
        "account_id",
        "label",
        accounts.fit_encoder(folds_df),
        PARAM_GRID,
        NUM_FOLDS,
        landmarks,
    )
    OutputFolder(spark, output_dir).write_all(**search.model.to_tables(spark))
    return _build_grid_scores(spark, search)


def svm_scorer_choice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landmarks: int = DEFAULT_LANDMARKS,
) -> DataFrame:
    """Return the best cost and gamma for each scoring metric, along with that candidate's other metrics.

    All metrics are computed from the same fits. Scores are averaged over the five folds and counts are summed.
    Writes ``fold_scores`` for every candidate.
    """
    folds_df = _with_folds(accounts.read_valid_accounts(spark, data_dir))
    candidates = expand_grid(PARAM_GRID)
    held_out_df = held_out_margins(
        folds_df,
        "account_id",
        "label",
        accounts.fit_encoder(folds_df),
        candidates,
        NUM_FOLDS,
        landmarks,
    )
    held_out_df = stage_table(held_out_df.withColumn("predicted", binarize("margin")))
    group_cols = ["candidate", "fold"]
    auc_df = (
        RocAnalysis(held_out_df, "label", "margin", group_cols)
        .auc()
        .select(*group_cols, col("auc").alias("roc_auc"))
    )
    params = get(
        nested_literal(candidates, "array<struct<cost: double, gamma: string>>"),
        col("candidate"),
    )
    metrics_df = binary_scores(
        held_out_df, "label", "predicted", group_cols, with_cells=True
    ).join(auc_df, group_cols)
    fold_scores_df = OutputFolder(spark, output_dir).write(
        "fold_scores", metrics_df.withColumns({key: params[key] for key in PARAM_GRID})
    )
    totals = [F.sum(name).alias(name) for name in ("n", *CONFUSION_MATRIX_CELLS)]
    summary_df = fold_scores_df.groupBy("candidate", *PARAM_GRID).agg(
        *totals, *(avg(name).alias(name) for name in SCORERS)
    )
    rows = sorted(summary_df.collect())
    best_rows = [
        (name, *rows[best_candidate_index([[row[name]] for row in rows])][1:])
        for name in SCORERS
    ]
    return create_small_dataframe(
        spark,
        best_rows,
        f"scorer string, {summary_df.drop('candidate').schema.toDDL()}",
    )


def svm_decision_surface(
    spark: SparkSession,
    data_dir: str,
    cost: float = 1000.0,
    gamma: float = GAMMA,
    landmarks: int = DEFAULT_LANDMARKS,
) -> DataFrame:
    """Compute the decision surface of a classifier fitted on the valid accounts' first two principal components."""
    valid_df = accounts.read_valid_accounts(spark, data_dir)
    _, pca_df = _project_to_2d(valid_df, accounts.fit_encoder(valid_df))
    return _predict_decision_surface(
        pca_df,
        fit_kernel_classifier(
            pca_df, "account_id", "label", PCA_ENCODER, cost, gamma, landmarks
        ),
    )


def credit_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str = "",
    landmarks: int = DEFAULT_LANDMARKS,
) -> DataFrame:
    """Train and save the classifier, then reload it to score the accounts, including unlabelled ones.

    Training writes ``model`` and ``levels``. If ``model_dir`` is the output folder of a previous training run,
    training is skipped and all accounts are treated as new. Always writes ``quarantine`` (accounts with incomplete
    features), ``scores`` and ``test_confusion``.
    """
    folder = OutputFolder(spark, output_dir)
    split_name = lit("new")
    if not model_dir:
        valid_df = accounts.read_valid_accounts(spark, data_dir)
        is_test = held_out_flag(valid_df, "account_id")
        folder.write_all(
            **_fit_classifier(
                valid_df.filter(~is_test), COST, GAMMA, landmarks
            ).to_tables(spark)
        )
        split_name = (
            when(isnull("label"), split_name).when(is_test, "test").otherwise("train")
        )

    model_folder = OutputFolder(spark, model_dir or folder.path)
    model = KernelClassifier.from_tables(
        model_folder.read("model"), model_folder.read("levels")
    )
    accounts_df = accounts.ACCOUNTS.read(spark, data_dir).withColumn(
        "label", valid_code_or_null(col(accounts.TARGET_COLUMN), [0, 1])
    )
    rejected_df = accounts_df.filter(~accounts.has_complete_features().eqNullSafe(True))
    audit_cols = {
        "status": lit("scored"),
        "part": split_name,
        "unseen": model.encoder.count_unseen(),
    }
    scored_df = model.transform(
        repartition_small_input(
            accounts_df.filter(accounts.has_complete_features()), "account_id"
        ).withColumns(audit_cols)
    )
    rejected_status_df = rejected_df.select(
        "account_id", "label", lit("rejected").alias("status")
    )
    predictions_df = scored_df.select(
        "account_id", "label", *audit_cols, "margin", "predicted"
    )
    scores_df = folder.write(
        "scores",
        predictions_df.unionByName(rejected_status_df, allowMissingColumns=True),
    )
    confusion_df = confusion_counts(
        scores_df.filter("part = 'test'"), "label", "predicted"
    )
    folder.write_all(quarantine=rejected_df.drop("label"), test_confusion=confusion_df)
    return scores_df


def credit_svm_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hinge_smoothing: float = TIGHT_HINGE_SMOOTHING,
) -> DataFrame:
    """Downsample the accounts to balance the classes, then tune, fit and evaluate a kernel SVM for credit default.

    Every training account is a landmark, so the kernel is exact. The hinge loss is approximated only within
    ``hinge_smoothing`` of the margin.
    Writes ``set_aside``, ``counts``, ``grid_scores``, ``model``, ``levels``, ``untuned_confusion``,
    ``tuned_confusion`` and ``predictions``. Also writes ``scree``, ``plane_grid_scores`` and ``decision_surface``
    for a second classifier fitted on two principal components.
    """
    folder = OutputFolder(spark, output_dir)
    balanced_df = downsample(
        accounts.read_valid_accounts(spark, data_dir),
        "account_id",
        "label",
        ACCOUNTS_PER_CLASS,
    )
    split_df = with_test_flag(
        stage_table(balanced_df.hint("rebalance")), "account_id", seed="test"
    )
    train_df = _with_folds(split_df.filter("not is_test"))
    encoder = accounts.fit_encoder(train_df)

    components, pca_df = _project_to_2d(train_df, encoder)
    fit_tasks = [
        partial(
            fit_kernel_classifier,
            train_df,
            "account_id",
            "label",
            encoder,
            1.0,
            "scale",
        ),
        partial(
            kernel_grid_search,
            train_df,
            "account_id",
            "label",
            encoder,
            PARAM_GRID,
            NUM_FOLDS,
        ),
        partial(
            kernel_grid_search,
            pca_df,
            "account_id",
            "label",
            PCA_ENCODER,
            PCA_PARAM_GRID,
            NUM_FOLDS,
        ),
    ]
    untuned_model, search, pca_search = run_concurrently(
        spark, lambda fit: fit(2 * ACCOUNTS_PER_CLASS, hinge_smoothing), fit_tasks
    )

    best_param_cols = {name: lit(value) for name, value in search.best.items()}
    predictions_df = folder.write(
        "predictions", _predict(split_df, search.model).withColumns(best_param_cols)
    )
    folder.write_all(
        **accounts.build_rejection_tables(accounts.ACCOUNTS.read(spark, data_dir)),
        **search.model.to_tables(spark),
        grid_scores=_build_grid_scores(spark, search),
        untuned_confusion=confusion_counts(
            _predict(split_df.filter("is_test"), untuned_model), "label", "predicted"
        ),
        tuned_confusion=confusion_counts(
            predictions_df.filter("is_test"), "label", "predicted"
        ),
        scree=components.scree(spark),
        plane_grid_scores=_build_grid_scores(spark, pca_search),
        decision_surface=_predict_decision_surface(pca_df, pca_search.model),
    )
    return predictions_df


def _fit_classifier(
    train_df: DataFrame, cost: float, gamma: float, landmarks: int
) -> KernelClassifier:
    encoder = accounts.fit_encoder(train_df)
    return fit_kernel_classifier(
        train_df, "account_id", "label", encoder, cost, gamma, landmarks
    )


def _with_folds(df: DataFrame) -> DataFrame:
    return df.withColumn("fold", random_folds(df, "account_id", NUM_FOLDS, "label"))


def _predict(split_df: DataFrame, model: KernelClassifier) -> DataFrame:
    return model.transform(repartition_small_input(split_df, "account_id")).select(
        "account_id", "label", "is_test", "margin", "predicted"
    )


def _project_to_2d(
    df: DataFrame, encoder: FeatureEncoder
) -> tuple[PrincipalComponents, DataFrame]:
    components = PrincipalComponents.fit(df, encoder.vector(), ddof=0)
    scores_df = df.withColumn("scores", components.scores(encoder.vector()))
    pca_df = scores_df.withColumns(
        {name: col("scores")[index] for index, name in enumerate(PCA_ENCODER.numbers)}
    )
    return components, stage_table(
        pca_df.drop("scores", *encoder.numbers, *encoder.levels)
    )


def _predict_decision_surface(pca_df: DataFrame, model: KernelClassifier) -> DataFrame:
    """Predict the class over a grid with step 0.1 that covers the data range, padded by 1 on every side."""
    scored_df = model.transform(
        build_scoring_grid(
            pca_df.sparkSession,
            build_axes_by_step(pca_df, PCA_ENCODER.numbers, step=0.1, pad=1.0),
        )
    )
    return scored_df.select(
        col("pc1_index").alias("i"),
        col("pc2_index").alias("j"),
        "pc1",
        "pc2",
        "predicted",
    )


def _build_grid_scores(
    spark: SparkSession, search: GridSearch[KernelClassifier]
) -> DataFrame:
    return search.to_table(spark, "cost double, gamma string").select(
        *PARAM_GRID,
        lit(search.model.rows).cast("bigint").alias("n"),
        col("fold_scores").alias("fold_accuracies"),
        col("mean_score").alias("mean_accuracy"),
        "is_best",
    )
