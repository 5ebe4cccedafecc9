"""Load, profile, scale and sample credit card accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, isnotnull, lit, struct

from fitloom.functions.randomness import DEFAULT_SEED
from fitloom.jobs.credit import accounts
from fitloom.operators.prepare import (
    concat_rows,
    non_finite_to_null,
    rename_columns,
    select_features,
    sentinel_to_null,
)
from fitloom.operators.profile import approximate_profile, profile
from fitloom.operators.sampling import downsample, exact_random_split, fraction_to_count
from fitloom.operators.scaling import Scaler
from fitloom.sources.outputs import OutputFolder

TEST_FRACTION = 0.25
ACCOUNTS_PER_CLASS = 1_000


def credit_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the schema, quarantine accounts with missing values and write the clean table.

    Writes ``accounts``, ``set_aside`` and their row ``counts``.
    """
    raw_df = accounts.ACCOUNTS.read_checked(spark, data_dir)
    valid_df = rename_columns(
        raw_df.filter(accounts.is_valid_account()),
        {accounts.TARGET_COLUMN: "defaulted"},
    )
    return OutputFolder(spark, output_dir).write_all(
        accounts=valid_df, **accounts.build_rejection_tables(raw_df)
    )["accounts"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of each column: data type, missing count, distinct count, minimum and maximum."""
    cleaned_df = sentinel_to_null(
        non_finite_to_null(accounts.ACCOUNTS.read(spark, data_dir)),
        accounts.MISSING_CODES,
    )
    return profile(cleaned_df, accounts.FIELDS)


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's distinct count and quartiles with sketches, to profile large tables quickly."""
    return approximate_profile(
        accounts.ACCOUNTS.read(spark, data_dir), accounts.NUMERIC_COLUMNS
    )


def credit_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population and sample z-scores of every finite numeric value, in long format."""
    cleaned_df = non_finite_to_null(accounts.ACCOUNTS.read(spark, data_dir))
    scaler = Scaler.fit(cleaned_df, accounts.NUMERIC_COLUMNS)
    z_scores = [
        struct(
            lit(name).alias("measure"),
            scaler.z_score(name, ddof=0).alias("z_population"),
            scaler.z_score(name, ddof=1).alias("z_sample"),
        )
        for name in accounts.NUMERIC_COLUMNS
    ]
    return cleaned_df.select("account_id", inline(array(*z_scores))).filter(
        isnotnull("z_population")
    )


def credit_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid account's id and label, with the remaining columns as a feature vector in schema order."""
    return select_features(
        accounts.read_valid_accounts(spark, data_dir), keep=["account_id", "label"]
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split all accounts, holding out exactly 25% for testing. Writes ``train`` and ``test``."""
    accounts_df = accounts.ACCOUNTS.read(spark, data_dir)
    split = exact_random_split(
        accounts_df,
        "account_id",
        lambda size: [fraction_to_count(size, TEST_FRACTION)],
        None,
        seed,
    )
    output = OutputFolder(spark, output_dir)
    n = sum(split.sizes.values())
    tables = output.write_all(
        test=accounts_df.filter(split.part == 0),
        train=accounts_df.filter(split.part == 1),
    )
    flagged_dfs = (
        df.select("account_id", lit(name == "test").alias("is_test"))
        for name, df in tables.items()
    )
    sizes = {
        "n_train": n - fraction_to_count(n, TEST_FRACTION),
        "n_test": fraction_to_count(n, TEST_FRACTION),
    }
    return concat_rows(*flagged_dfs).withColumns(
        {name: lit(size).cast("bigint") for name, size in sizes.items()}
    )


def balanced_downsample(
    spark: SparkSession,
    data_dir: str,
    per_class: int = ACCOUNTS_PER_CLASS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample equal numbers of defaulting and non-defaulting accounts, without replacement."""
    sampled_df = downsample(
        accounts.read_valid_accounts(spark, data_dir),
        "account_id",
        "label",
        per_class,
        seed,
    )
    return sampled_df.select("account_id", "label", "limit_bal", "age", "class_size")
