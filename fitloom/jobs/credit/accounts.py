"""Schema and missing-value rules for the credit card accounts table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull

from fitloom.functions.columns import all_of, is_finite
from fitloom.operators.encode import FeatureEncoder
from fitloom.sources.tables import Table

# Monthly repayment status, followed by monthly bill and payment amounts.
REPAYMENT_STATUS_COLUMNS = ["pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6"]
AMOUNT_COLUMNS = [
    f"{kind}_amt{month}" for kind in ("bill", "pay") for month in range(1, 7)
]
TARGET_COLUMN = "default_payment_next_month"
NUMERIC_COLUMNS = ["limit_bal", "age", *AMOUNT_COLUMNS]
CATEGORICAL_COLUMNS = ["sex", "education", "marriage", *REPAYMENT_STATUS_COLUMNS]
FIELDS = [
    "limit_bal",
    "sex",
    "education",
    "marriage",
    "age",
    *REPAYMENT_STATUS_COLUMNS,
    *AMOUNT_COLUMNS,
    TARGET_COLUMN,
]
MISSING_CODES = {"education": 0, "marriage": 0}

ACCOUNTS = Table(
    "credit_accounts",
    ", ".join(
        [
            "account_id bigint",
            *(
                f"{name} {'double' if name in NUMERIC_COLUMNS else 'int'}"
                for name in FIELDS
            ),
        ]
    ),
)


def has_complete_features() -> Column:
    """Return true for accounts with no missing numeric or categorical features, and false or null otherwise."""
    categorical_checks = [
        *map(isnotnull, CATEGORICAL_COLUMNS),
        *(col(name) != code for name, code in MISSING_CODES.items()),
    ]
    return all_of([is_finite(*NUMERIC_COLUMNS), *categorical_checks])


def is_valid_account() -> Column:
    """Return true for accounts with complete features and a target of 0 or 1."""
    return has_complete_features() & col(TARGET_COLUMN).isin(0, 1)


def fit_encoder(df: DataFrame) -> FeatureEncoder:
    return FeatureEncoder.fit(df, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)


def read_valid_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        ACCOUNTS.read(spark, data_dir)
        .filter(is_valid_account())
        .withColumnRenamed(TARGET_COLUMN, "label")
    )


def build_rejection_tables(accounts: DataFrame) -> dict[str, DataFrame]:
    """Return the rejected accounts as ``set_aside`` and the valid and rejected row counts as ``counts``."""
    is_valid = is_valid_account().eqNullSafe(True)
    counts = accounts.agg(
        count_if(is_valid).alias("kept"), count_if(~is_valid).alias("set_aside")
    )
    return {"set_aside": accounts.filter(~is_valid), "counts": counts}
