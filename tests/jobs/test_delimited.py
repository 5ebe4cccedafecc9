"""Test delimited file round trips. All customers are synthetic, with strings chosen to exercise quoting edge cases."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fitloom.jobs.churn.cleaning import churn_delimited_round_trip

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a"b',
    ",",
    "\\",
    '\\"',
    "a\\",
    "\n",
    "\r",
    "\r\n",
    "a\r\nb\n",
    "a\r",
    "\t",
]
EDGE_CASE_TEXTS += [
    "#a",
    "null",
    "\\N",
    "007",
    "e\u0301",
    "\ufeffa",
    "\uffff",
    "\u2028",
    "\0",
    "a\0b",
]
EDGE_CASE_TEXTS += ["customer_id", "x" * 70_000]
EDGE_CASE_NUMBERS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -0.0,
    0.1 + 0.2,
    5e-324,
    1.7976931348623157e308,
]


def test_load_only_infers_schema_and_raises_on_header_mismatch(
    spark, tiny_dir, tmp_path
):
    row_count = churn_delimited_round_trip(spark, tiny_dir, tmp_path).count()
    csv_dir = tmp_path / "delimited" / "v000001"
    inferred_df = churn_delimited_round_trip(
        spark, csv_dir, load_only=True, infer_types=True
    )
    assert inferred_df.count() == row_count and {
        ("tenure", "int"),
        ("monthly_charges", "double"),
    } <= set(inferred_df.dtypes)
    (csv_dir / "other.csv").write_text(
        next(csv_dir.glob("part*")).read_text().replace("gender", "sex", 1)
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="other.csv"):
        churn_delimited_round_trip(spark, csv_dir, load_only=True)
