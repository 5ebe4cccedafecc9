import math

import numpy as np
import pyarrow.csv as csv
import pyarrow.parquet as pq
import pytest
from pytest import approx

from fitloom.jobs.churn import cleaning, sql
from fitloom.sources.outputs import OutputFolder
from tests.helpers import assert_same_rows, run_sql


def test_ingest_reads_csv_and_rerun_adds_no_duplicates(spark, tiny_dir, tmp_path):
    csv.write_csv(
        pq.read_table(f"{tiny_dir}/churn_accounts.parquet"),
        tmp_path / "churn_accounts.csv",
    )
    expected = run_sql(tiny_dir, sql.CHURN_INGEST)
    output_dir = tmp_path / "output"
    cleaning.churn_ingest(spark, tiny_dir, output_dir)
    assert_same_rows(
        cleaning.churn_ingest(spark, tmp_path, output_dir, file_format="csv"), expected
    )
    folder = OutputFolder(spark, output_dir)
    assert (
        folder.read("customers").count() + folder.read("quarantine").count()
        == expected.num_rows
    )


def test_one_hot_encodes_new_data_with_saved_levels(spark, data_dir, odd_dir, tmp_path):
    num_features = len(
        cleaning.churn_one_hot(spark, data_dir, tmp_path).first().features
    )
    assert (
        len(cleaning.churn_one_hot(spark, odd_dir, tmp_path).first().features)
        == num_features
    )
    unseen_counts = {
        row[:2]: row.n
        for row in OutputFolder(spark, tmp_path).read("unseen_levels").collect()
    }
    assert unseen_counts["gender", "_"] == 2 and {
        name for name, _ in unseen_counts
    } == {"gender"}
