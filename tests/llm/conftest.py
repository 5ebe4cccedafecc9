import os
from pathlib import Path

import pytest

from fitloom.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER
from fitloom.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "odd")
    with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)).coalesce(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id = 0")


@pytest.fixture(scope="session")
def byte_encoder():
    return TextEncoder.load(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_encoder():
    return TextEncoder.load(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
