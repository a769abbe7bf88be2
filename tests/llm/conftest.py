from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from daymark.llm.queries import load_word_vocabulary
from daymark.llm.vocabulary import Vocabulary
from tests.llm import corpora


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_word_vocabulary()


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return corpora.with_clashing_columns(
        corpora.create_docs_df(spark, corpora.EDGE_CASE_DOCS)
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return corpora.create_docs_df(spark, [])
