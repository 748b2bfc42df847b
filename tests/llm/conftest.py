"""Fixtures shared by the corpus tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from statframe.llm import Lexicon, empty_lexicon
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    return documents(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def lexicon(spark) -> Lexicon:
    return empty_lexicon(spark)
