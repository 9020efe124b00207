"""Rows that the text tests share.  All texts here are made up for the tests."""

import pytest
from pyspark.sql import SparkSession

ODD_TEXTS = [None, "", " \n\t ", "a", "Ünïcödé \U0001f600 text", "it " * 4000, "x" * 30_000]


@pytest.fixture()
def documents(spark: SparkSession):
    """A function from texts to documents, with a column whose name results use too."""

    def build(texts, first_id=0):
        rows = [(first_id + i, text, "en", None, None, "clash") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")

    return build


@pytest.fixture()
def odd_documents(documents):
    """Null, empty, blank, very long and repeated texts, and one row twice."""
    docs = documents(ODD_TEXTS + ODD_TEXTS)
    return docs.union(docs.where("doc_id = 4"))
