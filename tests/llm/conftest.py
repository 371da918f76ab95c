"""Small made-up tables for the corpus operators."""

import pytest


@pytest.fixture
def docs(spark):
    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    return make
