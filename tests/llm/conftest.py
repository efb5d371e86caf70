"""Small corpora that tests build: texts here are invented for them."""

import pytest


@pytest.fixture
def corpus(spark):
    """Make documents of given texts, with every other column of the stored table."""
    def make(texts, first=0):
        rows = [(first + i, t, "en", f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return make
