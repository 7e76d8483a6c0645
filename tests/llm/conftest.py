import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(__file__))))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with extra columns that clash with internal names."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "s", None, 1, "x") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, node int, id string")

    return build
