import os

import pytest

# Spark's Python workers import the operators' modules too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, score string, key string"


@pytest.fixture
def documents(spark):
    """Make a documents table from texts (or (doc_id, text) pairs), with extra columns that clash with result names."""
    def make(texts):
        pairs = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        return spark.createDataFrame([(i, t, None if n % 5 == 4 else "en", f"s{n % 2}", "x", None, "k")
                                      for n, (i, t) in enumerate(pairs)], SCHEMA)
    return make
