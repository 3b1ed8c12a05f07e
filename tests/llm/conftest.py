"""Small frames for the corpus operators' tests."""

import pytest

from nimbusline.llm.common import prepare

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents frame from (doc_id, text[, source]) rows."""
    prepare(spark)

    def build(*rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", None if r[1] is None else len(r[1])) for r in rows]
        return spark.createDataFrame(full, DOC_SCHEMA)

    return build
