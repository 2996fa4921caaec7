import pytest


@pytest.fixture()
def docs(spark):
    """Makes a documents table from (doc_id, text) pairs, with a column whose name could clash."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, "web", 7, "mine") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, words string")
    return make
