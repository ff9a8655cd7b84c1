import pytest

#: Made-up odd texts: null, empty, white space only, control characters, other scripts, one very long.
ODD_TEXTS = [None, "", " \n ", "a\tb\x01c", "日本語 ▁ 😀", "x" * 5000, "one two three " * 900]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with a repeated and a null id, and a column whose name an operator uses, too."""
    rows = [(i, t, "s") for i, t in enumerate(ODD_TEXTS)] + [(6, ODD_TEXTS[6], "s"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string")
