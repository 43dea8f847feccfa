import os

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table from (doc_id, text) pairs."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: missing, empty and blank texts, a missing id, repeated rows, a long text, rare characters."""
    return [
        (1, None), (2, ""), (3, " \n\t "), (None, "No id. Still a text!"), (5, "Twice."), (5, "Twice."),
        (6, "word " * 30_000), (7, "x" * 50_000), (8, "Ünï İstanbul ΣΑΣ é   it's 'tis... <|endoftext|> 3.14!!"),
        (9, "a\x1cb c\r\nd"), (-4, "Negative id, 日本語 👍🏽 text."),
    ]


@pytest.fixture(scope="session")
def folder_of():
    """Path of a folder of stored tables by its name."""
    return lambda name: os.path.join(os.environ["TEST_DATA_DIR"], name)
