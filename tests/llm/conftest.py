import os

import pytest

ROWS = [  # made-up documents: copies, near copies, odd and empty texts, repeated and missing ids
    (1, "one two three four five six seven"), (2, "one two three four five six seven"), (7, "one two three four five six seven"),
    (3, ""), (4, None), (5, "   \n\t "), (6, "Naïve café! 日本語 <|endoftext|> it's ΑΣ 123"), (8, "a"), (8, "a"), (8, "b"),
    (None, "without an id"), (None, "without an id"), (None, None), (9, "long " * 70_000 + "end"), (10, "x" * 5_000),
    (11, " ".join(f"word{i}" for i in range(400))), (12, " ".join(f"word{i}" for i in range(399)) + " other"),
]


@pytest.fixture
def rows():
    return list(ROWS)


@pytest.fixture
def docs(spark, rows):
    """The documents, with further columns named like some that the operators use."""
    more = [(i, t, None if k % 3 else k, "s", k, k, k) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(more, "doc_id long, text string, n long, _row string, fp int, stay int, `x.y` int")


@pytest.fixture
def no_docs(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
