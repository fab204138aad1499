import os

import pytest

# Made-up documents with everything that tends to break text jobs: nulls, blanks, repeats, ties,
# characters outside the basic plane, and columns named like the operators' own.
ODD = [
    (1, "The cat sat on the mat, and the dog lay by the door all day long.", "a"),
    (2, "The cat  sat on the mat, and the dog\tlay by the door all day long. ", "a"),
    (3, None, "a"),
    (4, "", None),
    (5, " \n\t ", "b"),
    (6, "word", "b"),
    (6, "word", "b"),
    (7, "日本語 text 😀 with \x1c odd\x85 spaces here ▁ and ' quotes 's", "c"),
    (8, "xy" * 30_000, "c"),
    (None, "no id here", None),
    (9, "Then again " * 3_000, "a"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd documents with columns whose names clash with those of the operators."""
    rows = [(i, text, source, 0, 0, "x", 0.5, [1], "y") for i, text, source in ODD]
    schema = (
        "doc_id long, text string, source string, row_id int, size int, row string, score double, ids array<int>, node string"
    )
    return spark.createDataFrame(rows, schema).coalesce(1)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def labels(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
