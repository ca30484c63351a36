import pytest

from rentscope import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=4)


# Made-up rows: nulls, empty and very long texts, ties and repeated rows, and columns named like results.
ROWS = [
    (1, "the cat sat on the mat and looked at the dog", "en", "a", 7),
    (1, "the cat sat on the mat and looked at the dog", "en", "a", 7),
    (2, "THE cat sat on the mat and looked at the dog", "en", None, 7),
    (3, None, None, None, None),
    (None, "", "en", "b", 0),
    (4, "", None, "b", 0),
    (5, "long text " * 40_000, "en", "a", 1),
    (6, "12345 !!", "de", "c", 1),
]


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Stored, as some operators tell rows apart by their place in the files."""
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, score long").coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "none")
    odd_docs.limit(0).write.parquet(path)
    return spark.read.parquet(path)
