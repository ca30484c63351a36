"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.session import run_dir

# Texts are worked on in pieces of about this many characters, which bounds
# the memory of a task whatever the length of a document.
PIECE_CHARS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_places(docs: DataFrame, name: str) -> DataFrame:
    """Write the documents once with ``_place``, a number that tells their rows apart.

    The number is stored, since another scan may split the files differently and so count the rows anew.
    """
    return written(docs.withColumn("_place", F.monotonically_increasing_id()), name)


def text_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text before spaces that follow a non-space character, each piece at least ``size`` long.

    No token of the word and byte-level tokenizers spans such a place, so the
    pieces' tokens, put together, are those of the whole text.
    """
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:] if start else text


_CUT = re.compile(r"\S(?= )")


def groups_by_size(texts: list[str], size: int = PIECE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``size`` characters together."""
    return ranges_by_sum(map(len, texts), size)


def ranges_by_sum(sizes: Iterable[int], size: int = PIECE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive places whose sizes add up to about ``size``."""
    start = held = end = 0
    for end, one in enumerate(sizes, 1):
        held += one
        if held >= size:
            yield start, end
            start, held = end, 0
    if start < end:
        yield start, end
