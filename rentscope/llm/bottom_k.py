"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such sketches estimate how alike two texts are, how much of one is in the
other and how many different shingles a text has.  The sketch of several parts
together is made from the parts' sketches alone.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

SHINGLE_WORDS = 5
SKETCH_SIZE = 256
SHINGLE_BLOCK = 1 << 16
HASHES = 1 << 63


def sketch_of(text: str | None, width: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> np.ndarray:
    """The smallest different hashes in ascending order; none for a text without words.

    Words part at ASCII white space.  A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().split()
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles)
    smallest = np.zeros(0, np.uint64)
    while len(block := np.fromiter(islice(hashes, SHINGLE_BLOCK), np.uint64)):
        # Sorting and comparing neighbours is faster than np.unique here.
        ordered = np.sort(np.concatenate([smallest, block >> np.uint64(1)]))
        smallest = ordered[np.append(True, ordered[1:] != ordered[:-1])][:size]
    return smallest.astype(np.int64)


def sketch(text: Column, width: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    @F.arrow_udf(ArrayType(LongType()))
    def sketches(texts: pa.Array) -> pa.Array:
        return pa.array([sketch_of(t.as_py(), width, size) for t in texts], pa.list_(pa.int64()))

    return sketches(text)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of both texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_sketches(rows: DataFrame, keys: list[str], column: str = "sketch", size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per key for all its rows.  Keys whose rows have no shingles are left out."""
    order = Window.partitionBy(*keys).orderBy("hash")
    return (rows.select(*keys, F.explode(column).alias("hash"))
            .withColumn("rank", F.dense_rank().over(order)).filter(F.col("rank") <= size)
            .groupBy(*keys).agg(F.sort_array(F.collect_set("hash")).alias(column)))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of different shingles; exact below the sketch size."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * float(HASHES) / F.element_at(a, -1))


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the texts' shingles that both have; 1 for two texts without any."""
    both = merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    # No condition around these: Spark then merges the sketches once for all their uses.
    empty = (F.size(both) == 0).cast("int")
    return (common + empty) / (F.size(both) + empty)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(shared / distinct_shingles(a, size), F.lit(1.0)))
