"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

A fingerprint has 64 bits, each the majority vote of the document's shingle
hashes.  Two fingerprints at most three bits apart have a half in which they
differ in one bit at most.  So each half is indexed 32 times, each time with
another bit masked, and documents that agree on such a key are compared.

A key that very many different fingerprints share is not compared pair by
pair: its members look for each other through the values near them, which
finds the same groups in time that grows with their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rentscope.llm.components import connected_components
from rentscope.llm.corpus import read_table, with_places, written

SHINGLE_WORDS = 3
MAX_BITS = 3
# From how many different fingerprints on a key is crowded.
CROWD = 300
SHINGLE_BLOCK = 1 << 15


def simhash_of(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words.

    Only A to Z are lowered; words part at ASCII white space.  A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    joined, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLE_BLOCK):
        block = slice(i, i + SHINGLE_BLOCK)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[block], ends[block])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def simhash(text: Column, width: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf(LongType())
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array((simhash_of(t.as_py(), width) for t in texts), pa.int64())

    return fingerprint(text)


def _bits_apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints at most MAX_BITS apart, directly or through others as near.

    ``fingerprints`` has the one column ``fingerprint`` without repeats.
    """
    halves = [F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(0xFFFFFFFF) for half in (0, 1)]
    keys = F.array(*[half.bitwiseAND(0xFFFFFFFF ^ (1 << bit)) + F.lit((32 * i + bit) << 32)
                     for i, half in enumerate(halves) for bit in range(32)])
    sharing = Window.partitionBy("key")
    # Halves that agree wholly meet on all 32 keys; the first of these counts.
    half = F.when(F.col("key") < 1 << 37, 0xFFFFFFFF).otherwise(F.lit(-1 << 32))
    first = F.shiftright("key", 32).bitwiseAND(31) == 0
    found = (fingerprints.select("fingerprint", F.explode(keys).alias("key"))
             .withColumn("sharing", F.count("*").over(sharing))
             .withColumn("others", F.collect_list("fingerprint").over(
                 sharing.orderBy("fingerprint").rowsBetween(1, CROWD)))
             .filter("sharing > 1")
             .select("fingerprint", (F.col("sharing") > CROWD).alias("crowded"), F.filter("others", lambda other: (
                 (_bits_apart(other, F.col("fingerprint")) <= MAX_BITS)
                 & (first | (other.bitwiseXOR(F.col("fingerprint")).bitwiseAND(half) != 0)))).alias("others"))
             .filter("crowded OR size(others) > 0"))
    found = written(found, "simhash-links")
    near = found.filter("NOT crowded").select("fingerprint", F.explode("others").alias("other"))
    return near.union(_links_in_crowds(found.filter("crowded").select("fingerprint").distinct()))


def _links_in_crowds(fingerprints: DataFrame) -> DataFrame:
    """The same links, found through common neighbours.

    Two values three bits apart have a value between them, one bit from one and two from the other.  Each
    fingerprint visits all values up to two bits away, and all visitors of a value link to one that is at most a
    bit away from it, if there is any.  At most 2081 fingerprints visit a value.
    """
    bit = lambda i: F.when(i == 64, F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), i))
    visits = (fingerprints.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(64))))
              .withColumn("j", F.explode(F.sequence("i", F.lit(64)))).filter("i < j OR i = 64")
              .select("fingerprint", (F.col("j") == 64).alias("close"),
                      F.col("fingerprint").bitwiseXOR(bit(F.col("i"))).bitwiseXOR(bit(F.col("j"))).alias("value")))
    hub = F.min(F.when(F.col("close"), F.col("fingerprint"))).over(Window.partitionBy("value"))
    return visits.select("fingerprint", hub.alias("other")).filter("fingerprint != other").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, place: str | None = None) -> DataFrame:
    """A row per row of ``docs``: doc_id, place, fingerprint, root and component_id.

    ``place`` is the column of that name, or else a number that tells the result's rows apart but can't be found
    again in the input.  ``root`` is the fingerprint that stands for the group, ``component_id`` the smallest doc_id
    among all documents linked to this one.  Groups that share a repeated id can have the same component_id, but never
    the same root.  Null and empty texts have fingerprint 0 and so form a group.  Null ids never name a group, unless
    it has no other.  An empty table gives no rows.
    """
    places = F.col(place) if place else F.monotonically_increasing_id()
    rows = written(docs.select("doc_id", places.alias("place"),
                               simhash(F.col("text"), width).alias("fingerprint")), "simhash")
    texts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = connected_components(fingerprint_links(texts.select("fingerprint")))
    rooted = (texts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return rows.join(rooted.join(groups, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def keep_one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """The document of the smallest id of each group of near-duplicates, one row of it if it is repeated."""
    placed = with_places(docs, "simhash-documents")
    kept = near_duplicate_groups(placed, width, "_place").groupBy("root").agg(
        F.min_by("place", F.struct(F.col("doc_id").isNull(), "doc_id", "place")).alias("_place"))
    return placed.join(kept.select("_place"), "_place", "left_semi").select(docs.columns)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
