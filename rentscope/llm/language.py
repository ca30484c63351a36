"""Language identification by rank-order profiles.

A profile lists a language's most frequent letter n-grams by rank.  A
document's own list is compared to each profile: every n-gram counts as many
places as it is out of place, or the length of a profile if it isn't there.  The
language with the smallest total is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.corpus import PIECE_CHARS, read_table

UNKNOWN = "und"
PROFILE_SIZE = 300
LONGEST = 3
# Documents from which a language's profile is learned.
SAMPLE_PER_LANGUAGE = 500
POINT_BITS = 21


def letter_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters, as numbers, and their counts.

    Case is ignored; each stretch of other characters counts as one mark between words.
    """
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = (text or "").lower()
    for start in range(0, len(text), PIECE_CHARS):
        piece = text[max(0, start - LONGEST + 1):start + PIECE_CHARS]
        words = " ".join("".join(c if c.isalpha() else " " for c in piece).split()
                         if not piece.isascii() else piece.translate(_ASCII).split())
        if not words:
            continue
        points = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32).astype(np.int64)
        found = [points[points != 32]]
        for n in range(2, LONGEST + 1):
            found.append(sum(points[i:len(points) - n + 1 + i] << (POINT_BITS * (n - 1 - i)) for i in range(n)))
        new, times = np.unique(np.concatenate(found), return_counts=True)
        grams, places = np.unique(np.concatenate([grams, new]), return_inverse=True)
        counts = np.bincount(places, np.concatenate([counts, times])).astype(np.int64)
    return grams, counts


_ASCII = {i: " " for i in range(128) if not chr(i).isalpha()}


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, equal counts in the order of their numbers."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def nearest_language(text: str | None, profiles: dict[str, tuple[np.ndarray, np.ndarray]]) -> tuple[str, float]:
    """Language and likeness from 0 (no n-gram in common) to 1 (the same list).  Profiles hold sorted n-grams and ranks."""
    own = ranked(*letter_ngrams(text))
    if not len(own) or not profiles:
        return UNKNOWN, 0.0
    totals = {}
    for language, (grams, ranks) in profiles.items():
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        away = np.where(grams[at] == own, np.abs(ranks[at] - np.arange(len(own))), PROFILE_SIZE)
        totals[language] = int(away.sum())
    best = min(totals, key=lambda language: (totals[language], language))
    return best, 1 - totals[best] / (PROFILE_SIZE * len(own))


def learn_profiles(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Profiles from at most ``per_language`` documents of each language; rows without text or language are left out."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
              .withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= per_language)
              .select("doc_id", "lang").distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                grams, counts = letter_ngrams(text)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams),
                                                  pa.array(counts)], ["lang", "gram", "n"])

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    # The sample's size is bounded, so the texts stay where they are.
    rows = (docs.select("doc_id", "lang", "text").join(F.broadcast(sample), ["doc_id", "lang"])
            .select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("place", F.row_number().over(best) - 1).filter(F.col("place") < PROFILE_SIZE)
            .orderBy("lang", "gram").collect())  # a profile's length for each language
    grouped: dict[str, list[tuple[int, int]]] = {}
    for row in rows:
        grouped.setdefault(row["lang"], []).append((row["gram"], row["place"]))
    return {language: tuple(np.array(pairs, np.int64).T) for language, pairs in grouped.items()}


def identify(text: Column, profiles: dict[str, tuple[np.ndarray, np.ndarray]]) -> Column:
    """Struct of ``language`` ('und' for null texts and texts without letters) and ``score``."""
    @F.arrow_udf("language string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        found = [nearest_language(t.as_py(), profiles) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["language", "score"])

    return identified(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents, by id, is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = identify(F.col("text"), learn_profiles(docs.filter(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))
