"""Prepares a table of documents for language-model training, in five stages.

Each stage takes the session, the documents that the stage before kept and the
folder holding the other tables, and returns documents; the last returns
their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import byte_bpe, mixing, quality, secrets, simhash
from rentscope.llm.corpus import read_table, written


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the classifier, trained on the labelled ones, takes for good."""
    network = quality.learn_quality(docs, read_table(spark, folder, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), network) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights; documents of scarce sources are repeated."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its place in the order in which the files hold them: that of the mix."""
    place = F.struct(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    codec = byte_bpe.ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    return codec.encode(docs.withColumn("position", place), ["ids"], keep=["position", "doc_id", "source"])


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result, which the next one reads."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
