"""Tokenizers and token files against the libraries and by exact round trips."""

import io
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentscope.llm import byte_bpe, token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALPHABET = "   \n\t\x01\x1c\x85\xa0''''strevlmdabJTHeÉİΣß漢字09²!?.,*\"—😀́̌"


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(7)
    return ["".join(pick.choice(ALPHABET) for _ in range(pick.randint(0, 40))) for _ in range(5000)] + [
        "", "'r", "x'll've", "<|endoftext|>", "a <|endoftext|> b", "One<|startoftext|>two three", "<|ENDOFTEXT|> x", "a" * 3000, "word " * 3000]


def parts(ids, counts):
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


def test_byte_bpe_equals_the_library(vocabularies, texts):
    ranks = byte_bpe.read_ranks(os.path.join(vocabularies, byte_bpe.RANKS_FILE))
    expected = tiktoken.Encoding("expected", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.Codec(ranks)
    found = parts(*codec.encode(texts))
    assert found == [expected.encode_ordinary(t) for t in texts]
    assert [codec.decode(ids) for ids in found] == [t.encode() for t in texts]


def test_every_character_is_sliced_as_by_the_library(vocabularies):
    ranks = byte_bpe.read_ranks(os.path.join(vocabularies, byte_bpe.RANKS_FILE))
    expected = tiktoken.Encoding("expected", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = ["".join(f"a{chr(p)}1{chr(p)} " for p in points[i:i + 5000]) for i in range(0, len(points), 5000)]
    assert parts(*byte_bpe.Codec(ranks).encode(texts)) == expected.encode_ordinary_batch(texts)


def test_word_tokenizer_equals_the_library(vocabularies, texts):
    path = os.path.join(vocabularies, token_files.TOKENIZER_FILE)
    expected = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as definition:
        own = token_files.WordTokenizer(definition.read())
    assert parts(*own.encode(texts)) == [e.ids for e in expected.encode_batch(texts, add_special_tokens=False)]


class Kept(io.BytesIO):
    """A file in memory that can be read after it was closed."""

    def close(self):
        self.written = self.getvalue()

    def size(self):
        return len(self.written)

    def read_at(self, size, start):
        return self.written[start:start + size]


def test_damage_is_found_in_the_document_it_hits():
    file = Kept()
    writer = token_files.TokenFileWriter(file)
    for doc_id, ids in ((3, [5, 6, 7]), (None, []), (4, list(range(1000)))):
        writer.add(doc_id, np.array(ids))
    writer.close()
    reader = token_files.TokenFileReader(file)
    assert np.frombuffer(reader.document(2), "<u4").tolist() == list(range(1000)) and reader.document(1) == b""
    file.written = file.written[:12] + bytes([file.written[12] ^ 255]) + file.written[13:]
    reader = token_files.TokenFileReader(file)
    with pytest.raises(Exception):
        reader.document(0)
    assert len(reader.document(2)) == 4000


def test_files_hold_all_rows_in_order(spark, vocabularies, tmp_path):
    rows = [(5, "b", 1), (None, "null id", 1), (2, None, 1), (2, None, 1), (9, "", 1), (7, "word " * 1000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    path = os.path.join(vocabularies, token_files.TOKENIZER_FILE)
    token_files.write_token_files(docs, str(tmp_path / "all"), path)
    found = token_files.read_token_files(spark, str(tmp_path / "all")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 2, 2, 5, 7, 9]
    assert [len(r.ids) // 4 for r in found] == [3, 1, 1, 2, 1001, 1]
    assert [r.start for r in found] == [0, 3, 4, 5, 7, 1008]
    some = token_files.read_token_files(spark, str(tmp_path / "all"), [7, 9]).collect()
    assert {r.doc_id: r.start for r in some} == {7: 7, 9: 1008}
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_encoded_documents(spark, vocabularies):
    docs = spark.createDataFrame([(1, "It's fine."), (2, None), (3, "")], "ids long, text string")
    rows = byte_bpe.encode_documents(docs, os.path.join(vocabularies, byte_bpe.RANKS_FILE)).collect()
    assert {bytes(r.decoded) for r in rows} == {b"It's fine.", b""}
    assert all(len(r.ids) == len(r.ends) and (r.ends or [0])[-1] == len(r.text or "") for r in rows)


def test_results_of_encoding(spark, vocabularies):
    texts = [None, "", "It's naïve — 12 €", "日本語 " * 5, "word " * 900_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id long, text string, ends int")
    ranks = byte_bpe.read_ranks(os.path.join(vocabularies, byte_bpe.RANKS_FILE))
    expected = tiktoken.Encoding("expected", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.ByteBpe(spark, os.path.join(vocabularies, byte_bpe.RANKS_FILE))
    tokens = codec.encode(docs, ["ids", "stored_ids", "ends", "decoded"])
    cut = byte_bpe.tokens_in_text(F.col("text"), F.col("ends"), 2, 3).alias("cut")
    rows = tokens.select("*", cut, codec.decode(F.col("ids")).alias("again")).collect()
    assert len(rows) == len(texts) and set(tokens.columns) == {"id", "text", "ids", "stored_ids", "ends", "decoded"}
    for row in rows:
        text = texts[row.id] or ""
        assert row.ids == expected.encode_ordinary(text)
        assert np.frombuffer(row.stored_ids, "<u4").tolist() == row.ids
        assert bytes(row.decoded) == bytes(row.again) == text.encode()
        # The ends cut the same bytes from the text as the ids stand for.
        assert row.cut == (None if texts[row.id] is None else expected.decode_bytes(row.ids[2:5]))
    assert codec.encode(docs.limit(0)).count() == 0
