"""Token files: the ids of many documents in one file, each readable on its own.

A file is a row of independent zstandard frames, one per document, holding
the ids as little-endian unsigned 32-bit integers.  Two skippable frames
follow, which ordinary decompressors pass over: the document ids, and a seek
table with every frame's compressed size, size and checksum (the seekable
zstandard layout).  A reader fetches the table from the end of the file and
then decompresses only the documents it wants.

Files are written straight to the given folder, through Arrow's file systems.
A table of the files that belong to the data set is written last; files of
attempts that failed are not in it and are never read.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from rentscope.llm.corpus import groups_by_size, read_table, text_pieces
from rentscope.session import run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Numbers of the zstandard format and its seekable extension.
SKIPPABLE_IDS, SKIPPABLE_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
HEADER = struct.Struct("<II")

CACHED_WORDS = 600_000
PUNCTUATION = ",.;:!?*&%$#|"


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file named the way Spark names it."""
    local = re.fullmatch(r"(?:file:/*)?(/?[^:]*)", uri)
    return (fs.LocalFileSystem(), "/" + local[1].lstrip("/")) if local else fs.FileSystem.from_uri(uri)


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to an open binary stream; ``close`` adds the ids and the seek table."""

    def __init__(self, stream, level: int = 3):
        self.stream, self.packer = stream, zstandard.ZstdCompressor(level=level)
        self.doc_ids, self.entries, self.tokens = [], [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        data = np.ascontiguousarray(ids, "<u4").tobytes()
        packed = self.packer.compress(data)
        self.stream.write(packed)
        self.entries.append((len(packed), len(data), checksum(data)))
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.tokens += len(ids)

    def close(self) -> None:
        names = np.array(self.doc_ids, "<i8").tobytes()
        table = np.array(self.entries, ENTRY).tobytes()
        self.stream.write(HEADER.pack(SKIPPABLE_IDS, len(names)) + names)
        self.stream.write(HEADER.pack(SKIPPABLE_TABLE, len(table) + FOOTER.size) + table
                          + FOOTER.pack(len(self.entries), WITH_CHECKSUMS, SEEKABLE))
        self.stream.close()


# Stands for a null document id; sorts first, as nulls do.
NO_ID = -(1 << 63)


class TokenFileReader:
    """Reads the seek table of an open random-access file, then single documents on request."""

    def __init__(self, file):
        self.file, self.unpacker = file, zstandard.ZstdDecompressor()
        end = file.size()
        frames, _, magic = FOOTER.unpack(file.read_at(FOOTER.size, end - FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError("the file has no seek table: it was not finished or is no token file")
        table = end - FOOTER.size - frames * ENTRY.itemsize
        self.entries = np.frombuffer(file.read_at(frames * ENTRY.itemsize, table), ENTRY)
        names = table - HEADER.size - 8 * frames
        self.doc_ids = np.frombuffer(file.read_at(8 * frames, names), "<i8")
        self.starts = np.cumsum(self.entries["packed"], dtype=np.int64) - self.entries["packed"]

    def __len__(self) -> int:
        return len(self.entries)

    def document(self, number: int) -> bytes:
        """The ids of the document at this place in the file, as stored; fails if they are damaged."""
        entry = self.entries[number]
        data = self.unpacker.decompress(self.file.read_at(int(entry["packed"]), int(self.starts[number])),
                                        max_output_size=int(entry["size"]))
        if len(data) != entry["size"] or checksum(data) != entry["checksum"]:
            raise ValueError(f"document {self.doc_ids[number]} is damaged")
        return data


class WordTokenizer:
    """Encodes with a tokenizer whose tokens never cross a space, remembering the ids of each word."""

    MARK = "\x01"  # encoded as one token, which parts the words of a batch

    def __init__(self, definition: str):
        self.tokenizer, self.lowered, self.whole = (Tokenizer.from_str(definition) for _ in range(3))
        self.special = [token.content for token in self.whole.get_added_tokens_decoder().values() if token.special]
        self.tokenizer.encode_special_tokens = True  # texts that name one are encoded whole instead
        self.lowered.normalizer = normalizers.Sequence([])  # for words of ASCII letters, which need none
        self.mark, = self._encode(self.MARK).tolist()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, text: str, lowered: bool = False) -> np.ndarray:
        return np.array((self.lowered if lowered else self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _keep(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])

    def _look_up(self, words: Iterable[str], order: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words in a row, taken in this order, and how many each has."""
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64)[order]
        counts = self.ends[numbers + 1] - self.ends[numbers]
        upto = np.cumsum(counts)
        return self.ids[np.repeat(self.ends[numbers] - upto + counts, counts) + np.arange(counts.sum())], counts

    def _learn(self, words: set[str]) -> None:
        """Words that end in punctuation are put together from their two parts, of which far fewer differ."""
        parts = {}
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            if stem == word or stem[-1:].lower()[-1:].isalnum():
                halves = (stem.lower() if stem.isascii() else stem), word[len(stem):]
                if halves[0] != word:
                    parts[word] = halves
        kinds: tuple[list[str], ...] = [], [], [], []  # ASCII letters, other letters, with a mark, the rest
        for word in words.difference(parts).union(*parts.values()).difference(self.known):
            kinds[(not word.isascii()) if word.isalpha() else 2 if self.MARK in word else 3].append(word)
        *letters, marked, plain = kinds
        for group, lowered in zip(letters, (True, False)):
            found = self._encode(" ".join(group), lowered)
            ends = np.flatnonzero(self.ends_word[found]) + 1
            if len(ends) == len(group):  # not so if normalizing splits a letter
                self._keep(group, found, np.diff(ends, prepend=0))
            else:
                plain.extend(group)
        found = self._encode("".join(f"{w} {self.MARK} " for w in plain))
        marks = np.flatnonzero(found == self.mark)
        self._keep(plain, np.delete(found, marks), np.diff(marks, prepend=-1) - 1)
        for word in marked:
            ids = self._encode(word)
            self._keep([word], ids, np.array([len(ids)]))
        if parts:
            ids, counts = self._look_up(chain.from_iterable(parts.values()))
            self._keep(list(parts), ids, counts.reshape(-1, 2).sum(1))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        naming = {i: self.whole.encode(text, add_special_tokens=False).ids for i, text in enumerate(texts)
                  if any(name in text for name in self.special)}
        # ASCII letters can be lowered here, as the tokenizer would, so that fewer words differ.
        plain = ["" if i in naming else t.lower() if t.isascii() else t for i, t in enumerate(texts)]
        words = pc.split_pattern(pc.replace_substring(pa.array(plain, pa.string()), "\n", " "), " ")
        distinct = words.flatten().dictionary_encode()
        names = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = set(names).difference(self.known)
        if new:
            self._learn(new)
        ids, counts = self._look_up(names, distinct.indices.to_numpy())
        upto = np.concatenate([[0], np.cumsum(counts)])
        counts = np.diff(upto[words.offsets.to_numpy()])
        if naming:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            ids = np.concatenate([naming.get(i, part) for i, part in enumerate(parts)]).astype(np.int32)
            counts = np.array([len(naming.get(i, part)) for i, part in enumerate(parts)])
        return ids, counts


@functools.lru_cache(maxsize=1)
def _tokenizer(shared) -> WordTokenizer:
    return WordTokenizer(shared.value)


def _encoded(tokenizer: WordTokenizer, texts: list[str]) -> Iterator[np.ndarray]:
    """The ids of each text, worked on in groups of bounded size."""
    pieces = [(i, piece) for i, text in enumerate(texts) for piece in text_pieces(text)]
    held, at = [], 0
    for start, end in groups_by_size([p for _, p in pieces], 4_000_000):
        ids, counts = tokenizer.encode([p for _, p in pieces[start:end]])
        for (owner, _), part in zip(pieces[start:end], np.split(ids, np.cumsum(counts)[:-1])):
            if owner != at:
                yield np.concatenate(held)
                held, at = [], owner
            held.append(part)
    if held:
        yield np.concatenate(held)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode ``text`` and write token files in ascending ``doc_id`` order; return the table of files.

    Null texts count as empty; every document ends with ``end_id``.  Null ids come first.  Repeated ids keep
    all their rows, in no fixed order.  An empty table gives no files.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as definition:
        shared = spark.sparkContext.broadcast(definition.read())
    # The row's place in the input parts the rows of an id that many share.
    ordered = (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("place"))
               .repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _place(folder)
        name = f"{uuid.uuid4().hex}.tokens.zst"
        store.create_dir(path, recursive=True)
        writer = None
        for batch in batches:
            writer = writer or TokenFileWriter(store.open_output_stream(f"{path}/{name}", compression=None))
            texts = [t or "" for t in batch["text"].to_pylist()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), _encoded(_tokenizer(shared), texts)):
                writer.add(doc_id, np.append(ids, end_id))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "file": name,
                                               "documents": len(writer.entries), "tokens": writer.tokens}])

    files = ordered.mapInArrow(write, "part long, file string, documents long, tokens long")
    files.write.parquet(f"{folder}/files")
    return spark.read.schema(files.schema).parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents with the place of their first id in the whole data set and their ids as stored bytes.

    With ``doc_ids`` only those documents are decompressed.
    """
    files = spark.read.parquet(f"{folder}/files")
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row per file
    placed = files.select("part", "file", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _place(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            with store.open_input_file(f"{path}/{row['file']}") as file:
                reader = TokenFileReader(file)
                starts = row["start"] + np.cumsum(reader.entries["size"] // 4, dtype=np.int64) - reader.entries["size"] // 4
                wanted = np.arange(len(reader)) if doc_ids is None else np.flatnonzero(np.isin(reader.doc_ids, doc_ids))
                for some in np.array_split(wanted, len(wanted) // 1000 + 1):
                    names = pa.array([None if x == NO_ID else x for x in reader.doc_ids[some].tolist()], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [names, pa.array(starts[some]), pa.array(map(reader.document, some), pa.binary())],
                        ["doc_id", "start", "ids"])

    parts = max(1, spark.sparkContext.defaultParallelism * 4)
    return placed.repartition(parts, "file").mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and report, from the files, where each lies and its ids' CRC-32."""
    target = run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), target,
                      os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, target).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
