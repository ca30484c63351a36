"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Texts are first cut into slices (a word with the space before it, a number,
a run of symbols, white space, an English contraction such as 's).  The rules
form a small finite automaton over character classes.  Each character stands
for a function from state to state; composing such functions is associative,
so numpy scans many blocks of text at once instead of stepping through
characters or running a regular expression.  The pairs of each new slice are
then merged by rank, and the outcome is kept for the next time.
"""

from __future__ import annotations

import base64
import functools
import os
import sys
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from rentscope.llm.corpus import groups_by_size, ranges_by_sum, read_table, text_pieces

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Character classes.  The letters that end a contraction have their own.
LETTER, STMD, R_OR_V, L, E, NUMBER, SPACE, BLANK, QUOTE, SYMBOL, BREAK = range(11)
LETTERS = (LETTER, STMD, R_OR_V, L, E)
# States: what the text read so far ends with.
FRESH, WORD, DIGITS, SYMBOLS, AFTER_SPACE, AFTER_BLANK, QUOTED, QUOTED_RV, QUOTED_L = range(9)
STATES = 9

BLOCK = 256
CACHED_SLICES = 250_000
CACHED_LENGTH = 64


def _step(state: int, kind: int) -> tuple[int, bool, bool]:
    """Next state; whether a slice starts at this character; whether one starts at the previous character."""
    begin = (WORD if kind in LETTERS else
             {NUMBER: DIGITS, SPACE: AFTER_SPACE, BLANK: AFTER_BLANK, QUOTE: QUOTED, SYMBOL: SYMBOLS, BREAK: FRESH}[kind])
    blank = kind in (SPACE, BLANK)
    if kind == BREAK:
        return FRESH, True, state in (QUOTED_RV, QUOTED_L)
    if state == WORD and kind in LETTERS or state == DIGITS and kind == NUMBER:
        return state, False, False
    if state in (SYMBOLS, QUOTED) and kind in (SYMBOL, QUOTE):
        return SYMBOLS, False, False
    if state in (AFTER_SPACE, AFTER_BLANK) and blank:
        return begin, False, False
    if state == AFTER_SPACE:  # the last space belongs to what follows
        return SYMBOLS if kind == QUOTE else begin, False, True
    if state == AFTER_BLANK:
        return begin, True, True
    if state == QUOTED and kind == STMD:
        return FRESH, False, False
    if state == QUOTED and kind in (R_OR_V, L):
        return (QUOTED_L if kind == L else QUOTED_RV), False, False
    if (state, kind) in ((QUOTED_RV, E), (QUOTED_L, L)):
        return FRESH, False, False
    if state in (QUOTED_RV, QUOTED_L):  # no contraction after all: the letter started a word
        return begin, kind not in LETTERS, True
    return begin, True, False


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Next state and slice starts by (state, class); the composition table of all functions that texts
    can stand for, with the classes' own first; and those functions, by number."""
    steps = [[_step(state, kind) for kind in range(BREAK + 1)] for state in range(STATES)]
    after = np.array([[s[0] for s in row] for row in steps], np.uint8)
    starts = np.array([[s[1] + 2 * s[2] for s in row] for row in steps], np.uint8)
    functions = [tuple(after[:, kind].tolist()) for kind in range(BREAK + 1)]
    # E.g. two classes could share a function; numbers by class must still be the class.
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    table: dict[tuple[int, int], int] = {}
    done = 0
    while done < len(functions):
        for first, second in [(done, j) for j in range(done + 1)] + [(j, done) for j in range(done)]:
            both = tuple(functions[second][s] for s in functions[first])
            if both not in number:
                number[both] = len(functions)
                functions.append(both)
            table[first, second] = number[both]
        done += 1
    compose = np.zeros((done, done), np.uint16)
    for (first, second), both in table.items():
        compose[first, second] = both
    return after, starts, compose, np.array(functions, np.uint8)


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point; which are letters, numbers and white space is asked of the library."""
    table = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        # With a token per byte, the ids of all matches are their bytes.
        matches = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)},
                                    special_tokens={}).encode_ordinary(points)
        table[np.frombuffer(bytes(matches).decode().encode("utf-32-le"), np.uint32)] = kind
    for kind, characters in ((SPACE, " "), (QUOTE, "'"), (STMD, "stmd"), (R_OR_V, "rv"), (L, "l"), (E, "e")):
        table[[ord(c) for c in characters]] = kind
    return table


def _states_before(kinds: np.ndarray) -> np.ndarray:
    """The automaton's state at the start of each block; ``kinds`` has a column per block."""
    _, _, compose, functions = _automaton()
    total = kinds[0].astype(np.uint16)
    for row in kinds[1:]:
        total = compose[total, row]
    # Prefixes of the blocks' functions, by doubling.
    reach = 1
    while reach < len(total):
        total = np.concatenate([total[:reach], compose[total[:-reach], total[reach:]]])
        reach *= 2
    return np.concatenate([[FRESH], functions[total[:-1], FRESH]]).astype(np.uint8)


def slice_starts(kinds: np.ndarray) -> np.ndarray:
    """Mark the characters at which a slice starts, from the characters' classes."""
    after, starts, _, _ = _automaton()
    blocks = -(-len(kinds) // BLOCK)
    padded = np.full(blocks * BLOCK, BREAK, np.uint8)
    padded[:len(kinds)] = kinds
    columns = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    state = _states_before(columns)
    found = np.empty_like(columns)
    for i, row in enumerate(columns):
        found[i] = starts[state, row]
        state = after[state, row]
    flat = found.T.reshape(-1)
    here = (flat & 1).astype(bool)
    here[:-1] |= flat[1:] >= 2
    return here[:len(kinds)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes by merge ranks; keeps the ids of slices it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        # The pattern takes any text whole: the library only merges the pairs of single slices.
        self.merge = tiktoken.Encoding("slices", pat_str="(?s).+", mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = np.zeros(max(self.tokens, default=0) + 1, np.int32)
        for rank, token in self.tokens.items():
            self.lengths[rank] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def _number(self, piece: bytes) -> int:
        """Where the piece's ids are kept."""
        number = len(self.ends) - 1
        self.ids.extend(self.merge(piece.decode()))
        self.ends.append(len(self.ids))
        if len(piece) <= CACHED_LENGTH:
            self.known[piece] = number
        return number

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.known) > CACHED_SLICES or len(self.ids) > 8 * CACHED_SLICES:
            self._forget()
        joined = "\n".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        kinds = _classes()[points]
        kinds[text_ends] = BREAK
        data = joined.encode()
        bounds = np.flatnonzero(slice_starts(kinds))
        real = kinds[bounds] != BREAK
        slices_by_text = np.diff(np.searchsorted(bounds[real], text_ends), prepend=0)
        if len(data) > len(points):
            width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
            bounds = (np.cumsum(width) - width)[bounds]
        begins, ends = bounds[real].tolist(), bounds[1:][real[:-1]].tolist()
        known, number = self.known, self._number
        numbers = np.array([n if (n := known.get(piece := data[a:b])) is not None else number(piece)
                            for a, b in zip(begins, ends)], np.int64)
        edges = np.array(self.ends)
        counts = (edges[1:] - edges[:-1])[numbers] if len(numbers) else np.zeros(0, np.int64)
        upto = np.concatenate([[0], np.cumsum(counts)])
        ids = np.array(self.ids, np.int32)[np.repeat(edges[numbers] - upto[:-1], counts) + np.arange(upto[-1])] \
            if len(numbers) else np.zeros(0, np.int32)
        per_text = np.diff(upto[np.cumsum(slices_by_text)], prepend=0)
        return ids, per_text

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=1)
def _codec(shared) -> Codec:
    return Codec(shared.value)


def _encoded(codec: Codec, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """As ``Codec.encode``, with long texts worked on in pieces."""
    pieces, owners = [], []
    for i, text in enumerate(texts):
        for piece in text_pieces(text):
            pieces.append(piece)
            owners.append(i)
    parts = [codec.encode(pieces[start:end]) for start, end in groups_by_size(pieces)]
    ids, sizes = (np.concatenate([np.zeros(0, np.int32), *column]) for column in zip(*parts))
    return ids, np.bincount(owners, sizes, len(texts)).astype(np.int64)


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values, pa.int32()))


def _results(codec: Codec, texts: list[str], wanted: Sequence[str]) -> Iterator[pa.Array]:
    ids, counts = _encoded(codec, texts)
    edges = np.append(0, np.cumsum(counts))
    for name in wanted:
        if name == "ids":
            yield _lists(ids, edges)
        elif name == "ends":
            upto = np.append(0, np.cumsum(codec.lengths[ids], dtype=np.int64))
            yield _lists(upto[1:] - np.repeat(upto[edges[:-1]], counts), edges)
        elif name == "stored_ids":
            yield pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
        else:
            yield pa.array([codec.decode(ids[a:b].tolist()) for a, b in zip(edges, edges[1:])], pa.binary())


RESULTS = {"ids": ArrayType(IntegerType()), "ends": ArrayType(IntegerType()), "stored_ids": BinaryType(), "decoded": BinaryType()}


class ByteBpe:
    """Encodes and decodes tables with one vocabulary, which is sent to the tasks once."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        self.shared = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(self, docs: DataFrame, results: Sequence[str] = ("ids",), keep: Sequence[str] | None = None) -> DataFrame:
        """Encode ``text``; return the columns to keep (by default all) and the results asked for.

        These are ``ids``; ``ends``, the byte at which each token ends in the UTF-8 text; ``stored_ids``, the ids as
        little-endian unsigned 32-bit integers; and ``decoded``, the bytes that the ids stand for.  They replace
        columns of their names.  A null text is encoded as an empty one: no tokens.  Texts are encoded and passed on in
        groups of about a million characters, whatever the number of rows that Spark sends at once.
        """
        shared = self.shared
        kept = [c for c in (docs.columns if keep is None else keep) if c not in results]
        schema = StructType([docs.schema[c] for c in kept] + [StructField(name, RESULTS[name]) for name in results])

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in ranges_by_sum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist()):
                    part = batch.slice(start, end - start)
                    texts = [text or "" for text in part["text"].to_pylist()]
                    yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], *_results(_codec(shared), texts, results)],
                                                     [*kept, *results])

        return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(encode, schema)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for; null for null."""
        shared = self.shared

        @F.arrow_udf("binary")
        def decode(lists: pa.Array) -> pa.Array:
            codec = _codec(shared)
            return pa.array((part if (part := row.as_py()) is None else codec.decode(part) for row in lists), pa.binary())

        return decode(ids)


@functools.lru_cache(maxsize=1)
def _codec(shared) -> Codec:
    return Codec(shared.value)


def tokens_in_text(text: Column, ends: Column, first: int | Column, count: int | Column) -> Column:
    """The bytes of so many tokens from the given one on (the first is 0), cut from the text by the tokens' ends.

    This needs neither the ids nor the vocabulary.  Null for a null text; empty where there are no such tokens.
    """
    first, last = F.lit(first), F.least(F.lit(first) + F.lit(count), F.size(ends))
    end = lambda tokens: F.when(tokens > 0, F.get(ends, tokens - 1)).otherwise(0)
    return F.when(first >= last, F.when(text.isNotNull(), F.lit(b""))).otherwise(
        F.substring(F.encode(text, "UTF-8"), end(first) + 1, end(last) - end(first)))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The documents with ``ids``, ``ends`` and ``decoded``, as ``ByteBpe.encode`` states them."""
    return ByteBpe(docs.sparkSession, ranks_path).encode(docs, ["ids", "ends", "decoded"])


def encoded_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded bytes for every document."""
    codec = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    tokens = codec.encode(read_table(spark, folder, "documents"), ["stored_ids", "decoded"], keep=["doc_id"])
    return tokens.select("doc_id", F.floor(F.length("stored_ids") / 4).alias("n_tokens"),
                         F.sha2("stored_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
