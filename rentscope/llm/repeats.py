"""Periodic runs: stretches of a text that say the same words over and over.

All words of a text are named by number, then all pairs of words, all groups
of four and so on: a dictionary of the text's factors of each power-of-two
length, in which equal factors have equal names.  Where a factor comes again
within twice its length, and again after the same distance, its occurrences
form an arithmetic progression, which proposes that distance as a period.
Every run shows such a progression for the greatest power of two below its
period (or 1), because some factor of that length occurs once in each period.
Each proposal is extended word by word to the whole run.

Factors that occur only once can't be part of a longer one that comes again,
so the dictionaries shrink quickly on ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.corpus import ranges_by_sum

LEAST_WORDS = 6
LEAST_PERIODS = 4


def periodic_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows of start, length and smallest period of all runs in a sequence of numbered words, by start, then period.

    A run is as long as its period allows, and at least ``least_words`` words and ``least_periods`` (3 or more) periods.
    """
    found = [np.zeros((0, 3), np.int64)]
    here, names, width = np.arange(len(words)), np.asarray(words, np.int64), 1
    while width * least_periods <= len(words):
        order = np.argsort(names, kind="stable")
        here, names = here[order], names[order]
        again = names[1:] == names[:-1]
        found.append(_proposed(words, here, again, width))
        repeated = np.append(again, False) | np.insert(again, 0, False)
        name = np.full(len(words) + width, -1)
        name[here[repeated]] = np.cumsum(~np.insert(again, 0, False))[repeated]
        here = np.flatnonzero((name[:-width] >= 0) & (name[width:] >= 0))
        if len(here) < 3:
            break
        names, width = name[here] * (len(words) + 1) + name[here + width], 2 * width
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least_words, least_periods * runs[:, 2])]
    # A run proposed for a multiple of its period comes second here.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _proposed(words: np.ndarray, here: np.ndarray, again: np.ndarray, width: int) -> np.ndarray:
    """The runs that factors of one length propose; ``here`` are their places by name, ``again`` marks equal names."""
    ahead = np.zeros(len(words) + 2 * width + 1, np.int64)
    gaps = here[1:] - here[:-1]
    near = again & (gaps <= 2 * width)
    ahead[here[:-1][near]] = gaps[near]
    places = np.sort(here[:-1][near])
    periods = ahead[places]
    steady = (ahead[places + periods] == periods) & ((periods > width) | (width == 1))
    places, periods = places[steady], periods[steady]
    order = np.argsort(periods, kind="stable")
    places, periods = places[order], periods[order]
    runs, known, period = [], 0, 0
    for place, p in zip(places.tolist(), periods.tolist()):
        if p != period or place >= known:  # else it proposes the run just found
            start, known = _extended(words, place, place + width, p)
            period = p
            runs.append((start, known + p - start, p))
    return np.array(runs, np.int64).reshape(-1, 3)


def _extended(words: np.ndarray, start: int, end: int, period: int) -> tuple[int, int]:
    """The whole stretch around words ``start`` to ``end`` in which every word equals that a period later."""
    size = 8
    while start:
        low = max(0, start - size)
        differing = np.flatnonzero(words[low:start] != words[low + period:start + period])
        start = low + int(differing[-1]) + 1 if len(differing) else low
        if len(differing):
            break
        size *= 2
    size = 8
    while end + period < len(words):
        high = min(len(words) - period, end + size)
        differing = np.flatnonzero(words[end:high] != words[end + period:high + period])
        end = end + int(differing[0]) if len(differing) else high
        if len(differing):
            break
        size *= 2
    return start, end


def _words(texts: pa.Array) -> pa.ListArray:
    """The words of each text; they part at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    words, owners = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    ends = np.cumsum(np.bincount(owners.filter(real).to_numpy(), minlength=len(texts)))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), words.filter(real))


def _runs_of_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.ListArray]]:
    """Per group of texts: their runs, numbered over all words of the group, the text each is in, and the words."""
    for start, end in ranges_by_sum(pc.utf8_length(texts).to_pylist()):
        words = _words(texts[start:end])
        ends = words.offsets.to_numpy().astype(np.int64)
        numbers = words.values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # Texts don't share numbers, and a word of its own parts each from the next.
        text = np.repeat(np.arange(len(words)), np.diff(ends))
        parted = np.arange(ends[-1] + len(words)) + (numbers.max(initial=0) + 1) * len(words)
        parted[np.arange(ends[-1]) + text] = numbers * len(words) + text
        runs = periodic_runs(parted)
        of = np.searchsorted(ends[1:] + np.arange(len(words)), runs[:, 0], "right")
        runs[:, 0] -= of
        yield runs, of, words


RESULT = "n_words int, runs array<struct<start: int, length: int, period: int>>, collapsed string"


def repeats(text: Column) -> Column:
    """Struct of n_words, ``runs`` (start, length and period in words, by start, then period) and ``collapsed``.

    ``collapsed`` has the text's words joined by one space, without those that repeat a run's first period.  Null and
    empty texts have no words, no runs and an empty ``collapsed``.
    """
    @F.arrow_udf(RESULT)
    def find(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], _TYPE)]
        for runs, of, words in _runs_of_texts(pc.fill_null(texts, "")):
            ends = words.offsets.to_numpy().astype(np.int64)
            # +1 where a run's repeats begin, -1 where they end: words at a positive sum are dropped.
            change = np.zeros(ends[-1] + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            upto = np.append(0, np.cumsum(kept))[ends]
            collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(upto, pa.int32()), words.values.filter(pa.array(kept))), " ")
            runs[:, 0] -= ends[of]
            columns = [pa.array(column, pa.int32()) for column in runs.T]
            edges = np.append(0, np.cumsum(np.bincount(of, minlength=len(words))))
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()),
                                             pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
            parts.append(pa.StructArray.from_arrays([pa.array(np.diff(ends), pa.int32()), lists, collapsed],
                                                    ["n_words", "runs", "collapsed"]))
        return pa.concat_arrays([part.cast(_TYPE) for part in parts])

    return find(text)


_RUN = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())])
_TYPE = pa.struct([("n_words", pa.int32()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """The documents with each run of repeated words cut to its first period; texts without runs stay as they are."""
    found = docs.withColumn("_found", repeats(F.col("text")))
    return (found.withColumn("text", F.when(F.size("_found.runs") > 0, F.col("_found.collapsed")).otherwise(F.col("text")))
            .drop("_found"))
