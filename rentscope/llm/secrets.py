"""Secret scans: find credentials in texts with column functions alone.

Known forms (assigned passwords and tokens, access keys, long hexadecimal
strings) are found by pattern.  Other long strings are put to a battery of
randomness tests, since generated keys look random and words don't.  The
tests are Pearson's chi-squared for a uniform use of the alphabet, the number
of runs above and below its middle, and the correlation of neighbours, each for
the encoding that the string seems to have.

Words pass such tests too at times, short ones more often.  Among strings of
like length, the p-values of random ones are spread evenly, and those of words
lie mostly near 0.  The top fifth thus tells how many random strings there are,
and what a threshold lets through beyond these is falsely found.  For each
class of lengths the lowest threshold is taken at which this share is small.
A class with too few strings to tell is judged together with those around it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.corpus import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
ASSIGNED_LENGTH = 6

KEY_CHARACTERS = "A-Za-z0-9+/_-"
# An equals sign is padding at the end of a string; elsewhere it parts a name from its value.
CANDIDATE = f"(?<![{KEY_CHARACTERS}])[{KEY_CHARACTERS}]{{18,}}(?:=+(?![={KEY_CHARACTERS}]))?"
CANDIDATE_LENGTH = 20  # with padding, of which there are two characters at most in base 64
LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Encodings from the smallest alphabet to the largest; the first that has all of a string's characters is taken.
ENCODINGS = ("0123456789abcdef", "0123456789ABCDEF", LETTERS, LETTERS.upper(), f"{LETTERS.upper()}234567",
             f"{LETTERS}0123456789", f"{LETTERS.upper()}0123456789",
             f"{LETTERS.upper()}{LETTERS}0123456789+/", f"{LETTERS.upper()}{LETTERS}0123456789-_")
FALSE_SHARE = 0.05
P_STEPS = 100
# Words hardly ever have p-values from here on.
SURELY_RANDOM = 0.8
LENGTH_CLASSES = 11
MASK = "[secret]"
BLOCK = 4096

SPAN = "struct<start:int,kind:int,end:int,found:string>"


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """Work out ``value`` once for an expression that uses it several times."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each entry joined with all entries before it.

    Every step joins the entries with those twice as far back as the step before, so the time grows hardly faster than
    the number of entries.
    """
    def reach(so_far: Column, back: Column) -> Column:
        n = F.size(so_far)
        joined = F.zip_with(F.slice(so_far, 1, n - back), F.slice(so_far, back + 1, n - back), join)
        return F.when(n > back, F.concat(F.slice(so_far, 1, back), joined)).otherwise(so_far)

    return F.aggregate(F.array(*[F.lit(1 << i) for i in range(30)]), values, reach)


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """The pattern's matches, leftmost first and not overlapping, with their places in code points."""
    def placed(parts: Column) -> Column:
        sizes = F.zip_with(parts["gaps"], parts["found"], lambda gap, found: F.length(gap) + F.coalesce(F.length(found), F.lit(0)))
        return F.filter(F.zip_with(_running(sizes, lambda a, b: a + b), parts["found"], lambda end, found: F.struct(
            (end - F.length(found)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), found.alias("found"))),
            lambda span: span["found"].isNotNull())

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"))
    return F.when(text.rlike(pattern), _with(parts, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _apart(candidates: Column, known: Column) -> Column:
    """Candidates that overlap no known span: those before end by their start, those after start from their end on."""
    last = 1 << 30

    def compare(spans: Column) -> Column:
        is_known = lambda span: span["kind"] < 3
        ended = _running(F.transform(spans, lambda s: F.when(is_known(s), s["end"]).otherwise(0)), lambda a, b: F.greatest(a, b))
        begun = F.reverse(_running(F.reverse(F.transform(spans, lambda s: F.when(is_known(s), s["start"]).otherwise(last))),
                                   lambda a, b: F.least(a, b)))
        judged = F.arrays_zip(spans.alias("span"), ended.alias("ended"), begun.alias("begun"))
        return F.transform(F.filter(judged, lambda j: ~is_known(j["span"]) & (j["ended"] <= j["span"]["start"])
                                    & (j["begun"] >= j["span"]["end"])), lambda j: j["span"])

    return F.when((F.size(known) == 0) | (F.size(candidates) == 0), candidates).otherwise(
        _with(F.array_sort(F.concat(known, candidates)), compare))


def known_secrets(text: Column) -> Column:
    """Spans of assigned values, access keys and hexadecimal strings."""
    long_enough = lambda span: F.length(F.regexp_extract(span["found"], ASSIGN, 2)) >= ASSIGNED_LENGTH
    return F.concat(F.filter(_spans(text, ASSIGN, 0), long_enough), _spans(text, ACCESS, 1), _spans(text, HEX, 2))


def _both_tails(z: Column) -> Column:
    """Chance that a normal variable lies at least as far from 0 (a polynomial fit, within 2e-7)."""
    x = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + 0.3275911 * x)
    fit = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return fit * F.exp(-x * x)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + F.coalesce(value.cast("double"), F.lit(0.0)))


def randomness(string: Column) -> Column:
    """P-value of the hypothesis that the string's characters are random; null if it fits no encoding."""
    bare = F.rtrim(string, F.lit("="))
    encoding = F.coalesce(*[F.when(F.translate(bare, a, "") == "", F.lit(a)) for a in ENCODINGS])
    return F.element_at(F.transform(F.array(F.struct(bare.alias("text"), encoding.alias("alphabet"))), _battery), 1)


def _battery(of: Column) -> Column:
    text, alphabet = of["text"], of["alphabet"]
    n, size = F.length(text).cast("double"), F.length(alphabet).cast("double")
    squares = _sum(F.transform(F.split(alphabet, ""), lambda c: F.pow(
        n - F.length(F.replace(text, c, F.lit(""))), F.lit(2))))
    free = size - 1
    uniform = (F.cbrt((size / n * squares - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    tail = _both_tails(uniform) / 2
    uniformity = F.when(uniform > 0, tail).otherwise(1 - tail)
    # Places in the alphabet, counted from its middle, and each with the next.
    places = F.transform(F.split(text, ""), lambda c: F.instr(alphabet, c) - (size + 1) / 2)
    pairs = lambda join: _sum(F.zip_with(places, F.slice(places, 2, F.length(text)), join))
    runs = (pairs(lambda a, b: (a * b < 0).cast("int")) - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = pairs(lambda a, b: a * b) / ((size * size - 1) / 12 * F.sqrt(n - 1))
    # The smallest of the three, corrected for being the smallest.
    return 1 - F.pow(1 - F.least(uniformity, _both_tails(runs), _both_tails(serial)), F.lit(3))


def _length_class(span: Column) -> Column:
    """Lengths within a factor of about 1.4 share a class; from 640 characters on all do."""
    return F.least(F.floor(2 * F.log2((span["end"] - span["start"]) / CANDIDATE_LENGTH)), F.lit(LENGTH_CLASSES - 1)).cast("int")


def _candidates(text: Column, known: Column) -> Column:
    """Long strings outside the known secrets, with their length class and p-value."""
    long_enough = lambda span: span["end"] - span["start"] >= CANDIDATE_LENGTH
    tested = F.transform(_apart(F.filter(_spans(text, CANDIDATE, 3), long_enough), known), lambda span: F.struct(
        span.alias("span"), _length_class(span).alias("length"), randomness(span["found"]).alias("p")))
    return F.filter(tested, lambda c: c["p"].isNotNull())


def random_thresholds(docs: DataFrame) -> dict[int, float]:
    """For each length class, the p-value from which strings in these documents count as secrets."""
    text = F.coalesce("text", F.lit(""))
    steps = (docs.select(known_secrets(text).alias("known"), text.alias("text"))
             .select(F.explode(_candidates(F.col("text"), F.col("known"))).alias("c"))
             .select("c.length", F.floor(F.col("c.p") * P_STEPS).alias("step"), "c.span.found").distinct()
             .groupBy("length", "step").count())
    counts = np.zeros((LENGTH_CLASSES, P_STEPS + 1))
    for length, step, count in steps.collect():  # at most a row for each cell
        counts[length, step] = count
    return _thresholds(counts)


def _thresholds(counts: np.ndarray) -> dict[int, float]:
    """The threshold of each length class, from the number of strings by class and step of the p-value.

    A class without a threshold of its own takes that of the narrowest range of classes around it that has one, as
    far as its own strings allow: no more of them may pass than chance explains, given how many are surely random.
    """
    steps, found = np.arange(1, P_STEPS // 2 + 1), {}

    def judge(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        passed = strings[::-1].cumsum()[::-1]
        top = passed[round(P_STEPS * SURELY_RANDOM)]
        random = top / (1 - SURELY_RANDOM) * (1 - steps / P_STEPS)
        return passed[steps], np.maximum(passed[steps] - random, 0), top

    for length in range(LENGTH_CLASSES):
        _, excess, top = judge(counts[length])
        explained = excess <= 2 * math.sqrt(top + 1) / (1 - SURELY_RANDOM)
        for width in range(LENGTH_CLASSES):
            passed, false, _ = judge(counts[max(0, length - width):length + width + 1].sum(0))
            good = (1 + false <= FALSE_SHARE * passed) & (explained | (width == 0))
            if good.any():
                found[length] = float(steps[good.argmax()] / P_STEPS)
                break
    return found


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``known`` and ``random``, arrays of the secrets' spans (start, kind, end, found), to the documents.

    Columns of these names are replaced.  Null texts count as empty and have none.  Random strings are judged
    against all documents given, so an empty or small table may have none.
    """
    thresholds = random_thresholds(docs)
    limit = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair]) if thresholds else None
    passing = lambda c: c["p"] >= F.element_at(limit, c["length"]) if thresholds else F.lit(False)
    text = F.coalesce("text", F.lit(""))
    return (docs.withColumn("known", known_secrets(text))
            .withColumn("random", F.transform(F.filter(_candidates(text, F.col("known")), passing), lambda c: c["span"])))


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """Part of a text cut into blocks of BLOCK characters; only the blocks that it touches are looked at."""
    first = F.floor(start / BLOCK).cast("int")
    touched = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
    return F.when(end > start, F.substring(touched, start - first * BLOCK + 1, end - start)).otherwise("")


def _masked(text: Column, spans: Column) -> Column:
    """The text with a mark for each span; spans that overlap share one."""
    def replace(of: Column) -> Column:
        ends = _running(F.transform(of["spans"], lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        # Each span, and the end of the text, with the end of all spans before it.
        starts = F.concat(F.transform(of["spans"], lambda s: s["start"]), F.array(F.length(text)))
        parts = F.zip_with(F.concat(F.array(F.lit(0)), ends), starts, lambda end, start: F.when(
            start >= end, _between(of["blocks"], end, start)))
        return F.array_join(parts, MASK)  # leaves out the nulls of spans within others

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), 0)
    return _with(F.struct(blocks.alias("blocks"), F.array_sort(spans).alias("spans")), replace)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replace every secret in ``text`` by a mark; the other columns stay."""
    spans = F.concat("known", "random")
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    masked = found.select("row", F.when(F.size(spans) > 0, _masked(F.col("text"), spans)).otherwise(F.col("text")).alias("masked"))
    return masked.select(*[F.col("masked").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each known form, and the places of all secrets, for every document."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in range(3)],
                        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
                        _listed(F.concat("known", "random")).alias("spans"))
