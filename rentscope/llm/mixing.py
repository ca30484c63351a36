"""Mixing sources to target weights, by weighted fair queueing.

The documents of each source stand in a shuffled queue, which starts over
when it is used up.  Each gets a virtual finish time: the words its source has
sent when it is through, divided by the source's target.  Taking documents in
the order of these times serves all sources in proportion to their targets,
and stopping at the total budget gives each about its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.corpus import read_table, with_places, written

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Queues are cut into so many parts whose words are summed first, and the
# time line into so many slots; only within one of these are single
# documents put in order by one task.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Number of words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share all words among the sources by weight, none getting over ``max_repeats`` times its own.

    ``sizes`` has a row for each source, with ``source_size``.  Weights go round the sources in the order of their
    names, null last.  What a source can't take is shared again among the rest: a source is full when the common
    rate, words per unit of weight, reaches its limit divided by its weight.  In the order of that quotient the full
    sources come first, and the first one that isn't full has the final rate.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("full_at", "source")
    upto = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    rated = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
             .withColumn("limit", max_repeats * F.col("source_size"))
             .withColumn("full_at", F.col("limit") / F.col("weight"))
             .withColumn("total", F.sum("source_size").over(everything))
             # The rate if all sources before this one are full.
             .withColumn("rate", (F.col("total") - F.sum("limit").over(upto) + F.col("limit"))
                         / (F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight"))))
    open_ones = F.when(F.col("rate") <= F.col("full_at"), F.struct("full_at", "source", "rate"))
    final = F.min(open_ones).over(everything)["rate"]
    return rated.select("source", "source_size",
                        F.least(F.col("limit").cast("double"), F.col("weight") * final).alias("target"))


def _before(rows: DataFrame, keys: list[str], part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows before this one: by part for the earlier parts, by row within its own."""
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy(*keys, part).agg(F.sum(value).alias("_sum"))
            .select(*keys, part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier")))
    same = [rows[c].eqNullSafe(sums[c]) for c in [*keys, part]]
    joined = rows.join(sums, same).drop(*[sums[c] for c in [*keys, part]])
    return joined.withColumn(name, F.col("_earlier") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("_earlier")


def fair_queue(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
               seed: int = 0, place: str | None = None) -> DataFrame:
    """How often the mix takes each row of ``docs``, and when.

    Returns doc_id, place (the column of that name, or else the row's place in this scan of the input), size,
    source_size, target and ``times``, the virtual times at which it is taken, from 0 to 1.  Texts without words are
    never taken.  Repeated ids are queued as separate documents.  The same table gives the same mix.
    """
    places = F.col(place) if place else F.monotonically_increasing_id()
    rows = docs.select("doc_id", "source", places.alias("place"),
                       word_count(F.col("text")).alias("size"))
    rows = written(rows.withColumn("turn", F.xxhash64("doc_id", "size", F.lit(seed)))
                   .withColumn("part", F.pmod("turn", F.lit(PARTS))), "mixing-sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    queued = _before(rows, ["source"], "part", ["turn", "doc_id", "place"], "size", "queued")
    targets = targets.withColumnRenamed("source", "_source")
    queued = queued.join(targets, queued["source"].eqNullSafe(targets["_source"])).drop("_source")
    finish = lambda lap: (lap * F.col("source_size") + F.col("queued") + F.col("size")) / F.col("target")
    queued = written(queued.withColumn("finish", F.when(F.col("size") > 0, F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)), finish)).otherwise(F.array().cast("array<double>"))), "mixing-queue")
    # The budget ends within one slot of the time line; up to it everything is taken.
    taken = (queued.select("doc_id", "place", "size", F.explode("finish").alias("time"))
             .withColumn("slot", F.floor(F.col("time") * PARTS)))
    budget = queued.agg(F.sum("size")).first()[0] or 0
    ended = Window.orderBy("slot")
    last = (taken.groupBy("slot").agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(ended)).filter(F.col("upto") > budget)
            .orderBy("slot").limit(1).first())
    cut = float("inf"), None
    if last:
        within = Window.partitionBy("slot").orderBy("time", "doc_id", "place")
        over = (taken.filter(F.col("slot") == last["slot"])
                .withColumn("upto", last["upto"] - last["words"] + F.sum("size").over(within.rowsBetween(
                    Window.unboundedPreceding, Window.currentRow)))
                .filter(F.col("upto") > budget).orderBy("time", "doc_id", "place").limit(1).first())
        cut = over["time"], over["place"]
    return queued.select("doc_id", "place", "source", "size", "source_size", "target", F.filter(
        "finish", lambda time: time < F.lit(cut[0])).alias("times"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                  seed: int = 0) -> DataFrame:
    """The mixed rows in the order of the mix, as often as they are taken."""
    placed = with_places(docs, "mixing-documents")
    times = fair_queue(placed, weights, max_repeats, seed, "_place").filter("size(times) > 0")
    times = times.select(F.col("place").alias("_place"), F.explode("times").alias("_time"))
    return placed.join(times, "_place").orderBy("_time", "_place").select(docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    queue = fair_queue(read_table(spark, folder, "documents"))
    return queue.select("doc_id", "size", "source_size", "target", (F.size("times") * F.col("size")).alias("taken"))
