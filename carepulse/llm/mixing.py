"""Mix sources to target weights by weighted fair queueing.

Every source has a target amount of words. Its documents stand in a shuffled
order, and each gets a virtual finish time: the words of its source up to its
middle, divided by the source's target. (Up to its end, a source would miss its
target by up to a whole document instead of half of one.) A source that needs more words
than it has starts over, at most ``MAX_REPEATS`` times in all. The mix is all
documents in order of finish time until the budget is full, so sources advance
side by side in proportion to their targets.

Running sums are taken over hashed slots of each source first and then inside
a slot, so a source that holds most documents is spread over all tasks. The
cut in finish time comes from sums over time ranges and a sort of one range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import open_table, stored
from carepulse.llm.words import WORD_PATTERN

MAX_REPEATS = 3
WEIGHT_CYCLE = (1, 2, 3)
MIN_SLOTS = 1024
ROWS_PER_SLOT = 10_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target of each source (source_key, source, source_size): its weight's share of all words.

    Sources in code point order, null last, weigh 1, 2, 3 and so on in turn.
    No target exceeds ``max_repeats`` times its source; the rest is shared
    among the others by weight. With sources in order of the level at which
    they are full, the common level is the first that its source doesn't reach.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(w) for w in WEIGHT_CYCLE])
    turn = (F.row_number().over(by_name) - 1) % len(WEIGHT_CYCLE)
    full_at = Window.orderBy("full_level", "source_key")
    fuller = full_at.rowsBetween(0, Window.unboundedFollowing)
    everything = full_at.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = full_at.rowsBetween(Window.unboundedPreceding, -1)
    weighed = (
        sizes.withColumn("weight", F.element_at(weights, turn.cast("int") + 1))
        .withColumn("most", F.col("source_size") * max_repeats)
        .withColumn("full_level", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(fuller))
    )
    common = F.min_by(F.when(F.col("full_level") >= F.col("level"), F.col("level")), F.when(
        F.col("full_level") >= F.col("level"), F.col("full_level"))).over(everything)
    return weighed.select(
        "source_key", "source_size", F.least(common * F.col("weight"), F.col("most").cast("double")).alias("target")
    )


def mix_sources(docs: DataFrame, key: str = "doc_id", max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document: one row for each row of ``docs``.

    Columns: ``key``, ``source``, ``size``, ``source_size``, ``target``,
    ``repeats`` (0 to ``max_repeats``), ``taken`` (words taken) and ``finish``
    (virtual time at the first pass). Only ``key``, ``source`` and ``text``
    are read. Documents without words are never taken; null is a source of its
    own; the order depends on keys alone, so reruns agree.
    """
    rows = stored(
        docs.select(key, "source", word_count(F.col("text")).alias("size")), "document-sizes"
    )
    n_rows = rows.count()
    slots = max(MIN_SLOTS, math.ceil(n_rows / ROWS_PER_SLOT))
    place = F.xxhash64(F.lit("mix"), key)
    rows = rows.withColumns({
        "source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "slot": F.pmod(place, F.lit(slots)),
        "place": F.xxhash64(place),
    })
    by_slot = rows.groupBy("source_key", "slot").agg(
        F.first("source").alias("source"), F.sum("size").alias("slot_size")
    )
    sizes = by_slot.groupBy("source_key").agg(
        F.first("source").alias("source"), F.sum("slot_size").alias("source_size")
    )
    earlier = Window.partitionBy("source_key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_slot.select(
        "source_key", "slot", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("slot_start")
    ).join(source_targets(sizes, max_repeats), "source_key")
    in_slot = Window.partitionBy("source_key", "slot").orderBy("place", key).rowsBetween(
        Window.unboundedPreceding, 0
    )
    timed = stored(
        rows.join(starts, ["source_key", "slot"])
        .withColumn("upto", F.col("slot_start") + F.sum("size").over(in_slot))
        .withColumn("finish", F.when(F.col("size") > 0, (F.col("upto") - F.col("size") / 2) / F.col("target")))
        .select(key, "source", "size", "source_size", "target", "finish"),
        "finish-times",
    )
    cut = _budget_time(timed, n_rows, max_repeats)
    passes = [F.when(_finish(k) <= cut, 1).otherwise(0) for k in range(max_repeats)]
    repeats = sum(passes[1:], passes[0])
    return timed.withColumn("repeats", repeats).withColumn("taken", F.col("size") * F.col("repeats"))


def _finish(repeat: int) -> Column:
    """Finish time of a document in its source's pass number ``repeat``."""
    return F.col("finish") + F.lit(repeat) * F.col("source_size") / F.col("target")


def _budget_time(timed: DataFrame, n_rows: int, max_repeats: int) -> float:
    """Finish time of the last document that the budget, the size of all documents, has room for."""
    ranges = math.isqrt(n_rows) + 1
    queue = (
        timed.where(F.col("size") > 0)
        .select("size", F.explode(F.array(*[_finish(k) for k in range(max_repeats)])).alias("finish"))
        .where(F.col("finish") < 2)
        .withColumn("range", F.floor(F.col("finish") * ranges))
    )
    budget = timed.agg(F.sum("size")).first()[0] or 0
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        queue.groupBy("range").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .where(F.col("before") < budget)
        .orderBy(F.desc("range"))
        .first()
    )
    if last is None:
        return 0.0
    upto = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, 0)
    row = (
        queue.where(F.col("range") == last["range"])
        .withColumn("upto", F.lit(last["before"]) + F.sum("size").over(upto))
        .where(F.col("upto") <= budget)
        .agg(F.max("finish"))
        .first()
    )
    return row[0] if row[0] is not None else last["range"] / ranges


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    mixed = mix_sources(open_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "repeats", "source")
