"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its shuffled documents, repeated when it runs out.
A document's virtual time is the number of words its queue has sent by then,
divided by the source's target.  All documents are sorted by it, over all
sources, and the mixture is cut where the total budget is spent.  The queues have
then reached their targets together.  A document is timed when half of it is
sent, so that a queue misses its target by half a document rather than a whole one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstar.llm.rows import ROW, running_total, stored, with_row_id, word_count
from civicstar.session import freeze

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], repeats: int) -> DataFrame:
    """Add `target` to one row per source (`source`, `source_size`).

    Weights go round by the code points of the source, null last.  Targets
    share the sum of all sizes by weight.  None exceeds `repeats` times its
    source's size; what is cut off goes to the others by weight.

    Sources become full in the order of size by weight.  With the first k full,
    the others share what is left.  That share per weight grows with k while the
    next source overflows and shrinks after, so its largest value is the final one.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full = sizes.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))
    full = full.withColumn("limit", F.col("source_size").cast("double") * repeats)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    share = full.withColumn("share", left / F.sum("weight").over(after))
    return share.withColumn("level", F.max("share").over(everything)).select(
        "source",
        "source_size",
        F.least("limit", F.col("level") * F.col("weight")).alias("target"),
    )


def _within_budget(turns: DataFrame, budget: float) -> DataFrame:
    """The `turns` that are served, by `time`, before `budget` words are sent.

    Partitions are ranges of time.  Their sums show which one the cut falls
    into; only that one's turns are added up one by one.
    """
    order = ("time", ROW, "turn")
    ranged = turns.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    ranged = freeze(ranged.select(*order, "size", "part"))
    sums = ranged.groupBy("part").agg(F.sum("size").alias("words"))
    ends = sums.withColumn("end", F.sum("words").over(Window.orderBy("part")))  # a row per partition
    ranged = ranged.join(F.broadcast(ends), "part")
    start = F.col("end") - F.col("words")
    sent = start + F.sum("size").over(Window.partitionBy("part").orderBy(*order)) - F.col("size") / 2
    border = ranged.where((F.col("end") > budget) & (start <= budget)).withColumn("sent", sent)
    return ranged.where(F.col("end") <= budget).select(ROW).union(border.where(F.col("sent") <= budget).select(ROW))


def plan_mixture(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    weights: Sequence[float] = WEIGHTS,
    repeats: int = MOST_REPEATS,
) -> DataFrame:
    """One row per document: `__row`, `doc_id`, `size` in words, `source_size`,
    `target`, `first_finish` (virtual time of its first turn), `round_time`
    (virtual time of one round of its source) and `copies` the mixture takes.

    The budget is the sum of all targets.  Texts without words are
    taken once if their place in the queue is reached.  Reruns over the same
    table give the same mixture.
    """
    rows = freeze(
        with_row_id(docs).select(
            ROW,
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
            F.xxhash64(F.col(doc_id), F.col(text), F.lit("shuffle")).alias("__order"),
        )
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = freeze(
        source_targets(sizes, weights, repeats).withColumn("queue", F.monotonically_increasing_id())
    ).withColumnRenamed("source", "of")
    queued = rows.join(targets, F.col("source").eqNullSafe(F.col("of")))
    timed = freeze(running_total(queued, "queue", "__order", "size", "sent").where("target is not null"))
    # One turn more than the target needs, as the cut may fall a little later.
    rounds = F.least(F.ceil(F.try_divide("target", "source_size")) + 1, F.lit(repeats))
    rounds = F.when(F.col("size") > 0, rounds).otherwise(1).cast("int")
    turns = timed.select("*", F.explode(F.sequence(F.lit(0), rounds - 1)).alias("turn"))
    middle = F.col("sent") + F.col("turn") * F.col("source_size") + F.col("size") / 2
    turns = turns.withColumn("time", F.coalesce(F.try_divide(middle, F.col("target")), F.lit(0.0)))
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    copies = _within_budget(turns, budget).groupBy(ROW).agg(F.count("*").cast("int").alias("copies"))
    return timed.join(copies, ROW, "left").select(
        ROW,
        "doc_id",
        "size",
        "source_size",
        "target",
        F.try_divide(F.col("sent") + F.col("size"), F.col("target")).alias("first_finish"),
        F.try_divide(F.col("source_size"), F.col("target")).alias("round_time"),
        F.coalesce("copies", F.lit(0)).alias("copies"),
    )


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """The mixture itself: the rows of `docs`, repeated as planned, sorted by
    virtual finish time over all partitions."""
    docs = stored(docs)
    plan = plan_mixture(docs, text, source, doc_id).where("copies > 0")
    times = plan.select(
        ROW,
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("__turn"),
        "first_finish",
        "round_time",
    ).select(
        ROW,
        F.coalesce(F.col("first_finish") + F.col("__turn") * F.col("round_time"), F.lit(0.0)).alias("__time"),
    )
    return with_row_id(docs).join(times, ROW).orderBy("__time", ROW).drop(ROW, "__time")
