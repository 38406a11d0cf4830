"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of times it is taken, such that every
source's words come to its target while the rates stay as near to 1 as they can. The
solution is an exponential tilt of the rates by document size, cut at the most copies
allowed; its exponents solve a convex dual problem, one for each source, by Newton steps
over the corpus. The rates are then rounded into whole copies.

Documents of one source and size share a rate, so the steps run over counts by source
and size, and only the last step, which hands out the copies, goes back to documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from order_advisor.sources.writers import stage_new

#: Slices that the documents of one source and size are numbered in.
SLICES = 1024


def word_count(text: Column) -> Column:
    """The number of runs without white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(cells: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """Words wanted from each source.

    Sources, in order and null last, take the weights in turn and share all words by
    them. No source gives more than ``most`` times its words; what is beyond that is
    shared by the others, again by weight. Works on one row per source.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words"))
    sources = sources.withColumn("place", F.row_number().over(ordered) - 1).withColumn("weight", weight)
    # Sources reach their limit in the order of limit by weight. Once the first k are at
    # theirs, the rest share what is left; the right k is the first that overfills none.
    filled = Window.orderBy(F.col("words") / F.col("weight"), "place")
    limit, everything = F.col("words") * most, Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = (F.sum("words").over(everything) - before) / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    fits = F.when(F.col("share") * F.col("weight") <= limit, F.struct("rank", "share"))
    return (
        sources.withColumn("share", share).withColumn("rank", F.row_number().over(filled))
        .withColumn("level", F.min(fits).over(everything)["share"])
        .select("source", "words", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit).cast("double").alias("target"))
    )


def _tilts(cells: DataFrame, targets: DataFrame, most: int, tolerance: float = 1e-4) -> DataFrame:
    """The exponent of each source: the rate of a document is ``exp(tilt * size)``, at
    most ``most``. Newton steps on the logarithm of the words taken, held inside the
    interval that must contain the solution and halving it where a step would leave it."""
    used = cells.where("size > 0")
    spread = used.groupBy("source").agg(F.min("size").alias("least"))
    # At ``high`` every document is taken ``most`` times; at ``low`` the words fall short.
    high = F.log(F.lit(float(most))) / F.col("least")
    state = stage_new(
        targets.where("words > 0").alias("g").join(spread.alias("l"), F.col("g.source").eqNullSafe(F.col("l.source"))).select(
            "g.source", "target", high.alias("high"),
            F.least(F.log(F.col("target") / F.col("words")) / F.col("least"), F.lit(0.0)).alias("low"),
            F.when(F.col("target") >= F.col("words") * most, high).otherwise(0.0).alias("tilt"), F.lit(False).alias("done"),
        ),
        "tilts",
    )
    while state.where("not done").limit(1).count():
        tilted = F.exp(F.col("tilt") * F.col("size"))
        words = F.col("size") * F.col("n")
        taken = used.alias("c").join(state.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source"))).groupBy("s.source").agg(
            F.sum(words * F.least(tilted, F.lit(float(most)))).alias("taken"),
            F.sum(F.when(tilted < most, words * F.col("size") * tilted).otherwise(0.0)).alias("slope"),
        )
        over = F.col("taken") > F.col("target")
        step = F.col("tilt") - F.log(F.col("taken") / F.col("target")) * F.col("taken") / F.nullif("slope", F.lit(0.0))
        state = stage_new(
            state.alias("s").join(taken.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .select("s.*", "taken", "slope")
            .withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt")))
            .withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("done", (F.abs(F.col("taken") - F.col("target")) <= F.col("target") * tolerance)
                        | (F.col("high") - F.col("low") <= 1e-12 * F.abs("high")))
            .withColumn("tilt", F.when(F.col("done"), F.col("tilt")).when(
                (step > F.col("low")) & (step < F.col("high")), step).otherwise((F.col("low") + F.col("high")) / 2))
            .select("source", "target", "high", "low", "tilt", "done"),
            "tilts",
        )
    return state.select("source", "tilt")


def _cell_copies(cells: DataFrame, targets: DataFrame, tilts: DataFrame, most: int) -> DataFrame:
    """Whole copies for the documents of each source and size together.

    The running sum of the rates, from large documents to small, is rounded; what is
    then still missing or too much for the target is made up by the smallest ones.
    """
    rated = (
        cells.where("size > 0").alias("c").join(tilts.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
        .join(targets.alias("g"), F.col("c.source").eqNullSafe(F.col("g.source")))
        .select("c.source", "size", "n", "target", F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(most))).alias("rate"))
    )
    falling = Window.partitionBy("source").orderBy(F.desc("size"))
    rising = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    upto = F.sum(F.col("n") * F.col("rate")).over(falling)
    rounded = rated.withColumn("upto", F.round(upto).cast("bigint")).withColumn(
        "copies", F.least(F.col("n") * most, F.col("upto") - F.coalesce(F.lag("upto").over(falling), F.lit(0)))
    )
    missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(Window.partitionBy("source"))
    room = F.when(F.col("missing") > 0, F.col("n") * most - F.col("copies")).otherwise(F.col("copies"))
    before = F.coalesce(F.sum(F.col("room") * F.col("size")).over(rising), F.lit(0))
    more = F.greatest(F.lit(0), F.least("room", F.round((F.abs("missing") - F.col("before")) / F.col("size")))).cast("bigint")
    return (
        rounded.withColumn("missing", missing).withColumn("room", room).withColumn("before", before)
        .select("source", "size", "n", (F.col("copies") + F.signum("missing").cast("int") * more).alias("copies"))
    )


def plan_copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How often to take each document.

    ``docs`` has ``row`` (a unique key that stays the same when read again), ``key`` (a hash of
    the document), ``source`` and ``size`` in words. Returns these but ``key``, with
    ``source_size`` and ``target`` (words that the source has and shall give) and ``copies``,
    from 0 to ``most``. The key decides which documents of one source and size are taken, so
    the same documents give the same copies, however they are stored. Null is a source of
    its own, and documents without words are taken once, since they don't count.
    """
    cells = stage_new(docs.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    targets = stage_new(source_targets(cells, weights, most), "targets")
    copies = _cell_copies(cells, targets, _tilts(cells, targets, most), most)
    # Number the documents of each source and size: first within slices, so that no task
    # gets all documents of a common size, then add the documents of the slices before.
    slice_key = ["source", "size", "slice"]
    sliced = docs.select("row", "key", "source", "size", F.pmod("key", F.lit(SLICES)).alias("slice"))
    slices = sliced.groupBy(*slice_key).agg(F.count("*").alias("held"))
    earlier = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))).alias("b")
    slices = slices.join(copies.alias("c"), F.col("b.source").eqNullSafe(F.col("c.source")) & (F.col("b.size") == F.col("c.size")), "left")
    slices = slices.join(targets.alias("g"), F.col("b.source").eqNullSafe(F.col("g.source"))).select(
        "b.source", "b.size", "slice", "before", "n", "copies", "words", "target").alias("p")
    numbered = sliced.withColumn("number", F.row_number().over(Window.partitionBy(*slice_key).orderBy("key", "row"))).alias("d")
    place = F.col("before") + F.col("number")
    own = F.floor(place * F.col("copies") / F.col("n")) - F.floor((place - 1) * F.col("copies") / F.col("n"))
    return numbered.join(
        slices, F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.size") == F.col("p.size")) & (F.col("d.slice") == F.col("p.slice"))
    ).select("row", "d.source", "d.size", F.col("words").alias("source_size"), "target",
             F.coalesce(own, F.lit(1)).cast("int").alias("copies"))
