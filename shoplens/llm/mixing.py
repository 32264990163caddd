"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mixture. Of all
rates between 0 and ``cap`` that give each source its target number of words, the ones
nearest to 1 in relative entropy have the form ``min(cap, exp(tilt * size))``, with one
tilt per source. The tilts minimise a convex dual; each Newton iteration is one
aggregation over the number of documents per source and size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import stored

#: Rates are held in whole millionths, so that sums do not depend on their order.
UNIT = 1_000_000
#: Slots per source in which the documents' rounding draws are counted.
SLOTS = 16_384


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    found = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(found, F.lit(1), count.cast("int")), "")


def source_targets(sizes: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """Share all words over the sources by weight.

    ``sizes`` has (source, source_size), one row per source. Sources in code point
    order, null last, take the weights in turn, repeating. No target exceeds ``cap``
    times its source's size; what is cut off goes to the other sources by weight.
    Adds ``target``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighed = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    # Sources reach their cap in the order of cap size per weight. For each place in
    # that order: the level per weight unit if exactly the sources before it are capped.
    most = F.col("source_size") * F.lit(float(cap))
    by_ratio = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(most).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / open_weight
    levels = weighed.withColumn("level", F.when(level <= most / F.col("weight"), level))
    return levels.select("source", "source_size",
                         F.least(most, F.max("level").over(everything) * F.col("weight")).alias("target"))


def _rate(tilt: Column, size: Column, cap: float) -> Column:
    """The tilted rate in millionths."""
    return F.round(F.least(F.lit(float(cap)), F.exp(tilt * size)) * UNIT).cast("long")


def solve_tilts(counts: DataFrame, targets: DataFrame, cap: float,
                tolerance: float = 1e-4, max_iterations: int = 40) -> DataFrame:
    """Newton iterations on the dual, for all sources at once.

    ``counts`` has (source, size, docs). A step that leaves the interval known to hold
    the solution is replaced by the interval's middle. Iterations end when every
    source's expected words are within ``tolerance`` of its target; what is left after
    ``max_iterations`` is made up when rates are rounded. Adds ``tilt`` to ``targets``.
    """
    # At a tilt of log(cap) even one-word documents have the largest rate.
    state = targets.withColumns({"tilt": F.lit(0.0), "low": F.lit(-50.0),
                                 "high": F.lit(1.0) + F.log(F.lit(float(cap)))})
    words = (F.col("docs") * F.col("size")).cast("decimal(28,0)")
    for _ in range(max_iterations):
        rate = _rate(F.col("tilt"), F.col("size"), cap)
        free = F.when(rate < int(cap * UNIT), rate).otherwise(0)
        sums = (counts.alias("c").join(state.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")))
                .groupBy("s.source", "source_size", "target", "tilt", "low", "high")
                .agg(F.sum(words * rate).alias("taken"), F.sum(words * F.col("size") * free).alias("slope")))
        taken, slope = F.col("taken").cast("double") / UNIT, F.col("slope").cast("double") / UNIT
        low = F.when(taken < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(taken > F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + F.log(F.col("target") / taken) * taken / F.nullif(slope, F.lit(0.0))
        off = F.abs(taken - F.col("target")) > tolerance * F.col("target")
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = stored(sums.select("source", "source_size", "target", F.when(off, step).otherwise(F.col("tilt")).alias("tilt"),
                                   low.alias("low"), high.alias("high"), off.alias("off")), "tilts")
        if state.filter("off").isEmpty():
            break
        state = state.drop("off")
    return state.select("source", "source_size", "target", "tilt")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: int = 3) -> DataFrame:
    """Choose how often each document enters the mixture.

    ``docs`` needs doc_id, text and source. Returns one row per input row:
    ``row`` (the input row as a struct, so no column can clash), size, source_size,
    target, ``copies`` (whole copies), ``part`` (words of one further, cut copy) and
    ``taken`` = copies * size + part, never above ``cap`` * size.

    A rate's whole part gives whole copies. Its fraction is rounded by a draw hashed
    from doc_id; the draws that win are the lowest ones that fill the source's target,
    and documents at the very boundary share the last words in cut copies. Null and
    empty texts have size 0 and take nothing; a null source is a source of its own;
    rows that repeat a doc_id are rounded alike.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("of"),
                       word_count(F.col("text")).alias("size"))
    sized = stored(rows.select("id", "of", "size"), "sizes")
    counts = stored(sized.groupBy(F.col("of").alias("source"), "size").agg(F.count("*").alias("docs")), "size-counts")
    totals = counts.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size"))
    targets = stored(source_targets(totals, weights, cap), "targets")
    tilts = solve_tilts(counts.filter("size > 0"), targets.filter("source_size > 0"), cap)

    def rounded(table: DataFrame, sources: DataFrame) -> DataFrame:
        """Whole copies and the slot of the draw for one more."""
        rate = _rate(F.col("tilt"), F.col("size"), cap)
        draw = (F.pmod(F.xxhash64("id"), F.lit(UNIT)) + 0.5) / (rate % UNIT)
        joined = table.join(sources.withColumnRenamed("source", "s"), F.col("of").eqNullSafe(F.col("s")), "left")
        return joined.withColumns({
            "whole": F.when(F.col("size") > 0, F.floor(rate / UNIT)).otherwise(0),
            "slot": F.when((F.col("size") > 0) & (rate % UNIT > 0), F.floor(draw / (1 + draw) * SLOTS))})

    drawn = rounded(sized, tilts)
    base = drawn.groupBy("of").agg(F.sum(F.col("whole") * F.col("size")).alias("sure"))
    slots = drawn.filter("slot is not null").groupBy("of", "slot").agg(F.sum("size").alias("words"))
    up_to = F.sum("words").over(Window.partitionBy("of").orderBy("slot"))
    missing = F.col("target") - F.col("sure")
    cuts = (slots.withColumn("up_to", up_to)
            .join(base.withColumnRenamed("of", "b"), F.col("of").eqNullSafe(F.col("b")))
            .join(tilts.select(F.col("source").alias("t"), "target"), F.col("of").eqNullSafe(F.col("t")))
            .filter(F.col("up_to") >= missing)
            .groupBy("of").agg(F.min_by(F.struct("slot", (F.greatest(missing - F.col("up_to") + F.col("words"), F.lit(0.0))
                                                          / F.col("words")).alias("share")), "slot").alias("cut")))
    plan = stored(targets.join(tilts.select(F.col("source").alias("t"), "tilt"), F.col("source").eqNullSafe(F.col("t")), "left")
                  .join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
                  .select("source", "source_size", "target", "tilt", "cut"), "mix-plan")
    final = rounded(rows, plan)
    copies = F.col("whole") + F.when(F.col("slot") < F.col("cut.slot"), 1).otherwise(0)
    part = F.when(F.col("slot") == F.col("cut.slot"), F.floor(F.col("cut.share") * F.col("size"))).otherwise(0)
    return final.select("row", "size", "source_size", "target", copies.cast("int").alias("copies"),
                        part.cast("long").alias("part"),
                        (copies * F.col("size") + part).cast("long").alias("taken"))


def write_copies(mixed: DataFrame) -> DataFrame:
    """The mixture itself: every document as often as ``mix_sources`` takes it.

    Returns one row per copy: ``row`` (the document; a cut copy has only its first
    words as text), ``copies`` (the document's whole copies) and ``words`` (words of this
    copy). Documents of which nothing is taken are left out.
    """
    every = F.sequence(F.lit(1), F.col("copies") + F.when(F.col("part") > 0, 1).otherwise(0))
    cut = F.col("number") > F.col("copies")
    text = F.when(cut, first_words(F.col("row.text"), F.col("part"))).otherwise(F.col("row.text"))
    return (mixed.filter("taken > 0").withColumn("number", F.explode(every))
            .select(F.col("row").withField("text", text).alias("row"), "copies",
                    F.when(cut, F.col("part")).otherwise(F.col("size")).alias("words")))
