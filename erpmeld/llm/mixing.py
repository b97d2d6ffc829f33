"""Mixing document sources to target weights by entropy balancing.

Each source shall give the mix a target number of words.  Among all document
rates that meet the targets, entropy balancing takes those closest to 1: the
rate of a document of x words in source s is exp(lambda_s * x), at most
``max_copies``.  The multipliers lambda_s solve the convex dual of that
problem.  Its Hessian is diagonal, as no document has two sources, so every
Newton step is one distributed aggregate over the sources.  The rates are then
rounded to whole copies.

Documents of one source and size have one rate, so the iterations run on the
counts per source and size: at most sqrt(2 * words) rows for a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpmeld.llm.storage import stored

#: Runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size that are ranked together when copies are dealt.
DEALT = 1000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """Adds ``target``: each source's part of ``share`` times all words.

    ``sources`` has one row per ``source`` with its ``source_size``.  Sources in
    code point order, null last, take the weights in turn.  No target exceeds
    ``max_copies`` times the source's size; what is above goes to the other
    sources by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn)).withColumn(
        "most", F.col("source_size") * float(max_copies)
    )
    # If the sources that fill up first are full, the others share the rest at some level per weight.
    # The right number of full sources is the one that gives the highest level.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy()
    levels = weighed.withColumn("level", (share * F.sum("source_size").over(whole) - before) / others)
    target = F.least("most", F.col("weight") * F.max("level").over(whole))
    return levels.select("source", "source_size", target.alias("target"))


def balance(sizes: DataFrame, targets: DataFrame, max_copies: int, tolerance: float = 1e-6) -> DataFrame:
    """Adds the multiplier ``tilt`` of every source to ``targets``.

    ``sizes`` counts the documents ``n`` per ``source`` and ``size``.  A Newton
    step that leaves the interval known to hold the solution is replaced by its
    middle, so every source converges.
    """
    wanted, most = F.log(F.col("target") / F.col("source_size")), F.log(F.lit(float(max_copies)))
    words, size = F.col("n") * F.col("size"), F.col("size")
    typical = sizes.groupBy(F.col("source").alias("of")).agg((F.sum(words * size) / F.sum(words)).alias("typical"))
    full = F.col("target") >= F.col("source_size") * float(max_copies)
    state = targets.where("target > 0").join(typical, F.expr("source <=> of")).select(
        *targets.columns,
        F.least(wanted, F.lit(0.0)).alias("low"),
        F.when(wanted > 0, most).otherwise(0.0).alias("high"),
        F.when(full, most).otherwise(wanted / F.col("typical")).alias("tilt"),
        full.alias("done"),
    )
    state = stored(state, "tilts")
    rate = F.exp(F.col("tilt") * size)
    while not state.where("not done").isEmpty():
        open_ = state.where("not done").select(F.col("source").alias("of"), "tilt")
        sums = sizes.join(open_, F.expr("source <=> of")).groupBy("of").agg(
            F.sum(words * F.least(rate, F.lit(float(max_copies)))).alias("mass"),
            F.sum(F.when(rate < max_copies, words * size * rate).otherwise(0.0)).alias("slope"),
        )
        gap = F.col("mass") - F.col("target")
        step = F.col("tilt") - F.try_divide(gap, "slope")
        state = (
            state.join(sums, F.expr("source <=> of"), "left")
            .withColumn("done", F.col("done") | (F.abs(gap) <= tolerance * F.col("target")) | (F.col("high") - F.col("low") < 1e-15))
            .withColumn("low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("next", F.when((step > F.col("low")) & (step < F.col("high")), step).otherwise((F.col("low") + F.col("high")) / 2))
            .withColumn("tilt", F.when(F.col("done"), F.col("tilt")).otherwise(F.col("next")))
        )
        state = stored(state.select(*targets.columns, "low", "high", "tilt", "done"), "tilts")
    return state.select(*targets.columns, "tilt")


def whole_copies(sizes: DataFrame, tilts: DataFrame, max_copies: int, repairs: int = 4) -> DataFrame:
    """``copies`` that all documents of a source and size get together.

    Rates are summed from the longest documents to the shortest and rounded as
    they add up.  What a source then lacks or has too much is spread over the
    documents short enough to fit in it, which at least halves it if they have
    room, and a single copy is added or taken back where that brings the source
    closest to its target.  Both are repeated ``repairs`` times.
    """
    source = Window.partitionBy("source")
    running = source.orderBy(F.col("size").desc())
    rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))
    due = F.round(F.sum(F.col("n") * rate).over(running))
    cells = sizes.join(tilts.withColumnRenamed("source", "of"), F.expr("source <=> of")).drop("of")
    cells = cells.withColumn("due", due).withColumn("copies", (F.col("due") - F.lag("due", 1, 0.0).over(running)).cast("long"))
    cells = cells.withColumn("copies", F.least("copies", F.col("n") * max_copies))
    missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
    for _ in range(repairs):
        free = F.when(F.col("missing") > 0, F.col("n") * max_copies - F.col("copies")).otherwise(F.col("copies"))
        cells = cells.withColumn("missing", missing).withColumn("free", F.when(F.col("size") <= F.abs("missing"), free).otherwise(0))
        part = F.least(F.lit(1.0), F.try_divide(F.abs("missing"), F.sum(F.col("free") * F.col("size")).over(source)))
        cells = cells.withColumn("part", F.coalesce(part, F.lit(0.0)))
        cells = cells.withColumn("due", F.round(F.sum(F.col("free") * F.col("part")).over(running)))
        change = F.signum("missing") * (F.col("due") - F.lag("due", 1, 0.0).over(running))
        cells = cells.withColumn("copies", F.col("copies") + change.cast("long"))
        room = F.when(F.col("missing") > 0, F.col("copies") < F.col("n") * max_copies).otherwise(F.col("copies") > 0)
        left = F.abs(F.abs("missing") - F.col("size"))
        best = F.min(F.when(room & (left < F.abs("missing")), F.struct(left, "size"))).over(source)
        change = F.when(best["size"] == F.col("size"), F.signum("missing")).otherwise(0).cast("long")
        cells = cells.withColumn("missing", missing).withColumn("copies", F.col("copies") + change)
    return cells.select("source", "size", "n", "copies")


def mix(
    docs: DataFrame,
    share: float = 1.5,
    weights: tuple[float, ...] = (3, 1, 2),
    max_copies: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words the
    source shall give), ``copies`` and ``taken`` (copies times size).  Null and
    empty texts have size 0 and are not taken; a null source is a source of its
    own; repeated rows count each; an empty table gives an empty result.
    """
    sized = stored(
        docs.select(
            F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(text_column).alias("size")
        ),
        "sizes",
    )
    sizes = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    sources = sizes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = stored(source_targets(sources, share, weights, max_copies), "targets")
    sizes = sizes.where("size > 0")
    cells = whole_copies(sizes, balance(sizes, targets, max_copies), max_copies)
    cells = cells.select(F.col("source").alias("of"), F.col("size").alias("length"), "n", "copies")

    # Large groups of equal source and size are dealt out in random parts, each with its share of the copies.
    parts = F.ceil(F.col("n") / DEALT)
    dealt = sized.where("size > 0").join(cells, F.expr("source <=> of and size = length")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), parts)
    )
    part = Window.partitionBy("source", "size", "part")
    extra = F.col("copies") % F.col("n")
    shift = F.floor(F.pmod(F.col("part") * 0.6180339887498949, F.lit(1.0)) * F.col("n"))
    quota = F.floor((extra * F.count("*").over(part) + shift) / F.col("n"))
    rank = F.row_number().over(part.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    copies = F.floor(F.col("copies") / F.col("n")) + (rank <= quota).cast("long")
    taken = dealt.select("doc_id", "source", "size", copies.alias("copies"))
    empty = sized.where("size = 0").select("doc_id", "source", "size", F.lit(0).cast("long").alias("copies"))
    return taken.union(empty).join(targets.withColumnRenamed("source", "of"), F.expr("source <=> of")).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
