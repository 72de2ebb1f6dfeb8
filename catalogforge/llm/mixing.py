"""Mix sources to target token amounts with whole documents.

Entropy balancing finds the document rates closest to 1 that meet every target: the
solution tilts each document by ``exp`` of the multipliers of its groups, and Newton
steps on the convex dual find those multipliers. The steps need only the summed sizes
of each combination of groups (a *cell*), so documents are aggregated once.

Rates become whole copies: every document of a cell gets the rate's whole part, and a
set of documents, drawn by hash until the missing words are reached, gets one more. Later
draws fill what is left with smaller documents. A draw is a rule on hash and size, found
from summed sizes, so no cell has to pass through one task and reruns agree.

NULL is a group like any other. NULL texts have size 0. A target of 0 takes nothing; a
group without words is left out of the balance. Rows that are equal in all columns used
are drawn together. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogforge.sources.staging import staged

SLICES = 1024


def word_count(text: Column | str) -> Column:
    """How many words between white space a text has; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(groups: DataFrame, cap: float) -> DataFrame:
    """Share the summed ``size`` of all groups by ``weight``, at most ``cap`` times each size.

    What a capped group cannot take goes to the others by weight. ``groups`` is the
    mixture's own description, one row per group; ``target`` is added to it.
    """
    most = F.col("size") * F.lit(float(cap))
    order = Window.orderBy(most / F.col("weight"), "weight")
    before, rest, whole = (order.rowsBetween(*x) for x in (
        (Window.unboundedPreceding, -1), (0, Window.unboundedFollowing),
        (Window.unboundedPreceding, Window.unboundedFollowing)))
    # The level at which all groups from this one on share what those before it leave.
    level = (F.sum("size").over(whole) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) \
        / F.sum("weight").over(rest)
    levels = groups.withColumn("_level", F.when(level * F.col("weight") <= most, level))
    share = F.max("_level").over(Window.partitionBy()) * F.col("weight")
    return levels.withColumn("target", F.least(most, F.coalesce(share, most))).drop("_level")


def balance(cells: DataFrame, margins: dict[str, str], tolerance: float = 1e-6,
            max_rounds: int = 50) -> DataFrame:
    """Add ``rate`` to cells so that the words taken meet the target of every margin.

    ``cells`` has a ``size`` and, for each margin, a group column and a column with that
    group's target: ``margins`` maps the one to the other. Margins must ask for equal
    totals. Stops when no target is missed by more than ``tolerance`` of itself.
    """
    targets = [F.col(t) for t in margins.values()]
    wanted = (F.col("size") > 0) & (F.least(*targets, *targets) > 0)
    state = cells.withColumn("_tilt", F.when(wanted, 0.0))

    def taken(group: str) -> Column:
        return F.sum(F.col("size") * F.exp("_tilt")).over(Window.partitionBy(group))

    for _ in range(max_rounds):
        for _ in range(3):
            for group, target in margins.items():
                # The dual's slope over its curvature, cut short where it would overshoot.
                step = (F.col(target) - taken(group)) / taken(group)
                state = state.withColumn("_tilt", F.col("_tilt") + F.least(step, F.lit(3.0)))
        state = staged(state, "balance")
        misses = [F.abs(taken(group) / F.col(target) - 1) for group, target in margins.items()]
        missed = state.where(F.col("_tilt").isNotNull()).select(F.greatest(*misses, *misses).alias("miss"))
        if (missed.agg(F.max("miss")).first()[0] or 0.0) <= tolerance:
            break
    return state.withColumn("rate", F.coalesce(F.exp("_tilt"), F.lit(0.0))).drop("_tilt")


def _drawn(size: str = "size", spot: str = "spot") -> Column:
    """Whether some draw of the cell takes the document."""
    return F.exists("draws", lambda d: (F.col(size) <= d["most"]) & (F.col(spot) <= d["until"]))


def plan_copies(sizes: DataFrame, cells: DataFrame, draws: int = 4) -> DataFrame:
    """Turn the ``rate`` of each cell into a number of copies and rules for one more.

    ``sizes`` has a row per document: ``cell``, ``size`` and ``spot``, a hash from 0 to 1.
    Each draw takes documents in the order of their spots while they fit; the next one
    looks for smaller documents to fill the rest.
    """
    base = F.floor(F.col("rate") + 1e-5)
    plan = staged(cells.select(
        "*", base.alias("copies"), F.greatest(F.lit(0.0), F.col("size") * (F.col("rate") - base)).alias("need"),
        F.expr("CAST(array() AS array<struct<most: double, until: double>>)").alias("draws")), "copies")
    for _ in range(draws):
        fitting = sizes.join(plan.select("cell", "need", "draws"), "cell") \
            .where((F.col("size") > 0) & (F.col("size") <= F.col("need")) & ~_drawn()) \
            .select("cell", "size", "spot", "need", F.floor(F.col("spot") * SLICES).alias("slice"))
        in_order = Window.partitionBy("cell").orderBy("slice")
        slices = fitting.groupBy("cell", "slice", "need") \
            .agg(F.sum("size").alias("words"), F.max("spot").alias("last")) \
            .withColumn("sum", F.sum("words").over(in_order))
        fits = F.col("sum") <= F.col("need")
        # Whole slices fit up to an edge; documents of the edge slice are taken one by one.
        edges = slices.groupBy("cell").agg(
            F.max(F.when(fits, F.col("sum"))).alias("filled"), F.max(F.when(fits, F.col("last"))).alias("until"),
            F.min(F.when(~fits, F.col("slice"))).alias("slice"))
        in_slice = Window.partitionBy("cell").orderBy("spot")
        edge = fitting.join(edges.select("cell", "slice", F.coalesce("filled", F.lit(0)).alias("filled")),
                            ["cell", "slice"]) \
            .withColumn("sum", F.col("filled") + F.sum("size").over(in_slice)) \
            .where(F.col("sum") <= F.col("need")) \
            .groupBy("cell").agg(F.max("sum").alias("edge_filled"), F.max("spot").alias("edge_until"))
        found = edges.join(edge, "cell", "left").select(
            "cell", F.coalesce("edge_filled", "filled", F.lit(0)).alias("filled"),
            F.coalesce("edge_until", "until").alias("until"))
        rule = F.array(F.struct(F.col("need").alias("most"), F.col("until").alias("until")))
        plan = staged(plan.join(found, "cell", "left").select(
            *[c for c in plan.columns if c not in ("need", "draws")],
            (F.col("need") - F.coalesce("filled", F.lit(0))).alias("need"),
            F.when(F.col("until").isNull(), F.col("draws")).otherwise(F.concat("draws", rule)).alias("draws")),
            "copies")
    return plan


def with_sizes(docs: DataFrame, source: str = "source", id_column: str = "doc_id") -> DataFrame:
    """``doc_id, cell, source, size, spot`` of every document, written once and reread."""
    return staged(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source).alias("source"),
        F.xxhash64(F.lit("source"), source, F.col(source).isNull()).alias("cell"),
        word_count("text").alias("size"),
        (F.shiftrightunsigned(F.xxhash64(id_column, "text"), 11) / F.lit(float(1 << 53))).alias("spot")), "sizes")


def mix_sources(sizes: DataFrame, weights: list[float], cap: float) -> DataFrame:
    """Give every document of ``with_sizes`` its ``copies`` in the mix.

    Sources, in code point order with NULL last, get the weights in turn, over and over,
    and share the corpus total by them; a source is repeated ``cap`` times at most.
    ``source_size`` and ``target`` of its source are added too.
    """
    groups = sizes.groupBy("cell", "source").agg(F.sum("size").alias("size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    groups = groups.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    plan = plan_copies(sizes, balance(capped_targets(groups, cap), {"cell": "target"}))
    of_source = plan.select("cell", F.col("size").alias("source_size"), "target",
                            F.col("copies").alias("_base"), "draws")
    return sizes.join(of_source, "cell").withColumn(
        "copies", F.col("_base") + F.when(_drawn(), 1).otherwise(0)).drop("_base", "draws")


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents themselves, each as often as ``copies`` says; none for 0."""
    copies = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    return docs.join(copies, F.col(id_column).eqNullSafe(F.col("_id"))) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))) \
        .select(*docs.columns)
