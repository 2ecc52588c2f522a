"""Mix sources to target weights by Pareto order sampling.

Every source gets a share of the mix by weight, but no document more than a
few copies.  A document's expected copies split into whole copies, which are
certain, and a remainder, which is its chance of one copy more.  Documents
are ranked by random odds divided by the odds of that chance, and each source
takes them in this order until its share of words is full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.llm.texts import documents, keep_columns, word_count
from shopkeep.session import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SLICES = 4096
BROADCAST_SOURCES = 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                   share: float = 1.0) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    Sources in order of their names, null last, weigh ``weights`` in turn and
    divide ``share`` of all sizes.  A target stops at ``max_copies`` times its
    source; what is left over goes to the others by weight.  The common level
    of size per weight at which all is given away is the largest one found
    when sources are filled up in order of their room per weight.
    """
    everything = Window.partitionBy()
    named = everything.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    ranked = sizes.select("source", "source_size", turn.alias("turn")).withColumns({
        "weight": F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn")),
        "room": F.lit(float(max_copies)) * F.col("source_size")})
    filling = everything.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
             / F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("room", F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, size: str, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                share: float = 1.0, appeal: str | None = None, seed: int = 17,
                doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with the ``copies`` of each document that the mix takes.

    ``size`` names a non-negative integer column, such as a word count; a null
    size counts as 0.  ``appeal`` may name a column of non-negative relative
    preferences within a source (null: 0); without it all documents of a
    source have the same chance.  ``source_size`` and ``target`` are those of
    the document's source; input columns with these three names are replaced.
    A null source is a source of its own.

    The size taken from a source ends within half a document of its target,
    unless ``appeal`` leaves too few documents that may still be copied.  The
    random numbers are hashes of ``seed``, id and size: reruns agree, and rows
    equal in id and size share their fate.

    A source may hold any part of the rows: its documents are summed in slices
    of the order, and only the slice in which the target is reached is sorted.
    """
    added = ["copies", "source_size", "target"]
    kept = keep_columns(docs, added)
    size_of = F.coalesce(F.col(size).cast("long"), F.lit(0))
    liking = F.lit(1.0) if appeal is None else F.coalesce(F.col(appeal).cast("double"), F.lit(0.0))
    values = {"__source": F.col(source), "__size": size_of, "__liking": liking,
              "__draw": F.xxhash64(F.lit(seed), F.col(doc_id), size_of)}
    small = docs.select(*[value.alias(name) for name, value in values.items()])

    sums = small.groupBy("__source").agg(F.sum("__size").alias("source_size"),
                                         F.sum(F.col("__size") * F.col("__liking")).alias("liked"))
    plan = source_targets(sums.select(F.col("__source").alias("source"), "source_size"), weights, max_copies, share)
    plan = cut_lineage(plan.join(sums.select("__source", "liked"), F.col("source").eqNullSafe(F.col("__source")))
                       .select(F.col("source").alias("__of"), "source_size", "target",
                               F.when(F.col("liked") > 0, F.col("target") / F.col("liked")).otherwise(0.0).alias("__rate")))
    small_plan = plan.count() <= BROADCAST_SOURCES

    def ranked(rows: DataFrame, by_source: DataFrame) -> DataFrame:
        """Add whole copies and the place in the source's order, from 0 to 1."""
        rows = rows.join(F.broadcast(by_source) if small_plan else by_source, F.col("__source").eqNullSafe(F.col("__of")))
        expected = F.least(F.lit(float(max_copies)), F.col("__rate") * F.col("__liking"))
        uniform = (F.shiftrightunsigned("__draw", 11) + 0.5) / float(1 << 53)
        rows = rows.withColumns({"__whole": F.floor(expected), "__chance": expected - F.floor(expected), "__u": uniform})
        late, soon = F.col("__u") * (1 - F.col("__chance")), F.col("__chance") * (1 - F.col("__u"))
        place = F.when(F.col("__whole") < max_copies, late / (late + soon))
        return rows.withColumn("__place", place).withColumn("__slice", F.floor(F.col("__place") * SLICES))

    order = ranked(small, plan)
    slices = order.groupBy("__of", "__slice").agg(
        F.sum("__size").alias("held"), F.sum(F.col("__size") * F.col("__whole")).alias("whole"), F.first("target").alias("target"))
    of_source = Window.partitionBy("__of")
    before = of_source.orderBy(F.col("__slice").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    open_slice = (slices.withColumns({"open": F.col("target") - F.sum("whole").over(of_source),
                                      "before": F.coalesce(F.sum("held").over(before), F.lit(0))})
                  .where("__slice is not null and before < open")
                  .groupBy("__of").agg(F.max_by(F.struct("__slice", "open", "before"), "__slice").alias("at"))
                  .select(F.col("__of").alias("__in"), F.col("at.__slice").alias("__last"), (F.col("at.open") - F.col("at.before")).alias("__left")))
    last = order.join(F.broadcast(open_slice) if small_plan else open_slice,
                      F.col("__of").eqNullSafe(F.col("__in")) & (F.col("__slice") == F.col("__last")))
    filled = F.sum("__size").over(Window.partitionBy("__of").orderBy("__place", "__draw").rowsBetween(Window.unboundedPreceding, 0))
    ends = (last.withColumn("filled", filled).where(F.col("filled") - F.col("__size") / 2 <= F.col("__left"))
            .groupBy("__of").agg(F.max(F.struct("__place", "__draw")).alias("end")))
    ends = (open_slice.join(ends, F.col("__in").eqNullSafe(F.col("__of")), "left")
            .select("__in", "__last", F.col("end.__place").alias("__end"), F.col("end.__draw").alias("__end_draw")))
    plan = cut_lineage(plan.join(ends, F.col("__of").eqNullSafe(F.col("__in")), "left").drop("__in"))

    extra = ((F.col("__slice") < F.col("__last"))
             | (F.struct("__place", "__draw") <= F.struct(F.col("__end").alias("__place"), F.col("__end_draw").alias("__draw"))))
    decided = ranked(docs.select(*[F.col(f"`{c}`") for c in kept], *[v.alias(n) for n, v in values.items()]), plan)
    copies = F.col("__whole") + F.when(F.coalesce(extra, F.lit(False)) & (F.col("__size") > 0), 1).otherwise(0)
    return decided.select(*[F.col(f"`{c}`") for c in kept], copies.cast("int").alias("copies"), "source_size", "target")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    sizes = cut_lineage(documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return (mix_sources(sizes, "size")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"))
