"""Mix the documents of several sources to target weights.

Sizes are counted in words. Each source has a weight; together the sources
share a word budget that is a multiple of all their words. A source stops at
a multiple of its own size, and what it cannot give is shared again among
the others by weight, until no source is above its limit.

A source whose target exceeds its size is taken whole as often as it fits
(complete epochs). The rest of its target is filled by Efraimidis-Spirakis
sampling: every document draws a uniform number u from a hash of its id, the
documents are ordered by ``-ln(u) / quality weight``, and the first ones are
taken until their words reach the budget. The last one is taken if more than
half of it still fits.

The running sum never needs one task per source. On a logarithmic scale, such
keys spread equally wide for every quality weight, so ranges of that scale hold
at most one document in 2,000 of a source. Sums per range show in which range
the budget ends, and only that range is summed document by document.
The result is one cut-off per source, which each document compares itself
with: no text is shuffled.

Defined results: null or blank texts have size 0 and none of their words are
taken. A null source is a source of its own and comes last. Rows that agree
in id, size and text length share one draw and one decision, which also settles
ties. Very long texts count with all their words. An empty table gives an empty
result. Other columns are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowdeck.llm.text import set_aside, words
from flowdeck.sinks.tables import stage
from flowdeck.sources.tables import read_table

BINS = 1024  # ranges for each factor of e between keys
WEIGHTS = (5.0, 2.0, 1.0)


def prose_weight() -> Column:
    """A weight of 1 for texts whose words have natural lengths, down to 0.1 for others."""
    letters = F.length(F.coalesce("text", F.lit(""))) / F.greatest(F.col("_size"), F.lit(1))
    return F.greatest(F.lit(0.1), F.least(F.lit(1.0), letters / 4, 9 / F.greatest(letters, F.lit(1))))


def with_draws(docs: DataFrame, quality: Column | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with ``_size`` in words, and ``_key`` and ``_tie``, which order the documents of a source."""
    sized = docs.withColumn("_size", F.size(words("text")).cast("long"))
    drawn = sized.withColumn("_tie", F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("_size"), F.length("text")))
    uniform = (F.shiftrightunsigned("_tie", 11).cast("double") + 0.5) / float(2 ** 53)
    return drawn.withColumn("_key", F.greatest(-F.ln(uniform), F.lit(1e-18)) / (quality if quality is not None else prose_weight()))


def range_of(key: Column | str) -> Column:
    """The range of an exponential key."""
    return F.floor(F.ln(key) * BINS).cast("int")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` for ``source, source_size`` rows.

    Sources take ``weights`` in turn, in code point order. The targets add up
    to ``share`` times all words and none is above ``most`` times its source.
    One row per source: the windows here run over sources, not documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sources.withColumn("_w", F.get(turns, (F.row_number().over(by_name) - 1) % len(weights)))
    # Sources reach their limit in the order of limit to weight. The words per
    # unit of weight that are left for the others rise as long as sources are
    # rightly held at their limit, and fall after that: the top is the answer.
    limited = weighted.withColumn("_limit", F.col("source_size") * F.lit(most)).withColumn(
        "_ratio", F.col("_limit") / F.col("_w"))
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * share
    level = (budget - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_w").over(after)
    levels = limited.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
    return levels.select("source", "source_size", F.least(F.col("_limit"), F.col("_level") * F.col("_w")).alias("target"))


def cut_offs(drawn: DataFrame, **mixing) -> DataFrame:
    """One row per source: its target, complete epochs, and where its fractional selection ends.

    ``drawn`` has ``source, _size, _key, _tie`` and is read several times.
    """
    targets = stage(source_targets(drawn.groupBy("source").agg(F.sum("_size").alias("source_size")), **mixing)
                    .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                .otherwise(0).cast("int"))
                    .withColumn("_budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mix_targets")
    binned = drawn.withColumn("_bin", range_of("_key"))
    sums = binned.groupBy("source", "_bin").agg(F.sum("_size").alias("_words"))
    through = F.sum("_words").over(Window.partitionBy("source").orderBy("_bin"))
    last = (_with_source(sums.withColumn("_through", through), targets.select("source", "_budget"))
            .where("_through > _budget").groupBy("source")
            .agg(F.min(F.struct("_bin", (F.col("_through") - F.col("_words")).alias("_before"))).alias("_last"))
            .select("source", "_last._bin", "_last._before"))
    edges = stage(_with_source(targets, last, "left").withColumnRenamed("_bin", "edge"), "mix_edges")
    inside = _with_source(binned, edges.select("source", "edge", "_before", "_budget")).where("_bin = edge")
    running = F.sum("_size").over(Window.partitionBy("source").orderBy("_key", "_tie"))
    final = (inside.withColumn("_ahead", F.col("_before") + running - F.col("_size"))
             .where(F.col("_ahead") + F.col("_size") / 2 <= F.col("_budget"))
             .groupBy("source").agg(F.max(F.struct("_key", "_tie")).alias("final")))
    return stage(_with_source(edges, final, "left").select(
        "source", "source_size", "target", "epochs", "edge", "final"), "mix_cut_offs")


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    named = right.withColumnRenamed("source", "_source")
    return left.join(named, left["source"].eqNullSafe(named["_source"]), how).drop("_source")


def with_copies(drawn: DataFrame, ends: DataFrame) -> DataFrame:
    """``drawn`` with ``copies``, how often the mix takes each document, and its source's figures."""
    bin_ = range_of("_key")
    chosen = (F.col("edge").isNull() & (F.col("target") > F.col("epochs") * F.col("source_size"))) \
        | (bin_ < F.col("edge")) | ((bin_ == F.col("edge")) & (F.struct("_key", "_tie") <= F.col("final")))
    return (_with_source(drawn, ends)
            .withColumn("copies", F.col("epochs") + F.coalesce(chosen, F.lit(False)).cast("int"))
            .drop("epochs", "edge", "final"))


def mix_sources(docs: DataFrame, quality: Column | None = None, seed: int = 17, **mixing) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it.

    ``quality`` is a positive weight per document, from ``text``, ``source`` or
    ``doc_id``; a document of twice the weight tends to come earlier. ``mixing`` goes to ``source_targets``.
    """
    docs, own = set_aside(docs, "doc_id", "source", "text")
    drawn = with_draws(docs, quality, seed)
    ends = cut_offs(stage(drawn.select("source", "_size", "_key", "_tie"), "mix_draws"), **mixing)
    return (with_copies(drawn, ends).where("copies > 0")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(own))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document of ``documents`` the mix takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    drawn = stage(with_draws(docs).drop("text"), "mix_draws")
    return with_copies(drawn, cut_offs(drawn)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target",
        (F.col("_size") * F.col("copies")).alias("taken"), "source")
