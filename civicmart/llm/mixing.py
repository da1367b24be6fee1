"""Mix the sources of a corpus to target weights, by sizes in words, with DataFrame operations alone.

Every document gets an exponential key divided by its quality weight (Efraimidis-Spirakis sampling). A source whose
target exceeds its size first gives complete epochs; what is then left of the target is filled with the documents of
the smallest keys. The running sum over a source is taken in slices of the key range, so that no source has to fit
one task: partial sums find the slice where the budget ends, and only that slice is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.llm.session import sent_if_small

#: Slices of the key range for each source; a source of a billion documents has about a million in each.
SLICES = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column, words: Column) -> Column:
    """Between 0.25 and 1: prose has about six characters a word with its space; far from that counts less."""
    length = F.length(text) / F.greatest(words, F.lit(1))
    return F.greatest(F.lit(0.25), F.lit(1.0) - F.abs(F.log(F.greatest(length, F.lit(0.1)) / 6)) / 2)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], cap: float) -> DataFrame:
    """Targets of the sources in ``sizes`` (``_source``, ``source_size``), which has one row for each.

    Weights repeat along the sources in code point order, null last. All targets together equal all sizes. None
    exceeds ``cap`` times its source's size: with sources ordered by the share at which they reach it, running sums
    tell which are full, and the others share the rest by weight.
    """
    order = Window.orderBy(F.col("_source").isNull(), "_source")
    ranked = sizes.withColumn("_rank", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    full_at = Window.orderBy("_full_at", "_rank")
    before = full_at.rowsBetween(Window.unboundedPreceding, -1)
    after = full_at.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0))) / F.sum(
        "_weight"
    ).over(after)
    return (
        ranked.withColumn("_weight", weight.cast("double"))
        .withColumn("_most", F.col("source_size") * F.lit(float(cap)))
        .withColumn("_full_at", F.col("_most") / F.col("_weight"))
        .withColumn("_level", level)
        # Level with all sources before full: it rises up to the first that is not, then falls.
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least("_most", F.col("_level") * F.col("_weight")))
        .select("_source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    cap: float = 3,
    seed: int = 17,
    quality: Column | None = None,
) -> DataFrame:
    """Every document with how often the mix takes it whole (``copies``) and how many words that gives (``taken``).

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns pass through, but for ones that this function
    adds: ``size`` in words, ``source_size`` and ``target`` of its source, ``copies``, ``taken``. ``quality`` is a
    positive column of sampling weights of at most 1, by default ``quality_weight``. The document in which a budget
    ends is taken if that brings the source nearer its target, so a source misses it by half a document at most. A
    null text has no words. A source without words has target 0. Ties in the key go by doc_id; repeated rows with
    the same doc_id are taken together. The same rows and seed give the same mix.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    sized = docs.withColumn("size", word_count(F.col("text")))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weight = quality_weight(F.col("text"), F.col("size")) if quality is None else quality
    keyed = sized.withColumn("_key", -F.log(uniform) / F.coalesce(weight, F.lit(0.25)))
    # Equal shares of a plain exponential: near enough to equal slices, as weights differ little.
    slice_of = F.floor((1 - F.exp(-F.col("_key") * 0.8)) * SLICES).cast("int")
    keyed = keyed.withColumn("_slice", slice_of)
    slim = keyed.select(F.col("source").alias("_source"), "_slice", "_key", F.col("doc_id").alias("_id"), "size")

    slices = slim.groupBy("_source", "_slice").agg(F.sum("size").alias("_words"))
    targets = source_targets(slices.groupBy("_source").agg(F.sum("_words").alias("source_size")), weights, cap)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = targets.withColumn("_epochs", epochs.cast("long")).withColumn(
        "_rest", F.greatest(F.lit(0.0), F.col("target") - F.col("_epochs") * F.col("source_size"))
    )
    along = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    last_slice = (
        slices.withColumn("_before", F.coalesce(F.sum("_words").over(along), F.lit(0)))
        .join(_named(targets, "_of"), F.col("_source").eqNullSafe(F.col("_of")))
        .where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_words")))
        .select("_of", F.col("_slice").alias("_end"), "_before", "_rest")
    )
    within = Window.partitionBy("_source").orderBy("_key", "_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        slim.join(last_slice, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_end")))
        .groupBy("_source", "_slice", "_key", "_id", "_before", "_rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("_sum", F.col("_before") + F.sum("size").over(within))
        .where(F.col("_sum") - F.col("size") / 2 <= F.col("_rest"))
        .groupBy("_source")
        .agg(F.max(F.struct("_key", "_id")).alias("_last"))
    )
    # A source whose first document in the last slice is already too much ends with the slice before.
    plan = (
        _named(targets, "_of")
        .join(last_slice.select(F.col("_of").alias("_in"), "_end"), F.col("_of").eqNullSafe(F.col("_in")), "left")
        .join(_named(ends, "_at"), F.col("_of").eqNullSafe(F.col("_at")), "left")
        .select("_of", "source_size", "target", "_epochs", "_end", "_last")
    )
    plan = sent_if_small(plan)  # a row for each source: texts stay where they are, however large a source is
    chosen = (F.col("_slice") < F.col("_end")) | (
        (F.col("_slice") == F.col("_end"))
        & F.coalesce(F.struct("_key", F.col("doc_id").alias("_id")) <= F.col("_last"), F.lit(False))
    )
    return (
        keyed.join(plan, F.col("source").eqNullSafe(F.col("_of")), "left")
        .withColumn("copies", F.col("_epochs") + F.coalesce(chosen, F.lit(False)).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("_key", "_slice", "_of", "_epochs", "_end", "_last")
    )


def _named(frame: DataFrame, name: str) -> DataFrame:
    return frame.withColumnRenamed("_source", name)


def repeated_by_mix(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: every document as many times as the mix takes it."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("_copy")
