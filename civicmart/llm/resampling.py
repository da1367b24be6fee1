"""Draw the documents that a target distribution would rather have than the corpus has.

Words and runs of words are hashed into buckets. How much more often a bucket occurs in the target texts than in the
corpus is its gain, and a document weighs the mean gain of its runs. Drawing without replacement by weight comes down
to keeping the highest scores, a score being the weight plus a random number from the Gumbel distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.llm.interning import WordRuns
from civicmart.llm.session import checkpointed

#: Weights and scores are in thousandths.
SCALE = 1000
#: Texts that are interned at a time.
TEXTS = 2_000


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(i, TEXTS) for i in range(0, batch.num_rows, TEXTS))


def _slots(strings, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each string's slot, and each slot's bucket and number of strings."""
    slot, taken_by = strings.interned()
    taken = np.flatnonzero(taken_by >= 0)
    bucket, count = np.zeros(len(taken_by), np.int64), np.bincount(slot, minlength=len(taken_by))
    bucket[taken] = strings.crc32(taken_by[taken]) % buckets
    return slot, bucket, count


def _bucket_counts(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in _slices(batches):
            words = WordRuns(batch["text"])
            for n in range(1, longest + 1):
                for strings, _ in words.runs(n):
                    _, bucket, count = _slots(strings, buckets)
                    np.add.at(total, bucket, count)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of 1 to ``longest`` words of all texts fall into each bucket."""
    parts = texts.select("text").mapInArrow(_bucket_counts(longest, buckets), "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most ``buckets`` rows
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket the logarithm of its share in the target over that in the corpus, in whole thousandths."""
    all_corpus, all_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([
        math.floor(SCALE * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ])


def _weighed(longest: int, gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words = WordRuns(batch["text"])
            total, features = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for n in range(1, longest + 1):
                for strings, text in words.runs(n):
                    slot, bucket, _ = _slots(strings, len(gains))
                    np.add.at(total, text, gains[bucket][slot])
                    features += np.bincount(text, minlength=batch.num_rows)
            weight = total // np.maximum(features, 1)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(np.diff(words.bounds)), pa.array(features), pa.array(weight)],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    return run


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """One row per document: ``doc_id, n_features, weight, score, rank``; drawn documents have a ``rank``, from 1 on.

    ``percent`` of 100 documents with at least ``least_words`` words are drawn, rounded down: those with the highest
    scores, of equal ones those with the smaller doc_id. ``target`` has the texts whose distribution is wanted.
    Features are all runs of 1 to ``longest`` words; words are letters, digits and characters beyond ASCII, A-Z in
    lower case. A null text or one without words has no features and weight 0. The same seed and rows draw the same
    documents. Repeated rows are weighed and ranked each. Only ``doc_id`` and ``text`` are read.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long"
    weighed = docs.select("doc_id", "text").mapInArrow(_weighed(longest, gains), kinds)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / F.lit(float(1 << 32))
    score = F.col("weight") + F.floor(-SCALE * F.log(-F.log(uniform)))
    scored = checkpointed(weighed.withColumn("score", score))

    # Scores are whole numbers in a narrow range, so the table of all scores stays small however many documents there
    # are, and no score is that of more than a few in ten thousand.
    drawable = F.col("n_words") >= least_words
    scores = scored.where(drawable).groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    everything = Window.partitionBy()
    above = everything.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = scores.select(
        F.col("score").alias("_score"),
        F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"),
        F.floor(F.sum("_n").over(everything) * percent / 100).alias("_drawn"),
    ).where("_above < _drawn")
    placed = scored.join(F.broadcast(places), drawable & (F.col("score") == F.col("_score")), "left")
    within = Window.partitionBy("score").orderBy("doc_id")
    ranked = placed.where("_score is not null").withColumn("rank", F.col("_above") + F.row_number().over(within))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= F.col("_drawn"), F.col("rank")))
    others = placed.where("_score is null").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")
