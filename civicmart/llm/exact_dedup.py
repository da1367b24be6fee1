"""Find documents whose texts are equal, by sorting the corpus by content.

Sampled splitters range-partition the normalised texts, by their first bytes, digest and doc_id, so that even one
text that fills a large part of the corpus spreads over many partitions. Sorted, equal texts are neighbours, and
each text is compared in full with the one before it. Only a partition's first and last group can go on in another
partition: these few are put together at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.session import checkpointed

_GROUPED = (
    "doc_id long, keep_id long, group_size long, first boolean, text_sha256 string, part int, may_go_on boolean"
)


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    # A single space stays as it is, so only other runs are worth replacing.
    runs = F.lit("\\x20[\\x20\\x09-\\x0D]+|[\\x09-\\x0D][\\x20\\x09-\\x0D]*")
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, F.lit(" "))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal texts within one sorted partition."""
    part = TaskContext.get().partitionId()
    names = [x.split(" ")[0] for x in _GROUPED.split(", ")]

    def rows(ids: list, digest: str, at_edge: bool) -> pa.RecordBatch:
        n = len(ids)
        columns = [
            pa.array(ids, pa.int64()),
            pa.array([ids[0]] * n, pa.int64()),
            pa.array([n] * n, pa.int64()),
            pa.array([True] + [False] * (n - 1)),
            pa.array([digest] * n),
            pa.array([part] * n, pa.int32()),
            pa.array([at_edge] * n),
        ]
        return pa.record_batch(columns, names=names)

    text, digest, ids, groups, done = None, None, [], 0, []
    for batch in batches:
        columns = (batch[x].to_pylist() for x in ("text", "text_sha256", "doc_id"))
        for next_text, next_digest, doc_id in zip(*columns):
            if next_text != text and ids:
                done.append(rows(ids, digest, groups == 0))
                groups, ids = groups + 1, []
                if len(done) == 5000:
                    yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                    done = []
            text, digest = next_text, next_digest
            ids.append(doc_id)
    if ids:
        done.append(rows(ids, digest, True))
        yield from pa.Table.from_batches(done).combine_chunks().to_batches()


def equal_texts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are identical once each run of white space is one space; null counts as empty. The row
    with the smallest doc_id of each group stays (``kept``), and ``keep_id`` names it to all. Rows without doc_id
    come last. Of repeated rows with the same doc_id one stays. Columns other than ``doc_id`` and ``text`` are not
    read. The digest is of the normalised text.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    keyed = texts.select("*", F.sha2("text", 256).alias("text_sha256"))
    order = [F.substring(F.col("text").cast("binary"), 1, 32), F.col("text_sha256"), F.asc_nulls_last("doc_id")]
    sorted_texts = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    grouped = checkpointed(sorted_texts.mapInArrow(_neighbours, _GROUPED))
    # At most two groups of each partition, so small enough to send to all.
    across = (
        grouped.where("may_go_on")
        .groupBy(F.col("text_sha256").alias("_digest"))
        .agg(F.min_by("keep_id", "part").alias("_keep"), F.count("*").alias("_size"), F.min("part").alias("_part"))
    )
    at_edge = F.col("may_go_on") & (F.col("text_sha256") == F.col("_digest"))
    inside = F.col("_digest").isNull()
    return grouped.join(F.broadcast(across), at_edge, "left").select(
        "doc_id",
        F.when(inside, F.col("keep_id")).otherwise(F.col("_keep")).alias("keep_id"),
        F.when(inside, F.col("group_size")).otherwise(F.col("_size")).alias("group_size"),
        (F.col("first") & (inside | (F.col("part") == F.col("_part")))).alias("kept"),
        "text_sha256",
    )


def first_of_equal_texts(docs: DataFrame) -> DataFrame:
    """The documents without those that repeat an earlier one's text; all columns stay."""
    kept = equal_texts(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    digest = F.sha2(normalised(F.col("text")), 256)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha") == F.col("_digest"))
    joined = docs.withColumn("_sha", digest).join(kept, same, "left_semi")
    return joined.dropDuplicates(["doc_id", "_sha"]).drop("_sha")
