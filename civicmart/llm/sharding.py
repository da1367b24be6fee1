"""Deal a corpus out to shards in random order, with DataFrame operations alone.

A shuffle in two passes: the first scatters the records by seeded hashes into buckets that fit a task's memory, the
second permutes each bucket whole (``shuffle`` is Spark's Fisher-Yates permutation of an array). Buckets follow one
another in a shard, so a record's slot is its bucket's offset and its place there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.llm.session import shuffle_partitions


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard with the highest hash for the key: one more shard takes keys only into itself."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), key).alias("draw"), F.lit(i).alias("i")) for i in range(shards)]
    return F.array_max(F.array(*draws))["i"]


def deal_to_shards(
    records: DataFrame, shards: int, seed: int = 0, row_bytes: Column | None = None, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Every record with its ``shard``, ``bucket``, ``slot`` (0 and up without gaps in a shard) and ``grown_shard``.

    ``records`` has ``doc_id``, which alone decides the shard; ``grown_shard`` is the shard if there were one more.
    Other columns pass through, but for ones with those names. ``row_bytes`` tells a record's size, by default that
    of ``text``. Rows without doc_id go to one shard; repeated rows each get a slot of their own.
    """
    records = records.drop("shard", "bucket", "slot", "grown_shard")
    columns = records.columns
    size = F.octet_length("text") + 64 if row_bytes is None else row_bytes
    total = records.agg(F.sum(size).alias("bytes")).first()["bytes"] or 0
    parts = shuffle_partitions(records.sparkSession)
    buckets = math.ceil(max(total / bucket_bytes, parts) / shards)
    scattered = records.select(
        shard_of(F.col("doc_id"), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), *columns), F.lit(buckets)).cast("int").alias("bucket"),
        F.struct(*columns).alias("record"),
    )
    in_order = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        scattered.groupBy("shard", "bucket")
        .agg(F.count(F.lit(1)).alias("records"))
        .select("shard", "bucket", F.coalesce(F.sum("records").over(in_order), F.lit(0)).alias("offset"))
    )
    permuted = (
        scattered.repartitionByRange(max(parts, shards * buckets), "shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.collect_list("record").alias("records"))
        .select("shard", "bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
    )
    # One small row for each bucket is sent to all tasks, so the records stay in the order of their slots.
    return permuted.join(F.broadcast(offsets), ["shard", "bucket"]).select(
        "record.*",
        "shard",
        "bucket",
        (F.col("offset") + F.col("place")).alias("slot"),
        shard_of(F.col("record.doc_id"), shards + 1, seed).alias("grown_shard"),
    )


def write_shards(dealt: DataFrame, folder: str) -> DataFrame:
    """Write one subfolder for each shard, its files in slot order, and return the records as they are stored.

    ``dealt`` is what ``deal_to_shards`` returns. Its tasks hold whole buckets in order and each writes its own, so a
    bucket that is permuted again, after an executor is lost, still gets every slot once.
    """
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return dealt.sparkSession.read.schema(dealt.schema).parquet(folder)
