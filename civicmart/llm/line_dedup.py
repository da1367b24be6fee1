"""Remove lines that many documents share, keeping each in one document.

Lines are compared by key: the line without white space at its ends, A-Z in lower case. Only keys of some length
count. Every task sends a key once for each Arrow batch, with the documents that hold it, to the partition that owns
the key. There two Bloom filters take the keys: the first remembers keys seen once, the second keys seen twice. Only
keys in the second go on to the exact count and to the choice of the document that keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.llm.session import WHITE, checkpointed, shuffle_partitions

_STRIP = WHITE.encode()
#: Bloom filter cells for each key, and cells that a key sets: about one key in 400 passes by chance.
CELLS_PER_KEY, CELLS_SET = 12, 4


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """16 bytes that stand for the line's key, or None if the key has fewer than ``min_chars`` code points."""
    key = line.strip(_STRIP).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return sha256(key).digest()[:16]


def _sightings(min_chars: int):
    """Per Arrow batch, one row for each key with the ids of the documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            holders: dict[bytes, list] = {}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                lines = (text.as_buffer().to_pybytes() if text.is_valid else b"").split(b"\n")
                for key in {line_key(line, min_chars) for line in lines} - {None}:
                    holders.setdefault(key, []).append(doc_id)
            yield pa.record_batch(
                [pa.array(list(holders), pa.binary()), pa.array(list(holders.values()), pa.list_(pa.int64()))],
                names=["line_key", "doc_ids"],
            )

    return run


class _Filter:
    """A Bloom filter over 16-byte keys, given as two columns of 64-bit numbers."""

    def __init__(self, keys: int):
        self.cells = np.zeros(max(64, keys * CELLS_PER_KEY), np.bool_)

    def places(self, halves: np.ndarray) -> np.ndarray:
        steps = np.arange(CELLS_SET, dtype=np.uint64)
        return (halves[:, :1] + steps * (halves[:, 1:] | np.uint64(1))) % np.uint64(len(self.cells))


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the keys that one partition owns, the rows of those that two documents may hold."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    once = _Filter(sum(batch.num_rows for batch in held))
    twice = _Filter(sum(batch.num_rows for batch in held))
    places = []
    for batch in held:
        halves = np.frombuffer(b"".join(batch["line_key"].to_pylist()), np.uint64).reshape(-1, 2)
        at = once.places(halves)
        _, first, same, count = np.unique(halves[:, 0], return_index=True, return_inverse=True, return_counts=True)
        documents = batch["doc_ids"].value_lengths().to_numpy(zero_copy_only=False)
        again = once.cells[at].all(axis=1) | (count[same] > 1) | (documents > 1)
        twice.cells[at[again]] = True
        once.cells[at] = True
        places.append(at)
    for batch, at in zip(held, places):
        yield batch.filter(pa.array(twice.cells[at].all(axis=1)))


def _without_lines(min_chars: int, names: list[str]):
    """Rewrite the texts without the lines whose keys the document loses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, lost in zip(batch["text"], batch["_lost"].to_pylist()):
                lines = (text.as_buffer().to_pybytes() if text.is_valid else b"").split(b"\n")
                gone = set(lost or ())
                kept = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
                texts.append(b"\n".join(kept).decode())
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            made = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(before, pa.int64())}
            made["n_dropped"] = pa.array(dropped, pa.int64())
            yield pa.record_batch([made[x] if x in made else batch[x] for x in names], names=names)

    return run


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The documents without lines that at least ``min_docs`` of them hold, except in the largest doc_id holding it.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns pass through, but for ones named ``n_lines`` or
    ``n_dropped``, which this function sets to the lines before and those dropped. A null text counts as one empty
    line and comes back as an empty text. Repeated rows count as documents of their own. Rows without doc_id rank
    below all others; if no holder has a doc_id, all of them keep the line.
    """
    docs = docs.drop("n_lines", "n_dropped", "_lost", "_holder")
    parts = shuffle_partitions(docs.sparkSession)
    sightings = docs.select("doc_id", "text").mapInArrow(_sightings(min_chars), "line_key binary, doc_ids array<long>")
    suspects = sightings.repartition(parts, "line_key").mapInArrow(_repeated, sightings.schema)
    suspects = checkpointed(suspects)
    shared = (
        suspects.groupBy("line_key")
        .agg(F.sum(F.size("doc_ids")).alias("documents"), F.max(F.array_max("doc_ids")).alias("keeper"))
        .where(F.col("documents") >= min_docs)
    )
    lost = (
        suspects.join(shared, "line_key")
        .select("line_key", "keeper", F.explode("doc_ids").alias("_holder"))
        .where(~F.col("_holder").eqNullSafe(F.col("keeper")))
        .groupBy("_holder")
        .agg(F.collect_set("line_key").alias("_lost"))
    )
    fields = [T.StructField("text", T.StringType()) if x.name == "text" else x for x in docs.schema]
    fields += [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    joined = docs.join(lost, F.col("doc_id").eqNullSafe(F.col("_holder")), "left").drop("_holder")
    return joined.mapInArrow(_without_lines(min_chars, [x.name for x in fields]), T.StructType(fields))
