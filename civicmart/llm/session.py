"""Small helpers that every corpus operator shares."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words: space and the control characters from tab to carriage return.
WHITE = " \t\n\x0b\x0c\r"


#: Lets a query remove its shuffle files when it ends; without it they stay until the driver collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(frame: DataFrame) -> DataFrame:
    """Write the rows once to the shared checkpoint folder and go on from there, whatever executors are lost.

    The folder is the session's ``spark.checkpoint.dir``; only where none is set, as in tests, is one made. What was
    shuffled to compute the rows is removed from the executors' disks at once.
    """
    conf, context = frame.sparkSession.conf, frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        return frame.select("*").checkpoint()  # a new plan, as a plan keeps the setting that it was made with
    finally:
        conf.set(_CLEANUP, before)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, sized by its owner so that one fits a task's memory."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sent_if_small(frame: DataFrame, rows: int = 50_000) -> DataFrame:
    """The rows as a join side that is sent to all tasks, if there are no more than so many; else as they are.

    A join with a large table then leaves that table where it is. ``frame`` is computed once, for the count too.
    """
    frame = checkpointed(frame)
    return F.broadcast(frame) if frame.count() <= rows else frame


def text_slices(batch: pa.RecordBatch, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts have about so many bytes, or one longer text.

    Arrays made from texts are many times as large, so a task that makes them for a slice at a time needs little memory.
    """
    ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)
