"""Stored intermediate results."""

from __future__ import annotations

import time

from civicmart.llm.session import checkpointed


def test_a_checkpoint_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return set(disk.getAllFiles().mkString("\n").split("\n")) if disk.getAllFiles().nonEmpty() else set()

    before = {x for x in shuffled() if "/shuffle_" in x}
    rows = checkpointed(spark.range(1000).repartition(3, "id"))
    until = time.time() + 10
    while (left := {x for x in shuffled() if "/shuffle_" in x} - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert sorted(r.id for r in rows.collect()) == list(range(1000))
