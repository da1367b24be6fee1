"""Stored tables: other sources, restarts, second builds and second segmentations."""

import pytest

from civicmart import jobs
from conftest import data_dir


def manifest(spark, folder):
    return {r.table_name: (r.rows_stored, r.status) for r in jobs.ingest_raw_sources(spark, folder).collect()}


def test_each_source_has_its_own_copy(spark):
    small, large = data_dir("sf0.001"), data_dir("sf0.01")
    first, other, again = manifest(spark, small), manifest(spark, large), manifest(spark, small)
    for folder, found in ((small, first), (large, other)):
        assert found["municipio"][0] == spark.read.parquet(f"{folder}/municipio.parquet").count()
    assert all(status == "reused" for _, status in again.values())
    assert {k: v[0] for k, v in again.items()} == {k: v[0] for k, v in first.items()}


def test_second_segmentation_keeps_the_first(spark):
    first = jobs.segment_municipalities(spark, data_dir("sf0.001"), n_init=1)
    rows = first.count()
    assert jobs.segment_municipalities(spark, data_dir("sf0.001"), n_init=1).count() == rows == first.count()


def test_build_twice_and_open(spark):
    folder = data_dir("sf0.001")
    first = jobs.build_warehouse(spark, folder, n_init=1)
    counts = {r.table_name: r.row_count for r in first.collect()}
    assert {r.table_name: r.row_count for r in jobs.build_warehouse(spark, folder, n_init=1).collect()} == counts
    assert {r.table_name: r.row_count for r in first.collect()} == counts
    opened = jobs.open_stored(spark, folder)
    assert opened.mart_dependencia_fiscal.count() == counts["mart_dependencia_fiscal"]
    assert "build" not in opened.mart_dependencia_fiscal.columns
