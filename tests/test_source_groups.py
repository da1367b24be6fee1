"""Sources chosen by group or name: absent members are reported, vital records are counted by year."""

import pytest

from civicmart import jobs
from conftest import data_dir


def test_group_goes_on_after_absent_members(spark):
    folder = data_dir("sf0.001")
    found = {r.table_name: (r.rows_stored, r.status) for r in jobs.ingest_source_group(spark, folder).collect()}
    assert len(found) == 16 and found["partidos"] == found["pib_municipio"] == (None, "failed")
    assert found["populacao"] == (spark.read.parquet(f"{folder}/populacao.parquet").count(), "stored")
    assert found["mortalidade_municipio"] == (jobs.mortality_counts(spark, folder).count(), "stored")
    assert found["nascimentos_municipio"] == (jobs.birth_counts(spark, folder).count(), "stored")


def test_one_member_by_name(spark):
    found = jobs.ingest_source_group(spark, data_dir("sf0.001"), group="default", source="idhm").collect()
    assert [(r.table_name, r.status) for r in found] == [("idhm", "stored")]
    for choice in ({"group": "other"}, {"group": "default", "source": "candidatos"}):
        with pytest.raises(ValueError, match="is not one of"):
            jobs.ingest_source_group(spark, data_dir("sf0.001"), **choice)
