"""Running totals from arriving files: every line counts once across waves, late years and restarts."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from civicmart.streaming.running_totals import LEDGER_SCHEMA, read_totals, stream_ledger_totals


def _line(ano, code, stage, valor):
    return (ano, "sp", code, stage, None, "c", stage, "1.0", "c", valor)


def test_ledger_stream_counts_each_line_once(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    exp, rev = os.path.join(run, "exp"), os.path.join(run, "rev")
    table, ckpt = os.path.join(run, "totals"), os.path.join(run, "ckpt")
    waves = [
        ([_line(2020, "1", "Despesas Pagas", 10.0), _line(2020, "1", "Despesas Pagas", 10.0)],
         [_line(2020, "1", "Receitas Brutas Realizadas", 100.0)]),
        ([_line(2019, "1", "Despesas Empenhadas", 5.0), _line(None, "1", "Despesas Pagas", 99.0)],
         [_line(2020, "1", "Deduções - FUNDEB", 7.0)]),
        ([_line(2020, "1", "DESPESAS PAGAS", 1.5)], []),
    ]
    for i, (e, r) in enumerate(waves):
        spark.createDataFrame(e, LEDGER_SCHEMA).write.parquet(os.path.join(exp, f"w{i}"))
        spark.createDataFrame(r, LEDGER_SCHEMA).write.parquet(os.path.join(rev, f"w{i}"))
        # A new query from the same checkpoint after each wave: a restart.
        stream_ledger_totals(spark, os.path.join(exp, "*"), os.path.join(rev, "*"), table, ckpt).awaitTermination()
    rows = {(r["id_municipio"], r["ano"]): r for r in read_totals(spark, table).collect()}
    assert set(rows) == {("1", 2019), ("1", 2020)}
    assert rows[("1", 2020)]["despesa_paga"] == Decimal("21.50")
    assert rows[("1", 2020)]["receita_bruta"] == Decimal("100.00")
    assert rows[("1", 2020)]["deducoes"] == Decimal("7.00") and rows[("1", 2020)]["deducao_fundeb"] == Decimal("7.00")
    assert rows[("1", 2019)]["despesa_empenhada"] == Decimal("5.00")
