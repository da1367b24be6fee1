"""Studies on small hand-built models with known answers; all names and figures are made up for the tests."""

from __future__ import annotations

from decimal import Decimal
from types import SimpleNamespace

import numpy as np
from civicmart.plans import studies
from civicmart.plans.analytics import CORRELATION_PAIRS, RANKABLE_INDICATORS


def places(spark, rows):
    """Municipalities of (code, region, size class, index); all indicators but population hold the index."""
    types = ", ".join(f"{c} {'long' if c == 'populacao' else 'decimal(5,4)'}" for c in RANKABLE_INDICATORS)
    full = [(code, code, "SP", region, size, *[None if v is None else Decimal(v)] * 8, 7) for code, region, size, v in rows]
    return spark.createDataFrame(
        full, "id_municipio_ibge string, nome_municipio string, sigla_uf string, regiao string, porte_municipio string, "
        + types)


def test_histogram_bins_are_shared_and_exact(spark):
    rows = [("1", "N", "a", "0.1"), ("2", "N", "a", "0.3"), ("3", "S", "a", "0.6"), ("4", "S", "a", None)]
    w = SimpleNamespace(dim_municipio=places(spark, rows))
    found = studies.regional_indicator_histograms(w, bins=5).collect()
    by = {(r.indicador, r.regiao, r.bin): r for r in found}
    assert len(found) == len(by) == 8 * 2 * 5 + 2
    # The width is 0.1, so 0.3 is on an edge and belongs to the upper bin; the maximum is in the last.
    held = {k[1:]: r.frequencia for k, r in by.items() if k[0] == "gini_2010" and r.frequencia}
    assert held == {("N", 1): 1, ("N", 3): 1, ("S", 5): 1}
    assert by["gini_2010", "N", 5].limite_superior == by["gini_2010", "S", 5].limite_superior == 0.6
    assert [by["populacao", x, 1].frequencia for x in "NS"] == [2, 2]


def test_trend_lines_per_size_class(spark):
    rows = [("1", "N", "a", "0.1"), ("2", "N", "a", "0.3"), ("3", "S", "b", "0.6"), ("4", "S", "b", None)]
    found = studies.trend_lines_by_size_class(SimpleNamespace(dim_municipio=places(spark, rows))).collect()
    by = {(r.x_indicator, r.y_indicator, r.porte_municipio): r for r in found}
    assert len(by) == 2 * len(CORRELATION_PAIRS)
    line, point = by[*CORRELATION_PAIRS[0], "a"], by[*CORRELATION_PAIRS[0], "b"]
    assert np.allclose([line.n, line.slope, line.intercept, line.r2], [2, 1, 0, 1])
    assert (point.n, point.slope, point.intercept, point.r2) == (1, None, None, None)


def test_quintiles_number_ties_by_code(spark):
    rows = [(str(i), "N", "a", v) for i, v in enumerate(["0.5", "0.5", "0.5", "0.2", None, "0.9", "0.5", "0.5"])]
    found = studies.development_quintiles(SimpleNamespace(dim_municipio=places(spark, rows))).collect()
    order = ["3", "0", "1", "2", "6", "7", "5"]
    assert {r.id_municipio: r.quintil for r in found} == {x: 5 * i // 7 + 1 for i, x in enumerate(order)}
