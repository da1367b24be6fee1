"""Statistics and clustering operators against brute-force answers on rows the tests build."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from civicmart.operators import clustering, stats


def test_impute_and_standardize(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", None), ("d", float("inf"))], "id_municipio_ibge string, f double")
    imp = clustering.impute_median(df, ["f"])
    assert sorted(r["f"] for r in imp.collect()) == [1.0, 2.0, 2.0, 3.0]
    z = {r["id_municipio_ibge"]: r["f"] for r in clustering.standardize(imp, ["f"]).collect()}
    assert math.isclose(z["a"], -math.sqrt(2)) and math.isclose(z["b"], math.sqrt(2)) and z["c"] == 0.0
    const = spark.createDataFrame([("a", 5.0), ("b", 5.0)], "id_municipio_ibge string, f double")
    assert [r["f"] for r in clustering.standardize(const, ["f"]).collect()] == [0.0, 0.0]


def brute_silhouette(x, labels):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(n):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == k].mean() for k in set(labels) if k != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_is_exact(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(c, 0.5, size=(15, 6)) for c in (0.0, 3.0, 6.0)])
    x = np.vstack([x, np.full((1, 6), 20.0)])  # a point alone in its own cluster
    labels = np.array([0] * 15 + [1] * 15 + [2] * 15 + [3])
    rows = [(f"m{i}", int(labels[i]), *map(float, x[i])) for i in range(len(x))]
    df = spark.createDataFrame(rows, ["id_municipio_ibge", "cluster_id", *clustering.FEATURES])
    for block_rows in (1024, 7):
        r = clustering.silhouette(df, block_rows=block_rows).first()
        assert r["n"] == len(x) and r["num_clusters"] == 4
        assert math.isclose(r["silhueta"], brute_silhouette(x, labels), rel_tol=1e-9)


def test_clusterings_share_one_computation_of_distances(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(90, 6))
    labels = {f"k{k}": rng.integers(0, k, 90) for k in (2, 4, 7)}
    rows = [(str(i), *map(float, x[i]), *(int(v[i]) for v in labels.values())) for i in range(90)]
    df = spark.createDataFrame(rows, [clustering.KEY, *clustering.FEATURES, *labels])
    found = {r.label: r for r in clustering.silhouettes(df, list(labels), block_rows=20).collect()}
    assert set(found) == set(labels)
    for name, given in labels.items():
        assert math.isclose(found[name].silhueta, brute_silhouette(x, given), rel_tol=1e-9)
        assert (found[name].n, found[name].num_clusters) == (90, len(set(given)))


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(3)
    centers = np.eye(6)[:5] * 10
    x = np.vstack([rng.normal(c, 0.3, size=(20, 6)) for c in centers])
    rows = [(f"m{i:03d}", *map(float, x[i])) for i in range(len(x))]
    df = spark.createDataFrame(rows, ["id_municipio_ibge", *clustering.FEATURES])
    model, cost = clustering.run_kmeans(df, k=5, n_init=3)
    pred = [r["prediction"] for r in clustering.assign_clusters(df, model).orderBy("id_municipio_ibge").collect()]
    groups = [set(pred[i * 20:(i + 1) * 20]) for i in range(5)]
    assert all(len(g) == 1 for g in groups) and len(set().union(*groups)) == 5
    assert cost < 100 * 6 * 0.3 ** 2 * 2


def test_histogram_matches_numpy_edges(spark):
    vals = [0.1, 0.2, 0.2, 0.5, 0.9, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    h = {r["bin"]: r for r in stats.histogram(spark, df, "x", bins=4).collect()}
    assert sorted(h) == [1, 2, 3, 4]
    assert [h[b]["frequencia"] for b in range(1, 5)] == [3, 0, 1, 1]
    assert math.isclose(h[4]["limite_superior"], 0.9) and math.isclose(h[1]["limite_inferior"], 0.1)
    one = stats.histogram(spark, spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x", bins=50).collect()
    assert len(one) == 1 and one[0]["frequencia"] == 2


def test_box_summary_against_numpy(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("r", v) for v in vals], "g string, x double")
    r = stats.box_summary(df, "x", "g").first()
    q1, q2, q3 = np.percentile(vals, [25, 50, 75])
    assert (r["q1"], r["mediana"], r["q3"]) == (q1, q2, q3)
    assert r["outliers"] == 1 and r["bigode_superior"] == 4.0 and r["bigode_inferior"] == 1.0


def test_correlation_and_ols(spark):
    df = spark.createDataFrame([(1.0, 2.0, "A"), (2.0, 4.0, "A"), (3.0, 6.5, "B"), (4.0, 8.0, "B"), (5.0, None, "B")],
                               "x double, y double, g string")
    r = stats.correlations(df, [("x", "y")]).first()
    assert r["n_pares"] == 4 and math.isclose(r["r"], np.corrcoef([1, 2, 3, 4], [2, 4, 6.5, 8])[0, 1])
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert stats.correlations(const, [("x", "y")]).first()["r"] == 0.0
    t = {r["grupo"]: r for r in stats.ols_trend(df, "x", "y", by="g").collect()}
    slope, intercept = np.polyfit([1, 2, 3, 4], [2, 4, 6.5, 8], 1)
    assert math.isclose(t["Brasil"]["slope"], slope) and math.isclose(t["Brasil"]["intercept"], intercept, abs_tol=1e-9)
    assert t["A"]["n"] == 2 and math.isclose(t["A"]["r2"], 1.0)
