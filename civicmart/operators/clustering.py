"""Clustering operators: feature preparation, K-Means restarts and exact Euclidean silhouette.

Features stay distributed: medians, means and deviations are aggregates
passed back as scalar subqueries, K-Means runs on ``pyspark.ml``, and the
silhouette is computed block against block so that no pair of points is
ever materialised as a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.bands import cluster_label
from civicmart.functions.numeric import finite_or_null
from civicmart.sources.storage import materialize

FEATURES = ["f1", "f2", "f3", "f4", "f5", "f6"]
KEY = "id_municipio_ibge"


def raw_features(municipalities: DataFrame) -> DataFrame:
    """Municipalities with complete indicators and six raw development features (may hold NaN or infinity)."""
    d = municipalities.where(
        F.col("idhm_2010").isNotNull() & F.col("ivs_2010").isNotNull() & F.col("gini_2010").isNotNull()
        & F.col("renda_per_capita_2010").isNotNull()
    )

    def dbl(c):
        return F.col(c).cast("double")

    return d.select(
        KEY,
        dbl("idhm_2010").alias("f1"),
        dbl("idhm_educacao").alias("f2"),
        dbl("idhm_renda").alias("f3"),
        (F.lit(1.0) - dbl("ivs_2010")).alias("f4"),
        (F.lit(1.0) - dbl("gini_2010")).alias("f5"),
        F.ln(dbl("renda_per_capita_2010")).alias("f6"),
    )


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinite values by the column's exact median over its finite values."""
    clean = df.select(*[c for c in df.columns if c not in cols], *[finite_or_null(F.col(c)).alias(c) for c in cols])
    stats = clean.agg(*[F.percentile(c, 0.5).alias(c) for c in cols])
    medians = {c: stats.select(c).scalar() for c in cols}
    return clean.select(*[c for c in clean.columns if c not in cols],
                        *[F.coalesce(F.col(c), medians[c]).alias(c) for c in cols])


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Z-scores with the population deviation; a constant column becomes 0."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    out = []
    for c in cols:
        mean = stats.select(f"m_{c}").scalar()
        sd = stats.select(f"s_{c}").scalar()
        out.append(F.when(sd > 0, (F.col(c) - mean) / sd).otherwise(F.lit(0.0)).alias(c))
    return df.select(*[c for c in df.columns if c not in cols], *out)


def prepare_features(municipalities: DataFrame) -> DataFrame:
    """Six standardized development features per municipality with complete indicators.

    The imputed and the standardized features are stored in the shared
    checkpoint folder: every later step (K-Means iterations, silhouette)
    reads one small stored table instead of re-planning the whole warehouse.
    """
    imputed = materialize(impute_median(raw_features(municipalities), FEATURES), "features_imputed")
    return materialize(standardize(imputed, FEATURES).select(KEY, *FEATURES), "features")


def _vectors(features: DataFrame, cols: Sequence[str]) -> DataFrame:
    # A fixed partitioning and row order make each seeded fit repeatable.
    v = VectorAssembler(inputCols=list(cols), outputCol="features").transform(features)
    return v.repartition(max(1, features.sparkSession.sparkContext.defaultParallelism), KEY).sortWithinPartitions(KEY)


def run_kmeans(features: DataFrame, k: int = 5, seed: int = 42, n_init: int = 10, max_iter: int = 300,
               cols: Sequence[str] = FEATURES, parallel: int = 4):
    """Best of ``n_init`` seeded K-Means fits by within-cluster sum of squares; returns (model, cost)."""
    data = _vectors(features, cols).persist()
    try:
        def fit(s):
            m = KMeans(k=k, seed=s, maxIter=max_iter, tol=1e-6, featuresCol="features").fit(data)
            return m.summary.trainingCost, s, m

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            fits = list(pool.map(fit, [seed + i for i in range(n_init)]))
        cost, _, model = min(fits, key=lambda t: (t[0], t[1]))
        return model, cost
    finally:
        data.unpersist()


def assign_clusters(features: DataFrame, model, cols: Sequence[str] = FEATURES, name: str = "prediction") -> DataFrame:
    """Raw K-Means cluster of each feature row, as column ``name``."""
    v = VectorAssembler(inputCols=list(cols), outputCol="features").transform(features)
    return model.setPredictionCol(name).transform(v).drop("features")


def order_clusters_by_development(assigned: DataFrame, municipalities: DataFrame,
                                  raw_col: str = "prediction") -> DataFrame:
    """Renumber clusters from 0 by descending mean 2010 IDHM and name them."""
    j = assigned.select(KEY, raw_col).join(municipalities.select(KEY, "idhm_2010"), KEY)
    means = j.groupBy(raw_col).agg(F.avg(F.col("idhm_2010").cast("double")).alias("_m"))
    # One row per cluster: a bounded window.
    order = means.withColumn("cluster_id", (F.row_number().over(Window.orderBy(F.col("_m").desc(), raw_col)) - 1))
    out = assigned.join(F.broadcast(order.select(raw_col, "cluster_id")), raw_col)
    return out.select(KEY, F.col("cluster_id").cast("int"), cluster_label(F.col("cluster_id")).alias("cluster_label"))


def _distance_sums(clusters: Sequence[tuple[str, int]], labels: Sequence[str], cols: Sequence[str]):
    """For one block of points, the sums of their distances to another block's members of each cluster, and the members.

    Rows with the same key are not compared with each other.
    """
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        a, b = (side[list(cols)].to_numpy(dtype=float) for side in (left, right))
        held = np.stack([(right[label] == cluster).to_numpy(dtype=float) for label, cluster in clusters], axis=1)
        sums, counts = np.zeros((len(a), len(clusters))), np.tile(held.sum(axis=0), (len(a), 1))
        same = pd.DataFrame({KEY: left[KEY], "i": np.arange(len(a))}).merge(
            pd.DataFrame({KEY: right[KEY], "j": np.arange(len(b))}), on=KEY).sort_values("i")
        i, j = same["i"].to_numpy(), same["j"].to_numpy()
        np.subtract.at(counts, i, held[j])
        # Exact differences, a slice of the left rows at a time to bound memory.
        step = max(1, (1 << 20) // max(1, len(b)))
        for start in range(0, len(a), step):
            d = np.zeros((len(a[start:start + step]), len(b)))
            for c in range(len(cols)):
                diff = a[start:start + step, c, None] - b[None, :, c]
                diff *= diff
                d += diff
            np.sqrt(d, out=d)
            some = slice(*np.searchsorted(i, (start, start + step)))
            d[i[some] - start, j[some]] = 0.0
            sums[start:start + step] = d @ held
        names = [f"s{x}" for x in range(len(clusters))], [f"c{x}" for x in range(len(clusters))]
        return pd.concat([left[[KEY, *labels]].reset_index(drop=True), pd.DataFrame(sums, columns=names[0]),
                          pd.DataFrame(counts.astype("int64"), columns=names[1])], axis=1)

    return run


def silhouettes(points: DataFrame, labels: Sequence[str], cols: Sequence[str] = FEATURES,
                block_rows: int = 4096) -> DataFrame:
    """Exact mean silhouette with Euclidean distance of several clusterings: ``label, silhueta, n, num_clusters``.

    ``labels`` names the columns that hold each clustering's numbers; all of them share one computation of the
    distances. Points are split into hash blocks, small ones on the left and sixteen times larger ones on the right, and
    each pair of blocks meets in one co-grouped task, which keeps a sum for each left point and cluster. No pair of
    points becomes a row; the work is the n² distances that an exact silhouette needs. A point alone in its cluster
    scores 0; the result is null with fewer than two clusters.
    """
    p = points.select(KEY, *[F.col(c).cast("int").alias(c) for c in labels], *cols)
    # A count and the few cluster numbers of each clustering.
    seen = p.agg(F.count(F.lit(1)).alias("_n"), *[F.collect_set(c).alias(c) for c in labels]).first()
    clusters = [(c, x) for c in labels for x in sorted(seen[c])] or [(labels[0], 0)]
    small, large = (max(1, -(-seen["_n"] // rows)) for rows in (block_rows, 16 * block_rows))
    block = F.xxhash64(KEY)

    def side(own: int, others: int, names: tuple[str, str]) -> DataFrame:
        # Fresh aliases on each side keep the two copies of ``p`` apart in the co-group.
        return p.select(F.pmod(block, F.lit(own)).cast("int").alias(names[0]),
                        F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(names[1]),
                        *[F.col(c).alias(c) for c in p.columns])

    left, right = side(small, large, ("_i", "_j")), side(large, small, ("_j", "_i"))
    schema = ", ".join([f"{KEY} string", *(f"{c} int" for c in labels), *(f"s{x} double" for x in range(len(clusters))),
                        *(f"c{x} long" for x in range(len(clusters)))])
    sums = left.groupBy("_i", "_j").cogroup(right.groupBy("_i", "_j")).applyInPandas(
        _distance_sums(clusters, labels, cols), schema)
    per = sums.groupBy(KEY, *labels).agg(*[F.sum(f"{t}{x}").alias(f"{t}{x}") for t in "sc" for x in range(len(clusters))])

    def score(label: str) -> Column:
        mean = {c: (F.when(F.col(f"c{x}") > 0, F.col(f"s{x}") / F.col(f"c{x}")), F.col(f"c{x}"))
                for x, (name, c) in enumerate(clusters) if name == label}
        none = F.lit(None).cast("double")
        inside = F.coalesce(*[F.when(F.col(label) == c, m) for c, (m, _) in mean.items()], F.lit(0.0))
        others = F.coalesce(*[F.when(F.col(label) == c, n) for c, (_, n) in mean.items()], F.lit(0))
        nearest = F.array_min(F.array(none, *[F.when(F.col(label) != c, m) for c, (m, _) in mean.items()]))
        return (F.when(others == 0, F.lit(0.0)).when(nearest.isNull(), none)
                .when(F.greatest(inside, nearest) == 0, F.lit(0.0))
                .otherwise((nearest - inside) / F.greatest(inside, nearest)))

    scored = per.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("label"), score(c).alias("s"), F.col(c).alias("own")) for c in labels])))
    return scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("own").cast("int").alias("num_clusters"),
        F.avg("s").alias("_mean"),
    ).select("label", F.when(F.col("num_clusters") >= 2, F.col("_mean")).alias("silhueta"), "n", "num_clusters")


def silhouette(points: DataFrame, label_col: str = "cluster_id", cols: Sequence[str] = FEATURES,
               block_rows: int = 4096) -> DataFrame:
    """Exact mean silhouette of one clustering; one row (silhueta, n, num_clusters), also without points."""
    found = silhouettes(points, [label_col], cols, block_rows)
    return found.agg(F.max("silhueta").alias("silhueta"), F.coalesce(F.max("n"), F.lit(0)).alias("n"),
                     F.coalesce(F.max("num_clusters"), F.lit(0)).alias("num_clusters"))
