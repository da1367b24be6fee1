"""Development clusters: segmentation job, cluster statistics, transition status and the cluster mart.

Functions that describe clusters take an *assignments* DataFrame with
``id_municipio_ibge``, ``cluster_id`` and ``cluster_label`` (from
``segment_municipalities`` or read back from its CSV export), so they work
the same on a fresh fit or a stored one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.functions.bands import CLUSTER_LABELS, TRANSITION_DOWN, TRANSITION_UP, transition_status
from civicmart.operators import clustering
from civicmart.operators.panel import ALL, filter_scope
from civicmart.operators.stats import crosstab_percent
from civicmart.plans.staging import loaded_at
from civicmart.plans.warehouse import Warehouse
from civicmart.sources.storage import materialize

KEY = "id_municipio_ibge"
N_CLUSTERS = len(CLUSTER_LABELS)
ASSIGNMENT_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("cluster_label", T.StringType()),
])


def _dbl(c: str):
    return F.col(c).cast("double")


def _members(assignments: DataFrame, w: Warehouse) -> DataFrame:
    return assignments.select(KEY, "cluster_id", "cluster_label").join(w.dim_municipio.drop("_loaded_at"), KEY)


def generate_cluster_profiles(assignments: DataFrame, w: Warehouse) -> DataFrame:
    """Per cluster: size, population, IDHM mean, sample deviation, min and max; mean IVS, Gini and income."""
    m = _members(assignments, w)
    return m.groupBy("cluster_id", "cluster_label").agg(
        F.count(F.lit(1)).alias("num_municipios"),
        F.sum("populacao").cast("bigint").alias("total_populacao"),
        F.avg(_dbl("idhm_2010")).alias("avg_idhm"),
        F.stddev_samp(_dbl("idhm_2010")).alias("std_idhm"),
        F.min(_dbl("idhm_2010")).alias("min_idhm"),
        F.max(_dbl("idhm_2010")).alias("max_idhm"),
        F.avg(_dbl("ivs_2010")).alias("avg_ivs"),
        F.avg(_dbl("gini_2010")).alias("avg_gini"),
        F.avg(_dbl("renda_per_capita_2010")).alias("avg_renda_pc"),
    ).orderBy("cluster_id")


def cluster_transition_status(assignments: DataFrame, w: Warehouse, margin: float = 0.02) -> DataFrame:
    """Gap of each member's IDHM to its cluster mean, distance to the cluster's max and min, and status."""
    m = _members(assignments, w)
    st = m.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.avg(_dbl("idhm_2010")).alias("cluster_avg_idhm"),
        F.avg(_dbl("ivs_2010")).alias("cluster_avg_ivs"),
        F.max("idhm_2010").alias("_max"),
        F.min("idhm_2010").alias("_min"),
    )
    # One row per cluster: a bounded table, safe to broadcast.
    j = m.join(F.broadcast(st), "cluster_id")
    gap = _dbl("idhm_2010") - F.col("cluster_avg_idhm")
    last = N_CLUSTERS - 1
    return j.select(
        KEY, "cluster_id", "cluster_size", "cluster_avg_idhm", "cluster_avg_ivs", gap.alias("idhm_vs_cluster"),
        F.when(F.col("cluster_id") < last, (F.col("_max") - F.col("idhm_2010")).cast("double")).alias(
            "distance_to_upper_boundary"),
        F.when(F.col("cluster_id") > 0, (F.col("idhm_2010") - F.col("_min")).cast("double")).alias(
            "distance_to_lower_boundary"),
        transition_status(gap, margin).alias("status_transicao"),
    )


def _latest_fiscal(w: Warehouse):
    dep, eff = w.mart_dependencia_fiscal, w.mart_eficiencia_municipal
    dep = dep.where(F.col("ano") == w.latest_year("mart_dependencia_fiscal")).select(
        F.col("id_municipio").alias(KEY), "dependency_ratio", "own_revenue_ratio", "categoria_dependencia",
        "receita_propria_per_capita", "transferencias_per_capita", "revenue_effort_index")
    eff = eff.where(F.col("ano") == w.latest_year("mart_eficiencia_municipal")).select(
        F.col("id_municipio").alias(KEY), "efficiency_index", "social_outcome_score", "spend_score",
        "categoria_eficiencia")
    return dep, eff


def get_cluster_summary(assignments: DataFrame, w: Warehouse) -> DataFrame:
    """Cluster profile measures plus mean dependency and efficiency of each mart's latest year."""
    dep, eff = _latest_fiscal(w)
    m = _members(assignments, w).join(dep.select(KEY, "dependency_ratio"), KEY, "left").join(
        eff.select(KEY, "efficiency_index"), KEY, "left")
    return m.groupBy("cluster_id", "cluster_label").agg(
        F.count(F.lit(1)).alias("num_municipios"),
        F.sum("populacao").cast("bigint").alias("total_populacao"),
        F.avg(_dbl("idhm_2010")).alias("avg_idhm"),
        F.min(_dbl("idhm_2010")).alias("min_idhm"),
        F.max(_dbl("idhm_2010")).alias("max_idhm"),
        F.avg(_dbl("ivs_2010")).alias("avg_ivs"),
        F.avg(_dbl("gini_2010")).alias("avg_gini"),
        F.avg(_dbl("renda_per_capita_2010")).alias("avg_renda_pc"),
        F.avg("dependency_ratio").alias("avg_dependency"),
        F.avg("efficiency_index").alias("avg_efficiency"),
    )


def get_cluster_distribution_by_state(assignments: DataFrame, w: Warehouse) -> DataFrame:
    """Clustered municipalities per state, region and cluster."""
    return _members(assignments, w).groupBy("sigla_uf", "regiao", "cluster_id", "cluster_label").agg(
        F.count(F.lit(1)).alias("num_municipios"))


def get_cluster_distribution_by_region(assignments: DataFrame, w: Warehouse) -> DataFrame:
    """Clustered municipalities per region and cluster."""
    return _members(assignments, w).groupBy("regiao", "cluster_id", "cluster_label").agg(
        F.count(F.lit(1)).alias("num_municipios"))


def cluster_region_crosstab(assignments: DataFrame, w: Warehouse) -> DataFrame:
    """Members per region and cluster label, zero-filled, with each region's split in percent (1 decimal)."""
    counts = _members(assignments, w).groupBy("regiao", "cluster_label").agg(
        F.count(F.lit(1)).alias("num_municipios"))
    labels = [CLUSTER_LABELS[k] for k in sorted(CLUSTER_LABELS)]
    x = crosstab_percent(counts, "regiao", "cluster_label", labels, count_col="num_municipios")
    return x.select("regiao", "cluster_label", F.col("num_municipios").cast("bigint"), "percentual")


def get_cluster_scatter_data(assignments: DataFrame, w: Warehouse, region: str = ALL, uf: str = ALL) -> DataFrame:
    """Per clustered municipality: name, state, IDHM, IVS, Gini, population and cluster label."""
    m = filter_scope(_members(assignments, w), region=region, uf=uf)
    return m.select(KEY, "nome_municipio", "sigla_uf", "idhm_2010", "ivs_2010", "gini_2010", "populacao",
                    "cluster_label")


def get_cluster_municipalities(assignments: DataFrame, w: Warehouse, cluster_id: int = 0, region: str = ALL,
                               uf: str = ALL, limit: int = 100) -> DataFrame:
    """Members of one cluster with fiscal indices and transition status, most developed first."""
    dep, eff = _latest_fiscal(w)
    status = cluster_transition_status(assignments, w).select(KEY, "status_transicao")
    m = filter_scope(_members(assignments, w).where(F.col("cluster_id") == cluster_id), region=region, uf=uf)
    top = m.orderBy(F.col("idhm_2010").desc_nulls_last(), F.col(KEY).asc()).limit(limit)
    j = top.join(dep.select(KEY, "dependency_ratio"), KEY, "left").join(
        eff.select(KEY, "efficiency_index"), KEY, "left").join(status, KEY, "left")
    return j.select(KEY, "nome_municipio", "sigla_uf", "populacao", "idhm_2010", "ivs_2010", "dependency_ratio",
                    "efficiency_index", "status_transicao")


def get_cluster_transitions_potential(assignments: DataFrame, w: Warehouse, limit: int = 20) -> DataFrame:
    """Per promotion or demotion status, the members with the largest absolute IDHM gap, numbered."""
    st = cluster_transition_status(assignments, w)
    names = w.dim_municipio.select(KEY, "nome_municipio")
    parts = []
    for status in (TRANSITION_UP, TRANSITION_DOWN):
        order = [F.abs("idhm_vs_cluster").desc(), F.col(KEY).asc()]
        top = st.where(F.col("status_transicao") == status).orderBy(*order).limit(limit)
        # At most ``limit`` rows: a bounded window.
        parts.append(top.withColumn("posicao", F.row_number().over(Window.orderBy(*order))))
    out = parts[0].unionByName(parts[1]).join(names, KEY, "left")
    return out.select("status_transicao", "posicao", KEY, "nome_municipio", "cluster_id", "idhm_vs_cluster")


MART_CLUSTER_COLUMNS = [
    KEY, "cluster_id", "cluster_label", "nome_municipio", "sigla_uf", "nome_uf", "regiao", "populacao",
    "porte_municipio", "is_capital", "is_amazonia_legal", "idhm_2010", "idhm_educacao", "idhm_longevidade",
    "idhm_renda", "faixa_idhm", "ivs_2010", "faixa_ivs", "gini_2010", "renda_per_capita_2010",
    "esperanca_vida_2010", "dependency_ratio", "own_revenue_ratio", "categoria_dependencia",
    "receita_propria_per_capita", "transferencias_per_capita", "revenue_effort_index", "efficiency_index",
    "social_outcome_score", "spend_score", "categoria_eficiencia", "cluster_size", "cluster_avg_idhm",
    "cluster_avg_ivs", "idhm_vs_cluster", "distance_to_upper_boundary", "distance_to_lower_boundary",
    "status_transicao", "ano_dados_fiscais", "ano_dados_eficiencia",
]


def mart_cluster_analysis(assignments: DataFrame, w: Warehouse) -> DataFrame:
    """Clustered municipalities with each fiscal mart's latest-year figures, cluster statistics and status."""
    dep, eff = _latest_fiscal(w)
    st = cluster_transition_status(assignments, w).drop("cluster_id")
    m = _members(assignments, w).join(dep, KEY, "left").join(eff, KEY, "left").join(st, KEY, "left")
    m = m.withColumn("ano_dados_fiscais", w.latest_year("mart_dependencia_fiscal")).withColumn(
        "ano_dados_eficiencia", w.latest_year("mart_eficiencia_municipal"))
    return m.select(*MART_CLUSTER_COLUMNS, loaded_at())


# ------------------------------------------------------------------ segmentation job


def fit_assignments(w: Warehouse, k: int = N_CLUSTERS, seed: int = 42, n_init: int = 10,
                    max_iter: int = 300) -> DataFrame:
    """K-Means on the standardized features, clusters renumbered by development and labelled."""
    features = clustering.prepare_features(w.dim_municipio).persist()
    model, _ = clustering.run_kmeans(features, k=k, seed=seed, n_init=n_init, max_iter=max_iter)
    assigned = clustering.assign_clusters(features, model)
    return clustering.order_clusters_by_development(assigned, w.dim_municipio)


def export_assignments(assignments: DataFrame, path: str) -> None:
    """Write code, cluster id and label as CSV with a header (full replacement)."""
    assignments.select(KEY, "cluster_id", "cluster_label").repartition(1).write.mode("overwrite").option(
        "header", True).csv(path)


def read_assignments(spark, path: str) -> DataFrame:
    """Read exported assignments with declared types, so codes stay text."""
    return spark.read.schema(ASSIGNMENT_SCHEMA).option("header", True).csv(path)


def segment_municipalities(w: Warehouse, out_dir: str, k: int = N_CLUSTERS, seed: int = 42,
                           n_init: int = 10) -> DataFrame:
    """The segmentation job: fit, export the assignments as CSV and the profiles as Parquet, return the export."""
    assignments = fit_assignments(w, k=k, seed=seed, n_init=n_init)
    path = os.path.join(out_dir, "cluster_assignments")
    export_assignments(assignments, path)
    stored = read_assignments(w.spark, path)
    generate_cluster_profiles(stored, w).write.mode("overwrite").parquet(os.path.join(out_dir, "cluster_profiles"))
    return stored


def find_optimal_clusters(w: Warehouse, max_k: int = 10, seed: int = 42, n_init: int = 10) -> DataFrame:
    """Inertia and exact silhouette for k = 2..max_k; ``melhor_k`` marks the first best silhouette."""
    features = clustering.prepare_features(w.dim_municipio).persist()
    assigned, costs = features, {}
    for k in range(2, max_k + 1):
        model, costs[k] = clustering.run_kmeans(features, k=k, seed=seed, n_init=n_init)
        assigned = clustering.assign_clusters(assigned, model, name=f"k{k}")
    # All clusterings are scored on one computation of the distances.
    scores = clustering.silhouettes(materialize(assigned, "clusterings"), [f"k{k}" for k in costs])
    swept = w.spark.createDataFrame([(k, float(cost), f"k{k}") for k, cost in costs.items()],
                                    "k int, inercia double, label string")
    out = swept.join(scores, "label", "left").select("k", "inercia", "silhueta")
    # One row per k: a bounded window.
    best = F.row_number().over(Window.orderBy(F.col("silhueta").desc_nulls_last(), F.col("k").asc())) == 1
    return out.withColumn("melhor_k", best)
