"""The warehouse: every staged table, dimension, fact and mart as a lazy DataFrame.

``Warehouse`` is given a way to read raw tables (a folder of Parquet tables,
or a mapping of names to DataFrames) and exposes each model as a cached
property.  Staging models are lazy plans, so filters and column pruning
reach the Parquet readers.  Dimensions, facts and marts, which later models
read many times, are stored once in the shared checkpoint folder when
first used (``materialize=True``), which keeps every downstream plan short.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.plans import dimensions, elections, fiscal, staging
from civicmart.sources.raw import check_columns, scan_raw
from civicmart.sources.storage import materialize


class Warehouse:
    """Lazily built models over a set of raw tables."""

    def __init__(self, spark: SparkSession, raw: Callable[[str], DataFrame], materialize: bool = True):
        self.spark = spark
        self._raw = raw
        self.materialize = materialize
        # Set by jobs that store every model themselves: a copy for later models is not needed then.
        self.stored_by_job = False
        # Stores a model by its name and returns the stored copy, where models are kept for later sessions.
        self.keep: Callable[[str, DataFrame], DataFrame] | None = None
        # Last years of tables that were opened from a catalog.
        self.latest_years: dict[str, int | None] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, materialize: bool = True) -> Warehouse:
        """Warehouse over raw Parquet tables stored under ``root``."""
        return cls(spark, lambda name: scan_raw(spark, root, name), materialize)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame], materialize: bool = True) -> Warehouse:
        """Warehouse over raw tables given as DataFrames."""
        return cls(spark, lambda name: check_columns(frames[name], name), materialize)

    def raw(self, name: str) -> DataFrame:
        return self._raw(name)

    def latest_year(self, name: str) -> Column:
        """The last year of a model: known for stored yearly tables, else a scalar subquery."""
        table = getattr(self, name)  # first, as this may store it
        known = self.latest_years.get(name)
        return F.lit(known) if known is not None else table.agg(F.max("ano")).scalar()

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        """A model that later models read several times, stored once in the shared folder.

        Dimensions, facts and marts feed many downstream joins; computing
        each once and reading the stored copy keeps every later plan short
        and stops the optimizer from re-deriving the same subtree in every
        branch.  With ``materialize=False`` the model stays a lazy plan.
        """
        if self.stored_by_job:
            return df
        return self.keep(name, df) if self.keep else self.panel(df)

    def panel(self, df: DataFrame) -> DataFrame:
        """What one model reads several times while it is built."""
        return materialize(df, "model") if self.materialize else df

    # staging
    @cached_property
    def stg_municipios(self) -> DataFrame:
        return staging.stg_municipios(self.raw("municipio"))

    @cached_property
    def stg_populacao(self) -> DataFrame:
        return staging.stg_populacao(self.raw("populacao"))

    @cached_property
    def stg_idhm(self) -> DataFrame:
        return staging.stg_idhm(self.raw("idhm"))

    @cached_property
    def stg_despesas(self) -> DataFrame:
        return staging.stg_despesas(self.raw("municipio_despesas_funcao"))

    @cached_property
    def stg_receitas(self) -> DataFrame:
        return staging.stg_receitas(self.raw("municipio_receitas_orcamentarias"))

    @cached_property
    def stg_transferencias(self) -> DataFrame:
        return staging.stg_transferencias(self.raw("municipio_receitas_orcamentarias"))

    @cached_property
    def stg_eleicoes(self) -> DataFrame:
        return staging.stg_eleicoes(self.raw("resultados_candidato_municipio"), self.raw("candidatos"))

    @cached_property
    def stg_ideb(self) -> DataFrame:
        return staging.stg_ideb(self.raw("ideb_municipio"))

    @cached_property
    def stg_nascimentos(self) -> DataFrame:
        return staging.birth_counts(self.raw("registros_nascimento"))

    @cached_property
    def mortality_counts(self) -> DataFrame:
        return staging.mortality_counts(self.raw("registros_obito"))

    # dimensions
    @cached_property
    def dim_calendario(self) -> DataFrame:
        return dimensions.dim_calendario(self.spark)

    @cached_property
    def dim_municipio(self) -> DataFrame:
        return self._shared("dim_municipio",
                            dimensions.dim_municipio(self.stg_municipios, self.stg_populacao, self.stg_idhm))

    @cached_property
    def dim_mandato_prefeito(self) -> DataFrame:
        return self._shared("dim_mandato_prefeito", elections.dim_mandato_prefeito(self.stg_eleicoes))

    # facts
    @cached_property
    def fct_indicadores_sociais(self) -> DataFrame:
        return self._shared("fct_indicadores_sociais",
                            dimensions.fct_indicadores_sociais(self.stg_idhm, self.dim_municipio, self.dim_calendario))

    @cached_property
    def fct_eleicoes(self) -> DataFrame:
        return self._shared("fct_eleicoes",
                            elections.fct_eleicoes(self.stg_eleicoes, self.dim_municipio, self.dim_calendario))

    @cached_property
    def fct_financas_municipais(self) -> DataFrame:
        return self._shared("fct_financas_municipais",
                            fiscal.fct_financas_municipais(self.stg_despesas, self.stg_receitas, self.stg_populacao,
                                self.dim_municipio, self.dim_calendario))

    @cached_property
    def fct_transferencias_federais(self) -> DataFrame:
        return self._shared("fct_transferencias_federais",
                            fiscal.fct_transferencias_federais(self.stg_transferencias, self.stg_populacao,
                                    self.dim_municipio, self.dim_calendario))

    # fiscal marts
    @cached_property
    def mart_dependencia_fiscal(self) -> DataFrame:
        return self._shared("mart_dependencia_fiscal", fiscal.mart_dependencia_fiscal(
            self.fct_financas_municipais, self.fct_transferencias_federais, self.dim_municipio,
            shared=self.panel))

    @cached_property
    def mart_eficiencia_municipal(self) -> DataFrame:
        return self._shared("mart_eficiencia_municipal", fiscal.mart_eficiencia_municipal(
            self.fct_financas_municipais, self.fct_indicadores_sociais, self.dim_municipio,
            shared=self.panel))

    def dependency_base(self) -> DataFrame:
        """Finance rows with positive net revenue, their transfer totals and unrounded ratios."""
        return fiscal.dependency_base(self.fct_financas_municipais, self.fct_transferencias_federais)
