"""Running totals maintained from streams of arriving files.

Ledger lines and vital records arrive as Parquet files in landing folders.
A Structured Streaming query reads new files with a declared schema, stages
them exactly as the batch models do, and keeps per municipality-year sums
in its state store.  Every micro-batch merges the changed totals into a
``VersionedTable`` whose version number is the batch id plus one, so a
batch replayed after a stop rewrites the same version from the same
predecessor: nothing is lost or counted twice.

Totals are kept per year key, not per event-time window, and every line
counts however late it arrives, so there is no watermark; the state holds
one row per municipality-year, which grows with the panel, not with the
number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicmart.plans.fiscal import LEDGER_TOTALS
from civicmart.plans.staging import stg_despesas, stg_receitas
from civicmart.sources.versioned import VersionedTable

KEYS = ["id_municipio", "ano"]

LEDGER_SCHEMA = T.StructType([
    T.StructField("ano", T.LongType()),
    T.StructField("sigla_uf", T.StringType()),
    T.StructField("id_municipio", T.StringType()),
    T.StructField("estagio", T.StringType()),
    T.StructField("portaria", T.StringType()),
    T.StructField("conta", T.StringType()),
    T.StructField("estagio_bd", T.StringType()),
    T.StructField("id_conta_bd", T.StringType()),
    T.StructField("conta_bd", T.StringType()),
    T.StructField("valor", T.DoubleType()),
])

DEATH_SCHEMA = T.StructType([
    T.StructField("ano", T.LongType()),
    T.StructField("id_municipio", T.StringType()),
    T.StructField("data_obito", T.DateType()),
    T.StructField("causa_basica_categoria", T.StringType()),
    T.StructField("idade_obito_anos", T.DoubleType()),
    T.StructField("sexo", T.StringType()),
    T.StructField("local_ocorrencia", T.StringType()),
])

BIRTH_SCHEMA = T.StructType([
    T.StructField("ano", T.LongType()),
    T.StructField("id_municipio_nascimento", T.StringType()),
    T.StructField("data_nascimento", T.DateType()),
    T.StructField("sexo", T.StringType()),
    T.StructField("peso", T.LongType()),
    T.StructField("idade_mae", T.LongType()),
    T.StructField("semanas_gestacao", T.StringType()),
])

MONEY_TOTAL = "decimal(28,2)"


def _file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def ledger_measures(expenses: DataFrame, revenues: DataFrame) -> DataFrame:
    """Each staged ledger line as its contribution to the six stage totals (batch or stream)."""
    zero = F.lit(0).cast("decimal(18,2)")

    def pick(cond):
        return F.when(cond, F.col("valor")).otherwise(zero)

    e = stg_despesas(expenses)
    t = F.col("tipo_estagio")
    e = e.select(*KEYS, pick(t == "empenhado").alias("despesa_empenhada"),
                 pick(t == "liquidado").alias("despesa_liquidada"), pick(t == "pago").alias("despesa_paga"),
                 zero.alias("receita_bruta"), zero.alias("deducoes"), zero.alias("deducao_fundeb"))
    r = stg_receitas(revenues)
    t = F.col("tipo_receita")
    r = r.select(*KEYS, zero.alias("despesa_empenhada"), zero.alias("despesa_liquidada"),
                 zero.alias("despesa_paga"), pick(t == "receita_bruta").alias("receita_bruta"),
                 pick(F.col("is_deducao")).alias("deducoes"), pick(t == "deducao_fundeb").alias("deducao_fundeb"))
    return e.unionByName(r)


def ledger_running_totals(expenses: DataFrame, revenues: DataFrame) -> DataFrame:
    """Six stage totals per municipality-year over both ledgers."""
    m = ledger_measures(expenses, revenues)
    return m.groupBy(*KEYS).agg(*[F.sum(c).cast(MONEY_TOTAL).alias(c) for c in LEDGER_TOTALS])


def vital_measures(deaths: DataFrame, births: DataFrame, first_year: int = 1996) -> DataFrame:
    """Each death or birth record with a code and a year from ``first_year`` as its contribution to the counts."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    d = deaths.where((F.col("ano") >= first_year) & F.col("id_municipio").isNotNull()).select(
        "id_municipio", F.col("ano").cast("bigint").alias("ano"), one.alias("obitos"),
        F.when(F.col("idade_obito_anos") < 1, one).otherwise(none).alias("obitos_infantis"),
        none.alias("nascidos_vivos"))
    b = births.where((F.col("ano") >= first_year) & F.col("id_municipio_nascimento").isNotNull()).select(
        F.col("id_municipio_nascimento").alias("id_municipio"), F.col("ano").cast("bigint").alias("ano"),
        none.alias("obitos"), none.alias("obitos_infantis"), one.alias("nascidos_vivos"))
    return d.unionByName(b)


def vital_running_counts(deaths: DataFrame, births: DataFrame, first_year: int = 1996) -> DataFrame:
    """Deaths, infant deaths and live births per municipality-year."""
    m = vital_measures(deaths, births, first_year)
    return m.groupBy(*KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                  ["obitos", "obitos_infantis", "nascidos_vivos"]])


def _merge_into(table: VersionedTable, keys):
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            previous = table.read(batch_id) if batch_id > 0 else None
            if previous is None:
                merged = batch
            else:
                merged = previous.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
            table.write(merged, version=batch_id + 1, sort_within=keys)
        finally:
            batch.unpersist()

    return merge


def start_totals_stream(totals: DataFrame, table_root: str, checkpoint: str, name: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run a running-totals aggregation into a versioned table, with progress and state in ``checkpoint``."""
    spark = totals.sparkSession
    table = VersionedTable(spark, table_root)
    w = totals.writeStream.queryName(name).outputMode("update").option("checkpointLocation", checkpoint)
    w = w.foreachBatch(_merge_into(table, KEYS))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def stream_ledger_totals(spark: SparkSession, expense_dir: str, revenue_dir: str, table_root: str,
                         checkpoint: str, available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Maintain both ledgers' stage totals per municipality-year while ledger files keep arriving."""
    e = _file_stream(spark, expense_dir, LEDGER_SCHEMA, max_files)
    r = _file_stream(spark, revenue_dir, LEDGER_SCHEMA, max_files)
    return start_totals_stream(ledger_running_totals(e, r), table_root, checkpoint, "ledger_totals", available_now)


def stream_vital_counts(spark: SparkSession, death_dir: str, birth_dir: str, table_root: str, checkpoint: str,
                        available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Maintain yearly deaths, infant deaths and live births per municipality from arriving record files."""
    d = _file_stream(spark, death_dir, DEATH_SCHEMA, max_files)
    b = _file_stream(spark, birth_dir, BIRTH_SCHEMA, max_files)
    return start_totals_stream(vital_running_counts(d, b), table_root, checkpoint, "vital_counts", available_now)


def read_totals(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The latest committed totals."""
    return VersionedTable(spark, table_root).read()
