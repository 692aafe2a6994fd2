"""The silver flights table: 25 typed columns conformed from the cleaned store.

A full refresh writes every cleaned row to a new table version and then
switches the table to it in one catalog update, so a failed load never
leaves a partial or empty table, and a load that finds no input files keeps
the old contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from aerolayer.functions.parsing import lenient_double, lenient_int
from aerolayer.operators.cleaning import cast_by_name
from aerolayer.plans.layout import SILVER_COLUMNS, SILVER_NAMESPACE, SILVER_SCHEMA, SILVER_TABLE
from aerolayer.plans.processing import CLEANED_FLIGHTS_SQL, cleaned_flights, read_cleaned
from aerolayer.sources.tables import ensure_namespace, ensure_table, swap_table_contents
from aerolayer.sources.workspace import Workspace

SILVER_NAME = f"{SILVER_NAMESPACE}.{SILVER_TABLE}"


def conform_silver(cleaned: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The 25 silver columns, in table order, from cleaned rows.

    The year text is read leniently as an integer ('n/d' -> NULL) and paid
    passengers as a dot-decimal number with no comma repair ('12,5' -> NULL);
    every other column keeps its cleaned value.  ``extra`` columns are passed
    through after the silver ones.
    """
    typed = cast_by_name(cleaned, {"nr_ano_referencia": lenient_int, "nr_passag_pagos": lenient_double})
    return typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields], *extra)


def create_silver_table(spark: SparkSession, ws: Workspace) -> str:
    """Create namespace ``silver`` and the empty 25-column table when missing."""
    ensure_namespace(spark, SILVER_NAMESPACE, ws.namespace_location(SILVER_NAMESPACE))
    ensure_table(spark, SILVER_NAME, SILVER_SCHEMA, sub_folders=True)
    return SILVER_NAME


def load_silver_full_refresh(spark: SparkSession, cleaned: DataFrame, ws: Workspace) -> DataFrame:
    """Replace the silver table's contents with every cleaned row; returns the table."""
    name = create_silver_table(spark, ws)
    swap_table_contents(spark, name, conform_silver(cleaned), ws.table_versions(SILVER_NAMESPACE, SILVER_TABLE))
    return spark.table(name)


def load_silver_from_store(spark: SparkSession, cleaned_folder: str, ws: Workspace) -> DataFrame:
    """Fully refresh silver from the cleaned store; with no files there, keep the old contents."""
    try:
        stored = read_cleaned(spark, cleaned_folder)
        has_files = bool(stored.inputFiles())
    except AnalysisException:
        has_files = False
    if not has_files:
        return spark.table(create_silver_table(spark, ws))
    return load_silver_full_refresh(spark, stored, ws)


def silver_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver rows of the landed table, computed lazily (nothing is written)."""
    return conform_silver(cleaned_flights(spark, sf_dir))


def create_silver_table_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the silver namespace and table if missing; return the table's rows."""
    return spark.table(create_silver_table(spark, Workspace.from_session(spark)))


def load_silver_full_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fully refresh silver from the cleaned rows of the landed table.

    The cleaned rows are derived from the landed table in the same plan;
    reading them from the date-partitioned store gives the same rows.
    """
    ws = Workspace.from_session(spark)
    return load_silver_full_refresh(spark, cleaned_flights(spark, sf_dir), ws).select(*SILVER_COLUMNS)


# Reference SQL (DuckDB over ``voos_brutos``): the silver rows.
SILVER_FLIGHTS_SQL = f"""
SELECT
  id_basica, id_empresa, nm_empresa, sg_empresa_iata, nm_pais,
  id_aerodromo_origem, nm_aerodromo_origem, nm_municipio_origem, sg_uf_origem, nm_regiao_origem,
  id_aerodromo_destino, nm_aerodromo_destino, nm_municipio_destino, sg_uf_destino, nm_regiao_destino,
  dt_referencia,
  TRY_CAST(nr_ano_referencia AS INTEGER) AS nr_ano_referencia,
  nr_trimestre_referencia, nr_mes_referencia, nr_decolagem,
  TRY_CAST(nr_passag_pagos AS DOUBLE) AS nr_passag_pagos,
  kg_carga_paga, nr_horas_voadas, km_distancia, nr_assentos_ofertados
FROM ({CLEANED_FLIGHTS_SQL}) cleaned
"""

# Reference SQL: the freshly created silver table (no rows, 25 typed columns).
EMPTY_SILVER_TABLE_SQL = f"SELECT * FROM ({SILVER_FLIGHTS_SQL}) s WHERE false"


def copy_silver_to_database(spark: SparkSession, cleaned: DataFrame, url: str, table: str = SILVER_NAME, **options) -> None:
    """Copy the 25 silver columns of every cleaned row into an external database
    table, emptying it first; each stored partition is sent in bulk batches."""
    from aerolayer.sources.jdbc import jdbc_bulk_load

    jdbc_bulk_load(conform_silver(cleaned), url, table, **options)
