"""Raw flight lines to typed, cleaned records stored as Parquet by flight date.

``apply_scan_types`` types the raw text by column name, ``clean_flights``
repairs the decimal-comma measures, casts the keys strictly, parses the date
leniently and drops rows without a record id or carrier.  The processing job
writes the cleaned rows once as zstd Parquet partitioned by flight date,
then reads that store back for the profile and the five chart datasets, so
the raw input is scanned only once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerolayer.functions.parsing import (
    decimal_comma_to_double,
    decimal_comma_to_truncated_int,
    empty_to_null,
    iso_date_or_null,
    strict_double,
    strict_int,
)
from aerolayer.operators.cleaning import cast_by_name, compile_wide_rows, copy_columns, drop_rows_missing
from aerolayer.operators.profiling import (
    append_history,
    numeric_columns,
    observed_profile,
    profile_exprs,
    profile_long,
    profile_wide,
)
from aerolayer.plans.layout import (
    ALIAS_COPIES,
    CLEANED_COLUMNS,
    CLEANED_SCHEMA,
    DECIMAL_COMMA_COLUMNS,
    DEPARTURES_COLUMN,
    FLIGHT_VIEW_COLUMNS,
    RAW_COLUMNS,
    REQUIRED_RAW_KEYS,
    SCAN_DOUBLE_COLUMNS,
    SCAN_INT_COLUMNS,
    STRICT_INT_KEY_COLUMNS,
)
from aerolayer.sources.files import read_date_partitioned, read_parquet_table, write_date_partitioned
from aerolayer.sources.workspace import Workspace


def apply_scan_types(raw: DataFrame) -> DataFrame:
    """Type raw text columns by name: seven whole-number and fourteen plain-number
    columns; the empty string counts as NULL; every other column stays text.

    A non-empty typed value that is not a valid number fails the job.
    """
    compile_wide_rows(raw.sparkSession)
    readers = {c: (lambda name: strict_int(empty_to_null(name), name)) for c in SCAN_INT_COLUMNS}
    readers |= {c: (lambda name: strict_double(empty_to_null(name), name)) for c in SCAN_DOUBLE_COLUMNS}
    return cast_by_name(raw, readers)


def parse_decimal_comma_measures(df: DataFrame) -> DataFrame:
    """Read the eight decimal-comma measures as doubles ('1489,90' -> 1489.9)."""
    return cast_by_name(df, {c: decimal_comma_to_double for c in DECIMAL_COMMA_COLUMNS})


def parse_departures(df: DataFrame) -> DataFrame:
    """Read the departures text as a whole number truncated toward zero ('2,9' -> 2)."""
    return cast_by_name(df, {DEPARTURES_COLUMN: decimal_comma_to_truncated_int})


def cast_keys_strictly(df: DataFrame) -> DataFrame:
    """Carrier and airport id texts to int; non-integer text fails the job."""
    return cast_by_name(df, {c: strict_int for c in STRICT_INT_KEY_COLUMNS})


def parse_flight_date(df: DataFrame) -> DataFrame:
    """``dt_referencia`` text to a date when it is a valid ``yyyy-MM-dd`` day, else NULL."""
    return cast_by_name(df, {"dt_referencia": iso_date_or_null})


def clean_flights(typed: DataFrame) -> DataFrame:
    """The cleaning step over scan-typed rows (64 columns out).

    Decimal commas are repaired, departures truncated, keys cast strictly,
    the date parsed leniently, three texts copied under ``nm_`` names, and
    rows lacking ``id_basica`` or ``id_empresa`` dropped.  Other columns keep
    their text byte for byte.
    """
    df = parse_flight_date(cast_keys_strictly(parse_departures(parse_decimal_comma_measures(typed))))
    return drop_rows_missing(copy_columns(df, ALIAS_COPIES), REQUIRED_RAW_KEYS)


def read_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned store read back; ``dt_referencia`` is restored from the folder names."""
    schema = CLEANED_SCHEMA
    return read_date_partitioned(spark, folder, schema).select(*CLEANED_COLUMNS)


def flight_view(df: DataFrame) -> DataFrame:
    """The 26 columns shown for raw, typed and cleaned flight rows."""
    return df.select(*FLIGHT_VIEW_COLUMNS)


def process_raw_flights(
    raw: DataFrame,
    cleaned_folder: str,
    profile_folder: str,
    charts_folder: str,
    run_ts: datetime,
) -> DataFrame:
    """Clean raw lines, store them by date, append the profile and write the charts.

    Returns the cleaned store as read back from ``cleaned_folder``.  The
    profile is computed while the store is written (one pass); a value that
    fails a strict cast aborts the write before the profile and charts.
    """
    if sorted(raw.columns) != sorted(RAW_COLUMNS):
        differing = sorted(set(raw.columns) ^ set(RAW_COLUMNS))
        raise ValueError(f"the header differs from the expected one: {', '.join(differing) or 'repeated columns'}")
    spark = raw.sparkSession
    cleaned = clean_flights(apply_scan_types(raw))
    numeric = numeric_columns(cleaned)
    observation = Observation("profile")
    write_date_partitioned(cleaned, cleaned_folder, observe=(observation, profile_exprs(cleaned, numeric)))
    append_history(observed_profile(cleaned, observation, run_ts, numeric), profile_folder)
    stored = read_cleaned(spark, cleaned_folder)
    from aerolayer.plans import charts

    charts.write_all(stored, charts_folder)
    return stored


def default_run_stamp() -> datetime:
    """The current time, to the second, as a timestamp without zone."""
    return datetime.now().replace(microsecond=0)


def process_raw_flights_job(spark: SparkSession, sf_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Process the landed ``voos_brutos`` table of ``sf_dir`` into the workspace store."""
    ws = Workspace.from_session(spark)
    raw = read_parquet_table(spark, sf_dir, "voos_brutos")
    stored = process_raw_flights(raw, ws.cleaned, ws.profile_history, ws.path("flights", "charts"), run_ts or default_run_stamp())
    return flight_view(stored)


def cleaned_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned rows of the landed table, computed lazily (no store is written)."""
    return clean_flights(apply_scan_types(read_parquet_table(spark, sf_dir, "voos_brutos")))


def apply_scan_types_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The landed rows typed by name as the scan declares them (26-column view)."""
    return flight_view(apply_scan_types(read_parquet_table(spark, sf_dir, "voos_brutos")))


def decimal_comma_parse_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed row with its eight decimal-comma measures read as numbers."""
    raw = read_parquet_table(spark, sf_dir, "voos_brutos")
    return parse_decimal_comma_measures(raw).select("id_basica", *DECIMAL_COMMA_COLUMNS)


def count_text_to_int_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed row with its departures text and the whole number read from it."""
    raw = read_parquet_table(spark, sf_dir, "voos_brutos")
    return raw.select(
        "id_basica",
        DEPARTURES_COLUMN,
        decimal_comma_to_truncated_int(DEPARTURES_COLUMN).alias("quantidade"),
    )


def strict_key_casts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed row with its carrier and airport ids cast strictly to int."""
    raw = read_parquet_table(spark, sf_dir, "voos_brutos")
    return cast_keys_strictly(raw).select("id_basica", *STRICT_INT_KEY_COLUMNS)


def lenient_date_parse_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed row with its date text and the parsed date (NULL when invalid)."""
    raw = read_parquet_table(spark, sf_dir, "voos_brutos")
    return raw.select("id_basica", F.col("dt_referencia").alias("dt_texto"), iso_date_or_null("dt_referencia").alias("dt_referencia"))


def profile_cleaned_flights(stored: DataFrame, run_ts: datetime, history_folder: str | None = None) -> DataFrame:
    """Profile of the cleaned rows, one row per column; optionally appends the wide row.

    The one-row profile is computed once and checkpointed, so appending it
    and returning it do not scan the data twice.
    """
    numeric = numeric_columns(stored)
    wide = profile_wide(stored, run_ts, numeric).checkpoint(eager=True)
    if history_folder is not None:
        append_history(wide, history_folder)
    return profile_long(wide, stored.columns, numeric)


def profile_cleaned_flights_job(spark: SparkSession, sf_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Profile the cleaned rows of the landed table and append it to the history."""
    ws = Workspace.from_session(spark)
    stamp = run_ts or default_run_stamp()
    return profile_cleaned_flights(cleaned_flights(spark, sf_dir), stamp, ws.profile_history)


def partitioned_parquet_roundtrip_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the cleaned rows by date into an empty folder and read the folder back."""
    ws = Workspace.from_session(spark)
    folder = ws.path("flights", "roundtrip")
    write_date_partitioned(cleaned_flights(spark, sf_dir), folder)
    return flight_view(read_cleaned(spark, folder))


# Reference SQL (DuckDB, over the landed table ``voos_brutos``): the cleaned rows,
# 26-column view.  Other SQL in this package builds on it as a sub-query.
CLEANED_FLIGHTS_SQL = """
SELECT
  id_basica,
  CAST(NULLIF(id_empresa, '') AS INTEGER) AS id_empresa,
  sg_empresa_iata, nm_empresa, nm_pais, id_arquivo,
  CASE WHEN regexp_full_match(dt_referencia, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(dt_referencia AS DATE) END AS dt_referencia,
  nr_ano_referencia,
  CAST(NULLIF(nr_trimestre_referencia, '') AS INTEGER) AS nr_trimestre_referencia,
  CAST(NULLIF(nr_mes_referencia, '') AS INTEGER) AS nr_mes_referencia,
  CAST(NULLIF(id_aerodromo_origem, '') AS INTEGER) AS id_aerodromo_origem,
  nm_aerodromo_origem, nm_municipio_origem, sg_uf_origem, nm_regiao_origem,
  CAST(NULLIF(id_aerodromo_destino, '') AS INTEGER) AS id_aerodromo_destino,
  nm_aerodromo_destino, nm_municipio_destino, sg_uf_destino, nm_regiao_destino,
  CAST(trunc(CAST(regexp_replace(NULLIF(nr_decolagem, ''), ',', '.') AS DOUBLE)) AS INTEGER) AS nr_decolagem,
  CAST(regexp_replace(NULLIF(nr_assentos_ofertados, ''), ',', '.') AS DOUBLE) AS nr_assentos_ofertados,
  nr_passag_pagos,
  CAST(regexp_replace(NULLIF(kg_carga_paga, ''), ',', '.') AS DOUBLE) AS kg_carga_paga,
  CAST(regexp_replace(NULLIF(km_distancia, ''), ',', '.') AS DOUBLE) AS km_distancia,
  CAST(regexp_replace(NULLIF(nr_horas_voadas, ''), ',', '.') AS DOUBLE) AS nr_horas_voadas
FROM voos_brutos
WHERE id_basica IS NOT NULL AND id_empresa IS NOT NULL
"""

# Reference SQL: the landed rows typed by name at scan (26-column view).
SCAN_TYPED_FLIGHTS_SQL = """
SELECT
  id_basica, id_empresa, sg_empresa_iata, nm_empresa, nm_pais, id_arquivo, dt_referencia,
  nr_ano_referencia,
  CAST(NULLIF(nr_trimestre_referencia, '') AS INTEGER) AS nr_trimestre_referencia,
  CAST(NULLIF(nr_mes_referencia, '') AS INTEGER) AS nr_mes_referencia,
  id_aerodromo_origem, nm_aerodromo_origem, nm_municipio_origem, sg_uf_origem, nm_regiao_origem,
  id_aerodromo_destino, nm_aerodromo_destino, nm_municipio_destino, sg_uf_destino, nm_regiao_destino,
  nr_decolagem, nr_assentos_ofertados, nr_passag_pagos, kg_carga_paga, km_distancia, nr_horas_voadas
FROM voos_brutos
"""

# Reference SQL: the eight decimal-comma measures of every landed row as numbers.
DECIMAL_COMMA_MEASURES_SQL = "SELECT id_basica, " + ", ".join(
    f"CAST(regexp_replace(NULLIF({c}, ''), ',', '.') AS DOUBLE) AS {c}" for c in DECIMAL_COMMA_COLUMNS
) + " FROM voos_brutos"

# Reference SQL: departures text and its truncated whole number.
DEPARTURES_COUNT_SQL = """
SELECT id_basica, nr_decolagem,
  CAST(trunc(CAST(regexp_replace(nr_decolagem, ',', '.') AS DOUBLE)) AS INTEGER) AS quantidade
FROM voos_brutos
"""

# Reference SQL: carrier and airport ids read as integers.
KEY_CASTS_SQL = """
SELECT id_basica,
  CAST(NULLIF(id_empresa, '') AS INTEGER) AS id_empresa,
  CAST(NULLIF(id_aerodromo_origem, '') AS INTEGER) AS id_aerodromo_origem,
  CAST(NULLIF(id_aerodromo_destino, '') AS INTEGER) AS id_aerodromo_destino
FROM voos_brutos
"""

# Reference SQL: the flight date parsed only from exact yyyy-MM-dd text.
FLIGHT_DATE_SQL = """
SELECT id_basica, dt_referencia AS dt_texto,
  CASE WHEN regexp_full_match(dt_referencia, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(dt_referencia AS DATE) END AS dt_referencia
FROM voos_brutos
"""
