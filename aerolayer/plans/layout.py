"""Column layout of the flight tables: names, scan types and layer schemas.

The names are the data contract of the civil-aviation feed (Portuguese
prefixes: ``id_``/``nr_`` number, ``nm_`` name, ``sg_`` code, ``dt_`` date,
``kg_`` kilograms, ``km_`` kilometres, ``lt_`` litres) and are kept as-is.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 61 columns of a raw delivery file, in file order.
RAW_COLUMNS: tuple[str, ...] = (
    "id_basica", "id_empresa", "sg_empresa_icao", "sg_empresa_iata", "nm_empresa", "nm_pais",
    "id_tipo_linha", "id_arquivo", "id_di", "cd_di", "nr_voo", "nr_singular", "nr_chave",
    "nr_linha", "nr_ano_mes_referencia", "dt_referencia", "nr_ano_referencia",
    "nr_semestre_referencia", "nr_trimestre_referencia", "nr_mes_referencia",
    "nr_semana_referencia", "nr_dia_referencia", "nr_ano_partida_real",
    "nr_semestre_partida_real", "nr_trimestre_partida_real", "id_aerodromo_origem",
    "nm_aerodromo_origem", "nm_municipio_origem", "sg_uf_origem", "nm_regiao_origem",
    "id_aerodromo_destino", "nm_aerodromo_destino", "nm_municipio_destino", "sg_uf_destino",
    "nm_regiao_destino", "nr_escala_destino", "nr_decolagem", "nr_assentos_ofertados",
    "nr_passag_pagos", "nr_passag_gratis", "kg_bagagem_livre", "kg_bagagem_excesso",
    "kg_carga_paga", "kg_carga_gratis", "kg_correio", "kg_payload", "kg_peso",
    "lt_combustivel", "km_distancia", "nr_horas_voadas", "nr_velocidade_media",
    "nr_pax_gratis_km", "nr_carga_paga_km", "nr_carga_gratis_km", "nr_correio_km",
    "nr_bagagem_paga_km", "nr_bagagem_gratis_km", "nr_ask", "nr_rpk", "nr_atk", "nr_rtk",
)

RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Scan-time types, applied by column name: whole-number calendar and flight
# fields, and plain-number measures (the feed writes these without commas).
SCAN_INT_COLUMNS: tuple[str, ...] = (
    "nr_mes_referencia", "nr_dia_referencia", "nr_voo", "nr_semestre_referencia",
    "nr_trimestre_referencia", "nr_semana_referencia", "nr_escala_destino",
)
SCAN_DOUBLE_COLUMNS: tuple[str, ...] = (
    "lt_combustivel", "kg_bagagem_livre", "kg_bagagem_excesso", "kg_carga_gratis",
    "kg_correio", "kg_peso", "nr_pax_gratis_km", "nr_carga_gratis_km", "nr_correio_km",
    "nr_bagagem_paga_km", "nr_ask", "nr_rpk", "nr_atk", "nr_rtk",
)

# Measures the feed writes with a decimal comma; cleaning repairs and reads them.
DECIMAL_COMMA_COLUMNS: tuple[str, ...] = (
    "nr_horas_voadas", "nr_velocidade_media", "nr_carga_paga_km", "nr_bagagem_gratis_km",
    "nr_assentos_ofertados", "kg_payload", "kg_carga_paga", "km_distancia",
)
# Departures: decimal-comma text read as a truncated whole number.
DEPARTURES_COLUMN = "nr_decolagem"
# Identifier texts cast strictly to integers.
STRICT_INT_KEY_COLUMNS: tuple[str, ...] = ("id_empresa", "id_aerodromo_origem", "id_aerodromo_destino")
# Texts copied under an ``nm_`` name (the originals stay).
ALIAS_COPIES: tuple[tuple[str, str], ...] = (
    ("nr_ano_mes_referencia", "nm_ano_mes_referencia"),
    ("nr_chave", "nm_chave"),
    ("nr_singular", "nm_singular"),
)
# Cleaning drops rows missing any of these.
REQUIRED_RAW_KEYS: tuple[str, ...] = ("id_basica", "id_empresa")

# The 26 columns that the raw, typed and cleaned views show.
FLIGHT_VIEW_COLUMNS: tuple[str, ...] = (
    "id_basica", "id_empresa", "sg_empresa_iata", "nm_empresa", "nm_pais", "id_arquivo",
    "dt_referencia", "nr_ano_referencia", "nr_trimestre_referencia", "nr_mes_referencia",
    "id_aerodromo_origem", "nm_aerodromo_origem", "nm_municipio_origem", "sg_uf_origem",
    "nm_regiao_origem", "id_aerodromo_destino", "nm_aerodromo_destino", "nm_municipio_destino",
    "sg_uf_destino", "nm_regiao_destino", "nr_decolagem", "nr_assentos_ofertados",
    "nr_passag_pagos", "kg_carga_paga", "km_distancia", "nr_horas_voadas",
)


def cleaned_type(name: str) -> T.DataType:
    """Type of a cleaned-store column."""
    if name in SCAN_INT_COLUMNS or name in STRICT_INT_KEY_COLUMNS or name == DEPARTURES_COLUMN:
        return T.IntegerType()
    if name in SCAN_DOUBLE_COLUMNS or name in DECIMAL_COMMA_COLUMNS:
        return T.DoubleType()
    if name == "dt_referencia":
        return T.DateType()
    return T.StringType()


CLEANED_COLUMNS: tuple[str, ...] = RAW_COLUMNS + tuple(copy for _, copy in ALIAS_COPIES)
CLEANED_SCHEMA = T.StructType([T.StructField(c, cleaned_type(c), True) for c in CLEANED_COLUMNS])

# Silver table: 25 typed columns, in table order.
SILVER_SCHEMA = T.StructType([
    T.StructField("id_basica", T.StringType()),
    T.StructField("id_empresa", T.IntegerType()),
    T.StructField("nm_empresa", T.StringType()),
    T.StructField("sg_empresa_iata", T.StringType()),
    T.StructField("nm_pais", T.StringType()),
    T.StructField("id_aerodromo_origem", T.IntegerType()),
    T.StructField("nm_aerodromo_origem", T.StringType()),
    T.StructField("nm_municipio_origem", T.StringType()),
    T.StructField("sg_uf_origem", T.StringType()),
    T.StructField("nm_regiao_origem", T.StringType()),
    T.StructField("id_aerodromo_destino", T.IntegerType()),
    T.StructField("nm_aerodromo_destino", T.StringType()),
    T.StructField("nm_municipio_destino", T.StringType()),
    T.StructField("sg_uf_destino", T.StringType()),
    T.StructField("nm_regiao_destino", T.StringType()),
    T.StructField("dt_referencia", T.DateType()),
    T.StructField("nr_ano_referencia", T.IntegerType()),
    T.StructField("nr_trimestre_referencia", T.IntegerType()),
    T.StructField("nr_mes_referencia", T.IntegerType()),
    T.StructField("nr_decolagem", T.IntegerType()),
    T.StructField("nr_passag_pagos", T.DoubleType()),
    T.StructField("kg_carga_paga", T.DoubleType()),
    T.StructField("nr_horas_voadas", T.DoubleType()),
    T.StructField("km_distancia", T.DoubleType()),
    T.StructField("nr_assentos_ofertados", T.DoubleType()),
])
SILVER_COLUMNS: tuple[str, ...] = tuple(f.name for f in SILVER_SCHEMA.fields)

# The airport columns of one side of a route.
ORIGIN_COLUMNS: tuple[str, ...] = (
    "id_aerodromo_origem", "nm_aerodromo_origem", "nm_municipio_origem", "sg_uf_origem",
    "nm_regiao_origem",
)
DESTINATION_COLUMNS: tuple[str, ...] = (
    "id_aerodromo_destino", "nm_aerodromo_destino", "nm_municipio_destino", "sg_uf_destino",
    "nm_regiao_destino",
)

# Season label of each calendar quarter; any other quarter has no label.
SEASON_BY_QUARTER: dict[int, str] = {
    1: "Q1 - Verão/Carnaval",
    2: "Q2 - Outono",
    3: "Q3 - Inverno/Férias",
    4: "Q4 - Primavera/Natal",
}
# Season values the staging check accepts (the four labels and the unknown marker).
ACCEPTED_SEASONS: tuple[str, ...] = (
    "Q1 - Verão/Carnaval", "Q2 - Outono", "Q3 - Inverno/Férias", "Q4 - Primavera/Natal",
    "Desconhecido",
)

# Catalog names.
SILVER_NAMESPACE = "silver"
SILVER_TABLE = "anac_voos"
STAGING_NAMESPACE = "staging"
STAGING_VIEW = "stg_voos"
GOLD_NAMESPACE = "gold"
CARRIER_MART_TABLE = "mart_voos_por_empresa"
ROUTE_MART_TABLE = "mart_voos_por_rota"
QUARANTINE_NAMESPACE = "quarantine"
REJECTED_TABLE = "voos_rejeitados"
