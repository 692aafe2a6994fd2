"""Small hand-built flight rows for tests.

Values are made up for the tests; odd rows (NULL keys, bad dates, decimal
commas, blank regions, repeated lines) are included on purpose.
"""

from __future__ import annotations

from aerolayer.plans.layout import RAW_COLUMNS


def raw_row(**values) -> tuple:
    """A 61-column raw text row; unspecified columns get plain defaults."""
    base = {c: None for c in RAW_COLUMNS}
    base.update({
        "id_basica": "1000000001", "id_empresa": "1001", "nm_empresa": "ALFA LINHAS", "sg_empresa_iata": "AL",
        "nm_pais": "BRASIL", "id_arquivo": "500000001", "dt_referencia": "2020-01-15",
        "nr_ano_mes_referencia": "2020-01", "nr_ano_referencia": "2020", "nr_trimestre_referencia": "1",
        "nr_mes_referencia": "1", "id_aerodromo_origem": "101", "nm_municipio_origem": "CIDADE A",
        "nm_regiao_origem": "SUL", "id_aerodromo_destino": "102", "nm_municipio_destino": "CIDADE B",
        "nm_regiao_destino": "NORTE", "nr_decolagem": "1", "nr_passag_pagos": "100",
        "nr_assentos_ofertados": "180,0", "kg_carga_paga": "1000,50", "km_distancia": "500",
        "nr_horas_voadas": "1,50", "nr_chave": "k", "nr_singular": "1",
    })
    base.update(values)
    return tuple(base[c] for c in RAW_COLUMNS)


def raw_frame(spark, rows):
    from aerolayer.plans.layout import RAW_TEXT_SCHEMA

    return spark.createDataFrame(rows, RAW_TEXT_SCHEMA)
