"""Passengers predicted from what is known before departure."""

import os
from datetime import date

from aerolayer.plans.layout import SILVER_SCHEMA
from aerolayer.plans.passenger_model import predict_latest_year
from aerolayer.plans.silver import silver_flights
from frames import data_dir
from pyspark.sql import functions as F


def _flight(**values):
    row = {f.name: None for f in SILVER_SCHEMA.fields} | {"id_basica": "1", "id_empresa": 1, "dt_referencia": date(2020, 1, 5)} | values
    return tuple(row[f.name] for f in SILVER_SCHEMA.fields)


def test_error_is_well_below_that_of_the_mean(spark, tmp_path):
    silver = silver_flights(spark, os.path.join(data_dir(), "sf0.01")).cache()
    got = predict_latest_year(silver, str(tmp_path)).cache()
    year = got.select(F.year("dt_referencia")).distinct().collect()
    assert year == silver.select(F.max(F.year("dt_referencia"))).collect()
    assert got.count() == silver.where(F.year("dt_referencia") == year[0][0]).where("nr_passag_pagos is not null").count()
    mean = silver.where(F.year("dt_referencia") < year[0][0]).agg(F.avg("nr_passag_pagos")).first()[0]
    error, guess = got.agg(F.avg(F.abs(F.col("previsao") - F.col("passageiros"))), F.avg(F.abs(mean - F.col("passageiros")))).first()
    assert error <= 0.5 * guess


def test_unknown_values_are_scored_and_one_year_alone_is_not(spark, tmp_path):
    past = [_flight(nr_assentos_ofertados=float(s), nr_passag_pagos=0.5 * s, dt_referencia=date(2019, 1 + s % 12, 3)) for s in range(50, 150)]
    odd = [
        _flight(id_basica="2", id_empresa=99, nr_passag_pagos=60.0, nr_assentos_ofertados=120.0),
        _flight(id_basica="3", id_empresa=None, nr_passag_pagos=1.0),
        _flight(id_basica="4", nr_passag_pagos=1.0, nr_assentos_ofertados=1e300),
        _flight(id_basica="5", nr_assentos_ofertados=10.0), _flight(id_basica="6", dt_referencia=None, nr_passag_pagos=3.0),
    ]
    got = {r.id_basica: r.previsao for r in predict_latest_year(spark.createDataFrame(past + odd, SILVER_SCHEMA), str(tmp_path)).collect()}
    assert sorted(got) == ["2", "3", "4"] and all(abs(v) < 1000 for v in got.values()) and abs(got["2"] - 60) < 10
    assert predict_latest_year(spark.createDataFrame(odd[:1], SILVER_SCHEMA), str(tmp_path)).count() == 0
