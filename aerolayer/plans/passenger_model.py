"""Passengers of a flight learned from past years, from what is known before departure.

A linear model over the seats offered and the carrier, airports, month and
weekday is learned on all earlier years, stored, and loaded again to score the
latest year.  Spark's solver sums the normal equations inside each task, so
learning is a few passes over the rows and needs no sample.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.plans.silver import silver_flights
from aerolayer.sources.workspace import Workspace

#: Slots that category values are hashed to; the solver keeps their square in memory.
SLOTS = 1024
CATEGORIES = ("empresa", "origem", "destino", "mes", "dia_semana")
MEASURES = ("assentos", "sem_assentos")


def with_features(silver: DataFrame) -> DataFrame:
    """Silver rows with the model's inputs; an unknown value is a category of its own."""
    def category(value) -> F.Column:
        return F.coalesce(value.cast("string"), F.lit("?"))

    seats = F.col("nr_assentos_ofertados")
    known = seats.between(0, 2000)  # no aircraft has more
    return silver.withColumns({
        "empresa": category(F.col("id_empresa")),
        "origem": category(F.col("id_aerodromo_origem")),
        "destino": category(F.col("id_aerodromo_destino")),
        "mes": category(F.month("dt_referencia")),
        "dia_semana": category(F.dayofweek("dt_referencia")),
        "assentos": F.when(known, seats).otherwise(0.0),
        "sem_assentos": F.when(known, 0.0).otherwise(1.0),
    })


def learn_passengers(flights: DataFrame) -> PipelineModel:
    """The model of ``nr_passag_pagos`` over silver rows that have it."""
    hasher = FeatureHasher(inputCols=[*CATEGORIES, *MEASURES], outputCol="entradas", numFeatures=SLOTS, categoricalCols=list(CATEGORIES))
    line = LinearRegression(featuresCol="entradas", labelCol="nr_passag_pagos", predictionCol="previsao", regParam=0.001, solver="normal")
    return Pipeline(stages=[hasher, line]).fit(with_features(flights))


def predict_passengers(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Silver rows with ``previsao``, the passengers that the model expects."""
    return model.transform(with_features(flights)).select(*flights.columns, "previsao")


def predict_latest_year(silver: DataFrame, models_folder: str) -> DataFrame:
    """Learn from the years before the latest one, keep the model, and predict the latest year.

    The model is written to a new folder under ``models_folder`` and read back
    from there.  Without earlier years nothing is learned and the result is empty.
    """
    usable = silver.where(F.col("dt_referencia").isNotNull() & F.col("nr_passag_pagos").isNotNull())
    first, last = usable.agg(F.min(F.year("dt_referencia")), F.max(F.year("dt_referencia"))).first()
    latest = usable.where(F.year("dt_referencia") == last)
    columns = ("id_basica", "id_empresa", "dt_referencia", F.col("nr_passag_pagos").alias("passageiros"))
    if first == last:
        return latest.where(F.lit(False)).select(*columns, F.lit(None).cast("double").alias("previsao"))
    folder = f"{models_folder}/ate-{last - 1}-{uuid.uuid4().hex[:12]}"
    learn_passengers(usable.where(F.year("dt_referencia") < last)).write().save(folder)
    return predict_passengers(PipelineModel.load(folder), latest).select(*columns, "previsao")


def predict_flight_passengers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the passengers of the latest year's flights of the landed table."""
    return predict_latest_year(silver_flights(spark, sf_dir), Workspace.from_session(spark).path("models", "passengers"))
