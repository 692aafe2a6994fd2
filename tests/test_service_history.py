"""Service periods and traffic trends, with rows worked out by hand."""

from datetime import date

from aerolayer.plans.service_history import carrier_traffic_trend, route_service_periods

STAGED = "id_aerodromo_origem int, id_aerodromo_destino int, id_empresa int, dt_referencia date, quantidade_voos int, passageiros int"


def test_a_month_without_departures_ends_a_period(spark):
    rows = [
        (1, 2, 7, date(2019, 12, 31), 1, 10), (1, 2, 7, date(2020, 1, 1), 2, 20), (1, 2, 8, date(2020, 1, 31), 0, 5),
        (1, 2, 7, date(2020, 2, 29), 0, 99),  # passengers, but no departure
        (1, 2, 7, date(2020, 5, 3), 1, 1), (2, 1, 7, date(2020, 5, 3), 1, 2),
        (0, 2, 7, date(2020, 5, 3), 1, 1), (None, 2, 7, date(2020, 5, 3), 1, 1), (3, 4, 7, date(2020, 5, 3), 0, 1),
    ]
    got = route_service_periods(spark.createDataFrame(rows, STAGED))
    assert sorted(map(tuple, got.collect())) == [
        (1, 2, date(2019, 12, 1), date(2020, 1, 1), 2, 3, 35, None),
        (1, 2, date(2020, 5, 1), date(2020, 5, 1), 1, 1, 1, 3),
        (2, 1, date(2020, 5, 1), date(2020, 5, 1), 1, 1, 2, None),
    ]


def test_a_late_row_joins_two_periods(spark):
    rows = [(1, 2, 7, date(2020, m, 31), 1, m) for m in (1, 3)]
    assert route_service_periods(spark.createDataFrame(rows, STAGED)).count() == 2
    joined = route_service_periods(spark.createDataFrame([*rows, (1, 2, 9, date(2020, 2, 1), 1, 0)], STAGED))
    assert [tuple(r)[2:] for r in joined.collect()] == [(date(2020, 1, 1), date(2020, 3, 1), 3, 3, 4, None)]


def test_trend_fills_months_and_compares_years(spark):
    rows = [(1, 2, 7, date(2019, 1, 5), 1, 40), (1, 2, 7, date(2019, 1, 5), 1, 40), (1, 2, 7, date(2020, 1, 9), 1, 100),
            (1, 2, 7, date(2020, 2, 9), 1, 6), (1, 2, 8, date(2020, 2, 9), 1, 3)]
    got = {(r.id_empresa, r.mes_inicio): tuple(r)[2:] for r in carrier_traffic_trend(spark.createDataFrame(rows, STAGED)).collect()}
    assert len(got) == 15
    assert got[7, date(2019, 1, 1)] == (80, None, None, None)
    assert got[7, date(2019, 11, 1)] == (0, None, None, None)
    assert got[7, date(2019, 12, 1)] == (0, 80, None, None)
    assert got[7, date(2020, 1, 1)] == (100, 100, 80, 25.0)
    assert got[7, date(2020, 2, 1)] == (6, 106, 0, None)
    assert got[8, date(2020, 2, 1)] == (3, None, None, None)
