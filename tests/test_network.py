"""Hub ranks and route competition on networks small enough to work out by hand."""

import pytest

from aerolayer.plans.network import hub_rank, route_competition, route_weights

STAGED = "id_aerodromo_origem int, id_aerodromo_destino int, ano int, id_empresa int, passageiros int, quantidade_voos int"


def _plain_rank(links, damping=0.85):
    """Ranks by repetition over lists, from an even start."""
    nodes = sorted({a for o, d, _ in links for a in (o, d)})
    out = {a: sum(w for o, _, w in links if o == a) for a in nodes}
    rank = {a: 1 / len(nodes) for a in nodes}
    for _ in range(500):
        lost = sum(rank[a] for a in nodes if not out[a])
        rank = {
            a: (1 - damping + damping * lost) / len(nodes) + damping * sum(rank[o] * w / out[o] for o, d, w in links if d == a)
            for a in nodes
        }
    return rank


@pytest.mark.parametrize("links", [
    [(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 3, 2), (1, 4, 1)],  # a link to itself, and an airport without departures
    [(1, 2, 5)],
    [(k, k + 1, 1) for k in range(1, 12)] + [(12, 1, 7)],  # ranks go round in a ring
    [(1, 2, 1), (2, 1, 1), (3, 4, 1), (4, 3, 1), (5, 3, 2)],  # two parts that do not meet
])
def test_ranks_match_a_plain_solution(spark, links):
    got = {r.id_aerodromo: r.importancia for r in hub_rank(spark.createDataFrame(links, "origem int, destino int, voos long")).collect()}
    assert got == pytest.approx(_plain_rank(links), rel=1e-8)
    assert sum(got.values()) == pytest.approx(1)


def test_links_need_known_airports_and_departures(spark):
    rows = [(1, 2, 2020, 7, 10, 2), (1, 2, 2021, 7, 10, 1), (2, 1, 2020, 7, 10, 0), (0, 1, 2020, 7, 1, 1), (None, 1, 2020, 7, 1, 1)]
    weights = route_weights(spark.createDataFrame(rows, STAGED))
    assert [tuple(r) for r in weights.collect()] == [(1, 2, 3)]
    assert hub_rank(weights.where("false")).count() == 0


def test_competition_counts_carriers_with_passengers(spark):
    rows = [
        (1, 2, 2020, 7, 60, 1), (1, 2, 2020, 8, 30, 1), (1, 2, 2020, 8, 10, 1), (1, 2, 2020, 9, 5, 1), (1, 2, 2020, 9, -5, 1),
        (2, 1, 2020, 9, 50, 1), (2, 1, 2020, 8, 50, 1), (2, 1, None, 8, 3, 1), (0, 1, 2020, 7, 9, 1), (3, 1, 2020, 7, 0, 1),
    ]
    got = sorted((tuple(r) for r in route_competition(spark.createDataFrame(rows, STAGED)).collect()), key=str)
    assert got == [(1, 2, 2020, 2, 7, 60.0, 5200.0), (2, 1, 2020, 2, 8, 50.0, 5000.0), (2, 1, None, 1, 8, 100.0, 10000.0)]
