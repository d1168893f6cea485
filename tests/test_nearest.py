"""The grid nearest-neighbour join against brute force, with ties and far points."""

import math
import random

import pytest

from tidemark.operators import nearest
from tidemark.operators.nearest import nearest_targets


def _brute(points, targets):
    out = {}
    for lat, lon in points:
        ds = [(math.sqrt((lat - a) ** 2 + (lon - b) ** 2), k) for k, a, b in targets]
        best = min(d for d, _ in ds)
        out[(lat, lon)] = (best, sorted(k for d, k in ds if d == best))
    return out


def _data(seed=3):
    rnd = random.Random(seed)
    targets = [(i, round(50 + rnd.random() * 4, 3), round(3 + rnd.random() * 5, 3)) for i in range(60)]
    targets.append((60, targets[5][1], targets[5][2]))  # an exact duplicate position: a tie
    points = [(round(50 + rnd.random() * 4, 3), round(3 + rnd.random() * 5, 3)) for _ in range(200)]
    points += [(0.0, 0.0), (-33.9, 151.2), (53.1, 3.2)]  # far away points need several rounds
    points.append((targets[5][1], targets[5][2]))  # distance zero to two tied targets
    return points, targets


def test_winner_matches_brute_force(spark, scratch):
    points, targets = _data()
    pdf = spark.createDataFrame(points, "lat double, lon double")
    tdf = spark.createDataFrame(targets, "k long, t_lat double, t_lon double")
    got = nearest_targets(pdf, tdf, order_by=["k"], state_dir=f"{scratch}/a", start_h=0.05).collect()
    brute = _brute(points, targets)
    assert len(got) == len(brute)
    for r in got:
        best, ks = brute[(r.lat, r.lon)]
        assert r.distance == best
        assert r.k == ks[0]


def test_ties_match_brute_force(spark, scratch):
    points, targets = _data(5)
    pdf = spark.createDataFrame(points, "lat double, lon double")
    tdf = spark.createDataFrame(targets, "k long, t_lat double, t_lon double")
    got = nearest_targets(pdf, tdf, ties=True, state_dir=f"{scratch}/b", start_h=0.01).collect()
    by_point = {}
    for r in got:
        by_point.setdefault((r.lat, r.lon), []).append(r.k)
    brute = _brute(points, targets)
    assert {p: sorted(v) for p, v in by_point.items()} == {p: ks for p, (_, ks) in brute.items()}


def test_result_does_not_depend_on_start_size(spark, scratch):
    points, targets = _data(11)
    pdf = spark.createDataFrame(points, "lat double, lon double")
    tdf = spark.createDataFrame(targets, "k long, t_lat double, t_lon double")
    results = []
    for i, h in enumerate((0.001, 0.3, 100.0)):
        rows = nearest_targets(pdf, tdf, order_by=["k"], state_dir=f"{scratch}/c{i}", start_h=h).collect()
        results.append(sorted((r.lat, r.lon, r.k, r.distance) for r in rows))
    assert results[0] == results[1] == results[2]


def test_groups_are_searched_separately(spark, scratch):
    pdf = spark.createDataFrame([(1, 52.0, 4.0), (2, 52.0, 4.0)], "g int, lat double, lon double")
    tdf = spark.createDataFrame([(1, 10, 52.0, 4.1), (2, 20, 52.0, 6.0)], "g int, k long, t_lat double, t_lon double")
    rows = nearest_targets(pdf, tdf, order_by=["k"], group=["g"], state_dir=f"{scratch}/d").collect()
    assert sorted((r.g, r.k) for r in rows) == [(1, 10), (2, 20)]


def test_empty_targets_give_no_rows(spark, scratch):
    pdf = spark.createDataFrame([(52.0, 4.0)], "lat double, lon double")
    tdf = spark.createDataFrame([], "k long, t_lat double, t_lon double")
    assert nearest_targets(pdf, tdf, state_dir=f"{scratch}/e").count() == 0


def test_resume_reuses_finished_rounds(spark, scratch):
    points, targets = _data(13)
    pdf = spark.createDataFrame(points, "lat double, lon double")
    tdf = spark.createDataFrame(targets, "k long, t_lat double, t_lon double")
    state = f"{scratch}/f"
    first = sorted(tuple(r) for r in nearest_targets(pdf, tdf, order_by=["k"], state_dir=state, start_h=0.01).collect())
    again = sorted(tuple(r) for r in nearest_targets(pdf, tdf, order_by=["k"], state_dir=state, start_h=0.01).collect())
    assert first == again


def test_saved_rounds_serve_only_the_same_inputs(spark, scratch):
    points = spark.createDataFrame([(52.0, 5.0), (52.4, 5.5)], "lat double, lon double")
    cities = spark.createDataFrame([("near", 52.01, 5.0), ("far", 53.0, 6.0)], "city string, t_lat double, t_lon double")
    first = nearest_targets(points, cities, state_dir=f"{scratch}/state")
    assert {r.city for r in first.collect()} == {"near"}
    rest = nearest_targets(points, cities.where("city = 'far'"), state_dir=f"{scratch}/state")
    assert {r.city for r in rest.collect()} == {"far"}


@pytest.mark.parametrize("ties", [False, True])
@pytest.mark.parametrize("copies", [1, 5])
def test_search_is_the_same_when_targets_are_not_broadcast(spark, scratch, ties, copies):
    points, targets = _data(17)
    # Once more positions than targets, once fewer: either side may be the repeated one.
    targets = [(k + 100 * i, a, b) for i in range(copies) for k, a, b in targets]
    pdf = spark.createDataFrame(points, "lat double, lon double")
    tdf = spark.createDataFrame(targets, "k long, t_lat double, t_lon double")
    found = nearest_targets(pdf, tdf, order_by=["k"], ties=ties, state_dir=scratch, start_h=2.0, broadcast_rows=0)
    by_point = {}
    for r in found.collect():
        by_point.setdefault((r.lat, r.lon), []).append(r.k)
    expected = {p: ks if ties else ks[:1] for p, (_, ks) in _brute(points, targets).items()}
    assert {p: sorted(ks) for p, ks in by_point.items()} == expected


@pytest.mark.parametrize("copies", [2, 5])
def test_only_targets_near_open_positions_are_shuffled(spark, scratch, monkeypatch, copies):
    points, targets = _data(19)
    targets = [(k + 100 * i, a, b) for i in range(copies) for k, a, b in targets] + [(900, -80.0, -170.0)]
    pdf = spark.createDataFrame(points, "lat double, lon double")
    tdf = spark.createDataFrame(targets, "k long, t_lat double, t_lon double")
    shuffled = []

    def near(rows, positions, cell):
        kept = keep(rows, positions, cell)
        shuffled.append((kept.count(), kept.where("k = 900").count()))
        return kept

    keep = nearest._near_positions
    monkeypatch.setattr(nearest, "_near_positions", near)
    rows = nearest_targets(pdf, tdf, order_by=["k"], state_dir=scratch, start_h=60.0, broadcast_rows=100).collect()
    assert shuffled[0][0] > 0 and shuffled[0][1] == 0
    assert {(r.lat, r.lon): r.k for r in rows} == {p: ks[0] for p, (_, ks) in _brute(points, targets).items()}
