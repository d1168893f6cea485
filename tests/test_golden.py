"""The hand-worked case under both rule presets, and the empty variants."""

from collections import Counter

from pyspark.sql import functions as F

from tests import golden
from tidemark.plans.relocation import corrected_run, compat_run
from tidemark.settings import Box, Scenario


def _counter(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_reference_rules(spark):
    run = compat_run(golden.objects_df(spark), golden.samples_df(spark), golden.SCENARIO)
    assert run.total_evacuees.first()[0] == 2281
    plan = _counter(run.plan, ["place", "num_evacuees", "destination"])
    assert plan == Counter({
        ("Lowtown", 750, "Highburg"): 1, ("Lowtown", 250, "Waterworld"): 1,
        ("Edgeville", None, "Highburg"): 1,
        ("Midway", None, "Highburg"): 1, ("Midway", None, "Eastburg"): 1,
        ("Twin", 150, "Highburg"): 1, ("Twin", 50, "Waterworld"): 1,
        ("Fuzzy", None, "Highburg"): 1, ("Fuzzy", None, "Waterworld"): 1,
    })
    totals = _counter(run.totals, ["destination", "old_population", "new_population"])
    assert totals == Counter({("Highburg", 100000, 900): 1, ("Waterworld", 0, 300): 1})


def test_corrected_rules(spark):
    run = corrected_run(golden.objects_df(spark), golden.samples_df(spark), golden.SCENARIO)
    assert run.total_evacuees.first()[0] == 2581
    plan = _counter(run.plan, ["id", "share", "destination", "num_evacuees"])
    assert plan == Counter({
        (4, "city", "Highburg", 751): 1, (4, "harbour", "Waterworld", 250): 1,
        (5, "city", "Highburg", 400): 1,
        (6, "city", "Highburg", 80): 1,
        (7, "city", "Highburg", 150): 1, (7, "harbour", "Waterworld", 50): 1,
        (8, "city", "Highburg", 450): 1, (8, "harbour", "Waterworld", 150): 1,
        (9, "city", "Highburg", None): 1, (9, "harbour", "Waterworld", None): 1,
        (10, "city", "Highburg", 225): 1, (10, "harbour", "Waterworld", 75): 1,
    })
    totals = _counter(run.totals, ["destination_id", "destination", "old_population", "new_population"])
    assert totals == Counter({(1, "Highburg", 100000, 102056): 1, (None, "Waterworld", 0, 525): 1})
    planned = run.plan.agg(F.sum("num_evacuees")).first()[0]
    assert planned == 2581


def test_no_harbour(spark):
    objects = golden.objects_df(spark, drop_ids=(3, 10))
    ref = compat_run(objects, golden.samples_df(spark), golden.SCENARIO)
    assert ref.plan.count() == 0 and ref.totals.count() == 0
    cor = corrected_run(objects, golden.samples_df(spark), golden.SCENARIO)
    shares = {r.share for r in cor.plan.collect()}
    assert shares == {"city"}


def test_no_safe_city(spark):
    scenario = Scenario(100, Box(50.0, 54.0, 3.0, 8.0))
    ref = compat_run(golden.objects_df(spark), golden.samples_df(spark), scenario)
    assert ref.plan.count() == 0
    cor = corrected_run(golden.objects_df(spark), golden.samples_df(spark), scenario)
    rows = cor.plan.collect()
    assert rows and all(r.share == "none" and r.destination is None for r in rows)
    assert len({(r.type, r.id) for r in rows}) == len(rows)
    assert cor.totals.count() == 0


def test_nothing_floods(spark):
    scenario = Scenario(-50, Box(50.0, 54.0, 3.0, 8.0))
    for run in (compat_run, corrected_run):
        r = run(golden.objects_df(spark), golden.samples_df(spark), scenario)
        assert r.plan.count() == 0
        assert r.total_evacuees.first()[0] is None
