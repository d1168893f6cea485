"""People sent to a city without a name: counted under the legacy rules, not named in the corrected totals."""

from tidemark.operators.relocation import compat_destination_totals, corrected_totals


def test_legacy_totals_count_unnamed_cities(spark):
    shares = spark.createDataFrame(
        [("a", 75, None, 1000), ("b", 10, None, 1000), ("c", 5, "Delft", None), ("a", 25, "Waterworld", 0)],
        "place string, num_evacuees int, destination string, old_population int",
    )
    rows = {tuple(r) for r in compat_destination_totals(shares).collect()}
    assert rows == {(None, 1000, 85), ("Delft", None, 5), ("Waterworld", 0, 25)}


def test_corrected_totals_leave_out_unnamed_cities(spark):
    plan = spark.createDataFrame(
        [("city", "node", 1, None, 10, 5), ("city", "node", 2, "Delft", 10, 5), ("harbour", None, None, "Waterworld", 0, 2)],
        "share string, destination_type string, destination_id long, destination string, old_population int, num_evacuees int",
    )
    rows = {tuple(r) for r in corrected_totals(plan).collect()}
    assert rows == {(2, "Delft", 10, 15), (None, "Waterworld", 0, 2)}
