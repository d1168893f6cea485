"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Run on the small copy of the tables with NULLs, repeated rows and repeated
keys, and on the smallest regular folder.
"""

import pytest

from tests.compare import diff
from tidemark.plans import catalog
from tidemark.sql import oracle_queries

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    assert diff(getattr(catalog, name)(spark, folder), oracle_queries()[name], folder) == ""


@pytest.mark.parametrize("name", ["flood_relocation_plan", "flood_destination_totals",
                                  "flood_relocation_plan_corrected", "flood_destination_totals_corrected",
                                  "scenario_validation", "change_stream_apply"])
def test_smallest_folder(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    assert diff(getattr(catalog, name)(spark, folder), oracle_queries()[name], folder) == ""
