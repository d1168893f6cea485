"""The command-line job: argument checks, inputs addressed by region, both output layouts."""

import pytest

from tests import golden
from tidemark.plans.relocation import main, parse_sea_level


def test_sea_level_must_be_a_whole_number():
    assert parse_sea_level(" 12 ") == 12
    assert parse_sea_level("-3") == -3
    for bad in ("12.5", "twelve", "", "1e2"):
        with pytest.raises(SystemExit) as err:
            parse_sea_level(bad)
        assert err.value.code == 1


def _inputs(spark, scratch):
    golden.objects_df(spark).write.orc(f"{scratch}/extracts/testland.orc")
    golden.samples_df(spark).repartition(2).write.parquet(f"{scratch}/samples")


def test_compat_run_writes_the_original_layout(spark, scratch, capsys):
    _inputs(spark, scratch)
    main(["10", "testland", "50", "54", "3", "8", "run1", "--objects", f"{scratch}/extracts",
          "--samples", f"{scratch}/samples", "--out", f"{scratch}/out", "--rules", "compat"])
    assert "Population that need to move: 2281" in capsys.readouterr().out
    assert spark.read.orc(f"{scratch}/out/run1_excellent1.orc").count() == 9
    assert spark.read.orc(f"{scratch}/out/run1_excellent2.orc").count() == 2
