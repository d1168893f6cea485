"""Approximate reports against exact answers computed by brute force."""

import duckdb

from tidemark.plans import catalog
from tidemark.sql.reference import _cell


def _exact(sql, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW elevation_samples AS SELECT * FROM read_parquet('{folder}/elevation_samples.parquet')")
    return con.sql(sql).fetchall()


def test_distinct_cells_per_tile_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r.tile: r.cells_estimate for r in catalog.approx_distinct_cells_per_tile(spark, folder).collect()}
    exact = dict(_exact(f"""SELECT tile, count(DISTINCT {_cell('lat', 'lon')}) FROM elevation_samples
                            WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY tile""", folder))
    assert set(got) == set(exact)
    errors = []
    for tile, n in exact.items():
        if n < 1000:
            assert got[tile] == n, tile
        errors.append(abs(got[tile] - n) / n)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.tile: r for r in catalog.approx_elevation_quantiles(spark, folder).collect()}
    rows = _exact("""SELECT tile, list(elevation ORDER BY elevation) FROM elevation_samples
                     WHERE elevation IS NOT NULL AND elevation <> -9999 AND elevation BETWEEN -500 AND 9000
                     GROUP BY tile""", folder)
    assert set(got) == {t for t, _ in rows}
    for tile, values in rows:
        n = len(values)
        assert got[tile].clean_samples == n
        for q, v in ((0.5, got[tile].p50), (0.9, got[tile].p90)):
            # Ranks (1-based) holding the reported value, against the exact rank q * n.
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (tile, q)
