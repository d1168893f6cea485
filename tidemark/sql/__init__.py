"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant in :mod:`tidemark.sql.reference` is one query written as plain
SQL over the tables registered as views under their names
(``map_objects``, ``elevation_samples``, ``object_changes``, ``scenarios``).
The SQL pairs every flooded place with every city, so it is only for
checking results on small data; the Spark jobs never do that.
"""

from tidemark.sql.reference import REFERENCE_SQL


def oracle_queries() -> dict[str, str]:
    return dict(REFERENCE_SQL)
