"""tidemark: sea-level relocation planning on Spark.

From a map extract (settlements, harbours, ways, relations) and terrain
elevation samples, tidemark bins points into hexagonal cells, estimates each
settlement's elevation, finds the places that flood at a given sea level,
routes their people to the nearest safe city or harbour and writes a
relocation plan with population totals per destination.  Every step is a lazy
DataFrame -> DataFrame operator built from native Spark expressions, so
Catalyst can push filters into the scans and keep the work in whole-stage
codegen.

Subpackages:

* ``sources``   -- fixed-schema readers for the extract, samples, change stream
                   and scenarios, tolerant of unreadable files.
* ``functions`` -- column expressions: hexagonal cells, planar distance,
                   lenient integer parsing.
* ``operators`` -- the relational building blocks (places, elevation, flood
                   selection, nearest-neighbour join, relocation, audits).
* ``plans``     -- end-to-end jobs (relocation, scenarios, sweeps) and the
                   named queries that read a data folder.
* ``streaming`` -- Structured Streaming jobs over the map-edit stream.
"""

from tidemark.settings import Box, Rules, Scenario, COMPAT, CORRECTED

__all__ = ["Box", "Rules", "Scenario", "COMPAT", "CORRECTED"]
