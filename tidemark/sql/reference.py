"""Reference SQL for the named queries, in DuckDB's dialect.

The fragments below are common table expressions shared by several
queries; each query constant is one complete statement.  Parameters are the
standard scenario: sea level 12, strict sample box latitude (50, 54) and
longitude (3, 8), hexagonal cells at resolution 9.
"""

from tidemark.functions.geo import hex_scales

KU, KV = hex_scales(9)
KINDS = "('city', 'town', 'village', 'hamlet')"


def _cell(lat: str, lon: str) -> str:
    """Hexagonal cell id of (lat, lon), as in ``tidemark.functions.geo.hex_cell``."""
    u = f"(radians({lon}) * {KU!r})"
    v = f"(sin(radians({lat})) * {KV!r})"
    au, av = f"floor({u} + 0.5)", f"floor({v} + 0.5)"
    bu, bv = f"(floor({u}) + 0.5)", f"(floor({v}) + 0.5)"
    take_a = f"(({u} - {au}) * ({u} - {au}) + 3 * ({v} - {av}) * ({v} - {av}) <= " \
             f"({u} - {bu}) * ({u} - {bu}) + 3 * ({v} - {bv}) * ({v} - {bv}))"
    col = f"CAST(CASE WHEN {take_a} THEN 2 * {au} ELSE 2 * {bu} END AS BIGINT)"
    row = f"CAST(CASE WHEN {take_a} THEN 2 * {av} ELSE 2 * {bv} END AS BIGINT)"
    return f"(CAST(9 AS BIGINT) * 72057594037927936 + ({row} + 134217728) * 268435456 + ({col} + 134217728))"


def _parse(text: str) -> str:
    """Lenient population parsing, as in ``tidemark.functions.parse.parse_population``."""
    whole = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
    frac = r"^\s*[+-]?\.[0-9]+\s*$"
    return (
        f"(CASE WHEN regexp_matches({text}, '{whole}') "
        f"THEN TRY_CAST(regexp_extract({text}, '{whole}', 1) AS INTEGER) "
        f"WHEN regexp_matches({text}, '{frac}') THEN 0 END)"
    )


def _dist(a_lat, a_lon, b_lat, b_lon) -> str:
    return f"sqrt(({a_lat} - {b_lat}) * ({a_lat} - {b_lat}) + ({a_lon} - {b_lon}) * ({a_lon} - {b_lon}))"


# --- shared fragments ------------------------------------------------------------

# Map objects with the four tags the job reads as columns.
OBJECTS = """objs AS (
  SELECT id, type, lat, lon, version,
         tags['name'] AS t_name, tags['place'] AS t_place,
         tags['population'] AS t_population, tags['harbour'] AS t_harbour
  FROM map_objects)"""

LATEST_OBJECTS = """latest AS (
  SELECT * FROM objs QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC) = 1)"""

SELECTED = f"""(lat IS NOT NULL AND lon IS NOT NULL
    AND coalesce(t_harbour = 'yes' OR (t_population IS NOT NULL AND t_place IN {KINDS}), false))"""

COMPAT_PLACES = f"""places AS (
  SELECT id, type, t_name AS place, {_parse('t_population')} AS num_evacuees, lat, lon,
         (t_place = 'city') AS city_type, (t_harbour IS NOT NULL) AS harbour
  FROM objs WHERE {SELECTED})"""

CORRECTED_PLACES = f"""places AS (
  SELECT id, type, t_name AS place, {_parse('t_population')} AS num_evacuees, lat, lon,
         (t_place = 'city') AS city_type, coalesce(t_harbour = 'yes', false) AS harbour
  FROM latest WHERE {SELECTED})"""

CELL_MEANS = f"""cell_means AS (
  SELECT cell, avg(elevation) AS elevation, count(*) AS samples
  FROM (SELECT {_cell('lat', 'lon')} AS cell, elevation FROM elevation_samples
        WHERE lat > 50 AND lat < 54 AND lon > 3 AND lon < 8)
  GROUP BY cell)"""

PLACE_ELEVATION = f"""pe AS (
  SELECT p.*, m.elevation FROM places p LEFT JOIN cell_means m ON {_cell('p.lat', 'p.lon')} = m.cell)"""

FLOOD_SETS = """flooded AS (SELECT * FROM pe WHERE NOT harbour AND elevation <= 12),
safe AS (SELECT * FROM pe WHERE city_type AND elevation > 12),
harbour_places AS (SELECT * FROM pe WHERE harbour)"""

COMPAT_BASE = f"WITH {OBJECTS},\n{COMPAT_PLACES},\n{CELL_MEANS},\n{PLACE_ELEVATION},\n{FLOOD_SETS}"
CORRECTED_BASE = (
    f"WITH {OBJECTS},\n{LATEST_OBJECTS},\n{CORRECTED_PLACES},\n{CELL_MEANS},\n{PLACE_ELEVATION},\n{FLOOD_SETS}"
)

COMPAT_ROUTING = f"""ncity AS (
  SELECT f.place, f.num_evacuees, s.place AS destination,
         {_dist('f.lat', 'f.lon', 's.lat', 's.lon')} AS distance_to_city,
         f.lat, f.lon, s.num_evacuees AS old_population
  FROM flooded f CROSS JOIN safe s
  QUALIFY distance_to_city = min(distance_to_city) OVER (PARTITION BY f.place)),
nharbour AS (
  SELECT c.place, c.num_evacuees, c.destination, c.distance_to_city,
         {_dist('c.lat', 'c.lon', 'h.lat', 'h.lon')} AS distance_to_harbour,
         c.old_population
  FROM ncity c CROSS JOIN harbour_places h
  QUALIFY distance_to_harbour = min(distance_to_harbour) OVER (PARTITION BY c.place)),
routed AS (
  SELECT place, num_evacuees, destination, distance_to_city, distance_to_harbour,
         distance_to_harbour < distance_to_city AS go_to_harbour, old_population
  FROM nharbour),
shares AS (
  SELECT place, CASE WHEN go_to_harbour THEN CAST(trunc(num_evacuees * 0.75) AS INTEGER) END AS num_evacuees,
         destination, old_population FROM routed
  UNION ALL
  SELECT place, CAST(trunc(num_evacuees * 0.25) AS INTEGER), 'Waterworld', 0 FROM routed WHERE go_to_harbour)"""

COMPAT_TOTALS = """city_totals AS (
  SELECT destination, old_population, CAST(sum(num_evacuees) AS BIGINT) AS new_population
  FROM shares WHERE destination IS DISTINCT FROM 'Waterworld' GROUP BY destination, old_population
  HAVING sum(num_evacuees) IS NOT NULL),
water_totals AS (
  SELECT destination, old_population, CAST(sum(num_evacuees) AS BIGINT) AS new_population
  FROM shares WHERE destination = 'Waterworld' GROUP BY destination, old_population)"""

CORRECTED_ROUTING = f"""city_pick AS (
  SELECT f.type, f.id, c.type AS city_type, c.id AS city_id, c.place AS city_name,
         c.num_evacuees AS old_population, {_dist('f.lat', 'f.lon', 'c.lat', 'c.lon')} AS distance
  FROM flooded f CROSS JOIN safe c
  QUALIFY row_number() OVER (PARTITION BY f.type, f.id ORDER BY distance, c.type, c.id) = 1),
harbour_pick AS (
  SELECT f.type, f.id, {_dist('f.lat', 'f.lon', 'h.lat', 'h.lon')} AS distance
  FROM flooded f CROSS JOIN harbour_places h
  QUALIFY row_number() OVER (PARTITION BY f.type, f.id ORDER BY distance, h.type, h.id) = 1),
routed AS (
  SELECT f.type, f.id, f.place, f.num_evacuees, c.city_type, c.city_id, c.city_name, c.old_population,
         c.distance AS distance_to_city, h.distance AS distance_to_harbour,
         coalesce(h.distance < c.distance, false) AS go_to_harbour
  FROM flooded f LEFT JOIN city_pick c USING (type, id) LEFT JOIN harbour_pick h USING (type, id)),
plan_rows AS (
  SELECT type, id, place, 'none' AS share, NULL::VARCHAR AS destination, NULL::BIGINT AS destination_id,
         num_evacuees, NULL::INTEGER AS old_population FROM routed WHERE city_id IS NULL
  UNION ALL
  SELECT type, id, place, 'harbour', 'Waterworld', NULL, CAST(trunc(num_evacuees / 4) AS INTEGER), 0
  FROM routed WHERE city_id IS NOT NULL AND go_to_harbour
  UNION ALL
  SELECT type, id, place, 'city', city_name, city_id,
         CASE WHEN go_to_harbour THEN num_evacuees - CAST(trunc(num_evacuees / 4) AS INTEGER)
              ELSE num_evacuees END, old_population
  FROM routed WHERE city_id IS NOT NULL)"""

CORRECTED_TOTALS = """totals AS (
  SELECT destination_id, destination, old_population,
         CAST(coalesce(old_population, 0) + sum(num_evacuees) AS BIGINT) AS new_population
  FROM plan_rows WHERE share = 'city' AND destination IS NOT NULL
  GROUP BY destination_id, destination, old_population
  HAVING count(num_evacuees) > 0
  UNION ALL
  SELECT NULL, 'Waterworld', 0, CAST(sum(num_evacuees) AS BIGINT)
  FROM plan_rows WHERE share = 'harbour' HAVING count(num_evacuees) > 0)"""

CHANGES = """changes AS (SELECT DISTINCT ON (change_id) * FROM object_changes)"""

# --- queries -----------------------------------------------------------------------

VALID_COORDINATES = "SELECT id, type, lat, lon FROM map_objects WHERE lat IS NOT NULL AND lon IS NOT NULL"

SETTLEMENT_HARBOUR_FILTER = f"""WITH {OBJECTS}
SELECT m.id, m.type, m.tags, m.lat, m.lon FROM map_objects m
WHERE m.lat IS NOT NULL AND m.lon IS NOT NULL
  AND coalesce(m.tags['harbour'] = 'yes'
      OR (m.tags['population'] IS NOT NULL AND m.tags['place'] IN {KINDS}), false)"""

PLACE_ATTRIBUTES = f"WITH {OBJECTS},\n{COMPAT_PLACES}\nSELECT * FROM places"

POPULATION_PARSE = f"""SELECT id, type, tags['population'] AS raw, {_parse("tags['population']")} AS value,
       {_parse("tags['population']")} IS NOT NULL AS ok
FROM map_objects WHERE tags['population'] IS NOT NULL"""

POPULATION_QUARANTINE = f"""WITH {OBJECTS}
SELECT id, type, t_name AS name, t_place AS place, t_population AS raw FROM objs
WHERE {SELECTED} AND t_population IS NOT NULL AND {_parse('t_population')} IS NULL"""

COORDINATE_VALIDATION = """SELECT * FROM (
  SELECT id, version, lat, lon,
         CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing'
              WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'out_of_range'
              WHEN lat = 0 AND lon = 0 THEN 'null_island'
              WHEN NOT (lat BETWEEN 50 AND 54 AND lon BETWEEN 3 AND 8) THEN 'outside_box' END AS problem
  FROM map_objects WHERE type = 'node') WHERE problem IS NOT NULL"""

TAG_VALUE_AUDIT = f"""SELECT tag_key, value, lower(trim(value)) AS normalized, count(*) AS objects,
       CASE WHEN tag_key = 'place' THEN value IN {KINDS} ELSE value = 'yes' END AS accepted
FROM (SELECT 'place' AS tag_key, tags['place'] AS value FROM map_objects
      UNION ALL SELECT 'harbour', tags['harbour'] FROM map_objects)
WHERE value IS NOT NULL GROUP BY tag_key, value"""

TAG_KEY_FREQUENCY = """SELECT type, k AS key, count(*) AS objects, CAST(max(length(v)) AS INTEGER) AS max_value_length
FROM (SELECT type, unnest(map_keys(tags)) AS k, unnest(map_values(tags)) AS v FROM map_objects WHERE tags IS NOT NULL)
GROUP BY type, k"""

OBJECT_LATEST_VERSION = """SELECT id, type, tags, lat, lon, version, timestamp FROM map_objects
QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC) = 1"""

HOMONYM_PLACES = f"""WITH {OBJECTS},
kept AS (SELECT * FROM objs WHERE {SELECTED} AND t_harbour IS NULL
         QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC) = 1)
SELECT t_name AS place, count(*) AS objects, CAST(sum({_parse('t_population')}) AS BIGINT) AS people
FROM kept GROUP BY t_name HAVING count(*) >= 2"""

HEX_CELL_INDEX = f"""SELECT 'sample' AS source, lat, lon, {_cell('lat', 'lon')} AS cell FROM elevation_samples
UNION ALL
SELECT 'place', lat, lon, {_cell('lat', 'lon')} FROM (WITH {OBJECTS},\n{COMPAT_PLACES} SELECT * FROM places)"""

CELL_MEAN_ELEVATION = f"WITH {CELL_MEANS}\nSELECT cell, elevation, samples FROM cell_means"

PLACE_ELEVATION_SQL = f"{COMPAT_BASE}\nSELECT * FROM pe"

PLACES_WITHOUT_ELEVATION = f"""{COMPAT_BASE}
SELECT DISTINCT type, id, place, num_evacuees, lat, lon,
       CASE WHEN lat > 50 AND lat < 54 AND lon > 3 AND lon < 8 THEN 'no_samples' ELSE 'outside_box' END AS reason
FROM pe WHERE elevation IS NULL"""

CLEAN = "(elevation IS NOT NULL AND elevation <> -9999 AND elevation BETWEEN -500 AND 9000)"

CELL_ELEVATION_STATS = f"""SELECT cell, count(*) AS samples,
       count(CASE WHEN {CLEAN} THEN 1 END) AS valid,
       count(CASE WHEN elevation = -9999 THEN 1 END) AS nodata,
       min(CASE WHEN {CLEAN} THEN elevation END) AS min_elevation,
       max(CASE WHEN {CLEAN} THEN elevation END) AS max_elevation,
       avg(CASE WHEN {CLEAN} THEN elevation END) AS mean_elevation,
       stddev_pop(CASE WHEN {CLEAN} THEN elevation END) AS stddev_elevation
FROM (SELECT DISTINCT lat, lon, elevation, {_cell('lat', 'lon')} AS cell FROM elevation_samples
      WHERE lat IS NOT NULL AND lon IS NOT NULL)
GROUP BY cell"""

NODATA_SAMPLE_QUARANTINE = """SELECT lat, lon, elevation, tile,
       CASE WHEN elevation IS NULL THEN 'null' WHEN elevation = -9999 THEN 'nodata' ELSE 'implausible' END AS problem
FROM elevation_samples
WHERE elevation IS NULL OR elevation = -9999 OR elevation < -500 OR elevation > 9000"""

CONFLICTING_SAMPLES = """SELECT lat, lon, count(*) AS rows, count(DISTINCT elevation) AS heights,
       min(elevation) AS min_elevation, max(elevation) AS max_elevation, count(DISTINCT elevation) > 1 AS conflict
FROM elevation_samples WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY lat, lon HAVING count(*) >= 2"""

TILE_SAMPLE_DENSITY = """SELECT tile, count(*) AS rows,
       count(DISTINCT CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN (lat, lon) END) AS points,
       count(*) / (SELECT count(*) FROM elevation_samples) AS share,
       count(CASE WHEN lat > 50 AND lat < 54 AND lon > 3 AND lon < 8 THEN 1 END) AS in_box
FROM elevation_samples GROUP BY tile"""

SAFE_CITIES = f"""{COMPAT_BASE}
SELECT id, place AS destination, lat AS latitude, lon AS longitude, num_evacuees AS old_population FROM safe"""

FLOODED_PLACES = f"{COMPAT_BASE}\nSELECT id, type, place, lat, lon, num_evacuees FROM flooded"

HARBOURS = f"""WITH {OBJECTS},\n{COMPAT_PLACES}
SELECT id, lat AS latitude, lon AS longitude FROM places WHERE harbour"""

FLOOD_TOTAL_EVACUEES = f"{COMPAT_BASE}\nSELECT CAST(sum(num_evacuees) AS BIGINT) AS total_evacuees FROM flooded"

NEAREST_SAFE_CITY = f"{COMPAT_BASE},\n{COMPAT_ROUTING}\nSELECT * FROM ncity"

NEAREST_HARBOUR = f"{COMPAT_BASE},\n{COMPAT_ROUTING}\nSELECT * FROM routed"

RELOCATION_SHARES = f"{COMPAT_BASE},\n{COMPAT_ROUTING}\nSELECT * FROM shares"

FLOOD_RELOCATION_PLAN = f"{COMPAT_BASE},\n{COMPAT_ROUTING}\nSELECT place, num_evacuees, destination FROM shares"

DESTINATION_ARRIVALS = f"{COMPAT_BASE},\n{COMPAT_ROUTING},\n{COMPAT_TOTALS}\nSELECT * FROM city_totals"

WATERWORLD_ARRIVALS = f"{COMPAT_BASE},\n{COMPAT_ROUTING},\n{COMPAT_TOTALS}\nSELECT * FROM water_totals"

FLOOD_DESTINATION_TOTALS = (
    f"{COMPAT_BASE},\n{COMPAT_ROUTING},\n{COMPAT_TOTALS}\n"
    "SELECT * FROM city_totals UNION ALL SELECT * FROM water_totals"
)

FLOOD_RELOCATION_PLAN_CORRECTED = (
    f"{CORRECTED_BASE},\n{CORRECTED_ROUTING}\n"
    "SELECT type, id, place, share, destination, destination_id, num_evacuees FROM plan_rows"
)

FLOOD_DESTINATION_TOTALS_CORRECTED = f"{CORRECTED_BASE},\n{CORRECTED_ROUTING},\n{CORRECTED_TOTALS}\nSELECT * FROM totals"

FLOOD_TOTAL_EVACUEES_CORRECTED = (
    f"{CORRECTED_BASE}\nSELECT CAST(sum(num_evacuees) AS BIGINT) AS total_evacuees FROM flooded"
)

NEAREST_SAFE_CITY_PER_OBJECT = (
    f"{CORRECTED_BASE},\n{CORRECTED_ROUTING}\n"
    "SELECT type, id, city_type, city_id, city_name, distance FROM city_pick"
)

ROUTING_FLAG = (
    f"{CORRECTED_BASE},\n{CORRECTED_ROUTING}\n"
    "SELECT type, id, distance_to_city, distance_to_harbour, go_to_harbour FROM routed WHERE city_id IS NOT NULL"
)

POPULATION_CONSERVATION_CHECK = f"""{CORRECTED_BASE},\n{CORRECTED_ROUTING}
SELECT e.evacuees, p.planned, p.unplaced, e.unknown, e.evacuees = p.planned AS balanced
FROM (SELECT CAST(coalesce(sum(num_evacuees), 0) AS BIGINT) AS evacuees,
             count(CASE WHEN num_evacuees IS NULL THEN 1 END) AS unknown FROM flooded) e,
     (SELECT CAST(coalesce(sum(num_evacuees), 0) AS BIGINT) AS planned,
             CAST(coalesce(sum(CASE WHEN destination IS NULL THEN num_evacuees END), 0) AS BIGINT) AS unplaced
      FROM plan_rows) p"""

FLOOD_EXPOSURE_BY_KIND = f"""WITH {OBJECTS},\n{LATEST_OBJECTS},
places AS (
  SELECT id, type, t_place AS place_kind, {_parse('t_population')} AS num_evacuees, lat, lon,
         coalesce(t_harbour = 'yes', false) AS harbour
  FROM latest WHERE {SELECTED}),
{CELL_MEANS},\n{PLACE_ELEVATION}
SELECT place_kind, count(*) AS places,
       count(CASE WHEN NOT harbour AND elevation <= 12 THEN 1 END) AS flooded,
       CAST(coalesce(sum(CASE WHEN NOT harbour AND elevation <= 12 THEN num_evacuees END), 0) AS BIGINT) AS evacuees,
       count(CASE WHEN NOT harbour AND elevation <= 12 AND num_evacuees IS NULL THEN 1 END) AS unknown_population
FROM pe WHERE place_kind IN {KINDS} AND elevation IS NOT NULL GROUP BY place_kind"""

NEAREST_HARBOUR_ALL_PLACES = f"""WITH {OBJECTS},\n{LATEST_OBJECTS},
pl AS (SELECT * FROM latest WHERE lat IS NOT NULL AND lon IS NOT NULL AND t_place IN {KINDS}),
hb AS (SELECT * FROM latest WHERE lat IS NOT NULL AND lon IS NOT NULL AND t_harbour = 'yes')
SELECT p.type, p.id, h.type AS harbour_type, h.id AS harbour_id, {_dist('p.lat', 'p.lon', 'h.lat', 'h.lon')} AS distance
FROM pl p CROSS JOIN hb h
QUALIFY row_number() OVER (PARTITION BY p.type, p.id ORDER BY distance, h.type, h.id) = 1"""

LATE_CHANGES = f"""WITH {CHANGES},
marked AS (
  SELECT change_id, type, id, version,
         CAST(floor((epoch_us(received_at) - epoch_us(timestamp)) / 1000000) AS BIGINT) AS delay_seconds,
         epoch_us(received_at) - epoch_us(timestamp) > 3600000000 AS slow,
         coalesce(min(received_at) OVER (PARTITION BY type, id ORDER BY version
                  RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < received_at, false) AS overtaken
  FROM changes)
SELECT change_id, type, id, version, delay_seconds, overtaken FROM marked WHERE slow OR overtaken"""

CHANGESET_SUMMARY = f"""WITH {CHANGES}
SELECT changeSet, count(CASE WHEN action = 'create' THEN 1 END) AS creates,
       count(CASE WHEN action = 'modify' THEN 1 END) AS modifies,
       count(CASE WHEN action = 'delete' THEN 1 END) AS deletes,
       count(DISTINCT uid) AS editors, min(timestamp) AS first_edit, max(timestamp) AS last_edit,
       min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM changes GROUP BY changeSet"""

CHANGE_STREAM_DEDUP = f"""WITH {CHANGES}
SELECT change_id, action, id, type, version, timestamp, received_at FROM changes"""

WINNERS = """versions AS (
  SELECT id, type, tags, lat, lon, version, timestamp, false AS deleted, 1 AS src FROM map_objects
  UNION ALL
  SELECT id, type, tags, lat, lon, version, timestamp, action = 'delete', 0 FROM object_changes),
winners AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC, src DESC) = 1)"""

CHANGE_STREAM_APPLY = f"""WITH {WINNERS}
SELECT id, type, tags, lat, lon, version, timestamp FROM winners WHERE NOT deleted"""

DELETED_OBJECTS = f"""WITH {WINNERS},
last_live AS (
  SELECT type, id, tags FROM versions WHERE NOT deleted
  QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC) = 1)
SELECT w.type, w.id, l.tags['name'] AS last_name, l.tags['place'] AS last_place,
       w.version AS deleted_version, w.timestamp AS deleted_at
FROM winners w LEFT JOIN last_live l USING (type, id) WHERE w.deleted"""

CHANGES_PER_HOUR = f"""WITH {CHANGES},
w AS (SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start,
             received_at >= time_bucket(INTERVAL 1 HOUR, timestamp) + INTERVAL 25 HOUR AS late
      FROM changes)
SELECT window_start, action, count(CASE WHEN NOT late THEN 1 END) AS changes,
       count(DISTINCT CASE WHEN NOT late THEN uid END) AS editors,
       count(CASE WHEN late THEN 1 END) AS late_dropped
FROM w GROUP BY window_start, action"""

EDITOR_SESSIONS = f"""WITH {CHANGES},
c AS (SELECT * FROM changes WHERE uid IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(timestamp) OVER (PARTITION BY uid ORDER BY timestamp, change_id) IS NULL
                  OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY uid ORDER BY timestamp, change_id))
                     > 1800000000 THEN 1 ELSE 0 END AS new_session FROM c),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY uid ORDER BY timestamp, change_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m)
SELECT uid, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS changes,
       count(DISTINCT (type, id)) AS objects
FROM s GROUP BY uid, sid"""

RELATION_MEMBERS = """WITH latest AS (SELECT * FROM map_objects
  QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC) = 1)
SELECT id AS relation_id, CAST(pos - 1 AS INTEGER) AS position, m.type AS member_type, m.ref AS member_id, m.role
FROM (SELECT id, unnest(members) AS m, generate_subscripts(members, 1) AS pos
      FROM latest WHERE type = 'relation' AND members IS NOT NULL)"""

WAY_CENTROIDS = """WITH latest AS (SELECT * FROM map_objects
  QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC) = 1),
refs AS (SELECT DISTINCT id AS way_id, unnest(nds).ref AS ref FROM latest WHERE type = 'way' AND nds IS NOT NULL),
nodes AS (SELECT id, lat, lon FROM latest WHERE type = 'node' AND lat IS NOT NULL AND lon IS NOT NULL)
SELECT way_id AS id, avg(n.lat) AS lat, avg(n.lon) AS lon, count(n.lat) AS nodes,
       count(CASE WHEN n.lat IS NULL THEN 1 END) AS missing
FROM refs r LEFT JOIN nodes n ON r.ref = n.id WHERE r.ref IS NOT NULL
GROUP BY way_id HAVING count(n.lat) > 0"""

WAY_PLACE_ELEVATION = f"""WITH latest AS (SELECT * FROM map_objects
  QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC) = 1),
refs AS (SELECT DISTINCT id AS way_id, unnest(nds).ref AS ref FROM latest WHERE type = 'way' AND nds IS NOT NULL),
nodes AS (SELECT id, lat, lon FROM latest WHERE type = 'node' AND lat IS NOT NULL AND lon IS NOT NULL),
centroids AS (SELECT way_id, avg(n.lat) AS lat, avg(n.lon) AS lon FROM refs r LEFT JOIN nodes n ON r.ref = n.id
              WHERE r.ref IS NOT NULL GROUP BY way_id HAVING count(n.lat) > 0),
places AS (
  SELECT w.id, w.tags['name'] AS place, {_parse("w.tags['population']")} AS num_evacuees, c.lat, c.lon,
         coalesce(w.tags['harbour'] = 'yes', false) AS harbour
  FROM latest w JOIN centroids c ON w.id = c.way_id
  WHERE w.type = 'way' AND w.tags['population'] IS NOT NULL AND w.tags['place'] IN {KINDS}),
{CELL_MEANS},
{PLACE_ELEVATION}
SELECT id, place, num_evacuees, lat, lon, elevation, coalesce(NOT harbour AND elevation <= 12, false) AS flooded
FROM pe"""

DANGLING_REFERENCES = """WITH latest AS (SELECT * FROM map_objects
  QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC) = 1),
refs AS (
  SELECT type AS from_type, id AS from_id, 'node' AS ref_type, unnest(nds).ref AS ref_id FROM latest WHERE type = 'way'
  UNION ALL
  SELECT from_type, from_id, m.type, m.ref FROM (
    SELECT type AS from_type, id AS from_id, unnest(members) AS m FROM latest WHERE type = 'relation'))
SELECT DISTINCT from_type, from_id, ref_type, ref_id FROM refs r
WHERE ref_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM map_objects o WHERE o.type = r.ref_type AND o.id = r.ref_id)"""

SCENARIO_VALIDATION = r"""SELECT scenario_id, lvl AS sea_level_value, reason IS NULL AS valid, reason FROM (
  SELECT scenario_id, lvl,
         CASE WHEN lvl IS NULL THEN 'sea_level'
              WHEN lat_min IS NULL OR lat_max IS NULL OR lon_min IS NULL OR lon_max IS NULL
                   OR isnan(lat_min) OR isnan(lat_max) OR isnan(lon_min) OR isnan(lon_max)
                   OR NOT (lat_min < lat_max AND lon_min < lon_max) THEN 'bounds'
              WHEN output IS NULL THEN 'output' END AS reason
  FROM (SELECT *, CASE WHEN regexp_matches(sea_level, '^\s*([+-]?[0-9]+)\s*$')
                       THEN TRY_CAST(regexp_extract(sea_level, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS lvl
        FROM scenarios))"""

SEA_LEVEL_SWEEP = f"""{CORRECTED_BASE}
SELECT CAST(l.level AS INTEGER) AS sea_level,
       (SELECT count(*) FROM pe WHERE NOT harbour AND elevation <= l.level) AS flooded_objects,
       (SELECT CAST(coalesce(sum(num_evacuees), 0) AS BIGINT) FROM pe WHERE NOT harbour AND elevation <= l.level) AS evacuees,
       (SELECT count(*) FROM pe WHERE city_type AND elevation > l.level) AS safe_cities
FROM range(-10, 301) l(level)"""

EDITOR_ACTIVITY = """WITH v AS (SELECT DISTINCT ON (type, id, version) type, id, version, uid, "user", timestamp FROM map_objects),
per AS (SELECT uid, count(*) AS versions, count(DISTINCT (type, id)) AS objects, min(timestamp) AS first_edit,
               max(timestamp) AS last_edit, arg_max_null("user", (timestamp, version, type, id)) AS u
        FROM v GROUP BY uid)
SELECT uid, CASE WHEN uid IS NOT NULL THEN u END AS "user", versions, objects, first_edit, last_edit,
       versions / (SELECT count(*) FROM v) AS share FROM per"""

VERSION_GAPS = """WITH touched AS (SELECT DISTINCT type, id FROM object_changes),
start AS (
  SELECT t.type, t.id, coalesce(max(m.version), 1) AS v0
  FROM touched t LEFT JOIN map_objects m ON m.type = t.type AND m.id = t.id GROUP BY t.type, t.id),
versions AS (
  SELECT DISTINCT c.type, c.id, c.version FROM object_changes c JOIN start s USING (type, id) WHERE c.version >= s.v0
  UNION SELECT type, id, v0 FROM start),
pairs AS (SELECT type, id, version AS from_version,
                 lead(version) OVER (PARTITION BY type, id ORDER BY version) AS to_version FROM versions)
SELECT type, id, from_version, to_version, to_version - from_version - 1 AS missing
FROM pairs WHERE to_version - from_version > 1"""

ELEVATION_SAMPLE_LOAD = """SELECT lat, lon, elevation FROM elevation_samples
WHERE lat > 50 AND lat < 54 AND lon > 3 AND lon < 8"""

EVACUATION_DISTANCE_STATS = (
    f"{CORRECTED_BASE},\n{CORRECTED_ROUTING}\n"
    """SELECT p.destination_id, p.destination, count(*) AS places, avg(r.distance_to_city) AS mean_distance,
       max(r.distance_to_city) AS max_distance,
       sum(CASE WHEN p.num_evacuees > 0 THEN r.distance_to_city * p.num_evacuees END)
         / sum(CASE WHEN p.num_evacuees > 0 THEN p.num_evacuees END) AS weighted_distance
FROM plan_rows p JOIN routed r USING (type, id) WHERE p.share = 'city'
GROUP BY p.destination_id, p.destination"""
)

COMPAT_VS_CORRECTED = (
    f"WITH ref AS ({COMPAT_BASE},\n{COMPAT_ROUTING},\n{COMPAT_TOTALS}\n"
    "SELECT destination, sum(new_population) AS arrivals FROM (SELECT * FROM city_totals UNION ALL "
    "SELECT * FROM water_totals) GROUP BY destination),\n"
    f"cor AS ({CORRECTED_BASE},\n{CORRECTED_ROUTING},\n{CORRECTED_TOTALS}\n"
    "SELECT destination, sum(new_population - coalesce(old_population, 0)) AS arrivals FROM totals "
    "GROUP BY destination)\n"
    """SELECT coalesce(ref.destination, cor.destination) AS destination,
       CAST(coalesce(ref.arrivals, 0) AS BIGINT) AS reference_arrivals,
       CAST(coalesce(cor.arrivals, 0) AS BIGINT) AS corrected_arrivals,
       CAST(coalesce(cor.arrivals, 0) - coalesce(ref.arrivals, 0) AS BIGINT) AS difference
FROM ref FULL OUTER JOIN cor ON ref.destination IS NOT DISTINCT FROM cor.destination"""
)

SCENARIO_TOTAL_EVACUEES = f"""WITH {OBJECTS},\n{LATEST_OBJECTS},\n{CORRECTED_PLACES},
valid AS (SELECT s.scenario_id, v.sea_level_value AS lvl, s.lat_min, s.lat_max, s.lon_min, s.lon_max
          FROM scenarios s JOIN ({SCENARIO_VALIDATION}) v USING (scenario_id) WHERE v.valid),
boxes AS (SELECT DISTINCT lat_min, lat_max, lon_min, lon_max FROM valid),
cells AS (SELECT {_cell('lat', 'lon')} AS cell, lat, lon, elevation FROM elevation_samples),
means AS (SELECT b.lat_min, b.lat_max, b.lon_min, b.lon_max, c.cell, avg(c.elevation) AS elevation
          FROM cells c JOIN boxes b ON c.lat > b.lat_min AND c.lat < b.lat_max AND c.lon > b.lon_min AND c.lon < b.lon_max
          GROUP BY ALL),
pe AS (SELECT v.scenario_id, v.lvl, p.*, m.elevation FROM valid v CROSS JOIN places p
       LEFT JOIN means m ON m.lat_min = v.lat_min AND m.lat_max = v.lat_max AND m.lon_min = v.lon_min
                        AND m.lon_max = v.lon_max AND m.cell = {_cell('p.lat', 'p.lon')})
SELECT scenario_id, CAST(lvl AS INTEGER) AS sea_level,
       CAST(sum(CASE WHEN NOT harbour AND elevation <= lvl THEN num_evacuees END) AS BIGINT) AS evacuees,
       count(CASE WHEN NOT harbour AND elevation <= lvl THEN 1 END) AS flooded_objects,
       count(CASE WHEN city_type AND elevation > lvl THEN 1 END) AS safe_cities
FROM pe GROUP BY scenario_id, lvl"""

# The current map after all edits, as the four tags the job reads.
UPDATED_OBJECTS = """objs AS (
  SELECT id, type, lat, lon, version,
         tags['name'] AS t_name, tags['place'] AS t_place,
         tags['population'] AS t_population, tags['harbour'] AS t_harbour
  FROM winners WHERE NOT deleted),
latest AS (SELECT * FROM objs)"""

UPDATED_BASE = f"WITH {WINNERS},\n{UPDATED_OBJECTS},\n{CORRECTED_PLACES},\n{CELL_MEANS},\n{PLACE_ELEVATION},\n{FLOOD_SETS}"

STREAMING_FLOODED_PLACES = f"{UPDATED_BASE}\nSELECT type, id, place, num_evacuees, elevation FROM flooded"

STREAMING_FLOOD_TOTALS = f"{UPDATED_BASE},\n{CORRECTED_ROUTING},\n{CORRECTED_TOTALS}\nSELECT * FROM totals"

SCENARIO_ROUTING = f"""WITH {OBJECTS},\n{LATEST_OBJECTS},\n{CORRECTED_PLACES},
valid AS (SELECT s.scenario_id, v.sea_level_value AS lvl, s.lat_min, s.lat_max, s.lon_min, s.lon_max
          FROM scenarios s JOIN ({SCENARIO_VALIDATION}) v USING (scenario_id) WHERE v.valid),
boxes AS (SELECT DISTINCT lat_min, lat_max, lon_min, lon_max FROM valid),
cells AS (SELECT {_cell('lat', 'lon')} AS cell, lat, lon, elevation FROM elevation_samples),
means AS (SELECT b.lat_min, b.lat_max, b.lon_min, b.lon_max, c.cell, avg(c.elevation) AS elevation
          FROM cells c JOIN boxes b ON c.lat > b.lat_min AND c.lat < b.lat_max AND c.lon > b.lon_min AND c.lon < b.lon_max
          GROUP BY ALL),
pe AS (SELECT v.scenario_id, v.lvl, p.*, m.elevation FROM valid v CROSS JOIN places p
       LEFT JOIN means m ON m.lat_min = v.lat_min AND m.lat_max = v.lat_max AND m.lon_min = v.lon_min
                        AND m.lon_max = v.lon_max AND m.cell = {_cell('p.lat', 'p.lon')}),
flooded AS (SELECT * FROM pe WHERE NOT harbour AND elevation <= lvl),
safe AS (SELECT * FROM pe WHERE city_type AND elevation > lvl),
hb AS (SELECT * FROM pe WHERE harbour),
city_pick AS (
  SELECT f.scenario_id, f.type, f.id, c.id AS city_id, c.place AS city_name, c.num_evacuees AS old_population,
         {_dist('f.lat', 'f.lon', 'c.lat', 'c.lon')} AS distance
  FROM flooded f JOIN safe c USING (scenario_id)
  QUALIFY row_number() OVER (PARTITION BY f.scenario_id, f.type, f.id ORDER BY distance, c.type, c.id) = 1),
harbour_pick AS (
  SELECT f.scenario_id, f.type, f.id, {_dist('f.lat', 'f.lon', 'h.lat', 'h.lon')} AS distance
  FROM flooded f JOIN hb h USING (scenario_id)
  QUALIFY row_number() OVER (PARTITION BY f.scenario_id, f.type, f.id ORDER BY distance, h.type, h.id) = 1),
routed AS (
  SELECT f.scenario_id, f.type, f.id, f.place, f.num_evacuees, c.city_id, c.city_name, c.old_population,
         coalesce(h.distance < c.distance, false) AS go
  FROM flooded f LEFT JOIN city_pick c USING (scenario_id, type, id)
  LEFT JOIN harbour_pick h USING (scenario_id, type, id)),
plans AS (
  SELECT scenario_id, type, id, place, CASE WHEN city_id IS NULL THEN 'none' ELSE 'city' END AS share,
         city_name AS destination, city_id AS destination_id, old_population,
         CASE WHEN go THEN num_evacuees - CAST(trunc(num_evacuees / 4) AS INTEGER) ELSE num_evacuees END AS num_evacuees
  FROM routed
  UNION ALL
  SELECT scenario_id, type, id, place, 'harbour', 'Waterworld', NULL, 0, CAST(trunc(num_evacuees / 4) AS INTEGER)
  FROM routed WHERE go),
totals AS (
  SELECT scenario_id, destination_id, destination, old_population,
         CAST(coalesce(old_population, 0) + sum(num_evacuees) AS BIGINT) AS new_population
  FROM plans WHERE destination IS NOT NULL
  GROUP BY scenario_id, destination_id, destination, old_population HAVING count(num_evacuees) > 0)"""

SCENARIO_BATCH_TOTALS = f"{SCENARIO_ROUTING}\nSELECT * FROM totals"

SCENARIO_RELOCATION_PLAN = f"""{SCENARIO_ROUTING}
SELECT scenario_id, type, id, place, share, destination, destination_id, num_evacuees FROM plans"""

SCENARIO_RUN_OUTPUTS = f"""{SCENARIO_ROUTING},
names AS (SELECT s.output, max(s.scenario_id) AS scenario_id FROM scenarios s JOIN valid USING (scenario_id) GROUP BY s.output)
SELECT output, scenario_id, (SELECT count(*) FROM plans p WHERE p.scenario_id = n.scenario_id) AS plan_rows,
       (SELECT count(*) FROM totals t WHERE t.scenario_id = n.scenario_id) AS totals_rows,
       CAST((SELECT sum(num_evacuees) FROM plans p WHERE p.scenario_id = n.scenario_id) AS BIGINT) AS evacuees
FROM names n"""

def _axes(cell: str) -> str:
    """Doubled centre coordinates (col, row) of a cell id, as two SELECT items."""
    return (f"(({cell}) & 268435455) - 134217728 AS c, "
            f"((({cell}) >> 28) & 268435455) - 134217728 AS r")


MISSING_ELEVATION_FROM_NEIGHBOURS = f"""WITH {OBJECTS},
kept AS (SELECT * FROM objs WHERE {SELECTED}
         QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC) = 1),
pc AS (SELECT type, id, {_cell('lat', 'lon')} AS cell FROM kept),
clean AS (SELECT cell, avg(elevation) AS m FROM (
            SELECT DISTINCT lat, lon, elevation, {_cell('lat', 'lon')} AS cell FROM elevation_samples
            WHERE lat IS NOT NULL AND lon IS NOT NULL AND {CLEAN}) GROUP BY cell),
q AS (SELECT DISTINCT cell, {_axes('cell')} FROM pc),
t AS (SELECT cell, m, {_axes('cell')} FROM clean),
d AS (SELECT q.cell, t.m,
             CASE WHEN abs(q.c - t.c) <= abs(q.r - t.r) THEN abs(q.r - t.r)
                  ELSE (abs(q.c - t.c) + abs(q.r - t.r)) // 2 END AS k
      FROM q CROSS JOIN t),
best AS (SELECT cell, CAST(k AS INTEGER) AS ring, avg(m) AS filled_elevation FROM d WHERE k <= 50
         GROUP BY cell, k QUALIFY k = min(k) OVER (PARTITION BY cell))
SELECT pc.type, pc.id, best.ring, best.filled_elevation FROM pc LEFT JOIN best USING (cell)"""

# Water follows the grid one ring of cells at a time: every cell keeps the ring that first reached it.
SEA_CONNECTED_FLOOD = f"""WITH RECURSIVE {CORRECTED_BASE.removeprefix('WITH ')},
low AS (
  SELECT cell, (cell & 268435455) AS c, ((cell >> 28) & 268435455) AS r FROM cell_means WHERE elevation <= 12),
steps AS (SELECT * FROM (VALUES (2, 0), (-2, 0), (1, 1), (1, -1), (-1, 1), (-1, -1)) AS t(dc, dr)),
water USING KEY (cell) AS (
  SELECT cell, c, r, 0 AS moves FROM low
  WHERE cell IN (SELECT {_cell('lat', 'lon')} FROM harbour_places)
  UNION
  SELECT l.cell, l.c, l.r, min(w.moves) + 1 AS moves
  FROM water w CROSS JOIN steps s JOIN low l ON l.c = w.c + s.dc AND l.r = w.r + s.dr
  WHERE l.cell NOT IN (SELECT cell FROM recurring.water)
  GROUP BY l.cell, l.c, l.r)
SELECT f.type, f.id, f.place, f.num_evacuees, w.cell IS NOT NULL AS reached, CAST(w.moves AS INTEGER) AS cells_crossed
FROM flooded f LEFT JOIN water w ON {_cell('f.lat', 'f.lon')} = w.cell"""

# Each month's map is built anew from all versions made by then.
MONTHLY_EXPOSURE_HISTORY = f"""WITH months AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-06-01 00:00:00+00', TIMESTAMPTZ '2027-01-01 00:00:00+00',
                                INTERVAL 1 MONTH)) AS as_of),
versions AS (
  SELECT id, type, lat, lon, version, timestamp, tags, false AS deleted, -1 AS change_id FROM map_objects
  UNION ALL
  SELECT id, type, lat, lon, version, timestamp, tags, action = 'delete', change_id FROM object_changes),
latest AS (
  SELECT m.as_of, v.id, v.type, v.lat, v.lon, v.deleted, v.tags['name'] AS t_name, v.tags['place'] AS t_place,
         v.tags['population'] AS t_population, v.tags['harbour'] AS t_harbour
  FROM months m JOIN versions v ON v.timestamp <= m.as_of
  QUALIFY row_number() OVER (PARTITION BY m.as_of, v.type, v.id ORDER BY v.version DESC, v.change_id) = 1),
places AS (
  SELECT as_of, {_parse('t_population')} AS num_evacuees, lat, lon, (t_place = 'city') AS city_type,
         coalesce(t_harbour = 'yes', false) AS harbour
  FROM latest WHERE NOT deleted AND {SELECTED}),
{CELL_MEANS},
{PLACE_ELEVATION}
SELECT m.as_of, count(*) FILTER (WHERE NOT harbour AND elevation <= 12) AS flooded_objects,
       CAST(coalesce(sum(num_evacuees) FILTER (WHERE NOT harbour AND elevation <= 12), 0) AS BIGINT) AS evacuees,
       count(*) FILTER (WHERE city_type AND elevation > 12) AS safe_cities
FROM months m LEFT JOIN pe USING (as_of) GROUP BY m.as_of"""

# An edit takes effect if no earlier version of its object, in order of arrival, is as high.
STREAMING_FLOODED_PLACES_CHANGES = f"""WITH {CHANGES},
arrivals AS (
  SELECT id, type, tags, lat, lon, version, NULL AS change_id, NULL AS received_at, false AS deleted
  FROM (SELECT * FROM map_objects QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY version DESC) = 1)
  UNION ALL
  SELECT id, type, tags, lat, lon, version, change_id, received_at, action = 'delete' FROM changes),
effective AS (
  SELECT *, tags['name'] AS t_name, tags['place'] AS t_place, tags['population'] AS t_population,
         tags['harbour'] AS t_harbour
  FROM arrivals
  QUALIFY version > coalesce(max(version) OVER (
    PARTITION BY type, id ORDER BY received_at NULLS FIRST, change_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)),
{CELL_MEANS},
judged AS (
  SELECT e.*, {_parse('t_population')} AS num_evacuees,
         coalesce(NOT deleted AND {SELECTED} AND NOT coalesce(t_harbour = 'yes', false) AND elevation <= 12, false) AS flooded
  FROM effective e LEFT JOIN cell_means m ON {_cell('e.lat', 'e.lon')} = m.cell),
steps AS (
  SELECT *, coalesce(lag(flooded) OVER w, false) AS was, lag(t_name) OVER w AS old_name, lag(num_evacuees) OVER w AS old_n
  FROM judged WINDOW w AS (PARTITION BY type, id ORDER BY received_at NULLS FIRST, change_id))
SELECT change_id, received_at, type, id, CASE WHEN flooded THEN 'enter' ELSE 'leave' END AS event,
       CASE WHEN flooded THEN t_name ELSE old_name END AS place,
       CASE WHEN flooded THEN num_evacuees ELSE old_n END AS num_evacuees
FROM steps WHERE change_id IS NOT NULL AND flooded <> was"""

REFERENCE_SQL = {
    "valid_coordinates": VALID_COORDINATES,
    "settlement_harbour_filter": SETTLEMENT_HARBOUR_FILTER,
    "place_attributes": PLACE_ATTRIBUTES,
    "population_parse": POPULATION_PARSE,
    "population_quarantine": POPULATION_QUARANTINE,
    "coordinate_validation": COORDINATE_VALIDATION,
    "tag_value_audit": TAG_VALUE_AUDIT,
    "tag_key_frequency": TAG_KEY_FREQUENCY,
    "object_latest_version": OBJECT_LATEST_VERSION,
    "homonym_places": HOMONYM_PLACES,
    "editor_activity": EDITOR_ACTIVITY,
    "hex_cell_index": HEX_CELL_INDEX,
    "cell_mean_elevation": CELL_MEAN_ELEVATION,
    "place_elevation": PLACE_ELEVATION_SQL,
    "places_without_elevation": PLACES_WITHOUT_ELEVATION,
    "cell_elevation_stats": CELL_ELEVATION_STATS,
    "nodata_sample_quarantine": NODATA_SAMPLE_QUARANTINE,
    "conflicting_samples": CONFLICTING_SAMPLES,
    "tile_sample_density": TILE_SAMPLE_DENSITY,
    "safe_cities": SAFE_CITIES,
    "flooded_places": FLOODED_PLACES,
    "harbours": HARBOURS,
    "flood_total_evacuees": FLOOD_TOTAL_EVACUEES,
    "flood_exposure_by_kind": FLOOD_EXPOSURE_BY_KIND,
    "nearest_safe_city": NEAREST_SAFE_CITY,
    "nearest_harbour": NEAREST_HARBOUR,
    "relocation_shares": RELOCATION_SHARES,
    "destination_arrivals": DESTINATION_ARRIVALS,
    "waterworld_arrivals": WATERWORLD_ARRIVALS,
    "flood_relocation_plan": FLOOD_RELOCATION_PLAN,
    "flood_destination_totals": FLOOD_DESTINATION_TOTALS,
    "flood_relocation_plan_corrected": FLOOD_RELOCATION_PLAN_CORRECTED,
    "flood_destination_totals_corrected": FLOOD_DESTINATION_TOTALS_CORRECTED,
    "flood_total_evacuees_corrected": FLOOD_TOTAL_EVACUEES_CORRECTED,
    "nearest_safe_city_per_object": NEAREST_SAFE_CITY_PER_OBJECT,
    "nearest_city_grid_join": NEAREST_SAFE_CITY_PER_OBJECT,
    "routing_flag": ROUTING_FLAG,
    "monthly_exposure_history": MONTHLY_EXPOSURE_HISTORY,
    "streaming_flooded_places_changes": STREAMING_FLOODED_PLACES_CHANGES,
    "scenario_relocation_plan": SCENARIO_RELOCATION_PLAN,
    "scenario_run_outputs": SCENARIO_RUN_OUTPUTS,
    "sea_connected_flood": SEA_CONNECTED_FLOOD,
    "relocation_job_rerun": FLOOD_RELOCATION_PLAN_CORRECTED,
    "population_conservation_check": POPULATION_CONSERVATION_CHECK,
    "nearest_harbour_all_places": NEAREST_HARBOUR_ALL_PLACES,
    "late_changes": LATE_CHANGES,
    "changeset_summary": CHANGESET_SUMMARY,
    "change_stream_dedup": CHANGE_STREAM_DEDUP,
    "change_stream_apply": CHANGE_STREAM_APPLY,
    "deleted_objects": DELETED_OBJECTS,
    "changes_per_hour": CHANGES_PER_HOUR,
    "editor_sessions": EDITOR_SESSIONS,
    "relation_members": RELATION_MEMBERS,
    "way_centroids": WAY_CENTROIDS,
    "dangling_references": DANGLING_REFERENCES,
    "way_place_elevation": WAY_PLACE_ELEVATION,
    "scenario_validation": SCENARIO_VALIDATION,
    "sea_level_sweep": SEA_LEVEL_SWEEP,
    "version_gaps": VERSION_GAPS,
    "elevation_sample_load": ELEVATION_SAMPLE_LOAD,
    "evacuation_distance_stats": EVACUATION_DISTANCE_STATS,
    "compat_vs_corrected": COMPAT_VS_CORRECTED,
    "scenario_total_evacuees": SCENARIO_TOTAL_EVACUEES,
    "scenario_batch_totals": SCENARIO_BATCH_TOTALS,
    "streaming_flooded_places": STREAMING_FLOODED_PLACES,
    "streaming_flood_totals": STREAMING_FLOOD_TOTALS,
    "missing_elevation_from_neighbours": MISSING_ELEVATION_FROM_NEIGHBOURS,
}
