"""Reference SQL for the jobs in :mod:`tripflow.plans.jobs`, in DuckDB's dialect.

Each constant states, over views named after the source tables, the rows a job
must return. The tests run them on DuckDB and compare. The SQL is written from
the rules, independently of the Spark code: the nearest place, for example,
is a brute-force search over every place.
"""

# The trip-file null tokens.
NULL_TOKENS_SQL = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')"

# Point rule over a relation `ends(k..., t)` giving `points(k..., lat, lon)`.
_WKT = r"'^POINT\s*\(([0-9.\-]+)\s+([0-9.\-]+)\)'"
_WKT_NUM = r"'^-?([0-9]+\.?[0-9]*|\.[0-9]+)$'"
_PAIR_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def point_rule_sql(keys: str, source: str) -> str:
    """SQL computing (keys, lat, lon) from `source(keys, t)`; NULLs without a point."""
    return f"""
    (SELECT {keys},
            CASE WHEN isfinite(lat0) AND isfinite(lon0) THEN (CASE WHEN lat0 = 0 THEN 0.0 ELSE lat0 END) END AS lat,
            CASE WHEN isfinite(lat0) AND isfinite(lon0) THEN (CASE WHEN lon0 = 0 THEN 0.0 ELSE lon0 END) END AS lon,
            wkt, comma
     FROM (SELECT {keys}, wkt, comma,
                  CASE WHEN wkt THEN (CASE WHEN regexp_matches(a, {_WKT_NUM}) AND regexp_matches(b, {_WKT_NUM})
                                           THEN TRY_CAST(b AS DOUBLE) END)
                       WHEN comma THEN (CASE WHEN len(f) = 2 AND regexp_matches(f1, {_PAIR_NUM})
                                                  AND regexp_matches(f2, {_PAIR_NUM})
                                             THEN TRY_CAST(f1 AS DOUBLE) END) END AS lat0,
                  CASE WHEN wkt THEN (CASE WHEN regexp_matches(a, {_WKT_NUM}) AND regexp_matches(b, {_WKT_NUM})
                                           THEN TRY_CAST(a AS DOUBLE) END)
                       WHEN comma THEN (CASE WHEN len(f) = 2 AND regexp_matches(f1, {_PAIR_NUM})
                                                  AND regexp_matches(f2, {_PAIR_NUM})
                                             THEN TRY_CAST(f2 AS DOUBLE) END) END AS lon0
           FROM (SELECT {keys},
                        coalesce(regexp_matches(t, {_WKT}), false) AS wkt,
                        regexp_extract(t, {_WKT}, 1) AS a,
                        regexp_extract(t, {_WKT}, 2) AS b,
                        coalesce(strpos(t, ',') > 0, false) AS comma,
                        string_split(t, ',') AS f,
                        regexp_replace(string_split(t, ',')[1], '^\\s+|\\s+$', '', 'g') AS f1,
                        regexp_replace(string_split(t, ',')[2], '^\\s+|\\s+$', '', 'g') AS f2
                 FROM {source})))
    """


def departure_sql(t: str) -> str:
    """The time rule as a DuckDB expression over text `t`."""
    trimmed = f"regexp_replace({t}, '^\\s+|\\s+$', '', 'g')"
    pattern = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$'"
    return f"(CASE WHEN regexp_matches({trimmed}, {pattern}) THEN TRY_CAST(replace({trimmed}, 'T', ' ') AS TIMESTAMP) END)"


def null_rule_sql(c: str) -> str:
    return f"(CASE WHEN {c} NOT IN {NULL_TOKENS_SQL} THEN {c} END)"


_TIME_OF_DAY = """(CASE WHEN hour({ts}) < 6 THEN 'Late Night' WHEN hour({ts}) < 12 THEN 'Morning'
                       WHEN hour({ts}) < 18 THEN 'Afternoon' WHEN hour({ts}) < 24 THEN 'Evening' END)"""


def time_of_day_sql(ts: str) -> str:
    return _TIME_OF_DAY.format(ts=ts)


# Brute-force nearest place of `pts(lat, lon)`: least squared planar distance, ties by place_id.
NEAREST_SQL = """
    (SELECT pts.lat, pts.lon,
            arg_min(p.place_id, struct_pack(d := (pts.lat - p.lat) * (pts.lat - p.lat) + (pts.lon - p.lon) * (pts.lon - p.lon),
                                            id := p.place_id)) AS place_id,
            min((pts.lat - p.lat) * (pts.lat - p.lat) + (pts.lon - p.lon) * (pts.lon - p.lon)) AS dist2
     FROM (SELECT DISTINCT lat, lon FROM {points} WHERE lat IS NOT NULL) pts, places p
     GROUP BY pts.lat, pts.lon)
"""

TRIPS_SELECT = """region, origin_coord, destination_coord, departure_time, datasource, origin_city, origin_country,
    origin_latitude, origin_longitude, destination_city, destination_country, destination_latitude, destination_longitude"""

FILTER_REGION_SQL = f"SELECT {TRIPS_SELECT} FROM loaded_trips WHERE region = 'Velmora'"

FILTER_DATASOURCE_SQL = f"SELECT {TRIPS_SELECT} FROM loaded_trips WHERE datasource = 'cheap_mobile'"

FILTER_BBOX_SQL = f"""SELECT {TRIPS_SELECT} FROM loaded_trips
WHERE origin_latitude BETWEEN -18.3 AND -18.0 AND origin_longitude BETWEEN 11.0 AND 11.3"""

WEEKLY_AVG_REGION_SQL = """
SELECT 'Velmora' AS region, date_trunc('week', departure_time) AS week, count(*) / 7 AS avg_trips_per_day
FROM loaded_trips WHERE region = 'Velmora' GROUP BY 2 ORDER BY 2 NULLS LAST"""

WEEKLY_AVERAGE_SQL = WEEKLY_AVG_REGION_SQL

WEEKLY_AVG_BBOX_SQL = """
SELECT date_trunc('week', departure_time) AS week, count(*) / 7 AS avg_trips_per_day
FROM loaded_trips
WHERE origin_latitude BETWEEN -18.3 AND -18.0 AND origin_longitude BETWEEN 11.0 AND 11.3
GROUP BY 1 ORDER BY 1 NULLS LAST"""

WEEKLY_AVERAGE_BY_CITY_SQL = """
WITH city AS (
  SELECT origin_city FROM loaded_trips WHERE origin_city IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, origin_city LIMIT 1)
SELECT t.origin_city, date_trunc('week', departure_time) AS week, count(*) / 7 AS avg_trips_per_day
FROM loaded_trips t JOIN city c ON t.origin_city = c.origin_city
GROUP BY 1, 2 ORDER BY 2 NULLS LAST"""

WEEKLY_AVERAGE_BY_COUNTRY_SQL = """
SELECT 'NA' AS origin_country, date_trunc('week', departure_time) AS week, count(*) / 7 AS avg_trips_per_day
FROM loaded_trips WHERE origin_country = 'NA' GROUP BY 2 ORDER BY 2 NULLS LAST"""

REGION_COUNTS_SQL = "SELECT region, count(*) AS trip_count FROM loaded_trips GROUP BY region"

TOP_REGIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, region ASC NULLS LAST) AS INTEGER) AS rank, region, trip_count
FROM (SELECT region, count(*) AS trip_count FROM loaded_trips GROUP BY region)
ORDER BY trip_count DESC, region ASC NULLS LAST LIMIT 2"""

LATEST_PER_REGION_SQL = """
SELECT region, datasource, departure_time FROM (
  SELECT region, datasource, departure_time,
         row_number() OVER (PARTITION BY region ORDER BY departure_time DESC NULLS LAST, datasource ASC NULLS LAST) AS rn
  FROM loaded_trips) WHERE rn = 1"""

_TOP2 = """(SELECT region FROM loaded_trips GROUP BY region ORDER BY count(*) DESC, region ASC NULLS LAST LIMIT 2)"""

LATEST_DATASOURCE_TOP_REGIONS_SQL = f"""
SELECT region, datasource, departure_time FROM (
  SELECT region, datasource, departure_time,
         row_number() OVER (PARTITION BY region ORDER BY departure_time DESC NULLS LAST, datasource ASC NULLS LAST) AS rn
  FROM loaded_trips WHERE region IN {_TOP2}) WHERE rn = 1"""

SEMI_JOIN_TOP_REGIONS_SQL = f"SELECT {TRIPS_SELECT} FROM loaded_trips WHERE region IN {_TOP2}"

REGIONS_FOR_DATASOURCE_SQL = "SELECT DISTINCT region FROM loaded_trips WHERE datasource = 'cheap_mobile'"

REGIONS_PER_DATASOURCE_SQL = "SELECT datasource, region, count(*) AS trip_count FROM loaded_trips GROUP BY 1, 2"

ROUTE_COUNTS_BY_COUNTRY_SQL = f"""
SELECT origin_country, destination_country, {time_of_day_sql('departure_time')} AS time_of_day, count(*) AS trip_count
FROM loaded_trips GROUP BY 1, 2, 3"""

MART_OD_TIME_OF_DAY_SQL = f"""
SELECT origin_city, destination_city, {time_of_day_sql('departure_time')} AS time_of_day, count(*) AS trip_count
FROM loaded_trips GROUP BY 1, 2, 3 ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST"""

MART_REGION_WEEKLY_SQL = """
SELECT region, date_trunc('week', departure_time) AS week, count(*) AS trip_count, count(*) / 7 AS avg_trips_per_day
FROM loaded_trips GROUP BY 1, 2"""

EXPORT_RESULTS_JSON_SQL = """
SELECT region, strftime(date_trunc('week', departure_time), '%Y-%m-%dT%H:%M:%S') AS week,
       count(*) AS trip_count, count(*) / 7 AS avg_trips_per_day
FROM loaded_trips GROUP BY 1, 2"""

TIME_BOUNDS_SQL = "SELECT min(departure_time) AS min_departure, max(departure_time) AS max_departure FROM loaded_trips"

STG_TRIPS_SQL = """
SELECT region, origin_coord, destination_coord, departure_time, datasource, origin_city, origin_country,
       destination_city, destination_country, origin_latitude, origin_longitude, destination_latitude, destination_longitude
FROM loaded_trips"""

APPEND_LOAD_SQL = f"SELECT {TRIPS_SELECT} FROM loaded_trips UNION ALL SELECT {TRIPS_SELECT} FROM loaded_trips"

CSV_SINK_SQL = f"""
SELECT {', '.join(f"nullif({c}, '')" if c in ('region', 'origin_coord', 'destination_coord', 'datasource', 'origin_city',
                                               'origin_country', 'destination_city', 'destination_country') else c
                  for c in TRIPS_SELECT.replace(chr(10), ' ').replace(' ', '').split(','))}
FROM loaded_trips"""

REFRESH_MARTS_SQL = f"""
SELECT 'stg_trips' AS object, 'view' AS kind, count(*) AS row_count FROM loaded_trips
UNION ALL SELECT 'mart_region_weekly', 'table', count(*) FROM ({MART_REGION_WEEKLY_SQL})
UNION ALL SELECT 'mart_od_time_of_day', 'table', count(*) FROM ({MART_OD_TIME_OF_DAY_SQL})"""

NORMALIZE_COORDS_SQL = f"""
SELECT o.file_id, o.line_no, o.lat AS origin_lat, o.lon AS origin_lon, d.lat AS destination_lat, d.lon AS destination_lon
FROM {point_rule_sql('file_id, line_no', '(SELECT file_id, line_no, origin_coord AS t FROM raw_trips)')} o
JOIN {point_rule_sql('file_id, line_no', '(SELECT file_id, line_no, destination_coord AS t FROM raw_trips)')} d
USING (file_id, line_no)"""

TRIP_TIME_PARTS_SQL = f"""
SELECT file_id, line_no, ts AS departure_time, date_trunc('week', ts) AS week, CAST(hour(ts) AS INTEGER) AS hour,
       {time_of_day_sql('ts')} AS time_of_day
FROM (SELECT file_id, line_no, {departure_sql('datetime')} AS ts FROM raw_trips)"""

RAW_WEEKLY_REGION_COUNTS_SQL = f"""
SELECT region, date_trunc('week', ts) AS week, count(*) AS trip_count, count(*) / 7 AS avg_trips_per_day
FROM (SELECT {null_rule_sql('region')} AS region, {departure_sql('datetime')} AS ts FROM raw_trips)
GROUP BY 1, 2"""

_ENDS = """(SELECT file_id, line_no, 'origin_coord' AS col, origin_coord AS t FROM raw_trips
          UNION ALL SELECT file_id, line_no, 'destination_coord', destination_coord FROM raw_trips)"""

COORDINATE_FORMAT_PROFILE_SQL = f"""
SELECT col AS coord_column,
       CASE WHEN t IS NULL OR t IN {NULL_TOKENS_SQL} THEN 'missing'
            WHEN wkt AND lat IS NOT NULL THEN 'wkt'
            WHEN lat IS NOT NULL THEN 'pair'
            WHEN wkt OR comma THEN 'malformed'
            ELSE 'unrecognised' END AS format,
       count(*) AS row_count
FROM (SELECT p.*, e.t FROM {point_rule_sql('file_id, line_no, col', _ENDS)} p
      JOIN {_ENDS} e USING (file_id, line_no, col))
GROUP BY 1, 2"""

COLUMN_DOMAINS_SQL = f"""
SELECT DISTINCT column_name, value FROM (
  SELECT 'region' AS column_name, {null_rule_sql('region')} AS value FROM raw_trips
  UNION ALL SELECT 'datasource', {null_rule_sql('datasource')} FROM raw_trips
  UNION ALL SELECT 'origin_coord', {null_rule_sql('origin_coord')} FROM raw_trips
  UNION ALL SELECT 'destination_coord', {null_rule_sql('destination_coord')} FROM raw_trips)
WHERE value IS NOT NULL"""

_RAW_POINTS = f"""(SELECT lat, lon FROM {point_rule_sql('file_id, line_no, col', _ENDS)})"""

NEAREST_PLACE_SQL = f"""
SELECT n.lat, n.lon, n.place_id, p.name, p.cc, n.dist2
FROM {NEAREST_SQL.format(points=_RAW_POINTS)} n JOIN places p USING (place_id)"""

_ENRICH = f"""
WITH pts AS (SELECT * FROM {point_rule_sql('file_id, line_no, col', _ENDS)}),
near AS (SELECT n.lat, n.lon, p.name, p.cc FROM {NEAREST_SQL.format(points='pts')} n JOIN places p USING (place_id)),
tagged AS (SELECT pts.file_id, pts.line_no, pts.col, pts.lat, pts.lon, near.name, near.cc
           FROM pts LEFT JOIN near ON pts.lat = near.lat AND pts.lon = near.lon)
"""

ENRICH_ENDPOINTS_SQL = f"""{_ENRICH}
SELECT o.file_id, o.line_no, o.name AS origin_city, o.cc AS origin_country, o.lat AS origin_latitude,
       o.lon AS origin_longitude, d.name AS destination_city, d.cc AS destination_country,
       d.lat AS destination_latitude, d.lon AS destination_longitude
FROM (SELECT * FROM tagged WHERE col = 'origin_coord') o
JOIN (SELECT * FROM tagged WHERE col = 'destination_coord') d USING (file_id, line_no)"""

INGEST_RAW_AND_ENRICHED_SQL = f"""{_ENRICH}
SELECT r.file_id, r.line_no, f.file_name, {null_rule_sql('r.region')} AS region,
       {null_rule_sql('r.origin_coord')} AS origin_coord, {null_rule_sql('r.destination_coord')} AS destination_coord,
       {departure_sql('r.datetime')} AS departure_time, {null_rule_sql('r.datasource')} AS datasource,
       o.name AS origin_city, o.cc AS origin_country, o.lat AS origin_latitude, o.lon AS origin_longitude,
       d.name AS destination_city, d.cc AS destination_country, d.lat AS destination_latitude, d.lon AS destination_longitude
FROM raw_trips r
LEFT JOIN trip_files f ON f.file_id = r.file_id
JOIN (SELECT * FROM tagged WHERE col = 'origin_coord') o ON o.file_id = r.file_id AND o.line_no = r.line_no
JOIN (SELECT * FROM tagged WHERE col = 'destination_coord') d ON d.file_id = r.file_id AND d.line_no = r.line_no"""

INGEST_WITH_QUARANTINE_SQL = f"""
WITH pts AS (SELECT * FROM {point_rule_sql('file_id, line_no, col', _ENDS)})
SELECT r.file_id, r.line_no, r.region, r.origin_coord, r.destination_coord, r.datetime, r.datasource,
       CASE WHEN o.lat IS NULL THEN 'origin' WHEN d.lat IS NULL THEN 'destination'
            WHEN {departure_sql('r.datetime')} IS NULL THEN 'departure' END AS reason
FROM raw_trips r
JOIN (SELECT * FROM pts WHERE col = 'origin_coord') o ON o.file_id = r.file_id AND o.line_no = r.line_no
JOIN (SELECT * FROM pts WHERE col = 'destination_coord') d ON d.file_id = r.file_id AND d.line_no = r.line_no
WHERE o.lat IS NULL OR d.lat IS NULL OR {departure_sql('r.datetime')} IS NULL"""

CONFORM_SCHEMA_SQL = """
SELECT file_id, line_no, Region AS region, ORIGIN_COORD AS origin_coord, Destination_Coord AS destination_coord,
       departure_time, DATASOURCE AS datasource,
       CAST(NULL AS VARCHAR) AS origin_city, CAST(NULL AS VARCHAR) AS origin_country,
       CAST(NULL AS DOUBLE) AS origin_latitude, CAST(NULL AS DOUBLE) AS origin_longitude,
       CAST(NULL AS VARCHAR) AS destination_city, CAST(NULL AS VARCHAR) AS destination_country,
       CAST(NULL AS DOUBLE) AS destination_latitude, CAST(NULL AS DOUBLE) AS destination_longitude
FROM upload_trips"""

# Jobs and the SQL stating their rows.
JOB_SQL = {
    "filter_region": FILTER_REGION_SQL,
    "filter_bbox": FILTER_BBOX_SQL,
    "filter_datasource": FILTER_DATASOURCE_SQL,
    "weekly_avg_region": WEEKLY_AVG_REGION_SQL,
    "weekly_avg_bbox": WEEKLY_AVG_BBOX_SQL,
    "weekly_average": WEEKLY_AVERAGE_SQL,
    "weekly_average_by_city": WEEKLY_AVERAGE_BY_CITY_SQL,
    "weekly_average_by_country": WEEKLY_AVERAGE_BY_COUNTRY_SQL,
    "region_counts": REGION_COUNTS_SQL,
    "top_regions": TOP_REGIONS_SQL,
    "latest_per_region": LATEST_PER_REGION_SQL,
    "latest_datasource_top_regions": LATEST_DATASOURCE_TOP_REGIONS_SQL,
    "semi_join_top_regions": SEMI_JOIN_TOP_REGIONS_SQL,
    "regions_for_datasource": REGIONS_FOR_DATASOURCE_SQL,
    "regions_per_datasource": REGIONS_PER_DATASOURCE_SQL,
    "route_counts_by_country": ROUTE_COUNTS_BY_COUNTRY_SQL,
    "time_bounds": TIME_BOUNDS_SQL,
    "stg_trips": STG_TRIPS_SQL,
    "mart_region_weekly": MART_REGION_WEEKLY_SQL,
    "mart_od_time_of_day": MART_OD_TIME_OF_DAY_SQL,
    "refresh_marts": REFRESH_MARTS_SQL,
    "export_results_json": EXPORT_RESULTS_JSON_SQL,
    "csv_sink": CSV_SINK_SQL,
    "append_load": APPEND_LOAD_SQL,
    "normalize_coords": NORMALIZE_COORDS_SQL,
    "trip_time_parts": TRIP_TIME_PARTS_SQL,
    "raw_weekly_region_counts": RAW_WEEKLY_REGION_COUNTS_SQL,
    "coordinate_format_profile": COORDINATE_FORMAT_PROFILE_SQL,
    "column_domains": COLUMN_DOMAINS_SQL,
    "nearest_place": NEAREST_PLACE_SQL,
    "enrich_endpoints": ENRICH_ENDPOINTS_SQL,
    "ingest_raw_and_enriched": INGEST_RAW_AND_ENRICHED_SQL,
    "ingest_with_quarantine": INGEST_WITH_QUARANTINE_SQL,
    "conform_schema": CONFORM_SCHEMA_SQL,
}

_ALL_NULL_TRIP = "(region IS NULL AND origin_coord IS NULL AND destination_coord IS NULL AND departure_time IS NULL AND datasource IS NULL)"


def _blank(prefix: str) -> str:
    return " AND ".join(f"{prefix}_{p} IS NULL" for p in ("city", "country", "latitude", "longitude"))


REPAIR_LOADED_TRIPS_SQL = f"""
WITH kept AS (SELECT row_number() OVER () AS rid, * FROM loaded_trips WHERE NOT {_ALL_NULL_TRIP}),
ends AS (SELECT rid, 'o' AS col, {null_rule_sql('origin_coord')} AS t FROM kept WHERE {_blank('origin')}
         UNION ALL SELECT rid, 'd', {null_rule_sql('destination_coord')} FROM kept WHERE {_blank('destination')}),
pts AS (SELECT * FROM {point_rule_sql('rid, col', 'ends')}),
near AS (SELECT n.lat, n.lon, p.name, p.cc FROM {NEAREST_SQL.format(points='pts')} n JOIN places p USING (place_id)),
tagged AS (SELECT pts.rid, pts.col, pts.lat, pts.lon, near.name, near.cc
           FROM pts JOIN near ON pts.lat = near.lat AND pts.lon = near.lon)
SELECT k.region, k.origin_coord, k.destination_coord, k.departure_time, k.datasource,
       CASE WHEN o.rid IS NOT NULL THEN o.name ELSE k.origin_city END AS origin_city,
       CASE WHEN o.rid IS NOT NULL THEN o.cc ELSE k.origin_country END AS origin_country,
       CASE WHEN o.rid IS NOT NULL THEN o.lat ELSE k.origin_latitude END AS origin_latitude,
       CASE WHEN o.rid IS NOT NULL THEN o.lon ELSE k.origin_longitude END AS origin_longitude,
       CASE WHEN d.rid IS NOT NULL THEN d.name ELSE k.destination_city END AS destination_city,
       CASE WHEN d.rid IS NOT NULL THEN d.cc ELSE k.destination_country END AS destination_country,
       CASE WHEN d.rid IS NOT NULL THEN d.lat ELSE k.destination_latitude END AS destination_latitude,
       CASE WHEN d.rid IS NOT NULL THEN d.lon ELSE k.destination_longitude END AS destination_longitude
FROM kept k
LEFT JOIN (SELECT * FROM tagged WHERE col = 'o') o ON o.rid = k.rid
LEFT JOIN (SELECT * FROM tagged WHERE col = 'd') d ON d.rid = k.rid"""

JOB_SQL["repair_loaded_trips"] = REPAIR_LOADED_TRIPS_SQL

_WKT_ONLY = f"""(SELECT file_id, line_no, col,
    CASE WHEN wkt AND isfinite(lat0) AND isfinite(lon0) THEN (CASE WHEN lat0 = 0 THEN 0.0 ELSE lat0 END) END AS lat,
    CASE WHEN wkt AND isfinite(lat0) AND isfinite(lon0) THEN (CASE WHEN lon0 = 0 THEN 0.0 ELSE lon0 END) END AS lon
  FROM (SELECT file_id, line_no, col, coalesce(regexp_matches(t, {_WKT}), false) AS wkt,
          CASE WHEN regexp_matches(regexp_extract(t, {_WKT}, 1), {_WKT_NUM}) AND regexp_matches(regexp_extract(t, {_WKT}, 2), {_WKT_NUM})
               THEN TRY_CAST(regexp_extract(t, {_WKT}, 2) AS DOUBLE) END AS lat0,
          CASE WHEN regexp_matches(regexp_extract(t, {_WKT}, 1), {_WKT_NUM}) AND regexp_matches(regexp_extract(t, {_WKT}, 2), {_WKT_NUM})
               THEN TRY_CAST(regexp_extract(t, {_WKT}, 1) AS DOUBLE) END AS lon0
        FROM {_ENDS}))"""

_PAIR_ONLY = f"""(SELECT file_id, line_no, col,
    CASE WHEN isfinite(lat0) AND isfinite(lon0) THEN (CASE WHEN lat0 = 0 THEN 0.0 ELSE lat0 END) END AS lat,
    CASE WHEN isfinite(lat0) AND isfinite(lon0) THEN (CASE WHEN lon0 = 0 THEN 0.0 ELSE lon0 END) END AS lon
  FROM (SELECT file_id, line_no, col,
          CASE WHEN len(f) = 2 AND regexp_matches(f1, {_PAIR_NUM}) AND regexp_matches(f2, {_PAIR_NUM}) THEN TRY_CAST(f1 AS DOUBLE) END AS lat0,
          CASE WHEN len(f) = 2 AND regexp_matches(f1, {_PAIR_NUM}) AND regexp_matches(f2, {_PAIR_NUM}) THEN TRY_CAST(f2 AS DOUBLE) END AS lon0
        FROM (SELECT file_id, line_no, col, string_split(t, ',') AS f,
                     regexp_replace(string_split(t, ',')[1], '^\\s+|\\s+$', '', 'g') AS f1,
                     regexp_replace(string_split(t, ',')[2], '^\\s+|\\s+$', '', 'g') AS f2
              FROM {_ENDS} WHERE strpos(t, ',') > 0)))"""


def _by_end(points: str) -> str:
    return f"""
SELECT r.file_id, r.line_no, o.lat AS origin_lat, o.lon AS origin_lon, d.lat AS destination_lat, d.lon AS destination_lon
FROM raw_trips r
LEFT JOIN (SELECT * FROM {points} WHERE col = 'origin_coord') o ON o.file_id = r.file_id AND o.line_no = r.line_no
LEFT JOIN (SELECT * FROM {points} WHERE col = 'destination_coord') d ON d.file_id = r.file_id AND d.line_no = r.line_no"""


COORDS_FROM_WKT_SQL = _by_end(_WKT_ONLY)

COORDS_FROM_PAIR_SQL = _by_end(_PAIR_ONLY)

GEOCODE_DISTINCT_POINTS_SQL = f"""
SELECT n.lat, n.lon, p.name AS city, p.cc AS country
FROM {NEAREST_SQL.format(points=_RAW_POINTS)} n JOIN places p USING (place_id)"""

TIMESTAMP_TEXT_SQL = f"""
SELECT file_id, line_no, ts AS departure_time, strftime(ts, '%Y-%m-%d %H:%M:%S') AS departure_text
FROM (SELECT file_id, line_no, {departure_sql('datetime')} AS ts FROM raw_trips)"""

NORMALIZE_COLUMN_NAMES_SQL = """
SELECT file_id, line_no, DATASOURCE AS datasource, Region AS region, departure_time,
       ORIGIN_COORD AS origin_coord, Destination_Coord AS destination_coord, notes
FROM upload_trips"""

JOB_SQL.update(
    {
        "coords_from_wkt": COORDS_FROM_WKT_SQL,
        "coords_from_pair": COORDS_FROM_PAIR_SQL,
        "geocode_distinct_points": GEOCODE_DISTINCT_POINTS_SQL,
        "timestamp_text": TIMESTAMP_TEXT_SQL,
        "normalize_column_names": NORMALIZE_COLUMN_NAMES_SQL,
    }
)

_AUDIT_ENDS = """(SELECT row_number() OVER () AS rid, * FROM loaded_trips)"""

GEOCODE_AUDIT_SQL = f"""
WITH t AS {_AUDIT_ENDS},
ends AS (SELECT rid, region, 'origin' AS trip_end, origin_city AS city, origin_country AS cc,
                CASE WHEN origin_latitude IS NOT NULL AND origin_longitude IS NOT NULL AND origin_city IS NOT NULL THEN origin_latitude END AS lat,
                CASE WHEN origin_latitude IS NOT NULL AND origin_longitude IS NOT NULL AND origin_city IS NOT NULL THEN origin_longitude END AS lon
         FROM t
         UNION ALL
         SELECT rid, region, 'destination', destination_city, destination_country,
                CASE WHEN destination_latitude IS NOT NULL AND destination_longitude IS NOT NULL AND destination_city IS NOT NULL THEN destination_latitude END,
                CASE WHEN destination_latitude IS NOT NULL AND destination_longitude IS NOT NULL AND destination_city IS NOT NULL THEN destination_longitude END
         FROM t),
near AS (SELECT n.lat, n.lon, p.name, p.cc FROM {NEAREST_SQL.format(points='ends')} n JOIN places p USING (place_id))
SELECT e.region, e.trip_end,
       count(*) FILTER (WHERE e.lat IS NOT NULL) AS checked,
       count(*) FILTER (WHERE e.lat IS NOT NULL AND (e.city IS DISTINCT FROM near.name OR e.cc IS DISTINCT FROM near.cc)) AS mismatched
FROM ends e LEFT JOIN near ON e.lat = near.lat AND e.lon = near.lon
GROUP BY 1, 2"""

JOB_SQL["geocode_audit"] = GEOCODE_AUDIT_SQL

RECONCILE_LOADS_SQL = """
WITH stored AS (
  SELECT s.file_id, s.line_no, count(*) AS copies, bool_or(r.file_id IS NOT NULL AND (
           s.region IS DISTINCT FROM r.region OR s.origin_coord IS DISTINCT FROM r.origin_coord
           OR s.destination_coord IS DISTINCT FROM r.destination_coord OR s.datetime IS DISTINCT FROM r.datetime
           OR s.datasource IS DISTINCT FROM r.datasource)) AS differs
  FROM trip_loads s LEFT JOIN raw_trips r ON s.file_id = r.file_id AND s.line_no = r.line_no GROUP BY 1, 2)
SELECT file_id, any_value(f.file_name) AS file_name, count(r.line_no) AS delivered,
       count(*) FILTER (WHERE s.copies IS NULL) AS missing, CAST(coalesce(sum(s.copies - 1), 0) AS BIGINT) AS repeated,
       count(*) FILTER (WHERE s.differs) AS changed, count(*) FILTER (WHERE r.line_no IS NULL) AS undelivered
FROM raw_trips r FULL JOIN stored s USING (file_id, line_no) LEFT JOIN trip_files f USING (file_id)
GROUP BY file_id"""

_LINE_TRIPS = f"""{_ENRICH}
SELECT r.file_id, r.line_no, {null_rule_sql('r.region')} AS region,
       {null_rule_sql('r.origin_coord')} AS origin_coord, {null_rule_sql('r.destination_coord')} AS destination_coord,
       {departure_sql('r.datetime')} AS departure_time, {null_rule_sql('r.datasource')} AS datasource,
       o.name AS origin_city, o.cc AS origin_country, o.lat AS origin_latitude, o.lon AS origin_longitude,
       d.name AS destination_city, d.cc AS destination_country, d.lat AS destination_latitude, d.lon AS destination_longitude
FROM raw_trips r
JOIN (SELECT * FROM tagged WHERE col = 'origin_coord') o ON o.file_id = r.file_id AND o.line_no = r.line_no
JOIN (SELECT * FROM tagged WHERE col = 'destination_coord') d ON d.file_id = r.file_id AND d.line_no = r.line_no"""

RESUME_BROKEN_LOAD_SQL = f"""{_LINE_TRIPS}
WHERE (r.file_id, r.line_no) NOT IN (SELECT (file_id, line_no) FROM trip_loads)"""

# Deliveries are compared as whole sorted lists of lines.
_ALL_LINES = """SELECT r.file_id, line_no, region, origin_coord, destination_coord, datetime, datasource, arrived_at
  FROM raw_trips r JOIN trip_files f ON r.file_id = f.file_id AND channel = 'landing'
  UNION ALL SELECT u.file_id, line_no, Region, ORIGIN_COORD, Destination_Coord, departure_time, DATASOURCE, arrived_at
  FROM upload_trips u JOIN trip_files f ON u.file_id = f.file_id AND channel = 'upload'"""

INGEST_WITHOUT_REDELIVERIES_SQL = f"""
WITH every_line AS ({_ALL_LINES}),
contents AS (SELECT file_id, any_value(arrived_at) AS arrived_at,
                    list((line_no, region, origin_coord, destination_coord, datetime, datasource) ORDER BY line_no) AS lines
             FROM every_line GROUP BY file_id),
firsts AS (SELECT arg_min(file_id, (arrived_at, file_id)) AS file_id FROM contents GROUP BY lines),
raw_trips AS (SELECT * FROM every_line SEMI JOIN firsts USING (file_id))
SELECT * FROM ({_LINE_TRIPS})"""


def _renamed_end(prefix: str) -> str:
    has_place = f"isfinite(t.{prefix}_latitude) AND isfinite(t.{prefix}_longitude) AND {prefix}.name IS NOT NULL"
    return f"CASE WHEN {has_place} THEN {prefix}.name ELSE t.{prefix}_city END AS {prefix}_city"


REGEOCODE_TRIPS_SQL = f"""
WITH pts AS (SELECT lat, lon FROM (SELECT origin_latitude AS lat, origin_longitude AS lon FROM loaded_trips
             UNION SELECT destination_latitude, destination_longitude FROM loaded_trips) WHERE isfinite(lat) AND isfinite(lon)),
near AS (SELECT n.lat, n.lon, p.name FROM {NEAREST_SQL.format(points='pts')} n JOIN places p USING (place_id)),
corrected AS (SELECT {_renamed_end('origin')}, {_renamed_end('destination')}, departure_time FROM loaded_trips t
  LEFT JOIN near origin ON origin.lat = t.origin_latitude AND origin.lon = t.origin_longitude
  LEFT JOIN near destination ON destination.lat = t.destination_latitude AND destination.lon = t.destination_longitude)
SELECT origin_city, destination_city, {time_of_day_sql('departure_time')} AS time_of_day, count(*) AS trip_count
FROM corrected GROUP BY 1, 2, 3 ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST"""

JOB_SQL.update(
    {
        "reconcile_loads": RECONCILE_LOADS_SQL,
        "resume_broken_load": RESUME_BROKEN_LOAD_SQL,
        "ingest_without_redeliveries": INGEST_WITHOUT_REDELIVERIES_SQL,
        "regeocode_trips": REGEOCODE_TRIPS_SQL,
    }
)

_LISTED_ENDS = f"""(SELECT f.file_id, f.arrived_at, {null_rule_sql('r.origin_coord')} AS t FROM raw_trips r JOIN trip_files f USING (file_id)
  UNION ALL SELECT f.file_id, f.arrived_at, {null_rule_sql('r.destination_coord')} FROM raw_trips r JOIN trip_files f USING (file_id))"""

INGEST_WITH_POINT_STORE_SQL = f"""
WITH pts AS (SELECT * FROM {point_rule_sql('file_id, arrived_at', _LISTED_ENDS)} WHERE lat IS NOT NULL AND lon IS NOT NULL),
firsts AS (SELECT lat, lon, arg_min(file_id, (arrived_at, file_id)) AS first_file_id FROM pts GROUP BY lat, lon)
SELECT lat, lon, n.place_id, p.name, p.cc, first_file_id
FROM firsts LEFT JOIN {NEAREST_SQL.format(points='pts')} n USING (lat, lon) LEFT JOIN places p USING (place_id)"""

JOB_SQL["ingest_with_point_store"] = INGEST_WITH_POINT_STORE_SQL
