"""Reference SQL for DuckDB: what each report returns, stated independently.

Each constant is one query over the raw delivery tables registered as views
under their dataset names (``results``, ``races``, ...). Tests run them in
DuckDB and compare with the Spark jobs. Reports stamped with the run time,
and approximate reports, have no constant here; their tests compare the
other columns or check the error bound.
"""

from __future__ import annotations

# Shared definitions: current fact rows (latest delivery per race) and the
# latest snapshot of every dimension, with the joined names.
_CURRENT = """
cur_results AS (
  SELECT r.* FROM results r
  JOIN (SELECT raceId, max(file_date) AS fd FROM results WHERE raceId IS NOT NULL
        GROUP BY raceId) m ON r.raceId = m.raceId AND r.file_date = m.fd),
races_l AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
circuits_l AS (SELECT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
drivers_l AS (SELECT *, name.forename || ' ' || name.surname AS full_name
              FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
teams_l AS (SELECT * FROM constructors
            WHERE file_date = (SELECT max(file_date) FROM constructors))
"""

_ENRICHED = _CURRENT + """,
enriched AS (
  SELECT r.resultId AS result_id, r.raceId AS race_id, ra.year AS race_year,
         ra.name AS race_name,
         try_strptime(CAST(ra.date AS VARCHAR) || ' ' || ra.time, '%Y-%m-%d %H:%M:%S')
           AS race_date,
         ra.date AS race_day, c.circuitId AS circuit_id, c.location AS circuit_location,
         c.name AS circuit_name, d.driverId AS driver_id, d.full_name AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, d.dob AS driver_dob,
         t.constructorId AS constructor_id, t.name AS team, r.grid, r.fastestLap AS fastest_lap,
         r.time AS race_time, r.points, r.position
  FROM cur_results r
  JOIN races_l ra ON r.raceId = ra.raceId
  JOIN circuits_l c ON ra.circuitId = c.circuitId
  JOIN drivers_l d ON r.driverId = d.driverId
  JOIN teams_l t ON r.constructorId = t.constructorId)
"""

_SCORED = _CURRENT + """,
scored AS (
  SELECT ra.year AS race_year, t.name AS team_name, d.full_name AS driver_name,
         r.position, r.points, 11 - r.position AS calculated_points
  FROM cur_results r
  JOIN drivers_l d ON r.driverId = d.driverId
  JOIN teams_l t ON r.constructorId = t.constructorId
  JOIN races_l ra ON r.raceId = ra.raceId
  WHERE r.position <= 10)
"""

# Presentation race results after all deliveries: each delivery joined to its
# own snapshots, then the latest delivery of each race.
_BATCH_ROWS = """
batch AS (
  SELECT r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
         c.location AS circuit_location,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, t.name AS team,
         r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position,
         r.file_date
  FROM results r
  JOIN races ra ON r.raceId = ra.raceId AND r.file_date = ra.file_date
  JOIN circuits c ON ra.circuitId = c.circuitId AND ra.file_date = c.file_date
  JOIN drivers d ON r.driverId = d.driverId AND r.file_date = d.file_date
  JOIN constructors t ON r.constructorId = t.constructorId AND r.file_date = t.file_date
  WHERE r.raceId IS NOT NULL),
presented AS (
  SELECT b.* FROM batch b
  JOIN (SELECT race_id, max(file_date) AS fd FROM batch GROUP BY race_id) m
    ON b.race_id = m.race_id AND b.file_date = m.fd)
"""


def _dominance_sql(by: str, n: int, lo: int | None, hi: int | None) -> str:
    where = ""
    if lo is not None:
        where = f"WHERE race_year BETWEEN {lo} AND {hi}"
    return "WITH " + _SCORED + f"""
SELECT {by}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM scored {where} GROUP BY {by} HAVING count(*) >= {n}
ORDER BY avg_points DESC
"""


DOMINANT_DRIVERS_ALL_TIME = _dominance_sql("driver_name", 50, None, None)
DOMINANT_DRIVERS_2011_2020 = _dominance_sql("driver_name", 50, 2011, 2020)
DOMINANT_DRIVERS_2001_2010 = _dominance_sql("driver_name", 50, 2001, 2010)
DOMINANT_TEAMS_ALL_TIME = _dominance_sql("team_name", 100, None, None)
DOMINANT_TEAMS_2011_2020 = _dominance_sql("team_name", 100, 2011, 2020)
DOMINANT_TEAMS_2001_2011 = _dominance_sql("team_name", 100, 2001, 2011)


def _ranked_sql(by: str, n: int, rank_name: str) -> str:
    return "WITH " + _SCORED + f"""
SELECT {by}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS {rank_name}
FROM scored GROUP BY {by} HAVING count(*) >= {n}
ORDER BY avg_points DESC
"""


RANKED_DOMINANT_DRIVERS = _ranked_sql("driver_name", 50, "driver_rank")
RANKED_DOMINANT_TEAMS = _ranked_sql("team_name", 100, "team_rank")


def _trend_sql(by: str, n: int, top: int) -> str:
    return "WITH " + _SCORED + f""",
ranked AS (
  SELECT {by}, rank() OVER (ORDER BY avg(calculated_points) DESC) AS rnk
  FROM scored GROUP BY {by} HAVING count(*) >= {n})
SELECT race_year, {by}, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM scored WHERE {by} IN (SELECT {by} FROM ranked WHERE rnk <= {top})
GROUP BY race_year, {by} ORDER BY race_year, avg_points DESC
"""


TOP_DRIVERS_BY_SEASON = _trend_sql("driver_name", 50, 10)
TOP_TEAMS_BY_SEASON = _trend_sql("team_name", 100, 5)

SCORED_FINISHES = "WITH " + _SCORED + "SELECT * FROM scored"

ENRICHED_RESULTS = "WITH " + _ENRICHED + """
SELECT race_id, race_year, race_name, race_date, circuit_location, driver_id, driver_name,
       driver_number, driver_nationality, constructor_id, team, grid, fastest_lap, race_time,
       points, position
FROM enriched
"""

DRIVER_STANDINGS_DENSE = "WITH " + _ENRICHED + """
SELECT driver_id, race_year, driver_name, team, driver_nationality,
       sum(points) AS total_points,
       CAST(dense_rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST)
            AS INTEGER) AS rank
FROM enriched GROUP BY driver_id, race_year, driver_name, team, driver_nationality
"""

CONSTRUCTOR_STANDINGS_DENSE = "WITH " + _ENRICHED + """
SELECT constructor_id, race_year, team, sum(points) AS total_points,
       CAST(dense_rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST)
            AS INTEGER) AS rank
FROM enriched GROUP BY constructor_id, race_year, team
"""

PRESENTED_RACE_RESULTS = "WITH " + _BATCH_ROWS + "SELECT * FROM presented"

DRIVER_STANDINGS_WINS = "WITH " + _BATCH_ROWS + """
SELECT race_year, driver_name, driver_nationality, team, sum(points) AS total_points,
       count(CASE WHEN position = 1 THEN 1 END) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
            count(CASE WHEN position = 1 THEN 1 END) DESC NULLS LAST) AS INTEGER) AS rank
FROM presented GROUP BY race_year, driver_name, driver_nationality, team
"""

CONSTRUCTOR_STANDINGS_WINS = "WITH " + _BATCH_ROWS + """
SELECT race_year, team, sum(points) AS total_points,
       count(CASE WHEN position = 1 THEN 1 END) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
            count(CASE WHEN position = 1 THEN 1 END) DESC NULLS LAST) AS INTEGER) AS rank
FROM presented GROUP BY race_year, team
"""

AFFECTED_SEASONS_OF_LATEST_DELIVERY = "WITH " + _BATCH_ROWS + """
SELECT DISTINCT race_year FROM batch
WHERE file_date = (SELECT max(file_date) FROM results)
"""

ORPHAN_RESULTS = "WITH " + _CURRENT + """
SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id,
       r.constructorId AS constructor_id, r.file_date,
       CASE WHEN ra.raceId IS NULL THEN 'race'
            WHEN c.circuitId IS NULL THEN 'circuit'
            WHEN d.driverId IS NULL THEN 'driver'
            WHEN t.constructorId IS NULL THEN 'constructor' END AS missing
FROM cur_results r
LEFT JOIN races_l ra ON r.raceId = ra.raceId
LEFT JOIN circuits_l c ON ra.circuitId = c.circuitId
LEFT JOIN drivers_l d ON r.driverId = d.driverId
LEFT JOIN teams_l t ON r.constructorId = t.constructorId
WHERE ra.raceId IS NULL OR c.circuitId IS NULL OR d.driverId IS NULL
   OR t.constructorId IS NULL
"""

DUPLICATE_RESULT_ROWS = """
SELECT resultId AS result_id, max(raceId) AS race_id, file_date, count(*) AS copies
FROM results WHERE resultId IS NOT NULL
GROUP BY resultId, file_date HAVING count(*) > 1
"""


def _unreadable_part(table: str, columns: list[str]) -> str:
    cond = " AND ".join(f"{c} IS NULL" for c in columns)
    return (f"SELECT '{table}' AS table_name, file_date, count(*) AS rows FROM {table} "
            f"WHERE {cond} GROUP BY file_date")


UNREADABLE_ROWS = "\nUNION ALL\n".join([
    _unreadable_part("circuits", ["circuitId", "circuitRef", "name", "location", "country",
                                  "lat", "lng", "alt", "url"]),
    _unreadable_part("races", ["raceId", "year", "round", "circuitId", "name", "date", "time",
                               "url"]),
    _unreadable_part("constructors", ["constructorId", "constructorRef", "name",
                                      "nationality", "url"]),
    _unreadable_part("drivers", ["driverId", "driverRef", "number", "code",
                                 "coalesce(name.forename, name.surname)", "dob",
                                 "nationality", "url"]),
    _unreadable_part("results", ["resultId", "raceId", "driverId", "constructorId", "number",
                                 "grid", "position", "positionText", "positionOrder",
                                 "points", "laps", "time", "milliseconds", "fastestLap",
                                 "rank", "fastestLapTime", "fastestLapSpeed", "statusId"]),
    _unreadable_part("pit_stops", ["raceId", "driverId", "stop", "lap", "time", "duration",
                                   "milliseconds"]),
    _unreadable_part("lap_times", ["raceId", "driverId", "lap", "position", "time",
                                   "milliseconds"]),
    _unreadable_part("qualifying", ["qualifyId", "raceId", "driverId", "constructorId",
                                    "number", "position", "q1", "q2", "q3"]),
])

SUPERSEDED_DELIVERIES = """
WITH per AS (SELECT raceId AS race_id, file_date, count(*) AS rows FROM results
             WHERE raceId IS NOT NULL GROUP BY raceId, file_date)
SELECT race_id, count(*) AS deliveries, min(file_date) AS first_file_date,
       max(file_date) AS last_file_date, arg_max(rows, file_date) AS last_rows
FROM per GROUP BY race_id HAVING count(*) > 1
"""

LATE_RACE_DELIVERIES = "WITH " + _CURRENT + """,
deliveries AS (SELECT DISTINCT file_date FROM results WHERE file_date IS NOT NULL),
first AS (SELECT raceId AS race_id, min(file_date) AS first_file_date FROM results
          WHERE raceId IS NOT NULL GROUP BY raceId),
expected AS (
  SELECT f.race_id, ra.year AS race_year, ra.date AS race_date, f.first_file_date,
         (SELECT min(d.file_date) FROM deliveries d
          WHERE d.file_date >= CAST(ra.date AS VARCHAR)) AS expected_file_date
  FROM first f JOIN races_l ra ON f.race_id = ra.raceId)
SELECT race_id, race_year, race_date, expected_file_date, first_file_date
FROM expected
WHERE expected_file_date IS NOT NULL AND first_file_date > expected_file_date
"""

DELIVERY_MANIFEST = "WITH " + _CURRENT + """,
pairs AS (SELECT DISTINCT raceId AS race_id, file_date FROM results
          WHERE raceId IS NOT NULL),
first AS (SELECT race_id, min(file_date) AS first_date FROM pairs GROUP BY race_id),
per AS (
  SELECT p.file_date, count(*) AS races, count(DISTINCT ra.year) AS seasons,
         count(CASE WHEN p.file_date > f.first_date THEN 1 END) AS corrections
  FROM pairs p JOIN first f ON p.race_id = f.race_id
  LEFT JOIN races_l ra ON p.race_id = ra.raceId
  GROUP BY p.file_date),
rows AS (SELECT file_date, count(*) AS result_rows FROM results GROUP BY file_date)
SELECT r.file_date, r.result_rows, coalesce(p.races, 0) AS races,
       coalesce(p.seasons, 0) AS seasons, coalesce(p.corrections, 0) AS corrections
FROM rows r LEFT JOIN per p ON r.file_date = p.file_date
"""

CONSTRUCTOR_NAME_CHANGES = """
WITH s AS (
  SELECT constructorId AS constructor_id, file_date,
         lag(file_date) OVER (PARTITION BY constructorId ORDER BY file_date) AS prev_date,
         lag(name) OVER (PARTITION BY constructorId ORDER BY file_date) AS old_name,
         name AS new_name
  FROM constructors)
SELECT constructor_id, file_date, old_name, new_name FROM s
WHERE prev_date IS NOT NULL AND old_name IS DISTINCT FROM new_name
"""

DRIVER_TEAM_CHANGES = "WITH " + _ENRICHED + """
SELECT race_year, driver_id, max(driver_name) AS driver_name,
       CAST(count(DISTINCT team) AS BIGINT) AS teams,
       list_sort(list_distinct(list(team))) AS team_list
FROM enriched GROUP BY race_year, driver_id HAVING count(DISTINCT team) > 1
"""

UNPARSED_RACE_TIMES = "WITH " + _CURRENT + """
SELECT raceId AS race_id, year AS race_year, name, date, time FROM races_l
WHERE try_strptime(CAST(date AS VARCHAR) || ' ' || time, '%Y-%m-%d %H:%M:%S') IS NULL
"""

NAMESAKE_DRIVERS = "WITH " + _CURRENT + """
SELECT nfc_normalize(full_name) AS normalized_name,
       list_sort(list(driverId)) AS driver_ids,
       count(DISTINCT full_name) AS forms
FROM drivers_l WHERE full_name IS NOT NULL
GROUP BY nfc_normalize(full_name) HAVING count(DISTINCT driverId) > 1
"""

RACE_WINNERS = "WITH " + _ENRICHED + """
SELECT race_id, max(race_year) AS race_year, max(race_name) AS race_name,
       max(circuit_location) AS circuit_location, driver_id, max(driver_name) AS driver_name,
       max(team) AS team
FROM enriched WHERE position = 1 GROUP BY race_id, driver_id
"""

YOUNGEST_WINNERS = "WITH " + _ENRICHED + """,
firsts AS (
  SELECT driver_id, max(driver_name) AS driver_name, max(driver_dob) AS dob,
         min(race_day) AS first_win_date
  FROM enriched WHERE position = 1 AND driver_dob IS NOT NULL GROUP BY driver_id),
aged AS (SELECT *, CAST(datediff('day', dob, first_win_date) AS INTEGER) AS age_days
         FROM firsts WHERE first_win_date IS NOT NULL),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY age_days) AS INTEGER) AS age_rank FROM aged)
SELECT driver_id, driver_name, dob, first_win_date, age_days, age_rank FROM ranked
WHERE age_rank <= 10
"""

_SESSION_MS = """CASE WHEN regexp_full_match({c}, '(\\d+):([0-5]\\d)\\.(\\d{{3}})')
  THEN CAST(regexp_extract({c}, '^(\\d+):', 1) AS INTEGER) * 60000
     + CAST(regexp_extract({c}, ':(\\d\\d)\\.', 1) AS INTEGER) * 1000
     + CAST(regexp_extract({c}, '\\.(\\d{{3}})$', 1) AS INTEGER) END"""

QUALIFYING_BEST_TIMES = f"""
WITH cur AS (
  SELECT q.* FROM qualifying q
  JOIN (SELECT raceId, max(file_date) AS fd FROM qualifying WHERE raceId IS NOT NULL
        GROUP BY raceId) m ON q.raceId = m.raceId AND q.file_date = m.fd),
ms AS (SELECT raceId AS race_id, driverId AS driver_id,
              {_SESSION_MS.format(c="q1")} AS t1, {_SESSION_MS.format(c="q2")} AS t2,
              {_SESSION_MS.format(c="q3")} AS t3 FROM cur),
agg AS (SELECT race_id, driver_id, min(t1) AS b1, min(t2) AS b2, min(t3) AS b3
        FROM ms GROUP BY race_id, driver_id)
SELECT race_id, driver_id, least(b1, b2, b3) AS best_ms,
       CAST((b1 IS NOT NULL)::INT + (b2 IS NOT NULL)::INT + (b3 IS NOT NULL)::INT AS INTEGER)
         AS sessions
FROM agg WHERE coalesce(b1, b2, b3) IS NOT NULL
"""

TEAM_POINTS_SHARE = "WITH " + _ENRICHED + """,
teams AS (SELECT race_year, team, sum(points) AS team_points FROM enriched
          GROUP BY race_year, team)
SELECT race_year, team, team_points,
       sum(team_points) OVER (PARTITION BY race_year) AS season_points,
       CASE WHEN sum(team_points) OVER (PARTITION BY race_year) <> 0
            THEN team_points / sum(team_points) OVER (PARTITION BY race_year) END AS share
FROM teams
"""

DRIVER_CAREER_SUMMARY = "WITH " + _ENRICHED + """,
rows AS (SELECT DISTINCT result_id, race_id, driver_id, driver_name, race_year, position,
                points FROM enriched)
SELECT driver_id, max(driver_name) AS driver_name, min(race_year) AS first_season,
       max(race_year) AS last_season, count(DISTINCT race_id) AS starts,
       count(DISTINCT CASE WHEN position = 1 THEN race_id END) AS wins,
       count(DISTINCT CASE WHEN position <= 3 THEN race_id END) AS podiums,
       sum(points) AS total_points
FROM rows GROUP BY driver_id
"""

_CURRENT_LAPS = """
cur_laps AS (
  SELECT l.* FROM lap_times l
  JOIN (SELECT raceId, max(file_date) AS fd FROM lap_times WHERE raceId IS NOT NULL
        GROUP BY raceId) m ON l.raceId = m.raceId AND l.file_date = m.fd)
"""

FASTEST_LAP_PER_RACE = "WITH " + _CURRENT_LAPS + """,
timed AS (SELECT * FROM cur_laps WHERE milliseconds IS NOT NULL),
best AS (SELECT raceId, min(milliseconds) AS ms FROM timed GROUP BY raceId)
SELECT t.raceId AS race_id, t.driverId AS driver_id, min(t.lap) AS lap,
       t.milliseconds
FROM timed t JOIN best b ON t.raceId = b.raceId AND t.milliseconds = b.ms
GROUP BY t.raceId, t.driverId, t.milliseconds
"""

LAPS_LED = "WITH " + _CURRENT_LAPS + """
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT lap) AS laps_led
FROM cur_laps WHERE position = 1 GROUP BY raceId, driverId
"""

PIT_STOP_SUMMARY = """
WITH cur AS (
  SELECT DISTINCT p.* FROM pit_stops p
  JOIN (SELECT raceId, max(file_date) AS fd FROM pit_stops WHERE raceId IS NOT NULL
        GROUP BY raceId) m ON p.raceId = m.raceId AND p.file_date = m.fd)
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT stop) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_milliseconds,
       max(milliseconds) AS longest_milliseconds
FROM cur WHERE driverId IS NOT NULL GROUP BY raceId, driverId
"""

GRID_VS_FINISH = "WITH " + _CURRENT + """,
rows AS (SELECT DISTINCT * FROM cur_results)
SELECT ra.year AS race_year, r.driverId AS driver_id, count(*) AS starts,
       CAST(sum(r.grid - r.position) AS BIGINT) AS total_gained,
       CAST(sum(r.grid - r.position) AS DOUBLE) / count(*) AS avg_gained
FROM rows r JOIN races_l ra ON r.raceId = ra.raceId
WHERE r.position IS NOT NULL AND r.grid > 0
GROUP BY ra.year, r.driverId
"""

POLE_CONVERSION = "WITH " + _CURRENT + """,
cur_q AS (
  SELECT q.* FROM qualifying q
  JOIN (SELECT raceId, max(file_date) AS fd FROM qualifying WHERE raceId IS NOT NULL
        GROUP BY raceId) m ON q.raceId = m.raceId AND q.file_date = m.fd),
poles AS (SELECT DISTINCT raceId, driverId FROM cur_q WHERE position = 1),
wins AS (SELECT DISTINCT raceId, driverId FROM cur_results WHERE position = 1)
SELECT ra.year AS race_year, count(*) AS poles, count(w.raceId) AS wins_from_pole,
       count(w.raceId) / count(*) AS rate
FROM poles p JOIN races_l ra ON p.raceId = ra.raceId
LEFT JOIN wins w ON p.raceId = w.raceId AND p.driverId = w.driverId
GROUP BY ra.year
"""

CIRCUIT_WINNERS = "WITH " + _ENRICHED + """
SELECT circuit_id, max(circuit_name) AS circuit_name, driver_id,
       max(driver_name) AS driver_name, count(DISTINCT race_id) AS wins
FROM enriched WHERE position = 1 GROUP BY circuit_id, driver_id
"""

NATIONALITY_POINTS_BY_SEASON = "WITH " + _ENRICHED + """
SELECT race_year, driver_nationality, sum(points) AS total_points,
       count(DISTINCT driver_id) AS drivers
FROM enriched GROUP BY race_year, driver_nationality
"""

STANDINGS_AFTER_EACH_RACE = "WITH " + _ENRICHED + """,
per AS (SELECT race_id, driver_id, max(race_year) AS race_year, max(race_day) AS race_date,
               sum(points) AS points FROM enriched GROUP BY race_id, driver_id)
SELECT race_year, race_id, race_date, driver_id,
       CASE WHEN race_date IS NOT NULL THEN
         sum(CASE WHEN race_date IS NOT NULL THEN points END) OVER (
           PARTITION BY race_year, driver_id ORDER BY race_date NULLS LAST
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumulative_points
FROM per
"""

TEAM_RELIABILITY = "WITH " + _ENRICHED + """,
starts AS (SELECT DISTINCT result_id, race_id, driver_id, race_year, team, position
           FROM enriched)
SELECT race_year, team, count(*) AS starts,
       count(CASE WHEN position IS NULL THEN 1 END) AS retirements,
       (count(*) - count(CASE WHEN position IS NULL THEN 1 END)) / count(*) AS finish_rate
FROM starts GROUP BY race_year, team
"""

# Current laps and stops, each from the table's latest delivery of the race; repeated laps once.
_LAPS = """
cur_laps AS (
  SELECT DISTINCT l.* FROM lap_times l
  JOIN (SELECT raceId, max(file_date) AS fd FROM lap_times GROUP BY raceId) m
    ON l.raceId = m.raceId AND l.file_date = m.fd
  WHERE l.milliseconds IS NOT NULL),
cur_stops AS (
  SELECT p.* FROM pit_stops p
  JOIN (SELECT raceId, max(file_date) AS fd FROM pit_stops GROUP BY raceId) m
    ON p.raceId = m.raceId AND p.file_date = m.fd),
stop_laps AS (SELECT DISTINCT raceId, driverId, lap FROM cur_stops
              WHERE driverId IS NOT NULL AND lap IS NOT NULL),
run_laps AS (SELECT * FROM cur_laps l WHERE NOT EXISTS (
  SELECT 1 FROM stop_laps s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap = l.lap))
"""

STINT_PACE = "WITH " + _LAPS + """,
stints AS (
  SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds,
         CAST(1 + (SELECT count(*) FROM stop_laps s WHERE s.raceId = l.raceId
                   AND s.driverId = l.driverId AND s.lap < l.lap) AS INTEGER) AS stint
  FROM run_laps l WHERE l.lap <> 1 AND l.raceId IN (SELECT raceId FROM cur_stops))
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(milliseconds) AS avg_ms,
       CASE WHEN min(lap) < max(lap) THEN regr_slope(milliseconds, lap) END AS wear_ms
FROM stints GROUP BY race_id, driver_id, stint
"""

LAP_TIME_CONSISTENCY = "WITH " + _LAPS + """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps, avg(milliseconds) AS avg_ms,
       stddev_samp(milliseconds) AS spread_ms
FROM run_laps GROUP BY raceId, driverId
"""

RACE_TRACE = """
WITH laps AS (
  SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, min(l.milliseconds) AS ms
  FROM lap_times l JOIN (SELECT raceId, max(file_date) AS fd FROM lap_times GROUP BY raceId) m
    ON l.raceId = m.raceId AND l.file_date = m.fd
  WHERE l.lap >= 1 GROUP BY ALL),
totals AS (
  SELECT race_id, driver_id, lap, CAST(CASE WHEN count(ms) OVER w = lap THEN sum(ms) OVER w END AS BIGINT) AS total_ms
  FROM laps WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap))
SELECT race_id, driver_id, lap, total_ms, total_ms - min(total_ms) OVER (PARTITION BY race_id, lap) AS gap_ms,
       total_ms - (SELECT max(b.total_ms) FROM totals b WHERE b.race_id = a.race_id AND b.lap = a.lap
                   AND b.total_ms < a.total_ms) AS interval_ms
FROM totals a
"""

QUALIFYING_TO_RACE_GAP = "WITH " + _CURRENT + """,
cur_qualifying AS (
  SELECT q.* FROM qualifying q
  JOIN (SELECT raceId, max(file_date) AS fd FROM qualifying GROUP BY raceId) m
    ON q.raceId = m.raceId AND q.file_date = m.fd),
qualified AS (SELECT raceId, driverId, min(position) AS q FROM cur_qualifying
              WHERE position IS NOT NULL AND driverId IS NOT NULL GROUP BY raceId, driverId),
started AS (SELECT raceId, driverId, min(CASE WHEN grid > 0 THEN grid END) AS g,
                   bool_and(grid = 0) FILTER (WHERE grid IS NOT NULL) AS pit_lane
            FROM cur_results GROUP BY raceId, driverId)
SELECT ra.year AS race_year, s.driverId AS driver_id, count(g) AS starts,
       avg(q) FILTER (WHERE g IS NOT NULL) AS avg_qualifying, avg(g) AS avg_grid,
       avg(g - q) AS avg_gap, count(*) FILTER (WHERE pit_lane) AS pit_lane_starts
FROM started s JOIN qualified USING (raceId, driverId) JOIN races_l ra USING (raceId)
WHERE g IS NOT NULL OR pit_lane GROUP BY ra.year, s.driverId
"""


def _history(name: str, key: str, columns: list[str]) -> str:
    """Versions of one dimension, found snapshot by snapshot."""
    same = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in columns)
    names = ", ".join(f"CASE WHEN b.{key} IS NOT NULL AND a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END"
                      for c in sorted(columns))
    return f"""
    SELECT '{name}' AS dataset, {key} AS id, file_date AS valid_from,
           (SELECT min(d.file_date) FROM (SELECT DISTINCT file_date FROM {name}) d
            WHERE d.file_date > s.file_date AND NOT EXISTS (
              SELECT 1 FROM kept_{name} k WHERE k.{key} = s.{key} AND k.file_date = d.file_date)
              OR d.file_date IN (SELECT n.file_date FROM starts_{name} n
                                 WHERE n.{key} = s.{key} AND n.file_date > s.file_date)) AS valid_to,
           changed
    FROM starts_{name} s""", f"""
    kept_{name} AS (SELECT {key}, file_date FROM {name}),
    starts_{name} AS (
      SELECT a.{key}, a.file_date, [x FOR x IN [{names}] IF x IS NOT NULL] AS changed
      FROM {name} a LEFT JOIN {name} b ON a.{key} = b.{key} AND b.file_date =
        (SELECT max(c.file_date) FROM {name} c WHERE c.{key} = a.{key} AND c.file_date < a.file_date)
      WHERE b.{key} IS NULL OR NOT ({same}) OR b.file_date <
        (SELECT max(file_date) FROM {name} WHERE file_date < a.file_date))"""


_HISTORIES = [
    _history("circuits", "circuitId", ["circuitRef", "name", "location", "country", "lat", "lng", "alt", "url"]),
    _history("constructors", "constructorId", ["constructorRef", "name", "nationality", "url"]),
    _history("drivers", "driverId", ["driverRef", "number", "code", "name", "dob", "nationality", "url"]),
    _history("races", "raceId", ["year", "round", "circuitId", "name", "date", "time", "url"]),
]
DIMENSION_HISTORY = ("WITH " + ",".join(with_ for _, with_ in _HISTORIES)
                     + " UNION ALL ".join(select for select, _ in _HISTORIES))

# Query name -> reference SQL, for the reports that have one.
BY_QUERY = {
    "ranked_dominant_drivers": RANKED_DOMINANT_DRIVERS,
    "ranked_dominant_teams": RANKED_DOMINANT_TEAMS,
    "top_drivers_by_season": TOP_DRIVERS_BY_SEASON,
    "top_teams_by_season": TOP_TEAMS_BY_SEASON,
    "dominant_drivers_all_time": DOMINANT_DRIVERS_ALL_TIME,
    "dominant_drivers_2011_2020": DOMINANT_DRIVERS_2011_2020,
    "dominant_drivers_2001_2010": DOMINANT_DRIVERS_2001_2010,
    "dominant_teams_all_time": DOMINANT_TEAMS_ALL_TIME,
    "dominant_teams_2011_2020": DOMINANT_TEAMS_2011_2020,
    "dominant_teams_2001_2011": DOMINANT_TEAMS_2001_2011,
    "calculated_race_results": SCORED_FINISHES,
    "enriched_results": ENRICHED_RESULTS,
    "driver_standings_dense": DRIVER_STANDINGS_DENSE,
    "constructor_standings_dense": CONSTRUCTOR_STANDINGS_DENSE,
    "driver_standings_wins": DRIVER_STANDINGS_WINS,
    "constructor_standings_wins": CONSTRUCTOR_STANDINGS_WINS,
    "affected_seasons": AFFECTED_SEASONS_OF_LATEST_DELIVERY,
    "orphan_results": ORPHAN_RESULTS,
    "duplicate_result_rows": DUPLICATE_RESULT_ROWS,
    "unreadable_rows": UNREADABLE_ROWS,
    "superseded_deliveries": SUPERSEDED_DELIVERIES,
    "late_race_deliveries": LATE_RACE_DELIVERIES,
    "delivery_manifest": DELIVERY_MANIFEST,
    "constructor_name_changes": CONSTRUCTOR_NAME_CHANGES,
    "driver_team_changes": DRIVER_TEAM_CHANGES,
    "unparsed_race_times": UNPARSED_RACE_TIMES,
    "namesake_drivers": NAMESAKE_DRIVERS,
    "race_winners": RACE_WINNERS,
    "youngest_winners": YOUNGEST_WINNERS,
    "qualifying_best_times": QUALIFYING_BEST_TIMES,
    "team_points_share": TEAM_POINTS_SHARE,
    "driver_career_summary": DRIVER_CAREER_SUMMARY,
    "fastest_lap_per_race": FASTEST_LAP_PER_RACE,
    "laps_led": LAPS_LED,
    "pit_stop_summary": PIT_STOP_SUMMARY,
    "grid_vs_finish": GRID_VS_FINISH,
    "pole_conversion": POLE_CONVERSION,
    "circuit_winners": CIRCUIT_WINNERS,
    "nationality_points_by_season": NATIONALITY_POINTS_BY_SEASON,
    "standings_after_each_race": STANDINGS_AFTER_EACH_RACE,
    "team_reliability": TEAM_RELIABILITY,
    "stint_pace": STINT_PACE,
    "race_trace": RACE_TRACE,
    "lap_time_consistency": LAP_TIME_CONSISTENCY,
    "qualifying_to_race_gap": QUALIFYING_TO_RACE_GAP,
    "dimension_history": DIMENSION_HISTORY,
}
