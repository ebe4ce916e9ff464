"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a self-contained query over the stored tables registered as
views under their own names (``laps``, ``drivers``, ``races``,
``starterfields``, ``fcyphases``). They are written straight from the job
definitions, independently of the Spark code, and the test suite compares
every job with its statement. Jobs whose answer is approximate by design, or
that write files, have no entry.
"""

from __future__ import annotations

# Series order with its tie-breakers; NULL first as in an ascending Spark sort.
_ORDER = ("lap, position, lap_time_s, driver_id NULLS FIRST, compound NULLS FIRST, tireage NULLS FIRST, "
          "pitstopduration NULLS FIRST, nextcompound NULLS FIRST, race_time_s NULLS FIRST")
_ORDER_DESC = ("lap DESC, position DESC, lap_time_s DESC, driver_id DESC NULLS LAST, compound DESC NULLS LAST, "
               "tireage DESC NULLS LAST, pitstopduration DESC NULLS LAST, nextcompound DESC NULLS LAST, "
               "race_time_s DESC NULLS LAST")

# Plain decimal text: optional sign, digits, optional fraction (point and
# digits), optional exponent, surrounding white space allowed.
_NUMBER = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$"


def _parse(column: str) -> str:
    text = f"regexp_extract({column}, '{_NUMBER}', 1)"
    value = f"TRY_CAST(NULLIF({text}, '') AS DOUBLE)"
    return f"CASE WHEN {value} > -'inf'::DOUBLE AND {value} < 'inf'::DOUBLE THEN {value} END"


META = """
meta AS (
  SELECT l.race_id, r.season, r.date, r.location, r.nolaps, r.tracklength, l.driver_id,
         d.initials AS driver_code, d.name AS driver_name, l.lapno AS lap, l.position,
         l.laptime, l.racetime, l.gap, l."interval", l.compound, l.tireage, l.pitintime,
         l.pitstopduration, l.nextcompound, l.startlapprog_vsc, l.endlapprog_vsc, l.age_vsc,
         l.startlapprog_sc, l.endlapprog_sc, l.age_sc
  FROM laps l JOIN races r ON l.race_id = r.id JOIN drivers d ON l.driver_id = d.id
)"""

CLEAN = META + f""",
parsed AS (
  SELECT *, {_parse('laptime')} AS lap_time_s, {_parse('racetime')} AS race_time_s,
         {_parse('tireage')} AS tireage_num
  FROM meta
),
clean AS (
  SELECT race_id, season, location, driver_id, driver_code, driver_name, lap, position,
         lap_time_s, race_time_s, tireage_num AS tireage,
         coalesce(compound, 'UNK') AS compound, coalesce(nextcompound, '') AS nextcompound,
         pitstopduration,
         coalesce(NOT isnan(pitstopduration) AND pitstopduration > 0, false) AS is_pit,
         date, nolaps, tracklength
  FROM parsed WHERE lap_time_s > 0
)"""

SEGMENTS = CLEAN + """,
series AS (
  SELECT *,
         median(lap_time_s) OVER (PARTITION BY race_id, driver_code ORDER BY """ + _ORDER + """
                                  ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS rolling_med,
         row_number() OVER (PARTITION BY race_id, driver_code ORDER BY """ + _ORDER + """) AS seq,
         lag(compound) OVER (PARTITION BY race_id, driver_code ORDER BY """ + _ORDER + """) AS p_compound,
         lag(coalesce(tireage, -1)) OVER (PARTITION BY race_id, driver_code ORDER BY """ + _ORDER + """) AS p_age,
         lag(is_pit) OVER (PARTITION BY race_id, driver_code ORDER BY """ + _ORDER + """) AS p_pit
  FROM clean WHERE driver_code IS NOT NULL
),
flagged AS (
  SELECT *, seq = 1 AS is_first,
         coalesce(compound <> p_compound, false) AS compound_change,
         coalesce(coalesce(tireage, -1) < p_age, false) AS age_drop,
         coalesce(p_pit, false) AS after_pit,
         CASE WHEN is_pit THEN lap_time_s - rolling_med END AS pit_loss_est_s
  FROM series
),
seg AS (
  SELECT *, sum(CASE WHEN is_first OR compound_change OR age_drop OR after_pit THEN 1 ELSE 0 END)
              OVER (PARTITION BY race_id, driver_code ORDER BY """ + _ORDER + """
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stint_no
  FROM flagged
)"""

MODELS = SEGMENTS + """,
stint_med AS (
  SELECT *, median(lap_time_s) OVER (PARTITION BY race_id, driver_code, stint_no) AS smed FROM seg
),
kept AS (
  SELECT *, (NOT is_pit AND lap_time_s < smed + 3.0) AS keep FROM stint_med
),
kept2 AS (
  SELECT *, keep OR sum(CASE WHEN keep THEN 1 ELSE 0 END)
                     OVER (PARTITION BY race_id, driver_code, stint_no) = 0 AS in_fit
  FROM kept
),
sample AS (
  SELECT race_id, driver_code, stint_no, lap, lap_time_s,
         row_number() OVER (PARTITION BY race_id, driver_code, stint_no
                            ORDER BY """ + _ORDER + """) AS idx
  FROM kept2 WHERE in_fit
),
fit AS (
  SELECT race_id, driver_code, stint_no, count(*) AS n_points,
         CASE WHEN count(*) >= 2 THEN regr_intercept(lap_time_s, idx) ELSE max(lap_time_s) END AS base_pace,
         CASE WHEN count(*) >= 2 THEN regr_slope(lap_time_s, idx) ELSE 0.0 END AS deg_rate
  FROM sample GROUP BY race_id, driver_code, stint_no
),
summ AS (
  SELECT race_id, driver_code, stint_no, any_value(season) AS season, any_value(location) AS location,
         any_value(compound) AS compound, min(lap) AS start_lap, max(lap) AS end_lap,
         count(*) AS total_laps, avg(lap_time_s) AS avg_lap_s, sum(lap_time_s) AS real_s
  FROM seg GROUP BY race_id, driver_code, stint_no
),
last_row AS (
  SELECT race_id, driver_code, stint_no, pitstopduration, pit_loss_est_s, nextcompound
  FROM seg
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_code, stint_no
                             ORDER BY """ + _ORDER_DESC + """) = 1
),
n_stints AS (
  SELECT race_id, driver_code, max(stint_no) AS n_stints FROM seg GROUP BY race_id, driver_code
),
stab AS (
  SELECT s.race_id, s.season, s.location, s.driver_code, s.stint_no, s.compound, s.start_lap, s.end_lap,
         s.total_laps, s.avg_lap_s, s.end_lap AS pit_lap, lr.pitstopduration, lr.pit_loss_est_s,
         lr.nextcompound, s.real_s, f.n_points, f.base_pace, f.deg_rate,
         CASE WHEN s.stint_no = n.n_stints THEN NULL
              WHEN NOT isnan(lr.pitstopduration) AND lr.pitstopduration > 0 THEN lr.pitstopduration
              ELSE 22.0 END AS pit_loss
  FROM summ s
  JOIN last_row lr USING (race_id, driver_code, stint_no)
  JOIN fit f USING (race_id, driver_code, stint_no)
  JOIN n_stints n USING (race_id, driver_code)
),
pred AS (
  SELECT race_id, driver_code, stint_no, i,
         base_pace + deg_rate * (i - 1)
           + CASE WHEN i = total_laps AND pit_loss > 0 THEN pit_loss ELSE 0.0 END AS predicted_s
  FROM (SELECT *, unnest(generate_series(1, total_laps)) AS i FROM stab WHERE total_laps > 0)
)"""

CLEAN_LAPS = "WITH " + CLEAN + """
SELECT race_id, season, location, driver_id, driver_code, driver_name, lap, position, lap_time_s,
       race_time_s, tireage, compound, nextcompound, pitstopduration, is_pit
FROM clean"""

LAPS_WITH_META = "WITH " + META + "\nSELECT * FROM meta"

LAPS_WITH_GRID = "WITH " + META + """
SELECT m.race_id, m.driver_id, m.driver_code, m.lap, m.position, m.laptime,
       s.gridposition, s.resultposition, s.team, s.status
FROM meta m LEFT JOIN starterfields s ON m.race_id = s.race_id AND m.driver_id = s.driver_id"""

TIMING_SCAN = "SELECT * FROM laps"

LAP_QUARANTINE = f"""
SELECT l.race_id, l.lapno, l.position, l.driver_id, l.laptime,
       CASE WHEN r.id IS NULL THEN 'unknown_race'
            WHEN d.id IS NULL THEN 'unknown_driver'
            WHEN ({_parse('l.laptime')}) IS NULL THEN 'bad_laptime'
            ELSE 'not_positive' END AS reason
FROM laps l LEFT JOIN races r ON l.race_id = r.id LEFT JOIN drivers d ON l.driver_id = d.id
WHERE r.id IS NULL OR d.id IS NULL OR ({_parse('l.laptime')}) IS NULL OR ({_parse('l.laptime')}) <= 0"""

SEASON_LIST = "SELECT DISTINCT season FROM races ORDER BY season NULLS FIRST"

SEASON_RACES = """
SELECT id AS race_id, season, date, location, nolaps, tracklength, availablecompounds
FROM races WHERE season = 2019 ORDER BY date NULLS FIRST, race_id"""

RACE_PICK = """
SELECT season, id AS race_id, m AS matched, date, location FROM (
  SELECT *, coalesce(lower(location) LIKE lower('%Marina%'), false) AS m FROM races WHERE season IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY season ORDER BY m DESC, date NULLS FIRST, id) = 1"""

CAUTION_PHASES = """
SELECT race_id, startlap AS start_lap, endlap AS end_lap, type FROM fcyphases ORDER BY race_id, start_lap"""

CAUTION_PHASE_SUMMARY = """
WITH covered AS (
  SELECT race_id, count(DISTINCT l) AS covered_laps
  FROM (SELECT race_id, unnest(generate_series(startlap, endlap)) AS l FROM fcyphases
        WHERE startlap IS NOT NULL AND endlap IS NOT NULL AND startlap <= endlap)
  GROUP BY race_id
)
SELECT f.race_id, count(*) FILTER (WHERE type = 'SC') AS n_sc, count(*) FILTER (WHERE type = 'VSC') AS n_vsc,
       count(*) FILTER (WHERE startlap IS NULL OR endlap IS NULL) AS n_open,
       coalesce(any_value(c.covered_laps), 0) AS covered_laps
FROM fcyphases f LEFT JOIN covered c ON f.race_id IS NOT DISTINCT FROM c.race_id GROUP BY f.race_id"""

RACE_TAG_COLLISIONS = """
SELECT race_tag, count(*) AS n_races, list_sort(list(id)) AS race_ids FROM (
  SELECT id, replace(location, ' ', '_') || '_' || CAST(season AS VARCHAR) AS race_tag FROM races
) WHERE race_tag IS NOT NULL GROUP BY race_tag HAVING count(*) > 1"""

DRIVER_LAPS = "WITH " + CLEAN + """
SELECT race_id, driver_code, lap, position, lap_time_s, compound, tireage, is_pit FROM clean
WHERE driver_code IN ('BOT', 'HAR', 'DOR') ORDER BY race_id, driver_code, lap, position"""

LAP_PREVIEW = "WITH " + CLEAN + """
SELECT race_id, row_no, driver_code, lap, lap_time_s, compound, tireage, is_pit FROM (
  SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY driver_code NULLS FIRST, """ + _ORDER + """) AS row_no FROM clean
) WHERE row_no <= 12"""

DRIVER_TOTALS = "WITH " + CLEAN + """
SELECT race_id, driver_code, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS n_laps,
       sum(lap_time_s) AS total_s
FROM clean WHERE driver_code IS NOT NULL GROUP BY race_id, driver_code"""

UNKEYED_LAPS = "WITH " + CLEAN + """
SELECT race_id, count(*) AS n_laps, count(DISTINCT driver_id) AS n_driver_ids
FROM clean WHERE driver_code IS NULL GROUP BY race_id"""

DRIVER_CODE_COLLISIONS = "WITH " + CLEAN + """
SELECT race_id, driver_code, count(DISTINCT driver_id) AS n_driver_ids,
       list_sort(list(DISTINCT driver_id)) AS driver_ids
FROM clean WHERE driver_code IS NOT NULL GROUP BY race_id, driver_code HAVING count(DISTINCT driver_id) > 1"""

DUPLICATE_LAP_KEYS = """
WITH v AS (
  SELECT race_id, lapno, position, driver_id, laptime, racetime, gap, "interval", compound, tireage,
         pitintime, pitstopduration, nextcompound, startlapprog_vsc, endlapprog_vsc, age_vsc,
         startlapprog_sc, endlapprog_sc, age_sc, count(*) AS copies
  FROM laps GROUP BY ALL
)
SELECT race_id, lapno, position, sum(copies) AS n_rows, count(*) AS n_distinct_rows,
       count(DISTINCT coalesce('v' || laptime, 'n')) AS n_laptimes, count(*) > 1 AS conflicting
FROM v GROUP BY race_id, lapno, position HAVING sum(copies) > 1"""

LAP_COUNT_CHECK = """
WITH rec AS (
  SELECT race_id, driver_id, count(*) AS n_rows, count(DISTINCT lapno) AS n_lapnos, max(lapno) AS max_lapno
  FROM laps GROUP BY race_id, driver_id
)
SELECT coalesce(r.race_id, s.race_id) AS race_id, coalesce(r.driver_id, s.driver_id) AS driver_id,
       coalesce(r.n_rows, 0) AS n_rows, coalesce(r.n_lapnos, 0) AS n_lapnos, r.max_lapno, s.completedlaps,
       CASE WHEN s.race_id IS NULL THEN 'no_starter_row' WHEN r.race_id IS NULL THEN 'no_laps'
            WHEN r.n_lapnos = s.completedlaps THEN 'match' ELSE 'mismatch' END AS status
FROM rec r FULL JOIN starterfields s ON r.race_id = s.race_id AND r.driver_id = s.driver_id"""

FASTEST_LAP_PER_RACE = "WITH " + CLEAN + """
SELECT race_id, lap_time_s AS best_lap_s, lap, driver_id, driver_code FROM clean
QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY lap_time_s, """ + _ORDER + """) = 1"""

_PACE = CLEAN + """,
pace AS (
  SELECT race_id, driver_code, avg(lap_time_s) AS mean_lap_s, count(*) AS n_laps
  FROM clean WHERE driver_code IS NOT NULL GROUP BY race_id, driver_code
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY race_id ORDER BY mean_lap_s, driver_code) AS INTEGER) AS rank
  FROM pace
)"""

FASTEST_DRIVERS = "WITH " + _PACE + """
SELECT race_id, rank, driver_code, mean_lap_s, n_laps FROM ranked WHERE rank <= 4"""

FASTEST_DRIVER_TRACES = "WITH " + _PACE + """
SELECT c.race_id, r.rank, c.driver_code, c.lap, c.position, c.lap_time_s, c.is_pit
FROM clean c JOIN ranked r ON c.race_id = r.race_id AND c.driver_code = r.driver_code WHERE r.rank <= 4"""

_TRACE = CLEAN + """,
trace AS (
  SELECT c.race_id, c.driver_code, c.lap, c.position, c.lap_time_s, c.is_pit,
         coalesce((SELECT list_sort(list(DISTINCT f.type)) FROM fcyphases f
                   WHERE f.race_id = c.race_id AND f.startlap <= c.lap AND c.lap <= f.endlap
                     AND f.type IS NOT NULL),
                  []::VARCHAR[]) AS cautions
  FROM clean c WHERE c.driver_code IS NOT NULL
)"""

DRIVER_TRACE = "WITH " + _TRACE + "\nSELECT * FROM trace"

CAUTION_LAP_SHARE = "WITH " + _TRACE + """
SELECT race_id, driver_code, count(*) AS n_laps,
       count(*) FILTER (WHERE list_contains(cautions, 'SC')) AS n_sc,
       count(*) FILTER (WHERE list_contains(cautions, 'VSC')) AS n_vsc,
       count(*) FILTER (WHERE len(cautions) > 0) AS n_any,
       count(*) FILTER (WHERE len(cautions) > 0) / count(*) AS share_any
FROM trace GROUP BY race_id, driver_code"""

LAP_TIME_DISTRIBUTION = "WITH " + CLEAN + """,
v AS (SELECT race_id, driver_code, lap_time_s AS t FROM clean WHERE driver_code IS NOT NULL AND lap > 3),
q AS (
  SELECT race_id, driver_code, count(*) AS n, quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.5) AS median,
         quantile_cont(t, 0.75) AS q3
  FROM v GROUP BY race_id, driver_code
),
w AS (
  SELECT q.*, min(v.t) FILTER (WHERE v.t >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lo,
         max(v.t) FILTER (WHERE v.t <= q.q3 + 1.5 * (q.q3 - q.q1)) AS hi
  FROM q JOIN v USING (race_id, driver_code) GROUP BY ALL
),
w2 AS (
  SELECT race_id, driver_code, n, q1, median, q3,
         CASE WHEN lo <= q1 THEN lo ELSE q1 END AS whisker_low,
         CASE WHEN hi >= q3 THEN hi ELSE q3 END AS whisker_high
  FROM w
)
SELECT w2.*, coalesce(list_sort(list(v.t) FILTER (WHERE v.t < whisker_low OR v.t > whisker_high)),
                      []::DOUBLE[]) AS outliers
FROM w2 JOIN v USING (race_id, driver_code) GROUP BY ALL"""

GRID_VS_PACE = "WITH " + CLEAN + """,
s AS (
  SELECT race_id, driver_code, avg(lap_time_s) AS mean_lap_s, count(DISTINCT driver_id) AS n_ids,
         min(driver_id) AS driver_id
  FROM clean WHERE driver_code IS NOT NULL GROUP BY race_id, driver_code
)
SELECT s.race_id, s.driver_code, s.mean_lap_s,
       CAST(row_number() OVER (PARTITION BY s.race_id ORDER BY s.mean_lap_s, s.driver_code) AS INTEGER) AS pace_rank,
       CASE WHEN n_ids = 1 THEN st.gridposition END AS gridposition,
       CASE WHEN n_ids = 1 THEN st.resultposition END AS resultposition
FROM s LEFT JOIN starterfields st ON s.race_id = st.race_id AND s.driver_id = st.driver_id"""

TEAM_RACE_PACE = "WITH " + CLEAN + """
SELECT c.race_id, s.team, count(DISTINCT c.driver_id) AS n_drivers, count(*) AS n_laps,
       avg(c.lap_time_s) AS mean_lap_s
FROM clean c LEFT JOIN starterfields s ON c.race_id = s.race_id AND c.driver_id = s.driver_id
GROUP BY c.race_id, s.team"""

COMPOUND_LAP_SHARE = "WITH " + CLEAN + """
SELECT season, compound, count(*) AS n_laps,
       count(*) / sum(count(*)) OVER (PARTITION BY season) AS share
FROM clean GROUP BY season, compound"""

PIT_LOSS_ESTIMATE = "WITH " + SEGMENTS + """
SELECT race_id, driver_code, lap, position, lap_time_s, is_pit, rolling_med, pit_loss_est_s FROM seg"""

STINT_SEGMENTS = "WITH " + SEGMENTS + """
SELECT race_id, driver_code, lap, position, lap_time_s, compound, tireage, is_pit, stint_no FROM seg"""

STINT_BOUNDARY_REASONS = "WITH " + SEGMENTS + """
SELECT race_id, driver_code, stint_no, lap AS start_lap, is_first, compound_change, age_drop, after_pit
FROM seg WHERE is_first OR compound_change OR age_drop OR after_pit"""

STINT_SUMMARY = "WITH " + MODELS + """
SELECT race_id, season, location, driver_code, stint_no, compound, start_lap, end_lap, total_laps, avg_lap_s
FROM stab"""

STINT_TABLE = "WITH " + MODELS + """
SELECT race_id, season, location, driver_code, stint_no, compound, start_lap, end_lap, total_laps, avg_lap_s,
       pit_lap, pitstopduration, pit_loss_est_s, nextcompound
FROM stab"""

STINT_LAPS = "WITH " + MODELS + """
SELECT s.race_id, s.driver_code, s.stint_no, c.lap, c.position, c.lap_time_s, c.is_pit
FROM stab s JOIN clean c ON c.race_id = s.race_id AND c.driver_code = s.driver_code
 AND c.lap BETWEEN s.start_lap AND s.end_lap"""

STINT_FIT_SAMPLE = "WITH " + MODELS + """
SELECT race_id, driver_code, stint_no, idx, lap, lap_time_s FROM sample"""

STINT_PACE_FIT = "WITH " + MODELS + """
SELECT race_id, driver_code, stint_no, n_points, base_pace, deg_rate FROM fit"""

STINT_FIT_RESIDUALS = "WITH " + MODELS + """
SELECT s.race_id, s.driver_code, s.stint_no, count(*) AS n_points,
       sqrt(avg(power(s.lap_time_s - (f.base_pace + f.deg_rate * s.idx), 2))) AS rmse,
       max(abs(s.lap_time_s - (f.base_pace + f.deg_rate * s.idx))) AS max_abs
FROM sample s JOIN fit f USING (race_id, driver_code, stint_no) GROUP BY ALL"""

STINT_MODELS = "WITH " + MODELS + """
SELECT race_id, driver_code, stint_no, total_laps, base_pace, deg_rate, pit_loss FROM stab"""

PREDICTED_LAPS = "WITH " + MODELS + "\nSELECT * FROM pred"

PREDICTED_RACE_TIME = "WITH " + MODELS + """
SELECT race_id, driver_code,
       row_number() OVER (PARTITION BY race_id, driver_code ORDER BY stint_no, i) AS seq, stint_no, i, predicted_s,
       sum(predicted_s) OVER (PARTITION BY race_id, driver_code ORDER BY stint_no, i
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_s,
       sum(predicted_s) OVER (PARTITION BY race_id, driver_code) AS total_s
FROM pred"""

ACTUAL_VS_PREDICTED = "WITH " + MODELS + """,
p AS (
  SELECT race_id, driver_code, predicted_s,
         row_number() OVER (PARTITION BY race_id, driver_code ORDER BY stint_no, i) AS seq
  FROM pred
)
SELECT s.race_id, s.driver_code, s.seq, s.lap, s.lap_time_s AS actual_s, p.predicted_s,
       p.predicted_s - s.lap_time_s AS residual_s
FROM seg s JOIN p USING (race_id, driver_code, seq)"""

_TOTALS = MODELS + """,
real AS (SELECT race_id, driver_code, sum(lap_time_s) AS real_s FROM seg GROUP BY race_id, driver_code),
ptot AS (SELECT race_id, driver_code, sum(predicted_s) AS predicted_s FROM pred GROUP BY race_id, driver_code),
totals AS (
  SELECT r.race_id, r.driver_code, r.real_s, coalesce(p.predicted_s, 0.0) AS predicted_s,
         coalesce(p.predicted_s, 0.0) - r.real_s AS diff_s,
         CASE WHEN r.real_s <> 0 THEN (coalesce(p.predicted_s, 0.0) / r.real_s - 1) * 100 END AS pct
  FROM real r LEFT JOIN ptot p USING (race_id, driver_code)
)"""

BACKTEST_TOTALS = "WITH " + _TOTALS + "\nSELECT * FROM totals"

BACKTEST_TOTALS_FITTED_LINE = "WITH " + _TOTALS.replace(
    "base_pace + deg_rate * (i - 1)", "base_pace + deg_rate * i"
) + "\nSELECT * FROM totals"

STINT_BACKTEST = "WITH " + MODELS + """
SELECT s.race_id, s.driver_code, s.stint_no, s.total_laps, s.pit_loss, s.real_s,
       coalesce((SELECT sum(p.predicted_s) FROM pred p WHERE p.race_id = s.race_id
                 AND p.driver_code = s.driver_code AND p.stint_no = s.stint_no), 0.0) AS predicted_s,
       coalesce((SELECT sum(p.predicted_s) FROM pred p WHERE p.race_id = s.race_id
                 AND p.driver_code = s.driver_code AND p.stint_no = s.stint_no), 0.0) - s.real_s AS diff_s
FROM stab s"""

PIT_LOSS_WHAT_IF = "WITH " + _TOTALS + """,
plan AS (
  SELECT race_id, driver_code, stint_no, total_laps, base_pace, deg_rate,
         CASE WHEN pit_loss IS NULL THEN NULL ELSE 22.0 END AS pit_loss FROM stab
),
plan_laps AS (
  SELECT race_id, driver_code,
         base_pace + deg_rate * (i - 1) + CASE WHEN i = total_laps AND pit_loss > 0 THEN pit_loss ELSE 0.0 END AS ps
  FROM (SELECT *, unnest(generate_series(1, total_laps)) AS i FROM plan WHERE total_laps > 0)
),
plan_tot AS (SELECT race_id, driver_code, sum(ps) AS ps FROM plan_laps GROUP BY ALL)
SELECT t.race_id, t.driver_code, t.real_s, coalesce(pt.ps, 0.0) AS predicted_s,
       coalesce(pt.ps, 0.0) - t.real_s AS diff_s, coalesce(pt.ps, 0.0) - t.predicted_s AS delta_vs_model_s
FROM totals t LEFT JOIN plan_tot pt USING (race_id, driver_code)"""

PIT_STOPS = "WITH " + SEGMENTS + """
SELECT race_id, driver_code, lap, stint_no, compound, nextcompound, pitstopduration, rolling_med, pit_loss_est_s
FROM seg WHERE is_pit"""

_SUMMARY = SEGMENTS + """,
drs AS (
  SELECT race_id, driver_code, count(*) AS n_laps, count(*) FILTER (WHERE is_pit) AS n_pits,
         max(stint_no) AS n_stints, min(lap_time_s) AS best_lap_s, avg(lap_time_s) AS mean_lap_s,
         sum(lap_time_s) AS total_s, count(DISTINCT driver_id) AS n_driver_ids
  FROM seg GROUP BY race_id, driver_code
)"""

DRIVER_RACE_SUMMARY = "WITH " + _SUMMARY + "\nSELECT * FROM drs"

STOP_COUNT_DISTRIBUTION = "WITH " + _SUMMARY + """
SELECT r.season, d.n_pits, count(*) AS n_series,
       count(*) / sum(count(*)) OVER (PARTITION BY r.season) AS share
FROM drs d JOIN races r ON d.race_id = r.id GROUP BY r.season, d.n_pits"""

DEG_RATE_BY_COMPOUND = "WITH " + MODELS + """
SELECT season, compound, count(*) AS n_stints, count(*) FILTER (WHERE n_points >= 2) AS n_multi,
       avg(deg_rate) FILTER (WHERE n_points >= 2) AS mean_deg_rate,
       avg(base_pace) FILTER (WHERE n_points >= 2) AS mean_base_pace
FROM stab GROUP BY season, compound"""

PIT_LOSS_BY_LOCATION = "WITH " + SEGMENTS + """
SELECT r.location, r.season, count(*) AS n_stops, avg(s.pit_loss_est_s) AS mean_pit_loss_est_s,
       avg(s.pitstopduration) FILTER (WHERE NOT isnan(s.pitstopduration)) AS mean_stop_duration
FROM seg s JOIN races r ON s.race_id = r.id WHERE s.is_pit GROUP BY r.location, r.season"""

BACKTEST_ACCURACY_BY_RACE = "WITH " + _TOTALS + """
SELECT race_id, count(*) AS n_drivers, avg(abs(pct)) AS mean_abs_pct, max(abs(pct)) AS max_abs_pct,
       avg(diff_s) AS mean_diff_s
FROM totals GROUP BY race_id"""

SEASON_BACKTEST_ACCURACY = "WITH " + _TOTALS + """
SELECT r.season, count(*) AS n_series, avg(abs(t.pct)) AS mean_abs_pct,
       count(*) FILTER (WHERE abs(t.pct) <= 2) / count(*) AS share_within_2pct
FROM totals t JOIN races r ON t.race_id = r.id GROUP BY r.season"""

STINT_LENGTH_BY_COMPOUND = "WITH " + MODELS + """
SELECT season, compound, count(*) AS n_stints, avg(total_laps) AS mean_total_laps,
       max(total_laps) AS max_total_laps,
       count(*) FILTER (WHERE NOT isnan(pitstopduration) AND pitstopduration > 0) AS n_ending_in_pit
FROM stab GROUP BY season, compound"""

_CSV = CLEAN + """,
csv AS (
  SELECT replace(c.location, ' ', '_') || '_' || CAST(c.season AS VARCHAR) AS race_tag, c.season, c.date,
         c.location, c.nolaps, c.tracklength, c.driver_id, c.driver_code, c.driver_name, c.lap, c.position,
         c.lap_time_s, c.race_time_s, c.compound, c.tireage, c.is_pit, c.pitstopduration, c.nextcompound,
         s.gridposition, s.resultposition, c.race_id
  FROM clean c LEFT JOIN starterfields s ON c.race_id = s.race_id AND c.driver_id = s.driver_id
)"""

RACE_CSV_EXPORT = "WITH " + _CSV + "\nSELECT * FROM csv"

INCREMENTAL_CSV_EXPORT = "WITH " + _CSV + """
SELECT race_tag, race_id, driver_code, lap, position, lap_time_s FROM csv"""

STINT_MODEL_STORE = "WITH " + MODELS + """
SELECT season, race_id, driver_code, stint_no, total_laps, base_pace, deg_rate, pit_loss FROM stab"""

SINGLE_RACE_EXPLORATION = "WITH " + _PACE + """,
pick AS (
  SELECT id AS race_id, m AS matched FROM (
    SELECT *, coalesce(lower(location) LIKE lower('%Marina%'), false) AS m FROM races WHERE season = 2019
  ) QUALIFY row_number() OVER (ORDER BY m DESC, date NULLS FIRST, id) = 1
)
SELECT r.race_id, p.matched, r.rank, r.driver_code, r.mean_lap_s
FROM ranked r JOIN pick p USING (race_id) WHERE r.rank <= 4"""

LIVE_CLEAN_LAPS_STREAM = "WITH " + CLEAN + """
SELECT race_id, driver_code, lap, position, lap_time_s, compound, tireage, is_pit FROM clean"""

LIVE_PIT_STOPS_STREAM = "WITH " + SEGMENTS + """
SELECT race_id, driver_code, lap, pitstopduration, rolling_med, pit_loss_est_s FROM seg WHERE is_pit"""

QUALIFYING_VS_RACE_PACE = "WITH " + CLEAN + """,
q AS (
  SELECT race_id, driver_id,
         min(least(CASE WHEN NOT isnan(q1laptime) THEN q1laptime END, CASE WHEN NOT isnan(q2laptime) THEN q2laptime END,
                   CASE WHEN NOT isnan(q3laptime) THEN q3laptime END)) AS best_quali_s,
         min(position) AS quali_position
  FROM qualifyings GROUP BY race_id, driver_id
),
r AS (
  SELECT race_id, driver_id, any_value(driver_code) AS driver_code, min(lap_time_s) AS best_race_lap_s,
         avg(lap_time_s) AS mean_race_lap_s, count(*) AS n_laps
  FROM clean GROUP BY race_id, driver_id
)
SELECT r.race_id, r.driver_id, r.driver_code, q.quali_position, q.best_quali_s, r.best_race_lap_s,
       r.mean_race_lap_s, r.n_laps, r.best_race_lap_s - q.best_quali_s AS race_gap_s
FROM r JOIN q USING (race_id, driver_id)"""

RETIREMENT_RATES = """
WITH s AS (
  SELECT r.season, count(DISTINCT f.driver_id) AS n_drivers
  FROM starterfields f JOIN races r ON f.race_id = r.id GROUP BY r.season
),
c AS (SELECT season, sum(accidents) AS accidents, sum(failures) AS failures FROM retirements GROUP BY season)
SELECT coalesce(s.season, c.season) AS season, coalesce(s.n_drivers, 0) AS n_drivers,
       coalesce(c.accidents, 0) AS accidents, coalesce(c.failures, 0) AS failures,
       CASE WHEN s.n_drivers <> 0 THEN c.accidents / s.n_drivers END AS accidents_per_driver,
       CASE WHEN s.n_drivers <> 0 THEN c.failures / s.n_drivers END AS failures_per_driver
FROM s FULL JOIN c ON s.season = c.season"""

MODEL_BACKTEST_RUN = BACKTEST_TOTALS
RACE_EXPLORATION = FASTEST_DRIVERS

# Statements by job name.
UNSEEN_DRIVER_BACKTEST = "WITH " + MODELS + """,
used AS (
  SELECT s.*, t.compound FROM sample s JOIN stab t USING (race_id, driver_code, stint_no)
),
refit AS (
  SELECT t.race_id, t.driver_code, t.stint_no, count(DISTINCT o.idx) AS n_idx,
         regr_intercept(o.lap_time_s, o.idx) AS base_pace, regr_slope(o.lap_time_s, o.idx) AS deg_rate
  FROM stab t LEFT JOIN used o ON o.race_id = t.race_id AND o.compound = t.compound AND o.driver_code <> t.driver_code
  GROUP BY t.race_id, t.driver_code, t.stint_no
),
scored AS (
  SELECT t.race_id, t.driver_code, t.total_laps, t.real_s, f.n_idx >= 2 AS ok,
         t.total_laps * f.base_pace + f.deg_rate * t.total_laps * (t.total_laps - 1) / 2 + coalesce(t.pit_loss, 0) AS predicted_s
  FROM stab t JOIN refit f USING (race_id, driver_code, stint_no)
),
totals AS (
  SELECT race_id, driver_code, coalesce(sum(total_laps) FILTER (ok), 0)::BIGINT AS n_laps,
         coalesce(sum(total_laps) FILTER (NOT ok), 0)::BIGINT AS n_unscored,
         sum(real_s) FILTER (ok) AS real_s, sum(predicted_s) FILTER (ok) AS predicted_s
  FROM scored GROUP BY race_id, driver_code
)
SELECT *, predicted_s / real_s AS ratio FROM totals"""

LAP_TIME_REPAIR = f"""
WITH parsed AS (
  SELECT race_id, driver_id, lapno, position, {_parse('laptime')} AS t, {_parse('racetime')} AS clock FROM laps
),
clocks AS (
  SELECT race_id, driver_id, lapno, min(clock) AS clock FROM parsed WHERE clock IS NOT NULL
  GROUP BY race_id, driver_id, lapno HAVING count(DISTINCT clock) = 1
),
timed AS (
  SELECT p.*, CASE WHEN p.t > 0 THEN p.t WHEN p.lapno = 1 THEN p.clock ELSE p.clock - c.clock END AS lap_time_s
  FROM parsed p LEFT JOIN clocks c ON c.race_id = p.race_id AND c.driver_id = p.driver_id AND c.lapno = p.lapno - 1
)
SELECT race_id, driver_id, lapno AS lap, position, lap_time_s, NOT coalesce(t > 0, false) AS rebuilt
FROM timed WHERE lap_time_s > 0"""

UNDERCUT_DUELS = "WITH " + CLEAN + """,
car AS (
  SELECT race_id, driver_id, lap, min(position) AS place, bool_or(is_pit) AS stops FROM clean GROUP BY race_id, driver_id, lap
),
pairs AS (
  SELECT f.race_id, f.driver_id AS follower_id, l.driver_id AS leader_id, f.lap + 1 AS s
  FROM car f JOIN car l ON l.race_id = f.race_id AND l.lap = f.lap AND l.place < f.place
  WHERE NOT EXISTS (FROM car b WHERE b.race_id = f.race_id AND b.lap = f.lap AND b.place > l.place AND b.place < f.place)
    AND EXISTS (FROM car b WHERE b.race_id = f.race_id AND b.driver_id = f.driver_id AND b.lap = f.lap + 1 AND b.stops)
    AND NOT EXISTS (FROM car b WHERE b.race_id = f.race_id AND b.driver_id = l.driver_id AND b.lap = f.lap + 1 AND b.stops)
),
answered AS (
  SELECT p.*, (SELECT min(lap) FROM car b WHERE b.race_id = p.race_id AND b.driver_id = p.leader_id AND b.lap > p.s AND b.stops) AS t
  FROM pairs p
)
SELECT a.race_id, follower_id, leader_id, s AS follower_stop, t AS leader_stop, f.place < l.place AS follower_ahead
FROM answered a
JOIN car f ON f.race_id = a.race_id AND f.driver_id = follower_id AND f.lap = t + 1
JOIN car l ON l.race_id = a.race_id AND l.driver_id = leader_id AND l.lap = t + 1
WHERE NOT EXISTS (FROM car b WHERE b.race_id = a.race_id AND b.driver_id = follower_id AND b.lap > s AND b.lap <= t + 1 AND b.stops)"""

PIT_REJOIN_PLACES = f"""
WITH car AS (
  SELECT race_id, driver_id, lapno AS lap, round(min({_parse('racetime')}) * 1000)::BIGINT AS clock,
         bool_or(coalesce(NOT isnan(pitstopduration) AND pitstopduration > 0, false)) AS stops
  FROM laps GROUP BY race_id, driver_id, lapno
)
SELECT c.race_id, c.driver_id, c.lap, 1 + count(*) FILTER (r.clock < c.clock) AS place,
       1 + count(*) FILTER (r.clock < c.clock + 22000) AS rejoin_place,
       (c.clock + 22000 - max(r.clock) FILTER (r.clock < c.clock + 22000)) / 1000 AS gap_ahead_s
FROM car c LEFT JOIN car r ON r.race_id = c.race_id AND r.lap = c.lap AND r.driver_id <> c.driver_id
WHERE c.clock IS NOT NULL AND NOT c.stops GROUP BY c.race_id, c.driver_id, c.lap, c.clock"""

TEAMMATE_DUELS = "WITH " + CLEAN + """,
pace AS (SELECT race_id, driver_id, median(lap_time_s) AS pace FROM clean GROUP BY race_id, driver_id),
quali AS (SELECT race_id, driver_id, min(position) AS quali FROM qualifyings GROUP BY race_id, driver_id),
cars AS (
  SELECT r.season, s.race_id, s.driver_id, s.team, q.quali, p.pace, s.resultposition AS result
  FROM starterfields s JOIN races r ON r.id = s.race_id
  LEFT JOIN quali q ON q.race_id = s.race_id AND q.driver_id = s.driver_id
  LEFT JOIN pace p ON p.race_id = s.race_id AND p.driver_id = s.driver_id
  WHERE r.season IS NOT NULL
)
SELECT a.season, a.driver_id, count(*) AS n_duels,
       count(*) FILTER (a.quali < b.quali) AS quali_won, count(*) FILTER (a.quali > b.quali) AS quali_lost,
       count(*) FILTER (a.pace < b.pace) AS pace_won, count(*) FILTER (a.pace > b.pace) AS pace_lost,
       count(*) FILTER (a.result < b.result) AS result_won, count(*) FILTER (a.result > b.result) AS result_lost
FROM cars a JOIN cars b ON a.race_id = b.race_id AND a.team = b.team AND a.driver_id <> b.driver_id
GROUP BY a.season, a.driver_id"""

TRACK_PASSES = """
WITH car AS (
  SELECT race_id, driver_id, lapno AS lap, min(position) AS place,
         bool_or(coalesce(NOT isnan(pitstopduration) AND pitstopduration > 0, false)) AS stops
  FROM laps GROUP BY race_id, driver_id, lapno
),
moves AS (
  SELECT n.*, b.place AS before FROM car n JOIN car b ON b.race_id = n.race_id AND b.driver_id = n.driver_id AND b.lap = n.lap - 1
),
swaps AS (
  SELECT w.race_id, w.driver_id AS winner, l.driver_id AS loser, w.stops OR l.stops AS pit
  FROM moves w JOIN moves l ON l.race_id = w.race_id AND l.lap = w.lap AND w.before > l.before AND w.place < l.place
)
SELECT c.race_id, c.driver_id, count(*) FILTER (s.winner = c.driver_id AND NOT pit) AS passes_made,
       count(*) FILTER (s.loser = c.driver_id AND NOT pit) AS passes_suffered,
       count(*) FILTER (s.winner = c.driver_id AND pit) AS pit_gained, count(*) FILTER (s.loser = c.driver_id AND pit) AS pit_lost
FROM (SELECT DISTINCT race_id, driver_id FROM laps) c
LEFT JOIN (SELECT *, unnest([winner, loser]) AS driver_id FROM swaps) s ON s.race_id = c.race_id AND s.driver_id = c.driver_id
GROUP BY c.race_id, c.driver_id"""

LIVE_TIMING_BOARD_STREAM = f"""
WITH timed AS (
  SELECT *, {_parse('racetime')} AS race_s, {_parse('laptime')} AS lap_s, max(lapno) OVER (PARTITION BY race_id, driver_id) AS lap
  FROM laps
),
car AS (
  SELECT race_id, driver_id, lap, min(race_s) FILTER (lapno = lap) AS race_time_s, min(lap_s) FILTER (lap_s > 0) AS best_lap_s,
         count(DISTINCT lapno) FILTER (NOT isnan(pitstopduration) AND pitstopduration > 0) AS n_stops
  FROM timed GROUP BY race_id, driver_id, lap
)
SELECT race_id, driver_id, d.initials AS driver_code,
       1 + (SELECT count(*) FROM car o WHERE o.race_id = c.race_id AND (o.lap > c.lap OR o.lap = c.lap
            AND coalesce(o.race_time_s, 'inf'::DOUBLE) < coalesce(c.race_time_s, 'inf'::DOUBLE))) AS place,
       lap, race_time_s, best_lap_s, n_stops
FROM car c LEFT JOIN drivers d ON d.id = c.driver_id"""


STATEMENTS: dict[str, str] = {
    "timing_scan": TIMING_SCAN,
    "laps_with_meta": LAPS_WITH_META,
    "laps_with_grid": LAPS_WITH_GRID,
    "clean_laps": CLEAN_LAPS,
    "lap_quarantine": LAP_QUARANTINE,
    "season_list": SEASON_LIST,
    "season_races": SEASON_RACES,
    "race_pick": RACE_PICK,
    "caution_phases": CAUTION_PHASES,
    "caution_phase_summary": CAUTION_PHASE_SUMMARY,
    "race_tag_collisions": RACE_TAG_COLLISIONS,
    "driver_laps": DRIVER_LAPS,
    "lap_preview": LAP_PREVIEW,
    "driver_totals": DRIVER_TOTALS,
    "unkeyed_laps": UNKEYED_LAPS,
    "driver_code_collisions": DRIVER_CODE_COLLISIONS,
    "duplicate_lap_keys": DUPLICATE_LAP_KEYS,
    "lap_count_check": LAP_COUNT_CHECK,
    "fastest_lap_per_race": FASTEST_LAP_PER_RACE,
    "fastest_drivers": FASTEST_DRIVERS,
    "fastest_driver_traces": FASTEST_DRIVER_TRACES,
    "driver_trace": DRIVER_TRACE,
    "caution_lap_share": CAUTION_LAP_SHARE,
    "lap_time_distribution": LAP_TIME_DISTRIBUTION,
    "grid_vs_pace": GRID_VS_PACE,
    "team_race_pace": TEAM_RACE_PACE,
    "compound_lap_share": COMPOUND_LAP_SHARE,
    "pit_loss_estimate": PIT_LOSS_ESTIMATE,
    "stint_segments": STINT_SEGMENTS,
    "stint_boundary_reasons": STINT_BOUNDARY_REASONS,
    "stint_summary": STINT_SUMMARY,
    "stint_table": STINT_TABLE,
    "stint_laps": STINT_LAPS,
    "stint_fit_sample": STINT_FIT_SAMPLE,
    "stint_pace_fit": STINT_PACE_FIT,
    "stint_fit_residuals": STINT_FIT_RESIDUALS,
    "stint_models": STINT_MODELS,
    "predicted_laps": PREDICTED_LAPS,
    "predicted_race_time": PREDICTED_RACE_TIME,
    "actual_vs_predicted": ACTUAL_VS_PREDICTED,
    "backtest_totals": BACKTEST_TOTALS,
    "backtest_totals_fitted_line": BACKTEST_TOTALS_FITTED_LINE,
    "stint_backtest": STINT_BACKTEST,
    "pit_loss_what_if": PIT_LOSS_WHAT_IF,
    "pit_stops": PIT_STOPS,
    "driver_race_summary": DRIVER_RACE_SUMMARY,
    "stop_count_distribution": STOP_COUNT_DISTRIBUTION,
    "deg_rate_by_compound": DEG_RATE_BY_COMPOUND,
    "pit_loss_by_location": PIT_LOSS_BY_LOCATION,
    "backtest_accuracy_by_race": BACKTEST_ACCURACY_BY_RACE,
    "season_backtest_accuracy": SEASON_BACKTEST_ACCURACY,
    "stint_length_by_compound": STINT_LENGTH_BY_COMPOUND,
    "model_backtest_run": MODEL_BACKTEST_RUN,
    "qualifying_vs_race_pace": QUALIFYING_VS_RACE_PACE,
    "retirement_rates": RETIREMENT_RATES,
    "race_csv_export": RACE_CSV_EXPORT,
    "incremental_csv_export": INCREMENTAL_CSV_EXPORT,
    "stint_model_store": STINT_MODEL_STORE,
    "single_race_exploration": SINGLE_RACE_EXPLORATION,
    "live_clean_laps_stream": LIVE_CLEAN_LAPS_STREAM,
    "live_stint_models_stream": STINT_MODELS,
    "live_fastest_drivers_stream": FASTEST_DRIVERS,
    "live_backtest_totals_stream": BACKTEST_TOTALS,
    "live_driver_trace_stream": DRIVER_TRACE,
    "live_pit_stops_stream": LIVE_PIT_STOPS_STREAM,
    "race_exploration": RACE_EXPLORATION,
    "unseen_driver_backtest": UNSEEN_DRIVER_BACKTEST,
    "lap_time_repair": LAP_TIME_REPAIR,
    "undercut_duels": UNDERCUT_DUELS,
    "pit_rejoin_places": PIT_REJOIN_PLACES,
    "teammate_duels": TEAMMATE_DUELS,
    "track_passes": TRACK_PASSES,
    "live_timing_board_stream": LIVE_TIMING_BOARD_STREAM,
}
