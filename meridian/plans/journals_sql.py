"""DuckDB SQL stating what the journal jobs return, over a ``journals`` view."""

PREPARED_CTE = r"""
prepared AS (
  SELECT sourceid, year, title, trim(a, E' \t\n\r\f\v') AS area, sjr_best_quartile AS quartile, pct AS female_pct
  FROM (
    SELECT *, TRY_CAST(trim(replace(female_pct, ',', '.'), E' \t\n\r\f\v') AS DOUBLE) AS pct,
      unnest(string_split(areas, ';')) AS a
    FROM journals WHERE areas IS NOT NULL)
  WHERE pct IS NOT NULL)
"""

JOURNALS_PREPARE_SQL = f"WITH {PREPARED_CTE} SELECT * FROM prepared"

AREA_MEDIAN_SQL = f"""WITH {PREPARED_CTE}
SELECT year, area, count(*) AS journals, quantile_cont(female_pct, 0.5) AS median FROM prepared GROUP BY year, area"""

JOURNAL_SHARE_CHANGE_SQL = f"""WITH {PREPARED_CTE},
listed AS (SELECT DISTINCT sourceid, year, area, female_pct FROM prepared),
now AS (SELECT year, area, count(*) AS journals, quantile_cont(female_pct, 0.5) AS median FROM listed GROUP BY year, area),
both_years AS (
  SELECT a.year, a.area, count(*) AS stayed, quantile_cont(a.female_pct - b.female_pct, 0.5) AS own_change
  FROM listed a JOIN listed b ON a.sourceid = b.sourceid AND a.area = b.area AND a.year = b.year + 1
  GROUP BY a.year, a.area)
SELECT n.year, n.area, n.journals, n.median, round(n.median - p.median, 4) AS change, coalesce(s.stayed, 0) AS stayed,
  n.journals - coalesce(s.stayed, 0) AS joined, coalesce(p.journals, 0) - coalesce(s.stayed, 0) AS gone,
  round(s.own_change, 4) AS own_change
FROM now n LEFT JOIN now p ON p.area = n.area AND p.year = n.year - 1
LEFT JOIN both_years s ON s.area = n.area AND s.year = n.year"""

TOP_AREAS_CTE = PREPARED_CTE + """,
medians AS (SELECT year, area, quantile_cont(female_pct, 0.5) AS median FROM prepared GROUP BY year, area),
top AS (
  SELECT year, area, CAST(row_number() OVER (PARTITION BY year ORDER BY median DESC, area) AS INTEGER) AS rank, median
  FROM medians QUALIFY rank <= 10)
"""

TOP_AREAS_BY_MEDIAN_SQL = f"WITH {TOP_AREAS_CTE} SELECT area, rank, median FROM top WHERE year = 2024"

BOX_CTE = TOP_AREAS_CTE + """,
vals AS (SELECT p.year, p.area, p.female_pct AS v FROM prepared p JOIN top t USING (year, area)),
q AS (SELECT year, area, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY year, area),
w AS (
  SELECT q.year, q.area, q.n, q.q1, q.median, q.q3,
    least(min(v) FILTER (WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) AS low_whisker,
    greatest(max(v) FILTER (WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) AS high_whisker
  FROM vals JOIN q USING (year, area) GROUP BY q.year, q.area, q.n, q.q1, q.median, q.q3),
box AS (
  SELECT w.*, coalesce((SELECT list(v ORDER BY v) FROM vals x WHERE x.year = w.year AND x.area = w.area
      AND (x.v < w.low_whisker OR x.v > w.high_whisker)), []) AS outliers
  FROM w)
"""

BOX_STATS_TOP_AREAS_SQL = f"""WITH {BOX_CTE}
SELECT area, n, q1, median, q3, low_whisker, high_whisker, outliers FROM box WHERE year = 2024"""

JOURNAL_DASHBOARD_SQL = f"""WITH {BOX_CTE}
SELECT year, area, n, q1, median, q3, low_whisker, high_whisker, outliers FROM box"""

BOX_STATS_DRILLDOWN_SQL = f"""WITH {TOP_AREAS_CTE},
chosen AS (SELECT area FROM top WHERE year = 2024 AND rank = 1),
vals AS (SELECT quartile, female_pct AS v FROM prepared WHERE year = 2024 AND quartile IS NOT NULL
         AND area = (SELECT area FROM chosen)),
q AS (SELECT quartile, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY quartile),
w AS (
  SELECT q.quartile, q.n, q.q1, q.median, q.q3,
    least(min(v) FILTER (WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) AS low_whisker,
    greatest(max(v) FILTER (WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) AS high_whisker
  FROM vals JOIN q USING (quartile) GROUP BY q.quartile, q.n, q.q1, q.median, q.q3)
SELECT w.*, coalesce((SELECT list(v ORDER BY v) FROM vals x WHERE x.quartile = w.quartile
    AND (x.v < w.low_whisker OR x.v > w.high_whisker)), []) AS outliers
FROM w"""
