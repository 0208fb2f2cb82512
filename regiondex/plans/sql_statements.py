"""DuckDB SQL stating what the analyses return, over the raw tables as views.

These statements are an independent second implementation used by the tests:
each is written from the rules of its analysis, directly over the raw tables
(registered as views under their table names), and the Spark job must return
the same rows. Shared steps are common table expressions composed below.
"""

from __future__ import annotations

# White space at either end of a text (tabs and line breaks too).
_EDGE = r"'^\s+|\s+$'"

_MONTHS = ("['January','February','March','April','May','June','July','August','September',"
           "'October','November','December']")


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_EDGE}, '', 'g')"


# Newest snapshot per series, its points, first listed point per month, parsed.
OBSERVATIONS_CTE = f"""
snap AS (
  SELECT series_id, data, fetched_at, response_id FROM (
    SELECT series_id, data, fetched_at, response_id,
           row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM payroll_results WHERE data IS NOT NULL AND series_id IS NOT NULL) WHERE rn = 1),
pts AS (
  SELECT series_id, fetched_at, response_id, unnest(data) AS p, generate_subscripts(data, 1) AS pos FROM snap),
pts_dated AS (
  SELECT series_id, fetched_at, response_id, pos, value_text, make_date(y, m, 1) AS date FROM (
    SELECT series_id, fetched_at, response_id, pos, p.value AS value_text,
           TRY_CAST({_strip('p.year')} AS INTEGER) AS y,
           list_position({_MONTHS}, p.periodName) AS m
    FROM pts WHERE coalesce(p.period <> 'M13', true))
  WHERE y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12),
pts_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY pos) AS rk FROM pts_dated) WHERE rk = 1),
pts_parsed AS (
  SELECT series_id, date, fetched_at, response_id,
         CAST(TRY_CAST(replace({_strip('value_text')}, ',', '') AS DECIMAL(38,9)) * 1000 AS DECIMAL(20,3)) AS value
  FROM pts_first),
observations AS (
  SELECT series_id, date, value FROM pts_parsed WHERE value IS NOT NULL)
"""

CATALOG_CTE = """
catalog AS (
  SELECT series_id, any_value(area) AS area, any_value(area_type) AS area_type, any_value(state) AS state,
         any_value(industry) AS industry, any_value(labor_area) AS labor_area
  FROM series_catalog WHERE area IS NOT NULL AND industry IS NOT NULL GROUP BY series_id)
"""

TOTALS_CTE = """
members AS (SELECT DISTINCT region, series_id FROM region_members),
totals AS (
  SELECT m.region, o.date, CAST(sum(o.value) AS DECIMAL(20,3)) AS value, CAST(count(*) AS INTEGER) AS n_members
  FROM observations o JOIN members m USING (series_id) GROUP BY m.region, o.date),
expected AS (
  SELECT region, CAST(count(*) AS INTEGER) AS n_expected FROM members
  WHERE series_id IN (SELECT series_id FROM observations) GROUP BY region),
regional_index AS (
  SELECT t.region, t.date, t.value, t.n_members,
         CASE WHEN a.value > 0 THEN (CAST(t.value AS DOUBLE) / CAST(a.value AS DOUBLE) - 1) * 100 END AS pct_change
  FROM totals t JOIN (SELECT region, value FROM totals WHERE date = DATE '2020-02-01') a USING (region))
"""

LABOR_CTE = f"""
lrec AS (SELECT unnest(result.records) AS r FROM labor_pages WHERE result IS NOT NULL),
ltyped AS (
  SELECT r._id AS record_id, r."Area Name" AS area_name, r."Area Type" AS area_type,
         TRY_CAST({_strip('r."Year"')} AS INTEGER) AS year, r."Month" AS month,
         CASE WHEN regexp_full_match({_strip('r.Date_Numeric')}, '\\d{{1,2}}/\\d{{4}}')
                   AND CAST(split_part({_strip('r.Date_Numeric')}, '/', 1) AS INTEGER) BETWEEN 1 AND 12
              THEN make_date(CAST(split_part({_strip('r.Date_Numeric')}, '/', 2) AS INTEGER),
                             CAST(split_part({_strip('r.Date_Numeric')}, '/', 1) AS INTEGER), 1) END AS date,
         r."Seasonally Adjusted(Y/N)" AS seasonally_adjusted, r.Status AS status,
         TRY_CAST({_strip('r."Labor Force"')} AS BIGINT) AS labor_force,
         TRY_CAST({_strip('r.Employment')} AS BIGINT) AS employment,
         TRY_CAST({_strip('r.Unemployment')} AS BIGINT) AS unemployment,
         CASE WHEN NOT isnan(TRY_CAST({_strip('r."Unemployment Rate"')} AS DOUBLE))
              THEN TRY_CAST({_strip('r."Unemployment Rate"')} AS DOUBLE) END AS unemployment_rate,
         r.Benchmark AS benchmark
  FROM lrec WHERE r IS NOT NULL),
labor AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rk FROM ltyped) WHERE rk = 1
  AND date IS NOT NULL),
county AS (
  SELECT area, date, seasonally_adjusted, status, labor_force, employment, unemployment, unemployment_rate,
         record_id FROM (
    SELECT *, area_name AS area,
           row_number() OVER (PARTITION BY area_name, date ORDER BY record_id) AS rk2
    FROM labor WHERE area_type = 'County' AND date >= DATE '2020-02-01'
      AND area_name IN (SELECT area_name FROM region_counties)) WHERE rk2 = 1)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


INGEST_PAYROLL_FEED = _with(OBSERVATIONS_CTE) + "SELECT series_id, date, value FROM observations"

CLEAN_SERIES_CATALOG = _with(CATALOG_CTE) + \
    "SELECT series_id, area, area_type, state, industry, labor_area FROM catalog"

REGIONAL_JOB_INDEX = _with(OBSERVATIONS_CTE, TOTALS_CTE) + \
    "SELECT region, date, value, n_members, pct_change FROM regional_index"

PREVIEW_REGIONAL_INDEX = _with(OBSERVATIONS_CTE, TOTALS_CTE) + \
    "SELECT region, date, value, n_members, pct_change FROM regional_index ORDER BY region, date LIMIT 200"

REGIONAL_TOTALS_OUTER = _with(OBSERVATIONS_CTE, TOTALS_CTE) + """
SELECT t.region, t.date, t.value, t.n_members, e.n_expected FROM totals t JOIN expected e USING (region)"""

REGIONAL_TOTALS_COMPLETE = _with(OBSERVATIONS_CTE, TOTALS_CTE) + """
SELECT t.region, t.date, t.value FROM totals t JOIN expected e USING (region) WHERE t.n_members = e.n_expected"""

STATE_JOB_INDEX = _with(OBSERVATIONS_CTE, CATALOG_CTE) + """
, st AS (SELECT c.area AS state, o.series_id, o.date, o.value FROM observations o
         JOIN catalog c USING (series_id) WHERE c.area_type = 'State' AND c.industry = 'Total Nonfarm')
SELECT s.state, s.series_id, s.date, s.value,
       CASE WHEN a.value > 0 THEN (CAST(s.value AS DOUBLE) / CAST(a.value AS DOUBLE) - 1) * 100 END AS pct_change
FROM st s JOIN (SELECT series_id, value FROM st WHERE date = DATE '2020-02-01') a USING (series_id)"""

REBASE_ALL_SERIES = _with(OBSERVATIONS_CTE) + """
SELECT o.series_id, o.date, o.value,
       CASE WHEN a.value > 0 THEN (CAST(o.value AS DOUBLE) / CAST(a.value AS DOUBLE) - 1) * 100 END AS pct_change
FROM observations o JOIN (SELECT series_id, value FROM observations WHERE date = DATE '2020-02-01') a
USING (series_id)"""

REBASE_WITH_FALLBACK = _with(OBSERVATIONS_CTE) + """
, base AS (
  SELECT series_id, coalesce(
      min(date) FILTER (WHERE date >= DATE '2020-02-01'), min(date)) AS baseline_date
  FROM observations GROUP BY series_id),
based AS (SELECT b.series_id, b.baseline_date, o.value AS baseline FROM base b
          JOIN observations o ON o.series_id = b.series_id AND o.date = b.baseline_date WHERE o.value > 0)
SELECT o.series_id, o.date, o.value, b.baseline_date,
       (CAST(o.value AS DOUBLE) / CAST(b.baseline AS DOUBLE) - 1) * 100 AS pct_change
FROM observations o JOIN based b USING (series_id)"""

PERIOD_CHANGE_ALL_SERIES = _with(OBSERVATIONS_CTE) + """
SELECT series_id, date, prev_date, change FROM (
  SELECT series_id, date, lag(date) OVER w AS prev_date,
         CAST(value - lag(value) OVER w AS DECIMAL(20,3)) AS change
  FROM observations WINDOW w AS (PARTITION BY series_id ORDER BY date)) WHERE prev_date IS NOT NULL"""

TRAILING_WINDOW_OBSERVATIONS = _with(OBSERVATIONS_CTE) + """
SELECT series_id, date, value FROM (
  SELECT *, max(date) OVER (PARTITION BY series_id) AS latest FROM observations)
WHERE date >= CAST(latest - INTERVAL 11 MONTH AS DATE)"""

LATEST_PER_SERIES = _with(OBSERVATIONS_CTE, CATALOG_CTE) + """
, latest AS (SELECT series_id, max(date) AS latest_date, arg_max(value, date) AS value
             FROM observations GROUP BY series_id)
SELECT l.series_id, l.latest_date, l.value, c.area, c.area_type, c.industry
FROM latest l LEFT JOIN catalog c USING (series_id)"""

SERIES_EXTREMES = _with(OBSERVATIONS_CTE) + """
, since AS (SELECT * FROM observations WHERE date >= DATE '2020-02-01')
SELECT series_id, min(value) AS min_value,
       (SELECT min(s2.date) FROM since s2 WHERE s2.series_id = s.series_id AND s2.value = min(s.value)) AS min_date,
       max(value) AS max_value,
       (SELECT min(s2.date) FROM since s2 WHERE s2.series_id = s.series_id AND s2.value = max(s.value)) AS max_date,
       count(*) AS n_obs
FROM since s GROUP BY series_id"""

SERIES_RECOVERY_COMPARISON = _with(OBSERVATIONS_CTE, CATALOG_CTE) + """
, cmp AS (
  SELECT series_id, max(value) FILTER (WHERE date = DATE '2020-02-01') AS baseline_value,
         max(date) AS latest_date, arg_max(value, date) AS latest_value,
         count(*) FILTER (WHERE date = DATE '2020-02-01') AS has_anchor
  FROM observations GROUP BY series_id)
SELECT c.series_id, k.area, k.industry, DATE '2020-02-01' AS baseline_date, c.latest_date,
       c.baseline_value, c.latest_value,
       CAST(c.latest_value - c.baseline_value AS DECIMAL(20,3)) AS net_change,
       CASE WHEN c.baseline_value > 0 THEN CAST(c.latest_value - c.baseline_value AS DOUBLE)
            / CAST(c.baseline_value AS DOUBLE) * 100 END AS pct_change
FROM cmp c JOIN catalog k USING (series_id) WHERE c.has_anchor > 0"""

SERIES_COVERAGE_REPORT = _with(OBSERVATIONS_CTE, CATALOG_CTE) + """
SELECT c.series_id, c.area, c.industry,
       CASE WHEN c.series_id IN (SELECT series_id FROM payroll_results WHERE data IS NOT NULL
                                 AND series_id IS NOT NULL) THEN 'empty' ELSE 'never_arrived' END AS coverage
FROM catalog c WHERE c.series_id NOT IN (SELECT series_id FROM observations)"""

REGION_MEMBER_COVERAGE = _with(OBSERVATIONS_CTE, CATALOG_CTE) + """
SELECT DISTINCT region, series_id,
       series_id IN (SELECT series_id FROM catalog) AS in_catalog,
       series_id IN (SELECT series_id FROM payroll_results WHERE data IS NOT NULL AND series_id IS NOT NULL)
         AS arrived
FROM region_members WHERE series_id NOT IN (SELECT series_id FROM observations)"""

INDUSTRY_TOTALS_BY_DATE = _with(OBSERVATIONS_CTE, CATALOG_CTE) + """
SELECT c.industry, o.date, CAST(sum(o.value) AS DECIMAL(20,3)) AS value, count(DISTINCT c.area) AS n_areas
FROM observations o JOIN catalog c USING (series_id)
WHERE c.industry <> 'Total Nonfarm' AND c.area <> 'United States'
GROUP BY c.industry, o.date"""

_INDUSTRY_SUMS = """
isums AS (
  SELECT c.area, c.industry, o.date, CAST(sum(o.value) AS DECIMAL(20,3)) AS value
  FROM observations o JOIN catalog c USING (series_id) WHERE c.industry <> 'Total Nonfarm'
  GROUP BY c.area, c.industry, o.date),
derived AS (
  SELECT area, industry, date, value, false AS is_derived FROM isums
  WHERE industry <> 'Trade, Transportation, and Utilities'
  UNION ALL
  SELECT p.area, 'Wholesale, Transportation, and Utilities', p.date, CAST(p.value - c.value AS DECIMAL(20,3)), true
  FROM isums p JOIN isums c ON p.area = c.area AND p.date = c.date
  WHERE p.industry = 'Trade, Transportation, and Utilities' AND c.industry = 'Retail Trade')
"""

DERIVED_INDUSTRY_SERIES = _with(OBSERVATIONS_CTE, CATALOG_CTE, _INDUSTRY_SUMS) + \
    "SELECT area, industry, date, value, is_derived FROM derived"

INDUSTRY_RECOVERY_BY_AREA = _with(OBSERVATIONS_CTE, CATALOG_CTE, _INDUSTRY_SUMS) + """
, adates AS (SELECT DISTINCT c.area, o.date FROM observations o JOIN catalog c USING (series_id)
             WHERE c.industry <> 'Total Nonfarm'),
alatest AS (SELECT area, max(date) AS latest_date FROM adates GROUP BY area),
past AS (
  SELECT l.area, 'past_12_months' AS metric_window, l.latest_date,
         arg_min(d.date, (abs(date_diff('day', CAST(l.latest_date - INTERVAL 12 MONTH AS DATE), d.date)),
                          -epoch(d.date))) AS baseline_date
  FROM alatest l JOIN adates d USING (area) GROUP BY l.area, l.latest_date),
exact AS (
  SELECT l.area, 'since_feb_2020' AS metric_window, l.latest_date, DATE '2020-02-01' AS baseline_date
  FROM alatest l WHERE EXISTS (SELECT 1 FROM adates d WHERE d.area = l.area AND d.date = DATE '2020-02-01')),
ends AS (SELECT * FROM past UNION ALL SELECT * FROM exact)
SELECT e.area AS region, b.industry, e.metric_window, e.baseline_date, e.latest_date,
       b.value AS baseline_jobs, l.value AS latest_jobs,
       CAST(l.value - b.value AS DECIMAL(20,3)) AS net_change,
       CASE WHEN b.value > 0 THEN CAST(l.value - b.value AS DOUBLE) / CAST(b.value AS DOUBLE) * 100 END
         AS pct_change
FROM ends e JOIN derived b ON b.area = e.area AND b.date = e.baseline_date
JOIN derived l ON l.area = e.area AND l.date = e.latest_date AND l.industry = b.industry"""

TIMEFRAME_ENDPOINTS = _with(OBSERVATIONS_CTE, CATALOG_CTE) + """
, adates AS (SELECT DISTINCT c.area, o.date FROM observations o JOIN catalog c USING (series_id)),
alatest AS (SELECT area, max(date) AS latest_date FROM adates GROUP BY area),
tf(timeframe, back) AS (VALUES ('6 Months', 5), ('12 Months', 11), ('18 Months', 17), ('24 Months', 23),
                               ('36 Months', 35), ('Since COVID-19', NULL), ('past_12_months', 12)),
targets AS (
  SELECT l.area, tf.timeframe, l.latest_date,
         CASE WHEN tf.back IS NULL THEN DATE '2020-02-01'
              ELSE CAST(l.latest_date - to_months(tf.back) AS DATE) END AS target_date
  FROM alatest l, tf)
SELECT t.area, t.timeframe, t.target_date, t.latest_date,
       arg_min(d.date, (abs(date_diff('day', t.target_date, d.date)), -epoch(d.date))) AS baseline_date
FROM targets t JOIN adates d USING (area) GROUP BY t.area, t.timeframe, t.target_date, t.latest_date"""

_OFFICE = """
office AS (
  SELECT c.area AS metro, o.date, o.value FROM observations o JOIN catalog c USING (series_id)
  WHERE c.area_type = 'Metro' AND c.industry IN ('Information', 'Financial Activities',
                                                  'Professional and Business Services')),
odates AS (SELECT DISTINCT date FROM office),
olatest AS (SELECT max(date) AS latest_date FROM odates),
otf(timeframe, back) AS (VALUES ('6 Months', 5), ('12 Months', 11), ('18 Months', 17), ('24 Months', 23),
                                ('36 Months', 35), ('Since COVID-19', NULL)),
otargets AS (
  SELECT otf.timeframe, l.latest_date,
         CASE WHEN otf.back IS NULL THEN DATE '2020-02-01'
              ELSE CAST(l.latest_date - to_months(otf.back) AS DATE) END AS target_date
  FROM olatest l, otf),
oends AS (
  SELECT t.timeframe, t.latest_date,
         arg_min(d.date, (abs(date_diff('day', t.target_date, d.date)), -epoch(d.date))) AS baseline_date
  FROM otargets t, odates d GROUP BY t.timeframe, t.latest_date),
osums AS (SELECT metro, date, CAST(sum(value) AS DECIMAL(20,3)) AS value FROM office GROUP BY metro, date),
ocmp AS (
  SELECT b.metro, e.timeframe, e.baseline_date, e.latest_date, b.value AS baseline_value, l.value AS latest_value,
         CAST(l.value - b.value AS DECIMAL(20,3)) AS net_change,
         CASE WHEN b.value > 0 THEN CAST(l.value - b.value AS DOUBLE) / CAST(b.value AS DOUBLE) * 100 END
           AS pct_change
  FROM oends e JOIN osums b ON b.date = e.baseline_date JOIN osums l ON l.date = e.latest_date AND l.metro = b.metro)
"""

OFFICE_SECTOR_TIMEFRAMES = _with(OBSERVATIONS_CTE, CATALOG_CTE, _OFFICE) + """
SELECT metro, timeframe, baseline_date, latest_date, baseline_value, latest_value, net_change, pct_change
FROM ocmp"""

OFFICE_SECTOR_RANKING = _with(OBSERVATIONS_CTE, CATALOG_CTE, _OFFICE) + """
SELECT metro, CAST(row_number() OVER (ORDER BY pct_change, metro) AS INTEGER) AS rank, baseline_date,
       latest_date, baseline_value, latest_value, net_change, pct_change
FROM ocmp WHERE timeframe = '12 Months' AND pct_change IS NOT NULL"""

INDUSTRY_RECOVERY = _with(OBSERVATIONS_CTE, CATALOG_CTE) + """
, pool AS (SELECT c.industry, o.date, o.value FROM observations o JOIN catalog c USING (series_id)
           WHERE c.industry <> 'Total Nonfarm' AND c.area <> 'United States'),
pdates AS (SELECT DISTINCT date FROM pool),
pend AS (
  SELECT l.latest_date,
         arg_min(d.date, (abs(date_diff('day', CAST(l.latest_date - INTERVAL 11 MONTH AS DATE), d.date)),
                          -epoch(d.date))) AS baseline_date
  FROM (SELECT max(date) AS latest_date FROM pdates) l, pdates d GROUP BY l.latest_date),
psums AS (SELECT industry, date, CAST(sum(value) AS DECIMAL(20,3)) AS value FROM pool GROUP BY industry, date),
pder AS (
  SELECT industry, date, value FROM psums WHERE industry <> 'Trade, Transportation, and Utilities'
  UNION ALL
  SELECT 'Wholesale, Transportation, and Utilities', p.date, CAST(p.value - c.value AS DECIMAL(20,3))
  FROM psums p JOIN psums c ON p.date = c.date
  WHERE p.industry = 'Trade, Transportation, and Utilities' AND c.industry = 'Retail Trade'),
pcmp AS (
  SELECT b.industry, e.baseline_date, e.latest_date, b.value AS baseline_value, l.value AS latest_value,
         CAST(l.value - b.value AS DECIMAL(20,3)) AS net_change,
         CASE WHEN b.value > 0 THEN CAST(l.value - b.value AS DOUBLE) / CAST(b.value AS DOUBLE) * 100 END
           AS pct_change
  FROM pend e JOIN pder b ON b.date = e.baseline_date JOIN pder l ON l.date = e.latest_date
  AND l.industry = b.industry)
SELECT industry, CAST(row_number() OVER (ORDER BY net_change, industry) AS INTEGER) AS rank, baseline_date,
       latest_date, baseline_value, latest_value, net_change, pct_change FROM pcmp"""

MONTHLY_JOB_CHANGE = _with(OBSERVATIONS_CTE, TOTALS_CTE) + """
, chg AS (
  SELECT series_id, date, value - lag(value) OVER (PARTITION BY series_id ORDER BY date) AS change
  FROM observations),
summed AS (
  SELECT m.region, c.date, CAST(sum(c.change) AS DECIMAL(20,3)) AS monthly_change, count(*) AS n
  FROM chg c JOIN members m USING (series_id) WHERE c.change IS NOT NULL GROUP BY m.region, c.date),
kept AS (SELECT s.region, s.date, s.monthly_change FROM summed s JOIN expected e USING (region)
         WHERE s.n = e.n_expected)
SELECT region, date, monthly_change FROM (
  SELECT *, max(date) OVER (PARTITION BY region) AS latest FROM kept)
WHERE date >= CAST(latest - INTERVAL 11 MONTH AS DATE)"""

_ADJUSTED = """
tchg AS (
  SELECT region, date, CAST(value - lag(value) OVER (PARTITION BY region ORDER BY date) AS DECIMAL(20,3))
           AS monthly_change
  FROM regional_index),
ovr AS (SELECT region, date, max(monthly_change) AS o FROM change_overrides GROUP BY region, date),
adjusted AS (
  SELECT t.region, t.date, CAST(coalesce(o.o, t.monthly_change) AS DECIMAL(20,3)) AS monthly_change,
         o.o IS NOT NULL AS is_overridden
  FROM tchg t LEFT JOIN ovr o USING (region, date) WHERE t.monthly_change IS NOT NULL)
"""

ADJUSTED_JOB_CHANGE = _with(OBSERVATIONS_CTE, TOTALS_CTE, _ADJUSTED) + """
SELECT region, date, monthly_change, is_overridden FROM (
  SELECT *, max(date) OVER (PARTITION BY region) AS latest FROM adjusted)
WHERE date >= CAST(latest - INTERVAL 11 MONTH AS DATE)"""

JOB_CHANGE_SUMMARY = _with(OBSERVATIONS_CTE, TOTALS_CTE, _ADJUSTED) + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY date DESC) AS rn FROM adjusted)
SELECT region, max(monthly_change) AS max_gain,
       arg_min(date, (-monthly_change, date)) AS max_gain_date,
       min(monthly_change) AS max_loss,
       arg_min(date, (monthly_change, date)) AS max_loss_date,
       avg(CAST(monthly_change AS DOUBLE)) FILTER (WHERE rn <= 6) AS avg_last_6,
       count(*) FILTER (WHERE monthly_change > 0) AS gain_months,
       count(*) FILTER (WHERE monthly_change < 0) AS loss_months,
       count(*) AS total_months
FROM ranked GROUP BY region"""

RECOVERY_COMPARISON = _with(OBSERVATIONS_CTE, TOTALS_CTE) + """
, cut AS (SELECT * FROM regional_index
          WHERE date <= (SELECT min(last) FROM (SELECT max(date) AS last FROM regional_index GROUP BY region)))
SELECT region, date, value, pct_change, date = max(date) OVER (PARTITION BY region) AS is_latest FROM cut"""

INGEST_LABOR_FEED = _with(LABOR_CTE) + """
SELECT record_id, area_name, area_type, year, month, date, seasonally_adjusted, status, labor_force,
       employment, unemployment, unemployment_rate, benchmark FROM labor"""

COUNTY_LABOR_FORCE = _with(LABOR_CTE) + "SELECT * FROM county"

_TREND = """
pairs AS (SELECT DISTINCT region, area_name AS area FROM region_counties),
rows_ AS (SELECT p.region, c.* FROM county c JOIN pairs p USING (area)),
trend AS (
  SELECT region, region AS area, date,
         100.0 * sum(unemployment) / sum(labor_force) AS unemployment_rate, true AS is_total
  FROM rows_ WHERE unemployment IS NOT NULL AND labor_force IS NOT NULL
  GROUP BY region, date HAVING sum(labor_force) <> 0
  UNION ALL
  SELECT region, area, date, unemployment_rate, false FROM rows_ WHERE unemployment_rate IS NOT NULL)
"""

UNEMPLOYMENT_TREND = _with(LABOR_CTE, _TREND) + "SELECT region, area, date, unemployment_rate, is_total FROM trend"

UNEMPLOYMENT_SUMMARY = _with(LABOR_CTE, _TREND) + """
SELECT region, area, is_total, max(date) AS latest_date, arg_max(unemployment_rate, date) AS latest_rate,
       min(unemployment_rate) AS min_rate, arg_min(date, (unemployment_rate, date)) AS min_date,
       max(unemployment_rate) AS max_rate, arg_min(date, (-unemployment_rate, date)) AS max_date
FROM trend GROUP BY region, area, is_total"""

_EMPLOYMENT = """
emp AS (SELECT area, date, employment FROM county WHERE employment IS NOT NULL),
ecmp AS (
  SELECT area, max(employment) FILTER (WHERE date = DATE '2020-02-01') AS baseline_value,
         max(date) AS latest_date, arg_max(employment, date) AS latest_value,
         count(*) FILTER (WHERE date = DATE '2020-02-01') AS has_anchor
  FROM emp GROUP BY area),
echange AS (
  SELECT area,
         regexp_replace(replace(replace(area, chr(160), ' '), ' County', ''), '^\\s+|\\s+$', '', 'g') AS county,
         DATE '2020-02-01' AS baseline_date, latest_date, baseline_value, latest_value,
         latest_value - baseline_value AS net_change,
         CASE WHEN baseline_value > 0 THEN CAST(latest_value - baseline_value AS DOUBLE)
              / CAST(baseline_value AS DOUBLE) * 100 END AS pct_change
  FROM ecmp WHERE has_anchor > 0)
"""

EMPLOYED_RESIDENTS_CHANGE = _with(LABOR_CTE, _EMPLOYMENT) + """
SELECT area, county, baseline_date, latest_date, baseline_value, latest_value, net_change, pct_change
FROM echange"""

EMPLOYED_RESIDENTS_SNAPSHOT = _with(LABOR_CTE, _EMPLOYMENT) + """
, epairs AS (SELECT DISTINCT region, area_name AS area FROM region_counties)
SELECT p.region, count(*) AS n_counties, count(*) FILTER (WHERE e.net_change > 0) AS counties_above,
       avg(e.pct_change) AS mean_pct_change, CAST(sum(e.net_change) AS BIGINT) AS total_net_change
FROM echange e JOIN epairs p USING (area) GROUP BY p.region"""

LABOR_FEED_AUDIT = """
SELECT page_id, min(request_offset) AS request_offset, count(*) AS landings,
       bool_or(result IS NOT NULL) AS succeeded,
       coalesce(max(len(result.records)), 0) AS n_records, max(result.total) AS reported_total
FROM labor_pages GROUP BY page_id"""

PAYROLL_RESPONSE_AUDIT = """
WITH per_series AS (
  SELECT response_id, series_id, max(fetched_at) AS fetched_at, max(status) AS status,
         any_value(data) FILTER (WHERE data IS NOT NULL) AS data
  FROM payroll_results GROUP BY response_id, series_id),
stats AS (
  SELECT response_id, fetched_at, status, data IS NOT NULL AS has_data,
         series_id IS NOT NULL AND data IS NOT NULL AS has_series,
         CASE WHEN series_id IS NOT NULL AND data IS NOT NULL THEN len(data) = 0 END AS is_empty,
         CASE WHEN series_id IS NOT NULL AND data IS NOT NULL
              THEN len(list_filter(data, lambda x: coalesce(x.period <> 'M13', true))) END AS n_points,
         CASE WHEN series_id IS NOT NULL AND data IS NOT NULL
              THEN len(list_filter(data, lambda x: coalesce(x.period <> 'M13', true)
                   AND TRY_CAST(replace(x.value, ',', '') AS DECIMAL(18,6)) IS NULL)) END AS n_unparsed
  FROM per_series)
SELECT response_id, CAST(timezone('UTC', max(fetched_at)) AS TIMESTAMP) AS fetched_at, max(status) AS status,
       NOT bool_or(has_data) AS failed,
       count(*) FILTER (WHERE has_series) AS n_series, count(*) FILTER (WHERE is_empty) AS n_empty_series,
       CAST(coalesce(sum(n_points), 0) AS BIGINT) AS n_points,
       CAST(coalesce(sum(n_unparsed), 0) AS BIGINT) AS n_unparsed
FROM stats GROUP BY response_id"""

LABOR_DUPLICATE_REPORT = _with(LABOR_CTE) + """
, grp AS (
  SELECT area_name, date, count(*) AS n_records, min(record_id) AS kept_record_id,
         count(DISTINCT seasonally_adjusted) AS n_adjustments
  FROM labor GROUP BY area_name, date HAVING count(*) >= 2)
SELECT g.area_name, g.date, g.n_records, g.kept_record_id, l.seasonally_adjusted AS kept_adjustment,
       l.status AS kept_status, g.n_adjustments
FROM grp g JOIN labor l ON l.record_id = g.kept_record_id"""

_CUT = """
cut AS (
  SELECT region, date, value, pct_change, date = max(date) OVER (PARTITION BY region) AS is_latest FROM (
    SELECT * FROM regional_index
    WHERE date <= (SELECT min(last) FROM (SELECT max(date) AS last FROM regional_index GROUP BY region))))
"""

RECOVERY_SNAPSHOT = _with(OBSERVATIONS_CTE, TOTALS_CTE, _CUT) + """
, snap_ AS (
  SELECT region, max(date) FILTER (WHERE is_latest) AS latest_date,
         max(value) FILTER (WHERE date = DATE '2020-02-01') AS baseline_value,
         max(value) FILTER (WHERE is_latest) AS latest_value
  FROM cut GROUP BY region)
SELECT region, DATE '2020-02-01' AS baseline_date, latest_date, baseline_value, latest_value,
       CAST(latest_value - baseline_value AS DECIMAL(20,3)) AS net_change,
       CASE WHEN baseline_value > 0 THEN CAST(latest_value - baseline_value AS DOUBLE)
            / CAST(baseline_value AS DOUBLE) * 100 END AS pct_change
FROM snap_"""

REST_OF_REGION_INDEX = _with(OBSERVATIONS_CTE, TOTALS_CTE) + """
, nat AS (SELECT date, value FROM regional_index WHERE region = 'United States'),
rest AS (
  SELECT r.region, r.date, CAST(n.value - r.value AS DECIMAL(20,3)) AS value
  FROM regional_index r JOIN nat n USING (date) WHERE r.region <> 'United States'),
rbase AS (
  SELECT region, coalesce(min(date) FILTER (WHERE date >= DATE '2020-02-01'), min(date)) AS baseline_date
  FROM rest GROUP BY region),
rbased AS (
  SELECT b.region, b.baseline_date, r.value AS baseline FROM rbase b
  JOIN rest r ON r.region = b.region AND r.date = b.baseline_date WHERE r.value > 0)
SELECT r.region, r.date, r.value, b.baseline_date,
       (CAST(r.value AS DOUBLE) / CAST(b.baseline AS DOUBLE) - 1) * 100 AS pct_change
FROM rest r JOIN rbased b USING (region)"""

SERIES_CHANGE_SUMMARY = _with(OBSERVATIONS_CTE) + """
, chg AS (
  SELECT series_id, date, CAST(value - lag(value) OVER w AS DECIMAL(20,3)) AS change, lag(date) OVER w AS prev
  FROM observations WINDOW w AS (PARTITION BY series_id ORDER BY date)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS rn
           FROM chg WHERE prev IS NOT NULL)
SELECT series_id, max(change) AS max_gain, arg_min(date, (-change, date)) AS max_gain_date,
       min(change) AS max_loss, arg_min(date, (change, date)) AS max_loss_date,
       avg(CAST(change AS DOUBLE)) FILTER (WHERE rn <= 6) AS avg_last_6,
       count(*) FILTER (WHERE change > 0) AS gain_months, count(*) FILTER (WHERE change < 0) AS loss_months,
       count(*) AS total_months
FROM ranked GROUP BY series_id"""

_RATIOS = """
rareas AS (SELECT series_id, area AS region, labor_area FROM catalog WHERE labor_area IS NOT NULL),
ralatest AS (
  SELECT a.series_id, a.region, a.labor_area, max(o.date) AS latest
  FROM observations o JOIN rareas a USING (series_id) GROUP BY a.series_id, a.region, a.labor_area),
rpts AS (
  SELECT series_id, region, labor_area, 2019 AS year, make_date(2019, month(latest), 1) AS date FROM ralatest
  UNION ALL
  SELECT series_id, region, labor_area, year(latest), latest FROM ralatest),
rres AS (
  SELECT area_name, date, employment FROM (
    SELECT *, row_number() OVER (PARTITION BY area_name, date ORDER BY record_id) AS rr FROM labor) WHERE rr = 1),
rrows AS (
  SELECT p.series_id, p.region, p.labor_area, p.year, o.value AS jobs, r.employment AS residents
  FROM rpts p LEFT JOIN observations o ON o.series_id = p.series_id AND o.date = p.date
  LEFT JOIN rres r ON r.area_name = p.labor_area AND r.date = p.date),
rkept AS (
  SELECT * FROM rrows WHERE series_id IN (
    SELECT series_id FROM rrows GROUP BY series_id
    HAVING count(*) FILTER (WHERE jobs IS NOT NULL AND residents > 0) = 2)),
rpairs AS (SELECT DISTINCT region, area_name FROM region_counties),
rtot AS (
  SELECT p.region, k.year, CAST(sum(k.jobs) AS DECIMAL(20,3)) AS jobs, CAST(sum(k.residents) AS BIGINT) AS residents
  FROM rkept k JOIN rpairs p ON p.area_name = k.labor_area GROUP BY p.region, k.year),
rtotk AS (
  SELECT * FROM rtot WHERE region IN (
    SELECT region FROM rtot GROUP BY region
    HAVING count(*) = 2 AND count(*) FILTER (WHERE jobs > 0 AND residents > 0) = 2)),
ratios AS (
  SELECT region, false AS is_total, year, jobs, residents,
         CAST(jobs AS DOUBLE) / CAST(residents AS DOUBLE) AS ratio FROM rkept
  UNION ALL
  SELECT region, true, year, jobs, residents, CAST(jobs AS DOUBLE) / CAST(residents AS DOUBLE) FROM rtotk)
"""

JOBS_TO_RESIDENTS_RATIO = _with(OBSERVATIONS_CTE, CATALOG_CTE, LABOR_CTE, _RATIOS) + \
    "SELECT region, is_total, year, jobs, residents, ratio FROM ratios"

JOBS_RATIO_CHANGE = _with(OBSERVATIONS_CTE, CATALOG_CTE, LABOR_CTE, _RATIOS) + """
, ch AS (
  SELECT region, is_total, min(year) AS base_year, max(year) AS latest_year,
         arg_min(ratio, year) AS base_ratio, arg_max(ratio, year) AS latest_ratio
  FROM ratios GROUP BY region, is_total)
SELECT region, is_total, base_year, latest_year, base_ratio, latest_ratio,
       latest_ratio - base_ratio AS ratio_change, (latest_ratio - base_ratio) / base_ratio * 100 AS pct_change
FROM ch"""

RENT_CHANGE_RANKING = f"""
WITH r AS (
  SELECT {_strip("replace(region, chr(160), ' ')")} AS region, last_year * 100 AS pct
  FROM rent_changes WHERE last_year IS NOT NULL),
b AS (SELECT region, max(pct) AS pct FROM r GROUP BY region)
SELECT region, pct, CAST(row_number() OVER (ORDER BY pct DESC, region) AS INTEGER) AS rank FROM b"""

HOUSING_PERMIT_RANKING = f"""
WITH r AS (
  SELECT {_strip("replace(county, chr(160), ' ')")} AS county, permits_2018_2024 AS permits_per_100k
  FROM housing_permits WHERE permits_2018_2024 IS NOT NULL),
b AS (SELECT county, max(permits_per_100k) AS permits_per_100k FROM r GROUP BY county)
SELECT county, permits_per_100k,
       CAST(row_number() OVER (ORDER BY permits_per_100k DESC, county) AS INTEGER) AS rank FROM b"""
RENT_CHANGE_SINCE_COVID_RANKING = RENT_CHANGE_RANKING.replace("last_year", "post_covid")

RECENT_HOUSING_PERMIT_RANKING = HOUSING_PERMIT_RANKING.replace("permits_2018_2024", "permits_2023_2024")

PAYROLL_UNPARSED_POINTS = _with(OBSERVATIONS_CTE) + """
SELECT series_id, count(*) AS n_points,
       count(*) FILTER (WHERE TRY_CAST(replace(value_text, ',', '') AS DECIMAL(18,6)) IS NULL) AS n_unparsed
FROM pts_first GROUP BY series_id"""

LABOR_QUARANTINE = _with(LABOR_CTE) + """
, lraw AS (SELECT r._id AS record_id, any_value(r.Date_Numeric) AS date_text FROM lrec GROUP BY r._id),
lbad AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS q FROM ltyped) WHERE q = 1
         AND date IS NULL)
SELECT b.record_id, b.area_name, b.area_type, b.year, b.month, b.seasonally_adjusted, b.status, b.labor_force,
       b.employment, b.unemployment, b.unemployment_rate, b.benchmark, r.date_text
FROM lbad b JOIN lraw r USING (record_id)"""

INDUSTRY_RECOVERY_TIMEFRAMES = _with(OBSERVATIONS_CTE, CATALOG_CTE) + """
, pool AS (SELECT c.industry, o.date, o.value FROM observations o JOIN catalog c USING (series_id)
           WHERE c.industry <> 'Total Nonfarm' AND c.area <> 'United States'),
pdates AS (SELECT DISTINCT date FROM pool),
tf(timeframe, back) AS (VALUES ('6 Months', 5), ('12 Months', 11), ('18 Months', 17), ('24 Months', 23),
                               ('36 Months', 35), ('Since COVID-19', NULL)),
targets AS (
  SELECT tf.timeframe, l.latest_date,
         CASE WHEN tf.back IS NULL THEN DATE '2020-02-01'
              ELSE CAST(l.latest_date - to_months(tf.back) AS DATE) END AS target_date
  FROM (SELECT max(date) AS latest_date FROM pdates) l, tf),
pend AS (
  SELECT t.timeframe, t.latest_date,
         arg_min(d.date, (abs(date_diff('day', t.target_date, d.date)), -epoch(d.date))) AS baseline_date
  FROM targets t, pdates d GROUP BY t.timeframe, t.latest_date),
psums AS (SELECT industry, date, CAST(sum(value) AS DECIMAL(20,3)) AS value FROM pool GROUP BY industry, date),
pder AS (
  SELECT industry, date, value FROM psums WHERE industry <> 'Trade, Transportation, and Utilities'
  UNION ALL
  SELECT 'Wholesale, Transportation, and Utilities', p.date, CAST(p.value - c.value AS DECIMAL(20,3))
  FROM psums p JOIN psums c ON p.date = c.date
  WHERE p.industry = 'Trade, Transportation, and Utilities' AND c.industry = 'Retail Trade'),
pcmp AS (
  SELECT e.timeframe, b.industry, e.baseline_date, e.latest_date, b.value AS baseline_value,
         l.value AS latest_value, CAST(l.value - b.value AS DECIMAL(20,3)) AS net_change,
         CASE WHEN b.value > 0 THEN CAST(l.value - b.value AS DOUBLE) / CAST(b.value AS DOUBLE) * 100 END
           AS pct_change
  FROM pend e JOIN pder b ON b.date = e.baseline_date JOIN pder l ON l.date = e.latest_date
  AND l.industry = b.industry)
SELECT timeframe, industry,
       CAST(row_number() OVER (PARTITION BY timeframe ORDER BY net_change, industry) AS INTEGER) AS rank,
       baseline_date, latest_date, baseline_value, latest_value, net_change, pct_change FROM pcmp"""


_POPULATION = f"""
plong AS (UNPIVOT (SELECT * FROM population_wide) ON COLUMNS(* EXCLUDE (year)) INTO NAME region VALUE cell),
pcells AS (SELECT region, TRY_CAST({_strip('year')} AS INTEGER) AS year,
                  replace({_strip('cell')}, ',', '') AS t FROM plong),
pop AS (SELECT region, year, CAST(t AS BIGINT) AS population FROM pcells
        WHERE regexp_full_match(t, '[+-]?[0-9]+'))
"""

POPULATION_TREND = _with(_POPULATION) + "SELECT region, year, population FROM pop"

POPULATION_CHANGE = _with(_POPULATION) + f"""
, years AS (SELECT DISTINCT TRY_CAST({_strip('year')} AS INTEGER) AS y FROM population_wide),
ends AS (
  SELECT l.latest_year,
         (SELECT y FROM years WHERE y IS NOT NULL ORDER BY abs(y - (l.latest_year - 5)), y LIMIT 1) AS base_year
  FROM (SELECT max(y) AS latest_year FROM years) l),
pc AS (
  SELECT b.region, e.base_year, e.latest_year, b.population AS base_population,
         l.population AS latest_population,
         (CAST(l.population AS DOUBLE) / CAST(b.population AS DOUBLE) - 1) * 100 AS pct_change
  FROM ends e JOIN pop b ON b.year = e.base_year JOIN pop l ON l.year = e.latest_year AND l.region = b.region
  WHERE b.population > 0)
SELECT *, CAST(row_number() OVER (ORDER BY pct_change, region) AS INTEGER) AS rank FROM pc"""


def oracle_statements() -> dict[str, str]:
    """SQL per analysis name, for DuckDB with the raw tables as views."""
    return {
        "ingest_payroll_feed": INGEST_PAYROLL_FEED,
        "clean_series_catalog": CLEAN_SERIES_CATALOG,
        "regional_job_index": REGIONAL_JOB_INDEX,
        "preview_regional_index": PREVIEW_REGIONAL_INDEX,
        "regional_totals_outer": REGIONAL_TOTALS_OUTER,
        "regional_totals_complete": REGIONAL_TOTALS_COMPLETE,
        "state_job_index": STATE_JOB_INDEX,
        "rebase_all_series": REBASE_ALL_SERIES,
        "rebase_with_fallback": REBASE_WITH_FALLBACK,
        "period_change_all_series": PERIOD_CHANGE_ALL_SERIES,
        "trailing_window_observations": TRAILING_WINDOW_OBSERVATIONS,
        "latest_per_series": LATEST_PER_SERIES,
        "series_extremes": SERIES_EXTREMES,
        "series_recovery_comparison": SERIES_RECOVERY_COMPARISON,
        "series_coverage_report": SERIES_COVERAGE_REPORT,
        "region_member_coverage": REGION_MEMBER_COVERAGE,
        "monthly_job_change": MONTHLY_JOB_CHANGE,
        "adjusted_job_change": ADJUSTED_JOB_CHANGE,
        "job_change_summary": JOB_CHANGE_SUMMARY,
        "recovery_comparison": RECOVERY_COMPARISON,
        "ingest_labor_feed": INGEST_LABOR_FEED,
        "labor_feed_audit": LABOR_FEED_AUDIT,
        "rent_change_ranking": RENT_CHANGE_RANKING,
        "housing_permit_ranking": HOUSING_PERMIT_RANKING,
        "population_trend": POPULATION_TREND,
        "population_change": POPULATION_CHANGE,
        "payroll_response_audit": PAYROLL_RESPONSE_AUDIT,
        "labor_duplicate_report": LABOR_DUPLICATE_REPORT,
        "recovery_snapshot": RECOVERY_SNAPSHOT,
        "rest_of_region_index": REST_OF_REGION_INDEX,
        "series_change_summary": SERIES_CHANGE_SUMMARY,
        "jobs_to_residents_ratio": JOBS_TO_RESIDENTS_RATIO,
        "jobs_ratio_change": JOBS_RATIO_CHANGE,
        "rent_change_since_covid_ranking": RENT_CHANGE_SINCE_COVID_RANKING,
        "recent_housing_permit_ranking": RECENT_HOUSING_PERMIT_RANKING,
        "payroll_unparsed_points": PAYROLL_UNPARSED_POINTS,
        "labor_quarantine": LABOR_QUARANTINE,
    }
