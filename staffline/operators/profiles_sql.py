"""Reference SQL (DuckDB dialect) for the hourly profiles and the minimum
headcounts built on them.

The minimum headcount here does not replay the shift sweep. It uses the dual
of the cover problem: because every shift is a run of hours, the fewest people
equal the largest total demand over a set of hours no two of which share a
shift, and in the built-in profiles such a set has at most two hours. So the
SQL takes the larger of the largest single demand and the largest sum over two
hours that no shift covers together - an independent check of the sweep.
"""

from staffline.operators.demand_sql import CURRENT_CHECKS_CTE, demand_ctes, week_source

# Shifts of each profile as (horizon, profile, shift_id, first_hour, last_hour).
SHIFTS_CTE = """
profile_shifts(horizon, profile, shift_id, first_hour, last_hour) AS (
    VALUES
    ('monthly', 'standard', 'h0', 7, 14), ('monthly', 'standard', 'h1', 8, 15),
    ('monthly', 'standard', 'h2', 9, 16), ('monthly', 'standard', 'h3', 10, 17),
    ('monthly', 'standard', 'h4', 11, 17), ('monthly', 'standard', 'h5', 12, 18),
    ('monthly', 'standard', 'h6', 13, 19), ('monthly', 'standard', 'h7', 14, 20),
    ('monthly', 'standard', 'h8', 15, 21),
    ('monthly', 'cafe', 'h2', 9, 16), ('monthly', 'cafe', 'h3', 10, 17),
    ('monthly', 'cafe', 'h4', 11, 17), ('monthly', 'cafe', 'h5', 12, 18),
    ('monthly', 'cafe', 'h6', 13, 19), ('monthly', 'cafe', 'h7', 14, 20),
    ('monthly', 'cafe', 'h8', 15, 21),
    ('weekly', 'standard', 'h1', 8, 15), ('weekly', 'standard', 'h2', 9, 16),
    ('weekly', 'standard', 'h3', 10, 17), ('weekly', 'standard', 'h4', 11, 17),
    ('weekly', 'standard', 'h5', 12, 18), ('weekly', 'standard', 'h6', 13, 19),
    ('weekly', 'standard', 'h7', 14, 20),
    ('weekly', 'cafe', 'h3', 10, 18), ('weekly', 'cafe', 'h4', 11, 17)
),
service(horizon, profile, open_from, open_to) AS (
    VALUES ('monthly', 'standard', 7, 21), ('monthly', 'cafe', 9, 21),
           ('weekly', 'standard', 8, 20), ('weekly', 'cafe', 10, 18)
),
unit_service AS (
    SELECT p.unit_id, p.profile, s.horizon, s.open_from, s.open_to
    FROM unit_profile p JOIN service s USING (profile)
)"""


def ceil_q(col: str, q: str = "0.95") -> str:
    return f"CAST(ceil(round(quantile_cont({col}, {q}), 9)) AS BIGINT)"


def profile_ctes(horizon: str, by: list[str], frame: str, q: str = "0.95", source: str = "staff") -> str:
    """``profile`` CTE: one row per ``frame`` row (unit_id, by...) and service
    hour with sales, waiters, cooks and the number of need rows behind it."""
    by_cols = "".join(f"{b}, " for b in by)
    f_by = "".join(f"f.{b}, " for b in by)
    join_by = "".join(f" AND a.{b} = sp.{b}" for b in by)
    return f"""
rows AS (
    SELECT r.*, u.open_from, u.open_to FROM {source} r
    JOIN unit_service u ON u.unit_id = r.unit_id AND u.horizon = '{horizon}'
    WHERE r.hour BETWEEN u.open_from AND u.open_to
),
agg AS (
    SELECT unit_id, {by_cols}hour, sum(sales) AS sales,
           {ceil_q('waiters', q)} AS waiters, {ceil_q('cooks', q)} AS cooks, count(*) AS n_rows
    FROM rows GROUP BY ALL
),
spine AS (
    SELECT f.unit_id, {f_by}unnest(generate_series(u.open_from, u.open_to)) AS hour
    FROM {frame} f JOIN unit_service u ON u.unit_id = f.unit_id AND u.horizon = '{horizon}'
),
profile AS (
    SELECT sp.*, a.sales, coalesce(a.waiters, 0) AS waiters, coalesce(a.cooks, 0) AS cooks,
           coalesce(a.n_rows, 0) AS n_rows
    FROM spine sp LEFT JOIN agg a ON a.unit_id = sp.unit_id AND a.hour = sp.hour{join_by}
)"""


def baseline_cte(horizon: str, year: int, to_hour: str = "u.open_to") -> str:
    return f"""
baseline AS (
    SELECT r.unit_id, r.hour, CAST(ceil(sum(r.waiters) / count(*)) AS BIGINT) AS baseline_waiters
    FROM staff r JOIN unit_service u ON u.unit_id = r.unit_id AND u.horizon = '{horizon}'
    WHERE year(r.business_date) = {year} AND r.hour BETWEEN u.open_from AND {to_hour}
    GROUP BY ALL
)"""


def pair_bound(horizon: str, keys: list[str], source: str = "demand") -> str:
    """``headcount`` CTE: minimum cover per (keys, role) of ``source`` rows
    (keys..., unit_id, profile, role, hour, demand)."""
    k = ", ".join(keys)
    on = " AND ".join(f"a.{c} = b.{c}" for c in keys)
    return f"""
singles AS (
    SELECT {k}, role, max(demand) AS best FROM {source} GROUP BY ALL
),
pairs AS (
    SELECT {", ".join(f"a.{c}" for c in keys)}, a.role, max(a.demand + b.demand) AS best
    FROM {source} a JOIN {source} b ON {on} AND a.role = b.role AND a.hour < b.hour
    WHERE NOT EXISTS (
        SELECT 1 FROM profile_shifts s
        WHERE s.horizon = '{horizon}' AND s.profile = a.profile
          AND s.first_hour <= a.hour AND b.hour <= s.last_hour
    )
    GROUP BY ALL
),
headcount AS (
    SELECT {", ".join(f"s.{c}" for c in keys)}, s.role,
           CAST(greatest(s.best, coalesce(p.best, 0)) AS BIGINT) AS headcount
    FROM singles s LEFT JOIN pairs p ON {" AND ".join(f"s.{c} = p.{c}" for c in keys)} AND s.role = p.role
)"""


def roles(source: str, keys: list[str]) -> str:
    k = "".join(f"{c}, " for c in keys)
    return f"""
    SELECT {k}profile, 'waiters' AS role, hour, waiters AS demand FROM {source}
    UNION ALL
    SELECT {k}profile, 'cooks' AS role, hour, cooks AS demand FROM {source}"""


MONTH_FRAME = """
month_frame AS (
    SELECT unit_id, unnest(generate_series(1, 12)) AS month FROM units
)"""

MONTHLY_STAFF = """
monthly_staff AS (SELECT *, month(business_date) AS month FROM staff)"""

MONTHLY_BASE = f"""
WITH {CURRENT_CHECKS_CTE}, {SHIFTS_CTE}, {demand_ctes()}, {MONTHLY_STAFF}, {MONTH_FRAME},
{profile_ctes('monthly', ['month'], 'month_frame', source='monthly_staff')}"""

UNIT_PROFILES_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {SHIFTS_CTE}
SELECT unit_id, horizon, profile, open_from, open_to,
       CAST(CASE WHEN profile = 'cafe' THEN 0.74 ELSE 0.84 END AS DECIMAL(3,2)) AS stay_rate
FROM unit_service
"""

UNIT_SHIFT_COVERAGE_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {SHIFTS_CTE}
SELECT u.unit_id, s.horizon, s.shift_id, unnest(generate_series(s.first_hour, s.last_hour)) AS hour
FROM unit_profile u JOIN profile_shifts s USING (profile)
"""

BASELINE_WAITERS_MONTHLY_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {SHIFTS_CTE}, {demand_ctes()}, {baseline_cte('monthly', 2019, '22')}
SELECT unit_id, hour, baseline_waiters FROM baseline
"""

MONTHLY_PROFILE_SQL = f"""
{MONTHLY_BASE}, {baseline_cte('monthly', 2019, '22')}
SELECT p.unit_id, p.month, p.hour, CAST(p.sales AS DECIMAL(38,2)) AS sales, p.waiters, p.cooks,
       CASE WHEN p.n_rows > 0 THEN b.baseline_waiters END AS baseline_waiters
FROM profile p LEFT JOIN baseline b ON b.unit_id = p.unit_id AND b.hour = p.hour
"""

DEMAND_BY_ROLE_SQL = f"""
{MONTHLY_BASE}
SELECT unit_id, month, hour, 'waiters' AS role, waiters AS demand FROM profile
UNION ALL
SELECT unit_id, month, hour, 'cooks' AS role, cooks AS demand FROM profile
"""

DEMAND_SERIES_MONTHLY_SQL = f"""
{MONTHLY_BASE},
by_role AS ({roles('profile p JOIN unit_profile USING (unit_id)', ['unit_id', 'month'])})
SELECT unit_id, month, role, CASE WHEN profile = 'cafe' THEN 9 ELSE 7 END AS first_hour,
       list(demand ORDER BY hour) AS demand
FROM by_role GROUP BY unit_id, month, role, profile
"""

MIN_HEADCOUNT_MONTHLY_SQL = f"""
{MONTHLY_BASE},
demand AS ({roles('profile p JOIN unit_profile USING (unit_id)', ['unit_id', 'month'])}),
{pair_bound('monthly', ['unit_id', 'month'])}
SELECT unit_id, month, role, headcount FROM headcount
"""

ROLE_SUMMARY_MONTHLY_SQL = f"""
{MONTHLY_BASE},
demand AS ({roles('profile p JOIN unit_profile USING (unit_id)', ['unit_id', 'month'])}),
{pair_bound('monthly', ['unit_id', 'month'])}
SELECT u.profile, h.role, h.month, CAST(sum(h.headcount) AS BIGINT) AS headcount
FROM headcount h JOIN unit_profile u USING (unit_id) GROUP BY ALL
"""

PERCENTILE_SENSITIVITY_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {SHIFTS_CTE}, {demand_ctes()}, {MONTHLY_STAFF}, {MONTH_FRAME},
quantiles(q) AS (VALUES (0.5), (0.75), (0.9), (0.95), (0.99)),
rows AS (
    SELECT r.* FROM monthly_staff r JOIN unit_service u ON u.unit_id = r.unit_id AND u.horizon = 'monthly'
    WHERE r.hour BETWEEN u.open_from AND u.open_to
),
per_hour AS (
    SELECT unit_id, month, hour,
           quantile_cont(waiters, [0.5, 0.75, 0.9, 0.95, 0.99]) AS wq,
           quantile_cont(cooks, [0.5, 0.75, 0.9, 0.95, 0.99]) AS cq
    FROM rows GROUP BY ALL
),
agg AS (
    SELECT CAST(unnest([0.5, 0.75, 0.9, 0.95, 0.99]) AS DOUBLE) AS q, unit_id, month, hour,
           CAST(ceil(round(unnest(wq), 9)) AS BIGINT) AS waiters,
           CAST(ceil(round(unnest(coalesce(cq, [NULL, NULL, NULL, NULL, NULL])), 9)) AS BIGINT) AS cooks
    FROM per_hour
),
spine AS (
    SELECT CAST(q.q AS DOUBLE) AS q, f.unit_id, f.month, unnest(generate_series(u.open_from, u.open_to)) AS hour
    FROM month_frame f JOIN unit_service u ON u.unit_id = f.unit_id AND u.horizon = 'monthly', quantiles q
),
profile AS (
    SELECT sp.*, coalesce(a.waiters, 0) AS waiters, coalesce(a.cooks, 0) AS cooks
    FROM spine sp LEFT JOIN agg a USING (q, unit_id, month, hour)
),
demand AS ({roles('profile p JOIN unit_profile USING (unit_id)', ['q', 'unit_id', 'month'])}),
{pair_bound('monthly', ['q', 'unit_id', 'month'])}
SELECT q, unit_id, month, role, headcount FROM headcount
"""

MONTHLY_PLAN_BY_YEAR_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {SHIFTS_CTE}, {demand_ctes()},
year_staff AS (SELECT *, year(business_date) AS year, month(business_date) AS month FROM staff),
years AS (SELECT DISTINCT year(business_date) AS year FROM listed_checks),
year_frame AS (
    SELECT u.unit_id, y.year, unnest(generate_series(1, 12)) AS month FROM units u, years y
),
{profile_ctes('monthly', ['year', 'month'], 'year_frame', source='year_staff')},
demand AS ({roles('profile p JOIN unit_profile USING (unit_id)', ['year', 'unit_id', 'month'])}),
{pair_bound('monthly', ['year', 'unit_id', 'month'])}
SELECT CAST(year AS INTEGER) AS year, unit_id, month, role, headcount FROM headcount
"""

# ------------------------------------------------------------------ weekly

WEEK_FRAME = """
week_frame AS (SELECT unit_id FROM units)"""

WEEKLY_BASE = f"""
WITH {CURRENT_CHECKS_CTE}, {SHIFTS_CTE}, {week_source()}, {demand_ctes('week_checks')}, {WEEK_FRAME},
{profile_ctes('weekly', [], 'week_frame')}"""

ACTIVE_DAYS = """
active AS (
    SELECT DISTINCT r.unit_id, dayname(r.business_date) AS weekday
    FROM staff r JOIN unit_service u ON u.unit_id = r.unit_id AND u.horizon = 'weekly'
    WHERE r.hour BETWEEN u.open_from AND u.open_to
),
day_staff AS (SELECT *, dayname(business_date) AS weekday FROM staff)"""

WEEKDAY_BASE = f"""
WITH {CURRENT_CHECKS_CTE}, {SHIFTS_CTE}, {week_source()}, {demand_ctes('week_checks')}, {ACTIVE_DAYS},
{profile_ctes('weekly', ['weekday'], 'active', source='day_staff')}"""

BASELINE_WAITERS_WEEKLY_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {SHIFTS_CTE}, {week_source()}, {demand_ctes('week_checks')}, {baseline_cte('weekly', 2020)}
SELECT unit_id, hour, baseline_waiters FROM baseline
"""

WEEKLY_PROFILE_SQL = f"""
{WEEKLY_BASE}, {baseline_cte('weekly', 2020)}
SELECT p.unit_id, p.hour, CAST(p.sales AS DECIMAL(38,2)) AS sales, p.waiters, p.cooks,
       CASE WHEN p.n_rows > 0 THEN b.baseline_waiters END AS baseline_waiters
FROM profile p LEFT JOIN baseline b ON b.unit_id = p.unit_id AND b.hour = p.hour
"""

ACTIVE_WEEKDAYS_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {SHIFTS_CTE}, {week_source()}, {demand_ctes('week_checks')}, {ACTIVE_DAYS}
SELECT unit_id, weekday FROM active
"""

WEEKDAY_PROFILE_SQL = f"""
{WEEKDAY_BASE}, {baseline_cte('weekly', 2020)}
SELECT p.unit_id, p.weekday, p.hour, CAST(p.sales AS DECIMAL(38,2)) AS sales, p.waiters, p.cooks,
       CASE WHEN p.n_rows > 0 THEN b.baseline_waiters END AS baseline_waiters
FROM profile p LEFT JOIN baseline b ON b.unit_id = p.unit_id AND b.hour = p.hour
"""


def _weekly_demand() -> str:
    """Week and weekday demand rows with a ``day`` key, over both profiles."""
    week_profile = profile_ctes('weekly', [], 'week_frame')
    day_profile = profile_ctes('weekly', ['weekday'], 'active', source='day_staff').replace(
        "rows AS", "day_rows AS").replace("FROM rows", "FROM day_rows").replace(
        "agg AS", "day_agg AS").replace("JOIN agg a", "JOIN day_agg a").replace(
        "spine AS", "day_spine AS").replace("FROM spine sp", "FROM day_spine sp").replace(
        "profile AS (", "day_profile AS (")
    return f"""
WITH {CURRENT_CHECKS_CTE}, {SHIFTS_CTE}, {week_source()}, {demand_ctes('week_checks')}, {WEEK_FRAME},
{ACTIVE_DAYS}, {week_profile}, {day_profile},
both_profiles AS (
    SELECT unit_id, 'week' AS day, hour, waiters, cooks FROM profile
    UNION ALL
    SELECT unit_id, weekday AS day, hour, waiters, cooks FROM day_profile
),
demand AS ({roles('both_profiles p JOIN unit_profile USING (unit_id)', ['unit_id', 'day'])})"""


DEMAND_SERIES_WEEKLY_SQL = f"""
{_weekly_demand()}
SELECT unit_id, day, role, CASE WHEN profile = 'cafe' THEN 10 ELSE 8 END AS first_hour,
       list(demand ORDER BY hour) AS demand
FROM demand GROUP BY unit_id, day, role, profile
"""

MIN_HEADCOUNT_WEEKLY_SQL = f"""
{_weekly_demand()},
{pair_bound('weekly', ['unit_id', 'day'])}
SELECT unit_id, day, role, headcount FROM headcount
"""

ROLE_SUMMARY_WEEKLY_SQL = f"""
{_weekly_demand()},
{pair_bound('weekly', ['unit_id', 'day'])}
SELECT u.profile, h.role, CAST(sum(h.headcount) AS BIGINT) AS headcount
FROM headcount h JOIN unit_profile u USING (unit_id) WHERE h.day = 'week' GROUP BY ALL
"""

GROWTH_SCENARIOS_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {SHIFTS_CTE}, {week_source()},
growths(growth) AS (VALUES (0.8), (0.9), (1.0), (1.1), (1.2), (1.5)),
scenario_checks AS (
    SELECT w.*, CAST(g.growth AS DECIMAL(4,2)) AS growth FROM week_checks w, growths g
),
buckets AS (
    SELECT growth, unit_id, business_date, hour(opened_at) AS open_hour, hour(closed_at) AS close_hour,
           sum(net_sales) * growth AS sales,
           sum(CASE WHEN (table_id IS NOT NULL AND tip IS NOT NULL AND tip NOT IN (0, 7.75)) THEN net_sales END) * growth AS floor_sales
    FROM scenario_checks GROUP BY growth, unit_id, business_date, hour(opened_at), hour(closed_at)
),
covers AS (
    SELECT *,
           CAST(ceil(sales / (CASE WHEN open_hour < 12 THEN 85 WHEN open_hour >= 12 THEN 130 END)) AS BIGINT) AS dishes,
           CAST(ceil(floor_sales / (CASE WHEN open_hour < 12 THEN 85 WHEN open_hour >= 12 THEN 130 END)) AS BIGINT) AS guests
    FROM buckets
),
occupancy AS (
    SELECT coalesce(a.growth, d.growth) AS growth, coalesce(a.unit_id, d.unit_id) AS unit_id,
           coalesce(a.business_date, d.business_date) AS business_date, coalesce(a.hour, d.hour) AS hour,
           coalesce(a.dishes, d.dishes, 0) AS dishes, coalesce(a.guests_in, 0) AS guests_in,
           coalesce(d.guests_out, 0) AS guests_out
    FROM (SELECT growth, unit_id, business_date, open_hour AS hour, dishes, guests AS guests_in FROM covers) a
    FULL OUTER JOIN (SELECT growth, unit_id, business_date, close_hour AS hour, dishes, guests AS guests_out FROM covers) d
      ON a.growth = d.growth AND a.unit_id = d.unit_id AND a.business_date = d.business_date
     AND a.hour IS NOT DISTINCT FROM d.hour AND a.dishes IS NOT DISTINCT FROM d.dishes
),
staff AS (
    SELECT o.*, p.profile,
           CAST(CASE WHEN ceil(o.guests_in * (CASE WHEN p.profile = 'cafe' THEN 0.74 ELSE 0.84 END) + o.guests_out) < 15 THEN 1
                ELSE ceil(ceil(o.guests_in * (CASE WHEN p.profile = 'cafe' THEN 0.74 ELSE 0.84 END) + o.guests_out) / 15) END AS BIGINT) AS waiters,
           CAST(CASE WHEN o.dishes >= 0 THEN round_even(pow(o.dishes / 4, 1 / 1.7), 0) END AS BIGINT) AS cooks
    FROM occupancy o JOIN unit_profile p USING (unit_id)
),
growth_frame AS (SELECT u.unit_id, CAST(g.growth AS DECIMAL(4,2)) AS growth FROM units u, growths g),
rows AS (
    SELECT r.* FROM staff r JOIN unit_service u ON u.unit_id = r.unit_id AND u.horizon = 'weekly'
    WHERE r.hour BETWEEN u.open_from AND u.open_to
),
agg AS (
    SELECT growth, unit_id, hour, {ceil_q('waiters')} AS waiters, {ceil_q('cooks')} AS cooks
    FROM rows GROUP BY ALL
),
spine AS (
    SELECT f.growth, f.unit_id, unnest(generate_series(u.open_from, u.open_to)) AS hour
    FROM growth_frame f JOIN unit_service u ON u.unit_id = f.unit_id AND u.horizon = 'weekly'
),
profile AS (
    SELECT sp.*, coalesce(a.waiters, 0) AS waiters, coalesce(a.cooks, 0) AS cooks
    FROM spine sp LEFT JOIN agg a USING (growth, unit_id, hour)
),
demand AS ({roles('profile p JOIN unit_profile USING (unit_id)', ['growth', 'unit_id'])}),
{pair_bound('weekly', ['growth', 'unit_id'])}
SELECT growth, unit_id, role, headcount FROM headcount
"""

WEEKLY_PLANS_ALL_WEEKS_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {SHIFTS_CTE},
dated AS (
    SELECT *, year(business_date) AS year, weekofyear(business_date) AS iso_week FROM current_checks
),
weeks AS (
    SELECT DISTINCT year, iso_week FROM dated WHERE unit_id IN (SELECT unit_id FROM units)
),
buckets AS (
    SELECT year, iso_week, unit_id, business_date, hour(opened_at) AS open_hour, hour(closed_at) AS close_hour,
           sum(net_sales) AS sales,
           sum(CASE WHEN (table_id IS NOT NULL AND tip IS NOT NULL AND tip NOT IN (0, 7.75)) THEN net_sales END) AS floor_sales
    FROM dated WHERE unit_id IN (SELECT unit_id FROM units) GROUP BY ALL
),
covers AS (
    SELECT *,
           CAST(ceil(sales / (CASE WHEN open_hour < 12 THEN 85 WHEN open_hour >= 12 THEN 130 END)) AS BIGINT) AS dishes,
           CAST(ceil(floor_sales / (CASE WHEN open_hour < 12 THEN 85 WHEN open_hour >= 12 THEN 130 END)) AS BIGINT) AS guests
    FROM buckets
),
occupancy AS (
    SELECT coalesce(a.year, d.year) AS year, coalesce(a.iso_week, d.iso_week) AS iso_week,
           coalesce(a.unit_id, d.unit_id) AS unit_id, coalesce(a.hour, d.hour) AS hour,
           coalesce(a.dishes, d.dishes, 0) AS dishes, coalesce(a.guests_in, 0) AS guests_in,
           coalesce(d.guests_out, 0) AS guests_out
    FROM (SELECT year, iso_week, unit_id, business_date, open_hour AS hour, dishes, guests AS guests_in FROM covers) a
    FULL OUTER JOIN (SELECT year, iso_week, unit_id, business_date, close_hour AS hour, dishes, guests AS guests_out FROM covers) d
      ON a.year = d.year AND a.iso_week = d.iso_week AND a.unit_id = d.unit_id AND a.business_date = d.business_date
     AND a.hour IS NOT DISTINCT FROM d.hour AND a.dishes IS NOT DISTINCT FROM d.dishes
),
staff AS (
    SELECT o.*, p.profile,
           CAST(CASE WHEN ceil(o.guests_in * (CASE WHEN p.profile = 'cafe' THEN 0.74 ELSE 0.84 END) + o.guests_out) < 15 THEN 1
                ELSE ceil(ceil(o.guests_in * (CASE WHEN p.profile = 'cafe' THEN 0.74 ELSE 0.84 END) + o.guests_out) / 15) END AS BIGINT) AS waiters,
           CAST(CASE WHEN o.dishes >= 0 THEN round_even(pow(o.dishes / 4, 1 / 1.7), 0) END AS BIGINT) AS cooks
    FROM occupancy o JOIN unit_profile p USING (unit_id)
),
rows AS (
    SELECT r.* FROM staff r JOIN unit_service u ON u.unit_id = r.unit_id AND u.horizon = 'weekly'
    WHERE r.hour BETWEEN u.open_from AND u.open_to
),
agg AS (
    SELECT year, iso_week, unit_id, hour, {ceil_q('waiters')} AS waiters, {ceil_q('cooks')} AS cooks
    FROM rows GROUP BY ALL
),
spine AS (
    SELECT w.year, w.iso_week, u.unit_id, unnest(generate_series(u.open_from, u.open_to)) AS hour
    FROM unit_service u, weeks w WHERE u.horizon = 'weekly'
),
profile AS (
    SELECT sp.*, coalesce(a.waiters, 0) AS waiters, coalesce(a.cooks, 0) AS cooks
    FROM spine sp LEFT JOIN agg a USING (year, iso_week, unit_id, hour)
),
demand AS ({roles('profile p JOIN unit_profile USING (unit_id)', ['year', 'iso_week', 'unit_id'])}),
{pair_bound('weekly', ['year', 'iso_week', 'unit_id'])}
SELECT CAST(year AS INTEGER) AS year, CAST(iso_week AS INTEGER) AS iso_week, unit_id, role, headcount FROM headcount
"""

# ------------------------------------------------------------------ reports and trends

MONTHLY_REPORT_CTE = f"""
{MONTHLY_BASE},
demand AS ({roles('profile p JOIN unit_profile USING (unit_id)', ['unit_id', 'month'])}),
{pair_bound('monthly', ['unit_id', 'month'])},
ledger AS (SELECT DISTINCT * FROM monthly_sales),
report AS (
    SELECT h.unit_id, h.role, h.month, h.headcount, l.year, l.sales, l.floor_sales, u.name, u.format_detail
    FROM headcount h
    JOIN ledger l ON l.unit_id = h.unit_id AND l.month = h.month AND l.year = 2019 AND l.sales IS NOT NULL
    LEFT JOIN units u ON u.unit_id = h.unit_id
),
points AS (
    SELECT 'cooks' AS series, unit_id, month, CAST(sales AS DOUBLE) / 4.33 / 1000 AS x, headcount AS y
    FROM report WHERE role = 'cooks' AND contains(name, 'Norte')
    UNION ALL
    SELECT 'waiters' AS series, unit_id, month, CAST(floor_sales AS DOUBLE) / 1000 AS x, headcount AS y
    FROM report WHERE role = 'waiters'
),
usable AS (SELECT * FROM points WHERE x IS NOT NULL),
linear AS (
    SELECT series, count(*) AS n,
           CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN count(DISTINCT x) >= 2 AND var_pop(y) > 0 THEN power(corr(y, x), 2) END AS r2
    FROM usable GROUP BY series
),
centred AS (
    SELECT u.*, u.x - avg(u.x) OVER (PARTITION BY series) AS c,
           avg(u.y) OVER (PARTITION BY series) AS my, avg(u.x) OVER (PARTITION BY series) AS mx
    FROM usable u
),
moments AS (
    SELECT series, count(*) AS n, any_value(mx) AS mx, any_value(my) AS my, count(DISTINCT x) AS nx,
           sum(c * c) AS s2, sum(c * c * c) AS s3, sum(c * c * c * c) AS s4,
           sum(c * y) AS t1, sum(c * c * y) - sum(c * c) * any_value(my) AS t2
    FROM centred GROUP BY series
),
solved AS (
    SELECT series, n, mx, my, nx, s2,
           (t1 * (s4 - s2 * s2 / n) - t2 * s3) / (s2 * (s4 - s2 * s2 / n) - s3 * s3) AS bu,
           (s2 * t2 - s3 * t1) / (s2 * (s4 - s2 * s2 / n) - s3 * s3) AS cu
    FROM moments
),
quadratic AS (
    SELECT series, n,
           CASE WHEN nx >= 3 THEN (my - cu * s2 / n) - bu * mx + cu * mx * mx END AS a,
           CASE WHEN nx >= 3 THEN bu - 2 * cu * mx END AS b,
           CASE WHEN nx >= 3 THEN cu END AS c
    FROM solved
)"""

MONTHLY_REPORT_SQL = f"""
{MONTHLY_REPORT_CTE}
SELECT unit_id, role, month, headcount, year, sales, floor_sales, name, format_detail FROM report
"""

COOK_SALES_POINTS_SQL = f"""
{MONTHLY_REPORT_CTE}
SELECT unit_id, month, x, y FROM points WHERE series = 'cooks'
"""

WAITER_SALES_POINTS_SQL = f"""
{MONTHLY_REPORT_CTE}
SELECT unit_id, month, x, y FROM points WHERE series = 'waiters'
"""

TREND_LINEAR_SQL = f"""
{MONTHLY_REPORT_CTE}
SELECT series, n, slope, intercept, r2 FROM linear
"""

TREND_QUADRATIC_SQL = f"""
{MONTHLY_REPORT_CTE}
SELECT series, n, a, b, c FROM quadratic
"""

TREND_FITTED_VALUES_SQL = f"""
{MONTHLY_REPORT_CTE}
SELECT p.series, p.unit_id, p.month, p.x, p.y,
       l.intercept + l.slope * p.x AS fit_linear,
       q.a + q.b * p.x + q.c * p.x * p.x AS fit_quadratic
FROM usable p LEFT JOIN linear l USING (series) LEFT JOIN quadratic q USING (series)
"""
