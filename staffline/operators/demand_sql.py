"""Reference SQL (DuckDB dialect) for the check and demand operators.

Each constant computes, over tables registered as views named ``checks``,
``units``, ``shift_codes`` and ``monthly_sales``, what the operator of the same
name returns. The tests run both and compare. The common table expressions are
kept as fragments so every statement spells out the same rules once.
"""

# Current version of every check, and those of listed units.
CURRENT_CHECKS_CTE = """
current_checks AS (
    SELECT check_id, unit_id, business_date, opened_at, closed_at, table_id, tip, net_sales, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY check_id ORDER BY loaded_at DESC) AS version_rank
        FROM checks
    )
    WHERE version_rank = 1
),
listed_checks AS (
    SELECT * FROM current_checks WHERE unit_id IN (SELECT unit_id FROM units)
),
unit_profile AS (
    SELECT unit_id, CASE WHEN format = 'cafe' THEN 'cafe' ELSE 'standard' END AS profile FROM units
)"""

DINE_IN = "(table_id IS NOT NULL AND tip IS NOT NULL AND tip NOT IN (0, 7.75))"


def spend(hour: str) -> str:
    return f"(CASE WHEN {hour} < 12 THEN 85 WHEN {hour} >= 12 THEN 130 END)"


def demand_ctes(source: str = "listed_checks", growth: str = "1", horizon_rates=("0.74", "0.84")) -> str:
    """Stay buckets, covers, occupancy and need rows over ``source`` checks,
    with bucket sales scaled by ``growth``."""
    cafe_rate, standard_rate = horizon_rates
    return f"""
buckets AS (
    SELECT unit_id, business_date, hour(opened_at) AS open_hour, hour(closed_at) AS close_hour,
           sum(net_sales) * {growth} AS sales,
           sum(CASE WHEN {DINE_IN} THEN net_sales END) * {growth} AS floor_sales
    FROM {source}
    GROUP BY ALL
),
covers AS (
    SELECT *,
           CAST(ceil(sales / {spend('open_hour')}) AS BIGINT) AS dishes,
           CAST(ceil(floor_sales / {spend('open_hour')}) AS BIGINT) AS guests
    FROM buckets
),
occupancy AS (
    SELECT coalesce(a.unit_id, d.unit_id) AS unit_id,
           coalesce(a.business_date, d.business_date) AS business_date,
           coalesce(a.hour, d.hour) AS hour,
           CAST(coalesce(a.dishes, d.dishes, 0) AS BIGINT) AS dishes,
           CAST(coalesce(a.guests_in, 0) AS BIGINT) AS guests_in,
           CAST(coalesce(d.guests_out, 0) AS BIGINT) AS guests_out,
           coalesce(d.sales, 0) AS sales
    FROM (SELECT unit_id, business_date, open_hour AS hour, dishes, guests AS guests_in FROM covers) a
    FULL OUTER JOIN (SELECT unit_id, business_date, close_hour AS hour, dishes, guests AS guests_out, sales FROM covers) d
      ON a.unit_id = d.unit_id AND a.business_date = d.business_date
     AND a.hour IS NOT DISTINCT FROM d.hour AND a.dishes IS NOT DISTINCT FROM d.dishes
),
need AS (
    SELECT o.*, p.profile,
           CAST(ceil(o.guests_in * (CASE WHEN p.profile = 'cafe' THEN {cafe_rate} ELSE {standard_rate} END)
                     + o.guests_out) AS BIGINT) AS people
    FROM occupancy o JOIN unit_profile p USING (unit_id)
),
staff AS (
    SELECT *,
           CAST(CASE WHEN people < 15 THEN 1 ELSE ceil(people / 15) END AS BIGINT) AS waiters,
           CAST(CASE WHEN dishes >= 0 THEN round_even(pow(dishes / 4, 1 / 1.7), 0) END AS BIGINT) AS cooks
    FROM need
)"""


NEED_COLUMNS = "unit_id, business_date, hour, dishes, guests_in, guests_out, sales, people, waiters, cooks"

SALES_BY_STAY_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {demand_ctes()}
SELECT unit_id, business_date, open_hour, close_hour,
       CAST(sales AS DECIMAL(28,2)) AS sales, CAST(floor_sales AS DECIMAL(28,2)) AS floor_sales
FROM buckets
"""

STAY_COVERS_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {demand_ctes()}
SELECT unit_id, business_date, open_hour, close_hour,
       CAST(sales AS DECIMAL(28,2)) AS sales, CAST(floor_sales AS DECIMAL(28,2)) AS floor_sales,
       dishes, guests
FROM covers
"""

STAY_OCCUPANCY_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {demand_ctes()}
SELECT unit_id, business_date, hour, dishes, guests_in, guests_out, CAST(sales AS DECIMAL(28,2)) AS sales
FROM occupancy
"""

HOURLY_STAFF_NEED_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {demand_ctes()}
SELECT unit_id, business_date, hour, dishes, guests_in, guests_out, CAST(sales AS DECIMAL(28,2)) AS sales,
       people, waiters, cooks
FROM staff
"""


def week_source(year: int = 2020, week: int = 36) -> str:
    return f"""
week_checks AS (
    SELECT * FROM listed_checks WHERE weekofyear(business_date) = {week} AND year(business_date) = {year}
)"""


WEEKLY_STAFF_NEED_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {week_source()}, {demand_ctes('week_checks')}
SELECT unit_id, business_date, hour, dishes, guests_in, guests_out, CAST(sales AS DECIMAL(38,2)) AS sales,
       people, waiters, cooks
FROM staff
"""

WEEKLY_ARRIVALS_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {week_source()},
arrivals AS (
    SELECT unit_id, business_date, hour(opened_at) AS hour,
           sum(net_sales) AS s, sum(CASE WHEN {DINE_IN} THEN net_sales END) AS f
    FROM week_checks GROUP BY ALL
)
SELECT unit_id, business_date, hour,
       CAST(coalesce(ceil(s / {spend('hour')}), 0) AS BIGINT) AS dishes,
       CAST(coalesce(ceil(f / {spend('hour')}), 0) AS BIGINT) AS guests_in
FROM arrivals
"""

def departures_cte(source: str = "week_checks", growth: str = "1") -> str:
    """Leaving guests per unit, day and closing hour: dine-in sales summed per
    spend band and divided once over the common denominator 85 * 130."""
    return f"""
departures AS (
    SELECT unit_id, business_date, hour(closed_at) AS hour,
           CAST(ceil((coalesce(sum(CASE WHEN {DINE_IN} AND hour(opened_at) < 12 THEN net_sales END), 0) * 130
                    + coalesce(sum(CASE WHEN {DINE_IN} AND hour(opened_at) >= 12 THEN net_sales END), 0) * 85)
                    * {growth} / 11050) AS BIGINT) AS guests_out
    FROM {source} GROUP BY unit_id, business_date, hour(closed_at)
)"""


WEEKLY_DEPARTURES_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {week_source()}, {departures_cte()}
SELECT unit_id, business_date, hour, guests_out FROM departures
"""

WEEKLY_HOURLY_FLOW_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {week_source()},
arrivals AS (
    SELECT unit_id, business_date, hour(opened_at) AS hour,
           CAST(coalesce(ceil(sum(net_sales) / {spend('hour(opened_at)')}), 0) AS BIGINT) AS dishes,
           CAST(coalesce(ceil(sum(CASE WHEN {DINE_IN} THEN net_sales END) / {spend('hour(opened_at)')}), 0) AS BIGINT) AS guests_in
    FROM week_checks GROUP BY unit_id, business_date, hour(opened_at)
), {departures_cte()}
SELECT a.unit_id, a.business_date, a.hour, a.dishes, a.guests_in, d.guests_out
FROM arrivals a LEFT JOIN departures d
  ON a.unit_id = d.unit_id AND a.business_date = d.business_date AND a.hour IS NOT DISTINCT FROM d.hour
"""

UNIT_FLOOR_GUESTS_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
totals AS (
    SELECT unit_id, sum(net_sales) AS unit_floor_sales FROM listed_checks WHERE {DINE_IN} GROUP BY unit_id
)
SELECT c.check_id, c.unit_id, CAST(t.unit_floor_sales AS DECIMAL(28,2)) AS unit_floor_sales,
       CAST(t.unit_floor_sales AS DOUBLE) / {spend('hour(c.opened_at)')} AS floor_guests
FROM listed_checks c LEFT JOIN totals t USING (unit_id)
"""

# ------------------------------------------------------------ check tables

CHECK_COLUMNS = "check_id, unit_id, business_date, opened_at, closed_at, table_id, tip, net_sales, loaded_at"

LISTED_UNIT_CHECKS_SQL = f"""
WITH {CURRENT_CHECKS_CTE}
SELECT {CHECK_COLUMNS} FROM listed_checks
"""

CHECK_CALENDAR_SQL = f"""
WITH {CURRENT_CHECKS_CTE}
SELECT check_id, unit_id, business_date, hour(opened_at) AS open_hour, hour(closed_at) AS close_hour,
       month(business_date) AS month, year(business_date) AS year,
       weekofyear(business_date) AS iso_week, dayname(business_date) AS weekday
FROM listed_checks
"""

CHECK_CHANNEL_SQL = f"""
WITH {CURRENT_CHECKS_CTE}
SELECT check_id, unit_id, CASE WHEN {DINE_IN} THEN 'dine_in' ELSE 'takeaway' END AS channel
FROM listed_checks
"""

WEEK_CHECKS_SQL = f"""
WITH {CURRENT_CHECKS_CTE}, {week_source()}
SELECT {CHECK_COLUMNS} FROM week_checks
"""

CHECK_QUALITY_REPORT_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
flags AS (
    SELECT unit_id, 'no_open_time' AS reason FROM current_checks WHERE opened_at IS NULL
    UNION ALL SELECT unit_id, 'no_close_time' FROM current_checks WHERE closed_at IS NULL
    UNION ALL SELECT unit_id, 'closed_before_open' FROM current_checks WHERE closed_at < opened_at
    UNION ALL SELECT unit_id, 'no_sales' FROM current_checks WHERE net_sales IS NULL
    UNION ALL SELECT unit_id, 'refund' FROM current_checks WHERE net_sales < 0
    UNION ALL SELECT unit_id, 'no_table_tip' FROM current_checks WHERE table_id IS NOT NULL AND tip IS NULL
    UNION ALL SELECT unit_id, 'unknown_unit' FROM current_checks WHERE unit_id NOT IN (SELECT unit_id FROM units)
)
SELECT unit_id, reason, count(*) AS checks FROM flags GROUP BY ALL
"""

DUPLICATE_CHECKS_SQL = """
SELECT check_id, count(*) AS rows, count(DISTINCT loaded_at) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       list(net_sales ORDER BY loaded_at)[1] AS first_net_sales,
       list(net_sales ORDER BY loaded_at DESC)[1] AS last_net_sales
FROM checks GROUP BY check_id HAVING count(*) > 1
"""

LATE_CHECKS_SQL = f"""
WITH {CURRENT_CHECKS_CTE}
SELECT unit_id, CAST(year(business_date) AS INTEGER) AS year, CAST(month(business_date) AS INTEGER) AS month,
       count(*) AS checks,
       count(*) FILTER (WHERE loaded_at >= CAST(business_date + INTERVAL 3 DAY AS TIMESTAMP)) AS late_checks,
       CAST(max(CAST(loaded_at AS DATE) - business_date) AS INTEGER) AS max_delay_days
FROM current_checks GROUP BY ALL
"""

UNIT_DAY_TOTALS_SQL = f"""
WITH {CURRENT_CHECKS_CTE}
SELECT unit_id, business_date, count(*) AS checks, count(*) FILTER (WHERE {DINE_IN}) AS dine_in_checks,
       CAST(sum(net_sales) AS DECIMAL(28,2)) AS sales,
       CAST(sum(CASE WHEN {DINE_IN} THEN net_sales END) AS DECIMAL(28,2)) AS floor_sales,
       count(*) FILTER (WHERE {DINE_IN}) / count(*) AS dine_in_share
FROM listed_checks GROUP BY ALL
"""

MONTHLY_SALES_RECONCILIATION_SQL = f"""
WITH {CURRENT_CHECKS_CTE},
ledger AS (
    SELECT DISTINCT * FROM monthly_sales WHERE unit_id IN (SELECT unit_id FROM units)
),
from_checks AS (
    SELECT unit_id, CAST(year(business_date) AS INTEGER) AS year, CAST(month(business_date) AS INTEGER) AS month,
           sum(net_sales) AS check_sales, sum(CASE WHEN {DINE_IN} THEN net_sales END) AS check_floor_sales
    FROM listed_checks GROUP BY ALL
)
SELECT coalesce(l.unit_id, c.unit_id) AS unit_id, coalesce(l.year, c.year) AS year,
       coalesce(l.month, c.month) AS month,
       l.sales AS ledger_sales, l.floor_sales AS ledger_floor_sales,
       CAST(c.check_sales AS DECIMAL(38,2)) AS check_sales,
       CAST(c.check_floor_sales AS DECIMAL(38,2)) AS check_floor_sales,
       CAST(l.sales - c.check_sales AS DECIMAL(38,2)) AS sales_gap
FROM ledger l FULL OUTER JOIN from_checks c
  ON l.unit_id = c.unit_id AND l.year = c.year AND l.month = c.month
"""

LOAD_UNITS_SQL = """
SELECT unit_id, format, CASE WHEN format = 'cafe' THEN 'cafe' ELSE 'standard' END AS profile, name, format_detail
FROM units
"""

LOAD_SHIFT_CODES_SQL = """
SELECT DISTINCT shift_id, strftime(start_time, '%I:%M %p') AS start_label, strftime(end_time, '%I:%M %p') AS end_label
FROM shift_codes
"""

LOAD_MONTHLY_SALES_SQL = """
SELECT DISTINCT unit_id, year, month, sales, floor_sales FROM monthly_sales
"""

CURRENT_CHECKS_SQL = f"""
WITH {CURRENT_CHECKS_CTE}
SELECT {CHECK_COLUMNS} FROM current_checks
"""
