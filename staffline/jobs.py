"""Runnable staffing jobs.

Each function takes a Spark session and the folder holding the input tables
(``checks``, ``units``, ``shift_codes``, ``monthly_sales`` as Parquet) and
returns the job's result as a lazy DataFrame. Parameters have the planner's
defaults and can be passed as keywords. In place of the folder, jobs take ``Inputs``
with ready DataFrames or other planning constants. Jobs that write tables or keep stream
progress do so under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.calendar import weekday_name
from staffline.functions.money import decimal_lit
from staffline.functions.staff import channel
from staffline.operators import checks as ck
from staffline.operators import demand as dm
from staffline.operators import presence, rosters
from staffline.operators import profiles as pf
from staffline.operators import shifts as sh
from staffline.operators import trends as tr
from staffline.operators.landings import file_audit
from staffline.params import COOKS, DEFAULT, MONTHLY, WAITERS, WEEKLY, PlanParams
from staffline.plans import coming, issued, review
from staffline.plans import monthly as mp
from staffline.plans import reports as rp
from staffline.plans import weekly as wp
from staffline.plans.common import cover, min_headcount
from staffline.plans.formats import OWN_FORMATS, FormatRules, headcount_by_format
from staffline.session import run_dir
from staffline.sources import loads, runs, schemas, sinks
from staffline.sources import tables as tb

NEED_COLUMNS = [
    "unit_id", "business_date", "hour", "dishes", "guests_in", "guests_out", "sales",
    "people", "waiters", "cooks",
]
PROFILE_MEASURES = ["sales", "waiters", "cooks", "baseline_waiters"]


class Inputs:
    """The input tables of a job, read lazily, and the constants it plans with.

    Tables come from ``data_dir``, except those given as DataFrames in ``tables``
    (named as in ``sources.schemas``), such as tables read from a database. Every job takes such inputs in place of a data folder.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, params: PlanParams = DEFAULT,
                 tables: dict[str, DataFrame] | None = None):
        self.spark, self.data_dir, self.params, self.tables = spark, data_dir, params, tables or {}

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            schemas.require(self.tables[name].schema, schemas.BY_NAME[name])
            return self.tables[name]
        if self.data_dir is None:
            raise ValueError(f"neither a table {name} nor a data folder was given")
        return tb.read_table(self.spark, self.data_dir, name)

    def as_of(self, time: dt.datetime) -> Inputs:
        """The same inputs with only the checks that landed before ``time``."""
        landed = self.checks.where(F.col("loaded_at") < F.lit(time).cast("timestamp_ntz"))
        return Inputs(self.spark, self.data_dir, self.params, {**self.tables, "checks": landed})

    def planned(self, year: int | None, week: int | None) -> tuple[int, int]:
        """The year and ISO week to plan, those of the constants where not given."""
        return (self.params.plan_year if year is None else year,
                self.params.plan_week if week is None else week)

    @property
    def checks(self) -> DataFrame:
        return self.table("checks")

    @property
    def current(self) -> DataFrame:
        return ck.current_versions(self.checks)

    @property
    def facts(self) -> DataFrame:
        """Stay facts of every current check, chosen by a narrow hash
        aggregation; the input of the demand chain."""
        return ck.current_facts(self.checks, self.params)

    def facts_week(self, year: int, week: int) -> DataFrame:
        """Stay facts of the current checks of one ISO week of one year."""
        return ck.current_facts_in_week(self.checks, year, week, self.params)

    def current_week(self, year: int, week: int) -> DataFrame:
        """Current checks of one ISO week of one calendar year, with only the
        versions of that week's checks shuffled to choose them."""
        return ck.current_in_week(self.checks, year, week)

    @property
    def units(self) -> DataFrame:
        return tb.units_dimension(self.table("units"))

    @property
    def current_listed(self) -> DataFrame:
        return ck.listed(self.current, self.units)

    @property
    def labels(self) -> DataFrame:
        return tb.shift_labels(self.table("shift_codes"))

    @property
    def ledger(self) -> DataFrame:
        return tb.monthly_ledger(self.table("monthly_sales"))


def _inputs(spark: SparkSession, data: str | Inputs) -> Inputs:
    return data if isinstance(data, Inputs) else Inputs(spark, data)


def _staged(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """``df`` written once under the work folder and read back: a job that
    reads an intermediate twice (a list of periods and the rows themselves)
    computes it once, and its lineage is cut."""
    path = f"{run_dir(spark, name)}/staged"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- inputs

def _written_table(spark: SparkSession, name: str, df: DataFrame, destination: str | None) -> DataFrame:
    """``df`` written to ``destination``, which must not exist yet, or to a new folder
    of the work folder, and read back."""
    path = destination or run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def load_units(spark: SparkSession, data_dir: str | Inputs, destination: str | None = None) -> DataFrame:
    """The planning list with each unit's planning profile, written as a table."""
    return _written_table(spark, "units", _inputs(spark, data_dir).units, destination)


def load_shift_codes(spark: SparkSession, data_dir: str | Inputs, destination: str | None = None) -> DataFrame:
    """Shift codes with 12-hour start and end labels, written as a table."""
    return _written_table(spark, "shift_codes", _inputs(spark, data_dir).labels, destination)


def load_monthly_sales(spark: SparkSession, data_dir: str | Inputs, destination: str | None = None) -> DataFrame:
    """The monthly sales ledger, one row per unit and month, written as a table."""
    return _written_table(spark, "monthly_sales", _inputs(spark, data_dir).ledger, destination)


def listed_unit_checks(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Current checks of restaurants on the planning list."""
    return _inputs(spark, data_dir).current_listed.select(*ck.CHECK_COLUMNS)


def check_calendar(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Clock hours and calendar of every current listed check."""
    return ck.with_calendar(_inputs(spark, data_dir).current_listed).select(
        "check_id", "unit_id", "business_date", "open_hour", "close_hour",
        "month", "year", "iso_week", "weekday",
    )


def check_channel(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Dine-in or takeaway for every current listed check."""
    inp = _inputs(spark, data_dir)
    return inp.current_listed.select("check_id", "unit_id", channel(inp.params).alias("channel"))


def week_checks(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                week: int | None = None) -> DataFrame:
    """Current listed checks of one ISO week of one calendar year."""
    return _week(_inputs(spark, data_dir), year, week).select(*ck.CHECK_COLUMNS)


# ---------------------------------------------------------------- check quality

def check_quality_report(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Current checks per restaurant and defect reason."""
    inp = _inputs(spark, data_dir)
    return ck.quality_report(inp.current, inp.units)


def duplicate_checks(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Checks that landed more than once."""
    return ck.duplicate_checks(_inputs(spark, data_dir).checks)


def late_checks(spark: SparkSession, data_dir: str | Inputs, days: int = 3) -> DataFrame:
    """Late-landing current checks per restaurant and month."""
    return ck.late_checks(_inputs(spark, data_dir).facts, days)


def unit_day_totals(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Daily trading summary per listed restaurant."""
    inp = _inputs(spark, data_dir)
    return ck.day_totals(ck.listed(inp.facts, inp.units))


def monthly_sales_reconciliation(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """The monthly ledger against the monthly sums of the checks."""
    inp = _inputs(spark, data_dir)
    return ck.sales_reconciliation(inp.ledger, ck.day_totals(ck.listed(inp.facts, inp.units)), inp.units)


def landing_file_audit(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """New, restated and repeated checks of every landed file, and tills that kept quiet."""
    inp = _inputs(spark, data_dir)
    return file_audit(inp.table("check_files"), inp.table("check_file_rows"), inp.units)


# ---------------------------------------------------------------- demand chain

def _buckets(inp: Inputs) -> DataFrame:
    return dm.sales_by_stay(inp.facts).join(inp.units.select("unit_id", "profile"), "unit_id")


def sales_by_stay(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """All and dine-in sales per listed unit, day, opening and closing hour."""
    return _buckets(_inputs(spark, data_dir)).select(*dm.BUCKET, "sales", "floor_sales")


def stay_covers(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Dishes and seated guests of every stay bucket."""
    inp = _inputs(spark, data_dir)
    return dm.stay_covers(_buckets(inp), params=inp.params).select(
        *dm.BUCKET, "sales", "floor_sales", "dishes", "guests"
    )


def stay_occupancy(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Occupancy rows from arrivals matched with departures."""
    inp = _inputs(spark, data_dir)
    covers = dm.stay_covers(_buckets(inp), params=inp.params)
    return dm.stay_occupancy(covers, ("profile",)).select(*NEED_COLUMNS[:7])


def _monthly_need(inp: Inputs) -> DataFrame:
    return mp.monthly_need(inp.facts, inp.units, inp.params)


def hourly_staff_need(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """People, waiters and cooks of every occupancy row."""
    return _monthly_need(_inputs(spark, data_dir)).select(*NEED_COLUMNS)


def unit_profiles(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Service hours and stay rate per listed unit and horizon."""
    inp = _inputs(spark, data_dir)
    return pf.unit_profiles(inp.units, inp.params)


def unit_shift_coverage(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Which shift covers which service hour per unit and horizon."""
    inp = _inputs(spark, data_dir)
    return sh.unit_shift_coverage(inp.units, inp.params)


def baseline_waiters_monthly(spark: SparkSession, data_dir: str | Inputs,
                             year: int | None = None) -> DataFrame:
    """Rounded-up mean waiter need per unit and hour in the baseline year."""
    inp = _inputs(spark, data_dir)
    year = inp.params.monthly_baseline_year if year is None else year
    return pf.baseline_waiters(_monthly_need(inp), MONTHLY, year, inp.params.monthly_baseline_to, params=inp.params)


def monthly_profile(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Hourly 95th-percentile staffing profile per unit and calendar month."""
    inp = _inputs(spark, data_dir)
    return mp.monthly_profile(_monthly_need(inp), inp.units, params=inp.params).select(
        "unit_id", "month", "hour", *PROFILE_MEASURES
    )


def approx_monthly_profile(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Monthly profile with approximate percentiles of waiters and cooks."""
    inp = _inputs(spark, data_dir)
    return mp.monthly_profile(_monthly_need(inp), inp.units, approx=True, params=inp.params).select(
        "unit_id", "month", "hour", *PROFILE_MEASURES
    )


def _monthly_profile_plain(inp: Inputs, approx: bool = False) -> DataFrame:
    return mp.monthly_profile(_monthly_need(inp), inp.units, approx=approx, baseline=False, params=inp.params)


def demand_by_role(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Monthly profile as one demand value per unit, month, hour and role."""
    prof = _monthly_profile_plain(_inputs(spark, data_dir))
    return pf.demand_by_role(prof, by=("month",))


def demand_series_monthly(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Monthly demand per unit, month and role as an hour-ordered series."""
    inp = _inputs(spark, data_dir)
    return pf.demand_series(_monthly_profile_plain(inp), MONTHLY, by=("month",), params=inp.params).select(
        "unit_id", "month", "role", "first_hour", "demand"
    )


def _monthly_covered(inp: Inputs, approx: bool = False) -> DataFrame:
    return cover(_monthly_profile_plain(inp, approx), MONTHLY, by=("month",), params=inp.params)


def min_headcount_monthly(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Fewest waiters and cooks per unit and month covering every hour."""
    return min_headcount(_monthly_covered(_inputs(spark, data_dir)), by=("month",))


def approx_min_headcount_monthly(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Monthly minimum headcount from the approximate profile."""
    return min_headcount(_monthly_covered(_inputs(spark, data_dir), approx=True), by=("month",))


def _monthly_plan(inp: Inputs) -> mp.MonthlyPlan:
    return mp.plan_monthly(inp.facts, inp.units, inp.labels, inp.params)


def plan_monthly(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """The monthly shift plan; the plan and both summaries are written as
    tables and the written plan is returned."""
    inp = _inputs(spark, data_dir)
    paths = mp.write_monthly_plan(spark, inp.facts, inp.units, inp.labels,
                                  run_dir(spark, "plan_monthly"), inp.params)
    return spark.read.parquet(paths["plan"])


def role_summary_monthly(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """People per planning profile, role and month."""
    return _monthly_plan(_inputs(spark, data_dir)).role_summary


def unit_shift_summary_monthly(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """People per unit, role, shift labels and month."""
    return _monthly_plan(_inputs(spark, data_dir)).unit_summary


def percentile_sensitivity(spark: SparkSession, data_dir: str | Inputs,
                           quantiles=(0.5, 0.75, 0.9, 0.95, 0.99)) -> DataFrame:
    """Monthly minimum headcount for several service percentiles, all taken
    in the same aggregation."""
    inp = _inputs(spark, data_dir)
    qs = [float(q) for q in quantiles]
    prof = pf.hourly_profile(_monthly_need(inp), pf.month_frame(inp.units), MONTHLY,
                             by=("month",), q=qs, params=inp.params)
    per_q = prof.select(
        "unit_id", "profile", "month", "hour",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                              F.col("waiters").alias(WAITERS), F.col("cooks").alias(COOKS))),
    )
    covered = cover(per_q, MONTHLY, by=("month",), keys=("q",), params=inp.params)
    return min_headcount(covered, by=("month",), keys=("q",))


def monthly_plan_by_year(spark: SparkSession, data_dir: str | Inputs, year: int | None = None) -> DataFrame:
    """Monthly minimum headcount per calendar year instead of pooled; of all years
    or of one."""
    inp = _inputs(spark, data_dir)
    need = _monthly_need(inp)
    if year is not None:
        need = need.where(F.year("business_date") == year)
    need = _staged(spark, "monthly_plan_by_year", need)
    # Every current listed check lies in a stay bucket and so in a need row:
    # the years of the need rows are the years of the current listed checks.
    years = need.select(F.year("business_date").alias("year"))
    prof = mp.monthly_profile_by_year(need, inp.units, years, inp.params)
    covered = cover(prof, MONTHLY, by=("year", "month"), params=inp.params)
    return covered.select("year", "unit_id", "month", "role", "headcount")


def shift_plan_slack(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Idle people per unit, month, role and hour of the monthly plan."""
    inp = _inputs(spark, data_dir)
    return sh.hourly_slack(_monthly_covered(inp), MONTHLY, ("unit_id", "month", "role"), inp.params).select(
        "unit_id", "month", "role", "hour", "demand", "staffed", "slack"
    )


def occupancy_heatmap(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Mean people present, waiters and cooks per listed unit, weekday and
    hour over all occupancy rows: the typical week planners hold a profile
    against. ``rows`` counts the occupancy rows behind each mean; cooks are
    averaged over rows where they are known."""
    need = _monthly_need(_inputs(spark, data_dir))
    return (
        need.groupBy("unit_id", weekday_name("business_date").alias("weekday"), "hour")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("people").alias("mean_people"),
            F.avg("waiters").alias("mean_waiters"),
            F.avg("cooks").alias("mean_cooks"),
        )
    )


def plan_stability(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Change of the monthly minimum headcount from the previous month per
    listed unit and role: months 2-12 against 1-11, so plans that swing stand
    out. The window holds the 12 months of one unit and role."""
    heads = min_headcount(_monthly_covered(_inputs(spark, data_dir)), by=("month",))
    previous = F.lag("headcount").over(Window.partitionBy("unit_id", "role").orderBy("month"))
    return (
        heads.withColumn("previous", previous)
        .where(F.col("previous").isNotNull())
        .select("unit_id", "role", "month", "headcount", "previous",
                (F.col("headcount") - F.col("previous")).alias("change"))
    )


def paid_hours_plan(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """People and paid hours per listed unit, month, role and shift length, beside
    the roster of as many people that pays the fewest hours."""
    inp = _inputs(spark, data_dir)
    series = pf.demand_series(_monthly_profile_plain(inp), MONTHLY, by=("month",), params=inp.params)
    return sh.paid_hours(series, MONTHLY, ("unit_id", "month", "role"), inp.params)


def part_time_savings(spark: SparkSession, data_dir: str | Inputs, part_time: int = 4) -> DataFrame:
    """Paid hours that each listed unit could save per month and role with part-time
    shifts of ``part_time`` hours beside the usual ones."""
    inp = _inputs(spark, data_dir)
    series = pf.demand_series(_monthly_profile_plain(inp), MONTHLY, by=("month",), params=inp.params)
    return rosters.part_time_savings(series, MONTHLY, ("unit_id", "month", "role"), part_time, inp.params)


def plan_own_formats(spark: SparkSession, data_dir: str | Inputs,
                     formats: tuple[FormatRules, ...] = OWN_FORMATS) -> DataFrame:
    """Monthly minimum headcount where the given restaurant formats have their own
    hours, stay rate, guests per waiter and spend per head."""
    inp = _inputs(spark, data_dir)
    # Every format reads the buckets, so they are summed from the checks once.
    buckets = _staged(spark, "plan_own_formats", dm.sales_by_stay(inp.facts))
    return headcount_by_format(buckets, inp.units, formats, inp.params)


def profile_backtest(spark: SparkSession, data_dir: str | Inputs, year: int = 2019) -> DataFrame:
    """How often, and by how many people, the hourly profile of ``year`` would have
    left each restaurant short in the next year."""
    inp = _inputs(spark, data_dir)
    both = inp.facts.where(F.year("business_date").isin(year, year + 1))
    need = _staged(spark, "profile_backtest", mp.monthly_need(both, inp.units, inp.params))
    return review.profile_backtest(need, inp.units, year, inp.params)


def measured_occupancy(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """How many dine-in checks were really open at once per listed unit, month and hour,
    beside the waiters planned for that hour."""
    inp = _inputs(spark, data_dir)
    return presence.measured_occupancy(inp.current_listed, inp.units, _monthly_profile_plain(inp), inp.params)


def new_unit_headcount(spark: SparkSession, data_dir: str | Inputs, year: int | None = None) -> DataFrame:
    """Estimated monthly headcount of listed restaurants without any checks, from
    their ledger sales and the trend of the others."""
    inp = _inputs(spark, data_dir)
    report = _staged(spark, "new_unit_headcount", _monthly_report(inp, year))
    return review.new_unit_headcount(report, inp.facts.select("unit_id").distinct(), inp.params)


# ---------------------------------------------------------------- weekly

def plan_coming_week(spark: SparkSession, data_dir: str | Inputs, monday: dt.date = dt.date(2020, 9, 7),
                     destination: str | None = None) -> DataFrame:
    """Headcount for a week that has not traded yet, from the same week a year
    earlier and each restaurant's recent growth.

    The people per shift are added to the table ``destination`` (default: a new one
    in the work folder), where the latest plan of a week replaces earlier ones.
    """
    inp = _inputs(spark, data_dir)
    path = destination or run_dir(spark, "plan_coming_week")
    shifts = coming.coming_week_shifts(inp.checks, inp.units, inp.labels, monday, inp.params)
    runs.add_run(shifts, path)
    plan = runs.latest(spark, path, shifts.schema, ["monday"]).where(F.col("monday") == F.lit(monday))
    return plan.groupBy("unit_id", "day", "role", "growth").agg(F.sum("headcount").alias("headcount"))


def issued_weekly_plans(spark: SparkSession, data_dir: str | Inputs, store: str | None = None,
                        reissue: tuple[tuple[int, int], ...] = ()) -> DataFrame:
    """Every weekly plan as issued, beside what today's checks would give.

    Issued plans are kept in the table ``store`` (default: a new one in the work
    folder). Only weeks that it lacks, and the (year, week) pairs in ``reissue``, are
    added; all others stay as they were issued. A week whose issue time lies after the
    last landed check is not over yet: its plan so far is returned but not kept.
    """
    inp = _inputs(spark, data_dir)
    path = store or run_dir(spark, "issued_weekly_plans/store")
    found = _staged(spark, "issued_weekly_plans", issued.issued_and_current(inp.checks, inp.units, inp.params))
    landed = inp.checks.agg(F.max("loaded_at")).scalar()
    over = issued.issue_time(F.col("year"), F.col("iso_week")) <= landed
    plans = found.where(over).drop("current_headcount")
    kept = runs.latest(spark, path, plans.schema, issued.WEEK_KEYS).select(*issued.WEEK_KEYS).distinct()
    for year, week in reissue:
        kept = kept.where((F.col("year") != year) | (F.col("iso_week") != week))
    runs.add_run(plans.join(kept, issued.WEEK_KEYS, "left_anti"), path)
    key = [*issued.WEEK_KEYS, "unit_id", "role"]
    stored = runs.latest(spark, path, plans.schema, issued.WEEK_KEYS).withColumnRenamed("issued_headcount", "_stored")
    # A restaurant listed after a week was issued is not in that week's plan.
    return found.join(stored, key, "left").select(
        *key, F.coalesce("_stored", "issued_headcount").alias("issued_headcount"), "current_headcount"
    )


def _growth(inp: Inputs, growth) -> F.Column:
    return decimal_lit(inp.params.growth if growth is None else growth)


def _week(inp: Inputs, year: int, week: int) -> DataFrame:
    return ck.listed(inp.current_week(*inp.planned(year, week)), inp.units)


def weekly_arrivals(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                    week: int | None = None, growth=None) -> DataFrame:
    """Dishes and arriving guests per unit, day and opening hour of the week."""
    inp = _inputs(spark, data_dir)
    return dm.weekly_arrivals(_week(inp, year, week), _growth(inp, growth), inp.params)


def weekly_departures(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                      week: int | None = None, growth=None) -> DataFrame:
    """Seated guests leaving per unit, day and closing hour of the week."""
    inp = _inputs(spark, data_dir)
    return dm.weekly_departures(_week(inp, year, week), _growth(inp, growth), inp.params)


def weekly_hourly_flow(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                       week: int | None = None, growth=None) -> DataFrame:
    """Arrivals with the same hour's departures beside them."""
    inp = _inputs(spark, data_dir)
    return dm.hourly_flow(_week(inp, year, week), _growth(inp, growth), inp.params)


def unit_floor_guests(spark: SparkSession, data_dir: str | Inputs, growth=None) -> DataFrame:
    """Each check with its restaurant's all-time dine-in sales over its spend.

    The facts are written once and read for the totals and for the checks. The
    totals are written too, so that Spark knows their size when it joins them.
    """
    inp = _inputs(spark, data_dir)
    facts = _staged(spark, "unit_floor_guests", ck.listed(inp.facts, inp.units))
    totals = _staged(spark, "unit_floor_guests", dm.unit_floor_sales(facts))
    return dm.unit_floor_guests(facts, totals, _growth(inp, growth), inp.params)


def _weekly_need(inp: Inputs, year: int, week: int, growth) -> DataFrame:
    year, week = inp.planned(year, week)
    return wp.weekly_need(inp.facts_week(year, week), inp.units, year, week, growth, inp.params)


def weekly_staff_need(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                      week: int | None = None, growth=None) -> DataFrame:
    """Occupancy rows with people, waiters and cooks for one week."""
    return _weekly_need(_inputs(spark, data_dir), year, week, growth).select(*NEED_COLUMNS)


def baseline_waiters_weekly(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                            week: int | None = None, growth=None) -> DataFrame:
    """Rounded-up mean waiter need per unit and hour over the planned week."""
    inp = _inputs(spark, data_dir)
    return wp.weekly_baseline(_weekly_need(inp, year, week, growth), params=inp.params)


def weekly_profile(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                   week: int | None = None, growth=None) -> DataFrame:
    """Hourly 95th-percentile profile of each unit over the planned week."""
    inp = _inputs(spark, data_dir)
    return wp.weekly_profile(_weekly_need(inp, year, week, growth), inp.units, params=inp.params).select(
        "unit_id", "hour", *PROFILE_MEASURES
    )


def approx_weekly_profile(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                          week: int | None = None, growth=None) -> DataFrame:
    """Weekly profile with approximate percentiles."""
    inp = _inputs(spark, data_dir)
    return wp.weekly_profile(
        _weekly_need(inp, year, week, growth), inp.units, approx=True, params=inp.params
    ).select(
        "unit_id", "hour", *PROFILE_MEASURES
    )


def active_weekdays(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                    week: int | None = None, growth=None) -> DataFrame:
    """Weekdays on which each unit traded in the planned week."""
    inp = _inputs(spark, data_dir)
    return pf.active_days(_weekly_need(inp, year, week, growth), WEEKLY, params=inp.params).select("unit_id", "weekday")


def weekday_profile(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                    week: int | None = None, growth=None) -> DataFrame:
    """Hourly profile per unit and traded weekday of the planned week."""
    inp = _inputs(spark, data_dir)
    return wp.weekday_profile(_weekly_need(inp, year, week, growth), inp.units, inp.params).select(
        "unit_id", "weekday", "hour", *PROFILE_MEASURES
    )


def _weekly_covered(inp: Inputs, year: int, week: int, growth) -> DataFrame:
    year, week = inp.planned(year, week)
    return wp.covered_week(inp.facts_week(year, week), inp.units, year, week, growth, inp.params)


def demand_series_weekly(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                         week: int | None = None, growth=None) -> DataFrame:
    """Weekly and weekday demand per unit and role as hour-ordered series."""
    inp = _inputs(spark, data_dir)
    return wp.weekly_series(_weekly_need(inp, year, week, growth), inp.units, inp.params).select("unit_id", "day", "role", "first_hour", "demand")


def min_headcount_weekly(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                         week: int | None = None, growth=None) -> DataFrame:
    """Fewest people per unit and role for the week and each traded weekday."""
    covered = _weekly_covered(_inputs(spark, data_dir), year, week, growth)
    return covered.select("unit_id", "day", "role", "headcount")


def weekly_plan_slack(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                      week: int | None = None, growth=None) -> DataFrame:
    """Idle people per unit, day, role and weekly service hour: people on the
    covering shifts of the plan minus the hour's demand. ``day`` is 'week'
    for the whole-week plan or the weekday name of a traded weekday's plan;
    the hours where a fixed roster over-staffs show where a split or a shorter
    shift would pay."""
    inp = _inputs(spark, data_dir)
    covered = _weekly_covered(inp, year, week, growth)
    return sh.hourly_slack(covered, WEEKLY, ("unit_id", "day", "role"), inp.params).select(
        "unit_id", "day", "role", "hour", "demand", "staffed", "slack"
    )


def _weekly_plan(inp: Inputs, year=None, week=None, growth=None) -> wp.WeeklyPlan:
    year, week = inp.planned(year, week)
    return wp.plan_weekly(inp.facts_week(year, week), inp.units, inp.labels, year, week, growth, inp.params)


def plan_weekly(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                week: int | None = None, growth=None) -> DataFrame:
    """The weekly shift plan; plan, weekday plan and summaries are written as
    tables and the written weekly plan is returned."""
    inp = _inputs(spark, data_dir)
    year, week = inp.planned(year, week)
    paths = wp.write_weekly_plan(spark, inp.facts_week(year, week), inp.units, inp.labels,
                                 run_dir(spark, "plan_weekly"), year, week, growth, inp.params)
    return spark.read.parquet(paths["plan"])


def plan_weekday(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                 week: int | None = None, growth=None) -> DataFrame:
    """People per unit, traded weekday, role and shift."""
    return _weekly_plan(_inputs(spark, data_dir), year, week, growth).weekday_plan


def role_summary_weekly(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                        week: int | None = None, growth=None) -> DataFrame:
    """People per planning profile and role for the planned week."""
    return _weekly_plan(_inputs(spark, data_dir), year, week, growth).role_summary


def unit_shift_summary_weekly(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                              week: int | None = None, growth=None) -> DataFrame:
    """People per unit, role and shift labels for the planned week."""
    return _weekly_plan(_inputs(spark, data_dir), year, week, growth).unit_summary


def weekday_shift_summary(spark: SparkSession, data_dir: str | Inputs, year: int | None = None,
                          week: int | None = None, growth=None) -> DataFrame:
    """People per unit, role, weekday and shift labels."""
    return _weekly_plan(_inputs(spark, data_dir), year, week, growth).weekday_summary.select(
        "unit_id", "role", "weekday", "start_label", "end_label", "headcount"
    )


def weekly_plans_all_weeks(spark: SparkSession, data_dir: str | Inputs, growth=None) -> DataFrame:
    """Weekly minimum headcount of every traded week in one job."""
    inp = _inputs(spark, data_dir)
    need = _staged(spark, "weekly_plans_all_weeks", wp.all_weeks_need(inp.facts, inp.units, growth, inp.params))
    return wp.all_weeks_headcount(need, inp.units, inp.params).select(
        "year", "iso_week", "unit_id", "role", "headcount"
    )


def crew_size(spark: SparkSession, data_dir: str | Inputs, work_days: int = 6) -> DataFrame:
    """Fewest people on the payroll of each unit, week and role when nobody works more
    than ``work_days`` days a week."""
    inp = _inputs(spark, data_dir)
    need = _staged(spark, "crew_size", wp.all_weeks_need(inp.facts, inp.units, params=inp.params))
    return wp.crew_size(need, inp.units, work_days, inp.params)


def growth_scenarios(spark: SparkSession, data_dir: str | Inputs,
                     growths=("0.8", "0.9", "1", "1.1", "1.2", "1.5")) -> DataFrame:
    """Weekly minimum headcount under several sales growth factors."""
    inp = _inputs(spark, data_dir)
    week = inp.facts_week(inp.params.plan_year, inp.params.plan_week)
    return wp.growth_headcount(week, inp.units, growths, params=inp.params).select(
        "growth", "unit_id", "role", "headcount"
    )


# ---------------------------------------------------------------- reports

def _weekly_report(inp: Inputs) -> DataFrame:
    return rp.shift_report(_weekly_plan(inp).unit_summary, inp.units)


def _weekday_report(inp: Inputs) -> DataFrame:
    return rp.shift_report(_weekly_plan(inp).weekday_summary, inp.units, by=("weekday",))


def _monthly_report(inp: Inputs, year: int | None = None) -> DataFrame:
    headcount = min_headcount(_monthly_covered(inp), by=("month",))
    return rp.monthly_report(headcount, inp.ledger, inp.units, year, inp.params)


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    path = f"{run_dir(spark, name)}/{name}"
    sinks.write_report(df, path)
    return sinks.read_report(spark, path, df.schema)


def weekly_report(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Weekly report per unit and shift label, written and read back."""
    return _written(spark, "weekly_report", _weekly_report(_inputs(spark, data_dir)))


def weekday_report(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Weekday report per unit, weekday and shift label, written and read back."""
    return _written(spark, "weekday_report", _weekday_report(_inputs(spark, data_dir)))


def monthly_report(spark: SparkSession, data_dir: str | Inputs, year: int | None = None) -> DataFrame:
    """Monthly headcount beside ledger sales, written and read back."""
    return _written(spark, "monthly_report", _monthly_report(_inputs(spark, data_dir), year))


def _reports(inp: Inputs) -> dict[str, DataFrame]:
    week = inp.facts_week(inp.params.plan_year, inp.params.plan_week)
    # Both weekly reports read the same shift rows: written once, read twice.
    shifts = _staged(inp.spark, "reports", wp.weekly_shifts(week, inp.units, inp.labels, params=inp.params))
    weekly = wp.weekly_outputs(shifts, inp.units)
    return {
        "weekly": rp.shift_report(weekly.unit_summary, inp.units),
        "weekday": rp.shift_report(weekly.weekday_summary, inp.units, by=("weekday",)),
        "monthly": _monthly_report(inp),
    }


def _read_reports(spark: SparkSession, place: str, reports: dict[str, DataFrame], run: str) -> dict[str, DataFrame]:
    return {name: sinks.read_published(spark, place, name, df.schema, run) for name, df in reports.items()}


def export_reports(spark: SparkSession, data_dir: str | Inputs, destination: str | None = None) -> DataFrame:
    """Publishes the weekly, weekday and monthly reports and counts what was written.

    They go to ``destination`` (default: a new place in the work folder), where they
    replace the reports of earlier runs for every reader.
    """
    place = destination or run_dir(spark, "export_reports")
    reports = _reports(_inputs(spark, data_dir))
    written = _read_reports(spark, place, reports, sinks.publish(spark, reports, place))
    counts = [
        df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("report"), "rows", F.lit(len(df.columns)).alias("columns"))
        for name, df in written.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def report_changes(spark: SparkSession, data_dir: str | Inputs, destination: str | None = None,
                   cutoff: dt.datetime = dt.datetime(2020, 9, 8)) -> DataFrame:
    """Which headcounts in the reports changed with the checks that landed from
    ``cutoff`` on.

    The reports are published twice to ``destination`` (default: a new place in the
    work folder): from the checks that had landed by then, and from all.
    """
    inp, place = _inputs(spark, data_dir), destination or run_dir(spark, "report_changes")
    totals = []
    for seen in (inp.as_of(cutoff), inp):
        reports = _reports(seen)
        run = sinks.publish(spark, reports, place)
        totals.append(rp.report_totals(_read_reports(spark, place, reports, run)))
    return rp.report_changes(*totals)


# ---------------------------------------------------------------- trends

def _points(inp: Inputs, pattern=None, format_detail=None) -> DataFrame:
    report = _monthly_report(inp)
    cooks = tr.cook_points(report, pattern, inp.params).withColumn("series", F.lit(COOKS))
    waiters = tr.waiter_points(report, format_detail, inp.params).withColumn("series", F.lit(WAITERS))
    return cooks.unionByName(waiters)


def cook_sales_points(spark: SparkSession, data_dir: str | Inputs, pattern: str | None = None) -> DataFrame:
    """Weekly sales in thousands against cook headcount for matching names."""
    inp = _inputs(spark, data_dir)
    return tr.cook_points(_monthly_report(inp), pattern, inp.params)


def waiter_sales_points(spark: SparkSession, data_dir: str | Inputs, format_detail: str | None = None) -> DataFrame:
    """Monthly dine-in sales in thousands against waiter headcount."""
    inp = _inputs(spark, data_dir)
    return tr.waiter_points(_monthly_report(inp), format_detail, inp.params)


def _every_series(spark: SparkSession, fit: DataFrame) -> DataFrame:
    """The fits of both series; one without any point has n = 0 and no coefficients."""
    series = spark.createDataFrame([(COOKS,), (WAITERS,)], "series string")
    return series.join(fit, "series", "left").withColumn("n", F.coalesce("n", F.lit(0)))


def trend_linear(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Least-squares line of headcount on sales per series."""
    return _every_series(spark, tr.linear_fit(_points(_inputs(spark, data_dir))))


def trend_quadratic(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Least-squares parabola of headcount on sales per series."""
    return _every_series(spark, tr.quadratic_fit(_points(_inputs(spark, data_dir))))


def trend_fitted_values(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Fitted linear and quadratic headcount at every sales point.

    The points are written once to the work folder, so the chain from the
    checks runs once although the points feed the fits and the fitted values.
    """
    points = _staged(spark, "trend_fitted_values", _points(_inputs(spark, data_dir)))
    return tr.fitted_values(points, tr.fits(points))



# ---------------------------------------------------------------- landing and streams

def ingest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the landed checks into a fresh check store, with its defect
    report, and returns the current checks table."""
    from staffline.sources.ingest import ingest_checks as ingest

    store = run_dir(spark, "ingest_checks")
    return ingest(spark, [tb.table_path(data_dir, "checks")], store, _inputs(spark, data_dir).units)


def ingest_checks_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Streams the check files of a landing folder into a fresh check store
    and returns the current checks table once all landed files are processed."""
    from staffline.sources.ingest import read_current
    from staffline.streaming.checks import check_stream, current_checks_stream

    root = run_dir(spark, "ingest_checks_stream")
    stream = check_stream(spark, landing, files_per_batch)
    current_checks_stream(stream, f"{root}/checks", f"{root}/_progress").awaitTermination()
    return read_current(spark, f"{root}/checks")


def load_new_checks(
    spark: SparkSession, data_dir: str | Inputs, destination: str | None = None,
    load_times: tuple[dt.datetime, ...] = tuple(dt.datetime(y, m, 1) for y, m in ((2019, 7), (2020, 1), (2020, 7), (2021, 1))),
) -> DataFrame:
    """Copies the checks of a sales database into a store that keeps every version.

    Loads at each of ``load_times`` find what had landed by then, a last one finds the
    rest; each reads only rows from the latest stored ``loaded_at`` on. The store at
    ``destination`` (default: a new one in the work folder) is continued if it exists.
    """
    inp, store = _inputs(spark, data_dir), destination or run_dir(spark, "load_new_checks")
    for seen in (*map(inp.as_of, load_times), inp):
        loads.load_new(seen.checks, store, ["check_id", "loaded_at"], "loaded_at")
    return loads.read_loaded(spark, store, inp.checks.schema, "loaded_at").select(*ck.CHECK_COLUMNS, loads.NUMBER)


def _streamed_totals(spark: SparkSession, landing: str, data_dir: str | Inputs, name: str, to_deltas,
                     keys, files_per_batch: int | None) -> DataFrame:
    from staffline.streaming.checks import check_stream, read_totals, stream_totals

    root, inp = run_dir(spark, name), _inputs(spark, data_dir)
    stream = check_stream(spark, landing, files_per_batch)
    stream_totals(stream, to_deltas, root, f"{root}/_progress", inp.params).awaitTermination()
    return ck.listed(read_totals(spark.read.parquet(f"{root}/deltas"), keys), inp.units)


def stream_sales_by_stay(spark: SparkSession, landing: str, data_dir: str | Inputs,
                         files_per_batch: int | None = None) -> DataFrame:
    """Stay-bucket sales of listed units kept current from the check files
    landing in ``landing``; units come from ``data_dir``."""
    from staffline.streaming.checks import signed_stay_sales

    totals = _streamed_totals(
        spark, landing, data_dir, "stream_sales_by_stay", signed_stay_sales, dm.BUCKET, files_per_batch
    )
    return totals.select(*dm.BUCKET, "sales", "floor_sales")


def stream_unit_day_totals(spark: SparkSession, landing: str, data_dir: str | Inputs,
                           files_per_batch: int | None = None) -> DataFrame:
    """Daily trading totals of listed units kept current from the check files
    landing in ``landing``; units come from ``data_dir``."""
    from staffline.streaming.checks import signed_day_totals

    totals = _streamed_totals(spark, landing, data_dir, "stream_unit_day_totals", signed_day_totals,
                              ["unit_id", "business_date"], files_per_batch)
    return totals.select(
        "unit_id", "business_date", "checks", "dine_in_checks", "sales", "floor_sales",
        (F.col("dine_in_checks") / F.col("checks")).alias("dine_in_share"),
    )


def plan_monthly_incremental(spark: SparkSession, landing: str, data_dir: str | Inputs,
                             files_per_batch: int | None = None) -> DataFrame:
    """A stored monthly plan kept current from the check files landing in
    ``landing``, replanning only the restaurants whose checks changed."""
    from staffline.plans.incremental import incremental_plan, stored_plan
    from staffline.streaming.checks import check_stream

    inp = _inputs(spark, data_dir)
    root = run_dir(spark, "plan_monthly_incremental")
    incremental_plan(check_stream(spark, landing, files_per_batch), root, f"{root}/_progress", inp.units,
                     inp.params).awaitTermination()
    return stored_plan(spark, root, inp.units)
