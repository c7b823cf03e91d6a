"""Loading only new rows, and reports published to one place run after run."""

import datetime as dt
import uuid

import pytest

from builders import checks_df, shift_codes_df, units_df
from reference import normalized
from staffline import jobs
from staffline.sources import loads, schemas, sinks, tables

DAY = dt.date(2020, 9, 2)
AT = [dt.datetime(2020, 9, 3) + dt.timedelta(days=n) for n in range(9)]
KEYS = ["check_id", "loaded_at"]


def _check(number, at, sales=100, unit=1):
    return (number, unit, DAY, "12:00", "13:00", "T1", 5, sales, AT[at])


def _stored(spark, store):
    rows = loads.read_loaded(spark, store, schemas.CHECKS, "loaded_at").collect()
    return sorted((r["check_id"], AT.index(r["loaded_at"]), r["load_no"]) for r in rows)


def test_each_load_adds_only_what_is_new(spark, tmp_path):
    store, source = str(tmp_path / "store"), [_check(1, 0), _check(1, 0), _check(2, 1)]
    load = lambda: loads.load_new(checks_df(spark, source), store, KEYS, "loaded_at")
    load()
    assert _stored(spark, store) == [(1, 0, 1), (2, 1, 1)]
    load()
    assert len(_stored(spark, store)) == 2
    # A row at the latest stored time, a new version and a row that a load cannot miss.
    source += [_check(3, 1), _check(1, 2), _check(1, 2)]
    load()
    assert _stored(spark, store) == [(1, 0, 1), (1, 2, 3), (2, 1, 1), (3, 1, 3)]


def test_a_failed_load_leaves_nothing_that_counts(spark, tmp_path, monkeypatch):
    store, rows = str(tmp_path / "store"), checks_df(spark, [_check(1, 0), _check(2, 1)])
    loads.load_new(rows.where("check_id = 1"), store, KEYS, "loaded_at")
    with monkeypatch.context() as patch:
        # Stops after the rows are written and before the load is entered.
        patch.setattr(type(spark), "createDataFrame", lambda *_: pytest.fail("stopped"))
        with pytest.raises(pytest.fail.Exception):
            loads.load_new(rows, store, KEYS, "loaded_at")
    assert _stored(spark, store) == [(1, 0, 1)]
    loads.load_new(rows, store, KEYS, "loaded_at")
    assert _stored(spark, store) == [(1, 0, 1), (2, 1, 2)]


def test_a_database_is_asked_for_new_rows_only(spark, tmp_path):
    url = f"jdbc:derby:memory:staffline{uuid.uuid4().hex};create=true"
    checks_df(spark, [_check(n, n) for n in range(4)]).write.jdbc(url, "CHECKS")
    read = lambda: tables.read_database_table(spark, url, "CHECKS", "checks")
    loads.load_new(read(), str(tmp_path / "store"), KEYS, "loaded_at")
    checks_df(spark, [_check(9, 5)]).write.mode("append").jdbc(url, "CHECKS")
    loads.load_new(read(), str(tmp_path / "store"), KEYS, "loaded_at")
    assert _stored(spark, str(tmp_path / "store")) == [*[(n, n, 1) for n in range(4)], (9, 5, 2)]
    plan = read().where("loaded_at >= timestamp_ntz'2020-09-06'")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(loaded_at" in plan.split("PushedFilters")[1]


def test_the_store_does_not_depend_on_the_load_times(spark, data_root):
    data = f"{data_root}/odd"
    usual = jobs.load_new_checks(spark, data).drop("load_no")
    once = jobs.load_new_checks(spark, data, load_times=())
    assert {r["load_no"] for r in once.select("load_no").distinct().collect()} == {1}
    assert normalized(usual.collect()) == normalized(once.drop("load_no").collect())
    assert usual.count() == tables.scan_checks(spark, data).select(*KEYS).distinct().count()


def test_readers_see_the_latest_complete_run(spark, tmp_path):
    place, report = str(tmp_path / "reports"), lambda n: spark.createDataFrame([(n, "x")], "n int, name string")
    read = lambda run=None: sinks.read_published(spark, place, "weekly", report(0).schema, run).first()["n"]
    with pytest.raises(ValueError, match="nothing was published"):
        read()
    first = sinks.publish(spark, {"weekly": report(1)}, place)
    sinks.publish(spark, {"weekly": report(2)}, place)
    assert (read(), read(first)) == (2, 1)
    broken = spark.createDataFrame([(3, sinks.NULL)], "n int, name string")
    with pytest.raises(Exception, match="text for null"):
        sinks.publish(spark, {"weekly": report(3), "monthly": broken}, place)
    assert read() == 2


@pytest.fixture(scope="module")
def inputs(spark):
    tables = {
        "units": units_df(spark, [(1, "standard", "North", None), (2, "cafe", "South", None)]),
        "shift_codes": shift_codes_df(spark),
        "monthly_sales": spark.createDataFrame([], schemas.MONTHLY_SALES),
    }
    return lambda rows: jobs.Inputs(spark, tables={**tables, "checks": checks_df(spark, rows)})


def test_changes_between_two_runs(spark, inputs):
    """A restated check needs more waiters; a unit starts to trade after the cutoff."""
    rows = [_check(1, 0), _check(1, 7, sales=4000), _check(2, 8, unit=2)]
    found = {tuple(r) for r in jobs.report_changes(spark, inputs(rows)).where("role = 'waiters'").collect()}
    assert found == {
        ("weekly", 1, "week", "waiters", 1, 3), ("weekday", 1, "Wednesday", "waiters", 1, 3),
        ("weekly", 2, "week", "waiters", 0, 1), ("weekday", 2, "Wednesday", "waiters", None, 1),
    }
    assert jobs.report_changes(spark, inputs(rows), cutoff=dt.datetime(2030, 1, 1)).count() == 0


def test_a_week_that_is_not_over_is_not_kept(spark, tmp_path, inputs):
    """A first run in mid-week leaves the plan that a fresh store would have."""
    rows = [_check(1, 0), _check(2, 3, sales=4000), _check(3, 8)]
    store, fresh = str(tmp_path / "store"), str(tmp_path / "fresh")
    early = jobs.issued_weekly_plans(spark, inputs(rows[:1]), store).collect()
    assert sum(r["issued_headcount"] for r in early) > 0
    late, whole = (jobs.issued_weekly_plans(spark, inputs(rows), s).collect() for s in (store, fresh))
    assert sorted(late) == sorted(whole) != sorted(early)


def test_trends_without_points_have_a_row(spark, inputs):
    for job in (jobs.trend_linear, jobs.trend_quadratic):
        found = {(r["series"], r["n"]) for r in job(spark, inputs([_check(1, 0)])).collect()}
        assert found == {("cooks", 0), ("waiters", 0)}
