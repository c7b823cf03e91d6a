"""Batch ingest and the stream jobs: reloads, any order, late and restated
rows, and restarts from saved progress give the batch answer."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from builders import checks_df, units_df
from reference import normalized
from staffline.operators import checks as ck
from staffline.operators import demand as dm
from staffline.params import DEFAULT
from staffline.plans.incremental import buckets_path, incremental_plan, replan_batch, stored_plan
from staffline.plans.monthly import monthly_headcount, monthly_need, monthly_profile
from staffline.sources import ingest, schemas
from staffline.sources.ingest import ingest_checks, read_current, read_versions
from staffline.sources.tables import units_dimension
from staffline.streaming import checks as st

D1, D2 = dt.date(2019, 3, 4), dt.date(2019, 3, 5)
T = [dt.datetime(2019, 3, 6) + dt.timedelta(days=k) for k in range(6)]

# Made-up landings: check 1 is restated twice, its middle version lands last;
# check 2 lands twice as an exact copy; check 3 moves to another unit.
LANDINGS = [
    [(1, 1, D1, "08:10", "08:50", "T1", 10, 850, T[0]), (2, 1, D1, "12:00", "13:00", None, 0, 300, T[0]),
     (3, 1, D2, "19:00", "20:00", "T3", 5, 900, T[0])],
    [(1, 1, D1, "08:10", "09:30", "T1", 12, 1700, T[2]), (2, 1, D1, "12:00", "13:00", None, 0, 300, T[0]),
     (4, 2, D2, "13:00", "14:00", "T9", 10, None, T[1])],
    [(1, 1, D1, "08:10", "08:55", "T1", 11, 900, T[1]), (3, 2, D2, "19:00", "20:00", "T3", 5, 950, T[3]),
     (5, 9, D2, "10:00", "10:30", None, None, -50, T[3])],
]


@pytest.fixture(scope="module")
def units(spark):
    return units_dimension(units_df(spark, [(1, "standard", "North 1", None), (2, "cafe", "South 2", "cafe")]))


def _land(spark, root, landings):
    for i, rows in enumerate(landings):
        checks_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/landing/batch{i}")


def _all_rows(spark, landings=LANDINGS):
    return checks_df(spark, [r for rows in landings for r in rows])


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_ingest_is_idempotent_and_order_free(spark, tmp_path, units):
    _land(spark, tmp_path, LANDINGS)
    paths = [f"{tmp_path}/landing/batch{i}" for i in range(3)]
    expected = _rows(ck.current_versions(_all_rows(spark)))
    a = ingest_checks(spark, paths, f"{tmp_path}/one", units)
    assert _rows(a) == expected
    for p in reversed(paths):
        ingest_checks(spark, [p], f"{tmp_path}/many", units)
    ingest_checks(spark, [paths[1]], f"{tmp_path}/many", units)
    assert _rows(read_current(spark, f"{tmp_path}/many")) == expected
    assert read_versions(spark, f"{tmp_path}/many").select("batch").distinct().count() == 3
    defects = spark.read.parquet(f"{tmp_path}/many/defects")
    assert {(r.check_id, r.reason) for r in defects.collect()} >= {(4, "no_sales"), (5, "unknown_unit"), (5, "refund")}


def _stream_root(spark, tmp_path, landings):
    _land(spark, tmp_path, landings)
    return st.check_stream(spark, f"{tmp_path}/landing/*", files_per_batch=1)


def test_streamed_current_checks_with_restart(spark, tmp_path):
    _land(spark, tmp_path, LANDINGS[:2])
    stream = st.check_stream(spark, f"{tmp_path}/landing/*", files_per_batch=1)
    st.current_checks_stream(stream, f"{tmp_path}/store", f"{tmp_path}/progress").awaitTermination()
    _land(spark, tmp_path, [[]] * 2 + [LANDINGS[2]])
    stream = st.check_stream(spark, f"{tmp_path}/landing/*", files_per_batch=1)
    st.current_checks_stream(stream, f"{tmp_path}/store", f"{tmp_path}/progress").awaitTermination()
    assert _rows(read_current(spark, f"{tmp_path}/store")) == _rows(ck.current_versions(_all_rows(spark)))


#: Planning constants other than the usual ones: no tip marks takeaway, and service starts at 9.
OTHER = replace(DEFAULT, takeaway_tips=(), profiles=tuple(replace(p, open_from=9) for p in DEFAULT.profiles))


@pytest.mark.parametrize("restart,params", [(False, DEFAULT), (True, DEFAULT), (False, OTHER)])
def test_streamed_totals_equal_batch_totals(spark, tmp_path, units, restart, params):
    _land(spark, tmp_path, LANDINGS[:2] if restart else LANDINGS)
    for run in range(2 if restart else 1):
        if run == 1:
            _land(spark, tmp_path, [[]] * 2 + [LANDINGS[2]])
        for name, deltas in (("days", st.signed_day_totals), ("stays", st.signed_stay_sales)):
            stream = st.check_stream(spark, f"{tmp_path}/landing/*", files_per_batch=1)
            st.stream_totals(stream, deltas, f"{tmp_path}/{name}", f"{tmp_path}/{name}-progress", params).awaitTermination()
    current = ck.current_listed(_all_rows(spark), units)
    read = lambda name, keys: ck.listed(st.read_totals(spark.read.parquet(f"{tmp_path}/{name}/deltas"), keys), units)
    want_days = ck.day_totals(current, params).drop("dine_in_share")
    assert _rows(read("days", ["unit_id", "business_date"]).select(*want_days.columns)) == _rows(want_days)
    want_stays = dm.sales_by_stay(current, params=params)
    assert _rows(read("stays", dm.BUCKET).select(*want_stays.columns)) == _rows(want_stays)


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path, monkeypatch):
    """Also with many parts and a compaction in between."""
    monkeypatch.setattr(ingest, "IDS_PER_PART", 2)
    store, current = f"{tmp_path}/store", _rows(ck.current_versions(_all_rows(spark)))
    batches = [checks_df(spark, rows) for rows in LANDINGS]
    seen = []
    for n, batch in enumerate(batches):
        for _ in range(2):
            label = st.upsert(batch, n, store, compact_every=1)
            changes = st.check_changes(batch, store, label)
            assert "Python" not in changes._jdf.queryExecution().executedPlan().toString()
            seen.append(_rows(changes))
    assert seen[::2] == seen[1::2] and all(seen)
    assert _rows(read_current(spark, store)) == current
    # Older versions than those of the bases are no longer read.
    assert read_versions(spark, store).count() < ingest._written(spark, f"{store}/versions", schemas.CHECKS).count()


@pytest.mark.parametrize("params", [DEFAULT, OTHER])
def test_incremental_plan_equals_full_plan_after_every_batch(spark, tmp_path, units, params):
    for n in range(len(LANDINGS)):
        _land(spark, tmp_path, [[]] * n + [LANDINGS[n]])
        stream = st.check_stream(spark, f"{tmp_path}/landing/*", files_per_batch=1)
        incremental_plan(stream, f"{tmp_path}/plan", f"{tmp_path}/progress", units, params).awaitTermination()
        need = monthly_need(ck.current_versions(_all_rows(spark, LANDINGS[: n + 1])), units, params)
        full = monthly_headcount(monthly_profile(need, units, baseline=False, params=params), params=params)
        got = stored_plan(spark, f"{tmp_path}/plan", units)
        assert _rows(got) == _rows(full.select("unit_id", "month", "role", "headcount"))


def test_a_batch_works_out_need_for_the_days_it_changes_alone(spark, tmp_path, units):
    root = str(tmp_path)
    replan_batch(checks_df(spark, LANDINGS[0]), 0, root, units)
    # Made up for the test: sales in June that no check explains. A batch that changes
    # days in March must not look at them.
    stray = spark.read.parquet(buckets_path(root)).limit(1).withColumn("business_date", F.lit(dt.date(2019, 6, 10)))
    stray.write.mode("append").partitionBy("batch").parquet(buckets_path(root))
    replan_batch(checks_df(spark, LANDINGS[1]), 1, root, units)
    planned = stored_plan(spark, root, units).where("headcount > 0").select("unit_id", "month").distinct()
    assert _rows(planned) == normalized([(1, 3), (2, 3)])


def test_a_plan_follows_changed_profiles_and_constants(spark, tmp_path, units):
    """Restaurant 2 is listed late, and restaurant 1 becomes a cafe."""
    root = str(tmp_path)
    replan_batch(checks_df(spark, LANDINGS[0]), 0, root, units.where("unit_id = 1"))
    replan_batch(checks_df(spark, LANDINGS[1]), 1, root, units.where("unit_id = 1"))
    later = units_dimension(units_df(spark, [(1, "cafe", "North 1", None), (2, "standard", "South 2", None)]))
    need = lambda params: monthly_need(ck.current_versions(_all_rows(spark)), later, params)
    for params in (DEFAULT, replace(DEFAULT, day_spend=20)):  # the same batch again
        replan_batch(checks_df(spark, LANDINGS[2]), 2, root, later, params)
        full = monthly_headcount(monthly_profile(need(params), later, baseline=False, params=params), params=params)
        assert _rows(stored_plan(spark, root, later)) == _rows(full.select("unit_id", "month", "role", "headcount"))


def test_a_new_file_under_an_old_name_adds_to_the_store(spark, tmp_path, units):
    landed, store = f"{tmp_path}/landing/checks", f"{tmp_path}/store"
    checks_df(spark, LANDINGS[0][:1]).coalesce(1).write.parquet(landed)
    ingest_checks(spark, landed, store, units)
    checks_df(spark, LANDINGS[0][1:]).coalesce(1).write.mode("overwrite").parquet(landed)
    ingest_checks(spark, landed, store, units)
    again = ingest_checks(spark, landed, store, units)
    assert _rows(again) == _rows(checks_df(spark, LANDINGS[0]))
    assert read_versions(spark, store).count() == len(LANDINGS[0])


def test_landed_files_without_a_declared_column_are_refused(spark, tmp_path, units):
    checks_df(spark, LANDINGS[0]).drop("tip").write.parquet(f"{tmp_path}/landed")
    with pytest.raises(ValueError, match="tip"):
        ingest_checks(spark, f"{tmp_path}/landed", f"{tmp_path}/store", units)


def test_a_plan_before_any_batch_is_zero(spark, tmp_path, units):
    plan = stored_plan(spark, f"{tmp_path}/never", units).collect()
    assert len(plan) == 2 * 12 * 2 and {r["headcount"] for r in plan} == {0}


def test_changes_take_one_shuffle_by_check_and_sums_follow_one_by_day(spark, tmp_path):
    store = f"{tmp_path}/store"
    first, second = (checks_df(spark, rows) for rows in LANDINGS[:2])
    st.upsert(first, 0, store)
    changes = st.check_changes(second, store, st.upsert(second, 1, store))
    plan = st.signed_stay_sales(changes)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning(check_id") == 1
    # Below the shuffle by day, no task holds sums.
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning(unit_id"):]


def test_the_store_keeps_versions_as_they_landed(spark, tmp_path):
    store, rows = f"{tmp_path}/store", [r for landed in LANDINGS for r in landed]
    ingest.append_batch(checks_df(spark, rows), store, "all")
    assert read_versions(spark, store).count() == len(rows)
    assert _rows(read_current(spark, store)) == _rows(ck.current_versions(_all_rows(spark)))
