"""Reading input tables from a database over JDBC, with an in-memory Derby
database inside the Spark JVM (no server, no port)."""

import uuid
from dataclasses import replace

import pytest

from reference import normalized
from staffline import jobs
from staffline.operators import checks as ck
from staffline.operators import demand as dm
from staffline.params import DEFAULT
from staffline.sources import tables as tb


def _database(spark, data, name):
    url = f"jdbc:derby:memory:staffline{uuid.uuid4().hex};create=true"
    tb.read_table(spark, data, name).write.jdbc(url, name.upper())
    return url


def test_checks_round_trip_through_a_partitioned_read(spark, data_root):
    data = f"{data_root}/odd"
    url = _database(spark, data, "checks")
    read = tb.read_database_table(spark, url, "CHECKS", "checks", partition_column="check_id", partitions=4)
    assert read.rdd.getNumPartitions() == 4
    assert read.schema == tb.scan_checks(spark, data).schema
    assert normalized(read.collect()) == normalized(tb.scan_checks(spark, data).collect())


def test_planning_from_the_database_equals_planning_from_files(spark, data_root):
    data = f"{data_root}/odd"
    url = _database(spark, data, "checks")
    from_db = tb.read_database_table(spark, url, "CHECKS", "checks", partition_column="check_id", partitions=3)
    a = dm.sales_by_stay(ck.current_versions(from_db)).collect()
    b = dm.sales_by_stay(ck.current_versions(tb.scan_checks(spark, data))).collect()
    assert normalized(a) == normalized(b)


def test_unpartitioned_read_of_a_small_table(spark, data_root):
    data = f"{data_root}/odd"
    url = _database(spark, data, "units")
    read = tb.read_database_table(spark, url, "UNITS", "units")
    assert normalized(read.collect()) == normalized(tb.read_table(spark, data, "units").collect())


def test_jobs_take_tables_and_constants(spark, sf0001):
    read = tb.read_database_table(spark, _database(spark, sf0001, "checks"), "CHECKS", "checks")
    given = jobs.Inputs(spark, sf0001, tables={"checks": read})
    for job in (jobs.min_headcount_monthly, jobs.min_headcount_weekly):
        assert normalized(job(spark, given).collect()) == normalized(job(spark, sf0001).collect())

    other = jobs.Inputs(spark, sf0001, replace(DEFAULT, plan_week=20, growth=2))
    expected = jobs.min_headcount_weekly(spark, sf0001, week=20, growth=2).collect()
    assert normalized(jobs.min_headcount_weekly(spark, other).collect()) == normalized(expected)
    cheap = jobs.Inputs(spark, sf0001, replace(DEFAULT, morning_spend=8, day_spend=13))
    people = lambda data: sum(r["headcount"] for r in jobs.min_headcount_monthly(spark, data).collect())
    assert people(cheap) > people(sf0001)
    with pytest.raises(ValueError, match="units"):
        jobs.load_units(spark, jobs.Inputs(spark, tables={"checks": read}))
