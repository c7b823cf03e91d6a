"""What each check file brought: new checks, restated ones or nothing new."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ["rows", "new_checks", "restated_checks", "repeated_checks"]


def file_audit(files: DataFrame, file_rows: DataFrame, units: DataFrame) -> DataFrame:
    """Rows and new, restated and repeated checks of every landed file, and how many
    days its till then kept quiet.

    Files count in the order in which they landed. A check is new in the first file that
    has it, restated where its revision exceeds all earlier ones, else repeated. A file
    that nothing follows is quiet up to the last landing of any till. Each listed unit
    that sent nothing has a row without a file. Rows of files that never landed are
    left out.
    """
    order = ["landed_at", "file_id"]
    landed = files.select("file_id", "landed_at")
    held = file_rows.groupBy("file_id", "check_id").agg(F.count("*").alias("n"), F.max("revision").alias("revision"))
    # A check stands in a handful of files, whatever the number of files.
    earlier = Window.partitionBy("check_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = held.join(landed, "file_id").withColumns(
        {"_before": F.max("revision").over(earlier), "_files": F.count("*").over(earlier)}
    )
    new, restated = F.col("_files") == 0, F.col("_before") < F.col("revision")
    counts = seen.groupBy("file_id").agg(
        F.sum("n").alias("rows"),
        F.count_if(new).alias("new_checks"),
        F.count_if(~new & restated).alias("restated_checks"),
        F.count_if(~new & ~F.coalesce(restated, F.lit(False))).alias("repeated_checks"),
    )
    following = F.lead("landed_at").over(Window.partitionBy("unit_id").orderBy(*order))
    last = files.select(F.max("landed_at")).scalar()
    audited = files.withColumn("quiet_days", F.datediff(F.coalesce(following, last), "landed_at")).join(
        counts, "file_id", "left"
    )
    silent = units.select("unit_id").join(files.select("unit_id"), "unit_id", "left_anti")
    return audited.unionByName(silent, allowMissingColumns=True).select(
        "file_id", "unit_id", "file_name", "landed_at",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in COUNTS], "quiet_days",
    )


FILE_AUDIT_SQL = """
with held as (
    select r.file_id, r.check_id, f.landed_at, count(*) as n, max(r.revision) as revision
    from check_file_rows r join check_files f using (file_id) group by all
), kinds as (
    select h.file_id, h.n, h.revision, count(e.file_id) as files, max(e.revision) as before
    from held h left join held e
      on e.check_id = h.check_id and (e.landed_at, e.file_id) < (h.landed_at, h.file_id)
    group by h.file_id, h.check_id, h.n, h.revision
), counts as (
    select file_id, sum(n)::bigint as rows, count(*) filter (files = 0) as new_checks,
           count(*) filter (files > 0 and before < revision) as restated_checks,
           count(*) filter (files > 0 and before >= revision) as repeated_checks
    from kinds group by file_id
)
select f.file_id, f.unit_id, f.file_name, f.landed_at, coalesce(rows, 0) as rows,
       coalesce(new_checks, 0) as new_checks, coalesce(restated_checks, 0) as restated_checks,
       coalesce(repeated_checks, 0) as repeated_checks,
       date_diff('day', f.landed_at::date, coalesce(
           lead(f.landed_at) over (partition by f.unit_id order by f.landed_at, f.file_id),
           (select max(landed_at) from check_files))::date)::int as quiet_days
from check_files f left join counts using (file_id)
union all
select null, unit_id, null, null, 0, 0, 0, 0, null from units
where unit_id not in (select unit_id from check_files)
"""
