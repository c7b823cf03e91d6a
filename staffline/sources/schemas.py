"""Declared schemas of the planner's input tables.

Inputs are read with these schemas instead of inferring them, so a file with a
missing or retyped column fails at read time rather than deep inside a plan.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CHECKS = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("unit_id", T.LongType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("closed_at", T.TimestampNTZType()),
    T.StructField("table_id", T.StringType()),
    T.StructField("tip", MONEY),
    T.StructField("net_sales", MONEY),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

UNITS = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("format", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("format_detail", T.StringType()),
])

SHIFT_CODES = T.StructType([
    T.StructField("shift_id", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
])

MONTHLY_SALES = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("sales", MONEY),
    T.StructField("floor_sales", MONEY),
])

CHECK_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("unit_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

CHECK_FILE_ROWS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("check_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
])

BY_NAME = {
    "checks": CHECKS,
    "units": UNITS,
    "shift_codes": SHIFT_CODES,
    "monthly_sales": MONTHLY_SALES,
    "check_files": CHECK_FILES,
    "check_file_rows": CHECK_FILE_ROWS,
}


def require(found: T.StructType, declared: T.StructType) -> None:
    """Fails if a table lacks a declared column or holds it as another type. Read
    with the declared schema alone, such a column would be silently null."""
    types = {f.name: f.dataType for f in found.fields}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in declared.fields if types.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"table lacks the declared columns: {', '.join(wrong)}")
