"""Small input tables built in the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from staffline.sources import schemas


def ts(day: dt.date, clock: str) -> dt.datetime:
    h, m = clock.split(":")
    return dt.datetime(day.year, day.month, day.day, int(h), int(m))


def money(v):
    return None if v is None else Decimal(str(v))


def checks_df(spark, rows, loaded=None):
    """rows: (check_id, unit_id, date, opened 'HH:MM' or None, closed, table, tip, net_sales[, loaded_at])."""
    out = []
    for r in rows:
        cid, unit, day, opened, closed, table, tip, sales, *rest = r
        loaded_at = rest[0] if rest else (loaded or dt.datetime(day.year, day.month, day.day) + dt.timedelta(days=1))
        out.append((
            cid, unit, day,
            ts(day, opened) if opened else None,
            ts(day, closed) if closed else None,
            table, money(tip), money(sales), loaded_at,
        ))
    return spark.createDataFrame(out, schemas.CHECKS)


def units_df(spark, rows):
    """rows: (unit_id, format, name, format_detail)."""
    return spark.createDataFrame(rows, schemas.UNITS)


def shift_codes_df(spark):
    base = dt.date(1899, 12, 31)
    rows = [
        ("h0", "07:00", "15:00"), ("h1", "08:00", "16:00"), ("h2", "09:00", "17:00"),
        ("h3", "10:00", "18:00"), ("h4", "11:00", "18:00"), ("h5", "12:00", "19:00"),
        ("h6", "13:00", "20:00"), ("h7", "14:00", "21:00"), ("h8", "15:00", "22:00"),
    ]
    return spark.createDataFrame([(s, ts(base, a), ts(base, b)) for s, a, b in rows], schemas.SHIFT_CODES)


# The worked example: eight checks of unit 1 on one day.
WORKED = [
    (1, "08:10", "08:50", "T1", 10, 850),
    (2, "08:20", "09:15", "T2", 20, 850),
    (3, "09:05", "09:40", "T3", 5, 850),
    (4, "12:00", "13:10", "T4", 7.75, 1300),
    (5, "13:00", "13:30", None, 15, 260),
    (6, "13:20", "13:55", "T5", None, 130),
    (7, "19:00", "20:30", "T6", 50, 5200),
    (8, "21:10", "21:20", "T7", 0, -260),
]


def worked_checks(spark, day: dt.date):
    return checks_df(spark, [(cid, 1, day, o, c, t, tip, s) for cid, o, c, t, tip, s in WORKED])
