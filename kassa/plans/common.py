"""Parameters and small helpers shared by the bank's jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_CURRENCY = "KZT"
# Currencies the bank holds accounts in, all converted through the base currency.
BANK_CURRENCIES = ["KZT", "USD", "EUR", "RUB"]
# Reporting clock used by the dashboards and checks.
AS_OF = dt.datetime(2024, 6, 30, 18, 0, 0)
STANDARD_DAILY_LIMIT = "1000000.00"


def ts_lit(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, built from text so no time zone is involved."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_range(column: str, day: dt.date) -> Column:
    """``column`` falls on ``day``, written as a range so Parquet can skip row groups."""
    start = dt.datetime.combine(day, dt.time())
    return (F.col(column) >= ts_lit(start)) & (F.col(column) < ts_lit(start + dt.timedelta(days=1)))


def completed(df, column: str = "status"):
    return df.filter(F.col(column) == F.lit("completed"))
