"""Column expressions shared by the jobs. Each takes and returns a Column."""

from flightgauge.functions.columns import (
    array_mean,
    batch_name,
    days_touched,
    delayed_flag,
    hour_of_day,
    iso_timestamp,
    json_record,
    percentage,
    strict_double,
    strict_timestamp,
    utc_date,
    zero_if_null,
    ISO_MICROS,
)

__all__ = [
    "array_mean",
    "batch_name",
    "days_touched",
    "delayed_flag",
    "hour_of_day",
    "iso_timestamp",
    "json_record",
    "percentage",
    "strict_double",
    "strict_timestamp",
    "utc_date",
    "zero_if_null",
    "ISO_MICROS",
]
