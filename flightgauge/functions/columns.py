"""Scalar column functions.

All are built from Spark's own expressions so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text written to landing files: ISO-8601, UTC offset, microseconds.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Shapes of valid text; casts alone also take "12d" as a number and "10:30" as a time today.
_NUMBER = r"(?i)^\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*$|^\s*(nan|[+-]?inf(inity)?)\s*$"
_TIMESTAMP = r"^\s*[+-]?\d{4,}-\d{1,2}-\d{1,2}"


def _strict(c: Column | str, type_name: str, what: str, shape: str) -> Column:
    """Cast text; a non-null value that does not parse fails the job.

    ``try_cast`` plus an explicit error keeps the behaviour the same whether
    or not the session runs in ANSI mode.
    """
    text = _col(c)
    parsed = F.when(text.cast("string").rlike(shape), text.try_cast(type_name))
    return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"not a valid {what}: "), text))
    )


def strict_timestamp(c: Column | str) -> Column:
    """ISO-8601 text (offset honoured, fraction kept) to TIMESTAMP; bad text fails."""
    return _strict(c, "timestamp", "timestamp", _TIMESTAMP).cast("timestamp")


def strict_double(c: Column | str) -> Column:
    """Numeric text to DOUBLE; bad text fails."""
    return _strict(c, "double", "number", _NUMBER).cast("double")


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in the session zone, which jobs pin to UTC."""
    return F.to_date(_col(c))


def hour_of_day(c: Column | str) -> Column:
    """Hour 0-23 of a timestamp, as BIGINT."""
    return F.hour(_col(c)).cast("long")


def days_touched(micros: Column | str, before: int = 0, after: int = 0) -> Column:
    """Numbers of the UTC days touched by the span around a time, all in microseconds; the span is under a day.

    Rows copied to these days can be searched for neighbours in time day by day, so
    no single task holds an airport's whole history.
    """
    day = 86_400_000_000
    return F.array_distinct(F.array(F.floor((_col(micros) - before) / day), F.floor((_col(micros) + after) / day)))


def zero_if_null(c: Column | str) -> Column:
    """Missing delays count as zero minutes in the averaging marts."""
    return F.coalesce(_col(c).cast("double"), F.lit(0.0))


def delayed_flag(c: Column | str) -> Column:
    """1 when the delay is positive, else NULL, so ``count`` counts late rows."""
    return F.when(_col(c) > 0, F.lit(1))


def percentage(part: Column | str, total: Column | str) -> Column:
    """part / total * 100, unrounded; NULL rather than an error on a zero total."""
    return F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * F.lit(100.0)


def array_mean(c: Column | str) -> Column:
    """Mean of a numeric array summed left to right; 0 when NULL or empty."""
    arr = _col(c)
    # size() of NULL is NULL in ANSI mode and -1 otherwise; both mean "no values".
    n = F.coalesce(F.size(arr), F.lit(-1))
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n > 0, total / n).otherwise(F.lit(0.0))


def iso_timestamp(c: Column | str) -> Column:
    """UTC timestamp as ISO-8601 text with microseconds and offset."""
    return F.date_format(_col(c), ISO_MICROS)


def batch_name(prefix: str, ts: Column | str) -> Column:
    """``<prefix>_<iso time>`` with ':' replaced by '-', the landing file stem."""
    return F.concat(F.lit(prefix + "_"), F.translate(iso_timestamp(ts), ":", "-"))


def json_record(*cols: Column | str) -> Column:
    """A row serialised as one JSON object, null fields kept."""
    return F.to_json(
        F.struct(*[_col(c) for c in cols]),
        {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS},
    )
