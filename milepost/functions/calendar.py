"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    dayofmonth,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    substring,
    unix_date,
    unix_seconds,
    weekday,
    weekofyear,
    when,
    year,
)

from milepost.functions.numeric import floor_div

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_TIME_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the date dimension columns. Weeks are ISO weeks, while ``ano`` is the calendar year."""
    return {
        "ano": year(day),
        "trimestre": quarter(day),
        "mes": month(day),
        "nome_mes": date_format(day.cast("timestamp_ntz"), "MMMM"),
        "semana_ano": weekofyear(day),
        "dia_mes": dayofmonth(day),
        "dia_semana_num": weekday(day),
        "dia_semana_nome": date_format(day.cast("timestamp_ntz"), "EEEE"),
        "fim_de_semana": weekday(day) >= 5,
    }


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def month_number(day: Column) -> Column:
    """Return the months since the start of year 0, so that months can be compared and subtracted as integers."""
    return year(day) * 12 + month(day) - 1


def start_of_month(month_index: Column) -> Column:
    """Convert a :func:`month_number` value to the first day of that month."""
    return make_date(floor_div(month_index, 12), pmod(month_index, lit(12)) + 1, lit(1))


def extract_hour(time: Column) -> Column:
    """Extract the hour from an ``HH:mm:ss`` string, or return null if it is invalid."""
    return when(time.rlike(_TIME_PATTERN), substring(time, 1, 2)).cast("int")


def to_epoch_seconds(day: Column, time: Column) -> Column:
    """Convert a date and an ``HH:mm:ss`` string to epoch seconds, or return null if the time is invalid."""
    minute, second = (substring(time, start, 2).try_cast("int") for start in (4, 7))
    return (
        unix_date(day).cast("bigint") * SECONDS_PER_DAY
        + extract_hour(time) * SECONDS_PER_HOUR
        + minute * 60
        + second
    )
