"""Brazil's national holidays, including the optional ones on which most of the country travels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    datediff,
    dayofmonth,
    floor,
    lit,
    make_date,
    map_from_arrays,
    next_day,
    pmod,
    try_element_at,
)

from milepost.functions.binding import let

# Holidays keyed by (month, day).
FIXED_HOLIDAYS = {
    (1, 1): "Ano Novo",
    (4, 21): "Tiradentes",
    (5, 1): "Dia do Trabalho",
    (9, 7): "Independência",
    (10, 12): "Nossa Senhora Aparecida",
    (11, 2): "Finados",
    (11, 15): "Proclamação da República",
    (12, 25): "Natal",
}
# Holidays keyed by offset in days from Easter Sunday.
MOVABLE_HOLIDAYS = {
    -48: "Carnaval",
    -47: "Carnaval",
    -2: "Sexta-feira Santa",
    60: "Corpus Christi",
}


def easter_sunday(year: Column) -> Column:
    """Compute Gregorian Easter: the Sunday after the first ecclesiastical full moon on or after 21 March."""
    century = floor(year / 100)
    metonic_year = year % 19
    lunar_correction = (
        15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    )
    days_to_full_moon = let(
        pmod(19 * metonic_year + lunar_correction, lit(30)),
        lambda days: days - floor((days + floor(metonic_year / 11)) / 29),
    )
    return next_day(
        date_add(make_date(year, lit(3), lit(21)), days_to_full_moon.cast("int")),
        "Sunday",
    )


def holiday_name(day: Column) -> Column:
    """Return the holiday name for a date, or null. Movable holidays take precedence over fixed ones."""
    movable_name = _lookup_name(
        datediff(day, easter_sunday(F.year(day))), MOVABLE_HOLIDAYS
    )
    fixed_lookup = {
        100 * month + day_of_month: name
        for (month, day_of_month), name in FIXED_HOLIDAYS.items()
    }
    return coalesce(
        movable_name, _lookup_name(100 * F.month(day) + dayofmonth(day), fixed_lookup)
    )


def _lookup_name(key: Column, names: dict[int, str]) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(names)), lit(list(names.values()))), key
    )
