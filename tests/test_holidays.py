from __future__ import annotations

from datetime import date, timedelta

from dateutil.easter import easter
from pyspark.sql.functions import col

from milepost.analytics.timing import compute_holiday_risk
from milepost.functions.holidays import easter_sunday
from milepost.schema import SILVER
from tests.rows import make_accident, collect_sorted


def test_easter_sunday_matches_dateutil_over_five_centuries(spark):
    years_df = spark.range(1800, 2300).withColumn(
        "easter", easter_sunday(col("id").cast("int"))
    )
    assert collect_sorted(years_df, "id", "easter") == [
        (year, easter(year)) for year in range(1800, 2300)
    ]


def test_holiday_risk_baseline_uses_same_weekdays_in_surrounding_weeks(export):
    carnival_dates = [date(2022, 2, 28), date(2022, 3, 1)]
    accident_dates = [
        date(2022, 2, 1) + timedelta(days=offset) for offset in range(50)
    ] + carnival_dates * 2
    silver_df = export(
        acidentes=[
            make_accident(key, data_inversa=day)
            for key, day in enumerate(accident_dates)
        ]
    ).read(SILVER)
    risks = collect_sorted(
        compute_holiday_risk(silver_df),
        "holiday",
        "days",
        "accidents",
        "usual_accidents",
        "relative_risk",
    )
    assert risks == [("Carnaval", 2, 6, 2.0, 3.0)]
