"""Aggregate expressions shared by most analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if


def accident_and_death_aggs() -> list[Column]:
    return [count("*").alias("accidents"), F.sum("mortos").alias("total_mortos")]


def total_and_fatal_accident_aggs() -> list[Column]:
    return [
        count("*").alias("accidents"),
        count_if(col("mortos") > 0).alias("fatal_accidents"),
    ]
