"""Report, pagination and export queries that run against a warehouse or an export of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.operators.shaping import union_all
from milepost.plans.aggregates import CAUSE_YEAR, STATE_YEAR
from milepost.schema import API_REQUESTS
from milepost.serving import pages, reports, requests
from milepost.serving.accident_list import (
    ACCIDENT_LIST,
    build_accident_list,
    get_listed_facts,
)
from milepost.sources.scratch import new_scratch_path
from milepost.sources.tables import Warehouse, open_tables


def state_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized summary by year and state for all years and for 2021, each numbered in report order."""
    warehouse = Warehouse.temporary(spark)
    STATE_YEAR.refresh(warehouse, open_tables(spark, data_dir))
    report_df = union_all(
        reports.state_year_report(warehouse, year).withColumn("asked_ano", lit(year))
        for year in (reports.ALL_YEARS, 2021)
    )
    return reports.add_row_numbers(report_df, reports.state_sort_order())


def top_causes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten causes for each year and across all years, from the materialized summary."""
    warehouse = Warehouse.temporary(spark)
    CAUSE_YEAR.refresh(warehouse, open_tables(spark, data_dir))
    return reports.top_causes_by_year(warehouse)


def accidents_keyset_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two pages of one state's accidents using keyset pagination."""
    star = open_tables(spark, data_dir)
    fetched_pages = [pages.page_by_cursor(star, uf="sp")]
    if fetched_pages[0].next_cursor:
        fetched_pages.append(
            pages.page_by_cursor(star, cursor=fetched_pages[0].next_cursor, uf="sp")
        )
    return union_all(
        page.items.withColumns(
            {
                "page_no": lit(page_no),
                "next_cursor": lit(page.next_cursor).cast("string"),
            }
        )
        for page_no, page in enumerate(fetched_pages, start=1)
    )


def accidents_offset_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page that starts at the midpoint of the full accident list."""
    star = open_tables(spark, data_dir)
    page = pages.page_by_offset(star, offset=get_listed_facts(star).count() // 2)
    return page.items.withColumn("page_offset", lit(page.offset).cast("bigint"))


def accident_detail_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full accident list to a directory and return the exported rows."""
    return Warehouse.temporary(spark).store(
        ACCIDENT_LIST, build_accident_list(open_tables(spark, data_dir))
    )


def cursor_walk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full accident list as JSON pages and return each page's keys and cursor."""
    output_dir = new_scratch_path(spark, "pages")
    pages.export_pages(open_tables(spark, data_dir), output_dir)
    exported_pages = spark.read.json(output_dir, pages.PAGE_SCHEMA)
    return exported_pages.selectExpr(
        "page_no",
        "count AS item_count",
        "items.sk_acidente AS item_keys",
        "next_cursor",
    )


def answer_keyset_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all logged cursor pagination requests and compute their responses."""
    tables = open_tables(spark, data_dir)
    return requests.answer_cursor_requests(tables.read(API_REQUESTS), tables)


def answer_offset_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all logged offset pagination requests and compute their responses."""
    tables = open_tables(spark, data_dir)
    return requests.answer_offset_requests(tables.read(API_REQUESTS), tables)
