"""Queries over the raw sales extract, each a function of (spark, data_dir).

``data_dir`` is a folder holding the tables as ``<name>.parquet``. Queries
that only describe data are lazy DataFrames; the jobs that write tables
(``clean_sales``, ``forecast_exports``, ``daily_refresh`` and others) publish under
a fixed folder named after the job (see ``output_root``), replace as a whole what the call
before published, and return what they wrote. A call that was stopped is finished by the next one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    baskets, cleaning, customers, dashboard, features, labels, profiling, recovery, reports, seasonal, star_schema, timeseries,
)
from tillroll.plans import incremental, jobs
from tillroll.session import output_root
from tillroll.sources import extract
from tillroll.sources.publish import Run, is_folder, latest_manifest, next_run

EXTRACT = "store_order_lines"


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract of ``data_dir``, tokens as nulls (the input of every cleaning query)."""
    return extract.read_raw_extract(spark, _path(data_dir, EXTRACT))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales computed lazily from the raw extract (not written)."""
    return cleaning.clean_sales(raw_extract(spark, data_dir))


def _window(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.trailing_months(clean(spark, data_dir), anchor=_anchor(spark, data_dir))


def _dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir).select("order_date").filter(F.col("order_date").isNotNull()).distinct()


# Reading and checking the extract.

def read_raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract with its declared columns, missing-value tokens as nulls."""
    return raw_extract(spark, data_dir)


def validate_extract_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each column the jobs need is present exactly once after renaming."""
    names = spark.read.parquet(_path(data_dir, EXTRACT)).columns
    return spark.createDataFrame(extract.header_check(names), "column string, present boolean")


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw header and normalised column name of each column."""
    names = spark.read.parquet(_path(data_dir, EXTRACT)).columns
    return spark.createDataFrame(extract.renamed_columns(names), "position int, raw_name string, name string")


# Profiles of the raw extract.

def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (repeats included) and columns of the raw extract."""
    return profiling.profile_shape(spark.read.parquet(_path(data_dir, EXTRACT)))


def profile_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw column's position, name and the type its values would be read as."""
    return profiling.profile_types(raw_extract(spark, data_dir))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (nulls and missing-value tokens) per raw column."""
    return profiling.profile_null_counts(spark.read.parquet(_path(data_dir, EXTRACT)))


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw rows in line-id order, numbered."""
    return profiling.profile_preview(raw_extract(spark, data_dir))


def profile_first_seen_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct region, category, segment and ship-mode values with the first line id holding each."""
    return profiling.profile_first_seen_values(raw_extract(spark, data_dir))


# Cleaning steps.

def parse_dates_dayfirst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line id with its order and ship dates parsed from day-first text."""
    return cleaning.parse_dates_dayfirst(raw_extract(spark, data_dir)).select("row_id", "order_date", "ship_date")


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the extract once headers are renamed and dates parsed."""
    return cleaning.drop_duplicate_rows(cleaning.conform(raw_extract(spark, data_dir)))


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows that have an order date, an amount, a region and a category.

    An impossible date fails the query wherever it stands, also in a row that would be dropped.
    """
    conformed = cleaning.conform(raw_extract(spark, data_dir))
    return cleaning.flagged_copies(conformed).filter(~F.col(cleaning.LACKING)).select(*conformed.columns)


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept row's amount text and the number it holds, rounded to cents (junk is null)."""
    kept = drop_missing_required(spark, data_dir)
    return cleaning.coerce_amount(kept.withColumn("sales_text", F.col("sales"))).select("row_id", "sales_text", "sales")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, repeats dropped, rows lacking a required value and rows kept."""
    return cleaning.cleaning_audit(raw_extract(spark, data_dir))


def _job(spark: SparkSession, data_dir: str, name: str) -> Run:
    return next_run(spark, output_root(spark, name), _path(data_dir, EXTRACT))


def _cleaned(spark: SparkSession, data_dir: str) -> jobs.CleanOutputs:
    """Run the cleaning job and publish the clean table and the quarantine table beside it."""
    run = _job(spark, data_dir, "clean_sales")
    out = jobs.clean_sales_job(spark, raw_extract(spark, data_dir), run)
    run.commit()
    return out


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the raw lines it dropped or kept with an unreadable amount, with the reason."""
    return jobs.read_quarantine_table(spark, _cleaned(spark, data_dir).quarantine)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the clean table."""
    return jobs.read_clean_table(spark, _cleaned(spark, data_dir).clean)


def conform_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean sales with one spelling per label, and list which text became which label."""
    run = _job(spark, data_dir, "conform_labels")
    cleaned = jobs.read_clean_table(spark, jobs.clean_sales_job(spark, raw_extract(spark, data_dir), run).clean)
    spellings = spark.read.parquet(run.write("spellings", labels.label_spellings(cleaned)))
    run.write("conformed_sales", labels.conform_labels(cleaned, spellings))
    run.commit()
    return spellings


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a sales table with customer, product and calendar tables around it, and list what describes each id."""
    run = _job(spark, data_dir, "sales_star_schema")
    cleaned = jobs.read_clean_table(spark, jobs.clean_sales_job(spark, raw_extract(spark, data_dir), run).clean)
    described = spark.read.parquet(run.write("descriptions", star_schema.descriptions(cleaned)))
    for dimension in star_schema.ATTRIBUTES:
        run.write(dimension, star_schema.dimension_table(described, dimension))
    run.write("calendar", star_schema.calendar(cleaned))
    run.write("sales", star_schema.sales_facts(cleaned))
    run.commit()
    return described


def recover_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean sales with the lines whose missing region or category other lines tell, and list all such lines."""
    run = _job(spark, data_dir, "recover_dropped_lines")
    raw = raw_extract(spark, data_dir)
    cleaned = jobs.read_clean_table(spark, jobs.clean_sales_job(spark, raw, run).clean)
    filled = recovery.fill_labels(recovery.recoverable_lines(jobs.conform_extract(raw)), cleaned)
    filled = spark.read.parquet(run.write("filled_lines", cleaning.add_features(cleaning.coerce_amount(filled))))
    run.write("sales_with_recovered", cleaned.unionByName(filled.filter("recovered").select(*cleaned.columns)))
    run.commit()
    return filled.select("row_id", "region", "category", "sales", "recovered")


# Derived columns, one row per distinct order date or per clean line.

def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month number and quarter of each distinct order date."""
    return features.calendar_parts(_dates(spark, data_dir))


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, quarter, weekday and month-year labels of each distinct order date."""
    return features.calendar_labels(_dates(spark, data_dir)).select(
        "order_date", "month_name", "quarter_label", "day_name", "month_year")


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO 8601 week of each distinct order date."""
    return features.iso_week(_dates(spark, data_dir))


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each distinct order date is a Saturday or a Sunday."""
    return features.weekend_flag(_dates(spark, data_dir))


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day of the month and year-month text of each distinct order date."""
    return features.month_bucket(_dates(spark, data_dir))


def shipping_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to shipment for each clean line."""
    return clean(spark, data_dir).select("row_id", "order_date", "ship_date", "shipping_days")


def sale_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small, Medium or Large band of each clean line by amount."""
    return clean(spark, data_dir).select("row_id", "sales", "sale_size")


# Profiles of clean sales.

def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, exact quartiles, minimum and maximum of clean amounts."""
    return profiling.profile_describe(clean(spark, data_dir))


def profile_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As profile_describe with approximate quartiles, in bounded memory."""
    return profiling.profile_describe_approx(clean(spark, data_dir))


def profile_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct region, category, segment and ship-mode values of clean sales, ranked."""
    return profiling.profile_distinct_values(clean(spark, data_dir))


def profile_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest clean order date and the days between them."""
    return profiling.profile_date_range(clean(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of the main text columns of clean sales."""
    return profiling.approx_distinct_values(clean(spark, data_dir))


# The trailing window and the forecast.

def trailing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of the six calendar months up to the latest order date."""
    return _window(spark, data_dir)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and order count over the trailing six months."""
    return timeseries.daily_totals(_window(spark, data_dir))


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving average of daily revenue over the trailing window."""
    return timeseries.rolling_average(daily_totals(spark, data_dir)).select("date", "actual_revenue", "rolling_7d_avg")


def daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily revenue (the forecast base) and mean daily orders over observed days."""
    return timeseries.daily_averages(daily_totals(spark, data_dir))


def history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history export: daily totals and moving average, tagged as history."""
    return timeseries.history_rows(daily_totals(spark, data_dir))


def _anchor(spark: SparkSession, data_dir: str):
    return cleaning.latest_order_date(raw_extract(spark, data_dir))


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60 days after the latest order date, numbered."""
    anchor = spark.range(1).select(_anchor(spark, data_dir).alias("anchor"))
    return anchor.filter(F.col("anchor").isNotNull()).select(
        F.explode(timeseries.future_dates(F.col("anchor"))).alias("d")).select("d.day_number", "d.date")


def _forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    bases = timeseries.forecast_bases(daily_totals(spark, data_dir), _anchor(spark, data_dir))
    return timeseries.forecast_rows(bases)


def growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue projected 60 days ahead at simple growth from the mean observed day."""
    return _forecast(spark, data_dir).select("date", "forecast_revenue", "data_type")


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast base, first and last forecast values and the forecast total."""
    return timeseries.forecast_summary(_forecast(spark, data_dir))


def combine_history_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily history followed by the 60-day forecast, tagged by kind."""
    return timeseries.combine_history_forecast(history_window(spark, data_dir), growth_forecast(spark, data_dir))


def fitted_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """A least-squares line through the daily history, projected 60 days ahead."""
    return timeseries.fitted_trend(history_window(spark, data_dir), _anchor(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the growth and fitted-trend forecasts on the last 60 days held out."""
    return timeseries.forecast_backtest(clean(spark, data_dir), _anchor(spark, data_dir))


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts learnt from weekday and yearly patterns, for 60 held-out and 60 future days."""
    return seasonal.seasonal_forecast(clean(spark, data_dir))


def forecast_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extract, write the five exports and return the combined one."""
    run = _job(spark, data_dir, "forecast_exports")
    cleaned = jobs.clean_sales_job(spark, raw_extract(spark, data_dir), run)
    exports = jobs.forecast_exports_job(spark, jobs.read_clean_table(spark, cleaned.clean), run)
    run.commit()
    return jobs.read_export(spark, exports["combined"], "combined")


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh, published at once."""
    run = _job(spark, data_dir, "daily_refresh")
    return jobs.daily_refresh(spark, _path(data_dir, EXTRACT), run.root, run.run_id)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole refresh and return what the dashboard shows of the tables it wrote."""
    run = _job(spark, data_dir, "dashboard_refresh")
    combined = jobs.daily_refresh(spark, _path(data_dir, EXTRACT), run.root, run.run_id)
    written = latest_manifest(spark, run.root)["tables"]
    cleaned = jobs.read_clean_table(spark, written["clean_sales"])
    regions = jobs.read_export(spark, written["region_summary"], "region_summary")
    return dashboard.dashboard_series(combined, reports.category_totals(cleaned), regions, reports.monthly_order_volume(cleaned))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the extract's files that are new since the last call, and return the daily sales by region and category."""
    source = _path(data_dir, EXTRACT)
    root = f"{output_root(spark, 'incremental_refresh')}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    folder, pattern = (source, None) if is_folder(spark, source) else (data_dir, f"{EXTRACT}.parquet")
    incremental.start_incremental_refresh(spark, folder, root, pattern).awaitTermination()
    return incremental.read_daily_sales(spark, root)


# Per-group histories.

def rolling_average_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, order count and seven-row moving average per region."""
    daily = timeseries.daily_totals(_window(spark, data_dir), by=("region",))
    return timeseries.rolling_average(daily, by=("region",)).select(
        "region", "date", "actual_revenue", "order_count", "rolling_7d_avg")


def forecast_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and 60-day growth forecast for every region and category pair."""
    by = ("region", "category")
    daily = timeseries.daily_totals(_window(spark, data_dir), by=by)
    history = timeseries.history_rows(daily, by=by)
    forecast = timeseries.forecast_rows(timeseries.forecast_bases(daily, _anchor(spark, data_dir), by=by))
    return timeseries.combine_history_forecast(history, forecast.drop("base", "day_number"), by=by)


# Summaries.

def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, exact total sales and mean sale over all clean sales."""
    return reports.sales_summary(clean(spark, data_dir))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per month label and category over the trailing six months."""
    return reports.monthly_category_sales(_window(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, count of amounts and mean sale per region over the trailing six months."""
    return reports.region_summary(_window(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sales per category over all clean sales."""
    return reports.category_totals(clean(spark, data_dir))


def monthly_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per calendar month over all clean sales."""
    return reports.monthly_order_volume(clean(spark, data_dir))


def category_totals_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category totals numbered from the smallest."""
    return reports.category_totals_sorted(category_totals(spark, data_dir))


def region_totals_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region summaries numbered from the largest total."""
    return reports.region_totals_sorted(region_summary(spark, data_dir))


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and exact revenue per year and quarter."""
    return reports.quarterly_revenue(clean(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and exact revenue per weekday, with the weekend flag."""
    return reports.weekday_revenue(clean(spark, data_dir))


def sale_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and exact revenue per segment and sale-size band."""
    return reports.sale_size_mix(clean(spark, data_dir))


def shipping_days_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping time per ship mode, with lines shipped before they were ordered."""
    return reports.shipping_days_by_mode(clean(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most revenue and their share of all revenue."""
    return reports.customer_revenue_concentration(clean(spark, data_dir))


def refund_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with negative amounts and their total per month and region."""
    return reports.refund_lines(clean(spark, data_dir))


def weekly_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and exact revenue per ISO week and region over the trailing six months."""
    return reports.weekly_region_revenue(_window(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first order, and how many buy again in each later month."""
    return reports.customer_retention(clean(spark, data_dir))


def year_over_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's revenue per month beside the same month a year earlier."""
    return reports.year_over_year_sales(clean(spark, data_dir), _anchor(spark, data_dir))


def suspected_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that seem to be keyed in more than once, with the revenue they may count twice."""
    return reports.suspected_double_entries(clean(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that customers buy in one order, and how much more often than by chance."""
    return baskets.products_bought_together(clean(spark, data_dir)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", "lift")


def customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's score from 1 to 5 for how recently, how often and for how much they bought."""
    return customers.customer_scores(clean(spark, data_dir))
