"""Summaries of clean sales for reports and charts.

Every summary is one hash aggregation: Spark sums each input partition first
and shuffles one row per group and partition, so hot keys (a customer or a
region holding a large share of the lines) cost no more than cold ones. Money
totals are exact decimal sums of cent amounts (``exact_sum``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_mean, exact_sum, partial_sums, round_cents, total_of_parts
from tillroll.operators.ranking import number_rows
from tillroll.sources.extract import RAW_COLUMNS


def sales_summary(clean: DataFrame) -> DataFrame:
    """Lines, exact total sales and mean sale per non-null amount."""
    return clean.agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("sales").alias("total_sales"),
        exact_mean("sales").alias("avg_sale"),
    )


def monthly_category_sales(window: DataFrame) -> DataFrame:
    """Sales per month label and category, rounded to cents."""
    return window.groupBy("month_year", "category").agg(round_cents(exact_sum("sales")).alias("monthly_sales"))


def region_summary(window: DataFrame) -> DataFrame:
    """Per region: total sales, count of non-null amounts and mean amount, in cents."""
    total = exact_sum("sales")
    count = F.count("sales")
    return window.groupBy("region").agg(
        round_cents(total).alias("total_sales"),
        count.alias("order_count"),
        round_cents(F.try_divide(total, count.cast("double"))).alias("avg_order_value"),
    )


def category_totals(clean: DataFrame) -> DataFrame:
    """Exact sales per category over all history."""
    return clean.groupBy("category").agg(exact_sum("sales").alias("total_sales"))


def monthly_order_volume(clean: DataFrame) -> DataFrame:
    """Lines per calendar month, keyed by the month's first day."""
    return clean.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("order_count"))


def sort_by_total(df: DataFrame, key: str, total: str = "total_sales", ascending: bool = True,
                  name: str = "position") -> DataFrame:
    """Number rows 1 to n by ``total`` (ascending or descending); equal totals
    are ordered by ``key`` in code-point order."""
    by_total = F.col(total).asc() if ascending else F.col(total).desc()
    return number_rows(df, [], [by_total, F.col(key).asc_nulls_first()], name)


def category_totals_sorted(totals: DataFrame) -> DataFrame:
    """Category totals numbered from the smallest total; ties by category."""
    return sort_by_total(totals, "category", ascending=True)


def region_totals_sorted(regions: DataFrame) -> DataFrame:
    """Region summaries numbered from the largest total; ties by region."""
    return sort_by_total(regions, "region", ascending=False)


def quarterly_revenue(clean: DataFrame) -> DataFrame:
    """Lines and exact revenue per calendar year and quarter."""
    return clean.groupBy("year", "quarter_label").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("sales").alias("revenue"))


def weekday_revenue(clean: DataFrame) -> DataFrame:
    """Lines and exact revenue per weekday, with the weekend flag."""
    return clean.groupBy("day_name", "is_weekend").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("sales").alias("revenue"))


def sale_size_mix(clean: DataFrame) -> DataFrame:
    """Lines and exact revenue per customer segment and sale-size band."""
    return clean.groupBy("segment", "sale_size").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("sales").alias("revenue"))


def shipping_days_by_mode(clean: DataFrame) -> DataFrame:
    """Per ship mode: lines, lines with a shipping time, mean shipping days and
    lines shipped before they were ordered."""
    d = F.col("shipping_days")
    return clean.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(d).alias("dated_lines"),
        F.avg(d.cast("double")).alias("avg_shipping_days"),
        F.count_if(d < 0).alias("shipped_before_order"),
    )


def customer_revenue_concentration(clean: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers by exact revenue, with their lines and their share
    of all revenue, ranked from the largest (ties by customer id).

    Revenue per customer is one hash aggregation (a customer holding a large
    share of the lines costs no more than others); Spark then keeps only the
    best ``top`` customers of each task before merging them, and the overall
    total is a scalar subquery.
    """
    per_customer = clean.groupBy("customer_id").agg(
        exact_sum("sales").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    total = clean.agg(exact_sum("sales")).scalar()
    order = [F.col("revenue").desc(), F.col("customer_id").asc_nulls_first()]
    best = per_customer.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "revenue", "lines",
        F.try_divide(F.col("revenue"), total).alias("revenue_share"),
    )


def refund_lines(clean: DataFrame) -> DataFrame:
    """Clean lines with a negative amount per month and region: lines and
    their exact total."""
    refunds = clean.filter(F.col("sales") < 0)
    return refunds.groupBy(F.trunc("order_date", "month").alias("month_start"), "region").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("sales").alias("refund_total"))


def weekly_region_revenue(window: DataFrame) -> DataFrame:
    """Lines and exact revenue per ISO week and region.

    The ISO year is the calendar year of the week's Thursday, so 2024-12-30
    falls in week 1 of 2025; weeks at the window's edges are partial.
    """
    d = F.col("order_date")
    thursday = F.date_add(d, F.lit(3) - F.weekday(d))
    return window.groupBy(F.year(thursday).alias("iso_year"), F.weekofyear(d).alias("iso_week"), "region").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("sales").alias("revenue"))


def customer_retention(clean: DataFrame) -> DataFrame:
    """How many customers of each first month buy again in every later month, and for how much.

    Lines are reduced to one row per customer and month before a customer's first month is looked
    up, so a customer with very many lines is at most one row per month there.
    """
    month = F.trunc("order_date", "month").alias("month")
    monthly = clean.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", month).agg(*partial_sums("sales"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = monthly.withColumn("cohort_month", first).groupBy("cohort_month", since).agg(
        F.count(F.lit(1)).alias("active_customers"), total_of_parts().alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")


def year_over_year_sales(clean: DataFrame, anchor: Column) -> DataFrame:
    """Each category's revenue per month beside that of the same month a year earlier.

    A month appears if the category has lines in it or a year before, up to the month of ``anchor``, the latest
    order date. Every monthly figure is counted for its own month and for the one a year later.
    """
    month = F.trunc("order_date", "month").alias("month")
    monthly = clean.groupBy("category", month).agg(exact_sum("sales").alias("revenue"))
    none = F.lit(None).cast("double")

    def at(when: Column, revenue: Column, previous: Column) -> Column:
        return F.struct(when.alias("month_start"), revenue.alias("revenue"), previous.alias("previous_revenue"))

    revenue = F.col("revenue")
    places = F.array(at(F.col("month"), revenue, none), at(F.add_months("month", 12), none, revenue))
    both = monthly.select("category", F.explode(places).alias("at")).select("category", "at.*")
    both = both.filter(F.col("month_start") <= anchor).groupBy("category", "month_start").agg(
        F.coalesce(F.max("revenue"), F.lit(0.0)).alias("revenue"), F.max("previous_revenue").alias("previous_revenue"))
    ratio = F.when(F.col("previous_revenue") != 0, F.col("revenue") / F.col("previous_revenue"))
    return both.withColumn("growth_ratio", ratio)


def suspected_double_entries(clean: DataFrame) -> DataFrame:
    """Lines equal in everything but their line id and amount, with the revenue they may count twice.

    The entry with the largest line id is taken as the valid one; ``excess_revenue`` is that of the others.
    """
    same = [c for c in RAW_COLUMNS if c not in ("row_id", "sales")]
    entries = clean.groupBy(*same, "row_id").agg(F.count(F.lit(1)).alias("n"), *partial_sums("sales"))
    last = F.max_by(F.struct("exact", "large"), "row_id")
    groups = entries.groupBy(*same).agg(
        F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id"), F.sum("n").alias("lines"),
        F.sum("exact").alias("exact"), F.sum("large").alias("large"), last.alias("last"),
    ).filter(F.col("first_row_id") < F.col("last_row_id"))
    nothing = F.lit(0).cast("decimal(38,2)")

    def money(exact: Column, large: Column) -> Column:
        return exact.cast("double") + large

    exact, large = F.coalesce("exact", nothing), F.coalesce("large", F.lit(0.0))
    return groups.select(
        "order_id", "order_date", "customer_id", "product_id", "first_row_id", "last_row_id", "lines",
        money(exact, large).alias("revenue"),
        money(exact - F.coalesce("last.exact", nothing), large - F.coalesce("last.large", F.lit(0.0))).alias("excess_revenue"))
