"""Laws that hold between queries, under repartitioning, and against brute force."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tillroll.functions.money import round_cents
from tillroll.operators import cleaning, reports, timeseries
from tillroll.plans import sales


def _cents(rows, col):
    return sum(Decimal(str(r[col])) for r in rows)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_totals_agree_across_summaries(spark, tables):
    data_dir = f"{data_root()}/{tables}"
    daily = sales.daily_totals(spark, data_dir).collect()
    regions = sales.region_summary(spark, data_dir).collect()
    months = sales.monthly_category_sales(spark, data_dir).collect()
    window = sales.trailing_months(spark, data_dir)
    exact = window.agg(F.sum(F.col("sales").cast("decimal(38,2)"))).first()[0] or Decimal(0)
    assert _cents(daily, "actual_revenue") == _cents(regions, "total_sales") == _cents(months, "monthly_sales") == exact
    assert sum(r.order_count for r in regions) == window.filter(F.col("sales").isNotNull()).count()
    combined = sales.combine_history_forecast(spark, data_dir)
    assert combined.count() == len(daily) + 60
    assert combined.select("date").distinct().count() == combined.count()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_audit_law(spark, tables):
    a = sales.cleaning_audit(spark, f"{data_root()}/{tables}").first()
    assert a.rows_in == a.duplicates_dropped + a.missing_dropped + a.rows_out
    q = {r.reason: r["count"] for r in sales.quarantine_invalid_lines(spark, f"{data_root()}/{tables}")
         .groupBy("reason").count().collect()}
    assert q.get("duplicate", 0) == a.duplicates_dropped and q.get("missing_required", 0) == a.missing_dropped


def test_results_do_not_depend_on_partitioning(spark):
    data_dir = f"{data_root()}/odd"
    before = sorted(sales.history_window(spark, data_dir).collect())
    kpis_before = sorted(sales.region_summary(spark, data_dir).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        raw = sales.raw_extract(spark, data_dir).repartition(5)
        clean = cleaning.clean_sales(raw)
        window = timeseries.trailing_months(clean)
        after = sorted(timeseries.history_rows(timeseries.daily_totals(window)).collect())
        kpis_after = sorted(reports.region_summary(window).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after and kpis_before == kpis_after


def test_cent_rounding_matches_numpy(spark):
    rng = random.Random(11)
    values = [round(rng.uniform(-5000, 5000), rng.choice([2, 3, 4])) for _ in range(3000)]
    values += [0.125, 1.015, 8.345, 10.005, 2.675, -0.125, 1e-9, 49.995]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_cents("x")).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_expanding_counts_splits_large_groups_exactly(spark):
    df = spark.createDataFrame([(1, 100), (2, 7), (3, 1), (4, 0)], "row_id bigint, n bigint")
    rows = cleaning.expand_counts(df, "n", per_task=7).collect()
    counts = {}
    for r in rows:
        counts[r.row_id] = counts.get(r.row_id, 0) + 1
    assert counts == {1: 100, 2: 7, 3: 1}


def test_moving_average_window_only_sees_daily_rows(spark):
    plan = sales.history_window(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    window_at = plan.index("Window [")
    assert "HashAggregate" in plan[window_at:]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_backtest_against_brute_force(spark, tables):
    import datetime as dt
    data_dir = f"{data_root()}/{tables}"
    clean = sales.clean(spark, data_dir)
    rows = clean.select("order_date", "order_id", "sales").collect()
    anchor = max(r.order_date for r in rows)
    split = anchor - dt.timedelta(days=60)
    cutoff = timeseries.cutoff_date(split)

    def daily(lo, hi, lo_inclusive):
        out = {}
        for r in rows:
            d = r.order_date
            if (d >= lo if lo_inclusive else d > lo) and d <= hi:
                out[d] = out.get(d, Decimal(0)) + (Decimal(str(r.sales)) if r.sales is not None else 0)
        return {d: float(v) for d, v in out.items()}

    train, actual = daily(cutoff, split, True), daily(split, anchor, False)
    base = sum(Decimal(str(v)) for v in train.values()) / len(train)
    first = min(train)
    t = np.array([(d - first).days for d in sorted(train)], dtype=float)
    y = np.array([train[d] for d in sorted(train)])
    b, a = np.polyfit(t, y, 1)
    want = {}
    for method in ("growth", "fitted_trend"):
        errs, pct = [], []
        for d, act in actual.items():
            i = (d - split).days
            pred = float(np.round(float(base) * (1 + 0.00033 * i), 2)) if method == "growth" \
                else float(np.round(a + b * (d - first).days, 2))
            errs.append(pred - act)
            if act > 0:
                pct.append(abs(pred - act) / act)
        want[method] = (len(errs), np.mean(np.abs(errs)), np.mean(errs), np.mean(pct))
    got = {r.method: r for r in sales.forecast_backtest(spark, data_dir).collect()}
    for method, (n, mae, bias, mape) in want.items():
        r = got[method]
        assert r.days == n
        assert r.mae == pytest.approx(mae, abs=0.006) and r.bias == pytest.approx(bias, abs=0.006)
        assert r.mape == pytest.approx(mape, abs=1e-5)


def test_as_of_window_stays_within_its_bounds(spark):
    import datetime as dt
    clean = sales.clean(spark, f"{data_root()}/odd")
    as_of = dt.date(2024, 8, 31)
    window = timeseries.trailing_months(clean, as_of=as_of)
    lo, hi = window.agg(F.min("order_date"), F.max("order_date")).first()
    assert lo >= dt.date(2024, 2, 29) and hi <= as_of
    assert window.count() == clean.filter(F.col("order_date").between(dt.date(2024, 2, 29), as_of)).count()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_split_parts_partition_the_series(spark, tables):
    from tillroll.operators import dashboard
    from tillroll.sources.series import read_series
    series = read_series(spark, f"{data_root()}/{tables}/bi_daily_series.parquet")
    history, forecast = dashboard.split_parts(series)
    tagged = {r.part: r["count"] for r in dashboard.split_series(series).groupBy("part").count().collect()}
    assert history.count() == tagged.get("history", 0) and forecast.count() == tagged.get("forecast", 0)
    assert history.count() + forecast.count() == series.count()
