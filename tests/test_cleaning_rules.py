"""Cleaning, derived columns and the forecast on small hand-built extracts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, reports, timeseries
from tillroll.sources.extract import read_raw_csv

# A made-up extract in the export's CSV layout: padded and unpadded dates, a
# quoted field with a comma and doubled quotes, missing tokens, a junk amount
# and half-cent ties.
DIRTY_CSV = '''Order ID,Order Date,Ship Date,Ship Mode,Segment,Region,Category, Sub-Category ,Sales
A1,27/02/2018,03/03/2018,Standard,Consumer,East,Furniture,Chairs,10
A2,28/02/2018,03/03/2018,Standard,Consumer,East,Furniture,Chairs,49.964
A2,28/2/2018,3/3/2018,Standard,Consumer,East,Furniture,Chairs,49.964
A2,28/02/2018,,Standard,Consumer,East,Technology,"Phones, ""smart""",49.996
A3,03/03/2018,01/03/2018,Express,Corporate,West,Technology,Copiers,299.999
,04/03/2018,05/03/2018,Express,Corporate,West,Furniture,Tables,0.125
A4,05/03/2018,06/03/2018,Standard,Consumer,West,Furniture,Tables,abc
A5,05/03/2018,06/03/2018,Standard,Consumer,NA,Furniture,Tables,20
A6,05/03/2018,06/03/2018,Standard,Consumer,East,Furniture,Tables,
A7,31/08/2018,04/09/2018,Standard,Consumer,East,Furniture,Chairs,100
'''


@pytest.fixture()
def dirty(spark, scratch):
    path = os.path.join(scratch, "extract.csv")
    with open(path, "w") as fh:
        fh.write(DIRTY_CSV)
    return read_raw_csv(spark, path)


def test_header_is_normalised(dirty):
    assert cleaning.normalize_column_names(dirty).columns[-2] == "sub_category"


def test_audit_counts(dirty):
    row = cleaning.cleaning_audit(dirty).first()
    assert tuple(row) == (10, 1, 2, 7)


def test_clean_rows(dirty):
    clean = cleaning.clean_sales(dirty)
    rows = {(r.order_id, r.category): r for r in clean.collect()}
    assert len(clean.collect()) == 7
    phone = rows[("A2", "Technology")]
    assert phone.sales == 50.0 and phone.sale_size == "Medium" and phone.shipping_days is None
    assert phone.sub_category == 'Phones, "smart"'
    copier = rows[("A3", "Technology")]
    assert (copier.sales, copier.sale_size, copier.is_weekend, copier.shipping_days) == (300.0, "Large", True, -2)
    assert rows[(None, "Furniture")].sales == 0.12
    junk = rows[("A4", "Furniture")]
    assert junk.sales is None and junk.sale_size == "Large"
    assert rows[("A2", "Furniture")].sales == 49.96


def test_daily_history_and_forecast(dirty):
    clean = cleaning.clean_sales(dirty)
    daily = timeseries.daily_totals(timeseries.trailing_months(clean))
    history = timeseries.history_rows(daily).orderBy("date").collect()
    assert [(r.date, r.actual_revenue, r.order_count, r.rolling_7d_avg) for r in history] == [
        (dt.date(2018, 2, 28), 99.96, 2, 99.96),
        (dt.date(2018, 3, 3), 300.0, 1, 199.98),
        (dt.date(2018, 3, 4), 0.12, 0, 133.36),
        (dt.date(2018, 3, 5), 0.0, 1, 100.02),
        (dt.date(2018, 8, 31), 100.0, 1, 100.02),
    ]
    forecast = timeseries.forecast_rows(timeseries.forecast_bases(daily, F.lit(dt.date(2018, 8, 31))))
    got = {r.day_number: (r.date, r.forecast_revenue) for r in forecast.collect()}
    assert got[1] == (dt.date(2018, 9, 1), 100.05) and got[60] == (dt.date(2018, 10, 30), 102.0)
    combined = timeseries.combine_history_forecast(timeseries.history_rows(daily), forecast)
    assert combined.count() == 65
    summary = timeseries.forecast_summary(forecast).first()
    assert summary.base_revenue == pytest.approx(100.016)


def test_region_category_and_month_reports(dirty):
    clean = cleaning.clean_sales(dirty)
    window = timeseries.trailing_months(clean)
    regions = {r.region: tuple(r)[1:] for r in reports.region_summary(window).collect()}
    assert regions == {"East": (199.96, 3, 66.65), "West": (300.12, 2, 150.06)}
    cats = {r.category: r.total_sales for r in reports.category_totals(clean).collect()}
    assert cats == {"Furniture": 160.08, "Technology": 350.0}
    months = {r.month_start.month: r.order_count for r in reports.monthly_order_volume(clean).collect()}
    assert months == {2: 3, 3: 3, 8: 1}


def _one_row(spark, **values):
    cols = ("order_id", "order_date", "ship_date", "ship_mode", "segment", "region", "category", "sales")
    row = tuple(values.get(c, "x") for c in cols)
    return spark.createDataFrame([row], ", ".join(f"{c} string" for c in cols))


@pytest.mark.parametrize("text", ["31/02/2017", "2021-01-04", "4/1/21", "004/01/2021"])
def test_bad_day_first_date_fails_the_job(spark, text):
    raw = _one_row(spark, order_date=text, ship_date="01/01/2021", sales="1")
    with pytest.raises(Exception, match="day-first"):
        cleaning.clean_sales(raw).collect()


def test_iso_week_and_weekend(spark):
    raw = spark.createDataFrame([("31/12/2018",), ("01/01/2016",), ("06/01/2024",)], "order_date string")
    rows = cleaning.parse_dates_dayfirst(raw, ("order_date",)).select(
        "order_date", F.weekofyear("order_date").alias("w"), F.year("order_date").alias("y")).collect()
    weeks = {r.order_date: (r.y, r.w) for r in rows}
    assert weeks[dt.date(2018, 12, 31)] == (2018, 1)
    assert weeks[dt.date(2016, 1, 1)] == (2016, 53)


@pytest.mark.parametrize("text,value", [
    ("0.125", 0.12), ("1.015", 1.01), ("8.345", 8.35), ("1.2e3", 1200.0), (" 12.5 ", 12.5),
    (".5", 0.5), ("-3", -3.0), ("49.996", 50.0), ("+7.", 7.0),
    ("abc", None), ("12d", None), ("1,234.50", None), ("$45.00", None), ("0x1F", None),
    ("45.00.1", None), ("--", None), ("TBD", None), ("Infinity", None),
])
def test_amount_coercion(spark, text, value):
    df = spark.createDataFrame([(text,)], "sales string")
    assert cleaning.coerce_amount(df).first().sales == value


def test_rolling_average_drops_oldest_row(spark):
    days = [(dt.date(2024, 1, d), float(d), 1) for d in range(1, 10)]
    daily = spark.createDataFrame(days, "date date, actual_revenue double, order_count bigint")
    got = {r.date.day: r.rolling_7d_avg for r in timeseries.rolling_average(daily).collect()}
    assert got[7] == 4.0 and got[8] == 5.0 and got[9] == 6.0


def test_cutoff_clamps_to_month_end():
    assert timeseries.cutoff_date(dt.date(2024, 8, 31)) == dt.date(2024, 2, 29)
    assert timeseries.cutoff_date(dt.date(2023, 8, 31)) == dt.date(2023, 2, 28)
    assert timeseries.cutoff_date(dt.date(2024, 2, 28)) == dt.date(2023, 8, 28)


def test_empty_extract_gives_empty_outputs(spark):
    raw = _one_row(spark, order_date="01/01/2021", ship_date="01/01/2021", sales="1").limit(0)
    clean = cleaning.clean_sales(raw)
    assert clean.count() == 0
    daily = timeseries.daily_totals(timeseries.trailing_months(clean))
    anchor = clean.agg(F.max("order_date")).scalar()
    forecast = timeseries.forecast_rows(timeseries.forecast_bases(daily, anchor))
    assert forecast.count() == 0
    assert tuple(timeseries.forecast_summary(forecast).first()) == (None, None, None, None)
    assert tuple(cleaning.cleaning_audit(raw).first()) == (0, 0, 0, 0)
