"""Correct results when one key or one group of copies holds a large share of the rows."""

import datetime as dt
import os
import random

import pytest

from tillroll.operators import cleaning
from tillroll.plans import jobs
from tillroll.sources.extract import RAW_SCHEMA
from tillroll.sources.publish import Run


def _line(row_id, day, customer, sales, order_id=None):
    # A made-up sales line in the extract's text layout.
    date = f"{day.day}/{day.month}/{day.year}"
    return (row_id, order_id or f"OR-{row_id}", date, date, "Ground", customer, "Name", "Retail", "City",
            "State", "01234", "Pacific", f"P-{row_id % 7}", "Apparel", "Hats", "Hat", sales)


def test_hot_customer_and_hot_copies(spark, scratch):
    start = dt.date(2024, 1, 1)
    rng = random.Random(5)
    rows = [_line(i, start + dt.timedelta(days=rng.randrange(300)), "HOT" if i % 3 == 0 else f"CU-{i % 50}",
                  f"{rng.randrange(1, 50000) / 100:.2f}") for i in range(3000)]
    hot = _line(99999, dt.date(2024, 6, 1), "HOT", "12.50")
    rows += [hot] * 20000
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(6)
    run = Run(spark, os.path.join(scratch, "skew"))
    out = jobs.clean_sales_job(spark, raw, run)
    assert out.audit == {"rows_in": 23000, "duplicates_dropped": 19999, "missing_dropped": 0, "rows_out": 3001}
    quarantine = jobs.read_quarantine_table(spark, out.quarantine)
    assert quarantine.filter("reason = 'duplicate' AND row_id = 99999").count() == 19999
    clean = jobs.read_clean_table(spark, out.clean)
    assert clean.filter("customer_id = 'HOT'").count() == 1001
    stored = spark.read.parquet(out.quarantine)
    assert stored.count() == 1 and stored.first().lines == 19999


def _python_day_first(text):
    d, m, y = (int(p) for p in text.split("/"))
    return dt.date(y, m, d)


def test_day_first_parsing_matches_the_calendar(spark):
    rng = random.Random(9)
    texts = set()
    for _ in range(600):
        d, m, y = rng.randrange(1, 32), rng.randrange(1, 13), rng.randrange(1999, 2031)
        texts.add(f"{d}/{m}/{y}" if rng.random() < 0.5 else f"{d:02d}/{m:02d}/{y}")
    valid, invalid = [], []
    for t in sorted(texts):
        try:
            valid.append((t, _python_day_first(t)))
        except ValueError:
            invalid.append(t)
    df = spark.createDataFrame([(t,) for t, _ in valid], "order_date string")
    got = [r.order_date for r in cleaning.parse_dates_dayfirst(df, ("order_date",)).collect()]
    assert got == [want for _, want in valid]
    assert invalid
    for t in invalid[:5]:
        with pytest.raises(Exception, match="day-first"):
            cleaning.parse_dates_dayfirst(spark.createDataFrame([(t,)], "order_date string"),
                                          ("order_date",)).collect()
