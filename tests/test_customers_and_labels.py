"""Retention, yearly comparison, double entries and labels on made-up lines with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from made_up import extract, tables
from oracle import rows_of
from tillroll.operators import cleaning, labels, reports
from tillroll.operators.profiling import profile_describe
from tillroll.plans import jobs, sales
from tillroll.sources.extract import read_raw_csv
from tillroll.sources.publish import published_path


def clean(spark, rows):
    return cleaning.clean_sales(extract(spark, rows))


def test_customers_who_buy_again(spark):
    lines = [("a", "31/01/2021", "10"), ("a", "1/2/2021", "abc"), ("a", "28/2/2021", "-2.5"), ("b", "5/1/2021", "1"), ("c", "1/2/2021", "4"),
             ("c", "9/2/2022", "5"), (None, "1/1/2020", "7")]
    got = reports.customer_retention(clean(spark, [{"customer_id": c, "order_date": d, "sales": s} for c, d, s in lines])).collect()
    january, february = dt.date(2021, 1, 1), dt.date(2021, 2, 1)
    assert rows_of(got) == rows_of([
        (january, 0, 2, 2, 1.0, 11.0), (january, 1, 2, 1, 0.5, -2.5), (february, 0, 1, 1, 1.0, 4.0), (february, 12, 1, 1, 1.0, 5.0)])


def test_months_beside_those_a_year_earlier(spark):
    lines = [("x", "5/1/2021", "10"), ("x", "7/3/2021", "4"), ("x", "1/1/2022", "15"), ("y", "9/2/2022", "1"), ("y", "1/2/2021", "0"), ("y", "1/1/2022", "NA")]
    rows = clean(spark, [{"category": c, "order_date": d, "sales": s} for c, d, s in lines if s != "NA"])
    got = reports.year_over_year_sales(rows, F.lit(dt.date(2022, 2, 9))).collect()
    assert rows_of(got) == rows_of([
        ("x", dt.date(2021, 1, 1), 10.0, None, None), ("x", dt.date(2021, 3, 1), 4.0, None, None), ("x", dt.date(2022, 1, 1), 15.0, 10.0, 1.5),
        ("y", dt.date(2021, 2, 1), 0.0, None, None), ("y", dt.date(2022, 2, 1), 1.0, 0.0, None)])


def test_lines_keyed_in_twice(spark):
    same = {"order_id": None, "product_id": "p"}
    rows = [{**same, "row_id": 7, "sales": "2"}, {**same, "row_id": 9, "sales": "3"}, {**same, "row_id": 9, "sales": "junk"}, {**same, "row_id": 4, "sales": "-1"},
            {"order_id": "once", "row_id": 1, "sales": "5"}, {"order_id": "once", "row_id": 1, "sales": "6"}, {"city": "other", "product_id": "p", "order_id": None}]
    got = reports.suspected_double_entries(clean(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(None, dt.date(2021, 1, 4), "x", "p", 4, 9, 4, 4.0, 1.0)]


def test_labels_are_spelled_as_most_rows_spell_them(spark):
    texts = ["Pacific", " Pacific", "pacific", "pacific\t", "PACIFIC", "Süd Ost", "süd ost", "Süd  Ost", " "]
    lines = clean(spark, [{"region": text, "segment": None} for text in texts])
    found = labels.label_spellings(lines)
    got = {r.text: (r.label, r.lines) for r in found.collect() if r.column == "region"}
    assert got == {**{x: ("Pacific", 1) for x in texts[:5]}, "Süd Ost": ("Süd Ost", 1), "süd ost": ("Süd Ost", 1), "Süd  Ost": ("Süd  Ost", 1), " ": ("", 1)}
    once = labels.conform_labels(lines, found)
    assert once.columns == lines.columns and once.filter("segment is null").count() == len(texts)
    assert sorted(r.region for r in once.collect()) == sorted(got[x][0] for x in texts)
    assert rows_of(labels.conform_labels(once, labels.label_spellings(once)).collect()) == rows_of(once.collect())


def test_a_second_call_replaces_what_readers_see(spark, scratch, monkeypatch):
    root = f"{scratch}/published"
    monkeypatch.setattr(sales, "output_root", lambda spark, name: f"{root}/{name}")

    def seen():
        return jobs.read_clean_table(spark, published_path(spark, f"{root}/clean_sales", "clean_sales")).count()

    sales.clean_sales(spark, tables(spark, f"{scratch}/a", [{}]))
    assert seen() == 1
    commit = sales.Run.commit

    def stop(run):
        raise InterruptedError("stopped before its commit")

    monkeypatch.setattr(sales.Run, "commit", stop)
    more = tables(spark, f"{scratch}/b", [{}, {}, {"region": None}])
    with pytest.raises(InterruptedError):
        sales.clean_sales(spark, more)
    assert seen() == 1
    monkeypatch.setattr(sales.Run, "commit", commit)
    # The next call takes up the stopped run, which had written everything.
    monkeypatch.setattr(jobs, "write_cleaning_table", None)
    assert [tuple(r) for r in sales.quarantine_invalid_lines(spark, more).collect()] == [(2, "missing_required")]
    assert seen() == 2


def test_impossible_dates_fail_wherever_they_stand(spark, scratch):
    tables(spark, scratch, [{}, {"ship_date": "31/02/2021", "region": None}])
    for query in (sales.drop_missing_required, sales.coerce_amount):
        with pytest.raises(Exception, match="31/02/2021"):
            query(spark, scratch).collect()


@pytest.mark.parametrize("values", [[5.0], [1.0, 2.0], [3.0] * 900 + [1.0, 2.0, 10.0], [float(x % 701) for x in range(3000)]])
def test_quartiles_from_ranges_of_amounts(spark, values):
    import numpy as np

    row = profile_describe(spark.createDataFrame([(x,) for x in values] + [(None,)], "sales double"))
    assert [row.first()[name] for name in ("p25", "p50", "p75")] == np.quantile(values, [0.25, 0.5, 0.75]).round(2).tolist()


def test_large_csv_is_read_in_parts_and_spanning_quotes_are_refused(spark, scratch):
    lines = [f'{number},"a, ""b"" {number}"' for number in range(4000)]
    with open(f"{scratch}/large.csv", "w") as file:
        file.write("\r\n".join(["Row ID,Name", *lines, ""]))
    with open(f"{scratch}/spanning.csv", "w") as file:
        file.write('Row ID,Name\n1,"two\nlines"\n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        rows = read_raw_csv(spark, f"{scratch}/large.csv")
        assert rows.rdd.getNumPartitions() > 4
        assert rows_of(rows.collect()) == rows_of((str(number), f'a, "b" {number}') for number in range(4000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    with pytest.raises(Exception, match="spans lines"):
        read_raw_csv(spark, f"{scratch}/spanning.csv").collect()
    assert [tuple(r) for r in read_raw_csv(spark, f"{scratch}/spanning.csv", multi_line=True).collect()] == [("1", "two\nlines")]


def test_dashboard_of_few_and_of_no_lines(spark, scratch):
    lines = [{"order_date": "28/2/2021", "sales": "10"}, {"order_date": "1/3/2021", "sales": "-4", "category": "y"}]
    got = {(r.series, r.label): r.value for r in sales.dashboard_refresh(spark, tables(spark, f"{scratch}/few", lines)).collect()}
    assert len(got) == 2 * 3 + 60 + 1 + 2 + 2 + 1 + 2 + 4
    wanted = {("Daily Revenue", "2021-02-28"): 10.0, ("7-Day Rolling Avg", "2021-03-01"): 3.0, ("Forecast Boundary", "2021-03-01"): None,
              ("Monthly Revenue", "2021-03"): -4.0, ("Total Sales by Category", "y"): -4.0, ("Total Sales by Region", "x"): 6.0,
              ("Monthly Order Volume", "2021-02"): 1.0, ("Total Revenue", ""): 6.0, ("Avg Daily Revenue", ""): 3.0, ("Total Orders", ""): 2.0}
    assert {key: got[key] for key in wanted} == wanted
    none = sales.dashboard_refresh(spark, tables(spark, f"{scratch}/none", [])).collect()
    assert rows_of(none) == rows_of([("Total Revenue", "", 0.0), ("Avg Daily Revenue", "", None), ("Total Orders", "", 0.0), ("60-Day Forecast Total", "", None)])
