"""Customer scores, baskets, the star schema and recovered lines on made-up lines with known answers."""

import datetime as dt
import random

from made_up import extract, tables
from oracle import rows_of
from tillroll.operators import cleaning
from tillroll.operators.baskets import products_bought_together
from tillroll.operators.customers import customer_scores
from tillroll.plans import jobs, sales
from tillroll.sources.publish import latest_manifest


def clean(spark, rows):
    return cleaning.clean_sales(extract(spark, rows))


def test_scores_count_the_customers_with_a_worse_figure(spark):
    pick = random.Random(3)
    lines = [{"customer_id": str(pick.randrange(37)), "order_id": str(pick.randrange(60)), "sales": str(pick.choice([1, 2, 2.5, -1, "junk"])),
              "order_date": f"{pick.randrange(1, 9)}/1/2021"} for _ in range(150)]
    got = customer_scores(clean(spark, lines + [{"customer_id": None, "sales": "1000"}])).collect()
    assert {r.customer_id for r in got} == {line["customer_id"] for line in lines}
    for figure, score in (("last_order_date", "recency_score"), ("orders", "frequency_score"), ("revenue", "revenue_score")):
        values = [r[figure] for r in got]
        assert [r[score] for r in got] == [5 * sum(other < value for other in values) // len(values) + 1 for value in values]


def test_scores_of_one_and_of_no_customer(spark):
    got = customer_scores(clean(spark, [{"order_id": None, "sales": "junk"}])).collect()
    assert [tuple(r) for r in got] == [("x", dt.date(2021, 1, 4), 0, 0.0, 1, 1, 1)]
    assert customer_scores(clean(spark, [])).collect() == []


def test_products_in_one_order(spark):
    orders = {"1": "aabé", "2": "ba", "3": "a", "4": "é", None: "ab"}
    lines = [{"order_id": order, "product_id": product} for order, products in orders.items() for product in products]
    pairs = products_bought_together(clean(spark, lines)).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", "lift")
    assert rows_of(pairs.collect()) == rows_of([("a", "b", 2, 3, 2, 2 * 4 / 6), ("a", "é", 1, 3, 2, 4 / 6), ("b", "é", 1, 2, 2, 1.0)])


def published(spark, monkeypatch, scratch, query, lines):
    """What a query returns, and the tables it publishes."""
    monkeypatch.setattr(sales, "output_root", lambda spark, name: f"{scratch}/published/{name}")
    rows = getattr(sales, query)(spark, tables(spark, f"{scratch}/in", lines)).collect()
    return rows, latest_manifest(spark, f"{scratch}/published/{query}")["tables"]


def test_customers_and_products_are_described_once(spark, scratch, monkeypatch):
    usual = {"customer_id": "c", "product_id": None, "segment": None}
    lines = [{**usual, "order_date": day, "customer_name": name, "row_id": row}
             for day, name, row in [("1/2/2021", "new", 1), ("1/2/2021", "newer", 2), ("1/2/2021", "also", 2), ("1/1/2021", "old", 9), ("3/2/2021", None, 9)]]
    rows, written = published(spark, monkeypatch, scratch, "sales_star_schema", lines)
    assert rows_of(rows) == rows_of([("customer", "c", "customer_name", "also", 4), ("customer", "c", "segment", None, 0)])
    assert [tuple(r) for r in spark.read.parquet(written["customer"]).collect()] == [("c", "also", None)]
    assert spark.read.parquet(written["product"]).count() == 0
    days = spark.read.parquet(written["calendar"]).orderBy("order_date").collect()
    assert [r.order_date for r in days] == [dt.date(2021, 1, 1) + dt.timedelta(n) for n in range(33 + 1 + 60)]
    assert (days[3].day_name, days[3].week_num, days[3].is_weekend, days[3].month_year) == ("Monday", 1, False, "Jan 2021")
    facts = spark.read.parquet(written["sales"])
    assert facts.count() == len(lines) and not {"customer_name", "segment", "category"} & set(facts.columns)


def test_missing_labels_come_from_clean_lines_of_the_same_state_or_product(spark, scratch, monkeypatch):
    known = [{"state": "s", "region": region, "product_id": "p", "category": "k"} for region in ("b", "b", "a", "a", "c")]
    lost = [{"state": "s", "region": None, "product_id": "q", "category": "own", "sales": "2.345"},
            {"state": "s", "region": None, "product_id": "q", "category": None},
            {"state": "t", "region": "kept", "product_id": "p", "category": None, "sales": "junk"},
            {"state": None, "region": None}, {"region": None, "order_date": None}, {"category": None, "sales": None}]
    rows, written = published(spark, monkeypatch, scratch, "recover_dropped_lines", known + lost)
    assert rows_of(rows) == rows_of([(5, "a", "own", 2.35, True), (6, "a", None, 1.0, False), (7, "kept", "k", None, True), (8, None, "x", 1.0, False)])
    everything = jobs.read_clean_table(spark, written["sales_with_recovered"])
    assert sorted(r.row_id for r in everything.collect()) == [0, 1, 2, 3, 4, 5, 7]
    assert everything.filter("row_id = 7").first().sale_size == "Large"
