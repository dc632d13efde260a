"""Scores that rank customers by what they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import partial_sums, total_of_parts
from tillroll.operators.profiling import counted_by_range, values_at
from tillroll.session import written_table

#: Each score and the figure that it ranks.
SCORES = {"recency_score": "last_order_date", "frequency_score": "orders", "revenue_score": "revenue"}


def customer_totals(clean: DataFrame) -> DataFrame:
    """Latest order date, distinct orders and exact revenue of every customer; lines without a customer are left out.

    Lines are reduced to orders first, so a customer with very many lines is spread over tasks.
    """
    known = clean.filter(F.col("customer_id").isNotNull())
    orders = known.groupBy("customer_id", "order_id").agg(F.max("order_date").alias("last"), *partial_sums("sales"))
    return orders.groupBy("customer_id").agg(
        F.max("last").alias("last_order_date"), F.count("order_id").alias("orders"), total_of_parts().alias("revenue"))


def customer_scores(clean: DataFrame, levels: int = 5) -> DataFrame:
    """``customer_totals`` with a score from 1 to ``levels`` (best) for each of the three figures.

    A score is floor(levels * worse / customers) + 1, where ``worse`` counts the customers with a strictly worse figure.
    It rises where a figure passes that of the customer at each fifth of the ranking, so those few figures decide every
    score and no task ranks all customers.
    """
    customers = written_table(customer_totals(clean), "customers")

    def score(name: str) -> Column:
        _, bounds = values_at(counted_by_range(customers, name), lambda n: [-(-n * k // levels) - 1 for k in range(1, levels)])
        return sum(((F.col(name) > bound).cast("int") for bound in bounds), F.lit(1))

    return customers.select("*", *(score(figure).alias(name) for name, figure in SCORES.items()))
