"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import written_table


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with the orders of both, of each, and the lift.

    The lift says how many times more often than by chance the two are bought together. Lines without an order or a
    product are left out, and a product counts once for each order. The orders are joined with themselves by order, so
    Spark can split an order with very many products; the pairs of such an order are all part of the result.
    """
    held = clean.select("order_id", "product_id").dropna().distinct()
    held = written_table(held, "baskets")
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    held_counted = held.join(per_product, "product_id")

    def side(name: str) -> DataFrame:
        return held_counted.select("order_id", F.col("product_id").alias(f"product_{name}"), F.col("orders").alias(f"orders_{name}"))

    together = side("a").join(side("b"), "order_id").filter("product_a < product_b")
    pairs = together.groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"), F.max("orders_a").alias("orders_a"), F.max("orders_b").alias("orders_b"))
    orders = held.agg(F.count_distinct("order_id")).scalar()
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.withColumn("lift", F.col("orders_together").cast("double") * orders / by_chance)
