"""Made-up extract lines for tests."""

from tillroll.sources.extract import RAW_COLUMNS, RAW_SCHEMA


def extract(spark, rows):
    """An extract with these rows; columns that a row does not name have ordinary values."""
    usual = dict.fromkeys(RAW_COLUMNS, "x") | {"order_date": "04/01/2021", "ship_date": "05/01/2021", "sales": "1"}
    return spark.createDataFrame([tuple({**usual, "row_id": number, **row}[c] for c in RAW_COLUMNS) for number, row in enumerate(rows)], RAW_SCHEMA)


def tables(spark, folder, rows):
    """A folder of tables that holds only the extract."""
    extract(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/store_order_lines.parquet")
    return folder
