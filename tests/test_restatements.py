"""Revenue that moves after it was first reported, on made-up messages with known answers."""

import datetime as dt

from oracle import rows_of
from tillroll.streaming.feed import LINE_SCHEMA
from tillroll.streaming.restatements import revenue_restatements


def message(number, arrived, changed, row_id, op="upsert", day=None, sales=None):
    values = {"msg_id": number, "arrived_at": dt.datetime(2024, 7, arrived, 23, 59, 59, 999999), "updated_at": dt.datetime(2024, 7, changed),
              "row_id": row_id, "op": op, "order_date": day and dt.date(2024, 6, day), "sales": sales}
    return tuple(values.get(name) for name in LINE_SCHEMA.names)


def test_days_on_which_revenue_moved(spark):
    messages = [
        message(1, 1, 1, 7, day=1, sales=10.0), message(2, 1, 1, 8, day=1, sales=0.125),
        # Corrected to another date, then an older change arrives late, then it is deleted.
        message(3, 3, 3, 7, day=2, sales=12.0), message(4, 4, 2, 7, day=1, sales=99.0), message(5, 5, 5, 7, op="delete"),
        # A change of the shipping alone, and two lines that outweigh each other.
        message(6, 6, 6, 8, day=1, sales=0.12), message(7, 7, 7, 9, day=1, sales=5.0), message(8, 7, 7, 10, day=1, sales=-5.0),
    ]
    got = revenue_restatements(spark.createDataFrame(messages, LINE_SCHEMA)).collect()
    june, july = (lambda day: dt.date(2024, 6, day)), (lambda day: dt.date(2024, 7, day))
    assert rows_of(got) == rows_of([
        (june(1), july(1), 2, 10.12, 10.12), (june(1), july(3), 1, 0.12, -10.0), (june(1), july(7), 3, 0.12, 0.0),
        (june(2), july(3), 1, 12.0, 12.0), (june(2), july(5), 0, 0.0, -12.0)])
    assert revenue_restatements(spark.createDataFrame([], LINE_SCHEMA)).collect() == []
