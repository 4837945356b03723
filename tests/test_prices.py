"""List prices over time, against a plain replay of small made-up changes."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.operators.history import held_until, in_force
from quarry.plans import prices
from tests.conftest import assert_same_rows, data_dir

DAY = dt.datetime(2024, 5, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_discounts_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(prices.sale_discounts(spark, folder), prices.SALE_DISCOUNTS_SQL, folder)


def _changes():
    """Made-up changes: several a day, days without any, ties in time and values that end."""
    return [(key, DAY + dt.timedelta(hours=(i * 7 * key) % 97 // 2 * 2), i, None if i % 5 == 0 else float(i))
            for key in (1, 2, 3) for i in range(20)]


def test_value_in_force_equals_a_replay(spark):
    changes = _changes()
    asks = [(key, DAY + dt.timedelta(hours=hour), hour) for key in (1, 2, 3, 4) for hour in range(-5, 130, 3)]
    got = in_force(spark.createDataFrame(asks, "key int, at timestamp_ntz, hour int"), "at",
                   spark.createDataFrame(changes, "key int, since timestamp_ntz, n int, value double"),
                   "since", "key", "value", "n").collect()
    want = set()
    for key, at, hour in asks:
        past = sorted(c[1:] for c in changes if c[0] == key and c[1] <= at)
        want.add((key, at, hour, past[-1][2] if past else None))
    assert len(got) == len(asks) and {tuple(r) for r in got} == want


def test_each_change_ends_at_the_next(spark):
    changes = _changes()
    got = held_until(spark.createDataFrame(changes, "key int, since timestamp_ntz, n int, value double"),
                     "since", "key", "n").collect()
    want = set()
    for key in (1, 2, 3):
        line = sorted((c for c in changes if c[0] == key), key=lambda c: c[1:3])
        want |= {(*c, after[1] if after else None) for c, after in zip(line, [*line[1:], None])}
    assert {tuple(r) for r in got} == want


def test_history_leaves_out_times_without_a_price(spark):
    products = spark.createDataFrame([(1, 5.0), (2, None)], "product_id long, list_price double")
    hour = dt.timedelta(hours=1)
    # Made-up changes; the last one is unreadable.
    updates = spark.createDataFrame(
        [(1, DAY, "delete", 1, None, None), (2, DAY + hour, "put", 1, "list_price", "7.5"),
         (2, DAY + hour, "put", 1, "list_price", "7.5"), (3, DAY + 50 * hour, "put", 1, "stock", "3"),
         (4, DAY + 60 * hour, "put", 1, "list_price", "8"), (5, DAY + 70 * hour, "put", 2, "list_price", "9,5")],
        "change_id long, changed_at timestamp_ntz, op string, product_id long, field string, value string")
    rows = prices.price_history(prices.price_changes(products, updates)).collect()
    assert {tuple(r) for r in rows} == {(1, 5.0, None, DAY), (1, 7.5, DAY + hour, DAY + 60 * hour),
                                        (1, 8.0, DAY + 60 * hour, None)}
