"""The four reports on a hand-built example of 17 orders, row by row and in order.

The rows are made up for the test. They cover: two payments on one order, a
purchase one minute before midnight, delivery on the promised day after
00:00, a second buyer record of one person, missing milestones, a negative
stage, two orders in one month, an order without payment and a canceled
order that still sets "today".
"""

import datetime as dt
from decimal import Decimal

import pytest

from emporium.plans import cohorts, delivery


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M") if s else None


ORDERS = [
    ("o01", "c01", "delivered", "2017-12-31 23:59", "2018-01-01 00:01", "2018-01-03 09:00", "2018-01-10 09:00", "2018-01-10 00:00", ["100.00", "50.00"]),
    ("o02", "c01", "delivered", "2018-01-01 00:01", "2018-01-01 08:00", "2018-01-02 09:00", "2018-01-10 00:00", "2018-01-10 00:00", ["200.00"]),
    ("o03", "c12", "delivered", "2018-06-20 10:00", "2018-06-20 11:00", "2018-06-22 09:00", "2018-06-28 09:00", "2018-07-05 00:00", ["300.00"]),
    ("o04", "c02", "delivered", "2018-06-10 10:00", None, "2018-06-12 09:00", "2018-06-15 09:00", "2018-06-25 00:00", ["20.00"]),
    ("o05", "c03", "delivered", "2017-11-05 10:00", "2017-11-08 10:00", "2017-11-07 09:00", "2017-11-25 09:00", "2017-11-20 00:00", ["30.00"]),
    ("o06", "c04", "delivered", "2017-11-20 10:00", "2017-11-20 11:00", "2017-11-22 09:00", None, "2017-12-05 00:00", ["40.00"]),
    ("o07", "c05", "delivered", "2018-04-15 10:00", "2018-04-16 10:00", "2018-04-18 09:00", "2018-05-02 09:00", "2018-04-30 00:00", ["60.01"]),
    ("o08", "c06", "delivered", "2018-01-15 10:00", "2018-01-15 11:00", None, "2018-01-25 09:00", "2018-01-30 00:00", ["10.00"]),
    ("o09", "c07", "delivered", "2018-05-10 10:00", "2018-05-10 11:00", "2018-05-11 09:00", "2018-05-20 09:00", None, ["120.00"]),
    ("o10", "c08", "delivered", "2017-12-05 10:00", "2017-12-05 11:00", "2017-12-07 09:00", "2017-12-15 09:00", "2017-12-20 00:00", ["35.00", "35.00"]),
    ("o11", "c08", "delivered", "2017-12-20 10:00", "2017-12-21 11:00", "2017-12-27 09:00", "2018-01-08 09:00", "2018-01-05 00:00", ["80.00"]),
    ("o12", "c09", "delivered", "2018-01-10 10:00", "2018-01-10 11:00", "2018-01-12 09:00", "2018-01-19 09:00", "2018-01-25 00:00", ["45.00"]),
    ("o13", "c09", "delivered", "2018-03-10 10:00", "2018-03-10 11:00", "2018-03-13 09:00", "2018-03-21 09:00", "2018-03-25 00:00", ["45.00"]),
    ("o14", "c10", "delivered", "2017-12-10 10:00", "2017-12-11 11:00", "2017-12-14 09:00", "2018-01-09 09:00", "2018-01-05 00:00", ["150.00"]),
    ("o15", "c10", "delivered", "2018-05-25 10:00", "2018-05-25 11:00", "2018-05-28 09:00", "2018-06-14 09:00", "2018-06-20 00:00", ["250.00"]),
    ("o16", "c11", "delivered", "2017-11-01 10:00", "2017-11-01 11:00", "2017-11-03 09:00", "2017-11-21 09:00", "2017-11-25 00:00", []),
    ("o17", "c02", "canceled", "2018-06-30 10:00", None, None, None, "2018-07-15 00:00", ["999.00"]),
]

STATES = {**{f"c0{i}": "SP" for i in range(1, 5)}, **{c: "RJ" for c in ["c05", "c06", "c07", "c08", "c09", "c12"]}, "c10": "AL", "c11": "AL"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("worked"))
    shoppers = [
        (c, "u01" if c == "c12" else "u" + c[1:], "01037", "sao paulo", STATES[c])
        for c in sorted(STATES)
    ]
    spark.createDataFrame(
        shoppers,
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
    ).coalesce(1).write.parquet(f"{root}/shoppers.parquet")
    orders = [(o, c, s, ts(p), ts(a), ts(k), ts(d), ts(e)) for o, c, s, p, a, k, d, e, _ in ORDERS]
    spark.createDataFrame(
        orders,
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    ).coalesce(1).write.parquet(f"{root}/purchase_orders.parquet")
    payments = [
        (o, i + 1, "credit_card", 1, Decimal(v)) for o, *_, pays in ORDERS for i, v in enumerate(pays)
    ]
    spark.createDataFrame(
        payments,
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(10,2)",
    ).coalesce(1).write.parquet(f"{root}/payments.parquet")
    return root


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cohort_retention_matrix(spark, folder):
    assert rows(cohorts.cohort_retention_matrix_job(spark, folder)) == [
        ("2017-11-01", 3, 0, 0, 0, 0, 0),
        ("2017-12-01", 3, 1, 0, 0, 0, 1),
        ("2018-01-01", 2, 0, 1, 0, 0, 0),
        ("2018-04-01", 1, 0, 0, 0, 0, 0),
        ("2018-05-01", 1, 0, 0, 0, 0, 0),
        ("2018-06-01", 1, 0, 0, 0, 0, 0),
    ]


def test_logistics_performance(spark, folder):
    assert rows(delivery.logistics_performance_job(spark, folder, min_orders=0)) == [
        ("SP", 4, 11.0, 2, 50.0, 1.3, 0.7, 9.0),
        ("AL", 3, 23.3, 1, 33.33, 0.3, 2.7, 20.3),
        ("RJ", 7, 12.0, 2, 28.57, 0.3, 2.8, 9.2),
    ]
    assert [r[0] for r in rows(delivery.logistics_performance_job(spark, folder, min_orders=3))] == ["SP", "RJ"]
    assert rows(delivery.logistics_performance_job(spark, folder)) == []
