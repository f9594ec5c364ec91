"""Late and repeated sales lines, on hand-made arrivals."""

from __future__ import annotations

import datetime as dt

from gearhouse.plans import arrivals

SCHEMA = "arrival_no bigint, sls_ord_num string, sls_line_no int, sls_order_dt int, sls_sales int, sls_quantity int, sls_price int"


def test_late_lines_within_and_across_blocks(spark):
    far = 3 * arrivals.BLOCK
    rows = [
        (far + 5, "E", 1, 20200110, 8, 1, 8),  # late by 22 days, behind a line three blocks before
        (1, "A", 1, 20200105, 10, 1, 10),
        (3, "B", 1, 20200201, 10, 1, 10),
        (4, "C", 1, 20200201, 10, 1, 10),  # equal dates are not late
        (7, "D", 1, 20200131, 5, 1, 5),  # late by a day
        (2, "X", 1, 0, 99, 1, 99),  # no valid date
        (far + 9, "F", 1, 20200301, 7, 1, 7),
    ]
    got = {r.order_month: tuple(r)[1:] for r in arrivals.late_arrivals(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        dt.date(2020, 1, 1): (3, 2, 13, 22),
        dt.date(2020, 2, 1): (2, 0, None, None),
        dt.date(2020, 3, 1): (1, 0, None, None),
    }


def test_resent_lines(spark):
    rows = [
        (9, "A", 1, 20200105, 10, 1, 10),
        (2, "A", 1, 20200105, 12, 1, 12),  # first to arrive
        (5, "A", 2, 20200105, 10, 1, 10),  # a purchase of its own
        (6, "B", 1, 20200105, None, None, None),
        (7, "B", 1, 20200105, None, None, None),
        (10, None, 1, 20200105, 10, 1, 10),
        (11, None, 1, 20200105, 10, 1, 10),
    ]
    got = {tuple(r) for r in arrivals.check_resent_sales(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("A", 1, 2, 10), ("B", 1, 2, None)}
