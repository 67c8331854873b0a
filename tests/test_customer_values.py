"""The customer value table against its reference SQL, and on small rows with repeats and gaps."""

from __future__ import annotations

from datetime import datetime

import pytest

from tablelens.jobs.customers import CUSTOMER_VALUE_SQL, customer_value_table
from tablelens.operators.customers import customer_values
from tests.helpers import assert_same_rows, duck_query


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_table_equals_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same_rows(customer_value_table(spark, data).toPandas(), duck_query(data, CUSTOMER_VALUE_SQL))


def test_repeats_gaps_and_strangers(spark):
    day = datetime(2024, 1, 2)
    roster = spark.createDataFrame([(1,), (1,), (2,), (3,)], "customer_id bigint")
    purchases = spark.createDataFrame(
        [(10, 1, day, 5.0), (10, 1, day, 5.0), (11, 1, day, -2.0), (12, 2, day, float("nan")), (13, 9, day, 1e9), (14, 1, None, float("inf"))],
        "purchase_id bigint, customer_id bigint, purchase_ts timestamp_ntz, purchase_amount double")
    loans = spark.createDataFrame([(20, 3, None), (20, 3, True), (21, 3, False)], "loan_id bigint, customer_id bigint, is_fraud boolean")
    links = spark.createDataFrame([(2, 2), (2, 7), (2, 7), (2, 1), (2, None)], "src_customer_id bigint, dst_customer_id bigint")
    rows = {r[0]: tuple(r)[1:] for r in customer_values(roster, purchases, loans, links).collect()}
    assert rows == {
        1: (3, 3.0, 1.5, day, 0, 0, 0, "Tier 1 (Bottom)"),
        2: (1, None, None, day, 0, 0, 2, None),
        3: (0, None, None, None, 2, 1, 0, None),
    }
    empty = customer_values(roster, purchases.limit(0), loans.limit(0), links.limit(0))
    assert {tuple(r)[1:] for r in empty.collect()} == {(0, None, None, None, 0, 0, 0, None)}
