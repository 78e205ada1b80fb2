"""Results do not depend on how many partitions the input or the shuffles have."""

from __future__ import annotations

import pytest

from lakeshore.plans import transactions


@pytest.mark.parametrize("job", ["sorted_txns_by_amount", "account_txn_ranks", "currency_fill_groups",
                                 "txn_neighbours", "account_best_run", "matching_payment_pairs",
                                 "partition_partial_sums"])
def test_same_result_for_any_partition_count(spark, odd, job):
    fn = getattr(transactions, job)
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, fn(spark, odd).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
