"""Reports read the stored global orders until something new lands."""

import re

from pyspark.sql import functions as F

from salesloom.plans import conform
from tests.test_plans import _plan


def test_orders_are_rebuilt_only_after_a_landing(spark, sf001, tmp_path):
    for feed in ("feed_india", "feed_usa", "feed_france"):
        spark.read.parquet(f"{sf001}/{feed}.parquet").where("hash(source_file) % 2 = 0").write.parquet(f"{tmp_path}/{feed}.parquet")
    first = conform.stored_orders(spark, str(tmp_path))
    again = conform.stored_orders(spark, str(tmp_path))
    assert set(again.inputFiles()) == set(first.inputFiles()) and "feed_" not in _plan(again)
    assert "SortAggregate" not in _plan(again) and not re.search(r"\bExchange\b", _plan(again))

    rest = spark.read.parquet(f"{sf001}/feed_usa.parquet").where("hash(source_file) % 2 <> 0")
    rest.write.mode("append").parquet(f"{tmp_path}/feed_usa.parquet")
    new = conform.stored_orders(spark, str(tmp_path)).drop("insert_dts")
    want = conform.global_orders(spark, str(tmp_path)).drop("insert_dts")
    assert new.count() > first.count()
    assert new.exceptAll(want).count() == 0 and want.exceptAll(new).count() == 0
