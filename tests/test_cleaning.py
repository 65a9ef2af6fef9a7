"""Cleaning, means and sessions on rows written for one rule each."""

from types import SimpleNamespace

import pytest

from crankset.plans import labels_views, price_analytics
from crankset.session import checkpoint_root

CONTACTS = ("customer_id int, first_name string, last_name string, phone string, email string, city string, "
            "state string")


def test_contacts_lose_all_outer_white_space_and_stay_clean(spark):
    rows = [(1, "\t Ann\n", " Lee\u00a0", "+1 (5) 55", "\r\nA@B.C ", "\n new  YORK\t", "\tny "),
            (2, None, "", None, None, "élan", None)]
    once = labels_views.clean_contacts(spark.createDataFrame(rows, CONTACTS))
    assert [tuple(r) for r in once.collect()] == [
        (1, "Ann", "Lee", "New  York", "NY", "a@b.c", "1555"), (2, None, "", "Élan", None, None, None)]
    again = labels_views.clean_contacts(once.withColumnRenamed("phone_digits", "phone"))
    assert again.collect() == once.collect()


def test_means_are_not_rounded_before_they_are_compared(spark, tmp_path):
    table = (spark.range(1_999_999).selectExpr("1 as category_id", "1500.00BD as list_price")
             .union(spark.sql("select 1, 1500.01BD union all select 2, 1500.00BD union all select 3, null")))
    table.selectExpr("category_id", "cast(list_price as decimal(10,2)) as list_price").write.parquet(
        f"{tmp_path}/products.parquet")
    row, = price_analytics.pricey_categories(spark, str(tmp_path)).collect()
    assert row.category_id == 1 and 1500 < row.avg_price < 1500.00001
    means = {r.category_id: r.mean_price for r in price_analytics.price_statistics(spark, str(tmp_path)).collect()}
    assert 1500 < means[1] < 1500.00001 and means[2] == 1500 and means[3] is None


def test_a_cluster_session_needs_a_shared_folder():
    def session(master, folder=None):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: folder))

    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(session(master))
    assert checkpoint_root(session("yarn", "hdfs:///shared")) == "hdfs:///shared"
