"""Plan shape where it is the point: filters reach the Parquet scan, top-n
avoids a full sort, per-group top-n limits rows before the shuffle, and the
big join side is not shuffled when the other side is a small table."""

from crankset.plans import catalog_queries as cq
from crankset.plans import join_queries as jq
from crankset.plans import rankings as rk
from crankset.plans import sales_reports as sr


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_and_phone_filters_are_pushed(spark, sf_dir):
    plan = plan_of(cq.customers_in_state_with_phone(spark, sf_dir))
    assert "EqualTo(state,EK)" in plan and "IsNotNull(phone)" in plan
    assert "ReadSchema: struct<first_name:string,last_name:string,phone:string,city:string," \
           "state:string>" in plan


def test_year_filter_is_a_pushed_date_range(spark, sf_dir):
    plan = plan_of(sr.repeat_customers_in_year(spark, sf_dir))
    assert "GreaterThanOrEqual(order_date,2017-01-01)" in plan
    assert "LessThan(order_date,2018-01-01)" in plan


def test_top_n_is_not_a_full_sort(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan_of(cq.dearest_products(spark, sf_dir))


def test_per_group_top_n_limits_before_the_shuffle(spark, sf_dir):
    plan = plan_of(rk.top_spenders_per_month(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lines_stream_past_the_small_products_table(spark, sf_dir):
    plan = plan_of(jq.products_with_sales_left(spark, sf_dir))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_semi_and_anti_joins_meet_distinct_keys(spark, sf_dir):
    """A hot key on the right side of such a join would meet in one task."""
    from crankset.plans import subqueries as sq
    for job in (jq.products_never_ordered, sq.customers_without_orders, sq.recent_buyers_exists,
                sq.stores_without_orders_in_year, sq.states_with_store_and_customer):
        plan = job(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
        right = plan[max(plan.find("Join LeftSemi"), plan.find("Join LeftAnti")):].split("\n")
        depth = right[1].index("+-") if "+-" in right[1] else right[1].index(":-")
        last = next(line for line in reversed(right[1:]) if line[depth:depth + 2] == "+-")
        assert "Aggregate" in last, plan


def test_large_partition_values_are_written_by_several_tasks(spark, tmp_path):
    from crankset.sources.layouts import write_partitioned
    rows = spark.range(300_000, numPartitions=8).selectExpr("uuid() as text", "if(id % 100 = 0, id % 5, 9) as part")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_partitioned(rows, f"{tmp_path}/t", "part")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {p.name: len(list(p.glob("*.parquet"))) for p in (tmp_path / "t").glob("part=*")}
    assert files["part=9"] > 3 and all(n == 1 for name, n in files.items() if name != "part=9")
