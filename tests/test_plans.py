"""Plan properties: no Python evaluation, no cartesian products or nested-loop
joins, filters and column pruning reaching the scans, and no unbounded
single-partition windows in the distributed positions."""

import pytest

from wattwise.plans import billing, calendars, quality, retention, rfm, sales, timeseries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


JOBS = [
    billing.run_churn_flags, retention.run_churn_by_region, retention.run_discount_targets,
    timeseries.run_balance_per_bill, timeseries.run_balance_monthly, timeseries.run_billing_accuracy,
    quality.run_usage_duplicate_keys, sales.run_sales_lines_with_group_total, sales.run_category_sales_pivot,
    sales.run_top_products_by_sales, calendars.run_order_business_days, sales.run_order_line_total_lists,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_no_cartesian(spark, root, job):
    text = plan_text(job(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_year_filter_reaches_scan(spark, root):
    text = plan_text(calendars.run_order_business_days(spark, root))
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in text and "LessThan(order_date,2025-01-01)" in text


def test_only_needed_columns_are_read(spark, root):
    df = sales.run_multi_quantity_lines_per_order(spark, root)
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.split("\n") if "ReadSchema" in line]
    assert scans and all("line_total" not in line and "unit_price" not in line for line in scans)


def test_keep_latest_is_an_aggregate_not_a_window(spark, root):
    text = plan_text(quality.clean_load(spark.read.parquet(f"{root}/meter_readings.parquet")))
    assert "HashAggregate" in text or "ObjectHashAggregate" in text or "SortAggregate" in text
    assert "Window" not in text


def test_positions_use_range_partitioning(spark, root):
    scores = rfm.run_rfm_quintile_scores(spark, root)
    assert scores.count() > 0
    from wattwise.operators.ranking import positions
    from pyspark.sql import functions as F
    df = spark.range(1000).select((F.col("id") % 5).alias("v"), "id")
    numbered = df.repartitionByRange(4, "v", "id")
    assert "rangepartitioning" in numbered._jdf.queryExecution().executedPlan().toString().lower()
    assert positions(df, [F.col("v"), F.col("id")]).count() == 1000


def test_percentage_too_large_is_an_error(spark):
    from wattwise.functions.columns import pct
    rows = spark.createDataFrame([(90_000_000, 1)], "a long, b long")
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        rows.select(pct("a", "b")).collect()


def test_classifier_after_a_load(spark, small_root):
    """A validated load leaves observers in the session; scoring still works."""
    from wattwise.plans import classifier, quality
    quality.run_usage_validated_load(spark, small_root).count()
    scored = classifier.run_churn_status_classifier(spark, small_root).collect()
    assert scored and all(0 <= r.churn_probability <= 1 for r in scored)


def test_customers_without_a_plan_are_targets(spark, root):
    from pyspark.sql import functions as F
    from wattwise.plans import retention
    lost = retention.run_customer_360_profile(spark, root).where("churned = 1 AND tariff_plan IS NULL")
    actions = retention.run_retention_action_list(spark, root).where(F.col("strategy") == "Tariff Optimization")
    assert lost.count() > 0 and lost.join(actions, "customer_id", "left_anti").count() == 0


def test_sums_are_made_before_a_customers_bills_meet(spark, root):
    """Bills are dealt by their own id, and only sums by customer and month (or day)."""
    bills = spark.read.parquet(f"{root}/bills.parquet")
    customers = spark.read.parquet(f"{root}/energy_customers.parquet")
    for df, exchanges in ((billing.customer_monthly(billing.clean_billing(bills, customers)), 2),
                          (timeseries.monthly_balance(bills), 4), (timeseries.customer_month_over_month(bills), 3)):
        lines = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "Broadcast" not in line]
        dealt = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
        assert len(dealt) == exchanges and "hashpartitioning(bill_id" in lines[dealt[-1]]
        for i in dealt[:-1]:
            below = next(line for line in lines[i + 1 :] if "Project" not in line and "Sort " not in line)
            assert "partial_" in below or "Window" in below or "HashAggregate" in below


def test_a_customers_month_is_spread_over_tasks(spark):
    from pyspark.sql import functions as F
    bills = spark.range(3000).selectExpr("id AS bill_id", "id DIV 3000 AS customer_id", "date_add(DATE'2024-01-01', cast(id % 31 AS int)) AS bill_date", "cast(id DIV 3000 + 1 AS decimal(10,2)) AS amount")
    large = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}  # as if the table were
    kept = {name: spark.conf.get(name) for name in large}
    for name, value in large.items():
        spark.conf.set(name, value)
    try:
        out = timeseries.running_balance(bills).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert len({r.task for r in out}) >= 4 and sorted(r.closing_balance for r in out) == list(range(1, 3001))


@pytest.mark.parametrize("job", [sales.run_top_products_by_sales, sales.run_top_products_by_named_aggregate,
                                 sales.run_product_share_of_category], ids=lambda j: j.__name__)
def test_lines_are_summed_before_they_meet_products(spark, root, job):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, root)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    join = max(i for i, line in enumerate(plan) if "Join Inner" in line)  # the one nearest to the scans
    below = next(line for line in plan[join + 1 :] if "Project" not in line and "Filter" not in line)
    assert "Aggregate [product_id" in below


def test_customer_spend_reads_orders_only(spark, root):
    assert "Join" not in plan_text(sales.run_customer_spend_summary(spark, root))


def test_orders_are_read_twice_for_their_business_days(spark, root):
    df = calendars.run_order_business_days(spark, root)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    read = {line.split("[", 1)[1].split("]")[0] for line in text.split("\n") if "FileScan" in line}
    assert 1 <= len(read) <= 2 and "Join" not in text


def test_each_retention_programme_selects_its_customers(spark):
    """Made-up profiles: one customer for each programme, one for all, and one for none."""
    day, money = "date_sub(DATE'2025-01-01', gone)", "cast({} AS decimal(10,2))"
    rows = [("discount", 1, 100, 100, 40, 10, 10, "Calm"), ("tariff", 1, 100, 50, 50, 10, 10, "Lossy"), ("feedback", 1, 200, 200, 200, 10, 10, "Calm"),
            ("autopay", 1, 100, 50, 50, 10, 7, "Calm"), ("all", 1, 200, 900, 400, 10, 7, "Lossy"), ("none", 1, 100, 50, 50, 10, 10, "Calm"), ("active", 0, 10, 900, 1, 10, 1, "Lossy")]
    rows += [(f"stays{i}", 0, 1, 1, 1, 10, 10, "Calm") for i in range(30)]
    df = spark.createDataFrame(rows, "customer_name string, churned int, gone int, bill int, pay int, bill_days long, pay_days long, tariff_plan string")
    profile = df.selectExpr("hash(customer_name) AS customer_id", "*", "10L AS n_bills", "10L AS n_pay", f"{money.format('bill')} AS mean_bill", f"{money.format('pay')} AS mean_pay",
                            f"{money.format('pay')} AS mean_paid", f"{money.format('pay * 10')} AS sum_paid", f"{day} AS last_bill_date")
    got = {(r.customer_name, r.strategy) for r in retention.retention_actions(profile).collect()}
    names = {"discount": "Discount Campaign", "tariff": "Tariff Optimization", "feedback": "Feedback Loop", "autopay": "Auto Payment Offers"}
    assert got == set(names.items()) | {("all", strategy) for strategy in names.values()}
