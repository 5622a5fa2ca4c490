"""Hand-worked cases for boundaries and decisions, on small rows built here."""

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wattwise.functions import splice
from wattwise.operators.calendar import calendar, with_business_days
from wattwise.operators.pivot import pivot, string_list
from wattwise.operators.ranking import nth_by_position, nth_in_groups, positions, tile_of, top_n_dense
from wattwise.operators.reconcile import compare_checksums, copy_by_range
from wattwise.operators.scd import extract_changes
from wattwise.plans import billing, campaigns, quality, retention, rfm, timeseries
from wattwise.sources.files import feed_status

D = decimal.Decimal
AS_OF = dt.date(2025, 1, 1)
BILLS = "bill_id bigint, customer_id bigint, bill_date date, energy_type string, usage_kwh decimal(10,2), " \
        "amount decimal(10,2), paid boolean"
CUSTOMERS = "customer_id bigint, first_name string, last_name string, email string, join_date date, state string, " \
            "region string, tariff_plan string, status string"
PAYMENTS = "payment_id bigint, bill_id bigint, customer_id bigint, payment_date date, amount decimal(10,2), " \
           "channel string"
READINGS = "customer_id bigint, meter_reading_date date, usage_kwh decimal(10,2), meter_id bigint, " \
           "updated_timestamp timestamp_ntz, batch_id bigint"


def _cust(spark, ids):
    return spark.createDataFrame([(i, f"F{i}", f"L{i}", None, None, None, "R", "P", "Active") for i in ids], CUSTOMERS)


def test_string_list(spark):
    df = spark.createDataFrame([(1, 3, D("300")), (1, 1, D("150")), (1, 2, D("200")), (2, 4, None)],
                               "order_id bigint, detail_id bigint, line_total decimal(19,4)")
    from wattwise.functions import money_text
    out = {r.order_id: r.l for r in string_list(df, ["order_id"], money_text("line_total"),
                                                [F.col("line_total"), F.col("detail_id")], ",", "l").collect()}
    assert out == {1: "150.00,200.00,300.00", 2: None}


def test_campaign_performance(spark):
    rows = [(i, i, "Winter", AS_OF, "x", "Accepted" if i < 360 else "Ignored",
             D("42000") / 360 if i < 360 else None, None) for i in range(1200)]
    df = spark.createDataFrame(rows, "campaign_id bigint, customer_id bigint, campaign_name string, offer_date date, "
                               "offer_type string, response string, new_bill_amount decimal(10,2), "
                               "new_billing_date date")
    r = campaigns.campaign_performance(df).collect()[0]
    assert r.retention_rate == D("30.00") and r.customers_targeted == 1200 and r.customers_retained == 360


def test_splice(spark):
    df = spark.createDataFrame([("HelloWorld",)], "s string")
    r = df.select(splice("s", 6, 5, "SQL").alias("a"), splice("s", 20, 5, "SQL").alias("b")).collect()[0]
    assert r.a == "HelloSQL" and r.b is None


def test_rfm_best_customer_scores_15(spark):
    base = spark.createDataFrame(
        [(i, 50 - 10 * i, i, D(100 * i)) for i in range(1, 6)],
        "customer_id bigint, recency int, frequency bigint, monetary_value decimal(30,2)")
    got = {r.customer_id: r.total_rfm_score for r in rfm.rfm_scores(base).collect()}
    assert got[5] == 15 and got[1] == 3
    lit = {r.customer_id: r.total_rfm_score for r in rfm.rfm_scores(base, literal=True).collect()}
    assert lit[5] == 3 and lit[1] == 15


def test_tile_rule_matches_ntile(spark):
    for n in range(1, 61):
        df = spark.range(1, n + 1).select(F.col("id").alias("i"))
        got = [r.t for r in df.select(tile_of(F.col("i"), F.lit(n), 5).alias("t")).orderBy("i").collect()]
        q, r = divmod(n, 5)
        want = []
        for k in range(5):
            want += [k + 1] * (q + (1 if k < r else 0))
        assert got == want


def test_positions_exact_and_distributed(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("v"), F.col("id").alias("k"))
    out = positions(df.repartition(5), [F.col("v").desc(), F.col("k").asc()], "pos", partitions=6)
    got = sorted((r.v, r.k, r.pos) for r in out.collect())
    rows = sorted(((r.v, r.k) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    want = sorted((v, k, i + 1) for i, (v, k) in enumerate(rows))
    assert got == want


def test_churn_flag_boundaries(spark):
    bills = spark.createDataFrame([
        (1, 1, AS_OF - dt.timedelta(days=90), "Gas", D(1), D(10), True),
        (2, 2, AS_OF - dt.timedelta(days=91), "Gas", D(1), D(10), True),
        (3, 3, AS_OF - dt.timedelta(days=5), "Gas", D(1), D(10), False),
        (4, 3, AS_OF - dt.timedelta(days=6), "Gas", D(1), D(10), False),
        (5, 5, AS_OF - dt.timedelta(days=5), "Gas", D(1), D(10), None),
        (6, 5, AS_OF - dt.timedelta(days=6), "Gas", D(1), D(10), False),
    ], BILLS)
    flags = {r.customer_id: r.is_churned for r in billing.churn_flags(_cust(spark, [1, 2, 3, 4, 5]), bills).collect()}
    assert flags == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0}


def test_recoverable_fan_out_and_window(spark):
    ages = {1: 29, 2: 30, 3: 180, 4: 181}
    bills, pays = [], []
    for c, age in ages.items():
        d = AS_OF - dt.timedelta(days=age)
        for k in range(3):
            bills.append((c * 10 + k, c, d - dt.timedelta(days=k), "Gas", D(1), D(100), False))
        pays += [(c * 10, None, c, d, D(100), "Card"), (c * 10 + 1, None, c, d, D(200), "Card")]
    prof = billing.customer_profile(_cust(spark, ages), spark.createDataFrame(bills, BILLS),
                                    spark.createDataFrame(pays, PAYMENTS))
    got = {r.customer_id: (r.total_paid, r.recovery_chance) for r in retention.recoverable(prof).collect()}
    assert got == {1: (D(300), "Low Recovery Chance"), 2: (D(300), "High Recovery Chance"),
                   3: (D(300), "High Recovery Chance"), 4: (D(300), "Low Recovery Chance")}
    lit = {r.customer_id: r.total_paid for r in retention.recoverable(prof, literal=True).collect()}
    assert set(lit.values()) == {D(900)}


def _balance_bills(spark):
    return spark.createDataFrame([
        (1, 7, dt.date(2024, 1, 5), "Gas", D(1), D(100), True),
        (2, 7, dt.date(2024, 1, 20), "Gas", D(1), D(50), True),
        (3, 7, dt.date(2024, 2, 3), "Gas", D(1), D(30), True),
    ], BILLS)


def test_monthly_balance(spark):
    got = sorted((r.month_start, r.opening_balance, r.closing_balance, r.change)
                 for r in timeseries.monthly_balance(_balance_bills(spark)).collect())
    assert got == [(dt.date(2024, 1, 1), D(100), D(150), D(50)), (dt.date(2024, 2, 1), D(180), D(180), D(0))]


def test_running_balance_and_changes_sum_to_total(spark):
    got = sorted((r.bill_id, r.opening_balance, r.closing_balance, r.change)
                 for r in timeseries.running_balance(_balance_bills(spark)).collect())
    assert got == [(1, None, D(100), D(100)), (2, D(100), D(150), D(50)), (3, D(150), D(180), D(30))]


def test_month_over_month_steps_over_observed_months(spark):
    bills = spark.createDataFrame([
        (1, 1, dt.date(2024, 1, 5), "Gas", D(1), D(0), True),
        (2, 1, dt.date(2024, 2, 5), "Gas", D(1), D(100), True),
        (3, 1, dt.date(2024, 4, 5), "Gas", D(1), D(150), True),
    ], BILLS)
    got = [r.pct_change for r in timeseries.revenue_month_over_month(bills).orderBy("month_start").collect()]
    assert got == [None, None, D("50.00")]


def test_prior_year_to_date(spark):
    bills = spark.createDataFrame([
        (1, 1, dt.date(2023, 1, 5), "Gas", D(1), D(10), True),
        (2, 1, dt.date(2023, 2, 5), "Gas", D(1), D(20), True),
        (3, 1, dt.date(2024, 1, 5), "Gas", D(1), D(30), True),
        (4, 1, dt.date(2024, 2, 5), "Gas", D(1), D(40), True),
    ], BILLS)
    got = {r.month_start: (r.ytd_revenue, r.prev_ytd_revenue)
           for r in timeseries.revenue_prior_year_to_date(bills).collect()}
    assert got[dt.date(2024, 2, 1)] == (D(70), D(30)) and got[dt.date(2024, 1, 1)] == (D(30), D(10))
    lit = {r.month_start: r.prev_ytd_revenue for r in timeseries.revenue_prior_year_to_date(bills, True).collect()}
    assert lit[dt.date(2024, 1, 1)] is None and lit[dt.date(2024, 2, 1)] == D(30)


def test_nth_salary_methods(spark):
    staff = spark.createDataFrame([(1, "a", 1, D(100)), (2, "b", 1, D(100)), (3, "c", 1, D(90)), (4, "d", 1, None)],
                                  "employee_id bigint, full_name string, department_id int, salary decimal(10,2)")
    assert [r.employee_id for r in nth_by_position(staff, "salary", 2, "employee_id").collect()] == [2]
    assert [r.salary for r in nth_in_groups(staff, ["department_id"], "salary", 2, "dense_rank").collect()] == [D(90)]
    assert nth_in_groups(staff, ["department_id"], "salary", 2, "rank").count() == 0


def test_top_n_keeps_ties(spark):
    t = spark.createDataFrame([("a", D(50)), ("b", D(50)), ("c", D(40)), ("d", D(30))], "name string, v decimal(30,4)")
    assert sorted(r.name for r in top_n_dense(t, "v", 2, "rk").collect()) == ["a", "b", "c"]


def test_business_days(spark):
    cal = calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31), holidays=[(1, 1), (7, 4), (12, 25)])
    fri, mon = dt.date(2024, 3, 1), dt.date(2024, 3, 4)
    df = spark.createDataFrame([(1, fri, mon), (2, mon, fri), (3, fri, None)], "id int, s date, e date")
    got = {r.id: r.business_days for r in with_business_days(df, "s", "e", cal).collect()}
    assert got == {1: 2, 2: 0, 3: 0}
    cal2 = calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31), holidays=[(3, 4)])
    assert with_business_days(df.where("id = 1"), "s", "e", cal2).collect()[0].business_days == 1


def _readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def test_range_check_bounds(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(i, dt.date(2024, 1, 1), v, 1, t, 1) for i, v in
            enumerate([D("-0.01"), D(0), D(2000), D("2000.01"), None])]
    bad = quality.invalid_log(_readings(spark, rows)).select("customer_id").collect()
    assert sorted(r.customer_id for r in bad) == [0, 3]


def test_clean_load_keeps_newest_and_literal_drops_key(spark):
    rows = [(1, dt.date(2024, 1, 1), D(5), 1, dt.datetime(2024, 1, 1), 1),
            (1, dt.date(2024, 1, 1), D(7), 1, dt.datetime(2024, 1, 2), 2)]
    assert [r.usage_kwh for r in quality.clean_load(_readings(spark, rows)).collect()] == [D(7)]
    assert quality.literal_clean_load(_readings(spark, rows)).count() == 0
    rows_null = [(1, dt.date(2024, 1, 1), D(5), 1, dt.datetime(2024, 1, 1), 1),
                 (1, dt.date(2024, 1, 1), None, 1, dt.datetime(2024, 1, 2), 2)]
    assert quality.clean_load(_readings(spark, rows_null)).count() == 0


def test_extract_changes_high_water_mark(spark):
    schema = "customer_id bigint, last_updated_at timestamp_ntz"
    src = spark.createDataFrame([(1, dt.datetime(1950, 1, 1)), (2, dt.datetime(2024, 1, 1)), (3, None)], schema)
    empty = spark.createDataFrame([], schema)
    assert sorted(r.customer_id for r in extract_changes(src, empty, "last_updated_at").collect()) == [1, 2]
    tgt = spark.createDataFrame([(9, dt.datetime(2024, 1, 1))], schema)
    assert extract_changes(src, tgt, "last_updated_at").count() == 0


def test_batched_copy_copies_each_id_once(spark):
    df = spark.createDataFrame([(1, "a"), (5, "b"), (6, "c")], "id bigint, v string")
    dst = os.path.join(tempfile.mkdtemp(prefix="copy-"), "t")
    report = sorted((r.batch_no, r.id_from, r.id_to, r.row_count) for r in copy_by_range(df, "id", dst, 2).collect())
    assert report == [(0, 1, 3, 1), (2, 5, 7, 2)]
    assert sorted(r.id for r in spark.read.parquet(dst).collect()) == [1, 5, 6]


def test_checksum_null_position_and_order(spark):
    a = spark.createDataFrame([(None, 1)], "x int, y int")
    b = spark.createDataFrame([(1, None)], "x int, y int")
    assert compare_checksums(a, b, "t").collect()[0].same is False
    big = spark.range(100).select("id", (F.col("id") % 3).alias("m"))
    assert compare_checksums(big, big.orderBy(F.col("id").desc()).repartition(3), "t").collect()[0].same is True
    assert compare_checksums(big, big.unionByName(big.limit(1)), "t").collect()[0].same is False


def test_pivot_fills(spark):
    df = spark.createDataFrame([(2024, "Heating", D(10))], "y int, category string, v decimal(19,4)")
    nul = pivot(df, ["y"], "category", "v", ["heating", "Solar"]).collect()[0]
    zero = pivot(df, ["y"], "category", "v", ["Heating", "Solar"], fill=0).collect()[0]
    assert nul.heating == D(10) and nul.solar is None and zero.solar == 0


def test_feed_status(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    open(os.path.join(folder, "zero.csv"), "w").close()
    with open(os.path.join(folder, "head.csv"), "w") as f:
        f.write("a,b\n")
    with open(os.path.join(folder, "full.csv"), "w") as f:
        f.write("a,b\n1,2\n3,4\n")
    manifest = spark.createDataFrame([("absent.csv",), ("zero.csv",), ("head.csv",), ("full.csv",)], "file_name string")
    got = {r.file_name: (r.status, r.row_count) for r in feed_status(spark, manifest, folder).collect()}
    assert got == {"absent.csv": ("MISSING", 0), "zero.csv": ("EMPTY", 0), "head.csv": ("EMPTY", 0),
                   "full.csv": ("OK", 2)}


@pytest.mark.parametrize("via", ["group", "subquery", "window"])
def test_child_count_plans_agree(spark, root, via):
    from wattwise.plans import sales
    from wattwise.sources.tables import read_table
    base = sales.child_count(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_details"), "group")
    other = sales.child_count(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_details"), via)
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, other.collect()))


def test_reports_come_sorted(spark, root):
    from wattwise.plans import sales, timeseries as ts
    years = [(r.order_year, r.territory) for r in sales.run_sales_by_year_territory(spark, root).collect()]
    assert years == sorted(years)
    rates = [r.churn_rate_pct for r in retention.run_churn_by_plan(spark, root).collect()]
    assert rates == sorted(rates, reverse=True)
    camp = [r.retention_rate for r in campaigns.run_campaign_performance(spark, root).collect()]
    assert camp == sorted(camp, reverse=True)
    months = [r.month_start for r in ts.run_revenue_month_over_month(spark, root).collect()]
    assert months == sorted(months)
    prices = [r.list_price for r in sales.run_products_above_average_price(spark, root).collect()]
    assert prices == sorted(prices)


def test_region_literal_weights_equal_a_fan_out_join(spark):
    """With no NULL amounts, the literal figures equal averaging over every
    (bill, payment) pair of a customer, computed here by brute force."""
    bills = [(1, 1, dt.date(2024, 1, 1), "Gas", D(1), D(100), True), (2, 1, dt.date(2024, 2, 1), "Gas", D(1), D(50), True),
             (3, 2, dt.date(2024, 1, 1), "Gas", D(1), D(30), False)]
    pays = [(1, None, 1, dt.date(2024, 1, 5), D(80), "Card"), (2, None, 2, dt.date(2024, 1, 5), D(10), "Card"),
            (3, None, 2, dt.date(2024, 1, 6), D(20), "Card"), (4, None, 2, dt.date(2024, 1, 7), D(30), "Card")]
    prof = billing.customer_profile(_cust(spark, [1, 2]), spark.createDataFrame(bills, BILLS),
                                    spark.createDataFrame(pays, PAYMENTS))
    lit = retention.churn_by_region(prof, literal=True).collect()[0]
    pairs = [(b, p) for b in bills for p in pays if b[1] == p[2]]
    avg_bill = sum(b[5] for b, _ in pairs) / len(pairs)
    avg_pay = sum(p[4] for _, p in pairs) / len(pairs)
    assert lit.avg_bill == round(avg_bill, 2) and lit.avg_payment == round(avg_pay, 2)
    plain = retention.churn_by_region(prof).collect()[0]
    assert plain.avg_bill == round(D(180) / 3, 2) and plain.avg_payment == round(D(140) / 4, 2)


def test_feedback_literal_uses_the_multiplied_total(spark):
    old = AS_OF - dt.timedelta(days=200)
    bills = [(k, 1, old - dt.timedelta(days=k), "Gas", D(1), D(100), True) for k in range(3)]
    pays = [(1, None, 1, old, D(400), "Card")]
    prof = billing.customer_profile(_cust(spark, [1]), spark.createDataFrame(bills, BILLS),
                                    spark.createDataFrame(pays, PAYMENTS))
    assert retention.feedback_targets(prof).count() == 0
    lit = retention.feedback_targets(prof, literal=True).collect()
    assert len(lit) == 1 and lit[0].total_paid == D(400)


def test_quality_helpers(spark):
    from wattwise.operators.dedup import future_violations, missing_from, null_violations, range_violations
    t = dt.datetime(2024, 1, 1)
    rows = [(1, dt.date(2024, 1, 1), D(5), 1, t, 1), (2, None, D(-1), 1, t, 1), (None, dt.date(2026, 1, 1), None, 1, t, 1)]
    df = _readings(spark, rows)
    assert sorted(r.meter_id for r in null_violations(df, ["customer_id", "meter_reading_date"]).collect()) == [1, 1]
    assert [r.customer_id for r in range_violations(df, "usage_kwh").collect()] == [2]
    assert [r.meter_reading_date for r in future_violations(df, "meter_reading_date", AS_OF).collect()] == \
        [dt.date(2026, 1, 1)]
    known = spark.createDataFrame([(1,), (1,)], "customer_id bigint")
    assert sorted(r.customer_id for r in missing_from(df.where("customer_id IS NOT NULL"), known,
                                                      ["customer_id"]).collect()) == [2]


def test_conform_and_insert_by_name(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    from wattwise.operators.tables import conform
    from wattwise.sources.sinks import insert_into
    schema = StructType([StructField("id", LongType()), StructField("name", StringType()),
                         StructField("flag", StringType())])
    df = spark.createDataFrame([("x", 1, None)], "name string, id int, flag string")
    got = conform(df, schema, {"flag": "N"}).collect()[0]
    assert tuple(got) == (1, "x", "N")
    path = tempfile.mkdtemp(prefix="typed-")
    spark.sql(f"CREATE TABLE typed_target (id BIGINT, name STRING, flag STRING) USING parquet LOCATION '{path}'")
    try:
        insert_into(conform(df, schema, {"flag": "N"}).select("flag", "name", "id"), "typed_target")
        assert [tuple(r) for r in spark.table("typed_target").collect()] == [(1, "x", "N")]
    finally:
        spark.sql("DROP TABLE typed_target")
