"""Properties: replays change nothing, balances add up, positions equal a
sort, tiles are balanced."""

import tempfile

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from wattwise.operators.ranking import positions, tile_of
from wattwise.plans import quality, timeseries
from wattwise.sources.sinks import read_batches
from wattwise.sources.tables import read_table


def test_balance_changes_sum_to_billed_total(spark, root):
    bills = read_table(spark, root, "bills")
    per = timeseries.running_balance(bills).groupBy("customer_id").agg(F.sum("change").alias("c"))
    billed = timeseries.dated_bills(bills, "customer_id", "amount").groupBy("customer_id").agg(
        F.sum(F.coalesce("amount", F.lit(0))).alias("b"))
    bad = per.join(billed, "customer_id", "full_outer").where(~F.col("c").eqNullSafe(F.col("b")))
    assert bad.count() == 0


def test_validated_load_replay_adds_nothing(spark, root):
    raw = read_table(spark, root, "meter_readings")
    target = tempfile.mkdtemp(prefix="load-")
    quality.validated_load(spark, raw, target, batch_id=7)
    first = read_batches(spark, f"{target}/customer_usage_main").count()
    quality.validated_load(spark, raw, target, batch_id=7)
    assert read_batches(spark, f"{target}/customer_usage_main").count() == first
    summary = read_batches(spark, f"{target}/batch_summary_log").collect()
    assert len(summary) == 1 and summary[0].loaded_count == first
    quality.validated_load(spark, raw, target, batch_id=8)
    assert read_batches(spark, f"{target}/customer_usage_main").count() == 2 * first


def test_validated_load_has_one_row_per_key(spark, odd_root):
    out = quality.clean_load(read_table(spark, odd_root, "meter_readings"))
    assert out.groupBy("customer_id", "meter_reading_date").count().where("count > 1").count() == 0
    assert out.where("usage_kwh < 0 OR usage_kwh > 2000 OR meter_reading_date > DATE'2025-01-01'").count() == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.integers(0, 10**6)), min_size=1, max_size=60,
                unique_by=lambda t: t[1]))
def test_positions_equal_a_sort(spark, rows):
    df = spark.createDataFrame(rows, "v int, k long")
    out = positions(df, [F.col("v").desc_nulls_last(), F.col("k").asc()], "pos", partitions=3)
    got = sorted((r.pos, r.k) for r in out.collect())
    order = sorted(rows, key=lambda t: (t[0] is None, -(t[0] or 0), t[1]))
    assert got == [(i + 1, k) for i, (_, k) in enumerate(order)]


@settings(max_examples=10, deadline=None)
@given(st.integers(1, 200), st.integers(1, 9))
def test_tiles_are_consecutive_and_balanced(spark, n, k):
    df = spark.range(1, n + 1).select(tile_of(F.col("id"), F.lit(n), k).alias("t"))
    tiles = [r.t for r in df.orderBy(F.monotonically_increasing_id()).collect()]
    assert tiles == sorted(tiles) and tiles[0] == 1
    sizes = [tiles.count(t) for t in set(tiles)]
    assert max(sizes) - min(sizes) <= 1 and len(set(tiles)) == min(n, k)


def test_approx_distinct_within_two_percent(spark, root):
    from wattwise.plans import approx
    bills = read_table(spark, root, "bills")
    est = {r.month_start: r.approx_customers for r in approx.monthly_billed_customers(bills).collect()}
    exact = {r.m: r.n for r in bills.where("bill_date IS NOT NULL").groupBy(F.trunc("bill_date", "month").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    close = sum(abs(est[m] - exact[m]) <= 0.02 * exact[m] for m in exact)
    assert close >= 0.95 * len(exact)


def test_approx_quantiles_rank_within_one_percent(spark, root):
    from wattwise.plans import approx
    loaded = quality.clean_load(read_table(spark, root, "meter_readings"))
    out = approx.usage_quantiles(loaded).collect()
    hot = loaded.groupBy("customer_id").count().orderBy(F.col("count").desc(), "customer_id").first().customer_id
    values = {}
    for r in loaded.select("customer_id", "usage_kwh").collect():
        values.setdefault("hot" if r.customer_id == hot else "other", []).append(r.usage_kwh)
    assert {(r.customer_class, r.p) for r in out} == {(c, p) for c in ("hot", "other") for p in (0.5, 0.9, 0.99)}
    for r in out:
        vals = sorted(values[r.customer_class])
        n = len(vals)
        below = sum(v < r.usage_q for v in vals)
        at_or_below = sum(v <= r.usage_q for v in vals)
        target = r.p * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n
