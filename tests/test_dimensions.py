import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wattwise.plans import dimensions, dimensions_sql as q
from wattwise.sources.tables import read_table

CASES = [
    ("customer_changes_extract", dimensions.run_customer_changes_extract, q.CUSTOMER_CHANGES_EXTRACT_SQL),
    ("customer_dim_scd1_on_change", dimensions.run_customer_dim_scd1_on_change, q.CUSTOMER_DIM_SCD1_ON_CHANGE_SQL),
    ("customer_dim_multiple_current", dimensions.run_customer_dim_multiple_current,
     q.CUSTOMER_DIM_MULTIPLE_CURRENT_SQL),
    ("customer_dim_scd2_load", dimensions.run_customer_dim_scd2_load, q.CUSTOMER_DIM_SCD2_LOAD_SQL),
    ("customer_dim_scd2_null_end", dimensions.run_customer_dim_scd2_null_end, q.CUSTOMER_DIM_SCD2_NULL_END_SQL),
    ("customer_dim_scd1_upsert", dimensions.run_customer_dim_scd1_upsert, q.CUSTOMER_DIM_SCD1_UPSERT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), duck(root), sql, name)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, name, job, sql):
    assert_same(job(spark, odd_root), duck(odd_root), sql, name)


DIM_SCHEMA = ("customer_key bigint, customer_id bigint, customer_name string, email string, plan_type string, "
              "address string, start_date date, end_date date, current_flag string, last_updated_at timestamp_ntz")
UPD_SCHEMA = ("customer_id bigint, customer_name string, email string, plan_type string, address string, "
              "last_updated_at timestamp_ntz")
OPEN = dt.date(9999, 12, 31)
T0 = dt.datetime(2024, 1, 1)


def _dim(spark):
    rows = [
        (1, 10, "Ann", "a@x", "Fix", "A", dt.date(2023, 1, 1), OPEN, "Y", T0),
        (2, 20, "Bob", None, "Var", None, dt.date(2023, 1, 1), OPEN, "Y", T0),
        (3, 30, "Cy", "c@x", "Fix", "C", dt.date(2022, 1, 1), dt.date(2022, 12, 31), "N", T0),
        (4, 30, "Cy", "c@x", "Fix", "C2", dt.date(2023, 1, 1), OPEN, "Y", T0),
        (5, 40, "Di", "d@x", "Fix", "D", dt.date(2023, 1, 1), OPEN, "Y", T0),
    ]
    return spark.createDataFrame(rows, DIM_SCHEMA)


def _updates(spark):
    t1, t2 = dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 11)
    rows = [
        (10, "Ann", "a@x", "Fix", "B", t1),        # address A -> B
        (10, "Ann", "a@x", "Fix", "B", t1),        # exact repeat
        (20, "Bob", None, "Var", "Z", t1),         # address NULL -> Z
        (30, "Cy", "c@x", "Fix", "C2", t1),        # no change
        (40, "Di", "d@x", "Fix", "D1", t2),        # tie of two different rows: left open
        (40, "Di", "d@x", "Fix", "D2", t2),
        (50, "Eve", "e@x", "Var", "E", t1),        # new customer
        (10, "Ann", "a@x", "Fix", "OLD", dt.datetime(2023, 6, 1)),  # below the high-water mark
    ]
    return spark.createDataFrame(rows, UPD_SCHEMA)


def test_scd2_closes_and_opens(spark):
    as_of = dt.date(2024, 3, 10)
    out = dimensions.load_scd2(_dim(spark), _updates(spark), as_of)
    rows = {(r.customer_id, r.start_date): r for r in out.collect()}
    assert rows[(10, dt.date(2023, 1, 1))].end_date == dt.date(2024, 3, 9)
    assert rows[(10, dt.date(2023, 1, 1))].current_flag == "N"
    assert rows[(10, as_of)].address == "B" and rows[(10, as_of)].end_date == OPEN
    assert rows[(20, as_of)].address == "Z"
    assert (30, as_of) not in rows and (40, as_of) not in rows
    assert rows[(50, as_of)].current_flag == "Y"
    keys = [r.customer_key for r in out.collect()]
    assert len(keys) == len(set(keys)) and min(rows[(k, as_of)].customer_key for k in (10, 20, 50)) == 6
    assert out.count() == 5 + 3


def test_scd2_null_safe_off_misses_null_change(spark):
    from wattwise.operators.scd import scd2
    as_of = dt.date(2024, 3, 10)
    staged = dimensions.staged_changes(_dim(spark), _updates(spark))
    out = scd2(_dim(spark), staged, "customer_id", ["customer_name", "address"], as_of,
               carry=["email", "plan_type"], null_safe=False)
    assert out.where((F.col("customer_id") == 20) & (F.col("start_date") == as_of)).count() == 0


def test_scd2_replay_changes_nothing(spark):
    as_of = dt.date(2024, 3, 10)
    once = dimensions.load_scd2(_dim(spark), _updates(spark), as_of)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = dimensions.load_scd2(once, _updates(spark), as_of)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_scd2_same_day_change_replaces_version(spark):
    as_of = dt.date(2024, 3, 10)
    once = dimensions.load_scd2(_dim(spark), _updates(spark), as_of)
    later = spark.createDataFrame(
        [(10, "Ann", "a@x", "Fix", "C", dt.datetime(2024, 3, 12))], UPD_SCHEMA)
    twice = dimensions.load_scd2(spark.createDataFrame(once.collect(), once.schema), later, as_of)
    ann = sorted((r.start_date, r.end_date, r.address, r.current_flag)
                 for r in twice.where("customer_id = 10").collect())
    assert ann == [(dt.date(2023, 1, 1), dt.date(2024, 3, 9), "A", "N"), (as_of, OPEN, "C", "Y")]


def test_scd2_null_end(spark):
    as_of = dt.date(2024, 3, 10)
    out = dimensions.load_scd2_null_end(_dim(spark), _updates(spark), as_of)
    assert out.where("end_date = DATE'9999-12-31'").count() == 0
    assert out.where("current_flag = 'Y' AND end_date IS NOT NULL").count() == 0
    assert out.where("customer_id = 20 AND current_flag = 'Y'").collect()[0].address == "Z"


def test_scd2_one_current_row_per_key_on_data(spark, root):
    dim = read_table(spark, root, "customer_dim")
    out = dimensions.load_scd2(dim, read_table(spark, root, "customer_updates"))
    before = set(r.customer_id for r in dim.groupBy("customer_id").agg(
        F.count_if(F.col("current_flag") == "Y").alias("n")).where("n > 1").collect())
    multi = out.groupBy("customer_id").agg(F.count_if(F.col("current_flag") == "Y").alias("n")).where("n > 1")
    assert set(r.customer_id for r in multi.collect()) <= before
    assert out.select("customer_key").distinct().count() == out.count()
    assert out.where("end_date < start_date").count() == 0


def test_scd1_upsert(spark):
    run_ts = dt.datetime(2024, 3, 12)
    out = dimensions.load_scd1_upsert(_dim(spark), _updates(spark), dt.date(2024, 3, 10), run_ts)
    rows = {r.customer_id: r for r in out.where("current_flag = 'Y'").collect()}
    assert rows[10].address == "B" and rows[10].inserted_at == run_ts
    assert rows[30].inserted_at == run_ts  # newer staged row, even though unchanged
    assert rows[40].inserted_at is None
    assert rows[50].end_date is None and rows[50].customer_key == 6
    assert out.count() == 6


def test_scd2_closes_a_version_that_starts_later(spark):
    from wattwise.operators.scd import scd2
    later = dt.date(2024, 6, 1)
    dim = spark.createDataFrame([(1, 10, "Ann", "a@x", "Fix", "A", later, OPEN, "Y", T0)], DIM_SCHEMA)
    staged = spark.createDataFrame([(10, "Ann", "a@x", "Fix", "B", T0)], UPD_SCHEMA)
    rows = scd2(dim, staged, "customer_id", ["address"], dt.date(2024, 3, 1), carry=["customer_name", "email", "plan_type"]).collect()
    assert {(r.address, r.start_date, r.end_date, r.current_flag) for r in rows} == {
        ("A", later, dt.date(2024, 2, 29), "N"), ("B", dt.date(2024, 3, 1), OPEN, "Y")}


def _versions(dim):
    return sorted((tuple(r) for r in dim.drop("customer_key").collect()), key=str)


def test_days_at_once_equal_one_load_a_day(spark, tmp_path):
    day = lambda d, h=1: dt.datetime(2024, 3, d, h)
    rows = [
        (10, "Ann", "a@x", "Fix", "B", day(1)), (10, "Ann", "a@x", "Fix", "C", day(1, 5)),  # the day's last row counts
        (10, "Ann", "b@x", "Var", "C", day(2)), (10, "Ann", "a@x", "Fix", "A", day(4)), (10, "Ann", "a@x", "Fix", "C", day(5)),
        (20, "Bob", None, "Var", None, day(2)), (20, None, None, "Var", None, day(3)), (30, "Cy", "c@x", "Fix", "C2", day(3)),
        (50, "Eve", "e@x", "Var", "E", day(2)), (50, "Eve", "e@x", "Var", "E", day(3)), (50, "Eve", None, "Fix", "F", day(5)),
        (10, "Ann", "a@x", "Fix", "OLD", dt.datetime(2023, 6, 1)),
    ]
    updates = spark.createDataFrame(rows, UPD_SCHEMA)
    want = _dim(spark)
    for d in range(1, 6):
        after = dimensions.load_scd2(want, updates.where(F.to_date("last_updated_at") == F.lit(dt.date(2024, 3, d))), dt.date(2024, 3, d))
        want = spark.createDataFrame(after.collect(), after.schema)
    assert _versions(dimensions.load_scd2_days(_dim(spark), updates)) == _versions(want)
    for until in (2, 3, 3, 5, 5):  # runs that build on each other, two of them repeated
        got = dimensions.catch_up(_dim(spark), updates, str(tmp_path / "dim"), dt.date(2024, 3, until))
    assert _versions(got) == _versions(want)
    assert got.select("customer_key").distinct().count() == got.count()


def test_closed_versions_are_written_once(spark, tmp_path):
    from wattwise.sources.partitions import read_partitions
    root, day = str(tmp_path / "dim"), lambda d: dt.datetime(2024, 3, d)
    closed = lambda: {f for n in range(1, 9) for f in read_partitions(spark, root, [n]).inputFiles()}
    before = set()
    for d in (1, 2, 3):
        updates = spark.createDataFrame([(10, "Ann", "a@x", "Fix", f"street {d}", day(d))], UPD_SCHEMA)
        dim = dimensions.catch_up(_dim(spark), updates, root, dt.date(2024, 3, 5))  # always the same last day
        assert before < closed()
        before = closed()
    ann = [(r.start_date.day, r.current_flag) for r in dim.where("customer_id = 10 AND start_date >= '2024-03-01'").orderBy("start_date").collect()]
    assert ann == [(1, "N"), (2, "N"), (3, "Y")]
