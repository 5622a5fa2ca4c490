"""Loads of landing files into the monthly usage fact, one after the other."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wattwise.plans import incremental, usage_fact
from wattwise.sources.partitions import publish_partitions, read_partitions
from wattwise.sources.sinks import read_batches

HEADER = "customer_id,meter_reading_date,usage_kwh,meter_id,updated_timestamp,batch_id"


class Loads:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.landing, self.root = folder / "landing", str(folder / "tables")
        self.landing.mkdir()

    def run(self, **files):
        for name, lines in files.items():
            (self.landing / f"{name}.csv").write_text("\n".join(lines) + "\n")
        fact = usage_fact.load_landed_files(self.spark, str(self.landing), self.root, str(self.folder / "checkpoint"), str(self.folder / "archive"))
        return self.rows(fact)

    @staticmethod
    def rows(fact):
        return {(r.customer_id, r.billing_month.strftime("%Y-%m")): (r.readings, r.usage_kwh) for r in fact.collect()}

    def files(self, table, month):
        """The files that hold a month's published rows, with their times of change."""
        paths = read_partitions(self.spark, f"{self.root}/{table}", [dt.date.fromisoformat(month)]).inputFiles()
        return sorted((p, (self.folder / p.removeprefix(f"file://{self.folder}/")).stat().st_mtime_ns) for p in paths)


def reading(customer, day, usage, loaded, meter=1):
    return f"{customer},{day},{usage},{meter},{loaded}T00:00:00,1"


@pytest.fixture
def loads(spark, tmp_path):
    return Loads(spark, tmp_path)


JANUARY = ["", HEADER, reading(1, "2024-01-01", 10, "2024-01-02"), "", reading(1, "2024-01-02", 5, "2024-01-03"), HEADER, reading(2, "2024-01-02", 7, "2024-01-03")]


def test_corrections_over_several_loads(loads):
    first = loads.run(a=JANUARY)
    assert first == {(1, "2024-01"): (2, Decimal(15)), (2, "2024-01"): (1, Decimal(7))}
    before = loads.files(usage_fact.FACT, "2024-01-01") + loads.files(usage_fact.CURRENT, "2024-01-01")

    # another month, and the first file delivered again under a new name but without its last reading
    second = loads.run(b=[HEADER, reading(1, "2024-02-01", 1, "2024-02-02"), reading(1, "2024-02-01", 1, "2024-02-02"), reading(None, "2024-02-01", 1, "2024-02-02").replace("None", "")])
    assert second == first | {(1, "2024-02"): (1, Decimal(1))}
    assert loads.files(usage_fact.FACT, "2024-01-01") + loads.files(usage_fact.CURRENT, "2024-01-01") == before

    third = loads.run(c=[HEADER, reading(1, "2024-01-01", 12, "2024-03-01"), reading(2, "2024-01-02", 2001, "2024-03-01"), reading(1, "2024-01-02", 99, "2024-01-01")], d=JANUARY)
    assert third == {(1, "2024-01"): (2, Decimal(17)), (1, "2024-02"): (1, Decimal(1))}  # the newest reading of customer 2 is out of range

    assert loads.run() == third
    fourth = loads.run(e=[HEADER, reading(2, "2024-01-02", 8, "2024-03-02"), reading(1, "2024-02-01", "", "2024-03-02")])
    assert fourth == {(1, "2024-01"): (2, Decimal(17)), (2, "2024-01"): (1, Decimal(8))}  # February has no valid reading left
    assert not list(loads.landing.iterdir()) and len(list((loads.folder / "archive").rglob("*.csv"))) == 5
    summary = read_batches(loads.spark, f"{loads.root}/batch_summary_log").orderBy("batch_id").collect()
    assert [(r.total_records, r.null_count, r.duplicate_count, r.invalid_count) for r in summary] == [(3, 0, 0, 0), (3, 1, 1, 0), (6, 0, 3, 1), (2, 1, 0, 0)]


def test_failed_load_leaves_the_fact_and_is_repeated(loads, monkeypatch):
    first = loads.run(a=JANUARY)
    publish = usage_fact.publish_partitions

    def fail(df, root, *args, **named):
        if root.endswith(usage_fact.FACT):
            raise OSError("the store is full")
        publish(df, root, *args, **named)

    monkeypatch.setattr(usage_fact, "publish_partitions", fail)
    with pytest.raises(Exception, match="the store is full"):
        loads.run(b=[HEADER, reading(1, "2024-01-01", 12, "2024-03-01")])
    assert loads.rows(usage_fact.read_fact(loads.spark, loads.root)) == first and (loads.landing / "b.csv").exists()
    monkeypatch.undo()
    assert loads.run() == first | {(1, "2024-01"): (2, Decimal(17))}
    assert read_batches(loads.spark, f"{loads.root}/batch_summary_log").count() == 2


def test_upsert_leaves_other_months_alone(spark, tmp_path):
    row = lambda customer, month, usage, day: (customer, dt.date(2024, month, 1), Decimal(usage), Decimal(1), dt.datetime(2024, 5, day))
    schema = "customer_id long, billing_month date, usage_kwh decimal(20,2), cost decimal(20,2), last_updated_at timestamp_ntz"
    root = str(tmp_path / "fact")
    incremental.load_fact(spark.createDataFrame([row(1, 1, 5, 1), row(1, 2, 5, 1), row(2, 2, 5, 1)], schema), root)
    january = read_partitions(spark, root, [dt.date(2024, 1, 1)]).inputFiles()
    staged = spark.createDataFrame([row(1, 2, 6, 2), row(2, 2, 6, 1), row(3, 2, 6, 1)], schema)
    for _ in range(2):
        fact = incremental.load_fact(staged, root)
        assert sorted((r.customer_id, r.billing_month.month, int(r.usage_kwh)) for r in fact.collect()) == [(1, 1, 5), (1, 2, 6), (2, 2, 5), (3, 2, 6)]
        assert read_partitions(spark, root, [dt.date(2024, 1, 1)]).inputFiles() == january


def test_partitions_without_rows(spark, tmp_path):
    root, df = str(tmp_path / "t"), spark.createDataFrame([(1, 1), (2, None)], "a int, p int")
    assert read_partitions(spark, root) is None
    publish_partitions(df, root, "p")
    assert {tuple(r) for r in read_partitions(spark, root).collect()} == {(1, 1), (2, None)}
    assert read_partitions(spark, root, [7]).count() == 0
    publish_partitions(df.where(F.lit(False)), root, "p", replaced=[None, 1])
    assert read_partitions(spark, root).count() == 0
