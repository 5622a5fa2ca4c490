"""Jobs that move files: cleaned staging folders and archived landing files."""

from wattwise.sources.csv import clean_messy_csv, schema_of
from wattwise.sources.files import table_inventory
from wattwise.streaming.file_ingest import archive_loaded, ingest_files

SCHEMA = schema_of("bill_id BIGINT, energy_type STRING")


def test_staging_holds_only_clean_files_afterwards(spark, tmp_path):
    staging = tmp_path / "staging"
    staging.mkdir()
    # made-up lines: a blank first line, an empty row and a repeated header
    messy = "\nbill_id,energy_type\n1,Gas\n,\nbill_id,energy_type\n2,Solar\n"
    (staging / "bills.csv").write_text(messy)
    rows = clean_messy_csv(spark, str(staging), SCHEMA)
    assert sorted(map(tuple, rows.collect())) == [(1, "Gas"), (2, "Solar")]
    lines = [line for f in staging.glob("*.csv") for line in f.read_text().splitlines()]
    assert set(lines) == {"bill_id,energy_type", "1,Gas", "2,Solar"} and not (staging / "bills.csv").exists()
    (before,) = tmp_path.glob("staging.before-*/bills.csv")
    assert before.read_text() == messy


def test_no_loaded_file_stays_in_the_landing_folder(spark, tmp_path):
    landing, out, checkpoint, archive = (tmp_path / n for n in ("landing", "out", "checkpoint", "archive"))
    landing.mkdir()
    assert archive_loaded(spark, str(landing), str(checkpoint), str(archive)) == 0  # nothing ran yet
    (landing / "notes.txt").write_text("not a data file")
    for wave in range(2):
        for k in range(2):
            (landing / f"wave {wave} part {k}.csv").write_text(f"bill_id,energy_type\n{10 * wave + k},Gas\n")
        ingest_files(spark, str(landing), str(out), str(checkpoint), SCHEMA, str(archive), interval=None).awaitTermination()
        (landing / f"late {wave}.csv").write_text("bill_id,energy_type\n99,Gas\n")  # arrives after the run
        archive_loaded(spark, str(landing), str(checkpoint), str(archive))
        assert {f.name for f in landing.iterdir() if not f.name.startswith(".")} == {"notes.txt", f"late {wave}.csv"}
    assert len(list(archive.rglob("*.csv"))) == 5  # both waves, and the first late file, which the second run loaded
    assert spark.read.parquet(str(out)).count() == 5


def test_inventory_of_tables_in_many_files(spark, tmp_path):
    spark.range(100).repartition(4).write.parquet(str(tmp_path / "bills.parquet"))
    spark.range(9).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(str(tmp_path / "products.parquet"))
    spark.range(0).write.parquet(str(tmp_path / "staff.parquet"))
    sizes = {name: [f.stat().st_size for f in (tmp_path / f"{name}.parquet").rglob("*.parquet") if not f.name.startswith(".")] for name in ("bills", "products", "staff")}
    found = table_inventory(spark, str(tmp_path), list(sizes)).collect()
    rows = {"bills": 100, "products": 9, "staff": 0}
    assert [tuple(r) for r in found] == sorted(((n, rows[n], len(s), sum(s)) for n, s in sizes.items()), key=lambda r: -r[3])
