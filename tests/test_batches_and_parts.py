"""Silver follows committed bronze batches and rewrites only the parts it touches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import loads, silver, warehouse_queries
from strata.plans.warehouse import open_warehouse
from strata.session import scratch_path

TABLE = "erp_loc_a101"


@pytest.fixture
def wh(spark, sf_small):
    return open_warehouse(spark, scratch_path(spark, "batches"), sf_small, silver_parts=8)


def send(wh, name: str, run_time: str, *rows: str) -> None:
    """Load one made-up file of locations."""
    landed = wh.spark.createDataFrame([(f"/in/{name}", "ERP", name, 9, dt.datetime(2027, 1, 1))],
                                      "file_path string, source_system string, file_name string, size_bytes long, modified_at timestamp_ntz")
    lines = wh.spark.createDataFrame([(name, n, x) for n, x in enumerate(("cid,cntry", *rows), 1)], "file_name string, line_number long, line string")
    loads.load_bronze(wh, run_time, landed=landed, read_lines=lambda paths: lines)


def countries(wh) -> dict:
    rows = loads.current_silver(wh, TABLE, silver.LoadOptions()).where("cid like 'ZZ%'").collect()
    return {r["cid"]: r["cntry"] for r in rows}


def test_a_load_stamped_before_the_cursor_reaches_silver_once(wh):
    loads.load_silver(wh, tables=(TABLE,))
    cursor, _ = wh.watermark_of(TABLE)
    send(wh, "LOC_A101_old.csv", "2020-01-01 00:00:00", "ZZ-1,DE", "ZZ-2,US")
    result, = loads.load_silver(wh, tables=(TABLE,))
    assert (result.delta_rows, result.backdated_rows, wh.watermark_of(TABLE)[0]) == (2, 2, cursor)
    assert countries(wh) == {"ZZ1": "Germany", "ZZ2": "United States"}
    assert wh.pending(TABLE) == (None, [])
    assert loads.load_silver(wh, tables=(TABLE,))[0].delta_rows == 0


def test_only_the_parts_of_changed_keys_are_written(wh):
    loads.load_silver_initial(wh, TABLE)
    before = wh.watermark_of(TABLE)[1]
    rows = loads.current_silver(wh, TABLE, silver.LoadOptions()).collect()
    send(wh, "LOC_A101_one.csv", "2028-01-01 00:00:00", "ZZ-1,DE")
    assert [path for path in wh.pending(TABLE)[1] if path.endswith(".parquet")] == []  # the seed table is not opened again
    loads.load_silver(wh, tables=(TABLE,))
    after = wh.watermark_of(TABLE)[1]
    assert len(before) == len(after) == 8 and sum(a != b for a, b in zip(before, after)) == 1
    now = loads.current_silver(wh, TABLE, silver.LoadOptions())
    assert sorted(map(str, now.where("cid != 'ZZ1'").collect())) == sorted(map(str, rows)) and countries(wh) == {"ZZ1": "Germany"}


def test_failed_table_takes_its_batches_on_the_next_run(wh):
    send(wh, "LOC_A101_new.csv", "2019-01-01 00:00:00", "ZZ-1,DE")
    with pytest.raises(loads.InjectedFailure):
        loads.load_silver(wh, tables=(TABLE,), fail_table=TABLE)
    assert countries(wh) == {}
    loads.load_silver(wh, tables=(TABLE,))
    assert countries(wh) == {"ZZ1": "Germany"}


def test_archived_files_add_up(spark, sf_small):
    found = {r["table_name"]: r for r in warehouse_queries.silver_backdated_loads(spark, sf_small).collect()}
    wh = open_warehouse(spark, scratch_path(spark, "archive"), sf_small)
    run = loads.load_bronze(wh, "2026-01-01 00:00:00")
    stored = {r["table_name"].replace("bronze", "silver"): r["n"] for r in
              loads.ledger_rows_of(wh, run).groupBy("table_name").agg({"rows_loaded": "sum"}).withColumnRenamed("sum(rows_loaded)", "n").collect()}
    for table, row in found.items():
        old = wh.watermark_of(table.removeprefix("silver."))[0]
        if old and old >= "2026-01-01":
            assert row["backdated_rows"] == stored.get(table, 0)
            assert str(row["last_loaded_timestamp"]) >= old


def test_rows_shuffled_before_are_stored_from_the_tasks_they_lie_in(wh):
    rows = silver.replayed_state(TABLE, wh.seed_bronze(TABLE)).repartition(3)
    stored = wh.silver_snapshot(list(wh.write_silver(TABLE, rows, "given", shuffled=True).values()), TABLE)
    tasks = stored.select(F.regexp_extract(F.input_file_name(), r"part-(\d+)-", 1)).distinct()
    assert tasks.count() == 3 and sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))


def test_merged_rows_are_stored_from_the_tasks_they_lie_in(wh):
    loads.load_silver_initial(wh, TABLE)
    known = loads.current_silver(wh, TABLE, silver.LoadOptions()).where("cid is not null").first()["cid"]
    part = wh.touched_parts(TABLE, wh.spark.createDataFrame([(known,)], "cid string"))
    new = next(f"ZZ{i}" for i in range(1000) if wh.touched_parts(TABLE, wh.spark.createDataFrame([(f"ZZ{i}",)], "cid string")) == part)
    send(wh, "LOC_A101_both.csv", "2028-01-01 00:00:00", f"{known},DE", f"{new},US")
    loads.load_silver(wh, tables=(TABLE,))
    stored = wh.silver_snapshot([wh.watermark_of(TABLE)[1][part[0]]], TABLE)
    # stored and inserted rows come from different tasks; a shuffle would have brought them together
    assert stored.select(F.input_file_name()).distinct().count() > 1 and countries(wh) == {new: "United States"}


def test_stored_tables_are_compressed_with_zstd(spark, wh):
    send(wh, "LOC_A101_one.csv", "2028-01-01 00:00:00", "ZZ-1,DE")
    loads.load_silver_initial(wh, TABLE)
    gold = wh.write_gold({"fact_sales": spark.range(3)}, "made-up")
    stored = [wh.bronze_batches(TABLE, wh.batch_paths(TABLE)), loads.current_silver(wh, TABLE, silver.LoadOptions()),
              spark.read.parquet(f"{gold}/fact_sales")]
    for table in stored:
        assert table.inputFiles() and all(path.endswith(".zstd.parquet") for path in table.inputFiles())
