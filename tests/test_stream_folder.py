"""Bronze follows a landing folder while files arrive."""

import os
import tempfile

from strata.plans import loads
from strata.plans.warehouse import open_warehouse
from strata.session import scratch_path
from strata.sources.feeds import LOCATIONS
from strata.streaming import ingest


def test_files_dropped_between_runs_load_once(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="strata-arrivals-", dir="/tmp")
    os.makedirs(f"{folder}/erp/later")
    wh = open_warehouse(spark, scratch_path(spark, "arrivals"), sf_small)
    checkpoint = scratch_path(spark, "arrivals-checkpoint")

    def drop(name: str, *rows: str) -> dict:
        """Put a made-up file in the folder, run the stream, and return the ledger."""
        with open(f"{folder}/erp/{name}", "w") as out:
            out.writelines(f"{x}\n" for x in rows)
        ingest.stream_feed(wh, ingest.arrivals(spark, folder), (LOCATIONS,), checkpoint).awaitTermination()
        return {r["file_name"]: r["rows_loaded"] for r in wh.appended_ledger().collect()}

    assert drop("LOC_A101_s 1.csv", "cid,cntry", "ZZ-1,DE") == {"LOC_A101_s 1.csv": 1}
    assert drop("later/LOC_A101_s2.csv", "cid,cntry", "ZZ-2,DE") == {"LOC_A101_s 1.csv": 1}
    assert drop("LOC_A101_s3.csv") == {"LOC_A101_s 1.csv": 1}
    loaded = {"LOC_A101_s 1.csv": 1, "LOC_A101_s4.csv": 2}
    assert drop("LOC_A101_s4.csv", "cid,cntry", "ZZ-4,DE", "ZZ-5,US") == loaded
    outcomes = {r["file_name"]: r["outcome"] for r in loads.load_folder(wh, folder).collect()}
    assert outcomes == {**dict.fromkeys(loaded, "skipped"), "LOC_A101_s3.csv": "loaded"}  # streams pass over empty files
    assert wh.bronze(LOCATIONS.table).where("cid like 'ZZ%'").count() == 3
