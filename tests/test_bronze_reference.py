"""Bronze ingestion jobs and ledger reports against reference SQL."""

import pytest

from strata.plans import bronze_queries as B
from strata.sources import landing_sql as S
from tests.oracle import assert_same, duckdb_over

CASES = [
    (B.new_files, S.NEW_FILES_SQL),
    (B.file_row_counts, S.FILE_ROW_COUNTS_SQL),
    (B.rejected_feed_rows, S.REJECTED_FEED_ROWS_SQL),
    (B.load_bronze_all, S.LOAD_BRONZE_ALL_SQL),
    (B.rerun_bronze_noop, S.RERUN_BRONZE_NOOP_SQL),
    (B.ingest_cust_info, S.INGEST_CUST_INFO_SQL),
    (B.ingest_prd_info, S.INGEST_PRD_INFO_SQL),
    (B.ingest_sales_details, S.INGEST_SALES_DETAILS_SQL),
    (B.ingest_cust_az12, S.INGEST_CUST_AZ12_SQL),
    (B.ingest_loc_a101, S.INGEST_LOC_A101_SQL),
    (B.ingest_px_cat_g1v2, S.INGEST_PX_CAT_G1V2_SQL),
    (B.bronze_batch_counts, S.BRONZE_BATCH_COUNTS_SQL),
    (B.load_history, S.LOAD_HISTORY_SQL),
    (B.quarantine_summary, S.QUARANTINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), duckdb_over(sf_mid), sql)
