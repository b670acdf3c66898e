"""Reference SQL (DuckDB dialect) for the profiling and reconciliation queries."""

from __future__ import annotations

from strata.plans.silver_sql import SALES_ROWS_SQL, initial_sql, with_ctes

FIRST_LOAD_CTES = {
    "ci": initial_sql("crm_cust_info"),
    "pn": initial_sql("crm_prd_info"),
    "sd": initial_sql("crm_sales_details"),
    "ca": initial_sql("erp_cust_az12"),
    "la": initial_sql("erp_loc_a101"),
    "pc": initial_sql("erp_px_cat_g1v2"),
}

GENDER_SOURCE_CONFLICTS_SQL = with_ctes(FIRST_LOAD_CTES, """
SELECT crm_gender, erp_gender,
       CASE WHEN crm_gender <> 'n/a' THEN crm_gender ELSE coalesce(erp_gender, 'n/a') END AS resolved,
       count(*) AS pairs,
       coalesce(crm_gender IN ('Female', 'Male') AND erp_gender IN ('Female', 'Male') AND crm_gender <> erp_gender, false)
           AS conflict
FROM (SELECT ci.cst_gndr AS crm_gender, ca.gen AS erp_gender FROM ci LEFT JOIN ca ON ci.cst_key = ca.cid)
GROUP BY crm_gender, erp_gender
""")

PRODUCTS_WITHOUT_CATEGORY_SQL = with_ctes(FIRST_LOAD_CTES, """
SELECT o.cat_id, count(*) AS product_rows, count(*) FILTER (WHERE o.prd_end_dt IS NULL) AS current_rows,
       (SELECT count(*) FROM sd WHERE sd.sls_prd_key IN (
            SELECT p.prd_key FROM pn p WHERE p.prd_end_dt IS NULL AND p.cat_id IS NOT DISTINCT FROM o.cat_id
              AND NOT EXISTS (SELECT 1 FROM pc WHERE pc.id = p.cat_id))) AS sales_lines
FROM (SELECT * FROM pn WHERE NOT EXISTS (SELECT 1 FROM pc WHERE pc.id = pn.cat_id)) o
GROUP BY o.cat_id
""")

CUSTOMERS_COVERAGE_SQL = with_ctes({
    **FIRST_LOAD_CTES,
    "crm": "SELECT DISTINCT cst_key AS k FROM ci WHERE cst_key IS NOT NULL",
    "dem": "SELECT DISTINCT cid AS k FROM ca WHERE cid IS NOT NULL",
    "loc": "SELECT DISTINCT cid AS k FROM la WHERE cid IS NOT NULL",
}, """
SELECT (SELECT count(*) FROM crm) AS crm_customers,
       (SELECT count(*) FROM crm WHERE k IN (SELECT k FROM dem)) AS with_demographics,
       (SELECT count(*) FROM crm WHERE k IN (SELECT k FROM loc)) AS with_location,
       (SELECT count(*) FROM crm WHERE k IN (SELECT k FROM dem) AND k IN (SELECT k FROM loc)) AS with_both,
       (SELECT count(*) FROM dem WHERE k NOT IN (SELECT k FROM crm)) AS erp_only_demographics,
       (SELECT count(*) FROM loc WHERE k NOT IN (SELECT k FROM crm)) AS erp_only_locations
""")

_DATA_COLUMNS = {
    "crm_cust_info": "cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr, cst_create_date",
    "crm_prd_info": "prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt",
    "crm_sales_details": "sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, "
                         "sls_quantity, sls_price",
    "erp_cust_az12": "cid, bdate, gen",
    "erp_loc_a101": "cid, cntry",
    "erp_px_cat_g1v2": "id, cat, subcat, maintainance",
}

BRONZE_REPEATED_ROWS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {t})) AS distinct_data_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeats,
       (SELECT count(*) FROM (SELECT {cols} FROM {t} GROUP BY ALL HAVING count(DISTINCT file_source) >= 2))
           AS multi_file_rows""" for t, cols in _DATA_COLUMNS.items())

RESENT_ORDER_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, count(DISTINCT ingestion_timestamp) AS loads, count(*) AS row_count,
       count(DISTINCT (sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price))
           AS versions,
       min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded,
       count(DISTINCT sls_quantity) >= 2 AS quantity_changed
FROM crm_sales_details
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
GROUP BY sls_ord_num, sls_prd_key
HAVING count(DISTINCT ingestion_timestamp) >= 2
"""

LATE_SALES_LINES_SQL = f"""
SELECT file_source, max(ingestion_timestamp) AS ingestion_timestamp, count(*) AS lines,
       count(*) FILTER (WHERE sls_order_dt IS NULL) AS undated_lines,
       count(*) FILTER (WHERE CAST(ingestion_timestamp AS DATE) - sls_order_dt > 30) AS late_lines,
       CAST(max(CAST(ingestion_timestamp AS DATE) - sls_order_dt) AS INTEGER) AS max_lag_days
FROM ({SALES_ROWS_SQL.format(src="crm_sales_details")})
GROUP BY file_source
"""

SALES_AT_ORDER_DATE_VERSION_SQL = with_ctes(FIRST_LOAD_CTES, """
SELECT sd.sls_ord_num, sd.sls_prd_key, sd.sls_order_dt, sd.sls_quantity, sd.sls_sales, pn.prd_id, pn.prd_cost,
       CAST(sd.sls_sales AS BIGINT) - CAST(pn.prd_cost AS BIGINT) * sd.sls_quantity AS version_margin
FROM sd LEFT JOIN pn
  ON sd.sls_prd_key = pn.prd_key AND pn.prd_start_dt <= sd.sls_order_dt
 AND (pn.prd_end_dt IS NULL OR pn.prd_end_dt >= sd.sls_order_dt)
""")

_MARITAL = "CASE upper(trim(raw_value, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END"
_CRM_GENDER = "CASE upper(trim(raw_value, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END"
_LINE = ("CASE upper(trim(raw_value, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' "
         "WHEN 'T' THEN 'Touring' ELSE 'n/a' END")
_ERP_GENDER = ("CASE WHEN upper(trim(raw_value, ' ')) IN ('F', 'FEMALE') THEN 'Female' "
               "WHEN upper(trim(raw_value, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END")
_COUNTRY = ("CASE WHEN trim(raw_value, ' ') IS NULL OR trim(raw_value, ' ') = '' THEN 'n/a' "
            "WHEN trim(raw_value, ' ') = 'DE' THEN 'Germany' "
            "WHEN trim(raw_value, ' ') IN ('US', 'USA') THEN 'United States' ELSE trim(raw_value, ' ') END")

CODE_STANDARDIZATION_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS source_column, raw_value, {rule} AS standard_value, row_count "
    f"FROM (SELECT {c} AS raw_value, count(*) AS row_count FROM {t} GROUP BY {c})"
    for t, c, rule in [("crm_cust_info", "cst_material_status", _MARITAL), ("crm_cust_info", "cst_gndr", _CRM_GENDER),
                       ("crm_prd_info", "prd_line", _LINE), ("erp_cust_az12", "gen", _ERP_GENDER),
                       ("erp_loc_a101", "cntry", _COUNTRY)])

SALES_REPAIR_AUDIT_SQL = """
SELECT reason, count(*) AS line_count, CAST(sum(sls_sales) AS BIGINT) AS raw_sales,
       CAST(sum(repaired) AS BIGINT) AS repaired_sales, count(*) FILTER (WHERE repaired IS NULL) AS null_after
FROM (
    SELECT sls_sales,
           CASE WHEN sls_sales IS NULL THEN 'null_sales'
                WHEN sls_sales <= 0 THEN 'non_positive'
                WHEN sls_quantity * abs(sls_price) IS NOT NULL AND sls_quantity * abs(sls_price) <> sls_sales
                    THEN 'mismatch'
                ELSE 'kept' END AS reason,
           CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
                THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS repaired
    FROM crm_sales_details
)
GROUP BY reason
"""
