"""Reference SQL (DuckDB dialect) for the silver loads.

These statements restate the silver rules declaratively, independently of the
DataFrame code, and serve as its test oracle over the same bronze tables.
``{src}`` stands for the bronze relation a statement reads, so the same rule
can run over all rows or over the rows up to a watermark.
"""

from __future__ import annotations


def with_ctes(ctes: dict[str, str], body: str) -> str:
    """Prefix ``body`` with named common table expressions, in order."""
    if not ctes:
        return body
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"


RUN_TIME = "TIMESTAMP '2027-01-01 00:00:00'"
AS_OF = "DATE '2027-01-01'"

SILVER_CUSTOMERS_INITIAL_SQL = f"""
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
           AS cst_material_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date,
       {RUN_TIME} AS dwh_create_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS FIRST, ingestion_timestamp DESC, file_source DESC,
                 cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                 cst_material_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM {{src}}
) WHERE rn = 1
"""

PRODUCT_ROWS_SQL = """
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(timezone('UTC', prd_start_dt) AS DATE) AS prd_start_dt,
       prd_key AS raw_key, prd_start_dt AS raw_start, ingestion_timestamp, file_source
FROM {src}
"""

SILVER_PRODUCTS_INITIAL_SQL = f"""
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
       CAST(CAST(timezone('UTC', lead(raw_start) OVER (
           PARTITION BY raw_key
           ORDER BY raw_start ASC NULLS LAST, prd_id ASC NULLS LAST, ingestion_timestamp ASC NULLS LAST,
                    file_source ASC NULLS LAST)) AS DATE) - 1 AS DATE) AS prd_end_dt,
       {RUN_TIME} AS dwh_create_date
FROM ({PRODUCT_ROWS_SQL})
"""

SALES_ROWS_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity, sls_price, ingestion_timestamp, file_source
FROM {src}
"""

SILVER_SALES_INITIAL_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, {RUN_TIME} AS dwh_create_date
FROM ({SALES_ROWS_SQL})
"""

DEMOGRAPHIC_ROWS_SQL = f"""
SELECT CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= {AS_OF} THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       ingestion_timestamp, file_source
FROM {{src}}
"""

SILVER_DEMOGRAPHICS_INITIAL_SQL = f"""
SELECT DISTINCT cid, bdate, gen, {RUN_TIME} AS dwh_create_date
FROM ({DEMOGRAPHIC_ROWS_SQL})
"""

LOCATION_ROWS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN trim(cntry, ' ') = 'DE' THEN 'Germany'
            WHEN trim(cntry, ' ') IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS cntry,
       ingestion_timestamp, file_source
FROM {src}
"""

SILVER_LOCATIONS_INITIAL_SQL = f"""
SELECT cid, cntry, {RUN_TIME} AS dwh_create_date FROM ({LOCATION_ROWS_SQL})
"""

SILVER_CATEGORIES_INITIAL_SQL = f"""
SELECT id, cat, subcat, maintainance, {RUN_TIME} AS dwh_create_date FROM {{src}}
"""

INITIAL_SQL = {
    "crm_cust_info": SILVER_CUSTOMERS_INITIAL_SQL,
    "crm_prd_info": SILVER_PRODUCTS_INITIAL_SQL,
    "crm_sales_details": SILVER_SALES_INITIAL_SQL,
    "erp_cust_az12": SILVER_DEMOGRAPHICS_INITIAL_SQL,
    "erp_loc_a101": SILVER_LOCATIONS_INITIAL_SQL,
    "erp_px_cat_g1v2": SILVER_CATEGORIES_INITIAL_SQL,
}


def initial_sql(table: str, src: str | None = None) -> str:
    return INITIAL_SQL[table].format(src=src or table)


LATEST_CUSTOMER_PER_KEY_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr, cst_create_date,
       ingestion_timestamp, file_source
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS FIRST, ingestion_timestamp DESC, file_source DESC,
                 cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                 cst_material_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM crm_cust_info
) WHERE rn = 1
"""


# ---------------------------------------------------------------- cursors

def watermark_sql(table: str) -> str:
    """The cursor of silver.<table>, 1900-01-01 when there is none."""
    return (f"coalesce((SELECT max(last_loaded_timestamp) FROM etl_watermark "
            f"WHERE table_name = 'silver.{table}'), TIMESTAMP '1900-01-01 00:00:00')")


BRONZE_TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
                 "erp_px_cat_g1v2")

ROWS_SINCE_WATERMARK_SQL = "\nUNION ALL\n".join(
    f"SELECT 'silver.{t}' AS table_name, {watermark_sql(t)} AS watermark, count(*) AS delta_rows, "
    f"count(DISTINCT file_source) AS delta_files, max(ingestion_timestamp) AS newest "
    f"FROM {t} WHERE ingestion_timestamp > {watermark_sql(t)}"
    for t in BRONZE_TABLES)

LOAD_SILVER_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT 'silver.{t}' AS table_name, coalesce(max(ingestion_timestamp), {watermark_sql(t)}) "
    f"AS last_loaded_timestamp, count(*) AS delta_rows FROM {t} WHERE ingestion_timestamp > {watermark_sql(t)}"
    for t in BRONZE_TABLES)

WATERMARK_STATUS_SQL = """
WITH newest AS (
""" + "\nUNION ALL\n".join(
    f"SELECT 'silver.{t}' AS table_name, max(ingestion_timestamp) AS bronze_newest FROM {t}"
    for t in BRONZE_TABLES) + """
)
SELECT w.table_name, w.last_loaded_timestamp, w.updated_at, n.bronze_newest,
       CASE WHEN n.bronze_newest IS NULL THEN NULL ELSE w.last_loaded_timestamp >= n.bronze_newest END AS up_to_date
FROM etl_watermark w LEFT JOIN newest n ON w.table_name = n.table_name
"""

LAYER_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS bronze_rows, "
    f"(SELECT count(*) FROM ({initial_sql(t)})) AS silver_rows"
    for t in BRONZE_TABLES)


# ------------------------------------------------------ incremental loads

def _upto(table: str, src: str) -> str:
    return f"(SELECT * FROM {src} WHERE ingestion_timestamp <= {watermark_sql(table)})"


def _after(table: str, src: str) -> str:
    return f"(SELECT * FROM {src} WHERE ingestion_timestamp > {watermark_sql(table)})"


def _greatest_per_key(rows: str, keys: list[str], order: list[str]) -> str:
    """One row per key: the greatest under ``order`` (each DESC, NULL lowest)."""
    by = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} "
            f"ORDER BY {by}) AS rn FROM ({rows})) WHERE rn = 1")


def _merge(target: str, delta: str, keys: list[str], columns: list[str], updates: list[str]) -> str:
    """Upsert of one delta row per key into the target; NULL keys never match."""
    on = " AND ".join(f"t.{k} = d.{k}" for k in keys)
    matched = ", ".join(
        f"{RUN_TIME} AS dwh_create_date" if c == "dwh_create_date" else (f"d.{c}" if c in updates else f"t.{c}")
        for c in columns)
    return f"""
SELECT {matched} FROM ({target}) t JOIN ({delta}) d ON {on}
UNION ALL
SELECT {', '.join('t.' + c for c in columns)} FROM ({target}) t
WHERE NOT EXISTS (SELECT 1 FROM ({delta}) d WHERE {on})
UNION ALL
SELECT {', '.join('d.' + c for c in columns)} FROM ({delta}) d
WHERE NOT EXISTS (SELECT 1 FROM ({target}) t WHERE {on})
"""


CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr",
                    "cst_create_date", "dwh_create_date"]
SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                 "sls_sales", "sls_quantity", "sls_price", "dwh_create_date"]


def _customers_incremental(src: str) -> str:
    t = "crm_cust_info"
    return _merge(initial_sql(t, _upto(t, src)), initial_sql(t, _after(t, src)), ["cst_id"], CUSTOMER_COLUMNS,
                  ["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"])


def _sales_incremental(src: str) -> str:
    t = "crm_sales_details"
    delta = (f"SELECT * EXCLUDE (ingestion_timestamp, file_source), {RUN_TIME} AS dwh_create_date FROM (" +
             _greatest_per_key(SALES_ROWS_SQL.format(src=_after(t, src)), ["sls_ord_num", "sls_prd_key"],
                               ["ingestion_timestamp", "file_source", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                                "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]) + ")")
    return _merge(initial_sql(t, _upto(t, src)), delta, ["sls_ord_num", "sls_prd_key"], SALES_COLUMNS,
                  ["sls_cust_id", "sls_sales", "sls_quantity", "sls_price"])


def _demographics_incremental(src: str) -> str:
    t = "erp_cust_az12"
    delta = (f"SELECT cid, bdate, gen, {RUN_TIME} AS dwh_create_date FROM (" +
             _greatest_per_key(DEMOGRAPHIC_ROWS_SQL.format(src=_after(t, src)), ["cid"],
                               ["ingestion_timestamp", "file_source", "bdate", "gen"]) + ")")
    return _merge(initial_sql(t, _upto(t, src)), delta, ["cid"], ["cid", "bdate", "gen", "dwh_create_date"],
                  ["bdate", "gen"])


def _locations_incremental(src: str) -> str:
    t = "erp_loc_a101"
    delta = (f"SELECT cid, cntry, {RUN_TIME} AS dwh_create_date FROM (" +
             _greatest_per_key(LOCATION_ROWS_SQL.format(src=_after(t, src)), ["cid"],
                               ["ingestion_timestamp", "file_source", "cntry"]) + ")")
    return _merge(initial_sql(t, _upto(t, src)), delta, ["cid"], ["cid", "cntry", "dwh_create_date"], ["cntry"])


def _categories_incremental(src: str) -> str:
    t = "erp_px_cat_g1v2"
    delta = (f"SELECT id, cat, subcat, maintainance, {RUN_TIME} AS dwh_create_date FROM (" +
             _greatest_per_key(f"SELECT * FROM {_after(t, src)}", ["id"],
                               ["ingestion_timestamp", "file_source", "cat", "subcat", "maintainance"]) + ")")
    return _merge(initial_sql(t, _upto(t, src)), delta, ["id"], ["id", "cat", "subcat", "maintainance",
                                                                   "dwh_create_date"], ["cat", "subcat", "maintainance"])


def _products_incremental(src: str) -> str:
    t = "crm_prd_info"
    delta = (f"SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, "
             f"CAST(NULL AS DATE) AS prd_end_dt, {RUN_TIME} AS dwh_create_date FROM (" +
             _greatest_per_key(PRODUCT_ROWS_SQL.format(src=_after(t, src)), ["prd_id"],
                               ["ingestion_timestamp", "file_source", "prd_cost", "cat_id", "prd_key", "prd_nm",
                                "prd_line", "prd_start_dt"]) + ")")
    return with_ctes({
        "t": initial_sql(t, _upto(t, src)),
        "d": delta,
        "merged": f"""
SELECT t.prd_id, t.cat_id, t.prd_key, d.prd_nm, d.prd_cost, d.prd_line, t.prd_start_dt, t.prd_end_dt,
       {RUN_TIME} AS dwh_create_date, 0 AS is_new, true AS touched
FROM t JOIN d ON t.prd_id = d.prd_id
UNION ALL
SELECT t.*, 0, false FROM t WHERE NOT EXISTS (SELECT 1 FROM d WHERE t.prd_id = d.prd_id)
UNION ALL
SELECT d.*, 1, true FROM d WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.prd_id = d.prd_id)
""",
    }, """
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
       CASE WHEN bool_or(touched) OVER (PARTITION BY cat_id, prd_key)
            THEN CAST(lead(prd_start_dt) OVER (PARTITION BY cat_id, prd_key
                      ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST, is_new ASC) - 1 AS DATE)
            ELSE prd_end_dt END AS prd_end_dt,
       dwh_create_date
FROM merged
""")


_INCREMENTAL = {
    "crm_cust_info": _customers_incremental,
    "crm_prd_info": _products_incremental,
    "crm_sales_details": _sales_incremental,
    "erp_cust_az12": _demographics_incremental,
    "erp_loc_a101": _locations_incremental,
    "erp_px_cat_g1v2": _categories_incremental,
}


def incremental_sql(table: str, src: str | None = None) -> str:
    """The silver table after upserting the bronze rows past its cursor;
    ``src`` names the bronze relation (the table itself by default)."""
    return _INCREMENTAL[table](src or table)


SILVER_CUSTOMERS_INCREMENTAL_SQL = incremental_sql("crm_cust_info")
SILVER_PRODUCTS_INCREMENTAL_SQL = incremental_sql("crm_prd_info")
SILVER_SALES_INCREMENTAL_SQL = incremental_sql("crm_sales_details")
SILVER_DEMOGRAPHICS_INCREMENTAL_SQL = incremental_sql("erp_cust_az12")
SILVER_LOCATIONS_INCREMENTAL_SQL = incremental_sql("erp_loc_a101")
SILVER_CATEGORIES_INCREMENTAL_SQL = incremental_sql("erp_px_cat_g1v2")

PRODUCT_VERSIONS_DELTA_SCOPE_SQL = with_ctes({
    "r": f"""
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, ingestion_timestamp,
       CAST(CAST(timezone('UTC', lead(raw_start) OVER (
           PARTITION BY ingestion_timestamp, raw_key
           ORDER BY raw_start ASC NULLS LAST, prd_id ASC NULLS LAST, file_source ASC NULLS LAST)) AS DATE) - 1 AS DATE)
           AS prd_end_dt
FROM ({PRODUCT_ROWS_SQL.format(src="crm_prd_info")})
""",
    "firsts": "SELECT prd_id, min(ingestion_timestamp) AS first_load FROM r WHERE prd_id IS NOT NULL GROUP BY prd_id",
    "upd": """
SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.prd_id ORDER BY r.ingestion_timestamp DESC) AS rn
    FROM r JOIN firsts f ON r.prd_id = f.prd_id WHERE r.ingestion_timestamp > f.first_load
) WHERE rn = 1
""",
}, """
SELECT r.prd_id, r.cat_id, r.prd_key,
       CASE WHEN u.prd_id IS NULL THEN r.prd_nm ELSE u.prd_nm END AS prd_nm,
       CASE WHEN u.prd_id IS NULL THEN r.prd_cost ELSE u.prd_cost END AS prd_cost,
       CASE WHEN u.prd_id IS NULL THEN r.prd_line ELSE u.prd_line END AS prd_line,
       r.prd_start_dt,
       CASE WHEN u.prd_id IS NULL THEN r.prd_end_dt ELSE u.prd_end_dt END AS prd_end_dt
FROM r JOIN firsts f ON r.prd_id = f.prd_id AND r.ingestion_timestamp = f.first_load
LEFT JOIN upd u ON r.prd_id = u.prd_id
UNION ALL
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt FROM r WHERE prd_id IS NULL
""")


def _version_issues_sql(versions: str, scope: str) -> str:
    return f"""
SELECT '{scope}' AS scope, cat_id, prd_key, prd_id, next_prd_id, prd_start_dt, prd_end_dt, next_start_dt,
       CASE WHEN prd_end_dt IS NULL OR prd_end_dt >= next_start_dt THEN 'overlap' ELSE 'gap' END AS issue
FROM (
    SELECT *, lead(prd_id) OVER w AS next_prd_id, lead(prd_start_dt) OVER w AS next_start_dt
    FROM ({versions})
    WINDOW w AS (PARTITION BY cat_id, prd_key ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST)
)
WHERE next_start_dt IS NOT NULL
  AND (prd_end_dt IS NULL OR prd_end_dt >= next_start_dt OR prd_end_dt < next_start_dt - 1)
"""


PRODUCT_VERSION_OVERLAPS_SQL = (_version_issues_sql(SILVER_PRODUCTS_INCREMENTAL_SQL, "history") + "\nUNION ALL\n"
                                + _version_issues_sql(PRODUCT_VERSIONS_DELTA_SCOPE_SQL, "delta"))
