"""Reference SQL (DuckDB dialect) for the gold refresh and the end-to-end run."""

from __future__ import annotations

from strata.plans.gold_sql import DIM_CUSTOMERS_BODY, DIM_PRODUCTS_BODY, FACT_SALES_BODY, GOLD_CTES
from strata.plans.silver_sql import incremental_sql, with_ctes
from strata.sources.feeds import FEEDS
from strata.sources.landing_sql import ingest_sql

REFRESH_GOLD_SQL = with_ctes({
    **GOLD_CTES,
    "ok": """
SELECT NOT EXISTS (SELECT 1 FROM fact_sales WHERE product_key IS NOT NULL
                   GROUP BY order_number, product_key HAVING count(*) > 1) AS published
""",
}, """
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS row_count,
       (SELECT published FROM ok) AS published
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products), (SELECT published FROM ok)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales), (SELECT published FROM ok)
""")

# Bronze after the run's load: the existing rows plus the accepted new files.
_ENLARGED = {f"b_{f.table}": f"SELECT * FROM {f.table} UNION ALL BY NAME ({ingest_sql(f)})" for f in FEEDS}

RUN_WAREHOUSE_SQL = with_ctes({
    **_ENLARGED,
    "ci": incremental_sql("crm_cust_info", "b_crm_cust_info"),
    "pn_all": incremental_sql("crm_prd_info", "b_crm_prd_info"),
    "sd": incremental_sql("crm_sales_details", "b_crm_sales_details"),
    "ca": incremental_sql("erp_cust_az12", "b_erp_cust_az12"),
    "la": incremental_sql("erp_loc_a101", "b_erp_loc_a101"),
    "pc": incremental_sql("erp_px_cat_g1v2", "b_erp_px_cat_g1v2"),
    "dim_customers": DIM_CUSTOMERS_BODY,
    "dim_products": DIM_PRODUCTS_BODY,
    "fact_sales": FACT_SALES_BODY,
}, "SELECT * FROM fact_sales")


def _keys_sql(ctes: dict[str, str], entity: str) -> str:
    dim, id_col, key_col = (("dim_customers", "customer_id", "customer_key") if entity == "customer"
                            else ("dim_products", "product_id", "product_key"))
    return with_ctes(ctes, f"SELECT {id_col} AS business_id, min({key_col}) AS k FROM {dim} "
                           f"WHERE {id_col} IS NOT NULL GROUP BY 1")


_RUN_CTES = {
    **_ENLARGED,
    "ci": incremental_sql("crm_cust_info", "b_crm_cust_info"),
    "pn_all": incremental_sql("crm_prd_info", "b_crm_prd_info"),
    "sd": incremental_sql("crm_sales_details", "b_crm_sales_details"),
    "ca": incremental_sql("erp_cust_az12", "b_erp_cust_az12"),
    "la": incremental_sql("erp_loc_a101", "b_erp_loc_a101"),
    "pc": incremental_sql("erp_px_cat_g1v2", "b_erp_px_cat_g1v2"),
    "dim_customers": DIM_CUSTOMERS_BODY,
    "dim_products": DIM_PRODUCTS_BODY,
}

SURROGATE_KEY_DRIFT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{entity}' AS entity, coalesce(b.business_id, a.business_id) AS business_id, b.k AS key_before,
       a.k AS key_after,
       CASE WHEN b.k IS NULL THEN 'new' WHEN a.k IS NULL THEN 'gone' WHEN b.k = a.k THEN 'same' ELSE 'moved' END
           AS change
FROM ({_keys_sql(GOLD_CTES, entity)}) b FULL JOIN ({_keys_sql(_RUN_CTES, entity)}) a
  ON b.business_id = a.business_id""" for entity in ("customer", "product"))
