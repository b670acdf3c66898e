"""Reference SQL (DuckDB dialect) for the gold model, KPIs, reports and
quality checks, written over the first silver load.  Used as test oracles."""

from __future__ import annotations

from strata.plans.silver_sql import initial_sql, with_ctes

SILVER_CTES = {
    "ci": initial_sql("crm_cust_info"),
    "pn_all": initial_sql("crm_prd_info"),
    "sd": initial_sql("crm_sales_details"),
    "ca": initial_sql("erp_cust_az12"),
    "la": initial_sql("erp_loc_a101"),
    "pc": initial_sql("erp_px_cat_g1v2"),
}

DIM_CUSTOMERS_BODY = """
SELECT row_number() OVER (ORDER BY customer_id NULLS LAST, customer_number NULLS LAST, first_name NULLS LAST,
           last_name NULLS LAST, country NULLS LAST, marital_status NULLS LAST, gender NULLS LAST,
           birthdate NULLS LAST, create_date NULLS LAST) AS customer_key, *
FROM (
    SELECT ci.cst_id AS customer_id, ci.cst_key AS customer_number, ci.cst_firstname AS first_name,
           ci.cst_lastname AS last_name, la.cntry AS country, ci.cst_material_status AS marital_status,
           CASE WHEN ci.cst_gndr <> 'n/a' THEN ci.cst_gndr ELSE coalesce(ca.gen, 'n/a') END AS gender,
           ca.bdate AS birthdate, ci.cst_create_date AS create_date
    FROM ci LEFT JOIN ca ON ci.cst_key = ca.cid LEFT JOIN la ON ci.cst_key = la.cid
)
"""

DIM_PRODUCTS_BODY = """
SELECT row_number() OVER (ORDER BY start_date NULLS LAST, product_number NULLS LAST, product_id NULLS LAST,
           product_name NULLS LAST, category_id NULLS LAST, category NULLS LAST, subcategory NULLS LAST,
           maintenance_required NULLS LAST, cost NULLS LAST, product_line NULLS LAST) AS product_key, *
FROM (
    SELECT pn.prd_id AS product_id, pn.prd_key AS product_number, pn.prd_nm AS product_name,
           pn.cat_id AS category_id, pc.cat AS category, pc.subcat AS subcategory,
           pc.maintainance AS maintenance_required, pn.prd_cost AS cost, pn.prd_line AS product_line,
           pn.prd_start_dt AS start_date
    FROM (SELECT * FROM pn_all WHERE prd_end_dt IS NULL) pn LEFT JOIN pc ON pn.cat_id = pc.id
)
"""

FACT_SALES_BODY = """
SELECT sd.sls_ord_num AS order_number, dp.product_key, dc.customer_key, sd.sls_order_dt AS order_date,
       sd.sls_ship_dt AS shipping_date, sd.sls_due_dt AS due_date, sd.sls_sales AS sales_amount,
       sd.sls_quantity AS quantity, sd.sls_price AS price
FROM sd
LEFT JOIN dim_products dp ON sd.sls_prd_key = dp.product_number
LEFT JOIN dim_customers dc ON sd.sls_cust_id = dc.customer_id
"""

GOLD_CTES = {**SILVER_CTES, "dim_customers": DIM_CUSTOMERS_BODY, "dim_products": DIM_PRODUCTS_BODY,
             "fact_sales": FACT_SALES_BODY}

STAR_BODY = """
SELECT f.*, c.customer_id, c.country, c.gender, c.marital_status, p.product_number, p.product_name,
       p.category, p.subcategory, p.product_line, p.maintenance_required
FROM fact_sales f
JOIN dim_customers c ON f.customer_key = c.customer_key
JOIN dim_products p ON f.product_key = p.product_key
"""
STAR_CTES = {**GOLD_CTES, "star": STAR_BODY}


def over_gold(body: str) -> str:
    return with_ctes(GOLD_CTES, body)


def over_star(body: str) -> str:
    return with_ctes(STAR_CTES, body)


DIM_CUSTOMERS_SQL = over_gold("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = over_gold("SELECT * FROM dim_products")
FACT_SALES_SQL = over_gold("SELECT * FROM fact_sales")

SALES_BY_COUNTRY_CATEGORY_SQL = over_star("""
SELECT country, category, subcategory, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM star GROUP BY country, category, subcategory ORDER BY total_sales DESC NULLS FIRST
""")

TOTAL_SALES_SQL = over_gold("SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales")
TOTAL_UNITS_SOLD_SQL = over_gold("SELECT CAST(sum(quantity) AS BIGINT) AS total_units_sold FROM fact_sales")
AVERAGE_PRICE_SQL = over_gold("SELECT avg(price) AS average_price FROM fact_sales")

WEIGHTED_PRICE_EXPR = """
CASE WHEN sum(CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN quantity END) <> 0
     THEN CAST(sum(CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN CAST(price AS BIGINT) * quantity END)
               AS DOUBLE)
          / sum(CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN quantity END) END
"""
WEIGHTED_AVERAGE_PRICE_SQL = over_gold(f"SELECT {WEIGHTED_PRICE_EXPR} AS weighted_average_price FROM fact_sales")

SALES_KPIS_SQL = over_gold(f"""
SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       avg(price) AS average_price, {WEIGHTED_PRICE_EXPR} AS weighted_average_price,
       count(*) AS order_lines, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_key) AS customers, count(DISTINCT product_key) AS products,
       count(*) FILTER (WHERE product_key IS NULL OR customer_key IS NULL) AS unmatched_lines
FROM fact_sales
""")

REPORT_SALES_MONTHLY_SQL = over_gold("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_key) AS customers, count(*) AS order_lines
FROM fact_sales GROUP BY 1
""")

REPORT_CUSTOMER_SALES_SQL = over_gold("""
SELECT c.customer_id, min(c.customer_number) AS customer_number, count(DISTINCT f.order_number) AS orders,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_id
""")

REPORT_PRODUCT_PERFORMANCE_SQL = over_gold("""
SELECT p.product_number, min(p.product_name) AS product_name, min(p.category) AS category,
       min(p.subcategory) AS subcategory, min(p.cost) AS cost, count(*) AS order_lines,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.sales_amount) AS BIGINT) AS sales,
       CAST(sum(CAST(f.sales_amount AS BIGINT) - CAST(p.cost AS BIGINT) * f.quantity) AS BIGINT) AS margin
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_number
""")

SALES_BY_SEGMENT_SQL = over_star("""
SELECT country, gender, marital_status, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT customer_id) AS customers
FROM star GROUP BY country, gender, marital_status
""")

SALES_BY_HIERARCHY_SQL = over_star("""
SELECT CAST(grouping(category) + grouping(subcategory) + grouping(product_line) AS INTEGER) AS level,
       category, subcategory, product_line, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM star GROUP BY ROLLUP (category, subcategory, product_line)
""")

SALES_BY_MAINTENANCE_SQL = over_star("""
SELECT maintenance_required, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS order_lines
FROM star GROUP BY maintenance_required
""")

FULFILMENT_TIMES_SQL = over_gold("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS order_lines,
       avg(shipping_date - order_date) AS avg_days_to_ship,
       CAST(count(*) FILTER (WHERE shipping_date IS NOT NULL AND due_date IS NOT NULL AND shipping_date > due_date)
            AS DOUBLE)
         / nullif(count(*) FILTER (WHERE shipping_date IS NOT NULL AND due_date IS NOT NULL), 0) AS late_share,
       count(*) FILTER (WHERE shipping_date < order_date) AS shipped_before_order
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
""")

TOP_PRODUCTS_BY_SALES_SQL = over_gold("""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product_number ASC NULLS LAST) AS INTEGER)
           AS rank, product_number, product_name, total_sales,
       total_sales / (SELECT CAST(sum(sales_amount) AS DOUBLE) FROM fact_sales JOIN dim_products USING (product_key)) AS share
FROM (SELECT product_number, min(product_name) AS product_name, CAST(sum(sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales JOIN dim_products USING (product_key) GROUP BY product_number)
ORDER BY rank LIMIT 10
""")

QUALITY_DUPLICATE_KEYS_BODY = """
SELECT 'customers.cst_id' AS check_name, CAST(cst_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM ci WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1
UNION ALL SELECT 'products.prd_id', CAST(prd_id AS VARCHAR), count(*) FROM pn_all
WHERE prd_id IS NOT NULL GROUP BY prd_id HAVING count(*) > 1
UNION ALL SELECT 'sales.order_line', sls_ord_num || '|' || sls_prd_key, count(*) FROM sd
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL GROUP BY sls_ord_num, sls_prd_key HAVING count(*) > 1
UNION ALL SELECT 'demographics.cid', cid, count(*) FROM ca WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
UNION ALL SELECT 'locations.cid', cid, count(*) FROM la WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
UNION ALL SELECT 'categories.id', id, count(*) FROM pc WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'dim_customers.customer_key', CAST(customer_key AS VARCHAR), count(*) FROM dim_customers
GROUP BY customer_key HAVING count(*) > 1
UNION ALL SELECT 'dim_products.product_key', CAST(product_key AS VARCHAR), count(*) FROM dim_products
GROUP BY product_key HAVING count(*) > 1
UNION ALL SELECT 'dim_customers.customer_id', CAST(customer_id AS VARCHAR), count(*) FROM dim_customers
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'dim_products.product_number', product_number, count(*) FROM dim_products
WHERE product_number IS NOT NULL GROUP BY product_number HAVING count(*) > 1
UNION ALL SELECT 'fact_sales.grain', order_number || '|' || CAST(product_key AS VARCHAR), count(*) FROM fact_sales
WHERE order_number IS NOT NULL AND product_key IS NOT NULL GROUP BY order_number, product_key HAVING count(*) > 1
"""
QUALITY_DUPLICATE_KEYS_SQL = over_gold(QUALITY_DUPLICATE_KEYS_BODY)

QUALITY_MISSING_VALUES_BODY = """
SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing, count(*) AS total_rows FROM dim_customers
UNION ALL SELECT 'dim_customers', 'customer_number',
       count(*) FILTER (WHERE customer_number IS NULL OR trim(customer_number, ' ') = ''), count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM dim_products
UNION ALL SELECT 'dim_products', 'product_number',
       count(*) FILTER (WHERE product_number IS NULL OR trim(product_number, ' ') = ''), count(*) FROM dim_products
UNION ALL SELECT 'dim_products', 'category_id',
       count(*) FILTER (WHERE category_id IS NULL OR trim(category_id, ' ') = ''), count(*) FROM dim_products
UNION ALL SELECT 'dim_products', 'category',
       count(*) FILTER (WHERE category IS NULL OR trim(category, ' ') = ''), count(*) FROM dim_products
UNION ALL SELECT 'fact_sales', 'order_number',
       count(*) FILTER (WHERE order_number IS NULL OR trim(order_number, ' ') = ''), count(*) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'product_key', count(*) FILTER (WHERE product_key IS NULL), count(*) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'customer_key', count(*) FILTER (WHERE customer_key IS NULL), count(*) FROM fact_sales
"""
QUALITY_MISSING_VALUES_SQL = over_gold(QUALITY_MISSING_VALUES_BODY)

QUALITY_UNEXPECTED_VALUES_BODY = """
SELECT 'dim_customers' AS table_name, 'marital_status' AS column_name, marital_status AS value, count(*) AS row_count
FROM dim_customers WHERE marital_status IS NULL OR marital_status NOT IN ('Single', 'Married', 'n/a') GROUP BY 3
UNION ALL SELECT 'dim_customers', 'gender', gender, count(*) FROM dim_customers
WHERE gender IS NULL OR gender NOT IN ('Male', 'Female', 'n/a') GROUP BY 3
UNION ALL SELECT 'dim_products', 'product_line', product_line, count(*) FROM dim_products
WHERE product_line IS NULL OR product_line NOT IN ('Mountain', 'Road', 'Other Sales', 'Touring', 'n/a') GROUP BY 3
UNION ALL SELECT 'dim_products', 'maintenance_required', maintenance_required, count(*) FROM dim_products
WHERE maintenance_required IS NULL OR maintenance_required NOT IN ('Yes', 'No') GROUP BY 3
UNION ALL SELECT 'dim_customers', 'first_name', first_name, count(*) FROM dim_customers
WHERE first_name <> trim(first_name, ' ') GROUP BY 3
UNION ALL SELECT 'dim_customers', 'last_name', last_name, count(*) FROM dim_customers
WHERE last_name <> trim(last_name, ' ') GROUP BY 3
UNION ALL SELECT 'dim_customers', 'country', country, count(*) FROM dim_customers
WHERE country <> trim(country, ' ') GROUP BY 3
UNION ALL SELECT 'dim_products', 'category', category, count(*) FROM dim_products
WHERE category <> trim(category, ' ') GROUP BY 3
UNION ALL SELECT 'dim_products', 'subcategory', subcategory, count(*) FROM dim_products
WHERE subcategory <> trim(subcategory, ' ') GROUP BY 3
UNION ALL SELECT 'dim_products', 'product_name', product_name, count(*) FROM dim_products
WHERE product_name <> trim(product_name, ' ') GROUP BY 3
"""
QUALITY_UNEXPECTED_VALUES_SQL = over_gold(QUALITY_UNEXPECTED_VALUES_BODY)

QUALITY_INVALID_DATES_BODY = """
SELECT 'order_date_null' AS check_name, count(*) FILTER (WHERE order_date IS NULL) AS row_count FROM fact_sales
UNION ALL SELECT 'shipping_date_null', count(*) FILTER (WHERE shipping_date IS NULL) FROM fact_sales
UNION ALL SELECT 'due_date_null', count(*) FILTER (WHERE due_date IS NULL) FROM fact_sales
UNION ALL SELECT 'ship_before_order', count(*) FILTER (WHERE shipping_date < order_date) FROM fact_sales
UNION ALL SELECT 'due_before_order', count(*) FILTER (WHERE due_date < order_date) FROM fact_sales
UNION ALL SELECT 'birthdate_null', count(*) FILTER (WHERE birthdate IS NULL) FROM dim_customers
UNION ALL SELECT 'birthdate_after_create', count(*) FILTER (WHERE birthdate > create_date) FROM dim_customers
UNION ALL SELECT 'birthdate_before_1900', count(*) FILTER (WHERE birthdate < DATE '1900-01-01') FROM dim_customers
"""
QUALITY_INVALID_DATES_SQL = over_gold(QUALITY_INVALID_DATES_BODY)

QUALITY_ORPHAN_SALES_BODY = """
SELECT order_number, product_key, customer_key, order_date, sales_amount,
       CASE WHEN product_key IS NULL AND customer_key IS NULL THEN 'both'
            WHEN product_key IS NULL THEN 'product' ELSE 'customer' END AS missing
FROM fact_sales WHERE product_key IS NULL OR customer_key IS NULL
"""
QUALITY_ORPHAN_SALES_SQL = over_gold(QUALITY_ORPHAN_SALES_BODY)

INVALID_MEASURES_BODY = """
SELECT order_number, product_key, quantity, price, sales_amount,
       CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity'
            WHEN price IS NULL OR price <= 0 THEN 'price'
            WHEN sales_amount IS NULL OR sales_amount <= 0 THEN 'sales'
            WHEN CAST(sales_amount AS BIGINT) <> CAST(quantity AS BIGINT) * price THEN 'inconsistent' END AS reason
FROM fact_sales
"""
QUALITY_INVALID_MEASURES_BODY = f"SELECT * FROM ({INVALID_MEASURES_BODY}) WHERE reason IS NOT NULL"
QUALITY_INVALID_MEASURES_SQL = over_gold(QUALITY_INVALID_MEASURES_BODY)

QUALITY_REPORT_SQL = with_ctes({
    **GOLD_CTES,
    "dup": QUALITY_DUPLICATE_KEYS_BODY, "mis": QUALITY_MISSING_VALUES_BODY, "unx": QUALITY_UNEXPECTED_VALUES_BODY,
    "dat": QUALITY_INVALID_DATES_BODY, "orp": QUALITY_ORPHAN_SALES_BODY, "mea": QUALITY_INVALID_MEASURES_BODY,
}, """
SELECT check_name, findings, findings = 0 AS passed FROM (
    SELECT 'duplicate_keys' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM dup
    UNION ALL SELECT 'missing_values', CAST(coalesce(sum(missing), 0) AS BIGINT) FROM mis
    UNION ALL SELECT 'unexpected_values', CAST(coalesce(sum(row_count), 0) AS BIGINT) FROM unx
    UNION ALL SELECT 'invalid_dates', CAST(coalesce(sum(row_count), 0) AS BIGINT) FROM dat
    UNION ALL SELECT 'orphan_sales', CAST(count(*) AS BIGINT) FROM orp
    UNION ALL SELECT 'invalid_measures', CAST(count(*) AS BIGINT) FROM mea
)
""")
