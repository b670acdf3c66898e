"""Star-schema queries, KPIs, reports and data-quality checks.

Each public function takes a Spark session and the folder holding the bronze
tables, rebuilds the first silver load and the gold model from them, and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import analytics as A
from strata.operators import quality as Q
from strata.plans import gold, silver
from strata.sources.tables import TableSet


def initial_silver(tables: TableSet, opts: silver.LoadOptions = silver.LoadOptions()) -> gold.SilverTables:
    """The six silver tables of a first load over all bronze rows."""
    return gold.SilverTables(
        customers=silver.customers_initial(tables["crm_cust_info"], opts),
        products=silver.products_initial(tables["crm_prd_info"], opts),
        sales=silver.sales_initial(tables["crm_sales_details"], opts),
        demographics=silver.demographics_initial(tables["erp_cust_az12"], opts),
        locations=silver.locations_initial(tables["erp_loc_a101"], opts),
        categories=silver.categories_initial(tables["erp_px_cat_g1v2"], opts),
    )


def initial_model(spark: SparkSession, sf_dir: str) -> gold.GoldModel:
    return gold.build_model(initial_silver(TableSet(spark, sf_dir)))


# ------------------------------------------------------------ gold tables

def dim_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return initial_model(spark, sf_dir).dim_customers.df.select(*gold.DIM_CUSTOMERS_COLUMNS)


def dim_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return initial_model(spark, sf_dir).dim_products.df.select(*gold.DIM_PRODUCTS_COLUMNS)


def fact_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return initial_model(spark, sf_dir).fact_sales


def _sales(spark: SparkSession, sf_dir: str, customer_cols=(), product_cols=(), **joins: str) -> DataFrame:
    return gold.enriched_sales(initial_silver(TableSet(spark, sf_dir)), customer_cols, product_cols, **joins)


def _all_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lines of the fact without their keys."""
    return _sales(spark, sf_dir, customers="left", products="left")


# A dimension row by its business key; nothing has to be numbered to count them.
CUSTOMER = ("customer_id", "customer_copy")
PRODUCT = ("product_number", "product_copy")


# ------------------------------------------------------------------- KPIs

def total_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.total_sales(_all_lines(spark, sf_dir))


def total_units_sold(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.total_units_sold(_all_lines(spark, sf_dir))


def average_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.average_price(_all_lines(spark, sf_dir))


def weighted_average_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.weighted_average_price(_all_lines(spark, sf_dir))


def sales_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.sales_kpis(_sales(spark, sf_dir, CUSTOMER, PRODUCT, customers="left", products="left"), CUSTOMER, PRODUCT)


# ---------------------------------------------------------------- reports

def sales_by_country_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total sales and units by customer country, product category and
    subcategory over the star join, largest sales first."""
    joined = _sales(spark, sf_dir, ["country"], ["category", "subcategory"])
    return (A.sales_by(joined, ["country", "category", "subcategory"])
              .orderBy(F.col("total_sales").desc_nulls_first()))


def sales_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    joined = _sales(spark, sf_dir, ["country", "gender", "marital_status", "customer_id"], [])
    return A.sales_by(joined, ["country", "gender", "marital_status"],
                      [F.count_distinct("customer_id").alias("customers")])


def sales_by_hierarchy(spark: SparkSession, sf_dir: str) -> DataFrame:
    joined = _sales(spark, sf_dir, [], ["category", "subcategory", "product_line"])
    return A.sales_rollup(joined, ["category", "subcategory", "product_line"])


def sales_by_maintenance(spark: SparkSession, sf_dir: str) -> DataFrame:
    joined = _sales(spark, sf_dir, [], ["maintenance_required"])
    return A.sales_by(joined, ["maintenance_required"], [F.count(F.lit(1)).alias("order_lines")])


def report_sales_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.sales_monthly(_sales(spark, sf_dir, CUSTOMER, customers="left", products="left"), CUSTOMER)


def report_customer_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.customer_sales(_sales(spark, sf_dir, ["customer_id", "customer_number"], products="left"))


def report_product_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    cols = ["product_number", "product_name", "category", "subcategory", "cost"]
    return A.product_performance(_sales(spark, sf_dir, product_cols=cols, customers="left"))


def fulfilment_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.fulfilment(_all_lines(spark, sf_dir))


def top_products_by_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.top_by_sales(_sales(spark, sf_dir, product_cols=["product_number", "product_name"], customers="left"), 10)


def approx_customers_per_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.approx_customers_per_month(_sales(spark, sf_dir, CUSTOMER, customers="left", products="left"), CUSTOMER)


def approx_order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.approx_order_value_quantiles(_all_lines(spark, sf_dir))


# -------------------------------------------------------- quality checks

ALLOWED_CODES = {
    ("dim_customers", "marital_status"): ("Single", "Married", "n/a"),
    ("dim_customers", "gender"): ("Male", "Female", "n/a"),
    ("dim_products", "product_line"): ("Mountain", "Road", "Other Sales", "Touring", "n/a"),
    ("dim_products", "maintenance_required"): ("Yes", "No"),
}
TRIMMED_TEXT = {
    "dim_customers": ("first_name", "last_name", "country"),
    "dim_products": ("category", "subcategory", "product_name"),
}
REQUIRED_IDS = {
    "dim_customers": ("customer_id", "customer_number"),
    "dim_products": ("product_id", "product_number", "category_id", "category"),
    "fact_sales": ("order_number", "product_key", "customer_key"),
}


FACT_GRAIN = ["order_number", "product_key"]


def _stored_keys(s: gold.SilverTables, model: gold.GoldModel) -> list[tuple[DataFrame, dict[str, list[str]]]]:
    """The tables below the fact, with the keys that shall be unique in each."""
    return [
        (s.customers, {"customers.cst_id": ["cst_id"]}),
        (s.products, {"products.prd_id": ["prd_id"]}),
        (s.sales, {"sales.order_line": ["sls_ord_num", "sls_prd_key"]}),
        (s.demographics, {"demographics.cid": ["cid"]}),
        (s.locations, {"locations.cid": ["cid"]}),
        (s.categories, {"categories.id": ["id"]}),
        (model.dim_customers.df, {"dim_customers.customer_key": ["customer_key"], "dim_customers.customer_id": ["customer_id"]}),
        (model.dim_products.df, {"dim_products.product_key": ["product_key"], "dim_products.product_number": ["product_number"]}),
    ]


def _key_count(s: gold.SilverTables, model: gold.GoldModel, keys_a_line: int) -> int:
    """About how many keys these checks look at: those of the order lines, and a few of each customer and product."""
    return keys_a_line * s.sales.count() + 5 * (model.dim_customers.rows + model.dim_products.rows)


def _missing_value_checks(model: gold.GoldModel, names=tuple(REQUIRED_IDS)) -> DataFrame:
    tables = model.tables()
    return Q.union_all([Q.missing_values(tables[t], t, list(REQUIRED_IDS[t])) for t in names])


def _unexpected_value_checks(model: gold.GoldModel) -> DataFrame:
    tables = model.tables()
    frames = [Q.unexpected_codes(tables[t], t, c, allowed) for (t, c), allowed in ALLOWED_CODES.items()]
    frames += [Q.padded_text(tables[t], t, c) for t, cols in TRIMMED_TEXT.items() for c in cols]
    return Q.union_all(frames)


def _fact_date_checks() -> dict[str, Column]:
    return {
        "order_date_null": F.col("order_date").isNull(),
        "shipping_date_null": F.col("shipping_date").isNull(),
        "due_date_null": F.col("due_date").isNull(),
        "ship_before_order": F.col("shipping_date") < F.col("order_date"),
        "due_before_order": F.col("due_date") < F.col("order_date"),
    }


def _customer_date_checks(model: gold.GoldModel) -> DataFrame:
    return Q.count_checks(model.dim_customers.df, {
        "birthdate_null": F.col("birthdate").isNull(),
        "birthdate_after_create": F.col("birthdate") > F.col("create_date"),
        "birthdate_before_1900": F.col("birthdate") < F.lit("1900-01-01").cast("date"),
    })


def _invalid_date_checks(model: gold.GoldModel) -> DataFrame:
    return Q.count_checks(model.fact_sales, _fact_date_checks()).unionByName(_customer_date_checks(model))


def _orphan_sales(model: gold.GoldModel) -> DataFrame:
    no_product, no_customer = F.col("product_key").isNull(), F.col("customer_key").isNull()
    missing = (F.when(no_product & no_customer, F.lit("both"))
                .when(no_product, F.lit("product"))
                .when(no_customer, F.lit("customer")))
    return (model.fact_sales.where(no_product | no_customer)
            .select("order_number", "product_key", "customer_key", "order_date", "sales_amount",
                    missing.alias("missing")))


def _bad_measure() -> Column:
    """The first rule that a line's measures break, or NULL."""
    q, p, s = F.col("quantity"), F.col("price"), F.col("sales_amount")
    return Q.first_reason([
        ("quantity", q.isNull() | (q <= 0)),
        ("price", p.isNull() | (p <= 0)),
        ("sales", s.isNull() | (s <= 0)),
        ("inconsistent", s.cast("long") != q.cast("long") * p.cast("long")),
    ])


def _invalid_measures(model: gold.GoldModel) -> DataFrame:
    return (model.fact_sales.withColumn("reason", _bad_measure()).where(F.col("reason").isNotNull())
            .select("order_number", "product_key", "quantity", "price", "sales_amount", "reason"))


def _checked_model(spark: SparkSession, sf_dir: str) -> tuple[gold.SilverTables, gold.GoldModel]:
    s = initial_silver(TableSet(spark, sf_dir))
    return s, gold.build_model(s)


def quality_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    s, model = _checked_model(spark, sf_dir)
    return Q.duplicate_keys([*_stored_keys(s, model), (model.fact_sales, {"fact_sales.grain": FACT_GRAIN})], _key_count(s, model, 2))


def quality_missing_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _missing_value_checks(initial_model(spark, sf_dir))


def quality_unexpected_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _unexpected_value_checks(initial_model(spark, sf_dir))


def quality_invalid_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _invalid_date_checks(initial_model(spark, sf_dir))


def quality_orphan_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _orphan_sales(initial_model(spark, sf_dir))


def quality_invalid_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _invalid_measures(initial_model(spark, sf_dir))


def _fact_findings(fact: DataFrame) -> DataFrame:
    """Findings of all checks on the fact, from one pass: rows are checked one by one and added up by key, then the keys."""
    missing = [Q.is_missing(F.col(c), c == "order_number") for c in REQUIRED_IDS["fact_sales"]]
    held = lambda conditions: sum((F.coalesce(c, F.lit(False)).cast("long") for c in conditions), F.lit(0).cast("long"))
    found = {"missing_values": held(missing), "invalid_dates": held(_fact_date_checks().values()),
             "orphan_sales": held([F.col("product_key").isNull() | F.col("customer_key").isNull()]),
             "invalid_measures": held([_bad_measure().isNotNull()])}
    by_key = fact.groupBy(*FACT_GRAIN).agg(F.count("*").alias("lines"), *[F.sum(c).alias(name) for name, c in found.items()])
    repeated = (F.col("lines") > 1) & F.col("order_number").isNotNull() & F.col("product_key").isNotNull()
    sums = by_key.agg(F.count_if(repeated).alias("duplicate_keys"), *[F.sum(name).alias(name) for name in found])
    return sums.unpivot([], ["duplicate_keys", *found], "check_name", "findings")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of findings of every check, from one shared model."""
    s, model = _checked_model(spark, sf_dir)
    dimensions = [
        ("duplicate_keys", Q.duplicate_keys(_stored_keys(s, model), _key_count(s, model, 1)).agg(F.count(F.lit(1)))),
        ("missing_values", _missing_value_checks(model, ("dim_customers", "dim_products")).agg(F.sum("missing"))),
        ("unexpected_values", _unexpected_value_checks(model).agg(F.sum("row_count"))),
        ("invalid_dates", _customer_date_checks(model).agg(F.sum("row_count"))),
    ]
    found = [df.select(F.lit(name).alias("check_name"), F.col(df.columns[0]).cast("long").alias("findings")) for name, df in dimensions]
    rows = Q.union_all([_fact_findings(model.fact_sales), *found]).groupBy("check_name").agg(F.coalesce(F.sum("findings"), F.lit(0)).alias("findings"))
    return rows.withColumn("passed", F.col("findings") == 0)
