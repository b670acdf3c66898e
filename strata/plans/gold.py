"""Gold star schema: customer and product dimensions and the sales fact.

The dimensions are numbered with dense surrogate keys and materialized once
(checkpointed), so a fact and the queries over it all see the same keys and
each dimension is computed once per model even when a query uses it twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions import cleanse as C
from strata.operators.relational import Numbered, dense_key, join_checked

DIM_CUSTOMERS_COLUMNS = ["customer_key", "customer_id", "customer_number", "first_name", "last_name",
                         "country", "marital_status", "gender", "birthdate", "create_date"]
DIM_PRODUCTS_COLUMNS = ["product_key", "product_id", "product_number", "product_name", "category_id",
                        "category", "subcategory", "maintenance_required", "cost", "product_line",
                        "start_date"]
FACT_SALES_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                      "due_date", "sales_amount", "quantity", "price"]

GOLD_DDL = {
    "dim_customers": "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
                     "last_name string, country string, marital_status string, gender string, birthdate date, "
                     "create_date date",
    "dim_products": "product_key bigint, product_id bigint, product_number string, product_name string, "
                    "category_id string, category string, subcategory string, maintenance_required string, "
                    "cost int, product_line string, start_date date",
    "fact_sales": "order_number string, product_key bigint, customer_key bigint, order_date date, "
                  "shipping_date date, due_date date, sales_amount int, quantity int, price int",
}

# The category lookup has a fixed size independent of data volume; it is
# still broadcast only after its row count is checked.
LOOKUP_BROADCAST_ROWS = 100_000


@dataclass
class SilverTables:
    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    demographics: DataFrame
    locations: DataFrame
    categories: DataFrame


@dataclass
class GoldModel:
    dim_customers: Numbered
    dim_products: Numbered
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers.df, "dim_products": self.dim_products.df,
                "fact_sales": self.fact_sales}


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers left-joined to ERP demographics and locations on the
    customer key, gender resolved across the two systems."""
    ci = customers.alias("ci")
    ca = demographics.select(F.col("cid").alias("ca_cid"), F.col("bdate").alias("ca_bdate"),
                             F.col("gen").alias("ca_gen"))
    la = locations.select(F.col("cid").alias("la_cid"), F.col("cntry").alias("la_cntry"))
    joined = (ci.join(ca, F.col("cst_key") == F.col("ca_cid"), "left")
                .join(la, F.col("cst_key") == F.col("la_cid"), "left"))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("la_cntry").alias("country"),
        F.col("cst_material_status").alias("marital_status"),
        C.prefer("cst_gndr", "ca_gen").alias("gender"),
        F.col("ca_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> Numbered:
    return dense_key(customer_rows(customers, demographics, locations), ["customer_id"], "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category attributes."""
    current = products.where(F.col("prd_end_dt").isNull())
    pc = categories.select(F.col("id").alias("pc_id"), "cat", "subcat", "maintainance")
    joined = join_checked(current, pc, current["cat_id"] == pc["pc_id"], "left",
                          right_rows=pc.count(), max_rows=LOOKUP_BROADCAST_ROWS)
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintainance").alias("maintenance_required"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))


def dim_products(products: DataFrame, categories: DataFrame) -> Numbered:
    return dense_key(product_rows(products, categories), ["start_date", "product_number", "product_id"], "product_key")


def _measures() -> list[Column]:
    names = {"sls_ord_num": "order_number", "sls_order_dt": "order_date", "sls_ship_dt": "shipping_date", "sls_due_dt": "due_date",
             "sls_sales": "sales_amount", "sls_quantity": "quantity", "sls_price": "price"}
    return [F.col(old).alias(new) for old, new in names.items()]


def fact_sales(sales: DataFrame, products: Numbered, customers: Numbered) -> DataFrame:
    """Order lines with business keys swapped for surrogate keys; lines
    without a match keep a NULL key.

    Each dimension's key lookup is broadcast when its measured row count is
    small, so the large sales table is never shuffled for the lookups.
    """
    pk = products.df.select(F.col("product_number").alias("_pn"), "product_key")
    ck = customers.df.select(F.col("customer_id").alias("_cid"), "customer_key")
    with_product = join_checked(sales, pk, sales["sls_prd_key"] == pk["_pn"], "left", products.rows)
    with_both = join_checked(with_product, ck, with_product["sls_cust_id"] == ck["_cid"], "left",
                             customers.rows)
    return with_both.select("product_key", "customer_key", *_measures()).select(*FACT_SALES_COLUMNS)


def build_model(silver: SilverTables) -> GoldModel:
    customers = dim_customers(silver.customers, silver.demographics, silver.locations)
    products = dim_products(silver.products, silver.categories)
    return GoldModel(customers, products, fact_sales(silver.sales, products, customers))


def told_apart(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Number the rows of each key from 1, so that key and number stand for a row where a surrogate key would."""
    rest = [F.col(c) for c in rows.columns if c != key]
    return rows.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(*rest)))


def enriched_sales(silver: SilverTables, customer_cols: Sequence[str] = (), product_cols: Sequence[str] = (),
                   customers: str = "inner", products: str = "inner") -> DataFrame:
    """Order lines with attributes of their customers and products.

    Gives the rows of the fact joined to the dimensions, but joins once per
    dimension and on the business keys, so nothing has to be numbered first.
    ``customers`` and ``products`` say whether lines without a match drop out
    (``inner``) or stay (``left``).  Spark broadcasts a dimension if it turns
    out small at run time.

    A business key can have several rows in a dimension.  ``customer_copy``
    and ``product_copy``, if asked for, number them.
    """
    c = told_apart(customer_rows(silver.customers, silver.demographics, silver.locations), "customer_id", "customer_copy")
    p = told_apart(product_rows(silver.products, silver.categories), "product_number", "product_copy")
    c = c.select(F.col("customer_id").alias("_cid"), *customer_cols)
    p = p.select(F.col("product_number").alias("_pn"), *product_cols)
    lines = silver.sales.join(p, F.col("sls_prd_key") == F.col("_pn"), products)
    lines = lines.join(c, F.col("sls_cust_id") == F.col("_cid"), customers)
    return lines.select(*_measures(), *customer_cols, *product_cols)
