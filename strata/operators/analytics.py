"""KPI and report aggregations over the sales fact and the star join.

All are single ``groupBy``/``agg`` plans: partial aggregation runs before the
shuffle, so a hot group costs one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def total_sales(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("sales_amount").cast("long").alias("total_sales"))


def total_units_sold(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("quantity").cast("long").alias("total_units_sold"))


def average_price(fact: DataFrame) -> DataFrame:
    return fact.agg(F.avg("price").alias("average_price"))


def _weighted_price() -> Column:
    both = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    num = F.sum(F.when(both, F.col("price").cast("long") * F.col("quantity")))
    den = F.sum(F.when(both, F.col("quantity").cast("long")))
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def weighted_average_price(fact: DataFrame) -> DataFrame:
    return fact.agg(_weighted_price().alias("weighted_average_price"))


def sales_kpis(fact: DataFrame, customer: Sequence[str] = ("customer_key",), product: Sequence[str] = ("product_key",)) -> DataFrame:
    """All totals in one row.  The columns in ``customer`` and ``product`` together identify a dimension row."""
    unmatched = F.col(product[-1]).isNull() | F.col(customer[-1]).isNull()
    return fact.agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
        F.avg("price").alias("average_price"),
        _weighted_price().alias("weighted_average_price"),
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct(*customer).alias("customers"),
        F.count_distinct(*product).alias("products"),
        F.count_if(unmatched).alias("unmatched_lines"))


def sales_by(star: DataFrame, attrs: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Sales and units per distinct combination of ``attrs`` (NULL is a group)."""
    return star.groupBy(*attrs).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        *extra)


def month_of(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def sales_monthly(fact: DataFrame, customer: Sequence[str] = ("customer_key",)) -> DataFrame:
    """Totals per order month.  The columns in ``customer`` together identify a customer row."""
    return fact.groupBy(month_of("order_date").alias("month")).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct(*customer).alias("customers"),
        F.count(F.lit(1)).alias("order_lines"))


def customer_sales(star: DataFrame) -> DataFrame:
    """Totals per customer; an id has one customer number."""
    return star.groupBy("customer_id", "customer_number").agg(
        F.count_distinct("order_number").alias("orders"),
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def product_performance(star: DataFrame) -> DataFrame:
    """Totals per product number.

    A number can have several names or costs.  Numbers are summed per
    combination first, so that the least texts are picked from a small table.
    """
    margin = F.when(F.col("sales_amount").isNotNull() & F.col("cost").isNotNull() & F.col("quantity").isNotNull(),
                    F.col("sales_amount").cast("long") - F.col("cost").cast("long") * F.col("quantity"))
    texts = ["product_name", "category", "subcategory", "cost"]
    summed = star.groupBy("product_number", *texts).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("sales_amount").cast("long").alias("sales"),
        F.sum(margin).cast("long").alias("margin"))
    return summed.groupBy("product_number").agg(
        *[F.min(c).alias(c) for c in texts],
        *[F.sum(c).cast("long").alias(c) for c in ("order_lines", "units", "sales", "margin")])


def sales_rollup(star: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Subtotals at every prefix of ``levels`` plus a grand total.

    ``level`` counts the rolled-up columns, so real NULL values stay
    distinguishable from subtotal rows.
    """
    grouped = star.rollup(*levels).agg(
        F.grouping_id().alias("_gid"),
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"))
    # grouping_id has one bit per column, the last column in the lowest bit;
    # rollup sets the lowest bits first, so the bit count is the level.
    level = F.bit_count(F.col("_gid")).cast("int")
    return grouped.select(level.alias("level"), *levels, "total_sales", "total_quantity")


def fulfilment(fact: DataFrame) -> DataFrame:
    dated = fact.where(F.col("order_date").isNotNull())
    days = F.datediff("shipping_date", "order_date")
    both = F.col("shipping_date").isNotNull() & F.col("due_date").isNotNull()
    late = F.sum(F.when(both, (F.col("shipping_date") > F.col("due_date")).cast("int")))
    checked = F.count_if(both)
    return dated.groupBy(month_of("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.avg(days).alias("avg_days_to_ship"),
        F.when(checked > 0, late / checked).alias("late_share"),
        F.count_if(F.col("shipping_date") < F.col("order_date")).alias("shipped_before_order"))


def top_by_sales(star: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest sales and their share of all joined
    sales.  Ranking runs on the per-product totals as a distributed top-k."""
    named = star.groupBy("product_number", "product_name").agg(F.sum("sales_amount").alias("sales"))
    per_product = named.groupBy("product_number").agg(
        F.min("product_name").alias("product_name"),
        F.sum("sales").cast("long").alias("total_sales"))
    grand = star.agg(F.sum("sales_amount").cast("long")).first()[0]
    order = [F.col("total_sales").desc_nulls_last(), F.col("product_number").asc_nulls_last()]
    top = per_product.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_number", "product_name", "total_sales",
        (F.col("total_sales") / F.lit(grand).cast("double")).alias("share"))


def approx_customers_per_month(fact: DataFrame, customer: Sequence[str] = ("customer_key",), rsd: float = 0.01) -> DataFrame:
    rows = fact.where(F.col("order_date").isNotNull() & F.col(customer[-1]).isNotNull())
    return rows.groupBy(month_of("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.approx_count_distinct(F.xxhash64(*customer), rsd).cast("double").alias("approx_customers"))


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    orders = (fact.groupBy("order_number").agg(F.sum("sales_amount").alias("value"))
                  .where(F.col("value").isNotNull()))
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return orders.agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
