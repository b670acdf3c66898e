"""Customer analysis: attribute history, retention, scores and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.analytics import month_of
from strata.operators.relational import dense_key
from strata.plans import gold, silver
from strata.plans.gold_queries import initial_silver
from strata.session import checkpoint_dir
from strata.sources.tables import TableSet

SCORES = 5


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of a customer's CRM attributes with the time it was valid.

    A load gives one row per customer; a version starts where a cleaned
    attribute differs from the load before.
    """
    tracked = ["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"]
    bronze = TableSet(spark, sf_dir)["crm_cust_info"].where("cst_id is not null")
    rows = silver.clean_customers(bronze, within=["ingestion_timestamp"])
    loads = Window.partitionBy("cst_id").orderBy("ingestion_timestamp")
    now = F.struct(*tracked)
    starts = rows.withColumn("same", F.lag(now).over(loads).eqNullSafe(now)).where("not same")
    return starts.select("cst_id", F.row_number().over(loads).alias("version"), *tracked,
                         F.col("ingestion_timestamp").alias("valid_from"),
                         F.lead("ingestion_timestamp").over(loads).alias("valid_to"))


def _dated_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    sales = gold.enriched_sales(initial_silver(TableSet(spark, sf_dir)), ["customer_id"], products="left")
    return sales.where("order_date is not null")


def customer_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many customers of each first-order month buy again, and for how much, in every later month."""
    months = (_dated_purchases(spark, sf_dir).groupBy("customer_id", month_of("order_date").alias("month"))
              .agg(F.sum("sales_amount").alias("sales")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = (months.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since"))
               .agg(F.count("*").alias("customers"), F.sum("sales").cast("long").alias("total_sales")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", F.col("customers") / size)


def customer_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every buying customer scored from 1 to 5 on recency, frequency and sales.

    A score counts the fifths of all customers that are strictly worse.  It
    follows from the values at the borders of the fifths, which are looked up
    in one distributed numbering of all three measures.
    """
    checkpoint_dir(spark)
    buyers = (_dated_purchases(spark, sf_dir).groupBy("customer_id")
              .agg(F.max("order_date").alias("last"), F.count_distinct("order_number").alias("orders"),
                   F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("total_sales")).checkpoint())
    newest = buyers.agg(F.max("last")).first()[0]
    buyers = buyers.withColumn("recency_days", F.datediff(F.lit(newest).cast("date"), "last"))
    measures = {"recency_score": -F.col("recency_days").cast("long"), "frequency_score": F.col("orders"), "sales_score": F.col("total_sales")}
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("measure"), v.alias("value")) for i, v in enumerate(measures.values())]))
    numbered = dense_key(buyers.select(each.alias("m")).select("m.*"), ["measure", "value"], "place")
    n = numbered.rows // len(measures)
    places = [i * n - (-k * n // SCORES) for i in range(len(measures)) for k in range(1, SCORES)]
    borders = {r["place"]: r["value"] for r in numbered.df.where(F.col("place").isin(places)).select("place", "value").collect()}
    scores = []
    for i, (name, value) in enumerate(measures.items()):
        score = F.lit(1)
        for place in places[i * (SCORES - 1):(i + 1) * (SCORES - 1)]:
            score = score + (value > F.lit(borders.get(place)).cast("long")).cast("int")
        scores.append(score.alias(name))
    return buyers.select("customer_id", "recency_days", "orders", "total_sales", *scores)


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance (lift)."""
    lines = silver.sales_initial(TableSet(spark, sf_dir)["crm_sales_details"])
    held = (lines.where("sls_ord_num is not null and sls_prd_key is not null")
            .select(F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product")).distinct())
    total = held.agg(F.count_distinct("order_number")).first()[0]
    a, b = (held.select("order_number", F.col("product").alias(f"product_{x}")) for x in "ab")
    pairs = (a.join(b, "order_number").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    for x in "ab":
        pairs = pairs.join(held.groupBy(F.col("product").alias(f"product_{x}")).agg(F.count("*").alias(f"orders_{x}")), f"product_{x}")
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
