"""Silver loads: clean a bronze delta and upsert it into the silver state.

Each table has a cleaner (bronze rows to silver rows, lineage kept for
tie-breaking), a first-load rule and an incremental rule.  The first load
treats every bronze row as one delta into an empty table; an incremental load
upserts the rows after the table's watermark into the state that the rows up
to the watermark produce.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions import cleanse as C
from strata.operators.relational import greatest_per_key, latest_per_key, next_start_minus_one, upsert

DEFAULT_RUN_TIME = "2027-01-01 00:00:00"
DEFAULT_AS_OF = "2027-01-01"
NEVER_LOADED = "1900-01-01 00:00:00"
LINEAGE = ["ingestion_timestamp", "file_source"]

SILVER_COLUMNS = {
    "crm_cust_info": ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_material_status",
                      "cst_gndr", "cst_create_date", "dwh_create_date"],
    "crm_prd_info": ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
                     "prd_start_dt", "prd_end_dt", "dwh_create_date"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                          "sls_due_dt", "sls_sales", "sls_quantity", "sls_price", "dwh_create_date"],
    "erp_cust_az12": ["cid", "bdate", "gen", "dwh_create_date"],
    "erp_loc_a101": ["cid", "cntry", "dwh_create_date"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintainance", "dwh_create_date"],
}


SILVER_DDL = {
    "crm_cust_info": "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                     "cst_material_status string, cst_gndr string, cst_create_date date, "
                     "dwh_create_date timestamp_ntz",
    "crm_prd_info": "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                    "prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
                         "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
                         "dwh_create_date timestamp_ntz",
    "erp_cust_az12": "cid string, bdate date, gen string, dwh_create_date timestamp_ntz",
    "erp_loc_a101": "cid string, cntry string, dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintainance string, dwh_create_date timestamp_ntz",
}


@dataclass(frozen=True)
class LoadOptions:
    run_time: str = DEFAULT_RUN_TIME
    as_of: str = DEFAULT_AS_OF

    @property
    def stamp(self) -> Column:
        return C.timestamp_ntz(self.run_time)


# ---------------------------------------------------------------- cleaners

def clean_customers(bronze: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Newest row per customer id (and value of the ``within`` columns), names trimmed, codes decoded.

    Newest means latest ``cst_create_date`` with undated rows first, then the
    latest load, the greatest file name and the least remaining raw row.
    """
    order = [F.col("cst_create_date").desc_nulls_first(), F.col("ingestion_timestamp").desc(),
             F.col("file_source").desc()] + [
        F.col(c).asc_nulls_first() for c in
        ("cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr")]
    newest = latest_per_key(bronze, [*within, "cst_id"], order)
    return newest.select(
        "cst_id", "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.marital_status("cst_material_status").alias("cst_material_status"),
        C.crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date", *LINEAGE)


def decode_products(bronze: DataFrame) -> DataFrame:
    """Per-row product rules: split the key, default the cost, decode the line.

    Keeps the raw key and start timestamp (``_raw_key``, ``_raw_start``) for
    the version window.
    """
    return bronze.select(
        "prd_id",
        C.category_id("prd_key").alias("cat_id"),
        C.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        C.default_zero("prd_cost").alias("prd_cost"),
        C.product_line("prd_line").alias("prd_line"),
        C.utc_date("prd_start_dt").alias("prd_start_dt"),
        F.col("prd_key").alias("_raw_key"),
        F.col("prd_start_dt").alias("_raw_start"),
        *LINEAGE)


def clean_products(bronze: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Product versions with end dates derived within the given rows (and value of the ``within`` columns).

    The file's own end date is discarded: among rows of one raw product key
    ordered by start (NULL last), id and lineage, a version ends the day
    before the next one starts; the last stays open.
    """
    rows = decode_products(bronze)
    end = next_start_minus_one(
        C.utc_date("_raw_start"), [*within, "_raw_key"],
        [F.col("_raw_start").asc_nulls_last(), F.col("prd_id").asc_nulls_last(),
         F.col("ingestion_timestamp").asc_nulls_last(), F.col("file_source").asc_nulls_last()])
    return rows.withColumn("prd_end_dt", end).drop("_raw_key", "_raw_start")


def clean_sales(bronze: DataFrame) -> DataFrame:
    """Integer dates become dates and inconsistent amounts are recomputed."""
    return bronze.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        C.int_to_date("sls_order_dt").alias("sls_order_dt"),
        C.int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        C.int_to_date("sls_due_dt").alias("sls_due_dt"),
        C.repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity", "sls_price", *LINEAGE)


def clean_demographics(bronze: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Strip the NAS prefix, drop future birth dates, decode gender."""
    return bronze.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_if_after("bdate", C.date_literal(as_of)).alias("bdate"),
        C.erp_gender("gen").alias("gen"),
        *LINEAGE)


def clean_locations(bronze: DataFrame) -> DataFrame:
    """Remove hyphens from the key and standardize the country."""
    return bronze.select(
        C.strip_chars("cid", "-").alias("cid"),
        C.country("cntry").alias("cntry"),
        *LINEAGE)


def clean_categories(bronze: DataFrame) -> DataFrame:
    return bronze.select("id", "cat", "subcat", "maintainance", *LINEAGE)


# ------------------------------------------------------------ first loads

def _stamped(df: DataFrame, table: str, opts: LoadOptions) -> DataFrame:
    return df.withColumn("dwh_create_date", opts.stamp).select(*SILVER_COLUMNS[table])


def customers_initial(bronze: DataFrame, opts: LoadOptions = LoadOptions()) -> DataFrame:
    return _stamped(clean_customers(bronze), "crm_cust_info", opts)


def products_initial(bronze: DataFrame, opts: LoadOptions = LoadOptions()) -> DataFrame:
    return _stamped(clean_products(bronze), "crm_prd_info", opts)


def sales_initial(bronze: DataFrame, opts: LoadOptions = LoadOptions()) -> DataFrame:
    return _stamped(clean_sales(bronze), "crm_sales_details", opts)


def demographics_initial(bronze: DataFrame, opts: LoadOptions = LoadOptions()) -> DataFrame:
    cleaned = clean_demographics(bronze, opts.as_of).select("cid", "bdate", "gen").distinct()
    return _stamped(cleaned, "erp_cust_az12", opts)


def locations_initial(bronze: DataFrame, opts: LoadOptions = LoadOptions()) -> DataFrame:
    return _stamped(clean_locations(bronze), "erp_loc_a101", opts)


def categories_initial(bronze: DataFrame, opts: LoadOptions = LoadOptions()) -> DataFrame:
    return _stamped(clean_categories(bronze), "erp_px_cat_g1v2", opts)


INITIAL_LOADS: dict[str, Callable[[DataFrame, LoadOptions], DataFrame]] = {
    "crm_cust_info": customers_initial,
    "crm_prd_info": products_initial,
    "crm_sales_details": sales_initial,
    "erp_cust_az12": demographics_initial,
    "erp_loc_a101": locations_initial,
    "erp_px_cat_g1v2": categories_initial,
}


# ------------------------------------------------------ incremental loads

def _delta_customers(delta: DataFrame, opts: LoadOptions) -> DataFrame:
    return clean_customers(delta)


def _delta_products(delta: DataFrame, opts: LoadOptions) -> DataFrame:
    rows = decode_products(delta).drop("_raw_key", "_raw_start").withColumn("prd_end_dt", F.lit(None).cast("date"))
    return greatest_per_key(rows, ["prd_id"], ["ingestion_timestamp", "file_source", "prd_cost"])


def _delta_sales(delta: DataFrame, opts: LoadOptions) -> DataFrame:
    return greatest_per_key(clean_sales(delta), ["sls_ord_num", "sls_prd_key"],
                            ["ingestion_timestamp", "file_source"])


def _delta_demographics(delta: DataFrame, opts: LoadOptions) -> DataFrame:
    return greatest_per_key(clean_demographics(delta, opts.as_of), ["cid"],
                            ["ingestion_timestamp", "file_source"])


def _delta_locations(delta: DataFrame, opts: LoadOptions) -> DataFrame:
    return greatest_per_key(clean_locations(delta), ["cid"], ["ingestion_timestamp", "file_source"])


def _delta_categories(delta: DataFrame, opts: LoadOptions) -> DataFrame:
    return greatest_per_key(clean_categories(delta), ["id"], ["ingestion_timestamp", "file_source"])


@dataclass(frozen=True)
class UpsertSpec:
    table: str
    keys: tuple[str, ...]
    update_cols: tuple[str, ...]
    reduce_delta: Callable[[DataFrame, LoadOptions], DataFrame]  # bronze delta to one row per key


UPSERT_SPECS = {
    "crm_cust_info": UpsertSpec("crm_cust_info", ("cst_id",),
                                ("cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"),
                                _delta_customers),
    "crm_prd_info": UpsertSpec("crm_prd_info", ("prd_id",), ("prd_nm", "prd_cost", "prd_line"),
                               _delta_products),
    "crm_sales_details": UpsertSpec("crm_sales_details", ("sls_ord_num", "sls_prd_key"),
                                    ("sls_cust_id", "sls_sales", "sls_quantity", "sls_price"),
                                    _delta_sales),
    "erp_cust_az12": UpsertSpec("erp_cust_az12", ("cid",), ("bdate", "gen"), _delta_demographics),
    "erp_loc_a101": UpsertSpec("erp_loc_a101", ("cid",), ("cntry",), _delta_locations),
    "erp_px_cat_g1v2": UpsertSpec("erp_px_cat_g1v2", ("id",), ("cat", "subcat", "maintainance"),
                                  _delta_categories),
}


def reduced_delta(table: str, bronze_delta: DataFrame, opts: LoadOptions = LoadOptions()) -> DataFrame:
    """Silver rows of a bronze delta, one per key."""
    return UPSERT_SPECS[table].reduce_delta(bronze_delta, opts).withColumn("dwh_create_date", opts.stamp).select(*SILVER_COLUMNS[table])


def upsert_delta(table: str, target: DataFrame, bronze_delta: DataFrame,
                 opts: LoadOptions = LoadOptions(), delta_rows: int | None = None) -> DataFrame:
    """Apply one bronze delta to a silver table's state.

    ``delta_rows`` is an upper bound of the reduced delta's size (such as the
    bronze delta's row count), used to pick the merge strategy.
    """
    spec = UPSERT_SPECS[table]
    cols = SILVER_COLUMNS[table]
    delta = reduced_delta(table, bronze_delta, opts)
    if table != "crm_prd_info":
        return upsert(target.select(*cols), delta, spec.keys, spec.update_cols, "dwh_create_date",
                      opts.stamp, delta_rows=delta_rows)
    return _upsert_products(target.select(*cols), delta, opts, delta_rows)


def _upsert_products(target: DataFrame, delta: DataFrame, opts: LoadOptions,
                     delta_rows: int | None) -> DataFrame:
    """Upsert versions by id, then re-derive end dates over the full history of
    every touched product, existing rows ordered before new ones on ties."""
    spec = UPSERT_SPECS["crm_prd_info"]
    cols = SILVER_COLUMNS["crm_prd_info"]
    marked_target = target.withColumn("_new", F.lit(0)).withColumn("_touched", F.lit(False))
    marked_delta = delta.withColumn("_new", F.lit(1)).withColumn("_touched", F.lit(True))
    merged = upsert(marked_target, marked_delta, spec.keys, spec.update_cols + ("_touched",),
                    "dwh_create_date", opts.stamp, delta_rows=delta_rows)
    group = ["cat_id", "prd_key"]
    end = next_start_minus_one(
        F.col("prd_start_dt"), group,
        [F.col("prd_start_dt").asc_nulls_last(), F.col("prd_id").asc_nulls_last(), F.col("_new").asc()])
    group_touched = F.max(F.col("_touched").cast("int")).over(Window.partitionBy(*group)) == 1
    return merged.withColumn("prd_end_dt", F.when(group_touched, end).otherwise(F.col("prd_end_dt"))) \
                 .select(*cols)


def rows_after(bronze: DataFrame, watermark: Column) -> DataFrame:
    """Bronze rows loaded strictly after the watermark."""
    return bronze.where(F.col("ingestion_timestamp") > watermark)


def rows_up_to(bronze: DataFrame, watermark: Column) -> DataFrame:
    return bronze.where(F.col("ingestion_timestamp") <= watermark)


def incremental(table: str, bronze: DataFrame, watermark: str | None,
                opts: LoadOptions = LoadOptions(), target: DataFrame | None = None) -> DataFrame:
    """The silver state after upserting the rows past ``watermark``.

    Without a stored ``target`` the state before the run is rebuilt from the
    bronze rows up to the watermark by the first-load rule.
    """
    wm = C.timestamp_ntz(watermark or NEVER_LOADED)
    if target is None:
        target = INITIAL_LOADS[table](rows_up_to(bronze, wm), opts)
    return upsert_delta(table, target, rows_after(bronze, wm), opts)


# ------------------------------------------------- one silver run per load

def cleaned_loads(table: str, bronze: DataFrame, opts: LoadOptions = LoadOptions()) -> DataFrame:
    """The rows of every bronze load, each cleaned like a first load of its own; keeps load time and file."""
    if table == "crm_cust_info":
        return clean_customers(bronze, within=["ingestion_timestamp"])
    if table == "crm_prd_info":
        return clean_products(bronze, within=["ingestion_timestamp"])
    if table == "erp_cust_az12":
        rows = clean_demographics(bronze, opts.as_of)
        return rows.groupBy("cid", "bdate", "gen", "ingestion_timestamp").agg(F.max("file_source").alias("file_source"))
    return {"crm_sales_details": clean_sales, "erp_loc_a101": clean_locations, "erp_px_cat_g1v2": clean_categories}[table](bronze)


def _by_key(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column, list[str]]:
    """The rows with a column ``_alone``, whether a row has its whole key, and the columns that group rows by key.

    Rows with a NULL in their key match nothing; ``_alone`` keeps them from
    forming one large group.
    """
    keyed = ~reduce(Column.__or__, (F.col(k).isNull() for k in keys))
    return rows.withColumn("_alone", F.when(~keyed, F.xxhash64(*rows.columns))), keyed, [*keys, "_alone"]


def replayed_state(table: str, bronze: DataFrame, opts: LoadOptions = LoadOptions()) -> DataFrame:
    """The silver table after one run per bronze load, in load order.

    The runs need not be made one by one: a key's rows come from the first
    load that has it, repeats included, and their updated columns from the
    greatest row of the last load that has it.  Rows with a NULL in their key
    match nothing and are all stored.  The rows are shuffled once, by key.
    """
    keys = UPSERT_SPECS[table].keys
    updated = UPSERT_SPECS[table].update_cols + (("prd_end_dt",) if table == "crm_prd_info" else ())
    rows = cleaned_loads(table, bronze, opts)
    order = LINEAGE + (["prd_cost"] if table == "crm_prd_info" else [])
    order += [c for c in SILVER_COLUMNS[table] if c in rows.columns and c not in order and c not in keys]
    names = [c for c in SILVER_COLUMNS[table] if c in rows.columns]
    rows, keyed, group = _by_key(rows, keys)
    loads = Window.partitionBy(*group)
    spans = rows.withColumns({"_first": F.min("ingestion_timestamp").over(loads), "_last": F.max(F.struct(*order)).over(loads)})
    stored = spans.where(~keyed | F.col("_first").isNull() | (F.col("ingestion_timestamp") == F.col("_first")))
    again = keyed & (F.col("_last.ingestion_timestamp") > F.col("_first"))
    values = [F.when(again, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) if c in updated else F.col(c) for c in names]
    return _stamped(stored.select(*values), table, opts)


def replay_counts(table: str, bronze: DataFrame, opts: LoadOptions = LoadOptions()) -> DataFrame:
    """Per load of such a replay: rows inserted, stored rows updated, and rows stored afterwards."""
    rows, keyed, group = _by_key(cleaned_loads(table, bronze, opts), UPSERT_SPECS[table].keys)
    # dealt by key, so that neither the counts nor the first loads need another shuffle
    sizes = rows.select(*group, "ingestion_timestamp").repartition(*group).groupBy(*group, "ingestion_timestamp").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("ingestion_timestamp").alias("at"), "n")).over(Window.partitionBy(*group))
    later = keyed & (F.col("ingestion_timestamp") > F.col("first.at"))
    loads = sizes.withColumn("first", first).groupBy("ingestion_timestamp").agg(
        F.sum(F.when(later, 0).otherwise(F.col("n"))).alias("inserted_rows"),
        F.sum(F.when(later, F.col("first.n")).otherwise(0)).alias("updated_rows"))
    so_far = Window.orderBy("ingestion_timestamp")  # one row per load
    return loads.withColumn("stored_rows", F.sum("inserted_rows").over(so_far))
