"""The six source feeds: where their files land and how their rows are typed.

A feed binds CSV fields by position to the bronze columns listed here.  The
bronze table adds two lineage columns, ``ingestion_timestamp`` and
``file_source``.  Adding a feed means adding one ``Feed`` to ``FEEDS`` plus
its silver cleaner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MAX_STRING_LENGTH = 50
LINEAGE_COLUMNS = ("ingestion_timestamp", "file_source")


@dataclass(frozen=True)
class Feed:
    source_system: str
    prefix: str
    table: str
    columns: tuple[tuple[str, str], ...]  # (name, Spark SQL type) in file order

    @property
    def bronze_table_name(self) -> str:
        return f"bronze.{self.table}"

    @property
    def silver_table_name(self) -> str:
        return f"silver.{self.table}"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def bronze_schema(self) -> T.StructType:
        fields = [T.StructField(c, _spark_type(t), True) for c, t in self.columns]
        fields += [T.StructField("ingestion_timestamp", T.TimestampNTZType(), True),
                   T.StructField("file_source", T.StringType(), True)]
        return T.StructType(fields)

    def matches(self, file_name: str) -> bool:
        return file_name.startswith(self.prefix) and file_name.endswith(".csv")


def _spark_type(name: str) -> T.DataType:
    return {
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "string": T.StringType(),
        "date": T.DateType(),
        "timestamp": T.TimestampType(),
    }[name]


CUSTOMERS = Feed("CRM", "cust_info", "crm_cust_info", (
    ("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"),
    ("cst_lastname", "string"), ("cst_material_status", "string"), ("cst_gndr", "string"),
    ("cst_create_date", "date"),
))
PRODUCTS = Feed("CRM", "prd_info", "crm_prd_info", (
    ("prd_id", "bigint"), ("prd_key", "string"), ("prd_nm", "string"), ("prd_cost", "int"),
    ("prd_line", "string"), ("prd_start_dt", "timestamp"), ("prd_end_dt", "timestamp"),
))
SALES = Feed("CRM", "sales_details", "crm_sales_details", (
    ("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"),
    ("sls_order_dt", "int"), ("sls_ship_dt", "int"), ("sls_due_dt", "int"),
    ("sls_sales", "int"), ("sls_quantity", "int"), ("sls_price", "int"),
))
DEMOGRAPHICS = Feed("ERP", "CUST_AZ12", "erp_cust_az12", (
    ("cid", "string"), ("bdate", "date"), ("gen", "string"),
))
LOCATIONS = Feed("ERP", "LOC_A101", "erp_loc_a101", (
    ("cid", "string"), ("cntry", "string"),
))
CATEGORIES = Feed("ERP", "PX_CAT_G1V2", "erp_px_cat_g1v2", (
    ("id", "string"), ("cat", "string"), ("subcat", "string"), ("maintainance", "string"),
))

# CRM first, then ERP, the order in which a full bronze run loads them.
FEEDS: tuple[Feed, ...] = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)
FEEDS_BY_TABLE = {f.table: f for f in FEEDS}
BRONZE_TABLES = tuple(f.table for f in FEEDS)
