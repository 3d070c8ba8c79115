"""Declared schemas of the warehouse layers and the raw extract folders.

Schemas are fixed and declared, never inferred.  Bronze tables are typed but
uncleaned copies of the extracts; silver tables add a load stamp and turn the
raw product timestamps and integer sales dates into dates; gold tables use
business names and 64-bit surrogate keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Bronze column lists in file order: (name, Spark SQL type).
BRONZE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "crm_cust_info": [
        ("cst_idd", "bigint"),
        ("cst_key", "string"),
        ("cst_firstname", "string"),
        ("cst_lastname", "string"),
        ("cst_marital_status", "string"),
        ("cst_gndr", "string"),
        ("cst_create_date", "date"),
    ],
    "crm_prd_info": [
        ("prd_id", "bigint"),
        ("prd_key", "string"),
        ("prd_nm", "string"),
        ("prd_cost", "int"),
        ("prd_line", "string"),
        ("prd_start_dt", "timestamp_ntz"),
        ("prd_end_dt", "timestamp_ntz"),
    ],
    "crm_sales_details": [
        ("sls_ord_num", "string"),
        ("sls_prd_key", "string"),
        ("sls_cust_id", "bigint"),
        ("sls_order_dt", "int"),
        ("sls_ship_dt", "int"),
        ("sls_due_dt", "int"),
        ("sls_sales", "int"),
        ("sls_quantity", "int"),
        ("sls_price", "int"),
    ],
    "erp_cust_az12": [
        ("cid", "string"),
        ("bdate", "date"),
        ("gen", "string"),
    ],
    "erp_loc_a101": [
        ("cid", "string"),
        ("cntry", "string"),
    ],
    "erp_px_cat_g1v2": [
        ("id", "string"),
        ("cat", "string"),
        ("subcat", "string"),
        ("maintenance", "string"),
    ],
}

BRONZE_TABLES: list[str] = list(BRONZE_COLUMNS)

SILVER_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "crm_cust_info": BRONZE_COLUMNS["crm_cust_info"],
    "crm_prd_info": [
        ("prd_id", "bigint"),
        ("cat_id", "string"),
        ("prd_key", "string"),
        ("prd_nm", "string"),
        ("prd_cost", "int"),
        ("prd_line", "string"),
        ("prd_start_dt", "date"),
        ("prd_end_dt", "date"),
    ],
    "crm_sales_details": [
        ("sls_ord_num", "string"),
        ("sls_prd_key", "string"),
        ("sls_cust_id", "bigint"),
        ("sls_order_dt", "date"),
        ("sls_ship_dt", "date"),
        ("sls_due_dt", "date"),
        ("sls_sales", "int"),
        ("sls_quantity", "int"),
        ("sls_price", "int"),
    ],
    "erp_cust_az12": BRONZE_COLUMNS["erp_cust_az12"],
    "erp_loc_a101": BRONZE_COLUMNS["erp_loc_a101"],
    "erp_px_cat_g1v2": BRONZE_COLUMNS["erp_px_cat_g1v2"],
}

# Column appended to every silver row: when the load wrote it.
LOAD_STAMP_COLUMN = "dwh_create_date"

GOLD_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "dim_customers": [
        ("customer_key", "bigint"),
        ("customer_id", "bigint"),
        ("customer_number", "string"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("country", "string"),
        ("marital_status", "string"),
        ("gender", "string"),
        ("birthdate", "date"),
        ("create_date", "date"),
    ],
    "dim_products": [
        ("product_key", "bigint"),
        ("product_id", "bigint"),
        ("product_number", "string"),
        ("product_name", "string"),
        ("category_id", "string"),
        ("category", "string"),
        ("subcategory", "string"),
        ("maintenance_required", "string"),
        ("cost", "int"),
        ("product_line", "string"),
        ("start_date", "date"),
    ],
    "fact_sales": [
        ("order_number", "string"),
        ("product_key", "bigint"),
        ("customer_key", "bigint"),
        ("order_date", "date"),
        ("shipping_date", "date"),
        ("due_date", "date"),
        ("sales_amount", "int"),
        ("quantity", "int"),
        ("price", "int"),
    ],
}


#: What each gold column holds; published with the views.
GOLD_DESCRIPTIONS: dict[str, dict[str, str]] = {
    "dim_customers": {
        "customer_key": "Number that identifies the row; the fact refers to it",
        "customer_id": "Id of the customer in the CRM",
        "customer_number": "Customer number that CRM and ERP share, letters and digits",
        "first_name": "Given name",
        "last_name": "Family name",
        "country": "Country of residence by the ERP, such as Germany; n/a if it is blank there",
        "marital_status": "Single or Married; n/a if unknown",
        "gender": "Female or Male, from the CRM and else from the ERP; n/a if unknown",
        "birthdate": "Date of birth; empty if unknown or in the future",
        "create_date": "Day on which the CRM created the customer's newest record",
    },
    "dim_products": {
        "product_key": "Number that identifies the row; the fact refers to it",
        "product_id": "Id of the current product version in the CRM",
        "product_number": "Product number that order lines use",
        "product_name": "Name with type, colour or size",
        "category_id": "Id of the product's category in the ERP",
        "category": "Broad group of products, such as Bikes",
        "subcategory": "Narrower group within the category",
        "maintenance_required": "Whether the product needs maintenance (Yes or No)",
        "cost": "Cost of one unit in whole currency units; 0 if unknown",
        "product_line": "Product line, such as Road or Mountain; n/a if unknown",
        "start_date": "First day of the current version",
    },
    "fact_sales": {
        "order_number": "Number of the order; its lines share it",
        "product_key": "The product, by its row in dim_products; empty if unknown",
        "customer_key": "The customer, by their row in dim_customers; empty if unknown",
        "order_date": "Day of the order",
        "shipping_date": "Day on which the order was shipped",
        "due_date": "Day by which payment is due",
        "sales_amount": "Amount of the line in whole currency units",
        "quantity": "Units ordered",
        "price": "Price of one unit in whole currency units",
    },
}


def ddl(columns: list[tuple[str, str]]) -> str:
    """Spark DDL string for a column list, e.g. ``"a bigint, b string"``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns)


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """StructType for a column list."""
    return T._parse_datatype_string(ddl(columns))


def column_names(columns: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in columns]


@dataclass(frozen=True)
class ExtractFolder:
    """Where the files of one bronze table arrive, and how they are laid out."""

    table: str
    source: str
    folder: str

    @property
    def prefix(self) -> str:
        return f"{self.source}/{self.folder}/"

    @property
    def columns(self) -> list[tuple[str, str]]:
        return BRONZE_COLUMNS[self.table]

    @property
    def field_count(self) -> int:
        return len(self.columns)


# Extract folders in load order: CRM customers, products, order lines, then
# ERP demographics, locations and categories.
EXTRACT_FOLDERS: list[ExtractFolder] = [
    ExtractFolder("crm_cust_info", "source_crm", "cust_info"),
    ExtractFolder("crm_prd_info", "source_crm", "prd_info"),
    ExtractFolder("crm_sales_details", "source_crm", "sales_details"),
    ExtractFolder("erp_cust_az12", "source_erp", "cust_az12"),
    ExtractFolder("erp_loc_a101", "source_erp", "loc_a101"),
    ExtractFolder("erp_px_cat_g1v2", "source_erp", "px_cat_g1v2"),
]

EXTRACT_BY_TABLE: dict[str, ExtractFolder] = {e.table: e for e in EXTRACT_FOLDERS}
