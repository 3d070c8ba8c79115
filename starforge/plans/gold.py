"""Gold layer: the sales star schema (two dimensions and one fact).

Dimensions are numbered with distributed gapless surrogate keys and are
materialised by that step, so the fact and every report reuse them without
recomputing the joins beneath.  Text keys are compared ignoring letter case
and trailing spaces, as the source system compares them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.cleanse import conform_columns, current_rows, match_key, prefer_source
from starforge.operators.joins import find_orphans, left_lookup
from starforge.operators.keys import NumberedRows, number_rows
from starforge.schemas import GOLD_COLUMNS, column_names

DIM_CUSTOMER_COLUMNS = column_names(GOLD_COLUMNS["dim_customers"])
DIM_PRODUCT_COLUMNS = column_names(GOLD_COLUMNS["dim_products"])


@dataclass(frozen=True)
class Dimension:
    """A materialised dimension and its exact row count (used to size joins)."""

    df: DataFrame
    rows: int


def _dimension(n: NumberedRows) -> Dimension:
    return Dimension(n.df, n.rows)


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> Dimension:
    """Customer dimension from silver customers, demographics and locations.

    Each customer is left-joined to every demographics and location row whose
    id matches its customer number; repeated lookup ids multiply the
    customer.  Gender falls back from CRM to ERP; country is NULL without a
    location row.  ``customer_key`` numbers the rows by customer id, then the
    other columns.
    """
    c = customers
    with_d = left_lookup(
        c,
        demographics,
        match_key(c["cst_key"]),
        match_key(demographics["cid"]),
        [F.col("bdate").alias("_bdate"), F.col("gen").alias("_erp_gen")],
    )
    with_l = left_lookup(
        with_d,
        locations,
        match_key(F.col("cst_key")),
        match_key(locations["cid"]),
        [F.col("cntry").alias("_cntry")],
    )
    rows = with_l.select(
        F.col("cst_idd").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source(F.col("cst_gndr"), F.col("_erp_gen")).alias("gender"),
        F.col("_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    return _dimension(number_rows(rows, DIM_CUSTOMER_COLUMNS[1:], "customer_key"))


def dim_products(products: DataFrame, categories: DataFrame) -> Dimension:
    """Product dimension: current product versions with their category attributes.

    ``product_key`` numbers the rows by start date, product number, then the
    other columns.
    """
    current = current_rows(products, "prd_end_dt")
    joined = left_lookup(
        current,
        categories,
        match_key(current["cat_id"]),
        match_key(categories["id"]),
        [F.col("cat").alias("_cat"), F.col("subcat").alias("_subcat"), F.col("maintenance").alias("_maint")],
    )
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("_cat").alias("category"),
        F.col("_subcat").alias("subcategory"),
        F.col("_maint").alias("maintenance_required"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = ["start_date", "product_number", "product_id", "product_name", "category_id", "category",
             "subcategory", "maintenance_required", "cost", "product_line"]
    n = number_rows(rows, order, "product_key")
    return Dimension(n.df.select(*DIM_PRODUCT_COLUMNS), n.rows)


def sales_with_dimensions(
    sales: DataFrame,
    products: Dimension,
    customers: Dimension,
    product_cols: list[str] = ("product_key",),
    customer_cols: list[str] = ("customer_key",),
) -> DataFrame:
    """Silver order lines left-joined to both dimensions on their business keys.

    Adds the requested dimension columns; a miss leaves them NULL and keeps
    the line, and repeated business keys multiply it.  Reports that need
    dimension attributes take them here, in the same joins that resolve the
    surrogate keys, instead of joining the fact back to the dimensions.
    Dimensions whose exact row count is small are broadcast, so a product on
    a large share of the lines causes no skewed shuffle.
    """
    with_p = left_lookup(
        sales,
        products.df,
        match_key(sales["sls_prd_key"]),
        match_key(products.df["product_number"]),
        list(product_cols),
    )
    return left_lookup(
        with_p,
        customers.df,
        F.col("sls_cust_id"),
        customers.df["customer_id"],
        list(customer_cols),
    )


#: Columns of cleaned order lines with dimension keys, and what the fact calls them.
FACT_NAMES = {
    "sls_ord_num": "order_number",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}


def fact_sales(sales: DataFrame, products: Dimension, customers: Dimension) -> DataFrame:
    """Sales fact: order lines with product and customer surrogate keys, dates and measures.

    The current product is used whatever the order date.
    """
    return conform_columns(sales_with_dimensions(sales, products, customers), FACT_NAMES)


def facts_without_product(sales: DataFrame, products: Dimension, customers: Dimension) -> DataFrame:
    """Fact rows whose order line finds no product.

    A line has a surrogate key exactly if its business key is in the dimension, so the lines are
    checked before they are joined, and only those found become fact rows.
    """
    lines = find_orphans(sales, products.df, match_key("sls_prd_key"), match_key("product_number"))
    return fact_sales(lines, products, customers)


def facts_without_customer(sales: DataFrame, products: Dimension, customers: Dimension) -> DataFrame:
    """Fact rows whose order line finds no customer (see :func:`facts_without_product`)."""
    return fact_sales(find_orphans(sales, customers.df, "sls_cust_id", "customer_id"), products, customers)
