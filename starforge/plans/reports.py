"""Analytical reports over the gold star schema.

Reports take the dimension attributes they need in the joins that resolve
the fact's surrogate keys (:func:`starforge.plans.gold.sales_with_dimensions`),
which is equivalent to joining the fact back to the dimensions on their
unique surrogate keys but saves two joins over the largest table.
Aggregations use map-side partial aggregation, so hot products or customers
are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.cleanse import match_key
from starforge.operators.joins import left_lookup
from starforge.plans.gold import Dimension, sales_with_dimensions
from starforge.plans.silver import silver_sales
from starforge.session import materialize


def sales_by_country_category(sales: DataFrame, products: Dimension, customers: Dimension) -> DataFrame:
    """Total sales and line count per customer country and product category."""
    lines = sales_with_dimensions(sales, products, customers, ["category"], ["country"])
    return lines.groupBy("country", "category").agg(
        F.sum("sls_sales").cast("long").alias("total_sales"),
        F.count(F.lit(1)).alias("line_count"),
    )


def monthly_sales_by_product_line(sales: DataFrame, products: Dimension, customers: Dimension) -> DataFrame:
    """Sales, units, lines and distinct orders per order month and product line."""
    lines = sales_with_dimensions(sales, products, customers, ["product_line"], [])
    return lines.groupBy(F.trunc("sls_order_dt", "month").alias("order_month"), "product_line").agg(
        F.sum("sls_sales").cast("long").alias("total_sales"),
        F.sum("sls_quantity").cast("long").alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("sls_ord_num").alias("order_count"),
    )


def customer_sales_summary(sales: DataFrame, products: Dimension, customers: Dimension) -> DataFrame:
    """Per-customer orders, lines, total sales and first and last order dates."""
    lines = sales_with_dimensions(sales, products, customers, [], ["customer_key", "customer_number", "country"])
    return (
        lines.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", "customer_number", "country")
        .agg(
            F.countDistinct("sls_ord_num").alias("order_count"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum("sls_sales").cast("long").alias("total_sales"),
            F.min("sls_order_dt").alias("first_order_date"),
            F.max("sls_order_dt").alias("last_order_date"),
        )
    )


def top_products_by_sales(sales: DataFrame, products: Dimension, customers: Dimension, top: int = 10) -> DataFrame:
    """Products ranked by total sales (ties share a rank, next rank skips); ranks up to ``top``.

    Totals are aggregated per product with partial aggregation.  The
    ``top``-th largest total is found with a distributed top-k (each task
    keeps its own ``top`` rows); a product at or above it has one of the leading
    totals, whose place is its rank, so no task gathers tied products.
    """
    lines = sales_with_dimensions(sales, products, customers, ["product_key", "product_number"], [])
    totals = materialize(
        lines.where(F.col("product_key").isNotNull())
        .groupBy("product_key", "product_number")
        .agg(F.sum("sls_sales").cast("long").alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    leaders = totals.select("total_sales").orderBy(F.col("total_sales").desc()).limit(top).collect()
    if not leaders:
        return totals.select("product_key", "product_number", "total_sales", F.lit(1).alias("sales_rank")).where(F.lit(False))
    leading = [r["total_sales"] for r in leaders]
    ranks = F.create_map(*(x for n in sorted(set(leading)) for x in (F.lit(n).cast("long"), F.lit(leading.index(n) + 1))))
    ranked = totals.where(F.col("total_sales") >= leading[-1]).withColumn("sales_rank", ranks[F.col("total_sales")])
    return ranked.select("product_key", "product_number", "total_sales", "sales_rank")


def customers_by_country_gender(customers: Dimension) -> DataFrame:
    """Dimension rows and distinct customers per (country, gender)."""
    return customers.df.groupBy("country", "gender").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.countDistinct("customer_id").alias("distinct_customers"),
    )


def approx_monthly_active_customers(sales: DataFrame, products: Dimension, customers: Dimension, rsd: float = 0.015) -> DataFrame:
    """Approximate distinct buying customers per order month (HyperLogLog++), exact line counts."""
    lines = sales_with_dimensions(sales, products, customers, [], ["customer_key"])
    return (
        lines.where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.trunc("sls_order_dt", "month").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.approx_count_distinct("customer_key", rsd).alias("approx_customers"),
        )
    )


def erp_match_coverage(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """How many cleaned customers find ERP demographics, locations, and both.

    Each lookup is reduced to its distinct compared keys and semi-matched,
    so repeated ERP ids never multiply customers.
    """
    d_keys = demographics.select(match_key("cid").alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_d", F.lit(True))
    l_keys = locations.select(match_key("cid").alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_l", F.lit(True))
    c = customers.select(match_key("cst_key").alias("_k"))
    flagged = c.join(d_keys, "_k", "left").join(l_keys, "_k", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_d").isNotNull()).alias("with_demographics"),
        F.count_if(F.col("_l").isNotNull()).alias("with_location"),
        F.count_if(F.col("_d").isNotNull() & F.col("_l").isNotNull()).alias("with_both"),
    )


def product_version_summary(products: DataFrame) -> DataFrame:
    """Versions, first start, open versions and current start per product number."""
    is_open = F.col("prd_end_dt").isNull()
    return products.groupBy("prd_key").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.min("prd_start_dt").alias("first_start"),
        F.count_if(is_open).alias("open_versions"),
        F.max(F.when(is_open, F.col("prd_start_dt"))).alias("current_start"),
    )


def approx_column_profile(tables: dict[str, DataFrame], rsd: float = 0.015) -> DataFrame:
    """Row count, NULL count and approximate distinct count of every column of every table.

    Every table is turned into long form (one row per cell holding the
    table, the column, a NULL flag and a 64-bit hash of the value) and all
    tables are aggregated together by (table, column): exact counts plus a
    HyperLogLog++ sketch per group.  Sketches merge map-side, so memory per
    task is fixed whatever the data size.  ``rsd`` 0.015 gives a standard
    error near 1.2%, well inside a 5% tolerance.
    """
    long_form = None
    for name, df in tables.items():
        cells = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).isNull().alias("is_null"),
                    F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"),
                )
                for c in df.columns
            ]
        )
        part = df.select(F.lit(name).alias("table_name"), F.inline(cells))
        long_form = part if long_form is None else long_form.unionByName(part)
    return long_form.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("is_null")).alias("null_count"),
        F.approx_count_distinct("h", rsd).alias("approx_distinct"),
    )


def yearly_category_sales(sales: DataFrame, products: Dimension, customers: Dimension) -> DataFrame:
    """Sales and lines per order year and product category, beside the previous calendar year.

    Lines without an order date are left out.  ``previous_year_sales`` is
    the same category's total in the year before (NULL if it had no lines
    then).  The year-over-year pairing joins the small aggregate to itself,
    never the fact; the aggregate is staged, so the order lines are read once.
    """
    lines = sales_with_dimensions(sales, products, customers, ["category"], [])
    totals = materialize(
        lines.where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.year("sls_order_dt").alias("order_year"), "category")
        .agg(F.sum("sls_sales").cast("long").alias("total_sales"), F.count(F.lit(1)).alias("line_count")),
        "yearly_totals",
    )
    previous = totals.select(
        (F.col("order_year") + 1).alias("_y"), F.col("category").alias("_c"), F.col("total_sales").alias("previous_year_sales")
    )
    cond = (totals["order_year"] == previous["_y"]) & totals["category"].eqNullSafe(previous["_c"])
    return totals.join(previous, cond, "left").select(
        "order_year", "category", "total_sales", "line_count", "previous_year_sales"
    )


def late_shipments_by_month(sales: DataFrame, products: Dimension, customers: Dimension) -> DataFrame:
    """Per order month: fact lines shipped, lines shipped after their due date, and the late share."""
    lines = sales_with_dimensions(sales, products, customers, [], [])
    shipped = F.col("sls_ship_dt").isNotNull()
    late = shipped & F.col("sls_due_dt").isNotNull() & (F.col("sls_ship_dt") > F.col("sls_due_dt"))
    return (
        lines.where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.trunc("sls_order_dt", "month").alias("order_month"))
        .agg(F.count_if(shipped).alias("shipped_lines"), F.count_if(late).alias("late_lines"))
        .withColumn("late_share", F.when(F.col("shipped_lines") > 0, F.col("late_lines") / F.col("shipped_lines")))
    )


def product_category_changes(products: DataFrame) -> DataFrame:
    """Product numbers whose versions carry more than one category id, one row per (number, category).

    Such products changed category prefix between versions, so they have two
    raw keys and can have two open versions.  Each row gives the product
    number, the category id, how many versions carry it and its first start.
    """
    per_category = products.where(F.col("prd_key").isNotNull()).groupBy("prd_key", "cat_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("prd_start_dt").alias("first_start")
    )
    changed = per_category.groupBy("prd_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return per_category.join(changed.select("prd_key"), "prd_key", "left_semi")


# Age bands of the customer report: (label, lowest age, highest age), ages in whole years.
AGE_BANDS = [("under 25", 0, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54), ("55-64", 55, 64), ("65+", 65, None)]


def _age_band(birthdate, as_of):
    as_of_lit = F.lit(as_of)
    before_birthday = (F.month(as_of_lit) < F.month(birthdate)) | (
        (F.month(as_of_lit) == F.month(birthdate)) & (F.dayofmonth(as_of_lit) < F.dayofmonth(birthdate))
    )
    age = F.year(as_of_lit) - F.year(birthdate) - F.when(before_birthday, 1).otherwise(0)
    out = F.when(birthdate.isNull(), F.lit("unknown"))
    for label, lo, hi in AGE_BANDS:
        cond = (age >= lo) if hi is None else ((age >= lo) & (age <= hi))
        out = out.when(cond, F.lit(label))
    return out.otherwise(F.lit("unknown"))


def customer_age_bands(sales: DataFrame, products: Dimension, customers: Dimension, as_of) -> DataFrame:
    """Customers, fact lines and sales per age band at ``as_of`` (unknown birth dates in their own band).

    Customers are counted from the dimension (distinct ids); lines and sales
    from the fact lines that reach a customer.  Both sides are reduced to one
    row per band before they meet.
    """
    dim = customers.df.withColumn("age_band", _age_band(F.col("birthdate"), as_of))
    people = dim.groupBy("age_band").agg(F.countDistinct("customer_id").alias("customers"))
    lines = sales_with_dimensions(sales, products, customers, [], ["customer_key", "birthdate"])
    bought = (
        lines.where(F.col("customer_key").isNotNull())
        .groupBy(_age_band(F.col("birthdate"), as_of).alias("age_band"))
        .agg(F.count(F.lit(1)).alias("fact_lines"), F.sum("sls_sales").cast("long").alias("total_sales"))
    )
    return people.join(bought, "age_band", "left").select(
        "age_band", "customers", F.coalesce("fact_lines", F.lit(0)).cast("long").alias("fact_lines"), "total_sales"
    )


def product_margin(lines: DataFrame) -> DataFrame:
    """Lines, sales, cost and margin per product number; ``lines`` carry ``product`` and the ``versions`` of their date.

    Of several versions the latest start counts, then the largest id, then the largest cost.  Lines
    without a version, an amount or a quantity are counted but not costed.
    """
    ranked = F.array_max(F.transform("versions", lambda v: F.struct(v["prd_start_dt"], v["prd_id"], v["prd_cost"])))
    costed = lines.select("product", "sls_sales", "sls_quantity", ranked.alias("v")).withColumn(
        "costed", F.col("v").isNotNull() & F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull())
    amount = lambda c: F.sum(F.when(F.col("costed"), c)).cast("long")
    totals = costed.groupBy(F.col("product").alias("product_number")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if("costed").alias("costed_lines"),
        amount(F.col("sls_sales").cast("long")).alias("total_sales"),
        amount(F.col("sls_quantity").cast("long") * F.col("v.prd_cost")).alias("total_cost"),
    )
    margin = F.col("total_sales") - F.col("total_cost")
    return totals.withColumn("margin", margin).withColumn("margin_share", F.when(F.col("total_sales") != 0, F.col("margin") / F.col("total_sales")))


def sales_by_arrival_month(sales: DataFrame) -> DataFrame:
    """Lines and sales per order month and month of arrival, and all that had arrived by then.

    ``sales`` are cleaned order lines with ``received_at``.  The running totals are taken over the
    monthly totals, never over lines.
    """
    monthly = sales.groupBy(F.trunc("sls_order_dt", "month").alias("order_month"), F.trunc("received_at", "month").alias("received_month")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sls_sales").cast("long").alias("total_sales"))
    so_far = Window.partitionBy("order_month").orderBy("received_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("known_lines", F.sum("line_count").over(so_far)).withColumn("known_sales", F.sum("total_sales").over(so_far))


def customer_retention_by_cohort(sales: DataFrame, customers: Dimension) -> DataFrame:
    """Customers by the month of their first order, and how many of them bought in each later month.

    A customer is a customer id, however many dimension rows it has.  Months without purchases give
    no row.
    """
    dated = sales.where(F.col("sls_order_dt").isNotNull()).select("sls_cust_id", F.trunc("sls_order_dt", "month").alias("month")).distinct()
    known = customers.df.select("customer_id").distinct()
    months = dated.join(known, dated["sls_cust_id"] == known["customer_id"], "left_semi")
    # a customer now has a row a month at most
    cohort = F.min("month").over(Window.partitionBy("sls_cust_id"))
    active = months.withColumn("cohort_month", cohort).groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def products_bought_together(sales: DataFrame, products: Dimension) -> DataFrame:
    """Pairs of products that share an order: in how many, in how many each of them is, and the lift.

    A lift above 1 means more often than chance.  Order and product numbers are compared ignoring case
    and trailing spaces, and a product counts once in an order.  Every pair counts, rare ones too.  The
    pairs come from a join of the orders with themselves, which Spark splits where an order is large.
    """
    found = left_lookup(sales.where(F.col("sls_ord_num").isNotNull()), products.df, match_key("sls_prd_key"), match_key(F.col("product_number")), ["product_key", "product_number"])
    baskets = materialize(
        found.where(F.col("product_key").isNotNull()).select(match_key("sls_ord_num").alias("order"), match_key("product_number").alias("product")).distinct(),
        "baskets",
    )
    orders = baskets.select("order").distinct().count()
    per_product = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    one = baskets.select("order", F.col("product").alias("product_a"))
    other = baskets.select("order", F.col("product").alias("product_b"))
    pairs = one.join(other, "order").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count"))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("order_count") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "order_count", "orders_a", "orders_b", lift.alias("lift"))


def sales_reconciliation_by_month(crm_sales_details: DataFrame, products: Dimension, customers: Dimension) -> DataFrame:
    """Per order month: lines and amounts as delivered, as cleaned and as the fact reports them.

    Lines without an order date are a group of their own.  The fact has more lines than the source
    where a line matches several dimension rows.
    """
    month = F.trunc("sls_order_dt", "month").alias("order_month")
    sales = silver_sales(crm_sales_details, keep=[F.col("sls_sales").alias("delivered")])
    source = sales.groupBy(month).agg(
        F.count(F.lit(1)).alias("source_lines"),
        F.sum("delivered").cast("long").alias("source_amount"),
        F.sum("sls_sales").cast("long").alias("silver_amount"),
        F.count_if(~F.col("delivered").eqNullSafe(F.col("sls_sales"))).alias("repaired_lines"),
    )
    lines = sales_with_dimensions(sales, products, customers, ["product_key"], ["customer_key"])
    fact = lines.groupBy(month.alias("fact_month")).agg(
        F.count(F.lit(1)).alias("fact_lines"),
        F.sum("sls_sales").cast("long").alias("fact_amount"),
        F.count_if(F.col("product_key").isNull()).alias("lines_without_product"),
        F.count_if(F.col("customer_key").isNull()).alias("lines_without_customer"),
    )
    return source.join(fact, F.col("order_month").eqNullSafe(F.col("fact_month"))).drop("fact_month")
