"""Shop sales reports: sales lines, yearly and territory totals, per-order
counts, category pivots, line lists, top products, price and share reports,
running totals, paging, transactions and vendor totals.

"Sales lines" are the order lines with exact repeated rows collapsed, joined
to their order.  Rows of ``order_details`` with the same ``detail_id`` are
copies, so collapsing the id together with just the columns a report needs
gives the same lines as collapsing whole rows, and lets the parquet scan read
only those columns.  Product sales are heavily skewed; every total is a hash
aggregate with partial aggregation, so a best-selling product is combined on
each task before the shuffle.  Joins to the product master are left to
adaptive execution (broadcast when its measured size allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.functions import clean_name, full_name, money_text, yes_no
from wattwise.operators.pivot import pivot, pivot_values_from, string_list
from wattwise.operators.ranking import top_n_dense
from wattwise.operators.tables import sort_bounded
from wattwise.sources.tables import read_table

# Product categories reported by the static category pivot, in report order.
PIVOT_CATEGORIES = ("Heating", "Cooling", "Solar", "Lighting", "Smart Home", "Hot Water", "Gift Cards")

AGGREGATES = {
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
}


def distinct_lines(details: DataFrame, *cols: str) -> DataFrame:
    """Distinct order lines, keeping the id, the order and ``cols``."""
    keep = ["detail_id", "order_id"] + [c for c in cols if c not in ("detail_id", "order_id")]
    return details.select(*keep).distinct()


def sales_lines(details: DataFrame, orders: DataFrame, cols=("line_total", "product_id")) -> DataFrame:
    """Distinct order lines joined to their order (lines of unknown orders drop out)."""
    o = orders.select("order_id", "order_date", "territory")
    return distinct_lines(details, *cols).join(o, "order_id")


def sales_by_year_territory(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.year("order_date").alias("order_year"), "territory").agg(
        F.sum("line_total").cast("decimal(30,4)").alias("total_sales")
    )


def lines_with_group_total(lines: DataFrame) -> DataFrame:
    """Each line beside its (order year, territory) total.

    Written as aggregate-and-join rather than ``sum() over (partition by ...)``:
    a window would sort every line of a group in one task.  The totals, a row
    for each year and territory, are broadcast, so no line is shuffled to its
    group.
    """
    keyed = lines.withColumn("order_year", F.year("order_date"))
    totals = keyed.groupBy("order_year", "territory").agg(
        F.sum("line_total").cast("decimal(30,4)").alias("group_total")
    )
    return keyed.join(F.broadcast(totals), ["order_year", "territory"], "left").select(
        "detail_id", "order_year", "territory", "line_total", "group_total"
    )


def child_count(orders: DataFrame, details: DataFrame, via: str = "group") -> DataFrame:
    """Per order, the number of distinct lines with quantity above one (0 when none).

    ``via`` picks one of three equivalent plans: ``group`` aggregates the lines
    per order and left-joins the counts (the default); ``subquery`` states it as
    a correlated scalar subquery (DataFrame ``scalar()`` with an ``outer()``
    reference), which Catalyst decorrelates into the same aggregate and join;
    ``window`` counts with a window per order and takes distinct rows.
    """
    lines = distinct_lines(details, "order_qty")
    o = orders.select("order_id", "order_date")
    multi = F.col("order_qty") > 1
    if via == "group":
        per = lines.where(multi).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
        out = o.join(per, "order_id", "left").select(
            "order_id", "order_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("multi_qty_lines")
        )
    elif via == "subquery":
        # a correlated scalar subquery; Catalyst decorrelates it into an
        # aggregate per order and a left join, with the quantity filter pushed
        # below the de-duplication and into the scan
        outer = o.alias("o")
        inner = lines.alias("d")
        count = (
            inner.where((F.col("d.order_id") == F.col("o.order_id").outer()) & (F.col("d.order_qty") > 1))
            .select(F.count(F.lit(1))).scalar()
        )
        out = outer.select("order_id", "order_date", count.cast("bigint").alias("multi_qty_lines"))
    elif via == "window":
        w = Window.partitionBy("order_id")
        joined = o.join(lines.select("order_id", "order_qty"), "order_id", "left")
        out = joined.select(
            "order_id", "order_date", F.count(F.when(multi, F.lit(1))).over(w).cast("bigint").alias("multi_qty_lines")
        ).distinct()
    else:
        raise ValueError(f"unknown plan {via!r}; use group, subquery or window")
    return out


def _lines_with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select("product_id", "category")
    return lines.join(p, "product_id", "left").withColumn("order_year", F.year("order_date"))


def category_pivot(lines: DataFrame, products: DataFrame, categories=PIVOT_CATEGORIES, fill=None) -> DataFrame:
    """Sales per order year, one column per category (NULL, or ``fill``, where none)."""
    return pivot(_lines_with_category(lines, products), ["order_year"], "category", "line_total",
                 list(categories), fill=fill, out_type="decimal(30,4)")


def category_pivot_dynamic(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Category pivot whose columns are every category of the product master, sorted."""
    cats = pivot_values_from(products, "category")
    return category_pivot(lines, products, cats)


def line_total_lists(details: DataFrame) -> DataFrame:
    """Each order's line totals as text with two decimals, ascending, comma-separated."""
    lines = distinct_lines(details, "line_total")
    return string_list(
        lines, ["order_id"], money_text("line_total"),
        [F.col("line_total"), F.col("detail_id")], ",", "line_totals",
    )


def product_totals(lines: DataFrame, products: DataFrame, agg: str = "sum", value: str = "line_total") -> DataFrame:
    """Per product *name* (products sharing a name are one), an aggregate of ``value``.

    Lines are aggregated per product first, so the join sees a row for each
    product, however many lines the best-selling one has.
    """
    if agg not in AGGREGATES:
        raise ValueError(f"aggregate {agg!r} is not allowed; choose one of {sorted(AGGREGATES)}")
    p = products.select("product_id", F.col("name").alias("product_name"))
    part = F.sum if agg == "avg" else AGGREGATES[agg]
    per = lines.groupBy("product_id").agg(part(value).alias("part"), F.count(value).alias("n"))
    if agg == "avg":
        whole = F.sum("part") / F.nullif(F.sum("n"), F.lit(0))
    else:
        whole = (F.sum if agg == "count" else AGGREGATES[agg])("part")
    return per.join(p, "product_id").groupBy("product_name").agg(whole.alias("value"))


def top_products(details: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    totals = product_totals(distinct_lines(details, "product_id", "line_total"), products).withColumn("total_sales", F.col("value").cast("decimal(30,4)"))
    return top_n_dense(totals.select("product_name", "total_sales"), "total_sales", n, "sales_rank")


def top_products_for(details: DataFrame, purchases: DataFrame, products: DataFrame, order_type: int = 1,
                     n: int = 10) -> DataFrame:
    """Top products by sales when ``order_type`` is 1, otherwise by purchases."""
    source = distinct_lines(details, "product_id", "line_total") if order_type == 1 else purchases
    totals = product_totals(source, products).select("product_name", F.col("value").cast("decimal(30,4)").alias("total"))
    return top_n_dense(totals, "total", n, "sales_rank")


def top_products_by(details: DataFrame, products: DataFrame, agg: str, n: int = 10) -> DataFrame:
    """Top n product names by an aggregate the caller names (from a fixed allow-list)."""
    totals = product_totals(distinct_lines(details, "product_id", "line_total"), products, agg).select(
        "product_name", F.col("value").cast("decimal(38,6)").alias("value")
    )
    return top_n_dense(totals, "value", n, "value_rank")


def above_average(products: DataFrame, value: str = "list_price") -> DataFrame:
    """Products priced above the mean, with the mean and the difference, cheapest first.

    The mean is a scalar subquery: Spark runs it once and feeds the value to
    the filter, with no join.
    """
    mean = products.select(F.avg(value)).scalar()
    return (
        products.where(F.col(value) > mean)
        .select("product_id", "name", value, mean.alias("avg_price"))
        .withColumn("difference", (F.col(value) - F.col("avg_price")).cast("decimal(24,8)"))
        .orderBy(value)
    )


def share_of_category(details: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's share of its category's sales, as a percentage."""
    p = products.select("product_id", "category")
    sold = distinct_lines(details, "product_id", "line_total").groupBy("product_id").agg(F.sum("line_total").alias("sold"))
    per = sold.join(p, "product_id").groupBy("product_id", "category").agg(
        F.sum("sold").cast("decimal(30,4)").alias("product_total")
    )
    cat = per.groupBy("category").agg(F.sum("product_total").cast("decimal(30,4)").alias("category_total"))
    out = per.join(cat, "category", "left")
    return out.select(
        "product_id", "category", "product_total", "category_total",
        F.when(F.col("category_total") != 0,
               F.col("product_total").cast("double") * 100 / F.col("category_total").cast("double")).alias("share_pct"),
    )


def monthly_running_total(lines: DataFrame) -> DataFrame:
    """Sales per month of order date and their running total (one row per month)."""
    m = lines.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.sum("line_total").cast("decimal(30,4)").alias("sales")
    )
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.withColumn("running_total", F.sum("sales").over(w).cast("decimal(38,4)"))


def enrich_lines(details: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines (repeats kept) with their order, product, subcategory and category."""
    o = orders.select("order_id", "order_date", "territory")
    p = products.select("product_id", F.col("name").alias("product_name"), "subcategory", "category")
    return details.join(o, "order_id").join(p, "product_id").select(
        "detail_id", "order_id", "order_date", "territory", "product_name", "subcategory", "category",
        "order_qty", "line_total",
    )


def first_n(orders: DataFrame, n: int = 100, start: int | None = None, key: str = "order_id") -> DataFrame:
    """The first ``n`` rows by ``key`` after ``start``: a top-k with the filter pushed to the scan."""
    df = orders if start is None else orders.where(F.col(key) > start)
    return df.orderBy(key).limit(n)


def transactions(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Shop orders as transactions with the customer's name."""
    c = customers.select("customer_id", full_name("first_name", "last_name").alias("customer_name"))
    return orders.join(c, "customer_id", "left").select(
        F.col("order_id").alias("trans_id"), "customer_id", "customer_name",
        F.col("order_date").alias("trans_date"), F.col("total_due").alias("amount"), "discount",
    )


def clean_transactions(trans: DataFrame) -> DataFrame:
    """Strip characters other than letters, digits, space, comma, period and
    hyphen from names; flag discounted transactions."""
    return trans.withColumns({
        "customer_name": clean_name("customer_name"),
        "discount_flag": yes_no(F.col("discount") > 0),
    })


def customer_spend(trans: DataFrame) -> DataFrame:
    return trans.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.round(F.avg("amount"), 2).cast("decimal(23,2)").alias("avg_spend"),
        F.count_distinct("trans_id").alias("transaction_count"),
        F.sum("discount").cast("decimal(20,2)").alias("total_discount"),
    )


def vendor_sales(details: DataFrame, products: DataFrame, vendors: DataFrame) -> DataFrame:
    """Total quantity per vendor name, vendors coming from another source."""
    p = products.select("product_id", "vendor_id")
    sold = distinct_lines(details, "product_id", "order_qty").groupBy("product_id").agg(F.sum("order_qty").alias("sold"))
    return (
        sold.join(p, "product_id")
        .join(vendors.select("vendor_id", "vendor_name"), "vendor_id")
        .groupBy("vendor_name").agg(F.sum("sold").cast("bigint").alias("total_quantity"))
    )


# ---------------------------------------------------------------- jobs

_PIVOT_COLS = ("line_total", "product_id")


def _lines(spark: SparkSession, root: str, cols=("line_total",)) -> DataFrame:
    return sales_lines(read_table(spark, root, "order_details"), read_table(spark, root, "shop_orders"), cols)


def run_sales_by_year_territory(spark: SparkSession, root: str) -> DataFrame:
    """Sales per order year and territory, sorted."""
    return sort_bounded(sales_by_year_territory(_lines(spark, root)), "order_year", "territory")


def run_sales_lines_with_group_total(spark: SparkSession, root: str) -> DataFrame:
    """Each sales line beside its order-year and territory total."""
    return lines_with_group_total(_lines(spark, root))


def _child(spark: SparkSession, root: str, via: str) -> DataFrame:
    return child_count(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_details"), via)


def run_multi_quantity_lines_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Per order, its distinct lines with quantity above one (aggregate and left join)."""
    return _child(spark, root, "group")


def run_multi_quantity_lines_subquery(spark: SparkSession, root: str) -> DataFrame:
    """The per-order count written as a correlated scalar subquery."""
    return _child(spark, root, "subquery")


def run_multi_quantity_lines_window(spark: SparkSession, root: str) -> DataFrame:
    """The per-order count written as a window count and distinct rows."""
    return _child(spark, root, "window")


def run_category_sales_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Sales per order year with one column per listed category (NULL where none)."""
    return category_pivot(_lines(spark, root, _PIVOT_COLS), read_table(spark, root, "products"))


def run_category_sales_pivot_zero_fill(spark: SparkSession, root: str) -> DataFrame:
    """The category pivot with conditional sums (0 where none)."""
    return category_pivot(_lines(spark, root, _PIVOT_COLS), read_table(spark, root, "products"), fill=0)


def run_category_sales_pivot_dynamic(spark: SparkSession, root: str) -> DataFrame:
    """The category pivot with every category of the product master as a column."""
    return category_pivot_dynamic(_lines(spark, root, _PIVOT_COLS), read_table(spark, root, "products"))


def run_order_line_total_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each order's line totals as one ordered, comma-separated text."""
    return line_total_lists(read_table(spark, root, "order_details"))


def run_top_products_by_sales(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Product names whose total sales have dense rank at most n."""
    return top_products(read_table(spark, root, "order_details"), read_table(spark, root, "products"), n)


def run_top_products_by_source(spark: SparkSession, root: str, order_type: int = 1, n: int = 10) -> DataFrame:
    """Top product names by sales (order type 1) or by purchases (any other type)."""
    return top_products_for(read_table(spark, root, "order_details"), read_table(spark, root, "purchase_lines"),
                            read_table(spark, root, "products"), order_type, n)


def run_top_products_by_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Top product names by purchase line totals."""
    return run_top_products_by_source(spark, root, order_type=2)


def run_top_products_by_named_aggregate(spark: SparkSession, root: str, agg: str = "max", n: int = 15) -> DataFrame:
    """Top products by a named aggregate; the defaults are the maximum line total and the top 15."""
    return top_products_by(read_table(spark, root, "order_details"), read_table(spark, root, "products"), agg, n)


def run_products_above_average_price(spark: SparkSession, root: str) -> DataFrame:
    """Products priced above the mean list price, cheapest first."""
    return above_average(read_table(spark, root, "products"))


def run_product_share_of_category(spark: SparkSession, root: str) -> DataFrame:
    """Each product's percentage of its category's sales."""
    return share_of_category(read_table(spark, root, "order_details"), read_table(spark, root, "products"))


def run_monthly_sales_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Shop sales per month and their running total."""
    return monthly_running_total(_lines(spark, root))


def run_order_lines_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with their order, product, subcategory and category."""
    return enrich_lines(read_table(spark, root, "order_details"), read_table(spark, root, "shop_orders"),
                        read_table(spark, root, "products"))


def run_orders_page_after_key(spark: SparkSession, root: str, start: int | None = None, n: int = 100) -> DataFrame:
    """The first n shop orders by id after a starting id."""
    return first_n(read_table(spark, root, "shop_orders"), n, start).select(
        "order_id", "customer_id", "order_date", "total_due"
    )


def run_transactions_clean(spark: SparkSession, root: str) -> DataFrame:
    """Shop orders as transactions with cleaned customer names and a discount flag."""
    return clean_transactions(transactions(read_table(spark, root, "shop_orders"),
                                           read_table(spark, root, "energy_customers")))


def run_customer_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per shop customer: mean spend, transactions and total discount."""
    orders = read_table(spark, root, "shop_orders")  # names are not needed, so customers are not joined
    return customer_spend(orders.select("customer_id", F.col("order_id").alias("trans_id"), F.col("total_due").alias("amount"), "discount"))
