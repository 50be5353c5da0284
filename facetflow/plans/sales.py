"""Sales analyses over the order star schema (orders, lineitem, customer, part, nation, region).

Fact tables are aggregated to the join key before any join, so only one row per key
crosses a shuffle; Spark chooses the joins to dimension tables by their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetflow.operators.rank import ranked_top_k
from facetflow.session import workspace
from facetflow.sinks.tables import read_current, replace
from facetflow.sources.tables import read_table


#: Order lines that one task of the cube sorts, about.
LINES_PER_TASK = 250_000


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and order value per customer region; broken links go to the null region."""
    orders = read_table(spark, tables_dir, "orders")
    per_customer = orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("revenue")
    )
    customer = read_table(spark, tables_dir, "customer").select("c_custkey", "c_nationkey")
    nation = read_table(spark, tables_dir, "nation").select("n_nationkey", "n_regionkey")
    region = read_table(spark, tables_dir, "region").select("r_regionkey", "r_name")
    linked = (
        per_customer.join(customer, per_customer["o_custkey"] == customer["c_custkey"], "left")
        .join(nation, F.col("c_nationkey") == nation["n_nationkey"], "left")
        .join(region, F.col("n_regionkey") == region["r_regionkey"], "left")
    )
    return linked.groupBy(F.col("r_name").alias("region")).agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").alias("revenue")
    )


def top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` parts with the most units sold, ties by part key, with their names."""
    lines = read_table(spark, tables_dir, "lineitem").where(F.col("l_partkey").isNotNull())
    units = lines.groupBy(F.col("l_partkey").alias("partkey")).agg(F.sum("l_quantity").alias("units"))
    best = ranked_top_k(units.where(F.col("units").isNotNull()), [F.desc("units"), F.asc("partkey")], k)
    # Only the k winning keys meet the part table: broadcast them, stream the parts.
    keys = F.broadcast(best.select("partkey"))
    part = read_table(spark, tables_dir, "part")
    names = part.join(keys, part["p_partkey"] == keys["partkey"], "inner").select(
        F.col("p_partkey").alias("partkey"), F.col("p_name").alias("name")
    )
    return best.join(names, "partkey", "left").select("rank", "partkey", "name", "units")


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue l_extendedprice * (1 - l_discount) and line count per part type."""
    lines = read_table(spark, tables_dir, "lineitem")
    revenue = F.col("l_extendedprice") * (F.lit(1.0) - F.col("l_discount"))
    per_part = lines.groupBy("l_partkey").agg(F.count(F.lit(1)).alias("lines"), F.sum(revenue).alias("revenue"))
    part = read_table(spark, tables_dir, "part").select("p_partkey", "p_type")
    joined = per_part.join(part, per_part["l_partkey"] == part["p_partkey"], "left")
    return joined.groupBy(F.col("p_type").alias("category")).agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").alias("revenue")
    )


def trend(df: DataFrame, ts: str, measure: str, grain: str = "month") -> DataFrame:
    """Per period present: rows, sum of ``measure``, the previous period's sum and the change."""
    period = F.trunc(F.to_date(F.col(ts)), grain).alias("period")
    per = df.where(F.col(ts).isNotNull()).groupBy(period).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(measure).alias("revenue")
    )
    # One row per period: the window sees a few hundred rows at most.
    prev = F.lag("revenue").over(Window.orderBy("period"))
    out = per.withColumn("prev_revenue", prev)
    change = F.col("revenue") - F.col("prev_revenue")
    pct = F.when(F.col("prev_revenue") != 0, change / F.col("prev_revenue"))
    return out.select("period", "orders", "revenue", "prev_revenue", change.alias("change"), pct.alias("pct_change"))


def sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly order revenue and its change from the previous month present."""
    out = trend(read_table(spark, tables_dir, "orders"), "o_orderdate", "o_totalprice", "month")
    return out.withColumnRenamed("period", "month")


def order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested document per order: customer, region and the order's lines with part names."""
    part = read_table(spark, tables_dir, "part").select("p_partkey", F.col("p_name").alias("name"))
    lines = read_table(spark, tables_dir, "lineitem").select(
        "l_orderkey", F.col("l_partkey").alias("partkey"), F.col("l_quantity").alias("quantity"), F.col("l_extendedprice").alias("price")
    )
    item = F.struct(F.col("partkey").cast("bigint").alias("partkey"), F.col("quantity").cast("double").alias("quantity"), F.col("price").cast("double").alias("price"), "name")
    named = lines.where(F.col("l_orderkey").isNotNull()).join(part, F.col("partkey") == F.col("p_partkey"), "left")
    items = named.groupBy("l_orderkey").agg(F.sort_array(F.collect_list(item)).alias("items"))
    nation, region = read_table(spark, tables_dir, "nation"), read_table(spark, tables_dir, "region")
    places = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left").select("n_nationkey", F.col("r_name").alias("region"))
    customer = read_table(spark, tables_dir, "customer").join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left")
    orders = read_table(spark, tables_dir, "orders").join(items, F.col("o_orderkey") == F.col("l_orderkey"), "left")
    return orders.join(customer.select("c_custkey", "c_name", "region"), F.col("o_custkey") == F.col("c_custkey"), "left").select(
        F.col("o_orderkey").cast("bigint").alias("orderkey"), F.to_date("o_orderdate").alias("order_date"), F.col("o_totalprice").cast("double").alias("total"),
        F.col("c_name").alias("customer"), "region", F.coalesce("items", F.array().cast(items.schema["items"].dataType)).alias("items"),
    )


def order_search_documents(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the order documents for a search index that can't join, replacing the last run's."""
    table = target or f"{workspace(spark, 'order_search_documents')}/documents"
    replace(order_documents(spark, tables_dir), table)
    return read_current(spark, table)


def mark_first(df: DataFrame, value: str, keys: list[str], name: str, tie: str) -> DataFrame:
    """Add ``name``_0 to ``name``_7: 1 on one row of each ``value`` and choice of the three ``keys``, else 0.

    The number is the choice's grouping id in a cube over ``keys``, so the sum of its column
    counts distinct values there.  Nulls aren't counted.
    """
    for turn in range(3):  # three sort orders serve all eight choices
        order = keys[turn:] + keys[:turn]
        for n in range(4) if turn == 0 else (1, 2):
            place = F.row_number().over(Window.partitionBy(value, *order[:n]).orderBy(*order[n:], tie))
            level = sum(1 << (2 - i) for i, k in enumerate(keys) if k not in order[:n])
            df = df.withColumn(f"{name}_{level}", ((place == 1) & F.col(value).isNotNull()).cast("int"))
    return df


def sales_cube_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, orders, buyers, units and revenue by region, part type and month, with all subtotals.

    Lines are added up per order and part type, then per buyer, then per combination, and only
    those sums are spread over the eight levels.  Orders and buyers are marked once for each level
    that counts them.  Broken links and missing values are null, which is a value of its own.
    """
    part = read_table(spark, tables_dir, "part").select("p_partkey", F.col("p_type").alias("category"))
    lines = read_table(spark, tables_dir, "lineitem")
    tasks = lines.count() // LINES_PER_TASK + 1  # more lines make more tasks, not larger ones
    lines = lines.join(part, F.col("l_partkey") == F.col("p_partkey"), "left")
    revenue = F.col("l_extendedprice") * (F.lit(1.0) - F.col("l_discount"))
    per_order = lines.repartition(tasks, "l_orderkey").groupBy("l_orderkey", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("l_quantity").alias("units"), F.sum(revenue).alias("revenue")
    )
    nation, region = read_table(spark, tables_dir, "nation"), read_table(spark, tables_dir, "region")
    places = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left").select("n_nationkey", F.col("r_name").alias("region"))
    customer = read_table(spark, tables_dir, "customer").join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left").select("c_custkey", "region")
    month = F.trunc(F.to_date("o_orderdate"), "month").alias("month")
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", month)
    placed = orders.join(customer, F.col("o_custkey") == F.col("c_custkey"), "left")
    sold = per_order.join(placed, F.col("l_orderkey") == F.col("o_orderkey"), "left")
    keys, sums = ["region", "category", "month"], ["lines", "units", "revenue"]
    add = lambda names: [F.sum(c).alias(c) for c in names]
    sums += [f"orders_{level}" for level in range(8)]
    marked = mark_first(sold, "l_orderkey", keys, "orders", "lines")
    # Lines without a buyer are spread by their keys until they are added up.
    per_buyer = marked.repartition(tasks, "o_custkey", *keys).groupBy("o_custkey", *keys).agg(*add(sums)).repartition(tasks, "o_custkey")
    sums += [f"customers_{level}" for level in range(8)]
    finest = mark_first(per_buyer, "o_custkey", keys, "customers", "lines").groupBy(*keys).agg(*add(sums))
    chosen = F.concat_ws(",", *[F.when(F.grouping(k) == 0, F.lit(k)) for k in keys])
    cube = finest.cube(*keys).agg(chosen.alias("chosen"), F.grouping_id().alias("id"), *add(sums))
    count = lambda name: F.element_at(F.array(*[f"{name}_{level}" for level in range(8)]), (F.col("id") + 1).cast("int")).alias(name)
    return cube.select(
        F.when(F.col("chosen") == "", "total").otherwise(F.col("chosen")).alias("level"), *keys, "lines", count("orders"), count("customers"),
        F.col("units").cast("double").alias("units"), F.col("revenue").cast("double").alias("revenue"),
    )


def sales_cube(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the sales cube for dashboards, replacing the last run's."""
    table = target or f"{workspace(spark, 'sales_cube')}/cube"
    replace(sales_cube_levels(spark, tables_dir), table)
    return read_current(spark, table)


# --- reference SQL (DuckDB) --------------------------------------------------------------

SALES_BY_REGION_SQL = """
SELECT r.r_name AS region, count(*) AS orders, sum(o.o_totalprice) AS revenue
FROM orders o
LEFT JOIN customer c ON o.o_custkey = c.c_custkey
LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY r.r_name
"""

TOP_PRODUCTS_SQL = """
WITH units AS (
  SELECT l_partkey AS partkey, sum(l_quantity) AS units FROM lineitem
  WHERE l_partkey IS NOT NULL GROUP BY l_partkey HAVING sum(l_quantity) IS NOT NULL
), best AS (
  SELECT *, CAST(row_number() OVER (ORDER BY units DESC, partkey) AS INTEGER) AS rank FROM units
)
SELECT b.rank, b.partkey, p.p_name AS name, b.units FROM best b LEFT JOIN part p ON p.p_partkey = b.partkey
WHERE b.rank <= 10
"""

REVENUE_BY_CATEGORY_SQL = """
SELECT p.p_type AS category, count(*) AS lines, sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue
FROM lineitem l LEFT JOIN part p ON p.p_partkey = l.l_partkey
GROUP BY p.p_type
"""

SALES_TREND_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month, count(*) AS orders, sum(o_totalprice) AS revenue
  FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1
), w AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS prev_revenue FROM m)
SELECT month, orders, revenue, prev_revenue, revenue - prev_revenue AS change,
       CASE WHEN prev_revenue <> 0 THEN (revenue - prev_revenue) / prev_revenue END AS pct_change
FROM w
"""

ORDER_SEARCH_DOCUMENTS_SQL = """
WITH i AS (
  SELECT l_orderkey, list({'partkey': l_partkey, 'quantity': l_quantity, 'price': l_extendedprice, 'name': p_name}
                          ORDER BY l_partkey NULLS FIRST, l_quantity NULLS FIRST, l_extendedprice NULLS FIRST) AS items
  FROM lineitem LEFT JOIN part ON p_partkey = l_partkey GROUP BY l_orderkey
)
SELECT o_orderkey AS orderkey, CAST(o_orderdate AS DATE) AS order_date, o_totalprice AS total, c_name AS customer,
       r_name AS region, CAST(coalesce(to_json(items), '[]') AS VARCHAR) AS items
FROM orders LEFT JOIN i ON l_orderkey = o_orderkey LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
"""

SALES_CUBE_SQL = """
WITH s AS (
  SELECT r_name AS region, p_type AS category, CAST(date_trunc('month', o_orderdate) AS DATE) AS month, l_orderkey, o_custkey, l_quantity,
         l_extendedprice * (1 - l_discount) AS revenue
  FROM lineitem LEFT JOIN part ON p_partkey = l_partkey LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
  LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                                 CASE WHEN grouping(month) = 0 THEN 'month' END), ''), 'total') AS level,
       region, category, month, count(*) AS lines, count(DISTINCT l_orderkey) AS orders, count(DISTINCT o_custkey) AS customers,
       sum(l_quantity) AS units, sum(revenue) AS revenue
FROM s GROUP BY CUBE (region, category, month)
"""
