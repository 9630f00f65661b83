"""Pizza sales exploration: profile the raw order lines, clean them, analyse prices.

Every function takes ``(spark, tables_dir)`` and reads ``pizza_orders``.
Cleaning unifies date separators, parses day-first dates (failing on a bad
one rather than nulling it), relabels size codes and adds the order
timestamp. The analyses are distributed aggregates; the only row limits are
the top-k reports themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import combine_date_time, parse_dayfirst_date, strip_whitespace
from strata.operators.dedup import keep_first
from strata.operators.ordinals import BUCKET_SIZE, number_rows, position_by
from strata.operators.relational import recode_values, top_k
from strata.operators.stats import (
    boxplot_stats,
    column_profile,
    corr_matrix,
    describe,
    duplicate_summary,
    fence_map,
    histogram,
    iqr_fences,
    null_counts,
    outside,
    value_counts,
)
from strata.session import join_path, shared_root
from strata.sources.layers import write_layer
from strata.sources.tables import fingerprint, read_table

ORDERS = "pizza_orders"
# Size codes on the menu and the labels they stand for.
SIZE_LABELS = {
    "S": "Small",
    "M": "Medium",
    "L": "Large",
    "XL": "Extra Large",
    "XXL": "Extra Extra Large",
}
NUMERIC = ["pizza_id", "order_id", "quantity", "unit_price", "total_price"]
PRICES = ["quantity", "unit_price", "total_price"]
OUTLIER_COLUMNS = ["pizza_id", "order_id", "pizza_name_id", "quantity", "unit_price", "total_price"]


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDERS)


def relabel_sizes(col):
    """Size codes to labels; any other value, null included, stays."""
    return recode_values(col, SIZE_LABELS)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Day-first dates (``-`` read as ``/``), size labels and ``order_datetime``."""
    date = parse_dayfirst_date(F.col("order_date"))
    return raw.withColumns({
        "order_date": date,
        "pizza_size": relabel_sizes(F.col("pizza_size")),
    }).withColumn("order_datetime", combine_date_time(F.col("order_date"), F.col("order_time")))


def total_price_outliers(raw: DataFrame) -> DataFrame:
    """Rows strictly outside the 1.5·IQR fences of total price."""
    lo, hi = fence_map(iqr_fences(raw, ["total_price"])).get("total_price", (None, None))
    return raw.where(outside(F.col("total_price"), lo, hi)).select(*OUTLIER_COLUMNS)


def top_by_total_price(rows: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the largest total price, ties by smaller pizza id, ranked 1..k."""
    order = [F.col("total_price").desc(), F.col("pizza_id").asc()]
    top = top_k(rows, order, k)
    return position_by(top, order, "rank").select("rank", *rows.columns)


# ------------------------------------------------------------ queries

def pizza_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned order lines (all rows kept)."""
    return clean_orders(orders(spark, tables_dir))


def pizza_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column with its position, type and non-null count."""
    return column_profile(orders(spark, tables_dir))


def pizza_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and fully repeated rows."""
    raw = orders(spark, tables_dir)
    summary = duplicate_summary(raw)
    return summary.select("rows", F.lit(len(raw.columns)).cast("long").alias("columns"), "duplicate_rows")


def pizza_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column."""
    return null_counts(orders(spark, tables_dir))


def pizza_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of the numeric columns."""
    raw = orders(spark, tables_dir)
    return describe(raw, NUMERIC)


def pizza_size_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per size label after relabelling, ranked by count then label."""
    return value_counts(pizza_clean(spark, tables_dir), ["pizza_size"]).select(
        F.col("value").alias("pizza_size"), "count", F.col("rank").cast("int"))


def pizza_price_boxplot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of total and unit price."""
    return boxplot_stats(orders(spark, tables_dir), ["total_price", "unit_price"])


def pizza_total_price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins of total price."""
    return histogram(orders(spark, tables_dir), ["total_price"], 30).drop("column_name")


def pizza_total_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose total price lies outside the IQR fences."""
    return total_price_outliers(orders(spark, tables_dir))


def pizza_top_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five total-price outliers with the largest total price."""
    return top_by_total_price(total_price_outliers(orders(spark, tables_dir)), 5)


def pizza_price_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations among quantity, unit price and total price."""
    return corr_matrix(orders(spark, tables_dir), PRICES)


def pizza_dearest_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line with the highest unit price (ties: smaller pizza id)."""
    return (pizza_clean(spark, tables_dir)
            .orderBy(F.col("unit_price").desc_nulls_last(), F.col("pizza_id").asc())
            .limit(1)
            .select("pizza_id", "pizza_name_id", "pizza_name", "pizza_size", "unit_price"))


def pizza_mean_price_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unit price per size label; lines without a size are left out."""
    return (pizza_clean(spark, tables_dir).where(F.col("pizza_size").isNotNull())
            .groupBy("pizza_size").agg(F.avg("unit_price").alias("mean_unit_price")))


def pizza_first_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five lines of the export (smallest pizza ids), cleaned."""
    clean = pizza_clean(spark, tables_dir)
    first = clean.orderBy("pizza_id").limit(5)
    return position_by(first, [F.col("pizza_id").asc()], "position").select("position", *clean.columns)


def pizza_rank_by_total_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line numbered by total price (dearest first, then pizza id).

    Numbered without a global sort: runs of equal price are cut into pizza-id
    ranges of bounded size, each numbered by its own task.
    """
    raw = orders(spark, tables_dir).select("pizza_id", "pizza_name_id", "total_price")
    ranked = number_rows(
        raw,
        copy_key=["pizza_id"],
        sort_cols=["total_price"],
        order=[F.col("total_price").desc_nulls_last(), F.col("pizza_id").asc()],
        buckets={"_price": F.col("total_price"), "_chunk": F.floor(F.col("pizza_id") / F.lit(BUCKET_SIZE))},
        bucket_order=[F.col("_price").desc_nulls_last(), F.col("_chunk").asc()],
        out_col="position",
    )
    return ranked.select(F.col("position").cast("long"), "pizza_id", "pizza_name_id", "total_price")


def pizza_revenue_by_month_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, pizzas and revenue per month and category (null category is a group)."""
    clean = pizza_clean(spark, tables_dir)
    return clean.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                         "pizza_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("pizzas"),
        F.sum("total_price").alias("revenue"),
    )


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of pizzas that share an order, with the orders of each and their lift.

    Lift is how much more often the pair occurs than if pizzas were ordered
    independently. An order's pizzas are a set no larger than the menu, so
    repeated lines and very long orders add nothing to the pairs counted.
    """
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("pizza_name")).alias("pizzas"))
    # Each pizza is also paired with itself, which counts its orders.
    pairs = (
        baskets.select("pizzas", F.posexplode("pizzas").alias("place", "pizza_a"))
        .select("pizza_a", F.explode(F.expr("slice(pizzas, place + 1, size(pizzas))")).alias("pizza_b"))
        .groupBy("pizza_a", "pizza_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    alone = pairs.where("pizza_a = pizza_b")
    counted = pairs.where("pizza_a <> pizza_b")
    for side in ("a", "b"):
        counted = counted.join(alone.select(F.col("pizza_a").alias(f"pizza_{side}"),
                                            F.col("orders_together").alias(f"orders_{side}")), f"pizza_{side}")
    orders_in_all = lines.agg(F.count_distinct("order_id")).scalar()
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.select("pizza_a", "pizza_b", "orders_together", "orders_a", "orders_b",
                          (F.col("orders_together") * orders_in_all / chance).alias("lift"))


def pizza_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pizzas are ordered together, and how much more often than by chance."""
    return bought_together(orders(spark, tables_dir))


def ingredient_usage(clean: DataFrame) -> DataFrame:
    """Pizzas that used each ingredient, per month and size (null size is a group).

    An order line exported again counts once, and so does an ingredient that a
    line names twice. Lines are summed per list of ingredients before the lists
    are taken apart, so the rows to expand grow with the menu, not with sales.
    """
    lines = keep_first(clean, ["pizza_id"], ["pizza_id"])
    month = [F.year("order_date").alias("year"), F.month("order_date").alias("month")]
    recipes = lines.groupBy(*month, "pizza_ingredients", "pizza_size").agg(F.sum("quantity").alias("pizzas"))
    named = F.array_distinct(F.transform(F.split("pizza_ingredients", ","), strip_whitespace))
    return (recipes.select("year", "month", F.explode(named).alias("ingredient"), "pizza_size", "pizzas")
            .where("ingredient <> ''").groupBy("year", "month", "ingredient", "pizza_size")
            .agg(F.sum("pizzas").cast("long").alias("pizzas")))


def pizza_ingredient_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pizzas of each size used each ingredient per month, as the basis for buying ingredients."""
    return ingredient_usage(pizza_clean(spark, tables_dir))


def pizza_eda_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole exploration: profile, clean, analyse; returns the cleaned lines.

    Each intermediate result is written as its own small table under
    ``out_dir`` (by default a folder under the session's shared folder), so
    every analysis is delivered, and none changes another.
    """
    if out_dir is None:
        out_dir = join_path(shared_root(spark), "strata", "pizza", fingerprint(spark, tables_dir, [ORDERS]), "eda")
    raw = orders(spark, tables_dir)
    outputs = {
        "table_checks": pizza_table_checks(spark, tables_dir),
        "column_profile": pizza_column_profile(spark, tables_dir),
        "null_counts": pizza_null_counts(spark, tables_dir),
        "size_counts_raw": value_counts(raw, ["pizza_size"]).select(
            F.col("value").alias("pizza_size"), "count", F.col("rank").cast("int")),
        "size_counts": pizza_size_counts(spark, tables_dir),
        "describe": pizza_describe(spark, tables_dir),
        "price_boxplot": pizza_price_boxplot(spark, tables_dir),
        "total_price_histogram": pizza_total_price_histogram(spark, tables_dir),
        "total_price_outliers": pizza_total_price_outliers(spark, tables_dir),
        "top_outliers": pizza_top_outliers(spark, tables_dir),
        "price_corr": pizza_price_corr(spark, tables_dir),
        "dearest_line": pizza_dearest_line(spark, tables_dir),
        "mean_price_by_size": pizza_mean_price_by_size(spark, tables_dir),
    }
    for name, df in outputs.items():
        write_layer(df, join_path(out_dir, name))
    write_layer(clean_orders(raw), join_path(out_dir, "clean"))
    return spark.read.parquet(join_path(out_dir, "clean"))
