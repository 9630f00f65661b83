"""The pharmacy warehouse: star and snowflake models of sales, and their reports.

Every function takes ``(spark, tables_dir)`` and reads ``pharmacy_sales``,
``pharmacy_products`` and ``pharmacy_branches``. The catalogues are small
and fixed in size; joins to them are broadcast only after their row count is
checked. Sales are never dropped: a product missing from the catalogue keeps
its id and gets null attributes.

The date key is the date written as the number yyyymmdd: unique, stable
across runs and computable on every sale line without a join or a global
numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.operators.ordinals import first_appearance_key
from strata.operators.quality import orphan_count, repeated_keys
from strata.operators.relational import distinct_values
from strata.session import join_path, shared_root
from strata.sources.layers import write_layer, write_layer_counted
from strata.sources.tables import fingerprint, read_table

SALES = "pharmacy_sales"
PRODUCTS = "pharmacy_products"
BRANCHES = "pharmacy_branches"
INPUTS = [SALES, PRODUCTS, BRANCHES]
AMOUNT = "decimal(28,2)"


def _read(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, SALES), read_table(spark, tables_dir, PRODUCTS),
            read_table(spark, tables_dir, BRANCHES))


def model_dir(spark: SparkSession, tables_dir: str, model: str) -> str:
    return join_path(shared_root(spark), "strata", "pharmacy", fingerprint(spark, tables_dir, INPUTS), model)


def date_key(ts: Column) -> Column:
    """yyyymmdd of a timestamp's calendar date, as a bigint key."""
    d = F.to_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def dim_fecha(sales: DataFrame) -> DataFrame:
    """One row per distinct sale date with month, quarter and year."""
    dates = distinct_values(sales.select(F.to_date("fecha_venta").alias("fecha")), ["fecha"])
    return dates.select(
        date_key(F.col("fecha")).alias("id_fecha"), "fecha",
        F.month("fecha").alias("mes"), F.quarter("fecha").alias("trimestre"), F.year("fecha").alias("anio"))


def star_fact(sales: DataFrame) -> DataFrame:
    """hecho_venta: each sale line keyed to product, branch and date."""
    return sales.select("id_venta", "id_producto", "id_sucursal",
                        date_key(F.col("fecha_venta")).alias("id_fecha"), "unidades", "monto_vendido")


def star_tables(sales: DataFrame, products: DataFrame, branches: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_producto": products.select("id_producto", "nombre_producto", "laboratorio", "tipo"),
        "dim_sucursal": branches.select("id_sucursal", "nombre_sucursal", "ciudad", "provincia"),
        "dim_fecha": dim_fecha(sales),
        "hecho_venta": star_fact(sales),
    }


def snowflake_tables(sales: DataFrame, products: DataFrame, branches: DataFrame) -> dict[str, DataFrame]:
    """The eight snowflake tables, parents before children.

    Level keys follow first appearance in the catalogue (by product or
    branch id). A city is a (city, province) pair.
    """
    tipo = first_appearance_key(products, ["tipo"], "id_producto", "id_tipo")
    lab = first_appearance_key(products, ["laboratorio"], "id_producto", "id_laboratorio")
    prov = first_appearance_key(branches, ["provincia"], "id_sucursal", "id_provincia")
    city_keys = first_appearance_key(branches, ["ciudad", "provincia"], "id_sucursal", "id_ciudad")
    city = lookup_join(city_keys, prov, ["provincia"]).select("id_ciudad", "ciudad", "id_provincia")
    product = lookup_join(lookup_join(products, tipo, ["tipo"]), lab, ["laboratorio"]).select(
        "id_producto", "nombre_producto", "id_tipo", "id_laboratorio")
    branch = lookup_join(branches, city_keys, ["ciudad", "provincia"]).select(
        "id_sucursal", "nombre_sucursal", "id_ciudad")
    return {
        "dim_tipo": tipo,
        "dim_laboratorio": lab,
        "dim_provincia": prov,
        "dim_ciudad": city,
        "dim_producto": product,
        "dim_sucursal": branch,
        "dim_fecha": dim_fecha(sales),
        "hecho_venta": star_fact(sales),
    }


def publish(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write tables in the given order and report each one's written rows."""
    rows = [(name, write_layer_counted(df, join_path(root, name))) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows long")


def flatten_snowflake(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines with every attribute reached through the snowflake chains."""
    t = {n: spark.read.parquet(join_path(root, n)) for n in
         ["hecho_venta", "dim_fecha", "dim_producto", "dim_tipo", "dim_laboratorio",
          "dim_sucursal", "dim_ciudad", "dim_provincia"]}
    product = lookup_join(lookup_join(t["dim_producto"], t["dim_tipo"], ["id_tipo"]),
                          t["dim_laboratorio"], ["id_laboratorio"])
    city = lookup_join(t["dim_ciudad"], t["dim_provincia"], ["id_provincia"])
    branch = lookup_join(t["dim_sucursal"], city, ["id_ciudad"])
    flat = lookup_join(t["hecho_venta"], product.select("id_producto", "nombre_producto", "tipo", "laboratorio"),
                       ["id_producto"])
    flat = lookup_join(flat, branch.select("id_sucursal", "nombre_sucursal", "ciudad", "provincia"), ["id_sucursal"])
    flat = lookup_join(flat, t["dim_fecha"], ["id_fecha"])
    return flat.select("id_venta", "fecha", "anio", "trimestre", "mes", "nombre_producto", "tipo",
                       "laboratorio", "nombre_sucursal", "ciudad", "provincia", "unidades", "monto_vendido")


# ------------------------------------------------------------ queries

def pharmacy_dim_fecha(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension: one row per sale date (written as dim_fecha)."""
    sales, _, _ = _read(spark, tables_dir)
    root = model_dir(spark, tables_dir, "star")
    write_layer(dim_fecha(sales), join_path(root, "dim_fecha"))
    return spark.read.parquet(join_path(root, "dim_fecha"))


def pharmacy_star_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the star (three dimensions, then the fact); returns the fact."""
    root = model_dir(spark, tables_dir, "star")
    publish(spark, star_tables(*_read(spark, tables_dir)), root)
    return spark.read.parquet(join_path(root, "hecho_venta"))


def pharmacy_snowflake_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the eight snowflake tables; rows of each."""
    return publish(spark, snowflake_tables(*_read(spark, tables_dir)), model_dir(spark, tables_dir, "snowflake"))


def pharmacy_snowflake_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale line with all attributes through the snowflake chains."""
    root = model_dir(spark, tables_dir, "snowflake")
    publish(spark, snowflake_tables(*_read(spark, tables_dir)), root)
    return flatten_snowflake(spark, root)


# Calendar columns of each reporting grain.
GRAIN_PARTS = {
    "month": ["anio", "trimestre", "mes"],
    "quarter": ["anio", "trimestre"],
    "year": ["anio"],
}


def sales_by_branch_period(sales: DataFrame, branches: DataFrame, grain: str = "month") -> DataFrame:
    """Units and amount per branch at one grain (month, quarter or year); returns subtract."""
    parts = {"anio": F.year("fecha_venta"), "trimestre": F.quarter("fecha_venta"), "mes": F.month("fecha_venta")}
    keys = GRAIN_PARTS[grain]
    per = sales.groupBy("id_sucursal", *[parts[k].alias(k) for k in keys]).agg(
        F.sum("unidades").cast("long").alias("unidades"), F.sum("monto_vendido").cast(AMOUNT).alias("monto_vendido"))
    named = lookup_join(per, branches.select("id_sucursal", "nombre_sucursal"), ["id_sucursal"])
    return named.select("id_sucursal", "nombre_sucursal", *keys, "unidades", "monto_vendido")


def units_by_branch_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and amount per branch and month (returns subtract)."""
    sales, _, branches = _read(spark, tables_dir)
    return sales_by_branch_period(sales, branches, "month").drop("trimestre")


def sales_rollup_branch_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and amount per branch at month, quarter and year grain, in one result."""
    sales, _, _ = _read(spark, tables_dir)
    dated = sales.select("id_sucursal", F.year("fecha_venta").alias("anio"),
                         F.quarter("fecha_venta").alias("trimestre"), F.month("fecha_venta").alias("mes"),
                         "unidades", "monto_vendido")
    grouped = dated.groupingSets(
        [["id_sucursal", "anio", "trimestre", "mes"], ["id_sucursal", "anio", "trimestre"],
         ["id_sucursal", "anio"]],
        "id_sucursal", "anio", "trimestre", "mes",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.sum("unidades").cast("long").alias("unidades"),
        F.sum("monto_vendido").cast(AMOUNT).alias("monto_vendido"),
    )
    # grouping_id bits (id_sucursal, anio, trimestre, mes): 0 keeps all four,
    # 1 rolls up the month, 3 the quarter and month.
    grain = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "quarter").otherwise("year")
    return grouped.select(grain.alias("grain"), "id_sucursal", "anio", "trimestre", "mes", "unidades",
                          "monto_vendido")


# Places of each reporting level, widest last.
LEVEL_PLACES = {"city": ["provincia", "ciudad"], "province": ["provincia"], "chain": []}


def consolidate_sales(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Units and amount by city, province and chain, each per month, quarter and year; returns subtract.

    Sales are summed per branch and month before the branch lookup; all nine
    totals are grouping sets of that table. Lines of an unknown branch have no
    city or province, but count in the chain.
    """
    per = sales_by_branch_period(sales, branches, "month").drop("nombre_sucursal")
    placed = lookup_join(per, branches.select("id_sucursal", "provincia", "ciudad"), ["id_sucursal"])
    columns = ["provincia", "ciudad", "anio", "trimestre", "mes"]
    sets = [[*places, *parts] for places in LEVEL_PLACES.values() for parts in GRAIN_PARTS.values()]
    totals = placed.groupingSets(sets, *columns).agg(
        *[F.grouping(c).alias(f"no_{c}") for c in columns],
        F.sum("unidades").cast("long").alias("unidades"), F.sum("monto_vendido").cast(AMOUNT).alias("monto_vendido"))
    level = F.when(F.col("no_provincia") == 1, "chain").when(F.col("no_ciudad") == 1, "province").otherwise("city")
    grain = F.when(F.col("no_trimestre") == 1, "year").when(F.col("no_mes") == 1, "quarter").otherwise("month")
    return totals.select(level.alias("level"), "provincia", "ciudad", grain.alias("grain"), "anio", "trimestre", "mes",
                         "unidades", "monto_vendido")


def sales_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The branches' sales consolidated by city, by province and for the chain, per month, quarter and year."""
    sales, _, branches = _read(spark, tables_dir)
    return consolidate_sales(sales, branches)


def sales_by_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and amount by laboratory, product type, province and year."""
    sales, products, branches = _read(spark, tables_dir)
    per = sales.groupBy("id_producto", "id_sucursal", F.year("fecha_venta").alias("anio")).agg(
        F.sum("unidades").alias("unidades"), F.sum("monto_vendido").alias("monto_vendido"))
    joined = lookup_join(per, products.select("id_producto", "laboratorio", "tipo"), ["id_producto"])
    joined = lookup_join(joined, branches.select("id_sucursal", "provincia"), ["id_sucursal"])
    return joined.groupBy("laboratorio", "tipo", "provincia", "anio").agg(
        F.sum("unidades").cast("long").alias("unidades"), F.sum("monto_vendido").cast(AMOUNT).alias("monto_vendido"))


def pharmacy_fk_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines naming unknown products or branches; repeated catalogue ids."""
    sales, products, branches = _read(spark, tables_dir)
    parts = [
        orphan_count(sales, "id_producto", products).select(F.lit("orphan_product").alias("check"), "count"),
        orphan_count(sales, "id_sucursal", branches).select(F.lit("orphan_branch").alias("check"), "count"),
        repeated_keys(products, "id_producto").select(F.lit("duplicate_product_ids").alias("check"), "count"),
        repeated_keys(branches, "id_sucursal").select(F.lit("duplicate_branch_ids").alias("check"), "count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def branch_product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per product type within each branch and year, with the type's share.

    Sales are summed per (branch, product, year) before the catalogue lookup;
    the share divides by the branch-year total over the small grouped table.
    """
    sales, products, _ = _read(spark, tables_dir)
    per = sales.groupBy("id_sucursal", "id_producto", F.year("fecha_venta").alias("anio")).agg(
        F.sum("unidades").alias("unidades"))
    typed = lookup_join(per, products.select("id_producto", "tipo"), ["id_producto"])
    mix = typed.groupBy("id_sucursal", "anio", "tipo").agg(F.sum("unidades").cast("long").alias("unidades"))
    total = F.sum("unidades").over(Window.partitionBy("id_sucursal", "anio"))
    return mix.withColumn("unit_share", F.try_divide(F.col("unidades"), total).cast("double"))


def classify_products(sales: DataFrame) -> DataFrame:
    """Products of each branch and year in classes A, B and C by their part in sales.

    ``share_above`` is the part of the branch's sales made by better-selling
    products: A below 80%, B below 95%, else C. Returns subtract; a product
    without positive sales comes after all others. Products with equal amounts
    share a class. Sale lines are summed first, so a busy branch has no more
    rows to rank than the catalogue has products.
    """
    per = sales.groupBy("id_sucursal", F.year("fecha_venta").alias("anio"), "id_producto").agg(
        F.sum("unidades").cast("long").alias("unidades"), F.sum("monto_vendido").cast(AMOUNT).alias("monto_vendido"))
    shelf = Window.partitionBy("id_sucursal", "anio")
    sold = F.greatest("monto_vendido", F.lit(0).cast(AMOUNT))
    ranked = per.withColumns({
        "total": F.sum(sold).over(shelf),
        "above": F.sum(sold).over(shelf.orderBy(F.desc("monto_vendido")))
        - F.sum(sold).over(Window.partitionBy("id_sucursal", "anio", "monto_vendido")),
    })
    share = F.when(F.col("total") > 0, F.col("above").cast("double") / F.col("total").cast("double"))
    # Limits are compared on decimal amounts, so a share of exactly 80% is never rounded into A.
    grade = (F.when(F.col("above") * 100 < F.col("total") * 80, "A")
             .when(F.col("above") * 100 < F.col("total") * 95, "B").otherwise("C"))
    return ranked.select("id_sucursal", "anio", "id_producto", "unidades", "monto_vendido",
                         share.alias("share_above"), grade.alias("clase"))


def pharmacy_abc_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's products in classes A, B and C of yearly sales, to decide what to keep in stock."""
    return classify_products(read_table(spark, tables_dir, SALES))


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase, and how many buy again in each later month.

    Anonymous sales and returns play no part. Every cohort has a row for each
    month up to the latest purchase, also where nobody came back. Purchases are
    summed per customer and month first, so one customer with very many of them
    costs no more than any other.
    """
    month = F.trunc("fecha_venta", "month")
    monthly = (sales.where("id_cliente IS NOT NULL AND unidades > 0").groupBy("id_cliente", month.alias("month"))
               .agg(F.sum("monto_vendido").alias("spent")))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    active = (monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("id_cliente")))
              .groupBy("cohort", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active"), F.sum("spent").alias("spent")))
    # From here on there is at most one row for each pair of months.
    sizes = active.where("months_since = 0").select("cohort", F.col("active").alias("customers"))
    last = active.agg(F.max(F.add_months("cohort", F.col("months_since")))).scalar()
    age = F.months_between(last, "cohort").cast("int")
    calendar = sizes.select("cohort", F.explode(F.sequence(F.lit(0), age)).alias("months_since"), "customers")
    back = F.coalesce("active", F.lit(0))
    return calendar.join(active, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "customers", back.alias("active"), (back / F.col("customers")).alias("retention"),
        F.coalesce("spent", F.lit(0)).cast(AMOUNT).alias("monto_vendido"))


def pharmacy_customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new customers come back in later months, and what they spend."""
    return customer_cohorts(read_table(spark, tables_dir, SALES))
