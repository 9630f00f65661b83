"""Invariants that must hold on any input: counts, keys, round trips and model agreement."""

from pyspark.sql import functions as F

from strata.plans import logistics as L
from strata.plans import pharmacy as P
from strata.plans.medallion import DIMENSIONS, FACT
from tests.helpers import data_dir

TABLES = data_dir("odd")
KEYS = {"dim_tiempo": "time_id", "dim_activo": "asset_key", "dim_estado_envio": "shipment_status_key",
        "dim_trafico": "traffic_status_key", "dim_demora": "delay_key"}


def test_layer_row_counts_add_up(spark):
    counts = {r["table_name"]: r["rows"] for r in L.layered_refresh_counts(spark, TABLES).collect()}
    report = {r["check"]: r["count"] for r in L.silver_dq_report(spark, TABLES).collect()}
    assert counts["bronze"] == counts["silver"] + report["duplicates_removed"]
    assert counts["fact_envio_evento"] == counts["silver"]
    assert counts["dq_report"] == 27


def test_keys_are_dense_and_star_restores_silver(spark):
    paths = L.ensure_gold(spark, TABLES)
    dims = {t: spark.read.parquet(paths.gold(t)) for t in DIMENSIONS}
    for table, key in KEYS.items():
        n = dims[table].count()
        stats = dims[table].agg(F.min(key), F.max(key), F.countDistinct(key)).first()
        assert tuple(stats) == (1, n, n), table
    fact = spark.read.parquet(paths.gold(FACT))
    rebuilt = (fact.join(dims["dim_tiempo"].select("time_id", "Timestamp"), "time_id", "left")
               .join(dims["dim_activo"], "asset_key", "left")
               .join(dims["dim_estado_envio"], "shipment_status_key", "left")
               .join(dims["dim_trafico"], "traffic_status_key", "left")
               .join(dims["dim_demora"], "delay_key", "left"))
    cols = ["_row_id", "Timestamp", "Asset_ID", "Shipment_Status", "Traffic_Status", "Logistics_Delay",
            "Logistics_Delay_Reason", "Waiting_Time"]
    silver = spark.read.parquet(paths.silver).select(*cols)
    assert rebuilt.select(*cols).exceptAll(silver).count() == 0
    assert silver.exceptAll(rebuilt.select(*cols)).count() == 0


def test_rollup_levels_and_models_agree(spark):
    rollup = P.sales_rollup_branch_period(spark, TABLES)
    sales, _, branches = P._read(spark, TABLES)
    for grain in ("quarter", "year"):
        direct = P.sales_by_branch_period(sales, branches, grain).drop("nombre_sucursal")
        parts = P.GRAIN_PARTS[grain]
        from_rollup = rollup.where(F.col("grain") == grain).select("id_sucursal", *parts, "unidades", "monto_vendido")
        assert direct.exceptAll(from_rollup).count() == 0 and from_rollup.exceptAll(direct).count() == 0
    month = rollup.where(F.col("grain") == "month")
    coarse = month.groupBy("id_sucursal", "anio").agg(F.sum("unidades").alias("u"), F.sum("monto_vendido").alias("m"))
    year = rollup.where(F.col("grain") == "year").select("id_sucursal", "anio", F.col("unidades").alias("u"),
                                                          F.col("monto_vendido").alias("m"))
    assert coarse.exceptAll(year).count() == 0

    flat = P.pharmacy_snowflake_flat(spark, TABLES)
    star_fact = P.pharmacy_star_fact(spark, TABLES)
    root = P.model_dir(spark, TABLES, "star")
    prod = spark.read.parquet(f"{root}/dim_producto")
    branch = spark.read.parquet(f"{root}/dim_sucursal")
    dates = spark.read.parquet(f"{root}/dim_fecha")
    star_flat = (star_fact.join(prod, "id_producto", "left").join(branch, "id_sucursal", "left")
                 .join(dates, "id_fecha", "left").select(*flat.columns))
    assert flat.exceptAll(star_flat).count() == 0 and star_flat.exceptAll(flat).count() == 0


def test_results_do_not_depend_on_partition_count(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out.append(sorted(tuple(r) for r in L.measure_quantiles(spark, TABLES).collect()))
            out.append(sorted(tuple(r) for r in L.bronze_ingest(spark, TABLES).select("_row_id", "_source_file")
                              .collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert out[0] == out[2] and out[1] == out[3]
