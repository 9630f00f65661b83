"""Taking wrongly delivered landing files back out of silver and the star.

Silver keeps the first event of each truck and time, so an event from a
withdrawn file may have displaced a later arrival. That arrival is brought back
from bronze, which itself is never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import rows_with_ids
from strata.operators.ordinals import join_null_safe
from strata.plans.logistics import ensure_silver
from strata.plans.medallion import (
    EVENT_GRAIN,
    LayerPaths,
    convert_types,
    first_landed,
    flag_delay_reason,
    run_gold,
)
from strata.session import join_path
from strata.sources.layers import read_layer, write_layer
from strata.streaming.incremental import SILVER_COLUMNS

#: Landing files of the 15th of any month.
FIFTEENTHS = r"^logistics_\d{6}15_\d{3}\.csv$"


def without_files(silver: DataFrame, bronze: DataFrame, withdrawn: Column) -> DataFrame:
    """Silver as if the withdrawn files had never arrived.

    ``withdrawn`` is a condition on ``_source_file`` that holds for every file
    withdrawn so far, earlier withdrawals included; files may then be withdrawn
    one by one or together. Rows from other files stay as they are. Only events
    whose row is withdrawn are looked for in bronze.
    """
    columns = [*SILVER_COLUMNS, "_source_file"]
    gone = silver.where(withdrawn).select(*EVENT_GRAIN)
    arrivals = convert_types(bronze.where(~withdrawn))
    back = join_null_safe(first_landed(arrivals), gone, EVENT_GRAIN, "left_semi")
    displaced = flag_delay_reason(rows_with_ids(arrivals, back, "_row_id"))
    return silver.where(~withdrawn).select(*columns).unionByName(displaced.select(*columns))


def withdraw_files(spark: SparkSession, source: LayerPaths, target: LayerPaths, withdrawn: Column) -> DataFrame:
    """Write corrected silver and the star built from it to ``target``; returns the silver rows.

    The layers of ``source`` stay as they are, so readers can go on using them
    until the corrected ones are complete.
    """
    corrected = without_files(read_layer(spark, source.silver, "silver"), read_layer(spark, source.bronze, "bronze"),
                              withdrawn)
    write_layer(corrected, target.silver)
    run_gold(spark, target)
    return spark.read.parquet(target.silver)


def landing_file_withdrawal(spark: SparkSession, tables_dir: str, files: str = FIFTEENTHS) -> DataFrame:
    """Silver and the star without the landing files whose names match ``files``; returns the silver rows."""
    layers = ensure_silver(spark, tables_dir)
    corrected = LayerPaths(join_path(layers.root, "without_files"))
    return withdraw_files(spark, layers, corrected, F.col("_source_file").rlike(files)).select(*SILVER_COLUMNS)
