"""Pizza, shapes and pharmacy queries against their reference SQL."""

import pytest

from strata.plans import pharmacy, pharmacy_sql, pizza, pizza_sql, shapes, shapes_sql
from tests.helpers import assert_same_rows, data_dir

CASES = [
    (pizza.pizza_clean, pizza_sql.PIZZA_CLEAN),
    (pizza.pizza_eda_run, pizza_sql.PIZZA_EDA_RUN),
    (pizza.pizza_column_profile, pizza_sql.PIZZA_COLUMN_PROFILE),
    (pizza.pizza_table_checks, pizza_sql.PIZZA_TABLE_CHECKS),
    (pizza.pizza_null_counts, pizza_sql.PIZZA_NULL_COUNTS),
    (pizza.pizza_describe, pizza_sql.PIZZA_DESCRIBE),
    (pizza.pizza_size_counts, pizza_sql.PIZZA_SIZE_COUNTS),
    (pizza.pizza_price_boxplot, pizza_sql.PIZZA_PRICE_BOXPLOT),
    (pizza.pizza_total_price_histogram, pizza_sql.PIZZA_TOTAL_PRICE_HISTOGRAM),
    (pizza.pizza_total_price_outliers, pizza_sql.PIZZA_TOTAL_PRICE_OUTLIERS),
    (pizza.pizza_top_outliers, pizza_sql.PIZZA_TOP_OUTLIERS),
    (pizza.pizza_price_corr, pizza_sql.PIZZA_PRICE_CORR),
    (pizza.pizza_dearest_line, pizza_sql.PIZZA_DEAREST_LINE),
    (pizza.pizza_mean_price_by_size, pizza_sql.PIZZA_MEAN_PRICE_BY_SIZE),
    (pizza.pizza_first_rows, pizza_sql.PIZZA_FIRST_ROWS),
    (pizza.pizza_rank_by_total_price, pizza_sql.PIZZA_RANK_BY_TOTAL_PRICE),
    (pizza.pizza_revenue_by_month_category, pizza_sql.PIZZA_REVENUE_BY_MONTH_CATEGORY),
    (pizza.pizza_bought_together, pizza_sql.PIZZA_BOUGHT_TOGETHER),
    (pizza.pizza_ingredient_usage, pizza_sql.PIZZA_INGREDIENT_USAGE),
    (shapes.shapes_null_counts, shapes_sql.SHAPES_NULL_COUNTS),
    (shapes.shapes_fill_nulls, shapes_sql.SHAPES_FILL_NULLS),
    (shapes.shapes_large, shapes_sql.SHAPES_LARGE),
    (shapes.shapes_mean_size_by_color, shapes_sql.SHAPES_MEAN_SIZE_BY_COLOR),
    (shapes.shapes_exercise_run, shapes_sql.SHAPES_EXERCISE_RUN),
    (pharmacy.pharmacy_dim_fecha, pharmacy_sql.PHARMACY_DIM_FECHA),
    (pharmacy.pharmacy_star_fact, pharmacy_sql.PHARMACY_STAR_FACT),
    (pharmacy.pharmacy_snowflake_build, pharmacy_sql.PHARMACY_SNOWFLAKE_BUILD),
    (pharmacy.pharmacy_snowflake_flat, pharmacy_sql.PHARMACY_SNOWFLAKE_FLAT),
    (pharmacy.units_by_branch_month, pharmacy_sql.UNITS_BY_BRANCH_MONTH),
    (pharmacy.sales_rollup_branch_period, pharmacy_sql.SALES_ROLLUP_BRANCH_PERIOD),
    (pharmacy.sales_consolidation, pharmacy_sql.SALES_CONSOLIDATION),
    (pharmacy.sales_by_classification, pharmacy_sql.SALES_BY_CLASSIFICATION),
    (pharmacy.pharmacy_fk_check, pharmacy_sql.PHARMACY_FK_CHECK),
    (pharmacy.pharmacy_abc_products, pharmacy_sql.PHARMACY_ABC_PRODUCTS),
    (pharmacy.pharmacy_customer_cohorts, pharmacy_sql.PHARMACY_CUSTOMER_COHORTS),
    (pharmacy.branch_product_mix, pharmacy_sql.BRANCH_PRODUCT_MIX),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    tables = data_dir(scale)
    assert_same_rows(query(spark, tables), sql, tables, rel_tol=1e-9, abs_tol=1e-7)
