"""Reference SQL (DuckDB dialect) for the pizza exploration queries in ``strata.plans.pizza``."""

_COLUMNS = [
    ("pizza_id", "bigint"), ("order_id", "bigint"), ("pizza_name_id", "string"), ("quantity", "bigint"),
    ("order_date", "string"), ("order_time", "string"), ("unit_price", "double"), ("total_price", "double"),
    ("pizza_size", "string"), ("pizza_category", "string"), ("pizza_ingredients", "string"),
    ("pizza_name", "string"),
]
_NUMERIC = ["pizza_id", "order_id", "quantity", "unit_price", "total_price"]

CLEAN_CTE = """
clean AS (
  SELECT pizza_id, order_id, pizza_name_id, quantity,
    CAST(strptime(replace(order_date, '-', '/'), '%d/%m/%Y') AS DATE) AS order_date,
    order_time, unit_price, total_price,
    CASE pizza_size WHEN 'S' THEN 'Small' WHEN 'M' THEN 'Medium' WHEN 'L' THEN 'Large'
                    WHEN 'XL' THEN 'Extra Large' WHEN 'XXL' THEN 'Extra Extra Large' ELSE pizza_size END
      AS pizza_size,
    pizza_category, pizza_ingredients, pizza_name,
    TRY_CAST(strftime(CAST(strptime(replace(order_date, '-', '/'), '%d/%m/%Y') AS DATE), '%Y-%m-%d')
             || ' ' || order_time AS TIMESTAMP) AS order_datetime
  FROM pizza_orders
)"""

FENCES_CTE = """
fences AS (
  SELECT quantile_cont(total_price, 0.25) - 1.5 * (quantile_cont(total_price, 0.75)
           - quantile_cont(total_price, 0.25)) AS lo,
         quantile_cont(total_price, 0.75) + 1.5 * (quantile_cont(total_price, 0.75)
           - quantile_cont(total_price, 0.25)) AS hi
  FROM pizza_orders
),
outliers AS (
  SELECT pizza_id, order_id, pizza_name_id, quantity, unit_price, total_price
  FROM pizza_orders, fences WHERE total_price < lo OR total_price > hi
)"""

PIZZA_CLEAN = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"
PIZZA_EDA_RUN = PIZZA_CLEAN

PIZZA_COLUMN_PROFILE = "\nUNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count({c}) AS non_null FROM pizza_orders"
    for i, (c, t) in enumerate(_COLUMNS)
)

PIZZA_TABLE_CHECKS = """
SELECT count(*) AS rows, CAST(12 AS BIGINT) AS columns,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pizza_orders)) AS duplicate_rows
FROM pizza_orders"""

PIZZA_NULL_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "") + ") AS nulls FROM pizza_orders"
    for c, t in _COLUMNS
)

PIZZA_DESCRIBE = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM pizza_orders"
    for c in _NUMERIC
)

PIZZA_SIZE_COUNTS = "WITH " + CLEAN_CTE + """
SELECT pizza_size, count(*) AS count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, pizza_size) AS INTEGER) AS rank
FROM clean WHERE pizza_size IS NOT NULL GROUP BY pizza_size"""

PIZZA_PRICE_BOXPLOT = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, q1, median, q3,
  (SELECT min({c}) FROM pizza_orders WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max({c}) FROM pizza_orders WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM pizza_orders WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
             quantile_cont({c}, 0.75) AS q3 FROM pizza_orders)"""
    for c in ["total_price", "unit_price"]
)

PIZZA_TOTAL_PRICE_HISTOGRAM = """
WITH r AS (
  SELECT CASE WHEN min(total_price) = max(total_price) THEN min(total_price) - 0.5 ELSE min(total_price) END AS lo,
         CASE WHEN min(total_price) = max(total_price) THEN max(total_price) + 0.5 ELSE max(total_price) END AS hi
  FROM pizza_orders
),
s AS (
  SELECT CAST(CAST(CAST(lo AS VARCHAR) AS DECIMAL(24, 8)) * 100000000 AS HUGEINT) AS l,
         CAST(CAST(CAST(hi AS VARCHAR) AS DECIMAL(24, 8)) * 100000000 AS HUGEINT) AS h FROM r
),
b AS (
  -- Exact bin: integer floor division on values scaled to 8 decimals.
  SELECT least(CAST((30 * (CAST(CAST(CAST(total_price AS VARCHAR) AS DECIMAL(24, 8)) * 100000000 AS HUGEINT) - l))
                    // (h - l) AS INTEGER), 29) AS bin
  FROM pizza_orders, s WHERE total_price IS NOT NULL
)
SELECT CAST(g AS INTEGER) AS bin, lo + g * ((hi - lo) / 30) AS lower, lo + g * ((hi - lo) / 30) + (hi - lo) / 30 AS upper,
  (SELECT count(*) FROM b WHERE b.bin = g) AS count
FROM r, range(30) t(g)"""

PIZZA_TOTAL_PRICE_OUTLIERS = "WITH " + FENCES_CTE + "\nSELECT * FROM outliers"

PIZZA_TOP_OUTLIERS = "WITH " + FENCES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_price DESC, pizza_id) AS INTEGER) AS rank, *
FROM outliers ORDER BY total_price DESC, pizza_id LIMIT 5"""

PIZZA_PRICE_CORR = "\nUNION ALL ".join(
    (f"SELECT '{a}' AS col_x, '{b}' AS col_y, "
     + (f"CASE WHEN count({a}) >= 2 AND stddev_samp({a}) > 0 THEN 1.0 END AS corr FROM pizza_orders" if a == b
        else f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS corr FROM pizza_orders"))
    for a in ["quantity", "unit_price", "total_price"] for b in ["quantity", "unit_price", "total_price"]
)

PIZZA_DEAREST_LINE = "WITH " + CLEAN_CTE + """
SELECT pizza_id, pizza_name_id, pizza_name, pizza_size, unit_price FROM clean
ORDER BY unit_price DESC NULLS LAST, pizza_id LIMIT 1"""

PIZZA_MEAN_PRICE_BY_SIZE = "WITH " + CLEAN_CTE + """
SELECT pizza_size, avg(unit_price) AS mean_unit_price FROM clean WHERE pizza_size IS NOT NULL GROUP BY 1"""

PIZZA_FIRST_ROWS = "WITH " + CLEAN_CTE + """
SELECT CAST(row_number() OVER (ORDER BY pizza_id) AS INTEGER) AS position, *
FROM clean ORDER BY pizza_id LIMIT 5"""

PIZZA_RANK_BY_TOTAL_PRICE = """
SELECT row_number() OVER (ORDER BY total_price DESC NULLS LAST, pizza_id) AS position,
  pizza_id, pizza_name_id, total_price
FROM pizza_orders"""

PIZZA_REVENUE_BY_MONTH_CATEGORY = "WITH " + CLEAN_CTE + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, pizza_category,
  count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS pizzas, sum(total_price) AS revenue
FROM clean GROUP BY 1, 2, 3"""

PIZZA_BOUGHT_TOGETHER = """
WITH items AS (SELECT DISTINCT order_id, pizza_name FROM pizza_orders),
sold AS (SELECT pizza_name, count(*) AS orders FROM items GROUP BY 1)
SELECT a.pizza_name AS pizza_a, b.pizza_name AS pizza_b, count(*) AS orders_together,
  any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
  count(*) * (SELECT count(DISTINCT order_id) FROM pizza_orders) / (any_value(x.orders)::DOUBLE * any_value(y.orders)) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.pizza_name < b.pizza_name
JOIN sold x ON x.pizza_name = a.pizza_name JOIN sold y ON y.pizza_name = b.pizza_name
GROUP BY 1, 2"""

PIZZA_INGREDIENT_USAGE = "WITH " + CLEAN_CTE + """,
lines AS (SELECT DISTINCT ON (pizza_id) * FROM clean),
used AS (
  SELECT DISTINCT pizza_id, trim(unnest(string_split(pizza_ingredients, ','))) AS ingredient FROM lines
)
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, ingredient, pizza_size, sum(quantity)::BIGINT AS pizzas
FROM lines JOIN used USING (pizza_id) WHERE ingredient <> '' GROUP BY ALL"""
