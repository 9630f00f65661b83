"""Reference SQL (DuckDB dialect) for the pharmacy queries in ``strata.plans.pharmacy``."""

DIM_FECHA_CTE = """
dim_fecha AS (
  SELECT DISTINCT CAST(year(fecha) * 10000 + month(fecha) * 100 + day(fecha) AS BIGINT) AS id_fecha, fecha,
    CAST(month(fecha) AS INTEGER) AS mes, CAST(quarter(fecha) AS INTEGER) AS trimestre,
    CAST(year(fecha) AS INTEGER) AS anio
  FROM (SELECT CAST(fecha_venta AS DATE) AS fecha FROM pharmacy_sales)
)"""

PHARMACY_DIM_FECHA = "WITH " + DIM_FECHA_CTE + "\nSELECT * FROM dim_fecha"

PHARMACY_STAR_FACT = """
SELECT id_venta, id_producto, id_sucursal,
  CAST(year(fecha_venta) * 10000 + month(fecha_venta) * 100 + day(fecha_venta) AS BIGINT) AS id_fecha,
  unidades, monto_vendido
FROM pharmacy_sales"""

PHARMACY_SNOWFLAKE_BUILD = """
SELECT 'dim_tipo' AS table_name, count(DISTINCT tipo) AS rows FROM pharmacy_products
UNION ALL SELECT 'dim_laboratorio', count(DISTINCT laboratorio) FROM pharmacy_products
UNION ALL SELECT 'dim_provincia', count(DISTINCT provincia) FROM pharmacy_branches
UNION ALL SELECT 'dim_ciudad', count(*) FROM (SELECT DISTINCT ciudad, provincia FROM pharmacy_branches)
UNION ALL SELECT 'dim_producto', count(*) FROM pharmacy_products
UNION ALL SELECT 'dim_sucursal', count(*) FROM pharmacy_branches
UNION ALL SELECT 'dim_fecha', count(DISTINCT CAST(fecha_venta AS DATE)) FROM pharmacy_sales
UNION ALL SELECT 'hecho_venta', count(*) FROM pharmacy_sales"""

PHARMACY_SNOWFLAKE_FLAT = """
SELECT s.id_venta, CAST(s.fecha_venta AS DATE) AS fecha, CAST(year(s.fecha_venta) AS INTEGER) AS anio,
  CAST(quarter(s.fecha_venta) AS INTEGER) AS trimestre, CAST(month(s.fecha_venta) AS INTEGER) AS mes,
  p.nombre_producto, p.tipo, p.laboratorio, b.nombre_sucursal, b.ciudad, b.provincia,
  s.unidades, s.monto_vendido
FROM pharmacy_sales s
LEFT JOIN pharmacy_products p USING (id_producto)
LEFT JOIN pharmacy_branches b USING (id_sucursal)"""

UNITS_BY_BRANCH_MONTH = """
SELECT s.id_sucursal, b.nombre_sucursal, CAST(year(fecha_venta) AS INTEGER) AS anio,
  CAST(month(fecha_venta) AS INTEGER) AS mes, CAST(sum(unidades) AS BIGINT) AS unidades,
  CAST(sum(monto_vendido) AS DECIMAL(28, 2)) AS monto_vendido
FROM pharmacy_sales s LEFT JOIN pharmacy_branches b USING (id_sucursal)
GROUP BY s.id_sucursal, b.nombre_sucursal, 3, 4"""

SALES_ROLLUP_BRANCH_PERIOD = """
WITH d AS (
  SELECT id_sucursal, CAST(year(fecha_venta) AS INTEGER) AS anio, CAST(quarter(fecha_venta) AS INTEGER) AS trimestre,
    CAST(month(fecha_venta) AS INTEGER) AS mes, unidades, monto_vendido FROM pharmacy_sales
)
SELECT 'month' AS grain, id_sucursal, anio, trimestre, mes, CAST(sum(unidades) AS BIGINT) AS unidades,
  CAST(sum(monto_vendido) AS DECIMAL(28, 2)) AS monto_vendido FROM d GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 'quarter', id_sucursal, anio, trimestre, NULL, CAST(sum(unidades) AS BIGINT),
  CAST(sum(monto_vendido) AS DECIMAL(28, 2)) FROM d GROUP BY 2, 3, 4
UNION ALL
SELECT 'year', id_sucursal, anio, NULL, NULL, CAST(sum(unidades) AS BIGINT),
  CAST(sum(monto_vendido) AS DECIMAL(28, 2)) FROM d GROUP BY 2, 3"""

SALES_BY_CLASSIFICATION = """
SELECT p.laboratorio, p.tipo, b.provincia, CAST(year(s.fecha_venta) AS INTEGER) AS anio,
  CAST(sum(s.unidades) AS BIGINT) AS unidades, CAST(sum(s.monto_vendido) AS DECIMAL(28, 2)) AS monto_vendido
FROM pharmacy_sales s
LEFT JOIN pharmacy_products p USING (id_producto)
LEFT JOIN pharmacy_branches b USING (id_sucursal)
GROUP BY 1, 2, 3, 4"""

PHARMACY_FK_CHECK = """
SELECT 'orphan_product' AS "check", count(*) AS "count" FROM pharmacy_sales
  WHERE id_producto NOT IN (SELECT id_producto FROM pharmacy_products WHERE id_producto IS NOT NULL)
UNION ALL SELECT 'orphan_branch', count(*) FROM pharmacy_sales
  WHERE id_sucursal NOT IN (SELECT id_sucursal FROM pharmacy_branches WHERE id_sucursal IS NOT NULL)
UNION ALL SELECT 'duplicate_product_ids', count(*) FROM
  (SELECT id_producto FROM pharmacy_products GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_branch_ids', count(*) FROM
  (SELECT id_sucursal FROM pharmacy_branches GROUP BY 1 HAVING count(*) > 1)"""

BRANCH_PRODUCT_MIX = """
WITH mix AS (
  SELECT s.id_sucursal, CAST(year(s.fecha_venta) AS INTEGER) AS anio, p.tipo,
    CAST(sum(s.unidades) AS BIGINT) AS unidades
  FROM pharmacy_sales s LEFT JOIN pharmacy_products p USING (id_producto)
  GROUP BY 1, 2, 3
)
SELECT id_sucursal, anio, tipo, unidades,
  CASE WHEN sum(unidades) OVER (PARTITION BY id_sucursal, anio) <> 0
       THEN unidades / sum(unidades) OVER (PARTITION BY id_sucursal, anio) END AS unit_share
FROM mix"""

SALES_CONSOLIDATION = """
WITH placed AS (
  SELECT b.provincia, b.ciudad, year(fecha_venta)::INT AS anio, quarter(fecha_venta)::INT AS trimestre,
    month(fecha_venta)::INT AS mes, unidades, monto_vendido
  FROM pharmacy_sales s LEFT JOIN pharmacy_branches b USING (id_sucursal)
),
levels AS (
  SELECT 'city' AS level, * FROM placed
  UNION ALL SELECT 'province', * REPLACE (NULL AS ciudad) FROM placed
  UNION ALL SELECT 'chain', * REPLACE (NULL AS ciudad, NULL AS provincia) FROM placed
),
periods AS (
  SELECT 'month' AS grain, * FROM levels
  UNION ALL SELECT 'quarter', * REPLACE (NULL AS mes) FROM levels
  UNION ALL SELECT 'year', * REPLACE (NULL AS mes, NULL AS trimestre) FROM levels
)
SELECT level, provincia, ciudad, grain, anio, trimestre, mes, sum(unidades)::BIGINT AS unidades,
  sum(monto_vendido)::DECIMAL(28,2) AS monto_vendido
FROM periods GROUP BY ALL"""

PHARMACY_ABC_PRODUCTS = """
WITH per AS (
  SELECT id_sucursal, year(fecha_venta)::INT AS anio, id_producto, sum(unidades)::BIGINT AS unidades,
    sum(monto_vendido)::DECIMAL(28,2) AS monto_vendido
  FROM pharmacy_sales GROUP BY ALL
),
placed AS (
  SELECT p.*,
    (SELECT coalesce(sum(q.monto_vendido), 0) FROM per q WHERE q.id_sucursal = p.id_sucursal AND q.anio = p.anio
       AND q.monto_vendido > 0 AND q.monto_vendido > p.monto_vendido) AS above,
    (SELECT sum(q.monto_vendido) FROM per q WHERE q.id_sucursal = p.id_sucursal AND q.anio = p.anio
       AND q.monto_vendido > 0) AS total
  FROM per p
)
SELECT id_sucursal, anio, id_producto, unidades, monto_vendido, above::DOUBLE / total::DOUBLE AS share_above,
  CASE WHEN above * 100 < total * 80 THEN 'A' WHEN above * 100 < total * 95 THEN 'B' ELSE 'C' END AS clase
FROM placed"""

PHARMACY_CUSTOMER_COHORTS = """
WITH bought AS (
  SELECT id_cliente, date_trunc('month', fecha_venta)::DATE AS month, monto_vendido
  FROM pharmacy_sales WHERE id_cliente IS NOT NULL AND unidades > 0
),
firsts AS (SELECT id_cliente, min(month) AS cohort FROM bought GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY 1),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM bought),
seen AS (
  SELECT cohort, month, count(DISTINCT id_cliente) AS active, sum(monto_vendido) AS spent
  FROM bought JOIN firsts USING (id_cliente) GROUP BY ALL
)
SELECT cohort, datediff('month', cohort, month)::INT AS months_since, customers, coalesce(active, 0) AS active,
  coalesce(active, 0) / customers AS retention, coalesce(spent, 0)::DECIMAL(28,2) AS monto_vendido
FROM sizes JOIN months ON month >= cohort LEFT JOIN seen USING (cohort, month)"""
