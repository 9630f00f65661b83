"""Reference SQL (DuckDB dialect) for the shapes queries in ``strata.plans.shapes``."""

FILLED_CTE = """
filled AS (
  SELECT COALESCE(figura, 'Sin figura') AS figura, COALESCE(color, 'Sin color') AS color, tamano_cm
  FROM shapes
)"""

SHAPES_NULL_COUNTS = """
SELECT 'figura' AS column_name, count_if(figura IS NULL) AS nulls FROM shapes
UNION ALL SELECT 'color', count_if(color IS NULL) FROM shapes
UNION ALL SELECT 'tamano_cm', count_if(tamano_cm IS NULL OR isnan(tamano_cm)) FROM shapes"""

SHAPES_FILL_NULLS = "WITH " + FILLED_CTE + "\nSELECT * FROM filled"

SHAPES_LARGE = "WITH " + FILLED_CTE + "\nSELECT * FROM filled WHERE tamano_cm > 90"

SHAPES_MEAN_SIZE_BY_COLOR = "WITH " + FILLED_CTE + """
SELECT color, avg(tamano_cm) AS mean_size FROM filled GROUP BY color"""

SHAPES_EXERCISE_RUN = SHAPES_MEAN_SIZE_BY_COLOR
