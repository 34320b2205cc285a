"""The one model with a closed form, stated in DuckDB SQL over the raw tables. Tests compare the query with it."""

from cartlake.plans.sql import GOLD_FACT_ORDERS

DISCOUNT_RESPONSE_MODEL = f"""
    SELECT category, count(*) AS lines,
           CASE WHEN count(DISTINCT discount_pct) > 1 THEN regr_intercept(quantity, discount_pct) END AS intercept,
           CASE WHEN count(DISTINCT discount_pct) > 1 THEN regr_slope(quantity, discount_pct) END AS slope,
           CASE WHEN count(DISTINCT discount_pct) > 1 AND count(DISTINCT quantity) > 1
                THEN regr_r2(quantity, discount_pct) END AS r_squared
    FROM ({GOLD_FACT_ORDERS}) WHERE quantity IS NOT NULL AND discount_pct IS NOT NULL GROUP BY category"""
