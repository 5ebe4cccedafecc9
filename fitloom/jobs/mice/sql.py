"""DuckDB reference queries for the ranking, least-squares and dose prediction reports."""

_COMPLETE_MICE = (
    "SELECT * FROM mice WHERE isfinite(size) AND isfinite(weight) AND isfinite(tail)"
)

# Closed-form OLS coefficients for the simple and multiple models, as aggregates over the training rows.
_COEFFICIENTS = """
    count(*) AS n_train, covar_pop(size, weight) / nullif(var_pop(weight), 0) AS line_slope,
    avg(size) - line_slope * avg(weight) AS line_intercept,
    nullif(var_pop(weight) * var_pop(tail) - covar_pop(weight, tail) ** 2, 0) AS determinant,
    (covar_pop(size, weight) * var_pop(tail) - covar_pop(size, tail) * covar_pop(weight, tail)) / determinant AS b1,
    (covar_pop(size, tail) * var_pop(weight) - covar_pop(size, weight) * covar_pop(weight, tail)) / determinant AS b2,
    avg(size) - b1 * avg(weight) - b2 * avg(tail) AS b0
"""

SCALED_RANK = """
SELECT mouse_id, weight, rank() OVER (ORDER BY weight) + (count(*) OVER (PARTITION BY weight) - 1) / 2 AS avg_rank,
    avg_rank / count(*) OVER () AS scaled_rank
FROM mice WHERE isfinite(weight)
"""

HEAD_TAIL = """
WITH placed AS (
    SELECT row_number() OVER (ORDER BY weight, mouse_id) AS position, mouse_id, weight FROM mice WHERE isfinite(weight)
)
SELECT 'head' AS side, * FROM placed WHERE position <= 5
UNION ALL
SELECT 'tail' AS side, * FROM placed WHERE position > (SELECT count(*) FROM placed) - 5
"""

OLS_BY_COLONY = """
SELECT colony_id, count(*) AS n,
    if(min(weight) < max(weight), regr_intercept(size, weight), NULL) AS intercept,
    if(min(weight) < max(weight), regr_slope(size, weight), NULL) AS slope,
    if(min(weight) < max(weight) AND min(size) < max(size), regr_r2(size, weight), NULL) AS r2
FROM mice WHERE colony_id IS NOT NULL AND isfinite(size) AND isfinite(weight) GROUP BY colony_id
"""

OLS_RESIDUALS = f"""
SELECT mouse_id, if(isfinite(weight) AND isfinite(tail), fit.b0 + fit.b1 * weight + fit.b2 * tail, NULL) AS fitted,
    if(isfinite(size), size - fitted, NULL) AS residual
FROM (SELECT *, (SELECT model FROM (SELECT {_COEFFICIENTS} FROM ({_COMPLETE_MICE})) AS model) AS fit FROM mice)
"""

OLS_LARGEST_RESIDUALS = f"""
SELECT row_number() OVER (ORDER BY abs(residual) DESC, mouse_id)::INTEGER AS rank, *
FROM ({OLS_RESIDUALS}) WHERE residual IS NOT NULL QUALIFY rank <= 10
"""

OLS_CROSS_VALIDATION = f"""
WITH folded AS (
    SELECT *, (5 * (row_number() OVER (ORDER BY mouse_id) - 1) // count(*) OVER ())::INTEGER AS fold FROM ({_COMPLETE_MICE})
), fits AS (
    SELECT held_out, {_COEFFICIENTS}
    FROM (SELECT *, unnest(range(5)) AS held_out FROM folded) WHERE fold <> held_out GROUP BY held_out
), errors AS (
    SELECT fold, n_train, unnest(['simple', 'multiple']) AS model,
        size - unnest([line_intercept + line_slope * weight, b0 + b1 * weight + b2 * tail]) AS error
    FROM folded JOIN fits ON fold = held_out
)
SELECT model, fold, n_train, count(*) AS n_test, sum(error ** 2) AS sse, avg(error ** 2) AS mse
FROM errors GROUP BY model, fold, n_train
"""

DOSE_PREDICT = """
SELECT mouse_id, dose,
    greatest(0, -40.8 * greatest(0, 1.7 * dose - 0.85) + 2.7 * greatest(0, 12.6 * dose) - 16) AS predicted,
    if(isfinite(effectiveness), (predicted - effectiveness) ** 2, NULL) AS squared_error
FROM mice WHERE isfinite(dose)
"""
