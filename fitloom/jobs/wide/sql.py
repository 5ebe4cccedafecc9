"""DuckDB reference query for the feature row sums."""

FEATURE_ROW_SUMS = """
SELECT sample_id, if(abs(total) <= 1e-9, 0, total) AS row_sum
FROM (
    SELECT sample_id, if(len(list_filter(x[:15], lambda value: isfinite(value))) = 15, list_sum(x[:15]), NULL) AS total
    FROM wide_samples
)
"""
