"""DuckDB reference queries for the evaluation reports."""

_CASES_CTE = """
WITH cases AS (
    SELECT DISTINCT *, (score > 0.5)::INTEGER AS predicted FROM model_scores WHERE label IN (0, 1) AND isfinite(score)
), counts AS (
    SELECT model,
        count(*) FILTER (label = 1 AND predicted = 1) AS tp, count(*) FILTER (label = 0 AND predicted = 1) AS fp,
        count(*) FILTER (label = 0 AND predicted = 0) AS tn, count(*) FILTER (label = 1 AND predicted = 0) AS fn
    FROM cases GROUP BY model
), steps AS (
    SELECT *, sum(pos) OVER falling AS tp, sum(neg) OVER falling AS fp,
        (sum(pos) OVER whole)::BIGINT AS positives, (sum(neg) OVER whole)::BIGINT AS negatives
    FROM (SELECT model, score, sum(label) AS pos, sum(1 - label) AS neg FROM cases GROUP BY model, score)
    WINDOW whole AS (PARTITION BY model), falling AS (PARTITION BY model ORDER BY score DESC)
), points AS (
    SELECT model, row_number() OVER rising AS point, positives, negatives, tp - pos AS tp, fp - neg AS fp,
        coalesce((score + lead(score) OVER rising) / 2, 'inf'::DOUBLE) AS threshold
    FROM steps WINDOW rising AS (PARTITION BY model ORDER BY score)
    UNION ALL
    SELECT DISTINCT model, 0, positives, negatives, positives, negatives, '-inf'::DOUBLE FROM steps
)"""

CONFUSION_MATRIX = f"""{_CASES_CTE}
SELECT *, n / nullif(sum(n) OVER (PARTITION BY model, actual), 0) AS share
FROM (
    SELECT model, unnest([1, 0, 0, 1]) AS actual, unnest([1, 1, 0, 0]) AS predicted, unnest([tp, fp, tn, fn]) AS n
    FROM counts
)
"""

CONFUSION_STREAM = (
    f"{_CASES_CTE} SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy FROM counts"
)

CLASSIFICATION_SCORES = f"""{_CASES_CTE}
SELECT model, n, (tp + tn) / n AS accuracy, fp / nullif(tn + fp, 0) AS error_0, fn / nullif(tp + fn, 0) AS error_1,
    1 - list_avg([error_0, error_1]) AS balanced_accuracy, f1_1 AS f1_binary, (f1_0 + f1_1) / 2 AS f1_macro,
    (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / n AS f1_weighted, 2 * (tp + tn) / (2 * n) AS f1_micro
FROM (
    SELECT *, tp + fp + tn + fn AS n,
        2 * tn / greatest(2 * tn + fp + fn, 1) AS f1_0, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_1
    FROM counts
)
"""

FOLD_SCORE_SUMMARY = f"""{_CASES_CTE}
SELECT model, count(*)::INTEGER AS folds, avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy,
    avg(accuracy) >= max(avg(accuracy)) OVER () - 1e-12 AS is_best
FROM (SELECT model, avg((label = predicted)::INT) AS accuracy FROM cases WHERE fold IS NOT NULL GROUP BY model, fold)
GROUP BY model
"""

ROC_CURVE = f"""{_CASES_CTE}
SELECT model, point, threshold, 100 * tp / positives AS tpp, 100 * fp / negatives AS fpp
FROM points WHERE positives > 0 AND negatives > 0
"""

ROC_OPERATING_POINTS = (
    f"{ROC_CURVE} AND 5 * tp > 3 * positives AND 5 * tp < 4 * positives"
)

ROC_AUC = f"""{_CASES_CTE}
SELECT model, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT model, label,
        rank() OVER (PARTITION BY model ORDER BY score)
            + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mid_rank
    FROM cases
)
GROUP BY model
"""

ROC_AUC_ORIENTED = f"""
SELECT model, flipped, positives, negatives, if(flipped, 1 - auc, auc) AS auc
FROM ({ROC_AUC}) JOIN (
    {_CASES_CTE}
    SELECT model, coalesce(median(score) FILTER (label = 0) > median(score) FILTER (label = 1), FALSE) AS flipped
    FROM cases GROUP BY model
) USING (model)
"""

PARTIAL_AUC = f"""{_CASES_CTE}, segments AS (
    SELECT *, (fp - neg) / negatives AS x0, (tp - pos) / positives AS y0, least(fp / negatives, 0.1) - x0 AS width
    FROM steps
)
SELECT model, positives + negatives AS n,
    if(positives * negatives = 0, NULL,
        sum(if(width > 0, width * (y0 + width * (pos / positives) / (neg / negatives) / 2), 0))) AS partial_auc
FROM segments GROUP BY model, positives, negatives
"""

PR_AUC = f"""{_CASES_CTE}, segments AS (
    SELECT *, tp - pos AS a, tp + fp - pos - neg AS m, 1 + neg / pos AS c FROM steps
)
SELECT model, positives + negatives AS n, positives,
    sum(CASE WHEN pos = 0 THEN 0 WHEN m = 0 THEN pos / c ELSE pos / c + (a - m / c) / c * ln((tp + fp) / m) END)
        / nullif(positives, 0) AS pr_auc
FROM segments GROUP BY model, positives, negatives
"""

SCORE_ONE_HOT = f"""{_CASES_CTE}
SELECT model, case_id, (label = predicted)::INTEGER AS correct,
    [dense_rank() OVER (ORDER BY model) - 1, models + dense_rank() OVER (ORDER BY case_id) - 1] AS positions, width
FROM cases, (SELECT count(DISTINCT model) AS models, models + count(DISTINCT case_id) AS width FROM cases)
"""
