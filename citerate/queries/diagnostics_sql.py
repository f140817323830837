"""DuckDB reference SQL for the diagnostic chart data."""

from citerate.queries.importance_sql import RANKED_CONTRIBUTIONS_CTE
from citerate.queries.models_sql import CONTRIBUTIONS_CTE, FEATURES_CTE
from citerate.queries.recalibration_sql import ASSIGN_BANDS

_CODES_CTE = """
codes AS (
    SELECT feature, category,
           (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
           count(*) AS n_contracts
    FROM feature_values WHERE category IS NOT NULL GROUP BY feature, category)"""

_SCALED_CTE = f"""{_CODES_CTE},
coded AS (
    SELECT contract_id, feature, coalesce(number, code) AS feature_value
    FROM feature_values LEFT JOIN codes USING (feature, category)),
scaled_values AS (
    SELECT contract_id, feature, feature_value,
           CASE WHEN NOT coalesce(high > low, false) THEN 0.5
                WHEN feature_value IS NOT NULL
                THEN least(greatest((feature_value - low) / (high - low), 0), 1) END AS scaled
    FROM coded JOIN (
        SELECT feature, quantile_cont(feature_value, 0.02) AS low,
               quantile_cont(feature_value, 0.98) AS high
        FROM coded GROUP BY feature) USING (feature))"""

_TOP_FEATURES_CTE = f"""{RANKED_CONTRIBUTIONS_CTE},
top_six AS (FROM positions LEFT JOIN contributions USING (feature) WHERE position <= 6)"""

CATEGORY_CODES = f"WITH {FEATURES_CTE}, {_CODES_CTE} FROM codes"

PERCENTILE_SCALE = f"WITH {FEATURES_CTE}, {_SCALED_CTE} FROM scaled_values"

SHAP_SUMMARY = f"""
WITH RECURSIVE {RANKED_CONTRIBUTIONS_CTE}, {_SCALED_CTE}
SELECT contract_id, feature, shap, scaled, 14 - position AS position
FROM contributions JOIN scaled_values USING (contract_id, feature) JOIN positions USING (feature)
"""

SHAP_BY_CATEGORY = f"""
WITH RECURSIVE {_TOP_FEATURES_CTE},
quartiles AS (
    SELECT feature, category, quantile_cont(shap, 0.25) AS q1, quantile_cont(shap, 0.5) AS median,
           quantile_cont(shap, 0.75) AS q3
    FROM top_six WHERE category IS NOT NULL GROUP BY ALL)
SELECT feature, category, count(*) AS n_contracts,
       least(q1, min(shap) FILTER (shap >= q1 - 1.5 * (q3 - q1))) AS whisker_low, q1, median, q3,
       greatest(q3, max(shap) FILTER (shap <= q3 + 1.5 * (q3 - q1))) AS whisker_high
FROM top_six JOIN quartiles USING (feature, category)
GROUP BY feature, category, q1, median, q3
"""

SHAP_TREND = f"""
WITH RECURSIVE {_TOP_FEATURES_CTE}
SELECT feature, contract_id, number AS feature_value, shap,
       if(count(*) OVER centred = w, avg(number) OVER centred, NULL) AS trend_value,
       if(count(*) OVER centred = w, avg(shap) OVER centred, NULL) AS trend_shap
FROM (
    SELECT *, greatest(count(*) OVER (PARTITION BY feature) // 30, 10) AS w
    FROM top_six WHERE number IS NOT NULL)
WINDOW centred AS (
    PARTITION BY feature ORDER BY number, contract_id
    ROWS BETWEEN w // 2 PRECEDING AND (w - 1) // 2 FOLLOWING)
"""

SHAP_RANGE = f"""
WITH RECURSIVE {_TOP_FEATURES_CTE}
SELECT feature, position, min(shap) AS min_shap, max(shap) AS max_shap,
       max(shap) - min(shap) AS shap_range
FROM top_six GROUP BY ALL
"""

SHAP_PAIR = f"""
WITH RECURSIVE {_TOP_FEATURES_CTE}
SELECT contract_id, a.feature AS feature_1, b.feature AS feature_2, a.number AS number_1,
       a.category AS category_1, b.number AS number_2, b.category AS category_2, a.shap AS shap_1
FROM top_six AS a JOIN top_six AS b USING (contract_id) WHERE a.position = 1 AND b.position = 2
"""

BAND_DRIVERS = f"""
WITH RECURSIVE {CONTRIBUTIONS_CTE},
banded AS (FROM contributions JOIN ({ASSIGN_BANDS}) USING (contract_id)),
means AS (
    SELECT b.band, feature, avg(shap) FILTER (c.band = b.band) AS band_shap,
           avg(shap) FILTER (c.band IS DISTINCT FROM b.band) AS rest_shap,
           band_shap - rest_shap AS gap
    FROM (SELECT DISTINCT band, feature FROM banded WHERE band IS NOT NULL) AS b
    JOIN banded AS c USING (feature) GROUP BY b.band, feature)
SELECT *, row_number() OVER (PARTITION BY band ORDER BY gap DESC, feature)::INT AS position
FROM means
"""
