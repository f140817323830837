"""DuckDB reference SQL for the feature importances that do not use random permutation."""

from citerate.queries.models_sql import CONTRIBUTIONS_CTE, FEATURES_CTE

RANKED_CONTRIBUTIONS_CTE = f"""{CONTRIBUTIONS_CTE},
positions AS (
    SELECT feature, avg(abs(shap)) AS size,
           row_number() OVER (ORDER BY avg(abs(shap)) DESC, feature)::INT AS position
    FROM features LEFT JOIN contributions USING (feature) GROUP BY feature)"""

IMPORTANCE_NATIVE = f"""
WITH {FEATURES_CTE},
scores AS (
    SELECT s.feature, s.weight ** 2 * l.cover * r.cover / (l.cover + r.cover)
                          * (l.value - r.value) ** 2 AS score
    FROM tree_nodes AS s
    JOIN tree_nodes AS l ON (l.tree_id, l.node_id) = (s.tree_id, s.left_id)
    JOIN tree_nodes AS r ON (r.tree_id, r.node_id) = (s.tree_id, s.right_id))
SELECT *, coalesce(100 * raw / nullif(sum(raw) OVER (), 0), 0) AS native
FROM (
    SELECT feature, count(score) AS n_splits, coalesce(sum(score), 0) AS raw
    FROM features LEFT JOIN scores USING (feature) GROUP BY feature)
"""

IMPORTANCE_LOSS_CHANGE = f"""
WITH RECURSIVE {CONTRIBUTIONS_CTE}
SELECT feature,
       sqrt(avg((prediction - shap - ct) ** 2)) - sqrt(avg((prediction - ct) ** 2)) AS loss_change
FROM features LEFT JOIN (FROM contributions JOIN predictions USING (contract_id)) USING (feature)
GROUP BY feature
"""

IMPORTANCE_SHAP = f"""
WITH RECURSIVE {RANKED_CONTRIBUTIONS_CTE} SELECT feature, size AS shap, position FROM positions
"""

ANNOTATE_FEATURES = f"""
SELECT feature, native, coalesce(arg_max(label, entry_no), feature) AS label,
       arg_max(feature_group, entry_no) AS feature_group,
       coalesce(arg_max(note, entry_no), '—') AS note
FROM ({IMPORTANCE_NATIVE}) LEFT JOIN feature_catalog USING (feature)
GROUP BY feature, native
"""
