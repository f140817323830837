"""DuckDB SQL for the imported model's predictions and SHAP values."""

from citerate.operators.pricing.features import CONTRACT_INPUTS
from citerate.queries.portfolio_sql import PREPARE_FEATURES

_FEATURE_NAMES = list(CONTRACT_INPUTS.features)
_NUMERIC_EXPRS = ", ".join(
    name if name in CONTRACT_INPUTS.numeric else "NULL" for name in _FEATURE_NAMES
)
_CATEGORICAL_EXPRS = ", ".join(
    name if name in CONTRACT_INPUTS.categorical else "NULL" for name in _FEATURE_NAMES
)

FEATURES_CTE = f"""
features AS (SELECT unnest({_FEATURE_NAMES}) AS feature, generate_subscripts({_FEATURE_NAMES}, 1) AS feature_no),
feature_values AS (
    SELECT contract_id, unnest({_FEATURE_NAMES}) AS feature, unnest([{_NUMERIC_EXPRS}]) AS number,
           unnest([{_CATEGORICAL_EXPRS}]) AS category
    FROM ({PREPARE_FEATURES}))"""

# Each split in a tree is assigned a bit. "turns" holds a bitmask of the splits where a contract
# goes left, and "steps" lists the splits on the path to each leaf with the branch taken.
PREDICTIONS_CTE = f"""{FEATURES_CTE},
splits AS (
    SELECT *, 1::BIGINT << (row_number() OVER (PARTITION BY tree_id ORDER BY node_id) - 1) AS bit
    FROM tree_nodes WHERE feature <> ''),
turns AS MATERIALIZED (
    SELECT contract_id, tree_id,
           bit_or(if(if(category IS NULL, coalesce(number <= threshold, true),
                        list_contains(left_categories, category)), bit, 0)) AS lefts
    FROM feature_values JOIN splits USING (feature) GROUP BY ALL),
leaves AS (
    SELECT tree_id, node_id AS leaf_id, cover, weight * value AS output
    FROM tree_nodes WHERE feature = ''),
climb(tree_id, leaf_id, node_id, cover, feature, bit, wanted, share) AS (
    SELECT tree_id, leaf_id, leaf_id, cover, '', 0::BIGINT, 0::BIGINT, 1::DOUBLE FROM leaves
    UNION ALL
    SELECT s.tree_id, leaf_id, s.node_id, s.cover, s.feature, s.bit,
           if(c.node_id = left_id, s.bit, 0), c.cover / s.cover
    FROM climb AS c JOIN splits AS s ON c.tree_id = s.tree_id AND c.node_id IN (left_id, right_id)),
steps AS (FROM climb WHERE feature <> ''),
paths AS (
    SELECT tree_id, leaf_id, output, bit_or(bit) AS bits, bit_or(wanted) AS wanted,
           product(share) AS share
    FROM climb JOIN leaves USING (tree_id, leaf_id) GROUP BY ALL),
outputs AS (
    SELECT contract_id, tree_id, output FROM turns JOIN paths USING (tree_id)
    WHERE lefts & bits = wanted
    UNION ALL
    SELECT contract_id, tree_id, output FROM motor_contracts JOIN paths ON bits = 0),
predictions AS (
    SELECT contract_id, agence_id, ct, sum(output) AS prediction
    FROM outputs JOIN motor_contracts USING (contract_id) GROUP BY ALL)"""

# Shapley formula, summed over all subsets of a leaf's features. "agreed" and "known" are bitmasks.
CONTRIBUTIONS_CTE = f"""{PREDICTIONS_CTE},
players AS (
    SELECT tree_id, leaf_id, count(*) AS n, list(feature ORDER BY feature) AS names,
           list(bits ORDER BY feature) AS bits, list(wanted ORDER BY feature) AS wanted,
           list(share ORDER BY feature) AS shares
    FROM (
        SELECT tree_id, leaf_id, feature, bit_or(bit) AS bits, bit_or(wanted) AS wanted,
               product(share) AS share
        FROM steps GROUP BY ALL)
    GROUP BY ALL),
leaf_contributions AS MATERIALIZED (
    SELECT tree_id, leaf_id, agreed, names[i + 1] AS feature,
           sum(output * factorial(bit_count(known)) * factorial((n - bit_count(known) - 1)::INT)
               / factorial(n::INT) * (((agreed >> i) & 1) - shares[i + 1])
               * list_product(list_transform(range(n), lambda j:
                   if(j = i OR (known >> j) & 1 = 1, 1, shares[j + 1])))) AS amount
    FROM players JOIN leaves USING (tree_id, leaf_id)
    JOIN range(6) AS player(i) ON i < n
    JOIN (
        FROM range(64) AS a(agreed) JOIN range(64) AS k(known) ON known & agreed = known
    ) ON agreed < 1 << n AND (known >> i) & 1 = 0
    GROUP BY ALL),
agreements AS (
    SELECT contract_id, tree_id, leaf_id,
           {" + ".join(f"if(lefts & bits[{i + 1}] = wanted[{i + 1}], {2**i}, 0)" for i in range(6))}
               AS agreed
    FROM turns JOIN players USING (tree_id)),
contributions AS MATERIALIZED (
    SELECT contract_id, feature, feature_no, number, category, coalesce(shap, 0) AS shap
    FROM feature_values JOIN features USING (feature)
    LEFT JOIN (
        SELECT contract_id, feature, sum(amount::DECIMAL(38, 24))::DOUBLE AS shap
        FROM agreements JOIN leaf_contributions USING (tree_id, leaf_id, agreed) GROUP BY ALL
    ) USING (contract_id, feature))"""

_METRIC_EXPRS = """
    count(*) AS n_contracts, avg(abs(prediction - ct)) AS mae,
    sqrt(avg((prediction - ct) ** 2)) AS rmse,
    if(min(ct) < max(ct), 1 - avg((prediction - ct) ** 2) / var_pop(ct), NULL) AS r2"""

PREDICT_CT = (
    f"WITH RECURSIVE {PREDICTIONS_CTE} SELECT contract_id, prediction FROM predictions"
)

REGRESSION_METRICS = f"""
WITH RECURSIVE {PREDICTIONS_CTE} SELECT {_METRIC_EXPRS} FROM predictions WHERE ct IS NOT NULL
"""

METRICS_STREAM = f"""
WITH RECURSIVE {PREDICTIONS_CTE}
SELECT agence_id, {_METRIC_EXPRS} FROM predictions WHERE ct IS NOT NULL GROUP BY agence_id
"""

BEST_ITERATION = f"""
WITH RECURSIVE {PREDICTIONS_CTE},
curve AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY tree_id)::INT AS n_trees, avg(abs(so_far - ct)) AS mae
    FROM (
        SELECT tree_id, ct, sum(output) OVER (PARTITION BY contract_id ORDER BY tree_id) AS so_far
        FROM outputs JOIN motor_contracts USING (contract_id) WHERE ct IS NOT NULL)
    GROUP BY tree_id),
tried(n_trees, mae, best, best_mae) AS (
    SELECT n_trees, mae, n_trees, mae FROM curve WHERE n_trees = 1
    UNION ALL
    SELECT c.n_trees, c.mae, if(c.mae < best_mae, c.n_trees, best), least(c.mae, best_mae)
    FROM tried AS t JOIN curve AS c ON c.n_trees = t.n_trees + 1 AND t.n_trees - best < 50)
SELECT n_trees, mae, n_trees = max(best) OVER () AS is_best, n_trees <= max(best) OVER () AS kept
FROM tried
"""

SHAP_VALUES = f"""
WITH RECURSIVE {CONTRIBUTIONS_CTE}
SELECT contract_id, list(shap ORDER BY feature_no) AS phi,
       (SELECT sum(output * share) FROM paths) AS bias
FROM contributions GROUP BY contract_id
"""

SCORE_STREAM = f"""
WITH RECURSIVE {CONTRIBUTIONS_CTE}
SELECT contract_id, prediction, ct - prediction AS residual, feature AS top_feature,
       shap AS top_shap
FROM predictions JOIN contributions USING (contract_id)
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY abs(shap) DESC, feature_no) = 1
"""
