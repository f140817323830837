"""DuckDB SQL for contract loading, rating and feature preparation."""

# Schema of the CSV export, in column order.
_COLUMN_TYPES = {
    "contract_id": "BIGINT",
    "agence_id": "BIGINT",
    "age_conducteur": "INT",
    "anciennete": "INT",
    "majoration": "INT",
    "canal": "VARCHAR",
    "zone_geo": "INT",
    "formule": "VARCHAR",
    "puissance": "INT",
    "usage": "VARCHAR",
    "freq_sinistre": "DOUBLE",
    "nb_sinistres_3ans": "INT",
    "nb_conducteurs": "INT",
    "ct": "DOUBLE",
    "prime_an": "DOUBLE",
    "prime_ptf": "DOUBLE",
    "resilie": "BOOLEAN",
}
_LITERAL_PATTERNS = {
    "BIGINT": "-?[0-9]+",
    "INT": "-?[0-9]+",
    "DOUBLE": r"-?[0-9]{1,308}(\.[0-9]+)?",
    "BOOLEAN": "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]",
    "VARCHAR": "(?s).*",
}
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_RECORD_PATTERN = ",".join([_FIELD_PATTERN] * len(_COLUMN_TYPES))
_TYPE_ERROR_CASES = " ".join(
    f"WHEN {name} IS NOT NULL AND NOT (regexp_full_match({name}, '{_LITERAL_PATTERNS[dtype]}') "
    f"AND try_cast({name} AS {dtype}) IS NOT NULL) THEN '{name} is not a valid {dtype.lower()}'"
    for name, dtype in _COLUMN_TYPES.items()
)
_CAST_EXPRS = ", ".join(
    f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in _COLUMN_TYPES.items()
)

_WITH_VALIDATED_LINES = rf"""
WITH matched AS (
    SELECT line_id, line, unnest(regexp_extract(line, '^{_RECORD_PATTERN}$', {list(_COLUMN_TYPES)}))
    FROM (SELECT line_id, regexp_replace(raw_line, '\r$', '') AS line FROM contract_lines)
    WHERE line <> '' AND split_part(line, ',', 1) NOT IN ('contract_id', '"contract_id"')),
unquoted AS (
    SELECT line_id, line, nullif(replace(
        regexp_replace(COLUMNS(* EXCLUDE (line_id, line)), '(?s)^"(.*)"$', '\1'), '""', '"'), '')
    FROM matched),
judged AS (
    SELECT *,
           CASE WHEN NOT regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
                THEN 'a quote is left open or misplaced'
                WHEN NOT regexp_full_match(line, '{_RECORD_PATTERN}')
                THEN 'the line does not have 17 fields'
                WHEN contract_id IS NULL THEN 'contract_id is missing' {_TYPE_ERROR_CASES} END AS reason
    FROM unquoted)"""

LOAD_CONTRACTS_CSV = f"""{_WITH_VALIDATED_LINES}
FROM (SELECT {_CAST_EXPRS}, line_id FROM judged WHERE reason IS NULL)
QUALIFY line_id = max(line_id) OVER (PARTITION BY contract_id)
"""

REJECTED_CONTRACT_LINES = f"""{_WITH_VALIDATED_LINES}
SELECT file_name, line_id, reason, raw_line
FROM judged JOIN contract_lines USING (line_id) WHERE reason IS NOT NULL
"""

PROFILE_CONTRACTS = """
SELECT * EXCLUDE (agence_id, prime_an, prime_ptf, resilie),
       count(*) OVER () AS n_contracts, avg(ct) OVER () AS mean_ct
FROM motor_contracts ORDER BY contract_id LIMIT 8
"""

RATE_PREMIUM = """
SELECT contract_id,
       CASE WHEN total < 120 THEN 120 WHEN total > 1500 THEN 1500 ELSE total END AS rated_premium
FROM (
    SELECT contract_id,
           200 + 1.8 * age_conducteur + 15.0 * puissance + 20.0 * zone_geo + 5.0 * majoration
               + 40 * freq_sinistre + if(formule = 'Tous Risques', 30, 0) AS total
    FROM motor_contracts)
"""

RATE_CT = """
SELECT contract_id,
       round_even(CASE WHEN ratio < 0.85 THEN 0.85 WHEN ratio > 1.6 THEN 1.6 ELSE ratio END, 4)
           AS rated_ct
FROM (
    SELECT contract_id,
           1.12 - 0.004 * anciennete + 0.0015 * abs(age_conducteur - 45.0) + 0.0025 * majoration
               + 0.008 * (zone_geo - 3.0) + 0.04 * freq_sinistre + 0.008 * nb_sinistres_3ans
               + 0.005 * (nb_conducteurs - 1.0)
               + if(age_conducteur >= 80, 0.06 + 0.003 * (age_conducteur - 80.0), 0)
               + CASE canal WHEN 'Direct' THEN -0.02 WHEN 'Courtier' THEN 0.015 ELSE 0 END
               + CASE formule WHEN 'Tous Risques' THEN 0.01 WHEN 'Tiers' THEN -0.005 ELSE 0 END
               + if(usage = 'Trajet', 0.012, 0) AS ratio
    FROM motor_contracts)
"""

PREPARE_FEATURES = """
SELECT contract_id, age_conducteur, anciennete, majoration, zone_geo, puissance, freq_sinistre,
       nb_sinistres_3ans, nb_conducteurs, coalesce(canal, 'None') AS canal,
       coalesce(formule, 'None') AS formule, coalesce(usage, 'None') AS usage,
       age_conducteur::BIGINT * anciennete AS age_x_anciennete,
       majoration::BIGINT * anciennete AS maj_x_anciennete,
       if(age_conducteur >= 80, 1, 0) AS is_80plus, ct
FROM motor_contracts
"""
