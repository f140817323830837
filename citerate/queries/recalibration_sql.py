"""DuckDB SQL for the recalibration queries."""

_BAND_EXPR = """
    CASE WHEN age_conducteur BETWEEN 81 AND 85 THEN '81-85'
         WHEN age_conducteur BETWEEN 86 AND 90 THEN '86-90'
         WHEN age_conducteur BETWEEN 91 AND 95 THEN '91-95' END"""

_PRICED_CTE = f"""
priced AS (
    SELECT contract_id, agence_id, {_BAND_EXPR} AS band, prime_an::DECIMAL(18, 2) AS an,
           prime_ptf::DECIMAL(18, 2) AS ptf
    FROM motor_contracts WHERE prime_an IS NOT NULL AND prime_ptf IS NOT NULL),
sums AS (
    SELECT band, count(*) AS n_contracts, sum(an) AS an, sum(ptf) AS ptf FROM priced GROUP BY band),
kept AS (FROM sums WHERE band IS NOT NULL AND an > 0 AND ptf > 1.25 * an)"""

_REVENUE_EXPR = "(SELECT nullif(sum(ptf), 0) FROM priced)"

ASSIGN_BANDS = (
    f"SELECT contract_id, age_conducteur, {_BAND_EXPR} AS band FROM motor_contracts"
)

BAND_SUMMARY = f"""
WITH {_PRICED_CTE}
SELECT band, n_contracts, an::DOUBLE AS sum_an, ptf::DOUBLE AS sum_ptf,
       ptf / nullif(an, 0) AS current_ct, an > 0 AND ptf > 1.25 * an AS over_target
FROM sums WHERE band IS NOT NULL
"""

LAPSE_COMPARISON = f"""
SELECT band, count(resilie) FILTER (own = band) AS n_band,
       avg(resilie::INT) FILTER (own = band) AS lapse_rate,
       count(resilie) FILTER (own IS DISTINCT FROM band) AS n_rest,
       avg(resilie::INT) FILTER (own IS DISTINCT FROM band) AS rest_rate,
       lapse_rate - rest_rate AS excess
FROM (VALUES ('81-85'), ('86-90'), ('91-95')) AS bands(band)
LEFT JOIN (SELECT resilie, {_BAND_EXPR} AS own FROM motor_contracts) ON resilie IS NOT NULL
GROUP BY band
"""

RECALIBRATION_TABLE = f"""
WITH {_PRICED_CTE}
SELECT band, n_contracts::BIGINT AS n_contracts, an::DOUBLE AS sum_an,
       ptf / nullif(an, 0) AS current_ct, ptf::DOUBLE AS sum_ptf, 1.25::DOUBLE AS target_ct,
       (1.25 * an)::DOUBLE AS target_ptf, (ptf - 1.25 * an)::DOUBLE AS loss,
       100 * (ptf - 1.25 * an) / {_REVENUE_EXPR} AS loss_pct
FROM (
    FROM kept
    UNION ALL
    SELECT 'TOTAL', coalesce(sum(n_contracts), 0), coalesce(sum(an), 0), coalesce(sum(ptf), 0)
    FROM kept)
"""

RECALIBRATION_BUSINESS_CASE = f"""
WITH by_band AS (
    SELECT band, n_contracts, sum_an, loss, loss_pct, lapse_rate, rest_rate,
           n_contracts * greatest(coalesce(excess, 0), 0) AS saved,
           coalesce(saved * sum_an / nullif(n_contracts, 0) * 3, 0) AS worth
    FROM ({RECALIBRATION_TABLE}) LEFT JOIN ({LAPSE_COMPARISON}) USING (band))
SELECT * EXCLUDE (saved, worth), if(band = 'TOTAL', sum(saved) OVER (), saved) AS retained,
       if(band = 'TOTAL', sum(worth) OVER (), worth) AS gain, gain / nullif(loss, 0) AS roi
FROM by_band
"""

PHASED_RECALIBRATION = f"""
WITH {_PRICED_CTE},
years(year_no, target_ct) AS (VALUES (1, 1.28), (2, 1.25)),
losses AS (
    SELECT year_no, band, target_ct, greatest(ptf - target_ct * an, 0) AS lost
    FROM years JOIN kept ON an > 0),
with_totals AS (
    FROM losses
    UNION ALL
    SELECT year_no, 'TOTAL', target_ct, coalesce(sum(lost), 0)
    FROM years LEFT JOIN losses USING (year_no, target_ct) GROUP BY ALL)
SELECT *, if(band = 'TOTAL', loss_pct < 2, NULL) AS tenable
FROM (
    SELECT year_no, band, target_ct::DOUBLE AS target_ct, lost::DOUBLE AS loss,
           (lost - lag(lost, 1, 0) OVER (PARTITION BY band ORDER BY year_no))::DOUBLE AS added_loss,
           100 * lost / {_REVENUE_EXPR} AS loss_pct
    FROM with_totals)
"""

RECALIBRATION_BY_AGENCY = f"""
WITH {_PRICED_CTE},
by_agency AS (
    SELECT agence_id, band, count(*) AS n, sum(an) AS an, sum(ptf) AS ptf,
           sum(sum(ptf)) OVER (PARTITION BY agence_id) AS revenue
    FROM priced GROUP BY agence_id, band)
SELECT agence_id, coalesce(band, 'TOTAL') AS band, sum(n)::BIGINT AS n_contracts,
       sum(an)::DOUBLE AS sum_an, sum(ptf)::DOUBLE AS sum_ptf, sum(ptf) / sum(an) AS current_ct,
       sum(ptf - 1.25 * an)::DOUBLE AS loss,
       100 * sum(ptf - 1.25 * an) / nullif(max(revenue), 0) AS loss_pct
FROM by_agency WHERE by_agency.band IS NOT NULL AND an > 0 AND ptf > 1.25 * an
GROUP BY agence_id, ROLLUP (by_agency.band)
"""

RECALIBRATION_SENSITIVITY = f"""
WITH {_PRICED_CTE},
by_target AS (
    SELECT target_pct::INT AS target_pct, count(band)::INT AS n_bands,
           coalesce(sum(n_contracts), 0)::BIGINT AS n_contracts,
           coalesce(sum(ptf - target_pct * an * 0.01), 0)::DOUBLE AS loss,
           coalesce(sum(greatest(coalesce(excess, 0), 0) * an), 0) AS yearly_gain
    FROM range(120, 136) AS targets(target_pct)
    LEFT JOIN (FROM sums JOIN ({LAPSE_COMPARISON}) USING (band))
      ON an > 0 AND 100 * ptf > target_pct * an
    GROUP BY ALL)
SELECT target_pct, lifetime_years, n_bands, n_contracts, loss, 100 * loss / {_REVENUE_EXPR} AS loss_pct,
       yearly_gain * lifetime_years AS gain, yearly_gain * lifetime_years / nullif(loss, 0) AS roi
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS lifetime_years FROM by_target)
"""

FIT_LAPSE_RESPONSE = f"""
WITH RECURSIVE {_PRICED_CTE},
newton(step, a, b) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE FROM motor_contracts
    HAVING min(ct) FILTER (resilie) < max(ct) FILTER (NOT resilie)
       AND min(ct) FILTER (NOT resilie) < max(ct) FILTER (resilie)
    UNION ALL
    SELECT step + 1, a + (h2 * g0 - h1 * g1) / (h0 * h2 - h1 * h1),
           b + (h0 * g1 - h1 * g0) / (h0 * h2 - h1 * h1)
    FROM (
        SELECT step, a, b, sum(resilie::INT - p) AS g0, sum((resilie::INT - p) * ct) AS g1,
               sum(p - p * p) AS h0, sum((p - p * p) * ct) AS h1, sum((p - p * p) * ct * ct) AS h2
        FROM (
            SELECT *, 1 / (1 + exp(least(-a - b * ct, 700))) AS p
            FROM newton JOIN motor_contracts ON step < 50 AND ct + resilie::INT IS NOT NULL)
        GROUP BY step, a, b)),
fit AS (SELECT arg_max(a, step) AS a, arg_max(b, step) AS b FROM newton),
repriced AS (
    SELECT unnest([band, 'TOTAL']) AS band, ct, ct * 1.25 / (kept.ptf / kept.an) AS new_ct
    FROM motor_contracts JOIN priced USING (contract_id) JOIN kept USING (band)
    UNION ALL
    SELECT 'TOTAL', NULL, NULL)
SELECT band, count(ct) AS n_contracts, a AS intercept, b AS slope,
       coalesce(sum(1 / (1 + exp(-a - b * ct))), a - a) AS lapses_before,
       coalesce(sum(1 / (1 + exp(-a - b * new_ct))), a - a) AS lapses_after,
       lapses_before - lapses_after AS retained
FROM (SELECT *, (SELECT a FROM fit) AS a, (SELECT b FROM fit) AS b FROM repriced)
GROUP BY band, a, b
"""

APPLY_RECALIBRATION = f"""
WITH {_PRICED_CTE}
SELECT contract_id, band_ct IS NOT NULL AS repriced, prime_ptf AS old_ptf,
       coalesce(prime_ptf * 1.25 / band_ct, prime_ptf) AS new_ptf
FROM motor_contracts
LEFT JOIN (
    SELECT contract_id, kept.ptf / kept.an AS band_ct FROM priced JOIN kept USING (band)
) USING (contract_id)
"""

RECALIBRATION_STREAM = f"""
WITH {_PRICED_CTE}
SELECT *, 100 * loss / {_REVENUE_EXPR} AS loss_pct
FROM (
    SELECT coalesce(band, 'other') AS band, sums.n_contracts, sums.an::DOUBLE AS sum_an,
           sums.ptf::DOUBLE AS sum_ptf, sums.ptf / nullif(sums.an, 0) AS current_ct,
           coalesce(kept.ptf - 1.25 * kept.an, 0)::DOUBLE AS loss
    FROM sums LEFT JOIN kept USING (band))
"""
