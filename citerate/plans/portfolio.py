"""Jobs that load a portfolio, estimate the cost of a recalibration and apply it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.operators.pricing import lapses, recalibration
from citerate.operators.pricing.bands import TARGET_RATIO, Bands, compute_band_totals
from citerate.runtime import materialize, ensure_parallelism
from citerate.sources import contract_csv
from citerate.sources.stored import ROWS, StoredTable, write_report
from citerate.sources.tables import require_schema

QUARANTINE = "quarantine"

_CONTRACT_KEY = ["contract_id"]


def load_contracts(
    spark: SparkSession, source: DataFrame | str, output: str
) -> DataFrame:
    """Load CSV files, or a DataFrame of CSV lines, into the typed contracts table at ``output``.

    Rejected lines go to the table's ``quarantine`` part with their file name, line id and reason.
    """
    lines = (
        contract_csv.read_csv_lines(spark, source)
        if isinstance(source, str)
        else source
    )
    lines = ensure_parallelism(require_schema(lines, "contract_lines"))
    parsed = materialize(contract_csv.parse_lines(lines))
    contracts = contract_csv.get_latest_contracts(parsed)
    table = StoredTable(spark, output)
    table.write(
        {ROWS: contracts, QUARANTINE: contract_csv.get_rejected_lines(parsed)}, since=0
    )
    return table.read(contracts.schema)


def write_recalibration_table(
    contracts: DataFrame,
    output: str,
    bands: Bands = Bands(),
    target: float = TARGET_RATIO,
) -> DataFrame:
    """Write the cost of the premium cap per band, followed by a total row."""
    report = recalibration.build_recalibration_table(
        compute_band_totals(contracts, bands), target
    )
    return write_report(report, output, _band_order(bands))


def write_business_case(
    contracts: DataFrame,
    output: str,
    bands: Bands = Bands(),
    target: float = TARGET_RATIO,
    lifetime_years: float = recalibration.LIFETIME_YEARS,
) -> DataFrame:
    """Write the cost and return of the premium cap per band, followed by a total row."""
    report = recalibration.business_case(
        compute_band_totals(contracts, bands), target, lifetime_years
    )
    return write_report(report, output, _band_order(bands))


def write_retention_forecast(
    contracts: DataFrame,
    output: str,
    bands: Bands = Bands(),
    target: float = TARGET_RATIO,
) -> DataFrame:
    """Fit lapses against the price ratio and write the cap's retention forecast per band."""
    lapse_response = lapses.fit_lapse_response(contracts)
    forecast = lapses.forecast_retention(contracts, lapse_response, bands, target)
    return write_report(forecast, output, _band_order(bands))


def apply_recalibration(
    contracts: DataFrame,
    output: str,
    bands: Bands = Bands(),
    target: float = TARGET_RATIO,
) -> DataFrame:
    """Upsert capped premiums into the copy of the portfolio at ``output`` and return that copy.

    The original premium is preserved in ``old_ptf``. New premiums are always computed from
    ``contracts``, never from the copy, and only changed rows are upserted. Reruns are therefore
    idempotent, and a run with a different target replaces the previous cap.
    """
    table = StoredTable(contracts.sparkSession, output)
    baseline = contracts.withColumns(
        {"old_ptf": F.col("prime_ptf"), "repriced": F.lit(False)}
    )
    if not table.commits():
        table.replace(baseline)
    stored = table.latest(_CONTRACT_KEY, baseline.schema)
    prior_caps = stored.filter("repriced").select(
        *_CONTRACT_KEY, F.col("prime_ptf").alias("merged_ptf")
    )
    changes = (
        recalibration.reprice(baseline, bands, target)
        .join(prior_caps, _CONTRACT_KEY, "left")
        .filter(
            ~F.when(F.col("repriced"), F.col("new_ptf")).eqNullSafe(F.col("merged_ptf"))
        )
        .withColumn("prime_ptf", F.col("new_ptf"))
    )
    table.upsert(changes.select(*baseline.columns), _CONTRACT_KEY)
    return table.latest(_CONTRACT_KEY, baseline.schema)


def _band_order(bands: Bands) -> Column:
    return F.array_position(F.lit([*bands.labels, recalibration.TOTAL]), F.col("band"))
