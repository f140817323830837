"""Run the main jobs from a shell or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from citerate.functions.hits import listing
from citerate.operators.pricing.bands import TARGET_RATIO
from citerate.operators.pricing.recalibration import LIFETIME_YEARS
from citerate.plans import answering, indexing, portfolio, price_drivers, search
from citerate.runtime import get_session, scratch_folder
from citerate.settings import Settings
from citerate.sources.stored import StoredTable, read_parquet_or_stored_table
from citerate.sources.tables import SCHEMAS, empty_frame, require_schema


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "questions", None) and not options.output:
        parser.error("--questions needs --output")
    if getattr(options, "approximate", False):
        options.settings = replace(options.settings, approximate=True)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("citerate").setLevel(logging.INFO)
    options.job(get_session(), options)


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index the configured folder."""
    index = indexing.index_folder(spark, options.settings)
    print(
        f"{index.rows().count()} chunks stored, {index.quarantine().count()} files unreadable"
    )


def _cells(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the cells that approximate searches need. Indexing keeps them filled from then on."""
    index = search.build_approximate_index(
        spark, options.settings, n_cells=options.count
    )
    cells = index.cells(options.settings.encoder)
    print(f"{len(cells)} cells trained, of which a search probes {cells.n_probe}")


def _search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find the closest passages for one question or a table of them."""
    questions = _questions(spark, options)
    if options.output:
        StoredTable(spark, options.output).replace(
            search.search_index(questions, options.settings)
        )
    else:
        results = search.open_retriever(spark, options.settings).with_hits(questions)
        print(results.select(listing("hits")).first()[0] or "no hits")


def _ask(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer one question or a table of them, with sources."""
    output = options.output or scratch_folder(spark, "answer")
    answers = answering.answer_questions(
        _questions(spark, options), options.settings, output
    )
    if not options.output:
        for row in answers.take(1):
            print(
                row.error or row.answer,
                *(f"- {source}" for source in row.sources),
                sep="\n",
            )


def _renew(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ask again those stored questions whose answers the index has outdated."""
    answers = answering.update_stale_answers(spark, options.settings, options.answers)
    print(f"{answers.filter('stale').count()} answers renewed")


def _chat(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer the conversations in a message log, with memory."""
    answering.chat(
        read_parquet_or_stored_table(spark, options.log),
        options.settings,
        options.output,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV exports into a typed contracts table."""
    contracts = portfolio.load_contracts(spark, options.csv, options.output)
    rejected = StoredTable(spark, options.output).read(part=portfolio.QUARANTINE)
    print(f"{contracts.count()} contracts loaded, {rejected.count()} lines set aside")


def _analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit a model of the price ratio and rank what drives it."""
    catalog = empty_frame(spark, SCHEMAS["feature_catalog"])
    if options.catalog:
        catalog = require_schema(
            read_parquet_or_stored_table(spark, options.catalog), "feature_catalog"
        )
    price_drivers.analyse_price_drivers(
        _read_contracts(spark, options), catalog, options.output
    )
    StoredTable(spark, f"{options.output}/ranking").read().show(truncate=False)


def _recalibrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Work out the cost and return of capping the price ratio of the oldest age bands."""
    contracts = _read_contracts(spark, options)
    output = options.output
    target = options.target
    portfolio.write_recalibration_table(
        contracts, f"{output}/cost", target=target
    ).show()
    portfolio.write_business_case(
        contracts,
        f"{output}/business_case",
        target=target,
        lifetime_years=options.lifetime,
    ).show()
    portfolio.write_retention_forecast(
        contracts, f"{output}/retention", target=target
    ).show()


def _read_contracts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return require_schema(
        read_parquet_or_stored_table(spark, options.contracts), "motor_contracts"
    )


def _questions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.questions:
        return read_parquet_or_stored_table(spark, options.questions)
    return spark.createDataFrame(
        pa.table({"query_id": [0], "question": [options.question]})
    )


def _settings(path: str) -> Settings:
    try:
        return Settings.from_file(path)
    except (OSError, ImportError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="citerate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    job_parsers = {}
    for job in (
        _index,
        _cells,
        _search,
        _ask,
        _renew,
        _chat,
        _load,
        _analyse,
        _recalibrate,
    ):
        job_parsers[job] = subparsers.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__
        )
        job_parsers[job].set_defaults(job=job)
    for job in (_index, _cells, _search, _ask, _renew, _chat):
        job_parsers[job].add_argument(
            "settings", type=_settings, help="a TOML file of settings"
        )
    job_parsers[_cells].add_argument(
        "--count", type=int, help="by default the root of the row count"
    )
    for job in (_search, _ask, _renew, _chat):
        job_parsers[job].add_argument(
            "--approximate", action="store_true", help="probe the nearest cells"
        )
    for job in (_search, _ask):
        question_group = job_parsers[job].add_mutually_exclusive_group(required=True)
        question_group.add_argument("--question", help="one question")
        question_group.add_argument(
            "--questions", help="a table of query_id and question"
        )
        job_parsers[job].add_argument(
            "--output", help="store the result here instead of printing it"
        )
    job_parsers[_renew].add_argument("answers", help="the output of an earlier ask")
    job_parsers[_chat].add_argument(
        "log", help="a table of conv_id, turn, role and text"
    )
    job_parsers[_load].add_argument("csv", help="a CSV file or a folder of them")
    for job in (_analyse, _recalibrate):
        job_parsers[job].add_argument("contracts", help="the contracts table")
    for job in (_chat, _load, _analyse, _recalibrate):
        job_parsers[job].add_argument("output", help="where to store the results")
    job_parsers[_analyse].add_argument(
        "--catalog", help="a table of feature labels, groups and notes"
    )
    job_parsers[_recalibrate].add_argument("--target", type=float, default=TARGET_RATIO)
    job_parsers[_recalibrate].add_argument(
        "--lifetime", type=float, default=LIFETIME_YEARS, help="years"
    )
    return parser
