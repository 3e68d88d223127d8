"""Run one step of corpus preparation with production settings, and write its result as Parquet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starload.llm import queries
from starload.llm.exact_dedup import drop_exact_duplicates
from starload.llm.fingerprints import with_fingerprints
from starload.llm.near_dedup import drop_near_duplicates
from starload.llm.substring_dedup import remove_repeated_passages
from starload.session import build_session
from starload.sources.outputs import publish

# Steps read any documents table. All but the last also output one, so they can be chained.
STEPS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "drop-exact-duplicates": drop_exact_duplicates,
    "drop-near-duplicates": drop_near_duplicates,
    "cut-repeated-passages": remove_repeated_passages,
    "fingerprint": with_fingerprints,
    "pack": queries.pack_documents,
}
# Reports read a directory of corpus tables and output results keyed by document ID.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "quality-scores": queries.quality_scores,
    "toxicity-scores": queries.toxicity_scores,
    "exact-duplicates": queries.exact_duplicates,
    "near-duplicates": queries.near_duplicates,
    "source-mixture": queries.source_mixture,
    "shard-places": queries.shard_places,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, publishing its output only once it is fully written."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    if args.command in STEPS:
        result_df = STEPS[args.command](spark.read.parquet(args.documents))
    else:
        result_df = REPORTS[args.command](spark, args.corpus)
    publish(result_df, args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m starload.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    command_groups = [
        (STEPS, "--documents", "a Parquet table with doc_id and text"),
        (
            REPORTS,
            "--corpus",
            "a folder with documents.parquet and, for scores, labels.parquet",
        ),
    ]
    for jobs, input_flag, input_help in command_groups:
        for name, job in jobs.items():
            summary = job.__doc__.partition("\n")[0]
            subparser = subparsers.add_parser(
                name, help=summary, description=job.__doc__
            )
            subparser.add_argument(input_flag, required=True, help=input_help)
            subparser.add_argument(
                "--output", required=True, help="the folder for the result"
            )
    return parser
