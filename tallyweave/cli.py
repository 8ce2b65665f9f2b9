"""Command-line interface. Every command prints one JSON line and exits with 0 on success and 1 on failure."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallyweave import commands
from tallyweave.jobs import citations, stars, tables, words
from tallyweave.jobs.steps import JobResult
from tallyweave.plans import reports
from tallyweave.session import build_session
from tallyweave.storage import scratch

logger = logging.getLogger(__name__)

COMMANDS: dict[str, Callable[..., JobResult]] = {
    "word-count": words.word_count_job,
    "clean-word-count": words.clean_word_count_job,
    "lines-per-file": words.lines_per_file_job,
    "clean-citations": citations.citation_cleanup_job,
    "citing-lists": citations.citing_lists_job,
    "citation-counts": citations.citation_counts_job,
    "count-histogram": citations.count_histogram_job,
    "counts-to-histogram": citations.counts_to_histogram_job,
    "histogram-table": citations.histogram_table_job,
    "generate-stars": stars.generate_stars_job,
    "load-stars": stars.load_stars_job,
    "closest-stars": stars.closest_stars_job,
    "rank-stars": stars.rank_stars_job,
    "table-inventory": tables.table_inventory_job,
    "export-stars": commands.export_stars_job,
    "sort-stars": commands.sort_stars_job,
    "merge-word-counts": commands.merge_word_counts_job,
    "merge-citation-counts": commands.merge_citation_counts_job,
    "merge-edges": commands.merge_edges_job,
    "merge-star-readings": commands.merge_star_readings_job,
    "stream": commands.stream_job,
    "report": commands.report_job,
}

_CHOICES = {"report": sorted(reports()), "stream": sorted(commands.STREAMS)}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = vars(_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session(f"tallyweave {command}")
    try:
        with scratch.scope(spark):
            counters = COMMANDS[command](spark, **args).counters
    except Exception as error:
        logger.exception("%s failed", command)
        print(
            json.dumps(
                {
                    "job": command,
                    "status": "failed",
                    "error": str(error).partition("\n")[0],
                }
            )
        )
        return 1
    print(json.dumps({"job": command, "status": "succeeded", "counters": counters}))
    return 0


def _parser() -> argparse.ArgumentParser:
    """Build the parser from job signatures: required parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(prog="tallyweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            command, help=description.splitlines()[0], description=description
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            option = f"--{name.replace('_', '-')}"
            arg_type = int if parameter.annotation in (int, int | None) else str
            if parameter.default is parameter.empty:
                choices = _CHOICES.get(name)
                subparser.add_argument(
                    name,
                    type=arg_type,
                    choices=choices,
                    metavar=name,
                    help=", ".join(choices or []),
                )
            elif parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option,
                    type=arg_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser
