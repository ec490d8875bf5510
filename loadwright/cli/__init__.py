"""Command-line interface for running jobs from `spark-submit` or a scheduler.

Master, catalog and resource settings come from the Spark configuration.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadwright.cli import loads, publishing, reports, streams, upkeep
from loadwright.cli.options import Commands


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="loadwright", description=__doc__)
    commands = Commands(parser)
    for module in (loads, streams, upkeep, publishing, reports):
        module.add_commands(commands)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadwright").setLevel(logging.INFO)
    options.run(SparkSession.builder.getOrCreate(), options)
