"""CLI entry point: `python -m shelfmeter COMMAND ...`, or `shelfmeter/__main__.py` with spark-submit."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from shelfmeter.cli.arguments import build_parser
from shelfmeter.session import job_session

log = logging.getLogger("shelfmeter")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 2 if its arguments, settings, inputs or targets are invalid."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(job_session("shelfmeter"), args)
    except (ValueError, OSError, AnalysisException) as error:
        log.error("%s", error)
        return 2
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(100, truncate=80)
    return 0
