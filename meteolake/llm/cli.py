"""Run the corpus operators from a shell: `python -m meteolake.llm <command> --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meteolake.llm import fixity, queries
from meteolake.llm.warc import read_replicas
from meteolake.runtime import build_session

_QUERIES = (
    queries.rendezvous_shards,
    queries.benchmark_contamination,
    queries.jaccard_classes,
    queries.quality_rules,
    queries.packed_sequences,
    queries.personal_data,
    queries.bpe_round_trip,
    queries.quality_scores,
    queries.line_dedup,
)


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.query is queries.packed_sequences:
        queries.packed_sequences(spark, args.tables, output=args.output)
    else:
        args.query(spark, args.tables).write.parquet(args.output)
    return 0


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compare a folder of WARC files with a trusted replica. Exits with 1 if they differ."""
    folders = {"trusted": args.trusted, "checked": args.checked}
    findings = fixity.audit(fixity.build_trees(read_replicas(spark, folders)), *folders)
    findings.write.parquet(args.output)
    return int(not spark.read.parquet(args.output).isEmpty())


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    parser = argparse.ArgumentParser("meteolake.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    for query in _QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, parents=[output_parser]
        )
        command.add_argument(
            "--tables", required=True, help="the folder with documents.parquet"
        )
        command.set_defaults(run=_query, query=query)
    audit = commands.add_parser("audit", help=_audit.__doc__, parents=[output_parser])
    audit.add_argument("--trusted", required=True)
    audit.add_argument("--checked", required=True)
    audit.set_defaults(run=_audit)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    return args.run(SparkSession.getActiveSession() or build_session(), args)
