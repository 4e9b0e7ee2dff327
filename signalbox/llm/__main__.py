"""Run one corpus job on a data folder: ``python -m signalbox.llm JOB --data ... --output ...``."""

import argparse
import inspect
from collections.abc import Sequence

from signalbox.llm.embedding_dedup import near_duplicate_embeddings
from signalbox.llm.jaccard_join import near_duplicate_documents
from signalbox.llm.licenses import document_licenses
from signalbox.llm.mixing import source_mix
from signalbox.llm.pieces import piece_round_trip
from signalbox.llm.quality_model import quality_scores
from signalbox.llm.quality_rules import rule_verdicts
from signalbox.llm.substring_dedup import repeated_passages
from signalbox.llm.token_counts import document_token_counts
from signalbox.llm.token_store import stored_token_ids
from signalbox.session import build_session

JOBS = (
    document_licenses,
    rule_verdicts,
    quality_scores,
    near_duplicate_documents,
    near_duplicate_embeddings,
    repeated_passages,
    source_mix,
    document_token_counts,
    piece_round_trip,
    stored_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and write or show its result."""
    parser = argparse.ArgumentParser(
        prog="signalbox.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument("--data", required=True, help="folder of Parquet tables")
        subparser.add_argument(
            "--output", help="new folder to write the whole result to, as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(build_session(f"signalbox {args.job.__name__}"), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
