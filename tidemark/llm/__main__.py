"""Run a built-in report on a corpus: ``python -m tidemark.llm REPORT --tables FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tidemark.llm import queries
from tidemark.session import active_session

REPORTS = {
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_verdicts,
    "copies": queries.exact_copies,
    "near-copies": queries.simhash_groups,
    "secrets": queries.secret_spans,
    "personal-data": queries.personal_data_spans,
    "licenses": queries.license_notices,
    "mixing": queries.soft_domain_mixing,
    "packing": queries.retrieval_packing,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m tidemark.llm",
        description="Report on every document of a corpus.",
    )
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "--tables", required=True, help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    args = parser.parse_args(argv)
    result = REPORTS[args.report](active_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=100)


if __name__ == "__main__":
    main()
