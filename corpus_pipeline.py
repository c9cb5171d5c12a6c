"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the documents output by the previous stage, and the table directory,
which contains the labels. Every stage but the last filters the documents and preserves their schema.

All stages treat null text as an empty string, never truncate text, and return empty output for empty input.
The toxicity and packing stages preserve duplicate rows; the other stages keep at most one copy.
Nulls in other columns, and extra columns of any name, pass through unchanged.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tidemark.distributed.staging import spool, spooled
from tidemark.llm.corpus import DOCUMENTS, LABELS
from tidemark.llm.exact_dedup import drop_exact_duplicates
from tidemark.llm.packing import pack_by_retrieval, assemble_sequences
from tidemark.llm.queries import (
    fit_domain_mixture,
    build_packing_report,
    build_toxicity_model,
)
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.llm.toxicity import drop_toxic
from tidemark.session import active_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.7. Keep all if there are no toxic training examples."""
    return drop_toxic(docs, build_toxicity_model(docs, LABELS.read(spark, sf_dir)))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest ID."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 2), keeping the smallest ID per connected component."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented domains, never upsampling. Keep all documents if there are no labels."""
    return fit_domain_mixture(docs, LABELS.read(spark, sf_dir), max_rate=1.0).resample(
        docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token IDs into segments and assign each a position in a 2,048-token sequence."""
    return build_packing_report(pack_by_retrieval(docs))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared directory."""
    docs, (*filter_stages, (_, final_stage)) = DOCUMENTS.read(spark, sf_dir), STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            docs = stack.enter_context(spooled(stage(spark, docs, sf_dir)))
        return spool(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description="Filter, deduplicate, mix and pack a corpus.")
    parser.add_argument(
        "--tables", required=True, help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed sequences"
    )
    args = parser.parse_args(argv)
    assemble_sequences(run(active_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
