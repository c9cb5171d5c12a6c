"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en".split(),
    "de": "sch ung ge be ver ich zu au ei keit ü pf".split(),
    "fr": "eau oi que ment ai eux é è ier elle ou ç".split(),
}
# Column names used by the operators, for testing name collisions.
_CONFLICTING_COLUMN_NAMES = """
bucket chain col content copies end fingerprint form found gram hash identity ids kept key kind label lang n_words
place pos position range rate repeat root row run score shard spans start text_hash tokens topic value words
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "no break wide\x1cseparator\x85next",
    "İstanbul Kelvin ſtraße ΟΔΟΣ é J̌",
    "😀 𝒜stral 😀 planes 漢字",
    "nul\x00byte and a lone\rreturn",
    "line\nline\n\n \nline\r\nline",
    "again " * 40,
    "x" * 20_000,
]


def generate_text(seed: object, num_words: int = 80, language: str = "en") -> str:
    """Generate sentences of synthetic words, in which short words recur much more often than long ones."""
    rng = Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 1, 2, 1])[0] for word in words
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def create_labels_df(
    spark: SparkSession, rows: Iterable[tuple], label_type: pa.DataType = pa.int32()
) -> DataFrame:
    return create_df(spark, rows, doc_id=pa.int64(), label=label_type)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], **columns: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, **columns)).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        *(name for name in _CONFLICTING_COLUMN_NAMES if name not in df.columns),
        "odd.name",
    ]
    return df.select("*", *(lit(name).alias(name) for name in names))


def write_corpus(
    folder: Path, documents: Iterable[Sequence], labels: Iterable[Sequence] = ()
) -> str:
    """Write documents (ID, text, optional language) and labels (ID, quality, toxic) to ``folder`` as Parquet."""
    string, int64 = pa.string(), pa.int64()
    documents_table = _to_arrow_table(
        documents, doc_id=int64, text=string, lang=string, source=string, n_chars=int64
    )
    pq.write_table(documents_table, folder / "documents.parquet")
    pq.write_table(
        _to_arrow_table(labels, doc_id=int64, quality=pa.int32(), toxic=pa.int32()),
        folder / "labels.parquet",
    )
    return str(folder)


def read_column_by_doc_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def _to_arrow_table(rows: Iterable[Sequence], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
