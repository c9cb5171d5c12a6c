"""Small DataFrame helpers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    inline,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Extent:
    """A table's row count and the minimum and maximum of a timestamp column, in epoch microseconds."""

    row_count: int
    first: int | None
    last: int | None

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> "Extent":
        micros = unix_micros(time_col)
        [stats] = df.agg(count("*"), F.min(micros), F.max(micros)).collect()
        return cls(*stats)

    @property
    def midpoint(self) -> int | None:
        """The midpoint of the time range, rounded up to a whole microsecond."""
        return None if self.first is None else (self.first + self.last + 1) // 2


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).to(struct_type.toNullable()).limit(0)


def explode_variants(*variants: Mapping[str, Column | int | bool]) -> Column:
    """Return a generator column that emits one row per variant. Columns missing from a variant are null."""
    col_names = list(dict.fromkeys(name for variant in variants for name in variant))
    structs = (
        struct(*(lit(variant.get(name)).alias(name) for name in col_names))
        for variant in variants
    )
    return inline(array(*structs))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its value instead of recomputing it.

    Catalyst inlines a projected expression into every filter that references it, but it does not push
    those filters through a generator.
    """
    return explode(array(expr))
