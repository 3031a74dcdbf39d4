"""DataFrame union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(
    label_col: str,
    dfs: Mapping[str, DataFrame] | Mapping[int, DataFrame],
    data_type: str = "string",
) -> DataFrame:
    """Apply ``union_all``, adding a leading label column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).cast(data_type).alias(label_col), "*")
        for label, df in dfs.items()
    )
