"""Create small DataFrames from local Python data, such as model parameters."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it needs no Python workers."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
