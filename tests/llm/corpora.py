"""Small tables and helpers for the corpus tests. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.sources.frames import create_small_dataframe

Rows = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally, plus names that require quoting.
CLASHING_NAMES = (
    "row row_key digest keep_id group_size place fingerprint component_id root score label draw "
    "metadata words hash size at count variant stretches kept spans identifiers term content "
    "payload record_id original segment turns source formatted _salt _parts a.b"
).split()


def documents(spark: SparkSession, rows: Rows, num_partitions: int = 3) -> DataFrame:
    """Create a (doc_id, text) DataFrame with ``num_partitions`` partitions."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter[tuple]:
    """Collect the given columns (all by default) as a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
