"""Helpers for rendering Python values as Spark SQL fragments."""

from __future__ import annotations

import re
from datetime import timedelta

from stayline.functions.times import MICROSECOND


def text_literal(text: str) -> str:
    """Return a string literal. Text with special characters is hex-encoded to avoid escaping."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w ,;|-]*", text)
        else f"string(X'{text.encode().hex()}')"
    )


def interval_literal(duration: timedelta) -> str:
    """Return an interval literal with microsecond precision."""
    return f"INTERVAL {duration // MICROSECOND} MICROSECOND"


def parquet_relation(path: str) -> str:
    """Return a FROM-clause relation for the Parquet files at ``path``."""
    return f"parquet.`{path.replace('`', '``')}`"
