"""Neutral column names, so that a step's working columns can't clash with those of its input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The table with its columns called ``input_0``, ``input_1`` and so on, and the new name of each."""
    names = {c: f"input_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def put_back(found: DataFrame, names: Mapping[str, str], new: Iterable[str] = ()) -> DataFrame:
    """The input's columns that are still there under their own names, and then the ``new`` ones, in place of any of the same name."""
    new = list(new)
    taken = {c.lower() for c in new}
    kept = [F.col(own).alias(c) for c, own in names.items() if own in found.columns and c.lower() not in taken]
    return found.select(*kept, *new)
