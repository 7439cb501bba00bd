"""Names of input columns where a result needs the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def set_apart(df: DataFrame, *results: str) -> DataFrame:
    """The same rows; a column named like one of `results`, in any case, gets `input_` before its name."""
    taken = {name.lower() for name in (*results, *df.columns)}
    names = []
    for name in df.columns:
        if name.lower() in {x.lower() for x in results}:
            while name.lower() in taken:
                name = f"input_{name}"
            taken.add(name.lower())
        names.append(name)
    return df.toDF(*names)
