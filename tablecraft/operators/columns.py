"""Renaming columns in bulk."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablecraft.functions.dates import lower_camel


def rename_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Columns renamed by ``names``, all others to lower camelCase.

    Raises ValueError if the map names a column that is not there, or if two columns would
    get one name, ignoring case. Nothing is read or written by then.
    """
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"no such columns: {', '.join(missing)}")
    new = [names.get(column, lower_camel(column)) for column in df.columns]
    clashes = sorted(name for name, count in Counter(map(str.lower, new)).items() if count > 1)
    if clashes:
        raise ValueError(f"several columns would be named {', '.join(clashes)}")
    return df.toDF(*new)
