"""Union multiple results into one DataFrame."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(
    dfs: Mapping[int, DataFrame] | Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union ``dfs`` by name, with each one's key in ``label_col``; missing columns are null."""
    labelled = [df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
