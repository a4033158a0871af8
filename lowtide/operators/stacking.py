"""Union tables from multiple sources."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_tag(tag_col: str, **tables: DataFrame) -> DataFrame:
    """Union ``tables`` by column name, recording each row's source table in ``tag_col``. Missing columns are null."""
    tagged_dfs = (df.withColumn(tag_col, F.lit(name)) for name, df in tables.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
