"""Comparing two tables as multisets: which rows does one of them hold more often than the other?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_differences(left: DataFrame, right: DataFrame, left_name: str = "left_copies", right_name: str = "right_copies") -> DataFrame:
    """Each different row whose number of copies differs between the tables, with both numbers.

    Both tables have the same columns, of types that can be grouped. Nulls equal nulls; the order of rows doesn't
    matter. Copies are counted before the shuffle, and no row is compared with more than its equals.
    """
    columns, one, none = left.columns, F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = left.select(*columns, one.alias(left_name), none.alias(right_name)).unionByName(
        right.select(*columns, none.alias(left_name), one.alias(right_name))
    )
    counted = both.groupBy(*columns).agg(F.sum(left_name).alias(left_name), F.sum(right_name).alias(right_name))
    return counted.where(F.col(left_name) != F.col(right_name))
