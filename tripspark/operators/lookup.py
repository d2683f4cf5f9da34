"""Scalar lookups into a dimension that must match at most one row.

A name pattern resolves to one id through a scalar subquery. No match yields NULL, so filters on
it select nothing; several matches make the job fail instead of silently picking one, which a
semi join would do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def like_matches(dim: DataFrame, name_col: str, pattern: str) -> DataFrame:
    """Rows of ``dim`` whose ``name_col`` matches the case-sensitive LIKE ``pattern``.

    ``_`` is any one character and ``%`` any run; blanks and accents are significant and a NULL
    name never matches.
    """
    return dim.where(F.col(name_col).like(pattern))


def single_id(dim: DataFrame, name_col: str, pattern: str, id_col: str) -> Column:
    """Scalar subquery: the ``id_col`` of the one row matching ``pattern``.

    Evaluates to NULL when nothing matches and fails the query when several rows match.
    """
    return like_matches(dim, name_col, pattern).select(id_col).scalar()


def resolve_single(dim: DataFrame, name_col: str, pattern: str, id_col: str) -> DataFrame:
    """One row holding the matching id, no row when nothing matches, failure when ambiguous."""
    matches = like_matches(dim, name_col, pattern).select(id_col)
    counted = matches.groupBy().agg(F.count(F.lit(1)).alias("_n"), F.min(id_col).alias(id_col))
    # The filter itself raises on an ambiguous pattern, so pruning cannot skip the check.
    keep = F.when(
        F.col("_n") > 1,
        F.raise_error(F.concat(F.lit(f"pattern '{pattern}' matches "), F.col("_n").cast("string"), F.lit(" rows"))),
    ).otherwise(F.col("_n") == 1)
    return counted.where(keep).select(F.col(id_col).cast(dim.schema[id_col].dataType).alias(id_col))
