"""Arithmetic on low-dimensional dense vectors stored as arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, expr, lit, zip_with


def dot(a: Column, b: Column) -> Column:
    """Compute the dot product of two vectors."""
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, term: acc + term
    )


def weighted_sum(vector_col: str, weight_expr: str, dimensions: int) -> Column:
    """Sum `vector_col` across rows, weighting each row by the SQL expression `weight_expr`.

    Uses one built-in sum per dimension, which allows partial aggregation before the shuffle.
    """
    return array(
        *(
            expr(f"coalesce(sum({weight_expr} * {vector_col}[{dim}]), 0D)")
            for dim in range(dimensions)
        )
    )
