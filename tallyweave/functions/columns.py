"""Small general-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, assert_true, coalesce, inline, lit, struct


def total(column: Column | str) -> Column:
    """Sum `column`, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Explode each input row into the given `rows`. Unlike a union, this scans the input only once."""
    return inline(
        array(
            *(
                struct(*(value.alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def iteration_literal(*numbers: int) -> Column:
    """Build a string literal for a value that changes between iterations, such as a seed.

    Spark inlines numeric literals in generated code. Using a number would force every iteration to
    recompile that code and run it without JIT warm-up.
    """
    return lit(".".join(map(str, numbers)))


def assert_condition(condition: Column, message: Column) -> Column:
    """Build a filter predicate that keeps every row, but fails the job with `message` if `condition` is not true.

    Use it as a filter: an assertion in a projection is optimized away when its column is unused.
    """
    return assert_true(condition, message).isNull()
