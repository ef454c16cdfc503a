"""Expressions over fixed-length vector columns.

The expressions are unrolled because Spark interprets higher-order functions such as ``aggregate`` row
by row, whereas plain arithmetic stays within whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt


def dot(left_col: str, right_col: str, rank: int) -> Column:
    """Compute the dot product of two vector columns, summing from left to right in double precision."""
    return expr(
        " + ".join(
            f"double(`{left_col}`[{i}]) * double(`{right_col}`[{i}])"
            for i in range(rank)
        )
    )


def norm(vector_col: str, rank: int) -> Column:
    """Compute the Euclidean (L2) norm of a vector column."""
    return sqrt(dot(vector_col, vector_col, rank))


def divide_by_scalar(vector_col: str, divisor_col: str, rank: int) -> Column:
    """Divide each element of a vector column by a scalar column."""
    return expr(
        "array({})".format(
            ", ".join(
                f"double(`{vector_col}`[{i}]) / `{divisor_col}`" for i in range(rank)
            )
        )
    )


def seeded_random_vector(key_col: str, rank: int, seed: int) -> Column:
    """Generate a pseudo-random vector of roughly unit norm, determined only by the key column and the seed."""
    scale = (3 / rank) ** 0.5 / 2**63
    terms = (f"xxhash64({seed:d}L, `{key_col}`, {i}) * {scale!r}D" for i in range(rank))
    return expr("array({})".format(", ".join(terms)))
