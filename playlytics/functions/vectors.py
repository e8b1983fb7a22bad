"""Vector operations on numeric array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def l2_norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit length, returning doubles. A zero vector stays zero."""
    norms = F.array_repeat(l2_norm(vector), F.size(vector))
    return F.zip_with(
        vector, norms, lambda x, norm: F.zeroifnull(F.try_divide(x, norm))
    )


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return l2_norm(F.zip_with(left, right, lambda x, y: x - y))
