"""Column expressions for vectors stored as arrays of doubles."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    expr,
    forall,
    from_json,
    greatest,
    lit,
    sqrt,
    struct,
    to_json,
    try_divide,
    zip_with,
)
from pyspark.sql.types import StructType

from shelfrank.functions.numeric import is_finite

# Lower bound applied to norms before dividing, so that a zero vector normalizes to zero.
MIN_NORM = 1e-12


def array_sum(values: Column | str) -> Column:
    """Return the sum of the elements, or 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: str, right: str, n_dims: int) -> Column:
    """Return the dot product of the first ``n_dims`` elements.

    The sum is unrolled so that it benefits from code generation, which ``aggregate`` does not.
    """
    return expr(
        " + ".join(
            ["0d", *(f"{left}[{index}] * {right}[{index}]" for index in range(n_dims))]
        )
    )


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def all_finite(vector: Column | str) -> Column:
    """Return true if no element is null, NaN or infinite; otherwise false or null."""
    return forall(vector, is_finite)


def unit_vector(vector: Column | str, vector_norm: Column | str) -> Column:
    """Divide a vector by its norm. Using ``array_repeat`` evaluates the norm once rather than per element."""
    return zip_with(
        vector,
        array_repeat(greatest(vector_norm, lit(MIN_NORM)), F.size(vector)),
        try_divide,
    )


def sparse_ml_vector(size: int, indices: str, values: str) -> Column:
    """Build an MLlib sparse vector from index and value arrays. Null arrays yield the zero vector.

    Spark has no built-in function for this, but it can parse a vector from JSON without leaving the JVM.
    """
    indices, values = (f"coalesce({name}, array())" for name in (indices, values))
    struct_sql = f"named_struct('type', 0, 'size', {size}, 'indices', {indices}, 'values', {values})"
    vector_json = to_json(struct(expr(struct_sql).alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
