"""Count links within the cores of dense vector groups without pairwise comparisons.

If two vectors are each within half an angle of some direction, they are within that angle of each
other. All vectors close enough to a group's centroid direction therefore form a clique, its *core*.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    zip_with,
)

from cotejo.llm.expressions import let
from cotejo.operators.joins import expanded_join, skew_join
from cotejo.sinks.scratch import materialize

_DENSE_GROUP_KEY = ["crowd", "label", "length"]
# Well above any rounding error, so that every pair in a core would also pass the exact check.
_TOLERANCE = 1e-9


def _dot_product(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return let(divisor, lambda denom: transform(vector, lambda x: try_divide(x, denom)))


def _normalize_vector(vector: Column) -> Column:
    """L2-normalize as doubles, scaling first to avoid overflow. A zero vector yields nulls."""
    max_abs = array_max(transform(vector, lambda x: F.abs(x.cast("double"))))
    return let(
        _divide_vector(vector, max_abs),
        lambda scaled: _divide_vector(scaled, F.sqrt(_dot_product(scaled, scaled))),
    )


def link_cores(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``(node, root, n_links)`` for each vector in the core of its dense group.

    ``vectors`` has one row per ``node``, with its group (``crowd``), ``label``, ``vector`` and the
    number of ``copies`` it represents. Vectors in a core share a label and dimension, and have
    pairwise cosine similarity of at least ``threshold``. ``root`` is the core's smallest node, and
    ``n_links`` is the sum of ``copies`` over its other members.
    """
    normalized = vectors.withColumns(
        {"length": size("vector"), "unit": _normalize_vector(col("vector"))}
    )
    centroids = (
        normalized.select(*_DENSE_GROUP_KEY, posexplode("unit").alias("axis", "value"))
        .groupBy(*_DENSE_GROUP_KEY, "axis")
        .agg(F.sum("value").alias("total"))
        .groupBy(*_DENSE_GROUP_KEY)
        .agg(sort_array(collect_list(struct("axis", "total"))).alias("sums"))
        .select(*_DENSE_GROUP_KEY, _normalize_vector(col("sums.total")).alias("centre"))
    )
    in_core = (
        _dot_product(col("unit"), col("centre"))
        >= sqrt((1 + threshold) / 2) + _TOLERANCE
    )
    core_vectors = expanded_join(normalized, centroids, _DENSE_GROUP_KEY).where(in_core)
    members = materialize(core_vectors.select(*_DENSE_GROUP_KEY, "node", "copies"))
    cores = members.groupBy(*_DENSE_GROUP_KEY).agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return skew_join(members, cores, _DENSE_GROUP_KEY).selectExpr(
        "node", "root", "rows - copies AS n_links"
    )
