"""PCA whitening: project embeddings onto their top principal components and scale each to unit variance.

The covariance matrix is never materialised. `eigenpairs` only needs its product with a few columns, and each product
takes one pass in which every task centres and multiplies its own vectors. Only these partial products are shuffled.

Vectors are excluded if they are null or empty, contain a null or non-finite element, or differ from the most common
length.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil, inf, nan

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    size,
    struct,
    substring,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from galecast.llm.eigenpairs import RESIDUAL_TOLERANCE, largest_eigenpairs
from galecast.llm.frames import (
    make_arrow_udf,
    limit_arrow_batch_size,
    with_struct_fields,
)
from galecast.llm.kernels import moments
from galecast.llm.kernels.moments import DOUBLES_SCHEMA
from galecast.sources.scratch import materialize, scratch_scope

# Variances below this fraction of the largest are numerically indistinguishable from zero.
_ZERO_VARIANCE_TOLERANCE = 64 * RESIDUAL_TOLERANCE


def is_finite_vector(vector: Column) -> Column:
    """Return true for a non-empty array whose elements are all finite, and false or null otherwise."""
    # Unlike higher-order functions, these support codegen. The NaN check returns null if there is a null but no NaN.
    return (
        ~array_contains(vector, nan)
        & (array_min(vector) > -inf)
        & (array_max(vector) < inf)
    )


@dataclass(frozen=True)
class _VectorBlocks:
    """Materialised blocks of vectors, read by at most `n_tasks` tasks."""

    rows: DataFrame
    n_tasks: int
    fan_in: int

    def total(
        self, term: Callable[..., np.ndarray], **kwargs: np.ndarray
    ) -> np.ndarray:
        """Return the flattened sum of `term` over all blocks, tree-reducing to at most `fan_in` sums before collecting."""
        partial_sums = self.rows.mapInArrow(
            partial(moments.add_up, term=partial(term, **kwargs)), DOUBLES_SCHEMA
        )
        n_partitions = self.n_tasks
        while n_partitions > self.fan_in:
            n_partitions = ceil(n_partitions / self.fan_in)
            partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
                moments.add_up, DOUBLES_SCHEMA
            )
        return sum(np.frombuffer(row.doubles, "<f8") for row in partial_sums.collect())


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted on `n` vectors: their `mean`, unit `components` as columns, and `variances` in descending order."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def fits(self, vector: Column) -> Column:
        """Return true for a finite vector whose dimension matches the model."""
        return is_finite_vector(vector) & (size(vector) == len(self.mean))

    def transform(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add `whitened`, an array with one value per component, or null if the vector is invalid for this model.

        Keeps all rows and requires no shuffle. An existing column with the same name is replaced.
        """
        if not self.n:
            return df.withColumn("whitened", lit(None).cast("array<double>"))
        kernel = partial(
            moments.project,
            centre=self.mean,
            columns=self.components / np.sqrt(self.variances),
        )
        vector = when(self.fits(col(vector_col)), col(vector_col).cast("array<double>"))
        return with_struct_fields(
            df,
            struct(make_arrow_udf(kernel, "array<double>")(vector).alias("whitened")),
        )

    def identity_error(self, whitened: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity, or 0 for no rows."""
        errors = [
            expr(f"abs(covar_pop(col, whitened[{j}]) - int(pos = {j}))")
            for j in range(len(self.variances))
        ]
        if not errors:
            return 0.0
        error_matrix = (
            whitened.select("whitened", posexplode("whitened"))
            .groupBy("pos")
            .agg(*errors)
            .drop("pos")
        )
        return float(np.max(error_matrix.collect(), initial=0.0))


def fit_whitening(
    df: DataFrame,
    n_components: int,
    *,
    vector_col: str = "embedding",
    task_bytes: int = 32 << 20,
    fan_in: int = 64,
) -> WhiteningModel:
    """Fit a whitening model with up to `n_components` eigenvectors of the population covariance, to double precision.

    Duplicate rows are counted individually, and ids and other columns are ignored. If vector lengths tie for most
    common, the largest is used. Zero-variance directions are dropped, so few or identical vectors give fewer
    components, and empty input gives none. Each component's largest-magnitude element is positive; components with
    equal variance form an arbitrary basis of their eigenspace.

    Vectors are materialised once and read on every pass, at least `task_bytes` per task. Failed tasks are safe to retry.
    """
    if n_components < 1 or fan_in < 2:
        raise ValueError(
            "At least one component is needed, and at least two sums in each addition"
        )
    vectors = df.select(col(vector_col).cast("array<double>").alias("vector")).filter(
        is_finite_vector(col("vector"))
    )
    length_counts = vectors.groupBy(size("vector").alias("size")).agg(
        count("*").alias("n")
    )
    if not (most_common := length_counts.orderBy(desc("n"), desc("size")).first()):
        return WhiteningModel(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    dim, n = most_common

    limit_arrow_batch_size(df.sparkSession)
    with scratch_scope(df.sparkSession):
        packed = materialize(
            vectors.filter(size("vector") == dim).mapInArrow(
                moments.pack_vectors, DOUBLES_SCHEMA
            )
        )
        n_tasks = ceil(8 * dim * n / task_bytes)
        blocks = _VectorBlocks(packed.coalesce(n_tasks), n_tasks, fan_in)
        # Compute the mean relative to one of the vectors to avoid losing precision to a large common offset.
        origin = np.frombuffer(
            packed.select(substring("doubles", 1, 8 * dim)).first()[0], "<f8"
        )
        mean = origin + blocks.total(moments.deviation_sums, centre=origin)[:dim] / n
        total_variance = (
            blocks.total(moments.deviation_sums, centre=mean)[dim:].sum() / n
        )

        def multiply_by_covariance(columns: np.ndarray) -> np.ndarray:
            return (
                blocks.total(
                    moments.centred_product, centre=mean, columns=columns
                ).reshape(columns.shape)
                / n
            )

        variances, components, _ = largest_eigenpairs(
            multiply_by_covariance, dim, n_components
        )
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(variances))]
    )
    has_variance = variances > _ZERO_VARIANCE_TOLERANCE * variances[0]
    return WhiteningModel(
        n, mean, components[:, has_variance], variances[has_variance], total_variance
    )


def scaled_squared_deviation(df: DataFrame, vector_col: str) -> Column:
    """Return each vector's squared distance from the mean, scaled by n^2 so that it remains an integer.

    For n equal-length integer vectors with element-wise sums S, this is sum((n * x - S)^2), or null on 64-bit overflow.
    """
    by_position = df.select(posexplode(vector_col)).groupBy("pos")
    totals = sorted(by_position.agg(count("*"), try_sum("col")).collect())
    n = totals[0][1] if totals else 0
    sums = array(*(lit(total) for *_, total in totals)).cast("array<long>")
    deviations = zip_with(
        vector_col, sums, lambda x, total: try_subtract(try_multiply(x, lit(n)), total)
    )
    return aggregate(
        deviations, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
