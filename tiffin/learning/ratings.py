"""Restaurant ratings adjusted for customer bias and low review counts.

Each rating is modelled as the global mean plus a restaurant effect plus a customer effect, with
a ridge penalty on the effects (the baseline predictor of Koren, 2008). Given the restaurant
effects, the optimal customer effects have a closed form. That leaves a linear system over the
restaurants, which is solved by conjugate gradients. Alternating least squares would converge
very slowly when one customer or restaurant accounts for a large share of the reviews.

Effects stay in tables throughout; each iteration collects only a few scalars to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from tiffin.functions.nulls import all_not_null
from tiffin.operators.keys import lookup
from tiffin.operators.reviews import valid_rating
from tiffin.storage.scratch import ScratchTables, materialize

MAX_ITERATIONS = 200


def compute_adjusted_ratings(
    reviews: DataFrame, penalty: float = 5.0, tolerance: float = 2e-4
) -> DataFrame:
    """Return each restaurant's average and adjusted rating, the latter within ``tolerance`` of the optimum."""
    rated = reviews.filter(
        all_not_null("customer_id", "restaurant_id") & valid_rating().isNotNull()
    )
    totals = count("*").alias("reviews"), F.sum("rating").alias("stars")
    with ScratchTables() as scratch, ScratchTables() as checkpoints:
        pairs = scratch.keep(rated.groupBy("restaurant_id", "customer_id").agg(*totals))
        mean = pairs.agg(try_divide(F.sum("stars"), F.sum("reviews"))).first()[0] or 0.0
        solution = _solve_conjugate_gradient(
            _build_equations(pairs, mean, penalty),
            pairs,
            penalty,
            tolerance,
            checkpoints,
        )
        adjusted = (mean + col("effect")).alias("adjusted_rating")
        return materialize(
            solution.select("restaurant_id", "review_count", "avg_rating", adjusted)
        )


def _build_equations(pairs: DataFrame, mean: float, penalty: float) -> DataFrame:
    """Compute the right-hand side, diagonal entry and row sum of each restaurant's equation."""
    review_count = col("reviews")
    centered_sum = col("stars") - mean * col("reviews")
    customers = pairs.groupBy("customer_id").agg(
        (F.sum(review_count) + penalty).alias("inertia"),
        F.sum(centered_sum).alias("customer_surplus"),
    )
    weight = review_count / col("inertia")
    return (
        lookup(pairs, customers, ["customer_id"], "inner")
        .groupBy("restaurant_id")
        .agg(
            F.sum(review_count).alias("review_count"),
            (F.sum("stars") / F.sum(review_count)).alias("avg_rating"),
            F.sum(centered_sum - weight * col("customer_surplus")).alias("residual"),
            (penalty + F.sum(review_count * (1 - weight))).alias("diagonal"),
            (penalty * (1 + F.sum(weight))).alias("row_sum"),
        )
    )


def _solve_conjugate_gradient(
    equations: DataFrame,
    pairs: DataFrame,
    penalty: float,
    tolerance: float,
    checkpoints: ScratchTables,
) -> DataFrame:
    """Solve for the restaurant effects by conjugate gradients with a Jacobi (diagonal) preconditioner.

    The matrix is diagonally dominant with non-positive off-diagonal entries, so the error of each
    effect is bounded by the maximum ratio of an absolute residual to its row sum.
    """
    residual = col("residual")
    direction = col("direction")
    product = col("product")
    preconditioned = residual / col("diagonal")
    state = checkpoints.advance(equations).withColumns(
        {"effect": lit(0.0), "direction": lit(0.0)}
    )
    previous_rho = float("inf")
    for _ in range(MAX_ITERATIONS):
        rho, error_bound = state.agg(
            F.sum(residual * preconditioned), F.max(F.abs(residual) / col("row_sum"))
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state
        state = state.withColumn(
            "direction", preconditioned + rho / previous_rho * direction
        )
        state = checkpoints.advance(_with_matrix_vector_product(state, pairs, penalty))
        step = rho / state.agg(F.sum(direction * product)).first()[0]
        state = state.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * product,
            }
        )
        previous_rho = rho
    raise RuntimeError(f"The ratings did not converge within {MAX_ITERATIONS} steps.")


def _with_matrix_vector_product(
    state: DataFrame, pairs: DataFrame, penalty: float
) -> DataFrame:
    """Add the ``product`` of the matrix and ``direction``, aggregating by customer and then by restaurant."""
    review_count = col("reviews")
    customers = (
        lookup(
            pairs,
            state.select("restaurant_id", "direction"),
            ["restaurant_id"],
            "inner",
        )
        .groupBy("customer_id")
        .agg(
            (
                F.sum(review_count * col("direction")) / (F.sum(review_count) + penalty)
            ).alias("response")
        )
    )
    corrections = (
        lookup(pairs, customers, ["customer_id"], "inner")
        .groupBy("restaurant_id")
        .agg(F.sum(review_count * col("response")).alias("echo"))
    )
    product = (col("review_count") + penalty) * col("direction") - col("echo")
    return (
        state.join(corrections, "restaurant_id")
        .withColumn("product", product)
        .drop("echo")
    )
