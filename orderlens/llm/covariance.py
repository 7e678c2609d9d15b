"""Per-group minimum covariance determinant (MCD) estimation in Spark SQL.

The estimate is the mean and covariance of the most concentrated majority of a group's points, which
makes it robust to outliers. It is fitted from two deterministic initial estimates using the
concentration steps (C-steps) of Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum
Covariance Determinant Estimator" (1999). As in Boudt et al. (2020), each variance is regularised by
adding a floor, so a feature that is constant for most points does not make the covariance singular.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    log2,
    min_by,
    percentile,
    posexplode,
    rint,
    sequence,
    sinh,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from orderlens.operators.joins import join_salted
from orderlens.sources.scratch import materialize

# A model with ten features takes about 1 kB.
MAX_BROADCAST_GROUPS = 5000

_BANDS_PER_DOUBLING = 16
_CLOSEST_BAND = 2.0**-20
_MIN_BAND_DISTANCE = 256


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom using its power series."""
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in range(int(value) + 60)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def invert_matrix(matrix: Column, size: int) -> Column:
    """Invert a flattened positive definite matrix, returning ``precision`` and ``log_determinant``.

    Applying the sweep operator to every pivot yields the negated inverse. The determinant is the
    product of the pivots.
    """

    def sweep(state: Column, k: Column) -> Column:
        cells = state["cells"]
        pivot = cells[k * size + k]

        def sweep_cell(cell: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            return (
                when((row == k) & (column == k), -1 / pivot)
                .when((row == k) | (column == k), cell / pivot)
                .otherwise(
                    cell - cells[row * size + k] * cells[k * size + column] / pivot
                )
            )

        return struct(
            transform(cells, sweep_cell).alias("cells"),
            (state["log"] + log(pivot)).alias("log"),
        )

    def finish(state: Column) -> Column:
        precision = transform(state["cells"], lambda cell: -cell)
        return struct(
            precision.alias("precision"), state["log"].alias("log_determinant")
        )

    initial_state = struct(matrix, lit(0.0)).cast(
        "struct<cells:array<double>,log:double>"
    )
    return aggregate(sequence(lit(0), lit(size - 1)), initial_state, sweep, finish)


@dataclass(frozen=True)
class RobustCovariance:
    """Fits and applies one MCD model per ``group`` to the arrays in the ``vector`` column.

    ``floors`` holds the minimum standard deviation of each feature, and ``support`` is the fraction
    of each group used for its estimate. Iteration stops when no group's log determinant decreases
    by more than ``tolerance``. The floors bound it from below, which guarantees termination.
    """

    floors: Sequence[float]
    support: float = 0.75
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        if min(self.floors) <= 0 or self.tolerance <= 0 or not 0.5 <= self.support < 1:
            raise ValueError(
                "floors and tolerance must be positive, and support from 0.5 to 1"
            )

    @property
    def _axes(self) -> range:
        return range(len(self.floors))

    def cutoff(self, false_positive_rate: float) -> float:
        """Return the squared distance threshold for a false positive rate, assuming normality."""
        return chi_square_quantile(1 - false_positive_rate, len(self.floors))

    def with_distance(
        self,
        points: DataFrame,
        models: DataFrame,
        n_groups: int,
        salt_columns: Sequence[str],
    ) -> DataFrame:
        """Join points to their group's models and add the Mahalanobis ``squared_distance``.

        Models are broadcast for up to ``MAX_BROADCAST_GROUPS`` groups. Otherwise the join is salted
        by ``salt_columns``.
        """
        if n_groups <= MAX_BROADCAST_GROUPS:
            joined_df = points.join(broadcast(models), "group")
        else:
            joined_df = join_salted(points, models, "group", salt_columns)
        terms = (
            f"{1 if i == j else 2} * precision[{i * len(self.floors) + j}]"
            f" * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
            for i, j in combinations_with_replacement(self._axes, 2)
        )
        return joined_df.withColumn(
            "squared_distance", expr(f"greatest(0, {' + '.join(terms)})")
        )

    def _with_precision(self, models: DataFrame, factor: float = 1.0) -> DataFrame:
        floors = lit(
            [self.floors[i] ** 2 * (i == j) for i, j in product(self._axes, repeat=2)]
        )
        covariance = zip_with(
            "scatter", floors, lambda cell, floor: factor * cell + floor
        )
        inverted_df = models.withColumn(
            "inverse", invert_matrix(covariance, len(self.floors))
        )
        return inverted_df.select(*models.columns, "inverse.*")

    def _quartiles(self, points: DataFrame) -> DataFrame:
        """Estimate each feature's quartiles per group from a histogram, returned as ``q``.

        Bin width grows with distance from zero, which bounds the number of bins. Unlike a quantile
        sketch, the counts are independent of row order, and large groups are counted in parallel.
        """
        floor = lit([float(floor) for floor in self.floors])[col("axis")]
        bin_index = rint(asinh(col("value") / floor) * _MIN_BAND_DISTANCE)
        bin_centre = sinh(col("bin") / _MIN_BAND_DISTANCE) * floor
        return (
            points.select("group", posexplode("vector").alias("axis", "value"))
            .groupBy("group", "axis", bin_index.alias("bin"))
            .count()
            .groupBy("group", "axis")
            .agg(percentile(bin_centre, [0.25, 0.5, 0.75], col("count")).alias("q"))
            .groupBy("group")
            .agg(sort_array(collect_list(struct("axis", "q")))["q"].alias("q"))
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two median-centred initial models: one scaled by the floors, one by the IQRs."""
        quartiles = self._quartiles(points)
        q = col("q")
        scatter = [
            col("start") * (q[i][2] - q[i][0]) ** 2 if i == j else lit(0.0)
            for i, j in product(self._axes, repeat=2)
        ]
        initial_models = quartiles.withColumn("start", explode(lit([0, 1]))).select(
            "group",
            "start",
            transform(q, lambda axis_quartiles: axis_quartiles[1]).alias("centre"),
            array(*scatter).alias("scatter"),
        )
        return self._with_precision(initial_models).withColumn(
            "log_determinant", lit(math.inf)
        )

    def _concentrate(self, scored_points: DataFrame) -> DataFrame:
        """Run one C-step: refit each model on the ``support`` fraction of points closest to it.

        Moments are aggregated into narrow distance bins in one pass to avoid sorting each group's
        points. The bin that crosses the support threshold is weighted proportionally.
        """
        pairs = list(combinations_with_replacement(self._axes, 2))
        moments = {f"m{i}": f"vector[{i}]" for i in self._axes}
        moments |= {f"m{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in pairs}
        model_keys = ["group", "start", "earlier"]
        bin_index = F.floor(
            log2(col("squared_distance") + _CLOSEST_BAND) * _BANDS_PER_DOUBLING
        )
        bins = (
            scored_points.withColumnRenamed("log_determinant", "earlier")
            .groupBy(*model_keys, bin_index.alias("band"))
            .agg(
                count("*").alias("n"),
                *(expr(f"sum({x}) AS {m}") for m, x in moments.items()),
            )
        )

        model_window = Window.partitionBy("group", "start")
        n_support = ceil(F.sum("n").over(model_window) * self.support)
        n_closer = F.sum("n").over(model_window.orderBy("band")) - col("n")
        weight = greatest(lit(0), least(lit(1), (n_support - n_closer) / col("n")))
        means = (expr(f"sum(share * {m}) / sum(share * n) AS {m}") for m in moments)
        fitted_df = (
            bins.withColumn("share", weight)
            .groupBy(*model_keys)
            .agg(F.sum("n").alias("n"), *means)
        )

        cell_indices = product(self._axes, repeat=2)
        scatter = (f"m{min(i, j)}_{max(i, j)} - m{i} * m{j}" for i, j in cell_indices)
        return self._with_precision(
            fitted_df.selectExpr(
                *model_keys,
                "n",
                f"array({', '.join(f'm{i}' for i in self._axes)}) AS centre",
                f"array({', '.join(scatter)}) AS scatter",
            )
        )

    def fit(self, points: DataFrame) -> DataFrame:
        """Fit each ``group``, returning its size ``n``, ``centre`` and flat ``precision`` matrix.

        ``points`` is scanned on every iteration, so materialize it first. Groups must not be null.
        """
        models = materialize(self._starts(points))
        n_groups = models.filter("start = 0").count()
        has_improved = col("earlier") - col("log_determinant") > self.tolerance
        while True:
            scored_points = self.with_distance(points, models, n_groups, ["vector"])
            models = materialize(self._concentrate(scored_points))
            if models.filter(has_improved).isEmpty():
                break
            models = models.drop("earlier", "n")

        sort_key = struct("log_determinant", "start")
        best_fit = min_by(struct("n", "centre", "scatter"), sort_key)
        best_models = (
            models.groupBy("group")
            .agg(best_fit.alias("best"))
            .select("group", "best.*")
        )
        # Apply a consistency correction, since trimming normal data underestimates its covariance.
        support_cutoff = chi_square_quantile(self.support, len(self.floors))
        correction = self.support / chi_square_cdf(support_cutoff, len(self.floors) + 2)
        return self._with_precision(best_models, correction).select(
            "group", "n", "centre", "precision"
        )
