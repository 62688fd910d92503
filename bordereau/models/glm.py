"""Generalized linear models on categorical rating factors, fitted with Spark ML.

Each row lists its factor levels in the `levels` column, an array of strings such as `territory=north`. Rows with the
same levels form a rating cell. A GLM depends on a cell only through its total weight and outcome, so rows are
aggregated per cell once and the solver iterates over the cells. Every level is fitted. The levels stay in DataFrames,
and the solver holds one coefficient per level.

Spark's GLM solver takes full Newton steps and diverges on highly skewed outcomes such as claims. Its logistic
regression uses a line search and does not. All three families are therefore fitted as the odds of a cell's outcome
against its weight. Scaling those odds to be small gives Poisson regression (Fithian and Hastie, "Finite-sample
equivalence in statistical models for presence-only data", 2013), and scaling them to be large gives gamma
regression, both with a log link.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    exp,
    explode,
    expr,
    from_json,
    lit,
    product,
    sort_array,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from bordereau.operators.joins import HotKeys
from bordereau.operators.ordered import OrderedGroups, row_number
from bordereau.sources.scratch import materialize_with_metrics

# Target odds for the mean outcome, by family. Binomial outcomes need no scaling.
_MEAN_ODDS = {"poisson": 0.02, "gamma": 50.0, "binomial": None}


def factor_level(factor: str, value: Column | str) -> Column:
    """Format a level as `factor=value`. A null value is a separate level, written as the factor name alone."""
    return concat_ws("=", lit(factor), value)


@dataclass(frozen=True)
class FactorModel:
    """A multiplicative rate table: a `base` rate times the `factor` in `factors` for each `level` of a row.

    The product is the expected outcome per unit of weight or, if `gives_odds` is set, the odds of the outcome.
    """

    base: float
    factors: DataFrame | None = None
    gives_odds: bool = False

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction`, the expected outcome per unit of weight. Unseen levels are ignored."""
        if self.factors is None:
            return df.withColumn("prediction", self._expected(lit(self.base)))
        keyed = df.withColumns({"_cell": to_json("levels"), "_row": xxhash64("*")})
        level_factors = _join_levels(
            keyed.select("_cell", "levels").distinct(), self.factors
        )
        cell_factors = level_factors.groupBy("_cell").agg(
            product("factor").alias("_factor")
        )
        scored = HotKeys.find(keyed, ["_cell"], spread_by="_row").join(
            keyed, cell_factors, "_cell", "left"
        )
        rate = self.base * coalesce("_factor", lit(1.0))
        return scored.select(*df.columns, self._expected(rate).alias("prediction"))

    def _expected(self, rate: Column) -> Column:
        return 1 / (1 + 1 / rate) if self.gives_odds else rate


def fit_factor_model(
    df: DataFrame, family: str, outcome: Column, weight: Column, prior_sd: float = 0.5
) -> FactorModel:
    """Fit a `poisson`, `gamma` or `binomial` model of `outcome` per unit of `weight` on the `levels` column.

    A ridge penalty shrinks levels with little data towards the base rate. It is equivalent to a prior on the
    coefficients with standard deviation `prior_sd`, so its influence decreases as the data grows.
    """
    mean_odds = _MEAN_ODDS[family]
    cells = df.groupBy("levels").agg(
        F.sum(outcome.cast("double")).alias("outcome"),
        F.sum(weight.cast("double")).alias("weight"),
    )
    cells, metrics = materialize_with_metrics(
        cells, "rating-cells", outcome=F.sum("outcome"), weight=F.sum("weight")
    )
    outcome_sum = metrics["outcome"] or 0.0
    weight_sum = metrics["weight"] or 0.0
    if outcome_sum == 0 or (mean_odds is None and outcome_sum == weight_sum):
        # Smooth with a pseudocount of 0.5, since no finite sample supports a rate of exactly 0 or 1.
        return FactorModel((outcome_sum + 0.5) / (weight_sum + 1))
    if mean_odds is None:
        odds, factors = _fit_odds(
            cells.withColumn("against", col("weight") - col("outcome")),
            weight_sum,
            prior_sd,
        )
        return FactorModel(odds, factors, gives_odds=True)

    scale = outcome_sum / weight_sum / mean_odds
    # Only the minority class counts real observations: the events of a Poisson model, or the rows of a gamma model.
    num_trials = (
        outcome_sum * (1 + 1 / mean_odds)
        if mean_odds < 1
        else weight_sum * (1 + mean_odds)
    )
    odds, factors = _fit_odds(
        cells.withColumn("against", col("weight") * scale), num_trials, prior_sd
    )
    return FactorModel(odds * scale, factors)


def _join_levels(cells: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Explode cells to one row per level and inner join them to `lookup_df` on `level`."""
    levels = cells.withColumn("level", explode("levels")).drop("levels")
    return HotKeys.find(levels, ["level"], spread_by="_cell").join(
        levels, lookup_df, "level"
    )


def _fit_odds(
    cells: DataFrame, num_trials: float, prior_sd: float
) -> tuple[float, DataFrame]:
    """Fit the base odds `outcome : against` and a factor per level, with `num_trials` as the effective sample size."""
    levels = cells.selectExpr("0 AS model", "explode(levels) AS level").distinct()
    numbered = (
        OrderedGroups.of(levels, ["model"], ["level"])
        .scan(number=row_number())
        .to_frame()
    )
    level_index = numbered.selectExpr("level", "int(number - 1) AS slot")
    level_index, metrics = materialize_with_metrics(
        level_index, "levels", width=count("*")
    )

    # Spark has no function to build a sparse vector, but it can parse one from its serialized form.
    vector_sql = f"0 AS type, {metrics['width']} AS size, indices, array_repeat(1D, size(indices)) AS values"
    vector = from_json(
        expr(f"to_json(struct(struct({vector_sql}) AS it))"),
        StructType().add("it", VectorUDT()),
    )
    train_df = (
        _join_levels(cells.withColumn("_cell", to_json("levels")), level_index)
        .groupBy("_cell", "outcome", "against")
        .agg(sort_array(collect_set("slot")).alias("indices"))
        .select(
            vector["it"].alias("features"),
            expr("stack(2, 1D, outcome, 0D, against) AS (label, mass)"),
        )
    )
    model = LogisticRegression(
        weightCol="mass", regParam=1 / (prior_sd**2 * num_trials), standardization=False
    ).fit(train_df)
    coefficients = pa.table(
        {"slot": range(metrics["width"]), "effect": model.coefficients.toArray()}
    )
    factors = level_index.join(cells.sparkSession.createDataFrame(coefficients), "slot")
    return math.exp(model.intercept), factors.select(
        "level", exp("effect").alias("factor")
    )
