"""Multiplicative claim frequency factors by Bailey's minimum bias method.

The method alternately balances territory and product factors until both reproduce their actual claims. Each pass is
a Spark job over the product-territory cells. The cells and both sets of factors are DataFrames, so none of them has a
size limit. Only the product factors are materialized between passes.

On sparse data convergence is slow, with the factors drifting in one direction for hundreds of passes. Momentum is
therefore applied while the steps keep improving the fit: a pass starts one extrapolated step ahead
(O'Donoghue and Candès, "Adaptive restart for accelerated gradient schemes", 2015).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, greatest, lit, min_by, xxhash64

from bordereau.functions.text import category
from bordereau.models.experience import policy_experience
from bordereau.models.glm import factor_level
from bordereau.operators.joins import HotKeys
from bordereau.plans.custom_fields import policy_field_values
from bordereau.sources.mart import Mart
from bordereau.sources.scratch import materialize, materialize_with_metrics


def rating_relativities(
    mart: Mart, through: int, tolerance: float = 0.0005, max_passes: int = 2_000
) -> DataFrame:
    """Fit a frequency factor per product and per territory, and return them with the fitted claims for each pair.

    `fitted_claims = exposure_years * product_factor * territory_factor`. Territory totals equal the actual
    claims. Product totals match within the relative `tolerance`, applied to the greater of the product's
    claim count and 50. A policy's territory is the first value saved for it.
    """
    first_territory = min_by(category("field_value"), "id").alias("territory")
    territories = (
        policy_field_values(mart, "territory")
        .groupBy("policy_locator")
        .agg(first_territory)
    )
    cells = (
        policy_experience(mart, through)
        .join(territories, "policy_locator", "left")
        .groupBy("product_name", "territory")
        .agg(
            F.sum("exposure_years").alias("exposure_years"),
            F.sum("claims").alias("claims"),
        )
        # Use factor levels as join keys so that null products and territories still match.
        .withColumns(
            {
                "product": factor_level("product", "product_name"),
                "place": factor_level("territory", "territory"),
            }
        )
        .withColumn("cell", xxhash64("product", "place"))
        .transform(materialize, "rating-cells")
    )
    hot = HotKeys.find(cells, ["product", "place"], spread_by="cell")
    num_unbalanced = count_if(
        expr("abs(fitted_claims - claims)") > tolerance * greatest("claims", lit(50))
    )
    progress = expr("coalesce(sum((claims - fitted_claims) * ln(step)), 0)")
    estimates = cells.withColumns(
        dict.fromkeys(["product_factor", "last_balanced"], lit(1.0))
    )
    improving_passes = 0
    for _ in range(max_passes):
        fitted = _balance_territories(estimates, hot)
        products = _balance_products(fitted)
        products, metrics = materialize_with_metrics(
            products, "products", unbalanced=num_unbalanced, progress=progress
        )
        if not metrics["unbalanced"]:
            return fitted.drop("product", "place", "cell", "last_balanced")
        improving_passes = improving_passes + 1 if metrics["progress"] > 0 else 0
        next_factor_sql = "balanced * step" if improving_passes > 2 else "balanced"
        factors = products.selectExpr(
            "product",
            f"{next_factor_sql} AS product_factor",
            "balanced AS last_balanced",
        )
        estimates = hot.join(cells, factors, "product")
    raise RuntimeError(f"the rating factors did not balance in {max_passes} passes")


def _balance_territories(cells: DataFrame, hot: HotKeys) -> DataFrame:
    """Add the territory factors that reproduce each territory's claims, holding `product_factor` fixed."""
    factors = cells.groupBy("place").agg(
        _balancing_factor("product_factor", "territory_factor")
    )
    joined = hot.join(cells, factors, "place")
    return joined.withColumn(
        "fitted_claims", expr("exposure_years * product_factor * territory_factor")
    )


def _balance_products(cells: DataFrame) -> DataFrame:
    """Return each product's claims, the `balanced` factor that reproduces them, and its `step` ratio to the last."""
    totals = (F.sum(name).alias(name) for name in ("claims", "fitted_claims"))
    products = cells.groupBy("product", "last_balanced").agg(
        *totals, _balancing_factor("territory_factor", "balanced")
    )
    return products.withColumn(
        "step", expr("if(balanced * last_balanced > 0, balanced / last_balanced, 1)")
    )


def _balancing_factor(fixed_factor: str, alias: str) -> Column:
    return expr(
        f"coalesce(try_divide(sum(claims), sum(exposure_years * {fixed_factor})), 0) AS {alias}"
    )
