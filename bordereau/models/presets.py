"""Preconfigured model runs on an extract folder, using the dates in `bordereau.sample_parameters`."""

from pyspark.sql import DataFrame, SparkSession

from bordereau.models import predictions, relativities, unusual_payments
from bordereau.sample_parameters import (
    HISTORY,
    MIDDLE_OF_2022,
    START_OF_2022,
    START_OF_2023,
)
from bordereau.sources.extract import read_extract


def claim_frequency_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict claim counts for policies starting from July 2022 onwards, training on earlier policies."""
    return predictions.claim_frequency_model(
        read_extract(spark, folder), MIDDLE_OF_2022, HISTORY.end
    )


def claim_severity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the cost of claims created in the second half of 2022, training on earlier claims."""
    return predictions.claim_severity_model(
        read_extract(spark, folder), MIDDLE_OF_2022, START_OF_2023
    )


def lapse_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict first-year lapse risk for policies starting in the first half of 2022, training on 2021 policies."""
    return predictions.lapse_model(
        read_extract(spark, folder), START_OF_2022, HISTORY.end
    )


def rating_relativities(spark: SparkSession, folder: str) -> DataFrame:
    """Fit claim frequency factors for product and territory over the book's history."""
    return relativities.rating_relativities(read_extract(spark, folder), HISTORY.end)


def unusual_claim_payables(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all claim payments for review by outlier score."""
    return unusual_payments.unusual_claim_payables(read_extract(spark, folder))
