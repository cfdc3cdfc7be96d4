"""Detect average purchase outliers per customer type using the interquartile range (IQR)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions.parsing import as_amount
from clientela.functions.text import lower_cased
from clientela.operators.joins import lookup_join
from clientela.operators.projection import evaluate_once
from clientela.operators.quantiles import exact_quantiles
from clientela.sources.scratch import materialize


def find_purchase_outliers(profiles: DataFrame, iqr_factor: int = 3) -> DataFrame:
    """Return profiles more than ``iqr_factor`` IQRs beyond their customer type's exact quartiles."""
    # Wrap the customer type in a struct to make the join key null-safe.
    group_key = F.struct(lower_cased(F.col("tipo_cliente")).alias("customer_type"))
    amounts = (
        evaluate_once(profiles, "amount", as_amount(F.col("promedio_compras")))
        .where(F.col("amount").isNotNull())
        .select("codigo_cliente", group_key.alias("group"), "amount")
    )
    probabilities = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    quartiles = materialize(exact_quantiles(amounts, "group", "amount", probabilities))
    amount = F.col("amount")
    q1 = F.col("q1")
    q3 = F.col("q3")
    return (
        lookup_join(amounts, quartiles, "group", "inner")
        .where(
            ~amount.between(q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1))
        )
        .select("codigo_cliente", "group.customer_type", "amount", "q1", "q3")
    )
