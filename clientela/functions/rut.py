"""Validation of the RUT, a national ID made of a numeric body and a modulo-11 check character."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientela.functions.text import is_placeholder

# Weights of the body's digits, from the right.
_WEIGHTS = (2, 3, 4, 5, 6, 7, 2, 3, 4)
# The check character for each remainder, 0 to 10, of the weighted sum.
_CHECK_CHARACTERS = "0K987654321"


def compact_rut(rut: Column) -> Column:
    """Remove dots, hyphens and spaces, and uppercase the check character."""
    return F.translate(rut, "k.- ", "K")


def rut_body(compact: Column) -> Column:
    """Extract the number before the check character; null if the compact RUT is malformed."""
    digits = F.left(compact, F.length(compact) - 1)
    return F.when(compact.rlike(r"^[1-9]\d{6,8}[\dK]\z"), digits).cast("int")


def compute_check_character(body: Column) -> Column:
    """Compute the modulo-11 check character for a RUT body."""
    weighted_sum = sum(
        F.floor(body / 10**position) % 10 * weight
        for position, weight in enumerate(_WEIGHTS)
    )
    return F.substring(F.lit(_CHECK_CHARACTERS), weighted_sum % 11 + 1, 1)


def rut_status(compact: Column, body: Column) -> Column:
    """Classify a RUT as 'missing', 'malformed', 'valid' or 'wrong_check'."""
    return (
        F.when(
            body.isNull(),
            F.when(is_placeholder(compact), "missing").otherwise("malformed"),
        )
        .when(compact.endswith(compute_check_character(body)), "valid")
        .otherwise("wrong_check")
    )


def normalize_rut(compact: Column, status: Column) -> Column:
    """Format a valid RUT as body, hyphen and check character; otherwise return null."""
    return F.when(
        status == "valid", F.overlay(compact, F.lit("-"), F.length(compact), 0)
    )
