"""Full refresh: raw files to Bronze to Silver.

Every step overwrites its table using only its inputs, so the refresh is idempotent. A run that
fails at any point can be restarted, and rerunning the same delivery produces the same rows.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from clientela.feeds import FEEDS
from clientela.operators.projection import preview
from clientela.plans.bronze import Listener, Outcome, ingest, log_outcome, read_bronze
from clientela.plans.silver import SILVER_TABLE, publish_silver, publish_silver_strictly
from clientela.sources.lake import Lake, TableError


class RefreshResult(NamedTuple):
    """The published Silver table and the outcome for each table in the refresh."""

    silver: DataFrame
    outcomes: list[Outcome]


class RefreshFailed(RuntimeError):
    """Silver could not be built. Ingested feeds are not rolled back; see ``outcomes``."""

    def __init__(self, reason: str, outcomes: list[Outcome]):
        super().__init__(reason)
        self.outcomes = outcomes


def rebuild_silver(lake: Lake, strict: bool = False) -> DataFrame:
    """Rebuild Silver from the lake's Bronze tables, or raise ``TableError`` and leave it unchanged.

    With ``strict``, an unparseable code or date raises ``TableError`` instead of becoming null.
    """
    bronze = read_bronze(lake)
    if not strict:
        return publish_silver(lake, bronze)
    silver, _ = publish_silver_strictly(lake, bronze)
    if silver is None:
        raise TableError("Bronze holds unreadable codes or dates.")
    return silver


def refresh(
    lake: Lake,
    raw_dir: str,
    strict: bool = False,
    listener: Listener = log_outcome,
    at_once: int = len(FEEDS),
) -> RefreshResult:
    """Ingest a delivery, rebuild Silver and show five of its rows with the schema.

    A feed that was not delivered keeps its existing Bronze table. If it has none, Silver is not
    written and ``RefreshFailed`` is raised. ``listener`` is called as each table finishes.
    """
    bronze_outcomes = ingest(lake, raw_dir, listener, at_once)
    try:
        silver = rebuild_silver(lake, strict)
    except TableError as error:
        failed_outcome = Outcome(SILVER_TABLE, "failed")
        listener(failed_outcome)
        raise RefreshFailed(str(error), [*bronze_outcomes, failed_outcome]) from error
    silver_outcome = Outcome(SILVER_TABLE, "built", silver.count())
    listener(silver_outcome)
    preview(silver)
    return RefreshResult(silver, [*bronze_outcomes, silver_outcome])
