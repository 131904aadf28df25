"""Recovery of batches blocked by a few bad orders, and fault injection to simulate interrupted runs."""

import copy
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans.cleaning import blocking_reasons
from orderlake.plans.daily_run import RunReport, publish, refresh_gold
from orderlake.plans.lake import Lake
from orderlake.plans.silver import build_silver
from orderlake.schemas import FACT_TABLE, SHOP, SOURCE_TABLES
from orderlake.sources.table_set import Load, TableSet


def recover_held_batches(lake: Lake) -> RunReport:
    """Publish the complete Bronze batches missing from Silver, excluding the orders that block them.

    Blocking orders are quarantined in raw form with their ``reasons``, so a later valid duplicate can replace one.
    The remaining rows must still pass the quality gate. Bronze and already published dates are not rewritten.
    """
    complete_dates = set.intersection(
        *(set(lake.silver_inputs[table].dates()) for table in SOURCE_TABLES)
    )
    held_dates = complete_dates - set(lake.facts.of_feed(SHOP).dates())
    reasons = blocking_reasons(lake.settings.rules)
    if held_dates:
        orders_df = lake.silver_inputs["orders"].read(held_dates)
        lake.quarantine.replace(
            orders_df.withColumn("reasons", reasons).filter("size(reasons) > 0"),
            held_dates,
        )
    batches = build_silver(lake, held_dates, set_aside=F.size(reasons) > 0)
    return RunReport(batches, refresh_gold(lake) if lake.facts.dates() else ())


class _RunAbortedError(Exception):
    pass


class _AbortingLoad(Load):
    def write(self, name: str, df: DataFrame) -> DataFrame:
        if name == FACT_TABLE:
            raise _RunAbortedError
        return super().write(name, df)

    def discard(self) -> None:
        """Skip cleanup of uncommitted files to simulate a killed job."""


def publish_until_fact(lake: Lake, day: date) -> None:
    """Run the real publish job, aborting after the dimension writes and before the fact table write."""
    failing_lake = copy.copy(lake)
    failing_lake.silver = TableSet(
        lake.spark, lake.silver.folder.path, lake.silver, _AbortingLoad
    )
    with suppress(_RunAbortedError):
        publish(failing_lake, day)
