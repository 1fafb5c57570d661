"""A persistent ledger of the days completed by each stage of a job."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.columns import create_values_df
from pagetide.storage import make_folder

SCHEMA = "stage STRING, dt DATE, run_no INT, settings STRING"


class RunLedger:
    """Tracks a run's progress in the Parquet table at `path`, with one row per stage, day and run.

    A day is recorded only after its output is committed. If a run stops between the two steps, the
    day stays pending and the next run rewrites it. `settings` maps each stage to the configuration
    that affects its output in this run.
    """

    def __init__(self, spark: SparkSession, path: str, **settings: object):
        self._spark = spark
        self._settings = {stage: json.dumps(value) for stage, value in settings.items()}
        self._path = make_folder(spark, path)
        entries = sorted(self.entries().collect(), key=lambda entry: entry.run_no)
        self._finished_in = {(entry.stage, entry.dt): entry.run_no for entry in entries}
        self._finished_with = {
            (entry.stage, entry.dt): entry.settings for entry in entries
        }
        self.run_no = max(self._finished_in.values(), default=0) + 1

    def entries(self) -> DataFrame:
        """Read all ledger entries."""
        return self._spark.read.schema(SCHEMA).parquet(self._path)

    def pending(
        self, stage: str, days: Sequence[date], after: str | None = None
    ) -> list[date]:
        """Return the days `stage` has not completed, or that upstream stage `after` has rerun since.

        Raises ValueError if a day that would be skipped was completed with different settings.
        """
        get_run = self._finished_in.get
        pending_days = [
            day for day in days if get_run((stage, day), 0) < get_run((after, day), 1)
        ]
        for day in sorted(set(days) - set(pending_days)):
            if (
                stored_settings := self._finished_with[stage, day]
            ) != self._settings.get(stage):
                raise ValueError(
                    f"{stage} finished {day} with the settings {stored_settings}, not "
                    f"{self._settings.get(stage)}; redo the day or start a new ledger"
                )
        return pending_days

    def record(self, stage: str, days: Sequence[date]) -> None:
        """Mark the days as completed by this run in a single write."""
        settings = self._settings.get(stage)
        entries_df = create_values_df(self._spark, "dt", days).select(
            F.lit(stage).alias("stage"),
            "dt",
            F.lit(self.run_no).alias("run_no"),
            F.lit(settings).cast("string").alias("settings"),
        )
        entries_df.write.parquet(self._path, mode="append")
        self._finished_in.update({(stage, day): self.run_no for day in days})
        self._finished_with.update({(stage, day): settings for day in days})
