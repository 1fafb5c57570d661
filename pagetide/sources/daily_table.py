"""The daily referrals table: a Parquet catalog table partitioned by year, month and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pagetide.session import session_settings
from pagetide.sources.tables import day_of_partition, list_distinct_days, filter_days
from pagetide.storage import is_folder, make_folder, materialize

PARTITION_COLUMNS = ["year", "month", "day"]
# Prevents a full overwrite of a table created elsewhere without the partitionOverwriteMode option.
DYNAMIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}

CREATE_TABLE_SQL = """
    CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) (
        source STRING COMMENT 'Platform that referred the readers',
        lang STRING COMMENT 'Language edition of the article',
        page_id BIGINT COMMENT 'Article within that language; null for requests without a page',
        sviews_desktop BIGINT COMMENT 'Views from the platform on the desktop site',
        sviews_mobile BIGINT COMMENT 'Views from the platform on the mobile site',
        total_views BIGINT COMMENT 'Views from all referrers that day; null if unknown',
        year INT COMMENT 'UTC year of the views',
        month INT COMMENT 'UTC month of the views',
        day INT COMMENT 'UTC day of the month of the views'
    )
    USING parquet
    OPTIONS (partitionOverwriteMode 'dynamic')
    PARTITIONED BY (year, month, day)"""

CLEAR_PARTITION_SQL = """
    INSERT OVERWRITE TABLE IDENTIFIER(:name)
    PARTITION (year = {0.year}, month = {0.month}, day = {0.day})
    SELECT NULL, NULL, NULL, NULL, NULL, NULL WHERE false"""


class DailyTable:
    """The catalog table `name`, stored at `location` or by default in the warehouse directory."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        self.location = location

    def create(self) -> None:
        """Create the table if it does not exist, recovering any partitions at its location."""
        if self.spark.catalog.tableExists(self.name):
            return
        if self.location is None:
            self._sql(CREATE_TABLE_SQL)
        else:
            make_folder(self.spark, self.location)
            self._sql(f"{CREATE_TABLE_SQL} LOCATION :location", location=self.location)
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        """Read the table, registering it first if its location was written via another catalog."""
        if self.location is not None and is_folder(self.spark, self.location):
            self.create()
        return self.spark.table(self.name)

    def overwrite_days(self, df: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the partitions for `days` with `df`, clearing those it has no rows for.

        Other partitions are left unchanged, even if `df` contains rows for them.
        """
        self.create()
        df = filter_days(df, days).select(self.spark.table(self.name).columns)
        existing_days = self._stored_days() & set(days)
        if existing_days:
            # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
            df = materialize(df)
            for day in existing_days.difference(list_distinct_days(df)):
                self._sql(CLEAR_PARTITION_SQL.format(day))
        with session_settings(self.spark, DYNAMIC_OVERWRITE):
            df.hint("rebalance", *PARTITION_COLUMNS).write.insertInto(
                self.name, overwrite=True
            )

    def _stored_days(self) -> set[date]:
        partitions = self._sql("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        return {day_of_partition(row.partition) for row in partitions}

    def _sql(self, statement: str, **params: str) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.name, **params})
