"""Access to the input tables and the cleaned views shared by multiple queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.platforms import Rules
from pagetide.operators import cohorts, protections, referrals, report, watchers
from pagetide.policy import PRIVACY_FLOOR, STUDY_LANG, ProtectionScope
from pagetide.sources import dumps, report_files, responses
from pagetide.sources.tables import read_rules, read_table, list_table_days


@dataclass(frozen=True)
class Dataset:
    """The input tables in `folder`. Read a table by name with `data["page_info"]`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, self.folder, table)

    @cached_property
    def rules(self) -> Rules:
        """The rules that map referrers to platforms."""
        return read_rules(self.spark, self.folder)

    def referred_requests(self, langs: list[str] | None = None) -> DataFrame:
        """Return article views referred by a platform."""
        return referrals.referred_requests(self["request_log"], self.rules, langs)

    def referral_counts(self) -> DataFrame:
        """Count referred requests per day, platform and page, with no threshold applied."""
        return referrals.count_by_device(self.referred_requests())

    def listed_days(self) -> DataFrame:
        """Return listings from the request log, using the stored daily table for other dates."""
        is_logged_day = F.col("dt").isin(
            list_table_days(self.spark, self.folder, "request_log")
        )
        stored = report.get_listings(self["referral_history"]).filter(~is_logged_day)
        recomputed = self.referral_counts().filter(
            f"page_id IS NOT NULL AND sviews_desktop + sviews_mobile > {PRIVACY_FLOOR}"
        )
        columns = ["dt", *report.SERIES_KEY]
        return stored.select(columns).unionByName(recomputed.select(columns))

    def daily_totals(self) -> DataFrame:
        """Return daily views per article across all referrers."""
        return referrals.sum_daily_views(
            referrals.filter_hourly_article_views(self["hourly_views"])
        )

    def report_rows(self) -> DataFrame:
        """Parse the valid lines of historical report files."""
        return report_files.parse_valid_lines(self["report_lines"])

    def cohort(self) -> DataFrame:
        """Return the study cohort pages that have a valid first report date."""
        return cohorts.filter_valid_cohort(self["study_cohort"])

    def dump_tuples(self) -> DataFrame:
        """Return the protection records from all dumps."""
        return dumps.dump_tuples(self["restriction_dump"])

    def start_tuples(self) -> DataFrame:
        """Return the protection records from the dump at the start of the study period."""
        return self.dump_tuples().filter(
            F.col("snapshot_date") == ProtectionScope.start
        )

    def study_changes(self) -> DataFrame:
        """Return the study wiki's valid protection changes since the start dump."""
        return protections.filter_valid_changes(
            protections.scope_change_log(self["restriction_changes"])
        )

    def protection_states(self) -> DataFrame:
        """Return each cohort page's protection state at and after its first report."""
        cohort = self.cohort()
        initial_levels = protections.get_snapshot_levels(self.start_tuples(), cohort)
        return protections.replay_states(cohort, initial_levels, self.study_changes())

    def watcher_deltas(self) -> DataFrame:
        """Compute each baseline page's watcher deltas from its latest stored API response."""
        info_responses = responses.filter_info_responses(self["api_responses"]).filter(
            F.col("lang") == STUDY_LANG
        )
        return watchers.watcher_deltas(
            self["watcher_baseline"],
            responses.flatten_page_info(responses.parse_bodies(info_responses)),
        )
