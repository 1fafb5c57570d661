"""Display formatting for masked counts, estimates and report page wiki markup."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report page templates. The header takes the date, its MM-DD and the previous day's MM-DD.
PAGE_HEADER = """\
== Top articles by platform traffic on %1$s ==
Last updated on ~~~~~

{| class="wikitable sortable"
!Rank
!Platform
!Article
!Platform traffic %2$s
!Platform traffic %3$s
!All traffic %2$s
!Watchers
!Visiting watchers"""
PAGE_FOOTER = "|}"
PAGE_SUMMARY = "Traffic report for %s"


def format_masked_count(count: Column, threshold: int) -> Column:
    """Format a count as a string, showing 0 (a suppressed value) as `< threshold`."""
    return F.when(count == 0, f"< {threshold}").otherwise(count.cast("string"))


def format_estimates(mean: Column, lower: Column, upper: Column) -> Column:
    """Format `mean [lower-upper]` to three decimals. Return null if any input is null."""
    return F.concat(
        _format_decimal(mean),
        F.lit(" ["),
        _format_decimal(lower),
        F.lit("-"),
        _format_decimal(upper),
        F.lit("]"),
    )


def format_share(count: Column, share: Column) -> Column:
    """Format `count (share)`, rounding half-even to three decimals. Null if `share` is null."""
    return F.concat(
        count.cast("string"),
        F.lit(" ("),
        _format_decimal(F.bround(share, 3)),
        F.lit(")"),
    )


def report_dates(day: Column) -> list[Column]:
    """Return a report's date labels: the full date, its MM-DD and the previous day's MM-DD."""
    return [
        F.date_format(day, "yyyy-MM-dd").alias("date_label"),
        F.date_format(day, "MM-dd").alias("day_label"),
        F.date_format(F.date_sub(day, 1), "MM-dd").alias("previous_day_label"),
    ]


def format_page_header(day: Column) -> Column:
    """Format the heading and table header of a report page."""
    return F.format_string(PAGE_HEADER, *report_dates(day))


def format_page_summary(day: Column) -> Column:
    """Format the edit summary used when publishing a report page."""
    return F.format_string(PAGE_SUMMARY, day.cast("string"))


def format_report_row() -> Column:
    """Format a ranked, masked entry as an unescaped wiki table row. Nulls become empty strings."""
    title = _format_cell("page_title")
    article_link = F.concat(F.lit("[[w:"), title, F.lit("|"), title, F.lit("]]"))
    count_columns = (
        "sviews",
        "sviewsyesterday",
        "total_views",
        "watchers",
        "visitingwatchers",
    )
    cells = [
        _format_cell("rank"),
        _format_cell("source"),
        article_link,
        *map(_format_cell, count_columns),
    ]
    return F.concat_ws("\n|", F.lit("|-"), *cells)


def _format_cell(name: str) -> Column:
    return F.expr(f"coalesce(string({name}), '')")


def _format_decimal(number: Column) -> Column:
    return F.call_function("format_number", number, F.lit("0.000"))
