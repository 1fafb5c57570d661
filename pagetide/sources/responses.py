"""Parse stored wiki API responses and flatten them into pages and revisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.columns import prevent_inlining
from pagetide.functions.dates import iso_timestamp
from pagetide.operators.report import with_page_defaults
from pagetide.operators.skew import prefilter
from pagetide.policy import STUDY_LANG
from pagetide.session import session_settings
from pagetide.storage import materialize

# Array elements are typed as VARIANT so that one malformed element cannot invalidate the others.
RESPONSE_SCHEMA = "STRUCT<query: STRUCT<pages: ARRAY<VARIANT>>, `continue`: VARIANT>"


def filter_info_responses(responses_df: DataFrame) -> DataFrame:
    """Return the page info responses for all languages."""
    return responses_df.filter("prop = 'info'")


def filter_revision_responses(
    responses_df: DataFrame, lang: str = STUDY_LANG
) -> DataFrame:
    """Return the revision responses for the given language."""
    return responses_df.filter("prop = 'revisions'").filter(F.col("lang") == lang)


def parse_bodies(responses_df: DataFrame) -> DataFrame:
    """Parse bodies into `pages` and `continuation`, and materialize them for the functions below.

    A body that is not complete JSON with an array at `query.pages` is retained, with null `pages`.
    If an object has duplicate keys, the last value is used.

    `from_json` tolerates syntax errors, so the body goes through the strict variant parser and is
    then cast to the schema. That parser ignores trailing content after the first value, so the body
    is wrapped in an array, followed by its hash as a sentinel. The second element equals the hash
    only if the body is exactly one JSON value.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(',"'), "marker", F.lit('"]'))
    )
    is_complete = F.try_variant_get("wrapped", "$[1]", "string") == F.col("marker")
    parsed_body = F.when(
        is_complete, F.try_variant_get("wrapped", "$[0]", RESPONSE_SCHEMA)
    )
    continuation = F.try_variant_get("answer.continue", "$.rvcontinue", "string")
    with session_settings(
        responses_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(
            responses_df.withColumn("marker", F.sha2("body", 256))
            .withColumn("wrapped", prevent_inlining(wrapped))
            .withColumn("answer", prevent_inlining(parsed_body))
            .select(
                *responses_df.columns,
                "answer.query.pages",
                continuation.alias("continuation"),
            )
            .withColumn("body", F.when(F.col("pages").isNull(), F.col("body")))
        )


def filter_rejected_responses(responses_df: DataFrame) -> DataFrame:
    """Return the responses whose body failed to parse, in their original form."""
    return responses_df.filter("pages IS NULL").drop("pages", "continuation")


def extract_page_info_entries(responses_df: DataFrame) -> DataFrame:
    """Return each page entry with its array index as `page_place`. Missing values are null."""
    return _explode_pages(responses_df).select(
        "lang",
        "page_id",
        "fetched_at",
        "response_id",
        "page_place",
        F.try_variant_get("page", "$.title", "string").alias("page_title"),
        _extract_integer("page", "watchers").alias("watchers"),
        _extract_integer("page", "visitingwatchers").alias("visitingwatchers"),
    )


def flatten_page_info(responses_df: DataFrame) -> DataFrame:
    """Return one row per page, with all values from its latest entry and a total `entries` count."""
    value_columns = ("page_title", "watchers", "visitingwatchers")
    entry = F.struct("fetched_at", "response_id", "page_place", *value_columns)
    latest_df = (
        extract_page_info_entries(responses_df)
        .groupBy("lang", "page_id")
        .agg(F.max(entry).alias("latest"), F.count("*").alias("entries"))
    )
    fields = (*value_columns, "fetched_at")
    pages_df = latest_df.select(
        "lang", "page_id", *(f"latest.{name}" for name in fields), "entries"
    )
    return with_page_defaults(pages_df)


def flatten_revisions(responses_df: DataFrame) -> DataFrame:
    """Deduplicate revisions across paginated responses, taking all values from the latest entry."""
    revisions = F.try_variant_get("page", "$.revisions", "array<variant>")
    entry = F.struct(
        _extract_integer("revision", "revid").alias("rev_id"),
        iso_timestamp(F.try_variant_get("revision", "$.timestamp", "string")).alias(
            "ts"
        ),
        F.try_variant_get("revision", "$.sha1", "string").alias("sha1"),
    )
    latest_sql = "max(struct(fetched_at, response_id, page_place, place, page_id, entry)) AS latest"
    return (
        _explode_pages(responses_df)
        .select("*", F.posexplode(revisions).alias("place", "revision"))
        .withColumn("entry", prevent_inlining(entry))
        .filter("entry.rev_id IS NOT NULL AND entry.ts IS NOT NULL")
        .groupBy("entry.rev_id")
        .agg(F.expr(latest_sql))
        .select("rev_id", "latest.page_id", "latest.entry.ts", "latest.entry.sha1")
    )


def find_pagination_gaps(
    responses_df: DataFrame, stored_revisions_df: DataFrame
) -> DataFrame:
    """Find revisions referenced by a continuation token but missing from all responses."""
    next_rev_id = F.regexp_extract("continuation", r"\A[0-9]+\|([0-9]{1,18})\z", 1)
    missing_df = materialize(
        responses_df.select(
            _extract_integer("get(pages, 0)", "pageid").alias("page_id"),
            next_rev_id.try_cast("bigint").alias("rev_id"),
            "fetched_at",
        )
        .filter("page_id IS NOT NULL AND rev_id IS NOT NULL")
        .groupBy("page_id", "rev_id")
        .agg(
            F.expr("count(*) AS responses"),
            F.expr("max(fetched_at) AS last_fetched_at"),
        )
        .join(flatten_revisions(responses_df), "rev_id", "left_anti")
    )
    stored_df = prefilter(stored_revisions_df, missing_df, ["rev_id"]).selectExpr(
        "rev_id", "true AS stored"
    )
    return missing_df.join(stored_df.distinct(), "rev_id", "left").selectExpr(
        "page_id",
        "rev_id AS next_rev_id",
        "responses",
        "last_fetched_at",
        "stored IS NOT NULL AS stored",
    )


def _explode_pages(responses_df: DataFrame) -> DataFrame:
    explode_sql = "posexplode(pages) AS (page_place, page)"
    return (
        responses_df.selectExpr("lang", "fetched_at", "response_id", explode_sql)
        .withColumn("page_id", prevent_inlining(_extract_integer("page", "pageid")))
        .filter("page_id IS NOT NULL")
    )


def _extract_integer(variant_sql: str, key: str) -> Column:
    """Extract the JSON integer at `key`. Numeric strings, decimals and booleans return null."""
    value_sql = f"try_variant_get({variant_sql}, '$.{key}')"
    return F.expr(
        f"if(schema_of_variant({value_sql}) = 'BIGINT', try_cast({value_sql} AS BIGINT), NULL)"
    )
