"""Explicit schemas for the input tables. Schema inference is never used."""

TABLE_SCHEMAS = {
    "request_log": """
        page_id BIGINT, ts TIMESTAMP, referer STRING, referer_class STRING,
        normalized_host STRUCT<project: STRING, project_class: STRING>, namespace_id INT,
        access_method STRING, agent_type STRING, is_pageview BOOLEAN, loaded_at TIMESTAMP,
        year INT, month INT, day INT""",
    "platform_rules": "rule_no BIGINT, match_kind STRING, pattern STRING, source STRING",
    "hourly_views": """
        page_id BIGINT, project STRING, namespace_id INT, agent_type STRING, view_count BIGINT,
        year INT, month INT, day INT, hour INT""",
    "referral_history": """
        source STRING, lang STRING, page_id BIGINT, sviews_desktop BIGINT, sviews_mobile BIGINT,
        total_views BIGINT, year INT, month INT, day INT""",
    "page_info": """
        page_id BIGINT, lang STRING, page_title STRING, watchers BIGINT, visitingwatchers BIGINT,
        fetched_at TIMESTAMP""",
    "report_lines": "line_no BIGINT, report_date DATE, lang STRING, line STRING",
    "study_cohort": "page_id BIGINT, first_date STRING",
    "watcher_baseline": "page_id BIGINT, watchers BIGINT, visitingwatchers BIGINT",
    "page_revisions": "rev_id BIGINT, page_id BIGINT, ts TIMESTAMP, sha1 STRING",
    "api_responses": """
        response_id BIGINT, lang STRING, prop STRING, fetched_at TIMESTAMP, body STRING""",
    "restriction_dump": "line_no BIGINT, snapshot_date DATE, line STRING",
    "restriction_changes": """
        change_id BIGINT, page_id BIGINT, meta STRUCT<dt: STRING>,
        page_restrictions MAP<STRING, STRING>, wiki_db STRING, year INT, month INT""",
}
