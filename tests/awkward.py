"""Generate small input tables covering the edge cases that their data contracts allow.

All URLs, titles, hashes and malformed lines are synthetic. Values are sampled from short lists of
boundary cases, so that ties, duplicates and exact threshold values occur frequently.
"""

import json
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from random import Random

from pagetide.sources.dumps import INSERT_PREFIX
from pagetide.sources.report_files import HEADER_LINE
from tests.support import utc

PAGES = [7, 7, 7, 7, -3, 0, 1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 2**40, 2**63 - 1]
LANGS = ["en", "en", "en", "de", "", "007", "zh/é=x"]
SOURCES = ["Alpha", "Beta", "alpha", "Émile", "Ａ", "😀"]
TITLES = [
    *(
        "Plain",
        "NaN",
        "Null",
        "0047",
        "--",
        " pad ",
        "a,b",
        "#hash",
        "pipe|]]",
        "100%s %1$s",
    ),
    *('"Quoted"', 'In"ner', '"', '""', "back\\slash\\", '\\"', "é かな 😀"),
]
TYPES = ["edit", "edit", "move", "upload", "edit-x", "Edit", ""]
LEVELS = ["sysop", "autoconfirmed", "", None, "a=b;c"]

RULES = [
    (40, "suffix", "alpha.test", "Alpha"),
    (10, "exact", "video.alpha.test", "Beta"),
    (-5, "suffix", "b.test", "Beta"),
    (50, "exact", "q.test", "Émile"),
    (60, "suffix", "unscreened.test", "Alpha"),
    (70, "suffix", ".dotted.test", "Beta"),
    (1, "contains", "alpha", "Alpha"),
    (2, "contains", "b.test", "Beta"),
    (3, "contains", "q.test/", "Émile"),
    (4, "contains", "%_'\\", "Alpha"),
    (5, "contains", "dotted", "Beta"),
]
REFERERS = [
    *(
        None,
        "",
        "-",
        "::",
        "https://",
        "alpha.test/share",
        "//alpha.test/",
        "://alpha.test/",
    ),
    *("https://alpha.test", "https://notalpha.test/", "https://video.alpha.test/"),
    *("https://q.test", "https://q.test/", "https://faq.test/", "https://ab.test#x"),
    *(
        "https://guest@alpha.test/",
        "https://a:b@c@m.alpha.test:80/x@y",
        "https://alpha.test:/",
    ),
    *("https://alpha.test:x/", "https://alpha.test@other.test/", "https://[::1]/alpha"),
    *("https://m_x.alpha.test/", "https://alpha.test./", "https://ALPHA.TEST/?alpha"),
    *(" https://alpha.test/", "https://alpha.test/a b", "https://alpha.test/\n"),
    *(
        "https://alpha.test/\N{NO-BREAK SPACE}",
        "https://é.alpha.test/",
        "app+x-1://alpha.test?é",
    ),
    *(
        "https://other.test/?u=https://alpha.test/",
        "https://other.test/",
        "https://x.dotted.test/",
    ),
    *("https://unscreened.test/", "https://unscreened.test/%_'\\"),
    "https://alpha.test/" + "x" * 9000,
    *(f"https://alpha.test/p/{post}" for post in range(4)),
]
BAD_TIMES = [
    *(
        None,
        "",
        "-",
        "2020-04-31T10:00:00Z",
        "2020-04-01T24:00:00Z",
        "2020-04-01T10:00:60Z",
    ),
    *("2020-04-01 10:00:00", "2020-4-1T10:00:00Z"),
    *("2020-04-01T10:00:00Z\n", "2020-04-01T10:00:00.5Z"),
]
BAD_DATES = [
    *(None, "", "2020_02_30", "2020-03-12", "2020_3_5"),
    *(" 2020_03_05", "2020_03_05\n", '"x\ty'),
]
BROKEN_BODIES = [
    *(None, "", "null", "<html>busy</html>"),
    '{"error":{"code":"busy"}}',
    '{"query":{"pages":{"7":{}}}}',
    '{"query":{"pages":[{"pageid":7}]',
    '{"query":{"pages":[{"pageid":7}]}}}',
    '{"query":{"pages":[{"pageid":7}]}} trailing',
    '{"query":{"pages":[{"pageid":7}]}},"more":1',
    '{"query":{"pages":[{"pageid":7}]},"continue":{"rvcontinue":}',
    '[{"query":{"pages":[{"pageid":7}]}}]',
    "{'query':{'pages':[{'pageid':7}]}}",
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    revisions = _revisions(rng)
    pages = sorted(set(PAGES))
    days = ["2020_03_01", "2020_03_15", "2020_03_31", "2020_02_29", "2020_04_20"]
    counts = [None, 0, 29, 30, 31, 500]
    titles = [*TITLES, None, "", "tab\there", "two\nlines", "cr\r\nlf\r"]
    return {
        "request_log": _generate_requests(rng),
        "platform_rules": RULES,
        "hourly_views": _generate_hourly_views(rng),
        "referral_history": _generate_referral_history(rng),
        "page_info": [
            (
                page,
                lang,
                rng.choice(titles),
                *rng.choices(counts, k=2),
                _random_fetch_time(rng),
            )
            for page in pages
            for lang in sorted(set(LANGS))
            if rng.random() < 0.85
        ],
        "report_lines": _generate_report_lines(rng),
        "study_cohort": [(page, rng.choice(days)) for page in [*pages[2:], 99]]
        + [(100 + index, text) for index, text in enumerate(BAD_DATES)],
        "watcher_baseline": [
            (page, rng.choice(counts), rng.choice(counts))
            for page in [*pages[:-2], 100, 555]
        ],
        "page_revisions": revisions,
        "api_responses": _generate_api_responses(
            rng, [revision[0] for revision in revisions]
        ),
        "restriction_dump": _generate_dump_lines(rng),
        "restriction_changes": _generate_protection_changes(rng),
    }


def _random_timestamp(rng: Random, start_date: str, num_days: int) -> datetime:
    """Return a random timestamp, biased toward midnight and one second either side of it."""
    seconds = rng.choice([0, 0, 1, -1, 43_200, rng.randrange(86_400)])
    return utc(start_date) + timedelta(days=rng.randrange(num_days), seconds=seconds)


def _random_fetch_time(rng: Random) -> datetime:
    return utc("2020-06-01") + timedelta(days=rng.randrange(3))


def _generate_request(
    rng: Random, day: datetime, page: int | None, lang: str, referer: str
) -> list:
    ts = day + timedelta(
        minutes=30 * rng.randrange(48), seconds=rng.choice([0, 0, 0, 1])
    )
    delay = timedelta(hours=rng.choice([1] * 20 + [24, 25, 70]))
    loaded_at = ts.replace(minute=0, second=0) + delay
    ts = rng.choice([ts] * 60 + [None, ts + timedelta(days=400, microseconds=5)])
    access_method = rng.choice(["desktop", "mobile web"])
    view_fields = ["external", (lang, "encyclopedia"), 0, access_method, "user", True]
    return [page, ts, referer, *view_fields, loaded_at, day.year, day.month, day.day]


def _generate_requests(rng: Random) -> list[tuple]:
    days = [
        utc(day) for day in ("2020-04-29", "2020-04-30", "2020-05-01", "2020-05-03")
    ]
    daily_requests = {7: 1001, 1: 500, 2: 501, 3: 100, 4: 101, None: 620, 2**40: 21}
    edge_cases_by_column = {
        3: [None, "internal"],
        4: [None, ("en", "dictionary"), ("en", None), (None, "encyclopedia")],
        5: [None, 1],
        6: [None, "mobile app", "Desktop"],
        7: [None, "spider"],
        8: [None, False],
    }
    rows = [_generate_request(rng, utc("2020-05-04"), 7, "en", "-")]
    for day in days:
        for page, count in daily_requests.items():
            rows += [
                _generate_request(rng, day, page, "en", "https://m.b.test/")
                for _ in range(count)
            ]
        for lang in rng.choices(["de", ""], k=1030):
            rows.append(_generate_request(rng, day, 7, lang, "https://alpha.test/"))
    for _ in range(2500):
        choices = (days, [None, 5, 6, 7, 8, -3], LANGS, REFERERS)
        row = _generate_request(rng, *map(rng.choice, choices))
        for column, values in edge_cases_by_column.items():
            if rng.random() < 0.08:
                row[column] = rng.choice(values)
        rows.append(row)
    rng.shuffle(rows)
    return [tuple(row) for row in rows]


def _generate_hourly_views(rng: Random) -> list[tuple]:
    column_choices = (
        [*PAGES, None],
        [*(f"{lang}.encyclopedia" for lang in LANGS), "en.dictionary", "encyclopedia"],
        [0, 0, 0, 1, None],
        ["user", "user", "user", "spider", None],
        [0, 1, 700, 2**33],
    )
    days = [(4, 29), (4, 30), (5, 1), (5, 2), (5, 3)]
    return [
        (*map(rng.choice, column_choices), 2020, *rng.choice(days), rng.randrange(2))
        for _ in range(500)
    ]


def _generate_daily_series(rng: Random, max_views: int) -> Iterator[tuple]:
    view_counts = (0, 50, 101, 400, 401, 500, 501, 501, 600, 1000, 5010, 2**33)
    density = rng.choice([0.1, 0.5, 1.0])
    for offset in range(22):
        if offset != 9 and rng.random() < density:
            day = date(2020, 4, 12) + timedelta(days=offset)
            views = rng.choice([count for count in view_counts if count <= max_views])
            total = rng.choice([None, 0, 9000])
            yield views // 3, views - views // 3, total, day.year, day.month, day.day


def _generate_referral_history(rng: Random) -> list[tuple]:
    rows = []
    for page in [*sorted(set(PAGES)), None]:
        max_views = rng.choice([400, 500, 500, 600, 2**40, 2**40])
        for lang in sorted(set(LANGS)):
            for source in rng.sample(SOURCES, 3 if lang == "en" else 1):
                rows += [
                    (source, lang, page, *day)
                    for day in _generate_daily_series(rng, max_views)
                ]
    return rows


def _generate_report_lines(rng: Random) -> list[tuple]:
    numbers = ["0", "0.0", "007", "7", "30", "500", "501", "501.0", "900", "9" * 18]
    edge_cases = [
        "",
        "",
        "",
        "-1",
        "1.5",
        "1.00",
        ".0",
        " 7",
        "٣",
        "n/a",
        "9" * 19,
        "7\n",
    ]
    days = [date(2020, 1, 1), date(2020, 2, 29), date(2020, 3, 1), date(2020, 4, 20)]
    lines = [(date(2020, 4, 19), "en", HEADER_LINE), (date(2020, 3, 3), "de", "")]
    for _ in range(700):
        fields = [
            rng.choice([*SOURCES, ""]),
            *(
                rng.choice(edge_cases if rng.random() < 0.1 else numbers)
                for _ in range(6)
            ),
            rng.choice([*TITLES, "", '"a ""b"" c"', '""""', "line end\r"]),
        ]
        line = "\t".join(fields)
        output_line = rng.choice([line] * 15 + [HEADER_LINE, "", line + "\t", line[:9]])
        lines.append((rng.choice(days), rng.choice(LANGS), output_line))
    lines += rng.sample(lines, 40)
    return [(3 * index - 50, *line) for index, line in enumerate(lines)]


def _revisions(rng: Random) -> list[tuple]:
    timestamps = sorted(_random_timestamp(rng, "2020-01-25", 115) for _ in range(900))
    rows = []
    for index, ts in enumerate(timestamps):
        page = rng.choice([7] * 10 + PAGES[:-3] + [2**63 - 1, 777])
        ts -= rng.choice(
            [timedelta(0)] * 12 + [timedelta(days=30), timedelta(microseconds=300_000)]
        )
        sha1 = rng.choice([None, "", *"aAbcdefghijkl"[: 13 if page == 7 else 3]])
        rows.append((index * 2**33 - 5, page, ts, sha1))
    rows += rng.sample(rows, 60) + [rows[400]] * 80
    rng.shuffle(rows)
    return rows


def _generate_partial_object(rng: Random, choices: dict[str, list]) -> dict:
    """Generate a JSON object that includes each key with 90% probability."""
    return {
        key: rng.choice(values) for key, values in choices.items() if rng.random() < 0.9
    }


def _generate_response_page(rng: Random, rev_ids: list[int]) -> object:
    non_integers = [None, "7", 7.5, 7.0, True, [7]]
    revision_choices = {
        "revid": rev_ids + non_integers,
        "timestamp": ["2020-06-04T07:47:43Z", "2020-02-29T23:59:59Z"] * 12 + BAD_TIMES,
        "sha1": ["a", "b", None],
    }
    revisions = [
        _generate_partial_object(rng, revision_choices) for _ in range(rng.randrange(5))
    ]
    counts = [0, 30, 31, 45, 2**40] * 2 + non_integers
    page_choices = {
        "pageid": PAGES * 2 + non_integers,
        "title": [*TITLES, None, "", "a\tb\n"],
        "watchers": counts,
        "visitingwatchers": counts,
        "revisions": [revisions] * 6 + [[*revisions, 5, None], None, {"revid": 1}],
        "extra": [{"pageid": 1}],
    }
    return rng.choice(
        [_generate_partial_object(rng, page_choices)] * 12 + [None, 7, "page", []]
    )


def _generate_api_responses(rng: Random, stored_ids: list[int]) -> list[tuple]:
    rev_ids = [*stored_ids[:40], *range(1, 40)]
    unknown_page = json.dumps({"query": {"pages": [{"pageid": 555, "watchers": 31}]}})
    rows = [(1000, "en", "info", _random_fetch_time(rng), unknown_page)]
    for response_id in rng.sample(range(-50, 500), 160):
        token = f"20200606134624|{rng.choice(rev_ids + stored_ids[40:60])}"
        continuation = _generate_partial_object(
            rng, {"rvcontinue": [token] * 6 + ["|5", "1|2|3", 5, "1|" + "9" * 19]}
        )
        pages = [_generate_response_page(rng, rev_ids) for _ in range(rng.randrange(4))]
        payload = {"query": {"pages": pages}} | _generate_partial_object(
            rng, {"continue": [continuation] * 5 + [5]}
        )
        body = json.dumps(
            payload, ensure_ascii=response_id % 2, indent=rng.choice([None, 1])
        )
        body = rng.choice(BROKEN_BODIES) if rng.random() < 0.2 else body
        lang = rng.choice(LANGS[:5])
        prop = rng.choice(["info", "revisions"])
        rows.append((response_id, lang, prop, _random_fetch_time(rng), body))
    return rows


def _generate_dump_tuple(rng: Random) -> str:
    levels = [
        *("sysop", "sysop", "autoconfirmed", "", "NULL", "9" * 25),
        *(r"it\'s", "\\\\", "),(", r"a\nb", "x\ny"),
    ]
    expiries = [
        *(
            "infinity",
            "0",
            "",
            "NULL",
            "20200230000000",
            "2020031500000",
            "00000000000000",
        ),
        *("20200314235959", "20200315000000", "20200420000000"),
        *("20200430235959", "20200501000000", "99991231235959"),
    ]
    expiry_literals = ["NULL", *(f"'{expiry}'" for expiry in expiries)]
    field_choices = (
        [*PAGES, 4242],
        TYPES,
        levels,
        ["NULL", "-12"],
        expiry_literals,
        range(99),
    )
    return "({},'{}','{}',0,{},{},{})".format(*map(rng.choice, field_choices))


def _generate_dump_lines(rng: Random) -> list[tuple]:
    days = [date(2020, 3, 1), date(2020, 3, 1), date(2020, 4, 1), date(2020, 5, 1)]
    rows = []
    for line_no in range(1, 140, 2):
        tuples = ",".join(_generate_dump_tuple(rng) for _ in range(rng.randrange(1, 6)))
        line = f"{INSERT_PREFIX}{tuples};"
        invalid_lines = [
            *("", "-- comment", f"{INSERT_PREFIX};", line.replace("ns`", "ns_old`")),
            *(line[:-1], line[:-9], line[:-1] + ",;", line + " ", " " + line),
            *(
                line.replace(",0,", f",{value},", 1)
                for value in (" 0", "NULL", 2**63, "0,0")
            ),
        ]
        output_line = line if rng.random() < 0.7 else rng.choice(invalid_lines)
        rows.append((line_no, rng.choice(days), output_line))
    return rows


def _generate_protection_changes(rng: Random) -> list[tuple]:
    months = [(2020, 3), (2020, 4), (2020, 12)] * 3 + [(2020, 2), (2019, 12), (2021, 5)]
    rows = []
    for change_id in rng.sample(range(-100, 5000), 400):
        timestamp = _random_timestamp(rng, "2020-02-20", 80).strftime(
            "%Y-%m-%dT%H:%M:%SZ"
        )
        levels = {
            rng.choice(TYPES): rng.choice(LEVELS) for _ in range(rng.randrange(3))
        }
        column_choices = (
            [7] * 25 + PAGES + [None],
            [(timestamp,)] * 12 + [None, (rng.choice(BAD_TIMES),)],
            [list(levels.items())] * 15 + [None],
            ["enwiki"] * 5 + ["dewiki"],
        )
        rows.append((change_id, *map(rng.choice, column_choices), *rng.choice(months)))
    rows += rng.sample(rows, 30) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows
