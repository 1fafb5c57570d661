"""Tests for removing template (boilerplate) lines while preserving content lines."""

from pagetide.llm import lines
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_words,
)
from tests.support import collect_sorted_rows


def make_body_line(n):
    return " ".join(["We", "saw", *generate_words(n, 6 + n % 3)])


def make_page_lines(n):
    name, town, topic = generate_words(1000 + n, 3)
    footer_words = generate_words(0, 60)
    footer_words[10], footer_words[45] = name, town
    return [
        "Skip to content",
        make_body_line(n),
        f"Posted by {name} from {town} under the heading {topic} last week",
        "",
        f"{n} comments since 2020-01-{n:02} at https://example.org/{name}",
        f"{n} {n + 1} {n + 2} total",
        " ".join(footer_words),
    ]


def test_removes_only_template_lines(spark):
    rows = [(n, "\n".join(make_page_lines(n))) for n in range(12)]
    result_df = lines.drop_template_lines(
        create_documents_df(spark, rows + make_edge_case_rows())
    )
    expected = [
        (n, "\n".join(make_page_lines(n)[1::2]), 7, [0, 2, 4, 6]) for n in range(12)
    ]
    expected += [
        (n, t, 0 if t is None else t.count("\n") + 1, [])
        for n, t in make_edge_case_rows()
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines", "removed_lines"
    ) == sort_rows(expected)
    assert_extra_columns_preserved(result_df)


def test_template_frequency_counts_only_distinct_texts(spark):
    rows = [(n, f"{make_body_line(n)}\nin nine texts") for n in range(9)]
    rows += [(20 + n, "one text\nin many copies") for n in range(30)]
    rows += [(99, "\n".join(["often in one text"] * 50_000)), rows[0]]
    assert lines.find_template_lines(create_documents_df(spark, rows)).isEmpty()


def test_detects_template_with_skewed_placeholder_values(spark):
    names = ["Ann"] * 40 + ["Bo"] * 11 + generate_words(1, 9)
    rows = [
        (n, f"{make_body_line(n)}\nThis page was written by {name} alone")
        for n, name in enumerate(names)
    ]
    template_lines_df = lines.find_template_lines(create_documents_df(spark, rows))
    assert collect_sorted_rows(template_lines_df, "doc_id", "line") == [
        (n, 1) for n in range(len(names))
    ]


def test_keep_first_preserves_template_lines_in_first_document(spark):
    rows = [(n, f"Home\r\n{make_body_line(n)}\nHome") for n in range(5, 16)] + [
        (None, "Home"),
        (30, " Home"),
    ]
    result_df = lines.drop_template_lines(
        create_documents_df(spark, rows + rows[1:2]), keep_first=True
    )
    expected = [
        (None, ""),
        rows[0],
        (6, make_body_line(6)),
        *((n, make_body_line(n)) for n in range(6, 16)),
        (30, ""),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text") == expected
