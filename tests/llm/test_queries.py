"""Test corpus queries against reference SQL and on empty tables, and the pipeline end to end."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagetide.llm import definitions, queries
from pagetide.storage import materialize
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.support import create_df, collect_sorted_rows

TABLES = ["documents", "labels", "pages", "embeddings"]
QUERIES = [
    queries.substring_dedup,
    queries.quality_verdicts,
    queries.shard_assignment,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.similarity_groups,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.nearest_vectors,
    queries.line_dedup,
    corpus_pipeline.run,
]
REFERENCE_SQL = {
    queries.substring_dedup: definitions.SUBSTRING_DEDUP_SQL,
    queries.similarity_groups: definitions.SIMILARITY_GROUPS_SQL,
    queries.nearest_vectors: definitions.NEAREST_VECTORS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(REFERENCE_SQL[query]))
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert collect_sorted_rows(result_df) == sort_rows(
        [tuple(row.values()) for row in expected.to_pylist()]
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    clean_texts = {n: " ".join(generate_words(n, 150, 400)) for n in range(40)}
    dirty_texts = {
        50: " ".join(f"{word}$$$" for word in generate_words(50, 150, 400)),
        51: f"{clean_texts[20]} and two more",
        52: f"{' '.join(generate_words(52, 90, 400))} {' '.join(clean_texts[21].split()[:60])}",
        53: " ".join(clean_texts[22].split()[:70]),
    }
    texts = (
        clean_texts
        | dirty_texts
        | {n: f"{clean_texts[n]}\nAll rights reserved" for n in range(12)}
    )
    rows = [
        *texts.items(),
        (30, clean_texts[30]),
        (None, " ".join(generate_words(60, 80, 400))),
        *make_edge_case_rows(),
    ]
    labels_df = create_df(
        spark, "doc_id long, quality int", [(n, 1) for n in range(25)]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    extra_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text"),
        "kept": F.lit(7),
    }
    docs_df = input_df = create_documents_df(spark, rows).withColumns(extra_columns)
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        counts_before = Counter(collect_sorted_rows(docs_df, "doc_id"))
        stage(spark, docs_df, str(tmp_path)).write.parquet(
            str(tmp_path / stage.__name__)
        )
        docs_df = spark.read.parquet(str(tmp_path / stage.__name__))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids_by_stage.append(
            {
                doc_id
                for (doc_id,) in counts_before
                - Counter(collect_sorted_rows(docs_df, "doc_id"))
            }
        )
    assert dropped_ids_by_stage == [
        {50, *(doc_id for doc_id, _ in make_edge_case_rows())},
        set(),
        {30, 51},
        {53},
    ]
    output_texts = dict(collect_sorted_rows(docs_df, "doc_id", "text"))
    assert {n: output_texts[n] for n in clean_texts} == clean_texts | {0: texts[0]}
    assert split_words(output_texts[52]) == generate_words(52, 90, 400)
    assert docs_df.filter("n_chars != length(text) OR kept != 7").isEmpty()
    pieces_df = materialize(corpus_pipeline.pack(spark, docs_df, str(tmp_path)))
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(pieces_df, "doc_id")
    } == output_texts.keys()
