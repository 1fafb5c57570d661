"""Corpus preparation pipeline: quality filtering, three deduplication passes and sequence packing.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All stages
except the last preserve the input columns. `n_chars` is kept up to date, and a stage that removes
all of a document's words also drops the document.

Texts are never truncated, extra columns may have any name, and empty input yields empty output.
Null and empty texts fail the quality filter; if passed directly to a later stage, they are left
unchanged or packed as a single end token. Duplicate rows are processed identically until the
near-duplicate stage keeps one. Rows with a null id are never considered duplicates, and ties are
broken by the lowest id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm import jaccard, lines, packing, quality, substrings
from pagetide.llm.corpus import read_corpus_table
from pagetide.llm.pretokens import get_vocabulary_path
from pagetide.llm.queries import TOKENIZER_FILE, describe_pieces
from pagetide.storage import materialize, scratch

_HAS_WORDS_PREDICATE = r"text RLIKE '[^ \\t-\\r]'"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are similar to those labelled as high quality."""
    trusted_df = quality.sample_trusted_texts(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return (
        quality.score_quality(_nest_extra_columns(docs), trusted_df)
        .filter("kept")
        .transform(_restore_extra_columns)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from all but the first document that contains them.

    Removing every occurrence would erase any text that has many near duplicates.
    """
    deduped_df = lines.drop_template_lines(_nest_extra_columns(docs), keep_first=True)
    return _restore_extra_columns(
        deduped_df.filter(f"size(removed_lines) = 0 OR {_HAS_WORDS_PREDICATE}"),
        recount=True,
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs)


def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long substrings that also occur in an earlier document."""
    deduped_df = substrings.remove_duplicate_substrings(_nest_extra_columns(docs))
    return _restore_extra_columns(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words"), recount=True
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids."""
    return describe_pieces(
        packing.pack_documents(docs, get_vocabulary_path(TOKENIZER_FILE))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("substring_dedup", dedup_substrings),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest extra columns in a struct so that operator output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _restore_extra_columns(wrapped: DataFrame, recount: bool = False) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    docs = wrapped.select(row.alias("row")).select("row.*")
    if recount and "n_chars" in docs.columns:
        return docs.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return docs
