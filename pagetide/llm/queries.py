"""Queries that run each corpus operator on its full table, reducing texts and ids to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm import (
    bpe,
    hosts,
    jaccard,
    lines,
    packing,
    quality,
    search,
    sharding,
    substrings,
    toxicity,
)
from pagetide.llm.corpus import read_corpus_table
from pagetide.llm.pretokens import get_vocabulary_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 40
FOLDS = 5
QUERY_SAMPLE_INTERVAL = 100
NEIGHBOURS = 10
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in earlier documents, and hash the remaining text."""
    deduplicated_df = substrings.remove_duplicate_substrings(_read_texts(spark, sf_dir))
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    kept_sha256 = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", kept_sha256)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's statistics and classify it against those labelled high quality."""
    docs_df = _read_texts(spark, sf_dir)
    trusted_df = quality.sample_trusted_texts(
        docs_df, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.score_quality(docs_df, trusted_df).drop("text")


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    metadata_df = _read_texts(spark, sf_dir).select(
        "doc_id",
        sharding.document_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    sharded_df = sharding.assign_shards(
        metadata_df, F.col("digest"), F.col("size"), shards=SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and find toxic passages, holding out 20% of the labels."""
    docs_df = _read_texts(spark, sf_dir)
    train_labels_df = read_corpus_table(spark, sf_dir, "labels").filter(~_is_held_out())
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity(docs_df, train_labels_df)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "passages"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL, based on rules or its host's low-quality and spam pages."""
    pages_df = read_corpus_table(spark, sf_dir, "pages")
    page_flags_df = pages_df.select(
        "url", hosts.is_low_quality_or_spam(F.col("html")).alias("bad")
    )
    return hosts.classify_urls(
        pages_df.select("page_id", "url"), page_flags_df, URL_RULES
    ).drop("url")


def similarity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.assign_similarity_groups(_read_texts(spark, sf_dir)).drop("text")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(get_vocabulary_path(RANKS_FILE))
    round_trip_df = bpe.round_trip(_read_texts(spark, sf_dir), ranks)
    return round_trip_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into sequences with a consistent source mixture and return piece positions."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    pieces_df = packing.pack_documents(docs_df, get_vocabulary_path(TOKENIZER_FILE))
    return describe_pieces(pieces_df).drop("ids")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding id."""
    vectors_df = search.quantize(read_corpus_table(spark, sf_dir, "embeddings"))
    queries_df = vectors_df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search.top_k(search.build_index(vectors_df), queries_df, NEIGHBOURS)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines whose template is repeated across documents."""
    return lines.drop_template_lines(_read_texts(spark, sf_dir))


def describe_pieces(pieces_df: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC32 checksum of their token ids."""
    trailing_cols = "doc_tokens", "sequence_id", "offset", "source", "ids"
    return pieces_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *trailing_cols
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        0
    )
