"""Jobs that run each corpus operator on a full table in a data directory and return a report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from paystrata.llm import warc
from paystrata.llm.decontamination import find_contamination
from paystrata.llm.frames import utf8_bytes
from paystrata.llm.html_extraction import extract_main_text
from paystrata.llm.jaccard_join import group_similar_documents
from paystrata.llm.language_id import identify_languages, train_language_model
from paystrata.llm.lm_scoring import score_documents
from paystrata.llm.maxscore import quantize_embeddings, top_matches
from paystrata.llm.mixing import assign_cyclic_weights, plan_mix
from paystrata.llm.sharding import assign_shards
from paystrata.llm.suffix_dedup import remove_repeats
from paystrata.sources.tables import table_path
from paystrata.workspace import unique_folder_path

SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as Zstandard WARC files, then read them back and return a page index."""
    output = output or unique_folder_path(spark, "warc")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), output, min_revisit_bytes=100
    )
    return warc.page_index(warc.read_archives(spark, output)).drop("archive", "offset")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document when all repeated 200-byte substrings are dropped."""
    n_bytes = octet_length(utf8_bytes("text")).cast("bigint")
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = group_similar_documents(docs, width=3, threshold=0.9)
    return groups.select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a context-tree model trained on an 80% split."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(5, 1)
    )
    return score_documents(docs, learn_from=~col("held_out")).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors by inner product for every twentieth embedding."""
    vectors = quantize_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return top_matches(vectors, vectors.where(col("vec_id") % 20 == 0), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on a 75% split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", _is_held_out(4, 2))
    model = train_language_model(docs.where(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards balanced by row count."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        (octet_length(utf8_bytes("text")).cast("bigint") + 1).alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the held-out fold."""
    doc_fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return doc_fold.eqNullSafe(fold).alias("held_out")
