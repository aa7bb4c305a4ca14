"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes the Spark session, the previous stage's output and the data directory. When run
as a script, it expects a data directory and a new output directory for the shards.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from paystrata.llm.decontamination import drop_contaminated
from paystrata.llm.frames import stage_table
from paystrata.llm.jaccard_join import drop_similar_documents
from paystrata.llm.jobs import N_SHARDS, SOURCE_WEIGHTS, read_corpus_table
from paystrata.llm.language_id import filter_by_language, train_language_model
from paystrata.llm.mixing import assign_cyclic_weights, mix_documents
from paystrata.llm.sharding import assign_shards, write_shards
from paystrata.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the corpus's ``lang`` labels cannot classify.

    Documents whose text is null or has no letters are dropped; a null label alone does not drop
    a document. If the corpus has no labels at all, the result is empty.
    """
    return filter_by_language(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with a Jaccard similarity of at least 0.8 on five-word shingles.

    Keeps the smallest id in each cluster and one copy of duplicate rows. Documents with null or
    blank text are not clustered and are all retained.
    """
    return drop_similar_documents(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item; null texts are retained."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words.

    A document appears once per epoch in which it is sampled; documents without words are dropped.
    A copy that crosses a source's word budget is truncated and its ``n_chars`` is updated.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates and nulls."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory.

    Extra columns are passed through, and empty input produces empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py DATA_FOLDER SHARD_FOLDER")
    write_shards(run(build_session("corpus pipeline"), sys.argv[1]), sys.argv[2])
