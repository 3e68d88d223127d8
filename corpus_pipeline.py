"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory of the
corpus tables. Every stage except the last preserves its input schema. See ``starload.llm`` for
how edge-case rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.exact_dedup import drop_exact_duplicates
from starload.llm.mixing import mix_sources
from starload.llm.near_dedup import drop_near_duplicates
from starload.llm.quality import drop_low_quality, train_quality_model
from starload.llm.queries import HOST, PATH, mixture_levels, pack_documents, read_table
from starload.sources.scratch import materialize, release

# Fraction of the cleaned corpus, by word count, to sample into the mixture. The remainder leaves
# headroom to reach the target weights without repeating a document.
MIXTURE_FRACTION = 0.8


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with no words."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, HOST, PATH)


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Also covers fully duplicated rows."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to approximate the target mixture weights."""
    nested_docs = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("document")
    )
    return mix_sources(nested_docs, mixture_levels(), share=MIXTURE_FRACTION).select(
        "document.*"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return the packed sequence segments with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_one_of_equals),
    ("near_dedup", keep_one_of_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = raw_docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_docs is not raw_docs:
            release(previous_docs)
    return STAGES[-1][1](spark, docs, sf_dir)
