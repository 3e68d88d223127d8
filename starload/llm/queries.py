"""Queries that run the operators with production settings on a folder of corpus tables.

The folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, quality, toxic) for a subset of the documents, and ``pages.parquet`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.exact_dedup import exact_duplicate_groups
from starload.llm.mixing import MixtureLevel, mix_sources
from starload.llm.near_dedup import near_duplicate_classes
from starload.llm.packing import SequenceLimits, pack_examples
from starload.llm.quality import score_quality, train_quality_model
from starload.llm.rows import WHITESPACE_CHARS, empty_if_null
from starload.llm.sharding import assign_shards
from starload.llm.substring_dedup import remove_repeated_passages
from starload.llm.tokens import tokenizer_file
from starload.llm.toxicity import score_toxicity, train_toxicity_model
from starload.llm.warc import read_archives, write_archives
from starload.sources.scratch import new_scratch_path

VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=128, loss_tokens=2048)
MAX_PADDING = 16
SHARDS = 24
TOXICITY_THRESHOLD = 0.3
# Documents have no URL, so source and language serve as proxies for host and path.
HOST, PATH = "source", "lang"
# Broad web crawl sources. All other sources are treated as curated.
CRAWL_SOURCES = ("src0",)
DOMAIN_WEIGHTS = {"crawl": 0.25, "curated": 0.75}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.05


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return exact_duplicate_groups(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate class (five-word shingles, similarity >= 0.8)."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and remaining-text digests."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    normalized_text = F.trim(
        F.regexp_replace("text", rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether to keep it."""
    documents = read_table(spark, folder, "documents")
    model = train_quality_model(documents, read_table(spark, folder, "labels"))
    return score_quality(documents, model, HOST, PATH)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 25% for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_toxicity_model(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def domain() -> Column:
    return F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").otherwise("curated")


def mixture_levels() -> list[MixtureLevel]:
    """Return the nested target weights: by domain, then by language, then uniform by source."""
    language_level = MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT)
    return [
        MixtureLevel(domain(), DOMAIN_WEIGHTS),
        language_level,
        MixtureLevel("source"),
    ]


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus to the target weights at the same word count, for at most two epochs."""
    documents = read_table(spark, folder, "documents")
    columns = ["doc_id", "lang", "source"]
    mixture = mix_sources(documents, mixture_levels(), max_epochs=2, columns=columns)
    level_columns = [domain().alias("domain"), "lang", "source"]
    return mixture.select("doc_id", *level_columns, "tokens", "epoch", "draw")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with token id checksums."""
    tokenizer_path = tokenizer_file(VOCABULARY_FILE)
    pieces = pack_examples(
        documents,
        tokenizer_path,
        EOS_TOKEN_ID,
        SEQUENCE_LIMITS,
        max_padding=MAX_PADDING,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    position_columns = ["sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns, "ids"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed corpus."""
    return pack_documents(read_table(spark, folder, "documents")).drop("ids")


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, stored size and text checksum."""
    text_bytes = empty_if_null("text").cast("binary")
    return assign_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(
    spark: SparkSession, folder: str, archive_path: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back."""
    archive_path = archive_path or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    return read_archives(spark, archive_path).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "coalesce(length(payload), bigint(http_headers['content-length'])) AS payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
        "problem IS NULL AS verified",
    )
