"""Queries that run each operator with production settings on the corpus in an input directory.

Where an operator returns texts or token ids, the job reports their digests instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, crc32, lit, octet_length, sha2

from tallyhouse.llm.corpus import read_documents, read_labels
from tallyhouse.llm.exact_duplicates import find_exact_duplicates
from tallyhouse.llm.mixing import plan_mix
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.perplexity import classify_by_perplexity
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.sharding import write_shards
from tallyhouse.llm.suffix_arrays import remove_repeated_bytes
from tallyhouse.llm.suffix_trees import remove_repeated_passages
from tallyhouse.llm.token_counts import count_tokens, resolve_tokenizer_path

COUNTING_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams, marking the lowest id in each as kept."""
    return find_near_duplicates(read_documents(spark, input_dir), shingle_words=2)


def exact_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with identical text, marking the highest id in each group as kept."""
    return find_exact_duplicates(read_documents(spark, input_dir))


def repeated_passage_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 50-word spans that appear in an earlier document, and summarize what remains."""
    trimmed = remove_repeated_passages(read_documents(spark, input_dir))
    digest = sha2("text", 256).alias("kept_sha256")
    return trimmed.select("doc_id", "n_words", "n_removed", digest)


def repeated_byte_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 200-byte spans that occur elsewhere in the corpus, and summarize what remains."""
    trimmed = remove_repeated_bytes(read_documents(spark, input_dir))
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return trimmed.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def document_token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 4,096-token context."""
    return count_tokens(
        read_documents(spark, input_dir), resolve_tokenizer_path(COUNTING_MODEL)
    )


def document_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as 64 shards, and return a manifest of the written documents."""
    written = write_shards(read_documents(spark, input_dir), output_dir)
    text = coalesce("text", lit(""))
    return written.select(
        "doc_id",
        "shard",
        octet_length(text).cast("long").alias("n_bytes"),
        sha2(text, 256).alias("text_sha256"),
    )


def perplexity_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each document's perplexity against the cutoff from trusted text in its language."""
    return classify_by_perplexity(
        read_documents(spark, input_dir), read_labels(spark, input_dir)
    )


def quality_rule_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each document's text metrics against the rules calibrated for its language."""
    results = apply_quality_rules(
        read_documents(spark, input_dir), read_labels(spark, input_dir)
    )
    return results.drop("n_lines").withColumn(
        "failed_rules", array_join("failed_rules", ",")
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, and return the position of each piece."""
    pieces = pack_documents(
        read_documents(spark, input_dir), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    digest = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan how many words to take from each document for a data mix the size of the corpus."""
    return plan_mix(read_documents(spark, input_dir))
