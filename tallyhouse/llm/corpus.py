"""Corpus readers and transformations shared by several operators."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, substr, when

from tallyhouse.llm.batches import Batches, Columns, map_slices
from tallyhouse.llm.words import Words
from tallyhouse.session import overridden, shuffle_partitions
from tallyhouse.sources.scratch import materialize

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"

WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table from an input directory."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{input_dir}/documents.parquet")


def read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``labels`` table, which holds quality and toxicity labels for some documents."""
    return spark.read.schema(LABEL_SCHEMA).parquet(f"{input_dir}/labels.parquet")


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes (empty if null), and any extra columns.

    Repartitions a corpus that has fewer files than there are cores, since each row group is read
    by a single task.
    """
    spark = documents.sparkSession
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = documents.select(
        col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )
    if 0 < len(documents.inputFiles()) < spark.sparkContext.defaultParallelism:
        return texts.repartition(shuffle_partitions(spark), "doc_id")
    return texts


def drop_null_doc_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, since no filter decision could reference them."""
    return documents.where(col("doc_id").isNotNull())


def encode_group_key(col_name: str) -> Column:
    """Encode a column as a non-null string key that sorts by string value, with nulls last."""
    return coalesce(concat(lit("="), col(col_name).cast("string")), lit("null"))


def decode_group_key(col_name: str) -> Column:
    """Decode a key produced by :func:`encode_group_key`."""
    return when(col(col_name).startswith("="), substr(col_name, lit(2)))


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files."""
    with overridden(df.sparkSession, WRITE_SETTINGS):
        return materialize(df)


def sum_column(df: DataFrame, column: Column | str) -> int:
    """Return the sum of an integer column, or 0 for an empty DataFrame."""
    return df.agg(F.sum(column)).first()[0] or 0


def word_counts(documents: DataFrame, group_col: str) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``group`` (see :func:`encode_group_key`) for each row."""

    def count_words(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            counts = Words(batch["text"]).counts
            yield {
                "doc_id": batch["doc_id"],
                "group": batch["group"],
                "n_words": counts,
            }

    texts = select_texts(documents, encode_group_key(group_col).alias("group"))
    return map_slices(texts, count_words, "doc_id long, group string, n_words long")


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is marked ``kept``, preserving the input schema."""
    kept_documents = documents.join(
        decisions.where("kept").select("doc_id"), "doc_id", "left_semi"
    )
    return kept_documents.to(documents.schema)


def deduplicate_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply :func:`filter_kept_documents` and keep the row whose text sorts last per ``doc_id``."""
    nested_df = documents.select("doc_id", struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(col("row.text").desc())
    )
    return (
        filter_kept_documents(nested_df, decisions)
        .withColumn("place", row_number)
        .where("place = 1")
        .select("row.*")
    )
