"""Pack related documents into training sequences using lexical retrieval.

See Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization"
(2023). The first document in a context window is its seed. A BM25 index returns the seed's
top-ranked unused neighbours, which fill the window in rank order. A document that overflows is
split and its remainder seeds a later window, so only the final window needs padding.

The index is sharded by document, and every seed queries all shards (see ``neighbours``). Once the
unused documents fit in one shard, a single task packs them along with the pending remainders.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    numbers,
    lengths_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.batches import (
    Batches,
    Columns,
    rebatch_arrays,
    map_groups,
    map_slices,
)
from tallyhouse.llm.bm25 import InvertedIndex, Postings, Statistics, TermExtractor
from tallyhouse.llm.corpus import (
    WRITE_SETTINGS,
    drop_null_doc_ids,
    stored,
    select_texts,
)
from tallyhouse.llm.encoding import ByteVocabulary, Encoder
from tallyhouse.llm.neighbours import CorpusIndex, WindowFiller
from tallyhouse.session import overridden
from tallyhouse.sources.scratch import scratch_folder

SEQUENCE_TOKENS = 1024
END_ID = 0
SHARD_TOKENS = 2 << 20
ENCODE_BYTES = 6 << 20
# Approximate rows per chunk when collecting document metadata and writing spans.
ROWS_AT_ONCE = 1 << 16
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = (
    "doc_id long, copy int, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_SPAN_COLUMNS = ["number", "start", "end", "turn", "offset"]
# Send Arrow batches directly to the tasks instead of embedding one object per row in the plan.
_UPLOAD_SETTINGS = {"spark.sql.execution.arrow.localRelationThreshold": "0"}


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    The output columns are ``doc_id, copy, start, length, doc_tokens, sequence_id, offset, ids``.
    Each document is encoded as its token ids followed by ``end_id``, and each token belongs to
    exactly one piece. ``ids`` stores the tokens as little-endian 32-bit integers. Sequence ids are
    unique but not consecutive.

    A null or empty text encodes to just ``end_id``, and a long text spans as many sequences as
    needed. Rows with a duplicate ``doc_id`` are all packed. They are numbered from 0 in ``copy``
    and are not retrieved as each other's neighbours. On tied scores, or when nothing matches, the
    lowest ``doc_id`` comes next. Rows with a null ``doc_id`` are dropped, extra columns are
    ignored, and empty input produces empty output.

    Every seed is scored against all unused documents, so the cost is quadratic in the document
    count. ``shard_tokens`` limits how much a task indexes at once, not what a seed can retrieve.
    """
    vocabulary = ByteVocabulary(tokenizer_path)
    texts = select_texts(
        drop_null_doc_ids(documents).select(
            "doc_id", make_valid_utf8("text").alias("text")
        )
    )
    kernel = partial(_encode, vocabulary=vocabulary, end_id=end_id)
    encoded = map_slices(
        texts, kernel, "doc_id long, ids binary, n_tokens long", ENCODE_BYTES
    )
    encoded = stored(
        encoded.withColumns(
            {"row": monotonically_increasing_id(), "digest": xxhash64("ids")}
        )
    )

    extractor = TermExtractor(vocabulary.spellings(), vocabulary.id_type)
    packer = _Packer(
        extractor, Statistics.of(encoded, extractor), sequence_tokens, shard_tokens
    )
    return packer.pack(encoded)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = END_ID
) -> DataFrame:
    """Concatenate pieces into one ``sequence_id, n_tokens, ids`` row per sequence.

    Sequences are padded to ``sequence_tokens`` unless ``n_tokens`` is a power of two.
    """
    piece_tokens = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(piece_tokens, lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_tokens
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.withColumn(
        "ids", rpad("ids", (padded_length * ID_TYPE.itemsize).cast("int"), padding)
    )


def _encode(
    batches: Batches, vocabulary: ByteVocabulary, end_id: int
) -> Iterator[Columns]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(vocabulary)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield {
            "doc_id": batch["doc_id"],
            "ids": to_binary_array(ids, offsets),
            "n_tokens": np.diff(offsets),
        }
    # Free the encoder's buffers, or Arrow would retain them while the worker is reused for search.
    del encoder
    pa.default_memory_pool().release_unused()


def _number_documents(encoded: DataFrame) -> DataFrame:
    """Assign each document a consecutive ``number``, ordered by ``copy`` and ``doc_id``.

    The output columns are ``row, doc_id, n_tokens, copy, number``.
    """
    copy_index = (
        row_number().over(Window.partitionBy("doc_id").orderBy("digest", "row")) - 1
    )
    metadata = encoded.select("row", "doc_id", "n_tokens", copy_index.alias("copy"))
    ordered = metadata.repartitionByRange("copy", "doc_id").sortWithinPartitions(
        "copy", "doc_id"
    )
    position_columns = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    indexed = stored(ordered.withColumns(position_columns))
    partition_stats = indexed.groupBy("part").agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("part")) - 1 - col("last")
    with_offsets = indexed.join(
        broadcast(partition_stats.select("part", offset.alias("shift"))), "part"
    )
    return stored(
        with_offsets.select(*metadata.columns, expr("place + shift").alias("number"))
    )


def _collect_document_metadata(
    doc_numbers: DataFrame, n_documents: int
) -> list[np.ndarray]:
    """Collect ``doc_id, copy, n_tokens`` to the driver as arrays indexed by document number.

    Rows are fetched in chunks, and the arrays use 16 bytes per document.
    """
    dtypes = {"doc_id": np.int64, "copy": np.int32, "n_tokens": np.int32}
    columns = {name: np.empty(n_documents, dtype) for name, dtype in dtypes.items()}
    for start in range(0, n_documents, ROWS_AT_ONCE):
        chunk = doc_numbers.where(
            col("number").between(start, start + ROWS_AT_ONCE - 1)
        )
        for batch in chunk.select("number", *columns).toArrow().to_batches():
            for name, values in columns.items():
                values[numbers(batch["number"])] = numbers(batch[name])
    return list(columns.values())


def _materialize_spans(
    spark: SparkSession, span_batches: Iterable[np.ndarray]
) -> DataFrame:
    """Append spans to a scratch table as they are produced, and return it as a DataFrame."""
    path = scratch_folder(spark, "spans")
    schema = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
    n_spans = 0
    for spans in rebatch_arrays(span_batches, ROWS_AT_ONCE):
        with overridden(spark, WRITE_SETTINGS | _UPLOAD_SETTINGS):
            spans_df = spark.createDataFrame(
                pa.table(list(spans.T), names=_SPAN_COLUMNS)
            )
            spans_df.coalesce(1).write.mode("append").parquet(path)
        n_spans += len(spans)
    if n_spans:
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class _Packer:
    reader: TermExtractor
    statistics: Statistics
    sequence_tokens: int
    shard_tokens: int

    def pack(self, encoded: DataFrame) -> DataFrame:
        spark = encoded.sparkSession
        doc_numbers = _number_documents(encoded)
        postings = self._postings(encoded, doc_numbers.select("row", "number"))

        doc_ids, copy_indices, lengths = _collect_document_metadata(
            doc_numbers, self.statistics.n_documents
        )
        filler = WindowFiller(doc_ids, copy_indices, lengths, self.sequence_tokens)
        span_batches = filler.sweeps(
            CorpusIndex(postings, self.statistics, self.shard_tokens)
        )

        def with_token_ids(spans: DataFrame, join_hint: str) -> DataFrame:
            itemsize = self.reader.id_type.itemsize
            start = col("start")
            ids = substring(
                "ids", start * itemsize + 1, (col("end") - start) * itemsize
            )
            spans = doc_numbers.select("row", "number", "copy").join(
                spans.hint(join_hint), "number"
            )
            return encoded.join(spans.hint(join_hint), "row").withColumn("ids", ids)

        packed_spans = _materialize_spans(spark, span_batches)
        remaining = np.flatnonzero(filler.placed < lengths)
        columns = np.broadcast_arrays(
            remaining, filler.placed[remaining], lengths[remaining], filler.turn, 0
        )
        remaining_spans = _materialize_spans(spark, [np.column_stack(columns)])
        terms = postings.drop("n_tokens").join(
            broadcast(remaining_spans), "number", "left_semi"
        )
        pending = with_token_ids(remaining_spans, "broadcast").join(terms, "number")
        pieces = map_groups(pending, ["turn"], self._finish, _PIECE_SCHEMA)
        if filler.turn:
            pieces = pieces.union(
                map_slices(
                    with_token_ids(packed_spans, "shuffle_hash"),
                    self._cut,
                    _PIECE_SCHEMA,
                )
            )
        return pieces

    def _postings(self, encoded: DataFrame, doc_numbers: DataFrame) -> DataFrame:
        """Materialize ``number, terms, counts, n_tokens``, hash-partitioned into a file per core."""

        def extract_terms(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                yield {"row": batch["row"], **self.reader.read(batch["ids"]).columns()}

        schema = "row long, terms binary, counts binary, n_tokens long"
        n_files = encoded.sparkSession.sparkContext.defaultParallelism
        postings = map_slices(encoded.select("row", "ids"), extract_terms, schema)
        numbered = postings.join(doc_numbers.hint("shuffle_hash"), "row").drop("row")
        return stored(numbered.repartition(n_files, "number"))

    def _cut(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield self._pieces(batch, numbers(batch["offset"]))

    def _finish(self, batches: Batches) -> Iterator[Columns]:
        """Pack all remaining spans, which arrive as a single group."""
        for batch in batches:
            spans = batch.sort_by("number")
            lengths = numbers(spans["end"]) - numbers(spans["start"])
            order = self._retrieval_order(spans, lengths.tolist())
            yield self._pieces(
                spans.take(order), lengths_to_offsets(lengths[order])[:-1]
            )

    def _retrieval_order(self, spans: pa.RecordBatch, lengths: list[int]) -> list[int]:
        index = InvertedIndex(Postings.from_columns(spans), self.statistics)
        copy_indices = numbers(spans["copy"])
        order, used_tokens = [], 0
        # Pack all first copies before any second copy, or duplicates would be each other's top match.
        for copy_index in np.unique(copy_indices):
            score_mask = np.where(copy_indices == copy_index, 0.0, -np.inf)
            scores = score_mask.copy()
            for _ in range(np.count_nonzero(copy_indices == copy_index)):
                best = int(scores.argmax())
                order.append(best)
                score_mask[best] = scores[best] = -np.inf
                if (
                    used_tokens == 0
                    or used_tokens + lengths[best] > self.sequence_tokens
                ):
                    scores = index.scores(best) + score_mask
                used_tokens = (used_tokens + lengths[best]) % self.sequence_tokens
        return order

    def _pieces(self, spans: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        """Split document spans at sequence boundaries, given each span's offset in its ``turn``."""
        seq_len = self.sequence_tokens
        starts = numbers(spans["start"])
        ends = offsets + numbers(spans["end"]) - starts
        piece_counts = (ends - 1) // seq_len - offsets // seq_len + 1
        rows = np.repeat(np.arange(len(spans)), piece_counts)
        seq_indices = concat_ranges(offsets // seq_len, piece_counts)
        piece_starts = np.maximum(seq_indices * seq_len, offsets[rows])
        lengths = np.minimum((seq_indices + 1) * seq_len, ends[rows]) - piece_starts
        ids = to_bytes_and_offsets(spans["ids"])[0].view(self.reader.id_type)
        return {
            "doc_id": spans["doc_id"].take(rows),
            "copy": spans["copy"].take(rows),
            "start": (starts - offsets)[rows] + piece_starts,
            "length": lengths,
            "doc_tokens": spans["n_tokens"].take(rows),
            "sequence_id": numbers(spans["turn"])[rows] << 32 | seq_indices,
            "offset": piece_starts % seq_len,
            "ids": to_binary_array(ids.astype(ID_TYPE), lengths_to_offsets(lengths)),
        }
