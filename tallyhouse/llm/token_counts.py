"""Token counting for SentencePiece BPE models, using rank-ordered merges over ragged arrays.

The model file supplies only the vocabulary. Each task splits its texts into pre-tokens, applies
vectorised merges to the distinct ones (see :mod:`tallyhouse.llm.merging`) and counts the resulting
tokens. No shuffle is required.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    numbers,
    lengths_to_offsets,
    row_sums,
)
from tallyhouse.llm.batches import Batches, Columns, map_slices
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.merging import MergeRules

TOKEN_LIMIT = 4096
# Each distinct pre-token is merged once per slice, so larger slices avoid more duplicate work.
MERGE_BYTES = 8 << 20
SPACE_MARKER = "▁"
# The first code points that take two, three and four bytes in UTF-8, and the end of Unicode.
_UTF8_BOUNDARIES = (0x80, 0x800, 0x10000, 0x110000)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceCounter:
    """Token counter for a BPE model with byte fallback and no input normalisation."""

    def __init__(self, scores: dict[str, float]):
        """:param scores: the score of each regular piece; higher scores are merged first."""
        vocab = {piece: piece_id for piece_id, piece in enumerate(scores)}
        ranks = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        self._rules = MergeRules(
            (vocab[piece[:split]], vocab[piece[split:]], ranks[score], vocab[piece])
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        # Four extra symbols represent out-of-vocabulary characters that fall back to 1 to 4 bytes.
        self._tokens = np.r_[np.ones(len(vocab), np.int64), 1, 2, 3, 4]
        self._letters = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._letters[ord(" ")] = vocab[SPACE_MARKER]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text. Texts must be valid UTF-8."""
        pre_tokens, text_offsets = _pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        merged_symbols, symbol_offsets = self._rules.apply(
            *self._spell(encoded.dictionary)
        )
        counts = row_sums(self._tokens[merged_symbols], symbol_offsets)
        return row_sums(counts[numbers(encoded.indices)], text_offsets)

    def _spell(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol ID of each character and the pre-token offsets into those IDs."""
        fallback_ids = np.arange(
            len(self._tokens) - 4, len(self._tokens), dtype=np.int32
        )
        symbol_lookup = np.repeat(fallback_ids, np.diff(_UTF8_BOUNDARIES, prepend=0))
        symbol_lookup[list(self._letters)] = list(self._letters.values())
        data, offsets = to_bytes_and_offsets(pre_tokens)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        return (
            symbol_lookup[code_points],
            lengths_to_offsets(data & 0xC0 != 0x80)[offsets],
        )


def load_counter(model_file: str) -> PieceCounter:
    """Load a SentencePiece model. Raise ``ValueError`` if its tokens would be miscounted."""
    model = SentencePieceProcessor(model_file=model_file)
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_byte(piece_id)
            or model.is_control(piece_id)
            or model.is_unknown(piece_id)
        )
    }
    counter = PieceCounter(scores)
    samples = [" Two  spaces,\ta ﬁ ligature and \U00013000\n", "".join(scores)[:2000]]
    counts = counter.count(pa.array(samples).cast(pa.binary()))
    has_multiword_pieces = any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
    )
    if has_multiword_pieces or counts.tolist() != [
        len(model.encode(sample)) for sample in samples
    ]:
        raise ValueError(
            f"{model_file} is not a BPE model of unnormalised words with byte fallback"
        )
    return counter


def count_tokens(
    documents: DataFrame, model_file: str, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Count the tokens in each document, excluding BOS and EOS tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` for each row.

    Null or empty text has zero tokens, long texts are not truncated, and special token strings are
    treated as plain text. Duplicate rows and rows with a null ``doc_id`` are counted like any
    other. Other columns are ignored, and empty input produces empty output.
    """
    counter = load_counter(model_file)

    def count_batch_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            counts = counter.count(batch["text"])
            yield {
                "doc_id": batch["doc_id"],
                "n_bytes": batch["n_bytes"],
                "n_tokens": counts,
            }

    utf8_documents = documents.select(
        "doc_id",
        make_valid_utf8("text").alias("text"),
        coalesce(octet_length("text"), lit(0)).alias("n_bytes"),
    )
    schema = "doc_id long, n_bytes long, n_tokens long"
    counts = map_slices(
        select_texts(utf8_documents, "n_bytes"), count_batch_tokens, schema, MERGE_BYTES
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens, and return them with each text's offset into them.

    A pre-token is a word with its leading spaces. No piece crosses a pre-token boundary.
    """
    data, offsets = to_bytes_and_offsets(pc.replace_substring(texts, SPACE_MARKER, " "))
    # SentencePiece prepends a space (the dummy prefix) to every non-empty text.
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_non_empty)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
