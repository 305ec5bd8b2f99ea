"""Byte-level BPE tokenization that encodes each distinct word once per task.

Texts are split only at guaranteed pre-tokenizer boundaries, so the token ids exactly match those of
the ``tokenizers`` library. Plain words use vectorized BPE merges, and all other chunks fall back to
the library.
"""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    numbers,
    lengths_to_offsets,
)
from tallyhouse.llm.merging import MergeRules

MAX_CACHED_CHUNKS = 1 << 20
# Latin letters with an optional leading space, which the byte-level regex treats as one pre-token.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
_PUNCTUATION = b".,;:!?"


class ByteVocabulary:
    """Vocabulary and merge rules of a ``tokenizer.json`` with the standard byte-level regex."""

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.definition = tokenizer.to_str()
        config = json.loads(self.definition)
        if not _supports_chunking(config):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        token_to_id = config["model"]["vocab"]
        self.rules = MergeRules(
            (token_to_id[left], token_to_id[right], rank, token_to_id[left + right])
            for rank, (left, right) in enumerate(config["model"]["merges"])
        )
        self.byte_ids = np.array([token_to_id[char] for char in _bytes_to_unicode()])
        self.id_type = np.min_scalar_type(tokenizer.get_vocab_size() - 1)

    def spellings(self) -> list[str]:
        """Return the decoded text of each token, with U+FFFD for incomplete UTF-8 sequences."""
        tokenizer = Tokenizer.from_str(self.definition)
        return [
            tokenizer.decode([token_id])
            for token_id in range(tokenizer.get_vocab_size())
        ]


class Encoder:
    """Encodes batches of texts, using a bounded cache of token ids by chunk."""

    def __init__(self, vocabulary: ByteVocabulary):
        self._vocabulary = vocabulary
        self._library = Tokenizer.from_str(vocabulary.definition)
        self._chunks = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets for valid UTF-8 texts, adding no special tokens."""
        chunks, offsets = _cut(texts)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        new_ids = self._encode_chunks(dict_encoded.dictionary[len(self._chunks) :])
        all_ids = pa.concat_arrays([self._ids, new_ids])
        data, byte_offsets = to_bytes_and_offsets(
            all_ids.take(dict_encoded.indices[len(self._chunks) :])
        )
        self._chunks, self._ids = (
            dict_encoded.dictionary[:MAX_CACHED_CHUNKS],
            all_ids[:MAX_CACHED_CHUNKS],
        )
        id_type = self._vocabulary.id_type
        return data.view(id_type), byte_offsets[offsets] // id_type.itemsize

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        vocabulary, chunks = self._vocabulary, chunks.cast(pa.large_string())
        is_plain = numbers(pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN))
        data, byte_offsets = to_bytes_and_offsets(chunks.filter(is_plain))
        ids, offsets = vocabulary.rules.apply(vocabulary.byte_ids[data], byte_offsets)
        fallback_ids = [
            self._library.encode(chunk, add_special_tokens=False).ids
            for chunk in numbers(chunks.filter(~is_plain))
        ]
        ids = np.r_[ids, np.fromiter(chain.from_iterable(fallback_ids), np.int32)]
        offsets = np.r_[
            offsets,
            offsets[-1]
            + lengths_to_offsets([len(tokens) for tokens in fallback_ids])[1:],
        ]
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return to_binary_array(ids.astype(vocabulary.id_type), offsets).take(indices)


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries and return the chunks and per-text offsets.

    Splits only between ASCII characters, since other characters may or may not be whitespace.
    """
    data, byte_offsets = to_bytes_and_offsets(texts)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_space = data == ord(" ")
    is_visible = (data > 0x20) & (data < 0x7F)
    is_punctuation = np.logical_or.reduce([data == byte for byte in _PUNCTUATION])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:]
    is_boundary[byte_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, byte_offsets
    )


def _supports_chunking(config: dict) -> bool:
    """Check whether encoding a text in chunks produces the same ids as encoding it whole."""
    pre_tokenizer, model, added_tokens = (
        config[name] for name in ("pre_tokenizer", "model", "added_tokens")
    )
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    special_tokens = pa.array(
        [token["content"].encode() for token in added_tokens], pa.binary()
    )
    return (
        config["normalizer"] is None
        and required_settings.items() <= (pre_tokenizer or {}).items()
        and model["type"] == "BPE"
        and not any(model.get(name) for name in unsupported_options)
        and not any(
            token[name]
            for token in added_tokens
            for name in ("lstrip", "rstrip", "single_word")
        )
        and len(_cut(special_tokens)[0]) == len(special_tokens)
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    unused_code_points = iter(range(0x100, 0x200))
    visible_flags = (chr(byte).isprintable() and byte != 0x20 for byte in range(256))
    return [
        chr(byte if is_visible else next(unused_code_points))
        for byte, is_visible in enumerate(visible_flags)
    ]
