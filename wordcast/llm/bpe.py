"""Encode a text column into byte-pair encoding (BPE) token ids, and decode them back to text.

Ids are packed into a binary value as little-endian unsigned 32-bit integers, the format that
training code memory-maps. No shuffle is needed: each task takes a few megabytes of text at a time,
encodes its distinct words, and reassembles the documents from the encoded words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wordcast.llm.batches import (
    Columns,
    with_text_columns,
    list_array,
    release_unused_memory,
    iter_text_slices,
)
from wordcast.llm.bpe_vocabulary import BpeVocabulary
from wordcast.llm.words import TokenizedTexts, counts_to_offsets
from wordcast.runtime import files

_SLICE_BYTES = 8 << 20
# Words take ten times the memory as Python strings, so convert only this much from Arrow at a time.
_UNPACKED_SLICE_BYTES = 1 << 16


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add `token_ids` and `n_tokens`, plus `decoded_text` (see `decode`) if `with_decoded` is set.

    No special tokens are added, but any that appear literally in a text are mapped to their ids.
    Null or blank text yields no tokens. Rows are never dropped, truncated or deduplicated. Existing
    columns with these names are replaced, and empty input produces empty output.
    """
    definition = _broadcast_definition(docs, tokenizer_file)

    def encode_batch(texts: pa.Array) -> Columns:
        vocabulary = _load_vocabulary(definition.value)
        ids = encode_texts(texts, vocabulary)
        columns = [ids, pc.divide(pc.binary_length(ids), 4)]
        return [*columns, decode_ids(ids, vocabulary)] if with_decoded else columns

    schema = "token_ids binary, n_tokens long" + ", decoded_text string" * with_decoded
    return with_text_columns(docs, text_col, schema, encode_batch, _SLICE_BYTES)


def decode(df: DataFrame, tokenizer_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add `decoded_text`: the token strings, joined by spaces.

    This matches the tokenizers library's output for a tokenizer file without a decoder. Null ids
    yield an empty string, and out-of-vocabulary ids are skipped.
    """
    definition = _broadcast_definition(df, tokenizer_file)

    def decode_batch(ids: pa.Array) -> Columns:
        return [decode_ids(ids, _load_vocabulary(definition.value))]

    return with_text_columns(df, ids_col, "decoded_text string", decode_batch)


def encode_texts(texts: pa.Array, vocabulary: BpeVocabulary) -> pa.Array:
    """Return the packed ids of each text. Words and normalisation never span whitespace."""
    chunk_indices, chunks = _dictionary_encode_words(texts)
    release_unused_memory()
    encoded_chunks = _encode_chunks(chunks, vocabulary)
    release_unused_memory()
    return _concat_packed_ids(chunk_indices, encoded_chunks)


def _encode_chunks(chunks: pa.Array, vocabulary: BpeVocabulary) -> pa.Array:
    """Return the packed ids of each whitespace-free chunk, in one pass over the distinct words."""
    word_indices, words = _dictionary_encode_words(
        _pretokenize_chunks(chunks, vocabulary)
    )
    order = pc.sort_indices(words).to_numpy()
    sorted_words = (
        word
        for batch in _iter_small_slices(words.take(order))
        for word in batch.to_pylist()
    )
    encoded = pa.array(vocabulary.encode_words(sorted_words), pa.binary())
    return _concat_packed_ids(word_indices, encoded.take(np.argsort(order)))


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """Split on whitespace and return each text's word indices and the dictionary of words."""
    counts, word_arrays = [np.zeros(0, np.int64)], []
    for batch in iter_text_slices(texts):
        words = TokenizedTexts.of(batch, lower=False)
        counts.append(words.counts)
        word_arrays.append(words.strings())
    encoded = (
        pa.chunked_array(word_arrays, pa.string()).dictionary_encode().combine_chunks()
    )
    return (
        list_array(counts_to_offsets(np.concatenate(counts)), encoded.indices),
        encoded.dictionary,
    )


def _pretokenize_chunks(chunks: pa.Array, vocabulary: BpeVocabulary) -> pa.Array:
    """Rewrite each chunk as its normalised words. Chunks of ASCII letters only need lower-casing."""
    needs_split = pc.invert(pc.ascii_is_alpha(chunks))
    pretokenized = [
        pa.array(
            [" ".join(vocabulary.split(chunk)) for chunk in batch.to_pylist()],
            pa.string(),
        )
        for batch in _iter_small_slices(chunks.filter(needs_split))
    ]
    replacements = pa.chunked_array(pretokenized, pa.string()).combine_chunks()
    return pc.replace_with_mask(pc.ascii_lower(chunks), needs_split, replacements)


def _iter_small_slices(words: pa.Array) -> Iterator[pa.Array]:
    return iter_text_slices(words, _UNPACKED_SLICE_BYTES)


def _concat_packed_ids(indices: pa.ListArray, packed_ids: pa.Array) -> pa.Array:
    return pc.binary_join(
        list_array(indices.offsets, packed_ids.take(indices.values)), b""
    )


def decode_ids(packed_ids: pa.Array, vocabulary: BpeVocabulary) -> pa.Array:
    """Decode each binary value of packed ids into text."""
    in_vocabulary = np.append(
        vocabulary.names.is_valid().to_numpy(zero_copy_only=False), False
    )
    decoded = []
    for batch in iter_text_slices(packed_ids):
        n_ids, n_trailing_bytes = np.divmod(pc.binary_length(batch).to_numpy(), 4)
        if n_trailing_bytes.any():
            raise ValueError("packed token ids must take four bytes each")
        ids = np.frombuffer(b"".join(batch.to_pylist()), "<u4")
        valid_positions = np.flatnonzero(in_vocabulary.take(ids, mode="clip"))
        offsets = np.searchsorted(valid_positions, counts_to_offsets(n_ids))
        decoded.append(
            pc.binary_join(
                list_array(offsets, vocabulary.names.take(ids[valid_positions])), " "
            )
        )
    return pa.concat_arrays(decoded)


@lru_cache(maxsize=1)
def _load_vocabulary(definition: str) -> BpeVocabulary:
    return BpeVocabulary(definition)


def _broadcast_definition(df: DataFrame, tokenizer_file: str) -> Broadcast[str]:
    spark = df.sparkSession
    definition = files.read_text_file(spark, tokenizer_file)
    # Validate on the driver so that an unsupported file fails before any task starts.
    _load_vocabulary(definition)
    return spark.sparkContext.broadcast(definition)
