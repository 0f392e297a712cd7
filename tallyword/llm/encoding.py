"""Encode full texts to token ids using a vocabulary file from the `tokenizers` library."""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyword.errors import InputError
from tallyword.llm.tasks import from_bytes, lengths_to_offsets, to_bytes
from tallyword.llm.word_cache import WordCache

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# Larger slices contain more duplicate words, and the encoder uses little memory per input byte.
ENCODER_SLICE_BYTES = 2**22

_WORDS_PER_CALL = 256
# UTF-8 lead bytes of non-ASCII whitespace: U+0085, U+00A0, U+1680, U+2000 onwards, U+3000.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


def default_vocabulary() -> str:
    """Return the path of the default vocabulary file under TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            "Name a vocabulary file, or set TOKENIZER_DIR to the default's folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def broadcast_vocabulary(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the contents of a vocabulary file. Its size is independent of the corpus size."""
    return spark.sparkContext.broadcast(
        Path(path or default_vocabulary()).read_text("utf-8")
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Check for byte-level BPE that uses the standard split regex and leaves the text unchanged."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (model.dropout or model.ignore_merges)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(
            model.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and all(
            all("!" <= char <= "~" for char in added_token.content)
            and not (
                added_token.lstrip or added_token.rstrip or added_token.single_word
            )
            for added_token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def make_document_encoder(
    spark: SparkSession, vocabulary: str | None, end_id: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build an executor-side function that encodes texts, appending `end_id` to each.

    The function returns the concatenated token ids and the number of ids per text.
    """
    definition = broadcast_vocabulary(spark, vocabulary)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = _get_worker_encoder(definition.value).encode(texts)
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    return encode


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so gives identical output.

    Byte-level BPE always starts a token at the last whitespace character before a word, and at a
    full stop or comma after a letter. Text can therefore be split at those points and the ids of
    the parts concatenated. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = load_tokenizer(definition)
        self._by_word = is_plain_byte_bpe(tokenizer)
        self._known = WordCache()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            _UNICODE_SPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens]
        ] = False
        self._marks = set(b".,").difference(
            *(token.content.encode() for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_word:
            return self._ask_library(texts)
        data, text_offsets = to_bytes(texts)
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_bytes(data, word_offsets).dictionary_encode()
        ids_per_word = self._known.recall(words.dictionary, self._encode_words)
        ids, offsets = to_bytes(ids_per_word.take(words.indices))
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_start[space_indices] = self._opens_word[data[space_indices + 1]]
        for punctuation in self._marks:
            preceding_indices = np.flatnonzero(data[1:] == punctuation)
            is_start[preceding_indices + 1] = _IS_LETTER[data[preceding_indices]]
        return is_start

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids by word using token byte lengths."""
        data, offsets = to_bytes(words)
        is_chunk_start = ~self._word_starts(data)[offsets]
        is_chunk_start[:-1] |= np.diff(offsets) == 1
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids, _ = self._ask_library(
            from_bytes(data, offsets[is_chunk_start]).cast(pa.large_string())
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return from_bytes(ids, id_offsets * ID_TYPE.itemsize)

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(definition)
