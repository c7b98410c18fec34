"""Encode batches of texts as token ids, using a cache to tokenize each distinct word only once."""

from __future__ import annotations

import os
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from shutterlake.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)

MAX_CACHED_WORDS = 1 << 19
# Uncached words are concatenated into lines, which are passed to the tokenizer in batches.
WORDS_PER_LINE = 512
LINES_PER_CALL = 8

SENTENCE_END = re.compile(r"""[.!?…]["'”’)\]»]*\Z""")


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encoder that produces exactly the same ids as a ``tokenizers`` definition, without adding special tokens.

    It is built once and serialized to the tasks. Each task loads the tokenizer lazily on its first cache miss.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._definition = definition
        self._by_word = _splits_at_word_boundaries(tokenizer)
        self._forget()

        token_ids = range(self.vocabulary_size)
        token_texts = [
            tokenizer.decode([token_id], skip_special_tokens=False)
            for token_id in token_ids
        ]
        self._ends_line = np.array(
            [token_text.endswith("\n") for token_text in token_texts]
        )
        self._ends_sentence = np.array(
            [bool(SENTENCE_END.search(token_text)) for token_text in token_texts]
        )
        self._begins_word = np.array(
            [
                token_text[:1].isspace() or not self._by_word
                for token_text in token_texts
            ]
        )
        self._sizes = np.array(
            [len(tokenizer.id_to_token(token_id) or "") for token_id in token_ids],
            np.int32,
        )
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self._sizes[token_id] = len(added_token.content.encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        if not self._by_word:
            return self._tokenise(texts)
        data, text_offsets = unpack_binary(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary(data, word_offsets).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        token_counts = (self._bounds[cache_indices + 1] - self._bounds[cache_indices])[
            codes
        ]
        token_ids = self._ids[
            concat_ranges(self._bounds[cache_indices][codes], token_counts)
        ]
        return (
            token_ids,
            sizes_to_offsets(token_counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def sentence_starts(self, token_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that follow a line break or start a word after sentence-ending punctuation."""
        is_start = np.zeros(len(token_ids), bool)
        is_start[1:] = self._ends_line[token_ids[:-1]] | (
            self._ends_sentence[token_ids[:-1]] & self._begins_word[token_ids[1:]]
        )
        return is_start

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, and the library's own threads and their caches would outlive the task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        if self._by_word:
            tokenizer.model._resize_cache(0)
        return tokenizer

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        cache_indices = (
            pc.index_in(words, self._words).fill_null(-1).to_numpy().astype(np.int64)
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        if is_miss.any():
            self._remember(words.filter(is_miss))
        return cache_indices

    def _remember(self, words: pa.Array) -> None:
        """Tokenize words as concatenated lines and cache each word's ids, splitting them by token byte length."""
        data, offsets = unpack_binary(words)
        is_line_boundary = ~_safe_split_mask(data)[offsets]
        is_line_boundary[::WORDS_PER_LINE] = True
        token_ids, _ = self._tokenise(
            pack_binary(data, offsets[is_line_boundary]).cast(pa.large_string())
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._sizes[token_ids]), offsets
        )
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + token_offsets[1:]]
        )
        self._ids = np.concatenate([self._ids, token_ids])

    def _tokenise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = []
        for start in range(0, len(texts), LINES_PER_CALL):
            batch = texts.slice(start, LINES_PER_CALL).to_pylist()
            encoded += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), sizes_to_offsets(
            [len(token_ids) for token_ids in encoded]
        )


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE, where no token extends from a word into whitespace, a comma or a period."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(tokenizer.model, models.BPE)
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(byte) is not None
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and not any(
            token.rstrip or re.search(r"[\s,.]", token.content)
            for token in added_tokens
        )
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets, including the end offset, that are guaranteed token boundaries.

    It is safe to split before a space or line feed that follows a visible character, and before a comma or period that
    follows a letter from a to z. Non-ASCII whitespace is two bytes starting with 0xC2, or three starting with 0xE1 to
    0xE3.
    """
    mask = np.append((data == ord(" ")) | (data == ord("\n")), False)
    mask[0] = False
    mask[1:] &= data > ord(" ")
    mask[2:] &= data[:-1] != 0xC2
    mask[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    mask[1:-1] |= after_letter & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return mask
