"""Executor-side token id encoding from a ``tokenizers`` vocabulary file."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_IDS = pa.list_(pa.uint32())
_WORD_CACHE_SIZE = 1_000_000
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'

# Sample text used to check whether a tokenizer encodes words independently of their context.
_PROBE = 'It\'s  a Probe,\tof  12 Words:\n\n"Mixed" CASE... and (some) marks?! Élan, naïve; x$$ y#* z%& End. '


class TokenEncoder:
    """Encodes texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that drops whitespace, ignores case and splits on punctuation encodes words independently of their
    context. In that case each distinct word is encoded once and cached, which is several times faster. Other
    tokenizers fall back to encoding the full text.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], _IDS)
        probe = pa.array([_PROBE])
        self.by_words = self._encode_by_words(probe) == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. The input must not contain nulls."""
        texts = texts.cast(pa.string())
        return (
            self._encode_by_words(texts) if self.by_words else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), _IDS)

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        encoded_words = word_lists.flatten().dictionary_encode()
        pieces = _split_trailing_punctuation(
            encoded_words.dictionary
        ).dictionary_encode()
        piece_ids = self._look_up(pieces.dictionary).take(pieces.indices)
        word_ids = _concat_lists(piece_ids, np.arange(0, len(pieces) + 1, 2))
        return _concat_lists(word_ids.take(encoded_words.indices), word_lists.offsets)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, tokenizing and caching any cache misses."""
        if len(self.words) > _WORD_CACHE_SIZE:
            self.words, self.word_ids = self.words[:0], self.word_ids[:0]
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self.words) + np.arange(len(misses))
        self.words = pa.concat_arrays([self.words, misses])
        self.word_ids = pa.concat_arrays(
            [self.word_ids, pa.array(map(self._word_ids, misses.to_pylist()), _IDS)]
        )
        return self.word_ids.take(indices)

    def _word_ids(self, word: str) -> tuple[int, ...]:
        if word.isascii() and word.isalpha():
            # Lowercase ASCII words can skip normalization and pre-tokenization.
            return tuple([token.id for token in self.tokenizer.model.tokenize(word)])
        return self._ids(word)

    def _ids(self, text: str) -> tuple[int, ...]:
        return tuple(self.tokenizer.encode(text, add_special_tokens=False).ids)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a lowercased ASCII stem and trailing punctuation; other words yield themselves and ''."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_alpha = pc.ascii_is_alpha(stems)
    prefixes = pc.if_else(is_alpha, pc.ascii_lower(stems), words)
    suffixes = pc.if_else(is_alpha, pc.ascii_ltrim(words, string.ascii_letters), "")
    return pa.concat_arrays([prefixes, suffixes]).take(
        np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    )


def _concat_lists(
    lists: pa.ListArray, group_offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive group offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
