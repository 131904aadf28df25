"""Encode texts as token ids using the ``tokenizers`` library."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHE_BYTES = 48 * 1024 * 1024

_PROBE_TEXT = " A word,  another\tword's 12.5%\r\n\nends (here) \x0b\x0c naïve e\u0301 \u0301x 日本語 word word "


class Encoder:
    """Encodes texts exactly as the tokenizer does, without special tokens, padding or truncation.

    If the tokenizer discards whitespace, a word's ids do not depend on its context, so each word is encoded once and
    cached, which is several times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array([_PROBE_TEXT])
        self.by_word = self._encode_words(probe).equals(self._encode_whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        return (
            self._encode_words(texts.cast(pa.string()))
            if self.by_word
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        ]
        return pa.array(ids, self._word_ids.type)

    def _encode_words(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[n_cached:]
        new_word_ids = [
            self._encode_new(new_words[start : start + 1000].to_pylist())
            for start in range(0, len(new_words), 1000)
        ]
        word_ids = pa.concat_arrays([self._word_ids, *new_word_ids])
        # Frequent words tend to appear early, so a full cache stops growing instead of evicting entries.
        if dict_encoded.dictionary.nbytes + word_ids.nbytes <= self._cache_bytes:
            self._words, self._word_ids = dict_encoded.dictionary, word_ids
        ids = word_ids.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _encode_new(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(encoding.ids, pa.uint32())
        )
