"""Split very long words into parts that can be byte-pair encoded independently.

Every BPE merge produces a vocabulary token. If no token occurring in a word spans a given position,
no merge can span it either, so the two sides can be encoded separately. Each merge step scans the
whole word, so splitting avoids most of the work on blobs and scripts written without spaces.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc

# For words up to this many bytes, merging directly is faster than searching for split points.
LONG_WORD_BYTES = 256


class LongWordCutter:
    """Splits long words using the vocabulary `tokens`, which must include every single byte."""

    def __init__(self, tokens: Iterable[bytes]):
        self._tokens = list(tokens)

    def cut(self, words: pa.DictionaryArray) -> pa.DictionaryArray:
        """Replace each long word with its `parts`, preserving order."""
        if pc.max(pc.binary_length(words.dictionary)).as_py() <= LONG_WORD_BYTES:
            return words
        parts = [
            list(self.parts(word)) if len(word) > LONG_WORD_BYTES else [word]
            for word in words.dictionary.to_numpy(False)
        ]
        parts_array = pa.array(parts, pa.large_list(pa.large_binary()))
        return parts_array.take(words.indices).flatten().dictionary_encode()

    def parts(self, word: bytes) -> Iterator[bytes]:
        """Split `word` at every position that no matching token spans."""
        prefix_is_token = self._beginnings
        part_start = 0
        max_token_end = 0
        for start in range(len(word)):
            end = max_token_end + 1
            while end <= len(word) and (prefix := word[start:end]) in prefix_is_token:
                if prefix_is_token[prefix]:
                    max_token_end = end
                end += 1
            if max_token_end == start + 1:
                yield word[part_start:max_token_end]
                part_start = max_token_end

    @cached_property
    def _beginnings(self) -> dict[bytes, bool]:
        """Map every token prefix to whether it is itself a token."""
        prefixes = (
            token[:size] for token in self._tokens for size in range(1, len(token))
        )
        return dict.fromkeys(prefixes, False) | dict.fromkeys(self._tokens, True)
