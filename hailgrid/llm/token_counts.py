"""Exact token counts from a tokenizer compiled into deterministic transducers.

The first transducer (`word_splitter`) emits word boundaries, found by a prefix scan over per-chunk
state maps. The second resets at each boundary, and its transitions output token counts. The tokens
themselves are never materialised.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate, pairwise
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailgrid.llm.documents import (
    select_id_and_text,
    rebatch_by_text_size,
    get_utf8_texts,
)
from hailgrid.llm.tokenizer_file import (
    END_MARK,
    AddedTokens,
    get_merge_ranks,
    broadcast_tokenizer,
)
from hailgrid.llm.word_splitter import WordSplitter

# Above this size, a worker clears its transition cache and recompiles transitions on demand.
MAX_TRANSITIONS = 1 << 19


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, including duplicates.

    Counts match the tokenizers library for the byte-level BPE file at `tokenizer_path`. No special
    tokens are inserted, and any that appear in the text count as one token each. Null or empty
    texts have 0 bytes and 0 tokens, and empty input returns no rows. Texts are never truncated,
    and no shuffle is required.
    """
    get_counter = broadcast_tokenizer(docs.sparkSession, tokenizer_path, TokenCounter)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            texts = get_utf8_texts(batch)
            n_bytes = [len(text) for text in texts]
            n_tokens = get_counter().counts(texts)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return select_id_and_text(docs).mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


class TokenCounter:
    """Counts tokens by running a tokenizer's word splitter and merge transducer in sequence."""

    def __init__(self, tokenizer_json: str):
        definition = json.loads(tokenizer_json)
        self._added = AddedTokens(definition)
        self._splitter = WordSplitter()
        self._merges = MergeTransducer(get_merge_ranks(definition))

    def counts(self, texts: Sequence[bytes]) -> np.ndarray:
        total, text_offsets = 0, [0]
        for words in self._splitter.words(self._added.marked(texts)[0]):
            distinct = words.dictionary.to_numpy(False)
            indices = words.indices.to_numpy()
            n_tokens = np.fromiter(map(self._merges.count, distinct), np.int64).take(
                indices
            )
            text_offsets.extend(
                total + np.cumsum(n_tokens)[(distinct == END_MARK).take(indices)]
            )
            total += n_tokens.sum()
        # Each marker counts as one token. That is correct for added tokens, but the end marker
        # must be subtracted.
        return np.diff(text_offsets) - 1


class MergeTransducer:
    """Deterministic transducer that maps the bytes of a word to its BPE token count.

    A token that extends past the input read so far starts either at the end of that input or at a
    suffix that is a proper prefix of some token. Also, the bytes before any token boundary are
    encoded independently of what follows. A state therefore holds the pending bytes and, for each
    possible start, a bitmask of the token boundaries up to that point. A transition emits the
    tokens before the last boundary shared by all of these encodings.

    The full state machine would be huge, so transitions are compiled lazily on first use.
    """

    def __init__(
        self,
        ranks: Mapping[tuple[bytes, bytes], int],
        most_transitions: int = MAX_TRANSITIONS,
    ):
        self._ranks = ranks
        self._most_transitions = most_transitions
        tokens = {left + right for left, right in ranks}
        self._tokens = tokens | {bytes([byte]) for byte in range(256)}
        self._beginnings = {
            token[:size] for token in tokens for size in range(1, len(token))
        }
        self._forget()

    def count(self, word: bytes) -> int:
        """Count the tokens in `word`, including those still pending in the final state."""
        if len(self._transitions) > self._most_transitions:
            self._forget()
        transitions = self._transitions
        state = 0
        total = 0
        for byte in word:
            state, emitted = transitions.get(state | byte) or self._compile(state, byte)
            total += emitted
        return total + self._states[state >> 8][-1].bit_count() - 1

    def _forget(self) -> None:
        # A state id is its index times 256, so the id and an input byte pack into a single key.
        self._states = [(b"", 1)]
        self._numbers = {self._states[0]: 0}
        self._transitions = {}

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        pending, *encodings = self._states[state >> 8]
        pending += bytes([byte])
        suffixes = [(mask, pending[mask.bit_length() - 1 :]) for mask in encodings]
        completed = [mask for mask, suffix in suffixes if suffix in self._tokens]
        full_mask = (
            completed[0] | 1 << len(pending)
            if len(completed) == 1
            else self._cuts(pending)
        )
        encodings = [
            *(mask for mask, suffix in suffixes if suffix in self._beginnings),
            full_mask,
        ]

        common_mask = reduce(and_, encodings)
        last_boundary = common_mask.bit_length() - 1
        next_state = (
            pending[last_boundary:],
            *(mask >> last_boundary for mask in encodings),
        )
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states) << 8
            self._states.append(next_state)
        transition = self._transitions[state | byte] = (
            self._numbers[next_state],
            common_mask.bit_count() - 1,
        )
        return transition

    def _cuts(self, text: bytes) -> int:
        """Apply BPE merges to `text` and return a bitmask of token boundaries, including both ends."""
        no_merge_rank = len(self._ranks)
        tokens = [text[i : i + 1] for i in range(len(text))]
        while ranks := [
            self._ranks.get(pair, no_merge_rank) for pair in pairwise(tokens)
        ]:
            best_idx = ranks.index(min(ranks))
            if ranks[best_idx] == no_merge_rank:
                break
            tokens[best_idx : best_idx + 2] = [tokens[best_idx] + tokens[best_idx + 1]]
        return sum(
            1 << boundary for boundary in accumulate(map(len, tokens), initial=0)
        )
