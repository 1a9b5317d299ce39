"""Load byte-level BPE tokenizers from tokenizers library JSON files for use in Spark tasks."""

import json
import re
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

# Markers for the end of a text and for an added token. These bytes never occur in valid UTF-8.
END_MARK, ADDED_MARK = b"\xff", b"\xfe"

T = TypeVar("T")


def broadcast_tokenizer(
    spark: SparkSession, path: str, factory: Callable[[str], T]
) -> Callable[[], T]:
    """Return a getter that lazily calls `factory(tokenizer_json)` once per Python worker.

    The file is read and validated on the driver, then broadcast, so executors need no local copy.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    _validate_definition(json.loads(tokenizer_json), path)
    broadcast = spark.sparkContext.broadcast({"text": tokenizer_json})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["text"])
        return broadcast.value["built"]

    return get_or_create


def get_merge_ranks(definition: dict) -> dict[tuple[bytes, bytes], int]:
    """Map each mergeable token pair to its BPE merge rank."""
    # The format stores printable bytes as is, and the n-th non-printable byte as U+0100 + n.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
    )
    merges = (
        m.split(" ") if isinstance(m, str) else m for m in definition["model"]["merges"]
    )
    return {
        tuple(
            token.translate(unicode_to_byte).encode("latin-1") for token in pair
        ): rank
        for rank, pair in enumerate(merges)
    }


class AddedTokens:
    """Matches added tokens, such as "<|endoftext|>", which always encode as a single token."""

    def __init__(self, definition: dict):
        self._ids = {
            token["content"].encode(): token["id"]
            for token in definition["added_tokens"]
        }
        longest_first = sorted(self._ids, key=len, reverse=True) or [ADDED_MARK]
        self._pattern = re.compile(b"(%s)" % b"|".join(map(re.escape, longest_first)))

    def marked(self, texts: Sequence[bytes]) -> tuple[bytes, list[int]]:
        """Concatenate texts, ending each with `END_MARK` and replacing added tokens with `ADDED_MARK`.

        Returns the byte stream and the ids of the replaced tokens, in order.
        """
        parts = self._pattern.split(END_MARK.join([*texts, b""]))
        return ADDED_MARK.join(parts[::2]), [self._ids[token] for token in parts[1::2]]


def _validate_definition(definition: dict, path: str) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
