"""Tokenizer loading and chunk-level caching of tokenization results.

Words repeat often in natural text, so texts are split at boundaries that no token can span, and each
worker caches the results for the distinct chunks it has processed.
"""

import json
import os
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tiffin.llm.kernels.texts import Texts, byte_class, decode_utf8

# Cache size limit. Eviction only affects performance, never results.
REMEMBERED_BYTES = 24 << 20
_MAX_ARRAYS = 256

# Split pattern used by tokenizers with end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Steps whose output for a word does not depend on context beyond its leading space and trailing punctuation.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)

_SPACE = byte_class(b" ")
_LETTER = byte_class(string.ascii_letters.encode())
_PUNCTUATION = byte_class(b".,;:!?\n")
# UTF-8 lead bytes of characters that cannot be whitespace. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_VISIBLE = byte_class({*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3})

_LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")


def read_tokenizer_definition(path: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` file and return its JSON with truncation and padding disabled.

    A relative path is resolved against ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    definition = json.loads(
        Path(folder or os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
    )
    return json.dumps(definition | {"truncation": None, "padding": None})


def is_wordwise(definition: dict) -> bool:
    """Return whether tokenizing chunk by chunk is known to give the same tokens as tokenizing the whole text."""

    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    def is_supported(step: dict, supported_steps: Sequence[dict]) -> bool:
        return any(settings.items() <= step.items() for settings in supported_steps)

    def is_chunk_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        content = token["content"]
        return not (
            is_context_sensitive
            or _PLAIN_WORD.fullmatch(content)
            or " " in content
            or _find_chunk_boundaries(content.encode()).any()
        )

    pre_tokenizers = get_steps(definition["pre_tokenizer"], "pretokenizers")
    return (
        all(
            is_supported(step, _WORDWISE_NORMALIZERS)
            for step in get_steps(definition["normalizer"], "normalizers")
        )
        and any(
            is_supported(step, _WORDWISE_PRE_TOKENIZERS) for step in pre_tokenizers[:1]
        )
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(map(is_chunk_safe, definition["added_tokens"]))
    )


def make_plain_word_pre_tokenizer(
    tokenizer: Tokenizer, wordwise: bool
) -> Callable[[str], str | None]:
    """Build a function that pre-tokenizes a single word of Latin letters and returns None for any other chunk.

    A wordwise tokenizer maps such words character by character, so a translation table can replace its slow
    normalization and splitting.
    """

    def pre_tokenize_char(char: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(char) if tokenizer.normalizer else char
        )
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    translation_table = (
        {ord(char): pre_tokenize_char(char) for char in " " + _LATIN_LETTERS}
        if wordwise
        else {}
    )
    return lambda chunk: (
        chunk.translate(translation_table)
        if wordwise and _PLAIN_WORD.fullmatch(chunk)
        else None
    )


class ChunkCache:
    """Memoizes ``compute`` over text chunks. Unless ``wordwise`` is set, each text is a single chunk."""

    # Target input size per call, large enough to amortize the full cache scan that each call performs.
    BLOCK_BYTES = 2 << 20

    def __init__(
        self, compute: Callable[[str], object], result_type: pa.DataType, wordwise: bool
    ):
        self._compute, self._wordwise = compute, wordwise
        self._known = pa.schema(
            {"chunk": pa.large_binary(), "result": result_type}
        ).empty_table()

    def apply(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-chunk results and each text's offset into them."""
        texts = Texts.from_arrow(column)
        boundary_mask = (
            _find_chunk_boundaries(texts.data)
            if self._wordwise
            else np.zeros(len(texts.data) + 1, bool)
        )
        boundary_mask[texts.offsets] = True
        chunk_offsets = np.flatnonzero(boundary_mask)
        chunks = Texts(texts.data, chunk_offsets).to_arrow().dictionary_encode()
        return self._results(chunks.dictionary).take(chunks.indices), np.searchsorted(
            chunk_offsets, texts.offsets
        )

    def _results(self, chunks: pa.Array) -> pa.Array:
        hits = self._known.filter(pc.is_in(self._known["chunk"], chunks))
        misses = chunks.filter(pc.invert(pc.is_in(chunks, hits["chunk"])))
        new_entries = pa.table(
            [misses, list(map(self._compute, decode_utf8(misses)))],
            schema=self._known.schema,
        )
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known["chunk"].num_chunks > _MAX_ARRAYS:
            self._known = self._known.combine_chunks()
        while self._known.nbytes > REMEMBERED_BYTES:
            # Evict the newest entries, since frequent chunks tend to be cached early.
            self._known = self._known[: len(self._known) * 3 // 4]
        entries = pa.concat_tables([hits, new_entries])
        return (
            entries["result"]
            .combine_chunks()
            .take(pc.index_in(chunks, entries["chunk"]))
        )


@dataclass
class BroadcastTokenizer:
    """A broadcastable tokenizer definition. Each worker builds its cache once; Spark frees it with the broadcast."""

    definition: str
    build: Callable[[str], ChunkCache]

    @cached_property
    def cache(self) -> ChunkCache:
        return self.build(self.definition)


def _find_chunk_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of split positions: before a word's leading space, and between a letter and punctuation."""
    is_space, is_visible, is_letter, is_punctuation = (
        np.frombuffer(data.translate(table), bool)
        for table in (_SPACE, _VISIBLE, _LETTER, _PUNCTUATION)
    )
    boundary_mask = np.zeros(len(data) + 1, bool)
    boundary_mask[:-2] = is_space[:-1] & is_visible[1:]
    boundary_mask[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    return boundary_mask
