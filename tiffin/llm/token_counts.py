"""Count byte-pair encoding (BPE) tokens without materialising the token sequence.

Each pre-token starts as a linked list with one symbol per byte. A min-heap yields the lowest-ranked adjacent
pair until no more merges apply. The token count is the initial symbol count minus the number of merges.
"""

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer

from tiffin.llm.kernels.arrays import segment_sums
from tiffin.llm.tasks import Columns, select_id_and_text, apply_text_udf
from tiffin.llm.tokenizer import (
    ChunkCache,
    BroadcastTokenizer,
    is_wordwise,
    make_plain_word_pre_tokenizer,
    read_tokenizer_definition,
)


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including duplicates and rows with null ids.

    Counts match the ``tokenizers`` library for a byte-level BPE file, without special-token insertion, padding
    or truncation. A special token appearing in the text counts as one token. Null text is treated as empty.
    Raises ``ValueError`` for other tokenizer types.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    _require_byte_level(json.loads(definition))
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        BroadcastTokenizer(definition, _build_token_counter)
    )

    def count_block_tokens(texts: pa.Array) -> Columns:
        counts, offsets = broadcast_tokenizer.value.cache.apply(texts)
        return {"n_tokens": segment_sums(counts.to_numpy(), offsets)}

    result = apply_text_udf(
        documents.sparkSession,
        count_block_tokens,
        "n_tokens LONG",
        ChunkCache.BLOCK_BYTES,
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return select_id_and_text(documents).select(
        "doc_id", n_bytes.alias("n_bytes"), result["n_tokens"].alias("n_tokens")
    )


def count_bpe_tokens(pre_token: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the symbols remaining after applying BPE merges in rank order, breaking ties by leftmost position."""
    length, get_rank = len(pre_token), ranks.get
    # The trailing None is a sentinel for both ends: it follows the last symbol and, at index -1, precedes the first.
    symbols = [*pre_token, None]
    prev_links = list(range(-1, length))
    next_links = list(range(1, length + 1))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(pre_token)))
        if rank is not None
    ]
    heapify(heap)
    merge_count = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        merge_count += 1
        if (rank := get_rank((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := get_rank((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return length - merge_count


def _build_token_counter(definition_json: str) -> ChunkCache:
    definition = json.loads(definition_json)
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in definition["model"]["merges"]
    )
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    special_tokens = sorted(
        (token["content"] for token in definition["added_tokens"]),
        key=len,
        reverse=True,
    )
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    ).split
    tokenizer = Tokenizer.from_str(definition_json)
    wordwise = is_wordwise(definition)
    pre_tokenize_word = make_plain_word_pre_tokenizer(tokenizer, wordwise)
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def count_chunk_tokens(chunk: str) -> int:
        if word := pre_tokenize_word(chunk):
            return count_bpe_tokens(word, ranks)
        parts = split_on_special_tokens(chunk)
        return (
            len(parts)
            - 1
            + sum(
                count_bpe_tokens(word, ranks)
                for part in parts
                for word, _ in pre_tokenize(part)
            )
        )

    return ChunkCache(count_chunk_tokens, pa.int64(), wordwise)


def _require_byte_level(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or definition["normalizer"]
        or not {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }.items()
        <= pre_tokenizer.items()
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(
            "Tokens can be counted only for a plain byte-level BPE tokenizer."
        )
