"""Sequence packing for tokenised documents, using Harmonic bin packing (Lee and Lee, 1985).

A piece has size class ``k`` if ``k`` such pieces fit into a sequence but ``k + 1`` do not. A sequence of
that class is closed as soon as it holds ``k`` pieces. Each worker needs only one open sequence per class
and no shared state, so packing takes one pass and no shuffle.

A piece much shorter than its slot, ``capacity // k``, is split to reduce padding: its head exactly fills
a slot of the next class, and its tail is reclassified.
"""

import json
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct
from tokenizers import Tokenizer

from tiffin.llm.kernels.texts import Texts
from tiffin.llm.tasks import Columns, select_id_and_text, map_batches, map_partitions
from tiffin.llm.tokenizer import (
    ChunkCache,
    BroadcastTokenizer,
    is_wordwise,
    make_plain_word_pre_tokenizer,
    read_tokenizer_definition,
)

ID_BYTES = 4
_PIECES_SCHEMA = "doc_id LONG, start LONG, length LONG, ids BINARY, doc_tokens LONG, sequence_id LONG, offset LONG"


class Piece(NamedTuple):
    """A contiguous span of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


class HarmonicPacker:
    """Online bin packer that tracks a worker's open sequences, one per size class."""

    def __init__(self, capacity: int, max_padding: float):
        self._capacity = capacity
        self._max_padding = max_padding
        self._open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Add a document and yield any sequences it completes."""
        step = self._capacity * ID_BYTES
        for offset in range(0, len(ids), step):
            remainder = Piece(
                doc_id,
                len(ids) // ID_BYTES,
                offset // ID_BYTES,
                ids[offset : offset + step],
            )
            while remainder.ids:
                piece, remainder = remainder.cut(self._fitting_length(remainder.length))
                size_class = self._capacity // piece.length
                self._open[size_class].append(piece)
                if len(self._open[size_class]) == size_class:
                    yield self._open.pop(size_class)

    def finish(self) -> Iterator[list[Piece]]:
        """Flush the open sequences, concatenating their pieces so that only the last sequence can be under capacity."""
        sequence, free_space = [], self._capacity
        for size_class in sorted(self._open):
            for remainder in self._open.pop(size_class):
                while remainder.ids:
                    piece, remainder = remainder.cut(free_space)
                    sequence.append(piece)
                    free_space -= piece.length
                    if not free_space:
                        yield sequence
                        sequence, free_space = [], self._capacity
        if sequence:
            yield sequence

    def _fitting_length(self, length: int) -> int:
        size_class = self._capacity // length
        fills_slot = length >= (1 - self._max_padding) * (self._capacity // size_class)
        return length if fills_slot else self._capacity // (size_class + 1)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and pack its pieces into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within its document, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` within that sequence. Each input row is a
    separate document, even if its id is null or duplicated. A null or empty text produces only ``end_id``.

    ``max_padding`` is the fraction of its slot a piece may leave empty before it is split; 1 keeps documents
    whole wherever they fit. Sequence ids are unique but not consecutive. Each partition is packed in
    ``doc_id`` order, so a retried task produces the same sequences.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "The capacity must be positive, and max_padding between 0 and 1."
        )
    broadcast = documents.sparkSession.sparkContext.broadcast(
        BroadcastTokenizer(read_tokenizer_definition(tokenizer_path), _build_encoder)
    )
    eos = end_id.to_bytes(ID_BYTES, "little")

    def pack_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packer = HarmonicPacker(capacity, max_padding)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for block in blocks:
            tokenised = zip(
                block["doc_id"].to_pylist(),
                _encode_texts(block["text"], broadcast.value.cache),
            )
            yield _rows(
                (
                    seq
                    for doc_id, ids in tokenised
                    for seq in packer.add(doc_id, ids + eos)
                ),
                sequence_ids,
            )
        yield _rows(packer.finish(), sequence_ids)

    sorted_df = select_id_and_text(documents).sortWithinPartitions("doc_id", "text")
    return map_partitions(
        sorted_df, pack_partition, _PIECES_SCHEMA, ChunkCache.BLOCK_BYTES
    )


def build_training_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``token_ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two.
    """

    def pad_batch(batch: pa.RecordBatch) -> Columns:
        sequences = [
            np.frombuffer(b"".join(parts), "<u4")
            for parts in batch["parts"].to_pylist()
        ]
        padding = [
            0 if len(ids).bit_count() == 1 else capacity - len(ids) for ids in sequences
        ]
        return {
            "sequence_id": batch["sequence_id"],
            "n_tokens": [len(ids) for ids in sequences],
            "piece_offsets": batch["piece_offsets"],
            "token_ids": [
                np.append(ids, np.full(size, pad_id))
                for ids, size in zip(sequences, padding)
            ],
        }

    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("all")
    )
    return map_batches(
        grouped.select(
            "sequence_id",
            col("all.offset").alias("piece_offsets"),
            col("all.ids").alias("parts"),
        ),
        lambda batches: map(pad_batch, batches),
        "sequence_id LONG, n_tokens LONG, piece_offsets ARRAY<LONG>, token_ids ARRAY<INT>",
    )


def _rows(sequences: Iterable[list[Piece]], sequence_ids: Iterator[int]) -> Columns:
    columns = defaultdict(list)
    for sequence, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in sequence:
            row = piece._asdict() | {
                "length": piece.length,
                "sequence_id": sequence_id,
                "offset": offset,
            }
            for name, value in row.items():
                columns[name].append(value)
            offset += piece.length
    return columns


def _encode_texts(texts: pa.Array, encoder: ChunkCache) -> list[bytes]:
    chunk_ids, offsets = encoder.apply(texts)
    ids = Texts.from_arrow(chunk_ids)
    return Texts(ids.data, ids.offsets[offsets]).to_arrow().to_pylist()


def _build_encoder(definition: str) -> ChunkCache:
    tokenizer = Tokenizer.from_str(definition)
    wordwise = is_wordwise(json.loads(definition))
    pre_tokenize = make_plain_word_pre_tokenizer(tokenizer, wordwise)
    tokenize = tokenizer.model.tokenize

    def encode(chunk: str) -> bytes:
        if word := pre_tokenize(chunk):
            return array("I", [token.id for token in tokenize(word)]).tobytes()
        return array(
            "I", tokenizer.encode(chunk, add_special_tokens=False).ids
        ).tobytes()

    return ChunkCache(encode, pa.large_binary(), wordwise)
