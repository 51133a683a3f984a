"""BPE encoding that encodes passages shared by many documents once.

A rolling hash over the text's bytes marks chunk ends, so the same passage is
cut at the same places in whatever document it stands. Each distinct chunk is
encoded once per worker and its ids are reused. Ids next to a chunk end can
differ from those of the whole text; they are repaired by encoding anew the
stretch around each join, out to the nearest places where both encodings must
agree: a space after a visible ASCII character always begins a new token. The
result is exactly the encoding of the whole text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from leito.llm.common import map_rows
from leito.llm.tokenizer import ByteTokenizer, load_tokenizer

#: A chunk ends on average every ``2**CHUNK_BITS`` bytes and has at least MIN_CHUNK.
CHUNK_BITS = 10
MIN_CHUNK = 128
#: Bytes of distinct chunks a worker remembers; it starts afresh beyond them.
CACHE_BYTES = 48 << 20


def chunk_ends(data: np.ndarray) -> list[int]:
    """Ends of the content-defined chunks of UTF-8 ``data``, its length included.

    The hash covers the 16 bytes before an end; no character is split.
    """
    rolled, span, factor = data.astype(np.uint32), 1, 0x2C1B3C6D
    while span < 16 and len(rolled) > span:
        rolled = np.concatenate([rolled[:span], rolled[span:] + rolled[:-span] * np.uint32(factor)])
        span, factor = 2 * span, factor * factor & 0xFFFFFFFF
    marked = (rolled[:-1] * np.uint32(0x9E3779B1) >> np.uint32(32 - CHUNK_BITS)) == 0
    ends, last = [], 0
    for end in (np.flatnonzero(marked & (data[1:] & 0xC0 != 0x80)) + 1).tolist():
        if end - last >= MIN_CHUNK:
            ends.append(end)
            last = end
    return [*ends, len(data)]


class ChunkEncoder:
    """Encodes whole texts chunk by chunk, remembering the ids of chunks."""

    def __init__(self, tokenizer: ByteTokenizer) -> None:
        self.tokenizer = tokenizer
        self._known: dict[bytes, np.ndarray] = {}
        self._held = 0

    def _chunk(self, raw: bytes) -> np.ndarray:
        ids = self._known.get(raw)
        if ids is None:
            ids = self.tokenizer.encode(raw.decode())
            if self._held > CACHE_BYTES:
                self._known, self._held = {}, 0
            self._known[raw] = ids
            self._held += len(raw) + 4 * len(ids)
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``, equal to those of encoding it in one piece."""
        raw = text.encode()
        if len(raw) < 2 * MIN_CHUNK:
            return self.tokenizer.encode(text)
        data = np.frombuffer(raw, np.uint8)
        ends = chunk_ends(data)
        ids = np.concatenate([self._chunk(raw[a:b]) for a, b in zip([0, *ends], ends)])
        if len(ends) == 1:
            return ids
        return self._repaired(raw, data, ids, np.array(ends[:-1]))

    def _repaired(self, raw: bytes, data: np.ndarray, ids: np.ndarray, joins: np.ndarray) -> np.ndarray:
        starts = np.concatenate([[0], np.cumsum(self.tokenizer.token_sizes[ids])])
        at = starts[1:-1]
        before = data[at - 1]
        sure = np.concatenate([[0], at[(data[at] == 0x20) & (before > 0x20) & (before < 0x7F)], [len(data)]])
        right = np.searchsorted(sure, joins)
        damaged = np.unique(right[sure[right] != joins])
        parts, done = [], 0
        for left, end in zip(sure[damaged - 1].tolist(), sure[damaged].tolist()):
            parts.append(ids[done : np.searchsorted(starts, left)])
            parts.append(self.tokenizer.encode(raw[left:end].decode()))
            done = int(np.searchsorted(starts, end))
        return np.concatenate([*parts, ids[done:]])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(load_tokenizer(definition))


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Token ids of every whole text: doc_id, ids (array of int).

    ``definition`` is the text of the tokenizer's JSON file. A null or empty
    text has no ids; repeated rows are each encoded; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(columns: dict) -> dict:
        encoder = _encoder(shared.value)
        return {"doc_id": columns["doc_id"], "ids": [encoder.encode(t or "").view(np.int32) for t in columns["text"]]}

    return map_rows(documents.select("doc_id", "text"), encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """Add the decoded ``text`` to rows with ``ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batches):
        for batch in batches:
            tokenizer = load_tokenizer(shared.value)
            texts = [
                tokenizer.decode(row.values.to_numpy()) if row.is_valid else "" for row in batch.column("ids")
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("text", StringType())]))
