"""BPE encoding that reuses the encodings of chunks shared between texts.

Texts are cut where a rolling hash of the last characters has a fixed form, so equal
passages are cut alike wherever they stand. A worker keeps the ids of chunks that it
has met and takes them from there for later documents.

Ids of a chunk only hold in a whole text between places where every text must begin
a new token: before a space that follows a character other than white space. What
lies around the join of two chunks, from the last such place of the one to the first
of the other, is encoded again, over further chunks if these have no such place.
"""

from __future__ import annotations

import hashlib
import re
from collections import OrderedDict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.vocabulary import Vocabulary, default_vocabulary_path, load_vocabulary
from hirescope.llm.words import mix
from hirescope.sources.tables import read_table

WINDOW = 16  #: characters in the rolling hash; a power of two
CHUNK_CHARS = 1024  #: mean length of a chunk
KEPT_CHARS = 1 << 24  #: of the chunks that a worker keeps

TOKEN_START = re.compile(r"(?<=\S) ")


def chunk_ends(text: str) -> list[int]:
    """Where the chunks of a text end, by the characters before each end."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    rolling, span = codes.astype(np.uint64) + np.uint64(1), 1
    factor = np.uint64(0x9E3779B97F4A7C15)
    while span < WINDOW and len(rolling) > span:
        rolling = rolling[:-span] * factor + rolling[span:]
        span, factor = 2 * span, factor * factor
    if span < WINDOW:
        return [len(text)]
    ends = np.flatnonzero(mix(rolling) % np.uint64(CHUNK_CHARS) == 0) + WINDOW
    return [*ends[ends < len(text)].tolist(), len(text)]


class ChunkEncoder:
    """Encodes texts, keeping the chunks used last."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.kept: OrderedDict[str, tuple[int, int, np.ndarray]] = OrderedDict()
        self.size = 0

    def chunk_ids(self, chunk: str) -> tuple[int, int, np.ndarray]:
        """The first and last token start in a chunk, and the ids of what is between."""
        found = self.kept.get(chunk)
        if found is not None:
            self.kept.move_to_end(chunk)
            return found
        first = TOKEN_START.search(chunk)
        begin = end = first.start() if first else len(chunk)
        if first:
            end = chunk.rindex(" ")
            while chunk[end - 1].isspace():
                end = chunk.rindex(" ", 0, end)
        found = self.kept[chunk] = begin, end, self.vocabulary.encode(chunk[begin:end])
        self.size += len(chunk)
        while self.size > KEPT_CHARS:
            self.size -= len(self.kept.popitem(last=False)[0])
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, the same as without chunks."""
        parts, start, join = [], 0, 0
        for chunk_end in chunk_ends(text):
            begin, end, ids = self.chunk_ids(text[start:chunk_end])
            if start + begin < chunk_end:
                parts += [self.vocabulary.encode(text[join : start + begin]), ids]
                join = start + end
            start = chunk_end
        parts.append(self.vocabulary.encode(text[join:]))
        return np.concatenate(parts)


@lru_cache(maxsize=1)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The encoder of this Python process, which serves many tasks."""
    return ChunkEncoder(load_vocabulary(path))


@lru_cache(maxsize=1)
def id_texts(path: str) -> tuple[list[bytes], list[bytes]]:
    """The bytes that each id stands for, and its decimal number."""
    tokens = load_vocabulary(path).token_bytes
    return tokens, [str(i).encode() for i in range(len(tokens))]


def encode_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column and ``ids``, the token ids of the whole text. Null counts as empty."""
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(vocabulary)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch.column("_text")]
            ends = np.cumsum([0, *map(len, ids)])
            values = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.record_batch([batch.column(id_col), lists], names=[id_col, "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{id_col}` {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """Digest the ``ids`` of each document and the text they decode to.

    Adds to the id column ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the text). Bytes that are not UTF-8, which only
    ids of incomplete texts give, become replacement characters.
    """
    names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, numbers = id_texts(vocabulary)
        for batch in batches:
            rows = []
            for ids in batch.column("ids"):
                ids = ids.values.to_pylist()
                text = b"".join(map(tokens.__getitem__, ids)).decode(errors="replace")
                listed = b",".join(map(numbers.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
            n, listed, decoded = zip(*rows) if rows else ((), (), ())
            columns = [pa.array(n, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())]
            yield pa.record_batch([batch.column(id_col), *columns], names=names)

    id_type = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(
        decode, f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode the ``documents`` table."""
    vocabulary = vocabulary or default_vocabulary_path()
    return decode_documents(encode_documents(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
