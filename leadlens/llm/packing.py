"""Packing of tokenized documents into sequences of a fixed length.

Every partition keeps a fixed number of open windows. The end of a document goes where
it fits best; if it fits nowhere, the fullest window is closed. The windows still open
at the end of all partitions are merged with one another.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.session import materialize

#: How byte-level BPE cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Windows of leftovers that one task merges.
MERGED_TOGETHER = 50_000
#: Bytes of token ids after which a task passes its rows on.
BATCH_BYTES = 4 << 20

_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_()), ("token_ids", pa.binary())]
)


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1, length: int = 2048, open_windows: int = 64
) -> DataFrame:
    """Cut documents into pieces and place them in sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a byte-level BPE vocabulary in the JSON format of the
    ``tokenizers`` library, readable on every machine. A document is its token ids and
    ``end_id``; an empty or null text is ``end_id`` alone. Returns one row per piece:
    ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (its place there, without gaps) and ``token_ids`` (binary,
    unsigned little-endian 32-bit). Repeated rows and rows with a null id are packed like
    others. An empty table gives no pieces.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, open boolean, token_ids binary"
    placed = materialize(texts.mapInArrow(_packer(tokenizer, end_id, length, open_windows), schema), "packed")
    windows = placed.where("open").groupBy("sequence_id").agg(F.sum("length").alias("filled"))
    tasks = max(1, math.ceil(windows.count() / MERGED_TOGETHER))
    moves = windows.repartition(tasks, "sequence_id").mapInPandas(_merger(length), "sequence_id long, target long, shift long")
    merged = placed.where("open").join(moves, "sequence_id").withColumns({"sequence_id": F.col("target"), "offset": F.col("offset") + F.col("shift")})
    return placed.where("not open").drop("open").unionByName(merged.select(*[c for c in placed.columns if c != "open"]))


@cache
def _encoder(path: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text by the vocabulary file, whose ids follow the order of merges."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    # The file writes bytes as printable characters: those that print as they are, others from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    codes = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(codes[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


class _Windows:
    """Open windows ordered by free space; closing one gives its rows."""

    def __init__(self, length: int, limit: int, first_id: int) -> None:
        self.length, self.limit, self.next_id = length, limit, first_id
        self.free: list[tuple[int, int]] = []
        self.pieces: dict[int, list[tuple]] = {}

    def place(self, piece: tuple) -> list[tuple]:
        """Put a piece (doc_id, start, length, doc_tokens, ids) in; rows of a window closed for it."""
        closed: list[tuple] = []
        at = bisect_left(self.free, (piece[2], -1))
        if at < len(self.free):
            free, window = self.free.pop(at)
        else:
            if len(self.free) >= self.limit:
                closed = self.close()
            free, window = self.length, self.next_id
            self.next_id += 1
            self.pieces[window] = []
        self.pieces[window].append((*piece[:4], window, self.length - free, piece[4]))
        insort(self.free, (free - piece[2], window))
        return closed

    def close(self) -> list[tuple]:
        return self.pieces.pop(self.free.pop(0)[1])


def _packer(tokenizer: str, end_id: int, length: int, open_windows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(pieces: list[tuple], is_open: bool) -> pa.RecordBatch:
        columns = [list(c) for c in zip(*pieces, strict=True)] or [[]] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip([*columns[:6], [is_open] * len(pieces), columns[6]], _PIECES, strict=True)], schema=_PIECES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        windows = _Windows(length, open_windows, TaskContext.get().partitionId() << 32)
        done: list[tuple] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                whole = len(ids) - len(ids) % length
                for start in range(0, whole, length):
                    done.append((doc_id, start, length, len(ids), windows.next_id, 0, ids[start : start + length].tobytes()))
                    windows.next_id += 1
                if whole < len(ids):
                    done += windows.place((doc_id, whole, len(ids) - whole, len(ids), ids[whole:].tobytes()))
                size += 4 * len(ids)
                if size > BATCH_BYTES:
                    yield rows(done, False)
                    done, size = [], 0
        yield rows(done, False)
        yield rows([p for pieces in windows.pieces.values() for p in pieces], True)

    return pack


def _merger(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Combine part-filled windows, fullest first, each where it leaves least space."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = pd.concat([pd.DataFrame({"sequence_id": [], "filled": []}, dtype="int64"), *batches]).sort_values(["filled", "sequence_id"], ascending=[False, True])
        free: list[tuple[int, int]] = []
        moves = []
        for window, filled in left.itertuples(index=False):
            at = bisect_left(free, (filled, -1))
            space, target = free.pop(at) if at < len(free) else (length, window)
            moves.append((window, target, length - space))
            insort(free, (space - filled, target))
        yield pd.DataFrame(moves, columns=["sequence_id", "target", "shift"], dtype="int64")

    return merge
