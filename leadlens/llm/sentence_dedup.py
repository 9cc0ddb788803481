"""Removal of passages that occurred before, found by hashes of consecutive sentences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.features import Mapper
from leadlens.llm.text import blocks, sequence_hashes
from leadlens.session import materialize

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?"]] = True


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span_words: int = 25, sentence_words: int = 50) -> DataFrame:
    """Find sentences that lie in a repeated span and are not its first occurrence.

    A span begins or ends with each sentence and takes in as many more as it needs for two
    sentences and ``span_words`` words; one sentence of ``sentence_words`` words is a span by
    itself. Together they cover every repeated passage of that size up to its last sentence.
    Sentences end with a line or with a word that ends in ``.``, ``!`` or ``?``; A-Z and a-z
    are equal, as is white space of any length. The first occurrence is the one in the
    smallest id, there at the smallest position. Returns one row per document with
    repeats: ``doc_id``, ``text`` without the repeated sentences and ``removed`` (byte ranges
    of the text, in order, start and end exclusive). Null and empty texts have no spans, and
    rows with a null id are left out; rows equal in id and text count as one document. An
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null and text is not null").withColumn("version", F.crc32("text").cast("long"))
    spans = materialize(texts.mapInArrow(_spans(span_words, sentence_words), "hash long, doc_id long, version long, start int, end int"), "spans")
    own = F.struct("doc_id", "version", "start")
    first = spans.groupBy("hash").agg(F.min(own).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    repeats = (
        spans.join(first, "hash")
        .where(own != F.col("first"))
        .groupBy("doc_id", "version")
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("removed"))
    )
    return texts.join(repeats.hint("merge"), ["doc_id", "version"]).dropDuplicates(["doc_id", "version"]).select("doc_id", "text", "removed").mapInArrow(_cut, "doc_id long, text string, removed array<struct<start:int,end:int>>")


def _spans(span_words: int, sentence_words: int) -> Mapper:
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = block.words()
                n = len(words.hash)
                if not n:
                    continue
                lines = np.cumsum(block.data == 10)
                last = _ENDS[block.data[words.end - 1]]
                last[:-1] |= (lines[words.start[1:]] != lines[words.end[:-1] - 1]) | (words.doc[1:] != words.doc[:-1])
                last[-1] = True
                ends = np.flatnonzero(last) + 1
                starts = np.concatenate([[0], ends[:-1]])
                alone = ends - starts >= sentence_words
                at = np.arange(len(ends))
                close = np.where(alone, at, np.maximum(np.searchsorted(ends, starts + span_words), at + 1))
                begin = np.where(alone, at, np.minimum(np.searchsorted(starts, ends - span_words, side="right") - 1, at - 1))
                begun, ended = close < len(ends), begin >= 0
                # A span that is the shortest both ways is listed once.
                ended[ended] = close[begin[ended]] != at[ended]
                starts, close = np.concatenate([starts[begun], starts[begin[ended]]]), np.concatenate([ends[close[begun]], ends[at[ended]]])
                fits = words.doc[starts] == words.doc[close - 1]
                starts, close = starts[fits], close[fits]
                doc = words.doc[starts]
                base = block.bounds[doc]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(sequence_hashes(words.hash, starts, close).view(np.int64)),
                        block.rows.column("doc_id").take(pa.array(doc)),
                        block.rows.column("version").take(pa.array(doc)),
                        pa.array((words.start[starts] - base).astype(np.int32)),
                        pa.array((words.end[close - 1] - base).astype(np.int32)),
                    ],
                    ["hash", "doc_id", "version", "start", "end"],
                )

    return spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping ranges and take them out of the texts."""
    for batch in batches:
        texts, ranges = [], []
        for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist(), strict=True):
            merged: list[dict] = []
            for r in removed:
                if merged and r["start"] <= merged[-1]["end"] + 1:
                    merged[-1]["end"] = max(merged[-1]["end"], r["end"])
                else:
                    merged.append(r)
            data, at, kept = text.encode(), 0, []
            for r in merged:
                kept.append(data[at : r["start"]])
                at = r["end"]
            texts.append(b"".join([*kept, data[at:]]).decode())
            ranges.append(merged)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(ranges, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["doc_id", "text", "removed"])
