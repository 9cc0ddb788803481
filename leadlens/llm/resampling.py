"""Draw the documents that resemble a target collection.

Texts are cut into words by an untrained tokenizer, runs of one to three words fall in hashed
buckets, and each bucket gains as much as it is more frequent in the target than in the
documents. A document's gains and seeded noise decide whether it is drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from leadlens.llm.features import Mapper
from leadlens.llm.text import blocks
from leadlens.session import materialize

#: Digits, lower-case letters and all characters beyond ASCII make up words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters of a text that are cut into words at once.
PIECE = 1 << 20


def resample_towards(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, id_col: str = "doc_id", text_col: str = "text", longest: int = 3, buckets: int = 10_000, seed: int = 42
) -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, those most like ``target``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_features`` (runs of 1 to
    ``longest`` words, repeats counted), ``weight`` (thousandths of the log ratio of the runs'
    frequencies in both collections), ``score`` (weight and Gumbel noise from the seed and the
    id, which makes this a draw without replacement) and ``rank``, from 1 for the highest
    score; equal scores go by the smaller id, and rows that were not drawn have none. Null
    texts have no words. Rows with a null id are counted but have no score and are never
    drawn; repeated rows are drawn like others. An empty table gives an empty result, and an
    empty target makes frequent runs count against a document.
    """
    hashed = materialize(_hashed(docs, id_col, text_col, longest, buckets), "word-runs")
    own = _histogram(hashed, buckets)
    wanted = _histogram(_hashed(target.select(F.lit(None).cast("long").alias("id"), text_col), "id", text_col, longest, buckets), buckets)
    gains = np.floor(1000 * np.log((wanted + 1.0) * (own.sum() + buckets) / ((own + 1.0) * (wanted.sum() + buckets)))).astype(np.int64)

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    weighed = hashed.mapInArrow(_weigher(gains), f"doc_id {hashed.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    return _ranked(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))), percent, least_words)


def _hashed(docs: DataFrame, id_col: str, text_col: str, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and the bucket of every run of words, as 4-byte integers."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Split(Regex(WORD), behavior="removed", invert=True)
        for batch in batches:
            for block in blocks(batch, "text"):
                raw = block.data.tobytes().lower()  # bytes.lower() changes A-Z alone
                counts, found = [], []
                for low, high in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
                    n, checksums = run_checksums(raw[low:high].decode(), split, longest)
                    counts.append(n)
                    found.append((checksums % np.uint32(buckets)).tobytes())
                yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "n_words", "buckets"])

    return texts.mapInArrow(hash_runs, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, buckets binary")


def run_checksums(text: str, split: Split, longest: int) -> tuple[int, np.ndarray]:
    """Number of words of a lower-case text, and the CRC-32 of each run of 1 to ``longest`` words joined by a space.

    A long text is cut into pieces between words; the last words of a piece are carried
    over to the next one.
    """
    total, carried, found = 0, [], []
    for piece in _pieces(text):
        words = carried + [word for word, _ in split.pre_tokenize_str(piece)]
        joined = " ".join(words).encode()
        # Where each word begins and ends in the joined text.
        gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
        ends = np.append(gaps, len(joined)).tolist()
        starts = np.append(0, gaps + 1).tolist()
        for more in range(longest if words else 0):
            first = max(0, len(carried) - more)
            found += [crc32(joined[a:b]) for a, b in zip(starts[first:], ends[first + more :], strict=False)]
        total += len(words) - len(carried)
        carried = words[max(0, len(words) - longest + 1) :]
    return total, np.array(found, np.uint32)


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces of at least ``PIECE`` characters that end with a space, and the rest."""
    low = 0
    while len(text) - low > PIECE and (high := text.find(" ", low + PIECE) + 1):
        yield text[low:high]
        low = high
    yield text[low:]


def _histogram(hashed: DataFrame, buckets: int) -> np.ndarray:
    """Number of word runs in each bucket; every task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch.column("buckets"):
                total += np.bincount(np.frombuffer(found.as_buffer(), np.uint32), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(buckets)
    for bucket, n in hashed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def _weigher(gains: np.ndarray) -> Mapper:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(b.as_buffer(), np.uint32) for b in batch.column("buckets")]
            sizes, weights = [len(f) for f in found], [int(gains[f].sum()) for f in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def _ranked(weighed: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``rank`` from one global sort: a row's place in its partition, after all earlier partitions."""
    weighed = materialize(weighed.withColumn("row", F.monotonically_increasing_id()), "weighed")
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    drawn = weighed.where(eligible).count() * percent // 100
    # The row number splits rows that are equal otherwise.
    order = [F.when(eligible, F.col("score")).desc_nulls_last(), F.col("doc_id"), F.col("row")]
    at = F.monotonically_increasing_id()  # partition number, then 33 bits for the place in it
    placed = materialize(weighed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", at), "ranked")
    placed = placed.withColumns({"part": F.shiftright("at", 33), "place": F.col("at").bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rank = F.col("before") + F.col("place") + 1
    return placed.join(F.broadcast(before), "part").select("doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
