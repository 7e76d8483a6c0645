"""Substring deduplication with content-defined chunks.

A gear hash rolls over each text's bytes, and a chunk starts wherever the hash is
the smallest of any ``SPREAD`` neighbouring places.  The text itself so chooses its
chunks, and a passage has the same ones wherever it stands, whatever was inserted
before it.  Chunks are compared by digest.  The first occurrence of a chunk, by
document id and place, is the original and every other one a copy.

Copies can be cut without losing text, as no original is ever cut, also where
passages overlap: of AB, ABC and BC the texts AB, C and nothing remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.near_duplicates import row_id, text_key
from lurescope.llm.tables import corpus_table, free_name
from lurescope.llm.words import SLICE, hash_spans, mix
from lurescope.session import write_and_read

#: Of so many neighbouring places at least one starts a chunk; a power of two.
SPREAD = 64
#: The hash forgets all but so many last bytes.
GEAR_BYTES = 16

_GEAR = (mix(np.arange(256, dtype=np.uint64) + np.uint64(1000)) >> np.uint64(48)).astype(np.uint16)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte the gear hash ``h = 2 * h + gear[byte]`` in 16 bits, which forgets all but the last 16 bytes."""
    total = _GEAR[data]
    for width in (1, 2, 4, 8):
        shifted = total[:-width] << np.uint16(width)
        total = total.copy()
        total[width:] += shifted
    return total


def chunk_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where chunks start in consecutive texts with bounds ``ends``; every text that isn't empty starts one."""
    nowhere, pad = np.uint16(0xFFFF), SPREAD - 1
    sizes = np.diff(ends)
    place = np.arange(len(data)) + np.repeat(np.arange(1, len(sizes) + 1) * pad, sizes)
    hashed = np.full(len(data), nowhere)
    found = gear_hash(data)[GEAR_BYTES - 1:] if len(data) >= GEAR_BYTES else hashed[:0]
    hashed[: len(found)] = np.minimum(found, nowhere - np.uint16(1))
    hashed[np.repeat(ends[1:], sizes) - np.arange(len(data)) < GEAR_BYTES] = nowhere
    # Texts stand apart, so that the chunks of one don't depend on its neighbours.
    best = np.full(len(data) + pad * (len(sizes) + 1), nowhere)
    best[place] = hashed
    # The least of each SPREAD places in a row, then the greatest of those that hold a place.
    for reduce in (np.minimum, np.maximum):
        step = 1
        while step < SPREAD:
            best = reduce(best[:-step], best[step:])
            step *= 2
    # One repeated character has the same hash everywhere, and starts a chunk only once.
    starts = (hashed <= best[place - pad]) & (hashed != nowhere) & (hashed != np.append(nowhere, hashed)[:-1])
    starts[ends[:-1][sizes > 0]] = True
    return np.flatnonzero(starts)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch["text"], "").cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data, row = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
        while row < len(texts):
            stop = min(len(texts), max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE, "right")) - 1))
            here, own = data[ends[row]: ends[stop]], ends[row: stop + 1] - ends[row]
            at = chunk_starts(here, own) if len(here) else np.zeros(0, np.int64)
            size = np.diff(np.append(at, len(here)))
            bounds = np.searchsorted(at, own)
            # Digests reach into the next chunk, so that a few equal letters beside a passage don't count as part of it.
            reach = np.minimum(size + GEAR_BYTES, np.repeat(own[1:], np.diff(bounds)) - at)
            values = {"digest": hash_spans(here.tobytes(), at, reach).view(np.int64), "at": (at - np.repeat(own[:-1], np.diff(bounds))).astype(np.int32),
                      "size": size.astype(np.int32)}
            found = pa.StructArray.from_arrays([pa.array(v) for v in values.values()], list(values))
            part = batch.slice(row, stop - row)
            yield pa.RecordBatch.from_pydict({
                "id": part["id"], "text_key": part["text_key"], "chunks": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), found)})
            row = stop


def _stretches(least: int, copies_only: bool):
    """Join neighbouring repeated chunks, and keep what has ``least`` bytes."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                marks = batch["marks"][i].values
                at, size, first, copy = (marks.field(c).to_numpy(zero_copy_only=False) for c in ("at", "size", "first_id", "copy"))
                if copies_only:
                    at, size, first = at[copy], size[copy], first[copy]
                head = np.flatnonzero(np.append(-1, at + size)[:-1] != at)
                tail = np.append(head[1:], len(at)) - 1
                rows += [(batch["id"][i].as_py(), batch["text_key"][i].as_py(), int(at[a]), int(at[b] + size[b]), int(first[a]))
                         for a, b in zip(head, tail) if at[b] + size[b] - at[a] >= least]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "text_key", "start", "end", "first_id"])

    return join


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 80, copies_only: bool = False) -> DataFrame:
    """``(id, text_key, start, end, first_id)``: passages that other rows have too, in bytes of the UTF-8 text.

    A passage is a stretch of repeated chunks with at least ``min_bytes``.  Chunks
    that a passage shares with its surroundings don't count, so on each side it may
    miss up to about ``SPREAD + 2 * GEAR_BYTES`` bytes of what is really repeated; whole
    copies are found whole.  ``first_id`` names the document with the original of the
    passage's first chunk.  With ``copies_only`` originals are left out.

    A passage repeated only within one text doesn't count.  Null and empty
    texts have no passages.  Rows with the same id and text are one document.
    """
    keyed = docs.select(row_id(id_col, text_col).alias("id"), text_key(text_col).alias("text_key"), F.col(text_col).alias("text"))
    chunks = write_and_read(keyed.mapInArrow(_chunks, "id long, text_key long, chunks array<struct<digest:long,at:int,size:int>>"), "chunks")
    rows = chunks.select("id", "text_key", F.explode("chunks").alias("chunk")).select("id", "text_key", "chunk.*")
    owner = F.xxhash64("id", "text_key")
    shared = rows.groupBy("digest").agg(F.min(F.struct("id", "text_key", "at")).alias("first"), F.min(owner).alias("low"), F.max(owner).alias("high"))
    # Written first, so that Spark can split a chunk that very many documents have.
    shared = write_and_read(shared.where("low != high").select("digest", "first"), "repeated-chunks")
    found = rows.join(shared, "digest").select("id", "text_key", F.struct(
        "at", "size", F.col("first.id").alias("first_id"), (F.col("first") != F.struct("id", "text_key", "at")).alias("copy")).alias("mark"))
    marks = found.groupBy("id", "text_key").agg(F.sort_array(F.collect_set("mark")).alias("marks"))
    return marks.mapInArrow(_stretches(min_bytes, copies_only), "id long, text_key long, start long, end long, first_id long")


def _without_spans(text: str, spans: list[dict]) -> str:
    data, kept, at = text.encode(), [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        start, end = span["start"], span["end"]
        # Only whole characters are cut.
        while start < end and data[start] & 0xC0 == 0x80:
            start += 1
        while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]]).decode()


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 80) -> DataFrame:
    """``docs`` with all rows and columns, but without copies of at least ``min_bytes`` in their texts.

    Every repeated passage stays in the document where it occurs first.  A text that was only copies is left empty.
    """
    copies = repeated_passages(docs, id_col, text_col, min_bytes, copies_only=True)
    names = [free_name(docs, n) for n in ("cut_id", "cut_key", "cut_spans")]
    spans = copies.groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans")).toDF(*names)

    @F.arrow_udf("string")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array([t if not s else _without_spans(t, s) for t, s in zip(texts.to_pylist(), lists.to_pylist())], pa.string())

    keyed = docs.withColumns({names[0]: row_id(id_col, text_col), names[1]: text_key(text_col)}).join(spans, names[:2], "left")
    return keyed.withColumn(text_col, cut(text_col, names[2])).select(*docs.columns)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where ``documents`` hold passages that other documents have too."""
    found = repeated_passages(corpus_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("start").alias("start_byte"), F.col("end").alias("end_byte"),
                        F.col("first_id").alias("first_doc_id"))
