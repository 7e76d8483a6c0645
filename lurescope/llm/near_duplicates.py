"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding, checked on the full n-gram sets.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches the threshold.  The steps, and why they hold for any group size:

1. Each text gives a key of its n-gram set and its band hashes.  Texts with
   the same set are one node from here on, so exact copies cost one row each.
2. Nodes shuffle on their band hashes.  In a bucket every node is tied to the
   bucket's smallest one only, which is linear in the bucket's size, and the
   ties' connected components hold all pairs that share any band.
3. A component is dealt into blocks by its total number of n-grams, and each
   pair of blocks is checked on the full sets in a task of its own.  The task
   returns a row per node, not per pair.
4. Components of the verified links are the classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.components import connected_components
from lurescope.llm.tables import corpus_table, free_name
from lurescope.llm.words import grams, hashed_words, mix
from lurescope.session import write_and_read

#: N-grams of a block; a task holds the sets of two blocks.
BLOCK_GRAMS = 500_000


def band_shape(threshold: float, recall: float, rows: int = 6) -> tuple[int, int]:
    """Bands and rows per band, so that a pair at the threshold shares a band with probability ``recall``.

    More rows keep dissimilar pairs apart; the number of bands then follows from the recall.
    """
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)), rows


def _set_key(keys: np.ndarray) -> int:
    """One key for a set of n-grams, the same in any order."""
    total = np.array([len(keys)], np.uint64) + mix(keys ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)
    return int(mix(total).view(np.int64)[0])


def _signer(size: int, bands: int, rows: int):
    random = np.random.default_rng(7)
    factors = random.integers(1 << 31, size=(bands * rows, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(1 << 32, size=(bands * rows, 1), dtype=np.uint32)
    weights = mix(np.arange(1, rows + 1, dtype=np.uint64))
    seeds = mix(np.arange(bands, dtype=np.uint64) + np.uint64(99))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"]):
                shingles, sets, counts, signatures = grams(words, size), [], [], []
                for i in range(len(words)):
                    own = np.unique(shingles.of(i))
                    if not len(own):
                        own = mix(batch["text_key"].slice(words.first_row + i, 1).to_numpy().view(np.uint64))
                    low = np.full(bands * rows, np.iinfo(np.uint32).max, np.uint32)
                    short = (own >> np.uint64(32)).astype(np.uint32)
                    for at in range(0, len(short), 2048):
                        low = np.minimum(low, (short[at: at + 2048] * factors + shifts).min(axis=1))
                    sets.append(_set_key(own))
                    counts.append(len(own))
                    signatures.append(low)
                keys = (np.array(signatures, np.uint64).reshape(-1, bands, rows) * weights).sum(axis=2, dtype=np.uint64)
                keys = mix(keys ^ seeds).view(np.int64)
                here = batch.slice(words.first_row, len(words))
                starts = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * bands)
                yield pa.RecordBatch.from_pydict({
                    "id": here["id"], "text_key": here["text_key"], "node": pa.array(sets, pa.int64()),
                    "n_grams": pa.array(counts, pa.int64()), "bands": pa.ListArray.from_arrays(starts, pa.array(keys.ravel()))})

    return sign


def _checker(size: int, threshold: float):
    def check(key: tuple, table: pa.Table) -> pa.Table:
        across = key[1].as_py() != key[2].as_py()
        nodes, copies, blocks = (table[c].to_numpy() for c in ("node", "copies", "block"))
        sets: list[np.ndarray] = []
        for words in hashed_words(table["text"]):
            shingles = grams(words, size)
            sets += [np.unique(shingles.of(i)) for i in range(len(words))]
        sizes = np.array([len(x) for x in sets])
        # The text of a repeated document id may not be the one that the node stands for.
        ours = np.array([n > 0 and _set_key(x) == k for x, n, k in zip(sets, sizes, nodes)], bool)
        keep = np.flatnonzero(ours)
        keep = keep[np.unique(nodes[keep], return_index=True)[1]]
        nodes, copies, blocks, sizes, sets = nodes[keep], copies[keep], blocks[keep], sizes[keep], [sets[i] for i in keep]
        if len(nodes) < 2:
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.append(0, np.cumsum(sizes)[:-1])
        marked = np.zeros(codes.max() + 1, bool)
        links, root = np.zeros(len(nodes), np.int64), np.full(len(nodes), -1)
        for first in range(len(nodes)):
            if root[first] >= 0:
                continue
            root[first], waiting = first, [first]
            while waiting:
                i = waiting.pop()
                own = codes[starts[i]: starts[i] + sizes[i]]
                marked[own] = True
                shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)
                marked[own] = False
                near = shared >= threshold * (sizes + sizes[i] - shared)
                near[i] = False
                if across:
                    near &= blocks != blocks[i]
                links[i] = copies[near].sum()
                found = np.flatnonzero(near & (root < 0))
                root[found] = first
                waiting += found.tolist()
        return pa.table({"node": nodes, "links": links, "root": nodes[root]})

    return check


def text_key(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def row_id(id_col: str, text_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), text_key(text_col))


def jaccard_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """``(id, text_key, class_id, class_size, links)``: a row per input row.

    ``class_id`` is the smallest id of the documents joined by links, and
    ``links`` counts the other documents at or over the threshold, copies
    included.  ``text_key`` is ``xxhash64`` of the text and tells rows with a
    repeated id apart.

    Words are compared without case and punctuation.  A text of fewer than
    ``size`` words has one n-gram of all its words.  Texts without any word,
    null and empty ones among them (null counts as empty), are only linked to
    equal texts.  A row without an id goes by its text's key.
    """
    docs = docs.select(row_id(id_col, text_col).alias("id"), text_key(text_col).alias("text_key"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = write_and_read(docs.mapInArrow(
        _signer(size, *band_shape(threshold, recall)),
        "id long, text_key long, node long, n_grams long, bands array<long>"), "signatures")

    nodes = write_and_read(signed.groupBy("node").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"),
        F.first("bands").alias("bands")), "nodes")
    buckets = nodes.select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    ties = buckets.join(shared.select("band", "least"), "band").where("node != least").select("node", "least").distinct()
    families = connected_components(ties, "node", "least")

    members = families.join(nodes.drop("bands"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_grams") / BLOCK_GRAMS).cast("int").alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.hash("node"), "blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = docs.join(members, "id").withColumn("other", other).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "node", "copies", "block", "text")
    checked = write_and_read(pairs.groupBy("component", "low", "high").applyInArrow(
        _checker(size, threshold), "node long, links long, root long"), "checked")

    classes = connected_components(checked, "node", "root")
    found = nodes.select("node", "id", "copies").join(checked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left") \
        .join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    totals = found.groupBy("component").agg(F.min("id").alias("class_id"), F.sum("copies").alias("class_size"))
    found = found.join(totals, "component").select(
        "node", "class_id", "class_size", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return signed.select("id", "text_key", "node").join(found, "node").select("id", "text_key", "class_id", "class_size", "links")


def one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: each class keeps the row with its smallest id.

    All columns are returned as they came.  Of fully repeated rows one stays.
    """
    classes = jaccard_classes(docs, id_col, text_col, **options)
    kept = classes.groupBy("class_id").agg(F.min(F.struct("id", "text_key")).alias("kept")).select("kept.*")
    id_name, key_name = free_name(docs, "kept_id"), free_name(docs, "kept_key")
    keyed = docs.withColumns({id_name: row_id(id_col, text_col), key_name: text_key(text_col)})
    kept = kept.toDF(id_name, key_name)
    return keyed.join(kept, [id_name, key_name], "left_semi").dropDuplicates([id_name, key_name]).drop(id_name, key_name)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate class and its number of links."""
    return jaccard_classes(corpus_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "class_id", "class_size", "links")
