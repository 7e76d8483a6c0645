"""Benchmark decontamination: training documents that hold passages of test items, found by spaced seeds.

A spaced seed is a fixed mask over consecutive words: the words under a 1 are
hashed, those under a 0 are ignored, so a seed still matches when an ignored
word was replaced.  Documents and test items are joined on their seeds'
hashes, and around each hit the aligned words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.near_duplicates import row_id, text_key
from lurescope.llm.tables import corpus_table, free_name
from lurescope.llm.words import Words, hashed_words, mix
from lurescope.session import write_and_read

#: Each compares six words over a span of seven to ten.  Wherever one word of eight, two of ten or three of fifteen are
#: replaced, one of them still matches, and any longer text with at most one replaced word in five holds such a part.
MASKS = ("1101111", "111010011", "10111011", "1100001111", "11110101")
#: Items with fewer words are found as exact copies only.  Such a copy is one seed of all its words.
SHORT = 8
#: Words kept on either side of a hit for the comparison.
REACH = 32
#: Bits of the filter that drops document seeds which no test item has; two megabytes at any number of items.
FILTER_BITS = 1 << 24
#: A mismatch costs as much as four matches gain, so where the sum isn't negative at most one word in five is replaced.
MISMATCH = -4


def _seeds(words: Words, short_sizes: list[int], whole: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask the positions where it fits into a text, and its hashes there.

    There is a mask for each of ``short_sizes`` too; with ``whole`` it only fits a text of that size, which no other mask does.
    """
    sizes = np.repeat(np.diff(words.bounds), np.diff(words.bounds))
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    for number, mask in [*enumerate(MASKS, 1), *((100 + n, "1" * n) for n in short_sizes)]:
        fits = np.arange(len(ends)) + len(mask) <= ends
        if whole:
            fits &= (sizes == len(mask)) if number > 100 else (sizes >= SHORT)
        at = np.flatnonzero(fits)
        keys = np.full(len(at), number, np.uint64)
        for k, used in enumerate(mask):
            if used == "1":
                keys = keys * np.uint64(0x9E3779B97F4A7C15) + words.keys[at + k]
        yield at, mix(keys)


def _index_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch["text"]):
            owner = np.repeat(np.arange(len(words)), np.diff(words.bounds))
            found = list(_seeds(words, list(range(1, SHORT)), whole=True))
            at = np.concatenate([x for x, _ in found])
            seeds = np.concatenate([x for _, x in found]).view(np.int64)
            order = np.argsort(at, kind="stable")
            at, seeds = at[order], seeds[order]
            counts = np.bincount(owner[at], minlength=len(words))
            starts = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
            pairs = pa.StructArray.from_arrays([pa.array(seeds), pa.array(at - words.bounds[owner[at]])], ["seed", "item_at"])
            yield pa.RecordBatch.from_pydict({
                "item": batch["id"].slice(words.first_row, len(words)),
                "item_words": pa.ListArray.from_arrays(pa.array(words.bounds.astype(np.int32)), pa.array(words.keys.view(np.int64))),
                "seeds": pa.ListArray.from_arrays(starts, pairs)})


def _region_finder(bits: np.ndarray, short_sizes: list[int]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {"id": [], "text_key": [], "first_word": [], "doc_words": [], "seeds": []}
            for words in hashed_words(batch["text"]):
                found = []
                for at, seeds in _seeds(words, short_sizes):
                    slot = seeds >> np.uint64(40)
                    hit = (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                    found.append((at[hit], seeds[hit].view(np.int64)))
                at, seeds = (np.concatenate([x[k] for x in found]) for k in (0, 1))
                order = np.argsort(at, kind="stable")
                at, seeds = at[order], seeds[order]
                doc = np.searchsorted(words.bounds, at, "right") - 1
                cuts = np.flatnonzero((np.diff(at) > REACH) | (np.diff(doc) > 0)) + 1
                for part in np.split(np.arange(len(at)), cuts) if len(at) else ():
                    i, low = doc[part[0]], at[part[0]] - REACH
                    low = max(low, words.bounds[i])
                    high = min(at[part[-1]] + REACH, words.bounds[i + 1])
                    row = words.first_row + int(i)
                    rows["id"].append(batch["id"][row].as_py())
                    rows["text_key"].append(batch["text_key"][row].as_py())
                    rows["first_word"].append(int(low - words.bounds[i]))
                    rows["doc_words"].append(words.keys[low:high].view(np.int64))
                    rows["seeds"].append([{"seed": s, "doc_at": a} for s, a in zip(seeds[part].tolist(), (at[part] - low).tolist())])
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("id", pa.int64()), ("text_key", pa.int64()), ("first_word", pa.int64()), ("doc_words", pa.list_(pa.int64())),
                ("seeds", pa.list_(pa.struct([("seed", pa.int64()), ("doc_at", pa.int64())])))]))

    return find


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Start and end in ``doc`` and the number of equal words of the best overlap when ``item`` begins at ``shift``.

    It is the longest with at most one replaced word in five, from its first equal word to its last.
    """
    low, high = max(0, shift), min(len(doc), shift + len(item))
    same = doc[low:high] == item[low - shift: high - shift]
    total = np.append(0, np.cumsum(np.where(same, 1, MISMATCH)))
    # For every end the first start from which the sum isn't negative.
    starts = np.searchsorted(-np.minimum.accumulate(total), -total)
    sizes = np.arange(len(total)) - starts
    end = int(np.lexsort((total - total[starts], sizes))[-1])
    equal = starts[end] + np.flatnonzero(same[starts[end]: end])
    if not len(equal):
        return low, low, 0
    return low + int(equal[0]), low + int(equal[-1]) + 1, len(equal)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, items = batch["doc_words"], batch["item_words"]
        found = [best_overlap(docs[i].values.to_numpy(), items[i].values.to_numpy(), batch["shift"][i].as_py())
                 for i in range(batch.num_rows)]
        start, end, equal = (pa.array([x[k] for x in found], pa.int64()) for k in range(3))
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("id", "text_key", "first_word", "item")), start, end, equal,
             pa.array([len(items[i].values) for i in range(batch.num_rows)], pa.int64())],
            ["id", "text_key", "first_word", "item", "start", "end", "equal", "item_size"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", min_words: int = 13) -> DataFrame:
    """``(id, text_key, item_id, first_word, last_word, equal_words, item_share, short_item)``, a row per leaked item and document.

    An overlap counts when at least ``min_words`` of its words are equal, or
    four fifths of a shorter item's words, with at most one replaced word in
    five.  Case and punctuation are ignored.  Of several overlaps of a
    document with an item the longest is returned.

    Items of fewer than eight words count only where all their words are equal.
    They are marked as short, as any text may hold them by chance.  Null and
    empty texts overlap with nothing.  Rows without an id are named by their
    text's hash.  Repeated rows give one row.
    """
    items = benchmark.select(row_id(item_id_col, item_text_col).alias("id"), F.col(item_text_col).alias("text"))
    items = write_and_read(items.distinct().mapInArrow(
        _index_items, "item long, item_words array<long>, seeds array<struct<seed:long,item_at:long>>"), "benchmark")
    items = items.withColumn("item_key", F.xxhash64("item", "item_words"))
    seeds = items.select("item_key", F.explode("seeds").alias("s")).select("item_key", "s.seed", "s.item_at")
    slot = F.shiftrightunsigned("seed", 40)
    filled = seeds.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(seed, 40) & 63 as int))")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    known = filled.toPandas()
    bits[known["word"].to_numpy(np.int64)] = known["bits"].to_numpy(np.int64)

    short_sizes = sorted(r[0] for r in items.select(F.size("item_words")).where(F.size("item_words").between(1, SHORT - 1)).distinct().collect())
    regions = write_and_read(docs.select(
        row_id(id_col, text_col).alias("id"), text_key(text_col).alias("text_key"), F.col(text_col).alias("text")).mapInArrow(
            _region_finder(bits.view(np.uint64), short_sizes),
            "id long, text_key long, first_word long, doc_words array<long>, seeds array<struct<seed:long,doc_at:long>>"), "regions")
    region = ["id", "text_key", "first_word"]
    hits = regions.select(*region, F.explode("seeds").alias("s")).select(*region, "s.seed", "s.doc_at").join(seeds, "seed")
    hits = hits.select(*region, "item_key", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct()
    aligned = hits.join(regions.drop("seeds").dropDuplicates(region), region).join(items.drop("seeds"), "item_key")
    found = aligned.select(*region, "item", "shift", "doc_words", "item_words").mapInArrow(
        _compare, "id long, text_key long, first_word long, item long, start long, end long, equal long, item_size long")
    short = F.col("item_size") < SHORT
    enough = F.when(short, F.col("item_size")).otherwise(F.least(F.lit(min_words), F.ceil(F.col("item_size") * 0.8)))
    best = found.where(F.col("equal") >= enough).groupBy("id", "text_key", "item").agg(F.max(F.struct(
        "equal", (F.col("first_word") + F.col("start")).alias("first"), (F.col("first_word") + F.col("end") - 1).alias("last"),
        "item_size")).alias("best"))
    return best.select("id", "text_key", F.col("item").alias("item_id"), F.col("best.first").alias("first_word"),
                       F.col("best.last").alias("last_word"), F.col("best.equal").alias("equal_words"),
                       F.round(F.col("best.equal") / F.col("best.item_size"), 4).alias("item_share"), (F.col("best.item_size") < SHORT).alias("short_item"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", short_items: bool = False,
                      **options) -> DataFrame:
    """The rows of ``docs`` that hold no passage of a test item, with all their columns.

    Copies of short items count only with ``short_items``.
    """
    found = benchmark_overlaps(docs, benchmark, id_col, text_col, **options)
    leaked = found.where(~F.col("short_item") | F.lit(short_items)).select("id", "text_key").distinct()
    names = [free_name(docs, "leaked_id"), free_name(docs, "leaked_key")]
    keyed = docs.withColumns({names[0]: row_id(id_col, text_col), names[1]: text_key(text_col)})
    return keyed.join(leaked.toDF(*names), names, "left_anti").drop(*names)


def benchmark_overlaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of ``benchmark`` items, with the place and size of each overlap."""
    found = benchmark_overlaps(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
    return found.drop("text_key").withColumnRenamed("id", "doc_id")
