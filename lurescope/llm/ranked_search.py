"""Ranked lexical search: the highest-scoring documents for every search item, exactly.

A term's weight falls with the number of documents that hold it, and its
occurrences count less in longer documents (BM25 in whole numbers, so that every
engine gets the same scores).  Documents are cut to the items' terms once.  Then
each block of documents is searched for all items: bitmap operations give every
document the mask of the item's terms that it holds, and documents with equal
masks form a group.  No document scores above its group's best case, so groups
are read by falling best case until no later one can reach the result.  Only each
block's best documents leave their task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.tables import corpus_table
from lurescope.session import write_and_read

#: Items are searched together up to so many bytes of text; more take further passes over the documents.
ITEM_BYTES = 8 << 20
#: Bytes of text that are cut into terms at a time, or one document where that is longer.
SLICE = 4 << 20
#: Documents whose masks are compared at a time.
BLOCK_DOCS = 16_384

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {b: b + 32 for b in range(65, 91)}
_TERM_BYTES = bytes(_LOWER.get(b, b) if b >= 128 or chr(b).isalnum() else 0x20 for b in range(256))


def term_counts(texts: pa.Array, terms: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By slices of documents: their numbers of terms, and ``(document, term, occurrences)`` of the given terms."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")
    row = 0
    while row < len(texts):
        stop = min(max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE, "right")) - 1), len(texts))
        blanked = bytes(data[ends[row]: ends[stop]]).translate(_TERM_BYTES)
        offsets = pa.py_buffer(ends[row: stop + 1] - ends[row])
        found = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(stop - row, offsets, pa.py_buffer(blanked)))
        bounds = found.offsets.to_numpy() - found.offsets[0].as_py()
        words = found.flatten()
        before = np.append(0, np.cumsum(pc.binary_length(words).to_numpy() > 0))
        known = pc.fill_null(pc.index_in(words, terms), -1).to_numpy()
        at = np.flatnonzero(known >= 0)
        doc = np.searchsorted(bounds, at, "right") - 1
        pairs, times = np.unique(doc * max(len(terms), 1) + known[at], return_counts=True)
        yield before[bounds[1:]] - before[bounds[:-1]], pairs // max(len(terms), 1), pairs % max(len(terms), 1), times
        row = stop


def postings(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``(doc_id, n_terms, terms, times)`` for every document with a term; ``terms`` are places in the given list."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(terms, pa.large_string())
        for batch in batches:
            row = 0
            for sizes, doc, term, times in term_counts(batch["text"], names):
                bounds = pa.array(np.searchsorted(doc, np.arange(len(sizes) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(sizes)), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(bounds, pa.array(term, pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32()))],
                    ["doc_id", "n_terms", "terms", "times"]).filter(pa.array(sizes > 0))
                row += len(sizes)

    return docs.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<int>")


@dataclass
class Item:
    """A search item: the places of its different terms, and their weights times their number in the item."""

    item_id: int
    terms: np.ndarray
    weights: np.ndarray


class Block:
    """The terms of some documents, by document and by term, with each occurrence count's worth."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, bounds: np.ndarray, terms: np.ndarray, times: np.ndarray,
                 n_terms: int, n_docs: int, all_terms: int):
        long_docs = 25 + 75 * sizes * n_docs // all_terms
        self.ids, self.bounds, self.terms = ids, bounds, terms
        doc = np.repeat(np.arange(len(ids)), np.diff(bounds))
        self.worth = 1_000_000_000 * times // (1000 * times + 8 * long_docs[doc])
        order = np.argsort(terms, kind="stable")
        self.docs_by_term = doc[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.best_worth = np.zeros(n_terms, np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        if len(held):
            self.best_worth[held] = np.maximum.reduceat(self.worth[order], self.starts[held])

    def groups(self, item: Item) -> tuple[np.ndarray, np.ndarray]:
        """The group of each document by the mask of the item's terms that it holds, and each group's best case."""
        group, best = np.zeros(len(self.ids), np.int64), np.zeros(1, np.int64)
        gains = item.weights * self.best_worth[item.terms]
        held = np.flatnonzero(gains)
        for first in range(0, len(held), 63):
            mask = np.zeros(len(self.ids), np.int64)
            some = held[first: first + 63]
            for bit, j in enumerate(some):
                term = item.terms[j]
                mask[self.docs_by_term[self.starts[term]: self.starts[term + 1]]] |= 1 << bit
            masks, code = np.unique(mask, return_inverse=True)
            gain = sum((masks >> bit & 1) * gains[j] for bit, j in enumerate(some))
            both, group = np.unique(group * len(masks) + code, return_inverse=True)
            best = best[both // len(masks)] + gain[both % len(masks)]
        return group, best

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The scores of some documents under ``weights`` by term."""
        sizes = self.bounds[docs + 1] - self.bounds[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.bounds[docs] - ends + sizes, sizes)
        sums = np.append(0, np.cumsum(weights[self.terms[at]] * self.worth[at]))
        return sums[ends] - sums[ends - sizes]

    def search(self, item: Item, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents of the block with a score of ``least`` or more, equal ones by id, and their scores."""
        group, best = self.groups(item)
        by_best = np.argsort(-best[group], kind="stable")
        limits = best[group][by_best]
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        done, step = 0, 4 * k
        while done < len(by_best) and limits[done] >= least:
            # Whole groups only: a group ends where the best case changes.
            end = int(np.searchsorted(-limits, -limits[min(done + step, len(limits)) - 1], "right"))
            more = by_best[done: end]
            docs, scores = np.append(docs, more), np.append(scores, self.scores(more, weights))
            kept = np.lexsort((self.ids[docs], -scores))[:k]
            docs, scores = docs[kept], scores[kept]
            if len(docs) == k:
                least = max(least, int(scores[-1]))
            done, step = end, 2 * step
        kept = scores >= least
        return docs[kept], scores[kept]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_DOCS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _best_documents(found: DataFrame, items: list[Item], n_terms: int, n_docs: int, all_terms: int, k: int) -> DataFrame:
    """Candidates for every item's ``k`` best documents: the best ones of each block."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [np.zeros(0, np.int64)] * len(items)
        weights = np.zeros(n_terms, np.int64)
        for rows in _blocks(batches) if items else ():
            terms, times = (rows[c].combine_chunks() for c in ("terms", "times"))
            block = Block(rows["doc_id"].to_numpy(), rows["n_terms"].to_numpy(), terms.offsets.to_numpy().astype(np.int64),
                          terms.values.to_numpy(), times.values.to_numpy().astype(np.int64), n_terms, n_docs, all_terms)
            which, ids, scores = [], [], []
            for i, item in enumerate(items):
                weights[item.terms] = item.weights
                docs, score = block.search(item, weights, k, int(tops[i][-1]) if len(tops[i]) == k else 1)
                weights[item.terms] = 0
                tops[i] = -np.sort(-np.append(tops[i], score))[:k]
                which.append(np.full(len(docs), i))
                ids.append(block.ids[docs])
                scores.append(score)
            which = np.concatenate(which)
            yield pa.RecordBatch.from_arrays(
                [pa.array(which, pa.int32()), pa.array(np.array([x.item_id for x in items], np.int64)[which]),
                 pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))], ["item", "item_id", "doc_id", "score"])

    return found.mapInArrow(search, "item int, item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` highest-scoring documents of each item, equal scores by id.

    Only documents with a score above 0 are returned.  Ids are whole numbers;
    documents and items without an id take no part, and missing texts have no
    terms.  Repeated documents each count.  Repeated items count once; items
    that share an id but not the text are ranked each on its own.  Without documents or items the result is empty.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    items = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).dropna().distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // ITEM_BYTES
    results = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        counts = [Counter(TERM.findall(r["text"].translate(_LOWER))) for r in rows]
        terms = sorted(set().union(*counts))
        found = write_and_read(postings(docs, terms), "postings")
        n_docs, all_terms = found.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holding = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        place = {t: i for i, t in enumerate(terms)}
        weight = {t: int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1)))) for t, i in place.items()}
        searched = [Item(r["item_id"], np.array([place[t] for t in c], np.int64), np.array([n * weight[t] for t, n in c.items()], np.int64))
                    for r, c in zip(rows, counts) if c]
        best = _best_documents(found, searched, len(terms), n_docs, all_terms, k)
        results.append(best.withColumn("part", F.lit(part)))
    ranked = reduce(DataFrame.unionAll, results).withColumn(
        "rank", F.expr("row_number() over (partition by part, item order by score desc, doc_id)"))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each ``benchmark`` item best."""
    return ranked_search(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
