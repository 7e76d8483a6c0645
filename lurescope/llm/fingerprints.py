"""Document fingerprints that follow edit distance: Order MinHash on words.

For each of ``HASHES`` hash functions the ``TUPLE`` k-mers with the smallest
hashes are selected, put back into text order and hashed together.  K-mers are
numbered by occurrence, so repeats count, and two texts share an entry only
if they have the same k-mers in the same order there.  The share of equal
entries is the fingerprints' likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.tables import corpus_table
from lurescope.llm.words import grams, hashed_words, mix

HASHES, TUPLE, KMER = 64, 2, 3
#: Ranges of ids per shuffle partition; several even out their sizes.
RANGES_PER_PARTITION = 4

_random = np.random.default_rng(11)
_FACTORS = _random.integers(1 << 31, size=(HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(1 << 32, size=(HASHES, 1), dtype=np.uint32)


def order_minhash(kmers: np.ndarray) -> np.ndarray:
    """The fingerprint of a text's k-mer hashes, ``HASHES`` numbers of 16 bits."""
    if not len(kmers):
        return np.zeros(HASHES, np.uint16)
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    fresh = np.append(True, ranked[1:] != ranked[:-1])
    number = np.empty(len(kmers), np.uint64)
    place = np.arange(len(kmers))
    number[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    short = (mix(kmers + number * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)
    chosen = np.empty((TUPLE, HASHES), np.int64)
    rows = np.arange(HASHES)
    low = np.full((TUPLE, HASHES), np.iinfo(np.uint32).max, np.uint32)
    chosen[:] = -1
    for start in range(0, len(short), 4096):
        keys = short[start: start + 4096] * _FACTORS + _SHIFTS
        for _ in range(min(TUPLE, keys.shape[1])):
            at = keys.argmin(axis=1)
            least = keys[rows, at]
            keys[rows, at] = np.iinfo(np.uint32).max
            at = at + start
            for k in range(TUPLE):
                better = (least < low[k]) | (chosen[k] < 0)
                low[k], least = np.where(better, least, low[k]), np.where(better, low[k], least)
                chosen[k], at = np.where(better, at, chosen[k]), np.where(better, chosen[k], at)
                if (at < 0).all():
                    break
    chosen.sort(axis=0)
    entry = np.zeros(HASHES, np.uint64)
    for k in range(TUPLE):
        entry = mix(entry + np.where(chosen[k] >= 0, kmers[chosen[k]], np.uint64(1)))
    return (entry >> np.uint64(48)).astype(np.uint16)


def fingerprint_rows(texts: pa.Array) -> np.ndarray:
    """A row of ``HASHES`` numbers per text.  Texts without any word share one fingerprint."""
    rows = [order_minhash(kmers.of(i)) for words in hashed_words(texts) for kmers in (grams(words, KMER),) for i in range(len(words))]
    return np.array(rows, np.uint16).reshape(-1, HASHES)


def to_hex(rows: np.ndarray) -> list[str]:
    return [r.tobytes().hex() for r in rows.astype(">u2")]


def fingerprint(text: Column) -> Column:
    """A text's fingerprint in hexadecimal, four digits per entry; null counts as empty."""

    @F.arrow_udf("string")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(to_hex(fingerprint_rows(texts)), pa.string())

    return compute(text)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal entries of two fingerprints, 0 to 1."""
    same = [F.when(F.substring(a, 4 * k + 1, 4) == F.substring(b, 4 * k + 1, 4), 1).otherwise(0) for k in range(HASHES)]
    return sum(same[1:], same[0]) / F.lit(float(HASHES))


def with_next_row(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(range, extra, id, text)``, each range's rows in descending id and followed by the next range's first.

    Partitions hold whole ranges in order, so a task that reads on sees every
    document's successor without a sort in a single task.  The last range is
    followed by the very first row.  ``extra`` marks these repeated rows.
    """
    spark = docs.sparkSession
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("key"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    cuts = docs.agg(F.percentile_approx("key", [k / ranges for k in range(1, ranges)], 10_000)).first()[0] or []
    cuts = sorted(set(cuts), reverse=True)
    # Cuts are literals: their number follows the partitions, not the data.
    ranged = docs.withColumn("range", F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<long>"), lambda c: c > F.col("key"))))
    firsts = [r.key for r in ranged.groupBy("range").agg(F.max("key").alias("key")).orderBy("range").collect()]
    if not firsts:
        return ranged.select("range", F.lit(False).alias("extra"), "id", "text")
    heads = ranged.where(F.col("key").isin(firsts)).select("key", "range").distinct().orderBy("range").collect()
    before = {r.key: heads[k - 1].range for k, r in enumerate(heads)}
    earlier = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("key"))
    places = F.array_compact(F.array(F.struct(F.col("range"), F.lit(False).alias("extra")),
                                     F.when(F.col("key").isin(firsts), F.struct(earlier.alias("range"), F.lit(True).alias("extra")))))
    placed = ranged.select(F.explode(places).alias("place"), "key", "id", "text").select("place.*", "key", "id", "text")
    return placed.repartition("range").sortWithinPartitions("range", "extra", F.desc("key"), "text").select("range", "extra", "id", "text")


def _compare_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept, kept_prints = None, np.zeros((0, HASHES), np.uint16)
    for batch in batches:
        prints = np.concatenate([kept_prints, fingerprint_rows(batch["text"])])
        rows = pa.concat_batches([kept, batch]) if kept is not None else batch
        texts, ranges, extra = rows["text"].to_pylist(), rows["range"].to_numpy(), np.array(rows["extra"].to_pylist())
        mine = np.flatnonzero((ranges[1:] == ranges[:-1]) & ~extra[:-1])
        edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in mine]
        edited_prints = fingerprint_rows(pa.array(edited, pa.large_string()))
        yield pa.RecordBatch.from_pydict({
            "doc_id": rows["id"].take(pa.array(mine)), "n_chars": pa.array([len(texts[i]) for i in mine], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array(to_hex(prints[mine]), pa.string()), "edited_fingerprint": pa.array(to_hex(edited_prints), pa.string()),
            "near_edited": pa.array((prints[mine] == edited_prints).mean(axis=1), pa.float64()),
            "near_next": pa.array((prints[mine] == prints[mine + 1]).mean(axis=1), pa.float64())})
        kept, kept_prints = rows.slice(rows.num_rows - 1), prints[-1:]


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of ``documents`` and how they follow a large edit.

    Each text is compared with its edited form, whose second half is replaced
    by the beginning of the document with the next smaller id, and with that document.
    """
    return with_next_row(corpus_table(spark, data_dir, "documents")).mapInArrow(
        _compare_edits, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                        "near_edited double, near_next double")
