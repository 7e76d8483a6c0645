"""Mixing sources to target weights with proportionate-fair (Pfair) schedules.

Each source's documents are dealt into blocks.  A source with ``p`` of the
``P`` parts of all sources has its ``i``-th block released at slot
``floor(i * P / p)`` and due before slot ``ceil((i + 1) * P / p)``, counted
from zero.  Each slot takes the released block that is due first.  At every
slot each source has then had its target share of the blocks to within less
than one block.  After ``P`` slots all shares are met exactly and the same
order repeats, so one period of ``P`` slots is scheduled and every block's slot
follows from its number.

When a source runs out, the others share the slots by their own parts from the
next period on.  No document is dropped or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.tables import corpus_table, free_name

#: Documents of a source that are numbered in one task.
BUCKET_ROWS = 5_000

#: One period of earliest-deadline-first over ``shares`` (structs of source and parts) with ``period`` slots.
#: The state holds each source's number of blocks so far and the slots' sources by their index.
PERIOD_SQL = """
aggregate(
  sequence(0, period - 1),
  named_struct('taken', transform(shares, s -> 0), 'slots', cast(array() as array<int>)),
  (state, slot) -> transform(
    array(array_min(filter(
      transform(shares, (s, i) -> named_struct(
        'due', ceil((state.taken[i] + 1) * period / s.parts),
        'source', i,
        'released', floor(state.taken[i] * period / s.parts) <= slot)),
      block -> block.released)).source),
    next -> named_struct(
      'taken', transform(state.taken, (n, i) -> if(i = next, n + 1, n)),
      'slots', concat(state.slots, array(next))))[0]
).slots
"""


def tempered_parts(docs: DataFrame, source_col: str = "source", exponent: float = 0.5, least: int = 100) -> DataFrame:
    """``(source, parts)``: shares in proportion to document counts raised to ``exponent``.

    An exponent under 1 gives small sources more than their natural share.  There
    are ``least`` parts in all, or more, so that the smallest source's share is at
    least one; beyond 16 parts a source on average, very small sources get one part instead of less.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("size"))
    whole = sizes.agg(F.sum("size").alias("whole"), F.min("size").alias("smallest"), F.count("*").alias("sources"))
    total = F.greatest(F.lit(least), F.least(F.ceil(F.col("whole") / F.col("smallest")), 16 * F.col("sources")))
    return sizes.crossJoin(F.broadcast(whole)).select(
        "source", F.greatest(F.lit(1), F.round(total * F.col("size") / F.col("whole"))).cast("int").alias("parts"))


def mix_sources(docs: DataFrame, parts: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                block_rows: int = 100, seed: int = 0) -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_row``; sorted by both, the sources are mixed by their parts.

    ``parts`` has a row ``(source, parts)`` per source, with whole numbers.  A
    source without a row, or with less than one part, gets one part; of
    repeated rows the largest counts.  Rows without a source are a source of
    their own.  Within a source documents come in a random order that
    depends on their id and ``seed`` only.  Should ``docs`` have columns of
    these names, the new ones end in an underscore.
    """
    source, bucket, key, place = (free_name(docs, n) for n in ("mix_source", "mix_bucket", "mix_key", "mix_place"))
    slot_name, row_name = free_name(docs, "mix_slot"), free_name(docs, "mix_row")
    buckets = max(1, docs.count() // BUCKET_ROWS)
    columns = docs.columns
    random = F.xxhash64(F.lit(seed), F.col(id_col))
    # A source is named by a text that tells a missing source from an empty one.
    keyed = docs.withColumns({source: F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")), key: random,
                              bucket: F.pmod(random, F.lit(buckets))})

    sizes = keyed.groupBy(source, bucket).count().toDF("source", "bucket", "n")
    sizes = sizes.withColumn("before", F.expr("sum(n) over (partition by source order by bucket) - n"))
    parts = parts.groupBy(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source")).agg(
        F.max("parts").cast("int").alias("parts"))
    sources = sizes.groupBy("source").agg(F.sum("n").alias("n")).join(parts, "source", "left").select(
        "source", F.greatest(F.coalesce("parts", F.lit(1)), F.lit(1)).alias("parts"),
        F.ceil(F.col("n") / block_rows).alias("blocks"))
    sources = sources.withColumn("last_period", F.expr("(blocks - 1) div parts"))

    # A phase lasts while the same sources have blocks left; it is named by its last period.
    lasts = sources.select("last_period").distinct().withColumnRenamed("last_period", "phase")
    phases = lasts.join(sources, F.col("last_period") >= F.col("phase")).groupBy("phase").agg(
        F.sort_array(F.collect_list(F.struct("source", "parts"))).alias("shares"), F.sum("parts").cast("int").alias("period"))
    phases = phases.withColumn("first_period", F.expr("coalesce(lag(phase) over (order by phase) + 1, 0)"))
    phases = phases.withColumn("slots", (F.col("phase") - F.col("first_period") + 1) * F.col("period"))
    phases = phases.withColumn("first_slot", F.expr("sum(slots) over (order by phase) - slots"))
    order = phases.select("phase", "first_period", "first_slot", "period", "shares", F.posexplode(F.expr(PERIOD_SQL)).alias("slot", "index"))
    order = order.withColumn("source", F.expr("shares[index].source")).withColumn(
        "turn", F.expr("row_number() over (partition by phase, source order by slot) - 1"))
    order = order.select("phase", "first_period", "first_slot", "period", "slot", "source", "turn")

    blocks = sources.select("source", "parts", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last_period"))).alias("round"))
    blocks = blocks.join(order, "source").where("round between first_period and phase").select(
        "source", (F.col("round") * F.col("parts") + F.col("turn")).alias("block"),
        (F.col("first_slot") + (F.col("round") - F.col("first_period")) * F.col("period") + F.col("slot")).alias("slot"))

    placed = keyed.join(sizes.select(F.col("source").alias(source), F.col("bucket").alias(bucket), F.col("before").alias(place)), [source, bucket])
    placed = placed.withColumn(place, F.col(place) + F.expr(f"row_number() over (partition by `{source}`, `{bucket}` order by `{key}`)") - 1)
    placed = placed.withColumns({row_name: F.col(place) % block_rows, place: F.expr(f"`{place}` div {block_rows}")})
    return placed.join(blocks.toDF(source, place, slot_name), [source, place]).select(*columns, slot_name, row_name)


def in_mixed_order(docs: DataFrame, parts: DataFrame, **options) -> DataFrame:
    """The rows and columns of ``docs``, sorted so that files written from it hold the mix in order."""
    mixed = mix_sources(docs, parts, **options)
    return mixed.orderBy(*mixed.columns[-2:]).select(*docs.columns)


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` with their place in a mix that favours small sources over their natural share."""
    docs = corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, tempered_parts(docs))
