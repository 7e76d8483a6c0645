"""The default lexical text encoder, as Spark expressions.

A text's tokens are its maximal runs of Unicode letters and digits.  Each
token falls in a bucket: the first eight hex digits of the MD5 of its UTF-8
bytes, read as an unsigned number, modulo ``DIMENSIONS``.  The embedding is
the per-bucket token count divided by its Euclidean length (all zeros when
there is no token).  This encoder is lexical, not semantic: it measures word
overlap, so a different encoder can be swapped in where meaning matters.

Dot products against fixed category vectors never build the dense vector of
the text: for unit vector ``c`` and counts ``n``,
``dot(n / |n|, c) = sum(c[bucket(t)] for t in tokens) / |n|``, and
``|n|^2`` is the number of token pairs sharing a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.text import col_of

DIMENSIONS = 1024
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def tokens(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(col_of(text), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def token_buckets(text: Column | str, dims: int = DIMENSIONS) -> Column:
    """array<int> of the bucket of every token, in text order."""
    return F.transform(
        tokens(text),
        lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long"), F.lit(dims)).cast("int"),
    )


def squared_norm(buckets: Column) -> Column:
    """Sum over buckets of count^2, from the sorted bucket list in one pass."""
    init = F.struct(F.lit(-1).alias("prev"), F.lit(0).cast("long").alias("run"), F.lit(0).cast("long").alias("acc"))

    def step(s, b):
        same = s["prev"] == b
        run = F.when(same, s["run"] + 1).otherwise(F.lit(1).cast("long"))
        acc = s["acc"] + F.when(same, F.lit(2) * s["run"] + 1).otherwise(F.lit(1).cast("long"))
        return F.struct(b.alias("prev"), run.alias("run"), acc.alias("acc"))

    return F.aggregate(F.array_sort(buckets), init, step, lambda s: s["acc"])


def with_embedding(df: DataFrame, text: Column | str, out: str = "embedding", dims: int = DIMENSIONS) -> DataFrame:
    """Add a unit-length dense embedding column (zeros when there is no token).

    The sorted buckets are walked once: each run of equal buckets gives one
    entry, behind the zeros of the buckets that it skips.
    """
    n = F.size("_emb_buckets")
    staged = df.withColumn("_emb_buckets", F.array_sort(token_buckets(text, dims)))

    def bucket(i: Column) -> Column:
        return F.get("_emb_buckets", i)

    staged = staged.withColumns({
        "_emb_len": F.sqrt(squared_norm(F.col("_emb_buckets")).cast("double")),
        "_emb_runs": F.when(n > 0, F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (bucket(i) != bucket(i - 1)))),
    })

    def entry(start: Column, k: Column) -> Column:
        before = F.when(k > 0, bucket(start - 1)).otherwise(-1)
        count = F.coalesce(F.get("_emb_runs", k + 1), n) - start
        return F.concat(F.array_repeat(F.lit(0.0), bucket(start) - before - 1), F.array(count / F.col("_emb_len")))

    tail = F.array_repeat(F.lit(0.0), F.lit(dims - 1) - bucket(n - 1))
    vec = F.when(n > 0, F.concat(F.flatten(F.transform("_emb_runs", entry)), tail)).otherwise(F.array_repeat(F.lit(0.0), dims))
    return staged.withColumn(out, vec).drop("_emb_buckets", "_emb_len", "_emb_runs")


def sparse_entries(vector) -> list[tuple[int, float]]:
    """(bucket, weight) pairs of the non-zero entries of a dense vector."""
    return [(i, float(v)) for i, v in enumerate(vector) if v != 0.0]


def dot_with_vector(buckets: Column, vector, norm_sq: Column | None = None) -> Column:
    """Dot product of a text's unit embedding with a fixed unit vector; 0 for no token.

    The fixed vector is inlined as a map of its non-zero buckets only.
    """
    entries = sparse_entries(vector)
    sq = squared_norm(buckets) if norm_sq is None else norm_sq
    if not entries:
        return F.lit(0.0)
    weights = F.create_map(*[x for i, v in entries for x in (F.lit(i), F.lit(v))])
    total = F.aggregate(buckets, F.lit(0.0), lambda acc, b: acc + F.coalesce(F.element_at(weights, b), F.lit(0.0)))
    return F.when(sq > 0, total / F.sqrt(sq.cast("double"))).otherwise(F.lit(0.0))
