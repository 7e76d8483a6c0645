from collections import Counter

from lurescope.llm.mixing import in_mixed_order, mix_sources, tempered_parts

PARTS = {"a": 5, "b": 3, "c": 1, None: 2}
SIZES = {"a": 2000, "b": 333, "c": 260, None: 41, "": 7}


def tables(spark):
    rows = [(n * 10_000 + k, s, "x", 1) for n, (s, size) in enumerate(SIZES.items()) for k in range(size)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "a", "x", 1)], "doc_id long, source string, mix_slot string, bucket int")
    return docs, spark.createDataFrame([*PARTS.items(), ("gone", 4), ("a", 2)], "source string, parts int")


def test_every_prefix_meets_the_shares_to_within_a_block(spark, monkeypatch):
    monkeypatch.setattr("lurescope.llm.mixing.BUCKET_ROWS", 100)
    docs, parts = tables(spark)
    mixed = mix_sources(docs, parts, block_rows=10)
    assert mixed.columns == [*docs.columns, "mix_slot_", "mix_row"]
    rows = sorted(mixed.collect(), key=lambda r: (r.mix_slot_, r.mix_row))
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    blocks = {}
    for r in rows:
        assert blocks.setdefault(r.mix_slot_, r.source) == r.source
    assert max(Counter(r.mix_slot_ for r in rows).values()) == 10
    shares = PARTS | {"": 1}
    whole, served = sum(shares.values()), Counter()
    # The smallest source has one block, so all sources share the first period.
    for slot in range(whole):
        served[blocks.get(slot)] += slot in blocks
        assert all(abs(served[s] - p * (slot + 1) / whole) < 1 for s, p in shares.items())
    # Once only a and c are left, they share five to one.
    last = [blocks[s] for s in sorted(blocks)][-60:]
    assert set(last) <= {"a", "c"}


def test_long_run_deviation(spark):
    docs = spark.range(30_000).selectExpr("id doc_id", "case when id % 3 = 0 then 'x' when id % 3 = 1 then 'y' else 'z' end source")
    parts = spark.createDataFrame([("x", 7), ("y", 2), ("z", 4)], "source string, parts int")
    slots = dict(mix_sources(docs, parts, block_rows=10).select("mix_slot", "source").distinct().collect())
    served = Counter()
    for slot in range(1000):
        served[slots[slot]] += 1
        assert all(abs(served[s] - p * (slot + 1) / 13) < 1 for s, p in (("x", 7), ("y", 2), ("z", 4)))


def test_written_order_and_empty_table(spark, tmp_path):
    docs, parts = tables(spark)
    assert in_mixed_order(docs, parts).columns == docs.columns
    assert in_mixed_order(docs, parts).count() == docs.count()
    assert mix_sources(docs.limit(0), parts).count() == 0
    # In proportion to the roots of 2002, 333, 260, 41 and 7 rows.
    assert dict(tempered_parts(docs, least=10).collect()) == {"a": 17, "b": 7, "c": 6, None: 2, "": 1}


def test_shares_of_thousands_of_sources(spark):
    """One source holds a third of the rows beside 2,000 small ones."""
    docs = spark.range(9_000).selectExpr("id doc_id", "if(id < 3000, 'large', concat('s', id % 2000)) source")
    parts = dict(tempered_parts(docs).collect())
    whole, sizes = sum(parts.values()), {s: (3000 if s == "large" else 3) ** 0.5 for s in parts}
    assert len(parts) == 2001
    assert all(abs(p / whole - sizes[s] / sum(sizes.values())) < 0.5 / whole + 1e-9 for s, p in parts.items())
