import random
from itertools import combinations

import pytest

from lurescope.llm.decontamination import benchmark_overlaps, without_benchmark

random.seed(5)
WORDS = ["w%d" % i for i in range(500)]


def text(n):
    return random.choices(WORDS, k=n)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [text(40), text(15), text(9), text(200), text(5)]
    rows = [(i, " ".join(t), 0) for i, t in enumerate(items)] + [(0, " ".join(items[0]), 0), (7, None, 0), (8, "", 0)]
    return items, spark.createDataFrame(rows, "item_id long, text string, seed int")


def test_finds_whole_cut_and_edited_passages(documents, benchmark):
    items, table = benchmark
    edited = [w if k % 7 != 3 else "other" for k, w in enumerate(items[0])]
    rows = {
        1: text(300) + items[0] + text(20), 2: text(50) + edited, 3: items[3][60:90] + text(90), 4: items[1], 5: text(9) + items[2],
        6: text(400), 7: items[0][:8] + text(100), 8: items[4], 9: text(30_000) + items[0],
    }
    docs = documents([*((k, " ".join(v).upper() + "!") for k, v in rows.items()), (4, " ".join(items[1])), (10, None), (11, ""), (None, " ".join(items[0]))])
    found = benchmark_overlaps(docs, table).where("id between 0 and 100")
    got = {(r.id, r.item_id): (r.first_word, r.last_word, r.equal_words) for r in found.collect()}
    assert set(got) == {(1, 0), (2, 0), (3, 3), (4, 1), (5, 2), (8, 4), (9, 0)}
    assert {(r.id, r.item_id) for r in found.collect() if r.short_item} == {(8, 4)}
    assert got[1, 0] == (300, 339, 40)
    assert got[2, 0] == (50, 89, 34)
    kept = without_benchmark(docs, table)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [6, 7, 8, 10, 11]
    assert sorted(r.doc_id for r in without_benchmark(docs, table, short_items=True).collect()) == [6, 7, 10, 11]


def test_finds_short_items_wherever_words_are_replaced(spark, documents):
    allowed = {8: 1, 10: 2, 15: 3, 20: 2}
    items = {size: ["item%dx%d" % (size, k) for k in range(size)] for size in allowed}
    copies = [(size, places) for size, most in allowed.items() for n in range(most + 1) for places in combinations(range(size), n)]
    docs = documents([(i, " ".join(text(3) + ["other" if k in places else w for k, w in enumerate(items[size])] + text(3)))
                      for i, (size, places) in enumerate(copies)])
    table = spark.createDataFrame([(size, " ".join(words)) for size, words in items.items()], "item_id long, text string")
    found = {(r.id, r.item_id): r.equal_words for r in benchmark_overlaps(docs, table).collect()}
    assert found == {(i, size): size - len(places) for i, (size, places) in enumerate(copies)}


def test_items_of_one_to_seven_words_are_found_as_exact_copies(spark, documents):
    items = {n: ["short%dx%d" % (n, k) for k in range(n)] for n in range(1, 8)}
    docs = [(n, text(4) + words + text(4)) for n, words in items.items()] + [(10 + n, text(4) + words[:-1] + ["other"]) for n, words in items.items()]
    table = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = benchmark_overlaps(documents([(i, " ".join(words)) for i, words in docs]), table).collect()
    assert {(r.id, r.item_id, r.first_word, r.equal_words, r.short_item) for r in found} == {(n, n, 4, n, True) for n in items}


def test_empty_tables(documents, benchmark):
    _, table = benchmark
    assert benchmark_overlaps(documents([]), table).count() == 0
    assert without_benchmark(documents([(1, "a b c")]), table.limit(0)).count() == 1
