import os
import random
import re

import pandas as pd
import pyarrow.parquet as pq

from lurescope.llm.near_duplicates import band_shape, jaccard_classes, one_per_class
from lurescope.llm.tables import corpus_table
from lurescope.llm.words import grams, hashed_words


def shingles(text, size=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else {text or ""}


def brute_force(rows, threshold=0.8):
    """Class by smallest id and links, over all pairs."""
    sets, links, root = [shingles(t) for _, t in rows], [0] * len(rows), list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                root[max(top(i), top(j))] = min(top(i), top(j))
    return {(rows[i][0], rows[top(i)][0], links[i]) for i in range(len(rows))}


def made_rows():
    """Made-up texts: families of edited copies, exact copies, short, empty and very long texts."""
    random.seed(3)
    words = ["w%d" % i for i in range(400)]
    rows = []
    for _ in range(12):
        base = random.choices(words, k=random.choice([3, 12, 60, 300]))
        for _ in range(random.randint(1, 9)):
            copy = list(base)
            for _ in range(random.randint(0, 1 + len(base) // 60)):
                copy[random.randrange(len(copy))] = random.choice(words)
            rows.append(" ".join(copy))
    rows += ["", None, "!!!", "!!!", "One two", "one TWO.", " ".join(random.choices(words, k=40_000))]
    return list(enumerate(rows))


def test_equals_brute_force(documents):
    rows = made_rows()
    got = {(r.id, r.class_id, r.links) for r in jaccard_classes(documents(rows), recall=0.999999).collect()}
    assert got == brute_force(rows)


def test_blocks_give_the_same_links(documents, monkeypatch):
    rows = made_rows()
    monkeypatch.setattr("lurescope.llm.near_duplicates.BLOCK_GRAMS", 100)
    got = {(r.id, r.class_id, r.links) for r in jaccard_classes(documents(rows), recall=0.999999).collect()}
    assert got == brute_force(rows)


def test_one_row_of_each_class_stays_with_all_columns(documents):
    rows = [(5, "a b c d e f g"), (3, "A b c, d e f g"), (3, "A b c, d e f g"), (7, "something else altogether"), (None, None), (None, "")]
    kept = one_per_class(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted(kept.select("doc_id", "text").collect(), key=str) == sorted(
        [(3, "A b c, d e f g"), (7, "something else altogether"), *[r for r in kept.select("doc_id", "text").collect() if r[0] is None]], key=str)
    assert kept.count() == 3


def test_empty_table(documents):
    assert jaccard_classes(documents([])).count() == 0
    assert one_per_class(documents([])).count() == 0


def test_bands_reach_the_recall():
    bands, rows = band_shape(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_finds_the_links_of_every_hundredth_document(spark, data_root):
    """Their links with all documents, against all n-gram sets of the table."""
    folder = os.path.join(data_root, "sf0.1")
    table = pq.read_table(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text"])
    ids = table["doc_id"].to_numpy()
    parts = []
    for words in hashed_words(table["text"]):
        shingles = grams(words, 5)
        parts += [pd.DataFrame({"doc_id": ids[words.first_row + i], "gram": shingles.of(i)}) for i in range(len(words))]
    sets = pd.concat(parts).drop_duplicates()
    sizes = sets.groupby("doc_id").size()
    pairs = sets[sets["doc_id"] % 100 == 0].merge(sets, on="gram").groupby(["doc_id_x", "doc_id_y"]).size().reset_index(name="shared")
    total = sizes[pairs["doc_id_x"]].to_numpy() + sizes[pairs["doc_id_y"]].to_numpy() - pairs["shared"]
    near = pairs[(pairs["shared"] >= 0.8 * total) & (pairs["doc_id_x"] != pairs["doc_id_y"])]
    expected = near.groupby("doc_id_x").size()
    found = {r.id: r.links for r in jaccard_classes(corpus_table(spark, folder, "documents")).where("id % 100 = 0").collect()}
    assert len(expected) > 10
    assert all(links <= expected.get(i, 0) for i, links in found.items() if i in sizes)
    assert sum(found[i] for i in expected.index) >= 0.99 * expected.sum()
