import random

import numpy as np

from lurescope.llm.repeats import chunk_starts, repeated_passages, without_repeats

random.seed(6)


def text(n):
    """Made-up words, so that nothing repeats by chance."""
    return " ".join("".join(random.choices("abcdefghijklmnopqrstuvwxyzé", k=random.randint(2, 9))) for _ in range(n))


def test_finds_passages_wherever_they_stand(documents):
    passages = [text(55) for _ in range(60)]
    rows = [(k, text(random.randint(0, 90)) + " " + p + " " + text(random.randint(0, 90))) for k, p in enumerate(passages * 2)]
    clean = [(1000 + k, text(200) + "\nAll rights reserved by us.") for k in range(50)]
    within = text(60)
    odd = [(2000, None), (2001, ""), (2002, "a" * 5000), (2003, within + " " + within), (2004, text(30_000) + passages[0]), (2005, clean[0][1]), clean[1]]
    found = repeated_passages(documents(rows + clean + odd)).collect()
    assert {r.id for r in found} == {*range(120), 1000, 2004, 2005}
    texts = {i: (t or "").encode() for i, t in rows + clean + odd}
    for r in found:
        assert texts[r.id][r.start: r.end] in texts[r.first_id]
    assert {(r.start, r.end) for r in found if r.id in (1000, 2005)} == {(0, len(texts[1000]))}
    assert repeated_passages(documents([])).count() == 0


def test_finds_every_passage_of_fifty_words_and_repetitive_ones(documents):
    passages = [text(51) for _ in range(1500)] + [" ".join([text(1)] * 150) for _ in range(100)] + ["\n".join([text(4)] * 30) for _ in range(100)]
    rows = [(k, text(40) + " " + p + " " + text(40)) for k, p in enumerate(passages * 2)]
    found = {}
    for r in repeated_passages(documents(rows)).collect():
        found.setdefault(r.id, []).append(r)
    assert set(found) == {k for k, _ in rows}
    for k, whole in rows:
        passage = passages[k % len(passages)].encode()
        start = whole.encode().index(passage)
        twin = rows[(k + len(passages)) % len(rows)][1].encode()
        assert all(abs(r.start - start) < len(passage) and whole.encode()[r.start: r.end] in twin for r in found[k])
        assert sum(r.end - r.start for r in found[k]) >= len(passage) - 180


def test_no_text_is_lost(documents):
    a, b, c, d = (text(90) for _ in range(4))
    rows = [(1, a + b), (2, a + b + c), (3, b + c), (4, d), (5, d), (6, None), (7, ""), (8, c + d + text(20))]
    docs = documents(rows)
    left = without_repeats(docs)
    assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert set(texts) == {i for i, _ in rows} and texts[1] == a + b and texts[4] == d and texts[5] == "" and texts[6] is None
    assert len(texts[2]) < len(c) + 160 and len(texts[3]) < 320 and len(texts[8]) < 20 * 10 + 320
    # Every run of eight bytes that ever occurred inside a passage is still somewhere.
    kept = "\0".join(t or "" for t in texts.values()).encode()
    for passage in (a, b, c, d):
        data = passage.encode()
        pieces = {data[i: i + 8] for i in range(len(data) - 7)}
        assert sum(p not in kept for p in pieces) <= 16


def test_chunks_follow_the_text():
    shared = text(400).encode()
    cuts = []
    for before in (b"", text(3).encode(), text(70).encode()):
        data = np.frombuffer(before + shared, np.uint8)
        starts = chunk_starts(data, np.array([0, len(data)])) - len(before)
        cuts.append(set(starts[starts > 80].tolist()))
        assert np.diff(starts).max() <= 80
    assert cuts[0] == cuts[1] == cuts[2]
