import glob
import random
import zlib

import numpy as np
import pyarrow.orc as orc
import pytest
from tokenizers import Tokenizer

from lurescope.llm.token_files import default_tokenizer, read_token_ids, token_summary, write_token_ids

#: Made-up texts with signs, marks and white space that are easily split in the wrong place.
ODD = ["it's the dog's. WE'LL", "a—b —, c», d. e,,. f.g", "<|endoftext|> x<|endoftext|>. <|endoftext", "é. É ≠ a̸.", "ΟΔΟΣ. Straße İI ǅ",
       "x y z\u0085w\x1cv", "12,5 3.14% (a)b) \"q\" 'q'.", "漢字。かな, 한국어!", "\t\n ", "", "🙂. 🙂a.", "ab\x00c\x01.", "don't! can't's 's 't", "ﬁne ½ ² ª."]


@pytest.fixture(scope="module")
def rows():
    random.seed(1)
    signs = ["", ".", ",", "'s", "!?", "é", "%%%", " ", "\n", "-"]
    texts = ODD + ["".join(random.choice(["the", "Ing", "ñez", "x", "7"]) + random.choice(signs) + random.choice(["", " "]) for _ in range(n)) for n in (5, 50, 500, 60_000)]
    return [(k * 7 % 101, t) for k, t in enumerate(texts)] + [(3000, None), (3001, "same"), (3001, "same")]


def test_files_hold_the_ids_of_whole_texts(spark, documents, rows, tmp_path):
    path = str(tmp_path / "ids")
    write_token_ids(documents(rows), path, default_tokenizer())
    tokenizer, start, expected = Tokenizer.from_file(default_tokenizer()), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_summary(read_token_ids(spark, path)).orderBy("start").collect()] == expected
    assert read_token_ids(spark, path).where("doc_id = 3000").first().ids == [1]
    assert all(orc.ORCFile(f).schema.names[0] == "doc_id" for f in glob.glob(f"{path}/*.orc"))


def test_empty_table(spark, documents, tmp_path):
    write_token_ids(documents([]), str(tmp_path / "none"), default_tokenizer())
    assert read_token_ids(spark, str(tmp_path / "none")).count() == 0
