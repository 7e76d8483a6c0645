"""Token ids of documents in ORC files that are read in parallel by stripe and pruned by document id.

``write_token_ids`` sorts documents by id over the cluster and writes one ORC
file per partition: ids in integer run-length encoding, a row index with the
smallest and largest document id of every ``row_index_stride`` rows, and a
Bloom filter on the document id.  A filter on ``doc_id`` then skips files,
stripes and row groups by metadata alone.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.tables import corpus_table
from lurescope.llm.words import hash_spans
from lurescope.session import work_dir

TOKEN_SCHEMA = "doc_id long, part int, ids_before long, n_tokens long, ids array<int>"
#: Text encoded at a time, in bytes; only a longer document takes more.
PIECE_BYTES = 1 << 20
#: Words whose ids a worker remembers; beyond it starts anew.
MOST_WORDS = 2_000_000

_INSIDE = bytes(b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256))
_LETTER = bytes(chr(b) in string.ascii_letters for b in range(256))
#: Signs that end a word and always form a token of their own after a letter.
_ENDING = bytes(chr(b) in '.,;:!?*#$%&)"' for b in range(256))


class WordEncoder:
    """Encodes texts word by word, each different word once.

    The tokenizer splits at white space and between a letter and closing
    punctuation before anything else, so a text's ids are its words' ids in a row.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, raw: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of consecutive texts in ``raw`` and the bounds of each text's ids."""
        at, size = _pieces(raw, ends)
        keys = hash_spans(raw, at, size)
        known, first, place = np.unique(keys, return_index=True, return_inverse=True)
        slot = np.searchsorted(self.keys, known)
        new = np.flatnonzero(self.keys[np.minimum(slot, len(self.keys) - 1)] != known) if len(self.keys) else np.arange(len(known))
        if len(new):
            if len(self.keys) + len(new) > MOST_WORDS:
                self.forget()
                new = np.arange(len(known))
            self._learn(known[new], [raw[a: a + n].decode() for a, n in zip(at[first[new]].tolist(), size[first[new]].tolist())])
            slot = np.searchsorted(self.keys, known)
        n_ids = self.sizes[slot][place]
        stop = np.cumsum(n_ids)
        from_ids = np.repeat(self.starts[slot][place] - stop + n_ids, n_ids)
        ids = self.ids[from_ids + np.arange(len(from_ids))]
        return ids, np.append(0, stop)[np.searchsorted(at, ends)]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        sizes = np.zeros(len(words), np.int64)
        parts: list[np.ndarray] = []
        order: list[np.ndarray] = []
        plain = np.array([w.isalpha() for w in words], bool)
        for rows in np.array_split(np.flatnonzero(plain), 1 + plain.sum() // 500):
            # A word of letters only is one token run, whose last token is marked as a word's end.
            ids = np.array(self.tokenizer.encode(" ".join([words[i] for i in rows]), add_special_tokens=False).ids, np.int32)
            stops = np.flatnonzero(self.ends_word[ids]) + 1 if len(ids) else np.zeros(0, np.int64)
            if len(stops) == len(rows):
                sizes[rows] = np.diff(np.append(0, stops))
                parts.append(ids)
                order.append(rows)
            else:
                plain[rows] = False
        rest = np.flatnonzero(~plain)
        for low in range(0, len(rest), 2000):
            rows = rest[low: low + 2000]
            found = [e.ids for e in self.tokenizer.encode_batch([words[i] for i in rows], add_special_tokens=False)]
            sizes[rows] = [len(x) for x in found]
            parts.append(np.array([i for x in found for i in x], np.int32))
            order.append(rows)
        rows = np.concatenate(order)
        starts = np.zeros(len(words), np.int64)
        starts[rows] = np.append(0, np.cumsum(sizes[rows])[:-1]) + len(self.ids)
        self.ids = np.concatenate([self.ids, *parts])
        keys = np.concatenate([self.keys, keys])
        sorted_keys = np.argsort(keys, kind="stable")
        self.keys = keys[sorted_keys]
        self.starts = np.concatenate([self.starts, starts])[sorted_keys]
        self.sizes = np.concatenate([self.sizes, sizes])[sorted_keys]


def _pieces(raw: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of every word, with closing punctuation after an ASCII letter apart from it."""
    inside, letter, ending = (np.frombuffer(raw.translate(t) + b"\0", bool) for t in (_INSIDE, _LETTER, _ENDING))
    first = np.zeros(len(inside), bool)
    first[ends[:-1]] = True
    first[1:] |= ~inside[:-1]
    first &= inside
    at = np.flatnonzero(first)
    last = np.flatnonzero(inside[:-1] & (first[1:] | ~inside[1:])) + 1
    tail = np.flatnonzero(ending[1:] & letter[:-1]) + 1
    word = np.searchsorted(at, tail, "right") - 1
    signs = np.append(0, np.cumsum(ending))
    tail = tail[(tail > at[word]) & (signs[last[word]] - signs[tail] == last[word] - tail)] if len(tail) else tail
    at = np.sort(np.concatenate([at, tail]))
    last = np.sort(np.concatenate([last, tail]))
    return at, last - at


_encoders: dict[str, WordEncoder] = {}


def _encode_partition(tokenizer: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            import tempfile

            with tempfile.NamedTemporaryFile("w", suffix=".json") as file:
                file.write(tokenizer)
                file.flush()
                _encoders[tokenizer] = WordEncoder(file.name)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = pc.fill_null(batch["text"], "").cast(pa.large_string())
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
            row = 0
            while row < len(texts):
                stop = min(len(texts), max(row + 1, int(np.searchsorted(ends, ends[row] + PIECE_BYTES, "right")) - 1))
                raw = texts.buffers()[2][ends[row]: ends[stop]].to_pybytes() if ends[stop] > ends[row] else b""
                ids, bounds = _encoders[tokenizer].encode(raw, ends[row: stop + 1] - ends[row])
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(row, stop - row), "part": pa.array(np.full(stop - row, part, np.int32)),
                    "ids_before": pa.array(before + bounds[:-1]), "n_tokens": pa.array(np.diff(bounds)),
                    "ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))})
                before += int(bounds[-1])
                row = stop

    return encode


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id",
                    text_col: str = "text", order: list[Column] | None = None, row_index_stride: int = 1000) -> None:
    """Encode every text, append ``end_id`` and write the ids as ORC files in a new folder.

    Documents are in the order of ``order``, by default ascending id and, for
    repeated ids, text; rows without an id come first.  A null or empty text
    has the end id only.  ``tokenizer_file`` is read by the driver, so
    executors need no copy of it.
    """
    with open(tokenizer_file) as file:
        tokenizer = file.read()
    text = F.col(text_col)
    keys = [c.alias(f"key_{k}") for k, c in enumerate(order or [F.col(id_col).cast("long"), text])]
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), *keys)
    names = [f"key_{k}" for k in range(len(keys))]
    # Rows of one id stay together, whatever their text, so the text is no range key.
    encoded = named.repartitionByRange(*(names if order else names[:1])).sortWithinPartitions(*names) \
        .select("doc_id", "text").mapInArrow(_encode_partition(tokenizer, end_id), TOKEN_SCHEMA)
    encoded.write.mode("errorifexists").option("orc.create.index", "true").option("orc.row.index.stride", row_index_stride) \
        .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``; ``start`` counts the ids of all documents before this one."""
    tokens = spark.read.schema(TOKEN_SCHEMA).orc(path)
    sizes = tokens.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = sizes.select("part", F.expr("coalesce(sum(size) over (order by part rows between unbounded preceding and 1 preceding), 0)").alias("offset"))
    return tokens.join(F.broadcast(parts), "part").select("doc_id", (F.col("offset") + F.col("ids_before")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["ids"]
        values, bounds = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_pylist()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_summary(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of a table of token ids, to compare copies without moving the ids."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of ``documents`` under the work folder, read them back and return a summary per document."""
    path = work_dir(spark, "token_ids")
    write_token_ids(corpus_table(spark, data_dir, "documents"), path, tokenizer_file or default_tokenizer())
    return token_summary(read_token_ids(spark, path))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
