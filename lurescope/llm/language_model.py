"""Log-likelihood of whole documents under a recurrent language model trained on the corpus.

1. All training tokens are counted on the cluster.
2. The most frequent words are the network's words.  Each round every task
   trains a copy of the network on its own documents and the copies are
   averaged; over the rounds every training document is read once.
3. Documents are scored with the state carried from window to window.  A word
   outside the network's list has the probability of all such words together
   times its own share of their counts.
4. Counts of frequent words travel with the tasks; those of the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurescope.llm.recurrent import GatedModel, log_probabilities, train
from lurescope.llm.tables import corpus_table, free_name
from lurescope.llm.words import hashed_words
from lurescope.session import write_and_read

#: Classes of the network's output and words in each.
CLASSES, CLASS_SIZE = 24, 64
#: Most words whose counts are sent to every task, 16 bytes each.
SENT_WORDS = 500_000
#: Tokens that a task reads side by side.
GROUP_TOKENS = 2_000_000
#: In training the state starts anew after so many tokens, so that long texts are learned side by side too.
TRAIN_RUN = 2_048
#: Shares of the training documents in the rounds: a short one first, so that later copies start close together.
ROUNDS = (1, 15)
#: Copies of the network are summed up in so many tasks before the driver averages them.
SUM_TASKS = 16

_END = np.uint64(0x0123456789ABCDEF)
_FLOOR = 0.1


def _token_groups(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, the keys of their tokens with an end after each text, and the texts' bounds."""
    for batch in batches:
        keys, sizes, first = [], [], 0
        for words in hashed_words(batch[column], blank_separated=True):
            keys.append(np.insert(words.keys, words.bounds[1:], _END))
            sizes.append(np.diff(words.bounds) + 1)
            last = words.first_row + len(words)
            if sum(map(len, keys)) >= GROUP_TOKENS or last == batch.num_rows:
                yield batch.slice(first, last - first), np.concatenate(keys), np.append(0, np.cumsum(np.concatenate(sizes)))
                keys, sizes, first = [], [], last


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, keys, _ in _token_groups(batches):
        word, n = np.unique(keys, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


class Vocabulary:
    """Counts of the frequent words, and the network's id of each."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        order, self.shape, self.other = np.argsort(words), (CLASSES, CLASS_SIZE), CLASSES * CLASS_SIZE
        self.words, self.counts = words[order], counts[order]
        self.total, self.distinct = total, distinct
        frequent = np.lexsort((self.words, -self.counts))[: self.other]
        self.ids = np.full(len(words), self.other, np.int32)
        self.ids[frequent] = np.arange(len(frequent))
        self.listed = np.zeros(self.other)
        self.listed[: len(frequent)] = self.counts[frequent]
        listed = self.listed.sum()
        #: Divisors of a word's count plus 0.1 for its share of all tokens and of those outside the network's list.
        self.all_tokens = total + _FLOOR * (distinct + 1)
        self.other_tokens = total - listed + _FLOOR * (distinct - len(frequent) + 1)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's network id, and its count or 0 for a word that isn't here."""
        if not len(self.words):
            return np.full(len(keys), self.other, np.int32), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        known = self.words[at] == keys
        return np.where(known, self.ids[at], np.int32(self.other)), np.where(known, self.counts[at], 0)


    def first_network(self) -> np.ndarray:
        """Weights of a network that knows the words' shares but no context yet."""
        model = GatedModel(*self.shape)
        words = self.listed.reshape(self.shape) + _FLOOR
        classes = np.append(words.sum(axis=1), max(self.total - self.listed.sum(), 0) + _FLOOR)
        model.class_out[-1] = np.log(classes / classes.sum())
        model.word_out[:, -1] = np.log(words / words.sum(axis=1, keepdims=True))
        return model.weights


def read_vocabulary(counts: DataFrame) -> tuple[Vocabulary, int]:
    """The words with at least the returned count, the smallest that leaves no more than ``SENT_WORDS`` of them."""
    total = distinct = 0
    least = None
    for n, words in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        total, distinct = total + n * words, distinct + words
        if distinct <= SENT_WORDS:
            least = n
    least = least or 1 << 62
    table = counts.where(F.col("n") >= least).toArrow()
    return Vocabulary(table["word"].to_numpy().view(np.uint64), table["n"].to_numpy(), total, distinct), least


def _runs(bounds: np.ndarray) -> np.ndarray:
    """The texts' bounds and further ones that leave no more than ``TRAIN_RUN`` tokens between two."""
    parts = -(-np.diff(bounds) // TRAIN_RUN)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(np.repeat(bounds[:-1], parts) + TRAIN_RUN * number, bounds[-1])


def _trainer(vocabulary: Vocabulary, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, moments, tokens = GatedModel(*vocabulary.shape, weights=weights), {}, 0
        for _, keys, bounds in _token_groups(batches):
            train(model, vocabulary.find(keys)[0], _runs(bounds), moments)
            tokens += len(keys)
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([model.weights.tobytes()])], ["tokens", "weights"])

    return run


def _sum_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens, total = 0, np.zeros(0)
    for batch in batches:
        for n, weights in zip(batch["tokens"].to_pylist(), batch["weights"]):
            part = np.frombuffer(weights.as_buffer(), np.float32) * float(n)
            tokens, total = tokens + n, total + part if tokens else part
    if tokens:
        yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([(total / tokens).astype(np.float32).tobytes()])], ["tokens", "weights"])


def train_network(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """The network's weights after all rounds over ``texts``."""
    weights, share, schema = vocabulary.first_network(), F.pmod(F.xxhash64("text"), F.lit(sum(ROUNDS))), "tokens long, weights binary"
    for k, size in enumerate(ROUNDS):
        own = texts.where(share.between(sum(ROUNDS[:k]), sum(ROUNDS[:k]) + size - 1))
        copies = own.mapInArrow(_trainer(vocabulary, weights), schema).repartition(SUM_TASKS).mapInArrow(_sum_copies, schema).collect()
        if copies:
            total = sum(r.tokens for r in copies)
            weights = sum(np.frombuffer(r.weights, np.float32) * (r.tokens / total) for r in copies).astype(np.float32)
    return weights


def _scorer(vocabulary: Vocabulary, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = GatedModel(*vocabulary.shape, weights=weights), TaskContext.get().partitionId() << 40
        for rows, keys, bounds in _token_groups(batches):
            ids, counts = vocabulary.find(keys)
            known, starts = counts > 0, bounds[:-1]
            share = np.where(known, np.log10(counts + _FLOOR), 0)
            score = log_probabilities(model, ids, bounds) / np.log(10)
            score += np.where(ids == model.other, share - np.log10(vocabulary.other_tokens), 0)
            rest = np.flatnonzero(~known)
            cuts = np.searchsorted(rest, bounds)
            yield pa.RecordBatch.from_pydict({
                "doc": rows["doc"], "row": pa.array(row + np.arange(rows.num_rows)), "n_tokens": pa.array(np.diff(bounds)), "n_known": pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                "base_score": pa.array(np.add.reduceat(share - np.log10(vocabulary.all_tokens), starts)),
                "score": pa.array(np.add.reduceat(score.astype(np.float64), starts)),
                "rest": pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(keys[rest].view(np.int64)))})
            row += rows.num_rows

    return run


def score_documents(docs: DataFrame, learn_from: Column, text_col: str = "text") -> DataFrame:
    """``docs`` without the text and with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    A new name that ``docs`` already has ends in an underscore.

    Tokens are the text's words between ASCII white space, with A-Z in lower
    case, and an end.  Rows where ``learn_from`` holds are the training
    texts.  ``score`` is the network's log10 probability of the whole text and
    ``base_score`` that of its tokens by their smoothed shares of the
    training tokens; ``n_known`` counts tokens that occur in training.

    Null texts count as empty and have the end only.  Without training texts
    every word is unknown.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.where(learn_from).select(text.alias("text"))
    counts = write_and_read(texts.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    vocabulary, sent_from = read_vocabulary(counts)
    weights = train_network(texts, vocabulary)

    others = F.struct(*[F.col(c) for c in docs.columns if c != text_col])
    whole = docs.select(others.alias("doc"), text.alias("text"))
    schema = whole.drop("text").schema
    for name, kind in (("row", "long"), ("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"),
                       ("rest", T.ArrayType(T.LongType()))):
        schema = schema.add(name, kind)
    # Written once, so that the row numbers given by the tasks hold for both branches below.
    scored = write_and_read(whole.mapInArrow(_scorer(vocabulary, weights), schema), "scored")
    rest = scored.select("row", F.explode("rest").alias("word")).join(counts.where(F.col("n") < sent_from), "word", "left")
    rest = rest.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + _FLOOR)).alias("shares"), F.count("n").alias("found"))
    added = F.coalesce("shares", F.lit(0.0))
    values = {
        "n_tokens": F.col("n_tokens"), "n_known": F.col("n_known") + F.coalesce("found", F.lit(0)),
        "train_tokens": F.lit(vocabulary.total).cast("long"), "base_score": F.col("base_score") + added, "score": F.col("score") + added}
    return scored.join(rest, "row", "left").select("doc.*", *[v.alias(free_name(docs, name)) for name, v in values.items()])


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of all ``documents``; a tenth of them is held out and teaches nothing."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_documents(docs, ~F.col("held_out"))
