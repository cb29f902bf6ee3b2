"""Score texts with a language model learned from the corpus."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .attention import (STEP, WIDTH, WINDOWS, Model, Scorer, Training, company, most_frequent, set_weight_rows, untrained,
                        weight_rows)
from .frames import map_batches, saved
from .words import LOWER, Chunk, chunks, word_hashes

#: Words whose counts every task holds; the counts of others are joined.
COMMON = 1 << 20
#: Subword ids that one task learns from, about; the weights of all tasks are averaged ROUNDS times.
TASK_IDS, ROUNDS = 4_000_000, 4
#: Ids that a task holds at once. Corpora with fewer are read repeatedly, to about this number.
HELD_IDS = 2_000_000
#: Weight of known words in the mixture with words spelled by subwords.
WORD_SHARE = 0.97
#: The end of a text among the words' hashes.
END = np.uint64(1)
#: Keeps words that the model gives no chance at all finite.
TINY = 1e-300


class Subwords:
    """Ids of words under a byte-level tokenizer file, each word with a space before it."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        #: the id that ends a text
        self.end = self.tokenizer.get_vocab_size()
        self._clear()

    def _clear(self) -> None:
        # hashes of known words in order; where the ids of each begin in ``ids``, and their number
        self.known, self.starts, self.sizes = np.array([END]), np.array([0]), np.array([1])
        self.ids = np.array([self.end])

    def starts_word(self) -> np.ndarray:
        out = np.zeros(self.end + 1, bool)
        for token, i in self.tokenizer.get_vocab().items():
            out[i] = token.startswith("Ġ")
        return out

    def of(self, chunk: Chunk, distinct: np.ndarray, first: np.ndarray, which: np.ndarray):
        """Ids of the words ``distinct[which]``, and the number of ids of each. ``distinct`` holds
        hashes; each one's word is the ``first`` of the chunk."""
        if len(self.known) > 400_000:
            self._clear()
        near = np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)
        new = np.flatnonzero(self.known[near] != distinct)
        if len(new):
            at = first[new]
            data = chunk.data.tobytes()
            words = [" " + data[s:e].decode("utf-8", "replace") for s, e in zip(chunk.starts[at].tolist(), chunk.ends[at].tolist())]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes = np.array([len(i) for i in ids])
            known = np.concatenate([self.known, distinct[new]])
            order = np.argsort(known)
            self.known = known[order]
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])[order]
            self.sizes = np.concatenate([self.sizes, sizes])[order]
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum())])
        row = np.searchsorted(self.known, distinct)[which]
        n = self.sizes[row]
        return self.ids[np.repeat(self.starts[row] - np.cumsum(n) + n, n) + np.arange(n.sum())], n


def _with_ends(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and each text's end, and the text of each."""
    h = np.insert(word_hashes(chunk), chunk.bounds[1:], END)
    return h, np.repeat(np.arange(len(chunk.counts)), chunk.counts + 1)


def _distinct(chunk: Chunk, h: np.ndarray, texts: np.ndarray):
    distinct, first, which = np.unique(h, return_index=True, return_inverse=True)
    # places among words and ends, as places among words
    return distinct, np.minimum(first - texts[first], max(0, len(chunk.starts) - 1)), which


def _read_texts(tokenizer: str):
    """Rows of two kinds: the subword ids of each text, and counts of the words' hashes, each
    with the word's first subword."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, names = Subwords(tokenizer), ["word", "head", "n", "ids"]
        kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged() -> pa.RecordBatch:
            h, heads, n = (np.concatenate(k) for k in zip(*kept))
            distinct, first, which = np.unique(h, return_index=True, return_inverse=True)
            kept[:] = [(distinct, heads[first], np.bincount(which, n).astype(np.int64))]
            return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *map(pa.array, kept[0][1:]),
                                               pa.nulls(len(distinct), pa.list_(pa.int32()))], names)

        for batch in batches:
            for chunk in chunks(batch.column(0), LOWER):
                h, texts = _with_ends(chunk)
                distinct, first, which = _distinct(chunk, h, texts)
                ids, n = subwords.of(chunk, distinct, first, np.arange(len(distinct)))
                kept.append((distinct, ids[np.cumsum(n) - n], np.bincount(which)))
                ids, n = subwords.of(chunk, distinct, first, which)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(texts, n, len(chunk.counts)))]).astype(np.int32)
                none = pa.nulls(len(chunk.counts), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [none, none, none, pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))], names)
                if len(kept) == 16:
                    counted = merged()
                    if len(counted) > 1_000_000:
                        kept.clear()
                        yield counted
        if kept:
            yield merged()
    return run


def _streams(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """The ids of whole texts one after another, about ``size`` at a time."""
    held, n = [], 0
    for batch in batches:
        lists = batch.column(0)
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        ids, lo = lists.flatten().to_numpy(zero_copy_only=False), 0
        while lo < len(ids):
            hi = int(ends[min(np.searchsorted(ends, lo + size - n), len(ends) - 1)])
            held.append(ids[lo:hi].astype(np.int64))
            n, lo = n + hi - lo, hi
            if n >= size:
                yield np.concatenate(held)
                held, n = [], 0
    if held:
        yield np.concatenate(held)


def _sums(texts: DataFrame, function, rows: int, width: int) -> np.ndarray:
    """Sum over all tasks of the matrix that ``function`` makes of a task's batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = function(batches)
        at = np.flatnonzero(found.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(found[at, i]) for i in range(width))], names)

    names = ["at", *(f"v{i}" for i in range(width))]
    sums = map_batches(texts, run, "at long, " + ", ".join(f"{n} double" for n in names[1:]))
    sums = sums.groupBy("at").agg(*[F.sum(n).alias(n) for n in names[1:]]).toArrow()  # a row per row of the matrix
    out = np.zeros((rows, width))
    if len(sums):
        out[sums.column(0).to_numpy()] = np.stack([c.to_numpy() for c in sums.columns[1:]], 1)
    return out


def _learned(model: Model, expected: float, passes: int, done: float, share: float):
    """A task's weights after learning from all its texts, times the ids that each row of
    weights has seen, and these numbers. ``expected``: ids of a task, about; ``done`` and
    ``share``: how much of the training lies before this round and in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        rng, step, read = np.random.default_rng(5), Training(model), 0
        seen = np.zeros(len(model.embed))
        for ids in _streams(batches, HELD_IDS):
            seen += np.bincount(model.slot[ids], minlength=len(seen))
            for _ in range(passes):
                at = rng.permutation(np.arange(rng.integers(0, 2 * STEP) - 2 * STEP + 1, len(ids) - 1, 2 * STEP).clip(0))
                for lo in range(0, len(at), WINDOWS):
                    left = 1 - done - share * min(1.0, (read + lo * 2 * STEP) / (expected * passes))
                    step(ids, at[lo:lo + WINDOWS], max(left, 0.002))
                read += len(ids)
        rows = weight_rows(model)
        weight = np.full((len(rows), 1), seen.sum())
        weight[:len(seen), 0] = seen
        return np.concatenate([rows * weight, weight], 1)
    return run


def learn_model(texts: DataFrame, starts_word: np.ndarray, end: int) -> Model:
    """An attention model learned from all ``texts`` (``ids``, each closing with ``end``).

    Classes of subwords come from counts over all texts. Each round takes another part of
    the texts: every task goes on from the same weights, and the new weights are averaged by
    how many ids each task has seen. An embedding is averaged over the ids that use it.
    """
    size = len(starts_word)

    def counted(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((np.bincount(ids, minlength=size) for ids in _streams(batches, HELD_IDS)), np.zeros(size))[:, None]

    counts = _sums(texts, counted, size, 1)[:, 0]
    total = max(1.0, counts.sum())
    tasks = max(1, int(total // TASK_IDS))
    frequent = most_frequent(counts)

    def accompanied(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((company(ids, frequent, end, size) for ids in _streams(batches, HELD_IDS)), np.zeros((size, len(frequent))))

    texts = texts.coalesce(tasks)
    model = untrained(counts, _sums(texts, accompanied, size, len(frequent)), starts_word, end)
    rounds, passes = (ROUNDS if tasks > 1 else 1), max(1, round(HELD_IDS / total))
    for i in range(rounds):
        part = texts.filter(F.pmod(F.xxhash64("ids"), F.lit(rounds)) == i)
        rows = weight_rows(model)
        sums = _sums(part, _learned(model, total / tasks / rounds, passes, i / rounds, 1 / rounds), len(rows), WIDTH + 1)
        some = sums[:, WIDTH] > 0
        rows[some] = sums[some, :WIDTH] / sums[some, WIDTH:]
        set_weight_rows(model, rows)
    return model


def _score(tokenizer: str, model: Model, words: np.ndarray, counts: np.ndarray, mass: np.ndarray, scale: float):
    """Per text: tokens, known tokens, and both log10 probabilities over the common words;
    the others are listed with what is needed once their counts are joined: the log10
    probability of one occurrence and that of the spelling. ``mass``: occurrences of the
    words that begin with a subword of each class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, scorer = Subwords(tokenizer), Scorer(model)
        for batch in batches:
            for chunk in chunks(batch.column(1), LOWER):
                h, texts = _with_ends(chunk)
                distinct, first, which = _distinct(chunk, h, texts)
                ids, n = subwords.of(chunk, distinct, first, which)
                head = np.cumsum(n) - n
                group = scorer(ids, np.repeat(texts, n), subwords.end)
                one = group[head] / np.log(10) - np.log10(mass[model.group[ids[head]]])
                spelled = np.add.reduceat((group + model.inside[ids]).astype(np.float64), head) / np.log(10)
                at = np.minimum(np.searchsorted(words, distinct), max(0, len(words) - 1))
                common = words[at] == distinct if len(words) else np.zeros(len(distinct), bool)
                times = np.where(common, counts[at], 0.0)[which] if len(words) else np.zeros(len(h))
                common = common[which]
                mixed = np.log10(WORD_SHARE * times * 10.0**one + (1 - WORD_SHARE) * 10.0**spelled + TINY)
                size = len(chunk.counts)
                rare = np.flatnonzero(~common)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(texts[rare], minlength=size))]).astype(np.int32)
                listed = pa.StructArray.from_arrays([pa.array(h[rare].view(np.int64)), pa.array(one[rare].astype(np.float32)),
                                                    pa.array(spelled[rare].astype(np.float32))], ["word", "one", "spelled"])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, size), pa.array(chunk.counts + 1),
                    pa.array(np.bincount(texts, common, size).astype(np.int64)),
                    pa.array(np.bincount(texts, np.where(common, np.log10((times + 0.5) / scale), 0), size)),
                    pa.array(np.bincount(texts, np.where(common, mixed, 0), size)),
                    pa.ListArray.from_arrays(pa.array(offsets), listed)],
                    ["k", "n_tokens", "n_known", "base_score", "score", "rare"])
    return run


def score_texts(df: DataFrame, held_out: Column, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``,
    ``score``) for each row of ``df``, learned from the rows that aren't ``held_out``.

    Tokens are words, A-Z in lower case, and one end per text. All training texts are
    counted. ``base_score`` is the log10 probability under these counts, half an occurrence
    being added to each word and to one unknown word. ``score`` comes from a causal
    self-attention model of subword ids (see ``attention``), whose weights are learned from
    all training texts (see ``learn_model``). From the context it predicts the class of a word's first
    subword. With weight WORD_SHARE, the word is then drawn from the training words of that
    class by their counts; otherwise the model goes on to spell it, so it may be any word.

    Words beyond the COMMON most frequent get their counts by a join. Words are told apart
    by 64-bit hashes. Null and empty texts are an end alone. Repeated rows are scored each.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    docs = df.select(F.col(key).alias("k"), F.col(text).alias("text"), held_out.alias("held_out"))
    learned = docs.filter(~F.col("held_out"))
    read = saved(map_batches(learned.select("text"), _read_texts(tokenizer), "word long, head long, n long, ids array<int>"),
                 "text-subwords")
    counts = saved(read.filter("ids is null").groupBy("word").agg(F.first("head").alias("head"), F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    scale = total + 0.5 * (distinct + 1)
    # the lowest power of two that at most COMMON words reach
    least, reach = 1, 0
    for r in sorted(counts.groupBy(F.floor(F.log2("n")).alias("p")).count().collect(), key=lambda r: -r["p"]):
        reach += r["count"]
        if reach > COMMON:
            least = 2 ** (r["p"] + 1)
            break
    common = counts.filter(F.col("n") >= least).toArrow().to_pandas()  # COMMON rows at most
    words = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)

    subwords = Subwords(tokenizer)
    model = learn_model(read.filter("ids is not null").select("ids"), subwords.starts_word(), subwords.end)
    heads = counts.groupBy("head").agg(F.sum("n").alias("n")).toArrow().to_pandas()  # a row per subword at most
    mass = np.bincount(model.group[heads["head"].to_numpy(np.int64)], heads["n"], len(model.bias)) + 1e-9

    kind = docs.schema["k"].dataType.simpleString()
    rows = docs.select(F.struct("k", "held_out").alias("k"), "text")
    scored = map_batches(rows, _score(tokenizer, model, words[order], common["n"].to_numpy(np.float64)[order], mass, scale),
                         f"k struct<k:{kind},held_out:boolean>, n_tokens long, n_known long, base_score double, "
                         "score double, rare array<struct<word:long,one:float,spelled:float>>")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(counts.drop("head"), "word", "left")
    ten = F.lit(10.0)
    p = (WORD_SHARE * F.coalesce("n", F.lit(0)) * F.pow(ten, F.col("one").cast("double"))
         + (1 - WORD_SHARE) * F.pow(ten, F.col("spelled").cast("double")))
    rare = rare.groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / scale)).alias("more_base"),
        F.sum(F.log10(p + TINY)).alias("more_score"))
    out = scored.drop("rare").join(rare, "row", "left")
    plus = {a: F.col(a) + F.coalesce(F.col(b), F.lit(0)) for a, b in
            (("n_known", "more_known"), ("base_score", "more_base"), ("score", "more_score"))}
    return out.withColumns(plus).select(
        F.col("k.k").alias(key), "k.held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        "base_score", "score")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a fifth of them, by checksum of the id, is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 1
    return score_texts(docs, held_out, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
