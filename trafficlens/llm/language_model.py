"""Log-probabilities of texts under a hashed maximum-entropy model of words.

A word's probability is that of its class, times that of its cell within the class. Both are softmaxes
whose weights belong to hashed features of the words before: the last one, the one before it (a skip), and
for classes both together. Each frequent word has a cell of its own. The others share cells, where their counts in
the whole corpus tell them apart, so the vocabulary has no limit.

The weights are learned in rounds. In each, every task takes gradient steps through its share of the
round's texts, and the mean of all tasks' weights starts the next round. Each text is used once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored
from trafficlens.llm.text_columns import with_text_columns
from trafficlens.llm.words import SPACED_WORDS, bounded, find_words

#: Classes, and cells in each; the first OWN_CELLS belong to one frequent word each.
WIDTH, OWN_CELLS = 32, 768
#: Hashed features of classes, and as many of cells.
BUCKETS = 1 << 15
ROUNDS, RATE, STEP_TOKENS = 3, 0.5, 8192
FEW = 5
#: Tokens for one learner in a round; there are fewer only where cores would be idle.
LEARNER_TOKENS = 2_000_000
#: Words whose counts every task holds; those of the others are joined.
HELD_WORDS = 1 << 19
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 21
_START, _END = np.uint64(0), np.uint64(0x5851F42D4C957F2D)
_ODD = np.random.default_rng(4).integers(0, 1 << 63, 6, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT, _SLOT_SHIFT = np.uint64(64 - 15), np.uint64(64 - 20)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lowered, with an end after each text; and where each text begins."""
    words = find_words(texts, SPACED_WORDS)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], _END)
    inside = np.ones(len(tokens), bool)
    inside[first[1:] - 1] = False
    tokens[inside] = words.hashes()
    return tokens, first


def _histories(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row for each kind of feature, with a hash for each token."""
    last, skipped = (np.concatenate([np.full(k, _START), tokens[:-k]])[: len(tokens)] for k in (1, 2))
    last[first[:-1]] = skipped[first[:-1]] = _START
    second = first[:-1] + 1
    skipped[second[second < first[1:]]] = _START
    return np.stack([last * _ODD[0], skipped * _ODD[1], (last + skipped * _ODD[2]) * _ODD[3]])


@dataclass
class WordModel:
    """What every task needs to score texts.

    `held` has the sorted hashes of frequent words and a last one above all, `logs` the log10 of their
    counts + 1, and `cells` their cells. `sizes` has the log10 size of each shared cell, and 0 for the others.
    """

    tokens: int
    distinct: int
    held: np.ndarray
    logs: np.ndarray
    cells: np.ndarray
    sizes: np.ndarray
    class_prior: np.ndarray
    cell_prior: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.slots = np.searchsorted(self.held, np.arange(1 << 20, dtype=np.uint64) << _SLOT_SHIFT)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's cell and the log10 of its count + 1, NaN where the count is not held."""
        at = self.slots.take(tokens >> _SLOT_SHIFT)
        left = np.flatnonzero(self.held.take(at) < tokens)
        while len(left):  # hashes spread evenly, so a word is at its slot's first place or a few further
            at[left] += 1
            left = left[self.held.take(at[left]) < tokens[left]]
        known = self.held.take(at) == tokens
        return np.where(known, self.cells.take(at), shared_cell(tokens)), np.where(known, self.logs.take(at), np.nan)

    def _levels(self, histories: np.ndarray, cells: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Weights, buckets, choices' chances and the choice made: of a class, then of a cell within it."""
        group, member = cells // WIDTH, cells % WIDTH
        yield self.weights[0], (histories >> _SHIFT).astype(np.uint16), self._chances(0, histories, self.class_prior), group
        histories = (histories[:2] + group.astype(np.uint64) * _ODD[4]) * _ODD[5]
        yield self.weights[1], (histories >> _SHIFT).astype(np.uint16), self._chances(1, histories, self.cell_prior[group]), member

    def _chances(self, level: int, histories: np.ndarray, prior: np.ndarray) -> np.ndarray:
        buckets = (histories >> _SHIFT).astype(np.intp)
        chances = self.weights[level].take(buckets[0], axis=0)
        for own in buckets[1:]:
            chances += self.weights[level].take(own, axis=0)
        chances += prior
        np.exp(chances, out=chances)
        chances /= (chances @ np.ones(WIDTH, np.float32))[:, None]
        return chances

    def log_chances(self, tokens: np.ndarray, first: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """The log10 probability of each token's cell."""
        result, histories = np.empty(len(tokens)), _histories(tokens, first)
        for at in range(0, len(tokens), STEP_TOKENS):
            part = slice(at, at + STEP_TOKENS)
            both = [chances[np.arange(len(chosen)), chosen] for *_, chances, chosen in self._levels(histories[:, part], cells[part])]
            result[part] = np.log10(np.maximum(both[0] * both[1], 1e-30))
        return result

    def learn(self, tokens: np.ndarray, first: np.ndarray, seen: np.ndarray) -> None:
        """Gradient steps through the tokens; `seen` counts how often each bucket was used."""
        cells, histories = self.look_up(tokens)[0], _histories(tokens, first)
        for at in range(0, len(tokens), STEP_TOKENS):
            part = slice(at, at + STEP_TOKENS)
            for level, (weights, buckets, slopes, chosen) in enumerate(self._levels(histories[:, part], cells[part])):
                slopes[np.arange(len(chosen)), chosen] -= 1
                for own in buckets:
                    rows, n, steps = _sums_by_bucket(own, slopes)
                    seen[level, rows] += n
                    steps *= (-RATE / (np.sqrt(seen[level, rows]) + n / 4))[:, None]
                    steps += weights.take(rows, axis=0)
                    weights[rows] = steps


def _sums_by_bucket(buckets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct buckets, how often each occurs, and the sums of their rows of `values`."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    edges = np.concatenate([[0], np.flatnonzero(buckets[1:] != buckets[:-1]) + 1])
    n = np.diff(np.append(edges, len(buckets)))
    sums = values.take(order[edges], axis=0)
    for k in range(1, FEW):  # most buckets occur a few times, for which whole rows at once are faster than reduceat
        more = np.flatnonzero(n > k)
        sums[more] += values.take(order[edges[more] + k], axis=0)
    many = np.flatnonzero(n > FEW)
    if len(many):
        rest = order[np.arange(len(order)) - np.repeat(edges, n) >= FEW]
        sums[many] += np.add.reduceat(values.take(rest, axis=0), np.cumsum(n[many] - FEW) - (n[many] - FEW), axis=0)
    return buckets[edges].astype(np.intp), n.astype(np.float32), sums


def shared_cell(words: np.ndarray) -> np.ndarray:
    """The cell of a word that has none of its own."""
    return (OWN_CELLS + (words >> np.uint64(20)) % np.uint64(WIDTH * WIDTH - OWN_CELLS)).astype(np.int64)


def count_words(documents: DataFrame) -> DataFrame:
    """Columns word (a hash) and n, over all texts, with their ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            words, counts = (np.concatenate(x) for x in zip(*held))
            words, which = np.unique(words, return_inverse=True)
            return words, np.bincount(which, counts).astype(np.int64)

        for batch in batches:
            for part in bounded(batch, "text"):
                held.append(np.unique(tokens_of(part.column("text"))[0], return_counts=True))
                if sum(len(words) for words, _ in held) > COUNTED_WORDS:
                    held = [merged()]
                    if len(held[0][0]) > COUNTED_WORDS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["word", "n"])
                        held = []
        if held:
            words, counts = merged()
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _starting_model(counts: DataFrame) -> WordModel:
    """A model that knows how frequent words and cells are, and nothing of what stands before."""
    by_count = {n: words for n, words in counts.groupBy("n").count().collect()}  # few: a corpus has about the square root of its size in different counts
    tokens, distinct, least, held = sum(n * w for n, w in by_count.items()), sum(by_count.values()), 1, 0
    for n in sorted(by_count, reverse=True):
        held += by_count[n]
        if held > HELD_WORDS:
            least = n + 1
            break
    table = counts.where(F.col("n") >= least).toArrow()
    words, n = table.column("word").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.lexsort((words, -n))
    cells = shared_cell(words)
    cells[order[:OWN_CELLS]] = np.arange(min(OWN_CELLS, len(order)))

    size = np.bincount(cells, n, WIDTH * WIDTH) + 1
    kinds = np.bincount(cells, minlength=WIDTH * WIDTH)
    shared = F.pmod(F.shiftrightunsigned("word", 20), F.lit(WIDTH * WIDTH - OWN_CELLS)) + OWN_CELLS
    for cell, n_rest, kinds_rest in counts.where(F.col("n") < least).groupBy(shared.alias("cell")).agg(F.sum("n"), F.count("*")).collect():
        size[cell] += n_rest
        kinds[cell] += kinds_rest
    chances = (size / size.sum()).reshape(WIDTH, WIDTH)
    of_class = chances.sum(axis=1)
    own = np.arange(WIDTH * WIDTH) < OWN_CELLS
    words, n, cells = (np.append(x[np.argsort(words)], last) for x, last in ((words, np.uint64(2**64 - 1)), (n, 0), (cells, 0)))
    return WordModel(
        tokens, distinct, words, np.where(words < words[-1], np.log10(n + 1.0), np.nan), cells, np.where(own, 0, np.log10(size + kinds)),
        np.log(of_class).astype(np.float32), np.log(chances / of_class[:, None]).astype(np.float32), np.zeros((2, BUCKETS, WIDTH), np.float32),
    )


def _mean(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of two learners, each bucket's by how often they used it."""
    seen = a[1] + b[1]
    share = (b[1] / np.maximum(seen, 1)).astype(np.float32)[..., None]
    return (a[0] + (b[0] - a[0].astype(np.float32)) * share).astype(np.float16), seen


def train_language_model(documents: DataFrame) -> tuple[WordModel, DataFrame]:
    """Learn from all texts of `documents` (doc_id, text); returns the model and the words' counts.

    Null texts count as empty ones, which have only an end. Without documents, all words are unknown.
    """
    counts = stored(count_words(documents), "word-counts")
    model = _starting_model(counts)
    context, seen = documents.sparkSession.sparkContext, np.zeros((2, BUCKETS), np.float32)
    learners = max(context.defaultParallelism, model.tokens // ROUNDS // LEARNER_TOKENS)
    for number in range(ROUNDS if model.tokens else 0):
        start = context.broadcast((model, seen))

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            model, before = start.value
            model, seen = replace(model, weights=model.weights.copy()), before.copy()
            for batch in batches:
                for part in bounded(batch, "text"):
                    model.learn(*tokens_of(part.column("text")), seen)
            columns = model.weights.astype(np.float16), seen - before
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["weights", "seen"])

        share = documents.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == number).select("text")
        learned = share.coalesce(learners).mapInArrow(run, "weights binary, seen binary").rdd.map(
            lambda r: (np.frombuffer(r[0], np.float16).reshape(2, BUCKETS, WIDTH), np.frombuffer(r[1], np.float32).reshape(2, BUCKETS))
        )
        weights, used = learned.treeReduce(_mean, depth=4)
        model, seen = replace(model, weights=weights.astype(np.float32)), seen + used
    return model, counts


def score_texts(documents: DataFrame, model: WordModel, counts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (default: all) with n_tokens, n_known, train_tokens, base_score and score.

    Both scores are log10 probabilities of a whole text with its end: `score` by the model, `base_score`
    by word counts alone, each one higher and with one place for all unknown words. n_known counts tokens
    that the training texts had. A null text counts as empty, and repeated rows are scored each.
    """
    keep = documents.columns if keep is None else keep
    held = documents.sparkSession.sparkContext.broadcast(model)

    def prepare():
        model = held.value

        def score(texts: pa.Array) -> list[pa.Array]:
            tokens, first = tokens_of(texts)
            cells, logs = model.look_up(tokens)
            known, shared = ~np.isnan(logs), cells >= OWN_CELLS
            logs[~known] = 0
            by_cell = model.log_chances(tokens, first, cells) - model.sizes[cells] + np.where(shared, logs, 0)
            sums = [np.add.reduceat(x, first[:-1]) for x in (known.astype(np.int64), logs, by_cell)]
            rest = np.flatnonzero(~known)
            places = pa.array(np.searchsorted(rest, first).astype(np.int32))
            return [pa.array(np.diff(first)), *map(pa.array, sums), pa.ListArray.from_arrays(places, pa.array(tokens[rest].view(np.int64)))]

        return score

    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("document"), "text")
    scored = with_text_columns(rows, ["document"], "n_tokens long, held_known long, held_logs double, by_cell double, others array<long>", prepare)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    others = scored.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    others = others.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"), F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("logs")
    )
    known, logs = F.coalesce("known", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    every = float(np.log10(model.tokens + model.distinct + 1))
    new = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("held_known") + known,
        "train_tokens": F.lit(model.tokens).cast("long"),
        "base_score": F.col("held_logs") + logs - F.col("n_tokens") * every,
        "score": F.col("by_cell") + logs,
    }
    return scored.join(others, "row", "left").select(*(F.col(f"document.`{c}`") for c in keep if c not in new), *(c.alias(name) for name, c in new.items()))
