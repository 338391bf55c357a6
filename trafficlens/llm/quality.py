"""Quality of documents, learned from labels of whole documents by attention over their passages.

A document is a bag of passages. Each passage is encoded from measures of its characters and words;
gated attention weighs the passages, and the weighted sum is scored. So a long document can be judged
by the few passages that tell, though nobody labelled passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.text_columns import with_text_columns
from trafficlens.llm.words import SPACED_WORDS, byte_table, find_words, mix

PASSAGE_WORDS = 64
#: The classifier learns from at most this many labelled documents, and so many passages of each.
TRAINING_DOCUMENTS, TRAINING_PASSAGES = 12_000, 256
HIDDEN, ATTENTION, EPOCHS, RATE = 16, 8, 400, 0.02

_BYTE_CLASSES = [
    byte_table((0x41, 0x5A)),  # capitals
    byte_table((0x61, 0x7A)),
    byte_table((0x30, 0x39)),
    byte_table((0x2C, 0x2C), (0x2E, 0x2E)),  # commas and full stops
    byte_table((0x21, 0x21), (0x3F, 0x3F)),
    byte_table((0x23, 0x26), (0x2A, 0x2B), (0x40, 0x40), (0x5E, 0x5F), (0x7E, 0x7E)),  # marks rare in prose
    byte_table((0x2F, 0x2F), (0x3C, 0x3E), (0x5B, 0x5D), (0x7B, 0x7D)),  # brackets, slashes and bars
    byte_table((0x80, 0xFF)),
]
MEASURES = len(_BYTE_CLASSES) + 6


def passage_measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Measures of every passage, and the first passage of each text; a text without words has one, of zeros."""
    words = find_words(texts, SPACED_WORDS)
    counts = words.counts
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(passages)])
    measures = np.zeros((first[-1], MEASURES), np.float32)
    if len(words.start):
        text = np.repeat(np.arange(len(counts)), counts)
        position = np.arange(len(text)) - words.first[text]
        opening = np.flatnonzero(position % PASSAGE_WORDS == 0)
        at = first[text[opening]] + position[opening] // PASSAGE_WORDS
        n = np.diff(np.append(opening, len(text)))
        size = words.end - words.start
        characters = np.add.reduceat(size, opening)
        hashes = words.hashes()
        again = np.ones(len(text), bool)
        again[np.unique(hashes ^ mix(text.astype(np.uint64)), return_index=True)[1]] = False
        same = np.zeros(len(text), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (position[1:] > 0)
        edges = words.start[opening]
        for k, table in enumerate(_BYTE_CLASSES):
            measures[at, k] = np.add.reduceat(table[words.raw], edges, dtype=np.int64) / characters
        for k, values in enumerate((again, same, size == 1, size > 20), len(_BYTE_CLASSES)):
            measures[at, k] = np.add.reduceat(values, opening, dtype=np.int64) / n
        measures[at, -2] = np.log1p(characters / n) / 3
        measures[at, -1] = np.log1p(n) / 4
    return measures, first


@dataclass
class PassageAttention:
    """Weights of the encoder, the gated attention and the score, and the measures' mean and spread."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray
    spread: np.ndarray

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, counts = self.weights, first[:-1], np.diff(first)
        h = np.tanh(x @ w["encode"] + w["encode0"])
        t, g = np.tanh(h @ w["turn"]), 1 / (1 + np.exp(-np.clip(h @ w["gate"], -30, 30)))
        e = (t * g) @ w["attend"]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), counts))
        a /= np.repeat(np.add.reduceat(a, starts), counts)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score0"], -30, 30)))}

    def probability(self, measures: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward((measures - self.centre) / self.spread, first)["p"]

    @classmethod
    def fit(cls, measures: np.ndarray, first: np.ndarray, labels: np.ndarray) -> PassageAttention:
        """Fit by full-batch gradient steps (Adam) on the cross-entropy of the documents' labels."""
        rng = np.random.default_rng(6)
        shapes = {"encode": (MEASURES, HIDDEN), "turn": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION), "attend": (ATTENTION,), "score": (HIDDEN,)}
        weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for k, s in shapes.items()}
        weights |= {"encode0": np.zeros(HIDDEN, np.float32), "score0": np.zeros(1, np.float32)}
        model = cls(weights, measures.mean(axis=0), measures.std(axis=0) + 1e-3)
        x, counts = (measures - model.centre) / model.spread, np.diff(first)
        mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
        for step in range(1, EPOCHS + 1):
            s = model._forward(x, first)
            dp = (s["p"] - labels)[:, None] / len(labels)
            dz = np.repeat(dp * weights["score"], counts, axis=0)
            da = (dz * s["h"]).sum(axis=1)
            de = s["a"] * (da - np.repeat(np.add.reduceat(s["a"] * da, first[:-1]), counts))
            dtg = de[:, None] * weights["attend"]
            dt, dg = dtg * s["g"] * (1 - s["t"] ** 2), dtg * s["t"] * s["g"] * (1 - s["g"])
            dh = (s["a"][:, None] * dz + dt @ weights["turn"].T + dg @ weights["gate"].T) * (1 - s["h"] ** 2)
            slopes = {
                "encode": x.T @ dh, "encode0": dh.sum(axis=0), "turn": s["h"].T @ dt, "gate": s["h"].T @ dg,
                "attend": (s["t"] * s["g"]).T @ de, "score": (s["z"] * dp).sum(axis=0), "score0": dp.sum(axis=0),
            }
            for k, slope in slopes.items():
                slope = slope + 1e-5 * weights[k]
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                weights[k] -= (RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return model


def train_quality(documents: DataFrame, labels: DataFrame) -> PassageAttention | None:
    """Learn from labelled documents (doc_id, quality 0 or 1); None where no label has a document.

    The sample is bounded by TRAINING_DOCUMENTS, taken in the order of a hash of doc_id. Of a text with
    more than TRAINING_PASSAGES passages, so many are taken at even distances. Labels that are null or neither 0 nor 1 are ignored; of repeated
    ones the highest counts.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    held = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def prepare():
        def measure(texts: pa.Array) -> list[pa.Array]:
            measures, first = passage_measures(texts)
            spread = (np.linspace(a, b - 1, min(b - a, TRAINING_PASSAGES)).astype(np.int64) for a, b in zip(first[:-1], first[1:]))
            return [pa.array([measures[at].tobytes() for at in spread], pa.binary())]

        return measure

    rows = sorted(map(tuple, with_text_columns(held, ["doc_id", "quality"], "passages binary", prepare).collect()))
    if not rows:
        return None
    bags = [np.frombuffer(passages, np.float32).reshape(-1, MEASURES) for _, _, passages in rows]
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return PassageAttention.fit(np.concatenate(bags), first, np.array([q for _, q, _ in rows], np.float32))


def score_quality(documents: DataFrame, model: PassageAttention | None, keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (default: all) and score, the probability of good quality, from the whole text.

    A null text scores as an empty one. Without a model every score is 0.5.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    def prepare():
        model = held.value

        def score(texts: pa.Array) -> list[pa.Array]:
            p = model.probability(*passage_measures(texts)) if model else np.full(len(texts), 0.5)
            return [pa.array(p.astype(np.float64))]

        return score

    return with_text_columns(documents, documents.columns if keep is None else keep, "score double", prepare)
