"""Tokens of one tokenizer matched with those of another, over the same bytes of text.

Both tokenizers cut a text into contiguous byte ranges. Where tokens of both end at the same byte, a group
ends: the groups are the coalesced intervals of all tokens. Each token of the first tokenizer is linked
with every token of the second in its group, and counts over all documents tell how usual a link is.

Neither tokenizer joins what stands before a space with what follows. So a text falls into stretches that
begin at a space, a task aligns each distinct stretch once, and memory follows the longest text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from trafficlens.llm.storage import stored
from trafficlens.llm.text_columns import with_text_columns

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: The words that a byte-level vocabulary is merged within. Its ids are in the order of the merges.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct stretches that a task remembers.
REMEMBERED = 300_000
#: Text that is split into stretches at a time, in bytes.
BATCH_BYTES = 1 << 20
#: Most linked pairs of ids whose counts are sent to every task; Spark joins more by their key.
BROADCAST_PAIRS = 2_000_000
#: A place where no token of either tokenizer goes on: a space after a character that is no white space.
#: Spaces at the end of a text stay with what stands before them, as the second tokenizer drops a lone one.
_CUT = re.compile(r"(?<=\S)(?= +[^ ])")


def byte_level_alphabet() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for.

    Printable Latin-1 characters stand for themselves, all other bytes for the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(others)}


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer, without special tokens, which come last."""
    alphabet = byte_level_alphabet()
    return [bytes(alphabet[c] for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size() - len(tokenizer.get_added_tokens_decoder()))]


def piece_tokens(processor: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a sentence-piece model; U+2581 stands for a space, <0xHH> for a byte."""
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def coalesce(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of each interval: sorted by start, a group begins where no earlier interval goes on."""
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    begins = np.ones(len(order), np.int64)
    begins[1:] = start[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(begins) - 1
    return groups


def _distinct(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group in order, and how often each occurs there."""
    keys, times = np.unique(groups << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def _spans(at: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places at[i], at[i] + 1, ... of each span, one span after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(at - before, counts) + np.arange(int(counts.sum()))


class Aligner:
    """Aligned tokens of texts, with those of recent stretches remembered."""

    def __init__(self, first: str, second: bytes) -> None:
        self.second = SentencePieceProcessor(model_proto=second)
        self.bytes = byte_level_tokens(Tokenizer.from_str(first)), piece_tokens(self.second)
        self.first = Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks={b: i for i, b in enumerate(self.bytes[0])}, special_tokens={})
        self.sizes = [np.fromiter(map(len, b), np.int64, len(b)) for b in self.bytes]
        self.written = [f"{i}{mark}" for i in range(max(map(len, self.bytes))) for mark in ",|;"]
        self.by_stretch = not any(b" " in b.lstrip(b" ") for b in self.bytes[1])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.shown: list[str | None] = []
        self.counts = np.zeros((0, 4), np.int64)  # of each stretch: tokens of both, groups, links
        self.pair_at, self.pair_counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, stretches: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """The ids of all stretches by each tokenizer, the stretch of each id, and which stretches both give back.

        Each stretch begins with a space, which the second tokenizer adds itself. The first one takes all
        as one text. Those that end in white space, which it would join with what follows, are moved to
        the end and stand alone.
        """
        loose = [s for s in stretches if s[-1].isspace()]
        stretches[:] = [s for s in stretches if not s[-1].isspace()] + loose
        a = [self.first.encode_ordinary("".join(stretches[: len(stretches) - len(loose)])), *map(self.first.encode_ordinary, loose)]
        b = self.second.encode([s[1:] for s in stretches], num_threads=1)
        ids = [np.fromiter(chain.from_iterable(x), np.int64, sum(map(len, x))) for x in (a, b)]
        whole = [s.encode() for s in stretches]
        ends = np.cumsum(np.fromiter(map(len, whole), np.int64, len(whole)))
        owners = [np.searchsorted(ends, np.cumsum(self.sizes[0][ids[0]]) - 1, side="right"), np.repeat(np.arange(len(b)), np.fromiter(map(len, b), np.int64, len(b)))]
        exact = np.ones(len(whole), bool)
        token = self.bytes[1].__getitem__
        if b"".join(map(token, ids[1].tolist())) != b"".join(whole):
            exact[:] = [b"".join(map(token, own)) == w for own, w in zip(b, whole)]
        return ids, owners, exact

    def _learn(self, stretches: list[str]) -> None:
        """Encode and align new stretches; one that the second tokenizer changes gets no tokens."""
        flat, owner, exact = self._encode(stretches)
        flat, owner = ([x[exact[o]] for x, o in zip(own, owner)] for own in (flat, owner))
        length = [size[ids] for size, ids in zip(self.sizes, flat)]
        end = [np.cumsum(x) for x in length]
        groups = coalesce(np.concatenate([e - x for e, x in zip(end, length)]), np.concatenate(end))
        groups = groups[: len(flat[0])], groups[len(flat[0]) :]
        n_groups = int(groups[0][-1]) + 1 if len(groups[0]) else 0
        of_group = np.zeros(n_groups, np.int64)
        of_group[groups[0]] = owner[0]
        n = np.stack([np.bincount(g, minlength=n_groups) for g in groups])
        per = [np.bincount(x, weights=w, minlength=len(stretches)).astype(np.int64) for x, w in ((owner[0], None), (owner[1], None), (of_group, None), (of_group, n[0] * n[1]))]

        (ga, a, ta), (gb, b, tb) = (_distinct(g, i) for g, i in zip(groups, flat))
        at, many = np.searchsorted(gb, ga), np.bincount(gb, minlength=n_groups)[ga] if len(ga) else ga
        other = _spans(at, many)
        pairs, times, of_pair = np.repeat(a, many) << 32 | b[other], np.repeat(ta, many) * tb[other], np.repeat(of_group[ga], many)
        pair_counts = np.bincount(of_pair, minlength=len(stretches))

        ids = np.concatenate(flat)
        both = np.concatenate(groups)
        order = np.argsort(both, kind="stable")  # the tokens of a group, those of the first tokenizer before the others
        side = (order >= len(flat[0])).astype(np.int64)
        more = np.append(both[order][1:] == both[order][:-1], False)[: len(order)]
        marks = np.where(more, np.where(np.append(side[1:], 0)[: len(order)] == side, 0, 1), 2)
        shown = list(map(self.written.__getitem__, (ids[order] * 3 + marks).tolist()))
        cuts = np.concatenate([[0], np.cumsum(per[0] + per[1])]).tolist()

        self.known.update(zip(stretches, range(len(self.known), len(self.known) + len(stretches))))
        self.shown += ["".join(shown[i:j]) if ok else None for i, j, ok in zip(cuts, cuts[1:], exact.tolist())]
        self.counts = np.concatenate([self.counts, np.stack(per, axis=1)])
        self.pair_at = np.concatenate([self.pair_at, len(self.pairs) + np.cumsum(pair_counts) - pair_counts])
        self.pair_counts = np.concatenate([self.pair_counts, pair_counts])
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        parts = [(_CUT.split(f" {t}") if self.by_stretch else [f" {t}"]) if t else [] for t in texts.to_pylist()]
        used = set(chain.from_iterable(parts))
        new = used - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self._forget()
            new = used
        if new:
            self._learn(sorted(new))
        counts, shown, pairs, times = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for own in parts:
            slots = list(map(self.known.__getitem__, own))
            groups = list(map(self.shown.__getitem__, slots))
            if not own or None in groups:
                counts.append(np.zeros(4, np.int64))
                shown.append("")
                pairs.append(pairs[0])
                times.append(times[0])
                continue
            slots = np.array(slots)
            counts.append(self.counts[slots].sum(axis=0))
            shown.append("".join(groups)[:-1])
            at = _spans(self.pair_at[slots], self.pair_counts[slots])
            distinct, which = np.unique(self.pairs[at], return_inverse=True)
            pairs.append(distinct)
            times.append(np.bincount(which, weights=self.times[at], minlength=len(distinct)).astype(np.int64))
        numbers = np.stack(counts) if counts else np.zeros((0, 4), np.int64)
        offsets = pa.array(np.cumsum([len(p) for p in pairs]), pa.int32())
        links = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times))], ["pair", "times"])
        return [*(pa.array(numbers[:, k]) for k in range(4)), pa.array(shown, pa.string()), pa.ListArray.from_arrays(offsets, links)]


_aligners: dict[int, Aligner] = {}


def align_tokens(documents: DataFrame, keep: Sequence[str], folder: str | None = None) -> DataFrame:
    """The columns `keep` of every document, and how its tokens by both tokenizers match.

    n_a, n_b, n_groups and n_links count tokens of either, groups, and links, repeats included. `groups`
    has the ids in order, such as `5,6|7;8|9,10`. `links` has each linked pair of ids once, as the first
    id times 2**32 plus the second, with the number of its links. A text that is null, empty or not the
    same as the joined tokens of either tokenizer has no tokens. Both tokenizers see a space before the
    text. `folder` holds the tokenizer files, by default it is TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, PIECE_VOCABULARY), "rb") as b:
        files = documents.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def prepare():
        key = hash(files.value)
        if key not in _aligners:
            _aligners[key] = Aligner(*files.value)
        return _aligners[key]

    return with_text_columns(documents, keep, "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<pair: long, times: long>>", prepare, batch_bytes=BATCH_BYTES)


def link_counts(aligned: DataFrame) -> DataFrame:
    """For each linked pair of ids, how many documents hold it, and whether no other pair of its first id has more."""
    counts = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def with_link_statistics(aligned: DataFrame) -> DataFrame:
    """Alignments with n_best, the links that are their first id's most usual, and count_sum over all links.

    These two replace the column `links`. Counts are sent to every task if there are no more than
    BROADCAST_PAIRS.
    """
    kept = [F.col(f"`{c}`") for c in aligned.columns if c not in ("links", "n_best", "count_sum")]
    rows = stored(aligned.select(F.monotonically_increasing_id().alias("id"), F.struct(*kept).alias("row"), "links"), "aligned-tokens")
    counts = stored(link_counts(rows), "link-counts")
    counts = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts
    sums = (
        rows.select("id", F.inline("links"))
        .join(counts, "pair")
        .groupBy("id")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    )
    none = F.lit(0).cast("long")
    return rows.join(sums, "id", "left").select("row.*", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"))
