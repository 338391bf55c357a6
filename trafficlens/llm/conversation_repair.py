"""Conversations repaired by the cheapest edits that give them a proper order of roles.

A proper conversation has an optional system message, then user and assistant in turn, or no message at
all. Messages can be kept, given another role or deleted, and empty ones inserted. All ways to edit a run
of messages form a lattice, with a node for each number of messages passed and each state of the order.
The cheapest way through is found by Dijkstra's search from both ends at once.

A long conversation is cut into segments that are solved apart, for each state at their ends, and then
joined. Sorting, solving and rewriting are spread over tasks by segment, not by conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored

SEGMENT = 512
#: What edits cost; a truncated message that is not deleted costs TRUNCATED besides.
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
#: The order of roles: at the start, after a system message, after a user's, after an assistant's.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\x0b\x0c\r"

Edit = tuple[int, int, int, str]


def _inserts() -> list[Edit]:
    return [(state, to, INSERT, "I") for (state, role), to in NEXT.items() if role in ROLES]


@lru_cache(None)
def _edits(code: str) -> list[Edit]:
    """State before, state after, cost and initial of all edits of a message.

    Its code is the initial of its role, x for any but the three known ones, in upper case if the message
    is truncated, or d if it has to be deleted.
    """
    edits = [(state, state, DELETE, "D") for state in range(4)]
    if code != "d":
        more = TRUNCATED * code.isupper()
        edits += [(state, to, more, "K") for (state, role), to in NEXT.items() if role == code.lower()]
        edits += [(state, to, REROLE + more, "R") for (state, role), to in NEXT.items() if role in ROLES]
    return edits


def cheapest_edits(codes: str, enter: int, leave: int) -> tuple[int, str] | None:
    """The least cost from one state to another over some messages, and the first in ASCII order of the cheapest edits.

    Among equal costs a heap gives the node with the fewest messages passed. Only keeping a message costs
    nothing, so all equally cheap ways into a node are known when it comes up.
    """
    ends = (0, enter), (len(codes), leave)
    labels = {ends[0]: (0, "")}, {ends[1]: (0, "")}
    heaps = [(0, 0, ends[0])], [(0, 0, ends[1])]
    settled: tuple[set, set] = set(), set()
    best = float("inf") if ends[0] != ends[1] else 0

    def moves(node: tuple[int, int], back: int) -> Iterator[tuple[tuple[int, int], int, str]]:
        at, state = node
        for edit in _inserts():
            if edit[back] == state:
                yield (at, edit[1 - back]), edit[2], edit[3]
        if 0 <= at - back < len(codes):
            for edit in _edits(codes[at - back]):
                if edit[back] == state:
                    yield (at + 1 - 2 * back, edit[1 - back]), edit[2], edit[3]

    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = int(heaps[1][0][0] < heaps[0][0][0])
        cost, _, node = heappop(heaps[back])
        if node in settled[back]:
            continue
        settled[back].add(node)
        audit = labels[back][node][1]
        for to, more, letter in moves(node, back):
            label = cost + more, letter + audit if back else audit + letter
            known = labels[back].get(to)
            if known is None or label < known:
                labels[back][to] = label
                if known is None or label[0] < known[0]:
                    heappush(heaps[back], (label[0], abs(to[0] - ends[back][0]), to))
            if to in labels[1 - back]:
                best = min(best, label[0] + labels[1 - back][to][0])

    found = [labels[0][ends[1]]] if ends[1] in settled[0] else []
    for node in settled[0]:
        for to, more, letter in moves(node, 0):
            if to in settled[1] and labels[0][node][0] + more + labels[1][to][0] == best:
                found.append((best, labels[0][node][1] + letter + labels[1][to][1]))
    return min(found, default=None)


@lru_cache(100_000)
def segment_ways(codes: str) -> list[tuple[int, int, int, str]]:
    """The cheapest edits of a segment between all states at its ends: enter, leave, cost, audit."""
    return [(enter, leave, *way) for enter in range(4) for leave in range(4) if (way := cheapest_edits(codes, enter, leave))]


def join_ways(segments: list[list[tuple[int, int, int, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """The cheapest way through all segments of a conversation: its cost, and each segment's first state and audit."""
    best = {0: (0, "", ())}
    for ways in segments:
        after: dict[int, tuple] = {}
        for enter, leave, cost, audit in ways:
            if enter in best:
                way = best[enter][0] + cost, best[enter][1] + audit, (best[enter][2], enter, audit)
                after[leave] = min(after.get(leave, way), way, key=lambda w: w[:2])
        best = after
    cost, _, path = min((best[s] for s in COMPLETE if s in best), key=lambda w: w[:2])
    parts = []
    while path:
        path, enter, audit = path
        parts.append((enter, audit))
    return cost, parts[::-1]


def segment_edits(codes: str, enter: int, audit: str) -> list[tuple[str, int | None, str | None]]:
    """For each edit its initial, the place of its message in the segment, and the new role if it gives one."""
    found, state, at = [], enter, 0
    for letter in audit:
        role = codes[at].lower() if letter == "K" else None if letter == "D" else "a" if state == 2 else "u"
        found.append((letter, None if letter == "I" else at, ROLES[role] if letter in "RI" else None))
        state = NEXT[state, role] if role else state
        at += letter != "I"
    return found


def _joined(parts: Column, field: str) -> Column:
    return F.array_join(F.transform(parts, lambda p: p[field]), "")


def ordered_messages(messages: DataFrame) -> DataFrame:
    """Messages with their position, by conversation and turn, and their first fault.

    Null turns come first; messages of one turn are ordered by role and text. A fault is blank (no text but
    white space), duplicate (role and text seen earlier in the conversation) or truncated (the last
    character that is no white space is none of . ! ?).
    """
    held = messages.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    held = held.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    same = F.md5(F.to_json(F.struct("conv_id", "role", "text")).cast("binary"))
    held = stored(held.select("*", F.monotonically_increasing_id().alias("position"), same.alias("same")), "messages")
    first = held.groupBy("same").agg(F.min("position").alias("first"))
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(end == "", "blank").when(F.col("position") > F.col("first"), "duplicate").when(~F.right(end, F.lit(1)).isin(*".!?"), "truncated")
    return held.join(first, "same").select("conv_id", "turn", "role", "text", "position", fault.alias("fault"))


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the messages of all repaired conversations.

    `messages` has conv_id, turn, role and text; other columns are ignored, and null roles and texts count
    as empty. The report has conv_id, gaps (turns missing between the first and the last), the faults
    blank, duplicate and truncated, illegal (neighbours whose roles don't follow one another), and cost
    and audit of the edits. Blank and duplicate messages are always deleted. The repaired messages have
    conv_id, role and text, and segment and step to order them by. Rows without conv_id are one conversation.
    """
    rows = stored(ordered_messages(messages), "faulty-messages").withColumn("segment", F.floor(F.col("position") / SEGMENT))
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    parts = F.array_sort(F.collect_list(F.struct("position", code.alias("code"), initial.alias("initial"))))
    segments = rows.groupBy("conv_id", "segment").agg(F.min("position").alias("first"), parts.alias("parts"))
    segments = segments.select("conv_id", "segment", "first", _joined(F.col("parts"), "code").alias("codes"), _joined(F.col("parts"), "initial").alias("initials"))

    ways = F.udf(segment_ways, "array<struct<enter: int, leave: int, cost: long, audit: string>>")
    join = F.udf(join_ways, "struct<cost: long, parts: array<struct<enter: int, audit: string>>>")
    solved = stored(segments.withColumn("ways", ways("codes")), "segments")
    whole = solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("segment", "first", "codes", "initials", "ways"))).alias("segments"))
    whole = stored(whole.withColumn("way", join(F.transform("segments", lambda s: s["ways"]))), "repairs")

    initials = _joined(F.col("segments"), "initials")
    edits = whole.select("conv_id", (F.length(initials) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"), "way.cost", _joined(F.col("way.parts"), "audit").alias("audit"))
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    counts = rows.groupBy("conv_id").agg(gaps.alias("gaps"), *faults)
    report = counts.join(edits.withColumnRenamed("conv_id", "own"), F.col("conv_id").eqNullSafe(F.col("own"))).drop("own")

    change = F.udf(segment_edits, "array<struct<edit: string, at: int, new_role: string>>")
    steps = whole.select("conv_id", F.inline(F.arrays_zip("segments", "way.parts"))).toDF("conv_id", "own", "part")
    steps = steps.select("conv_id", "own.segment", "own.first", F.posexplode(change("own.codes", "part.enter", "part.audit")).alias("step", "edit"))
    steps = steps.select("conv_id", "segment", "step", (F.col("first") + F.col("edit.at")).alias("position"), "edit.*").where("edit <> 'D'")
    changed = steps.where("at IS NOT NULL").join(rows.select("position", "role", "text"), "position")
    repaired = changed.select("conv_id", "segment", "step", F.coalesce("new_role", "role").alias("role"), "text")
    return report, repaired.union(steps.where("at IS NULL").select("conv_id", "segment", "step", F.col("new_role").alias("role"), F.lit("").alias("text")))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256, the digest in hexadecimal of each conversation's lines `role:text`.

    A digest needs its lines one after another, so a task reads them in order and holds one batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for key, line in zip(batch.column("conv_id"), batch.column("line").to_pylist()):
                if digest is None or key != last:
                    if digest is not None:
                        ids.append(last.as_py())
                        digests.append(digest.hexdigest())
                    last, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("conv_id").type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last.as_py()], last.type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    lines = repaired.select("conv_id", "segment", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "step")
    return lines.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
