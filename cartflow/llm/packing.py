"""Packing documents into training sequences of fixed length.

Documents longer than a sequence are cut into whole sequences and one shorter first piece.
Putting the short pieces into as few sequences as possible is bin packing with few distinct
sizes, since no piece is longer than a sequence: the plan needs only the number of pieces of
each length, and is made by linear grouping.

1. Large pieces, in order of length, are cut into groups of equal number, and every length
   counts as the longest of its group.
2. For these few sizes, a linear program over configurations (multisets of sizes that fit
   into a sequence) finds how often to use each one. Configurations are generated when they
   improve the solution.
3. Actual pieces take the places of their size, which leaves more room; the last place of a
   sequence goes to the longest piece that fits there.
4. Small pieces, and the few large ones that rounding down the solution leaves over, go
   where they fit best, longest first.

The plan is a list of runs: pieces of one length with consecutive numbers that lie in
consecutive sequences. Spark numbers the pieces of each length and joins them to the runs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.llm.text import as_bytes, stored
from cartflow.llm.token_store import shared_encoder

#: Groups of large pieces, and the part of a sequence from which a piece is large.
GROUPS, LARGE = 64, 1 / 8

#: Shares of the solution for large pieces that are tried, and how far it may be from the optimum.
SHARES, GAP = (1, 0.9, 0.7, 0.5, 0.3, 0.1), 1e-3

#: Texts that are encoded together.
ENCODED = 512


# --------------------------------------------------------------------------- the plan


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[tuple[int, ...], float]]:
    """Configurations of ``sizes``, and how often each is used to hold ``demand`` pieces of every size.

    A configuration says how many pieces of each size share a sequence. The fractional numbers
    of uses solve the linear program for the fewest sequences, by the simplex method: a
    knapsack over the sizes' current worth finds the configuration that improves it most.
    """
    n = len(sizes)
    basis = np.diag([capacity // size for size in sizes]).astype(float)
    uses = np.array(demand, float) / np.diag(basis)
    while True:
        worth = np.linalg.solve(basis.T, np.ones(n))
        best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        sized, least = np.array(sizes), min(sizes)
        for room in range(least, capacity + 1):
            fitting = np.flatnonzero(sized <= room)
            values = best[room - sized[fitting]] + worth[fitting]
            top = int(values.argmax())
            if values[top] > best[room - 1] + 1e-12:
                best[room], last[room] = values[top], fitting[top]
            else:
                best[room] = best[room - 1]
        if best[capacity] <= 1 + GAP:
            return [(tuple(map(int, basis[:, k].round())), float(uses[k])) for k in range(n)]
        new, room = np.zeros(n), capacity
        while room >= least:
            if last[room] < 0 or best[room] == best[room - 1]:
                room -= 1
            else:
                new[last[room]] += 1
                room -= sizes[last[room]]
        step = np.linalg.solve(basis, new)
        ratios = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf)
        leaving = int(ratios.argmin())
        uses = np.maximum(uses - ratios[leaving] * step, 0)
        uses[leaving] = ratios[leaving]
        basis[:, leaving] = new


@dataclass(frozen=True)
class Run:
    """Pieces of ``length`` tokens with the numbers from ``first`` on, ``each`` to a sequence.

    They fill ``count`` sequences from number ``sequence`` on, starting at token ``offset``.
    """

    length: int
    first: int
    each: int
    count: int
    sequence: int
    offset: int


@dataclass
class Plan:
    """Sequences that hold the same lengths, by the room that is left in them."""

    capacity: int
    runs: list[Run] = field(default_factory=list)
    used: dict[int, int] = field(default_factory=lambda: defaultdict(int))  # pieces placed, by length
    rooms: list[int] = field(default_factory=list)  # in ascending order
    alike: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))  # (first sequence, count) by room
    sequences: int = 0

    def _keep(self, sequence: int, count: int, room: int) -> None:
        if count and room:
            if not self.alike[room]:
                insort(self.rooms, room)
            self.alike[room].append((sequence, count))

    def _take(self, room: int) -> tuple[int, int]:
        taken = self.alike[room].pop()
        if not self.alike[room]:
            self.rooms.remove(room)
        return taken

    def _put(self, length: int, each: int, sequence: int, count: int, room: int) -> None:
        self.runs.append(Run(length, self.used[length], each, count, sequence, self.capacity - room))
        self.used[length] += each * count

    def open(self, count: int, parts: list[tuple[int, int]]) -> None:
        """Start ``count`` sequences, each with ``each`` pieces for every ``(length, each)`` of ``parts``."""
        room = self.capacity
        for length, each in parts:
            self._put(length, each, self.sequences, count, room)
            room -= length * each
        self._keep(self.sequences, count, room)
        self.sequences += count

    def best_fit(self, length: int, n: int) -> None:
        """Place ``n`` pieces one after the other, each where the least room is left that is enough."""
        while n:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                each = min(n, self.capacity // length)
                self.open(n // each, [(length, each)])
                n %= each
                continue
            room = self.rooms[at]
            sequence, count = self._take(room)
            each = min(n, room // length)
            full = min(count, n // each)
            self._put(length, each, sequence, full, room)
            self._keep(sequence, full, room - each * length)
            self._keep(sequence + full, count - full, room)
            n -= each * full


def group_sizes(counts: dict[int, int], groups: int) -> dict[int, int]:
    """Cut the pieces, longest first, into ``groups`` of equal number: the pieces that count as each group's longest.

    No more different lengths than groups stay as they are.
    """
    if len(counts) <= groups:
        return dict(counts)
    total, seen, out = sum(counts.values()), 0, defaultdict(int)
    edges = [total * number // groups for number in range(groups + 1)]
    size = None
    for length in sorted(counts, reverse=True):
        for start, end in zip(edges, edges[1:]):
            taken = min(end, seen + counts[length]) - max(start, seen)
            if taken > 0:
                size = length if seen <= start else size
                out[size] += taken
        seen += counts[length]
    return dict(out)


def plan_packing(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> Plan:
    """Where pieces go, from the number of pieces of each length up to ``capacity``.

    The sizes of a group are rounded up, so the last sequences of the solution would hold less
    than they could. Best fit takes over at the point of ``SHARES`` that needs the fewest.
    """
    large = {length: n for length, n in counts.items() if n and LARGE * capacity < length < capacity}
    demand = group_sizes(large, groups)
    sizes = sorted(demand, reverse=True)
    solution = configurations(sizes, [demand[size] for size in sizes], capacity) if sizes else []
    uses = [([size for size, each in zip(sizes, configuration) for _ in range(each)], n) for configuration, n in sorted(solution, reverse=True)]
    plans = (_packed(counts, [(places, int(share * n + 1e-6)) for places, n in uses], large, capacity) for share in SHARES)
    return min(plans, key=lambda plan: plan.sequences)


def _packed(counts: dict[int, int], uses: list[tuple[list[int], int]], large: dict[int, int], capacity: int) -> Plan:
    """Use each configuration so many times, then place what is left where it fits best."""
    plan, lengths, left = Plan(capacity), sorted(large), dict(large)
    for places, count in uses:
        while count and (parts := _substitute(places, lengths, left, capacity)):
            alike = min(count, *(left[length] // each for length, each in parts.items()))
            plan.open(alike, list(parts.items()))
            for length, each in parts.items():
                left[length] -= each * alike
                if not left[length]:
                    lengths.remove(length)
            count -= alike
    for length in sorted(counts, reverse=True):
        plan.best_fit(length, counts[length] - plan.used[length])
    return plan


def _substitute(places: list[int], lengths: list[int], left: dict[int, int], capacity: int) -> dict[int, int]:
    """Actual lengths for the places of a configuration, and how many of each; none if they run out.

    Every place takes the longest piece that its size allows. The last one may take a longer
    piece, since the others left room.
    """
    parts: dict[int, int] = defaultdict(int)
    room = capacity
    for number, size in enumerate(places, 1):
        at = bisect_right(lengths, room if number == len(places) else size) - 1
        while at >= 0 and parts.get(lengths[at], 0) == left[lengths[at]]:
            at -= 1
        if at < 0:
            return {}
        parts[lengths[at]] += 1
        room -= lengths[at]
    return parts


# --------------------------------------------------------------------------- the corpus


def token_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, piece, start, length, ids)`` of every document, stored: its tokens in pieces of up to ``capacity``.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers, and ``start``
    counts those of the document before them. ``end_id`` follows each document; a NULL text is
    empty. Only the first piece is shorter. ``task`` and ``number`` number the pieces of a length.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    names = ["piece", "start", "length", "ids", "task", "number"]
    schema = T.StructType([documents.schema[id_column], *T.StructType.fromDDL("piece int, start long, length long, ids binary, task int, number long")])

    def run(batches):
        encoder = shared_encoder(model.value)
        task, met = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, ENCODED):
                part = batch.slice(first, ENCODED)
                texts = [text.decode() for text in as_bytes(part.column(1))]
                owner, rows = [], []
                for document, encoded in enumerate(encoder.encode(texts)):
                    ids = np.append(encoded, np.uint32(end_id)).astype("<u4")
                    start, end = 0, len(ids) % capacity or capacity
                    for piece in range(-(-len(ids) // capacity)):
                        owner.append(document)
                        rows.append((piece, start, end - start, ids[start:end].tobytes(), task, int(met[end - start])))
                        met[end - start] += 1
                        start, end = end, end + capacity
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner)), *columns], [id_column, *names])

    return stored(spark, documents.select(id_column, text_column).mapInArrow(run, schema), "pieces")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each one is packed into and its ``offset`` there.

    Sequences are filled from 0 without gaps. The driver sees the number of pieces of each
    length, and the plan that is sent back has a few runs for each length.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    total = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = [(run.length, run.first, run.first + run.each * run.count, run.each, run.sequence, run.offset) for run in plan_packing(total, capacity).runs]
    runs = spark.createDataFrame(runs, "run_length long, run_first long, run_end long, each long, run_sequence long, run_offset long")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    starts = counts.withColumn("before", before).groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("starts"))
    numbered = pieces.join(starts, "task").withColumn("place", F.col("number") + F.col("starts")[F.col("length")])
    in_run = (F.col("length") == F.col("run_length")) & (F.col("place") >= F.col("run_first")) & (F.col("place") < F.col("run_end"))
    step = F.col("place") - F.col("run_first")
    return numbered.join(F.broadcast(runs), in_run).select(
        *[column for column in pieces.columns if column not in ("task", "number")],
        (F.col("run_sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
        (F.col("run_offset") + step % F.col("each") * F.col("length")).alias("offset"),
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, length, ids)``: the sequences themselves, from packed pieces with their ``ids``."""
    parts = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return parts.select("sequence_id", "length", joined.alias("ids"))
