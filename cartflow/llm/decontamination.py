"""Benchmark decontamination: document words that repeat passages of benchmark items.

An item is looked for in windows of ``window`` words (a shorter item is one window). A
window is a set of short word shingles, and a document that contains the window contains
every one of them. So one shingle is enough to find all candidates, and the rarest one
in the corpus finds the fewest (prefix filtering: at full containment the necessary
prefix is one element). Where a document has that shingle, the window can start at one
position only. Positions too near the document's ends are ruled out, and the window is
compared there word by word.

Benchmark items are the query set. They are held against all documents in blocks, whose
size in words bounds what is sent to the executors; more items mean more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.llm.text import as_bytes, stored

#: What each UTF-8 byte counts as: a-z, 0-9 and non-ASCII bytes are parts of words, A-Z are lower-cased, the rest separates words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Words in a shingle.
SHINGLE = 3

#: Words of benchmark items in a block, about.
BLOCK_WORDS = 500_000

#: Document words that a task looks at together.
SLICE_WORDS = 1 << 20


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Windows:
    """The windows of a block of items, as numbers.

    ``codes`` numbers the block's words from 1. ``words`` has a row of word codes for each
    distinct window, padded with 0, and ``lengths`` their number. ``items`` lists the items
    (positions in ``item_ids``) of window w from ``item_at[w]`` to ``item_at[w + 1]``.
    """

    codes: dict[bytes, int]
    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_at: np.ndarray
    item_ids: list


def make_windows(items: list[tuple[object, bytes]], window: int) -> Windows:
    codes: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set[int]] = {}
    for number, (_, text) in enumerate(items):
        own = [codes.setdefault(word, len(codes) + 1) for word in words_of(text)]
        for start in range(max(1, len(own) - window + 1) if own else 0):
            holders.setdefault(tuple(own[start : start + window]), set()).add(number)
    words = np.zeros((len(holders), window), np.int64)
    for row, own in enumerate(holders):
        words[row, : len(own)] = own
    at = np.concatenate([[0], np.cumsum([len(held) for held in holders.values()])]).astype(np.int64)
    numbers = np.array([number for held in holders.values() for number in sorted(held)], np.int64)
    return Windows(codes, words, (words > 0).sum(axis=1), numbers, at, [item for item, _ in items])


def shingle_keys(codes: np.ndarray, width: int) -> np.ndarray:
    """One number for each run of ``width`` codes; -1 where a code is 0, a word that no item has.

    Beyond 2**20 codes different shingles can share a number, which adds candidates but loses none.
    """
    count = max(0, codes.shape[-1] - width + 1)
    key = np.zeros(codes.shape[:-1] + (count,), np.int64)
    known = np.ones(key.shape, bool)
    for offset in range(width):
        part = codes[..., offset : offset + count]
        key = (key << 20) ^ part
        known &= part > 0
    return np.where(known, key & (1 << 62) - 1, -1)


def _count_shingles(documents: DataFrame, windows: Windows) -> dict[tuple[int, int], int]:
    """How often each shingle of the windows occurs in all documents."""
    wanted = _window_shingles(windows)
    widths = sorted(wanted)
    keys = {width: np.unique(wanted[width][wanted[width] >= 0]) for width in widths}
    sent = documents.sparkSession.sparkContext.broadcast((windows.codes, keys))

    def run(batches):
        codes, keys = sent.value
        total = {width: np.zeros(len(keys[width]), np.int64) for width in widths}
        for batch in batches:
            for own, _ in _encoded(as_bytes(batch.column(0)), codes):
                for width in widths:
                    found = shingle_keys(own, width)
                    found = found[found >= 0]
                    at = np.minimum(np.searchsorted(keys[width], found), len(keys[width]) - 1)
                    total[width] += np.bincount(at[keys[width][at] == found], minlength=len(keys[width]))
        for width in widths:
            seen = total[width] > 0
            columns = [pa.array(np.full(seen.sum(), width)), pa.array(keys[width][seen]), pa.array(total[width][seen])]
            yield pa.RecordBatch.from_arrays(columns, ["width", "shingle", "n"])

    counts = documents.select(documents.columns[-1]).mapInArrow(run, "width long, shingle long, n long")
    counts = counts.groupBy("width", "shingle").agg(F.sum("n").alias("n"))
    return {(row.width, row.shingle): row.n for row in counts.collect()}  # at most one row per shingle of the block


def _window_shingles(windows: Windows) -> dict[int, np.ndarray]:
    """The windows' shingles by width: ``SHINGLE`` words, or the whole of a shorter window."""
    out = {}
    for width in range(1, SHINGLE + 1):
        of = windows.lengths >= SHINGLE if width == SHINGLE else windows.lengths == width
        if of.any():
            keys = shingle_keys(windows.words, width)
            out[width] = np.where(of[:, None], keys, -1)
    return out


def _encoded(texts: list[bytes], codes: dict[bytes, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word codes of many texts at once, and the place of each text's first word.

    A 0 follows every text, so no shingle or window reaches into the next one. The last
    place is the end of all.
    """
    own, lengths = [], [0]
    for number, text in enumerate(texts):
        words = words_of(text)
        own.append(np.fromiter(map(codes.get, words, repeat(0)), np.int64, len(words)))
        own.append(np.zeros(1, np.int64))
        lengths.append(len(words) + 1)
        if sum(lengths) > SLICE_WORDS or number == len(texts) - 1:
            yield np.concatenate(own), np.cumsum(lengths)
            own, lengths = [], [0]


@dataclass(frozen=True)
class Prefixes:
    """For each width, the windows' rarest shingles in order, with the window and the shingle's place in it."""

    by_width: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _rarest(windows: Windows, counts: dict[tuple[int, int], int]) -> Prefixes:
    out = {}
    for width, keys in _window_shingles(windows).items():
        distinct, at = np.unique(keys, return_inverse=True)
        rarity = np.array([np.inf if key < 0 else counts.get((width, int(key)), 0) for key in distinct])[at.reshape(keys.shape)]
        rows = np.flatnonzero((keys >= 0).any(axis=1))
        place = rarity[rows].argmin(axis=1)
        key = keys[rows, place]
        occurs = rarity[rows, place] > 0  # a window with a shingle that no document has is in none
        order = np.argsort(key[occurs], kind="stable")
        out[width] = (key[occurs][order], rows[occurs][order], place[occurs][order])
    return Prefixes(out)


def find_windows(own: np.ndarray, windows: Windows, prefixes: Prefixes) -> tuple[np.ndarray, np.ndarray]:
    """``(start, window)`` of every occurrence of a window in word codes."""
    starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for width, (keys, rows, places) in prefixes.by_width.items():
        shingles = shingle_keys(own, width)
        position = np.flatnonzero(shingles >= 0)
        first = np.searchsorted(keys, shingles[position], "left")
        count = np.searchsorted(keys, shingles[position], "right") - first
        position, first, count = position[count > 0], first[count > 0], count[count > 0]
        for at in range(0, len(position), 4096):  # bounds the candidates that are open at once
            n = count[at : at + 4096]
            entry = np.repeat(first[at : at + 4096] - np.cumsum(n) + n, n) + np.arange(n.sum())
            start = np.repeat(position[at : at + 4096], n) - places[entry]
            window = rows[entry]
            inside = (start >= 0) & (start + windows.lengths[window] <= len(own))
            start, window = start[inside], window[inside]
            offsets = np.arange(windows.words.shape[1])
            expected = windows.words[window]
            same = (own[np.minimum(start[:, None] + offsets, len(own) - 1)] == expected) | (expected == 0)
            equal = same.all(axis=1)
            starts.append(start[equal])
            found.append(window[equal])
    return np.concatenate(starts), np.concatenate(found)


def benchmark_hits(
    documents: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``(id, n_words, n_hit, item_ids)``: document words covered by windows of benchmark items.

    Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased.
    ``n_hit`` counts each word once however many windows cover it, and ``item_ids`` are the
    items found, sorted as strings. Texts that are NULL or have no words hit nothing, an
    item without words is in no document, and one without an id counts under an empty text.
    Rows with the same id and text are one document.
    """
    spark = documents.sparkSession
    documents = documents.select(id_column, text_column)
    sized = items.select(item_id_column, item_text_column).where(F.col(item_text_column).isNotNull())
    n_words = sized.select(F.sum(F.regexp_count(item_text_column, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    blocks = n_words // block_words + 1
    schema = T.StructType(
        [
            documents.schema[id_column],
            T.StructField("text_key", T.LongType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("spans", T.ArrayType(T.LongType())),
            T.StructField("item_ids", T.ArrayType(T.StringType())),
        ]
    )
    found = None
    for block in range(blocks):
        members = sized.where(F.pmod(F.xxhash64(item_id_column, item_text_column), F.lit(blocks)) == block).collect()
        windows = make_windows([(row[0], row[1].encode()) for row in members], window)
        if found is not None and not len(windows.words):
            continue
        counts = _count_shingles(documents, windows) if len(windows.words) else {}
        hits = _block_hits(documents, windows, _rarest(windows, counts), schema)
        found = hits if found is None else found.unionByName(stored(spark, hits.where(F.size("item_ids") > 0), "benchmark-hits"))
    # sets, as repeated rows bring the same spans and items each time
    merged = found.groupBy(id_column, "text_key").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_set("spans")).alias("spans"),
        F.flatten(F.collect_set("item_ids")).alias("item_ids"),
    )
    return merged.select(
        id_column, "n_words", covered("spans").alias("n_hit"), F.array_sort(F.array_distinct("item_ids")).alias("item_ids")
    )


def covered(spans: str):
    """Words covered by spans, each given as ``start << 32 | end``, that may overlap."""
    start, end = (lambda span: F.shiftright(span, 32)), (lambda span: span.bitwiseAND(F.lit((1 << 32) - 1)))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        F.array_sort(spans),
        zero,
        lambda total, span: F.struct(
            (total["n"] + F.greatest(F.lit(0).cast("long"), end(span) - F.greatest(start(span), total["end"]))).alias("n"),
            F.greatest(total["end"], end(span)).alias("end"),
        ),
        lambda total: total["n"],
    )


def _block_hits(documents: DataFrame, windows: Windows, prefixes: Prefixes, schema: T.StructType) -> DataFrame:
    """Per document: number of words, covered spans, and the ids of the items found."""
    sent = documents.sparkSession.sparkContext.broadcast((windows, prefixes))
    id_column, text_column = documents.columns

    def run(batches):
        windows, prefixes = sent.value
        for batch in batches:
            n_words, spans, items = [], [], []
            for own, places in _encoded(as_bytes(batch.column(2)), windows.codes):
                start, window = find_windows(own, windows, prefixes)
                hit = np.zeros(len(own) + 1, np.int64)
                np.add.at(hit, start, 1)
                np.add.at(hit, start + windows.lengths[window], -1)
                edges = np.flatnonzero(np.diff((np.cumsum(hit) > 0).astype(np.int8), prepend=0, append=0))
                text = np.searchsorted(places, edges[::2], "right") - 1
                own_spans, held = {}, {}
                for at, first, end in zip(text.tolist(), edges[::2].tolist(), edges[1::2].tolist()):
                    own_spans.setdefault(at, []).append(first - int(places[at]) << 32 | end - int(places[at]))
                in_text = np.unique(np.stack([np.searchsorted(places, start, "right") - 1, window]), axis=1)
                for at, w in in_text.T.tolist():
                    held.setdefault(at, set()).update(windows.items[windows.item_at[w] : windows.item_at[w + 1]].tolist())
                n_words += (np.diff(places) - 1).tolist()
                spans += [own_spans.get(at, []) for at in range(len(places) - 1)]
                items += [["" if (item := windows.item_ids[i]) is None else str(item) for i in held.get(at, ())] for at in range(len(places) - 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(n_words, pa.int64()),
                    pa.array(spans, pa.list_(pa.int64())),
                    pa.array(items, pa.list_(pa.string())),
                ],
                schema.names,
            )

    return documents.select(id_column, F.xxhash64(text_column).alias("text_key"), text_column).mapInArrow(run, schema)
