"""Phrase collocations: runs of words that occur together more often than their parts suggest.

All runs of up to ``LONGEST`` words are counted with weighted acyclic automata. A count
transducer reads a phrase word by word and gives its number of occurrences. It is kept in
layers, one for each length: the arcs of a layer are sorted by the state they leave and by
their word, so arc number n leads to state n of the next layer.

1. Every task sorts the phrases of its texts and builds a transducer from them, slice by slice.
   It cuts the transducer at words that are the same for all tasks, so that each part
   covers one range of phrases in their order.
2. The parts of a range are united, which adds up the weights of equal paths. Frequent
   phrases and a transducer of them are what is left of a range.
3. A phrase is scored by its weakest cut in two. The first part lies on the phrase's own
   path. The rest is looked up by composing it with the transducer of the range it falls in.

Counts are exact. The cuts come from a sample of the texts and only balance the work.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.text import as_bytes, stored

#: Words in the longest phrase, and the language of texts without one.
LONGEST, UNKNOWN = 4, "und"

#: What each UTF-8 byte counts as: A-Z are lower-cased, tabs are spaces, and a byte that no text has ends a piece.
END = b"\xff"
PIECE_BYTES = bytes(255 if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)).lower()

#: Words that a task sorts together, about, and bytes of text it splits at once.
SLICE, SPLIT = 1 << 20, 1 << 20

#: Bytes of text for each range of phrases, and ranges at most.
RANGE_BYTES, RANGES = 1 << 24, 1 << 18

#: Phrases in the sample, at most and for each range, those taken of each text, and the bytes of a phrase that count.
SAMPLE, SAMPLED, TAKEN, CUT_BYTES = 1 << 20, 64, 8, 64

#: Arcs that are united together, about, and lookups of a range that are made together.
UNITED, LOOKUPS = 1 << 22, 1 << 20


def split_words(text: bytes):
    """Lists of the text's words, each piece ended by ``END``. Very long texts come in several lists."""
    text = text.translate(PIECE_BYTES)
    start = 0
    while start < len(text):
        end = text.find(END, start + SPLIT) + 1 or len(text)
        yield text[start:end].replace(END, b" \xff ").split()
        start = end
    yield [END]


@dataclass
class Layer:
    """Arcs of one layer: the state each one leaves, the number of its word, and its weight."""

    states: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


@dataclass
class Transducer:
    """Counts of phrases. ``words`` are sorted and numbered from 0; there are no equal arcs."""

    words: list[bytes]
    layers: list[Layer]

    def arcs(self, layer: int) -> np.ndarray:
        """One number for each arc of a layer, in ascending order."""
        return self.layers[layer].states * len(self.words) + self.layers[layer].labels

    def phrases(self, layer: int, arcs: np.ndarray) -> list[list[bytes]]:
        """The words on the paths that end with ``arcs``."""
        labels = []
        for held in self.layers[layer::-1]:
            labels.append(held.labels[arcs])
            arcs = held.states[arcs]
        return [[self.words[label] for label in path] for path in np.array(labels[::-1]).T.tolist()]

    def compose(self, phrases: list[list[bytes]]) -> list[int]:
        """Weight of each phrase: all phrases take one step after the other together."""
        number = {word: at for at, word in enumerate(self.words)}
        states, weights = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64)
        for layer, held in enumerate(self.layers):
            goes_on = np.flatnonzero([len(phrase) > layer for phrase in phrases])
            labels = np.array([number.get(phrases[i][layer], -1) for i in goes_on], np.int64)
            wanted, arcs = states[goes_on] * len(self.words) + labels, self.arcs(layer)
            at = np.searchsorted(arcs, wanted)
            met = (labels >= 0) & (states[goes_on] >= 0) & (at < len(arcs))
            met[met] = arcs[at[met]] == wanted[met]
            states[goes_on] = np.where(met, at, -1)
            weights[goes_on] = np.where(met, held.weights[np.where(met, at, 0)] if len(arcs) else 0, 0)
        return weights.tolist()


def count_phrases(codes: np.ndarray, vocabulary: dict[bytes, int]) -> Transducer:
    """The transducer of all phrases in a row of word codes. ``END`` has a code and is in no phrase."""
    words = sorted(vocabulary)  # END comes last
    rank = np.empty(len(words), np.int64)
    rank[np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))] = np.arange(len(words))
    labels = rank[codes]
    end, n = len(words) - 1, len(codes)
    bits = max(1, n.bit_length())
    state, layers = np.zeros(n, np.int64), []  # state of the path that starts at each position
    starts = np.arange(n)
    for length in range(LONGEST):
        starts = starts[starts + length < n]
        starts = starts[labels[starts + length] != end]
        arcs = state[starts] * len(words) + labels[starts + length]
        if 3 * bits < 64:  # sorting arcs together with their positions is faster where both fit into one number
            paths = arcs << bits | starts
            paths.sort()
            starts, arcs = paths & (1 << bits) - 1, paths >> bits
        else:
            order = np.argsort(arcs, kind="stable")
            starts, arcs = starts[order], arcs[order]
        first = np.concatenate([[True], arcs[1:] != arcs[:-1]])[: len(arcs)]
        at = np.flatnonzero(first)
        state[starts] = np.cumsum(first) - 1
        layers.append(Layer(arcs[at] // len(words), arcs[at] % len(words), np.diff(at, append=len(arcs))))
    return Transducer(words[:-1], layers)


def unite(parts: list[Transducer]) -> Transducer:
    """One transducer with the sums of all weights."""
    words = sorted(set().union(*(part.words for part in parts)))
    number = {word: at for at, word in enumerate(words)}
    renamed = [np.fromiter(map(number.__getitem__, part.words), np.int64, len(part.words)) for part in parts]
    states, layers = [np.zeros(1, np.int64)] * len(parts), []
    for layer in range(LONGEST):
        held = [part.layers[layer] for part in parts]
        arcs = [state[own.states] * len(words) + new[own.labels] for state, own, new in zip(states, held, renamed)]
        sizes = np.cumsum([len(own) for own in arcs])[:-1]
        found, place = np.unique(np.concatenate(arcs), return_inverse=True)
        weights = np.zeros(len(found), np.int64)
        np.add.at(weights, place, np.concatenate([own.weights for own in held]))
        states = np.split(place, sizes)
        layers.append(Layer(found // max(1, len(words)), found % max(1, len(words)), weights))
    return Transducer(words, layers)


def cut_places(counts: Transducer, cut: list[bytes]) -> list[tuple[int, int]]:
    """For each layer: the first arc on or behind the path to ``cut``, and the first arc not before ``cut``.

    They differ where the arc is on the path to ``cut`` and not its end.
    """
    places, state, on_path = [], 0, True
    for layer in range(LONGEST):
        arcs, label = counts.arcs(layer), 0
        if on_path and layer < len(cut):
            label = bisect_left(counts.words, cut[layer])
            on_path = label < len(counts.words) and counts.words[label] == cut[layer]
        wanted = state * len(counts.words) + label
        at = int(np.searchsorted(arcs, wanted))
        on_path = on_path and layer < len(cut) and at < len(arcs) and int(arcs[at]) == wanted
        places.append((at, at + (on_path and layer + 1 < len(cut))))
        state = at
    return places


def parts_of(counts: Transducer, cuts: list[list[bytes]]):
    """Cut a transducer in ranges: ``(number of the range, its transducer)`` for each one with phrases.

    A range starts with the path to its cut, so that every phrase has its first parts at hand.
    """
    places = [[(0, 0)] * LONGEST, *(cut_places(counts, cut) for cut in cuts), [(len(held.labels),) * 2 for held in counts.layers]]
    for number, (low, high) in enumerate(zip(places, places[1:])):
        if all(first >= end for (first, _), (_, end) in zip(low, high)):
            continue
        layers, before = [], 0
        for (first, _), (_, end), held in zip(low, high, counts.layers):
            layers.append(Layer(held.states[first:end] - before, held.labels[first:end], held.weights[first:end]))
            before = first
        used = np.unique(np.concatenate([held.labels for held in layers]))
        for held in layers:
            held.labels = np.searchsorted(used, held.labels)
        yield number, Transducer([counts.words[word] for word in used], layers)


def frozen(counts: Transducer) -> dict:
    """A transducer as values of a row. Arcs are stored byte by byte, as high bytes are mostly 0."""
    arcs = np.concatenate([[np.diff(held.states, prepend=0), held.labels, held.weights] for held in counts.layers], axis=1)
    planes = np.ascontiguousarray(arcs.astype("<i8").view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1))
    compressor = zstandard.ZstdCompressor(level=1)
    sizes = [len(held.labels) for held in counts.layers]
    return {"sizes": sizes, "words": compressor.compress(b" ".join(counts.words)), "arcs": compressor.compress(planes.tobytes())}


def thawed(row: dict) -> Transducer:
    """The transducer that :func:`frozen` was given."""
    decompressor = zstandard.ZstdDecompressor()
    planes = np.frombuffer(decompressor.decompress(row["arcs"]), np.uint8).reshape(3, 8, -1)
    arcs = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[..., 0]
    layers = [Layer(np.cumsum(part[0]), part[1], part[2]) for part in np.split(arcs, np.cumsum(row["sizes"])[:-1], axis=1)]
    return Transducer(decompressor.decompress(row["words"]).split(b" "), layers)


def frequent(counts: Transducer, least: int) -> Transducer:
    """The transducer of the phrases with a count of ``least`` or more. Their first parts are among them."""
    layers, number = [], np.zeros(1, np.int64)
    for held in counts.layers:
        kept = np.flatnonzero(held.weights >= least)
        layers.append(Layer(number[held.states[kept]], held.labels[kept], held.weights[kept]))
        number = np.cumsum(held.weights >= least) - 1
    return Transducer(counts.words, layers)


# --------------------------------------------------------------------------- the corpus


def sampled_cuts(texts: DataFrame) -> dict[str, list[list[bytes]]]:
    """For each language, the phrases at which its phrases are cut in ranges of about equal size.

    They are quantiles of a sample of at most ``SAMPLE`` phrases. Equal phrases count once, as
    they do in a transducer.
    """
    size = texts.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    ranges = min(RANGES, size.bytes // RANGE_BYTES + 1)
    if ranges == 1:
        return {}

    def run(batches):
        for batch in batches:
            rows = []
            for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                words = text.translate(PIECE_BYTES).replace(END, b" ").split()
                starts = range(0, len(words), -(-len(words) // TAKEN) or 1)
                rows += [(lang, b" ".join(words[start : start + LONGEST])[:CUT_BYTES]) for start in starts]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.string(), pa.binary()))], ["lang", "phrase"])

    share = min(1.0, min(SAMPLE, SAMPLED * ranges) / TAKEN / size.rows)
    rows = texts.sample(share, seed=1).mapInArrow(run, "lang string, phrase binary").distinct().collect()
    phrases = sorted((row.lang, bytes(row.phrase).split()) for row in rows)
    cuts = defaultdict(list)
    for number in range(1, ranges):
        if phrases:
            lang, phrase = phrases[number * len(phrases) // ranges]
            if not cuts[lang] or cuts[lang][-1] != phrase:
                cuts[lang].append(phrase)
    return dict(cuts)


def shard_transducers(texts: DataFrame, cuts) -> DataFrame:
    """``(lang, range, sizes, words, arcs)``: the parts of every task's transducers."""

    def rows(lang, codes, vocabulary):
        counts = count_phrases(np.array(codes, np.int64), vocabulary)
        records = [{"lang": lang, "range": number, **frozen(part)} for number, part in parts_of(counts, cuts.value.get(lang, []))]
        kinds = {"lang": pa.string(), "range": pa.int32(), "sizes": pa.list_(pa.int64()), "words": pa.binary(), "arcs": pa.binary()}
        return pa.RecordBatch.from_pylist(records, schema=pa.schema(kinds))

    def run(batches):
        held, size = {}, 0  # codes and vocabulary of each language
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                for words in split_words(text):
                    if lang not in held:
                        held[lang] = [], (vocabulary := defaultdict())
                        vocabulary.default_factory = vocabulary.__len__  # a new word takes the next code
                    codes, vocabulary = held[lang]
                    codes.extend(map(vocabulary.__getitem__, words))
                    size += len(words)
                    if size >= SLICE and words[-1] == END:
                        yield from (rows(name, *own) for name, own in held.items())
                        held, size = {}, 0
        yield from (rows(name, *own) for name, own in held.items())

    return texts.mapInArrow(run, "lang string, range int, sizes array<long>, words binary, arcs binary")


def united_ranges(parts: DataFrame, cuts, least: int) -> DataFrame:
    """``(lang, range, n, sizes, words, arcs, phrases)``: what is frequent in each range.

    ``n`` counts the words of the range. ``phrases`` lists its frequent phrases of several
    words, with the counts of their first parts and the ranges that hold their rests.
    """
    phrase = pa.struct({"phrase": pa.string(), "a": pa.int64(), "firsts": pa.list_(pa.int64()), "rests": pa.list_(pa.int32())})
    kinds = {"lang": pa.string(), "range": pa.int32(), "n": pa.int64(), "sizes": pa.list_(pa.int64()), "words": pa.binary(), "arcs": pa.binary()}

    def run(key, table):
        lang, number = (value.as_py() for value in key)
        waiting, arcs, limit = [], 0, UNITED
        for start in range(table.num_rows):
            waiting.append(thawed(table.slice(start, 1).to_pylist()[0]))
            arcs += len(waiting[-1].words) + sum(len(held.labels) for held in waiting[-1].layers)
            if arcs > limit:
                waiting = [unite(waiting)]
                arcs = sum(len(held.labels) for held in waiting[0].layers)
                limit = max(UNITED, 2 * arcs)
        counts = unite(waiting)
        own_cuts = cuts.value.get(lang, [])
        first = own_cuts[number - 1] if number else []
        n = int(counts.layers[0].weights[cut_places(counts, first)[0][1] :].sum())
        counts = frequent(counts, least)
        phrases = []
        for layer, (_, start) in enumerate(cut_places(counts, first)[1:], 1):
            held = counts.layers[layer]
            arcs = np.arange(start, len(held.labels))
            firsts, states = [], held.states[arcs]
            for before in counts.layers[layer - 1 :: -1]:
                firsts.append(before.weights[states])
                states = before.states[states]
            for words, a, own in zip(counts.phrases(layer, arcs), held.weights[arcs].tolist(), np.array(firsts[::-1]).T.tolist()):
                rests = [bisect_right(own_cuts, words[at:]) for at in range(1, len(words))]
                phrases.append({"phrase": b" ".join(words).decode(), "a": a, "firsts": own, "rests": rests})
        record = {"lang": lang, "range": number, "n": n, **frozen(counts), "phrases": phrases}
        return pa.Table.from_pylist([record], schema=pa.schema(kinds | {"phrases": pa.list_(phrase)}))

    schema = "lang string, range int, n long, sizes array<long>, words binary, arcs binary, "
    schema += "phrases array<struct<phrase string, a long, firsts array<long>, rests array<int>>>"
    return parts.groupBy("lang", "range").applyInArrow(run, schema)


def scored_cuts(ranges: DataFrame, scale: int, covered: int) -> DataFrame:
    """``(lang, phrase, k, a, l, r, score, inside)`` for every cut of a frequent phrase after ``k`` words.

    ``inside`` lists those parts that seldom occur without the phrase: at least ``covered``
    percent of their occurrences are in it.
    """
    names = ["lang", "phrase", "k", "a", "l", "r", "score", "inside"]
    kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 4, pa.list_(pa.string())]

    def run(lookups, transducers):
        columns = [[] for _ in names]
        if transducers.num_rows:
            counts = thawed(transducers.slice(0, 1).to_pylist()[0])
            rows = lookups.select(["lang", "phrase", "k", "a", "l"]).to_pylist()
            parts = [(words[: row["k"]], words[row["k"] :]) for row in rows for words in [row["phrase"].split(" ")]]
            for row, (first, rest), r in zip(rows, parts, counts.compose([[word.encode() for word in rest] for _, rest in parts])):
                a, l = row["a"], row["l"]
                # longer parts are inside by way of the parts in between
                inside = [" ".join(part) for part, n, other in ((first, l, rest), (rest, r, first)) if len(part) > 1 == len(other) and 100 * a >= covered * n]
                for column, value in zip(columns, (row["lang"], row["phrase"], row["k"], a, l, r, scale * a // (l + r), inside)):
                    column.append(value)
        return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    phrases = ranges.select("lang", F.explode("phrases").alias("own"))
    lookups = phrases.select("lang", "own.phrase", "own.a", "own.firsts", F.posexplode("own.rests").alias("at", "range")).select(
        "lang", "range", "phrase", (F.col("at") + 1).alias("k"), "a", F.col("firsts")[F.col("at")].alias("l")
    )
    slices = lookups.groupBy("lang", "range").agg(F.ceil(F.count("*") / LOOKUPS).cast("int").alias("slices"))
    lookups = lookups.join(slices, ["lang", "range"]).withColumn("slice", F.pmod(F.xxhash64("phrase"), "slices").cast("int")).drop("slices")
    transducers = ranges.select("lang", "range", "sizes", "words", "arcs").join(slices, ["lang", "range"])
    transducers = transducers.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    transducers = transducers.toDF(*transducers.columns)  # columns of its own, as both sides come from ``ranges``
    keys = ["lang", "range", "slice"]
    schema = "lang string, phrase string, k int, a long, l long, r long, score long, inside array<string>"
    return lookups.groupBy(*keys).cogroup(transducers.groupBy(*keys)).applyInArrow(run, schema)


def mine_phrases(
    documents: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    least: int = 30,
    top: int = 2000,
    scale: int = 2_000_000,
    covered: int = 80,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    A phrase has two to ``LONGEST`` words within a piece of text between punctuation marks or
    line ends, and occurs ``a`` times, at least ``least``. Cut in two parts that occur ``l`` and
    ``r`` times, it scores ``scale * a / (l + r)``, rounded down, at the cut where that is least.
    Phrases that occur inside a longer one ``covered`` percent of the time are left out. ``n``
    counts the language's words. NULL texts are empty, and a NULL language is ``UNKNOWN``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_column).alias("text"))
    cuts = spark.sparkContext.broadcast(sampled_cuts(texts))
    ranges = stored(spark, united_ranges(shard_transducers(texts, cuts), cuts, least), "phrase-ranges")
    scored = stored(spark, scored_cuts(ranges, scale, covered), "phrase-cuts")
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")
    inside = scored.select("lang", F.explode("inside").alias("phrase"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = weakest.join(inside, ["lang", "phrase"], "left_anti").withColumn("rank", place).where(F.col("rank") <= top)
    words = ranges.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
