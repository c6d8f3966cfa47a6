"""Per-document sums of a value that every distinct token has.

Values are worked out once per distinct token of the corpus and joined to the tokens'
frequencies in each document. Frequent tokens, which make up most of any text, are
joined inside the tasks that read the texts: those that are at least one in ``FREQUENT``
of all, of which there are at most that many, with a total length of at most that many
average tokens; and, down to a number of occurrences that at most ``FREQUENT`` tokens
reach, those of up to ``SHORT`` bytes. All other tokens go through a shuffled equality
join. None of them can be a hot key, as each is rarer than one in ``FREQUENT``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.llm.text import as_bytes

FREQUENT, SHORT = 1 << 18, 64

#: Distinct tokens that a task counts before it passes the counts on, and tokens it looks up together.
COUNTED, SLICE = 1 << 19, 1 << 20

Tokens = Callable[[bytes], list[bytes]]


def count_tokens(documents: DataFrame, text_column: str, learn, tokens: Tokens) -> DataFrame:
    """``(token, n, learned)``: occurrences in all texts, and in those where ``learn`` is true."""

    def rows(all_counts: Counter, learned: Counter):
        columns = [
            pa.array(list(all_counts), pa.binary()),
            pa.array(list(all_counts.values()), pa.int64()),
            pa.array(list(map(learned.get, all_counts, repeat(0))), pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["token", "n", "learned"])

    def run(batches):
        all_counts, learned = Counter(), Counter()
        for batch in batches:
            for text, learns in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist()):
                own = tokens(text)
                all_counts.update(own)
                if learns:
                    learned.update(own)
                if len(all_counts) > COUNTED:
                    yield rows(all_counts, learned)
                    all_counts, learned = Counter(), Counter()
        yield rows(all_counts, learned)

    counted = documents.select(text_column, learn.alias("learn")).mapInArrow(run, "token binary, n long, learned long")
    return counted.groupBy("token").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))


def is_frequent(values: DataFrame):
    """Condition on ``token`` and ``n`` that picks the frequent tokens."""
    level = F.floor(F.log2(F.col("n").cast("double")) * 8)
    levels = values.where("n > 0").groupBy(level.alias("level")).agg(F.count("*").alias("tokens"), F.sum("n").alias("n")).collect()
    reached, least = 0, None  # at most 512 levels
    for row in sorted(levels, key=lambda row: -row.level):
        reached += row.tokens
        if reached > FREQUENT:
            break
        least = row.level
    total = sum(row.n for row in levels)
    common = F.lit(False) if least is None else (level >= least) & (F.octet_length("token") <= SHORT)
    return common | (F.col("n") * FREQUENT >= total)


def sum_token_values(
    documents: DataFrame, id_column: str, text_column: str, values: DataFrame, names: list[str], tokens: Tokens
) -> DataFrame:
    """``(id, n_bytes, n_tokens, *names)``: sums of the columns ``names`` of ``values`` over each document.

    ``values`` has a row ``(token, n, *names)`` for every token of the documents, ``n``
    being its number of occurrences. Rows that share an id are summed into one.
    """
    chosen = is_frequent(values)
    frequent = values.where(chosen).select("token", *names).toArrow()  # at most 2 * FREQUENT rows
    table = np.stack([frequent.column(name).to_numpy().astype(np.float64) for name in names] + [np.zeros(len(frequent))], axis=1)
    table = np.vstack([table, np.zeros(len(names) + 1)])  # the last row stands for all other tokens
    places = {token: place for place, token in enumerate(frequent.column("token").to_pylist())}
    sent = documents.sparkSession.sparkContext.broadcast((places, table))
    value_types = [T.StructField(name, T.DoubleType()) for name in names]
    counts = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    schema = T.StructType(
        [documents.schema[id_column], *counts, *value_types, T.StructField("token", T.BinaryType()), T.StructField("times", T.LongType())]
    )

    def rows(ids, n_bytes, own):
        places, table = sent.value
        other = len(places)
        lengths = np.fromiter(map(len, own), np.int64, len(own))
        at = np.fromiter((place for words in own for place in map(places.get, words, repeat(other))), np.int64, lengths.sum())
        document = np.repeat(np.arange(len(own)), lengths)
        sums = [np.bincount(document, table[at, k], minlength=len(own)) for k in range(len(names))]
        rare = at == other
        starts = np.concatenate([[0], np.cumsum(lengths)])
        n_rare = np.bincount(document[rare], minlength=len(own))
        index, token, times = [], [], []
        within = np.flatnonzero(rare) - starts[document[rare]]
        ends = np.cumsum(n_rare)
        for number, (words, end, n) in enumerate(zip(own, ends.tolist(), n_rare.tolist())):
            found = Counter([words[i] for i in within[end - n : end].tolist()])
            # a document without other tokens still needs a row: white space is in no token
            index += [number] * max(1, len(found))
            token += list(found) or [b" %d" % number]
            times += list(found.values()) or [0]
        index = np.array(index, np.int64)
        first = np.concatenate([[True], index[1:] != index[:-1]])
        whole = lambda value: np.where(first, np.asarray(value)[index], 0)
        columns = [ids.take(pa.array(index)), pa.array(whole(n_bytes)), pa.array(whole(lengths))]
        columns += [pa.array(whole(value)) for value in sums] + [pa.array(token, pa.binary()), pa.array(times, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, schema.names)

    def run(batches):
        for batch in batches:
            start, n, own, n_bytes = 0, 0, [], []
            for number, text in enumerate(as_bytes(batch.column(1)), 1):
                own.append(tokens(text))
                n_bytes.append(len(text))
                n += len(own[-1])
                if n > SLICE or number == batch.num_rows:
                    yield rows(batch.column(0).slice(start, number - start), n_bytes, own)
                    start, n, own, n_bytes = number, 0, [], []

    parts = documents.select(id_column, text_column).mapInArrow(run, schema)
    others = values.where(~chosen).select("token", *[F.col(name).alias(f"{name}_each") for name in names])
    joined = parts.join(others, "token", "left")
    sums = [
        F.sum(F.col(name) + F.col("times") * F.coalesce(F.col(f"{name}_each").cast("double"), F.lit(0.0))).alias(name) for name in names
    ]
    return joined.groupBy(id_column).agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"), *sums)
