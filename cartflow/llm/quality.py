"""Text quality by compression with dictionaries of good and bad text.

A compressor that starts with a dictionary of good text needs fewer bytes for text that
is like it, and the same holds for bad text. The difference between the two compressed
sizes, divided by their sum, says which kind a text is nearer to. A logistic curve
fitted on labelled texts that are in neither dictionary turns it into a probability. The
curve also takes the share of its length that a text is compressed to: text that repeats
itself compresses to next to nothing with any dictionary, so its difference says little.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.llm.text import as_bytes

#: Texts are compressed in pieces of this many bytes, so that the dictionary counts throughout a long text.
PIECE = 2048

#: Labelled texts of each kind to learn from, and the passages, a piece long and evenly spread, that stand for a longer one.
EXAMPLES, PASSAGES = 1000, 10

#: Size of a dictionary in bytes, and the compression level.
DICTIONARY, LEVEL = 1 << 16, 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve from compressed sizes to the probability of good text."""

    good: bytes
    bad: bytes
    curve: tuple[float, float, float]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        values = compressed_sizes(texts, self.good, self.bad) @ np.array(self.curve)
        return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def compressed_sizes(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """For each text: ``(bad - good) / (bad + good)``, the log of the smaller size per byte, and 1.

    An empty text has 0, 0 and 1.
    """
    with_good, with_bad = _compressor(good), _compressor(bad)
    out = np.zeros((len(texts), 3))
    out[:, 2] = 1
    for number, text in enumerate(texts):
        if text:
            pieces = [text[at : at + PIECE] for at in range(0, len(text), PIECE)]
            g, b = (sum(len(compressor.compress(piece)) for piece in pieces) for compressor in (with_good, with_bad))
            out[number, :2] = (b - g) / (b + g), math.log(min(g, b) / len(text))
    return out


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_content_size=0, write_checksum=0, write_dict_id=0)
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content), compression_params=parameters)


def build_dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the end of the texts themselves where they are too few to train on."""
    pieces = [text[at : at + PIECE] for text in texts for at in range(0, len(text), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[-DICTIONARY:]


def fit_quality(good: list[bytes], bad: list[bytes], priors: tuple[int, int]) -> QualityModel:
    """Learn from example texts; ``priors`` are the numbers of good and bad texts that they stand for.

    Every other text goes into a dictionary, the rest fit the curve.
    """
    dictionaries = build_dictionary(good[::2]), build_dictionary(bad[::2])
    x = np.concatenate([compressed_sizes(texts[1::2], *dictionaries) for texts in (good, bad)])
    y = np.repeat([1.0, 0.0], [len(good[1::2]), len(bad[1::2])])
    weight = np.where(y == 1, priors[0] / max(1, y.sum()), priors[1] / max(1, (1 - y).sum()))
    weight *= len(y) / weight.sum()
    scale = np.append(x[:, :2].std(axis=0) + 1e-6, 1)
    design, beta = x / scale, np.zeros(3)
    for _ in range(50):  # Newton steps on the log likelihood, with a weak pull towards zero
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -500, 500)))
        gradient = design.T @ (weight * (y - p)) - 0.01 * beta
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        beta += step * min(1.0, 5 / (1e-9 + float(np.abs(step).max())))
    return QualityModel(*dictionaries, tuple(float(value) for value in beta / scale))


def passages(text_column: str) -> Column:
    """The text, or ``PASSAGES`` evenly spread passages of one that is longer than they are together."""
    text, size = F.col(text_column), F.char_length(text_column)
    spread = F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda n: F.substr(text, (n * (size - PIECE) / (PASSAGES - 1)).cast("int") + 1, F.lit(PIECE)))
    return F.when(size <= PASSAGES * PIECE, text).otherwise(F.array_join(spread, ""))


def learn_quality(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> QualityModel:
    """Learn from up to ``EXAMPLES`` texts of each label, of any length, chosen by a hash of the id.

    Labels other than 0 and 1, and labelled rows without a text, are no examples. Without
    examples of both kinds every text scores by the share of good labels.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("labelled"), F.col(label_column).alias("good"))
    counts = {row.good: row.n for row in known.groupBy("good").agg(F.count("*").alias("n")).collect()}
    picked = [
        known.where(F.col("good") == label).orderBy(F.xxhash64("labelled"), "labelled").limit(2 * EXAMPLES) for label in (1, 0)
    ]
    texts = documents.where(F.char_length(text_column) > 0)
    joined = texts.join(F.broadcast(picked[0].unionByName(picked[1])), F.col(id_column) == F.col("labelled"))
    examples = joined.groupBy("labelled", "good").agg(F.min(passages(text_column)).alias("text"))
    rows = examples.orderBy("labelled").collect()  # at most 2 * EXAMPLES of each kind
    good, bad = ([row.text.encode() for row in rows if row.good == label][:EXAMPLES] for label in (1, 0))
    n_good, n_bad = counts.get(1, 0), counts.get(0, 0)
    if len(good) < 2 or len(bad) < 2:
        return QualityModel(b"\n", b"\n", (0.0, 0.0, math.log((n_good + 1) / (n_bad + 1))))
    return fit_quality(good, bad, (n_good, n_bad))


def score_quality(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text", keep: str = "id") -> DataFrame:
    """Every document with its ``score``: the probability that its text is good.

    Whole texts are scored. An empty or NULL text has no sizes and scores by the curve's
    constant. With ``keep="all"`` all columns stay, else the id alone does.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    fields = documents.schema.fields if keep == "all" else [documents.schema[id_column]]

    def run(batches):
        for batch in batches:
            scores = sent.value.scores(as_bytes(batch.column(batch.num_columns - 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*(f.name for f in fields), "score"])

    columns = [F.col(f.name) for f in fields] + [F.col(text_column).alias("scored_text")]
    return documents.select(*columns).mapInArrow(run, T.StructType([*fields, T.StructField("score", T.DoubleType())]))
