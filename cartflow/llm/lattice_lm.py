"""Document likelihood under a subword lattice.

A word can be cut into vocabulary pieces in many ways. A unigram model gives each piece
a probability and each segmentation the product of its pieces'; the word's probability
is the sum over all segmentations, found by a forward recursion in log space. A document's
probability is the product over its words and its end.

The vocabulary is an existing one. Its scores are ranks, so pieces start with a
probability that falls with the rank. Every distinct training word then shares itself out
over all its segmentations, and the expected counts of the pieces give their final
probabilities. The first piece of a word, and what follows it (another piece or the end of
the word), are two distributions that each add up to 1.

A known word also has an edge across the whole lattice, with its share of the training
text less a discount. What the discounts leave is the weight of the spelled-out
segmentations, so the probabilities of all possible next tokens never exceed 1 in total.
Probabilities are worked out once per distinct word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartflow.llm.text import held_out, spread, stored
from cartflow.llm.token_sums import count_tokens, sum_token_values

#: The end of a document as a token; no word can hold white space.
END = b"\n"

#: Sign that pieces at the start of a word begin with.
WORD_START = "▁"


def tokens_of(text: bytes) -> list[bytes]:
    return text.lower().split() + [END]


class Spelling:
    """Natural log probabilities of the pieces of a word, of single bytes and of a word's end."""

    def __init__(self, pieces: dict[str, float], byte_pieces: list[float], word_end: float = 0.0):
        self.pieces, self.byte_pieces, self.word_end = pieces, byte_pieces, word_end
        self.tree: dict = {}  # pieces by their characters; "" leads to the weight of the piece that ends there
        for piece, weight in pieces.items():
            node = self.tree
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = weight

    def edges(self, text: str, start: int) -> list[tuple[int, float]]:
        """``(end, weight)`` of the pieces found at ``start``. A character that is no piece is spelled in bytes."""
        found, node = [], self.tree
        for end in range(start, len(text)):
            node = node.get(text[end])
            if node is None:
                break
            if "" in node:
                found.append((end + 1, node[""]))
        if text[start] not in self.pieces:
            found.append((start + 1, sum(self.byte_pieces[byte] for byte in text[start].encode("utf-8", "surrogatepass"))))
        return found

    def forward(self, text: str) -> list[float]:
        """For each place in ``text``, the log of the summed probability of all ways to get there."""
        total = [0.0] + [-math.inf] * len(text)
        for start in range(len(text)):
            before = total[start]
            for end, weight in self.edges(text, start):
                path, known = before + weight, total[end]
                if known == -math.inf:
                    total[end] = path
                else:
                    high, low = (path, known) if path > known else (known, path)
                    total[end] = high + math.log1p(math.exp(low - high))
        return total

    def log_probability(self, word: str) -> float:
        """Natural log of the summed probability of all segmentations of a word."""
        return self.forward(WORD_START + word)[-1] + self.word_end

    def add_expected_counts(self, word: str, counts: dict[str, float]) -> None:
        """Share one occurrence of a word out over all its segmentations, by their probability.

        A character that is no piece counts under itself.
        """
        text = WORD_START + word
        total = self.forward(text)
        share = [0.0] * len(text) + [1.0]  # of the segmentations that cut here
        for start in range(len(text) - 1, -1, -1):
            for end, weight in self.edges(text, start):
                if share[end]:
                    passing = share[end] * math.exp(total[start] + weight - total[end])
                    share[start] += passing
                    counts[text[start:end]] += passing


def ranked_spelling(processor: SentencePieceProcessor) -> Spelling:
    """Pieces weighted by one over their rank in the vocabulary; bytes weigh as little as its last piece."""
    scores = {}
    for piece in range(processor.vocab_size()):
        name = processor.id_to_piece(piece)
        special = processor.is_control(piece) or processor.is_unknown(piece) or processor.is_byte(piece)
        if not special and WORD_START not in name[1:]:
            scores[name] = -math.log(1 + abs(processor.get_score(piece)))
    total = math.log(sum(map(math.exp, scores.values())))
    return Spelling({name: score - total for name, score in scores.items()}, [min(scores.values()) - total] * 256)


def learned_spelling(words: DataFrame, spelling: Spelling) -> Spelling:
    """The spelling with probabilities from expected piece counts over the distinct training words.

    Spelling matters for words not seen before, which are like rare words, so every distinct
    word counts once. Every piece counts once more than it is expected.
    """
    sent = words.sparkSession.sparkContext.broadcast(spelling)

    def run(batches):
        counts = defaultdict(float)
        for batch in batches:
            counts[""] += batch.num_rows  # ends of words
            for word in batch.column(0).to_pylist():
                sent.value.add_expected_counts(word.decode(errors="replace"), counts)
        for name in [name for name in counts if name and name not in sent.value.pieces]:
            times = counts.pop(name)
            for byte in name.encode("utf-8", "surrogatepass"):
                counts[f"byte {byte}"] += times
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.float64())], ["piece", "n"])

    learned = spread(words.where((F.col("learned") > 0) & (F.col("token") != END)).select("token"), "token")
    found = learned.mapInArrow(run, "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n"))
    counts = defaultdict(float, {row.piece: row.n for row in found.collect()})  # at most one row per piece
    pieces = {name: counts[name] + 1 for name in spelling.pieces}
    byte_pieces, word_end = [counts[f"byte {byte}"] + 1 for byte in range(256)], counts[""] + 1
    first = sum(n for name, n in pieces.items() if name[0] == WORD_START)
    later = sum(pieces.values()) - first + sum(byte_pieces) + word_end
    return Spelling(
        {name: math.log(n / (first if name[0] == WORD_START else later)) for name, n in pieces.items()},
        [math.log(n / later) for n in byte_pieces],
        math.log(word_end / later),
    )


@dataclass(frozen=True)
class TokenModel:
    """Probability of a text's next token: a word or the end, of ``n_tokens`` in training.

    ``once`` and ``twice`` are the numbers of words seen once and twice, which set the
    discount; ``distinct`` counts all words and the end.
    """

    spelling: Spelling
    n_tokens: int
    distinct: int
    once: int
    twice: int

    def log_probability(self, token: bytes, learned: int) -> float:
        """Natural log; ``learned`` is the token's number of occurrences in training. The end counts once more."""
        discount = (self.once + 1) / (self.once + 2 * self.twice + 2)
        total = self.n_tokens + 1
        if token == END:
            return math.log((learned + 1 - discount) / total)
        spelled = math.log(discount * self.distinct / total) + self.spelling.log_probability(token.decode(errors="replace"))
        return float(np.logaddexp(spelled, math.log((learned - discount) / total))) if learned else spelled


def score_documents(
    documents: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text", folds: int = 10
) -> DataFrame:
    """``(id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` per document.

    ``score`` is the model's log10 probability of the text. ``base_score`` is that of a
    plain word-count model, smoothed by 0.1, to compare with. Both learn from the
    documents that are not held out. Tokens are lower-cased words and one end per text;
    ``n_known`` of them occur in training. An empty or NULL text is just an end. Rows that
    share an id are parts of one document, each with its end.
    """
    spark = documents.sparkSession
    counted = stored(spark, count_tokens(documents, text_column, ~held_out(id_column, folds), tokens_of), "word-counts")
    is_word = F.col("token") != END
    n_tokens, distinct, *few = counted.select(
        F.coalesce(F.sum("learned"), F.lit(0)),
        F.count_if(F.col("learned") > 0),
        F.count_if(is_word & (F.col("learned") > 0)),
        *[F.count_if(is_word & (F.col("learned") == times)) for times in (1, 2)],
    ).first()
    spelling = learned_spelling(counted, ranked_spelling(SentencePieceProcessor(model_file=vocabulary_path)))
    words, once, twice = few
    sent = spark.sparkContext.broadcast(TokenModel(spelling, n_tokens, words + 1, once, twice))

    def run(batches):
        for batch in batches:
            tokens = zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())
            scores = [sent.value.log_probability(token, learned) / math.log(10) for token, learned in tokens]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], ["token", "n", "learned", "score"])

    base = F.log10((F.col("learned") + 0.1) / F.lit(n_tokens + 0.1 * (distinct + 1)))
    values = spread(counted.select("token", "n", "learned"), "token").mapInArrow(run, "token binary, n long, learned long, score double")
    values = values.select("token", "n", (F.col("learned") > 0).cast("int").alias("n_known"), base.alias("base_score"), "score")
    values = stored(spark, values, "word-scores")
    sums = sum_token_values(documents, id_column, text_column, values, ["n_known", "base_score", "score"], tokens_of)
    return sums.select(
        id_column,
        held_out(id_column, folds).alias("held_out"),
        "n_tokens",
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
