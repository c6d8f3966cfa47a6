"""Tokens per document, for a subword vocabulary, without encoding documents.

Subword tokenizers cut a text into pre-tokens and encode each on its own. White space
always ends a pre-token, so the number of tokens of a text is the sum over its words.
Each distinct word of the corpus is encoded once; documents only need how often they
have each word, and no ids are ever stored.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.text import stored
from cartflow.llm.token_sums import count_tokens, sum_token_values


def piece_counter(model: bytes):
    """A function that gives the number of pieces of each of many words.

    ``model`` is the JSON file of the tokenizers library. No special token is added, and
    special strings in a text are treated as the library does by default.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if len(tokenizer.encode(" \n\t ", add_special_tokens=False)):
        raise ValueError("this vocabulary has tokens for white space, so words can't be counted one by one")
    return lambda words: [len(encoded) for encoded in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def count_document_tokens(
    documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 2048
) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for every document.

    For vocabularies whose pre-tokens drop white space; others are refused. A NULL text is
    empty and has no bytes and no tokens. Rows that share an id are parts of one document.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def run(batches):
        count = piece_counter(model.value)
        for batch in batches:
            n = count([word.decode() for word in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64())], ["token", "n", "pieces"])

    words = count_tokens(documents, text_column, F.lit(False), bytes.split).select("token", "n")
    words = stored(spark, words.mapInArrow(run, "token binary, n long, pieces long"), "word-pieces")
    sums = sum_token_values(documents, id_column, text_column, words, ["pieces"], bytes.split)
    n_tokens = F.col("pieces").cast("long")
    return sums.select(id_column, "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
