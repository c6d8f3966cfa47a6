"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most ``distance``
bits. The search cuts a fingerprint into ``distance // 2 + 1`` segments: if all of them
differed in two bits or more, the total would exceed the distance, so at least one
segment differs in one bit at most. Each fingerprint is therefore indexed under every
segment with one bit left out (its deletion variants). Linked fingerprints meet under
an equal variant, and an equality join finds them; the full distance is then verified.

Work is on distinct fingerprints, so any number of exact copies costs one row. When
very many different fingerprints share a variant, that bucket is indexed again by the
same rule over the bits that the variant leaves free. Each level fixes about half of
them; once ten are free a bucket holds at most 1,024 fingerprints, so buckets are
bounded without leaving a link out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.llm.components import spanning_links
from cartflow.llm.text import as_bytes, spread, stored
from cartflow.operators.graph import connected_components

#: Most fingerprints that are compared with each other in one step.
BUCKET = 1024


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A bit is set when more than half of the shingles' XXH64 values (seed 42) have it.
    A text with fewer words than a shingle is one shingle; without words it is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], 42) for start, end in spans], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` with one row per input row; repeated rows stay repeated."""

    def run(batches):
        for batch in batches:
            values = [fingerprint(text, shingle) for text in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], [id_column, "fingerprint"])

    schema = T.StructType([documents.schema[id_column], T.StructField("fingerprint", T.LongType())])
    return documents.select(id_column, text_column).mapInArrow(run, schema)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def deletion_variants(free: int, distance: int) -> list[int]:
    """Bit masks of the variants that cut up the bits set in ``free``.

    Each returned mask holds the bits that stay free: all other segments, and the one
    bit that is left out of the variant's own segment.
    """
    bits = [bit for bit in range(64) if free >> bit & 1]
    out = []
    for segment in np.array_split(bits, distance // 2 + 1):
        others = free & ~sum(1 << int(bit) for bit in segment)
        out += [_signed((others | 1 << int(bit)) & (1 << 64) - 1) for bit in segment]
    return sorted(set(out))


def _close(a: str, b: str, distance: int):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints within ``distance`` bits.

    The links have the same connected components as the full set of close pairs, with
    at most one link per fingerprint and bucket.
    """
    if not 0 <= distance <= 7:
        raise ValueError("distance must be between 0 and 7 bits")
    spark = prints.sparkSession

    def bucket_links(batches):
        for batch in batches:
            for values in batch.column(0).to_pylist():
                own = np.array(values, np.int64)
                a, b = np.nonzero(np.triu(np.bitwise_count(own[:, None] ^ own[None, :]) <= distance, 1))
                src, dst = spanning_links(own[a], own[b])
                yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    found = []
    rows = spread(prints.select("fingerprint").distinct()).withColumn("free", F.lit(-1).cast("long"))
    while True:
        masks = [row.free for row in rows.select("free").distinct().collect()]  # at most one per variant, whatever the data
        narrower = [(mask, deletion_variants(mask & (1 << 64) - 1, distance)) for mask in masks]
        table = spark.createDataFrame(narrower, "free long, variants array<long>")
        variants = rows.join(F.broadcast(table), "free").select("fingerprint", F.explode("variants").alias("free"))
        variants = variants.withColumn("fixed", F.col("fingerprint").bitwiseAND(F.bitwise_not("free")))
        buckets = stored(
            spark,
            variants.groupBy("free", "fixed")
            .agg(F.count("*").alias("n"), F.min("fingerprint").alias("src"), F.max("fingerprint").alias("dst"))
            .where("n > 1"),
            "fingerprint-buckets",
        )
        found.append(buckets.where((F.col("n") == 2) & _close("src", "dst", distance)).select("src", "dst"))
        crowded = buckets.where("n > 2").select("free", "fixed", "n").hint("merge")
        members = stored(spark, variants.join(crowded, ["free", "fixed"]), "fingerprint-members")
        small = members.where(F.col("n") <= BUCKET).groupBy("free", "fixed").agg(F.collect_list("fingerprint").alias("members"))
        found.append(small.select("members").mapInArrow(bucket_links, "src long, dst long"))
        rows = spread(members.where(F.col("n") > BUCKET).select("fingerprint", "free").distinct())
        if rows.isEmpty():
            break
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links.distinct()


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)``: the group of near-duplicates of every document.

    ``fingerprint`` is 16 hexadecimal digits and ``component_id`` the smallest id that
    links lead to, the document's own included. All documents without words share the
    fingerprint zero and are linked like any other. A NULL id never names a group.
    """
    spark = documents.sparkSession
    prints = stored(spark, fingerprints(documents, id_column, text_column, shingle), "fingerprints")
    firsts = stored(spark, prints.groupBy("fingerprint").agg(F.min(id_column).alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(firsts, distance)).withColumnRenamed("vertex", "fingerprint")
    firsts = firsts.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    named = firsts.groupBy("group").agg(F.min("first").alias("component_id"))
    components = firsts.join(named, "group").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        id_column, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
