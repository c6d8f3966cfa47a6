"""Corpus operators against plain single-threaded versions of the same definitions.

All texts, vectors and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartflow.llm import decontamination, lattice_lm, line_dedup, mixing, quality, simhash, token_counts, token_store, url_filter, vector_dedup

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


def components(links, vertices):
    parent = {v: v for v in vertices}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {v: root(v) for v in vertices}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Prose, exact and near copies, shared lines, and odd texts."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("Al", "be", "CO", "dé", "ul", "fi") for b in ("na", "ri", "so", "Ma", "x-y", "9")] + ["the", "of", "and"] * 4
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    out = {i: "\n".join(prose(rng.randrange(3, 40)) for _ in range(rng.randrange(1, 6))) for i in range(60)}
    shared = prose(14)
    for i in range(60, 90):
        out[i] = out[i - 60] if i % 3 == 0 else out[i - 60] + " " + rng.choice(words) if i % 3 == 1 else f"{prose(9)}\n  {shared.upper() if i % 2 else shared}\t\n{shared}"
    odd = [None, "", " ", "\n", "\n\n", "a", "A  b   c ", "x\x0by\x0cz", " lead", "trail  ", "<|endoftext|> in <|endoftext|>text  <|endoftext|>", "\u00a0nb\u00a0sp \u3000", "e\u0301 \u0301", "é" * 30, "long" * 9000, "w " * 9000]
    return out | {1000 + i: text for i, text in enumerate(odd)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with columns whose names clash with those that the operators use inside."""
    rows = [(i, t, ["b", "a", None, "ü"][i % 4], i, "x", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long, token string, size long").repartition(5)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def rows_by_id(frame):
    rows = {row.doc_id: row for row in frame.collect()}
    assert len(rows) == frame.count()
    return rows


# --------------------------------------------------------------------------- SimHash


def plain_fingerprint(text: str, shingle: int) -> int:
    words = SPACE.findall(ascii_lower(text))
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_equal_brute_force(documents, texts):
    got = rows_by_id(simhash.near_duplicates(documents))
    prints = {i: plain_fingerprint(t or "", 3) for i, t in texts.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = components(links, prints)
    assert {i: row.fingerprint for i, row in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: row.component_id for i, row in got.items()} == expected
    assert len(set(expected.values())) < len(expected)


def test_large_fingerprint_buckets_lose_no_link(spark, monkeypatch):
    """Fingerprints that share most bits overfill their buckets and are indexed again."""
    monkeypatch.setattr(simhash, "BUCKET", 16)
    rng = random.Random(1)
    low = {rng.getrandbits(18) << 7 | 5 << 50 for _ in range(700)}
    low |= {1 << 63 | value for value in list(low)[:40]}
    signed = {v - (1 << 64) if v >> 63 else v for v in low}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    assert components([(r.src, r.dst) for r in links], signed) == components(close, signed)


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_deletion_variants_meet(distance):
    rng = random.Random(distance)
    free = (1 << 64) - 1
    variants = [mask & free for mask in simhash.deletion_variants(free, distance)]
    for _ in range(200):
        flips = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(flips & ~mask == 0 for mask in variants)


# --------------------------------------------------------------------------- lines


def plain_lines(texts):
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    owner = {}
    for i in sorted(texts):
        for line in (texts[i] or "").split("\n"):
            owner.setdefault(key(line), i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or owner[key(line)] == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("batches", [1, 2, 9])
def test_repeated_lines_equal_plain_version(documents, texts, batches):
    got = rows_by_id(line_dedup.drop_repeated_lines(documents, batches=batches, fanout=3))
    assert {i: (r.n_lines, r.n_dropped, r.kept_text) for i, r in got.items()} == plain_lines(texts)


def test_line_runs_are_compacted(spark):
    runs = line_dedup.LineRuns(spark, fanout=2)
    for owner in range(5):
        runs.add(spark.createDataFrame([(owner, bytearray([key])) for key in range(owner + 3)], "owner long, line_key binary"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {(r.line_key[0], r.owner) for r in runs.owners().collect()} == {(0, 0), (1, 0), (2, 0), (3, 1), (4, 2), (5, 3), (6, 4)}


def test_lines_of_rows_without_id_or_repeated(spark):
    line = "a line that is long enough"
    rows = [(None, line), (2, line), (2, line), (3, f"{line}\nown")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.kept_text) for r in got) == Counter([(None, line), (2, line), (2, line), (3, "own")])


# --------------------------------------------------------------------------- tokens


@pytest.fixture(scope="module")
def tokenizers():
    from tokenizers import Tokenizer

    return {name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def test_token_store_round_trip(spark, documents, texts, tokenizers, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_tokens(documents, f"{scratch}/tokens", path, 2)
    got = rows_by_id(token_store.read_documents(spark, f"{scratch}/tokens"))
    start = 0
    for i in sorted(texts):
        ids = np.array([*tokenizers["byte_bpe_50k.json"].encode(texts[i] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), texts[i]
        start += len(ids)


def test_encoder_equals_library_on_random_white_space(tokenizers):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        encoder = token_store.Encoder(file.read())
    rng = random.Random(8)
    parts = [" ", " ", " ", "\n", "\t", "\u00a0", "\x85", "a", "Bc", "'s", "12", "é", "!?", "<|endoftext|>", "\x1c"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(4000)]
    expected = [encoded.ids for encoded in tokenizers["byte_bpe_50k.json"].encode_batch(made, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(made)] == expected


@pytest.mark.parametrize("n", [0, 1, 3 * token_store.BLOCK + 7])
def test_planes_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert np.array_equal(token_store.unpack(token_store.pack(ids)), ids)


def test_token_counts_equal_library(documents, texts, tokenizers, monkeypatch):
    from cartflow.llm import token_sums

    monkeypatch.setattr(token_sums, "FREQUENT", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = rows_by_id(token_counts.count_document_tokens(documents, path, limit=100))
    for i, text in texts.items():
        n = len(tokenizers["word_bpe_49k.json"].encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 100), text


def test_vocabularies_with_white_space_tokens_are_refused(documents):
    with pytest.raises(Exception, match="white space"):
        token_counts.count_document_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()


# --------------------------------------------------------------------------- language model


PIECES = {"▁a": 0.2, "▁ab": 0.1, "b": 0.3, "bc": 0.05, "c": 0.15, "▁": 0.01, "a": 0.02}


def segmentations(text):
    if not text:
        return [[]]
    return [[piece, *rest] for piece in PIECES if text.startswith(piece) for rest in segmentations(text[len(piece) :])]


def test_log_probability_sums_all_segmentations():
    spelling = lattice_lm.Spelling({piece: np.log(p) for piece, p in PIECES.items()}, [-9.0] * 256, np.log(0.5))
    for word in ("a", "ab", "abc", "abcab"):
        total = sum(np.prod([PIECES[piece] for piece in cut]) for cut in segmentations("▁" + word))
        assert np.exp(spelling.log_probability(word)) == pytest.approx(0.5 * total)
    assert spelling.log_probability("é") == pytest.approx(np.log(0.5) + np.log(0.01) - 18)
    assert np.isfinite(spelling.log_probability("b" * 50_000))


def test_expected_counts_weigh_all_segmentations():
    spelling = lattice_lm.Spelling({piece: np.log(p) for piece, p in PIECES.items()}, [-9.0] * 256)
    for word in ("a", "ab", "abc", "abcab"):
        counts, expected = defaultdict(float), Counter()
        spelling.add_expected_counts(word, counts)
        cuts = segmentations("▁" + word)
        weights = np.array([np.prod([PIECES[piece] for piece in cut]) for cut in cuts])
        for cut, weight in zip(cuts, weights / weights.sum()):
            for piece in cut:
                expected[piece] += weight
        assert dict(counts) == pytest.approx(dict(expected))
    counts = defaultdict(float)
    spelling.add_expected_counts("é" + "b" * 50_000, counts)
    assert counts["é"] == pytest.approx(1) and counts["b"] == pytest.approx(50_000)


def test_probabilities_of_all_next_tokens_add_up_to_at_most_one():
    """Also those of words never seen: every word over a small alphabet, up to a length that leaves little."""
    pieces = {"▁a": 0.5, "▁b": 0.3, "▁": 0.2, "a": 0.2, "b": 0.1, "ab": 0.1}
    spelling = lattice_lm.Spelling({piece: np.log(p) for piece, p in pieces.items()}, [-np.inf] * 256, np.log(0.6))
    seen = {b"a": 5, b"ab": 2, b"bb": 1, b"aaa": 1}
    model = lattice_lm.TokenModel(spelling, sum(seen.values()) + 3, len(seen) + 1, 2, 1)
    words = ["".join(letters) for n in range(1, 11) for letters in itertools.product("ab", repeat=n)]
    total = sum(np.exp(model.log_probability(word.encode(), seen.get(word.encode(), 0))) for word in words)
    total += np.exp(model.log_probability(lattice_lm.END, 3))
    assert 0.9 < total <= 1 + 1e-9


def test_learned_pieces_are_two_distributions(spark):
    vocabulary = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = spark.createDataFrame([(b"banana", 3, 3), ("né\U0001f9ff".encode(), 1, 1), (b"unseen", 1, 0), (b"\n", 2, 2)], "token binary, n long, learned long")
    spelling = lattice_lm.learned_spelling(words, lattice_lm.ranked_spelling(vocabulary))
    share = lambda starts: sum(np.exp(p) for piece, p in spelling.pieces.items() if piece.startswith("▁") == starts)
    assert share(True) == pytest.approx(1)
    assert share(False) + np.exp(spelling.byte_pieces).sum() + np.exp(spelling.word_end) == pytest.approx(1)
    assert spelling.byte_pieces[0xF0] > spelling.byte_pieces[0xF1]


def test_likelihood_counts_and_base_score(documents, texts, monkeypatch):
    from cartflow.llm import token_sums

    monkeypatch.setattr(token_sums, "FREQUENT", 50)
    got = rows_by_id(lattice_lm.score_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), folds=4))
    tokens = {i: SPACE.findall(ascii_lower(t or "")) + ["\n"] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 4 == 0 for i in texts}
    counts = Counter(token for i, own in tokens.items() if not held[i] for token in own)
    n, v = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(np.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        row = got[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(own), sum(counts[t] > 0 for t in own), n)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_held_out_texts_are_likelier_than_their_reverse(spark, texts):
    """The mirrored copies have the same length and letters, but not the words' spelling."""
    prose = {i: ascii_lower(texts[i]) for i in range(60)}
    held = [i for i in prose if zlib.crc32(str(i).encode()) % 10 == 0]
    mirror = {next(j for j in range(10**6 * (i + 1), 10**7 * 100) if zlib.crc32(str(j).encode()) % 10 == 0): prose[i][::-1] for i in held}
    rows = [*prose.items(), *mirror.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = rows_by_id(lattice_lm.score_documents(frame, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    assert all(got[i].held_out for i in mirror)
    assert all(got[i].score > got[j].score for i, j in zip(held, mirror))


# --------------------------------------------------------------------------- mixing


def test_targets_share_all_words_within_caps():
    targets = mixing.target_sizes({"a": 10, "b": 1000, "c": 90, None: 0}, (5, 2, 1), 3)
    assert sum(targets.values()) == pytest.approx(1100)
    assert targets["a"] == 30 and targets[None] == 0 and targets["c"] == 270 and targets["b"] == pytest.approx(800)


def test_mix_meets_targets(documents, texts):
    mix = mixing.mix_sources(documents)
    got = rows_by_id(mix)
    assert {i: r.size for i, r in got.items()} == {i: len(SPACE.findall(t or "")) for i, t in texts.items()}
    taken, target = defaultdict(int), {}
    for i, row in got.items():
        assert 0 <= row.taken <= 3 * row.size
        source = ["b", "a", None, "ü"][i % 4]
        taken[source] += row.taken
        target[source] = row.target
    assert {s: round(t) for s, t in target.items()} == dict(taken)
    assert {(r.doc_id, r.taken) for r in mix.collect()} == {(i, r.taken) for i, r in got.items()}
    copies = Counter(row.doc_id for row in mixing.mixed_documents(documents).collect())
    assert all(abs(copies[i] * row.size - row.taken) <= row.size / 2 for i, row in got.items())


def test_mix_of_repeated_rows_meets_targets(spark):
    rows = [(1, "three words each", "a")] * 1000 + [(2, "three more words", "b")] * 1000
    used = Counter(row.source for row in mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect())
    assert used["a"] == pytest.approx(2000 * 5 / 7, rel=0.05) and used["b"] == pytest.approx(2000 * 2 / 7, rel=0.15)


# --------------------------------------------------------------------------- benchmarks


def plain_hits(text, items, window):
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t or ""))
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        for start in range(max(1, len(own) - window + 1) if own else 0):
            part = own[start : start + window]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [10**6, 60])
def test_benchmark_hits_equal_plain_version(spark, documents, texts, block_words):
    items = [(n, " ".join((texts[i] or "").split()[3 : 3 + size])) for n, (i, size) in enumerate(zip(range(0, 60, 4), [1, 2, 3, 5, 9, 10, 11, 14, 25] * 2))]
    items += [(90, None), (91, ""), (92, "!?"), (93, "Na, THE-of"), (93, "w w w"), (94, items[7][1]), (95, "not in any text at all, ever")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    got = rows_by_id(decontamination.benchmark_hits(documents, frame, block_words=block_words))
    assert {i: (r.n_words, r.n_hit, r.item_ids) for i, r in got.items()} == {i: plain_hits(t, items, 10) for i, t in texts.items()}


@pytest.mark.parametrize("block_words", [10**6, 3])
def test_repeated_rows_are_one_document_for_any_block_size(spark, block_words):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (1, "x"), (None, "c d"), (None, "c d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b"), (2, "c d"), (3, "b c"), (4, "e f"), (None, "x")], "item_id long, text string")
    got = decontamination.benchmark_hits(docs, items, block_words=block_words).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 1, [""]), (1, 4, 4, ["1", "2", "3"]), (None, 2, 2, ["2"])]


# --------------------------------------------------------------------------- vectors


def test_vector_links_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(900, 16))
    points = np.concatenate([centres, np.repeat(centres[:20], 12, axis=0) + rng.normal(size=(240, 16)) * 0.2, centres[:5], centres[5:9] * 3])
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [1.0] * 15 + [float("inf")], [1.0] * 3]
    frame = spark.createDataFrame(rows + [(5000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(frame).collect()}
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = sum(got[i].n_links for i in range(len(points)))
    assert 0.95 * linked.sum() <= found <= linked.sum()
    assert all(got[i].n_links <= linked[i].sum() for i in range(len(points)))
    exact = components(np.argwhere(linked).tolist(), range(len(points)))
    same = sum(got[i].component_id == exact[i] for i in exact)
    assert same >= 0.98 * len(exact)
    assert all((got[5000 + i].n_links, got[5000 + i].component_id, got[5000 + i].kept) == (0, 5000 + i, True) for i in range(len(odd)))


@pytest.mark.parametrize("pairs", [1500, 80])
def test_pairs_are_found_beside_a_large_group(spark, monkeypatch, pairs):
    """A third of the vectors are near copies; pairs are common, or too rare for the sample to show what they need."""
    monkeypatch.setattr(vector_dedup, "CELL", 4)
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    near = lambda x, cosine: unit(x + unit(rng.normal(size=x.shape)) * (1 / cosine**2 - 1) ** 0.5)
    single = unit(rng.normal(size=(6000 - pairs, 64)))
    points = np.concatenate([single[:pairs], near(single[:pairs], 0.92), single[pairs:], near(np.repeat(unit(rng.normal(size=(1, 64))), 3000, axis=0), 0.998)])
    entries = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "entry long, vector array<double>")
    grid = vector_dedup.fit_grid(entries, 0.9, 0.99, 11)
    one, other = grid.nearest_cells(points[:pairs]), grid.nearest_cells(points[pairs : 2 * pairs])
    assert ((one == other[:, :1]).any(axis=1) | (other == one[:, :1]).any(axis=1)).mean() >= 0.98


def test_searchers_of_a_small_cell_are_dealt_out(spark, monkeypatch):
    """Many vectors of one cell visit a neighbour that stores a single one."""
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    rows = [(i, 1, [1.0, 0.0], [7, 8], 7) for i in range(1000)] + [(1000, 1, [0.0, 1.0], [8, 7], 8)]
    placed = spark.createDataFrame(rows, "entry long, copies long, vector array<double>, cells array<long>, home long")
    blocks = vector_dedup._blocks(placed).selectExpr("home", "size(searchers) searchers", "size(stock) stock").collect()
    assert max(max(block.searchers, block.stock) for block in blocks) <= 3 * 16
    assert sum(block.searchers * block.stock for block in blocks) == 1001 * 1001


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 0.0]), (5, [1.0, 0.0]), (6, [2.0, 0.1]), (7, [3.0]), (8, [4.0])]
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [
        (1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 2, 4), (5, 2, 4), (6, 2, 4), (7, 1, 7), (8, 1, 7)
    ]


# --------------------------------------------------------------------------- addresses


def test_rules_and_learned_verdicts(spark):
    rules = [url_filter.Rule.parse(*rule) for rule in (("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/"), ("block", "net/x/"))]
    cases = [
        ("https://A.Shop.COM/en/1?q=/", "a.shop.com", "/en/1", "shop.com/en/", "block"),
        ("http://www.shop.com/en/", "www.shop.com", "/en/", "www.shop.com/en/", "allow"),
        ("http://myshop.com/en/", "myshop.com", "/en/", "com/", "allow"),
        ("ftp://shop.com#/en/", "shop.com", "", None, None),
        ("x://y.net/x/://z", "y.net", "/x/://z", "net/x/", "block"),
        ("no scheme", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    many = [(f"http://s{i}.com/{i % 7}/a", f"s{i}.com", f"/{i % 7}/a", "com/", "allow") for i in range(60)]
    many += [(f"http://s{i}.net/x/{i}{i}{i}{i}", f"s{i}.net", f"/x/{i}{i}{i}{i}", "net/x/", "block") for i in range(60)]
    pages = spark.createDataFrame([(i, case[0], "h") for i, case in enumerate(cases + many)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(cases + many):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")


def test_trees_learn_from_labelled_addresses(spark):
    """Addresses with long numbers are blocked by rule on one domain; the trees carry that over to another."""
    rows = [(i, f"http://a{i % 9}.net/{'bad/' + str(10**8 + i) if i % 2 else 'news/a-story-about-' + 'abcdefgh'[i % 8]}") for i in range(400)]
    rows += [(1000 + i, f"http://b.org/{'bad/' + str(10**8 + i) if i % 2 else 'news/a-story-about-' + 'abcdefgh'[i % 8]}") for i in range(100)]
    rules = [url_filter.Rule.parse("block", "net/bad/"), url_filter.Rule.parse("allow", "net/news/")]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    right = sum(got[1000 + i] == ("block" if i % 2 else "allow") for i in range(100))
    assert right >= 95


# --------------------------------------------------------------------------- quality


def test_quality_on_held_out_texts(spark):
    rng = random.Random(5)
    good = lambda: " ".join(rng.choice(["river", "stone", "walks", "under", "the", "old", "bridge", "slowly", "and"]) for _ in range(80)) + "."
    bad = lambda: " ".join(rng.choice(["CLICK!!", "$$$", "FREE###", "win%%", "NOW!!"]) for _ in range(80)) if rng.random() < 0.7 else "spam " * 90
    rows = [(i, good() if i % 4 else bad()) for i in range(400)] + [(900, None), (901, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(3000, 1), (201, None), (None, 0)], "doc_id long, quality int")
    got = rows_by_id(quality.score_quality(documents, quality.learn_quality(documents, labels)))
    assert sum((got[i].score >= 0.5) == (i % 4 > 0) for i in range(200, 400)) >= 195
    assert got[900].score == got[901].score and 0 <= got[900].score <= 1


def test_quality_of_long_texts_is_learned_from_all_their_parts(spark):
    """Every good text is longer than the passages taken of it, and starts like a bad one."""
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice(["river", "stone", "walks", "under", "the", "old", "bridge", "slowly"]) for _ in range(n))
    noise = lambda n: " ".join(rng.choice(["CLICK!!", "$$$", "FREE###", "win%%", "NOW!!"]) for _ in range(n))
    documents = spark.createDataFrame([(i, noise(100) + prose(9000) if i % 2 else noise(100)) for i in range(80)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    got = rows_by_id(quality.score_quality(documents, quality.learn_quality(documents, labels)))
    assert all((got[i].score >= 0.5) == (i % 2 == 1) for i in range(60, 80))
    sizes = documents.select(F.length(quality.passages("text")).alias("n")).agg(F.max("n")).first()[0]
    assert sizes == quality.PASSAGES * quality.PIECE


def test_quality_without_examples(documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = {r.score for r in quality.score_quality(documents, quality.learn_quality(documents, labels)).collect()}
    assert scores == {0.5}


# --------------------------------------------------------------------------- empty tables


def test_empty_tables(spark, nothing, scratch):
    folder = os.environ["TOKENIZER_DIR"]
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        simhash.near_duplicates(nothing),
        line_dedup.drop_repeated_lines(nothing),
        token_counts.count_document_tokens(nothing, f"{folder}/word_bpe_49k.json"),
        lattice_lm.score_documents(nothing, f"{folder}/piece_bpe_32k.model"),
        mixing.mix_sources(nothing),
        mixing.mixed_documents(nothing),
        decontamination.benchmark_hits(nothing, items),
        quality.score_quality(nothing, quality.learn_quality(nothing, labels)),
        vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), [url_filter.Rule.parse("allow", "com/")]),
    ]
    token_store.write_tokens(nothing, f"{scratch}/none", f"{folder}/byte_bpe_50k.json", 2)
    results.append(token_store.read_documents(spark, f"{scratch}/none"))
    assert [frame.count() for frame in results] == [0] * len(results)


def test_benchmark_without_items(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in decontamination.benchmark_hits(documents, none).collect()} == {0}
