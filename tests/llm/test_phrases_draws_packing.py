"""Phrase mining, importance resampling and packing against plain versions of their definitions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartflow.llm import collocations, importance, packing

ODD = [None, "", " ", "\n.\n", "a", "A  b\tc d, e", "x\x0by\x0cz", " nb sp 　", "Él él ÉL", "long" * 9000, "w " * 9000, "a b. " * 4000]


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """``(doc_id, text, lang)``: prose of few words, odd texts, repeated rows and a NULL id."""
    rng = random.Random(8)
    words = ["new", "York", "the", "of", "dé", "x-y", "9", "a"]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", ".\n"]) for _ in range(n))
    out = [(i, prose(rng.randrange(10, 200)), ["en", "fr", None, ""][i % 7 % 4]) for i in range(150)]
    out += [(1000 + i, text, "en") for i, text in enumerate(ODD)]
    return out + out[:3] + [(None, prose(40), "fr"), (None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The rows with columns whose names clash with those that the operators use inside."""
    wide = [(*row, 1, "x", None) for row in rows]
    return spark.createDataFrame(wide, "doc_id long, text string, lang string, score long, range string, length int").repartition(4)


# --------------------------------------------------------------------------- phrases


def plain_phrases(rows, least: int, top: int) -> set[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts[lang].update(tuple(own[i : i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    out = set()
    for lang, f in counts.items():
        found = {phrase: a for phrase, a in f.items() if a >= least and len(phrase) > 1}
        inside = {p[i : i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * f[p[i : i + n]]}
        kept = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


@pytest.mark.parametrize("range_bytes", [1 << 24, 2000])
def test_phrases_are_those_of_a_plain_count(documents, rows, range_bytes, monkeypatch):
    monkeypatch.setattr(collocations, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(collocations, "LOOKUPS", 50)
    found = collocations.mine_phrases(documents, least=4, top=100).collect()
    assert {tuple(row) for row in found} == plain_phrases(rows, 4, 100)
    assert len(found) > 150


def test_no_phrases_without_texts(documents):
    assert collocations.mine_phrases(documents.limit(0)).collect() == []
    assert collocations.mine_phrases(documents.where("text is null")).collect() == []


def test_transducers_add_up_and_split_at_any_cut(monkeypatch):
    rng = random.Random(3)
    pieces = [[bytes([rng.randrange(97, 102)]) for _ in range(rng.randrange(9))] for _ in range(300)]
    wanted = Counter(tuple(p[i : i + n]) for p in pieces for n in range(1, 5) for i in range(len(p) - n + 1))

    def transducer(own):
        vocabulary = {word: code for code, word in enumerate({word for piece in own for word in piece} | {collocations.END})}
        return collocations.count_phrases(np.array([vocabulary[word] for piece in own for word in [*piece, collocations.END]]), vocabulary)

    counts = collocations.unite([transducer(pieces[at::7]) for at in range(7)])
    assert counts.compose(list(map(list, wanted))) == list(wanted.values())
    assert counts.compose([[b"a", b"zz"], [b"0"], [b"a", b"zz", b"a"]]) == [0, 0, 0]
    cuts = sorted(rng.sample([list(p) for p in wanted], 20) + [[b"b", b"bb"], [b"zz"]])
    parts = dict(collocations.parts_of(counts, cuts))
    for phrase, n in wanted.items():
        part = collocations.thawed(collocations.frozen(parts[sum(cut <= list(phrase) for cut in cuts)]))
        assert part.compose([list(phrase[:k]) for k in range(1, len(phrase) + 1)]) == [wanted[phrase[:k]] for k in range(1, len(phrase) + 1)]


# --------------------------------------------------------------------------- importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_draw(rows, target: list[str]) -> dict:
    def features(text):
        own = WORD.findall(ascii_lower(text))
        return len(own), [zlib.crc32(" ".join(own[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(own) - n + 1)]

    held = [(doc_id, *features(text)) for doc_id, text, _ in rows]
    s, t = Counter(b for *_, own in held for b in own), Counter(b for text in target for b in features(text)[1])
    in_all, in_target = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (in_all + 10000) / ((s[b] + 1) * (in_target + 10000))))
    out = []
    for doc_id, n, own in held:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        out.append([doc_id, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((row for row in out if row[1] >= 20), key=lambda row: (-row[4], row[0] is None, row[0] or 0))
    for rank, row in enumerate(able[: len(able) * 30 // 100], 1):
        row[5] = rank
    return Counter(map(tuple, out))


@pytest.mark.parametrize("few", [0, 1 << 12])
def test_draw_is_that_of_a_plain_sort(spark, documents, rows, few, monkeypatch):
    monkeypatch.setattr(importance, "FEW", max(few, 1))
    target = ["new york, new york", "The 9 of x", None]
    found = importance.resample(documents, spark.createDataFrame([(text,) for text in target], "text string"), percent=30)
    assert Counter(tuple(row) for row in found.collect()) == plain_draw(rows, target)


def test_nothing_is_drawn_from_too_few_texts(documents):
    drawn = importance.resample(documents.where("text is null or length(text) < 20"), documents.limit(0)).collect()
    assert drawn and all(row["rank"] is None for row in drawn)
    assert importance.resample(documents.limit(0), documents).collect() == []


def test_the_lowest_drawn_score_is_found_among_ties(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(4), rng.choice([None, 1, 2, 3]), row) for row in range(500)]
    frame = spark.createDataFrame(rows, "score long, id long, row long").repartition(7)
    in_order = sorted(rows, key=lambda row: (-row[0], row[1] is None, row[1] or 0, row[2]))
    importance_few, importance.FEW = importance.FEW, 3
    try:
        assert [tuple(importance.nth_in_order(frame, place)) for place in (1, 250, 500)] == [in_order[place - 1] for place in (1, 250, 500)]
    finally:
        importance.FEW = importance_few


# --------------------------------------------------------------------------- packing


def places(plan: packing.Plan) -> dict[int, list[tuple[int, int]]]:
    """``(offset, length)`` of the pieces in each sequence; no piece may have two places."""
    sequences, seen = defaultdict(list), set()
    for run in plan.runs:
        for number in range(run.each * run.count):
            assert (run.length, run.first + number) not in seen
            seen.add((run.length, run.first + number))
            sequences[run.sequence + number // run.each].append((run.offset + number % run.each * run.length, run.length))
    return sequences


def test_plans_place_every_piece_without_gaps():
    rng = random.Random(6)
    for capacity in [1, 2, 7, 30, 100] * 20:
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randrange(60)))
        sequences = places(packing.plan_packing(counts, capacity))
        assert Counter(length for held in sequences.values() for _, length in held) == counts
        for held in sequences.values():
            ends = [offset + length for offset, length in sorted(held)]
            assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_plans_need_few_sequences():
    rng = random.Random(7)
    uniform = Counter(rng.randint(1, 1023) for _ in range(20000))
    least = math.ceil(sum(length * n for length, n in uniform.items()) / 1024)
    assert packing.plan_packing(uniform, 1024).sequences <= 1.005 * least
    # two thirds of 341 and one of 342 tokens fill sequences of 1024; longest first would never mix them
    assert packing.plan_packing({341: 2000, 342: 1000}, 1024).sequences == 1000
    assert packing.plan_packing({1024: 5, 1: 3}, 1024).sequences == 6


def test_packed_pieces_hold_the_tokens_of_all_documents(documents, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    wanted = Counter((row[0], tuple([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2])) for row in rows)
    keyed = documents.selectExpr("struct(doc_id, monotonically_increasing_id() as row) as doc", "text as body", "length")
    packed = packing.pack_pieces(packing.token_pieces(keyed, path, 2, 64, "doc", "body"), 64)
    held, sequences = defaultdict(list), defaultdict(list)
    for row in packed.collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length <= 64 and (row.piece == 0 or row.length == 64)
        held[row.doc].append((row.piece, row.start, ids))
        sequences[row.sequence_id].append((row.offset, ids))
    found = Counter()
    for doc, pieces in held.items():
        ids = [token for _, _, own in sorted(pieces) for token in own]
        assert all(ids[start : start + len(own)] == own for _, start, own in pieces)
        found[doc.doc_id, tuple(ids)] += 1
    assert found == wanted
    whole = {row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in packing.packed_sequences(packed).collect()}
    assert whole == {number: [token for _, ids in sorted(own) for token in ids] for number, own in sequences.items()}
    assert all(whole[number][offset : offset + len(ids)] == ids for number, own in sequences.items() for offset, ids in own)


def test_an_empty_corpus_has_no_sequences(documents):
    pieces = packing.token_pieces(documents.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2, 64)
    assert packing.pack_pieces(pieces, 64).collect() == []
