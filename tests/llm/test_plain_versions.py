"""Corpus operators against plain versions that follow their definitions literally, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rxquality.llm import chat, mixing, personal_data, simhash

WORD = re.compile("[^\x20\x09-\x0d]+")


def _fingerprint(text: str | None, shingle: int) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_every_fingerprint_bit_is_the_majority_of_its_shingles(spark):
    rng = random.Random(3)
    words = ["A", "b", "Éa", "漢字", "x-y", "the", "THE", " "]
    texts = [None, "", " \n", "One", "one Two", "É é", "a b c", "a b c d"] + [" ".join(rng.choices(words, k=k)) + "\n" for k in (5, 9, 256, 258, 1200)]
    found = simhash.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), 3).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == {i: _fingerprint(t, 3) for i, t in enumerate(texts)}


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return True


def _pieces() -> list[str]:
    return ["a", "Z9", ".", "..", "@", "@@", "-", "+", "%", "_", " ", "  ", "\n", "(", ")", "é", "٣", "0", "00", "255", "256", "1.2.3.4", "4111 1111 1111 1111",
            "4111-1111-1111-111", "1", "7", "+1 415 555 0199", "+44(0)20.7946-0958", "jo@ex.org", "x@y", "0001.2.3.4"]


@pytest.mark.parametrize("seed", range(4))
def test_plain_identifiers_equal_their_patterns(seed):
    rng = random.Random(seed)
    for _ in range(4000):
        text = "".join(rng.choices(_pieces(), k=rng.randint(0, 14)))
        expected = {kind: [m.span() for m in re.finditer(pattern, text) if _valid(kind, m[0])] for kind, pattern in PLAIN.items()}
        assert personal_data.find_plain(text) == expected, text


def test_plain_spans_stay_beside_disguised_ones(spark):
    text = "Write to jоhn@example.com or +1 415 five five five 0199, 10.0.0.1"
    (row,) = personal_data.find(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    plain = {(s.kind, s.start, s.end) for s in row.spans if not s.disguised}
    assert plain == {(kind, *m.span()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if _valid(kind, m[0])}
    assert {text[s.start:s.end] for s in row.spans if s.disguised} == {"jоhn@example.com", "+1 415 five five five 0199"}


def _targets(sizes: dict[str, int], weights: dict[str, float], share: float, most: float) -> dict[str, float]:
    """Share by weight; whoever is above its limit is held there, and the rest is shared anew."""
    held: dict[str, float] = {}
    while True:
        free = [k for k in sizes if k not in held]
        left = share * sum(sizes.values()) - sum(held.values())
        now = {k: left * weights[k] / sum(weights[f] for f in free) for k in free}
        over = [k for k in free if now[k] > most * sizes[k]]
        if not over:
            return held | now
        held |= {k: most * sizes[k] for k in over}


def test_the_mix_equals_walking_through_each_source(spark):
    rng = random.Random(8)
    names = ["b", "a", None, "é", "z", "B"]
    rows = [(i, "w " * rng.choice([0, 1, 1, 5, 40]), names[min(rng.randint(0, 9), 5)]) for i in range(900)] + [(900, None, "a"), (901, "w", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    keys = {name: "t" if name is None else "s" + name for name in names}
    drawn = {r.doc_id: r.draw for r in docs.select("doc_id", F.xxhash64("doc_id", F.lit(0)).alias("draw")).collect()}
    offsets = {r.k: r.o % (1 << 30) / (1 << 30) for r in spark.createDataFrame([(k,) for k in keys.values()], "k string")
               .select("k", F.xxhash64("k", F.lit(0)).alias("o")).collect()}
    groups = defaultdict(list)
    for doc, text, source in rows:
        groups[keys[source]].append((len(WORD.findall(text or "")), drawn[doc] % mixing.SLOTS, drawn[doc], doc))
    sizes = {k: sum(size for size, *_ in groups[k]) for k in sorted(groups)}
    targets = _targets(sizes, dict(zip(sizes, (5.0, 2.0, 1.0) * 2)), 1.5, 2)
    found = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert len(found) == len(rows)
    for key, members in groups.items():
        rate, crossed = targets[key] / sizes[key], math.floor(offsets[key])
        for place, (size, _, _, doc) in enumerate(sorted(members), 1):
            row, before, crossed = found[doc], crossed, math.floor(offsets[key] + rate * place)
            assert (row["size"], row.source_size, row.copies) == (size, sizes[key], crossed - before)
            assert row.target == pytest.approx(targets[key])


def test_chats_read_back_as_they_were(spark):
    marks = ["</s>", "<s>", "[INST]", "[/INST]", "<\\s>", "[\\\\/INST]", "<|user|>", "|>", "\\", "<", "\n", " ", "ok", "é漢"]
    rng = random.Random(1)
    rows = [(conv, turn, ("user", "assistant")[turn % 2], "".join(rng.choices(marks, k=rng.randint(0, 9))))
            for conv in range(300) for turn in range(rng.randint(1, 5))]
    rows += [(900, 0, "user", None), (900, 1, "assistant", "x" * 200_000), (901, None, None, "no turn"), (902, 0, "assistant", "same"), (902, 0, "assistant", "same")]
    chats = defaultdict(list)
    for conv, _, role, text in rows:
        chats[conv].append((role or "", text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = chat.formatted_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)).collect()
    assert len(found) == len(chats)
    for row in found:
        turns = chats[row.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))
