"""The corpus jobs against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxquality.llm import (
    chat, exact_dedup, language, mixing, personal_data, repeats, simhash, token_files, vectors, word_bpe)

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, bucket string, digest string"


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: null, empty, white space only, very long, copies, passages and other scripts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 12))) for _ in range(60)]
    passage = rng.choices(words, k=60)
    texts = [None, "", " \t\n", "x " * 3000, "one", "One  more\ttext.", "Onemoretext.", "1 2 3", "漢字 и кириллица ", "'s 's\n\n  a"]
    for _ in range(40):
        own = rng.choices(words, k=rng.randint(1, 90))
        texts.append((rng.choice([" ", "  ", "\n"])).join(own + passage[rng.randint(0, 20):] * rng.randint(0, 1)))
    texts += texts[10:20]
    return [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", "b", "d") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("window, shard", [(8, 10_000), (35, 10_000), (8, 3), (35, 3)])
def test_repeated_passages_match_counting_all_windows(docs, rows, window, shard, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", shard)
    texts = {r[0]: WORD.findall(r[1] or "") for r in rows}
    seen = [tuple(w[k:k + window]) for w in texts.values() for k in range(len(w) - window + 1)]
    twice = {w for w in seen if seen.count(w) > 1} if len(seen) < 3000 else None
    if twice is None:
        from collections import Counter
        twice = {w for w, n in Counter(seen).items() if n > 1}
    for row in repeats.remove_repeats(docs, window).collect():
        words = texts[row.doc_id]
        gone = {j for k in range(len(words) - window + 1) if tuple(words[k:k + window]) in twice for j in range(k, k + window)}
        kept = [w for j, w in enumerate(words) if j not in gone]
        assert (row.n_words, row.n_removed, row.kept_text) == (len(words), len(gone), " ".join(kept))


def test_a_common_sentence_is_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", 50)
    common = " ".join(f"c{k}" for k in range(20))
    texts = spark.createDataFrame([(i, " ".join([f"a{i}-{k}" for k in range(40)] + [common] + [f"b{i}-{k}" for k in range(40)]))
                                   for i in range(300)], "doc_id long, text string")
    marked = texts.join(repeats.mark_segments(texts, 35), "doc_id", "left")
    sizes = repeats.distinct_segments(marked, 35).groupBy("anchor").count()
    assert 0 < sizes.agg(F.max("count")).first()[0] <= 50


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    content = tokenizer_file("byte_bpe_50k.json").decode()
    token_files.write_token_ids(docs, str(tmp_path / "ids"), content)
    found = {r.doc_id: r for r in token_files.id_checksums(token_files.read_token_ids(spark, str(tmp_path / "ids"))).collect()}
    tokenizer, start = Tokenizer.from_str(content), 0
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), crc)
        start += len(ids)


def test_word_bpe_equals_encoding_whole_texts(docs, rows):
    import tiktoken

    content = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coder = tiktoken.Encoding("t", pat_str=word_bpe.SPLIT, mergeable_ranks=word_bpe._ranks(content), special_tokens={})
    found = {r.doc_id: r for r in word_bpe.decode(word_bpe.encode(docs, content), content).collect()}
    for doc_id, text, *_ in rows:
        assert found[doc_id].token_ids == coder.encode_ordinary(text or "")
        assert bytes(found[doc_id].decoded).decode() == (text or "")


def test_packed_integers_round_trip():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2097151, 2097152, (1 << 28) - 1])
    assert (word_bpe.unpack(word_bpe.pack(numbers)[0]) == numbers).all()


@pytest.mark.parametrize("bucket", [100_000, 3])
def test_exact_duplicates_match_grouping(docs, rows, bucket, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_KEYS", bucket)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), doc_id))
    expected = {doc_id: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, doc_id in g}
    late = F.col("doc_id") % (2 if bucket > 3 else 9) > 0  # a small snapshot, if buckets are small
    for row in exact_dedup.exact_duplicates(docs.filter(~late), docs.filter(late)).collect():
        assert (row.keep_id, row.group_size, row.text_sha256) == expected.pop(row.doc_id)
    assert not expected


@pytest.mark.parametrize("n", [1, 2, 50, 5000])
def test_filter_holds_its_keys_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, 2 * n, dtype=np.uint64)
    held = exact_dedup.build_filter(keys[:n])
    assert exact_dedup.may_contain(held, keys[:n]).all()
    assert exact_dedup.may_contain(held, keys[n:]).sum() <= 5 + n / 100


def test_close_pairs_match_all_comparisons(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(60)}
    prints |= {p ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 5))) for p in list(prints) for _ in range(3)}
    prints = sorted(simhash._signed(p % (1 << 64)) for p in prints)
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3).collect()
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_simhash_puts_copies_together(docs, rows):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(found) == len(rows)
    assert found[0].component_id == found[1].component_id == found[2].component_id == 0 and found[0].fingerprint == 0
    assert all(found[50 + i].fingerprint == found[10 + i].fingerprint for i in range(10))


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    data = np.concatenate([base, base[:20] + rng.normal(scale=0.05, size=(20, 16)), base[:5], base[:1] * 1e200])
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0]), (905, [])]
    unit = data / np.abs(data).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows) and all(found[i].kept and found[i].n_links == 0 for i in range(900, 906))
    assert sum(found[i].n_links for i in range(len(data))) >= 0.9 * (near.sum() - len(data))
    assert all(found[i].n_links <= near[i].sum() - 1 for i in range(len(data)))


def test_most_pairs_just_above_the_threshold_are_found(spark):
    rng = np.random.default_rng(3)
    base, other = rng.normal(size=(2, 1500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    other -= (other * base).sum(axis=1, keepdims=True) * base
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = np.repeat([0.9501, 0.96, 0.97], 500)[:, None]
    data = np.concatenate([base, cosine * base + np.sqrt(1 - cosine ** 2) * other])
    found = vectors.near_duplicates(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>"))
    linked = np.zeros(len(data), bool)
    linked[[r.vec_id for r in found.filter("n_links = 1").collect()]] = True
    assert linked[:1500].reshape(3, 500).mean(axis=1).min() >= 0.95


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 9), ["a", "b", None][i % 3]) for i in range(3000)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sums = found.groupBy("source_size", "target").agg(F.sum(F.col("copies") * F.col("size")), F.max("copies")).collect()
    for size, target, taken, most in sums:
        assert abs(taken - target) <= 20 and target <= 2 * size and most <= 2
    assert sorted(found.collect()) == sorted(found.collect())


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    words = {"aa": ["the", "thing", "with"], "bb": ["der", "nicht", "schön"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(120) for lang in [["aa", "bb"][i % 2]]]
    rows += [(500, None, "aa"), (501, "12 34", "bb"), (502, "", None), (503, "x" * 5000, None)]
    found = {r.doc_id: r for r in language.identify(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:120])
    assert [found[i].lang_pred for i in (500, 501, 502)] == ["und"] * 3
    assert found[7].held_out == (zlib.crc32(b"7") % 4 == 2)


def test_rare_languages_are_learned(spark):
    rows = [(i, "the thing with words", "aa") for i in range(2000)] + [(2000 + i, "schön nicht der", "bb") for i in range(5)]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                              tokenizer_file("byte_bpe_multi_50k.tiktoken"), train_rows=20)
    assert {tuple(r) for r in found.filter("doc_id >= 2000").select("lang_pred").collect()} == {("bb",)}


def test_disguised_identifiers_keep_their_places():
    # All addresses and numbers here are made up for the test.
    for text, kind, hidden in [
            ("write john (at) example (dot) com now", "email", "john (at) example (dot) com"),
            ("to jоhn@exаmple.com.", "email", "jоhn@exаmple.com"),
            ("call +1 five five five one two three four five six seven now", "phone",
             "+1 five five five one two three four five six seven")]:
        (start, end), = personal_data.find_disguised(text, personal_data.find_plain(text))[kind]
        assert text[start:end] == hidden
    for text in ("He is at home. A dot.", "one two three", "We met at noon.com"):
        assert not any(personal_data.find_disguised(text, personal_data.find_plain(text)).values())


@pytest.mark.parametrize("kind, hidden", [
    # All addresses and numbers here are made up for the test.
    ("email", "jo\u200bhn@example.com"), ("email", "jαne.smıth@example.com"), ("email", "jоhn@example.com"), ("email", "john dot doe@example.com"), ("email", "john@mail.exаmple.com"),
    *[("email", f"john {at} example.com") for at in ("[@]", "{at}", "<at>", "( at )", "[ at ]")],
    ("phone", "+1 415 five five five 0199"), ("phone", "+one 415 555 0199"), ("ip", "192 dot 168 dot one dot 1"),
    ("ip", "one nine two dot one six eight dot one dot one"), ("ip", "one nine two.one six eight.one.one")])
def test_partly_disguised_identifiers_are_found_whole(kind, hidden):
    text = f"Send it: {hidden}; thanks"
    (start, end), = personal_data.find_disguised(text, personal_data.find_plain(text))[kind]
    assert text[start:end] == hidden


def test_layouts_and_control_strings(spark):
    # Made-up chats; one holds the template's own control strings as text.
    marked = "</s>[INST] ok <\\s> <s>[/INST]<"
    records = ['{"messages":[{"role":"user","content":%s},{"role":"assistant","content":null}]}' % repr(marked).replace("'", '"'),
               '{"prompt":"p","completion":"c"}', '{"instruction":"i","input":"x","output":"o"}', '{"other":1}', '{"messages":[]}']
    turns = chat.canonical_turns(spark.createDataFrame([(r,) for r in records], "j string").select(F.parse_json("j").alias("record")))
    found = [r.turns and [tuple(t) for t in r.turns] for r in turns.collect()]
    assert found == [[("user", marked), ("assistant", "")], [("user", "p"), ("assistant", "c")],
                     [("user", "i\nx"), ("assistant", "o")], None, []]
    back = chat.format_turns(turns).select(chat.read_turns(F.col("formatted")).alias("t")).collect()
    assert [r.t and [tuple(t) for t in r.t] for r in back] == found


def test_empty_tables_and_clashing_columns(none):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    for frame in (repeats.remove_repeats(none), word_bpe.encode(none, ranks), exact_dedup.exact_duplicates(none, none),
                  simhash.near_duplicates(none), mixing.mix(none), language.identify(none, ranks), personal_data.find(none)):
        assert frame.collect() == []


def test_word_scores_sum_all_ways_to_cut_a_word():
    from decimal import Decimal

    import pyarrow as pa

    from rxquality.llm.flat import Texts

    content = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    pieces = language.Pieces(content)
    numbers = {t: i for i, t in enumerate(sorted(set(word_bpe._ranks(content)) | {bytes([b]) for b in range(256)}))}
    chances = np.random.default_rng(0).random((pieces.count, 2)) ** 3
    chances /= chances.sum(axis=0)
    words = [w.encode() for w in (" the", " understanding", "漢字かな", "x" * 300, "-" * 150, " internationalization", "a", "né é")]
    scores = language.word_scores(Texts(pa.array(words, pa.binary())), pieces, chances)
    for word, found in zip(words, scores):
        sums = [[Decimal(1)] * 2]
        for end in range(1, len(word) + 1):
            cuts = [(s, numbers[word[s:end]]) for s in range(max(0, end - 130), end) if word[s:end] in numbers]
            sums.append([sum(sums[s][k] * Decimal(chances[i, k]) for s, i in cuts) for k in (0, 1)])
        assert np.allclose(found, [float(x.ln()) for x in sums[-1]])


def test_numerals_are_no_letters(spark):
    rows = [(i, "the thing with words", "aa") for i in range(20)] + [(90, "½ ① ²", None), (91, "1 ª", None)]
    found = {r.doc_id: r.lang_pred for r in language.identify(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect()}
    assert (found[90], found[91]) == ("und", "aa")


def test_pieces_of_many_texts_are_encoded_as_whole_texts():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from rxquality.llm.flat import Texts

    content = tokenizer_file("byte_bpe_50k.json").decode()
    whole, encoder = Tokenizer.from_str(content), token_files.PieceEncoder(content, capacity=40)
    whole.encode_special_tokens = True
    texts = ["", None, "a", " a", "  a", "a  b", "a \n b", " \n", "x<|endoftext|> y", "a 　b", "'s 's", " 漢", "a" * 70_000 + " b c", " b c d e f g"] * 2
    for part in (texts[:9], texts[9:20], texts[20:]):
        ids, bounds = encoder.encode(Texts(pa.array(part, pa.string())))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
            whole.encode(t or "", add_special_tokens=False).ids for t in part]
