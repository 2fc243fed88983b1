"""Operators on small tables made up for the test, with nulls, empty texts, repeats and extra columns."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import (
    fingerprints,
    licenses,
    mixing,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    repeats,
    secrets,
    toxicity,
)
from shelfmark.tables import work_dir

SCHEMA = "doc_id long, text string, source string, size long, spans string"


def prose(seed: int, words: int) -> str:
    """Made-up prose."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abdeilmnorstu", k=rnd.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 120)
    found = {1: base, 2: base, 3: base.replace(base.split()[60], "changed"), 4: None, 5: "", 6: "two words", 7: " \n "}
    found |= {10 + i: prose(50 + i, 40 + 17 * i) for i in range(12)}
    found[30] = prose(60, 30) + " é " + base[100:500] + " " + prose(61, 5000)
    found[31] = "la la " * 200
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_secrets_have_their_spans():
    # Made up: an Ed25519 key's DER form around zero bytes, and a token without a signature.
    der = bytes.fromhex("302e020100300506032b657004220420") + bytes(32)
    key = base64.b64encode(der).decode()
    token = base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=") + ".e30."
    text = f"é password: abc12345 token=short {key} AKIA{'X' * 12} {token} {'M' * 60}"
    found = [(kind, text[a:b]) for kind, a, b in secrets.find_secrets(text)]
    assert ("assign", "password: abc12345") in found and ("access", "AKIA" + "X" * 12) in found
    assert ("private_key", key) in found and ("signed_token", token) in found and len(found) == 4
    assert secrets.find_secrets(None) == secrets.find_secrets("") == []


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n    ", "\\n", "\\r\\n", "\\\\n"])
@pytest.mark.parametrize("size", [48, 239, 240, 241, 242])
def test_wrapped_keys_are_found_whole(line_end, size):
    # Made up: the DER form of a private key around zero bytes, wrapped like real ones.
    head = bytes.fromhex("020100300506032b6570")
    inner = size - len(head) - (4 if size < 128 else 6)
    octets = bytes([4, inner]) if size < 128 else bytes([4, 0x81, inner])
    body = head + octets + bytes(inner)
    key = base64.b64encode(bytes([0x30, len(body)] if size < 128 else [0x30, 0x81, len(body)]) + body).decode()
    wrapped = line_end.join(key[i : i + 64] for i in range(0, len(key), 64))
    for before, after in [("-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"), ("M" * 64, "more words")]:
        text = before + line_end + wrapped + line_end + after
        assert [text[a:b] for kind, a, b in secrets.find_secrets(text) if kind == "private_key"] == [wrapped]


def test_masked_text_keeps_the_rest(spark):
    rows = spark.createDataFrame([("a secret=12345678 b",), (None,)], "text string")
    assert [r[0] for r in rows.select(secrets.without_secrets("text")).collect()] == ["a [secret] b", None]


def test_fingerprints_follow_the_texts(spark, documents, texts):
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(documents, ["doc_id"]).collect()}
    assert found.keys() == texts.keys() and found[1] == found[2] and found[4] == found[5] == 0
    assert (found[1] ^ found[3]).bit_count() < 16 < (found[1] ^ found[20]).bit_count() + 8
    following = {r["doc_id"]: r["next_id"] for r in fingerprints.with_next(documents).collect()}
    ids = sorted(texts)
    assert following == dict(zip(ids, ids[1:] + ids[:1]))


def test_block_tables_find_every_near_fingerprint(spark):
    rnd = random.Random(4)
    values = [rnd.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rnd.sample(range(64), n)) for v in values for n in (1, 3, 4)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    pairs = [(r[0], r[1]) for r in fingerprints.near_fingerprints(table.limit(160), table).collect()]
    wanted = [(a, b) for a in signed for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    assert Counter(pairs) == Counter(wanted)


def test_text_statistics_count_repeats():
    found = dict(zip(quality_rules.STATISTICS, quality_rules.text_statistics("a b c d\na b c\n#$ x\n\n#$ x")))
    assert (found["n_words"], found["n_symbols"], found["n_dup_lines"], found["n_repeat_words"]) == (11, 4, 1, 6)
    assert set(quality_rules.text_statistics(None)) == {0}


def test_trees_keep_their_directions():
    rnd = np.random.default_rng(0)
    rows = rnd.random((2000, 2))
    labels = ((rows[:, 0] > 0.5) ^ (rnd.random(2000) < 0.1)).astype(float)
    trees = quality_rules.fit_trees(rows, labels, [1, -1])
    line = np.linspace(0, 1, 50)
    assert (np.diff(trees.probability(np.column_stack([line, np.full(50, 0.5)]))) >= 0).all()
    assert (np.diff(trees.probability(np.column_stack([np.full(50, 0.5), line]))) <= 0).all()
    assert ((trees.probability(rows) > 0.5) == (rows[:, 0] > 0.5)).mean() > 0.95
    assert quality_rules.fit_trees(np.zeros((0, 2)), np.zeros(0), [1, -1]).probability(rows[:2]).min() > 0.5


def test_licenses_are_found_where_they_stand(spark):
    notice = "x Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    rows = [(1, "Under the MIT-License. mit license"), (2, notice), (3, None), (4, "a license for fee"), (4, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.scan_licenses(documents, licenses.build_index(documents)).collect()
    found = {r["doc_id"]: ([n["at"] for n in r["names"]], r["notices"], r["score"]) for r in found}
    assert found[1][0] == [2, 4] and found[1][2] == 1
    assert found[2][1] == ["isc"] and found[3] == found[4] == ([], [], 0.0)


def test_repeated_strings_go(documents, texts):
    found = {r["doc_id"]: r for r in repeats.without_repeats(documents, 100).collect()}
    data = {i: (t or "").encode() for i, t in texts.items()}
    places = Counter(d[k : k + 100] for d in data.values() for k in range(len(d) - 99))
    for i, d in data.items():
        gone = {j for k in range(len(d) - 99) if places[d[k : k + 100]] > 1 for j in range(k, k + 100)}
        assert bytes(found[i]["kept"]) == bytes(c for j, c in enumerate(d) if j not in gone), i
        assert found[i]["n_spans"] == sum(j - 1 not in gone for j in gone)


def test_repeats_leave_only_their_spans_stored(spark, documents):
    base = work_dir(spark, "any").rpartition("/")[0].removeprefix("file:")
    before = set(os.listdir(base)) if os.path.isdir(base) else set()
    spans = repeats.repeated_spans(documents, 100)
    stored = {os.path.join(base, name) for name in set(os.listdir(base)) - before}
    assert stored == {os.path.dirname(f.removeprefix("file://")) for f in spans.inputFiles()}
    assert spans.count() > 0


def test_near_duplicates_match_brute_force(documents, texts):
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(documents, 3, 0.85).collect()}
    assert found[1]["component_id"] == found[2]["component_id"] == found[3]["component_id"] == 1
    assert all(found[i]["component_id"] == i and found[i]["kept"] for i in texts if i not in (2, 3))
    assert found[4]["n_shingles"] == found[7]["n_shingles"] == 0 and found[6]["n_shingles"] == 1


def test_many_near_copies_need_few_comparisons(spark, monkeypatch):
    # Made up: copies of one text with some words changed, many of them about as similar as the limit asks for.
    rnd, base, changed = random.Random(8), prose(70, 150).split(), {}
    for i in range(240):
        # Every fourth copy starts from the copy before it, so that some links don't lead to the text itself.
        words = list(changed[i - 1] if i % 4 == 3 else base)
        for at in rnd.sample(range(len(words)), rnd.randint(1, 3) if i % 4 == 3 else rnd.randint(2, 8)):
            words[at] = rnd.choice(base)
        changed[i] = words
    sets = {i: {tuple(w[k : k + 3]) for k in range(len(w) - 2)} for i, w in changed.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    compared, confirmed = [], near_duplicates.confirmed

    def counted(pairs, *others, **options):
        compared.append(pairs.count())
        return confirmed(pairs, *others, **options)

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    documents = spark.createDataFrame([(i, " ".join(w)) for i, w in changed.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(documents, 3, 0.85).collect()}
    assert found == group and 1 < len(set(group.values())) < 200
    assert compared[-1] < 5 * len(changed)  # of 120 pairs a document


def test_disguised_words_are_restored(spark):
    model = toxicity.character_model(spark.createDataFrame([("the idiot said stupid things to the idiot",), (None,)], "text string"))
    assert "idiot" in toxicity.plain_words("1d10t", model) and "idiot" in toxicity.pieces_of("an i d i o t said")


def test_long_disguises_are_restored(spark):
    # Made up: an insult drawn out by repeats or marks.
    model = toxicity.character_model(spark.createDataFrame([("the moron and the moron",)], "text string"))
    for word in ("m" + "o" * 40 + "ron", "m" + "-" * 30 + "0ron", "m.o.r.0" + "." * 20 + "n"):
        assert "moron" in toxicity.plain_words(word, model), word


def test_letters_set_apart_are_split_into_words(spark):
    # Made up: insults as people spell them out to get past a filter.
    model = toxicity.character_model(spark.createDataFrame([("you are an idiot and a moron",)], "text string"))
    vocabulary = toxicity.known_words({"you": 9, "are": 9, "and": 9, "idiot": 2, "moron": 2})
    for text, word in [
        ("you are a m o r o n", "moron"), ("y o u i d i o t", "idiot"), ("i d ! o t.", "idiot"), ("such p o o p", "poop"),
        ("y o u a r e " * 9 + "a n d m o r o n", "moron"), ("y  o  u   i  d  1  o  t", "idiot"),
    ]:
        words = {w for piece in toxicity.pieces_of(text) for w in toxicity.plain_words(piece, model, vocabulary)}
        assert word in words, text


@pytest.mark.parametrize("fit, score, label", [
    (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic"),
    (quality_model.fit_quality, quality_model.score_quality, "quality"),
])
def test_scores_tell_held_out_labels(spark, fit, score, label):
    # Made up: texts with the word "grumbler" or many symbols carry the label.
    texts = [(i, prose(i, 40) + (" grumbler ***" * 4 if i % 3 == 0 else "")) for i in range(300)]
    documents = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], f"doc_id long, {label} int")
    found = {r["doc_id"]: r["score"] for r in score(documents, fit(documents, labels)).collect()}
    assert np.mean([(found[i] >= 0.5) == (i % 3 == 0) for i in range(200, 300)]) > 0.9
    assert 0 <= found[900] == found[901] <= 1
    empty = score(documents, fit(documents, labels.limit(0))).agg(F.count("score")).first()[0]
    assert empty == 302


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 9), "hot" if i % 3 == 0 else (None if i % 3 == 1 else f"s{i % 5}")) for i in range(3000)]
    found = mixing.mix_sources(spark.createDataFrame([*rows, (None, None, "hot")], "doc_id long, text string, source string"))
    sums = found.groupBy("target", "source_size").agg(F.sum("taken").alias("taken"), F.max("copies").alias("copies")).collect()
    assert found.count() == 3001 and all(abs(r["taken"] - r["target"]) <= 9 and r["copies"] <= 2 for r in sums)
    assert mixing.mix_sources(found.select("doc_id", F.lit("").alias("text"), F.lit("a").alias("source")).limit(0)).count() == 0


def test_packed_pieces_hold_every_token(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    encode, pieces = Tokenizer.from_file(path).encode, packing.pack_documents(documents, path, 256).toPandas()
    for i, text in texts.items():
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, packing.END_ID], dtype="<u4")
        own = pieces[pieces["doc_id"] == i].sort_values("start")
        assert own["length"].sum() == len(ids) and (own["doc_tokens"] == len(ids)).all()
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own["start"], own["length"])] == list(own["ids_crc32"])
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 256


def test_digest_of_nothing_removed(spark):
    found = repeats.without_repeats(spark.createDataFrame([(1, "short")], "doc_id long, text string"))
    assert hashlib.sha256(found.first()["kept"]).hexdigest() == hashlib.sha256(b"short").hexdigest()


def test_documents_are_repeated_as_the_mix_says(spark):
    rows = [(i, "w " * (i % 9), ["hot", None, f"s{i % 5}"][i % 3], 7) for i in range(2000)] + [(None, "one two", "hot", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int").repartition(4)
    expected = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(documents).collect() if r["copies"]}
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == expected
    assert mixing.mixed_documents(documents.limit(0)).count() == 0
