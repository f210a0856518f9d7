"""Each operator against a plain computation over small made-up rows, with nulls, ties and empty texts."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from velocast.llm import (
    chat,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    packing,
    repeated_passages,
    token_store,
    toxicity,
)
from velocast.llm.token_ids import WordEncoder, default_tokenizer
from velocast.llm.word_hashes import hash_words

SCHEMA = "doc_id long, text string, lang string, source string, rank int, starts string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented words with copies, edited copies, shared passages and odd cases."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 8, 12, 60, 200]))) for _ in range(60)]
    shared = " ".join(rng.choices(words, k=30))
    for i in range(20):
        own = texts[i].split(" ")
        own[rng.randrange(len(own))] = "changed"
        texts.append(" ".join(own))
        texts.append(f"{texts[i + 20]}\n{shared} {i}")
    return [*texts, texts[0], texts[0], "", None, " \n\t ", "one", "same " * 400, "x" * 5000]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "aa", "s" if i % 3 else None, 1, "c") for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, size: int) -> set:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_word_encoder_equals_the_tokenizer(rows):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(default_tokenizer())
    texts = [r[1] or "" for r in rows] + ["  a  b \n\n c\t d", "it's  12ab,. !!", "a\n b <|endoftext|> c", "\x1c x"]
    encoder = WordEncoder(default_tokenizer())
    for end_id in (0, 2):
        ids, ends = encoder.encode(texts, end_id)
        for text, own in zip(texts, np.split(ids, ends[:-1])):
            assert own.tolist() == [*plain.encode(text, add_special_tokens=False).ids, end_id]


def test_texts_around_special_tokens_are_encoded_on_their_own():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(default_tokenizer())
    rng = random.Random(6)
    parts = ["<|endoftext|>", "<|endof", "|>", " ", "  ", "\n", "\n\n", "\t", "\xa0", "word", "it's", "12", "\u2028", ".."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(3000)]
    ids, ends = WordEncoder(default_tokenizer()).encode(texts, 0)
    for text, own in zip(texts, np.split(ids, ends[:-1])):
        assert own[:-1].tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_packing_places_every_piece_once_without_gaps(documents, empty, rows):
    packed = packing.pack_documents(documents, capacity=128).toPandas().sort_values(["sequence_id", "offset"])
    before = packed.groupby("sequence_id")["length"].cumsum() - packed["length"]
    assert (before == packed["offset"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 128
    assert packed["doc_id"].nunique() == len(rows)
    assert packed["sequence_id"].nunique() <= 1.05 * packed["length"].sum() / 128 + 1
    assert packing.pack_documents(empty).count() == 0


def test_token_store_round_trip(spark, documents, rows, tmp_path):
    token_store.write_token_store(documents, str(tmp_path / "store"), default_tokenizer())
    got = token_store.read_token_store(spark, str(tmp_path / "store")).toPandas().sort_values("start")
    assert got["doc_id"].tolist() == [r[0] for r in rows]
    ids, ends = WordEncoder(default_tokenizer()).encode([r[1] or "" for r in rows], 2)
    assert b"".join(got["ids"].map(bytes)) == ids.astype("<u4").tobytes()
    assert (got["start"] + got["n_tokens"]).tolist() == ends.tolist()
    one = token_store.read_token_store(spark, str(tmp_path / "store"), doc_id=3).collect()
    assert [(r["doc_id"], r["start"]) for r in one] == [(3, ends[2])]


def test_near_duplicates_equal_all_pairs(documents, empty, rows):
    sets = {r[0]: shingles(r[1], 4) for r in rows}
    label = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    groups = near_duplicates.near_duplicate_groups(documents, near_duplicates.Likeness(4, 85)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in groups} == {k: (len(s), label[k]) for k, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicate_links_are_all_linked_pairs(documents, empty, rows):
    first: dict[frozenset, int] = {}
    for doc_id, text, *_ in rows:
        first.setdefault(frozenset(shingles(text, 4)), doc_id)
    expected = {(i, j) for (a, i), (b, j) in combinations(first.items(), 2) if a & b and 100 * len(a & b) >= 60 * len(a | b)}
    links = near_duplicates.near_duplicate_links(documents, near_duplicates.Likeness(4, 60)).collect()
    assert sorted((r["src"], r["dst"]) for r in links) == sorted(expected)
    assert expected
    assert near_duplicates.near_duplicate_links(empty).count() == 0


def test_a_group_of_drifting_copies_is_joined_as_all_pairs_would(spark):
    rng = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(250):
        own = list(base)
        for _ in range(rng.randint(1, 12)):
            own[rng.randrange(len(own))] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(own))
    sets = [{tuple(t.split(" ")[i : i + 4]) for i in range(147)} for t in texts]
    component = list(range(len(texts)))
    linked = {(a, b) for a, b in combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    for a, b in sorted(linked):
        if component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(documents, near_duplicates.Likeness(4, 85)).collect()
    assert {r["doc_id"]: r["component_id"] for r in groups} == dict(enumerate(component))
    assert 1 < len(set(component)) < len(texts)
    links = near_duplicates.near_duplicate_links(documents, near_duplicates.Likeness(4, 85)).collect()
    assert {(r["src"], r["dst"]) for r in links} == linked and len(links) == len(linked) > len(texts)


def test_linked_sets_share_a_segment():
    rng = np.random.default_rng(1)
    likeness = near_duplicates.Likeness(5, 80)
    for size in [*range(1, 40), 100, 500]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            b = np.unique(np.concatenate([a[rng.random(len(a)) > 0.1], rng.integers(0, 2**63, size // 9).astype(np.uint64)]))
            if likeness.links(a, b) and not np.array_equal(a, b):
                assert len(np.intersect1d(near_duplicates.segment_keys(a, likeness), near_duplicates.segment_keys(b, likeness)))


def test_repeated_passages_equal_a_scan_in_order(documents, empty, rows):
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        covered = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                covered.update(range(i, i + 20))
            seen.add(window)
        expected[doc_id] = (len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered))
    kept = repeated_passages.remove_repeated_passages(documents, others=["starts"]).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], " ".join(WORD.findall(r["kept"]))) for r in kept} == expected
    assert {r["others"]["starts"] for r in kept} == {"c"}
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_only_repeated_passages_are_cut_out_of_a_text(spark):
    # Made-up texts with indented lines.
    passage = "\n".join(f"  p{i}\tq{i}" for i in range(12))
    rows = [
        (1, f"def f():\r\n\treturn  1\n\n{passage}\n"), (2, " clean\n\n\ttext \u00a0 \U0001f600\n"), (3, f"\U0001f600 a\n\n{passage}\n    b  c\n"),
        (4, f"{passage}\n  d\n"), (5, f"e\n  f {passage}\n"), (6, f"{passage}"), (7, f"{passage}"), (8, f"g {passage}\n  h"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(documents).collect()}
    assert {k: r["kept"] for k, r in found.items()} == {
        1: rows[0][1], 2: rows[1][1], 3: "\U0001f600 a\n\n  b  c\n", 4: "d\n", 5: "e\n  f\n", 6: "", 7: "", 8: "g\n  h"
    }
    for doc_id, text in rows:
        for cut in reversed(found[doc_id]["cuts"]):
            text = text[: cut["start"]] + text[cut["stop"] :]
        assert text == found[doc_id]["kept"]


def test_recurring_phrases_alone_do_not_put_windows_into_the_shuffle(spark, monkeypatch):
    # Made-up phrases of ten words in ever new orders: phrases recur, windows of 20 words do only in the last two texts.
    rng = random.Random(2)
    phrases = [" ".join(f"w{i}x{k}" for k in range(10)) for i in range(200)]
    texts = [" ".join(f"{p} n{i}y{k}" for k, p in enumerate(rng.sample(phrases, 6))) for i in range(100)]
    texts += [f"{texts[0]} end", f"{texts[0]} stop"]
    written = []

    def counted(rows, *args, cut=repeated_passages.cut_lineage, **options):
        table = cut(rows, *args, **options)
        if "window" in table.columns:
            written.append(table.count())
        return table

    monkeypatch.setattr(repeated_passages, "cut_lineage", counted)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: r["n_removed"] for r in repeated_passages.remove_repeated_passages(documents).collect()}
    assert {k: n for k, n in kept.items() if n} == {100: 66, 101: 66}
    repeated = 3 * (66 - 19)
    assert len(written) == 1 and repeated <= written[0] < 2 * repeated


def test_mixing_uses_every_document_and_evens_out_sources(spark, empty):
    rows = [(i, "word " * 10, "aa", "large" if i % 10 else "small", 0, "") for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), evenness=0.8).groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")
    ).toPandas().set_index("source")
    share = mixed["n"] / mixed["n"].sum()
    assert -(share * np.log(share)).sum() / math.log(2) == pytest.approx(0.8, abs=0.01)
    assert mixed["ids"].to_dict() == {"large": 1800, "small": 200}
    assert mixing.mix_sources(empty).count() == 0


def test_fingerprints_can_be_added_and_compared(spark):
    fp = fingerprints.fingerprint
    row = spark.range(1).select(
        (fp(F.lit("a b\nc d e")) == fp(F.lit("c d e\na b"))).alias("any_order"),
        (fp(F.lit("a b")) == fp(F.lit("a c"))).alias("other_text"),
        (fingerprints.with_paragraphs(fp(F.lit("a b")), fp(F.lit("c d e"))) == fp(F.lit("a b\nc d e"))).alias("inserted"),
        (fingerprints.without_paragraphs(fp(F.lit("a b\nc")), fp(F.lit("c"))) == fp(F.lit("a b"))).alias("deleted"),
        (fp(F.lit(None).cast("string")) == fp(F.lit(""))).alias("null_is_empty"),
        fingerprints.likeness(fp(F.lit("a b c d\ne f g h")), fp(F.lit("a b c d\ni j k l"))).alias("half"),
    ).first()
    assert row[:5] == (True, False, True, True, True)
    assert 0.2 < row["half"] < 0.8


def test_fingerprints_count_a_pair_that_a_text_repeats_very_often(spark):
    fp = fingerprints.fingerprint
    often = F.repeat(F.lit("a "), (1 << 15) + 1)
    row = spark.range(1).select(
        fingerprints.likeness(fp(often), fp(F.repeat(F.lit("a "), 1000))).alias("same_words"),
        F.length(fingerprints.as_text(fp(often))).alias("digits"),
    ).first()
    assert row["same_words"] > 0.99
    assert row["digits"] == 16 * (fingerprints.WHOLE + fingerprints.PAIRS)


def test_chat_windows_keep_every_turn_and_target_once(spark):
    # Made-up turns; some texts look like control strings of chat templates.
    odd = ["", None, "<|end|> \\ </s>", "[INST] <<SYS>> \\\\ <s>", "line\nbreak"]
    rows = [(1, t, ["user", "assistant"][t % 2] if t else "system", odd[t % 5] if t % 7 else "word " * 60) for t in range(40)]
    windows = chat.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=200)
    parts = windows.orderBy("window").select(
        "n_repeated", chat.window_turns(F.col("text")).alias("turns"), chat.window_targets(F.col("text"), F.col("loss")).alias("targets")
    ).collect()
    assert len(parts) > 3
    assert [(t["role"], t["text"]) for p in parts for t in p["turns"][p["n_repeated"] :]] == [(r[2], r[3] or "") for r in rows]
    assert [t for p in parts for t in p["targets"]] == [r[3] or "" for r in rows if r[2] == "assistant"]
    assert all(p["turns"][0]["role"] == "system" for p in parts)


def test_toxicity_recognises_new_endings():
    # Made-up insults: one stem with many endings.
    rng = random.Random(2)
    word = lambda: "".join(rng.choices(["an", "er", "th", "on", "re"], k=3))
    texts = [" ".join([word() for _ in range(40)] + ([f"vequ{word()}"] if i % 4 == 0 else [])) for i in range(800)]
    model = toxicity.train(texts, [int(i % 4 == 0) for i in range(800)], epochs=5)
    scores = toxicity.Scorer(model).of(pa.array([text + bad for text in texts[1:200:4] for bad in ("", " vequxyz")]))
    assert np.mean(scores[1::2] > scores[::2]) > 0.95
    assert len(set(toxicity.Scorer(model).of(pa.array([None, "", "12 !"])))) == 1


def test_an_insult_late_in_a_run_of_letters_counts():
    # A made-up insult glued to a long run of letters.
    texts = [" ".join(["calm", "words"] * 5 + (["vequit"] if i % 2 else [])) for i in range(100)]
    model = toxicity.train(texts, [i % 2 for i in range(100)], epochs=5)
    plain, late = toxicity.Scorer(model).of(pa.array(["calmwords" * 20, "calmwords" * 20 + "vequit"]))
    assert late > plain


def test_training_holds_little_more_than_the_ngrams():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=12)) for _ in range(30_000)]
    texts = [" ".join(rng.choices(words, k=100)) for _ in range(1500)]
    tracemalloc.start()
    try:
        toxicity.train(texts, [i % 2 for i in range(1500)], epochs=1)
        assert tracemalloc.get_traced_memory()[1] < 95_000_000
    finally:
        tracemalloc.stop()


def test_long_texts_are_in_the_labelled_sample(spark):
    documents = spark.createDataFrame([(i, "word " * 10**i) for i in range(6)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, toxic int")
    assert toxicity.labelled_sample(documents, labels).agg(F.max(F.length("text"))).first()[0] == 500_000


def test_labelled_texts_are_not_shuffled(spark):
    documents = spark.createDataFrame([(i % 5, f"word {i}") for i in range(10)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, toxic int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sample = toxicity.labelled_sample(documents, labels)
        plan = sample._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(map(tuple, sample.collect())) == sorted((f"word {i}", i % 5 % 2) for i in range(10) if i % 5 < 4)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_words_with_the_same_letters_in_another_order_have_other_hashes():
    # Two words of 1024 letters that a polynomial hash modulo a power of two can't tell apart.
    odd = [bin(i).count("1") % 2 for i in range(1024)]
    words = ["".join("ab"[x] for x in odd), "".join("ba"[x] for x in odd), "a" * 70 + "b", "a" * 69 + "ba", "ab", "ba"]
    assert len(set(hash_words(pa.array([" ".join(words)])).hashes.tolist())) == len(words)


def test_languages_of_held_out_documents(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    held_out = documents.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language.fit_languages(documents.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0))
    right = language.predict_languages(held_out, model).join(held_out, "doc_id").select((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert right.agg(F.avg(right.columns[0])).first()[0] > 0.9
    none = language.predict_languages(spark.createDataFrame([(1, None), (2, "12 !"), (3, "½ ²"), (4, "")], "doc_id long, text string"), model)
    assert {r["lang_pred"] for r in none.collect()} == {"und"}


def test_scoring_holds_the_words_of_few_texts_at_a_time():
    model = toxicity.SubwordModel(np.zeros(64, np.float32), np.ones(64, bool), 0.0)
    texts = pa.array(["some words again " * 300] * 800)
    tracemalloc.start()
    try:
        assert len(toxicity.Scorer(model).of(texts)) == 800
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()
