"""Decontamination, classifiers and packing."""

from __future__ import annotations

import os
import random
import re
import subprocess
import sys
from itertools import combinations

import numpy as np
import pytest
from conftest import ROOT, data_dir
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightdesk.llm import contamination, language, packing, quality, sharding, tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def table(spark, scale, name):
    return spark.read.parquet(f"{data_dir(scale)}/{name}.parquet")


def test_leaks_match_a_search_for_whole_windows(spark):
    words = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    docs, items = table(spark, "sf0.01", "documents"), table(spark, "sf0.01", "benchmark")
    windows = {tuple(w[i:i + 12]): r.item_id for r in items.collect() for w in [words(r.text)] for i in range(len(w) - 11)}
    expected = {(r.doc_id, windows[k]) for r in docs.collect() for w in [words(r.text)]
                for i in range(len(w) - 11) if (k := tuple(w[i:i + 12])) in windows}
    found = contamination.contaminated(docs, items).collect()
    assert expected and {(r.doc_id, r.item_id) for r in found} == expected
    assert contamination.without_contaminated(docs, items).count() == docs.count() - len({d for d, _ in expected})


@pytest.mark.parametrize(("text", "words"), [
    ("ab c1, d", "ab c1 d"), ("«été» – naïve…", "été naïve"), ("don’t", "don t"), ("北京abc大学。12年", "北 京 abc 大 学 12 年"),
    ("カタカナ、ひ", "カ タ カ ナ ひ"), ("ที่นี่x", "ที่ นี่ x"), ("हिन्दी है", "हिन्दी है"), ("한국어 글", "한국어 글"), ("❤️ 😀a𠀀", "a 𠀀"), ("é", "é"), ("", "")])
def test_words_of_many_scripts(text, words):
    data = text.encode()
    starts, ends = contamination.word_spans(np.frombuffer(data, np.uint8))
    assert [data[a:b].decode() for a, b in zip(starts, ends)] == words.split()


def test_the_character_table_is_built_once():
    assert contamination._characters() is contamination._characters()


def test_copies_in_scripts_without_spaces_are_found(spark):
    item = "春眠不觉晓处处闻啼鸟夜来风雨声花落知多少"
    docs = spark.createDataFrame([(1, f"他说：{item}。"), (2, "今天天气很好我们去公园散步吧")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.start_word, r.matching) for r in contamination.contaminated(docs, items).collect()] == [(1, 7, 2, 12)]


def test_any_two_changed_words_are_tolerated():
    item = np.arange(1, 13, dtype=np.uint64)
    for a in range(12):
        for b in range(a):
            changed = item.copy()
            changed[[a, b]] = 99, 98
            assert any((contamination.seeds_of(item, m) == contamination.seeds_of(changed, m)).any() for m in contamination.MASKS)
            assert contamination.best_window(changed, item, 0, 12) == (0, 12, 10)


@pytest.mark.parametrize("size", range(5, 13))
def test_every_allowed_change_of_short_items_is_tolerated(size):
    item = np.arange(1, size + 1, dtype=np.uint64)
    for places in combinations(range(size), size // 5):
        changed = item.copy()
        changed[list(places)] = 99
        assert any((contamination.seeds_of(item, m) == contamination.seeds_of(changed, m)).any() for m in contamination.masks_for(size))


def test_short_items_with_a_changed_word_are_found(spark):
    docs = spark.createDataFrame([(i, " ".join("x" if i == k else w for k, w in enumerate("abcde"))) for i in range(6)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    assert {(r.doc_id, r.matching) for r in contamination.contaminated(docs, items).collect()} == {(i, 4 + (i == 5)) for i in range(6)}


def test_leaks_of_odd_rows(spark):
    line = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame([
        (1, "intro " + " ".join(line)), (2, None), (3, ""), (4, " ".join(line[:11] + ["x"] * 40)), (None, "clean words"),
        (5, " ".join(["x", "y", "z"] + line[3:12])), (6, "q " * 90_000 + " ".join(line).upper()), (6, " ".join(line))],
        "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    items = spark.createDataFrame([(1, " ".join(line)), (1, " ".join(line)), (2, "w1 w2"), (3, None), (4, "q")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start_word, r.words, r.matching) for r in contamination.contaminated(docs, items).collect()}
    assert found == {(1, 1): (1, 12, 12), (4, 1): (0, 12, 11), (6, 1): (0, 12, 12)}
    assert contamination.contaminated(docs, items.limit(0)).count() == 0
    assert contamination.contaminated(docs.limit(0), items).count() == 0
    assert {r.doc_id for r in contamination.without_contaminated(docs, items).collect()} == {2, 3, 5, None}


def test_leaks_go_whatever_their_ids(spark):
    line = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, line), (None, "clean"), (1, line), (1, "clean"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, line)], "item_id long, text string")
    kept = contamination.without_contaminated(docs, items).collect()
    assert {tuple(r) for r in kept} == {(None, "clean"), (1, "clean"), (2, None)}


def test_languages_of_held_out_documents(spark):
    docs = table(spark, "sf0.1", "documents").withColumn("held_out", F.col("doc_id") % 3 == 0)
    model = language.train(docs.where("NOT held_out"), 2_000)
    assert (model.weights == 0).mean() > 0.8
    found = language.predict(docs.where("held_out"), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score")).first()
    assert right > 0.98 and abs(right - score) < 0.02
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (None, "the and of")], "doc_id long, text string")
    assert {r.doc_id: (r.lang_pred, r.score > 0) for r in language.predict(odd, model).collect()} == {
        1: ("und", False), 2: ("und", False), 3: ("und", False), None: ("en", True)}
    assert language.predict(odd.limit(0), model).count() == 0


def test_parts_of_a_long_text_have_all_ngrams(monkeypatch):
    points = language.letters("Straße à la carte, " * 50)
    whole = np.sort(np.concatenate(list(language.ngrams(points))))
    monkeypatch.setattr(language, "_PART", 7)
    parts = np.concatenate([g for p in language._parts(points) for g in language.ngrams(p)])
    assert set(parts) == set(whole)


def test_quality_of_held_out_documents(spark):
    docs = table(spark, "sf0.1", "documents")
    labelled = docs.join(table(spark, "sf0.1", "labels"), "doc_id")
    model = quality.train(labelled.where("doc_id % 5 <> 0"), 2_000)
    found = quality.score(labelled.where("doc_id % 5 = 0"), model).join(labelled.select("doc_id", "quality"), "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == r.quality for r in found]) > 0.98
    odd = spark.createDataFrame([(1, None), (2, " \n\n"), (2, " \n\n"), (None, "x" * 3_000_000)], "doc_id long, text string")
    scores = quality.score(odd, model).collect()
    assert len(scores) == 4 and all(0 <= r.score <= 1 for r in scores)
    assert quality.keep_good(docs, model).columns == docs.columns
    assert quality.keep_good(docs.limit(0), model).count() == 0


def test_marginals_match_all_labelings():
    rng = np.random.default_rng(5)
    lines, changes = np.array([3, 0, 1, 4]), rng.normal(size=(2, 2))
    good = rng.normal(size=8)
    likely, totals, expected = quality.marginals(good, changes, lines)
    at, pairs = 0, np.zeros((2, 2))
    for text, count in enumerate(lines):
        labelings = [[n >> k & 1 for k in range(count)] for n in range(1 << count)]
        weights = np.exp([sum(good[at + k] * y for k, y in enumerate(ys)) + sum(changes[a, b] for a, b in zip(ys, ys[1:]))
                          for ys in labelings])
        if count:
            assert np.isclose(np.exp(totals[text]), weights.sum())
        for ys, weight in zip(labelings, weights / weights.sum()):
            for a, b in zip(ys, ys[1:]):
                pairs[a, b] += weight
        for k in range(count):
            assert np.isclose(likely[at + k], sum(w for ys, w in zip(labelings, weights) if ys[k]) / weights.sum())
        at += count
    assert np.allclose(pairs, expected)


def test_token_pieces_match_the_tokenizer(spark):
    marked = [(-1, "a<|endoftext|>b"), (-2, "<|endoftext|><|endoftext|> é <|endoftext|"), (-3, " <|endoftext|> \n")]  # made up for the test
    docs = table(spark, "odd", "documents").select("doc_id", "text").union(spark.createDataFrame(marked, "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    found = tokens.token_pieces(docs, TOKENIZER, 300).orderBy("doc_id", "piece").collect()
    joined = {}
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        whole = joined.setdefault(r.doc_id, [])
        assert (r.start, r.length) == (len(whole), len(ids)) and (r.piece == 0 or len(ids) == 300)
        whole += ids
    assert joined == expected


@pytest.mark.parametrize("seed", range(30))
def test_plan_matches_best_fit_piece_by_piece(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 40)
    histogram = {rng.randint(1, capacity): rng.randint(1, 60) for _ in range(rng.randint(0, 12))}
    runs, filled = sorted(packing.plan(histogram, capacity)), {}
    for run, after in zip(runs, [*runs[1:], (None,)]):
        length, rank, first, offset = run
        for k in range((after[1] if after[0] == length else histogram[length]) - rank):
            filled.setdefault(first + k, []).append((offset, length))
    assert sorted(filled) == list(range(len(filled)))
    assert sum(map(len, filled.values())) == sum(histogram.values())
    for places in filled.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= capacity
    rooms = []
    for length in sorted(histogram, reverse=True):
        for _ in range(histogram[length]):
            best = min((r for r in rooms if r >= length), default=None)
            if best is not None:
                rooms.remove(best)
            rooms.append((capacity if best is None else best) - length)
    assert len(filled) == len(rooms)


def test_packed_sequences_hold_every_piece(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_ROWS", 300)
    pieces = tokens.token_pieces(table(spark, "odd", "documents"), TOKENIZER, 512).withColumn("offset", F.lit("clash"))
    packed = packing.pack(pieces, 512)
    total = pieces.agg(F.sum("length")).first()[0]
    found = packing.sequences(packed).select(F.length("ids")).collect()
    assert max(r[0] for r in found) <= 4 * 512 and sum(r[0] for r in found) == 4 * total
    assert len(found) <= 1.01 * total / 512 + 1
    rows = packed.select("sequence_id", "offset", "length").orderBy("sequence_id", "offset").collect()
    for a, b in zip(rows, rows[1:]):
        assert b.offset == (a.offset + a.length if a.sequence_id == b.sequence_id else 0)


def test_packing_odd_rows(spark):
    rows = spark.createDataFrame([(5,)] * 7 + [(None,), (0,)], "length long")
    found = packing.pack(rows, 10).collect()
    assert len({(r.sequence_id, r.offset) for r in found if r.length}) == 7 and len(found) == 9
    assert packing.pack(rows.limit(0), 10).count() == 0
    with pytest.raises(ValueError):
        packing.pack(rows, 4)


def test_short_items_match_whole_texts_only(spark):
    items = spark.createDataFrame([(1, "Yes."), (2, "two of them"), (3, "four words it has")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "yes"), (2, "yes and no"), (3, "Two, of them!"), (4, "four words it hat"), (5, "FOUR words\nit has"),
                                  (6, "of them two")], "doc_id long, text string")
    found = contamination.contaminated(docs, items).collect()
    assert {tuple(r) for r in found} == {(1, 1, 0, 1, 1), (3, 2, 0, 3, 3), (5, 3, 0, 4, 4)}
    with pytest.raises(ValueError, match="similarity"):
        contamination.contaminated(docs, items, similarity=0.6)


def test_tasks_need_no_installed_package(scratch):
    """A session whose workers can't import the library finds leaks and near copies all the same."""
    script = f"""
import sys
sys.path.insert(0, {str(ROOT)!r})
from pyspark.sql import SparkSession
from freightdesk.llm import contamination, simhash
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", {scratch!r}).getOrCreate())
docs = spark.createDataFrame([(1, "é a b c d e f"), (2, "x")], "doc_id long, text string")
items = docs.withColumnRenamed("doc_id", "item_id")
assert contamination.contaminated(docs, items).count() == 2
assert simhash.without_near_duplicates(docs).count() == 2
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]


def test_models_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, None)], "doc_id long, text string, lang string, quality int")
    for rows in (docs, docs.limit(0)):
        assert [(r.lang_pred, r.score) for r in language.predict(docs, language.train(rows)).collect()] == [("und", 0)]
        assert [r.score for r in quality.score(docs, quality.train(rows)).collect()] == [0.5]


def test_pieces_and_shards_keep_all_columns(spark, scratch):
    rows = spark.createDataFrame([(3, "a", "b"), (5, "c", "d")], "length int, _size string, _part string")
    packed = packing.pack(rows, 8)
    assert packed.columns == [*rows.columns, "sequence_id", "offset"] and sorted(packed.select(rows.columns).collect()) == sorted(rows.collect())
    sharding.write_shards(sharding.place(rows, "length", ["s"]), f"{scratch}/shards", 2)
    assert sorted(spark.read.parquet(f"{scratch}/shards").select(rows.columns).collect()) == sorted(rows.collect())
