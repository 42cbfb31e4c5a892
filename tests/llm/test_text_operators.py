"""The text operators against brute force, exact round trips and held-out
labels, on small tables that hold nulls, empty and repeated rows, ties and extra
columns with clashing names. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import tracemalloc
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airstate.llm.byte_bpe import _merge_long_word, decode, encode, merge_word, read_ranks
from airstate.llm.compression_quality import fit_quality, quality_score
from airstate.llm.exact_dedup import exact_duplicates
from airstate.llm.language_id import fit_languages, language
from airstate.llm.license_scan import HEADERS, MIN_COVERAGE, all_notices, find_licenses, scan_licenses
from airstate.llm.near_dedup import MIN_SIMILARITY, _remaining, dart_signatures, near_duplicates, parity_marks, plain_words, shingles
from airstate.llm.quality_rules import bucket_weights, quality_rules
from airstate.llm.sequence_packing import best_fit, local_search, pack_documents
from airstate.llm.substring_dedup import _packed_anchors, _shared_anchors, anchors, maximal_repeats, prefix_intervals, remove_repeats, with_cuts
from airstate.llm.toxicity import fit_toxicity, score_toxicity

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choice("abcdefghiklmnoprstuvw") for _ in range(RANDOM.randint(2, 8))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def changed(text: str, place: int) -> str:
    words = text.split()
    words[place] = "changed"
    return " ".join(words)


BASE = prose(200, 1)
TEXTS = [BASE, changed(BASE, 100), None, "", prose(120, 2), prose(60, 3) + " " + BASE[:400], "  ", "###",
         prose(30, 4), prose(30, 4).replace(" ", "\n\t"), "Zoë 東京 🙂 " * 9, prose(3000, 5)]
ROWS = [(i, t, "x", True, 0) for i, t in enumerate(TEXTS)] + [(None, BASE, None, None, None), (4, TEXTS[4], "y", False, 1)]
SCHEMA = "doc_id long, text string, id string, kept boolean, class_id int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_duplicates_even_if_all_hashes_collide(docs, empty):
    for content_hash in (F.md5, lambda text: F.lit("same")):
        rows = by_id(exact_duplicates(docs, content_hash))
        assert len(rows) == 13 and exact_duplicates(docs).count() == len(ROWS)
        assert rows[9].keep_id == 8 and not rows[9].kept and rows[8].group_size == 2
        assert rows[3].keep_id == 2 and rows[None].keep_id == 0 and rows[6].keep_id == 6
        assert rows[3].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert exact_duplicates(empty).count() == 0


def test_near_duplicates(docs, empty):
    rows = by_id(near_duplicates(docs))
    assert rows[1].class_id == rows[None].class_id == 0 and rows[0].kept and not rows[1].kept
    assert rows[9].class_id == 8 and all(rows[i].kept for i in (4, 5, 6, 7, 8, 10, 11))
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_among_texts_of_one_template(spark):
    # Each pair shares a few sentences besides the template that all texts have.
    template = prose(240, 20)
    texts = [f"{template} {prose(14, 1000 + i // 2)} {prose(24, 3000 + i)}" for i in range(600)]
    sets = [{tuple(words[k:k + 5]) for k in range(len(words) - 4)} for words in map(str.split, texts)]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both >= 0.8 * (len(sets[a]) + len(sets[b]) - both):
                group = [group[a] if g == group[b] else g for g in group]
    assert len(set(group)) == 300
    found = defaultdict(set)
    for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[r.class_id].add(r.doc_id)
    assert sorted(map(sorted, found.values())) == sorted(sorted(i for i, g in enumerate(group) if g == c) for c in set(group))


def test_changed_copies_of_one_text_do_not_all_become_pairs(spark):
    # Most copies are too far from each other, though all are close to the original.
    draw, texts = random.Random(8), []
    for i in range(300):
        words = prose(200, 21).split()
        for place in draw.sample(range(5, 195), 3):
            words[place] = f"changed{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    sets = docs.select("id", shingles(plain_words(F.col("text"))).alias("shingles"))
    own = {r.id: set(r.shingles) for r in sets.collect()}
    links = {(a, b) for b in own for a in range(b) if len(own[a] & own[b]) >= MIN_SIMILARITY * len(own[a] | own[b])}
    labelled = docs.select("id", F.col("id").alias("class"), F.lit(0).alias("band"), F.lit(0).alias("key"))
    found = {(min(r.a, r.b), max(r.a, r.b)) for r in _remaining(labelled, sets, MIN_SIMILARITY).collect()}
    assert links and links <= found and len(found) < 300 * 299 / 2 / 10


def test_parity_marks_differ_in_no_more_bits_than_the_sets_do():
    draw = np.random.default_rng(3)
    for size in (4, 40, 900):
        a = draw.integers(-2**63, 2**63 - 1, size)
        b = np.concatenate([a[size // 3:], draw.integers(-2**63, 2**63 - 1, size // 4)])
        bits = sum(int(x).bit_count() for x in (parity_marks(a) ^ parity_marks(b)).view(np.uint64))
        assert 0 < bits <= len(set(a.tolist()) ^ set(b.tolist()))


def test_tables_on_the_way_are_removed(docs, scratch, monkeypatch):
    monkeypatch.setattr("airstate.llm.storage.new_folder", lambda _, name: tempfile.mkdtemp(prefix=f"{name}-", dir=scratch) + "/table")
    near, cut = near_duplicates(docs), with_cuts(docs)
    assert sorted(path.parent.name.rsplit("-", 1)[0] for path in Path(scratch).glob("*/table")) == ["near-members", "repeat-spans"]
    assert near.count() == cut.count() == len(ROWS)


def test_signatures_agree_as_often_as_weighted_sets_do():
    names = np.arange(1, 301, dtype=np.uint64)
    a, b = np.where(names <= 200, 3.0, 0), np.where(names > 100, 1.5, 0)
    a[:50] = 0.25
    signatures = dart_signatures(np.tile(names, 2), np.concatenate([a, b]), np.repeat([0, 1], 300), 3, 4000)
    agree = (signatures[0] == signatures[1]).mean()
    assert not signatures[2].any()
    assert abs(agree - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_repeats_are_those_of_brute_force():
    draw = random.Random(5)
    for _ in range(100):
        slices, places, at = [bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 14))) for _ in range(4)], defaultdict(list), 0
        for s in slices:
            for i in range(len(s)):
                for j in range(i + 3, len(s) + 1):
                    places[s[i:j]].append((at + i, s[i - 1] if i else -1 - at, s[j] if j < len(s) else -1 - at))
            at += len(s)
        expected = sorted((len(k), sorted(p for p, _, _ in v)) for k, v in places.items()
                          if len(v) > 1 and len({x for _, x, _ in v}) > 1 and len({x for _, _, x in v}) > 1)
        assert sorted((n, sorted(p.tolist())) for n, p in maximal_repeats(slices, 3)) == expected


def test_repeats_need_little_memory_for_each_byte():
    slices = [prose(400, seed).encode() for seed in range(300)]
    tracemalloc.start()
    try:
        assert not list(prefix_intervals(slices, documents=np.arange(300)))
        assert tracemalloc.get_traced_memory()[1] < 64 * sum(map(len, slices))
    finally:
        tracemalloc.stop()


def test_packed_anchors_are_small_and_find_all_shared_ones():
    texts = [f"{prose(60, 300 + i)} {BASE[:200 + 10 * i]} {prose(60, 400 + i)}" for i in range(30)]
    doc_ids = [2**40 - 7 * i for i in range(30)]
    frame = pd.DataFrame({"doc_id": doc_ids, "text": texts})
    packed = pd.concat(_packed_anchors(iter([frame[:11], frame[11:]]), 5))
    places, owners = [], defaultdict(set)
    for doc_id, text in zip(doc_ids, texts):
        for place, code in zip(*(x.tolist() for x in anchors(text.encode()))):
            places.append((doc_id, place, code))
            owners[code].add(doc_id)
    assert packed["packed"].map(len).sum() == 17 * len(places)
    found = pd.concat(_shared_anchors(rows) for _, rows in packed.groupby("bucket"))
    assert sorted(found.itertuples(index=False, name=None)) == sorted(
        (doc_id, min(owners[code]), place) for doc_id, place, code in places if len(owners[code]) > 1)


def test_cut_documents_keep_their_columns_and_meet_their_spans_in_one_join(spark, capsys):
    from corpus_pipeline import cut_repeats

    docs = spark.createDataFrame([(1, BASE[:300], "a"), (2, BASE[:300], "b"), (2, BASE[:300], "c"), (None, None, "d")],
                                 "doc_id long, text string, source string")
    cut = with_cuts(docs)
    assert sorted((r.source, r.text, r.cut.n_removed) for r in cut.collect() if r.text) == [
        ("a", BASE[:300], 0), ("b", BASE[:300], 300), ("c", BASE[:300], 300)]
    corpus = docs.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), "source")
    cut_repeats(spark, corpus, "").explain("simple")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\w+Join ", plan)) == 1
    assert plan.count("ArrowEvalPython") == 1  # every text is cut once


@pytest.mark.parametrize("block_bytes", [2_000_000, 300])
def test_removed_bytes_are_those_of_brute_force(docs, empty, block_bytes):
    # One passage in many surroundings; small blocks deal its slices over several.
    texts = TEXTS + [f"{prose(9, 100 + i)} {BASE[300 + i % 7:500 - i % 5]} {prose(9, 200 + i)}" for i in range(40)]
    more = docs.sparkSession.createDataFrame(list(enumerate(texts))[len(TEXTS):], "doc_id long, text string")
    rows, seen = by_id(remove_repeats(docs.select("doc_id", "text").unionByName(more), block_bytes)), set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        strings, gone = [data[i:i + 50] for i in range(len(data) - 49)], set()
        for i, string in enumerate(strings):
            if string in seen:
                gone.update(range(i, i + 50))
        seen.update(strings)
        assert bytes(rows[doc_id].kept_bytes) == bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert (rows[doc_id].n_bytes, rows[doc_id].n_removed, rows[doc_id].n_spans) == (len(data), len(gone), spans)
    assert remove_repeats(empty, block_bytes).count() == 0


def test_quality_rules_count_like_brute_force(docs, empty):
    repeated = prose(12, 8) + "\n" + prose(12, 8) + "\n \n" + prose(12, 8)
    df = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame([(50, repeated)], "doc_id long, text string"))
    rows = by_id(quality_rules(df, bucket_weights(df, df, 100)))
    assert (rows[50].n_words, rows[50].n_dup_lines, rows[50].n_repeat_words, rows[50].base_failed) == (36, 2, 36, True)
    assert rows[7].n_symbols == 3 and rows[2].n_words == 0 and rows[2].score is None and not rows[2].kept
    assert rows[0].kept and rows[10].word_chars == len("".join(TEXTS[10].split()))
    assert quality_rules(empty, bucket_weights(empty, empty, 100)).count() == 0


def test_documents_unlike_the_trusted_ones_are_dropped(docs):
    # Every n-gram weighs the same here, so the weight is the score.
    for weight, kept in ((-0.07, False), (-0.04, True)):
        assert by_id(quality_rules(docs, [weight] * 100))[0].kept == kept


def test_tokens_match_the_library_and_decode_to_the_text(docs, empty):
    import tiktoken
    from airstate.llm.byte_bpe import SPLIT_PATTERN

    ranks = read_ranks()
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("ids", encode(F.col("text"), ranks))
    for row in ids.withColumn("bytes", decode(F.col("ids"), ranks)).collect():
        assert row.ids == library.encode_ordinary(row.text) and bytes(row.bytes).decode() == row.text
    for word in (b"aaaaaaa", "东京zzzé".encode(), b"thththeing"):
        assert merge_word(word, ranks) == _merge_long_word(word, ranks) or word in ranks
    assert empty.select(encode(F.col("text"), ranks)).count() == 0


def test_packing(docs, empty):
    draw = np.random.default_rng(3)
    sizes = draw.integers(1, 101, 600)
    bins = local_search(best_fit(sizes, 100), sizes, 100)
    assert sorted(i for b in bins for i in b) == list(range(600)) and max(sizes[b].sum() for b in bins) <= 100
    assert len(bins) <= len(best_fit(sizes, 100))
    # Best fit needs three bins here; an exchange of two for one frees the third.
    assert len(local_search([[0, 1], [2, 3], [4]], np.array([5, 3, 4, 4, 2]), 9)) == 2
    ranks, sequences, lengths = read_ranks(), defaultdict(list), defaultdict(int)
    for r in pack_documents(docs, ranks).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert lengths[2] == lengths[3] == 1 and lengths[11] > 1024
    assert pack_documents(empty, ranks).count() == 0


def test_classifiers_tell_new_texts_apart(spark, docs, empty):
    bad = [(100 + i, prose(40, i).upper() + " vileword " + prose(20, i + 900).upper()) for i in range(60)]
    good = [(200 + i, prose(60, i + 300)) for i in range(60)]
    table = spark.createDataFrame(bad + good, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200), int(i >= 200), "loud" if i < 200 else "calm") for i, _ in bad[:40] + good[:40]]
                                   + [(999, None, None, None), (None, 1, 1, "calm")], "doc_id long, toxic int, quality int, lang string")
    toxic = by_id(score_toxicity(table, fit_toxicity(table, labels)))
    assert np.mean([toxic[i].is_toxic == (i < 200) for i in [*range(140, 160), *range(240, 260)]]) > 0.9
    model = fit_quality(table, labels)
    quality = by_id(table.select("doc_id", quality_score(model, F.col("text")).alias("score")))
    assert np.mean([(quality[i].score < 0.5) == (i < 200) for i in [*range(140, 160), *range(240, 260)]]) > 0.9
    assert score_toxicity(docs, fit_toxicity(table, labels)).where("toxicity between 0 and 1").count() == len(ROWS)
    assert score_toxicity(empty, fit_toxicity(empty, labels)).count() == 0


def test_languages(spark, docs, empty):
    parts = {"aa": "ba da ga ka", "oo": "bo do go ko"}
    rows = [(i, " ".join(random.Random(i).choices(parts[lang].split(), k=30)), lang) for i in range(40) for lang in [("aa", "oo")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = fit_languages(table, table.where("doc_id < 20").select("doc_id", "lang"))
    found = {r.doc_id: r for r in table.select("doc_id", "lang", language(prototypes, F.col("text")).alias("found")).collect()}
    assert all(r.found.lang_pred == r.lang and 0 <= r.found.score <= 1 for r in found.values())
    odd = {r.doc_id: r.found.lang_pred for r in docs.select("doc_id", language(prototypes, F.col("text")).alias("found")).collect()}
    assert odd[2] == odd[3] == odd[7] == "und"
    numbers = spark.createDataFrame([("\u00bd \u00b2",), ("\u2167",), ("\u3007 12",)], "text string")
    assert {r.found.lang_pred for r in numbers.select(language(prototypes, F.col("text")).alias("found")).collect()} == {"und"}
    assert fit_languages(empty, empty.select("doc_id", F.col("id").alias("lang"))) == {}


def test_licenses(spark, docs, empty):
    text = prose(50, 6) + ".\nReleased under the MIT license!\n" + prose(9, 7) + " Licensed under the Apache License, Version 2.0."
    df = spark.createDataFrame([(1, text), (2, None), (3, "license")], "doc_id long, text string")
    rows = {r.license: r for r in scan_licenses(df).collect()}
    assert set(rows) == {"MIT", "Apache-2.0"} and rows["MIT"].coverage == 1
    (span,) = rows["MIT"].spans
    assert re.fullmatch("Released under the MIT license", text[span.start:span.end])
    assert scan_licenses(docs).count() == scan_licenses(empty).count() == 0


@pytest.mark.parametrize("notice, names", [
    ("Released under the BSD License.", set()),
    ("Licensed under CC BY 4.0.", {"CC-BY-4.0"}),
    ("Licensed under CC BY-ND 4.0.", set()),
    ("Licensed under the Apache License, Version 1.1.", set()),
    ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
    ("This work is licensed under the GNU Lesser General Public License, version 2.1.", {"LGPL-2.1"}),
    ("This work is licensed under the GNU General Public License, version 3.0.", {"GPL-3.0"})])
def test_notices_that_differ_in_the_name_or_version(notice, names):
    find = find_licenses(all_notices(), MIN_COVERAGE)
    assert set(find(f"{prose(9, 1)}. {notice} {prose(9, 2)}")) == names


def test_whole_licenses_and_headers():
    find = find_licenses(all_notices(), MIN_COVERAGE)
    for name, text, _ in all_notices():
        words = text.split()
        if len(words) > 60:
            words.insert(len(words) // 2, "inserted words")
        before, body = prose(30, 1) + "\n", " ".join(words)
        found = find(before + body + "\n" + prose(30, 2))
        assert set(found) == {name}
        coverage, ((start, end),) = found[name]
        assert coverage > 0.97 and start - len(before) < 5 and len(before + body) - end < 5
    # Two headers in a row are two places.
    assert len(find(HEADERS[1][1] + " " + HEADERS[1][1])["Apache-2.0"][1]) == 2


def test_a_heavily_rewritten_licence_keeps_its_coverage():
    # A third of a long stretch is replaced, and words are inserted there; all by chance, for the test.
    find, draw = find_licenses(all_notices(), MIN_COVERAGE), random.Random(1)
    (words,) = [text.split() for name, text, _ in all_notices() if name == "GPL-3.0" and len(text.split()) > 2000]
    changed_words = {i for i in range(1000, 2500) if draw.random() < 1 / 3}
    text = " ".join(("zzz " * (i % 25 == 0) if 1000 <= i < 2500 else "") + ("yyy" if i in changed_words else w) for i, w in enumerate(words))
    coverage, spans = find(text)["GPL-3.0"]
    assert abs(coverage - (1 - len(changed_words) / len(words))) < 0.02 and len(spans) == 1


def test_every_stage_of_the_pipeline_takes_effect(spark, scratch):
    import corpus_pipeline

    # Texts and labels are made up: ten toxic ones, a copy, a near copy and a shared passage.
    vile = [" ".join(f"{w} vileword" for w in prose(30, 500 + i).split()) for i in range(40)]
    clean = [prose(120, 600 + i) for i in range(40)]
    shared = prose(60, 700)
    extra = [clean[0], changed(clean[1], 60), f"{prose(60, 701)} {shared}", f"{prose(60, 702)} {shared} {prose(30, 703)}"]
    rows = [(i, t, "en", "s", len(t), "x") for i, t in enumerate(clean + vile + extra)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _cut_text string")
    spark.createDataFrame([(i, 1, int(i >= 40)) for i in range(70) if i % 40 < 30], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(scratch, "labels.parquet"))
    kept, docs = {}, table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, scratch).collect(), table.schema)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    everything = set(range(84))
    assert set(kept["toxicity"]) == everything - set(range(40, 80))
    assert set(kept["exact_dedup"]) == set(kept["toxicity"]) - {80}
    assert set(kept["near_dedup"]) == set(kept["exact_dedup"]) - {81}
    assert set(kept["substring_dedup"]) == set(kept["near_dedup"])
    assert shared in kept["substring_dedup"][82] and shared[5:-5] not in kept["substring_dedup"][83]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, scratch).select("doc_id").distinct().count() == len(kept["substring_dedup"])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table.limit(0), scratch).count() == 0


def test_pipeline_keeps_clean_documents(spark, scratch):
    import corpus_pipeline

    table = spark.createDataFrame([(i, prose(80, i + 40), "en", "s", 1) for i in range(30)] + [(90, None, None, None, None)],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    table = table.unionByName(table.where("doc_id = 3").withColumn("doc_id", F.lit(91).cast("long")))
    table.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {*range(30), 90}
