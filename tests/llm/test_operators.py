"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (archives, compression_quality, exact_duplicates, language_codes, licences, mixing, packing,
                          runs, similar_sets, target_likeness, tokens)
from tidemark.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score int"


@pytest.fixture(autouse=True)
def workers(spark):
    runs.let_workers_import(spark)


def _texts() -> list[str | None]:
    """Made-up texts: near and exact copies, odd spacing, repeated lines, empty, blank, null and one long text."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgéß", k=draw.randint(1, 8))) for _ in range(300)]
    base = [draw.choices(vocabulary, k=draw.choice([1, 3, 4, 9, 40, 120, 300])) for _ in range(60)]
    texts = [" ".join(words) for words in base]
    for words in base[20:60]:
        for edits in (0, 1, 2, 5):
            changed = list(words)
            for _ in range(edits):
                changed[draw.randrange(len(changed))] = draw.choice(vocabulary)
            texts.append("\n".join([" ".join(changed[:7]).upper() if edits == 1 else " ".join(changed[:7]), "\t".join(changed[7:])]))
    return [*texts, "", " \n\t ", None, "a b\na b\n\n a b \na b", "<|endoftext|> it's 12 !! <|endoftext|>", "word " * 30_000, "東京 ロンドン"]


@pytest.fixture(scope="module")
def rows(spark):
    return [(i, text, None, f"s{i % 3}" if i % 5 else None, 7) for i, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80), (2, 60)])
def test_similar_groups_match_all_pairs(documents, rows, n, percent):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(_lower(text))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_groups(documents, n, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 150)]
    got = {r.id: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_exact_groups_match_brute_force(documents, rows):
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(_lower(text), []).append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    got = exact_duplicates.duplicate_groups(documents, keep="largest").collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want and len(got) == len(want)


def test_token_counts_and_packed_ids_match_the_tokenizer(documents, rows):
    from tokenizers import Tokenizer
    path = runs.vocabulary_path()
    reference = Tokenizer.from_file(path)
    ids = {i: reference.encode(text or "", add_special_tokens=False).ids for i, text, *_ in rows}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(documents, path).collect()}
    assert counts == {i: (len((text or "").encode()), len(ids[i])) for i, text, *_ in rows}
    pieces = packing.pack(documents, path).collect()
    filled: dict[int, list[tuple[int, int]]] = {}
    for p in pieces:
        part = (ids[p.doc_id] + [2])[p.start:p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(b"".join(t.to_bytes(4, "little") for t in part)) and p.length == len(part)
        assert p.piece == 0 or p.length == 1024
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(len(x) + 1 for x in ids.values())
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_best_fit_plan_equals_placing_one_piece_at_a_time():
    draw = random.Random(1)
    for _ in range(30):
        capacity = draw.randint(3, 40)
        sizes = [draw.randint(1, capacity) for _ in range(draw.randint(1, 120))]
        room: list[int] = []
        for size in sorted(sizes, reverse=True):
            fits = [r for r in room if r >= size]
            if fits:
                room.remove(min(fits))
            room.append((min(fits) if fits else capacity) - size)
        plan = packing.plan_best_fit({s: sizes.count(s) for s in set(sizes)}, capacity)
        last = {s: [r for r in plan if r[0] == s] for s in set(sizes)}
        used = set()
        for s, runs_ in last.items():
            for k, (_, rank, each, first, _) in enumerate(runs_):
                stop = runs_[k + 1][1] if k + 1 < len(runs_) else sizes.count(s)
                used |= {first + i // each for i in range(stop - rank)}
        assert len(used) == len(room)


def test_word_rules_match_plain_python(documents, rows):
    got = {r.doc_id: r for r in target_likeness.judge(documents, target_likeness.log_ratios(
        target_likeness.ngram_counts(documents, documents.where("doc_id < 20")))).collect()}
    for i, text, *_ in rows:
        text, words = text or "", WORD.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        seen = {w: windows.count(w) for w in set(windows)} if len(words) < 5000 else dict.fromkeys(windows, 2)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)


def test_mixture_keeps_every_source_within_one_block(spark):
    sizes, weights = {"a": 900, "b": 200, None: 130}, {"a": 5.0, "b": 3.0, None: 2.0}
    rows = [(i, s) for s, n in sizes.items() for i in range(n)]
    placed = mixing.interleave(spark.createDataFrame(rows, "doc_id long, source string"), weights, block_documents=10, bucket_rows=100)
    got = placed.select("slot", "source", "doc_id", "place").collect()
    assert sorted(((r.doc_id, str(r.source)) for r in got)) == sorted((i, str(s)) for i, s in rows)
    assert len({(r.slot, r.place) for r in got}) == len(rows)
    order = [s for _, s in sorted({(r.slot, r.source) for r in got}, key=lambda x: x[0])]
    for end in range(1, 40):  # before any source runs out
        for s, weight in weights.items():
            assert abs(order[:end].count(s) - end * weight / 10) < 1


@pytest.mark.parametrize("weights", [[0.5, *[0.5 / 19] * 19], [1.0] * 1500, [k ** 0.5 for k in range(1, 40)]])
def test_mixture_follows_exact_weights_at_any_length(weights):
    total = sum(weights)
    blocks = {str(i): int(30_000 * w / total) + 1 for i, w in enumerate(weights)}
    slots = mixing.timetable(blocks, {str(i): w for i, w in enumerate(weights)})
    assert sorted(slot for taken in slots.values() for slot in taken) == list(range(sum(blocks.values())))
    for i, w in enumerate(weights):
        before_any_ends = slots[str(i)][slots[str(i)] < 0.95 * min(n * total / w for n, w in zip(blocks.values(), weights, strict=True))]
        number = range(len(before_any_ends))
        assert all(abs(k - slot * w / total) < 1.001 and abs(k + 1 - (slot + 1) * w / total) < 1.001
                   for k, slot in zip(number, before_any_ends, strict=True))


def test_mixture_shares_the_flow_when_a_source_runs_out():
    slots = mixing.timetable({"a": 10, "b": 100, "c": 100}, {"a": 2.0, "b": 1.0, "c": 1.0})
    assert max(slots["a"]) < 20
    for end in range(20, 210):
        assert abs(sum(slots["b"] < end) - (end - 10) / 2) < 1.001


def test_packed_sequences_follow_the_source_mixture(spark):
    """Made-up texts; the small source has long texts, which would otherwise fill the first sequences."""
    rows = [(i, f"{i} " + "word " * (300 if i % 10 == 0 else 20), "rare" if i % 10 == 0 else "common") for i in range(20_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, documents, "").localCheckpoint()
    pieces = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert sorted(p.doc_id for p in pieces if p.piece == 0) == list(range(20_000))
    filled: dict[int, list[tuple[int, int]]] = {}
    for p in pieces:
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sorted(filled) == list(range(len(filled)))
    for places in filled.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(places), sorted(places)[1:], strict=False)) and sum(n for _, n in places) <= 1024
    stretch = {r.doc_id: r.slot // corpus_pipeline.STRETCH_SLOTS for r in mixed.select("doc_id", "slot").collect()}
    in_order = [stretch[p.doc_id] for p in sorted(pieces, key=lambda p: p.sequence_id)]
    assert in_order == sorted(in_order) and in_order[-1] > 2
    first = [p.doc_id % 10 == 0 for p in pieces if stretch[p.doc_id] == 0]
    assert abs(sum(first) / len(first) - 0.25) < 0.01  # weights of 2000 ** 0.5 and 18000 ** 0.5


def test_archives_give_every_page_back(spark):
    pages = [(i, f"https://www.Site{i % 7}.org/p?q={i % 11}", html) for i, html in
             enumerate(["<p>one</p>", "", None, "<p>one</p>", "é" * 50_000, "<p>one</p>", *[f"page {i}" for i in range(1200)]])]
    frame = spark.createDataFrame([*pages, (None, None, "no id")], "page_id long, url string, html string")
    got = {r.page_id: r for r in archives.archive_round_trip(frame).collect()}
    assert len(got) == len(pages) + 1 and got[None].record_type == "response"
    for i, _, html in pages:
        payload = (html or "").encode()
        last = max(j for j, _, other in pages if (other or "") == (html or ""))
        assert got[i].payload_bytes == len(payload) and got[i].payload_digest == archives.payload_digest(payload)
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == last else ("revisit", last))


def test_licences_are_found_in_other_spellings(spark):
    mit = dict(licences.known_licences())["ISC"]
    texts = ["Copyright (c) 2020 A. Person\n\n" + mit.upper().replace(",", " ;"), "Some text.\nreleased under the M.I.T. licence", "Some text.\nReleased under the MIT LICENCE!",
             "This licence is not known.", "", None]
    got = licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.entire_text) for r in got} == {(0, "ISC", True), (2, "MIT", False)}


def test_licence_files_are_found_as_distributed(spark):
    """Holders and surrounding sentences are made up for the test; terms are wrapped as in licence files."""
    full = licences.full_texts()
    holder = "Copyright (c) 2020 A. Person\n\n"
    mit = "\n".join(textwrap.wrap(next(t for n, t in licences.known_licences() if n == "MIT" and len(t) > 500), 78))
    texts = {("MIT", True): [f"MIT License\n\n{holder}{mit}\n", f"The MIT License (MIT)\n\n{holder}{mit}", holder + mit],
             ("MIT", False): [f"# A tool\nIt prints words.\n\n{holder}{mit}\n"]}
    for name, (title, terms, advice) in full.items():
        texts[name, True] = ["\n\n".join([title, terms, advice]), terms, f"{title}\n\n{terms}"]
        texts[name, False] = [f"These words are not part of it.\n\n{title}\n\n{terms}"]
    rows = [(i, text, *want) for i, (want, text) in enumerate((want, t) for want, ts in texts.items() for t in ts)]
    got = licences.scan(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause"} <= set(full)
    assert sorted((r.doc_id, r.licence, r.entire_text) for r in got) == [(i, name, entire) for i, _, name, entire in rows]


def test_held_out_quality_and_language(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    scores = runs.compression_quality_scores(spark, sf001).join(labels, "doc_id").where("held_out")
    good, bad = (scores.where(f"quality = {k}").agg(F.avg("score")).first()[0] for k in (1, 0))
    assert good > 0.85 and bad < 0.5
    languages = runs.document_languages(spark, sf001).where("held_out").join(spark.read.parquet(os.path.join(sf001, "documents.parquet")), "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_every_trusted_document_counts(spark, tmp_path):
    documents = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("one").alias("text"))
    labels = documents.select("doc_id", F.lit(1).alias("quality"))
    folder = str(tmp_path)
    documents.write.parquet(os.path.join(folder, "documents.parquet"))
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    counted = []
    with pytest.MonkeyPatch.context() as patch:
        given = target_likeness.log_ratios
        patch.setattr(target_likeness, "log_ratios", lambda counts: counted.extend(counts.collect()) or given(counts))
        runs.target_likeness_rules(spark, folder)
    assert [(r.raw, r.target) for r in counted] == [(30_000, 30_000)]


def test_models_learn_from_the_ends_of_long_texts(spark):
    """Made-up texts that differ only after a long common beginning."""
    draw = random.Random(3)
    words = [["".join(draw.choices(letters, k=6)) for _ in range(200)] for letters in ("abcdefgh", "qrstuvwx")]
    common = "1234567 " * 1100
    rows = [(i, common + " ".join(draw.choices(words[i // 2 % 2], k=800)), ["xa", "xb"][i // 2 % 2], i // 2 % 2) for i in range(80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    ends = documents.withColumn("text", F.substring("text", len(common) + 1, 10_000))
    scores = compression_quality.score(ends, compression_quality.fit(documents, documents.select("doc_id", "quality"))).collect()
    assert all(r.predicted == r.doc_id // 2 % 2 for r in scores)
    assert all(r.lang_pred == ["xa", "xb"][r.doc_id // 2 % 2] for r in language_codes.identify(ends, language_codes.fit(documents)).collect())


def test_empty_tables_and_missing_labels(spark, documents):
    empty, labels = documents.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    assert similar_sets.similar_groups(empty).count() == 0
    assert exact_duplicates.duplicate_groups(empty).count() == 0
    assert mixing.interleave(empty).count() == 0
    assert packing.pack(empty, runs.vocabulary_path()).count() == 0
    assert licences.scan(empty).count() == 0
    assert archives.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert {r.score for r in compression_quality.score(documents, compression_quality.fit(documents, labels)).collect()} == {0.5}
    assert {r.lang_pred for r in language_codes.identify(documents, language_codes.fit(documents)).collect()} == {"und"}
