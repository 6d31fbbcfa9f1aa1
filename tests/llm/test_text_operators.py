"""Corpus operators on small made-up documents, against brute force or exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rankforge.llm import decontaminate, language, packing, preference, rans, repeats, rules, secret_scan, simhash, token_files
from rankforge.llm.components import connected_components
from rankforge.llm.tokens import text_ids, tokenizer_path
from rankforge.llm.words import Powers, named_words, text_chunks

SCHEMA = "doc_id long, text string, lang string, key string"


def make(spark, texts, lang="en"):
    """Documents with an extra column whose name the operators use inside."""
    return spark.createDataFrame([(i, t, lang, "x") for i, t in enumerate(texts)], SCHEMA)


def prose(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice("amber bridge cloud delta ember forest glass harbor island jungle kernel lemon".split()) + rng.choice(["", "s", "ed", "ing"]) for _ in range(count)]


ODD = [None, "", " \n\t ", "one", "two words", "É! è\n\n  ça va", "a " * 300, "<|x|>", "12 34", "x" * 5000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd(spark):
    return make(spark, ODD)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_rules_measure_and_policies(spark, odd, none):
    text = "a b c d e\na b c d e\n# last words that are new ones"
    rows = {r.doc_id: r for r in rules.ledger(make(spark, [text, *ODD])).collect()}
    assert (rows[0].n_words, rows[0].n_symbols, rows[0].n_dup_lines, rows[0].n_repeat_words) == (17, 1, 1, 10)
    assert rows[0].word_chars == sum(map(len, text.split()))
    assert rows[1].n_words == 0 and rows[1].failed & 1
    assert len(rows) == len(ODD) + 1
    assert rules.ledger(none).count() == 0
    report = {r.rule: r for r in rules.ablation(rules.ledger(odd)).collect()}
    assert report["few_words"].n_failed == 11 - (ODD[6] is None)
    assert all(r.n_failed_alone <= r.n_failed for r in report.values())


def test_repeated_words_like_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(60):
        names = rng.integers(0, 4, int(rng.integers(0, 40))).astype(np.uint64)
        windows = [tuple(names[i : i + 5]) for i in range(len(names) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert rules.repeated_words(names) == len(covered)


def test_near_duplicates_like_brute_force(spark, none):
    rng, base = random.Random(3), prose(1, 400)
    texts = list(ODD)
    for _ in range(60):
        words = list(base)
        words[rng.randrange(400)] = "changed"
        texts.append(" ".join(words))
    marks = [simhash.fingerprint((t or "").encode()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(marks):
            group[i] = min(group[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 2)
    found = {r.doc_id: r for r in simhash.near_duplicates(make(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{m:016x}" for m in marks]
    assert len(set(group)) < len(texts) - 20
    assert simhash.near_duplicates(none).count() == 0


def test_links_of_split_tiles_like_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 62, 30)
    values = np.unique(np.concatenate([centres, *[centres ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (12, 2))]]))
    distinct = spark.createDataFrame([(int(v), i) for i, v in enumerate(values)], "fingerprint long, node long")
    links = simhash.near_links(distinct, radius=2, tile_rows=2)
    found = {r.node: r.component for r in connected_components(links).collect()}
    label = list(range(len(values)))
    for _ in values:
        label = [min(label[j] for j, b in enumerate(values) if (int(a) ^ int(b)).bit_count() <= 2) for a in values]
    assert [found.get(i, i) for i in range(len(values))] == label


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_repeated_passages_like_brute_force(spark, none):
    width, rng = 8, random.Random(5)
    shared = [prose(s, 30) for s in range(3)]
    texts = list(ODD) + ["a " * 200 + "b", "c " + "a " * 90, "a b " * 60, "b a " * 30 + "z"]
    for i in range(40):
        part = rng.choice(shared)
        start = rng.randrange(20)
        texts.append(" ".join(prose(100 + i, rng.randrange(12)) + part[start : start + rng.randrange(25)] + prose(200 + i, 5)))
    seen: dict[tuple, int] = {}
    split = [(t or "").split() for t in texts]
    for doc, words in enumerate(split):
        for i in range(len(words) - width + 1):
            seen.setdefault(tuple(words[i : i + width]), doc)
    found = {r.doc_id: r for r in repeats.remove_repeats(make(spark, texts), width=width).collect()}
    for doc, words in enumerate(split):
        gone = {i + k for i in range(len(words) - width + 1) if seen[tuple(words[i : i + width])] < doc for k in range(width)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (found[doc].n_words, found[doc].n_removed, found[doc].kept_text) == (len(words), len(gone), kept)
        assert found[doc].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert repeats.remove_repeats(none).count() == 0


def test_edit_distance_like_brute_force():
    rng = np.random.default_rng(6)
    for _ in range(80):
        item, text = (rng.integers(0, 4, int(n)).astype(np.uint64) for n in rng.integers(1, 20, 2))
        row = np.zeros(len(text) + 1, int)
        for i, word in enumerate(item):
            new = [i + 1]
            for j, other in enumerate(text):
                new.append(min(row[j] + (word != other), row[j + 1] + 1, new[j] + 1))
            row = np.array(new)
        assert decontaminate.edit_distance_inside(item, text)[0] == row.min()


def test_benchmark_items_are_found_with_edits(spark, odd, none):
    rng, vocabulary = random.Random(8), [f"w{i}" for i in range(400)]
    items = [[rng.choice(vocabulary) for _ in range(rng.randint(10, 50))] for _ in range(40)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "too short")], "item_id long, text string")
    texts, planted = list(ODD), {}
    for i, item in enumerate(items * 5):
        words = list(item)
        for _ in range(rng.randint(0, len(item) // 5)):
            words[rng.randrange(len(words))] = "edited"
        planted[len(texts)] = i % len(items)
        texts.append(" ".join([rng.choice(vocabulary) for _ in range(60)] + words + [rng.choice(vocabulary) for _ in range(30)]).title())
    clean = len(texts)
    texts += [" ".join(rng.choice(vocabulary) for _ in range(200)) for _ in range(30)]
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(make(spark, texts), benchmark, block=15).collect()}
    assert sum(pair in found for pair in planted.items()) >= 0.95 * len(planted)
    assert all(len(ODD) <= doc < clean for doc, _ in found)
    assert decontaminate.find_benchmark_items(none, benchmark).count() == 0
    assert decontaminate.find_benchmark_items(odd, benchmark.limit(0)).count() == 0


def test_long_benchmark_items_are_found_with_all_allowed_edits(spark):
    rng, vocabulary = random.Random(18), [f"w{i}" for i in range(3000)]
    items = [[rng.choice(vocabulary) for _ in range(size)] for size in (8, 14, 15, 40, 63, 64, 120, 200, 400, 700)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    texts, planted = [], set()
    for i, item in enumerate(items):
        for kinds in ("change", "insert", "delete", "change insert delete"):
            for _ in range(3):
                words = list(item)
                for _ in range(len(item) // 5):
                    kind, at = rng.choice(kinds.split()), rng.randrange(len(words))
                    words[at : at + (kind != "insert")] = [] if kind == "delete" else [rng.choice(vocabulary)]
                planted.add((len(texts), i))
                texts.append(" ".join([rng.choice(vocabulary) for _ in range(60)] + words + [rng.choice(vocabulary) for _ in range(30)]))
    found = decontaminate.find_benchmark_items(make(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert all(r.distance <= r.item_words // 5 for r in found)


def test_secrets(spark, odd, none):
    # Made-up credentials for the test.
    text = 'É api_key = "abcd1234efgh" and PASSWORD: short, AKIA' + "Z9" * 8 + " then " + "0f" * 20
    found = secret_scan.scan(make(spark, [text, *ODD]), None).orderBy("doc_id").collect()
    assert (found[0].n_assign, found[0].n_access, found[0].n_hex) == (1, 1, 1)
    start = text.index("api_key")
    assert found[0].spans.split(",")[0] == f"assign:{start}:{text.index('efgh') + 4}"
    assert found[0].base_sha256 == hashlib.sha256(found[0].spans.encode()).hexdigest()
    assert [r.spans for r in found[1:]] == [""] * len(ODD)
    assert secret_scan.scan(none, None).count() == 0
    assert secret_scan.fit_secret_model(secret_scan.labelled_findings(none)) is None


def test_secret_model_finds_new_kinds_and_masks(spark):
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = []
    for i in range(400):
        words = prose(i, 30)
        words[3] = "".join(prose(1000 + i, 4))
        if i % 4 == 0:  # made-up credentials
            words[10] = "token=" + "".join(rng.choice(letters) for _ in range(32))
        texts.append(" ".join(words))
    model = secret_scan.fit_secret_model(secret_scan.labelled_findings(make(spark, texts)))
    fresh = ["key " + "".join(rng.choice(letters) for _ in range(36)) + " end" for _ in range(40)]
    plain = [" ".join("".join(prose(5000 + i, 4)) for _ in range(3)) for i in range(40)]
    found = secret_scan.scan(make(spark, fresh + plain), model).orderBy("doc_id").collect()
    assert sum(r.n_model for r in found[:40]) >= 36
    assert sum(r.n_model > 0 for r in found[40:]) <= 2
    masked = secret_scan.redact(make(spark, [texts[0], None, "plain"]), model)
    assert masked.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    rows = masked.orderBy("doc_id").collect()
    assert "token=" not in rows[0].text and rows[0].text.startswith(" ".join(prose(0, 3)))
    assert rows[1].text is None and rows[2].text == "plain"


def test_secrets_inside_long_tokens(spark):
    rng = random.Random(19)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = [" ".join([*prose(i, 20), "".join(prose(1000 + i, 4)), *prose(i, 5)]) for i in range(400)]
    model = secret_scan.fit_secret_model(secret_scan.labelled_findings(make(spark, texts)))
    keys = ["".join(rng.choice(letters) for _ in range(rng.randint(24, 40))) for _ in range(80)]  # made-up credentials
    paths = ["/".join(prose(2000 + i, 12)) for i in range(160)]
    inside = [f"see {paths[i]}/{key}/{paths[i + 80]} now" for i, key in enumerate(keys[:40])]
    beside = [f"see {'0f' * 20}/{key} now" for key in keys[40:]]  # a pattern finds the first part only
    rows = secret_scan.redact(make(spark, inside + beside + [f"see {path} now" for path in paths]), model).orderBy("doc_id").collect()
    assert sum(key in r.text for key, r in zip(keys[:40], rows[:40], strict=True)) <= 2
    assert sum(key in r.text for key, r in zip(keys[40:], rows[40:80], strict=True)) <= 2
    assert sum("[removed]" in r.text for r in rows[80:]) <= 8


def test_secrets_that_look_like_words_are_found_at_the_stated_recall(spark):
    def shown(seed):
        return next(secret_scan.windows(" ".join(["".join(prose(seed, 4)), *prose(seed, 2)]), 0, len("".join(prose(seed, 4)))))

    # Made-up passphrases: nothing tells them from the ordinary tokens, which are more.
    rows = [(bytearray(shown(i)), int(i % 5 == 0)) for i in range(3000)]
    model = secret_scan.fit_secret_model(spark.createDataFrame(rows, "window binary, label int"))
    assert np.mean(model.probabilities([shown(i) for i in range(5000, 5400)]) >= model.threshold) >= 0.9
    assert 0 < model.precision < 1


def test_secret_model_learns_from_every_finding(spark, monkeypatch):
    texts = [" ".join("".join(prose(20 * i + k, 4)) for k in range(20)) for i in range(400)]
    findings = secret_scan.labelled_findings(make(spark, texts))
    expected = {shown for text in texts for s, e, _ in secret_scan.candidates(text, []) for shown in secret_scan.windows(text, s, e)}
    assert len(expected) > 7000
    assert {bytes(r.window) for r in findings.collect()} == expected
    monkeypatch.setattr(secret_scan, "_BLOCK", 1000)  # several blocks train one network
    model = secret_scan.fit_secret_model(findings)
    assert model.precision > 0.95
    ordinary = [shown for i in range(9000, 9400) for shown in secret_scan.windows("".join(prose(i, 4)), 0, len("".join(prose(i, 4))))]
    assert np.mean(model.probabilities(ordinary) >= model.threshold) < 0.05


def test_language_on_held_out_texts(spark, none):
    words = {"aa": "the and with under house water", "bb": "der und mit unter haus wasser", "cc": "le et avec sous maison eau"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(words[lang].split()) for _ in range(rng.randint(5, 200))), lang, "") for i, lang in enumerate(list(words) * 120)]
    table = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_language_model(table.where("doc_id % 5 != 0"))
    found = language.predict_language(table.where("doc_id % 5 = 0"), model).join(table, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd_rows = {r.doc_id: r for r in language.predict_language(make(spark, ODD), model).collect()}
    assert [odd_rows[i].lang_pred for i in (0, 1, 2, 8)] == ["und"] * 4 and odd_rows[3].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in odd_rows.values())
    assert language.fit_language_model(none) is None
    assert {r.lang_pred for r in language.predict_language(make(spark, ODD), None).collect()} == {"und"}


def test_pipeline_keeps_documents_without_language_tags(spark):
    kept = corpus_pipeline.keep_known_languages(spark, make(spark, ODD, lang=None), "")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, text in enumerate(ODD) if text and any(map(str.isalpha, text))]


def test_pipeline_judges_rows_without_or_with_repeated_ids(spark, tmp_path):
    texts = [" ".join(prose(i, 60)) for i in range(40)]
    item = " ".join(prose(900, 20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, text, "en", "x") for i, text in enumerate(texts)]
    rows += [rows[3], (None, texts[4], "en", "x"), (None, texts[5] + " " + item, "en", "x"), (None, " ".join(prose(901, 60)), "en", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in docs.collect()) == [
        *((False, i, text) for i, text in enumerate(texts)), (True, 0, rows[-1][1])
    ]


def test_quality_on_held_out_texts(spark, none):
    texts = [" ".join(prose(i, 80)) + "." if i % 3 else " ".join(w + "***" for w in prose(i, 80)) for i in range(240)]
    featured = preference.text_features(make(spark, texts)).withColumn("label", (F.col("doc_id") % 3 != 0).cast("int"))
    model = preference.fit_preferences(featured.where("doc_id < 160"))
    scored = preference.score_quality(featured.where("doc_id >= 160"), model, ["doc_id", "label"])
    assert scored.where("predicted = label").count() >= 0.97 * scored.count()
    odd_rows = preference.score_quality(preference.text_features(make(spark, ODD)), model, ["doc_id"]).collect()
    assert len(odd_rows) == len(ODD) and all(0 <= r.score <= 1 for r in odd_rows)
    assert preference.fit_preferences(preference.text_features(none).withColumn("label", F.lit(1))) is None


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_ids_equal_the_tokenizers(name):
    ids = text_ids(tokenizer_path(name))
    texts = [t or "" for t in ODD] + [
        "it's we'll 's 't x'd", "É! '' 'tis a'b ''s", "Straße,ÄÖ x² ½ ªb", "A'S B'S ~~`` @me", "tab\tb c", "a\n b", "x\n\ny",
        "12ab c3po, (hey) [x]...'s", "İstanbul Σας ß", "\nfoo", "foo\n", " lead", "a\nb,c d!\ne",
    ]
    for text in texts:
        assert ids.encode(text) == np.array(ids.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_coded_blocks_round_trip():
    rng = np.random.default_rng(7)
    for count in (0, 1, 700, 30_000):
        ids = rng.zipf(1.3, count).clip(max=5000) - 1
        table = rans.FrequencyTable(np.bincount(ids, minlength=5000))
        block = rans.encode_block(ids, table, lanes=64, every=16)
        assert np.array_equal(rans.decode_block(block, table), ids)
    assert np.array_equal(rans.decode_block(block, table, 3, 5), ids[3 * 16 * 64 : 5 * 16 * 64])
    with pytest.raises(ValueError):
        rans.decode_block(block[:100] + b"!" + block[101:], table)


def test_token_files_round_trip(spark, none, tmp_path):
    texts = ODD + [" ".join(prose(i, 50)) for i in range(30)]
    path, tokenizer = f"file://{tmp_path}/ids", tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(make(spark, texts).repartition(3), path, tokenizer, segment_tokens=500, block_tokens=200)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i, text in enumerate(texts):
        data = text_ids(tokenizer).encode(text or "") + b"\2\0\0\0"
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(data) // 4, zlib.crc32(data))
        start += len(data) // 4
    token_files.write_token_files(none, f"{path}-none", tokenizer)
    assert token_files.read_token_files(spark, f"{path}-none").count() == 0


def test_packing(spark, none):
    texts = ODD + [" ".join(prose(i, i * 3)) for i in range(80)]
    tokenizer, capacity = tokenizer_path("word_bpe_49k.json"), 100
    rows = packing.pack(make(spark, texts).repartition(4), tokenizer, capacity).collect()
    used: dict[int, list] = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
        data = text_ids(tokenizer).encode(texts[r.doc_id] or "") + b"\1\0\0\0"
        assert r.ids_crc32 == zlib.crc32(data[4 * r.start : 4 * (r.start + r.length)]) and r.start == r.piece * capacity
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    total = sum(r.length for r in rows)
    assert total == sum(len(text_ids(tokenizer).encode(t or "")) // 4 + 1 for t in texts)
    assert len(used) <= 1.1 * total / capacity + 1
    assert packing.pack(none, tokenizer).count() == 0


def test_jobs_over_a_folder_with_odd_rows(spark, odd_dir):
    from rankforge.llm import jobs

    count = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).count()
    for job in (jobs.judge_by_rules, jobs.identify_language, jobs.score_text_quality, jobs.group_near_duplicates):
        assert job(spark, odd_dir).select("doc_id").distinct().count() == count


def test_known_spans_cut_candidates_in_one_walk():
    # Made-up tokens: thousands of long ones, with known spans inside and across them.
    rng = random.Random(2)
    text = " ".join("ab12" * rng.randint(3, 12) for _ in range(3000))
    known = sorted(
        (("hex", at, at + rng.randint(1, 60)) for at in rng.sample(range(len(text)), 900)), key=lambda span: span[1]
    )
    expected = []
    for m in re.finditer(r"\S{16,}", text):
        done, end = m.span()
        for _, s, e in known:
            if e > done and s < end:
                expected += [(done, s, False), (max(done, s), min(e, end), True)]
                done = min(e, end)
        expected.append((done, end, False))
    assert secret_scan.candidates(text, known) == [p for p in expected if p[1] - p[0] >= 16]
    large = " ".join(f"token={i:032x}" for i in range(50_000))  # made-up secrets, 2 MB of them
    started = time.process_time()
    assert len(secret_scan.candidates(large, secret_scan.pattern_spans(large))) == 50_000
    assert time.process_time() - started < 10


def test_numbers_are_no_letters():
    assert [language.has_letter(t) for t in ("", "12 ½²①!", "½ b", "é", "漢")] == [False, False, True, True, True]


def test_naming_many_short_texts_takes_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": ["some plain words " * 60] * 4000})
    powers, names = Powers(), 0
    tracemalloc.start()
    for _, own in text_chunks(batch):
        found, walls = named_words(own, powers)
        names += len(found) - len(walls)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert names == 4000 * 180
    assert peak < 30 << 20
