"""Each operator against a plain calculation, on small odd tables: nulls, empty and long texts, ties, repeated rows.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import sys
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import near_dedup
from marketlake.llm.attention import LanguageModel, Trainer, log_probabilities
from marketlake.llm.components import components
from marketlake.llm.exact_dedup import drop_exact_duplicates, equal_texts, exact_duplicates
from marketlake.llm.frames import fixed
from marketlake.llm.licenses import find_licenses
from marketlake.llm.jobs import license_labels
from marketlake.llm.lm_scoring import text_log_probabilities
from marketlake.llm.mixing import mix_documents, mix_plan
from marketlake.llm.near_dedup import drop_near_duplicates, near_duplicates
from marketlake.llm.notices import WHOLE
from marketlake.llm.packing import packed_documents, plan_sequences, sequence_ids
from marketlake.llm.quality import fit_quality, quality_score
from marketlake.llm.secrets import BASE_RULES, Rule, find_secrets, span_text
from marketlake.llm.sharding import balanced_shards, write_shards
from marketlake.llm.subwords import SubwordEncoder
from marketlake.llm.vector_search import top_products

# Beside the usual columns, some with names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, size string, row_id string, shard string, digest string"
WORDS = [a + b for a in ("ba", "ki", "lo", "mu", "té") for b in ("nor", "sel", "tip", "wug", "zan", "fex")]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


TEXTS = [None, "", " \n", "one", prose(1, 40), prose(1, 40), prose(2, 60), prose(2, 59) + " changed", prose(3, 5000),
         prose(4, 300), "one", prose(4, 300), "ünï çödé 'tis it's 12 {x} — ok"]


@pytest.fixture(scope="module")
def rows():
    found = [(n, t, [None, "b", "a", "a"][n % 4]) for n, t in enumerate(TEXTS)]
    return [*found, found[4], (None, "one", "a"), (3, "same id, other text", "b")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_contiguous_and_even(docs, rows):
    found = balanced_shards(docs, 4).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    total, largest = sum(sizes.values()), max(r.size for r in found)
    assert total == sum(len((t or "").encode()) + 8 for _, t, _ in rows)
    assert all(abs(sizes[k] - total / 4) <= largest for k in range(4))
    ordered = [r.doc_id or 0 for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert ordered == sorted(ordered)


def test_written_shards_keep_all_columns(spark, docs, tmp_path):
    back = spark.read.parquet(write_shards(docs, 3, str(tmp_path / "shards")))
    assert back.select("row.*").exceptAll(docs).isEmpty() and back.count() == docs.count()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(docs, rows, keep):
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    best = {t: (min if keep == "smallest" else max)(i for i in ids if i is not None) for t, ids in groups.items()}
    found = exact_duplicates(docs, keep).collect()
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): t for t in groups}
    assert len(found) == len(rows)
    for r in found:
        text = by_hash[r.text_sha256]
        assert (r.keep_id, r.group_size) == (best[text], len(groups[text]))
    assert sum(r.kept for r in found) == len(groups)


def test_merge_rounds_reach_one_entry_per_text(spark):
    rows = spark.range(300).select(F.col("id").alias("row_id"), "id", F.unhex(F.sha2((F.col("id") % 7).cast("string"), 256))
                                   .alias("digest"), F.lit(1).alias("length"), F.lit(1).alias("check"),
                                   (F.col("id") % 40).cast("int").alias("run"))
    found = equal_texts(rows, fan_in=3).collect()
    assert sorted(r.best.id for r in found) == list(range(7)) and sum(r.copies for r in found) == 300


def test_dropping_copies_keeps_columns_as_they_are(docs):
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_mix_meets_its_targets(spark):
    rows = [(n, prose(n, 20 + n % 30), source) for n, source in enumerate(["a"] * 300 + ["b"] * 100 + [None] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_plan(docs).collect()
    source = {n: s for n, _, s in rows}
    taken, target = defaultdict(int), {}
    for r in found:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken in {r.size * k for k in range(4)}
    total = sum(len(t.split()) for _, t, _ in rows)
    # b would get a quarter of all words, and null an eighth: both fit three times their size.
    assert target == pytest.approx({"a": total * 5 / 8, "b": total / 4, None: total / 8})
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    again = mix_plan(docs.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in found}
    assert mix_documents(docs).select(F.sum(F.size(F.split("text", " ")))).first()[0] == sum(taken.values())


def test_mix_takes_documents_as_often_as_planned(spark, docs):
    # Four different texts of one length share each id, and some of these rows repeat.
    rows = [(n // 4 if n % 40 > 3 else None, prose(n % 350, 20 + n // 4 % 30), "aaab"[n // 4 % 4]) for n in range(800)]
    repeated = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for table in (docs, repeated):
        planned, found = Counter(), Counter()
        for r in mix_plan(table).where("size > 0").collect():
            planned[r.doc_id, r.size] += r.taken // r.size
        mixed = mix_documents(table)
        assert mixed.columns == table.columns
        for r in mixed.collect():
            if size := len((r.text or "").split()):
                found[r.doc_id, size] += 1
        assert found == +planned
    # The cut runs through the rows of one id.
    assert any(n % 4 for (id_, _), n in planned.items() if id_ is not None)


def test_mix_keeps_no_copy_of_the_texts(spark):
    texts = [" ".join(hashlib.sha256(f"{n} {k}".encode()).hexdigest() for k in range(50)) for n in range(400)]
    docs = spark.createDataFrame([(n, t, "ab"[n % 2]) for n, t in enumerate(texts)], "doc_id long, text string, source string")
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(shared.rglob("*.parquet"))
    assert mix_documents(docs).count() > 0
    written = sum(f.stat().st_size for f in set(shared.rglob("*.parquet")) - before if f.is_file())
    assert written < sum(map(len, texts)) / 4


def test_targets_stop_at_three_times_the_source(spark):
    rows = [(n, prose(n, 10), "a" if n < 5 else "b") for n in range(100)]
    found = mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.target for r in found if r.doc_id < 5} == {150.0} and {r.target for r in found if r.doc_id >= 5} == {850.0}


def test_subwords_equal_the_tokenizers_library():
    encoder = SubwordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [t or "" for t in TEXTS] + ["it's", "''s a", "''s 'll'd", "don't've 12'34's", "a<|endoftext|>b", "a\x85b", "İ"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.exact.encode(text, add_special_tokens=False).ids


def test_the_memory_of_subword_encoding_does_not_follow_the_number_of_texts():
    encoder = SubwordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["made up words for one of many texts " * 50] * 10_000
    tracemalloc.start()
    try:
        encoder.encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 150 << 20
    finally:
        tracemalloc.stop()


def test_packing_fills_sequences_without_gaps(docs, rows):
    packed = packed_documents(docs, capacity=256, keep_ids=True)
    pieces = packed.collect()
    assert sum(r.start == 0 for r in pieces) == len(rows)
    places = defaultdict(list)
    for r in pieces:
        assert r.length == len(r.ids) <= 256
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert len(places) <= sum(r.length for r in pieces) // 256 + 2
    assert sequence_ids(packed).select(F.sum(F.size("ids"))).first()[0] == sum(r.length for r in pieces)


def test_smallest_piece_gives_way_to_a_tighter_pair():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2
    assert plan_sequences(counts, 10)[0] == ([6, 2, 2], 1)


def brute_classes(rows, similarity=0.8):
    sets = []
    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))})
    root = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
    groups = defaultdict(list)
    for k, r in enumerate(root):
        groups[r].append(k)
    return sorted(groups.values())


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)  # so that the large group is verified block by block
    draw, rows = random.Random(5), [(n, t, "a") for n, t in enumerate(TEXTS)]
    for n in range(60):
        words = prose(9, 80).split()
        for _ in range(draw.randrange(3)):
            words[draw.randrange(80)] = f"new{n}"
        rows.append((len(rows), " ".join(words), "b"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    found = defaultdict(list)
    for r in near_duplicates(docs).collect():
        found[r.class_id].append(r.doc_id)
    assert sorted(map(sorted, found.values())) == brute_classes(rows)
    assert drop_near_duplicates(docs).count() == len(found)


def test_texts_of_one_template_stay_apart(spark, monkeypatch):
    """Texts that share most of a template are no near copies and must not be compared as one group."""
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    template, rows = prose(11, 120), []
    for n in range(60):
        own = [f"own{n}x{k}" for k in range(60)]
        rows.append((2 * n, f"{template} {' '.join(own)}"))
        if n % 3 == 0:
            rows.append((2 * n + 1, f"{template} {' '.join(own[:-3])} other words{n}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    groups, search = [], near_dedup._candidates
    monkeypatch.setattr(near_dedup, "_candidates", lambda *given: groups.append(search(*given)) or groups[-1])
    found = {r.doc_id: (r.class_id, r.links) for r in near_duplicates(docs).collect()}
    assert found == {n: (n - n % 2, int(n // 2 % 3 == 0)) for n, _ in rows}
    assert groups[0].groupBy("root").count().agg(F.max("count")).first()[0] <= 8


def test_forest_finds_similar_pairs_as_often_as_asked(spark, monkeypatch):
    """Pairs at the threshold meet, by short prefixes and, when these are crowded, by long ones in more trees."""
    rows = []
    for n in range(300):
        words = [f"w{n}x{k}" for k in range(104)]
        # 89 of 100 shingles are shared by both texts: a similarity of 89 / 111.
        rows += [(2 * n, " ".join(words)), (2 * n + 1, " ".join([*words[:93], *(f"v{n}x{k}" for k in range(11))]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for block in (near_dedup.BLOCK, 1):
        monkeypatch.setattr(near_dedup, "BLOCK", block)
        assert near_duplicates(docs).where("links = 1").count() >= 0.99 * len(rows)


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(100, 101), (102, 101), (7, 7)], "a long, b long"))
    found = dict(components(edges).collect())
    assert found == {n: 0 for n in range(1, 61)} | {101: 100, 102: 100}


def test_a_small_graph_takes_few_steps(spark, monkeypatch):
    """Each step costs a task per shuffle partition, however few edges there are."""
    tables = []
    monkeypatch.setattr(sys.modules[components.__module__], "fixed", lambda df, name: tables.append(name) or fixed(df, name))
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).repartition(8)
    assert dict(components(edges).collect()) == {n: 0 for n in range(1, 61)}
    assert len(tables) <= 4


def test_components_spread_over_many_tasks(spark, monkeypatch):
    """Edges that no single task holds are joined step by step."""
    monkeypatch.setattr(sys.modules[components.__module__], "CHUNK", 5)
    draw = random.Random(3)
    pairs = [(draw.randrange(150), draw.randrange(150)) for _ in range(110)]
    root = {n: n for pair in pairs for n in pair}
    for a, b in pairs:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    edges = spark.createDataFrame(pairs, "a long, b long").repartition(12)
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    found = components(edges, roots=True).collect()
    assert len(found) == len(linked)
    assert dict(found) == {n: root[n] for n in linked}


def test_top_products_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-50, 50, (400, 8)) * draw.integers(1, 9, (400, 1))
    vectors[50:90] = vectors[50]  # a common vector, with ties by id
    rows = [(n, v.tolist(), n % 50 == 0) for n, v in enumerate(vectors)]
    odd = [(500, None, True), (None, [1] * 8, False), (501, [None] * 8, False), (502, [1, 2], True)]
    found = top_products(spark.createDataFrame(rows + odd, "id long, vector array<long>, is_query boolean"), 5).collect()
    expected = set()
    for q in range(0, 400, 50):
        best = sorted((-int(vectors[q] @ vectors[n]), n) for n in range(400) if n != q)[:5]
        expected |= {(q, k + 1, n, -s) for k, (s, n) in enumerate(best)}
    assert set(map(tuple, found)) == expected


def test_quality_separates_held_out_texts(spark):
    good = [(n, prose(n, 60), 1) for n in range(300)]
    bad = [(n + 300, prose(n, 60).upper().replace(" ", "!! "), 0) for n in range(100)]
    rows = spark.createDataFrame(good + bad + [(999, None, None)], "doc_id long, text string, quality int")
    labels = rows.select("doc_id", "quality")
    model = fit_quality(rows, labels.where("doc_id % 5 != 0"))
    scored = rows.select("doc_id", "quality", quality_score(spark, model, F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if r.doc_id % 5 == 0 and r.quality is not None]
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in held_out) >= 0.95 * len(held_out)
    assert fit_quality(rows, labels.where("quality = 1")) == 1.0
    assert fit_quality(rows, labels.limit(0)) == 0.5


def test_language_model_counts_and_beats_chance(spark, docs):
    found = text_log_probabilities(docs, F.col("doc_id") % 3 != 0).collect()
    words = {r.doc_id: r for r in found}
    assert len(found) == docs.count()
    assert words[0].n_tokens == 1 and words[8].n_tokens == 5001
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = Counter()
    for r in docs.where("doc_id % 3 != 0").collect():
        tokens.update([*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(low)), None])
    total = sum(tokens.values())
    room = total + 0.1 * (len(tokens) + 1)
    text = [*TEXTS[6].split(), None]
    assert words[6].n_known == sum(t in tokens for t in text) and words[6].train_tokens == total
    assert words[6].base_score == pytest.approx(sum(np.log10((tokens[t] + 0.1) / room) for t in text))
    assert -5001 * 5 < words[8].score < 0


def test_earlier_context_tells_rare_subwords_apart():
    """The first id of each text decides its last one; all ids in between are the same for all texts."""
    ids, end = 5000, 4999
    texts = [np.array([n, *[4500] * 10, 3000 + n]) for n in range(40)] * 50
    model = LanguageModel(np.bincount(np.concatenate([*texts, np.full(len(texts), end)]), minlength=ids).astype(float))
    windows, targets, _ = model.windows(texts, end)
    trainer = Trainer(model.weights, 0.01)
    for _ in range(8):
        trainer.train(windows, targets, 32)
    right, wrong = model.score([texts[7], np.append(texts[7][:-1], 3008)], end)
    assert right > wrong + 1
    every = np.full((ids, targets.shape[1]), -1)
    every[:, 10] = np.arange(ids)
    assert np.exp(log_probabilities(model.weights, np.repeat(windows[:1], ids, axis=0), every)[:, 10]).sum() == pytest.approx(1, abs=1e-3)


def test_short_texts_train_the_language_model(spark):
    """The first word of each text decides its last one, and the words in between are the same."""
    texts = [f"{a} and then {b}" for a, b in (("red", "apple"), ("green", "river"))]
    rows = [(n, texts[n % 2]) for n in range(3000)] + [(-1, "red and then river"), (-2, "red and then apple")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in text_log_probabilities(docs, F.col("doc_id") >= 0).where("doc_id < 0").collect()}
    assert found[-2] > found[-1] + 1


SECRETS = ["password = hunter2222", "x", None, "token:abc TOKEN: abcdef", "AKIA" + "A" * 16 + " AKIA1", "é " + "0a" * 15,
           "secret:token: abcdef api_key='q.w-e_r/t'", "http://me:pass1234@host/", "password = hunter2222"]


def test_secret_spans_match_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in find_secrets(docs, rules=BASE_RULES).select("doc_id", span_text(F.col("spans")).alias("spans")).collect()}
    for n, text in enumerate(SECRETS):
        spans = sorted((m.start(), k, r.kind, m.end()) for k, r in enumerate(BASE_RULES)
                       for m in re.finditer(r.pattern, text or "", re.ASCII) if len(m[r.group]) >= r.least)
        assert found[n] == ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans)


def test_logins_in_addresses_of_any_length(spark):
    """The logins are made up for the test."""
    texts = ["redis://:pass1234@host", f"https://me:{'t0k' * 500}@host", f"https://{'me' * 50}:pass1234@host", "http://host:80/a@b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "url_login"] for r in find_secrets(docs).collect()}
    assert found == {n: [(0, t.index("@") + 1)] if n < 3 else [] for n, t in enumerate(texts)}


def test_ledger_scans_only_new_texts_and_rule_versions(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    docs = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    scans = lambda: spark.read.parquet(f"{ledger}/scanned").count()
    first = sorted(map(str, find_secrets(docs, ledger).collect()))
    assert scans() == len(set(t or "" for t in SECRETS))
    assert sorted(map(str, find_secrets(docs, ledger).collect())) == first and scans() == len(set(SECRETS))
    find_secrets(docs.union(spark.createDataFrame([(50, "new")], docs.schema)), ledger).collect()
    assert scans() == len(set(SECRETS)) + 1
    find_secrets(docs, ledger, rules=(Rule("access", r"AKIA[A-Z0-9]+", 0, 20, version=2),)).collect()
    assert scans() == 2 * len(set(SECRETS)) + 1


def test_license_phrases_and_notices(spark):
    notice = ("Permission is hereby granted, free of charge, to any lucky person obtaining a copy of this software and "
              "associated documentation files")
    texts = ["The MIT License. mit-license; mit x license", "GNU General\nPublic License, general public", None, "",
             "some words " + notice, "mit license " * 300, "Kapache license"]
    found = {r.doc_id: r for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    spans = {n: [(s.start, s.label, s.exact) for s in r.spans] for n, r in found.items()}
    assert spans[0] == [(1, "mit", True), (3, "mit", True)] and spans[1] == [(1, "gpl", True)]
    assert spans[2] == spans[3] == spans[6] == [] and found[3].n_words == 0
    assert spans[4] == [(2, "mit", False)]
    assert len(spans[5]) == 300 and found[5].n_words == 600


def test_reworded_notices_add_labels(spark):
    """Some words are replaced and others added; the same words in disorder don't count."""
    def reworded(text: str) -> str:
        return " ".join("Other" if n % 14 == 6 else w + " indeed" if n % 14 == 13 else w for n, w in enumerate(text.split()))

    rows = []
    for n, text in enumerate(WHOLE):
        words = text.split()
        random.Random(n).shuffle(words)
        rows += [(3 * n, f"so it says {reworded(text)} and more"), (3 * n + 1, " ".join(words)), (3 * n + 2, text.upper())]
    found = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for n, label in enumerate(WHOLE.values()):
        notices = [[s for s in found[3 * n + part].spans if not s.exact] for part in range(3)]
        assert {s.label for s in notices[0]} == {s.label for s in notices[2]} == {label} and not notices[1]
        assert max(s.cover for s in notices[2]) == 1 and min(s.start for s in notices[0]) >= 3


def test_license_query_equals_a_plain_search(spark, tmp_path):
    texts = [None, "", "MIT License", "x mit-license, the General  Public License; apache license mit license", "mit é license",
             "general public general public license", "apache licenses"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in license_labels(spark, str(tmp_path)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        hits = [(n, label) for p, label in phrases.items() for n in range(len(words)) if tuple(words[n:n + len(p)]) == p]
        places = [n for n, _ in hits]
        labels = ",".join(sorted({label for _, label in hits}))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) == (
            len(words), len(hits), min(places, default=None), max(places, default=None), labels, labels, float(bool(hits)))


def test_empty_tables_give_empty_results(spark, nothing):
    for result in (balanced_shards(nothing, 4), exact_duplicates(nothing), mix_plan(nothing), packed_documents(nothing),
                   near_duplicates(nothing), find_secrets(nothing), find_licenses(nothing),
                   text_log_probabilities(nothing, F.lit(True)), drop_near_duplicates(nothing), mix_documents(nothing),
                   top_products(spark.createDataFrame([], "id long, vector array<long>, is_query boolean"), 5)):
        assert result.count() == 0


def test_pipeline_keeps_clean_texts_once(spark, tmp_path):
    rows = [(n, prose(n, 50), "ab"[n % 2]) for n in range(200)] + [(n + 200, prose(n, 50), "a") for n in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(n, 1) for n in range(50)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        sizes.append(docs.count())
        assert docs.columns == ["doc_id", "text", "source"]
    assert sizes == [220, 200, 200]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
