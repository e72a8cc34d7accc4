"""Tokens, repeated passages and conversation trees against other libraries and plain calculations.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from marketlake.llm import turn_tree as tree_module
from marketlake.llm.byte_pairs import BytePairs, decode_ids, encode_texts
from marketlake.llm.repeats import periodic_runs
from marketlake.llm.shingles import split_words, word_hashes
from marketlake.llm.turn_tree import turn_tree

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " \n\t", "one", "it's 12  words,\n\n really", "<|endoftext|>  a <|endoftext|", "ünï 漢字かな   x\u0000y",
         "a" * 5000, "the" * 2000 + "  ", " ".join(["over and over"] * 40), "one"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(TEXTS), (None, "one"), (3, "same id, other text"), (2**60 + 1, "large id")]
    return spark.createDataFrame([(*r, "x", "x") for r in rows], "doc_id long, text string, ids string, runs string")


def test_token_ids_and_texts_equal_the_tokenizers_library(docs):
    library = Tokenizer.from_file(VOCABULARY)
    expected = Counter()
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        expected[row.doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    found = decode_ids(encode_texts(docs, VOCABULARY), VOCABULARY).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in found) == expected
    found = encode_texts(docs, VOCABULARY, decoded=True).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in found) == expected
    assert encode_texts(docs.limit(0), VOCABULARY).isEmpty()


def test_random_words_are_encoded_like_the_tokenizers_library():
    draw, library, pairs = random.Random(3), Tokenizer.from_file(VOCABULARY), BytePairs(VOCABULARY)
    letters = ["aeinrst", "aab ", "the in er on", " \n.,-='s", "0123é漢<|>"]
    texts = ["".join(draw.choice(draw.choice(letters)) for _ in range(draw.randrange(200))) for _ in range(3000)]
    assert [e.tolist() for e in pairs.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_words_merged_one_by_one_and_together_agree():
    pairs, draw = BytePairs(VOCABULARY), random.Random(4)
    words = [bytes(draw.choice(b"aeinrsth") for _ in range(draw.randrange(1, 40))) for _ in range(2000)]
    assert pairs.merge_short(words) == [pairs.merge(w) for w in words]


def test_words_with_null_characters_have_hashes_of_their_own():
    words = ["b", "a\0", "a", "a\0\0", "b\0", "a" * 8, "a" * 8 + "\0"]
    data, start, end, _ = split_words([" ".join(words).encode()])
    assert len(set(word_hashes(data, start, end - start).tolist())) == len(words)


def runs_of(words: list) -> list:
    found: dict = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_repeated_passages_equal_a_plain_search(spark):
    draw, texts = random.Random(6), list(TEXTS)
    for _ in range(300):
        words = []
        for _ in range(draw.randrange(5)):
            letters = draw.choice(["ab", "abc", "abcdefghijklmnop"])
            block = [draw.choice(letters) for _ in range(draw.choice([1, 2, 3, 5, 8, 9, 16, 17, 31, 33, 64, 65, 100]))]
            words += [block[n % len(block)] for n in range(draw.randrange(int(len(block) * 5.5) + 3))]
            words += [draw.choice(letters) for _ in range(draw.randrange(12))]
        texts.append(" ".join(words))
    found = periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        expected = runs_of(words)
        assert [tuple(r) for r in row.runs] == expected
        dropped = {i for a, length, q in expected for i in range(a + q, a + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_repeated_passages_of_odd_rows(docs):
    found = periodic_runs(docs).collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in docs.collect())
    assert [(r.runs[0].length, r.runs[0].period, r.collapsed) for r in found if r.runs] == [(120, 3, "over and over")]
    assert periodic_runs(docs.limit(0)).isEmpty()


def plain_tree(conversations: dict) -> Counter:
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(c)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].split())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return Counter((m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
                    hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


@pytest.mark.parametrize("shard,tops", [(1000, 100_000), (3, 100_000), (1, 50)])
def test_turn_tree_equals_a_plain_tree(spark, monkeypatch, shard, tops):
    """With small shards, totals also cross from shard roots to the nodes above."""
    monkeypatch.setattr(tree_module, "SHARD_CONVERSATIONS", shard)
    monkeypatch.setattr(tree_module, "TOP_NODES", tops)
    monkeypatch.setattr(tree_module, "PIECE", 7)
    draw = random.Random(8)
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(["hello there", "a b c", ""]))
                         for _ in range(draw.randrange(7))] for c in range(300)}
    conversations |= {c: [("user", "the same question"), ("bot", "one answer")] for c in range(300, 420)}
    conversations[500] = [("user", f"turn {n}") for n in range(400)]  # far longer than the others
    rows = [(c, n or None, role or None, text or None, "x") for c, turns in conversations.items()
            for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x")],
                                  "conv_id long, turn int, role string, text string, node string")
    found = turn_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert Counter(tuple(r) for r in found.collect()) == plain_tree(conversations)


def test_no_conversations_give_no_tree(spark):
    assert turn_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).isEmpty()
