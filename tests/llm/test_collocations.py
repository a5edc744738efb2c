"""Phrase mining against a plain count of every phrase."""

import collections
import random
import re

import pytest

from dispatchlens.llm import collocations, queries


def counted(rows):
    """Per language: the number of words, and how often each phrase of 1 to 3 words occurs."""
    words, counts = collections.Counter(), collections.defaultdict(collections.Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in (1, 2, 3):
                counts[lang or "und"].update(" ".join(found[i : i + size]) for i in range(len(found) - size + 1))
    return words, counts


def ranked(rows, least=10, first=2000):
    words, counts = counted(rows)
    out = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if a >= least and " " in p}
        scored = []
        for phrase, a in phrases.items():
            parts = phrase.split(" ")
            cuts = []
            for k in range(1, len(parts)):
                l, r = count[" ".join(parts[:k])], count[" ".join(parts[k:])]
                cuts.append((1000000 * a * a // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            longer = [b for p, b in phrases.items() if p != phrase and f" {phrase} " in f" {p} "] if len(parts) == 2 else []
            if not any(100 * b >= 50 * a for b in longer):
                scored.append((-score, -a, phrase.encode(), l, r))
        out += [
            (lang, rank, p.decode(), -a, l, r, words[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:first], 1)
        ]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: few words, so that many phrases are frequent, and rare words that a sample misses.
    rng = random.Random(5)
    common, rare = [f"W{i}" for i in range(30)], [f"é{i}" for i in range(400)]
    texts = []
    for i in range(1500):
        words = [rng.choice(rare if rng.random() < 0.3 else common) for _ in range(rng.randint(0, 25))]
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".\n", "\r"]) for w in words)
        texts.append((rng.choice(["en", "en", "en", "de", None, "und"]), text))
    return texts + [("en", None), ("en", ""), ("en", " . ,"), (None, None)] + [("fr", "Same words again, same words")] * 40


def test_phrases_equal_a_full_count(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, count int, phrase string").repartition(4)
    found = collocations.frequent_phrases(docs)
    words, counts = counted(rows)
    want = {(lang, phrase, n) for lang, own in counts.items() for phrase, n in own.items() if n >= 10}
    got = [(r["lang"], r["phrase"], r["count"]) for r in found.where("size > 0").collect()]
    assert len(got) == len(want) and set(got) == want
    assert sorted(map(tuple, collocations.best_phrases(found).collect())) == ranked(rows)


def test_a_sample_without_any_phrase_changes_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "lang string, text string")
    want = sorted(map(tuple, collocations.frequent_phrases(docs).collect()))
    monkeypatch.setattr(collocations, "SAMPLE", 0.0)
    assert sorted(map(tuple, collocations.frequent_phrases(docs).collect())) == want


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 9_007_199_254_740_993, 9_107_199_254_740_997, 9_999_999_999_999_989
    found = spark.createDataFrame([("en", 2, "x y", a), ("en", 1, "x", l), ("en", 1, "y", r)], "lang string, size int, phrase string, count long")
    row = collocations.score_phrases(found).first()
    assert row.score == 1000000 * a * a // (l * r)


def test_an_empty_table_gives_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.best_phrases(collocations.frequent_phrases(docs)).count() == 0


def test_document_collocations(spark, data_root):
    data = f"{data_root}/odd"
    docs = spark.read.parquet(f"{data}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, queries.document_collocations(spark, data).collect())) == ranked(docs)
