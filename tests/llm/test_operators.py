"""Corpus operators against brute force, on small made-up texts with odd rows."""

import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from dispatchlens.llm import (
    bpe,
    classifier,
    grouping,
    language_model,
    near_duplicates,
    neighbours,
    packing,
    quality_rules,
    repeated_passages,
    toxicity,
)
from dispatchlens.llm.queries import vocabulary_path

#: Extra columns whose names clash with those that operators add or use.
EXTRA = "n_chars long, kept boolean, row long, node string, score string, n_words string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(1, 300), prose(2, 90)
    near = base.split()
    near[150] = "changed"
    return [
        (1, base), (2, base), (2, base), (3, " ".join(near)), (4, prose(3, 80) + " " + passage), (5, passage + "\n" + prose(4, 90)),
        (6, None), (7, ""), (8, " \n\t "), (9, "word"), (None, prose(5, 70)), (10, "é" * 900), (11, prose(6, 30000)),
        (12, prose(7, 60) + "\n" + prose(7, 60)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i == 4 else "s", None, None, None, "x", None, "y") for i, t in texts]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {EXTRA}").coalesce(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_encoding_equals_the_library_and_decodes_back():
    library, encoder = Tokenizer.from_file(vocabulary_path()), bpe.Encoder(bpe.read_vocabulary(vocabulary_path()))
    rng = random.Random(3)
    letters = "ab e\n\t  '’s'tréß12²　\x1c\x85漢😀#$%"
    odd = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    for text in [*odd, "a<|endoftext|>b", "  a", "a  ", "a\n \nb", "a" * 3000, "=-" * 900]:
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == text


def test_encoded_table_decodes_back(docs, texts):
    back = bpe.decode(bpe.encode(docs.select("doc_id", "text"), vocabulary_path()), vocabulary_path())
    assert ordered(back.select("doc_id", "text").collect()) == ordered((i, t or "") for i, t in texts)


def test_packing_fills_sequences(docs, empty):
    rows = packing.pack_documents(docs, vocabulary_path(), capacity=256, with_ids=True).collect()
    places = collections.defaultdict(list)
    for r in rows:
        assert len(r.token_ids) == r.length <= 256
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        assert [o for o, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256
    # The search is a heuristic: it may need one sequence more than the tokens fill.
    assert len(places) <= math.ceil(sum(r.length for r in rows) / 256) + 1
    assert packing.pack_documents(empty, vocabulary_path()).count() == 0


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    found = near_duplicates.near_duplicates(docs, shingle=2).collect()
    sets = []
    for _, text in texts:
        w = (text or "").split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set())
    names = [i for i, _ in texts]
    for _ in texts:  # links reach one step further each time
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    names[a] = min(names[a], names[b]) if None not in (names[a], names[b]) else names[a]
    expected = [(i, len(s), n, i == n) for (i, _), s, n in zip(texts, sets, names)]
    assert ordered(found) == ordered(expected)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_pairs_between_groups_hold_every_similar_pair(spark):
    rng = random.Random(3)
    passage = set(range(60))  # shared by all sets, as a license text is
    sets = [passage | {rng.randrange(1000, 10**9) for _ in range(rng.randint(20, 40))} for _ in range(40)]
    for s in sets[:20]:  # variants, some just below the limit; the last ones have lost values only
        sets.append(set(rng.sample(sorted(s), len(s) - rng.randint(0, 12))) | {rng.randrange(10**9) for _ in range(rng.randint(0, 9))})
        sets.append(set(rng.sample(sorted(s), len(s) - rng.randint(0, 24))))
    similar = {
        (a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    roots = {0: 0, 40: 0, 1: 1, 42: 1, 43: 1}
    root = lambda node: roots.get(node, node)
    groups = spark.createDataFrame(list(roots.items()), "node long, root long")
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "node long, members array<long>")
    found = {tuple(r) for r in grouping.pairs_between_groups(rows, groups, 80, "test").collect()}
    assert found >= {(a, b) for a, b in similar if root(a) != root(b)}
    assert all(root(a) != root(b) for a, b in found)
    assert not any(b < 40 for _, b in found)  # a shared passage alone makes no pair


@pytest.mark.parametrize("sorted_records", [1000, 0])
def test_repeated_passages_equal_brute_force(docs, texts, monkeypatch, sorted_records):
    monkeypatch.setattr(repeated_passages, "SORTED_RECORDS", sorted_records)
    data = [(t or "").encode() for _, t in texts]
    counts = collections.Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    expected = []
    for (key, _), d in zip(texts, data):
        gone = {j for i in range(len(d) - 199) if counts[d[i : i + 200]] > 1 for j in range(i, i + 200)}
        expected.append((key, hashlib.sha256(bytes(b for i, b in enumerate(d) if i not in gone)).hexdigest()))
    found = repeated_passages.remove_repeats(docs, 200, keep_first=False)
    assert ordered(found.select("doc_id", F.sha2("kept_bytes", 256)).collect()) == ordered(expected)


def test_first_copy_of_a_passage_stays(docs):
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(docs, 200).where("doc_id in (1, 4, 5)").collect()}
    assert not found[1].removed and not found[4].removed and len(found[5].removed) == 1


def test_passages_are_cut_without_a_python_copy_of_the_texts(spark):
    text = "aé漢😀b" * 3
    data = text.encode()
    spans = [[(0, 2), (2, 5), (7, 9)], [(3, 12)], [(1, 4), (3, 8), (12, 20), (20, len(data))], [(0, len(data))], None]
    rows = spark.createDataFrame([(i, text, s) for i, s in enumerate(spans)], "i long, text string, spans array<struct<start:long,end:long>>")
    rows = rows.withColumn("removed", repeated_passages.merged_spans("spans"))
    for whole in (False, True):
        found = rows.withColumn("kept", repeated_passages.without_spans("text", "removed", whole)).orderBy("i").collect()
        for row, own in zip(found, spans[:-1]):
            gone = {i for a, b in own for i in range(a, b)}
            assert {i for a, b in row.removed for i in range(a, b)} == gone
            assert all(a[1] < b[0] for a, b in zip(row.removed, row.removed[1:]))
            if whole:
                ends = [0]
                for c in text:
                    ends.append(ends[-1] + len(c.encode()))
                kept = "".join(c for c, a, b in zip(text, ends, ends[1:]) if not gone & set(range(a, b))).encode()
            else:
                kept = bytes(b for i, b in enumerate(data) if i not in gone)
            assert bytes(row.kept) == kept
        assert found[-1].removed is None
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    plan = repeated_passages.remove_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan


def test_packing_remembers_few_words_and_encodes_all(monkeypatch):
    monkeypatch.setattr(packing, "LIBRARY_REMEMBERED", 100)
    library, encoder = Tokenizer.from_file(vocabulary_path()), bpe.Encoder(bpe.read_vocabulary(vocabulary_path()))
    for seed in range(6):
        text = prose(20 + seed, 90)
        packing._library_words(encoder, [text])
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(encoder._chunks) <= 200


def test_quality_counts_and_verdicts(docs, texts, empty):
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs).collect()}
    assert found[1].kept and found[1].n_words == 300 and not found[1].base_failed
    assert [found[i].base_failed for i in (6, 7, 8, 9, 12)] == [True] * 5
    assert found[12].n_dup_lines == 1 and found[12].n_repeat_words == 120
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_language_model_counts_are_exact(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 50)  # the others take the join
    tokens = [(t or "").split() + [""] for _, t in texts]
    counts = collections.Counter(w for t in tokens for w in t)
    total, distinct = sum(counts.values()), len(counts)
    found = language_model.score_texts(docs.select("doc_id", "text"), docs).collect()
    base = lambda t: sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t)
    expected = ordered((i, len(t), len(t), total, round(base(t), 3)) for (i, _), t in zip(texts, tokens))
    assert ordered((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found) == expected
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_scores_follow_a_plain_bigram_model(docs, texts, monkeypatch):
    score = lambda: {(r.doc_id, r.n_tokens): r.score for r in language_model.score_texts(docs.select("doc_id", "text"), docs).collect()}
    found = score()
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 50)
    assert score() == pytest.approx(found)
    tokens = [["", *(t or "").split(), ""] for _, t in texts]
    words = collections.Counter(w for t in tokens for w in t[1:])
    pairs = collections.Counter(p for t in tokens for p in zip(t, t[1:]))
    total, share = sum(words.values()) + len(words), language_model.PAIR_SHARE
    for (i, _), t in zip(texts, tokens):
        chances = [share * min(pairs[a, b] / words[a], 1) + (1 - share) * words[b] / total for a, b in zip(t, t[1:])]
        # Counts are kept to within a factor of the square root of two.
        assert abs(found[i, len(t) - 1] - sum(map(math.log10, chances))) <= 0.31 * len(chances)


def test_scores_are_the_same_if_filters_take_several_passes(docs, monkeypatch):
    score = lambda: ordered((r.doc_id, round(r.score, 6)) for r in language_model.score_texts(docs, docs).collect())
    whole = score()
    monkeypatch.setattr(language_model, "FILTER_BYTES", 30_000)
    assert score() == whole


def test_classifier_and_grammar_on_held_out_texts(spark):
    # Made-up texts: bad ones hold symbols, toxic ones an insult that exists in no language.
    def row(i):
        bad = i % 2
        return i, prose(i, 60) + (" ### $$$ zorgblat" if bad else " and the end"), bad

    rows = spark.createDataFrame([row(i) for i in range(300)], "doc_id long, text string, label int")
    sample = classifier.labelled_sample(rows, rows.where("doc_id < 200"), 1000)
    scored = classifier.score(rows, classifier.train(sample)).where("doc_id >= 200").collect()
    assert all((r.score > 0.5) == bool(r.label) for r in scored)
    lexicon = toxicity.learn_lexicon(sample)
    scored = toxicity.score(rows, lexicon, *toxicity.calibrate(sample, lexicon)).where("doc_id >= 200").collect()
    assert all((r.score > 0.5) == bool(r.label) for r in scored)


def test_clauses_weigh_targets_negation_and_reports():
    weight = lambda *kinds: toxicity.clause_weight(list(kinds), [4.0] * len(kinds))
    plain = weight(toxicity.INSULT)
    assert weight(toxicity.TARGET, 0, toxicity.INSULT) == weight(toxicity.INSULT, 0, toxicity.TARGET) > plain
    assert weight(toxicity.TARGET, toxicity.INSULT, toxicity.TARGET) == weight(toxicity.TARGET, toxicity.INSULT)
    assert plain > weight(toxicity.NEGATION, 0, toxicity.INSULT)
    assert plain > weight(toxicity.REPORT, 0, 0, 0, toxicity.INSULT) > 0 == weight(0, toxicity.TARGET)


def test_neighbours_equal_brute_force(spark):
    values = np.random.default_rng(5).normal(size=(600, 16)).astype("float32")
    values[7] = values[3]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(600, None), (620, [0.0] * 16), (640, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()
    exact, hits = values.astype(float), 0
    for q in range(0, 600, 20):
        scores = exact @ exact[q]
        scores[q] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(-scores, kind="stable")[:5].tolist()))
    assert len(found) == 150 and hits >= 0.9 * 150
    assert neighbours.nearest(table.where("false"), F.col("vec_id") == 0).count() == 0


def test_characters_that_a_cut_splits_go_whole(spark):
    # Made-up texts: the repeated bytes start within a character, since both end in the byte A9.
    rows = [(1, "a\u00e9" + prose(13, 60)), (2, "b\u0169" + prose(13, 60))]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 200, whole_characters=True)
    assert {r.doc_id: bytes(r.kept_bytes).decode() for r in found.collect()} == {1: rows[0][1], 2: "b"}


def test_a_text_of_ten_megabytes_is_packed(spark):
    text = prose(12, 200) + "\n"
    text *= 10_000_000 // len(text) + 1
    docs = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    pieces = packing.pack_documents(docs, vocabulary_path()).where("doc_id = 1").orderBy("piece").collect()
    ids = len(Tokenizer.from_file(vocabulary_path()).encode(text, add_special_tokens=False).ids) + 1
    assert [p.start for p in pieces] == [0, *(p.start + p.length for p in pieces[:-1])]
    assert sum(p.length for p in pieces) == ids and len(pieces) == -(-ids // 2048)
