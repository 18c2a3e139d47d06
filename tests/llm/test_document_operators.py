"""Language, tokenizer, quality, license and likelihood operators on small built tables."""

from __future__ import annotations

import math
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from wordloom.llm import bpe, language, licenses, markov, quality
from wordloom.llm import text as texts
from wordloom.llm.queries import digests, tokenizer_file

LONG = "wordwithoutspace" * 2000 + " " + "many words " * 5000

# Made-up rows: null and empty texts, repeated and missing identifiers, a very long text.
ODD = [(1, "A plain text."), (1, "A plain text."), (None, None), (2, ""), (3, " \n "), (None, "no id"), (4, LONG), (5, "1 2 3"), (6, "½ ²")]


def table(spark, rows, extra=True):
    """doc_id and text, with other columns that clash with names used inside the operators."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    names = ("row", "key", "node", "n", "region", "words", "id") if extra else ()
    return df.withColumns({c: F.lit("other") for c in names})


@pytest.fixture(scope="module")
def ranks():
    return texts.read_ranks(tokenizer_file())


def test_language_is_learned_from_labelled_texts(spark, ranks):
    rng = random.Random(1)
    words = {"aa": ["bala", "bolo", "bula", "lobo"], "zz": ["krz", "szcz", "prst", "vlk"]}
    make = lambda lang: " ".join(rng.choice(words[lang]) + rng.choice(words[lang]) for _ in range(30))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["aa", "zz"] * 20)] + [(90, "x", None), (91, None, "aa"), (None, "y", "zz")]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), language.short_pieces(ranks))
    assert model.languages == ["aa", "zz"]
    fresh = table(spark, [(1, make("aa")), (2, make("zz")), *ODD[2:]]).withColumn("score", F.lit("clash"))
    got = language.predict(fresh, model).collect()
    assert [r.lang_pred for r in got[:2]] == ["aa", "zz"] and min(r.score for r in got[:2]) > 0.9
    assert [r.lang_pred for r in got if r.text in (None, "", " \n ", "1 2 3", "½ ²")] == ["und"] * 5
    assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)


def test_word_probability_sums_all_segmentations():
    pieces = [b"a", b"b", b" ", b"ab", b" a"]
    import numpy as np

    keys = language._piece_keys(pieces)
    order = np.argsort(keys)
    probs = dict(zip(pieces, [0.1, 0.2, 0.3, 0.15, 0.25], strict=True))
    model = language.PieceModel(keys[order], np.array([[probs[pieces[i]]] for i in order]), ["x"])
    want = 0.3 * 0.1 * 0.2 + 0.3 * 0.15 + 0.25 * 0.2
    assert language.word_scores(model, [b"ab"])[0, 0] == pytest.approx(math.log(want))


def test_training_without_labels_gives_undetermined(spark, ranks):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.train(empty, language.short_pieces(ranks)) is None
    assert {r.lang_pred for r in language.predict(table(spark, ODD), None).collect()} == {"und"}


def test_bpe_equals_tiktoken_and_decodes_to_the_text(spark, ranks):
    vocabulary = bpe.Vocabulary(ranks)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    mixed = ["".join(rng.choices(" \n\t'sabtheéß漢🙂 　,.!019", k=60)) for _ in range(200)]
    rows = [*ODD, *((i, t) for i, t in enumerate([*mixed, " lead", "trail ", "a  b", "x \n y", "I'll 've", "<|endoftext|>"]))]
    got = bpe.decode(bpe.encode(table(spark, rows), vocabulary), vocabulary).collect()
    assert len(got) == len(rows)
    for (_, text), r in zip(rows, got, strict=True):
        assert r.token_ids == known.encode_ordinary(text or "")
        assert bytes(r.decoded) == (text or "").encode()


def test_perfect_hash_fills_every_slot(ranks):
    keys = list(ranks)[:5000]
    made = bpe.PerfectHash(keys)
    assert sorted(made.index) == list(range(len(keys)))
    assert all(keys[made.lookup(k)] == k for k in keys)


def test_digests_of_no_tokens(spark, ranks):
    vocabulary = bpe.Vocabulary(ranks)
    rows = table(spark, [(1, None)], extra=False)
    got = digests(bpe.decode(bpe.encode(rows, vocabulary), vocabulary)).first()
    assert got.n_tokens == 0 and got.ids_sha256 == got.decoded_sha256 and got.ids_sha256.startswith("e3b0c442")


def test_license_phrases_and_notices(spark):
    grant = licenses.NOTICES[5][1]
    edited = grant.replace("free of charge, ", "").replace("documentation", "manual")
    rows = [
        *ODD,
        (10, "x y. Licensed under the Apache License, Version 2.0. MIT License and mit-license"),
        (11, "Licensed under CC BY-NC 4.0."),
        (12, f"Some words first. {edited} and more"),
        (13, "of this software and by the terms of a license"),
    ]
    got = licenses.scan(table(spark, rows)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    ten = by_id[10]
    assert (ten.n_words, ten.n_base, ten.first_word, ten.last_word, ten.base_labels) == (15, 3, 5, 13, "apache,mit")
    assert by_id[11].labels == "cc-by,cc-by-nc" and by_id[11].base_labels == "cc-by"
    assert by_id[12].labels == "mit" and by_id[12].n_base == 0 and 0.8 <= by_id[12].score < 1
    assert by_id[13].labels == "" and by_id[13].score == 0 and by_id[13].first_word is None
    assert licenses.scan(table(spark, [])).count() == 0


def test_similar_notices_are_told_apart(spark):
    # Made-up notices with the license that each names.
    said = [
        ("Licensed under CC BY 4.0.", "cc-by"), ("Licensed under CC BY 4.0. nc", "cc-by"),
        ("Licensed under CC BY-SA 4.0.", "cc-by,cc-by-sa"), ("Licensed under CC BY-NC-SA 3.0.", "cc-by,cc-by-nc-sa"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa"),
        ("Released under the BSD License.", "bsd"), ("Released under the House License.", ""),
        ("Licensed under the Mozilla Public License, Version 2.0. Licensed under CC0 1.0.", "cc0,mpl"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "lgpl"),
        *((text, label) for label, text in licenses.NOTICES if not label.startswith(("cc-by", "mit"))),
    ]
    got = licenses.scan(table(spark, [(i, text) for i, (text, _) in enumerate(said)])).collect()
    assert {said[r.doc_id][0]: r.labels for r in got} == dict(said)


def test_quality_rejects_text_unlike_the_trusted(spark):
    rng = random.Random(5)
    prose = lambda: " ".join(rng.choice(["the", "small", "river", "runs", "slowly", "home"]) for _ in range(40))
    rows = [(i, prose(), "en", True) for i in range(60)]
    rows += [(100, "%%% | $$$ | ### XX!! " * 10, "en", None), (101, prose(), "fr", False), (102, prose(), None, None), (103, None, "en", True), (None, "", "en", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, trusted boolean").withColumn("row", F.lit(0))
    keep = {r.doc_id: r.keep for r in quality.classify(df, F.col("trusted")).collect()}
    assert len(keep) == len(rows)
    assert sum(keep[i] for i in range(60)) >= 59 and keep[101] and keep[102]
    assert not keep[100] and not keep[103] and not keep[None]
    assert quality.classify(df.where("false"), F.col("trusted")).count() == 0


def test_character_probabilities_sum_to_one(spark):
    docs = table(spark, [(1, "abracadabra"), (2, "a cab, a bar")]).withColumn("trusted", F.lit(True))
    counted = quality.count_ngrams(docs)
    for context in ("abr", "a b", "xyz", "яяя"):
        first = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(context))
        every = spark.range(1 << 16).select((F.lit(first) + F.col("id")).alias("gram"), F.lit(0).alias("n"), F.lit(0).alias("seen"))
        model = quality.train(counted.unionByName(every).groupBy("gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")))
        own = model.where(F.shiftrightunsigned("gram", 16) == first >> 16)
        assert own.agg(F.sum(F.pow(F.lit(2.0), -F.col("cost")))).first()[0] == pytest.approx(1)


def test_quality_reads_every_script_and_sees_repetition(spark):
    rng = random.Random(6)
    words = ["река", "медленно", "течёт", "домой", "через", "старый", "город", "ночью", "и", "снова", "тихо", "поёт"]
    prose = lambda: " ".join(rng.choice(words) for _ in range(40))
    # Made-up gibberish: the same letters in any order.
    mixed = "".join(rng.sample(prose().replace(" ", ""), 150))
    rows = [(i, prose(), "ru", True) for i in range(60)]
    rows += [(100, " ".join(mixed[i : i + 6] for i in range(0, 150, 6)), "ru", None), (101, "река " * 40, "ru", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, trusted boolean")
    keep = {r.doc_id: r.keep for r in quality.classify(df, F.col("trusted")).collect()}
    assert sum(keep[i] for i in range(60)) >= 58 and not keep[100] and not keep[101]


def test_rare_ngrams_are_joined(spark):
    docs = table(spark, ODD).withColumn("trusted", F.col("doc_id") == 1).na.fill(False)
    model = quality.train(quality.count_ngrams(docs))
    few, every = (sorted(r.perplexity for r in quality.perplexity(docs, model, held).collect()) for held in (5, 100_000))
    assert len(few) == len(ODD) and few == pytest.approx(every)


def test_unigram_score_and_markov_likelihood(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choice(["ka", "la", "ma"] if i % 2 else ["TO", "ro", "po"]) for _ in range(20))) for i in range(60)]
    rows = [*rows, *ODD]
    df = table(spark, rows)
    got = markov.score(df, F.col("doc_id") % 7 == 2).collect()
    assert len(got) == len(rows)
    counts: dict[bytes, int] = {}
    for i, text in rows:
        if i is None or i % 7 != 2:
            for word in markov.tokens(text):
                counts[word] = counts.get(word, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    texts_of = sorted((str(i), markov.tokens(t)) for i, t in rows)
    found = sorted((str(r.doc_id), r.n_tokens, r) for r in got)
    base = lambda words: sum(math.log10((counts.get(w, 0) + 1) / (total + distinct + 1)) for w in words)
    assert sorted(round(base(w), 6) for _, w in texts_of) == sorted(round(r.base_score, 6) for *_, r in found)
    assert all(r.train_tokens == total and r.score <= 0 for r in got)
    held = [r for r in got if r.held_out and r.n_tokens == 21]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert markov.score(df.where("false"), F.lit(False)).count() == 0


def test_forward_equals_the_sum_over_all_state_paths():
    import itertools

    import numpy as np

    rng = np.random.default_rng(2)
    norm = lambda x: x / x.sum(axis=-1, keepdims=True)
    model = markov.Model(norm(rng.random(3)), norm(rng.random((3, 3))), norm(rng.random((3, 5))).T)
    words = np.array([4, 0, 2, 2])
    want = sum(
        model.start[p[0]] * math.prod(model.moves[a, b] for a, b in itertools.pairwise(p)) * math.prod(model.emits[w, s] for w, s in zip(words, p, strict=True))
        for p in itertools.product(range(3), repeat=4)
    )
    got = markov.forward(model, words[:, None], np.ones(4, int), False)[0][0]
    assert got == pytest.approx(math.log10(want))


def test_expected_counts_equal_the_sums_over_all_state_paths():
    import itertools

    import numpy as np

    rng = np.random.default_rng(3)
    norm = lambda x: x / x.sum(axis=-1, keepdims=True)
    model = markov.Model(norm(rng.random(3)), norm(rng.random((3, 3))), norm(rng.random((3, 5))).T)
    want = [np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))]
    texts = [[4, 0, 2, 2], [1, 4, 3], [2]]
    for words in texts:
        paths = {
            p: model.start[p[0]] * math.prod(model.moves[a, b] for a, b in itertools.pairwise(p)) * math.prod(model.emits[w, s] for w, s in zip(words, p, strict=True))
            for p in itertools.product(range(3), repeat=len(words))
        }
        for path, part in paths.items():
            share = part / sum(paths.values())
            want[0][path[0]] += share
            for a, b in itertools.pairwise(path):
                want[1][a, b] += share
            for w, s in zip(words, path, strict=True):
                want[2][w, s] += share
    symbols = [np.array(words, np.uint16).tobytes() for words in texts]
    ((_, steps, active),) = markov._lockstep(symbols)
    for got, right in zip(markov.expected_counts(model, steps, active), want, strict=True):
        assert got == pytest.approx(right)


def test_jobs_over_the_tables(spark, tables_small):
    from wordloom.llm import queries

    assert os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    languages = queries.identify_languages(spark, tables_small).join(docs, "doc_id").where("held_out")
    right = languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95
