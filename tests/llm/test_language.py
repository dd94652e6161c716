"""Tests for rank-order language profiles against a reference implementation and held-out labels."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from candlemill.llm import jobs, language
from candlemill.llm.language import fit_language_profiles, identify_language
from tests.llm.support import collect_by_doc_id, documents, read_parquet_rows


def grams(text):
    counts = Counter()
    for word in "".join(
        c.lower()[0] if c.isalpha() else " " for c in text or ""
    ).split():
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return counts


def rank_ngrams(counts, top_k):
    sorted_ngrams = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))
    return {ngram: rank for rank, ngram in enumerate(sorted_ngrams[:top_k])}


def reference_prediction(text, profiles, profile_size, top_k):
    doc_ranks = rank_ngrams(grams(text), top_k)
    if not doc_ranks:
        return "und", 0
    distance, lang = min(
        (
            sum(
                abs(ranks[g] - rank) if g in ranks else profile_size
                for g, rank in doc_ranks.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (len(doc_ranks) * profile_size))


def test_predictions_match_out_of_place_distance_reference(spark, small_sample):
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_parquet_rows(small_sample)[:60]
    ]
    cjk_text = "".join(map(chr, range(0x4E00, 0x5E00)))
    edge_cases = [
        None,
        "",
        "12 ?!",
        "İx 𐐀ß",
        cjk_text,
        "zz " * 300_000 + "qq",
        "Привет, мир",
    ]
    rows += [(100 + n, text, None) for n, text in enumerate(edge_cases)]
    rows += [
        (200, "мир привет", "ru"),
        (201, "мир привет", "be"),
        (202, None, "xx"),
        (None, "a", "en"),
    ]
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        counts_by_lang[lang] += grams(text)
    profiles = {
        lang: rank_ngrams(counts, 150)
        for lang, counts in counts_by_lang.items()
        if lang and counts
    }

    docs = documents(spark, rows)
    actual = collect_by_doc_id(
        identify_language(docs, fit_language_profiles(docs, 150), 80),
        "lang_pred",
        "score",
    )
    assert actual == {
        doc_id: reference_prediction(text, profiles, 150, 80)
        for doc_id, text, _ in rows
    }
    assert actual[106][0] == "be"


def test_identifies_language_of_held_out_documents(spark, sample):
    predictions = collect_by_doc_id(
        jobs.predict_languages(spark, sample), "held_out", "lang_pred"
    )
    held_out_rows = [
        row for row in read_parquet_rows(sample) if predictions[row["doc_id"]][0]
    ]
    assert 250 < len(held_out_rows) < 420
    assert (
        np.mean([predictions[row["doc_id"]][1] == row["lang"] for row in held_out_rows])
        > 0.97
    )


def test_language_is_undetermined_without_profiles(spark):
    empty_df = documents(spark, [])
    profiles = fit_language_profiles(empty_df)
    assert identify_language(empty_df, profiles).count() == 0
    result = identify_language(documents(spark, [(1, "words")] * 2), profiles)
    assert list(map(tuple, result.collect())) == [(1, "und", 0, False)] * 2


def test_acceptance_threshold_is_lower_for_large_character_sets(spark):
    rng = random.Random(1)
    cjk_chars = [chr(0x4E00 + offset) for offset in range(3000)]
    zipf_weights = [1 / rank for rank in range(1, 3001)]
    rows = [
        (n, "".join(rng.choices(cjk_chars, zipf_weights, k=300)), "zh")
        for n in range(200)
    ]
    rows += [(200, "abc cab " * 9, "en"), (201, "abc xyz", None)]
    docs = documents(spark, rows)
    actual = collect_by_doc_id(
        identify_language(docs, fit_language_profiles(docs)), "accepted", "score"
    )
    assert [doc_id for doc_id, (accepted, _) in actual.items() if not accepted] == [201]
    assert actual[0][1] < 0.65 and actual[201][1] > 0.45


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            documents(spark, [(n, "words", f"l{n}") for n in range(3)])
        )
