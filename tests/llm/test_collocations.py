import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyhall.llm import collocations, phrase_counts
from tallyhall.llm.collocations import mine_collocations, scaled_quotient
from tallyhall.llm.queries import top_collocations
from tests.llm.support import make_edge_case_documents


def reference_collocations(rows, top=2000, min_count=10, nested_percent=50):
    """Compute the top collocations per language by counting and scoring n-grams by brute force."""
    counts_by_lang = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in (1, 2, 3):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[k:] for k in range(length)))
                )
    result = []
    for lang, freq in counts_by_lang.items():
        candidates = {
            phrase: count
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        }
        trigrams = [phrase for phrase in candidates if len(phrase) == 3]
        nested = {
            bigram
            for t in trigrams
            for bigram in (t[:2], t[1:])
            if 100 * freq[t] >= nested_percent * freq[bigram]
        }
        scored = []
        for phrase in candidates.keys() - nested:
            splits = [
                (k, freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, _, left, right = min(
                (10**6 * freq[phrase] ** 2 // (split[1] * split[2]), *split)
                for split in splits
            )
            scored.append(
                (-score, -freq[phrase], " ".join(phrase).encode(), left, right)
            )
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        for rank, (score, neg_count, phrase, left, right) in enumerate(
            sorted(scored)[:top], 1
        ):
            result.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left,
                    right,
                    total_words,
                    -score,
                )
            )
    return sorted(result)


def generate_text_with_phrases(seed, num_terms):
    """Generate synthetic text from a small vocabulary that includes some fixed phrases."""
    rng = random.Random(seed)
    terms = [f"w{n}" for n in range(40)]
    terms += [
        "New York",
        "Ünder the Hood",
        "ha ha ha ha",
        "x\ty",
        "中 文",
        ",",
        "!\n",
        "\v",
    ]
    return " ".join(
        rng.choices(terms, [1 / (n % 40 + 2) for n in range(len(terms))], k=num_terms)
    )


ROWS = [
    (n, generate_text_with_phrases(n, 150), ("en", "de", None, "und", "")[n % 5])
    for n in range(100)
] + make_edge_case_documents()


def collect_collocations(documents, **options):
    return sorted(map(tuple, mine_collocations(documents, **options).collect()))


@pytest.fixture
def frontiers(monkeypatch):
    """Record the frontier bigrams expanded in each pass."""
    recorded_frontiers = []
    original_grown_pairs = collocations._grown_pairs

    def spy_grown_pairs(counter, frontier, *args):
        recorded_frontiers.append({row.phrase for row in frontier.collect()})
        return original_grown_pairs(counter, frontier, *args)

    monkeypatch.setattr(collocations, "_grown_pairs", spy_grown_pairs)
    return recorded_frontiers


@pytest.mark.parametrize(
    "options", [{}, {"top": 7, "min_count": 2, "nested_percent": 20}]
)
def test_matches_brute_force_on_edge_cases(table, options):
    assert collect_collocations(
        table(ROWS, also=["phrase", "count", "score"]), **options
    ) == reference_collocations(ROWS, **options)


def test_saturated_prefilter_and_small_batches_do_not_change_results(
    table, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "_LOT_BYTES", 2000)
    monkeypatch.setattr(phrase_counts, "_MOST_CELLS", 1)
    assert collect_collocations(table(ROWS), top=5) == reference_collocations(
        ROWS, top=5
    )


def test_prunes_bigrams_with_low_score_bounds(table, frontiers):
    rows = [
        (n, f"a{n} b{n}." * (10 + n % 3) + generate_text_with_phrases(n, 300), "en")
        for n in range(30)
    ]
    assert collect_collocations(table(rows), top=4) == reference_collocations(
        rows, top=4
    )
    (expanded_bigrams,) = frontiers
    assert {"a0 b0", "a29 b29"} <= expanded_bigrams and "w0 w1" not in expanded_bigrams


def test_lowers_threshold_while_top_bigrams_are_nested(table, frontiers):
    nested_rows = [(n, f"the a{n} b{n}." * 10, "en") for n in range(20)]
    lower_score_rows = [
        (n, f"c{n} d{n}." * 10 + f"c{n}. d{n}." * (5 + n), "en") for n in range(5)
    ]
    rows = [
        *nested_rows,
        *lower_score_rows,
        (99, "u of v." * 10 + "of." * 999 + "u.", "en"),
    ]
    result = collect_collocations(table(rows), top=2)
    assert result == reference_collocations(rows, top=2)
    assert [row[2] for row in result] == ["u of v", "c0 d0"] and len(frontiers) > 1


def test_scores_stay_exact_beyond_64_bits(spark):
    phrase_count = 10**14 + 1
    left = 10**14 + 2
    right = 10**14 + 1
    counts = spark.sql(f"SELECT {phrase_count}L AS a, {left}L AS l, {right}L AS r")
    assert (
        counts.selectExpr(scaled_quotient(("a", "a"), ("l", "r"))).first()[0] == 999_999
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "en"), (3, "one", "en")]]
)
def test_input_without_phrases_returns_no_rows(spark, corpus, rows):
    assert top_collocations(spark, corpus(documents=rows)).collect() == []


def test_matches_brute_force_on_sample_data(spark, samples):
    documents = pq.read_table(
        f"{samples(0.01)}/documents.parquet", columns=["doc_id", "text", "lang"]
    )
    rows = zip(*documents.to_pydict().values())
    assert sorted(
        map(tuple, top_collocations(spark, samples(0.01)).collect())
    ) == reference_collocations(rows)
