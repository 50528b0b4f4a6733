"""Test quality rules and the n-gram model against pure-Python reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from qxbook.llm import queries
from qxbook.llm.kneser_ney import NgramModel, compute_cross_entropy, fit_ngrams
from qxbook.llm.quality import COUNT_COLUMNS, assess_quality, filter_by_quality
from qxbook.scaleout.scratch import written
from tests.llm.support import make_documents_df, generate_text, read_sample_rows
from tests.support import collect_dicts, task_rows, collect_sorted_tuples


def reference_quality_rules(text):
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def ngrams(text, order):
    symbols = ["start"] * (order - 1) + [
        *re.sub(rb"\s", b" ", re.sub(rb"\d", b"0", text.lower().encode())),
        "end",
    ]
    return [tuple(symbols[n : n + order]) for n in range(len(symbols) - order + 1)]


def build_reference_ngram_model(texts, order):
    counts = {order: Counter(gram for text in texts for gram in ngrams(text, order))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter()
        for gram, count in counts[n + 1].items():
            counts[n][gram[1:]] += count if gram[1] == "start" else 1
    discounts = {}
    counts_by_context = defaultdict(list)
    for n, order_counts in counts.items():
        count_freqs = Counter(order_counts.values())
        estimates = [
            k
            - (k + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[k + 1]
            / count_freqs[k]
            for k in (1, 2, 3)
            if count_freqs[1] and count_freqs[k]
        ]
        is_valid = len(estimates) == 3 and all(
            0 < estimate < k for k, estimate in enumerate(estimates, 1)
        )
        discounts[n] = [0, *(estimates if is_valid else (0.5, 1, 1.5))]
        for gram, count in order_counts.items():
            counts_by_context[gram[:-1]].append(count)

    def probability(gram):
        backoff_prob = probability(gram[1:]) if len(gram) > 1 else 1 / 256
        context_counts = counts_by_context[gram[:-1]]
        count = counts[len(gram)][gram]
        order_discounts = discounts[len(gram)]
        backoff_mass = sum(order_discounts[min(c, 3)] for c in context_counts)
        return (
            (count - order_discounts[min(count, 3)] + backoff_mass * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return probability


@pytest.mark.concurrent
@pytest.mark.parametrize("order", [1, 4, 7])
def test_sharded_model_scores_match_reference(spark, samples, tmp_path, order):
    texts = [doc["text"][:1500] for doc in read_sample_rows(samples, "documents")[:40]]
    rows = [(n, text, ["a", "b", None][n % 3]) for n, text in enumerate(texts)]
    fit_ngrams(make_documents_df(spark, rows[:30]), order, ngrams_per_shard=2000).save(
        str(tmp_path / str(order))
    )
    model = NgramModel.load(spark, str(tmp_path / str(order)))
    assert all(
        hashes == sorted(hashes)
        for (hashes,) in collect_sorted_tuples(model.shards, "hashes")
    )
    reference_models = {
        lang: build_reference_ngram_model(
            [r[1] for r in rows[:30] if r[2] == lang], order
        )
        for lang in ("a", "b", "c", None)
    }
    rows += [(40, "", "a"), (41, "unknown language", "c"), (42, "?! 漢", "b")]
    expected = []
    for _, text, lang in rows:
        letter_count = 1 + len(re.findall(rb"[a-z0-9\x80-\xff]", text.lower().encode()))
        expected.append(
            -sum(
                math.log2(reference_models[lang](gram)) for gram in ngrams(text, order)
            )
            / letter_count
        )
    scores_df = compute_cross_entropy(
        make_documents_df(spark, rows), model, F.col("doc_id"), block_bytes=100
    )
    assert [bits for _, bits, _ in collect_sorted_tuples(scores_df)] == pytest.approx(
        expected, rel=1e-5
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(3)
    alphabet = [*"ab#|é😀\xa0\x1c", *"    \n\n\t\r\v"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(300)]
    distinct_words = [f"w{n}" for n in range(60)]
    texts += [
        None,
        "",
        " \n \n",
        "a b",
        "c a b",
        "c",
        "#" * 50_000,
        generate_text(1, 150_000),
    ]
    texts += [" ".join(distinct_words[:n]) for n in (49, 50)]
    texts += [" ".join(distinct_words[:n] + distinct_words[:15]) for n in (44, 45)]
    rows = [
        (None, texts[0], None),
        (0, texts[0], "a"),
        *((n, text, "a") for n, text in enumerate(texts)),
    ]
    docs_df = make_documents_df(spark, rows)
    report_df = assess_quality(docs_df, fit_ngrams(docs_df))
    expected = [(n, *reference_quality_rules(text)) for n, text, _ in rows]
    assert [row[-1] for row in expected[-4:]] == [True, False, True, False]
    assert (
        collect_sorted_tuples(report_df, "doc_id", *COUNT_COLUMNS, "base_failed")
        == expected
    )
    assert report_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_rejects_high_and_low_entropy_outliers_per_language(spark):
    rng = random.Random(4)
    rows = [
        (n, generate_text(n, 200, ["north", "east"][n % 2]), ["north", None][n % 2])
        for n in range(80)
    ]
    rows += [(n, *rows[0][1:]) for n in range(80, 120)]
    noise = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz;=", k=7)) for _ in range(600)
    )
    serial_numbers = " ".join(str(rng.randrange(10**11, 10**12)) for _ in range(200))
    docs_df = make_documents_df(
        spark, [*rows, rows[5], (200, noise, "north"), (201, serial_numbers, "north")]
    )
    filtered_df = filter_by_quality(docs_df, fit_ngrams(docs_df))
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text", "lang") == rows


def test_keeps_clean_and_rejects_low_quality_sample_documents(spark, samples):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows(samples, "labels", "sf0.01")
    }
    kept_by_label = defaultdict(list)
    for row in collect_dicts(
        queries.quality_report(spark, str(samples / "sf0.01")).where("NOT base_failed")
    ):
        kept_by_label[labels.get(row["doc_id"])].append(row["kept"])
    assert sum(kept_by_label[1]) > 0.99 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) < 0.25 * len(kept_by_label[0])


def test_duplicates_do_not_change_fitted_model(spark):
    rows = [(n, generate_text(n), "a") for n in range(6)] + [
        (6, generate_text(0), None)
    ]
    duplicates = [
        rows[0],
        (None, *rows[0][1:]),
        (7, rows[1][1].replace(" ", " \n"), "a"),
    ]
    duplicates += [(n, *rows[6][1:]) for n in range(10, 58)]
    baseline_model, model_with_duplicates = (
        fit_ngrams(make_documents_df(spark, corpus))
        for corpus in (rows, rows + duplicates)
    )
    assert collect_sorted_tuples(model_with_duplicates.shards) == collect_sorted_tuples(
        baseline_model.shards
    )


def test_fitting_does_not_shuffle_unique_texts(spark, as_if_large):
    rows = [(n, generate_text(n % 390, 3000), "a") for n in range(400)]
    docs_df = written(make_documents_df(spark, rows))
    with task_rows(spark) as stages:
        fit_ngrams(docs_df, order=2)
    assert (
        sum(stage.bytes_sent for stage in stages) < sum(len(row[1]) for row in rows) / 8
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("share", "edits"), [(1 / 3, 0), (0.8, 0), (1 / 3, 2), (0.6, 2)]
)
def test_rejects_low_quality_documents_despite_heavily_duplicated_text(
    spark, samples, share, edits
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows(samples, "labels", "sf0.01")
    }
    sample_docs = read_sample_rows(samples, "documents", "sf0.01")
    rows = [
        (doc["doc_id"], doc["text"], "en") for doc in sample_docs if doc["lang"] == "en"
    ]
    original = next(
        text for n, text, _ in rows if labels.get(n) and 200 < text.count(" ") < 300
    )
    rng = random.Random(5)
    for n in range(round(len(rows) * share / (1 - share))):
        words = original.split(" ")
        for position in rng.sample(range(len(words)), edits):
            words[position] = rng.choice(words)
        rows.append((-1 - n, " ".join(words), "en"))
    docs_df = make_documents_df(spark, rows)
    report = collect_dicts(assess_quality(docs_df, fit_ngrams(docs_df)))
    kept_by_label = defaultdict(list)
    for row in report:
        if not row["base_failed"]:
            kept_by_label[labels.get(row["doc_id"])].append(row["kept"])
    assert len(report) == len(rows) and all(
        row["kept"] for row in report if row["doc_id"] < 0
    )
    assert sum(kept_by_label[1]) > 0.99 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) < 0.25 * len(kept_by_label[0])


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert collect_dicts(assess_quality(docs_df, fit_ngrams(docs_df))) == []
