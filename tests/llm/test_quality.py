"""Tests for text statistics, quality rules and the weakly supervised classifier. Texts built here are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tarnhouse.llm.isolation_forest import IsolationForest
from tarnhouse.llm.quality_classifier import classify_quality, train_classifier
from tarnhouse.llm.quality_rules import (
    ForestSettings,
    find_best_threshold,
    drop_low_quality,
    evaluate_quality,
)
from tarnhouse.llm.text_statistics import measure_text
from tarnhouse.llm.weak_labels import ABSTAIN, LabelModel
from tarnhouse.sources.inputs import Inputs
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_words,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows, data_folder, get_final_plan


@pytest.fixture(scope="module")
def sample(spark) -> Inputs:
    return Inputs(spark, str(data_folder("sf0.01")))


def keep_rate_by_quality(scored_df, labels_df) -> dict[int, float]:
    return dict(
        scored_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(["a ", "b ", "a b\n", *"\n\r\t\x0b\x0c\x1c\u00a0é🙂#<A"]),
        max_size=30,
    ).map("".join)
)
def test_text_statistics_match_reference_definitions(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    assert measure_text(text.encode())[:5] == (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            line in lines[:i]
            for i, line in enumerate(lines)
            if re.search(r"[^\x20\x09-\x0D]", line)
        ),
        sum(
            any(
                trigrams.count(trigram) > 1
                for trigram in trigrams[max(0, i - 2) : i + 1]
            )
            for i in range(len(words))
        ),
    )


def test_isolation_forest_scores_outliers_higher_and_handles_identical_points():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(500, 3)), [[9, 9, 9], [-9, 9, 0]]]
    )
    scores = IsolationForest(points, trees=100, tree_rows=256).anomaly(points)
    assert scores[-2:].min() > scores[:-2].max() and np.median(scores) < 0.5
    assert IsolationForest(np.ones((9, 2)), 5, 8).anomaly(np.eye(2)) == pytest.approx(
        [0.5, 0.5]
    )


@pytest.mark.parametrize(
    ("counts", "threshold"),
    [
        ([(400, True, 90), (600, False, 10)], 0.5),
        ([(400, True, 90), (600, False, 10), (700, True, 1)], 0.5),
        ([(400, True, 90), (600, False, 10), (700, True, 6)], 1.0),
        ([(400, True, 90)], 1.0),
        ([], 1.0),
    ],
)
def test_best_threshold_separates_classes_and_favors_keeping_documents(
    counts, threshold
):
    assert find_best_threshold(counts, ForestSettings()) == threshold


def test_quality_rules_generalize_to_held_out_labels(sample):
    is_calibration = F.hash("doc_id") < 0
    scored_df = evaluate_quality(
        sample["documents"], sample["labels"].filter(is_calibration)
    )
    keep_rates = keep_rate_by_quality(
        scored_df.filter(~col("base_failed")), sample["labels"].filter(~is_calibration)
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1
    assert scored_df.filter(col("base_failed") & col("kept")).isEmpty()


def test_only_base_rules_apply_without_labels(spark, frame):
    def make_unique_words(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        None,
        "",
        make_unique_words(49),
        make_unique_words(50),
        make_unique_words(30) + " x" * 30,
        make_unique_words(30) + " x" * 31,
    ]
    scored_df = evaluate_quality(
        documents(spark, enumerate(texts)), frame("doc_id long, quality int")
    )
    expected = [
        (0, False),
        (0, False),
        (49, False),
        (50, True),
        (60, True),
        (61, False),
    ]
    assert_rows(scored_df.select("n_words", "kept"), expected)


def test_drops_only_low_quality_rows_despite_null_or_duplicate_ids(spark, frame):
    clean_rows = [
        (doc_id, generate_prose(100 + doc_id, doc_id)) for doc_id in range(150)
    ]
    low_quality_rows = [
        (doc_id, "### ".join(generate_words(100, doc_id))) for doc_id in range(150, 170)
    ]
    labels = [(doc_id, int(doc_id < 150)) for doc_id in range(0, 170, 2)] + [
        (0, 0),
        (1, None),
        (None, 0),
        (999, 1),
    ]
    edge_case_rows = [
        clean_rows[0],
        (None, generate_prose(80, "anonymous")),
        (151, generate_prose(90, "namesake")),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            *low_quality_rows,
            *edge_case_rows,
            (200, None),
            (201, "spam " * 100_000),
        ],
    )
    filtered_df = drop_low_quality(
        docs_df, with_clashing_columns(frame("doc_id long, quality int", *labels))
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows + edge_case_rows)
    assert_columns_preserved(filtered_df)


def test_drop_low_quality_uses_one_udf_pass_and_matches_evaluate_quality(sample):
    filtered_df = drop_low_quality(sample["documents"], sample["labels"]).select(
        "doc_id"
    )
    assert get_final_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_rows(
        filtered_df,
        evaluate_quality(sample["documents"], sample["labels"])
        .filter("kept")
        .select("doc_id"),
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(
        rng.random((50_000, 5)) < 0.3,
        ABSTAIN,
        (rng.random((50_000, 5)) < accuracies) == true_labels,
    )
    model = LabelModel.fit(Counter(map(tuple, votes.tolist())))
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.shares == pytest.approx([0.3, 0.7], abs=0.03)


@pytest.fixture(scope="module")
def classifier(sample):
    return train_classifier(
        sample["documents"].join(sample["labels"], "doc_id", "anti"), training_rows=500
    )


def test_classifier_matches_manual_labels_on_held_out_documents(sample, classifier):
    keep_rates = keep_rate_by_quality(
        classify_quality(sample["documents"], classifier), sample["labels"]
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.05


def test_classifier_training_is_independent_of_partitioning(sample, classifier):
    repartitioned_df = with_clashing_columns(
        sample["documents"].join(sample["labels"], "doc_id", "anti").repartition(5)
    )
    assert np.array_equal(
        train_classifier(repartitioned_df, training_rows=500).weights,
        classifier.weights,
    )


def test_classifier_scores_edge_case_documents(spark, classifier):
    rows = [
        (1, None),
        (2, ""),
        (3, "SPAM!! " * 100_000),
        (None, generate_prose(300, 0)),
        (4, generate_prose(300, 0)),
        (4, generate_prose(300, 0)),
    ]
    scored_df = classify_quality(documents(spark, rows), classifier)
    assert_rows(
        scored_df.select("doc_id", "kept"),
        [(1, False), (2, False), (3, False), (None, True), *[(4, True)] * 2],
    )
    assert_columns_preserved(scored_df)
