"""Tests for the toxicity classifier. All text, including insults and group names, is synthetic."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from citewell.llm import toxicity
from citewell.llm.factorization import FactorizationMachine, TrainingConfig
from citewell.llm.toxicity import (
    TrainingLimits,
    document_toxicity,
    score_toxicity,
    train_toxicity_model,
)
from tests.checks import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def reference_probability(model: FactorizationMachine, features: np.ndarray) -> float:
    active_indices = np.flatnonzero(features)
    interactions = sum(
        model.factors[i] @ model.factors[j] for i, j in combinations(active_indices, 2)
    )
    return 1 / (
        1
        + math.exp(
            -(model.bias[0] + model.weights[active_indices].sum() + interactions)
        )
    )


@pytest.fixture
def machine_and_rows():
    rng = np.random.default_rng(0)
    return (
        FactorizationMachine(*(rng.normal(0, 0.5, shape) for shape in (1, 6, (6, 3)))),
        rng.integers(0, 2, (20, 6)) * 1.0,
    )


def test_factorization_machine_matches_pairwise_reference(machine_and_rows):
    model, features = machine_and_rows
    assert model.probabilities(features) == pytest.approx(
        [reference_probability(model, row) for row in features]
    )


def test_gradient_matches_finite_differences(machine_and_rows):
    (model, features), labels = machine_and_rows, np.arange(20) % 2

    def log_loss() -> float:
        probabilities = np.array(
            [reference_probability(model, row) for row in features]
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for param, gradient in zip(model, model.gradient(features, labels), strict=True):
        for index in np.ndindex(param.shape):
            base_loss = log_loss()
            param[index] += 1e-7
            assert (log_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_hashed_slot_overlap_matches_unhashed_term_overlap():
    def reference_terms(text: str | None) -> set:
        tokens = [
            word.encode()
            for word in re.findall(r"[一-龥]|[^\W_一-龥]+", (text or "").lower())
        ]
        counts = Counter(
            [
                *tokens,
                *(
                    (word[:size],)
                    for word in tokens
                    for size in range(4, min(len(word), 8) + 1)
                ),
            ]
        )
        dense_terms = {
            (term, "dense")
            for term, count in counts.items()
            if count / len(tokens) >= 1 / 256
        }
        return dense_terms | {
            (term, occurrence)
            for term, count in counts.items()
            for occurrence in range(min(count, 2))
        }

    texts = [
        *EDGE_CASE_TEXTS,
        "Blorked, BLORKING; blork!",
        "(blork) blorkingly ÉTÉ two",
        "été_one 本 blorkingness",
    ]
    texts += [
        "blork " * term_count + "two " * filler_count
        for term_count, filler_count in ((1, 255), (1, 256), (2, 510), (2, 511))
    ]
    row_indices, slots = toxicity._find_active_slots(pa.array(texts))
    slot_sets = [set(slots[row_indices == row]) for row in range(len(texts))]
    for text, text_slots in zip(texts, slot_sets, strict=True):
        assert [len(text_slots & other_slots) for other_slots in slot_sets] == [
            len(reference_terms(text) & reference_terms(other_text))
            for other_text in texts
        ]


def test_repeat_occurrence_feature_works_without_first_occurrence_feature():
    texts = pa.array(["ugh", "ugh, UGH", "ugh ugh ugh", "oh oh", None])
    first_slot, repeat_slot, _ = sorted(toxicity._find_active_slots(texts[1:2])[1])
    assert toxicity._build_presence_matrix(
        pa.array([repeat_slot]), texts
    ).ravel().tolist() == [False, True, True, False, False]
    assert toxicity._build_presence_matrix(
        pa.array([first_slot]), texts
    ).ravel().tolist() == [True, True, True, False, False]


@pytest.fixture(scope="module")
def crossed(spark):
    """Build an XOR dataset: each slur is toxic for only one of two groups, so no single term predicts the label."""
    rng, texts, true_labels = random.Random(0), [], []
    for _ in range(1200):
        slur, group = rng.randrange(2), rng.randrange(2)
        tokens = [
            ("snarf", "glumb")[slur],
            ("Zorians", "Quexians")[group],
            *words(rng, 20),
        ]
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
        true_labels.append(int(slur == group))
    return (
        documents(spark, enumerate(texts)),
        table(spark, enumerate(true_labels[:900]), LABELS_SCHEMA),
        true_labels,
    )


@pytest.mark.parametrize(("factors", "lowest", "highest"), [(8, 0.98, 1), (0, 0, 0.7)])
def test_factors_learn_interactions_that_linear_model_misses(
    crossed, factors, lowest, highest
):
    docs, labels, true_labels = crossed
    model = train_toxicity_model(docs, labels, schedule=TrainingConfig(factors))
    held_out = rows(
        score_toxicity(docs.where("doc_id >= 900"), model), "doc_id", "score"
    )
    assert (
        lowest
        <= np.mean([(score > 0.5) == true_labels[doc_id] for doc_id, score in held_out])
        <= highest
    )


def test_model_respects_feature_limits_and_is_independent_of_partitioning(crossed):
    docs, labels, _ = crossed
    limits = TrainingLimits(rows=300, telling=5, frequent=10)
    model_a, model_b = (
        train_toxicity_model(
            docs.repartition(num_partitions), labels.repartition(num_partitions), limits
        )
        for num_partitions in (1, 7)
    )
    assert 10 <= len(model_a.slots) <= 15 and model_a.slots == model_b.slots
    assert all(map(np.array_equal, model_a.machine, model_b.machine))


def test_scores_edge_cases_and_detects_single_insult_at_end_of_long_text(spark):
    rng = random.Random(1)
    insults = [
        f" Blork{rng.choice(['', 's', 'ed', 'er', 'y', 'head'])}!" * (doc_id % 4 == 0)
        for doc_id in range(400)
    ]
    texts = [" ".join(words(rng, 30, 300)) + insult for insult in insults]
    label_rows = [(doc_id, int(bool(insult))) for doc_id, insult in enumerate(insults)]
    label_rows += [
        (None, 1),
        (1, None),
        (2, 7),
        (9999, 1),
        label_rows[0],
        (400, 0),
        *[(401, 0), (401, 1)] * 60,
    ]
    train_df = documents(spark, enumerate([*texts, None, "disputed"]))
    model = train_toxicity_model(
        train_df, with_conflicting_columns(table(spark, label_rows, LABELS_SCHEMA))
    )

    long_text = " ".join(words(rng, 200_000, 300))
    input_rows = with_edge_case_rows(
        [long_text, f"{long_text} BLORKISH", "disputed", texts[0], texts[1]]
    )
    scored = score_toxicity(documents(spark, input_rows), model).collect()
    scores = {row.text: row.score for row in scored}
    assert len(scored) == len(input_rows) and {
        row[name] for row in scored for name in set(CONFLICTING_COLUMNS) - {"score"}
    } == {"untouched"}
    assert (
        scores[long_text] < 0.1
        and scores[f"{long_text} BLORKISH"] > 0.9
        and 0.3 < scores["disputed"] < 0.7
    )
    assert (
        len({scores[text] for text in EDGE_CASE_TEXTS}) == 1 and 0 < scores[None] < 0.1
    )


def test_term_found_in_long_clean_texts_is_toxic_only_at_high_density(spark):
    rng = random.Random(2)
    cases = [
        (30, "snarf", 1),
        (600, "snarf", 0),
        (30, "blork", 1),
        (600, "blork", 1),
        (30, "", 0),
        (600, "", 0),
    ] * 60
    docs = documents(
        spark,
        enumerate(
            " ".join([*words(rng, length, 20), word]) for length, word, _ in cases
        ),
    )
    true_labels = [toxic for *_, toxic in cases]
    model = train_toxicity_model(
        docs, table(spark, enumerate(true_labels[:300]), LABELS_SCHEMA)
    )
    held_out = rows(
        score_toxicity(docs.where("doc_id >= 300"), model), "doc_id", "score"
    )
    assert max(abs(score - true_labels[doc_id]) for doc_id, score in held_out) < 0.2


def test_learns_minority_class_from_small_sample_and_preserves_base_rate(spark):
    cases = [("what a day", 0)] * 19_940 + [("what a blork", 1)] * 60
    labels = table(spark, enumerate(toxic for _, toxic in cases), LABELS_SCHEMA)
    limits = TrainingLimits(rows=600)

    def train_and_score(train_texts: list[str], *test_texts: str) -> list[float]:
        model = train_toxicity_model(
            documents(spark, enumerate(train_texts)), labels, limits
        )
        return [
            score
            for _, score in rows(
                score_toxicity(documents(spark, enumerate(test_texts)), model),
                "doc_id",
                "score",
            )
        ]

    toxic_score, clean_score = train_and_score(
        [text for text, _ in cases], "what a blork", "what a day"
    )
    assert toxic_score > 0.7 and clean_score < 0.001
    assert train_and_score(["all alike"] * len(cases), "all alike") == [
        pytest.approx(60 / 20_000, rel=0.2)
    ]


def test_handles_empty_tables(spark):
    model = train_toxicity_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert rows(
        score_toxicity(documents(spark, [(1, "text"), (2, None)]), model), "score"
    ) == [(0.5,), (0.5,)]
    assert rows(score_toxicity(documents(spark, []), model), "score") == []


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, sample_dir
):
    data_dir = str(sample_dir.with_name("sf0.1"))
    predictions_df = document_toxicity(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(
        rows(predictions_df.where("held_out").groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.01
