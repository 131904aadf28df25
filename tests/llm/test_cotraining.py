"""Evaluate the co-trained classifier on held-out labels."""

import numpy as np
import pytest

from orderlake.llm.cotraining import co_train
from orderlake.llm.document_views import select_discriminative_stems
from orderlake.llm.logistic import fit_calibrated, predict_log_odds, probability
from orderlake.llm.queries import score_quality, quality_scores, read_table
from orderlake.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_prose, read_rows


@pytest.fixture(scope="module")
def held_out(spark, large_tables):
    """Return the true labels and predicted scores per target, for documents whose labels were held out."""
    docs_df = read_table(spark, large_tables, "documents")
    labels_df = read_table(spark, large_tables, "labels")
    model = co_train(
        docs_df,
        labels_df.filter("doc_id % 2 = 0"),
        ["quality", "toxic"],
        max_labels=1000,
    )
    assert min(model.pseudo_labels.values()) > 500

    scored_df = model.score(docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"))
    columns = np.array(
        scored_df.select(
            "doc.quality", "quality.score", "doc.toxic", "toxic.score"
        ).collect()
    ).T
    return {"quality": columns[:2], "toxic": columns[2:]}


XFAIL_RARE_INSULTS = pytest.mark.xfail(
    reason="1,000 labels hold too few of the rarer insults to learn them all"
)


@pytest.mark.parametrize(
    ("target", "label"),
    [
        ("quality", 0),
        ("quality", 1),
        ("toxic", 0),
        pytest.param("toxic", 1, marks=XFAIL_RARE_INSULTS),
    ],
)
def test_held_out_recall_per_class(held_out, target, label):
    y_true, y_score = held_out[target]
    assert ((y_score[y_true == label] >= 0.5) == label).mean() >= 0.95


def test_toxic_recall_reaches_90_percent_with_1000_labels(held_out):
    y_true, y_score = held_out["toxic"]
    assert (y_score[y_true == 1] >= 0.5).mean() >= 0.9


@pytest.mark.parametrize("target", ["quality", "toxic"])
def test_scores_are_calibrated_and_outperform_base_rate(held_out, target):
    y_true, y_score = held_out[target]
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.02)
    assert ((y_score - y_true) ** 2).mean() < y_true.var() / 3


def test_stem_present_in_all_documents_is_selected_by_density(spark):
    # The marker word for the positive class is synthetic.
    rows = [(generate_prose(seed, 1500) + " grumbly", [0.0]) for seed in range(20)]
    rows += [
        (generate_prose(seed, 60) + " grumbly grumbles", [1.0])
        for seed in range(20, 40)
    ]
    positive_stems, negative_stems = select_discriminative_stems(
        create_local_df(spark, rows, "text string, labels array<double>"), 1
    )
    assert b"grum" in positive_stems and b"grum" not in negative_stems


def test_scores_every_edge_case_row(spark, corpus):
    scores = quality_scores(spark, corpus).collect()
    assert_same_rows(
        [row[:1] for row in scores], [(row["doc_id"],) for row in read_rows(corpus)]
    )
    assert all(0 <= score <= 1 for row in scores for score in row[2:])
    null_text_scores, empty_text_scores = (
        row[1:] for row in scores if row.doc_id in (9001, 9002)
    )
    assert null_text_scores == pytest.approx(empty_text_scores)


def test_no_labels_keeps_all_documents_with_single_udf_pass(
    spark, corpus, empty_corpus, capsys
):
    scored_df = score_quality(
        read_table(spark, corpus, "documents"),
        read_table(spark, empty_corpus, "labels"),
    )
    assert set(scored_df.select("keep", "quality.score").collect()) == {(True, 0.5)}
    scored_df.filter("keep").select("doc.*").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_corpus_returns_no_scores(spark, empty_corpus):
    assert quality_scores(spark, empty_corpus).collect() == []


def test_calibration_corrects_biased_pseudo_labels():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(6000, 3))
    true_probs = probability(2 * features[:, 0] - 1)
    labels = np.append(
        rng.random(3000) < true_probs[:3000], features[3000:, 0] > -1
    ).astype(float)
    predicted_probs = probability(
        predict_log_odds(
            features, fit_calibrated(features, labels, n_true=3000, ridge=1.0)
        )
    )
    assert np.abs(predicted_probs - true_probs).mean() < 0.03
