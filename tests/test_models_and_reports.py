"""Learned analyses checked by held-out accuracy, and the report tables."""

from __future__ import annotations

import json

from recordlens.plans import models as M
from recordlens.plans import reports as P
from recordlens.plans import trials as T


def test_classifier_beats_majority_on_unseen_names(spark, data_dir):
    raw = T.load_registry(spark, str(data_dir / "sf0.1"))
    report = {r.type: r for r in M.intervention_classifier_report(raw).collect()}
    overall = report.pop("ALL")
    majority = max(r.names for r in report.values()) / overall.names
    assert overall.names == sum(r.names for r in report.values())
    assert overall.recall > max(0.8, majority + 0.1)


def test_held_out_names_are_unseen(spark, data_dir):
    raw = T.load_registry(spark, str(data_dir / "sf0.01"))
    names = M.labelled_interventions(raw)
    train, test = M._split(names, 0.2, 17)
    assert train.join(test, "name").count() == 0
    assert train.count() + test.count() == names.count()


def test_topics_cover_every_message(spark, data_dir):
    from recordlens.plans import emails as E

    messages = E.load_unique(spark, str(data_dir / "sf0.01"))
    topics = M.message_topics(messages, k=4, max_iter=5)
    assert topics.count() == messages.count()
    row = topics.first()
    assert 0 <= row.topic < 4 and 0 < row.weight <= 1 and len(row.top_terms) == 8


def test_topic_model_has_the_same_size_for_any_vocabulary(spark, monkeypatch):
    sizes = []
    fit = M.LDA.fit

    def noted(self, data):
        model = fit(self, data)
        sizes.append(model.vocabSize())
        return model

    monkeypatch.setattr(M.LDA, "fit", noted)
    letters = "abcdefghij"
    for n in (20, 300):
        # made-up subjects, each with a word of its own
        rows = [(str(i), "gas storage", "own" + "".join(letters[int(d)] for d in str(i))) for i in range(n)] + [("none", None, "12 34")]
        found = {r.file: r for r in M.message_topics(spark.createDataFrame(rows, "file string, subject string, body string"), k=2, max_iter=2).collect()}
        assert len(found) == n + 1 and found["none"].topic is None
        assert len(found["1"].top_terms) == 8 and {"gas", "storage"} <= set(found["1"].top_terms)
    assert sizes[0] == sizes[1]


def test_trial_report_holds_every_question(spark, data_dir):
    root = str(data_dir / "sf0.001")
    report = P.trial_analysis_report_job(spark, root)
    got = {r.question for r in report.select("question").distinct().collect()}
    assert got == set(P.trial_questions(T.load_clean(spark, root)))
    total = [json.loads(r.result) for r in report.where("question = 'total_trials'").collect()]
    assert total == [{"total_trials": T.load_registry(spark, root).count()}]


def test_email_report_holds_every_question(spark, data_dir):
    report = P.email_report_job(spark, str(data_dir / "sf0.001"))
    got = {r.question for r in report.select("question").distinct().collect()}
    assert {"email_counts", "email_top_senders", "email_top_pairs", "email_subject_terms"} <= got
