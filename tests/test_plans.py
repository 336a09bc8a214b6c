"""Physical plans keep the properties the jobs rely on at scale."""

import os

import pytest

from topicpulse.plans import collection, training


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_scoring_broadcasts_weights_and_never_crosses(spark, sf, capsys):
    plan = plan_of(collection.score_posts(spark, sf), capsys)
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" in plan and "MapInPandas" not in plan


def test_top_terms_limit_each_task_before_the_shuffle(spark, sf, capsys):
    plan = plan_of(training.class_top_terms(spark, sf), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [training.nb_term_weights,
                                 collection.topic_posts, collection.model_drift])
def test_no_cartesian_products(spark, sf, capsys, job):
    plan = plan_of(job(spark, sf), capsys)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [training.parse_labeled_corpus, training.corpus_rejects, training.extract_terms])
def test_corpus_lines_are_split_once(spark, sf, capsys, job):
    plan = plan_of(job(spark, sf), capsys)
    assert plan.count("split(line") == 1
