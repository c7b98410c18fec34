"""Tests that tag prediction looks up additional weights only when the top weights do not determine the ranking."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from shutterlake.models import tagging
from tests.support.compare import collect_sorted_tuples
from tests.support.tasks import recording_tasks


def test_tags_that_cannot_reach_top_k_are_not_shuffled(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = np.random.default_rng(0)
    weights = np.array(
        [rng.permutation(rng.uniform(0.5, 1) * 0.7 ** np.arange(60)) for _ in range(12)]
    )
    titles = list(combinations(range(12), 5))
    model = [
        (str(word), str(tag), float(weight))
        for (word, tag), weight in np.ndenumerate(weights)
    ]
    posts = [
        (post_id, False, sorted(map(str, title)), ["unused"])
        for post_id, title in enumerate(titles)
    ]
    model = spark.createDataFrame(model, ["word", "tag", "weight"])
    posts = spark.createDataFrame(posts, ["post_id", "held_out", "words", "tags"])

    with recording_tasks(spark, tmp_path) as tasks:
        predictions = collect_sorted_tuples(
            tagging.predict(model, posts, k=3), "post_id", "suggested"
        )

    expected_tags = [
        list(map(str, np.argsort(-weights[list(title)].sum(axis=0))[:3]))
        for title in titles
    ]
    assert predictions == list(enumerate(expected_tags))
    assert sum(task.rows_sent for task in tasks) < 100 * len(titles)
