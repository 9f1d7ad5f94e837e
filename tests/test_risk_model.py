"""Readmission risk model: learns a planted signal on held-out rows, and scores real index stays."""

from __future__ import annotations

import random

from claimspark.plans import risk_model as M


def test_learns_planted_signal(spark):
    # Made-up index stays: readmission is likely exactly when the comorbidity score is high.
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        score = rng.randint(0, 10)
        label = 1.0 if rng.random() < (0.85 if score >= 6 else 0.1) else 0.0
        rows.append((i, label, rng.choice(["08", "05"]), "1", "CH", "8", float(rng.randint(20, 90)), 0.0,
                     float(rng.randint(0, 9)), 0.0, 0.0, 1.0, float(score), float(score // 3)))
    cols = ["id", "label", *M.CATEGORICAL, *M.NUMERIC]
    df = spark.createDataFrame(rows, cols)
    train, test = df.randomSplit([0.75, 0.25], seed=1)
    auc = M.held_out_auc(M.score(M.fit(train), test))
    assert auc > 0.8


def test_scores_every_index_stay(spark, sf001):
    scored = M.readmission_risk_model_job(spark, sf001, 2018, 2020)
    rows = scored.collect()
    assert rows and all(0.0 <= r.risk <= 1.0 for r in rows)
    keys = [(r.year, r.facility_id, r.stay_id) for r in rows]
    assert len(keys) == len(set(keys))
