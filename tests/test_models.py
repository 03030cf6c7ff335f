"""Model jobs: the fitted slope is a likelihood maximum; predictions beat base rates."""

from __future__ import annotations

import numpy as np
import pandas as pd

from pawnstorm.plans import models
from tests.conftest import duck


def test_curve_fit_gradient_vanishes(spark, sf001):
    got = models.win_chance_curve_fit(spark, sf001).first()
    rows = duck(sf001, """
        WITH eg AS (SELECT sha256(concat_ws('||', Site, UTCDate, UTCTime)) AS game_id, dump_month, Moves, Result FROM games
                    WHERE contains(Moves, '%eval')
                    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY dump_month DESC) = 1),
        p AS (SELECT game_id, Result, unnest(string_split_regex(Moves, '\\}\\s*')) AS piece FROM eg)
        SELECT game_id, TRY_CAST(regexp_extract(piece, '%eval\\s+(-?\\d+\\.?\\d*)', 1) AS DOUBLE) * 100.0 AS x,
               CASE Result WHEN '1-0' THEN 1.0 WHEN '1/2-1/2' THEN 0.5 WHEN '0-1' THEN 0.0 END AS s
        FROM p""")
    rows = rows.dropna(subset=["x", "s"])
    assert got.plies == len(rows)
    assert got.games == rows.game_id.nunique()
    x, s = rows.x.to_numpy(), rows.s.to_numpy()

    def loglik(k):
        z = k * x
        return np.sum(s * -np.logaddexp(0, -z) + (1 - s) * -np.logaddexp(0, z))

    best = loglik(got.k)
    assert best >= loglik(got.k * 1.001) and best >= loglik(got.k * 0.999)
    sig = 1 / (1 + np.exp(-got.k * x))
    assert abs(np.sum((s - sig) * x)) < 1e-6 * np.sum(np.abs(x))


def test_result_model_beats_class_frequencies(spark, data_root):
    tables = f"{data_root}/sf0.1"
    pred = models.result_prediction_model(spark, tables).toPandas()
    truth = duck(tables, """
        SELECT Site, Result, UTCDate FROM games
        QUALIFY row_number() OVER (PARTITION BY Site ORDER BY dump_month DESC) = 1""")
    train = truth[(truth.UTCDate < "2023.01.01") & truth.Result.isin(["1-0", "1/2-1/2", "0-1"])]
    test = truth[(truth.UTCDate >= "2023.01.01") & truth.Result.isin(["1-0", "1/2-1/2", "0-1"])]
    merged = test.merge(pred, on="Site")
    assert len(merged) == len(test)
    p = merged[["p_white", "p_draw", "p_black"]].to_numpy()
    assert np.allclose(p.sum(axis=1), 1.0) and (p >= 0).all()
    idx = merged.Result.map({"1-0": 0, "1/2-1/2": 1, "0-1": 2}).to_numpy()
    loss = -np.mean(np.log(p[np.arange(len(p)), idx]))
    freq = train.Result.value_counts(normalize=True).reindex(["1-0", "1/2-1/2", "0-1"]).to_numpy()
    base = -np.mean(np.log(freq[idx]))
    assert loss <= 0.98 * base
