"""Models for all causes against plain NumPy fits on each cause alone."""

from __future__ import annotations

import numpy as np
import pytest

from panelspark.operators import cause_models
from panelspark.plans import every_cause
from panelspark.plans.reference_sql import CURRENT_CTE
from pyspark.errors import AnalysisException


@pytest.fixture(scope="module")
def matrices(duck):
    """Each cause's complete series from 1980 to 2014, by location."""
    rows = duck.execute(f"""WITH {CURRENT_CTE} SELECT cause_id, location_id, list(mx ORDER BY year_id) v FROM cur
        WHERE sex_id = 3 AND year_id BETWEEN 1980 AND 2014 AND mx >= 0 GROUP BY ALL HAVING count(*) = 35""").fetchall()
    found = {}
    for cause, location, values in rows:
        found.setdefault(cause, {})[location] = np.array(values)
    return found


def plain_weights(values: np.ndarray, k: int, penalty: float = 1.0) -> np.ndarray:
    x = np.concatenate([values[:, 25 - k:25], np.sqrt(penalty) * np.eye(k)])
    return np.linalg.lstsq(x, np.concatenate([values[:, 25], np.zeros(k)]), rcond=None)[0]


@pytest.mark.parametrize(("causes", "lags"), [(None, 25), ([1101, 1303], 3)])
def test_forecasts_of_every_cause(spark, sf001, matrices, tmp_path, causes, lags):
    path = str(tmp_path)
    got = {(r.cause_id, r.location_id, r.year): (r.actual, r.predicted)
           for r in every_cause.forecast_every_cause(spark, sf001, causes, lags, path=path).collect()}
    errors, count = {}, 0
    for cause in causes or matrices:
        values = np.stack(list(matrices[cause].values()))
        w = plain_weights(values, lags)
        for location, series in matrices[cause].items():
            held = list(series)
            for year in range(2006, 2019):
                at = year - 1980
                want = float(np.dot(w, held[at - lags:at]))
                actual, predicted = got[cause, location, year]
                assert np.isclose(predicted, want, rtol=1e-6) and actual == (held[at] if year <= 2014 else None)
                if year > 2014:
                    held.append(want)
                else:
                    errors.setdefault((cause, year), []).append((actual - want) ** 2)
                count += 1
    assert len(got) == count
    stored = {(r.cause_id, r.year): r.mse for r in spark.read.parquet(f"{path}/errors").collect()}
    assert stored.keys() == errors.keys() and all(np.isclose(stored[k], np.mean(v), rtol=1e-5) for k, v in errors.items())
    assert spark.read.parquet(f"{path}/weights").count() == len(causes or matrices)


def test_save_modes(spark, sf001, tmp_path):
    path = str(tmp_path / "results")
    run = lambda mode: every_cause.forecast_every_cause(spark, sf001, [1101], 2, save_mode=mode, path=path).count()
    n = run("fail")
    with pytest.raises(AnalysisException):
        run("fail")
    assert spark.read.parquet(f"{path}/forecasts").count() == n
    assert run("append") == n and spark.read.parquet(f"{path}/forecasts").count() == 2 * n
    assert run("replace") == n and spark.read.parquet(f"{path}/forecasts").count() == n


def test_lags_compared(spark, sf001, matrices):
    rows = every_cause.choose_lags(spark, sf001).collect()
    assert len(rows) == 25 * len(matrices)
    for cause, by_location in matrices.items():
        values = np.stack(list(by_location.values()))
        mine = {r.lags: r for r in rows if r.cause_id == cause}
        for k, r in mine.items():
            w = plain_weights(values, k)
            want = np.mean([(values[:, t] - values[:, t - k:t] @ w) ** 2 for t in range(26, 35)])
            assert r.n == 9 * len(values) and np.isclose(r.mse, want, rtol=1e-6)
        best = min(mine, key=lambda k: (mine[k].mse, k))
        assert [k for k, r in mine.items() if r.best] == [best]


def test_fewest_lags_win_a_tie(spark):
    flat = spark.createDataFrame([(1, i, [0.0] * 35) for i in range(3)], "cause_id long, location_id long, values array<double>")
    assert [r.lags for r in cause_models.compare_lags(flat, [4, 2, 3]).where("best").collect()] == [2]
