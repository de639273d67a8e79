"""Models reach what a planted signal allows, and no more."""

from anemolog.plans import signal_check


def test_models_find_the_planted_signal(spark, sf0001):
    rows = signal_check.planted_signal_fits(spark, sf0001).collect()
    stations = {r.station_id for r in rows}
    assert {(r.station_id, r.model) for r in rows} == {(s, m) for s in stations for m in ("LR", "DT", "RF", "FORECAST")} and len(rows) == 4 * len(stations)
    for r in rows:
        assert r.n_rows > 1000 and r.value <= r.known + 0.05, r
        if r.model == "DT":
            assert r.value - 0.5 >= (r.known - 0.5) / 4, r
        else:
            assert r.value >= r.known - (0.05 if r.model == "LR" else 0.1), r
