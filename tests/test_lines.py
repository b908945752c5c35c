import pytest

from tablefit.operators.lines import fit_lines, predict_lines


def test_five_point_line(spark):
    pts = spark.createDataFrame([(i, "s", x, 2 * x + 1) for i, x in enumerate([1, 2, 3, 4, 5])], "point_id long, series string, x long, y long")
    f = fit_lines(pts, ["series"], "x", "y").first()
    assert (f["n"], f["sum_x"], f["sum_y"], f["sum_xy"], f["sum_x2"]) == (5, 15.0, 35.0, 125.0, 55.0)
    assert f["slope"] == pytest.approx(2.0) and f["intercept"] == pytest.approx(1.0)
    at = f["slope"] * 20 + f["intercept"]
    assert at == pytest.approx(41.0)


def test_degenerate_series(spark):
    pts = spark.createDataFrame(
        [(1, "const", 3, 1), (2, "const", 3, 2), (3, "single", 4, 9), (4, "empty", None, 1), (5, "empty", 2, None)],
        "point_id long, series string, x long, y long",
    )
    fits = {r["series"]: r for r in fit_lines(pts, ["series"], "x", "y").collect()}
    assert fits["const"]["slope"] is None and fits["const"]["intercept"] is None
    assert fits["single"]["slope"] is None
    assert fits["empty"]["n"] == 0 and fits["empty"]["sum_x"] == 0.0 and fits["empty"]["slope"] is None
    preds = predict_lines(pts, fit_lines(pts, ["series"], "x", "y"), ["series"], "x").collect()
    assert all(r["predicted_y"] is None for r in preds)
