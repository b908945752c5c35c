import pytest

from tablefit.functions import probability as pr


def test_t_two_sided_p_values():
    assert pr.t_two_sided_p(2.121320, 3) == pytest.approx(0.124027, abs=1e-6)
    assert pr.t_two_sided_p(2.345208, 3) == pytest.approx(0.100743, abs=1e-6)
    assert pr.t_two_sided_p(0.0, 10) == pytest.approx(1.0)


def test_t_quantile_inverts_the_tail():
    assert pr.t_quantile(0.975, 3) == pytest.approx(3.182446, abs=1e-5)
    assert pr.t_quantile(0.975, 1_000_000) == pytest.approx(1.959966, abs=1e-5)


def test_f_upper_tail():
    # F(1, 3) = t(3)^2, so the tails agree
    assert pr.f_upper_p(4.5, 1, 3) == pytest.approx(pr.t_two_sided_p(4.5**0.5, 3), rel=1e-9)


def moments(values):
    mean = sum(values) / len(values)
    second, third, fourth = (sum((v - mean) ** k for v in values) / len(values) for k in (2, 3, 4))
    return third / second**1.5, fourth / second**2, len(values)


def test_normality_scores_of_known_samples():
    assert pr.normality_scores(*moments([2, 8, 0, 4, 1, 9, 9, 0]))[0] == pytest.approx(0.44626385374196975)
    assert pr.normality_scores(*moments(range(20))) == pytest.approx((0.0, -1.7058104152122062), abs=1e-12)


def test_omnibus_needs_eight_values():
    assert pr.omnibus(0.1, 3.0, 7) is None
    assert pr.omnibus(*moments(range(20))) == pytest.approx(1.7058104152122062**2)
