"""Orders of seasonal ARIMA models, and their fit to sums of products.

The model, without a constant, for period ``s``:

    (1 - phi(B)) (1 - Phi(B^s)) w_t = (1 + theta(B)) (1 + Theta(B^s)) e_t,   w = (1 - B)^d (1 - B^s)^D y

With estimated errors e in place of the unknown ones, the squared error of any parameters is a
quadratic form of the products of w, its lags and the lags of e, summed over a series. Spark takes
these sums; what is left here are small matrices, solved for all series of a batch together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Order:
    p: int
    d: int
    q: int
    P: int = 0
    D: int = 0
    Q: int = 0
    s: int = 7

    @property
    def label(self) -> str:
        return f"SARIMA({self.p}, {self.d}, {self.q}, {self.P}, {self.D}, {self.Q}, {self.s})"

    @property
    def n_arma(self) -> int:
        return self.p + self.q + self.P + self.Q

    def param_names(self) -> list[str]:
        return (
            [f"ar.L{i}" for i in range(1, self.p + 1)]
            + [f"ma.L{i}" for i in range(1, self.q + 1)]
            + [f"ar.S.L{self.s * i}" for i in range(1, self.P + 1)]
            + [f"ma.S.L{self.s * i}" for i in range(1, self.Q + 1)]
        )


def grid(p=(0, 1, 2), d=(0, 1), q=(0, 1, 2), P=(0, 1), D=(0, 1), Q=(0, 1), s: int = 7) -> list[Order]:
    """All orders of the search grid, in nested-loop order (p slowest)."""
    return [Order(a, b, c, e, f, g, s) for a in p for b in d for c in q for e in P for f in D for g in Q]


def difference_poly(d: int, D: int, s: int) -> np.ndarray:
    """Coefficients of (1 - B)^d (1 - B^s)^D, lag 0 first."""
    poly = np.array([1.0])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    for _ in range(D):
        poly = np.convolve(poly, [1.0, *[0.0] * (s - 1), -1.0])
    return poly


@dataclass(frozen=True)
class Lags:
    """The lags that a set of orders of one period needs, shared by all of them."""

    s: int
    p: int
    P: int
    q: int
    Q: int

    @staticmethod
    def of(orders: list[Order]) -> "Lags":
        if len({o.s for o in orders}) != 1:
            raise ValueError("orders fitted together must share one period")
        return Lags(orders[0].s, *[max(getattr(o, name) for o in orders) for name in "pPqQ"])

    @property
    def values(self) -> list[int]:
        """Lags of the differenced series, 0 first."""
        return [i + self.s * j for j in range(self.P + 1) for i in range(self.p + 1)]

    @property
    def errors(self) -> list[int]:
        return [i + self.s * j for j in range(self.Q + 1) for i in range(self.q + 1)][1:]


def _polynomials(theta: np.ndarray, o: Order, lags: Lags) -> list[np.ndarray]:
    """phi, Phi, theta and Theta of each parameter row, lag 0 first, padded to the lags' sizes."""
    parts = np.split(theta, np.cumsum([o.p, o.q, o.P]), axis=1)
    polys = []
    for part, size, sign in zip([parts[0], parts[2], parts[1], parts[3]], [lags.p, lags.P, lags.q, lags.Q], [-1, -1, 1, 1]):
        poly = np.zeros((len(theta), size + 1))
        poly[:, 0] = 1.0
        poly[:, 1 : part.shape[1] + 1] = sign * part
        polys.append(poly)
    return polys


def error_weights(theta: np.ndarray, o: Order, lags: Lags) -> np.ndarray:
    """Weights with which the lagged values and errors add up to the error of each row."""
    phi, seasonal_phi, ma, seasonal_ma = _polynomials(theta, o, lags)
    values = np.einsum("mj,mi->mji", seasonal_phi, phi).reshape(len(theta), len(lags.values))
    errors = np.einsum("mj,mi->mji", seasonal_ma, ma).reshape(len(theta), len(lags.errors) + 1)
    return np.hstack([values, -errors[:, 1:]])


def _not_explosive(theta: np.ndarray, first: int, size: int) -> None:
    """Shrink autoregressive terms whose forecasts would grow without bound to the unit circle."""
    if size:
        companion = np.zeros((len(theta), size, size))
        companion[:, 0] = theta[:, first : first + size]
        companion[:, range(1, size), range(size - 1)] = 1.0
        radius = np.maximum(np.abs(np.linalg.eigvals(companion)).max(axis=1), 1.0)
        theta[:, first : first + size] /= radius[:, None] ** np.arange(1, size + 1)


def fit_products(products: np.ndarray, o: Order, lags: Lags, max_iter: int = 60) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parameters, sum of squared errors and convergence of one order for many series.

    ``products`` holds a matrix per series: product sums of the values at ``lags.values``, then the
    errors at ``lags.errors``. Damped Gauss-Newton steps; the weights are linear in each single
    parameter, so a unit step gives their exact derivative."""
    m, k = len(products), o.n_arma
    scale = np.maximum(products[:, 0, 0], np.finfo(float).tiny)
    g = products / scale[:, None, None]

    def loss(weights: np.ndarray, g: np.ndarray) -> np.ndarray:
        return np.einsum("mi,mi->m", weights, (g @ weights[:, :, None])[:, :, 0])

    theta, damping, done = np.zeros((m, k)), np.full(m, 1e-3), np.full(m, k == 0)
    weights = error_weights(theta, o, lags)
    value = loss(weights, g)
    for _ in range(max_iter):
        # Most series are done after a few steps; only the others go on.
        going = np.flatnonzero(~done)
        if not len(going):
            break
        now, here, known, before = theta[going], g[going], weights[going], value[going]
        slopes = np.stack([error_weights(now + unit, o, lags) - known for unit in np.eye(k)], axis=2)
        pulled = here @ slopes
        pull, curve = known[:, None, :] @ pulled, slopes.transpose(0, 2, 1) @ pulled
        ridge = damping[going, None] * np.einsum("mkk->mk", curve) + 1e-10
        trial = now - np.linalg.solve(curve + ridge[:, :, None] * np.eye(k), pull.transpose(0, 2, 1))[:, :, 0]
        trial_weights = error_weights(trial, o, lags)
        trial_value = loss(trial_weights, here)
        better = trial_value < before
        done[going] = np.abs(before - trial_value) <= 1e-9 * before
        at = going[better]
        theta[at], weights[at], value[at] = trial[better], trial_weights[better], trial_value[better]
        damping[going] *= np.where(better, 0.2, 5.0)
    _not_explosive(theta, 0, o.p)
    _not_explosive(theta, o.p + o.q, o.P)
    return theta, np.maximum(loss(error_weights(theta, o, lags), g), 0.0) * scale, done


def forecast_weights(theta: np.ndarray, o: Order, n_values: int, n_errors: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the last ``n_values`` values and ``n_errors`` errors, oldest first, in the next value."""
    one = Lags.of([o])
    phi, seasonal_phi, ma, seasonal_ma = [poly[0] for poly in _polynomials(theta[None, :], o, one)]

    def spread(poly: np.ndarray) -> np.ndarray:
        out = np.zeros(o.s * (len(poly) - 1) + 1)
        out[:: o.s] = poly
        return out

    ar = np.convolve(np.convolve(phi, spread(seasonal_phi)), difference_poly(o.d, o.D, o.s))[:0:-1]
    errors = np.convolve(ma, spread(seasonal_ma))[:0:-1]
    return np.r_[np.zeros(n_values - len(ar)), -ar], np.r_[np.zeros(n_errors - len(errors)), errors]
