"""Fitting and forecasting one daily series with a seasonal ARIMA model.

The model is a regression with ARIMA errors:

    y_t = w[weekday(t)] + b * holiday(t) + e_t,
    (1 - B)^d e_t  follows  ARMA(p, q) with an optional lag-7 AR term.

Weekday effects carry the weekly seasonality and ``b`` the shared effect of
listed holidays, shrunk toward zero because one year shows each holiday
once.  The differencing order ``d`` is chosen by the KPSS test, the orders
``(p, q, P)`` by AICc, and the coefficients are estimated by the two-step
regression of Hannan and Rissanen, which needs no numerical optimiser.
Candidates whose AR part is not stationary or whose MA part is not
invertible are rejected, so forecasts over long horizons stay bounded.
Prediction intervals combine the psi weights of the fitted model with the
observed sizes of its one-step errors, so they hold for errors that are not
normal too. A series too short for weekday effects gets a common level.

These functions work on one series held as NumPy arrays; Spark runs them
once per series key inside grouped pandas functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

SEASON = 7
KPSS_CRITICAL_5PCT = 0.463
HOLIDAY_SHRINK = 2.0
# Levels at which the sizes of the one-step errors are kept for the intervals.
ERROR_LEVELS = [i / 20 for i in range(21)]
# Errors grow with the business, so only those of the last weeks count.
ERROR_DAYS = 8 * SEASON
AR_ORDERS = (0, 1, 2, 3)
MA_ORDERS = (0, 1, 2)
SEASONAL_AR = (0, 1)
DIVERGENCE_FACTOR = 10.0


@dataclass
class Model:
    method: str
    spec: str
    n_obs: int
    d: int
    weekday_effects: list[float]
    holiday_effect: float
    ar: list[float] = field(default_factory=list)
    ma: list[float] = field(default_factory=list)
    error_sizes: list[float] = field(default_factory=lambda: [0.0] * len(ERROR_LEVELS))
    z_tail: list[float] = field(default_factory=list)
    eps_tail: list[float] = field(default_factory=list)
    last_level: float = 0.0
    scale: float = 0.0


def _design(weekday: np.ndarray, holiday: np.ndarray) -> np.ndarray:
    x = np.zeros((len(weekday), SEASON + 1))
    x[np.arange(len(weekday)), weekday] = 1.0
    x[:, SEASON] = holiday
    return x


def _regression(y: np.ndarray, weekday: np.ndarray, holiday: np.ndarray) -> tuple[np.ndarray, float]:
    """Weekday means and a ridge-shrunk holiday effect."""
    x = _design(weekday, holiday)
    penalty = np.zeros(SEASON + 1)
    penalty[SEASON] = HOLIDAY_SHRINK
    gram = x.T @ x + np.diag(penalty)
    coef = np.linalg.lstsq(gram, x.T @ y, rcond=None)[0]
    seen = x[:, :SEASON].sum(axis=0) > 0
    overall = float(np.mean(y)) if len(y) else 0.0
    weekday_effects = np.where(seen, coef[:SEASON], overall)
    return weekday_effects, float(coef[SEASON])


def kpss_statistic(e: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a short Bartlett window."""
    n = len(e)
    r = e - e.mean()
    s = np.cumsum(r)
    lags = int(np.floor(3 * np.sqrt(n) / 13))
    long_run = r @ r / n
    for k in range(1, lags + 1):
        long_run += 2 * (1 - k / (lags + 1)) * (r[k:] @ r[:-k]) / n
    if long_run <= 1e-12:
        return 0.0
    return float((s @ s) / (n * n * long_run))


def _ar_lags(p: int, seasonal: int) -> list[int]:
    return list(range(1, p + 1)) + ([SEASON] if seasonal else [])


def _dense_ar(lags: list[int], coef: np.ndarray) -> np.ndarray:
    if not lags:
        return np.zeros(0)
    dense = np.zeros(max(lags))
    for lag, c in zip(lags, coef):
        dense[lag - 1] += c
    return dense


def _residuals(z: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """One-step errors of an ARMA model, with zero start-up values."""
    eps = np.zeros(len(z))
    for t in range(len(z)):
        pred = 0.0
        for i, a in enumerate(ar, start=1):
            if t - i >= 0:
                pred += a * z[t - i]
        for j, m in enumerate(ma, start=1):
            if t - j >= 0:
                pred += m * eps[t - j]
        eps[t] = z[t] - pred
    return eps


def _stable(poly_coef: np.ndarray) -> bool:
    """True when every root of 1 - c1 x - ... - ck x^k lies outside the unit circle."""
    if len(poly_coef) == 0 or not np.any(poly_coef):
        return True
    companion_roots = np.roots(np.concatenate(([1.0], -poly_coef)))
    return bool(np.all(np.abs(companion_roots) < 0.995))


def _long_ar_order(n: int, p: int, q: int) -> int:
    return min(max(p, q, SEASON) + 10, n // 4)


def _hannan_rissanen(z: np.ndarray, p: int, q: int, seasonal: int, score_from: int):
    """Estimate an ARMA model by long-AR residuals and one least squares fit.

    The AICc is computed over the rows from ``score_from`` on, the same for
    every candidate, so that candidates are compared on the same sample.
    """
    n = len(z)
    lags = _ar_lags(p, seasonal)
    eps_hat = np.zeros(n)
    start = max(lags + [q, 0])
    if q > 0:
        m = _long_ar_order(n, p, q)
        if m < 1:
            return None
        rows = np.arange(m, n)
        x_long = np.column_stack([z[rows - i] for i in range(1, m + 1)])
        a_long = np.linalg.lstsq(x_long, z[rows], rcond=None)[0]
        eps_hat[m:] = z[rows] - x_long @ a_long
        start = max(start, m + q)
    rows = np.arange(start, n)
    if len(rows) <= len(lags) + q + 2:
        return None
    cols = [z[rows - lag] for lag in lags] + [eps_hat[rows - j] for j in range(1, q + 1)]
    if cols:
        x = np.column_stack(cols)
        coef = np.linalg.lstsq(x, z[rows], rcond=None)[0]
    else:
        coef = np.zeros(0)
    ar = _dense_ar(lags, coef[: len(lags)])
    ma = coef[len(lags):]
    if not _stable(ar) or not _stable(-ma):
        return None
    eps = _residuals(z, ar, ma)
    used = eps[max(start, score_from):]
    sigma2 = float(used @ used / len(used))
    k = len(coef) + 1
    neff = len(used)
    if neff - k - 1 <= 0:
        return None
    aicc = neff * np.log(max(sigma2, 1e-300)) + 2 * k + 2 * k * (k + 1) / (neff - k - 1)
    return ar, ma, sigma2, eps, aicc


def _error_sizes(errors: np.ndarray, parameters: int) -> list[float]:
    """Quantiles of the latest absolute errors, widened for the fitted parameters."""
    recent = np.abs(errors[-ERROR_DAYS:])
    widened = np.sqrt(len(recent) / max(len(recent) - parameters, len(recent) / 2))
    return (np.quantile(recent, ERROR_LEVELS) * widened).tolist()


def fit(y: np.ndarray, weekday: np.ndarray, holiday: np.ndarray, removed: np.ndarray | None = None) -> Model:
    """Fit the model to one series ordered by day.

    ``removed`` is what was taken off each day to clean the series of spikes. It
    counts as error, so that days like these have their share in the intervals.
    """
    y = np.asarray(y, dtype=float)
    weekday = np.asarray(weekday, dtype=int)
    holiday = np.asarray(holiday, dtype=float)
    # Forecasts are bounded by the largest value, however large a refund was.
    scale = max(float(np.max(y)), 0.0)
    if len(y) >= 2 * SEASON:
        effects, beta = _regression(y, weekday, holiday)
    else:
        effects, beta = np.full(SEASON, np.mean(y)), 0.0
    e = y - effects[weekday] - beta * holiday
    removed = np.zeros(len(y)) if removed is None else removed
    if float(np.max(np.abs(e))) <= 1e-9 * max(1.0, float(np.max(np.abs(y)))):
        return Model("arima", "ARIMA(0,0,0)", len(y), 0, effects.tolist(), beta, scale=scale)
    d = 1 if kpss_statistic(e) > KPSS_CRITICAL_5PCT else 0
    z = np.diff(e) if d else e
    best = None
    score_from = _long_ar_order(len(z), max(AR_ORDERS), max(MA_ORDERS)) + max(MA_ORDERS) + SEASON
    score_from = min(score_from, len(z) // 2)
    for p in AR_ORDERS:
        for q in MA_ORDERS:
            for seasonal in SEASONAL_AR:
                found = _hannan_rissanen(z, p, q, seasonal, score_from)
                if found is not None and (best is None or found[4] < best[0][4]):
                    best = (found, (p, q, seasonal))
    if best is None:
        return Model("mean", "WEEKDAY", len(y), 0, effects.tolist(), beta, error_sizes=_error_sizes(e + removed, 1), scale=scale)
    (ar, ma, _, eps, _), (p, q, seasonal) = best
    spec = f"ARIMA({p},{d},{q})({seasonal},0,0)[{SEASON}]"
    tail = max(len(ar), 1)
    return Model(
        "arima",
        spec,
        len(y),
        d,
        effects.tolist(),
        beta,
        ar.tolist(),
        ma.tolist(),
        _error_sizes((eps + removed[d:])[score_from:], np.count_nonzero(ar) + len(ma) + len(set(effects)) + 1),
        z[-tail:].tolist(),
        eps[-len(ma):].tolist() if len(ma) else [],
        float(e[-1]),
        scale,
    )


def psi_weights(ar: np.ndarray, ma: np.ndarray, d: int, count: int) -> np.ndarray:
    """MA(infinity) weights of the ARIMA model, psi_0 = 1."""
    phi = np.asarray(ar, dtype=float)
    for _ in range(d):
        phi = np.concatenate((phi, [0.0])) - np.concatenate(([-1.0], phi))
    psi = np.zeros(count)
    if count:
        psi[0] = 1.0
    for j in range(1, count):
        value = ma[j - 1] if j - 1 < len(ma) else 0.0
        for i in range(1, min(j, len(phi)) + 1):
            value += phi[i - 1] * psi[j - i]
        psi[j] = value
    return psi


def seasonal_fallback(model: Model) -> Model:
    """The weekday and holiday part of a model alone, with its noise level."""
    return Model("mean", "WEEKDAY", model.n_obs, 0, model.weekday_effects, model.holiday_effect,
                 error_sizes=model.error_sizes, scale=model.scale)


def forecast(model: Model, weekday: np.ndarray, holiday: np.ndarray, level: float):
    """Point forecasts and ``level`` prediction bounds for the next days,
    clipped at 0.  ``weekday`` and ``holiday`` describe the future days.

    A model whose forecast leaves ten times the largest observed magnitude
    is replaced by its weekday and holiday part."""
    weekday = np.asarray(weekday, dtype=int)
    holiday = np.asarray(holiday, dtype=float)
    h = len(weekday)
    ar = np.asarray(model.ar, dtype=float)
    ma = np.asarray(model.ma, dtype=float)
    z = list(model.z_tail)
    eps = list(model.eps_tail)
    future = np.zeros(h)
    for step in range(h):
        value = 0.0
        for i, a in enumerate(ar, start=1):
            if len(z) - i >= 0:
                value += a * z[len(z) - i]
        for j, m in enumerate(ma, start=1):
            k = len(eps) - j
            if k >= 0:
                value += m * eps[k]
        z.append(value)
        eps.append(0.0)
        future[step] = value
    errors = np.cumsum(future) + model.last_level if model.d else future
    base = np.asarray(model.weekday_effects)[weekday] + model.holiday_effect * holiday
    point = base + errors
    if model.method == "mean":
        growth = np.ones(h)
    else:
        psi = psi_weights(ar, ma, model.d, h)
        growth = np.sqrt(np.cumsum(psi**2))
    bound = DIVERGENCE_FACTOR * max(model.scale, 1.0)
    if model.method != "mean" and h and np.max(np.abs(point)) > bound:
        return forecast(seasonal_fallback(model), weekday, holiday, level)
    point = np.minimum(point, bound)
    width = np.interp(level, ERROR_LEVELS, model.error_sizes) * growth
    lower = np.maximum(point - width, 0.0)
    upper = np.maximum(point + width, 0.0)
    return np.maximum(point, 0.0), lower, upper
