"""Small NumPy routines for one series: ARIMA order search, estimation and forecasting.

These run inside Spark tasks (one series per call, bounded by the series'
number of days); the panel itself is partitioned and shuffled by Spark.

Method: the differencing order d <= max_d is chosen by repeated KPSS level
tests (Kwiatkowski et al., 1992); (p, q) with p + q <= max_order are estimated
by two-stage least squares (Hannan and Rissanen, 1982) on a sample common to
all candidates and chosen by AIC (Hyndman and Khandakar, 2008).  Candidates
whose AR part is not stationary or whose MA part is not invertible are
rejected; a mean model is always available, so a fit never fails.
"""

from __future__ import annotations

import math

import numpy as np

KPSS_CRITICAL_5PCT = 0.463


def kpss_stat(x: np.ndarray) -> float:
    """KPSS statistic for level stationarity with a Newey-West long-run variance."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(math.floor(4 * (n / 100.0) ** 0.25))
    lrv = float(e @ e) / n
    for k in range(1, min(lags, n - 1) + 1):
        w = 1.0 - k / (lags + 1.0)
        lrv += 2.0 * w * float(e[k:] @ e[:-k]) / n
    if lrv <= 0:
        return 0.0
    return float(s @ s) / (n * n * lrv)


def choose_d(y: np.ndarray, max_d: int = 2) -> int:
    d, x = 0, y
    while d < max_d and len(x) > 10 and np.ptp(x) > 0 and kpss_stat(x) > KPSS_CRITICAL_5PCT:
        x = np.diff(x)
        d += 1
    return d


def _lagmat(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    """Columns x[t-1], ..., x[t-lags] for t = start..len(x)-1."""
    return np.column_stack([x[start - k:len(x) - k] for k in range(1, lags + 1)]) if lags else \
        np.empty((len(x) - start, 0))


def _stable(coefs: np.ndarray) -> bool:
    """True when 1 - c1 z - ... - ck z^k has all roots outside the unit circle."""
    if len(coefs) == 0 or not np.any(coefs):
        return True
    roots = np.roots(np.r_[-coefs[::-1], 1.0])
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def fit_arma(w: np.ndarray, max_order: int = 5, long_ar: int | None = None, const: bool = True) -> dict:
    """Best ARMA(p, q) with p + q <= max_order on the (differenced) series w, by AIC."""
    n = len(w)
    mean_fit = {"p": 0, "q": 0, "intercept": float(w.mean()) if const and n else 0.0,
                "ar": [], "ma": [], "sigma2": float(w.var()) if n else 0.0}
    m = long_ar or max(max_order + 1, min(20, n // 5))
    start = m + max_order
    if n - start < 3 * (max_order + 2):
        resid = w - mean_fit["intercept"]
        mean_fit["aic"] = _aic(resid, 1) if n else float("nan")
        mean_fit["resid"] = resid
        mean_fit["status"] = "mean_short_series"
        return mean_fit
    x1 = np.column_stack([np.ones(n - m), _lagmat(w, m, m)])
    b1, *_ = np.linalg.lstsq(x1, w[m:], rcond=None)
    e = np.r_[np.zeros(m), w[m:] - x1 @ b1]
    best = None
    target = w[start:]
    for p in range(max_order + 1):
        for q in range(max_order + 1 - p):
            cols = [np.ones(len(target))] if const else []
            if p:
                cols.append(_lagmat(w, p, start))
            if q:
                cols.append(_lagmat(e, q, start))
            if not cols:
                resid, beta = target, np.empty(0)
            else:
                x = np.column_stack(cols)
                beta, *_ = np.linalg.lstsq(x, target, rcond=None)
                resid = target - x @ beta
            c = beta[0] if const else 0.0
            ar = beta[int(const):int(const) + p]
            ma = beta[int(const) + p:]
            if not (_stable(ar) and _stable(-ma)) or not np.all(np.isfinite(beta)):
                continue
            aic = _aic(resid, p + q + int(const))
            if best is None or aic < best["aic"]:
                best = {"p": p, "q": q, "intercept": float(c), "ar": ar.tolist(), "ma": ma.tolist(),
                        "sigma2": float(resid @ resid) / len(resid), "aic": aic, "resid": resid}
    if best is None:
        resid = w - mean_fit["intercept"]
        mean_fit.update(aic=_aic(resid, 1), resid=resid, status="mean_fallback")
        return mean_fit
    best["status"] = "ok"
    return best


def _aic(resid: np.ndarray, k: int) -> float:
    n = len(resid)
    s2 = float(resid @ resid) / n if n else 0.0
    return float(n * math.log(max(s2, 1e-12)) + 2 * (k + 1))


def fit_arima(y: np.ndarray, max_order: int = 5, max_d: int = 2) -> dict:
    """Automatic ARIMA(p, d, q) for one series; the constant is kept for d <= 1."""
    y = np.asarray(y, dtype=float)
    if len(y) < 3 or np.ptp(y) == 0:
        level = float(y[-1]) if len(y) else 0.0
        return {"p": 0, "d": 0, "q": 0, "intercept": level, "ar": [], "ma": [],
                "sigma2": float(np.var(y)) if len(y) else 0.0, "aic": float("nan"),
                "n_obs": len(y), "status": "constant" if len(y) >= 3 else "too_short",
                "tail": y[-8:].tolist(), "tail_resid": []}
    d = choose_d(y, max_d)
    w = np.diff(y, n=d) if d else y
    fit = fit_arma(w, max_order, const=d <= 1)
    q = fit["q"]
    resid = fit.pop("resid")
    fit.update(d=d, n_obs=len(y), tail=y[-(max_order + max_d + 2):].tolist(),
               tail_resid=(resid[-q:].tolist() if q else []))
    return fit


def psi_weights(ar: list, ma: list, d: int, h: int) -> np.ndarray:
    """MA(infinity) weights of ARIMA(p, d, q) up to lag h - 1."""
    full = _integrated_ar(ar, d)
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        v = ma[j - 1] if j - 1 < len(ma) else 0.0
        for i in range(1, min(j, len(full)) + 1):
            v += full[i - 1] * psi[j - i]
        psi[j] = v
    return psi


def _integrated_ar(ar: list, d: int) -> np.ndarray:
    """Coefficients c of 1 - c1 B - ... for phi(B) (1 - B)^d."""
    poly = np.r_[1.0, -np.array(ar, dtype=float)]
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    return -poly[1:]


def forecast_arima(model: dict, h: int) -> tuple[np.ndarray, np.ndarray]:
    """Point forecasts and standard errors for steps 1..h."""
    d, ar, ma = int(model["d"]), list(model["ar"]), list(model["ma"])
    c = float(model["intercept"])
    y = np.asarray(model["tail"], dtype=float)
    w = np.diff(y, n=d) if d else y.copy()
    w = list(w)
    e = list(model["tail_resid"])
    out = []
    for step in range(h):
        v = c
        for i, a in enumerate(ar, start=1):
            v += a * (w[-i] if len(w) >= i else 0.0)
        for j, b in enumerate(ma, start=1):
            idx = len(e) - j + step
            v += b * (e[idx] if 0 <= idx < len(e) else 0.0)
        w.append(v)
        out.append(v)
    point = np.array(out)
    # Undo the differencing, one order at a time, from the last observed values.
    for k in range(d, 0, -1):
        base = np.diff(y, n=k - 1)[-1] if k - 1 else y[-1]
        point = base + np.cumsum(point)
    psi = psi_weights(ar, ma, d, h)
    se = np.sqrt(max(float(model["sigma2"]), 1e-12) * np.cumsum(psi ** 2))
    return point, se
