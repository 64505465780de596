"""Column expressions for battery health rules.

All functions build native Spark expressions, so they run inside whole-stage
codegen on batch and streaming frames alike. Thresholds are arguments whose
defaults are the rule values the fleet uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def clip(x, lo=None, hi=None) -> Column:
    """Clamp into [lo, hi], keeping NULL as NULL (greatest/least skip NULLs)."""
    x = _c(x)
    out = x
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(x.isNull(), F.lit(None)).otherwise(out).cast("double")


def floor_at(x, lo) -> Column:
    """max(lo, x) that keeps NULL as NULL."""
    return clip(x, lo=lo)


def cap_at(x, hi) -> Column:
    """min(hi, x) that keeps NULL as NULL."""
    return clip(x, hi=hi)


# Status rule of the readings store: (soc, soh, temperature, risk) bounds,
# strict comparisons; CRITICAL is tested before WARNING.
CRITICAL_LIMITS = {"soc": 15.0, "soh": 75.0, "temperature": 60.0, "risk": 0.7}
WARNING_LIMITS = {"soc": 30.0, "soh": 85.0, "temperature": 45.0, "risk": 0.3}


def health_status(soc="soc", soh="soh", temperature="temperature", risk=None,
                  critical=None, warning=None) -> Column:
    """CRITICAL / WARNING / NORMAL. A NULL risk counts as 0; other NULL
    inputs trip no test."""
    crit = dict(CRITICAL_LIMITS, **(critical or {}))
    warn = dict(WARNING_LIMITS, **(warning or {}))
    soc, soh, t = _c(soc), _c(soh), _c(temperature)
    r = F.coalesce(_c(risk), F.lit(0.0)) if risk is not None else F.lit(0.0)
    is_crit = (soc < crit["soc"]) | (soh < crit["soh"]) | (t > crit["temperature"]) | (r > crit["risk"])
    is_warn = (soc < warn["soc"]) | (soh < warn["soh"]) | (t > warn["temperature"]) | (r > warn["risk"])
    return (F.when(is_crit, F.lit("CRITICAL"))
            .when(is_warn, F.lit("WARNING"))
            .otherwise(F.lit("NORMAL")))


def guarded_risk(failure_probability="failure_probability", soh="soh",
                 temperature="temperature") -> Column:
    """Logged risk clipped to [0, 1]; the temperature/health rule when missing."""
    fallback = cap_at((100 - _c(soh)) / 100 + (_c(temperature) - 25) / 100, 1.0)
    return F.coalesce(clip(failure_probability, 0.0, 1.0), fallback)


def guarded_rul(rul_prediction="rul_prediction", charge_cycles="charge_cycles") -> Column:
    """Logged remaining life floored at 0; 1000 minus cycles when missing."""
    fallback = floor_at(1000 - _c(charge_cycles), 0.0)
    return F.coalesce(floor_at(rul_prediction, 0.0), fallback)


def guarded_soh(soh_prediction="soh_prediction", soh="soh") -> Column:
    """Predicted SoH clipped to [0, 100]; the measured SoH when missing."""
    return F.coalesce(clip(soh_prediction, 0.0, 100.0), _c(soh).cast("double"))


def condition_grade(soh="soh", risk="risk") -> Column:
    """Vehicle-app grade: Good if soh > 85 and risk < 0.3, Warning if soh > 70
    and risk < 0.6, else Critical."""
    soh, risk = _c(soh), _c(risk)
    return (F.when((soh > 85) & (risk < 0.3), F.lit("Good"))
            .when((soh > 70) & (risk < 0.6), F.lit("Warning"))
            .otherwise(F.lit("Critical")))


def health_score(soc="soc", soh="soh", temperature="temperature", risk=None) -> Column:
    """0-100 score: 0.4 soh + 0.2 soc + 0.2 thermal score + 20 (1 - risk)."""
    t = _c(temperature)
    r = F.coalesce(_c(risk), F.lit(0.0)) if risk is not None else F.lit(0.0)
    thermal = (F.when(t < 20, 50 + 2.5 * t)
               .when(t > 40, F.greatest(F.lit(0.0), 100 - 2 * (t - 40)))
               .otherwise(F.lit(100.0)))
    raw = 0.4 * _c(soh) + 0.2 * _c(soc) + 0.2 * thermal + 20 * (1 - r)
    return clip(raw, 0.0, 100.0)


def bands(x, cuts, labels, higher_is_better=True) -> Column:
    """Label ``x`` by ordered cut points with strict comparisons.

    With ``higher_is_better`` the first label applies when x > cuts[0], the
    next when x > cuts[1], and so on; otherwise when x < cuts[i]. The last
    label is the fallback. NULL stays NULL.
    """
    x = _c(x)
    expr = None
    for cut, label in zip(cuts, labels):
        cond = (x > cut) if higher_is_better else (x < cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(labels[len(cuts)]))
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(expr)


def step_bands(x, steps, labels) -> Column:
    """Dashboard steps: labels[0] below steps[0], labels[i] from steps[i-1]."""
    x = _c(x)
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for cut, label in zip(steps, labels):
        expr = expr.when(x < cut, F.lit(label))
    return expr.otherwise(F.lit(labels[len(steps)]))


# Display band presets: (cut points, labels, higher is better).
BAND_PRESETS = {
    "soc": ([50.0, 20.0], ["good", "warning", "critical"], True),
    "soh": ([85.0, 70.0], ["good", "warning", "critical"], True),
    "temperature": ([40.0, 60.0], ["good", "warning", "critical"], False),
    "risk": ([0.3, 0.6], ["good", "warning", "critical"], False),
}
# Dashboard steps for remaining life: red below 100, yellow below 500, else green.
RUL_STEPS = ([100.0, 500.0], ["red", "yellow", "green"])


def rul_linear(charge_cycles="charge_cycles", base=1000.0) -> Column:
    """max(0, base - cycles)."""
    return floor_at(F.lit(base) - _c(charge_cycles), 0.0)


def rul_health_adjusted(charge_cycles="charge_cycles", soh="soh") -> Column:
    """max(0, trunc(1000 - c - 5 (100 - soh))), truncating toward zero."""
    raw = 1000 - _c(charge_cycles) - 5 * (100 - _c(soh))
    trunc = F.when(raw < 0, F.ceil(raw)).otherwise(F.floor(raw)).cast("double")
    return floor_at(trunc, 0.0)


def rul_from_soh(soh="soh") -> Column:
    """max(0, 40 (soh - 70))."""
    return floor_at(40 * (_c(soh) - 70), 0.0)


def _aging_factor(soh, temperature) -> Column:
    return F.pow(_c(soh) / 100, F.lit(1.2)) / F.exp(0.05 * (_c(temperature) - 25))


def rul_nonlinear_predicted(charge_cycles="charge_cycles", soh="soh",
                            temperature="temperature") -> Column:
    """clip((1000 - c) k, 0, 1000), k = (soh/100)^1.2 / exp(0.05 (T - 25))."""
    k = _aging_factor(soh, temperature)
    return clip((1000 - _c(charge_cycles)) * k, 0.0, 1000.0)


def rul_nonlinear_actual(charge_cycles="charge_cycles", soh="soh",
                         temperature="temperature") -> Column:
    """clip(1000 (max(0, 1000 - c)/1000)^0.8 k, 0, 1000)."""
    k = _aging_factor(soh, temperature)
    base = floor_at(1000 - _c(charge_cycles), 0.0) / 1000
    return clip(1000 * F.pow(base, F.lit(0.8)) * k, 0.0, 1000.0)


def risk_simple(soh="soh", temperature="temperature") -> Column:
    """min(1, (100 - soh)/100 + (T - 25)/100), no lower bound."""
    return cap_at((100 - _c(soh)) / 100 + (_c(temperature) - 25) / 100, 1.0)


def risk_weighted(soh="soh", temperature="temperature", charge_cycles="charge_cycles") -> Column:
    """clip(0.5 (100 - soh)/100 + 0.3 (T - 25)/100 + 0.2 c/1000, 0, 1)."""
    raw = (0.5 * (100 - _c(soh)) / 100 + 0.3 * (_c(temperature) - 25) / 100
           + 0.2 * _c(charge_cycles) / 1000)
    return clip(raw, 0.0, 1.0)


def risk_excess(soc="soc", soh="soh", temperature="temperature") -> Column:
    """clip((max(0, 80 - soh) + max(0, T - 50) + max(0, 15 - soc)) / 100, 0, 1)."""
    raw = (floor_at(80 - _c(soh), 0.0) + floor_at(_c(temperature) - 50, 0.0)
           + floor_at(15 - _c(soc), 0.0)) / 100
    return clip(raw, 0.0, 1.0)


def soh_forecast(soh="soh", charge_cycles="charge_cycles") -> Column:
    """max(70, soh - 0.5 c / 1000)."""
    return floor_at(_c(soh) - 0.5 * _c(charge_cycles) / 1000, 70.0)


def soh_expected_linear(charge_cycles="charge_cycles", rate=0.01) -> Column:
    """max(70, 100 - rate c)."""
    return floor_at(100 - rate * _c(charge_cycles), 70.0)


def soh_expected_curve(charge_cycles="charge_cycles") -> Column:
    """clip(100 (1 - (c/1000)^1.2), 60, 100)."""
    return clip(100 * (1 - F.pow(_c(charge_cycles) / 1000, F.lit(1.2))), 60.0, 100.0)


def accuracy_relative(predicted, actual) -> Column:
    """max(0, 100 - 100 e/|a|); NULL when a = 0."""
    p, a = _c(predicted), _c(actual)
    e = F.abs(p - a)
    return F.when(a == 0, F.lit(None).cast("double")).otherwise(
        floor_at(100 - 100 * e / F.abs(a), 0.0))


def accuracy_guarded(predicted, actual) -> Column:
    """max(0, 100 - 100 e / max(|a|, 0.001))."""
    p, a = _c(predicted), _c(actual)
    e = F.abs(p - a)
    return floor_at(100 - 100 * e / F.greatest(F.abs(a), F.lit(0.001)), 0.0)


def accuracy_symmetric(predicted, actual) -> Column:
    """100 (1 - e / max(|p|, |a|)); 100 when both are 0."""
    p, a = _c(predicted), _c(actual)
    e = F.abs(p - a)
    denom = F.greatest(F.abs(p), F.abs(a))
    return F.when(denom == 0, F.lit(100.0)).otherwise(100 * (1 - e / denom))


def accuracy_unit(predicted, actual) -> Column:
    """max(0, 1 - e / max(a, 1)); 1 when a <= 0."""
    p, a = _c(predicted), _c(actual)
    e = F.abs(p - a)
    return F.when(a <= 0, F.lit(1.0)).otherwise(
        floor_at(1 - e / F.greatest(a, F.lit(1.0)), 0.0))
