"""Features of one key's whole history, as NumPy arrays in time order.

The definitions are those of `features`: offsets count rows, rolling statistics exclude the current row, and a
statistic needs all its values.  A missing value is NaN.  Jobs that need many features of a series compute them in
the task that holds its history: only the readings themselves cross the network, and the work per row is small.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from hourcast.functions.columns import EPS


def lag(x: np.ndarray, k: int) -> np.ndarray:
    """The value k rows earlier, or -k rows later."""
    out = np.full(len(x), np.nan)
    if abs(k) < len(x):
        out[max(k, 0):len(x) + min(k, 0)] = x[max(-k, 0):len(x) - max(k, 0)]
    return out


def flag(condition: np.ndarray) -> np.ndarray:
    return condition.astype(np.int32)


def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a / b, missing where b is 0."""
    return np.divide(a, b, out=np.full(len(a), np.nan), where=b != 0)


def calendar(date: pd.Series) -> dict[str, np.ndarray]:
    hours = date.to_numpy("datetime64[h]").astype(np.int64)
    hour, dow = hours % 24, (hours // 24 + 3) % 7
    angles = {"hour": 2 * math.pi * hour / 24, "dow": 2 * math.pi * dow / 7}
    return {"hour": hour.astype(np.int32), "day_of_week": dow.astype(np.int32), "is_weekend": flag(dow >= 5)} | {
        f"{name}_{fn.__name__}": fn(angle) for name, angle in angles.items() for fn in (np.sin, np.cos)}


def rolling(x: np.ndarray) -> dict[str, np.ndarray]:
    """mean, std, min and max of the 24 and 168 rows before each row, named like `std_24`.

    A week's statistics are merged from seven days'.  Deviations are taken relative to a first value, so that equal
    values have a deviation of exactly 0.
    """
    first = lag(x, 24)
    past = [lag(x, k) for k in range(24, 0, -1)]
    above = sum(p - first for p in past) / 24
    spread = sum(((p - first) - above) ** 2 for p in past)
    day = {"mean": sum(past) / 24, "std": np.sqrt(spread / 23), "min": np.minimum.reduce(past), "max": np.maximum.reduce(past)}
    days = {s: [lag(v, 24 * i) for i in range(7)] for s, v in day.items()}
    mean = days["mean"][0] + sum(m - days["mean"][0] for m in days["mean"]) / 7
    squares = sum(23 * s * s + 24 * (m - mean) ** 2 for s, m in zip(days["std"], days["mean"]))
    week = {"mean": mean, "std": np.sqrt(squares / 167), "min": np.minimum.reduce(days["min"]), "max": np.maximum.reduce(days["max"])}
    return {f"{s}_24": v for s, v in day.items()} | {f"{s}_168": v for s, v in week.items()}


def diffs(x: np.ndarray, steps) -> dict[str, np.ndarray]:
    return {f"diff_{k}": lag(x, 1) - lag(x, 1 + k) for k in steps}


def ratios(x: np.ndarray, steps) -> dict[str, np.ndarray]:
    return {f"ratio_{k}": ratio(lag(x, 1), lag(x, 1 + k) + EPS) for k in steps}


def above_means(x: np.ndarray, stats: dict[str, np.ndarray], windows) -> dict[str, np.ndarray]:
    previous = lag(x, 1)
    return {f"above_mean_{n}": flag((previous > stats[f"mean_{n}"]) & (previous > stats[f"min_{n}"])) for n in windows}


def jumps(x: np.ndarray, stats: dict[str, np.ndarray], windows, factor: float) -> dict[str, np.ndarray]:
    step = np.abs(lag(x, 1) - lag(x, 2))
    return {f"jump_{n}": flag(step > factor * stats[f"std_{n}"]) for n in windows}


def split_and_weight(rows: pd.DataFrame, half_life_years: float = 2.5, min_weight: float = 0.20, rising: bool = False) -> pd.DataFrame:
    """Label one key's rows train (70%), validation (15%) and test in time order and weigh those to fit on.

    Weights fall with age, or (`rising`) go up from 1 to 3 over the train rows.  A key with an empty part keeps no row.
    """
    n = len(rows)
    train, validation = math.floor(n * 0.70), math.floor(n * 0.15)
    if not (train and validation and n > train + validation):
        return rows.iloc[:0].assign(split="", weight=0.0)
    split = np.repeat(np.array(["train", "validation", "test"], dtype=object), [train, validation, n - train - validation])
    if rising:
        weight = 1.0 + 2.0 * np.arange(n) / max(train - 1, 1)
    else:
        date = rows["date"].to_numpy("datetime64[us]")
        age = (date[train + validation - 1] - date) // np.timedelta64(1, "D")
        weight = np.clip(np.exp(-math.log(2.0) * age / (365.25 * half_life_years)), min_weight, 1.0)
    return rows.assign(split=split, weight=np.where(split == "test", np.nan, weight))
