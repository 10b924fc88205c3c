"""Conforming feed columns to the names the jobs use, and filling driver gaps with their forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column aliases each feed accepts, after trimming (and, except for generation, lower-casing) the
# names: alias -> name used by the jobs.
FEED_ALIASES = {
    "price": {"price": "ptf", "mcp": "ptf", "tarih": "date", "datetime": "date", "timestamp": "date"},
    "smf": {"systemmarginalprice": "smf", "tarih": "date", "datetime": "date", "timestamp": "date"},
    "consumption": {"load": "consumption", "demand": "consumption", "consumptionamount": "consumption",
                    "consumptıon": "consumption", "tarih": "date", "datetime": "date", "timestamp": "date"},
    "generation": {"total": "generation", "saat": "hour", "tarih": "date", "datetime": "date", "timestamp": "date"},
    "weather": {"time": "date", "timestamp": "date", "datetime": "date"},
}
# Columns each feed must have once aliases are applied.
REQUIRED = {
    "price": ("date", "ptf"),
    "smf": ("date", "smf"),
    "consumption": ("date", "consumption"),
    "generation": ("date",),
    "weather": ("date", "region"),
}
KEEPS_CASE = {"generation"}


def standardize_columns(df: DataFrame, feed: str, keep: Sequence[str] = ("series_id",)) -> DataFrame:
    """Rename a feed's columns to the job names in one `select`.

    Names are trimmed and lower-cased (generation keeps case, as its source
    names do), then the feed's aliases apply.  Two columns mapping to one name,
    or a required column missing, is an error naming the columns.
    """
    aliases = FEED_ALIASES[feed]
    targets: dict[str, str] = {}
    for c in df.columns:
        if c in keep:
            targets.setdefault(c, c)
            continue
        base = c.strip() if feed in KEEPS_CASE else c.strip().lower()
        name = aliases.get(base.lower(), base)
        if name in targets:
            raise ValueError(f"columns {targets[name]!r} and {c!r} both become {name!r}")
        targets[name] = c
    missing = [r for r in REQUIRED[feed] if r not in targets]
    if missing:
        raise ValueError(f"{feed} feed lacks required columns: {missing}")
    return df.select(*[F.col(f"`{src}`").alias(name) for name, src in targets.items()])


def fill_with_forecast(base: DataFrame, forecast: DataFrame | None, prefix: str,
                       keys: Sequence[str] = ("series_id", "date")) -> DataFrame:
    """Fill NULL driver values with the forecast for the same key and hour; observed values win.

    `forecast` holds `keys` and columns named with `prefix`; it adds no rows
    (it is reduced to one row per key first).  No forecast leaves `base` as it is.
    """
    if forecast is None:
        return base
    values = [c for c in forecast.columns if c not in keys]
    wrong = [c for c in values if not c.startswith(prefix)]
    if wrong:
        raise ValueError(f"forecast columns without the {prefix!r} prefix: {wrong}")
    one = forecast.groupBy(*keys).agg(*[F.max(c).alias(f"_fc_{c}") for c in values])
    joined = base.join(one, list(keys), "left")
    filled = {c: F.coalesce(F.col(c), F.col(f"_fc_{c}")) for c in values if c in base.columns}
    return joined.withColumns(filled).drop(*[f"_fc_{c}" for c in values]).select(*base.columns)
