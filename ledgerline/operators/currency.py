"""US-dollar conversion.

Rates are units of a currency per US dollar, so ``amount_in_usd = amount / rate``. The lookup
is on the identical currency text (case and spaces count); an absent or null currency is taken
at rate 1, and a null or NaN amount gives null. The rate table is tiny (one snapshot), so it is
broadcast after a size check and the large side is never shuffled for the lookup, however
skewed the currency mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Codes that a rate table may hold; real ones have under 200.
MOST_CODES = 10_000


def checked_rates(rates: DataFrame) -> DataFrame | None:
    """The rate table as local rows, so that whatever it comes from is read once; None if it is empty.

    One positive, finite rate per code; anything else would multiply or falsify amounts."""
    rows = rates.select("currency", F.col("rate").cast("double")).limit(MOST_CODES + 1).collect()
    if len(rows) > MOST_CODES:
        raise ValueError(f"a rate table of more than {MOST_CODES} codes")
    seen: set[str] = set()
    for code, rate in rows:
        if code in seen or rate is None or not 0 < rate < float("inf"):
            raise ValueError(f"currency {code!r} needs exactly one positive rate")
        seen.add(code)
    return rates.sparkSession.createDataFrame([tuple(r) for r in rows], "currency string, _rate double") if rows else None


def convert_to_usd(df: DataFrame, rates: DataFrame, keep_rate: bool = False, on_unknown: str = "dollar") -> DataFrame:
    """Appends ``amount_in_usd`` (and ``rate_used`` when asked). Tables without both
    ``amount`` and ``currency`` are returned unchanged. Input column order is kept.

    ``on_unknown`` says what an amount in a currency without a rate becomes: ``dollar`` takes it at
    rate 1, ``null`` gives null, ``raise`` is an error (checked with one small job). Without any rates,
    ``dollar`` gives null too: no amount is known to be in dollars then."""
    if "amount" not in df.columns or "currency" not in df.columns:
        return df
    known = checked_rates(rates)
    if known is None and on_unknown == "dollar":
        on_unknown = "null"
    lookup = F.broadcast(df.sparkSession.createDataFrame([], "currency string, _rate double") if known is None else known)
    joined = df.join(lookup, df["currency"] == lookup["currency"], "left").drop(lookup["currency"])
    if on_unknown == "raise":
        unknown = joined.where(F.col("_rate").isNull() & F.col("amount").isNotNull()).select(df["currency"]).first()
        if unknown:
            raise ValueError(f"no rate for currency {unknown[0]!r}")
    rate = F.coalesce(F.col("_rate"), F.lit(1.0)) if on_unknown == "dollar" else F.col("_rate")
    amount = F.nanvl(F.col("amount"), F.lit(None).cast("double"))
    cols = [F.col(c) for c in df.columns]
    if keep_rate:
        cols.append(rate.alias("rate_used"))
    cols.append((amount / rate).alias("amount_in_usd"))
    return joined.select(*cols)
