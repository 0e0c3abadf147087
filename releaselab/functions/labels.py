"""Derived columns: behaviour classes, concentration groups, calendar fields, text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Label written in place of a missing failure reason.
NO_FAILURE_LABEL = "No failure — valid batch"

#: Release behaviour labels and their burst-ratio bounds (percent).
RAPID_BURST = "Rapid Burst"
SUSTAINED = "Sustained"
INTERMEDIATE = "Intermediate"
BURST_HIGH = 20.0
BURST_LOW = 13.0

#: Concentration groups, closed on the right: (0,10], (10,15], (15,50].
CONC_GROUPS = (
    (0.0, 10.0, "Low (≤10%)"),
    (10.0, 15.0, "Medium (11–15%)"),
    (15.0, 50.0, "High (>15%)"),
)

#: Standard sampling grid of elapsed hours.
TIME_GRID = (0, 1, 2, 4, 8, 12, 24, 48)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def classify_behaviour(col: Column | str, hi: float = BURST_HIGH, lo: float = BURST_LOW) -> Column:
    """Rapid Burst above ``hi``, Sustained below ``lo``, otherwise (bounds and NULL) Intermediate."""
    c = _c(col)
    return (F.when(c > F.lit(hi), F.lit(RAPID_BURST))
            .when(c < F.lit(lo), F.lit(SUSTAINED))
            .otherwise(F.lit(INTERMEDIATE)))


def concentration_group(col: Column | str, groups=CONC_GROUPS) -> Column:
    """Right-closed bins of polymer concentration; NULL outside every bin."""
    c = _c(col)
    expr = None
    for lo, hi, label in groups:
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def batch_month(date_col: Column | str) -> Column:
    return F.date_format(_c(date_col), "yyyy-MM")


def batch_quarter(date_col: Column | str) -> Column:
    d = _c(date_col)
    return F.concat(F.date_format(d, "yyyy"), F.lit("Q"), F.quarter(d).cast("string"))


def parse_iso_date(text: Column | str) -> Column:
    """A real calendar date written YYYY-MM-DD (outer white space ignored), else NULL."""
    t = F.btrim(_c(text), F.lit(" \t\n\x0B\f\r"))
    # Texts of this form need no date pattern, which would take most of the time of reading batches; there is no year 0.
    return F.when(t.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))


def parse_load_time(text: Column | str) -> Column:
    """Load-time text ``YYYY-MM-DD HH:MM:SS`` as a timestamp without time zone."""
    return F.to_timestamp_ntz(_c(text), F.lit("yyyy-MM-dd HH:mm:ss"))


def double_text(col: Column | str) -> Column:
    """A double as the shortest decimal that reads back as the same number,
    with at least one digit after the point ('10.0', '1.5')."""
    c = _c(col)
    s = c.cast("string")
    # Spark prints the shortest round-trip form; large or tiny magnitudes use
    # scientific notation, which is kept as it reads back exactly.
    return F.when(c.isNull(), F.lit(None)).when(
        s.contains(".") | s.contains("E") | s.contains("e") | s.isin("NaN", "Infinity", "-Infinity"), s
    ).otherwise(F.concat(s, F.lit(".0")))


def plain_double_text(col: Column | str) -> Column:
    """Like ``double_text``, with tiny and large numbers written out ('0.00031'), down to 18 decimals."""
    text = double_text(col)
    digits = text.try_cast("decimal(38,18)").cast("string")
    return F.when(text.contains("E"), F.coalesce(F.regexp_replace(digits, r"(\.[0-9]+?)0+$", "$1"), text)).otherwise(text)
