"""Per-batch release series: ordering, monotonic repair, schedules, models and fits.

A few batches are probed densely (the reference batch holds about a tenth
of all readings), so nothing here puts a whole batch series in one task:

* positions and running maxima use a range-partitioned sort, per-chunk
  results and a small table of chunk carries (a distributed prefix scan);
* the bumped repair, where each value depends on the one before it, first
  finds where each chunk leads from any value, then repairs all chunks at once;
* the kinetic fit pre-aggregates readings to one row per (polymer, hour,
  concentration) before the per-polymer solver runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from releaselab.functions.labels import TIME_GRID
from releaselab.functions.stats import dealt_in_order
from releaselab.session import checkpoint_dir

ORDER = ("time_point_hours", "measurement_id")


def _chunked(df: DataFrame, group: str, order: tuple[str, ...]) -> DataFrame:
    """Rows dealt to range chunks by (group, order), with the chunk's id."""
    return dealt_in_order(df, [F.col(c) for c in (group, *order)])


def positions_in_group(df: DataFrame, group: str, order: tuple[str, ...] = ORDER,
                       name: str = "position") -> DataFrame:
    """Positions 1..n within each group in ``order``, without one task per group.

    Rows are range-partitioned on (group, order), so a hot group spans many
    chunks; each chunk numbers its rows and adds the count of the group's
    rows in earlier chunks (from a small per-chunk count table).
    """
    c = _chunked(df, group, order)
    local = F.row_number().over(Window.partitionBy("__chunk", group).orderBy(*order))
    c = c.withColumn("__local", local)
    counts = c.groupBy(group, "__chunk").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    return (c.join(offsets, [group, "__chunk"])
            .withColumn(name, (F.col("__off") + F.col("__local")).cast("bigint"))
            .drop("__chunk", "__local", "__off"))


def batch_profile(readings: DataFrame, batch_id: int = 1) -> DataFrame:
    """One batch's accepted series in time order (position by hours, then reading id)."""
    one = readings.where(F.col("batch_id") == batch_id).select(
        "batch_id", "measurement_id", "time_point_hours", "cumulative_release_pct")
    return positions_in_group(one, "batch_id").select(
        "measurement_id", "position", "time_point_hours", "cumulative_release_pct")


def batch_release_times(measurements: DataFrame, levels: tuple[int, ...] = (50, 80), until: float = 48.0) -> DataFrame:
    """Per batch: the first hour at which its curve reaches each level, and its dissolution efficiency.

    The curve joins a batch's readings by straight lines. The efficiency is the area
    under it from hour 0 to ``until``, divided by ``until``; batches without a reading
    at both ends have none. Each chunk of readings takes the last reading of the
    chunk before it, so a densely probed batch spreads over many tasks.
    """
    v, h = F.col("cumulative_release_pct"), F.col("time_point_hours")
    rows = _chunked(measurements.select("batch_id", "time_point_hours", "cumulative_release_pct"), "batch_id", ORDER[:1])
    reading = F.struct(h.alias("h"), v.alias("v"))
    last = rows.groupBy("batch_id", "__chunk").agg(F.max(reading).alias("last"))
    chunks = Window.partitionBy("batch_id").orderBy("__chunk")
    before = last.select("batch_id", "__chunk", F.lag("last").over(chunks).alias("before"))
    inside = Window.partitionBy("batch_id", "__chunk").orderBy("time_point_hours")
    rows = (rows.withColumn("own", F.lag(reading).over(inside)).join(before, ["batch_id", "__chunk"])
            .withColumn("p", F.coalesce("own", "before")))
    ph, pv = F.col("p.h"), F.col("p.v")

    def reached(level: int):
        crossing = F.least(h, ph + (level - pv) / (v - pv) * (h - ph))
        return F.min(F.when(v >= level, F.when(pv < level, crossing).otherwise(h)))

    area = F.sum(F.when(h <= until, (h - ph) * (v + pv) / 2))
    whole = F.max(h == 0) & F.max(h == until)
    return rows.groupBy("batch_id").agg(
        *[reached(level).alias(f"t{level}_hours") for level in levels], F.when(whole, area / until).alias("efficiency_pct"))


def repair_monotonic(readings: DataFrame) -> DataFrame:
    """Raise each dip to the running maximum of its batch; flag changed readings.

    Distributed prefix maximum: running max inside each range chunk, plus the
    maximum of the batch's earlier chunks (a small carry table).
    """
    v = "cumulative_release_pct"
    c = _chunked(readings.select("measurement_id", "batch_id", "time_point_hours", v), "batch_id", ORDER)
    w = (Window.partitionBy("__chunk", "batch_id").orderBy(*ORDER)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    c = c.withColumn("__run", F.max(v).over(w))
    chunk_max = c.groupBy("batch_id", "__chunk").agg(F.max(v).alias("__m"))
    wc = Window.partitionBy("batch_id").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.withColumn("__carry", F.max("__m").over(wc)).drop("__m")
    out = c.join(carry, ["batch_id", "__chunk"])
    repaired = F.greatest(F.col("__run"), F.coalesce(F.col("__carry"), F.col("__run")))
    return out.select("measurement_id", "batch_id", "time_point_hours", v,
                      repaired.alias("repaired_pct"),
                      (repaired != F.col(v)).alias("changed"))


_BUMP_SCHEMA = T.StructType([
    T.StructField("measurement_id", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("time_point_hours", T.DoubleType()), T.StructField("cumulative_release_pct", T.DoubleType()),
    T.StructField("repaired_pct", T.DoubleType()), T.StructField("changed", T.BooleanType()),
])

_UNITS = 10 ** 6  # exact decimal arithmetic in millionths


def _lifted(previous, bump: int, cap: int):
    """The previous repaired value plus the bump, rounded half away from zero to 2 dp (10,000 millionths) and capped."""
    return np.minimum(cap, (previous + bump + 5_000) // 10_000 * 10_000)


def _repaired(values: list[int], previous: int | None, bump: int, cap: int) -> list[int]:
    """The recurrence over a batch's next values; ``previous`` is None at the start of a batch."""
    out = []
    for x in values:
        if previous is None or x >= previous:
            previous = x
        else:
            previous = min(cap, (previous + bump + 5_000) // 10_000 * 10_000)
        out.append(previous)
    return out


def _units(pdf: pd.DataFrame) -> np.ndarray:
    return np.rint(pdf["cumulative_release_pct"].to_numpy() * _UNITS).astype(np.int64)


def _batch_runs(ids: np.ndarray) -> list[tuple[int, int]]:
    """First and next-to-last row of each run of equal batch ids."""
    edges = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
    return list(zip(edges, edges[1:]))


class _Outcomes:
    """Where a stretch of one batch's readings leads, for every value that may come before it.

    After the first reading, the repaired value is the reading itself or a lifted
    value, which has 2 dp, so these are all cases (the reading comes first). Cases
    soon meet: each reading takes up all those below it, and lifted ones end at the cap.
    """

    def __init__(self, batch_id: int, first: int, goes_on: bool, bump: int, cap: int):
        self.batch_id, self.first, self.bump, self.cap = batch_id, first, bump, cap
        lifted = _lifted_values(cap) if goes_on else []
        self.values = np.array([first, *lifted], np.int64)
        self.case = np.arange(len(self.values))

    def follow(self, readings: np.ndarray) -> None:
        for start in range(0, len(readings), 512):
            stretch = readings[start:start + 512].tolist()
            if len(self.values) == 1:
                self.values[0] = _repaired(stretch, int(self.values[0]), self.bump, self.cap)[-1]
                continue
            for x in stretch:
                self.values = np.where(x >= self.values, x, _lifted(self.values, self.bump, self.cap))
            self.values, merged = np.unique(self.values, return_inverse=True)
            self.case = merged[self.case]

    def row(self, chunk: int) -> tuple:
        """The cases in runs of equal outcome: the first case of each run, and its outcome."""
        ends = self.values[self.case]
        starts = np.concatenate([[0], np.flatnonzero(np.diff(ends)) + 1])
        return self.batch_id, chunk, self.first, starts.tolist(), ends[starts].tolist()


def _lifted_values(cap: int) -> np.ndarray:
    return np.append(np.arange(0, cap, 10_000), cap)


def _values_before_chunks(chunks: DataFrame, bump: int, cap: int) -> dict[int, int]:
    """The repaired value before each chunk whose first batch began in an earlier chunk.

    Only the first and the last batch of a chunk can reach over its ends. Each passes
    on its outcomes, which are then chained per batch. One number per chunk returns.
    """
    def ends(batches):
        chunk, first, last = None, None, None
        for pdf in batches:
            if pdf.empty:
                continue
            ids, values = pdf["batch_id"].to_numpy(), _units(pdf)
            runs = _batch_runs(ids)
            for start, end in sorted({runs[0], runs[-1]}):
                known = next((o for o in (first, last) if o and o.batch_id == ids[start]), None)
                if known:
                    known.follow(values[start:end])
                elif first is None and start == 0:
                    chunk = int(pdf["__chunk"].iloc[0])
                    first = _Outcomes(int(ids[0]), int(values[0]), True, bump, cap)
                    first.follow(values[1:end])
                elif end == len(ids):
                    last = _Outcomes(int(ids[start]), int(values[start]), False, bump, cap)
                    last.follow(values[start + 1:end])
        rows = [o.row(chunk) for o in (first, last) if o]
        yield pd.DataFrame(rows, columns=["batch_id", "chunk", "first", "cases", "outcomes"])

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        before, found = None, []
        for row in pdf.sort_values("chunk").itertuples(index=False):
            if before is not None:
                found.append((row.chunk, before))
            kept = before is None or row.first >= before
            case = 0 if kept else 1 + np.searchsorted(_lifted_values(cap), _lifted(before, bump, cap))
            before = int(row.outcomes[np.searchsorted(row.cases, case, side="right") - 1])
        return pd.DataFrame(found, columns=["chunk", "before"])

    outcomes = chunks.select("batch_id", "cumulative_release_pct", "__chunk").mapInPandas(
        ends, "batch_id long, chunk int, first long, cases array<long>, outcomes array<long>")
    return {r.chunk: r.before for r in outcomes.groupBy("batch_id").applyInPandas(chain, "chunk int, before long").collect()}


def repair_monotonic_bumped(readings: DataFrame, bump: float = 0.3, cap: float = 100.0) -> DataFrame:
    """Lift each dip to the previous repaired value plus ``bump`` (2 dp, half away from zero, capped).

    Every value depends on the one before it, yet a long batch is spread over
    range-partitioned chunks: a first pass finds where each chunk leads from any
    value before it, which gives the value that each chunk starts from.
    """
    bump_units, cap_units = int(round(bump * _UNITS)), int(round(cap * _UNITS))
    chunks = (_chunked(readings.select("measurement_id", "batch_id", "time_point_hours", "cumulative_release_pct"), "batch_id", ORDER)
              .sortWithinPartitions("batch_id", *ORDER))
    before = _values_before_chunks(chunks, bump_units, cap_units)

    def repair(batches):
        batch_id, previous = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            ids, values = pdf["batch_id"].to_numpy(), _units(pdf)
            if batch_id is None:
                batch_id, previous = ids[0], before.get(int(pdf["__chunk"].iloc[0]))
            out = []
            for start, end in _batch_runs(ids):
                out += _repaired(values[start:end].tolist(), previous if ids[start] == batch_id else None, bump_units, cap_units)
                batch_id, previous = ids[start], out[-1]
            yield pdf.drop(columns="__chunk").assign(repaired_pct=np.array(out) / _UNITS, changed=np.array(out) != values)

    return chunks.mapInPandas(repair, _BUMP_SCHEMA)


def measurement_schedule(clean_batches: DataFrame, clean_readings: DataFrame, grid=TIME_GRID) -> DataFrame:
    """Every valid batch x grid hour, with how many clean readings fall on it."""
    expected = clean_batches.where(F.col("is_valid")).select(
        "batch_id", F.explode(F.array(*[F.lit(h).cast("bigint") for h in grid])).alias("time_point_hours"))
    counts = (clean_readings.where(F.col("time_point_hours").isin(list(grid)))
              .groupBy("batch_id", "time_point_hours").agg(F.count(F.lit(1)).alias("reading_count")))
    return (expected.join(counts, ["batch_id", "time_point_hours"], "left")
            .select("batch_id", "time_point_hours",
                    F.coalesce(F.col("reading_count"), F.lit(0)).cast("bigint").alias("reading_count"))
            .withColumn("has_reading", F.col("reading_count") > 0))


def _rate(k, conc):
    return F.greatest(F.lit(0.04), k * (F.lit(1.0) - F.lit(0.012) * (conc - F.lit(5.0))))


def model_residuals(vm: DataFrame, params: DataFrame) -> DataFrame:
    """Score valid readings (hours > 0) against the polymer's nominal Weibull-type curve."""
    t, c = F.col("time_point_hours"), F.col("polymer_conc_pct")
    expected = F.col("plateau_pct") * (F.lit(1.0) - F.exp(-_rate(F.col("rate_k"), c) * F.pow(t, F.col("exponent_n"))))
    clamped = F.when(expected.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(100.0), expected)))
    return (vm.where(t > 0).join(params, "polymer_id")
            .select("measurement_id", "polymer_id", "time_point_hours", "cumulative_release_pct",
                    clamped.alias("expected_pct"))
            .withColumn("residual", F.col("cumulative_release_pct") - F.col("expected_pct")))


def late_readings(readings: DataFrame, clean_batches: DataFrame, allowed_days: float = 7.0) -> DataFrame:
    """Accepted readings loaded later than taken time (batch day 00:00 + hours) plus the allowance."""
    b = clean_batches.select("batch_id", "batch_date")
    r = readings.select("measurement_id", "batch_id", "time_point_hours",
                        F.to_timestamp_ntz(F.col("created_at"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("created_at"))
    j = r.join(b, "batch_id")
    # Microseconds since the batch day began, counted without a time zone, so
    # that clock changes of the session's zone don't shift them.
    taken_us = F.round(F.col("time_point_hours") * F.lit(3_600_000_000.0)).cast("bigint")
    clock = F.hour("created_at") * 3600 + F.minute("created_at") * 60 + F.second("created_at")
    created_us = (F.datediff(F.col("created_at").cast("date"), F.col("batch_date")).cast("bigint") * 86_400 + clock) * 1_000_000
    seconds = (taken_us.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    taken_at = F.col("batch_date").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    limit_us = int(allowed_days * 86_400_000_000)
    return (j.where(created_us > taken_us + F.lit(limit_us))
            .select("measurement_id", "batch_id", taken_at.alias("taken_at"), "created_at",
                    ((created_us - taken_us) / F.lit(3_600_000_000.0)).alias("delay_hours")))


def assign_measurement_ids(readings: DataFrame, start_after: int = 0) -> DataFrame:
    """New ids, distinct and strictly increasing with (created_at, measurement_id), above ``start_after``.

    A global range-partitioned sort followed by ``monotonically_increasing_id``:
    partition index in the high bits, row index in the low bits, so ids
    increase with the sort order; gaps are allowed.
    """
    ordered = readings.select("measurement_id", "created_at").orderBy("created_at", "measurement_id")
    return ordered.select("measurement_id",
                          (F.lit(start_after + 1).cast("bigint") + F.monotonically_increasing_id()).alias("new_id"))


# -- kinetic fit --------------------------------------------------------------------------------

K_BOUNDS, N_BOUNDS, P_BOUNDS = (0.001, 2.0), (0.1, 1.5), (1.0, 100.0)
GRID_K, GRID_N = 96, 57      # global grid: log-spaced rates x evenly spaced exponents
STARTS, LEVELS, SIDE = 6, 11, 11  # best global cells refined by shrinking SIDE x SIDE grids
CHUNK_POINTS = 4096          # design points per chunk handed to one Python call

_PARTIAL_SCHEMA = T.StructType([
    T.StructField("polymer_name", T.StringType()), T.StructField("sfy", T.ArrayType(T.DoubleType())),
    T.StructField("sff", T.ArrayType(T.DoubleType())),
])


def _partial_sums(batches):
    """For each (polymer, chunk of design points, candidate list): per-candidate sums
    of f*y and f*f*count, where f is the model curve without its plateau."""
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            t, c = np.asarray(row.t, float), np.asarray(row.c, float)
            n, sy = np.asarray(row.n, float), np.asarray(row.sy, float)
            ck, cn = np.asarray(row.ck, float), np.asarray(row.cn, float)
            logt, scale = np.log(t), 1.0 - 0.012 * (c - 5.0)
            sfy, sff = np.empty(ck.size), np.empty(ck.size)
            for i in range(0, ck.size, 256):
                kp = np.maximum(0.04, ck[i:i + 256, None] * scale[None, :])
                f = 1.0 - np.exp(-kp * np.exp(cn[i:i + 256, None] * logt[None, :]))
                sfy[i:i + 256] = (f * sy[None, :]).sum(axis=1)
                sff[i:i + 256] = (f * f * n[None, :]).sum(axis=1)
            out.append((row.polymer_name, sfy.tolist(), sff.tolist()))
        yield pd.DataFrame(out, columns=["polymer_name", "sfy", "sff"])


def _score(chunks: DataFrame, cands: DataFrame, totals: DataFrame) -> DataFrame:
    """SSE of every candidate: (polymer_name, start, k, n, sse, p) per candidate.

    ``cands`` has one row per polymer with equal-length arrays ck, cn, cs
    (rate, exponent, start). Each chunk computes partial sums for all of its
    polymer's candidates; the sums are added per candidate on Spark, so a
    polymer with most of the design points is spread over many tasks.
    """
    # Few bytes but much arithmetic: an explicit partition count (which
    # adaptive execution does not coalesce) keeps the chunks on separate cores.
    slots = chunks.sparkSession.sparkContext.defaultParallelism
    partial = (chunks.join(cands, "polymer_name")
               .repartition(slots, "polymer_name", "chunk")
               .select("polymer_name", "t", "c", "n", "sy", "ck", "cn")
               .mapInPandas(_partial_sums, _PARTIAL_SCHEMA))
    sums = (partial.select("polymer_name", F.posexplode(F.arrays_zip("sfy", "sff")).alias("i", "v"))
            .groupBy("polymer_name", "i").agg(F.sum("v.sfy").alias("sfy"), F.sum("v.sff").alias("sff")))
    meta = cands.select("polymer_name", F.posexplode(F.arrays_zip("ck", "cn", "cs")).alias("i", "m"))
    p = F.least(F.greatest(F.when(F.col("sff") > 0, F.col("sfy") / F.col("sff")).otherwise(F.lit(P_BOUNDS[0])),
                           F.lit(P_BOUNDS[0])), F.lit(P_BOUNDS[1]))
    return (sums.join(meta, ["polymer_name", "i"]).join(totals, "polymer_name")
            .withColumn("p", p)
            .select("polymer_name", F.col("m.cs").alias("start"), F.col("m.ck").alias("k"),
                    F.col("m.cn").alias("n"), "p",
                    (F.col("syy") - 2 * F.col("p") * F.col("sfy") + F.col("p") * F.col("p") * F.col("sff"))
                    .alias("sse")))


def fit_release_kinetics(vm: DataFrame, min_points: int = 3) -> DataFrame:
    """Per polymer with at least ``min_points`` readings at hours > 0: fitted (k, n, plateau) and SSE.

    Least squares of plateau x (1 - exp(-k' t^n)), k' = max(0.04, k (1 - 0.012 (c - 5))).
    For fixed (k, n) the best plateau is a clamped closed form, so the search
    is over (k, n): a global grid, then shrinking grids around each of its
    best cells, so a fit is not caught in the first basin it finds. Readings
    are summed per (polymer, hour, concentration) design point and packed
    into chunks of bounded size; every search level is one distributed pass
    over the chunks, and the returned SSE is exact for the returned parameters.
    """
    spark = vm.sparkSession
    checkpoint_dir(spark)
    v = F.col("cumulative_release_pct")
    pts = (vm.where(F.col("time_point_hours") > 0)
           .groupBy("polymer_name", F.col("time_point_hours").alias("t"), F.col("polymer_conc_pct").alias("c"))
           .agg(F.count(v).alias("n"), F.sum(v).alias("sy"), F.sum(v * v).alias("syy")))
    totals = (pts.groupBy("polymer_name").agg(F.sum("n").alias("point_count"), F.sum("syy").alias("syy"),
                                              F.count(F.lit(1)).alias("__d"))
              .where(F.col("point_count") >= min_points))
    chunk_count = F.ceil(F.col("__d") / F.lit(CHUNK_POINTS))
    chunks = (pts.join(totals.select("polymer_name", "__d"), "polymer_name")
              .withColumn("chunk", F.pmod(F.xxhash64("t", "c"), chunk_count))
              .groupBy("polymer_name", "chunk")
              .agg(F.collect_list("t").alias("t"), F.collect_list("c").alias("c"),
                   F.collect_list("n").alias("n"), F.collect_list("sy").alias("sy"))
              .checkpoint())
    totals = totals.select("polymer_name", "point_count", "syy").checkpoint()

    # Global grid, the same for every polymer.
    i = F.sequence(F.lit(0), F.lit(GRID_K * GRID_N - 1))
    k_of = lambda x: F.lit(K_BOUNDS[0]) * F.pow(F.lit(K_BOUNDS[1] / K_BOUNDS[0]),
                                                 F.floor(x / GRID_N) / F.lit(GRID_K - 1))
    n_of = lambda x: F.lit(N_BOUNDS[0]) + (x % GRID_N) * F.lit((N_BOUNDS[1] - N_BOUNDS[0]) / (GRID_N - 1))
    grid = totals.select("polymer_name", F.transform(i, k_of).alias("ck"), F.transform(i, n_of).alias("cn"),
                         F.transform(i, lambda x: x).alias("cs"))
    scored = _score(chunks, grid, totals)
    # The best cells start local searches bounded by their neighbouring grid lines.
    k_step = (K_BOUNDS[1] / K_BOUNDS[0]) ** (1.0 / (GRID_K - 1))
    n_step = (N_BOUNDS[1] - N_BOUNDS[0]) / (GRID_N - 1)
    rank = F.row_number().over(Window.partitionBy("polymer_name").orderBy("sse", "k", "n"))
    state = (scored.withColumn("__r", rank).where(F.col("__r") <= STARTS)
             .select("polymer_name", F.col("__r").alias("start"), "k", "n", "p", "sse",
                     F.greatest(F.col("k") / k_step, F.lit(K_BOUNDS[0])).alias("k_lo"),
                     F.least(F.col("k") * k_step, F.lit(K_BOUNDS[1])).alias("k_hi"),
                     F.greatest(F.col("n") - n_step, F.lit(N_BOUNDS[0])).alias("n_lo"),
                     F.least(F.col("n") + n_step, F.lit(N_BOUNDS[1])).alias("n_hi"))
             .checkpoint())

    j = F.sequence(F.lit(0), F.lit(SIDE * SIDE - 1))
    last = SIDE - 1
    for _ in range(LEVELS):
        local = state.select(
            "polymer_name", "start",
            F.transform(j, lambda x: F.col("k_lo") + F.floor(x / SIDE) * (F.col("k_hi") - F.col("k_lo")) / last)
            .alias("ck"),
            F.transform(j, lambda x: F.col("n_lo") + (x % SIDE) * (F.col("n_hi") - F.col("n_lo")) / last)
            .alias("cn"),
            F.array_repeat(F.col("start"), SIDE * SIDE).alias("cs"))
        cands = local.groupBy("polymer_name").agg(
            F.flatten(F.collect_list("ck")).alias("ck"), F.flatten(F.collect_list("cn")).alias("cn"),
            F.flatten(F.collect_list("cs")).alias("cs"))
        best = (_score(chunks, cands, totals).groupBy("polymer_name", "start")
                .agg(F.min_by(F.struct("k", "n", "p", "sse"), F.struct("sse", "k", "n")).alias("b")))
        better = F.col("b.sse") < F.col("sse")
        dk, dn = (F.col("k_hi") - F.col("k_lo")) / last, (F.col("n_hi") - F.col("n_lo")) / last
        nk = F.when(better, F.col("b.k")).otherwise(F.col("k"))
        nn = F.when(better, F.col("b.n")).otherwise(F.col("n"))
        state = (state.join(best, ["polymer_name", "start"])
                 .select("polymer_name", "start", nk.alias("k"), nn.alias("n"),
                         F.when(better, F.col("b.p")).otherwise(F.col("p")).alias("p"),
                         F.when(better, F.col("b.sse")).otherwise(F.col("sse")).alias("sse"),
                         F.greatest(nk - dk, F.lit(K_BOUNDS[0])).alias("k_lo"),
                         F.least(nk + dk, F.lit(K_BOUNDS[1])).alias("k_hi"),
                         F.greatest(nn - dn, F.lit(N_BOUNDS[0])).alias("n_lo"),
                         F.least(nn + dn, F.lit(N_BOUNDS[1])).alias("n_hi"))
                 .checkpoint())

    winner = state.groupBy("polymer_name").agg(F.min_by(F.struct("k", "n", "p", "sse"),
                                                         F.struct("sse", "start")).alias("w"))
    return winner.join(totals, "polymer_name").select(
        "polymer_name", F.col("w.k").alias("rate_k"), F.col("w.n").alias("exponent_n"),
        F.col("w.p").alias("plateau_pct"), F.greatest(F.col("w.sse"), F.lit(0.0)).alias("sse"),
        F.col("point_count").cast("bigint").alias("point_count"))


# -- bootstrap band -------------------------------------------------------------------------------

REPLICATE_SETS = 10  # the band averages the quantiles of this many sets of replicates
_SLICES = 8          # tasks that share one polymer's readings
_SUMS = ("sw", "swx", "swy", "swxx", "swxy")
_SUM_SCHEMA = "polymer_name string, slice int, " + ", ".join(f"{s} array<double>" for s in _SUMS)
_BAND_SCHEMA = "polymer_name string, polymer_conc_pct double, lower double, upper double"


def _weighted_sums(seed: int, replicates: int):
    """Adds up one slice's least-squares sums for every replicate.

    n equal readings with independent Poisson(1) weights weigh Poisson(n)
    together, so each distinct reading takes one draw per replicate.
    """
    def sums(key, cells):
        totals = np.zeros((len(_SUMS), replicates))
        for x, y, n, h in cells.sort_values(["x", "y"])[["x", "y", "n", "h"]].itertuples(index=False):
            w = np.random.default_rng([seed, int(h) & (2 ** 64 - 1)]).poisson(n, replicates)
            for total, factor in zip(totals, (1.0, x, y, x * x, x * y)):
                total += w * factor
        return pd.DataFrame([(*key, *totals.tolist())], columns=["polymer_name", "slice", *_SUMS])
    return sums


def _band(level: float, sets: int):
    """Fits a line per replicate and takes the quantiles of its values at each concentration."""
    def bounds(key, slices, levels):
        if slices.empty:
            return pd.DataFrame({"polymer_name": [], "polymer_conc_pct": [], "lower": [], "upper": []})
        slices = slices.sort_values("slice")
        sw, swx, swy, swxx, swxy = (np.stack(slices[c].to_list()).sum(axis=0) for c in _SUMS)
        with np.errstate(divide="ignore", invalid="ignore"):
            sxx = swxx - swx * swx / sw
            slope = (swxy - swx * swy / sw) / sxx
            start = (swy - slope * swx) / sw
        fits = np.arange(sw.size) % sets
        usable = (sw > 0) & (sxx > 1e-9 * np.maximum(swxx, 1.0))
        tails = [(1 - level) / 2, (1 + level) / 2]
        rows = []
        for conc in np.sort(levels["polymer_conc_pct"].to_numpy()):
            value = start + slope * conc
            found = [np.quantile(value[usable & (fits == i)], tails) for i in range(sets) if (usable & (fits == i)).any()]
            rows.append((key[0], conc, *(np.mean(found, axis=0) if found else (np.nan, np.nan))))
        return pd.DataFrame(rows, columns=["polymer_name", "polymer_conc_pct", "lower", "upper"])
    return bounds


def trendline_confidence_band(e: DataFrame, level: float = 0.95, replicates: int = 1000,
                              seed: int = 7) -> DataFrame:
    """Seeded Poisson-bootstrap band around each polymer's concentration trend line.

    Each replicate weights every reading by an independent Poisson(1) count and
    refits the line. Equal readings are counted first; releases are recorded with
    2 decimals, so the work stops growing once most values occur. The bounds are
    means over REPLICATE_SETS sets of ``replicates`` replicates each, which keeps
    the sampling error of the tail quantiles near 1% of the band's half-width.
    """
    x, y = "polymer_conc_pct", "cumulative_release_pct"
    base = e.where(F.col("polymer_name").isNotNull() & F.col(x).isNotNull() & F.col(y).isNotNull())
    line = base.groupBy("polymer_name").agg(
        F.countDistinct(x).alias("__levels"), F.regr_slope(y, x).alias("__b"),
        F.regr_intercept(y, x).alias("__a")).where(F.col("__levels") >= 3)
    h = F.xxhash64("polymer_name", "x", "y")
    cells = (base.groupBy("polymer_name", F.col(x).alias("x"), F.col(y).alias("y")).agg(F.count(F.lit(1)).alias("n"))
             .join(line.select("polymer_name"), "polymer_name", "left_semi")
             .withColumn("h", h).withColumn("slice", F.pmod("h", F.lit(_SLICES)).cast("int")))
    # Few rows but much arithmetic: an explicit partition count, which adaptive
    # execution does not merge, keeps the slices on separate cores.
    slots = e.sparkSession.sparkContext.defaultParallelism * 2
    sums = (cells.repartition(slots, "polymer_name", "slice").groupBy("polymer_name", "slice")
            .applyInPandas(_weighted_sums(seed, replicates * REPLICATE_SETS), _SUM_SCHEMA))
    levels = base.select("polymer_name", x).distinct().join(line.select("polymer_name"), "polymer_name", "left_semi")
    band = (sums.groupBy("polymer_name").cogroup(levels.groupBy("polymer_name"))
            .applyInPandas(_band(level, REPLICATE_SETS), _BAND_SCHEMA))
    return band.join(line, "polymer_name").select(
        "polymer_name", x, (F.col("__a") + F.col("__b") * F.col(x)).alias("fitted"), "lower", "upper")
