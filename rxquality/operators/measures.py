"""Member-level measure results.

All measures take curated inputs and a list of measurement years, and group by
``(member_id, measurement_year)`` rather than looping over years, so one pass
over the claims serves every year.  Every denominator requires enrollment for
the whole year (start on or before January 1, end NULL or on or after
December 31), with members curated as of December 31 of the year.

The measure logic is illustrative, not an official specification.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio_half_up
from ..functions.text import clean_text

HRM = "HRM_V1"
PDC_STATIN, PDC_RASA, PDC_DIAB = "PDC_STATIN", "PDC_RASA", "PDC_DIAB"
SUPD = "SUPD_V1"
DDI = "DDI_WARFARIN_NSAID"
CMR = "CMR_V1"
PDC_CODES = (PDC_STATIN, PDC_RASA, PDC_DIAB)
ALL_CODES = (HRM, PDC_STATIN, PDC_RASA, PDC_DIAB, SUPD, DDI, CMR)

# Therapeutic classes on each adherence list (all drugs of a list are pooled).
PDC_LISTS: dict[str, tuple[str, ...]] = {
    PDC_STATIN: ("STATIN",),
    PDC_RASA: ("ACE_INHIBITOR", "ARB"),
    PDC_DIAB: ("BIGUANIDE", "SULFONYLUREA"),
}
DIABETES_CLASSES = ("BIGUANIDE", "SULFONYLUREA", "INSULIN")
STATIN_CLASS = "STATIN"
ANTICOAGULANT_CLASS = "ANTICOAGULANT"
NSAID_CLASS = "NSAID"

# Rating direction when no definition says otherwise.
DEFAULT_DIRECTION = {HRM: "LOWER_IS_BETTER", DDI: "LOWER_IS_BETTER"}
DEFAULT_PDC_THRESHOLD = "0.800"

DEFAULT_YEARS = (2022, 2023, 2024)


def pdc_list_code(therapeutic_class, lists: dict[str, tuple[str, ...]] = PDC_LISTS) -> Column:
    """The adherence list a class belongs to, as a CASE expression (lists are disjoint)."""
    c = F.col(therapeutic_class) if isinstance(therapeutic_class, str) else therapeutic_class
    expr = None
    for code, classes in lists.items():
        cond = c.isin(*classes)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def _year_bounds(year: Column):
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    next_jan1 = F.make_date(year + 1, F.lit(1), F.lit(1))
    return jan1, next_jan1, F.datediff(next_jan1, jan1)


def _in_years(df: DataFrame, years) -> DataFrame:
    return df.filter(F.col("measurement_year").isin(*[int(y) for y in years]))


def full_year_members(members_y: DataFrame) -> DataFrame:
    """Members enrolled for the whole year.  Joins deal them out with the other side: a compressed
    table of members looks small, but would fill every task's memory if it were sent whole."""
    return members_y.filter(F.col("enrolled_full_year")).select(
        "member_id", "measurement_year", "contract_id", "plan_id", "birth_year").hint("merge")


# ---------------------------------------------------------------- HRM

def member_year_claim_stats(claims: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """One pass over the claims: per member and year, what HRM and SUPD need.

    The different diabetes fill dates are counted as bits, one for each day of the
    year in six numbers, so every aggregate has a fixed size and is combined before
    the shuffle.
    """
    cls = F.col("therapeutic_class")
    day = F.dayofyear("fill_date") - 1
    words = [F.bit_or(F.when(cls.isin(*DIABETES_CLASSES) & (F.floor(day / 64) == k),
                             F.call_function("shiftleft", F.lit(1).cast("long"), day % 64))) for k in range(6)]
    dates = reduce(Column.__add__, [F.coalesce(F.bit_count(w), F.lit(0)) for w in words])
    return (_in_years(claims, years).groupBy("member_id", "measurement_year")
            .agg(F.count_if(F.col("is_high_risk_elderly") == F.lit(True))
                 .alias("high_risk_fill_count"), dates.cast("long").alias("diabetes_fill_dates"),
                 F.max(F.coalesce(cls == STATIN_CLASS, F.lit(False))).alias("statin_fill")))


def hrm_measure(members_y: DataFrame, claims: DataFrame, years=DEFAULT_YEARS,
                stats: DataFrame | None = None) -> DataFrame:
    """High-risk medication in members aged 65 or more.  Lower is better."""
    stats = member_year_claim_stats(claims, years) if stats is None else stats
    denom = full_year_members(members_y).filter(
        (F.col("measurement_year") - F.col("birth_year")) >= 65)
    count = F.coalesce(F.col("high_risk_fill_count"), F.lit(0)).cast("long")
    return (denom.join(stats.select("member_id", "measurement_year", "high_risk_fill_count"),
                       ["member_id", "measurement_year"], "left")
            .select("member_id", "contract_id", "measurement_year",
                    count.alias("high_risk_fill_count"), (count > 0).alias("in_numerator")))


# ---------------------------------------------------------------- PDC

def list_fills(claims: DataFrame, years=DEFAULT_YEARS,
               lists: dict[str, tuple[str, ...]] = PDC_LISTS) -> DataFrame:
    """Claims on an adherence list, tagged with the list's measure code."""
    return (_in_years(claims, years)
            .withColumn("measure_code", pdc_list_code("therapeutic_class", lists))
            .filter(F.col("measure_code").isNotNull()))


def shifted_supplies(claims: DataFrame, years=DEFAULT_YEARS,
                     lists: dict[str, tuple[str, ...]] = PDC_LISTS) -> DataFrame:
    """Each list fill with its shifted supply, as day numbers of its year.

    Sequential shifting ``end[i] = max(end[i-1], fill[i]) + supply[i]`` has the
    closed form ``end[i] = S[i] + M[i]`` with ``S`` the running supply and
    ``M[i] = max_{j<=i} g[j]``, ``g[j] = fill[j] - S[j] + supply[j]``, in the
    order (fill_date, claim_id) within a member, list and year.

    Both running values are prefix scans, computed in two levels so that no
    window ever holds a whole member's fills: a window per (member, list, year,
    fill day) scans the fills of one day, and a window over one row per day
    carries the totals of earlier days.  Returns member_id, measure_code,
    measurement_year, claim_id, fill_date, supply_start, supply_end
    (exclusive), prev_end (end of the previous shifted supply, NULL for the
    first) and days_in_year.
    """
    grp = ["member_id", "measure_code", "measurement_year"]
    fills = list_fills(claims, years, lists)
    y = F.col("measurement_year")
    jan1, _, days = _year_bounds(y)
    rows = fills.select(*grp, "claim_id", "fill_date",
                        F.col("days_supply").cast("long").alias("supply"),
                        F.datediff("fill_date", jan1).cast("long").alias("fill_day"),
                        days.alias("days_in_year"))
    # Level 1: within one fill day, in claim order.
    day_w = Window.partitionBy(*grp, "fill_day").orderBy("claim_id")
    upto = day_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = day_w.rowsBetween(Window.unboundedPreceding, -1)
    supply = F.col("supply")
    local = rows.withColumn("local_s", F.sum(supply).over(upto)) \
        .withColumn("local_g", F.col("fill_day") - F.col("local_s") + supply)
    local = local.withColumn("local_m", F.max("local_g").over(upto)) \
        .withColumn("local_m_excl", F.max("local_g").over(before))
    # Level 2: one row per fill day, scanned in day order.
    per_day = local.groupBy(*grp, "fill_day").agg(F.sum("supply").alias("day_s"),
                                                  F.max("local_g").alias("day_g"))
    earlier = Window.partitionBy(*grp).orderBy("fill_day").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_day.withColumn("carry_s", F.coalesce(F.sum("day_s").over(earlier), F.lit(0)))
    carry = carry.withColumn("m_before", F.max(F.col("day_g") - F.col("carry_s")).over(earlier))
    joined = local.join(carry.select(*grp, "fill_day", "carry_s", "m_before"),
                        [*grp, "fill_day"])
    s_i = F.col("carry_s") + F.col("local_s")
    m_i = F.greatest(F.col("m_before"), F.col("local_m") - F.col("carry_s"))
    m_excl = F.greatest(F.col("m_before"), F.col("local_m_excl") - F.col("carry_s"))
    end = s_i + m_i
    return joined.select(*grp, "claim_id", "fill_date", (end - supply).alias("supply_start"),
                         end.alias("supply_end"), (s_i - supply + m_excl).alias("prev_end"),
                         "days_in_year")


def pdc_shifted_coverage(claims: DataFrame, years=DEFAULT_YEARS,
                         lists: dict[str, tuple[str, ...]] = PDC_LISTS) -> DataFrame:
    """Covered days per member and list, shifting early refills forward.

    Supplies filled on one day follow each other without a break, so the total of each fill day is
    enough: it is summed before the shuffle, and a window holds one row for each day, never a whole
    member's fills.  The shift is the one of ``shifted_supplies``.
    """
    grp = ["member_id", "measure_code", "measurement_year"]
    jan1, _, days = _year_bounds(F.col("measurement_year"))
    per_day = (list_fills(claims, years, lists)
               .groupBy(*grp, F.datediff("fill_date", jan1).cast("long").alias("fill_day"))
               .agg(F.count("*").alias("fills"), F.sum(F.col("days_supply").cast("long")).alias("supply")))
    upto = Window.partitionBy(*grp).orderBy("fill_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (per_day.withColumn("total", F.sum("supply").over(upto))
            .withColumn("end", F.col("total") + F.max(F.col("fill_day") - F.col("total") + F.col("supply")).over(upto)))
    covered = F.greatest(F.lit(0), F.least("end", days) - (F.col("end") - F.col("supply")))
    return (ends.groupBy(*grp).agg(F.sum("fills").alias("fill_count"), F.sum(covered).cast("int").alias("covered_days"))
            .withColumn("days_in_year", days))


def adherence_gap_days(claims: DataFrame, years=DEFAULT_YEARS,
                       lists: dict[str, tuple[str, ...]] = PDC_LISTS) -> DataFrame:
    """Uncovered days and the longest uncovered run per member, list and year.

    Runs are measured on the shifted supplies: before the first supply, between
    consecutive supplies and after the last one, all within the year.  Each
    supply knows the end of the previous one, so every gap comes from one row.
    """
    s = shifted_supplies(claims, years, lists)
    d = F.col("days_in_year")
    prev_end = F.coalesce(F.col("prev_end"), F.lit(0))
    gaps = s.select("member_id", "measure_code", "measurement_year", "days_in_year",
                    F.greatest(F.lit(0), F.least("supply_start", d) - F.least(prev_end, d))
                    .alias("gap_before"),
                    F.greatest(F.lit(0), F.least("supply_end", d) - F.col("supply_start"))
                    .alias("covered"), "supply_end")
    agg = gaps.groupBy("member_id", "measure_code", "measurement_year").agg(
        F.first("days_in_year").alias("days_in_year"), F.sum("covered").alias("covered"),
        F.max("gap_before").alias("inner_gap"), F.max("supply_end").alias("last_end"))
    trailing = F.greatest(F.lit(0), d - F.least("last_end", d))
    return agg.select("member_id", "measure_code", "measurement_year",
                      F.col("covered").cast("int").alias("covered_days"),
                      (d - F.col("covered")).cast("int").alias("uncovered_days"),
                      F.greatest("inner_gap", trailing).cast("int").alias("longest_gap_days"))


def adherence_recovery_targets(members_y: DataFrame, claims: DataFrame, defs: DataFrame, as_of: dt.date,
                               lists: dict[str, tuple[str, ...]] = PDC_LISTS) -> DataFrame:
    """Which full-year members can still reach the adherence threshold in the year of ``as_of``, and the
    last day on which unbroken supply must start for that.

    Days that the shifted supplies leave open after ``as_of`` are stretches between supplies.  Taken from
    the end of the year backwards, the stretch that makes up the missing days holds the last useful day.
    """
    grp = ["member_id", "measure_code", "measurement_year"]
    days = F.col("days_in_year")
    start, end, before = (F.least(F.greatest(F.coalesce(c, F.lit(0)), F.lit(as_of.timetuple().tm_yday)), days)
                          for c in ("supply_start", "supply_end", "prev_end"))
    s = shifted_supplies(claims, [as_of.year], lists)
    total = s.groupBy(*grp).agg(
        F.first(days).alias("days_in_year"), F.max(end).alias("last_end"),
        F.sum(F.greatest(F.lit(0), F.least("supply_end", days) - F.col("supply_start"))).alias("covered_days"))
    # Open stretches: before each supply, and after the last one.
    stretches = (s.select(*grp, before.alias("a"), start.alias("b")).unionByName(
        total.select(*grp, F.col("last_end").alias("a"), days.cast("long").alias("b"))).filter("a < b"))
    # At most one stretch for every other day of the year.
    later = Window.partitionBy(*grp).orderBy(F.desc("a")).rowsBetween(Window.unboundedPreceding, -1)
    listed = (stretches.withColumn("after", F.coalesce(F.sum(F.col("b") - F.col("a")).over(later), F.lit(0)))
              .groupBy(*grp).agg(F.collect_list(F.struct("a", "b", "after")).alias("open"),
                                 F.sum(F.col("b") - F.col("a")).alias("open_days")))
    threshold = F.coalesce("pdc_threshold", F.lit(DEFAULT_PDC_THRESHOLD).cast("decimal(5,3)"))
    rows = (total.join(full_year_members(members_y), ["member_id", "measurement_year"]).join(listed, grp, "left")
            .join(current_definitions(defs).select("measure_code", "measurement_year", "pdc_threshold"),
                  ["measure_code", "measurement_year"], "left")
            .withColumns({"open_days": F.coalesce("open_days", F.lit(0)),
                          "required_days": F.ceil(threshold * days.cast("decimal(10,0)")).cast("int")}))
    short = F.col("required_days") - F.col("covered_days")
    status = F.when(short <= 0, "MET").when(short <= F.col("open_days"), "REACHABLE").otherwise("MISSED")
    last = F.filter("open", lambda x: (x["after"] < short) & (short <= x["after"] + x["b"] - x["a"]))
    day = F.get(F.transform(last, lambda x: x["b"] - (short - x["after"])), F.lit(0))
    return rows.withColumn("status", status).select(
        "member_id", "contract_id", "measure_code", F.col("covered_days").cast("int").alias("covered_days"), "required_days",
        F.col("open_days").cast("int").alias("open_days"), "status",
        F.when(F.col("status") == "REACHABLE", F.date_add(F.lit(dt.date(as_of.year, 1, 1)), day.cast("int"))).alias("refill_by"))


def pdc_simple(claims: DataFrame, years=DEFAULT_YEARS,
               lists: dict[str, tuple[str, ...]] = PDC_LISTS) -> DataFrame:
    """Supply inside the year over days in the year (overlaps count twice), capped at 1."""
    fills = list_fills(claims, years, lists)
    y = F.col("measurement_year")
    _, next_jan1, days = _year_bounds(y)
    clipped = F.least(F.col("days_supply"), F.datediff(next_jan1, "fill_date")).cast("long")
    agg = (fills.groupBy("member_id", "measure_code", "measurement_year")
           .agg(F.sum(clipped).alias("supply_days"), F.first(days).alias("_days")))
    return agg.select("member_id", "measure_code", "measurement_year", "supply_days",
                      ratio_half_up(F.least("supply_days", "_days"), "_days", 3, 5)
                      .alias("pdc_simple"))


def current_definitions(defs: DataFrame) -> DataFrame:
    """The governing definition per (measure_code, measurement_year).

    Latest effective_start_date, ties to the larger measure_version.  A
    version loaded twice is an exact copy, so any of the copies will do.
    """
    keys = ["measure_code", "measurement_year"]
    others = [c for c in defs.columns if c not in keys]
    picked = F.max_by(F.struct(*others), F.struct("effective_start_date", "measure_version"))
    return defs.groupBy(*keys).agg(picked.alias("_d")).select(*keys, "_d.*")


def pdc_measure(members_y: DataFrame, claims: DataFrame, defs: DataFrame,
                years=DEFAULT_YEARS, lists: dict[str, tuple[str, ...]] = PDC_LISTS) -> DataFrame:
    """Adherence: full-year members with a list fill; numerator at the threshold.

    The comparison ``covered >= threshold * days`` is exact decimal arithmetic,
    done before ``pdc_value`` is rounded.
    """
    coverage = pdc_shifted_coverage(claims, years, lists)
    thresholds = current_definitions(defs).select(
        "measure_code", "measurement_year",
        F.coalesce("pdc_threshold", F.lit(DEFAULT_PDC_THRESHOLD).cast("decimal(5,3)"))
        .alias("threshold"))
    denom = full_year_members(members_y).select("member_id", "measurement_year", "contract_id")
    joined = (coverage.join(denom, ["member_id", "measurement_year"])
              .join(thresholds, ["measure_code", "measurement_year"], "left"))
    threshold = F.coalesce("threshold", F.lit(DEFAULT_PDC_THRESHOLD).cast("decimal(5,3)"))
    return joined.select(
        "member_id", "contract_id", "measure_code", "measurement_year", "covered_days",
        "days_in_year",
        ratio_half_up("covered_days", "days_in_year", 3, 5).alias("pdc_value"),
        (F.col("covered_days").cast("decimal(10,0)")
         >= threshold * F.col("days_in_year").cast("decimal(10,0)")).alias("in_numerator"))


# ---------------------------------------------------------------- SUPD

def supd_measure(members_y: DataFrame, claims: DataFrame, years=DEFAULT_YEARS,
                 stats: DataFrame | None = None) -> DataFrame:
    """Statin use in persons with diabetes.  Higher is better."""
    stats = member_year_claim_stats(claims, years) if stats is None else stats
    denom = full_year_members(members_y)
    return (denom.join(stats.filter(F.col("diabetes_fill_dates") >= 2),
                       ["member_id", "measurement_year"])
            .select("member_id", "contract_id", "measurement_year", "diabetes_fill_dates",
                    F.col("statin_fill").alias("in_numerator")))


# ---------------------------------------------------------------- DDI

def overlap_counts(a: DataFrame, b: DataFrame, group_cols: list[str]) -> DataFrame:
    """For every claim of ``a`` and of ``b``, how many claims of the other side
    in the same group share a day with it.

    Supplies are half-open day ranges ``[fill_date, fill_date + days_supply)``.
    Instead of pairing claims, each claim becomes a start and an end point;
    four running counts over the points in (day, end-before-start) order give,
    for claim X, ``#other starting before X ends - #other ending on or before X
    starts``.  Cost is a sort, never the product of the two sides.  The running
    counts are computed in two levels -- within one day, then over one row per
    day -- so no window holds a whole member's points.

    Returns group columns, ``side`` ('A' or 'B'), ``claim_id``, ``overlaps``.
    """
    def points(df: DataFrame, side: str) -> DataFrame:
        base = df.select(*group_cols, "claim_id", F.col("fill_date").alias("_s"),
                         F.date_add("fill_date", F.col("days_supply").cast("int")).alias("_e"),
                         F.lit(side).alias("side"))
        # (time, order): ends sort before starts on the same day.
        return base.withColumn("_pt", F.explode(F.array(
            F.struct(F.col("_s").alias("t"), F.lit(1).alias("o"), F.lit(True).alias("is_start")),
            F.struct(F.col("_e").alias("t"), F.lit(0).alias("o"), F.lit(False).alias("is_start")),
        ))).select(*group_cols, "claim_id", "side", "_pt.*")

    pts = points(a, "A").unionByName(points(b, "B"))
    is_a, start = F.col("side") == "A", F.col("is_start")
    kinds = {"a_starts": is_a & start, "a_ends": is_a & ~start,
             "b_starts": ~is_a & start, "b_ends": ~is_a & ~start}
    flags = pts.select("*", *[F.when(c, 1).otherwise(0).alias(f"_{k}") for k, c in kinds.items()])
    # Level 1: running counts among the points of one day (ends before starts).
    day_w = (Window.partitionBy(*group_cols, "t").orderBy("o")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = flags.select("*", *[F.sum(f"_{k}").over(day_w).alias(f"l_{k}") for k in kinds])
    # Level 2: one row per day, carrying the counts of earlier days.
    per_day = flags.groupBy(*group_cols, "t").agg(*[F.sum(f"_{k}").alias(f"d_{k}") for k in kinds])
    earlier = Window.partitionBy(*group_cols).orderBy("t").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_day.select(*group_cols, "t", *[F.coalesce(F.sum(f"d_{k}").over(earlier), F.lit(0))
                                               .alias(f"c_{k}") for k in kinds])
    counted = local.join(carry, [*group_cols, "t"]).select(
        *group_cols, "claim_id", "side", "is_start",
        *[(F.col(f"c_{k}") + F.col(f"l_{k}")).alias(k) for k in kinds])
    other_starts = F.when(is_a, F.col("b_starts")).otherwise(F.col("a_starts"))
    other_ends = F.when(is_a, F.col("b_ends")).otherwise(F.col("a_ends"))
    contrib = F.when(~start, other_starts).otherwise(-other_ends)
    return (counted.groupBy(*group_cols, "side", "claim_id")
            .agg(F.sum(contrib).cast("long").alias("overlaps")))


def ddi_claim_overlaps(claims: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Per anticoagulant (A) and NSAID (B) claim, the number of overlapping partners."""
    scoped = _in_years(claims, years).select("member_id", "measurement_year", "claim_id",
                                             "fill_date", "days_supply", "therapeutic_class")
    a = scoped.filter(F.col("therapeutic_class") == ANTICOAGULANT_CLASS)
    b = scoped.filter(F.col("therapeutic_class") == NSAID_CLASS)
    return overlap_counts(a, b, ["member_id", "measurement_year"])


def interacting_claims(anticoagulants: DataFrame, nsaids: DataFrame) -> DataFrame:
    """Pairs of a member's claims whose supplies share a day, with the earliest such day.

    Supplies meet month by month, and a pair counts in the month of its first shared day only, so fills
    that lie years apart are never compared, whatever the number of claims under one member id."""
    def supplies(claims: DataFrame, name: str) -> DataFrame:
        last = F.date_add("fill_date", F.col("days_supply") - 1)
        return claims.select("member_id", F.explode(F.sequence(F.trunc("fill_date", "month"), last, F.expr("interval 1 month"))).alias("month"),
                             F.col("claim_id").alias(name), F.col("fill_date").alias(f"{name}_from"), last.alias(f"{name}_to"))

    a, b = "anticoagulant_claim_id", "nsaid_claim_id"
    first = F.greatest(f"{a}_from", f"{b}_from")
    return (supplies(anticoagulants, a).join(supplies(nsaids, b), ["member_id", "month"])
            .filter((F.col(a) != F.col(b)) & (first <= F.least(f"{a}_to", f"{b}_to")) & (F.trunc(first, "month") == F.col("month")))
            .groupBy("member_id", a, b).agg(F.min(first).alias("first_shared_day")))


def overlap_totals(a: DataFrame, b: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group with a claim of ``a``, the pairs of an ``a`` and a ``b`` claim that share a day.

    The sum of ``overlap_counts`` over the claims of ``a``.  The total needs no single claims, only how many
    supplies start and end on each day, which is counted before the shuffle."""
    def points(df: DataFrame, side: str) -> DataFrame:
        start, end = F.col("fill_date"), F.date_add("fill_date", F.col("days_supply").cast("int"))
        names = ("a_starts", "a_ends", "b_starts", "b_ends")
        flags = lambda kind: [F.lit(int(n == f"{side}_{kind}")).alias(n) for n in names]
        return df.select(*group_cols, F.explode(F.array(F.struct(start.alias("t"), *flags("starts")),
                                                        F.struct(end.alias("t"), *flags("ends")))).alias("_p")).select(*group_cols, "_p.*")

    per_day = (points(a, "a").unionByName(points(b, "b")).groupBy(*group_cols, "t")
               .agg(*[F.sum(n).alias(n) for n in ("a_starts", "a_ends", "b_starts", "b_ends")]))
    days = Window.partitionBy(*group_cols).orderBy("t")
    # Supplies are half-open: one that starts on the day another ends shares no day with it.
    started = F.coalesce(F.sum("b_starts").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ended = F.sum("b_ends").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pairs = per_day.select(*group_cols, "a_starts", (F.col("a_ends") * started - F.col("a_starts") * ended).alias("pairs"))
    return (pairs.groupBy(*group_cols).agg(F.sum("pairs").alias("overlap_pairs"), F.sum("a_starts").alias("_a"))
            .filter("_a > 0").drop("_a"))


def ddi_measure(members_y: DataFrame, claims: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Anticoagulant users whose supply overlapped an NSAID supply.  Lower is better."""
    a, b = (_in_years(claims, years).filter(F.col("therapeutic_class") == c) for c in (ANTICOAGULANT_CLASS, NSAID_CLASS))
    pairs = overlap_totals(a, b, ["member_id", "measurement_year"])
    denom = full_year_members(members_y)
    return (denom.join(pairs, ["member_id", "measurement_year"])
            .select("member_id", "contract_id", "measurement_year",
                    F.col("overlap_pairs").cast("long").alias("overlap_pairs"),
                    (F.col("overlap_pairs") > 0).alias("in_numerator")))


# ---------------------------------------------------------------- CMR

def cmr_measure(members_y: DataFrame, interventions: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Medication review completion among members with any intervention.  Higher is better."""
    done = (F.col("intervention_type") == "CMR") & (F.col("outcome") == "COMPLETED")
    stats = (_in_years(interventions, years).groupBy("member_id", "measurement_year")
             .agg(F.count("*").alias("intervention_count"),
                  F.max(F.coalesce(done, F.lit(False))).alias("in_numerator")))
    return (full_year_members(members_y).join(stats, ["member_id", "measurement_year"])
            .select("member_id", "contract_id", "measurement_year", "intervention_count",
                    "in_numerator"))


# ---------------------------------------------------------------- polypharmacy

def polypharmacy(claims: DataFrame, members: DataFrame, as_of, threshold: int = 10) -> DataFrame:
    """Members with more than ``threshold`` distinct active drugs on ``as_of``.

    A claim is active when ``fill_date <= as_of < fill_date + days_supply``.
    Drugs are trimmed, upper-cased names; an unmatched claim counts by NDC.
    The member's contract comes from the curated member table.
    """
    day = as_of if isinstance(as_of, Column) else F.lit(as_of)
    # A supply lasts a year at most, so earlier partitions are not read.
    recent = claims.filter(F.col("measurement_year").between(F.year(day) - 1, F.year(day)))
    active = recent.filter((F.col("fill_date") <= day)
                           & (F.date_add("fill_date", F.col("days_supply").cast("int")) > day))
    drug = F.coalesce(F.upper(clean_text("drug_name")), F.concat(F.lit("NDC:"), F.col("ndc")))
    counts = (active.groupBy("member_id")
              .agg(F.count_distinct(drug).alias("active_drug_count"))
              .filter(F.col("active_drug_count") > threshold))
    return counts.join(members.select("member_id", "contract_id"), "member_id") \
        .select("member_id", "contract_id", "active_drug_count")


def refill_runout_alerts(claims: DataFrame, members: DataFrame, as_of, horizon: int = 7,
                         lapse: int = 30,
                         lists: dict[str, tuple[str, ...]] = PDC_LISTS) -> DataFrame:
    """Members whose shifted supply on an adherence list runs out soon or just did.

    Uses the fills up to ``as_of`` of its year and the year before, as one series:
    supply on hand lasts across New Year.  ``days_left``
    counts the days after ``as_of`` still covered (negative: days since the
    supply ran out).  A member is listed when ``-lapse <= days_left <= horizon``.
    """
    day = F.lit(as_of)
    scoped = (claims.filter(F.col("measurement_year").between(as_of.year - 1, as_of.year)
                            & (F.col("fill_date") <= day))
              .withColumn("measurement_year", F.lit(as_of.year)))
    shifted = shifted_supplies(scoped, [as_of.year], lists)
    per_list = shifted.groupBy("member_id", "measure_code", "measurement_year").agg(
        F.max("supply_end").alias("end_day"), F.max("fill_date").alias("last_fill_date"))
    jan1 = F.make_date(F.col("measurement_year"), F.lit(1), F.lit(1))
    supply_through = F.date_add(jan1, (F.col("end_day") - 1).cast("int"))
    days_left = F.datediff(supply_through, day)
    return (per_list.select("member_id", "measure_code", "last_fill_date",
                            supply_through.alias("supply_through"),
                            days_left.alias("days_left"))
            .filter(F.col("days_left").between(-lapse, horizon))
            .join(members.select("member_id", "contract_id"), "member_id")
            .select("member_id", "contract_id", "measure_code", "last_fill_date",
                    "supply_through", "days_left"))
