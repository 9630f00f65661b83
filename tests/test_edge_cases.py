"""Hand-built rows covering the cleaning and modelling rules."""

import datetime as dt
import math

from pyspark.sql import functions as F

from strata.functions import parse_dayfirst_date, parse_event_timestamp, strip_whitespace
from strata.operators.ordinals import file_order_row_id, first_appearance_key
from strata.operators.stats import corr_matrix, exact_quantiles, histogram
from strata.plans.medallion import build_dimensions, build_fact, build_silver

SOURCE = ("_landing_file string, _line long, Timestamp string, Asset_ID string, Shipment_Status string, "
          "Traffic_Status string, Logistics_Delay long, Logistics_Delay_Reason string, Waiting_Time double")

# Made-up shipment rows: a trimmed duplicate, two bad timestamps for one truck,
# null keys, a missing delay flag and a missing measure.
DIRTY = [
    ("f1.csv", 2, "2024-01-05 08:00:00", "T1", "Delivered", "Clear", 0, "None", 10.0),
    ("f1.csv", 3, "2024-01-05 08:00:00", " T1 ", "Delayed", "Heavy", 1, "Weather", 99.0),
    ("f1.csv", 4, "2024-01-06 09:00:00", "T2", "Delayed", "Heavy", 1, "Weather", 20.0),
    ("f1.csv", 5, "bad", "T2", "In Transit", "Clear", 0, "Traffic", 30.0),
    ("f1.csv", 6, "worse", "T2", "In Transit", "Clear", 0, "Traffic", 31.0),
    ("f1.csv", 7, "2024-02-07 10:00:00", None, "Delivered", None, 0, " ", 40.0),
    ("f1.csv", 8, "2024-02-07 10:00:00", "T1", "Delayed", "Detour", None, None, 500.0),
    ("f1.csv", 9, "2025-01-05 08:00:00", "T1", "Delivered", "Clear", 0, "None", None),
]


def _bronze(spark):
    from strata.plans.medallion import build_bronze
    rows = spark.createDataFrame(DIRTY, SOURCE)
    return build_bronze(rows, "2027-01-01T00:00:00+00:00")


def test_silver_and_star_on_dirty_rows(spark):
    bronze = _bronze(spark)
    result = build_silver(bronze)
    silver = result.silver
    report = {r["check"]: r["count"] for r in result.report.collect()}
    assert report["duplicates_removed"] == 2
    assert report["delay_reason_rule_mismatches"] == 1
    assert report["timestamp_unparseable"] == 1
    assert report["outliers_Waiting_Time"] == 1
    assert report["nulls_Logistics_Delay_Reason"] == 3
    assert [r["_row_id"] for r in silver.orderBy("_row_id").collect()] == [1, 3, 4, 6, 7, 8]
    from strata.plans.medallion import MEASURES
    silver = silver.withColumns({m: F.lit(1.0) for m in MEASURES if m not in silver.columns})
    dims = build_dimensions(silver)
    sizes = {k: v.count() for k, v in dims.items()}
    assert sizes == {"dim_tiempo": 4, "dim_activo": 2, "dim_estado_envio": 3, "dim_trafico": 3, "dim_demora": 5}
    fact = build_fact(silver, dims).orderBy("_row_id").collect()
    keys = [tuple(r[k] for k in ["_row_id", "time_id", "asset_key", "shipment_status_key",
                                 "traffic_status_key", "delay_key"]) for r in fact]
    assert keys == [(1, 1, 1, 1, 1, 1), (3, 2, 2, 2, 2, 2), (4, None, 2, 3, 1, 3),
                    (6, 3, None, 1, None, 4), (7, 3, 1, 2, 3, 5), (8, 4, 1, 1, 1, 1)]
    saturday = dims["dim_tiempo"].where("time_id = 2").first()
    assert saturday["weekday"] == "Saturday" and saturday["is_weekend"]


def test_row_ids_follow_file_then_line_with_copies(spark):
    rows = [("b.csv", 2, "x"), ("a.csv", 3, "y"), ("a.csv", 3, "y"), ("a.csv", 2, "z"), ("c.csv", 1, "w")]
    df = spark.createDataFrame(rows, "f string, l long, v string")
    out = file_order_row_id(df, "f", "l").orderBy("_row_id").collect()
    assert [(r["_row_id"], r["f"], r["l"]) for r in out] == [
        (1, "a.csv", 2), (2, "a.csv", 3), (3, "a.csv", 3), (4, "b.csv", 2), (5, "c.csv", 1)]


def test_row_ids_with_tiny_buckets_and_hot_copies(spark):
    rows = [("a", i % 7, "v") for i in range(60)] + [("b", 1, "u")] * 25
    df = spark.createDataFrame(rows, "f string, l long, v string")
    from strata.operators.ordinals import number_rows
    out = number_rows(df, ["f", "l"], ["f", "l"], {"_f": F.col("f"), "_c": F.floor(F.col("l") / 2)},
                      ["_f", "_c"], "rid", copies_per_task=4).orderBy("rid").collect()
    assert [r["rid"] for r in out] == list(range(1, 86))
    expected = sorted([(f, l) for f, l, _ in rows])
    assert [(r["f"], r["l"]) for r in out] == expected


def test_first_appearance_keys_with_small_buckets(spark):
    rows = [(i, f"v{(i * 7) % 11}") for i in range(1, 40)]
    df = spark.createDataFrame(rows, "rid long, v string")
    keyed = first_appearance_key(df, ["v"], "rid", "k", bucket_size=3).orderBy("k").collect()
    firsts = {}
    for rid, v in rows:
        firsts.setdefault(v, rid)
    assert [r["v"] for r in keyed] == sorted(firsts, key=firsts.get)
    assert [r["k"] for r in keyed] == list(range(1, len(firsts) + 1))


def test_text_and_time_parsing(spark):
    df = spark.createDataFrame([("\t a 　", "1/2/2015", " 2024-01-05T08:00 "),
                                ("", "13-01-2015", "2024-02-30 10:00:00")], "s string, d string, t string")
    out = df.select(strip_whitespace(F.col("s")).alias("s"), parse_dayfirst_date(F.col("d")).alias("d"),
                    parse_event_timestamp(F.col("t")).alias("t")).collect()
    assert out[0]["s"] == "a" and out[1]["s"] == ""
    assert out[0]["d"] == dt.date(2015, 2, 1) and out[1]["d"] == dt.date(2015, 1, 13)
    assert out[0]["t"] == dt.datetime(2024, 1, 5, 8, 0) and out[1]["t"] is None


def test_quantiles_correlation_and_histogram(spark):
    q = exact_quantiles(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double"),
                        ["x"], [0.25, 0.5, 0.75]).first()
    assert (q["q0"], q["q1"], q["q2"]) == (1.75, 2.5, 4.75)
    c = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (None, 9.0), (3.0, 4.0)], "a double, b double")
    r = {(x["col_x"], x["col_y"]): x["corr"] for x in corr_matrix(c, ["a", "b"]).collect()}
    assert math.isclose(r[("a", "b")], 0.98198, rel_tol=1e-4) and r[("a", "a")] == 1.0
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "a double, b double")
    assert {x["corr"] for x in corr_matrix(const, ["a", "b"]).collect() if x["col_x"] != x["col_y"]} == {None}
    h = histogram(spark.createDataFrame([(0.0,), (1.0,), (30.0,)], "x double"), ["x"], 30).collect()
    counts = {r["bin"]: r["count"] for r in h}
    assert len(h) == 30 and counts[0] == 1 and counts[1] == 1 and counts[29] == 1 and sum(counts.values()) == 3


def test_exact_selection_matches_sorting_through_many_passes(spark):
    import random

    from strata.operators.stats import exact_positions
    rng = random.Random(7)
    vals = [(rng.choice([1.0, 2.0, 2.0, 5.5, None]) if i % 3 else rng.gauss(0, 1),) for i in range(5000)]
    df = spark.createDataFrame(vals, "x double")
    xs = sorted(v for (v,) in vals if v is not None)
    wanted = list(range(0, len(xs), 37)) + [len(xs) - 1]
    got = exact_positions(df, ["x"], {"x": wanted}, {"x": (len(xs), xs[0], xs[-1])}, max_values=40, buckets=8)
    assert {pos: got[("x", pos)] for pos in wanted} == {pos: xs[pos] for pos in wanted}


def test_strict_dates_fail_in_either_ansi_mode(spark):
    import pytest
    bad = spark.createDataFrame([("1/2/2015",), ("31/02/2015",)], "d string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            with pytest.raises(Exception, match="Unparseable day-first date"):
                bad.select(parse_dayfirst_date(F.col("d"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_value_ranks_across_many_sort_partitions(spark):
    import random

    from strata.operators.stats import value_counts
    rng = random.Random(3)
    rows = [(f"v{rng.randint(0, 400)}", rng.choice(["a", "b", None])) for _ in range(6000)]
    df = spark.createDataFrame(rows, "x string, y string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = {(r["column_name"], r["value"]): (r["count"], r["rank"]) for r in value_counts(df, ["x", "y"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = {}
    for i, col in enumerate(["x", "y"]):
        counts = {}
        for r in rows:
            if r[i] is not None:
                counts[r[i]] = counts.get(r[i], 0) + 1
        for rank, (v, n) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0])), start=1):
            expected[(col, v)] = (n, rank)
    assert got == expected


def test_histogram_with_huge_values(spark):
    h = histogram(spark.createDataFrame([(0.0,), (1e20,), (5e19,)], "x double"), ["x"], 30).collect()
    counts = {r["bin"]: r["count"] for r in h}
    assert counts[0] == 1 and counts[15] == 1 and counts[29] == 1 and sum(counts.values()) == 3


def test_whitespace_is_stripped_without_searching_the_whole_text(spark):
    spaces = (" \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
              + "\u2028\u2029\u202f\u205f\u3000")
    df = spark.createDataFrame([(f"{c}é{c}b{c}{c}", f"é{c}b") for c in spaces] + [(spaces, ""), (None, None)], "s string, want string")
    out = df.select(strip_whitespace(F.col("s")).alias("got"), "want")
    assert out.where("got IS DISTINCT FROM want").count() == 0
    assert "regexp" not in out._jdf.queryExecution().executedPlan().treeString()
