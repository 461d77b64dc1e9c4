"""Listing cleaning and profiling jobs against their reference SQL, on the
small scale and on the copy of the tables with nulls and repeated keys."""

from __future__ import annotations

import pytest

from casement.plans import listing_quality as jobs
from casement.plans import listing_quality_sql as sql
from conftest import compare_with_sql, duck, scale_dir

CASES = [
    ("null_profile", sql.NULL_PROFILE_SQL),
    ("null_triage", sql.NULL_TRIAGE_SQL),
    ("duplicate_count", sql.DUPLICATE_COUNT_SQL),
    ("drop_duplicates", sql.DROP_DUPLICATES_SQL),
    ("coerce_numeric", sql.COERCE_NUMERIC_SQL),
    ("category_levels", sql.CATEGORY_LEVELS_SQL),
    ("null_drift", sql.NULL_DRIFT_SQL),
    ("class_balance", sql.CLASS_BALANCE_SQL),
    ("histogram", sql.HISTOGRAM_SQL),
    ("box_stats", sql.BOX_STATS_SQL),
    ("row_index", sql.ROW_INDEX_SQL),
    ("top_k_prices", sql.TOP_K_PRICES_SQL),
    ("take_positions", sql.TAKE_POSITIONS_SQL),
    ("shuffle_rows", sql.SHUFFLE_ROWS_SQL),
    ("describe_numeric", sql.DESCRIBE_NUMERIC_SQL),
    ("skew_ranking", sql.SKEW_RANKING_SQL),
    ("iqr_outliers", sql.IQR_OUTLIERS_SQL),
    ("pearson_matrix", sql.PEARSON_MATRIX_SQL),
    ("group_stats", sql.GROUP_STATS_SQL),
    ("group_extremes", sql.GROUP_EXTREMES_SQL),
    ("current_listings", sql.CURRENT_LISTINGS_SQL),
    ("impute_median", sql.IMPUTE_MEDIAN_SQL),
    ("profile_listings", sql.PROFILE_LISTINGS_SQL),
    ("imputation_comparison", sql.IMPUTATION_COMPARISON_SQL),
    ("inject_nulls", sql.INJECT_NULLS_SQL),
    ("inject_duplicates", sql.INJECT_DUPLICATES_SQL),
    ("delivery_lag", sql.DELIVERY_LAG_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, query):
    base = scale_dir(scale)
    compare_with_sql(getattr(jobs, name)(spark, base), duck(base), query, rel=1e-6, abs_tol=1e-6)


def test_spelling_variants_group_case_and_space(spark):
    rows = jobs.spelling_variants(spark, scale_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert r["level"].strip().lower() == r["folded"]
        assert r["canonical"].strip().lower() == r["folded"]
    by_group = {}
    for r in rows:
        by_group.setdefault((r["column_name"], r["folded"]), []).append(r)
    for group in by_group.values():
        assert len(group) > 1 and sum(r["is_canonical"] for r in group) == 1
        top = max(group, key=lambda r: r["row_count"])
        assert top["is_canonical"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spearman_matches_pandas(spark, scale):
    import math

    import pandas as pd

    base = scale_dir(scale)
    got = {(r["col_a"], r["col_b"]): (r["n"], r["rho"]) for r in jobs.spearman_matrix(spark, base).collect()}
    pdf = pd.read_parquet(base + "/listings.parquet")
    cols = [c for c in sql.NUMERIC]
    frame = pdf[cols].astype("float64")
    want = frame.corr(method="spearman")
    counts = frame.notna().astype(int).T.dot(frame.notna().astype(int))
    assert len(got) == len(cols) ** 2
    for a in cols:
        for b in cols:
            n, rho = got[(a, b)]
            assert n == counts.loc[a, b]
            w = want.loc[a, b]
            if w is None or math.isnan(w):
                assert rho is None
            else:
                assert rho == pytest.approx(w, abs=1e-9)


def test_spearman_small_example(spark):
    from casement.operators.profiling import spearman_matrix

    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip([0, 0, 0, 5, 7, 7], [1, 3, 2, 2, 9, 4])], "a double, b double")
    rows = {(r["col_a"], r["col_b"]): r["rho"] for r in spearman_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] == pytest.approx(0.751469, abs=1e-6)
    assert rows[("a", "a")] == 1.0


def test_correlation_divergence_picks_largest_gaps(spark):
    base = scale_dir("sf0.01")
    out = jobs.correlation_divergence(spark, base).orderBy("rank").collect()
    assert [r["rank"] for r in out] == [1, 2, 3]
    gaps = [r["gap"] for r in out]
    assert gaps == sorted(gaps, reverse=True)
    for r in out:
        assert r["gap"] == pytest.approx(abs(r["spearman"] - r["pearson"]))


def test_top_correlation_matches_pandas(spark):
    import pandas as pd

    base = scale_dir("sf0.01")
    r = pd.read_parquet(base + "/listings.parquet")[list(sql.NUMERIC)].astype("float64").corr()
    pairs = [(abs(r.iloc[i, j]), -i, -j) for i in range(len(r)) for j in range(i) if r.iloc[i, j] == r.iloc[i, j]]
    strength, i, j = max(pairs)
    (got,) = jobs.top_correlation(spark, base).collect()
    assert (got["col_a"], got["col_b"]) == (r.index[-i], r.index[-j])
    assert got["abs_r"] == pytest.approx(strength) and got["r"] == pytest.approx(r.iloc[-i, -j])


def test_density_curve_matches_numpy(spark):
    import numpy as np
    import pandas as pd

    base = scale_dir("sf0.01")
    x = pd.read_parquet(base + "/listings.parquet")["sale_price"].dropna().to_numpy(dtype=float)
    width = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min(), x.max(), 200)
    density = np.array([np.exp(-(((g - x) / width) ** 2) / 2).mean() for g in grid]) / (width * np.sqrt(2 * np.pi))
    rows = jobs.density_curve(spark, base).orderBy("point").collect()
    assert [r["point"] for r in rows] == list(range(200))
    assert np.allclose([r["x"] for r in rows], grid)
    assert np.allclose([r["density"] for r in rows], density, rtol=1e-7, atol=0)
    assert np.allclose([r["scaled"] for r in rows], density * len(x) * (x.max() - x.min()) / 20, rtol=1e-7, atol=0)


def test_select_features_covers_every_other_column(spark):
    rows = jobs.select_features(spark, scale_dir("sf0.01")).orderBy("position").collect()
    excluded = {"listing_id", "sale_price", "alley", "remarks", "sold_at", "loaded_at"}
    names = [r["column_name"] for r in rows]
    assert not excluded & set(names)
    assert [r["position"] for r in rows] == list(range(len(rows)))
    assert {r["role"] for r in rows} == {"numeric", "categorical"}
    listing_cols = [f for f in spark.read.parquet(scale_dir("sf0.01") + "/listings.parquet").schema.fields
                    if f.name not in excluded and f.dataType.typeName() != "timestamp"]
    assert names == [f.name for f in listing_cols]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_overview_first_rows(spark, scale):
    base = scale_dir(scale)
    rows = {r["column_name"]: r for r in jobs.table_overview(spark, base).collect()}
    con = duck(base)
    n = con.execute("SELECT count(*) FROM listings").fetchone()[0]
    ids = [r[0] for r in con.execute(
        "SELECT listing_id FROM listings ORDER BY listing_id, loaded_at, sale_price LIMIT 5").fetchall()]
    assert len(rows) == 21 and all(r["row_count"] == n and r["column_count"] == 21 for r in rows.values())
    assert rows["listing_id"]["sample_values"] == [str(i) for i in ids]
    assert rows["sale_price"]["data_type"] == "bigint" and rows["sold_at"]["data_type"] == "timestamp"
    assert sorted(r["position"] for r in rows.values()) == list(range(21))
