"""Reference SQL (DuckDB dialect) stating what the listing jobs return.

Each constant is a plain query over a view named ``listings``; the tests run
it next to the Spark job and compare the rows.  Float columns are compared
with a tolerance, so the SQL does not need to round.
"""

from __future__ import annotations

from casement.sources.tables import LISTING_COLUMNS

NUMERIC = [
    "overall_qual", "year_built", "total_bsmt_sf", "gr_liv_area", "full_bath", "bedrooms",
    "garage_cars", "pool_area", "misc_val", "lot_area", "sale_price",
]
DOUBLE_COLUMNS = ["total_bsmt_sf", "garage_cars", "pool_area", "misc_val", "lot_area"]


def _clean_expr(c: str) -> str:
    if c in DOUBLE_COLUMNS:
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
    return f"CAST({c} AS DOUBLE)"


def _missing_expr(c: str) -> str:
    if c in DOUBLE_COLUMNS:
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


CLEAN_NUMERIC_VIEW = "SELECT " + ", ".join(f"{_clean_expr(c)} AS {c}" for c in NUMERIC) + " FROM listings"

LONG_NUMERIC = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS position, {_clean_expr(c)} AS value FROM listings"
    for i, c in enumerate(NUMERIC)
)

NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS position, count_if({_missing_expr(c)}) AS null_count, count(*) AS row_count FROM listings"
    for i, c in enumerate(LISTING_COLUMNS)
)

NULL_PROFILE_SQL = f"""
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       100.0 * null_count / row_count AS null_pct,
       CAST(row_number() OVER (ORDER BY 100.0 * null_count / row_count DESC, position) AS INTEGER) AS rank
FROM ({NULL_COUNTS})
"""

NULL_TRIAGE_SQL = f"""
SELECT column_name, 100.0 * null_count / row_count AS null_pct,
       CASE WHEN 100.0 * null_count / row_count > 20 THEN 'flag'
            WHEN null_count > 0 AND column_name IN ({", ".join(repr(c) for c in NUMERIC)}) THEN 'impute'
            ELSE 'leave' END AS action
FROM ({NULL_COUNTS})
"""

DUPLICATE_COUNT_SQL = """
WITH d AS (SELECT listing_id, count(*) AS copies FROM listings GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows,
       CAST((SELECT count(*) FROM (SELECT listing_id FROM d GROUP BY listing_id HAVING count(*) > 1)) AS BIGINT) AS repeated_ids
FROM d
""".replace(
    "SELECT listing_id, count(*) AS copies FROM listings GROUP BY ALL_COLUMNS_PLACEHOLDER",
    "SELECT listing_id, count(*) AS copies FROM listings GROUP BY " + ", ".join(LISTING_COLUMNS),
)

DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM listings"

COERCE_NUMERIC_SQL = r"""
WITH p AS (
  SELECT listing_id, overall_cond,
         CASE WHEN regexp_matches(trim(overall_cond), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN CAST(trim(overall_cond) AS DOUBLE) END AS cond_value
  FROM listings)
SELECT listing_id, overall_cond, cond_value,
       CAST(trunc(coalesce(cond_value, (SELECT quantile_cont(cond_value, 0.5) FROM p))) AS BIGINT) AS cond_int
FROM p
"""

CATEGORY_LEVELS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, level, CAST(row_number() OVER (ORDER BY level) - 1 AS INTEGER) AS code, row_count
FROM (SELECT {c} AS level, CAST(count(*) AS BIGINT) AS row_count FROM listings WHERE {c} IS NOT NULL GROUP BY {c})"""
    for c in ["district", "bldg_type", "house_style", "sale_condition", "alley"]
)

NULL_DRIFT_SQL = f"""
WITH b AS ({NULL_COUNTS}),
a AS ({NULL_COUNTS.replace("FROM listings", "FROM (SELECT DISTINCT * FROM listings)")})
SELECT b.column_name, round_even(100.0 * b.null_count / b.row_count, 4) AS before_pct,
       round_even(100.0 * a.null_count / a.row_count, 4) AS after_pct,
       round_even(round_even(100.0 * a.null_count / a.row_count, 4) - round_even(100.0 * b.null_count / b.row_count, 4), 4) AS change
FROM b JOIN a USING (column_name)
WHERE round_even(round_even(100.0 * a.null_count / a.row_count, 4) - round_even(100.0 * b.null_count / b.row_count, 4), 4) <> 0
"""

CLASS_BALANCE_SQL = """
WITH l AS (SELECT CAST(sale_price > (SELECT quantile_cont(sale_price, 0.5) FROM listings) AS INTEGER) AS label FROM listings),
c AS (SELECT label, count(*) AS n FROM l GROUP BY label)
SELECT label, CAST(n AS BIGINT) AS count, 100.0 * n / (SELECT sum(n) FROM c) AS pct,
       (SELECT min(n) FROM c) * 100.0 / (SELECT sum(n) FROM c) < 35 AS imbalanced
FROM c
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(sale_price AS DOUBLE) AS x FROM listings WHERE sale_price IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) END AS bin
      FROM v, r),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i))
SELECT g.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * (hi - lo) / 20 END AS lower,
       CASE WHEN hi = lo THEN lo WHEN g.bin = 20 THEN hi ELSE lo + g.bin * (hi - lo) / 20 END AS upper,
       CAST((SELECT count(*) FROM b WHERE b.bin = g.bin) AS BIGINT) AS count
FROM g, r
"""

BOX_STATS_SQL = """
WITH q AS (
  SELECT bldg_type, count(*) AS n,
         quantile_cont(sale_price, 0.25) AS q1, quantile_cont(sale_price, 0.5) AS median,
         quantile_cont(sale_price, 0.75) AS q3
  FROM listings WHERE bldg_type IS NOT NULL GROUP BY bldg_type),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.bldg_type, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
       CAST(min(CASE WHEN l.sale_price >= lf AND l.sale_price <= uf THEN l.sale_price END) AS DOUBLE) AS whisker_low,
       CAST(max(CASE WHEN l.sale_price >= lf AND l.sale_price <= uf THEN l.sale_price END) AS DOUBLE) AS whisker_high,
       CAST(count_if(l.sale_price < lf OR l.sale_price > uf) AS BIGINT) AS outliers,
       CAST(row_number() OVER (ORDER BY f.median DESC, f.bldg_type) AS INTEGER) AS rank
FROM f JOIN listings l USING (bldg_type)
GROUP BY f.bldg_type, f.n, f.q1, f.median, f.q3
"""

_REST = [c for c in LISTING_COLUMNS if c not in ("sold_at", "listing_id", "loaded_at", "sale_price")]
ROW_ORDER_SQL = "sold_at, listing_id, loaded_at, sale_price, " + ", ".join(f"{c} NULLS FIRST" for c in _REST)

ROW_INDEX_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {ROW_ORDER_SQL}) - 1 AS BIGINT) AS position,
       listing_id, sold_at, loaded_at, sale_price
FROM listings
"""

TOP_K_PRICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sale_price DESC, listing_id, loaded_at DESC) AS INTEGER) AS rank,
       listing_id, district, sale_price, loaded_at
FROM (SELECT DISTINCT * FROM listings)
ORDER BY sale_price DESC, listing_id, loaded_at DESC
LIMIT 10
"""

TAKE_POSITIONS_SQL = f"""
SELECT position, listing_id, sold_at, sale_price FROM (
  SELECT CAST(row_number() OVER (ORDER BY {ROW_ORDER_SQL}) - 1 AS BIGINT) AS position, *
  FROM (SELECT DISTINCT * FROM listings))
WHERE position IN (10, 100, 500)
"""


def portable_hash_sql(tag: str, key: str) -> str:
    return f"CAST(('0x' || substr(md5('{tag}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"


SHUFFLE_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY h, listing_id, loaded_at, sale_price, {", ".join(c + " NULLS FIRST" for c in LISTING_COLUMNS if c not in ("listing_id", "loaded_at", "sale_price"))}) - 1 AS BIGINT) AS position,
       listing_id, loaded_at, sale_price
FROM (SELECT *, {portable_hash_sql("shuffle", "CAST(listing_id AS VARCHAR) || '/' || CAST(epoch_us(loaded_at) AS VARCHAR)")} AS h
      FROM (SELECT DISTINCT * FROM listings))
"""

DESCRIBE_NUMERIC_SQL = f"""
SELECT column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM ({LONG_NUMERIC}) GROUP BY column_name
"""

_SKEW = """CASE WHEN count(value) < 3 THEN NULL WHEN stddev_pop(value) = 0 THEN 0.0 ELSE skewness(value) END"""

SKEW_RANKING_SQL = f"""
SELECT column_name, n, skew, CAST(row_number() OVER (ORDER BY abs(skew) DESC NULLS LAST, position) AS INTEGER) AS rank
FROM (SELECT column_name, position, CAST(count(value) AS BIGINT) AS n, {_SKEW} AS skew
      FROM ({LONG_NUMERIC}) GROUP BY column_name, position)
"""

IQR_OUTLIERS_SQL = f"""
WITH v AS (SELECT * FROM ({LONG_NUMERIC}) WHERE column_name IN ('sale_price', 'lot_area', 'gr_liv_area')),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY column_name)
SELECT q.column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       CAST(count_if(value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers,
       100.0 * count_if(value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) / count(*) AS outlier_pct
FROM q JOIN v USING (column_name) GROUP BY q.column_name, q1, q3
"""

PEARSON_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(count(*) AS BIGINT) AS n,
  CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL
       WHEN '{a}' = '{b}' THEN 1.0 ELSE corr(x, y) END AS r
FROM (SELECT {_clean_expr(a)} AS x, {_clean_expr(b)} AS y FROM listings) WHERE x IS NOT NULL AND y IS NOT NULL"""
    for a in NUMERIC
    for b in NUMERIC
)

GROUP_STATS_SQL = """
SELECT district, avg(sale_price) AS mean, stddev_samp(sale_price) AS std, CAST(count(sale_price) AS BIGINT) AS count,
       CAST(row_number() OVER (ORDER BY avg(sale_price) DESC NULLS LAST, district) AS INTEGER) AS rank
FROM listings WHERE district IS NOT NULL GROUP BY district
"""

GROUP_EXTREMES_SQL = f"""
WITH s AS ({GROUP_STATS_SQL}),
hi AS (SELECT district, mean FROM s WHERE mean IS NOT NULL ORDER BY mean DESC, district LIMIT 1),
lo AS (SELECT district, mean FROM s WHERE mean IS NOT NULL ORDER BY mean ASC, district LIMIT 1),
sd AS (SELECT district, std FROM s WHERE std IS NOT NULL ORDER BY std DESC, district LIMIT 1)
SELECT hi.district AS top_mean_group, hi.mean AS top_mean, lo.district AS bottom_mean_group, lo.mean AS bottom_mean,
       sd.district AS top_std_group, sd.std AS top_std,
       CASE WHEN lo.mean <> 0 THEN hi.mean / lo.mean END AS mean_ratio
FROM hi, lo, sd
"""

CURRENT_LISTINGS_SQL = f"""
SELECT * FROM listings
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY loaded_at DESC, sale_price DESC, remarks ASC NULLS LAST,
  {", ".join(c + " NULLS FIRST" for c in LISTING_COLUMNS if c not in ("listing_id", "loaded_at", "sale_price", "remarks"))}) = 1
"""

_FILL = ["total_bsmt_sf", "garage_cars", "pool_area", "misc_val", "lot_area"]

IMPUTE_MEDIAN_SQL = (
    "SELECT "
    + ", ".join(
        f"coalesce({_clean_expr(c)}, (SELECT quantile_cont({_clean_expr(c)}, 0.5) FROM listings)) AS {c}"
        if c in _FILL
        else c
        for c in LISTING_COLUMNS
    )
    + " FROM listings"
)

PROFILE_LISTINGS_SQL = f"""
WITH v AS ({LONG_NUMERIC}),
s AS (SELECT column_name, CAST(count(value) AS DOUBLE) AS count, 100.0 * count_if(value IS NULL) / count(*) AS null_pct,
             avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
             max(value) AS max, {_SKEW} AS skew
      FROM v GROUP BY column_name),
o AS (SELECT s.column_name, CAST(count_if(value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS DOUBLE) AS outliers
      FROM s JOIN v USING (column_name) GROUP BY s.column_name)
SELECT column_name, metric, value FROM (
  SELECT s.*, o.outliers FROM s JOIN o USING (column_name))
UNPIVOT INCLUDE NULLS (value FOR metric IN (count, null_pct, mean, std, min, q1, median, q3, max, skew, outliers))
"""

IMPUTATION_COMPARISON_SQL = f"""
WITH v AS ({LONG_NUMERIC}),
s AS (SELECT column_name, position, {_SKEW} AS skew, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
             CAST(count_if(value IS NULL) AS BIGINT) AS nulls_before
      FROM v GROUP BY column_name, position)
SELECT column_name, skew, mean, median, nulls_before,
       CAST(CASE WHEN median IS NULL THEN nulls_before ELSE 0 END AS BIGINT) AS nulls_after,
       CAST(row_number() OVER (ORDER BY abs(skew) DESC NULLS LAST, position) AS INTEGER) AS rank
FROM s
QUALIFY rank <= 2
"""

INJECT_NULLS_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (ORDER BY {", ".join(c + " NULLS FIRST" for c in LISTING_COLUMNS)}) - 1 AS pos FROM listings),
h AS (SELECT *, row_number() OVER (ORDER BY {portable_hash_sql("null:gr_liv_area", "pos")}, pos) - 1 AS k FROM p)
SELECT listing_id, CASE WHEN k < CAST(floor(0.05 * (SELECT count(*) FROM listings)) AS BIGINT) THEN NULL ELSE gr_liv_area END AS gr_liv_area,
       k < CAST(floor(0.05 * (SELECT count(*) FROM listings)) AS BIGINT) AS blanked
FROM h
"""

INJECT_DUPLICATES_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (ORDER BY {", ".join(c + " NULLS FIRST" for c in LISTING_COLUMNS)}) - 1 AS pos FROM listings),
h AS (SELECT *, row_number() OVER (ORDER BY {portable_hash_sql("dup", "pos")}, pos) - 1 AS k FROM p)
SELECT listing_id, sale_price, loaded_at, false AS copy FROM listings
UNION ALL
SELECT listing_id, sale_price, loaded_at, true AS copy FROM h
WHERE k < CAST(floor(0.02 * (SELECT count(*) FROM listings)) AS BIGINT)
"""

ONE_HOT_SQL = f"""
WITH d AS (SELECT CAST(row_number() OVER (ORDER BY {ROW_ORDER_SQL}) - 1 AS BIGINT) AS row_position, *
           FROM (SELECT DISTINCT * FROM listings)),
lv AS ({" UNION ALL ".join(f"SELECT '{c}' AS col, v FROM (SELECT DISTINCT {c} AS v FROM listings WHERE {c} IS NOT NULL) QUALIFY row_number() OVER (ORDER BY v) > 1" for c in ["district", "bldg_type", "house_style", "sale_condition"])}),
v AS ({" UNION ALL ".join(f"SELECT row_position, listing_id, '{c}' AS col, {c} AS val FROM d" for c in ["district", "bldg_type", "house_style", "sale_condition"])})
SELECT row_position, listing_id, lv.col || '_' || lv.v AS feature, CAST(coalesce(v.val = lv.v, false) AS INTEGER) AS value
FROM v JOIN lv USING (col)
"""

_FILL_CANDIDATES = [c for c in NUMERIC if c != "listing_id"]
_SHARE = {c: f"(SELECT 100.0 * count_if({_missing_expr(c)}) / count(*) FROM listings)" for c in _FILL_CANDIDATES}

CLEAN_LISTINGS_SQL = r"""
WITH f AS (SELECT {filled} FROM listings),
d AS (SELECT DISTINCT * FROM f),
p AS (SELECT *, CASE WHEN regexp_matches(trim(overall_cond), '^[0-9]+(\.[0-9]+)?$')
                     THEN CAST(trim(overall_cond) AS DOUBLE) END AS cv FROM d)
SELECT {out} FROM p
""".format(
    filled=", ".join(
        (
            f"CASE WHEN {_SHARE[c]} > 0 AND {_SHARE[c]} <= 20 "
            f"THEN coalesce({_clean_expr(c)}, (SELECT quantile_cont({_clean_expr(c)}, 0.5) FROM listings)) "
            f"ELSE CAST({c} AS DOUBLE) END AS {c}"
        )
        if c in DOUBLE_COLUMNS
        else c
        for c in LISTING_COLUMNS
    ),
    out=", ".join(
        "CAST(trunc(coalesce(cv, (SELECT quantile_cont(cv, 0.5) FROM p))) AS BIGINT) AS overall_cond"
        if c == "overall_cond"
        else c
        for c in LISTING_COLUMNS
    ),
)

DELIVERY_LAG_SQL = """
WITH d AS (SELECT date_trunc('month', sold_at) AS sale_month,
                  (epoch_us(loaded_at) - epoch_us(sold_at)) / 3.6e9 AS lag_hours FROM listings)
SELECT sale_month, CAST(count(*) AS BIGINT) AS rows, quantile_cont(lag_hours, 0.5) AS median_lag_hours,
       CAST(count_if(lag_hours > 30 * 24) AS BIGINT) AS late_rows, CAST(count_if(lag_hours < 0) AS BIGINT) AS before_sale_rows
FROM d GROUP BY sale_month
"""
