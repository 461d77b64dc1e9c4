"""Reference SQL (DuckDB dialect) for the label, split and score evaluation
jobs, over views named ``listings`` and ``listing_scores``."""

from __future__ import annotations

from casement.plans.listing_quality_sql import CURRENT_LISTINGS_SQL, portable_hash_sql

LABELLED_CURRENT = f"""
SELECT *, CAST(sale_price > (SELECT quantile_cont(sale_price, 0.5) FROM ({CURRENT_LISTINGS_SQL})) AS INTEGER) AS label
FROM ({CURRENT_LISTINGS_SQL})
"""

MEDIAN_LABEL_SQL = f"SELECT listing_id, sale_price, label FROM ({LABELLED_CURRENT})"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT listing_id,
       CASE WHEN row_number() OVER (ORDER BY {portable_hash_sql("split", "listing_id")}, listing_id) - 1
                 < ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT listing_id FROM listings)
"""

STRATIFIED_FOLDS_SQL = f"""
SELECT listing_id, label,
       CAST((row_number() OVER (PARTITION BY label ORDER BY {portable_hash_sql("fold", "listing_id")}, listing_id) - 1) % 5 AS INTEGER) AS fold
FROM ({MEDIAN_LABEL_SQL}) JOIN ({TRAIN_TEST_SPLIT_SQL}) USING (listing_id)
WHERE split = 'train'
"""

_SCALED = ["overall_qual", "year_built", "gr_liv_area", "total_bsmt_sf", "garage_cars", "lot_area"]


def _clean(c: str) -> str:
    if c in ("total_bsmt_sf", "garage_cars", "lot_area"):
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
    return f"CAST({c} AS DOUBLE)"


STANDARD_SCALE_SQL = f"""
WITH c AS (SELECT * FROM ({CURRENT_LISTINGS_SQL}) JOIN ({TRAIN_TEST_SPLIT_SQL}) USING (listing_id)),
v AS ({" UNION ALL ".join(f"SELECT listing_id, split, '{f}' AS feature, {_clean(f)} AS x FROM c" for f in _SCALED)}),
s AS (SELECT feature, avg(x) AS m, stddev_pop(x) AS sd FROM v WHERE split = 'train' GROUP BY feature)
SELECT listing_id, feature, split, CASE WHEN sd = 0 THEN x - m ELSE (x - m) / sd END AS z
FROM v JOIN s USING (feature)
"""

TEST_SCORES = f"""
SELECT s.*, l.sale_price AS price, l.label
FROM listing_scores s JOIN ({LABELLED_CURRENT}) l USING (listing_id)
WHERE s.split = 'test'
"""

CLASSIFIED = f"SELECT * FROM ({TEST_SCORES}) WHERE prob IS NOT NULL"

CONFUSION_MATRIX_SQL = f"""
WITH c AS (SELECT model_name, label AS actual, CAST(prob >= 0.5 AS INTEGER) AS predicted, count(*) AS n
           FROM ({CLASSIFIED}) GROUP BY ALL),
cells AS (SELECT m.model_name, a.actual, p.predicted
          FROM (SELECT DISTINCT model_name FROM ({CLASSIFIED})) m,
               (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT cells.model_name, CAST(cells.actual AS INTEGER) AS actual, CAST(cells.predicted AS INTEGER) AS predicted,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM cells LEFT JOIN c USING (model_name, actual, predicted)
"""

_COUNTS = f"""
SELECT model_name,
       count_if(label = 1 AND prob >= 0.5) AS tp, count_if(label = 0 AND prob >= 0.5) AS fp,
       count_if(label = 1 AND prob < 0.5) AS fn, count_if(label = 0 AND prob < 0.5) AS tn
FROM ({CLASSIFIED}) GROUP BY model_name
"""


def _r(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0), 0.0)"


_P1, _R1 = _r("tp", "tp + fp"), _r("tp", "tp + fn")
_P0, _R0 = _r("tn", "tn + fn"), _r("tn", "tn + fp")
_F1 = _r(f"2 * {_P1} * {_R1}", f"{_P1} + {_R1}")
_F0 = _r(f"2 * {_P0} * {_R0}", f"{_P0} + {_R0}")
_N = "(tp + fp + fn + tn)"

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_COUNTS})
SELECT model_name, '0' AS row_name, {_P0} AS precision, {_R0} AS recall, {_F0} AS f1, CAST(tn + fp AS BIGINT) AS support FROM c
UNION ALL SELECT model_name, '1', {_P1}, {_R1}, {_F1}, CAST(tp + fn AS BIGINT) FROM c
UNION ALL SELECT model_name, 'accuracy', {_r("tp + tn", _N)}, {_r("tp + tn", _N)}, {_r("tp + tn", _N)}, CAST({_N} AS BIGINT) FROM c
UNION ALL SELECT model_name, 'macro avg', ({_P0} + {_P1}) / 2, ({_R0} + {_R1}) / 2, ({_F0} + {_F1}) / 2, CAST({_N} AS BIGINT) FROM c
UNION ALL SELECT model_name, 'weighted avg', {_r(f"{_P0} * (tn + fp) + {_P1} * (tp + fn)", _N)},
       {_r(f"{_R0} * (tn + fp) + {_R1} * (tp + fn)", _N)}, {_r(f"{_F0} * (tn + fp) + {_F1} * (tp + fn)", _N)}, CAST({_N} AS BIGINT) FROM c
"""

ROC_AUC_SQL = f"""
WITH s AS (SELECT a.model_name, a.label AS la, b.label AS lb, a.prob AS pa, b.prob AS pb
           FROM ({CLASSIFIED}) a JOIN ({CLASSIFIED}) b USING (model_name)
           WHERE a.label = 1 AND b.label = 0),
c AS (SELECT model_name, count_if(label = 1) AS p, count_if(label = 0) AS n FROM ({CLASSIFIED}) GROUP BY model_name),
w AS (SELECT model_name, sum(CASE WHEN pa > pb THEN 1.0 WHEN pa = pb THEN 0.5 ELSE 0 END) AS wins FROM s GROUP BY model_name)
SELECT c.model_name, CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN coalesce(wins, 0) / (p * n) END AS auc
FROM c LEFT JOIN w USING (model_name)
"""

ROC_CURVE_SQL = f"""
WITH g AS (SELECT model_name, prob, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM ({CLASSIFIED}) GROUP BY ALL),
t AS (SELECT model_name, sum(pos) AS P, sum(neg) AS N FROM g GROUP BY model_name),
pts AS (
  SELECT model_name, 0 AS idx, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM t
  UNION ALL
  SELECT g.model_name, row_number() OVER (PARTITION BY g.model_name ORDER BY prob DESC) AS idx, prob,
         sum(neg) OVER (PARTITION BY g.model_name ORDER BY prob DESC) / N,
         sum(pos) OVER (PARTITION BY g.model_name ORDER BY prob DESC) / P
  FROM g JOIN t USING (model_name)),
nb AS (SELECT *, lag(fpr) OVER w AS pf, lead(fpr) OVER w AS nf, lag(tpr) OVER w AS pt, lead(tpr) OVER w AS nt
       FROM pts WINDOW w AS (PARTITION BY model_name ORDER BY idx))
SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY idx) - 1 AS INTEGER) AS step, threshold, fpr, tpr
FROM nb
WHERE NOT (pf IS NOT NULL AND nf IS NOT NULL AND ((pf = fpr AND nf = fpr) OR (pt = tpr AND nt = tpr)))
"""

THRESHOLD_SWEEP_SQL = f"""
WITH c AS (SELECT model_name, t AS threshold,
                  count_if(label = 1 AND prob >= t) AS tp, count_if(label = 0 AND prob >= t) AS fp,
                  count_if(label = 1 AND prob < t) AS fn
           FROM ({CLASSIFIED}), (VALUES (0.3), (0.4), (0.5), (0.6), (0.7)) v(t) GROUP BY ALL),
m AS (SELECT model_name, CAST(threshold AS DOUBLE) AS threshold, {_r("tp", "tp + fp")} AS precision,
             {_r("tp", "tp + fn")} AS recall,
             {_r(f"2 * {_r('tp', 'tp + fp')} * {_r('tp', 'tp + fn')}", f"{_r('tp', 'tp + fp')} + {_r('tp', 'tp + fn')}")} AS f1
      FROM c)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1 AS best FROM m
"""

REGRESSION_METRICS_SQL = f"""
SELECT model_name, CAST(count(*) AS BIGINT) AS n, avg(pow(estimate - price, 2)) AS mse,
       CASE WHEN var_pop(price) > 0 THEN 1 - avg(pow(estimate - price, 2)) / var_pop(price) END AS r2
FROM ({TEST_SCORES}) WHERE estimate IS NOT NULL GROUP BY model_name
"""

EVALUATE_SCORES_SQL = f"""
SELECT m.model_name, CAST(coalesce(a.positives + a.negatives, 0) AS BIGINT) AS n_class, a.auc,
       r.precision, r.recall, r.f1, CAST(coalesce(g.n, 0) AS BIGINT) AS n_reg, g.mse, g.r2
FROM (SELECT DISTINCT model_name FROM ({TEST_SCORES})) m
LEFT JOIN ({ROC_AUC_SQL}) a USING (model_name)
LEFT JOIN (SELECT * FROM ({CLASSIFICATION_REPORT_SQL}) WHERE row_name = '1') r USING (model_name)
LEFT JOIN ({REGRESSION_METRICS_SQL}) g USING (model_name)
"""
