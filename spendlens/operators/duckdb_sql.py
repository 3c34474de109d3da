"""DuckDB statements that state what the queries return, for cross-checks.

Each constant is a complete statement over the raw tables ``po_lines``,
``region_tiers``, ``payment_terms`` and ``scenarios`` (registered as views
of those names).  They re-derive the clean ledger with window functions
and plain aggregates, independently of the Spark plans, so comparing the
two checks the Spark operators.  Money is summed as ``DECIMAL(30,6)`` as
in the library.
"""

from __future__ import annotations

from spendlens.operators.quality import CHECKS
from spendlens.operators.sql_layer import SQL_ANALYSES

M = "DECIMAL(30,6)"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END AS {c}")


LEDGER_CTES = f"""
raw AS (
  SELECT po_id, po_line_id, supplier_id, supplier_name, supplier_country, item, category, business_unit,
         {_date('order_date')}, {_date('promised_date')}, {_date('delivery_date')},
         CASE WHEN NOT isnan(quantity) THEN quantity END AS quantity,
         CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price,
         CASE WHEN NOT isnan(line_spend) THEN line_spend END AS line_spend,
         payment_terms, contract_status, quality_outcome, record_seq, batch_id, loaded_at
  FROM po_lines),
flags AS (
  SELECT *,
         supplier_id IS NULL OR supplier_name IS NULL AS missing_supplier,
         unit_price IS NULL AS missing_unit_price,
         coalesce(quantity <= 0, true) AS nonpositive_quantity,
         coalesce(unit_price <= 0, false) AS nonpositive_unit_price,
         coalesce(delivery_date < order_date, false) AS delivery_before_order,
         order_date IS NULL OR promised_date IS NULL OR delivery_date IS NULL AS missing_or_unparseable_date,
         coalesce(datediff('day', promised_date, delivery_date) > 120, false) AS delivery_slip_gt_120d,
         NOT coalesce(contract_status IN ('On-Contract', 'Off-Contract'), false) AS invalid_contract_status,
         NOT coalesce(quality_outcome IN ('OK', 'MINOR_DEFECT', 'MAJOR_DEFECT', 'REJECTED'), false)
           AS invalid_quality_label
  FROM raw),
item_median AS (
  SELECT item, median(unit_price) AS item_median FROM raw WHERE unit_price IS NOT NULL GROUP BY item),
item_stats AS (
  SELECT r.item, m.item_median, median(abs(r.unit_price - m.item_median)) AS item_mad
  FROM raw r JOIN item_median m ON r.item = m.item
  WHERE r.unit_price IS NOT NULL GROUP BY r.item, m.item_median),
flagged AS (
  SELECT f.*, s.item_median, s.item_mad,
         CASE WHEN s.item_mad <> 0 THEN 0.6745 * abs(f.unit_price - s.item_median) / s.item_mad END AS robust_z,
         coalesce(f.unit_price > 0 AND (f.unit_price > 4 * s.item_median
                  OR coalesce(CASE WHEN s.item_mad <> 0
                                   THEN 0.6745 * abs(f.unit_price - s.item_median) / s.item_mad END > 8, false)),
                  false) AS extreme_unit_price_outlier,
         row_number() OVER (PARTITION BY f.po_line_id ORDER BY f.record_seq) AS copy_no
  FROM flags f LEFT JOIN item_stats s ON f.item = s.item),
survivors AS (
  SELECT * FROM flagged
  WHERE copy_no = 1 AND NOT (missing_supplier OR missing_unit_price OR nonpositive_quantity
        OR nonpositive_unit_price OR delivery_before_order OR extreme_unit_price_outlier)),
clean AS (
  SELECT po_id, po_line_id, supplier_id, supplier_name, supplier_country, item, category, business_unit,
         order_date, promised_date, delivery_date, quantity, unit_price,
         round_even(quantity * unit_price * 100.0, 0) / 100.0 AS line_spend,
         payment_terms,
         CASE WHEN contract_status IN ('On-Contract', 'Off-Contract') THEN contract_status
              ELSE 'Off-Contract' END AS contract_status,
         quality_outcome, record_seq,
         coalesce(delivery_date <= promised_date, false) AS on_time,
         CAST(datediff('day', order_date, delivery_date) AS INTEGER) AS lead_time_days,
         CAST(datediff('day', order_date, promised_date) AS INTEGER) AS promised_lead_days,
         CAST(datediff('day', promised_date, delivery_date) AS INTEGER) AS delay_days,
         coalesce(quality_outcome IN ('MAJOR_DEFECT', 'REJECTED'), false) AS is_defect,
         strftime(order_date, '%Y-%m') AS order_month,
         CAST(year(order_date) AS VARCHAR) || 'Q' || CAST(quarter(order_date) AS VARCHAR) AS order_quarter,
         CAST(year(order_date) AS INTEGER) AS order_year
  FROM survivors),
tiered AS (
  SELECT c.*, coalesce(t.region_tier, 'HighCost') AS region_tier
  FROM clean c LEFT JOIN region_tiers t ON c.supplier_country = t.country),
bench_ref AS (
  SELECT item, region_tier,
         quantile_cont(unit_price, 0.5) AS reference_price,
         quantile_cont(unit_price, 0.25) AS competitive_price,
         CAST(sum(CAST(unit_price * quantity AS {M})) AS DOUBLE) / CAST(sum(CAST(quantity AS {M})) AS DOUBLE)
           AS weighted_avg_price,
         min(unit_price) AS min_price, max(unit_price) AS max_price,
         stddev_pop(unit_price) / avg(unit_price) AS price_cv,
         count(*) AS n_txns, count(DISTINCT supplier_id) AS n_suppliers,
         CAST(sum(CAST(line_spend AS {M})) AS DOUBLE) AS group_spend,
         count(*) >= 20 AND count(DISTINCT supplier_id) >= 2 AS benchmarkable,
         min(category) AS category
  FROM tiered GROUP BY item, region_tier),
bl AS (
  SELECT t.*, b.reference_price, b.competitive_price, b.n_suppliers AS group_suppliers
  FROM tiered t JOIN bench_ref b ON t.item = b.item AND t.region_tier = b.region_tier
  WHERE b.benchmarkable),
sip AS (
  SELECT supplier_id, supplier_name, category, item, region_tier,
         CAST(sum(CAST(unit_price * quantity AS {M})) AS DOUBLE) / CAST(sum(CAST(quantity AS {M})) AS DOUBLE)
           AS supplier_price,
         max(reference_price) AS reference_price, max(competitive_price) AS competitive_price,
         CAST(sum(CAST(quantity AS {M})) AS DOUBLE) AS quantity,
         CAST(sum(CAST(line_spend AS {M})) AS DOUBLE) AS spend,
         count(*) AS lines
  FROM bl GROUP BY supplier_id, supplier_name, category, item, region_tier),
sip_full AS (
  SELECT *, supplier_price / reference_price - 1 AS price_premium,
         round_even(100 * supplier_price / reference_price * 10.0, 0) / 10.0 AS price_index,
         supplier_price / competitive_price - 1 AS premium_vs_competitive,
         supplier_price / reference_price - 1 > 0.10 AS overpriced,
         greatest((supplier_price - reference_price) * quantity, 0.0) AS excess_spend_vs_reference
  FROM sip),
spp AS (
  SELECT supplier_id, supplier_name,
         CAST(sum(CAST(spend AS {M})) AS DOUBLE) AS benchmarked_spend,
         coalesce(sum(price_premium * spend) / nullif(CAST(sum(CAST(spend AS {M})) AS DOUBLE), 0), 0.0)
           AS weighted_price_premium,
         CAST(coalesce(sum(CASE WHEN overpriced THEN CAST(spend AS {M}) END), 0) AS DOUBLE) AS overpriced_spend,
         count(DISTINCT item) AS n_items,
         count(DISTINCT CASE WHEN overpriced THEN item END) AS n_overpriced_items,
         CAST(sum(CAST(excess_spend_vs_reference AS {M})) AS DOUBLE) AS excess_spend_vs_reference
  FROM sip_full GROUP BY supplier_id, supplier_name),
spp_full AS (
  SELECT supplier_id, supplier_name, benchmarked_spend, weighted_price_premium,
         round_even(100 * (1 + weighted_price_premium) * 10.0, 0) / 10.0 AS weighted_price_index,
         overpriced_spend,
         coalesce(overpriced_spend / nullif(benchmarked_spend, 0), 0.0) AS overpriced_share,
         n_items, n_overpriced_items, excess_spend_vs_reference,
         coalesce(overpriced_spend / nullif(benchmarked_spend, 0), 0.0) > 0.5 AND n_overpriced_items >= 2
           AS persistent_premium
  FROM spp),
ocr AS (
  SELECT item, region_tier, quantile_cont(unit_price, 0.5) AS on_contract_ref_price
  FROM tiered WHERE contract_status = 'On-Contract' GROUP BY item, region_tier),
ml AS (
  SELECT t.po_line_id, t.supplier_id, t.supplier_name, t.category, t.item, t.region_tier, t.quantity,
         t.unit_price, t.line_spend, o.on_contract_ref_price,
         greatest((t.unit_price - o.on_contract_ref_price) * t.quantity, 0.0) AS maverick_premium_value
  FROM tiered t JOIN ocr o ON t.item = o.item AND t.region_tier = o.region_tier
  WHERE t.contract_status = 'Off-Contract'),
"""


def _with(*ctes: str) -> str:
    return "WITH " + LEDGER_CTES + ",\n".join(ctes) + "\n"


def _q(body: str, *ctes: str) -> str:
    if ctes:
        return _with(*ctes) + body
    return "WITH " + LEDGER_CTES.rstrip().rstrip(",") + "\n" + body


def _money(c: str) -> str:
    return f"CAST(sum(CAST({c} AS {M})) AS DOUBLE)"


def _r(expr: str, n: int) -> str:
    return f"(round_even(({expr}) * {10.0 ** n}, 0) / {10.0 ** n})"


LEDGER_INGEST_CLEAN = _q("SELECT * FROM clean")

QUALITY_COUNTS = """
counts AS (
  SELECT count(*) AS raw_rows,
         count(*) - count(DISTINCT po_line_id) AS duplicate_po_line_id,
         (SELECT coalesce(sum(n - 1), 0) FROM (
            SELECT count(*) AS n FROM raw
            GROUP BY po_id, po_line_id, supplier_id, supplier_name, supplier_country, item, category,
                     business_unit, order_date, promised_date, delivery_date, quantity, unit_price,
                     line_spend, payment_terms, contract_status, quality_outcome)) AS exact_duplicate_rows,
         count_if(missing_supplier) AS missing_supplier,
         count_if(missing_unit_price) AS missing_unit_price,
         count_if(nonpositive_quantity) AS nonpositive_quantity,
         count_if(nonpositive_unit_price) AS nonpositive_unit_price,
         count_if(delivery_before_order) AS delivery_before_order,
         count_if(missing_or_unparseable_date) AS missing_or_unparseable_date,
         count_if(delivery_slip_gt_120d) AS delivery_slip_gt_120d,
         count_if(extreme_unit_price_outlier) AS extreme_unit_price_outlier,
         count_if(invalid_contract_status) AS invalid_contract_status,
         count_if(invalid_quality_label) AS invalid_quality_label
  FROM flagged)
"""

QUALITY_CHECKS = _q(
    " UNION ALL ".join(
        f"SELECT '{n}' AS name, CAST({n} AS BIGINT) AS flagged, "
        f"{_r(f'100.0 * {n} / raw_rows', 3)} AS pct_of_raw, '{action}' AS action, '{severity}' AS severity "
        f"FROM counts" for n, severity, action in CHECKS),
    QUALITY_COUNTS)

QUALITY_SUMMARY = _q(f"""
SELECT (SELECT count(*) FROM raw) AS raw_rows,
       (SELECT count(*) FROM survivors) AS clean_rows,
       (SELECT count(*) FROM raw) - (SELECT count(*) FROM survivors) AS rows_removed,
       (SELECT count_if(invalid_contract_status) FROM survivors) AS rows_repaired,
       {_r('100.0 * (SELECT count(*) FROM survivors) / (SELECT count(*) FROM raw)', 2)} AS dq_score
""")

PRICE_OUTLIER_LINES = _q("""
SELECT record_seq, po_line_id, item, unit_price, item_median, item_mad, robust_z
FROM flagged WHERE extreme_unit_price_outlier
""")

NIGHTLY_PRICE_ALERTS = _q("""
SELECT f.batch_id, f.record_seq, f.po_line_id, f.item, f.unit_price, k.n_prices, k.item_median, k.item_mad,
       f.extreme_unit_price_outlier AS confirmed
FROM flagged f JOIN (
  SELECT m.item, m.batch_id, any_value(m.n_prices) AS n_prices, any_value(m.item_median) AS item_median,
         median(abs(r.unit_price - m.item_median)) AS item_mad
  FROM raw r JOIN (
    SELECT b.item, b.batch_id, count(*) AS n_prices, median(p.unit_price) AS item_median
    FROM (SELECT DISTINCT item, batch_id FROM raw) b JOIN raw p ON p.item = b.item AND p.batch_id <= b.batch_id
    WHERE p.unit_price IS NOT NULL GROUP BY ALL HAVING count(*) >= 20) m
    ON r.item = m.item AND r.batch_id <= m.batch_id
  WHERE r.unit_price IS NOT NULL GROUP BY m.item, m.batch_id) k ON f.item = k.item AND f.batch_id = k.batch_id
WHERE f.unit_price > 0 AND (f.unit_price > 4 * k.item_median
      OR (k.item_mad <> 0 AND 0.6745 * abs(f.unit_price - k.item_median) / nullif(k.item_mad, 0) > 8))
""")

QUALITY_CHECKS_BY_BATCH = _q("""
SELECT batch_id, count(*) AS raw_rows,
       count_if(missing_supplier) AS missing_supplier,
       count_if(missing_unit_price) AS missing_unit_price,
       count_if(nonpositive_quantity) AS nonpositive_quantity,
       count_if(nonpositive_unit_price) AS nonpositive_unit_price,
       count_if(delivery_before_order) AS delivery_before_order,
       count_if(missing_or_unparseable_date) AS missing_or_unparseable_date,
       count_if(delivery_slip_gt_120d) AS delivery_slip_gt_120d,
       count_if(invalid_contract_status) AS invalid_contract_status,
       count_if(invalid_quality_label) AS invalid_quality_label,
       count_if(coalesce(datediff('day', order_date, CAST(loaded_at AS DATE)) > 7, false)) AS late_rows
FROM flags GROUP BY batch_id
""")

SQL_VIEWS_REGISTER = _q("SELECT * FROM tiered")

SPEND_KPIS = _q(f"""
SELECT {_money('line_spend')} AS total_spend, {_money('quantity')} AS total_quantity,
       count(*) AS po_line_count, count(DISTINCT po_id) AS po_count,
       count(DISTINCT supplier_id) AS supplier_count, count(DISTINCT category) AS category_count,
       count(DISTINCT business_unit) AS business_unit_count,
       count(DISTINCT supplier_country) AS country_count, count(DISTINCT item) AS item_count,
       (SELECT avg(s) FROM (SELECT CAST(sum(CAST(line_spend AS {M})) AS DOUBLE) AS s FROM clean
                            WHERE po_id IS NOT NULL GROUP BY po_id)) AS avg_po_value,
       avg(line_spend) AS avg_line_value,
       CAST(sum(CAST(unit_price * quantity AS {M})) AS DOUBLE) / CAST(sum(CAST(quantity AS {M})) AS DOUBLE)
         AS spend_weighted_avg_unit_price
FROM clean
""")

SPEND_BY_SUPPLIER = _q(f"""
SELECT supplier_id, supplier_name, {_money('line_spend')} AS spend, count(*) AS lines,
       count(DISTINCT category) AS categories
FROM clean GROUP BY supplier_id, supplier_name
""")


def _spend_by(keys: str, where: str = "") -> str:
    return _q(f"SELECT {keys}, {_money('line_spend')} AS spend FROM clean {where} GROUP BY {keys}")


SPEND_BY_CATEGORY = _spend_by("category")
SPEND_BY_BUSINESS_UNIT = _spend_by("business_unit")
SPEND_BY_COUNTRY = _spend_by("supplier_country", "WHERE supplier_country IS NOT NULL")
SPEND_BY_ITEM = _spend_by("category, item")
SPEND_MONTHLY = _spend_by("order_month", "WHERE order_month IS NOT NULL")
SPEND_QUARTERLY = _spend_by("order_quarter", "WHERE order_quarter IS NOT NULL")
SPEND_MONTHLY_BY_CATEGORY = _spend_by("order_month, category", "WHERE order_month IS NOT NULL")
TOP_CATEGORIES = _q(f"""
SELECT category, {_money('line_spend')} AS spend FROM clean GROUP BY category
ORDER BY spend DESC, category LIMIT 10
""")


def _pareto_cte(keys: str, name: str = "par") -> str:
    order = ", ".join(f"{k.strip()} ASC" for k in keys.split(","))
    return f"""
{name}_g AS (SELECT {keys}, sum(CAST(line_spend AS {M})) AS s FROM clean GROUP BY {keys}),
{name} AS (
  SELECT {keys}, CAST(s AS DOUBLE) AS spend,
         CAST(s AS DOUBLE) / CAST(sum(s) OVER () AS DOUBLE) AS share,
         CAST(sum(s) OVER (ORDER BY s DESC, {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(s) OVER () AS DOUBLE) AS cum_share,
         CAST(row_number() OVER (ORDER BY s DESC, {order}) AS INTEGER) AS rank,
         coalesce(CAST(sum(s) OVER (ORDER BY s DESC, {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - s
                       AS DOUBLE) / CAST(sum(s) OVER () AS DOUBLE) < 0.80, true) AS within_80pct
  FROM {name}_g)"""


PARETO_SUPPLIER = _q("SELECT * FROM par", _pareto_cte("supplier_id, supplier_name"))
PARETO_CATEGORY = _q("SELECT * FROM par", _pareto_cte("category"))
PARETO_BUSINESS_UNIT = _q("SELECT * FROM par", _pareto_cte("business_unit"))

_SUPPLIER_CATEGORY = f"""
sc AS (SELECT category, supplier_id, sum(CAST(line_spend AS {M})) AS s FROM clean GROUP BY category, supplier_id),
sct AS (SELECT sc.*, sum(s) OVER (PARTITION BY category) AS t FROM sc)"""

CATEGORY_SUPPLIER_CONCENTRATION = _q("""
SELECT category, sum(power(CAST(s AS DOUBLE) / CAST(t AS DOUBLE), 2)) AS supplier_hhi,
       count(DISTINCT supplier_id) AS n_suppliers
FROM sct GROUP BY category
""", _SUPPLIER_CATEGORY)

CATEGORY_CONCENTRATION_RISK = _q("""
SELECT category, sum(power(CAST(s AS DOUBLE) / CAST(t AS DOUBLE), 2)) AS supplier_hhi,
       count(DISTINCT supplier_id) AS n_suppliers,
       max(CAST(s AS DOUBLE) / CAST(t AS DOUBLE)) AS top_supplier_share,
       sum(power(CAST(s AS DOUBLE) / CAST(t AS DOUBLE), 2)) >= 0.60
         OR max(CAST(s AS DOUBLE) / CAST(t AS DOUBLE)) >= 0.40 AS single_source_flag
FROM sct GROUP BY category
""", _SUPPLIER_CATEGORY)

CONCENTRATION_KPIS = _q(f"""
SELECT (SELECT count_if(within_80pct) FROM par) AS suppliers_for_80pct_spend,
       {_r('100.0 * (SELECT count_if(within_80pct) FROM par) / (SELECT count(DISTINCT supplier_id) FROM clean)', 1)}
         AS suppliers_for_80pct_pct,
       (SELECT count_if(within_80pct) FROM pc) AS categories_for_80pct_spend,
       {_r('(SELECT sum(power(share, 2)) FROM par)', 4)} AS supplier_spend_hhi,
       {_r('(SELECT sum(power(share, 2)) FROM pc)', 4)} AS category_spend_hhi,
       {_r('(SELECT sum(spend) FROM par WHERE rank <= 10) / (SELECT sum(spend) FROM par)', 4)}
         AS top10_supplier_spend_share
""", _pareto_cte("supplier_id, supplier_name"), _pareto_cte("category", "pc"))

BENCHMARK_REFERENCE = _q("SELECT * FROM bench_ref")

BENCHMARK_LINES = _q("""
SELECT po_line_id, supplier_id, business_unit, item, region_tier, contract_status, quantity, unit_price,
       line_spend, reference_price, competitive_price FROM bl
""")

SUPPLIER_ITEM_PREMIUM = _q("SELECT * FROM sip_full")
SUPPLIER_PRICE_POSITION = _q("SELECT * FROM spp_full")

CATEGORY_PRICE_DISPERSION = _q("""
SELECT c.category, c.mean_price_cv, c.max_price_cv, c.benchmarkable_groups, p.weighted_price_premium
FROM (SELECT category, avg(price_cv) AS mean_price_cv, max(price_cv) AS max_price_cv,
             count(*) AS benchmarkable_groups
      FROM bench_ref WHERE benchmarkable GROUP BY category) c
LEFT JOIN (SELECT category, sum(price_premium * spend) / CAST(sum(CAST(spend AS DECIMAL(30,6))) AS DOUBLE)
                  AS weighted_price_premium
           FROM sip_full GROUP BY category) p ON c.category = p.category
""")

BU_PRICE_POSITION = _q(f"""
SELECT business_unit, {_money('line_spend')} AS benchmarked_spend,
       sum((unit_price / reference_price - 1) * line_spend) / {_money('line_spend')} AS weighted_price_premium,
       {_money('greatest((unit_price - reference_price) * quantity, 0.0)')} AS excess_spend_vs_reference
FROM bl GROUP BY business_unit
""")

BENCHMARK_KPIS = _q(f"""
SELECT (SELECT count_if(benchmarkable) FROM bench_ref) AS benchmarkable_groups,
       {_r(f"(SELECT CAST(sum(CAST(group_spend AS {M})) AS DOUBLE) FROM bench_ref WHERE benchmarkable) / (SELECT {_money('line_spend')} FROM clean)", 4)}
         AS benchmarkable_spend_share,
       (SELECT count_if(overpriced) FROM sip_full) AS overpriced_supplier_item_combos,
       (SELECT avg(price_premium) FROM sip_full WHERE overpriced) AS avg_overpriced_premium,
       (SELECT coalesce({_money('excess_spend_vs_reference')}, 0.0) FROM sip_full) AS total_excess_vs_reference,
       (SELECT count_if(overpriced_spend > 0) FROM spp_full) AS n_overpriced_suppliers,
       (SELECT count_if(persistent_premium) FROM spp_full) AS n_persistent_premium_suppliers
""")

ON_CONTRACT_REFERENCE = _q("SELECT * FROM ocr")
MAVERICK_LINES = _q("""
SELECT po_line_id, supplier_id, category, item, region_tier, quantity, unit_price, line_spend,
       on_contract_ref_price, maverick_premium_value FROM ml
""")


def _compliance(keys: str) -> str:
    return f"""
SELECT {keys}, {_money('line_spend')} AS total_spend,
       CAST(coalesce(sum(CASE WHEN contract_status = 'On-Contract' THEN CAST(line_spend AS {M}) END), 0) AS DOUBLE)
         AS on_contract_spend,
       CAST(sum(CAST(line_spend AS {M}))
            - coalesce(sum(CASE WHEN contract_status = 'On-Contract' THEN CAST(line_spend AS {M}) END), 0) AS DOUBLE)
         AS off_contract_spend,
       count(*) AS lines, count_if(contract_status <> 'On-Contract') AS off_contract_lines,
       CAST(coalesce(sum(CASE WHEN contract_status = 'On-Contract' THEN CAST(line_spend AS {M}) END), 0) AS DOUBLE)
         / nullif({_money('line_spend')}, 0) AS compliance_rate
FROM clean GROUP BY {keys}"""


_COMPLIANCE_SUPPLIER = f"""
csup AS ({_compliance('supplier_id, supplier_name')}),
csup_full AS (
  SELECT c.*, coalesce(p.prem, 0.0) AS addressable_premium
  FROM csup c LEFT JOIN (SELECT supplier_id, {_money('maverick_premium_value')} AS prem FROM ml GROUP BY supplier_id) p
    ON c.supplier_id = p.supplier_id)"""

COMPLIANCE_BY_SUPPLIER = _q("SELECT * FROM csup_full", _COMPLIANCE_SUPPLIER)
COMPLIANCE_BY_CATEGORY = _q(f"""
SELECT c.*, coalesce(p.prem, 0.0) AS addressable_premium
FROM ({_compliance('category')}) c
LEFT JOIN (SELECT category, {_money('maverick_premium_value')} AS prem FROM ml GROUP BY category) p
  ON c.category = p.category
""")
COMPLIANCE_BY_BUSINESS_UNIT = _q(_compliance("business_unit"))

COMPLIANCE_KPIS = _q(f"""
SELECT t.total_spend, t.on_spend AS on_contract_spend, t.off_spend AS off_contract_spend,
       {_r('t.on_spend / t.total_spend', 4)} AS compliance_rate_spend,
       {_r('t.n_on / t.n', 4)} AS compliance_rate_count,
       0.90 AS compliance_target,
       greatest(0.90 * t.total_spend - t.on_spend, 0.0) AS gap_to_target_spend,
       (SELECT coalesce({_money('line_spend')}, 0.0) FROM ml) AS redirectable_off_contract_spend,
       (SELECT coalesce({_money('maverick_premium_value')}, 0.0) FROM ml) AS addressable_maverick_premium,
       (SELECT count_if(compliance_rate < 0.5) FROM csup_full) AS n_suppliers_below_50pct_compliance
FROM (SELECT {_money('line_spend')} AS total_spend,
             CAST(coalesce(sum(CASE WHEN contract_status = 'On-Contract' THEN CAST(line_spend AS {M}) END), 0) AS DOUBLE) AS on_spend,
             CAST(sum(CAST(line_spend AS {M}))
                  - coalesce(sum(CASE WHEN contract_status = 'On-Contract' THEN CAST(line_spend AS {M}) END), 0) AS DOUBLE) AS off_spend,
             CAST(count_if(contract_status = 'On-Contract') AS DOUBLE) AS n_on, CAST(count(*) AS DOUBLE) AS n
      FROM clean) t
""", _COMPLIANCE_SUPPLIER)


def _clip(e: str) -> str:
    return f"least(greatest({e}, 0.0), 100.0)"


SCORECARD_CTES = f"""
sm AS (
  SELECT supplier_id, supplier_name, {_money('line_spend')} AS spend, count(*) AS lines,
         count(DISTINCT category) AS categories,
         CAST(count_if(on_time) AS DOUBLE) / count(*) AS otd_rate,
         CAST(count_if(is_defect) AS DOUBLE) / count(*) AS defect_rate,
         CAST(count_if(contract_status = 'On-Contract') AS DOUBLE) / count(*) AS on_contract_rate,
         coalesce(stddev_samp(delay_days), 0.0) AS delay_std,
         avg(delay_days) AS delay_mean, avg(lead_time_days) AS lead_time_mean
  FROM clean GROUP BY supplier_id, supplier_name),
ss AS (
  SELECT sm.*, coalesce(p.weighted_price_premium, 0.0) AS weighted_price_premium
  FROM sm LEFT JOIN spp_full p ON sm.supplier_id = p.supplier_id AND sm.supplier_name = p.supplier_name),
sss AS (
  SELECT *,
         {_clip('100 * (0.30 - weighted_price_premium) / 0.35')} AS cost_score,
         {_clip('100 * otd_rate')} AS delivery_score,
         {_clip('100 * (1 - defect_rate / 0.12)')} AS quality_score,
         {_clip('100 * on_contract_rate')} AS compliance_score,
         {_clip('100 * (1 - delay_std / 30.0)')} AS leadtime_score
  FROM ss),
spi AS (
  SELECT *, {_r('0.30 * cost_score + 0.20 * delivery_score + 0.20 * quality_score + 0.15 * compliance_score + 0.15 * leadtime_score', 2)} AS spi
  FROM sss),
q AS (
  SELECT quantile_cont(spi, 0.75) AS p75, quantile_cont(spi, 0.5) AS p50, quantile_cont(spi, 0.25) AS p25
  FROM spi WHERE spend >= 250000),
scorecard AS (
  SELECT s.*,
         CASE WHEN s.spend >= 250000 THEN CAST(row_number() OVER (PARTITION BY s.spend >= 250000
              ORDER BY s.spi DESC, s.supplier_id, s.supplier_name) AS INTEGER) END AS spi_rank,
         CASE WHEN s.spend < 250000 THEN 'Unranked' WHEN s.spi >= q.p75 THEN 'A' WHEN s.spi >= q.p50 THEN 'B'
              WHEN s.spi >= q.p25 THEN 'C' ELSE 'D' END AS performance_tier
  FROM spi s, q)"""

SUPPLIER_SCORECARD = _q("SELECT * FROM scorecard", SCORECARD_CTES)

SCORECARD_KPIS = _q(f"""
SELECT {_r("(SELECT avg(spi) FROM scorecard WHERE performance_tier <> 'Unranked')", 2)} AS avg_spi,
       {_r("(SELECT median(spi) FROM scorecard WHERE performance_tier <> 'Unranked')", 2)} AS median_spi,
       (SELECT count_if(performance_tier <> 'Unranked') FROM scorecard) AS ranked_suppliers,
       (SELECT count_if(performance_tier = 'A') FROM scorecard) AS tier_a_suppliers,
       (SELECT count_if(performance_tier = 'D') FROM scorecard) AS tier_d_suppliers,
       {_r('(SELECT CAST(count_if(on_time) AS DOUBLE) / count(*) FROM clean)', 4)} AS avg_otd_rate,
       {_r('(SELECT CAST(count_if(is_defect) AS DOUBLE) / count(*) FROM clean)', 4)} AS avg_defect_rate
""", SCORECARD_CTES)

SPI_HISTOGRAM = _q("""
SELECT b AS bin, (b - 1) * (100.0 / 24) AS bin_low, b * (100.0 / 24) AS bin_high, count(*) AS suppliers
FROM (SELECT CAST(least(floor(spi * 24 / 100) + 1, 24) AS INTEGER) AS b FROM scorecard
      WHERE performance_tier <> 'Unranked') GROUP BY b
""", SCORECARD_CTES)

SPEND_BY_TIER = _q(f"""
SELECT performance_tier, count(*) AS suppliers, {_money('spend')} AS spend FROM scorecard
WHERE performance_tier IN ('A', 'B', 'C', 'D') GROUP BY performance_tier
""", SCORECARD_CTES)

RISK_CTES = f"""
rp AS (
  SELECT supplier_id, supplier_name, {_money('line_spend')} AS spend, count(*) AS lines,
         1 - CAST(count_if(on_time) AS DOUBLE) / count(*) AS late_rate,
         coalesce(avg(CASE WHEN delay_days > 0 THEN delay_days END), 0.0) AS avg_late_delay,
         CAST(count_if(is_defect) AS DOUBLE) / count(*) AS defect_rate
  FROM clean GROUP BY supplier_id, supplier_name),
vi AS (
  SELECT supplier_id, item, stddev_pop(unit_price) / avg(unit_price) AS cv, {_money('line_spend')} AS s
  FROM clean GROUP BY supplier_id, item HAVING count(*) >= 5 AND avg(unit_price) > 0),
vol AS (SELECT supplier_id, sum(cv * s) / sum(s) AS price_cv FROM vi GROUP BY supplier_id),
dep AS (SELECT supplier_id, max(CAST(s AS DOUBLE) / CAST(t AS DOUBLE)) AS max_category_share FROM sct GROUP BY supplier_id),
med AS (SELECT median(CAST(epoch(order_date) / 86400 AS BIGINT)) AS m FROM clean),
halves AS (
  SELECT c.*, coalesce(CAST(epoch(c.order_date) / 86400 AS BIGINT) <= med.m, false) AS early FROM clean c, med),
tr AS (
  SELECT supplier_id,
         CASE WHEN count_if(early) >= 10 AND count_if(NOT early) >= 10 THEN
           coalesce(avg(CASE WHEN NOT early THEN CAST(is_defect AS DOUBLE) END)
                    - avg(CASE WHEN early THEN CAST(is_defect AS DOUBLE) END), 0.0) ELSE 0.0 END AS d_defect,
         CASE WHEN count_if(early) >= 10 AND count_if(NOT early) >= 10 THEN
           coalesce(avg(CASE WHEN NOT early THEN delay_days END)
                    - avg(CASE WHEN early THEN delay_days END), 0.0) ELSE 0.0 END AS d_delay
  FROM halves GROUP BY supplier_id),
rj AS (
  SELECT rp.*, coalesce(vol.price_cv, 0.0) AS price_cv, coalesce(dep.max_category_share, 0.0) AS max_category_share,
         coalesce(tr.d_defect, 0.0) AS d_defect, coalesce(tr.d_delay, 0.0) AS d_delay
  FROM rp LEFT JOIN vol ON rp.supplier_id = vol.supplier_id LEFT JOIN dep ON rp.supplier_id = dep.supplier_id
  LEFT JOIN tr ON rp.supplier_id = tr.supplier_id),
rs AS (
  SELECT *,
         {_clip('70 * late_rate / 0.35 + 30 * avg_late_delay / 25.0')} AS delivery_risk,
         {_clip('100 * defect_rate / 0.12')} AS quality_risk,
         {_clip('100 * price_cv / 0.20')} AS price_volatility_risk,
         {_clip('100 * max_category_share / 0.60')} AS concentration_risk,
         {_clip('greatest(0.0, 1500 * d_defect) + greatest(0.0, 4 * d_delay)')} AS trend_risk
  FROM rj),
risk AS (
  SELECT *,
         CASE WHEN composite_risk < 25 THEN 'LOW' WHEN composite_risk < 50 THEN 'MEDIUM'
              WHEN composite_risk < 75 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_band,
         CASE greatest(delivery_risk, quality_risk, price_volatility_risk, concentration_risk, trend_risk)
              WHEN delivery_risk THEN 'delivery' WHEN quality_risk THEN 'quality'
              WHEN price_volatility_risk THEN 'price_volatility' WHEN concentration_risk THEN 'concentration'
              ELSE 'trend' END AS primary_risk_driver
  FROM (SELECT *, {_r('0.25 * delivery_risk + 0.25 * quality_risk + 0.20 * price_volatility_risk + 0.15 * concentration_risk + 0.15 * trend_risk', 2)} AS composite_risk FROM rs)),
isc AS (
  SELECT i.item, i.n_suppliers, i.spend, i.category, i.n_suppliers = 1 AS single_source,
         i.n_suppliers = 2 AS dual_source, t.top_supplier
  FROM (SELECT item, count(DISTINCT supplier_id) AS n_suppliers, {_money('line_spend')} AS spend,
               min(category) AS category FROM clean GROUP BY item) i
  LEFT JOIN (SELECT item, arg_min(supplier_name, (-s, supplier_name)) AS top_supplier
             FROM (SELECT item, supplier_name, sum(CAST(line_spend AS {M})) AS s FROM clean GROUP BY item, supplier_name)
             GROUP BY item) t ON i.item = t.item)"""

SUPPLIER_RISK = _q("""
SELECT supplier_id, supplier_name, spend, lines, late_rate, avg_late_delay, defect_rate, price_cv,
       max_category_share, d_defect, d_delay, delivery_risk, quality_risk, price_volatility_risk,
       concentration_risk, trend_risk, composite_risk, risk_band, primary_risk_driver
FROM risk""", _SUPPLIER_CATEGORY, RISK_CTES)

ITEM_SOURCE_CONCENTRATION = _q("SELECT * FROM isc", _SUPPLIER_CATEGORY, RISK_CTES)
THINLY_SOURCED_ITEMS = _q("SELECT * FROM isc WHERE n_suppliers <= 2", _SUPPLIER_CATEGORY, RISK_CTES)

RISK_KPIS = _q(f"""
SELECT (SELECT count_if(risk_band = 'LOW') FROM risk) AS n_low,
       (SELECT count_if(risk_band = 'MEDIUM') FROM risk) AS n_medium,
       (SELECT count_if(risk_band = 'HIGH') FROM risk) AS n_high,
       (SELECT count_if(risk_band = 'CRITICAL') FROM risk) AS n_critical,
       (SELECT CAST(coalesce(sum(CASE WHEN risk_band IN ('HIGH', 'CRITICAL') THEN CAST(spend AS {M}) END), 0) AS DOUBLE)
        FROM risk) AS high_risk_spend,
       (SELECT count_if(sum_sq >= 0.60 OR top >= 0.40) FROM (
          SELECT category, sum(power(CAST(s AS DOUBLE) / CAST(t AS DOUBLE), 2)) AS sum_sq,
                 max(CAST(s AS DOUBLE) / CAST(t AS DOUBLE)) AS top FROM sct GROUP BY category)) AS single_source_categories,
       (SELECT count_if(single_source) FROM isc) AS single_source_items,
       (SELECT CAST(coalesce(sum(CASE WHEN single_source THEN CAST(spend AS {M}) END), 0) AS DOUBLE) FROM isc)
         AS single_source_item_spend,
       (SELECT count_if(dual_source) FROM isc) AS dual_source_items,
       (SELECT count_if(late_rate > 0.25) FROM risk) AS suppliers_late_rate_gt_25pct,
       (SELECT count_if(defect_rate > 0.05) FROM risk) AS suppliers_defect_rate_gt_5pct
""", _SUPPLIER_CATEGORY, RISK_CTES)

SPEND_BY_RISK_BAND = _q(f"""
SELECT risk_band, CAST(list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], risk_band) AS INTEGER) AS band_order,
       count(*) AS suppliers, {_money('spend')} AS spend
FROM risk GROUP BY risk_band
""", _SUPPLIER_CATEGORY, RISK_CTES)

HIGHEST_RISK_SUPPLIERS = _q("""
SELECT supplier_id, supplier_name, composite_risk, risk_band, primary_risk_driver, spend
FROM risk ORDER BY composite_risk DESC, supplier_id LIMIT 12
""", _SUPPLIER_CATEGORY, RISK_CTES)


def _register_ctes(threshold: float = 0.10, name: str = "reg") -> str:
    g = "supplier_id, supplier_name, category"

    def lever(lines: str, gap: str, label: str) -> str:
        return (f"SELECT {g}, {_money('line_spend')} AS current_spend, {_money(gap)} AS gross_gap, "
                f"count(*) AS lines, '{label}' AS lever FROM {lines} GROUP BY {g}")

    return f"""
{name}_all AS (
  {lever(f"bl WHERE contract_status = 'On-Contract' AND unit_price > reference_price * (1 + {threshold})",
         '(unit_price - reference_price) * quantity', 'price')}
  UNION ALL
  {lever('ml WHERE maverick_premium_value > 0', 'maverick_premium_value', 'compliance')}
  UNION ALL
  {lever('(SELECT *, greatest(reference_price - competitive_price, 0.0) * quantity * 0.60 AS cgap FROM bl '
         'WHERE group_suppliers >= 3 AND unit_price > competitive_price) WHERE cgap > 0', 'cgap', 'consolidation')}
  UNION ALL
  {lever('bl WHERE unit_price <= reference_price AND item IN (SELECT item FROM clean GROUP BY item '
         'HAVING count(DISTINCT business_unit) >= 3)', 'line_spend * 0.015', 'demand')}),
{name} AS (SELECT * FROM {name}_all WHERE gross_gap >= 2000),
{name}_sv AS (SELECT *, gross_gap * 0.25 AS savings_conservative, gross_gap * 0.5 AS savings_base,
                     gross_gap * 0.75 AS savings_aggressive FROM {name})"""


COST_REGISTER = _q("SELECT * FROM reg", _register_ctes())
SAVINGS_REGISTER = _q("SELECT * FROM reg_sv", _register_ctes())

SAVINGS_BY_LEVER = _q(f"""
SELECT lever, count(*) AS opportunities, {_money('current_spend')} AS current_spend,
       {_money('gross_gap')} AS gross_gap, {_money('savings_conservative')} AS savings_conservative,
       {_money('savings_base')} AS savings_base, {_money('savings_aggressive')} AS savings_aggressive
FROM reg_sv GROUP BY lever
""", _register_ctes())

CAPTURE_INCREMENTS = _q("""
SELECT lever, sc AS conservative, sb - sc AS base_increment, sa - sb AS aggressive_increment
FROM (SELECT lever, CAST(sum(CAST(savings_conservative AS DECIMAL(30,6))) AS DOUBLE) AS sc,
             CAST(sum(CAST(savings_base AS DECIMAL(30,6))) AS DOUBLE) AS sb,
             CAST(sum(CAST(savings_aggressive AS DECIMAL(30,6))) AS DOUBLE) AS sa FROM reg_sv GROUP BY lever)
""", _register_ctes())

SAVINGS_WATERFALL = _q("""
SELECT CAST(row_number() OVER (ORDER BY g DESC, lever) AS INTEGER) AS step, lever, g AS value,
       CAST(sum(CAST(g AS DECIMAL(30,6))) OVER (ORDER BY g DESC, lever ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DOUBLE) AS running_total
FROM (SELECT lever, CAST(sum(CAST(gross_gap AS DECIMAL(30,6))) AS DOUBLE) AS g FROM reg_sv GROUP BY lever)
UNION ALL
SELECT CAST(count(DISTINCT lever) + 1 AS INTEGER), 'Total',
       coalesce(CAST(sum(CAST(gross_gap AS DECIMAL(30,6))) AS DOUBLE), 0.0),
       coalesce(CAST(sum(CAST(gross_gap AS DECIMAL(30,6))) AS DOUBLE), 0.0)
FROM reg_sv
""", _register_ctes())

TOP_OPPORTUNITIES = _q("""
SELECT supplier_id, supplier_name, category, lever, current_spend, gross_gap, savings_base FROM reg_sv
ORDER BY savings_base DESC, supplier_id, category, lever LIMIT 20
""", _register_ctes())

OPPORTUNITY_MATRIX = _q("""
SELECT t.supplier_name, c.category,
       coalesce((SELECT CAST(sum(CAST(r.gross_gap AS DECIMAL(30,6))) AS DOUBLE) FROM reg_sv r
                 WHERE r.supplier_name = t.supplier_name AND r.category = c.category), 0.0) AS gross_gap
FROM (SELECT supplier_name FROM reg_sv GROUP BY supplier_name
      ORDER BY sum(CAST(gross_gap AS DECIMAL(30,6))) DESC, supplier_name LIMIT 18) t,
     (SELECT DISTINCT category FROM reg_sv WHERE supplier_name IN (
        SELECT supplier_name FROM reg_sv GROUP BY supplier_name
        ORDER BY sum(CAST(gross_gap AS DECIMAL(30,6))) DESC, supplier_name LIMIT 18)) c
""", _register_ctes())

_YEARS = ("(SELECT CASE WHEN datediff('day', min(order_date), max(order_date)) <> 0 "
          "THEN datediff('day', min(order_date), max(order_date)) / 365.25 END FROM clean)")

_PTO = f"""
pto AS (
  SELECT 'dpo_extension' AS lever, s.payment_terms, CAST(s.s AS DOUBLE) / {_YEARS} AS annual_spend,
         CAST(60 - t.net_days AS INTEGER) AS extra_days,
         CAST(s.s AS DOUBLE) / {_YEARS} * (60 - t.net_days) / 365 AS working_capital_released,
         CAST(s.s AS DOUBLE) / {_YEARS} * (60 - t.net_days) / 365 * 0.09 AS annual_value
  FROM (SELECT payment_terms, sum(CAST(line_spend AS {M})) AS s FROM clean GROUP BY payment_terms) s
  JOIN payment_terms t ON s.payment_terms = t.terms_code WHERE t.net_days < 60
  UNION ALL
  SELECT 'early_pay_discount', '2_10_NET30',
         CAST((SELECT coalesce(sum(CAST(line_spend AS {M})), 0) FROM clean WHERE payment_terms = '2_10_NET30') AS DOUBLE)
           / {_YEARS},
         0, 0.0,
         CAST((SELECT coalesce(sum(CAST(line_spend AS {M})), 0) FROM clean WHERE payment_terms = '2_10_NET30') AS DOUBLE)
           / {_YEARS} * 0.02 * 0.50)"""

PAYMENT_TERMS_OPPORTUNITY = _q("SELECT * FROM pto", _PTO)

SAVINGS_KPIS = _q(f"""
SELECT {_r(_YEARS, 2)} AS analyzed_years,
       (SELECT {_money('line_spend')} FROM clean) AS total_spend,
       (SELECT coalesce({_money('gross_gap')}, 0.0) FROM reg_sv) AS cost_savings_gross_gap,
       (SELECT coalesce({_money('savings_conservative')}, 0.0) FROM reg_sv) AS cost_savings_conservative,
       (SELECT coalesce({_money('savings_base')}, 0.0) FROM reg_sv) AS cost_savings_base,
       (SELECT coalesce({_money('savings_aggressive')}, 0.0) FROM reg_sv) AS cost_savings_aggressive,
       {_r(f"100 * (SELECT coalesce({_money('savings_base')}, 0.0) FROM reg_sv) / (SELECT {_money('line_spend')} FROM clean)", 2)}
         AS cost_savings_base_pct_of_spend,
       (SELECT coalesce({_money('savings_base')}, 0.0) FROM reg_sv) / {_YEARS} AS cost_savings_base_annualized,
       (SELECT sum(annual_value) FROM pto) AS payment_terms_annual_value,
       (SELECT count(*) FROM reg_sv) AS n_opportunities,
       (SELECT count(DISTINCT supplier_id) FROM reg_sv) AS n_suppliers_with_opportunity
""", _register_ctes(), _PTO)

FACT_PO_LINES = _q("""
SELECT po_line_id, po_id, supplier_id, category, business_unit, item, order_date, quantity, unit_price,
       line_spend, payment_terms, contract_status, on_time, is_defect, delay_days, lead_time_days,
       CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key
FROM clean
""")

DIM_BUSINESS_UNIT = _q(f"""
SELECT business_unit, {_money('line_spend')} AS total_spend, count(DISTINCT supplier_id) AS suppliers
FROM clean GROUP BY business_unit
""")

DIM_DATE = _q("""
SELECT CAST(d AS DATE) AS order_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(year(d) AS INTEGER) AS year, CAST(year(d) AS VARCHAR) || 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter,
       strftime(d, '%Y-%m') AS month, strftime(d, '%b %Y') AS month_name
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d FROM clean
      WHERE order_date IS NOT NULL)
""")

# Exact distinct counts per month; the approximate query must stay within 5% of these.
EXACT_DISTINCT_COUNTS = _q("""
SELECT order_month, count(*) AS lines, count(DISTINCT po_id) AS approx_pos,
       count(DISTINCT supplier_id) AS approx_suppliers
FROM clean WHERE order_month IS NOT NULL GROUP BY order_month
""")


def _sql_layer(stmt: str) -> str:
    body = stmt.replace("{pos}", "clean").strip()
    return "WITH " + LEDGER_CTES + body[5:] if body.upper().startswith("WITH ") else _q(body)


# Statements that read the clean ledger alone run as they are; those over peer prices have tests with worked results.
SQL_LAYER = {name: _sql_layer(stmt) for name, stmt in SQL_ANALYSES.items()
             if "{peer_" not in stmt and "{supplier_ranks}" not in stmt}

SUPPLIER_RANKS = _q(f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, supplier_id, supplier_name) AS INT) AS rnk, supplier_name, supplier_id,
       CAST(round(total, 0) AS DOUBLE) AS spend, round(100 * share, 2) AS cumulative_pct,
       CAST(share <= 0.8 AS INT) AS within_top_80pct
FROM (SELECT *, CAST(sum(total) OVER (ORDER BY total DESC) AS DOUBLE) / CAST(sum(total) OVER () AS DOUBLE) AS share
      FROM (SELECT supplier_id, supplier_name, sum(CAST(line_spend AS {M})) AS total FROM clean GROUP BY ALL))
""")

CUMULATIVE_SPEND_SHARE = _q(f"""
SELECT supplier_id, CAST(total AS DOUBLE) AS spend,
       CAST(sum(total) OVER (ORDER BY total DESC) AS DOUBLE) / CAST(sum(total) OVER () AS DOUBLE) AS cumulative_spend_share
FROM (SELECT supplier_id, sum(CAST(line_spend AS {M})) AS total FROM clean GROUP BY supplier_id)
""")

ORACLE_SQL = {
    "ledger_ingest_clean": LEDGER_INGEST_CLEAN,
    "quality_checks": QUALITY_CHECKS,
    "quality_summary": QUALITY_SUMMARY,
    "price_outlier_lines": PRICE_OUTLIER_LINES,
    "nightly_price_alerts": NIGHTLY_PRICE_ALERTS,
    "quality_checks_by_batch": QUALITY_CHECKS_BY_BATCH,
    "sql_views_register": SQL_VIEWS_REGISTER,
    "spend_kpis": SPEND_KPIS,
    "spend_by_supplier": SPEND_BY_SUPPLIER,
    "spend_by_category": SPEND_BY_CATEGORY,
    "spend_by_business_unit": SPEND_BY_BUSINESS_UNIT,
    "spend_by_country": SPEND_BY_COUNTRY,
    "spend_by_item": SPEND_BY_ITEM,
    "spend_monthly": SPEND_MONTHLY,
    "spend_quarterly": SPEND_QUARTERLY,
    "spend_monthly_by_category": SPEND_MONTHLY_BY_CATEGORY,
    "top_categories": TOP_CATEGORIES,
    "pareto_supplier": PARETO_SUPPLIER,
    "pareto_category": PARETO_CATEGORY,
    "pareto_business_unit": PARETO_BUSINESS_UNIT,
    "category_supplier_concentration": CATEGORY_SUPPLIER_CONCENTRATION,
    "concentration_kpis": CONCENTRATION_KPIS,
    "benchmark_reference": BENCHMARK_REFERENCE,
    "benchmark_lines": BENCHMARK_LINES,
    "supplier_item_premium": SUPPLIER_ITEM_PREMIUM,
    "supplier_price_position": SUPPLIER_PRICE_POSITION,
    "category_price_dispersion": CATEGORY_PRICE_DISPERSION,
    "bu_price_position": BU_PRICE_POSITION,
    "benchmark_kpis": BENCHMARK_KPIS,
    "on_contract_reference": ON_CONTRACT_REFERENCE,
    "maverick_lines": MAVERICK_LINES,
    "compliance_by_supplier": COMPLIANCE_BY_SUPPLIER,
    "compliance_by_category": COMPLIANCE_BY_CATEGORY,
    "compliance_by_business_unit": COMPLIANCE_BY_BUSINESS_UNIT,
    "compliance_kpis": COMPLIANCE_KPIS,
    "supplier_scorecard": SUPPLIER_SCORECARD,
    "scorecard_kpis": SCORECARD_KPIS,
    "spi_histogram": SPI_HISTOGRAM,
    "spend_by_tier": SPEND_BY_TIER,
    "supplier_risk": SUPPLIER_RISK,
    "category_concentration_risk": CATEGORY_CONCENTRATION_RISK,
    "item_source_concentration": ITEM_SOURCE_CONCENTRATION,
    "thinly_sourced_items": THINLY_SOURCED_ITEMS,
    "risk_kpis": RISK_KPIS,
    "spend_by_risk_band": SPEND_BY_RISK_BAND,
    "highest_risk_suppliers": HIGHEST_RISK_SUPPLIERS,
    "cost_register": COST_REGISTER,
    "savings_register": SAVINGS_REGISTER,
    "savings_by_lever": SAVINGS_BY_LEVER,
    "capture_increments": CAPTURE_INCREMENTS,
    "savings_waterfall": SAVINGS_WATERFALL,
    "top_opportunities": TOP_OPPORTUNITIES,
    "opportunity_matrix": OPPORTUNITY_MATRIX,
    "payment_terms_opportunity": PAYMENT_TERMS_OPPORTUNITY,
    "savings_kpis": SAVINGS_KPIS,
    "fact_po_lines": FACT_PO_LINES,
    "dim_business_unit": DIM_BUSINESS_UNIT,
    "dim_date": DIM_DATE,
    **SQL_LAYER,
    "sql_supplier_pareto": SUPPLIER_RANKS,
    "cumulative_spend_share": CUMULATIVE_SPEND_SHARE,
}
