"""What each job returns, stated as DuckDB SQL over the feed tables.

These statements are the tests' independent account of the jobs in ``jobs``: they
run in DuckDB over the feed tables registered as views under their feed names, and
the tests compare their rows with the Spark jobs' rows. The run date is the newest
batch of the sales feed, as in the jobs. Jobs whose result depends on a fitted
model, or that only report what they wrote, have no statement here.
"""

from __future__ import annotations

_TRIM = r"NULLIF(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '')"


def _cte_chain(route_days: int = 14, stock: str | None = "daily", allowlist: bool = True,
               segments: str = "potential") -> str:
    """The daily job over popularity candidates as a chain of common table expressions."""
    brand = _TRIM.format(c="desc_marca")
    category = _TRIM.format(c="desc_categoria")
    if stock == "daily":
        demand = """demand AS (
  SELECT company, branch, sku, sum(day_cases) AS total, count(*) AS n FROM (
    SELECT company, branch, sku, sale_date, sum(cases) AS day_cases
    FROM due_sales, params p WHERE sale_date >= p.d - 12 GROUP BY ALL) GROUP BY ALL
),"""
    else:
        demand = """demand AS (
  SELECT company, branch, sku, sum(cases) AS total, count(*) AS n
  FROM due_sales, params p WHERE sale_date >= p.d - 12 AND cases > 0 GROUP BY ALL
),"""
    stock_rule = (
        "f_stock AS (SELECT c.* FROM f_auth c JOIN customers u USING (customer_id) WHERE EXISTS ("
        "SELECT 1 FROM cover v WHERE v.passes AND v.company = u.company AND v.branch = u.branch AND v.sku = c.sku)),"
        if stock else "f_stock AS (SELECT * FROM f_auth),"
    )
    allow_rule = (
        "f_allow AS (SELECT c.* FROM f_stock c WHERE c.sku IN (SELECT COD_SKUS FROM sku_allowlist)),"
        if allowlist else "f_allow AS (SELECT * FROM f_stock),"
    )
    if segments == "file":
        segment_source = """cap_segments AS (
  SELECT l.customer_id, COALESCE(s.seg, 'OPTIMIZAR') AS segment FROM latest_visit l
  LEFT JOIN (SELECT id_cliente, min(new_segment) AS seg FROM customer_segments
             WHERE new_segment IS NOT NULL GROUP BY 1) s ON s.id_cliente = l.customer_id
),"""
    else:
        segment_source = "cap_segments AS (SELECT customer_id, segment FROM profile),"
    return f"""params AS (
  SELECT CAST(strptime(CAST(max(fecha_proceso) AS VARCHAR), '%Y%m%d') AS DATE) AS d,
         max(fecha_proceso) AS batch
  FROM sales_feed
),
sales_typed AS (
  SELECT s.*, string_split(id_producto, '|')[-1] AS sku_token,
    COALESCE(CAST(TRY_STRPTIME(fecha_liquidacion, '%Y-%m-%d') AS DATE),
             CAST(TRY_STRPTIME(fecha_liquidacion, '%Y/%m/%d') AS DATE)) AS sdate
  FROM sales_feed s, params p WHERE s.fecha_proceso = p.batch
),
sales AS (
  SELECT 'MX|' || printf('%04d', cod_compania) || '|' || CAST(cod_cliente AS VARCHAR) AS customer_id,
    cod_compania AS company, cod_sucursal AS branch, cod_ruta AS route, cod_modulo AS module,
    cod_cliente AS customer_code, CAST(sku_token AS INTEGER) AS sku, sdate AS sale_date,
    CAST(date_trunc('month', sdate) AS DATE) AS month,
    cant_cajafisicavta AS cases, cant_cajaunitvta AS unit_cases, imp_netovta AS net_amount,
    CASE WHEN {brand} = 'AQUANOVA' THEN 'AQUA NOVA' ELSE {brand} END AS brand,
    {category} AS category,
    desc_giro AS business_type, desc_subgiro AS business_subtype,
    CASE WHEN fecha_creacion_cliente > 0 THEN
      CAST(TRY_STRPTIME(CAST(fecha_creacion_cliente AS VARCHAR), '%Y%m%d') AS DATE) END AS created_date,
    CAST(strptime(CAST(fecha_proceso AS VARCHAR), '%Y%m%d') AS DATE) AS batch_date
  FROM sales_typed
  WHERE regexp_full_match(sku_token, '[0-9]+') AND TRY_CAST(sku_token AS INTEGER) IS NOT NULL
    AND (fecha_liquidacion IS NULL OR sdate IS NOT NULL)
),
products AS (
  SELECT cod_articulo_magic AS sku, min(desc_articulo) AS description FROM product_master
  WHERE estado = 'A' AND instancia = 'MX' GROUP BY 1
),
visits_scoped AS (
  SELECT v.*, 'MX|' || printf('%04d', compania__c) || '|' || CAST(codigo_cliente__c AS VARCHAR) AS customer_id,
    COALESCE(CAST(TRY_STRPTIME(ultima_visita, '%Y-%m-%d') AS DATE),
             CAST(TRY_STRPTIME(ultima_visita, '%Y/%m/%d') AS DATE), p.d - 7) AS lv
  FROM visit_plan v, params p WHERE compania__c = 30 AND codigo_canal__c = 2 AND cod_ruta IS NOT NULL
),
latest_visit AS (
  SELECT customer_id, compania__c AS company, sucursal__c AS branch, codigo_cliente__c AS customer_code,
    cod_ruta AS route, cod_modulo AS module, dias_de_visita__c AS visit_days, periodo_de_visita__c AS cadence,
    lv AS last_visit, eje_potencial__c AS potential
  FROM visits_scoped
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY lv DESC, cod_ruta ASC NULLS FIRST,
    cod_modulo ASC NULLS FIRST, sucursal__c ASC NULLS FIRST, dias_de_visita__c ASC NULLS FIRST,
    periodo_de_visita__c ASC NULLS FIRST, eje_potencial__c ASC NULLS FIRST) = 1
),
due AS (
  SELECT l.*, CAST(date_diff('day', l.last_visit, p.d) AS INTEGER) AS days_since_visit
  FROM latest_visit l, params p
  WHERE list_contains(string_split(l.visit_days, ';'), CAST(isodow(p.d + 1) AS VARCHAR))
    AND CASE l.cadence WHEN 'F1' THEN true
      WHEN 'F2' THEN date_diff('day', l.last_visit, p.d) > 13
      WHEN 'F3' THEN date_diff('day', l.last_visit, p.d) > 20
      WHEN 'F4' THEN date_diff('day', l.last_visit, p.d) > 27 ELSE false END
),
due_sales AS (
  SELECT s.customer_id, s.company, d.branch, d.route, d.module, s.customer_code, s.sku, s.sale_date, s.month,
    s.cases, s.unit_cases, s.net_amount, s.brand, s.category, s.business_type, s.business_subtype,
    s.created_date, pr.description,
    CASE d.potential WHEN 'S1' THEN 'BLINDAR' WHEN 'S2' THEN 'DESARROLLAR' WHEN 'S4' THEN 'MANTENER'
      ELSE 'OPTIMIZAR' END AS segment,
    d.visit_days, d.cadence, d.last_visit
  FROM sales s JOIN due d ON d.customer_id = s.customer_id LEFT JOIN products pr ON pr.sku = s.sku
  WHERE s.company = 30
),
route_skus AS (
  SELECT route, sku, count(DISTINCT customer_id) AS buyers,
    CAST(row_number() OVER (PARTITION BY route ORDER BY count(DISTINCT customer_id) DESC, sku) AS INTEGER) AS model_rank
  FROM due_sales GROUP BY route, sku
),
popularity AS (
  SELECT c.customer_id, c.route, r.sku, r.model_rank, r.buyers
  FROM (SELECT DISTINCT customer_id, route FROM due_sales) c JOIN route_skus r ON r.route = c.route
),
cands AS (SELECT customer_id, route, sku, model_rank FROM popularity),
profile_pick AS (
  SELECT customer_id, business_type, business_subtype FROM due_sales
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sale_date DESC NULLS LAST,
    business_type ASC NULLS LAST, business_subtype ASC NULLS LAST) = 1
),
profile AS (
  SELECT f.customer_id, f.company, f.branch, f.route, f.module, f.customer_code, p.business_type,
    p.business_subtype, f.segment, f.visit_days, f.cadence, f.last_visit
  FROM (SELECT DISTINCT customer_id, company, branch, route, module, customer_code, segment, visit_days,
          cadence, last_visit FROM due_sales) f JOIN profile_pick p ON p.customer_id = f.customer_id
),
customers AS (SELECT customer_id, company, branch, customer_code FROM profile),
sku_category AS (
  SELECT sku, category FROM due_sales WHERE category IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY sale_date DESC NULLS LAST, category ASC) = 1
),
trend_sums AS (
  SELECT route, sku,
    CAST(COALESCE(sum(CASE WHEN sale_date > p.d - 30 AND sale_date <= p.d THEN net_amount END), 0) AS DECIMAL(28,2)) AS cur,
    CAST(COALESCE(sum(CASE WHEN sale_date > p.d - 60 AND sale_date <= p.d - 30 THEN net_amount END), 0) AS DECIMAL(28,2)) AS prev
  FROM due_sales, params p WHERE sale_date > p.d - 60 AND sale_date <= p.d GROUP BY route, sku
),
trend AS (
  SELECT route, sku, cur, prev,
    CASE WHEN prev = 0 THEN -1.0 ELSE CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100 END AS pct,
    CASE WHEN prev = 0 THEN 'B' WHEN sign(cur - prev) * sign(prev) > 0 THEN 'S'
         WHEN cur = prev THEN 'M' ELSE 'B' END AS trend
  FROM trend_sums
),
trend_ranked AS (
  SELECT *, CAST(CASE trend WHEN 'S' THEN 0 WHEN 'M' THEN 1 ELSE 2 END AS INTEGER) AS trend_rank FROM trend
),
stock AS (
  SELECT cod_compania AS company, cod_sucursal AS branch, cod_articulo_magic AS sku,
    CAST(sum(stock_cf) AS DECIMAL(28,4)) AS stock
  FROM (SELECT DISTINCT * FROM branch_stock) GROUP BY ALL
),
{demand}
cover AS (
  SELECT COALESCE(s.company, dd.company) AS company, COALESCE(s.branch, dd.branch) AS branch,
    COALESCE(s.sku, dd.sku) AS sku, s.stock, CAST(dd.total AS DOUBLE) / dd.n AS demand,
    CASE WHEN dd.total <> 0 THEN CAST(s.stock AS DOUBLE) / (CAST(dd.total AS DOUBLE) / dd.n) END AS cover,
    COALESCE(dd.total > 0 AND s.stock * dd.n > dd.total * 3, false) AS passes
  FROM stock s FULL OUTER JOIN demand dd
    ON s.company = dd.company AND s.branch = dd.branch AND s.sku = dd.sku
),
recent_route AS (SELECT DISTINCT route, sku FROM due_sales, params p WHERE sale_date > p.d - {route_days}),
hist_dated AS (
  SELECT 'MX|' || Compania || '|' || Cliente AS customer_id, Producto AS sku,
    CAST(TRY_STRPTIME(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1), '%Y-%m-%d') AS DATE) AS order_date
  FROM order_history
),
hist_dates AS (
  SELECT DISTINCT order_date FROM hist_dated, params p WHERE order_date < p.d + 1
  ORDER BY order_date DESC LIMIT 14
),
history AS (
  SELECT DISTINCT customer_id, sku, order_date FROM hist_dated
  WHERE order_date IN (SELECT order_date FROM hist_dates)
),
f_route AS (
  SELECT c.* FROM cands c WHERE EXISTS (SELECT 1 FROM recent_route r WHERE r.route = c.route AND r.sku = c.sku)
),
f_auth AS (
  SELECT c.* FROM f_route c JOIN customers u USING (customer_id) WHERE EXISTS (
    SELECT 1 FROM assortment a WHERE a.cod_compania = u.company AND a.cod_cliente = u.customer_code
      AND a.cod_articulo_magic = c.sku)
),
{stock_rule}
{allow_rule}
f_hist AS (
  SELECT c.* FROM f_allow c WHERE NOT EXISTS (
    SELECT 1 FROM history h WHERE h.customer_id = c.customer_id AND h.sku = c.sku)
),
f_rep AS (
  SELECT c.* FROM f_hist c WHERE NOT EXISTS (
    SELECT 1 FROM due_sales s, params p WHERE s.customer_id = c.customer_id AND s.sku = c.sku
      AND s.sale_date > p.d - 14)
),
category_count AS (
  SELECT c.customer_id, count(DISTINCT k.category) AS category_count
  FROM f_hist c LEFT JOIN sku_category k ON k.sku = c.sku GROUP BY c.customer_id
),
ranked AS (
  SELECT c.*, k.category, COALESCE(t.trend_rank, 3) AS trend_rank
  FROM f_rep c LEFT JOIN sku_category k ON k.sku = c.sku
  LEFT JOIN trend_ranked t ON t.route = c.route AND t.sku = c.sku
),
best AS (
  SELECT customer_id, category, sku, trend_rank, model_rank FROM ranked WHERE category IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, category ORDER BY trend_rank, model_rank, sku) = 1
),
vol AS (
  SELECT business_subtype, category, CAST(sum(cases) AS DECIMAL(28,4)) AS volume FROM due_sales
  WHERE business_subtype IS NOT NULL AND category IS NOT NULL GROUP BY ALL
),
vol_pos AS (
  SELECT *, row_number() OVER (PARTITION BY business_subtype ORDER BY volume DESC, category) AS position,
    count(*) OVER (PARTITION BY business_subtype) AS n,
    stddev_pop(CAST(volume AS DOUBLE)) OVER (PARTITION BY business_subtype) AS sd,
    avg(CAST(volume AS DOUBLE)) OVER (PARTITION BY business_subtype) AS mean
  FROM vol
),
vol_v4 AS (
  SELECT *, max(CASE WHEN position = 4 THEN volume END) OVER (PARTITION BY business_subtype) AS v4 FROM vol_pos
),
weights AS (
  SELECT business_subtype, category, volume, CAST(position AS INTEGER) AS position,
    CAST(CASE WHEN n <= 5 THEN position WHEN position <= 2 THEN 1 WHEN position <= 4 THEN 2
      WHEN v4 <= volume * (CASE WHEN mean <> 0 AND sd / mean <= 1.2 THEN 4 ELSE 2 END) THEN 3
      ELSE position + 2 END AS INTEGER) AS weight
  FROM vol_v4
),
top AS (
  SELECT b.customer_id, b.category, b.sku, b.trend_rank, b.model_rank,
    CAST(COALESCE(w.weight, 5) AS INTEGER) AS weight,
    CAST(row_number() OVER (PARTITION BY b.customer_id ORDER BY COALESCE(w.weight, 5), b.category) AS INTEGER) AS rank
  FROM best b LEFT JOIN profile p ON p.customer_id = b.customer_id
  LEFT JOIN weights w ON w.business_subtype = p.business_subtype AND w.category = b.category
  QUALIFY rank <= 5
),
{segment_source}
capped AS (
  SELECT t.*, s.segment,
    CAST(CASE s.segment WHEN 'BLINDAR' THEN 1 WHEN 'MANTENER' THEN 2 WHEN 'DESARROLLAR' THEN 3
      WHEN 'OPTIMIZAR' THEN 4 ELSE 5 END AS INTEGER) AS cap
  FROM top t LEFT JOIN cap_segments s ON s.customer_id = t.customer_id
  WHERE t.rank <= CASE s.segment WHEN 'BLINDAR' THEN 1 WHEN 'MANTENER' THEN 2 WHEN 'DESARROLLAR' THEN 3
      WHEN 'OPTIMIZAR' THEN 4 ELSE 5 END
),
months AS (SELECT DISTINCT customer_id, month FROM due_sales WHERE month IS NOT NULL),
months_kept AS (
  SELECT * FROM months QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY month DESC) <= 12
),
reg_counts AS (
  SELECT c.customer_id,
    CAST(count(CASE WHEN m.month >= CAST(date_trunc('month', p.d) AS DATE) - INTERVAL 12 MONTH
      AND m.month < CAST(date_trunc('month', p.d) AS DATE) THEN 1 END) AS INTEGER) AS m12,
    CAST(count(CASE WHEN m.month >= CAST(date_trunc('month', p.d) AS DATE) - INTERVAL 6 MONTH
      AND m.month < CAST(date_trunc('month', p.d) AS DATE) THEN 1 END) AS INTEGER) AS m6
  FROM (SELECT DISTINCT customer_id FROM due_sales) c LEFT JOIN months_kept m ON m.customer_id = c.customer_id,
    params p
  GROUP BY c.customer_id
),
regularity AS (
  SELECT customer_id, m12, m6,
    CASE WHEN m6 < 4 THEN 'Irregular' WHEN m6 < 6 THEN 'Riesgo' WHEN m12 <= 6 THEN 'Regular'
      WHEN m12 < 12 THEN 'Frecuente' ELSE 'Super' END AS regularity,
    CASE WHEN m6 < 4 THEN 'Irregular' ELSE 'Regular' END AS regularity2
  FROM reg_counts
),
tenure AS (
  SELECT customer_id, max(created_date) AS created_date,
    CASE WHEN max(created_date) IS NULL THEN 'nf'
      WHEN max(created_date) > any_value(p.d) - 365 THEN 'new_client' ELSE 'old_client' END AS tenure
  FROM due_sales, params p GROUP BY customer_id
),
analytics AS (
  SELECT c.customer_id, c.category, c.sku, c.rank, c.weight, c.trend_rank, c.model_rank,
    COALESCE(n.category_count, 0) AS category_count, c.segment, r.regularity, t.tenure,
    CASE WHEN r.regularity = 'Irregular' THEN NULL ELSE p.business_type END AS business_type,
    p.business_subtype, p.company, p.branch, p.route, p.module, p.customer_code, p.visit_days, p.cadence,
    p.last_visit, pr.description
  FROM capped c LEFT JOIN category_count n ON n.customer_id = c.customer_id
  LEFT JOIN regularity r ON r.customer_id = c.customer_id
  LEFT JOIN tenure t ON t.customer_id = c.customer_id
  LEFT JOIN profile p ON p.customer_id = c.customer_id
  LEFT JOIN products pr ON pr.sku = c.sku
),
lines AS (
  SELECT 'MX' AS Pais, printf('%04d', company) AS Compania, printf('%02d', branch) AS Sucursal,
    CAST(customer_code AS VARCHAR) AS Cliente, module AS Modulo, sku AS Producto, 1 AS Cajas, 0 AS Unidades,
    p.d + 1 AS Fecha
  FROM analytics, params p
)"""


def _q(body: str, **chain) -> str:
    return "WITH " + _cte_chain(**chain) + "\n" + body


READ_SALES_FEED_SQL = _q("SELECT * FROM sales")

SALES_QUARANTINE_SQL = _q("""SELECT 'MX|' || printf('%04d', cod_compania) || '|' || CAST(cod_cliente AS VARCHAR) AS customer_id,
  cod_compania AS company, cod_sucursal AS branch, cod_ruta AS route, cod_cliente AS customer_code,
  id_producto AS product_key, fecha_liquidacion AS sale_date_text, cant_cajafisicavta AS cases,
  imp_netovta AS net_amount, CAST(strptime(CAST(fecha_proceso AS VARCHAR), '%Y%m%d') AS DATE) AS batch_date,
  CASE WHEN NOT (regexp_full_match(sku_token, '[0-9]+') AND TRY_CAST(sku_token AS INTEGER) IS NOT NULL)
    THEN 'sku is not an integer' ELSE 'sale date does not parse' END AS reject_reason
FROM sales_typed
WHERE NOT (regexp_full_match(sku_token, '[0-9]+') AND TRY_CAST(sku_token AS INTEGER) IS NOT NULL)
  OR (fecha_liquidacion IS NOT NULL AND sdate IS NULL)""")

READ_VISIT_PLAN_SQL = _q("""SELECT 'MX|' || printf('%04d', compania__c) || '|' || CAST(codigo_cliente__c AS VARCHAR) AS customer_id,
  compania__c AS company, sucursal__c AS branch, codigo_cliente__c AS customer_code, codigo_canal__c AS channel,
  cod_ruta AS route, cod_modulo AS module, dias_de_visita__c AS visit_days_raw,
  list_transform(list_filter(string_split(COALESCE(dias_de_visita__c, ''), ';'),
    lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS INTEGER)) AS visit_days,
  periodo_de_visita__c AS cadence,
  COALESCE(CAST(TRY_STRPTIME(ultima_visita, '%Y-%m-%d') AS DATE), CAST(TRY_STRPTIME(ultima_visita, '%Y/%m/%d') AS DATE)) AS last_visit,
  eje_potencial__c AS potential
FROM visit_plan""")

READ_ACTIVE_PRODUCTS_SQL = _q("SELECT * FROM products")

LOAD_ORDER_HISTORY_SQL = _q("SELECT * FROM history")

AUDIT_INPUT_FILES_SQL = _q("""SELECT Key AS key, Size AS size, LastModified AS modified, Size = 0 AS is_empty, Size < 1024 AS is_tiny,
  CAST(timezone('UTC', LastModified) AS DATE) < p.d AS is_stale,
  NOT (Size = 0 OR Size < 1024 OR CAST(timezone('UTC', LastModified) AS DATE) < p.d) AS ok
FROM input_manifest, params p WHERE NOT ends_with(Key, '/')""")

SCOPE_VISITS_SQL = _q("""SELECT * FROM visit_plan WHERE compania__c = 30 AND codigo_canal__c = 2 AND cod_ruta IS NOT NULL""")

_SCOPED_SALES = """SELECT {cols} FROM sales_feed s
WHERE s.cod_compania = 30 AND (s.cod_ruta IN ({routes})
  OR s.cod_cliente IN (SELECT codigo_cliente__c FROM visit_plan
                       WHERE compania__c = 30 AND codigo_canal__c = 2 AND cod_ruta IN ({routes})))"""

SCOPE_SALES_SQL = _q(_SCOPED_SALES.format(
    cols="cod_cliente, cod_ruta, fecha_liquidacion, id_producto, cant_cajafisicavta", routes="1001, 1002, 1003, 1004"
))

EXTRACT_SCOPED_INPUTS_SQL = _q("""SELECT s.* FROM sales_feed s
WHERE s.cod_compania = 30 AND (s.cod_ruta IS NOT NULL
  OR s.cod_cliente IN (SELECT codigo_cliente__c FROM visit_plan
                       WHERE compania__c = 30 AND codigo_canal__c = 2 AND cod_ruta IS NOT NULL))""")

LATEST_VISIT_SQL = _q("SELECT * FROM latest_visit")

DUE_CUSTOMERS_SQL = _q("SELECT * FROM due")

MAP_SEGMENT_SQL = _q("""SELECT customer_id, potential,
  CASE potential WHEN 'S1' THEN 'BLINDAR' WHEN 'S2' THEN 'DESARROLLAR' WHEN 'S4' THEN 'MANTENER'
    ELSE 'OPTIMIZAR' END AS segment
FROM latest_visit""")

ATTACH_VISITS_SQL = _q("""SELECT s.customer_id, s.sku, s.sale_date, s.cases, s.net_amount, l.route, l.module, l.branch,
  s.route AS sale_route, s.branch AS sale_branch, l.visit_days, l.cadence, l.last_visit
FROM sales s JOIN latest_visit l ON l.customer_id = s.customer_id WHERE s.company = 30""")

ATTACH_PRODUCTS_SQL = _q("""SELECT s.customer_id, s.sku, s.sale_date, s.cases, p.description
FROM sales s LEFT JOIN products p ON p.sku = s.sku""")

ATTACH_SEGMENTS_SQL = _q("""SELECT l.customer_id, COALESCE(s.seg, 'OPTIMIZAR') AS segment, s.seg IS NOT NULL AS from_file
FROM latest_visit l LEFT JOIN (SELECT id_cliente, min(new_segment) AS seg FROM customer_segments
  WHERE new_segment IS NOT NULL GROUP BY 1) s ON s.id_cliente = l.customer_id""")

DEMOTE_NONPOSITIVE_SQL = _q("""SELECT customer_id,
  CASE WHEN COALESCE(bool_or(net_amount <= 0), false) THEN 'OPTIMIZAR' ELSE min(segment) END AS segment,
  COALESCE(bool_or(net_amount <= 0), false) AS demoted
FROM due_sales GROUP BY customer_id""")

CUSTOMERS_WITHOUT_SALES_SQL = _q("""SELECT l.customer_id, l.route,
  NOT EXISTS (SELECT 1 FROM latest_visit l2 JOIN sales s ON s.customer_id = l2.customer_id
              WHERE l2.route = l.route) AS route_without_sales
FROM latest_visit l WHERE NOT EXISTS (SELECT 1 FROM sales s WHERE s.customer_id = l.customer_id)""")

PREPARE_DUE_SALES_SQL = _q("SELECT * FROM due_sales")

MODEL_GROUPS_SQL = _q("""SELECT route, count(DISTINCT customer_id) AS customers, count(DISTINCT sku) AS skus,
  CASE WHEN count(DISTINCT sku) >= 10 THEN CAST(route AS VARCHAR) ELSE 'pooled' END AS model_group
FROM due_sales WHERE sale_date IS NOT NULL GROUP BY route""")

_GROUPS = """groups AS (
  SELECT route, CASE WHEN count(DISTINCT sku) >= 10 THEN CAST(route AS VARCHAR) ELSE 'pooled' END AS model_group
  FROM due_sales WHERE sale_date IS NOT NULL GROUP BY route
)"""

PURCHASE_FREQUENCY_SQL = _q(", " + _GROUPS + """
SELECT g.model_group, f.customer_id, f.sku, f.frequency, f.lines FROM (
  SELECT route, customer_id, sku, count(DISTINCT sale_date) AS frequency, count(*) AS lines
  FROM due_sales WHERE sale_date IS NOT NULL GROUP BY ALL) f JOIN groups g ON g.route = f.route""")

WRITE_GROUP_EXTRACTS_SQL = _q(", " + _GROUPS + """
SELECT COALESCE(g.model_group, 'pooled') AS model_group, count(*) AS rows, count(DISTINCT s.customer_id) AS customers
FROM due_sales s LEFT JOIN groups g ON g.route = s.route GROUP BY 1""")

ROUTE_ASSORTMENT_SQL = _q("""SELECT route, list_sort(list(DISTINCT sku)) AS skus, CAST(count(DISTINCT sku) AS INTEGER) AS n_skus
FROM due_sales, params p WHERE sale_date > p.d - 14 GROUP BY route""")

BRANCH_ASSORTMENT_SQL = _q("""SELECT branch, list_sort(list(DISTINCT sku)) AS skus,
  list_sort(COALESCE(list(DISTINCT sku) FILTER (WHERE sale_date >= p.d - 3 AND sale_date <= p.d - 1), [])) AS recent_skus
FROM sales, params p WHERE company = 30 GROUP BY branch""")

SALES_TREND_SQL = _q('SELECT route, sku, cur AS "current", prev AS previous, pct, trend, trend_rank FROM trend_ranked')

STOCK_COVER_SQL = _q("SELECT * FROM cover")

STOCK_COVER_LAST_DATES_SQL = _q("""SELECT b.branch, b.sku, b.stock_units, a.avg_units,
  CASE WHEN b.stock_units = 0 THEN 0.0
    ELSE COALESCE(CASE WHEN a.avg_units <> 0 THEN CAST(b.stock_units AS DOUBLE) / a.avg_units END, 1.0) END AS cover,
  COALESCE(CASE WHEN b.stock_units = 0 THEN 0.0
    ELSE COALESCE(CASE WHEN a.avg_units <> 0 THEN CAST(b.stock_units AS DOUBLE) / a.avg_units END, 1.0) END >= 1
    OR (b.stock_units = 0 AND a.avg_units IS NOT NULL), false) AS kept
FROM (SELECT id_sucursal AS branch, id_articulo AS sku, any_value(cant_cajaunitaria) AS stock_units
      FROM stockouts, params p WHERE id_pais = 'MX' AND fecha_inventario = p.d GROUP BY 1, 2) b
LEFT JOIN (SELECT branch, sku, avg(CAST(day_units AS DOUBLE)) AS avg_units FROM (
    SELECT branch, sku, sale_date, sum(unit_cases) AS day_units FROM due_sales WHERE sale_date IS NOT NULL
    GROUP BY branch, sku, sale_date QUALIFY row_number() OVER (PARTITION BY branch, sku ORDER BY sale_date DESC) <= 3)
  GROUP BY ALL) a ON a.branch = b.branch AND a.sku = b.sku""")

CUSTOMER_REGULARITY_SQL = _q("SELECT * FROM regularity")

CUSTOMER_TENURE_SQL = _q("SELECT * FROM tenure")

CUSTOMER_PROFILE_SQL = _q("SELECT * FROM profile")

ATTACH_CATEGORY_SQL = _q("SELECT * FROM sku_category")

CATEGORY_WEIGHTS_SQL = _q("SELECT * FROM weights")

POPULARITY_CANDIDATES_SQL = _q("SELECT * FROM popularity")

FILTER_ROUTE_RECENT_SQL = _q("SELECT * FROM f_route")

FILTER_AUTHORIZED_SQL = _q("""SELECT c.* FROM cands c JOIN customers u USING (customer_id) WHERE EXISTS (
  SELECT 1 FROM assortment a WHERE a.cod_compania = u.company AND a.cod_cliente = u.customer_code
    AND a.cod_articulo_magic = c.sku)""")

FILTER_IN_STOCK_SQL = _q("""SELECT c.* FROM cands c JOIN customers u USING (customer_id) WHERE EXISTS (
  SELECT 1 FROM cover v WHERE v.passes AND v.company = u.company AND v.branch = u.branch AND v.sku = c.sku)""")

FILTER_ALLOWLIST_SQL = _q("SELECT c.* FROM cands c WHERE c.sku IN (SELECT COD_SKUS FROM sku_allowlist)")

FILTER_DENYLIST_SQL = _q("""SELECT c.* FROM cands c WHERE c.sku NOT IN (
  SELECT cod_articulo_magic FROM product_master WHERE instancia = 'MX' GROUP BY 1
  HAVING NOT COALESCE(bool_or(estado = 'A'), false))""")

SUPPRESS_RECENT_RECS_SQL = _q("""SELECT c.* FROM cands c WHERE NOT EXISTS (
  SELECT 1 FROM history h WHERE h.customer_id = c.customer_id AND h.sku = c.sku)""")

SUPPRESS_RECENT_PURCHASES_SQL = _q("""SELECT c.* FROM cands c WHERE NOT EXISTS (
  SELECT 1 FROM due_sales s, params p WHERE s.customer_id = c.customer_id AND s.sku = c.sku
    AND s.sale_date > p.d - 14)""")

CATEGORY_COUNT_SQL = _q("SELECT * FROM category_count")

RERANK_BY_TREND_SQL = _q("""SELECT c.customer_id, c.route, c.sku, c.model_rank, COALESCE(t.trend_rank, 3) AS trend_rank,
  CAST(row_number() OVER (PARTITION BY c.customer_id ORDER BY COALESCE(t.trend_rank, 3), c.model_rank, c.sku) AS INTEGER)
    AS combined_rank
FROM cands c LEFT JOIN trend_ranked t ON t.route = c.route AND t.sku = c.sku""")

BEST_PER_CATEGORY_SQL = _q("SELECT * FROM best")

TOP_CATEGORIES_SQL = _q("SELECT customer_id, category, sku, weight, rank FROM top")

CAP_BY_SEGMENT_SQL = _q("SELECT customer_id, category, sku, rank, segment, cap FROM capped")

APPLY_BUSINESS_RULES_SQL = _q("SELECT * FROM analytics")

SUGGEST_ORDERS_BY_POPULARITY_SQL = _q("SELECT * FROM lines")

SUGGEST_ORDERS_DEPLOY_RULES_SQL = _q("SELECT * FROM lines", route_days=30, stock=None, segments="file")

SUGGEST_ORDERS_THREE_STEP_RULES_SQL = _q("SELECT * FROM lines", stock="line", allowlist=False)

_EARLIER_HISTORY = """SELECT Pais, Compania, Sucursal, Cliente, Modulo, Producto, Cajas, Unidades,
  CAST(TRY_STRPTIME(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})\\.csv$', 1), '%Y-%m-%d') AS DATE) AS Fecha
FROM order_history"""

PUBLISH_ORDER_LINES_SQL = _q(f"""SELECT h.* FROM ({_EARLIER_HISTORY}) h, params p WHERE h.Fecha <> p.d + 1
UNION ALL SELECT * FROM lines""")

MERGE_ORDER_HISTORY_SQL = _q(f"""SELECT h.*, 'D_base_pedidos_' || strftime(h.Fecha, '%Y-%m-%d') || '.csv' AS source_file
FROM ({_EARLIER_HISTORY}) h, params p WHERE h.Fecha <> p.d + 1
UNION ALL SELECT *, 'D_base_pedidos_' || strftime(Fecha, '%Y-%m-%d') || '.csv' AS source_file FROM lines""")

DUPLICATE_AUDIT_SQL = _q("""SELECT Compania, Cliente, count(*) AS lines, count(DISTINCT Producto) AS distinct_skus,
  count(*) > count(DISTINCT Producto) AS duplicated FROM lines GROUP BY ALL""")

_COMBOS = """combos AS (
  SELECT combination, count(*) AS customers FROM (
    SELECT customer_id, string_agg(CAST({col} AS VARCHAR), '-' ORDER BY rank) AS combination
    FROM analytics GROUP BY customer_id) GROUP BY combination
)"""

CATEGORY_COMBINATIONS_SQL = _q(", " + _COMBOS.format(col="category") + """
SELECT CAST(row_number() OVER (ORDER BY customers DESC, combination) AS INTEGER) AS position, combination, customers
FROM combos ORDER BY customers DESC, combination LIMIT 10""")

_PARETO = ", " + _COMBOS.format(col="sku") + """,
pareto AS (
  SELECT CAST(row_number() OVER (ORDER BY customers DESC, combination) AS INTEGER) AS position, combination, customers,
    customers / sum(customers) OVER () AS share,
    sum(customers) OVER (ORDER BY customers DESC, combination ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      / sum(customers) OVER () AS cumulative,
    sum(customers) OVER (ORDER BY customers DESC, combination ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    sum(customers) OVER () AS total
  FROM combos
)"""

SKU_COMBINATION_PARETO_SQL = _q(_PARETO + "\nSELECT position, combination, customers, share, cumulative FROM pareto")

RUN_SUMMARY_SQL = _q(_PARETO + """
SELECT (SELECT count(DISTINCT customer_id) FROM analytics) AS customers,
  (SELECT count(DISTINCT category) FROM analytics) AS categories,
  (SELECT count(DISTINCT sku) FROM analytics) AS skus,
  (SELECT count(*) FROM analytics) AS lines,
  (SELECT count(*) FROM pareto) AS combinations,
  (SELECT count(*) FROM pareto WHERE 5 * cum <= 4 * total) AS within_80""")

RECOMMENDATION_COVERAGE_SQL = _q("""SELECT dimension, value, customers, lines, lines / customers AS lines_per_customer FROM (
  SELECT 'route' AS dimension, CAST(route AS VARCHAR) AS value, count(DISTINCT customer_id) AS customers, count(*) AS lines
  FROM analytics GROUP BY 2
  UNION ALL SELECT 'branch', CAST(branch AS VARCHAR), count(DISTINCT customer_id), count(*) FROM analytics GROUP BY 2
  UNION ALL SELECT 'segment', segment, count(DISTINCT customer_id), count(*) FROM analytics GROUP BY 2
  UNION ALL SELECT 'all', NULL, count(DISTINCT customer_id), count(*) FROM analytics)""")

RULE_FUNNEL_SQL = _q("""SELECT stage_order, stage, rows, customers, skus,
  CASE WHEN customers > 0 THEN rows / customers END AS skus_per_customer FROM (
  SELECT 1 AS stage_order, 'candidates' AS stage, count(*) AS rows, count(DISTINCT customer_id) AS customers, count(DISTINCT sku) AS skus FROM cands
  UNION ALL SELECT 2, 'route_recent', count(*), count(DISTINCT customer_id), count(DISTINCT sku) FROM f_route
  UNION ALL SELECT 3, 'authorized', count(*), count(DISTINCT customer_id), count(DISTINCT sku) FROM f_auth
  UNION ALL SELECT 4, 'in_stock', count(*), count(DISTINCT customer_id), count(DISTINCT sku) FROM f_stock
  UNION ALL SELECT 5, 'allowlist', count(*), count(DISTINCT customer_id), count(DISTINCT sku) FROM f_allow
  UNION ALL SELECT 6, 'history', count(*), count(DISTINCT customer_id), count(DISTINCT sku) FROM f_hist
  UNION ALL SELECT 7, 'repurchase', count(*), count(DISTINCT customer_id), count(DISTINCT sku) FROM f_rep
  UNION ALL SELECT 8, 'best_per_category', count(*), count(DISTINCT customer_id), count(DISTINCT sku) FROM best
  UNION ALL SELECT 9, 'order_lines', count(*), count(DISTINCT customer_id), count(DISTINCT sku) FROM analytics)""")

PROFILE_COLUMNS_SQL = _q("""SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'cadence' AS column_name, cadence AS value FROM latest_visit
  UNION ALL SELECT 'visit_days', visit_days FROM latest_visit
  UNION ALL SELECT 'potential', potential FROM latest_visit
  UNION ALL SELECT 'route', CAST(route AS VARCHAR) FROM latest_visit) GROUP BY ALL
UNION ALL SELECT * FROM (
  SELECT 'sale_date', strftime(sale_date, '%Y-%m-%d'), count(*) FROM sales WHERE sale_date IS NOT NULL
  GROUP BY sale_date ORDER BY sale_date DESC LIMIT 10)""")

TERRITORY_PROFILE_SQL = _q("""SELECT company, branch, count(DISTINCT sku) AS skus, count(DISTINCT customer_id) AS customers,
  count(DISTINCT route) AS routes, count(*) AS lines FROM sales GROUP BY company, branch""")

PLAN_VISIT_CALENDAR_SQL = _q(""", plan AS (
  SELECT customer_id, route, branch, cadence, visit_days, last_visit AS last, p.d AS visit_date, p.d AS first,
    CAST(NULL AS INTEGER) AS days_since_visit
  FROM latest_visit, params p
  UNION ALL
  SELECT customer_id, route, branch, cadence, visit_days, CASE WHEN due THEN day ELSE last END, day, first,
    CASE WHEN due THEN since END
  FROM (
    SELECT *, list_contains(string_split(visit_days, ';'), CAST(isodow(day) AS VARCHAR)) AND CASE cadence
      WHEN 'F1' THEN true WHEN 'F2' THEN since > 13 WHEN 'F3' THEN since > 20 WHEN 'F4' THEN since > 27 END AS due
    FROM (SELECT *, visit_date + 1 AS day, CAST(visit_date - last AS INTEGER) AS since FROM plan WHERE visit_date < first + 28)
  )
)
SELECT customer_id, visit_date, route, branch, cadence, days_since_visit FROM plan WHERE days_since_visit IS NOT NULL""").replace("WITH ", "WITH RECURSIVE ", 1)

STOCKOUT_LOSSES_SQL = _q("""SELECT branch, sku, days_out, days_in_stock, daily_demand,
  CASE WHEN daily_demand < 0 THEN 0 ELSE days_out * daily_demand END AS lost_units
FROM (
  SELECT id_sucursal AS branch, id_articulo AS sku, count(*) FILTER (cant_cajaunitaria <= 0) AS days_out,
    count(*) FILTER (cant_cajaunitaria > 0) AS days_in_stock,
    CAST(COALESCE(sum(units) FILTER (cant_cajaunitaria > 0), 0) AS DOUBLE)
      / NULLIF(count(*) FILTER (cant_cajaunitaria > 0), 0) AS daily_demand
  FROM stockouts JOIN params p ON id_periodo = strftime(p.d, '%Y%m') AND id_pais = 'MX'
  LEFT JOIN (SELECT branch, sku, sale_date, sum(unit_cases) AS units FROM sales GROUP BY ALL) s
    ON s.branch = id_sucursal AND s.sku = id_articulo AND s.sale_date = fecha_inventario
  GROUP BY ALL
) WHERE days_out > 0""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _q(""", bought AS (
  SELECT DISTINCT customer_id, sale_date, sku FROM sales WHERE company = 30 AND sale_date IS NOT NULL AND cases > 0
),
held AS (SELECT sku, count(*) AS n FROM bought GROUP BY sku),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, sale_date FROM bought)),
pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS purchases
  FROM bought a JOIN bought b ON b.customer_id = a.customer_id AND b.sale_date = a.sale_date AND a.sku < b.sku GROUP BY ALL
)
SELECT sku_a, sku_b, purchases, purchases / t.n AS support, purchases / a.n AS confidence_ab, purchases / b.n AS confidence_ba,
  purchases * t.n / (a.n * b.n) AS lift
FROM pairs JOIN held a ON a.sku = sku_a JOIN held b ON b.sku = sku_b, total t""")

CHECK_FEED_LINKS_SQL = _q(""", allowed AS (
  SELECT 'MX|0030|' || CAST(cod_cliente AS VARCHAR) AS customer_id, cod_articulo_magic AS sku FROM assortment WHERE cod_compania = 30
),
marked AS (
  SELECT 'sales_shop' AS check_name, customer_id AS key, customer_id IN (SELECT customer_id FROM latest_visit) AS found
  FROM sales WHERE company = 30
  UNION ALL SELECT 'sales_product', CAST(sku AS VARCHAR), sku IN (SELECT sku FROM products) FROM sales WHERE company = 30
  UNION ALL SELECT 'assortment_shop', customer_id, customer_id IN (SELECT customer_id FROM latest_visit) FROM allowed
  UNION ALL SELECT 'assortment_product', CAST(sku AS VARCHAR), sku IN (SELECT sku FROM products) FROM allowed
  UNION ALL SELECT 'stock_product', CAST(cod_articulo_magic AS VARCHAR), cod_articulo_magic IN (SELECT sku FROM products)
  FROM branch_stock WHERE cod_compania = 30
  UNION ALL SELECT 'allowlist_product', CAST(COD_SKUS AS VARCHAR), COD_SKUS IN (SELECT sku FROM products) FROM sku_allowlist
  UNION ALL SELECT 'shop_assortment', customer_id, customer_id IN (SELECT customer_id FROM allowed) FROM latest_visit
  UNION ALL SELECT 'shop_segment', customer_id,
    customer_id IN (SELECT id_cliente FROM customer_segments WHERE new_segment IS NOT NULL) FROM latest_visit
)
SELECT check_name, count(*) AS rows, count(*) FILTER (NOT found) AS unmatched, count(DISTINCT key) FILTER (NOT found) AS unmatched_keys
FROM marked GROUP BY check_name""")

SUGGEST_FIRST_ORDERS_SQL = _q(""", first_best AS (
  SELECT d.*, r.sku, r.model_rank
  FROM due d JOIN route_skus r ON r.route = d.route JOIN sku_category k ON k.sku = r.sku
  WHERE NOT EXISTS (SELECT 1 FROM due_sales s WHERE s.customer_id = d.customer_id)
    AND EXISTS (SELECT 1 FROM recent_route n WHERE n.route = r.route AND n.sku = r.sku)
    AND EXISTS (SELECT 1 FROM assortment a WHERE a.cod_compania = d.company AND a.cod_cliente = d.customer_code AND a.cod_articulo_magic = r.sku)
    AND EXISTS (SELECT 1 FROM cover v WHERE v.passes AND v.company = d.company AND v.branch = d.branch AND v.sku = r.sku)
    AND r.sku IN (SELECT COD_SKUS FROM sku_allowlist)
    AND NOT EXISTS (SELECT 1 FROM history h WHERE h.customer_id = d.customer_id AND h.sku = r.sku)
  QUALIFY row_number() OVER (PARTITION BY d.customer_id, k.category ORDER BY r.model_rank) = 1
)
SELECT 'MX' AS Pais, printf('%04d', company) AS Compania, printf('%02d', branch) AS Sucursal,
  CAST(customer_code AS VARCHAR) AS Cliente, module AS Modulo, sku AS Producto, 1 AS Cajas, 0 AS Unidades, p.d + 1 AS Fecha
FROM first_best, params p
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY model_rank)
  <= CASE potential WHEN 'S1' THEN 1 WHEN 'S2' THEN 3 WHEN 'S4' THEN 2 ELSE 4 END""")


ORACLE_SQL = {
    name[: -len("_SQL")].lower(): value
    for name, value in sorted(globals().items())
    if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str)
}
