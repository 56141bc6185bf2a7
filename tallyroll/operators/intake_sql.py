"""DuckDB SQL stating what intake, matching, review, fees and posting return, over the feed
tables as views.  Builds on the master-data fragments of ``dimensions_sql``."""

from tallyroll.operators.dimensions_sql import MASTER_DATA_CTES

CANONICAL = (
    "distributor, statement, date, order_id, upc_id, isrc_id, version_number, catalog_id, album_name, "
    "artist_name, track_name, quantity, amount, customer, notes, city, region, country, type, medium, "
    "product, description"
)

# Half away from zero to ``scale`` places of a DECIMAL value, exactly.
def round_sql(x: str, scale: int, to: str) -> str:
    return f"CAST(round({x}, {scale}) AS {to})"


DIGITAL_SQL = """
SELECT 'sddigital' AS distributor, source_file AS statement, CAST(try_strptime(date_paid_last, '%m/%d/%Y') AS DATE) AS date,
  internal_invoice_number AS order_id, regexp_replace(upc, 'SCDD.', '', 'g') AS upc_id, product_id AS isrc_id,
  NULL::VARCHAR AS version_number, NULL::VARCHAR AS catalog_id, NULL::VARCHAR AS album_name, NULL::VARCHAR AS artist_name,
  product_title AS track_name, quantity, CAST(label_net_total AS DECIMAL(30,18)) AS amount, customer,
  NULL::VARCHAR AS notes, NULL::VARCHAR AS city, NULL::VARCHAR AS region, country_code AS country,
  CASE WHEN product_id IS NOT NULL THEN 'track' ELSE 'album' END AS type, 'digital' AS medium,
  NULL::VARCHAR AS product, title_description AS description
FROM dist_digital WHERE date_paid_last IS NULL OR try_strptime(date_paid_last, '%m/%d/%Y') IS NOT NULL
"""

STORE_SQL = """
SELECT 'bandcamp' AS distributor, s.source_file AS statement,
  CAST(try_strptime(split_part(s.date, ' ', 1), '%m/%d/%y') AS DATE) AS date,
  s.bandcamp_transaction_id AS order_id,
  CASE WHEN s.item_type = 'package' THEN '' ELSE replace(s.upc, ' ', '') END AS upc_id,
  s.isrc AS isrc_id, s.sku AS version_number, replace(s.catalog_number, ' ', '') AS catalog_id,
  s.item_name AS album_name, NULL::VARCHAR AS artist_name, s.item_name AS track_name, s.quantity,
  CAST(CASE
    WHEN r.share IS NOT NULL AND r.share = 0 AND s.bandcamp_transaction_id = f.first_id THEN 0
    WHEN r.share IS NOT NULL AND r.share <> 0
      THEN s.sub_total - coalesce(s.assessed_revenue_share, 0) - coalesce(s.transaction_fee, 0)
    WHEN s.item_type = 'reversal'
      THEN s.sub_total - coalesce(s.assessed_revenue_share, 0) - coalesce(s.transaction_fee, 0)
    ELSE s.net_amount END AS DECIMAL(30,18)) AS amount,
  NULL::VARCHAR AS customer, NULL::VARCHAR AS notes, s.city, s.region_state AS region, s.country_code AS country,
  CASE WHEN s.item_type = 'track' THEN 'track' ELSE 'album' END AS type,
  CASE WHEN s.item_type IN ('album', 'track') THEN 'digital' WHEN s.item_type = 'package' THEN 'physical'
       ELSE s.item_type END AS medium,
  NULL::VARCHAR AS product, s.package AS description
FROM store_sales s
LEFT JOIN (SELECT source_file, bandcamp_transaction_id, sum(coalesce(assessed_revenue_share, 0)) AS share
           FROM store_sales WHERE item_type = 'refund' GROUP BY 1, 2) r
  ON s.source_file = r.source_file AND s.bandcamp_transaction_id = r.bandcamp_transaction_id
LEFT JOIN (SELECT source_file, min(bandcamp_transaction_id) AS first_id FROM (
             SELECT source_file, bandcamp_transaction_id FROM store_sales WHERE item_type = 'refund'
             GROUP BY 1, 2 HAVING sum(coalesce(assessed_revenue_share, 0)) = 0) GROUP BY 1) f
  ON s.source_file = f.source_file
WHERE s.item_type IS NULL OR s.item_type NOT IN ('payout', 'adjustment')
"""

SHOP_SQL = """
SELECT 'shopify' AS distributor, source_file AS statement, CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
  CAST(order_id AS VARCHAR) AS order_id, NULL::VARCHAR AS upc_id, NULL::VARCHAR AS isrc_id, variant_sku AS version_number,
  NULL::VARCHAR AS catalog_id, product AS album_name, NULL::VARCHAR AS artist_name, NULL::VARCHAR AS track_name,
  net_quantity AS quantity, CAST(total_sales AS DECIMAL(30,18)) AS amount, NULL::VARCHAR AS customer,
  NULL::VARCHAR AS notes, shipping_city AS city, shipping_region AS region, shipping_country AS country,
  'album' AS type, 'physical' AS medium, NULL::VARCHAR AS product, variant AS description
FROM shop_sales WHERE transaction_type IS NULL OR transaction_type <> 'shipping'
"""

PHYSICAL_SQL = """
SELECT 'sdphysical' AS distributor, source_file AS statement, CAST(try_strptime(date_paid_last, '%m/%d/%Y') AS DATE) AS date,
  internal_invoice_number AS order_id, upc AS upc_id, NULL::VARCHAR AS isrc_id,
  CASE WHEN artist LIKE '%Label Credit%' THEN split_part(title_description, ' ', 1) ELSE catalog_number END AS version_number,
  NULL::VARCHAR AS catalog_id, NULL::VARCHAR AS album_name, artist AS artist_name, NULL::VARCHAR AS track_name,
  signed_quantity AS quantity, CAST(label_net_total AS DECIMAL(30,18)) AS amount, customer, NULL::VARCHAR AS notes,
  NULL::VARCHAR AS city, NULL::VARCHAR AS region, country_code AS country, 'album' AS type, 'physical' AS medium,
  NULL::VARCHAR AS product, title_description AS description
FROM dist_physical WHERE date_paid_last IS NULL OR try_strptime(date_paid_last, '%m/%d/%Y') IS NOT NULL
"""

MASTER_SQL = """
SELECT 'master' AS distributor, source_file AS statement, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
  order_id, NULL::VARCHAR AS upc_id, isrc_id, NULL::VARCHAR AS version_number, NULL::VARCHAR AS catalog_id,
  NULL::VARCHAR AS album_name, NULL::VARCHAR AS artist_name, NULL::VARCHAR AS track_name, quantity,
  CAST(amount AS DECIMAL(30,18)) AS amount, customer, notes, NULL::VARCHAR AS city, NULL::VARCHAR AS region,
  NULL::VARCHAR AS country, 'track' AS type, 'master' AS medium, NULL::VARCHAR AS product, NULL::VARCHAR AS description
FROM master_licences WHERE date IS NULL OR try_strptime(date, '%Y-%m-%d') IS NOT NULL
"""

EXPENSES_SQL = """
SELECT source_file AS statement, date, artist_name, catalog_number, vendor, expense_type, description, net, item_type
FROM expense_feed
"""

STAGED_CTE = f"""
staged AS (
  {DIGITAL_SQL} UNION ALL {STORE_SQL} UNION ALL {SHOP_SQL} UNION ALL {PHYSICAL_SQL} UNION ALL {MASTER_SQL}
),
staged_expenses AS ({EXPENSES_SQL})"""

MATCH_CTE = """
sku_versions AS (
  SELECT lower(replace(version_number, '-', '')) AS k, arg_min(upc, version_number) AS v_upc, true AS v_hit
  FROM versions GROUP BY 1
),
sku_bundles AS (
  SELECT lower(replace(bundle_number, '-', '')) AS k,
         arg_min(upc, (bundle_number, upc IS NULL, upc)) AS b_upc, true AS b_hit
  FROM bundles GROUP BY 1
),
step1 AS (
  SELECT s.* REPLACE (CASE WHEN b.b_hit THEN b.b_upc WHEN v.v_hit THEN v.v_upc ELSE s.upc_id END AS upc_id)
  FROM staged s
  LEFT JOIN sku_versions v ON lower(replace(s.version_number, '-', '')) = v.k
  LEFT JOIN sku_bundles b ON lower(replace(s.version_number, '-', '')) = b.k
),
titles AS (
  SELECT lower(c.catalog_name) AS title, v.format, arg_min(v.upc, v.version_number) AS t_upc, true AS t_hit
  FROM (SELECT DISTINCT catalog_number, catalog_name FROM catalogs) c
  JOIN versions v ON c.catalog_number = v.catalog_number
  WHERE v.format IS NOT NULL GROUP BY 1, 2
),
step3 AS (
  SELECT s.* REPLACE (CASE WHEN t.t_hit THEN t.t_upc ELSE s.upc_id END AS upc_id)
  FROM step1 s LEFT JOIN titles t
    ON s.type = 'album' AND s.upc_id IS NULL AND lower(s.album_name) = t.title AND s.medium = t.format
),
upc_owner AS (SELECT upc, min(version_number) AS sku FROM versions WHERE upc IS NOT NULL GROUP BY 1),
matched AS (
  SELECT s.* REPLACE (coalesce(o.sku, s.version_number) AS version_number)
  FROM step3 s LEFT JOIN upc_owner o ON s.upc_id = o.upc
)"""

REVIEW_CTE = """
known_upcs AS (SELECT upc FROM versions WHERE upc IS NOT NULL UNION SELECT upc FROM bundles WHERE upc IS NOT NULL),
unpriced_keys AS (SELECT DISTINCT distributor, order_id FROM staged WHERE amount IS NULL AND order_id IS NOT NULL),
flagged AS (
  SELECT m.*,
    coalesce(m.type = 'album', false) AND (m.upc_id IS NULL OR m.upc_id = '' OR m.upc_id NOT IN (SELECT upc FROM known_upcs)) AS album_error,
    coalesce(m.type <> 'album', false) AND (m.isrc_id IS NULL OR m.isrc_id NOT IN (SELECT isrc FROM tracks WHERE isrc IS NOT NULL)) AS track_error,
    EXISTS (SELECT 1 FROM unpriced_keys u WHERE u.distributor = m.distributor AND u.order_id = m.order_id) AS unpriced
  FROM matched m
)"""

FEES_CTE = """
fee_settings_known AS (
  SELECT * FROM fee_settings WHERE distributor_name IN ('bandcamp', 'shopify', 'sdphysical', 'sddigital', 'quickbooks', 'sds', 'master')
),
order_sums AS (
  SELECT distributor, order_id, sum(amount) AS s, count(*) AS n FROM matched
  WHERE medium = 'physical' AND order_id IS NOT NULL GROUP BY 1, 2
),
fee_base AS (
  SELECT m.*,
    CASE WHEN m.medium = 'physical' AND m.order_id IS NULL THEN m.amount
         WHEN coalesce(m.medium IN ('digital', 'master'), false) THEN NULL ELSE o.s END AS phys_sum,
    CASE WHEN m.medium = 'physical' AND m.order_id IS NULL THEN 1
         WHEN coalesce(m.medium IN ('digital', 'master'), false) THEN NULL ELSE o.n END AS phys_lines,
    f.order_percentage, f.order_fee, f.order_limit
  FROM matched m
  LEFT JOIN order_sums o ON m.distributor = o.distributor AND m.order_id = o.order_id
  LEFT JOIN fee_settings_known f ON m.distributor = f.distributor_name
),
fee_raw AS (
  SELECT *, CAST((CAST(phys_sum AS DECIMAL(20,4)) * order_percentage + order_fee) * 100000000 AS HUGEINT) AS x8
  FROM fee_base
),
with_fees AS (
  SELECT * EXCLUDE (x8, phys_sum, phys_lines, order_percentage, order_fee, order_limit,
                    label_fee_calc),
         CAST(round(amount - label_fee, 8) AS DECIMAL(30,18)) AS label_net
  FROM (
    SELECT *,
      CAST(sign(x8) * ((2 * abs(x8) + phys_lines * 1000000) // (2 * phys_lines * 1000000)) * 0.01 AS DECIMAL(18,2)) AS label_fee_calc,
      CASE WHEN coalesce(medium IN ('digital', 'master'), false) OR coalesce(amount < order_limit, false) THEN CAST(0 AS DECIMAL(18,2))
           ELSE CAST(sign(x8) * ((2 * abs(x8) + phys_lines * 1000000) // (2 * phys_lines * 1000000)) * 0.01 AS DECIMAL(18,2)) END AS label_fee
    FROM fee_raw)
)"""

LEDGER_CTE = """
track_pick AS (
  SELECT isrc, arg_min(artist_name, (artist_name IS NULL, artist_name, track_name IS NULL, track_name, track_number IS NULL, track_number)) AS track_artist
  FROM tracks WHERE isrc IS NOT NULL GROUP BY 1
),
bundle_owner AS (SELECT upc, min(bundle_number) AS bundle_number FROM bundles WHERE upc IS NOT NULL GROUP BY 1),
ledger AS (
  SELECT w.distributor, w.statement, w.date, w.order_id, w.upc_id AS upc,
    CASE WHEN t.isrc IS NOT NULL THEN w.isrc_id END AS isrc,
    o.sku AS version_number, b.bundle_number, t.track_artist, w.quantity, w.amount, w.label_fee, w.label_net,
    w.type, w.medium, w.customer, w.notes, w.city, w.region, w.country, 'income' AS transaction_type
  FROM with_fees w
  LEFT JOIN upc_owner o ON w.upc_id = o.upc
  LEFT JOIN bundle_owner b ON w.upc_id = b.upc
  LEFT JOIN track_pick t ON w.isrc_id = t.isrc
),
expense_ledger AS (
  SELECT e.statement, e.date,
    CASE WHEN e.artist_name IN (SELECT artist_name FROM artists) THEN e.artist_name END AS artist_name,
    CASE WHEN e.catalog_number IN (SELECT catalog_number FROM catalogs) THEN e.catalog_number END AS catalog_number,
    e.vendor,
    CASE WHEN lower(e.expense_type) IN ('advance', 'recoupable') THEN lower(e.expense_type) END AS expense_type,
    e.description, e.net, e.item_type, 'expense' AS transaction_type
  FROM staged_expenses e
)"""

INTAKE_CTES = ",".join([MASTER_DATA_CTES, STAGED_CTE, MATCH_CTE, REVIEW_CTE, FEES_CTE, LEDGER_CTE])


def with_intake(body: str) -> str:
    return "WITH " + INTAKE_CTES + "\n" + body


INGEST_DIGITAL_STATEMENTS_SQL = DIGITAL_SQL
INGEST_STORE_SALES_SQL = STORE_SQL
INGEST_SHOP_ORDERS_SQL = SHOP_SQL
INGEST_PHYSICAL_STATEMENTS_SQL = PHYSICAL_SQL
INGEST_MASTER_LICENCES_SQL = MASTER_SQL
INGEST_EXPENSES_SQL = EXPENSES_SQL

MATCH_STAGED_SALES_SQL = with_intake(f"SELECT {CANONICAL} FROM matched")

UNMATCHED_ALBUMS_SQL = with_intake("""
SELECT distributor, statement, order_id, version_number, album_name, upc_id, medium, description,
       CAST(round(amount, 2) AS DECIMAL(18,2)) AS amount
FROM flagged WHERE album_error""")

UNMATCHED_TRACKS_SQL = with_intake("""
SELECT distributor, statement, order_id, isrc_id, track_name, medium, CAST(round(amount, 2) AS DECIMAL(18,2)) AS amount
FROM flagged WHERE track_error""")

UNPRICED_ORDERS_SQL = with_intake("""
SELECT s.distributor, s.statement, s.order_id, s.version_number, s.album_name, s.medium, s.quantity, s.amount
FROM staged s JOIN unpriced_keys u ON s.distributor = u.distributor AND s.order_id = u.order_id""")

UNMATCHED_SALES_SUMMARY_SQL = with_intake("""
SELECT distributor, statement, count(*) FILTER (WHERE album_error) AS album_errors,
       count(*) FILTER (WHERE track_error) AS track_errors, count(*) FILTER (WHERE unpriced) AS unpriced,
       CAST(round(coalesce(sum(amount) FILTER (WHERE album_error OR track_error), 0), 2) AS DECIMAL(18,2)) AS amount
FROM flagged GROUP BY 1, 2""")

EXPENSE_COLUMNS = "statement, date, artist_name, catalog_number, vendor, expense_type, description, net, item_type"

UNMATCHED_EXPENSE_ARTISTS_SQL = with_intake(f"""
SELECT {EXPENSE_COLUMNS} FROM staged_expenses
WHERE catalog_number IS NULL AND (artist_name IS NULL OR artist_name NOT IN (SELECT artist_name FROM artists))""")

UNMATCHED_EXPENSE_CATALOGS_SQL = with_intake(f"""
SELECT {EXPENSE_COLUMNS} FROM staged_expenses
WHERE artist_name IS NULL AND (catalog_number IS NULL OR catalog_number NOT IN (SELECT catalog_number FROM catalogs))""")

UNMATCHED_EXPENSE_TYPES_SQL = f"""
SELECT {EXPENSE_COLUMNS} FROM ({EXPENSES_SQL})
WHERE expense_type IS NULL OR lower(expense_type) NOT IN ('advance', 'recoupable')"""

UNMATCHED_EXPENSES_SQL = with_intake(f"""
SELECT DISTINCT {EXPENSE_COLUMNS} FROM staged_expenses
WHERE (catalog_number IS NULL AND (artist_name IS NULL OR artist_name NOT IN (SELECT artist_name FROM artists)))
   OR (artist_name IS NULL AND (catalog_number IS NULL OR catalog_number NOT IN (SELECT catalog_number FROM catalogs)))""")

ALLOCATE_ORDER_FEES_SQL = with_intake("""
SELECT distributor, statement, order_id, medium, amount, label_fee, label_net FROM with_fees""")

POST_INCOME_SQL = with_intake("SELECT * FROM ledger")

POST_EXPENSES_SQL = with_intake("SELECT * FROM expense_ledger")

REGISTER_IMPORTS_SQL = with_intake("""
SELECT distributor AS source, statement, 'income' AS kind, min(date) AS start_date, max(date) AS end_date,
       count(*) AS rows FROM staged GROUP BY 1, 2
UNION ALL
SELECT 'expense', statement, 'expense', min(date), max(date), count(*) FROM staged_expenses GROUP BY 2""")

PENDING_IMPORTS_SQL = with_intake("""
SELECT DISTINCT distributor AS source, statement FROM staged
UNION SELECT DISTINCT 'expense', statement FROM staged_expenses""")

IMPORT_TOTALS_SQL = with_intake("""
SELECT distributor, statement, count(*) AS rows, CAST(round(sum(amount), 2) AS DECIMAL(18,2)) AS amount,
       CAST(round(sum(label_fee), 2) AS DECIMAL(18,2)) AS label_fee, CAST(round(sum(label_net), 2) AS DECIMAL(18,2)) AS label_net
FROM ledger GROUP BY 1, 2""")

IMPORT_SALES_BY_VERSION_SQL = with_intake("""
SELECT distributor, statement, medium, version_number, CAST(sum(amount) AS DECIMAL(38,18)) AS amount,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM ledger WHERE version_number IS NOT NULL AND medium IN ('physical', 'digital') GROUP BY 1, 2, 3, 4""")

IMPORT_SALES_BY_BUNDLE_SQL = with_intake("""
SELECT distributor, statement, bundle_number, CAST(sum(amount) AS DECIMAL(38,18)) AS amount,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM ledger WHERE bundle_number IS NOT NULL GROUP BY 1, 2, 3""")

TRACK_NAME_CTE = """
track_names AS (
  SELECT isrc, artist_name, arg_min(track_name, (track_name IS NULL, track_name, track_number IS NULL, track_number)) AS track_name
  FROM tracks WHERE isrc IS NOT NULL GROUP BY 1, 2
)"""

IMPORT_SALES_BY_TRACK_SQL = with_intake("," + TRACK_NAME_CTE.strip() + """
SELECT l.distributor, l.statement, n.track_name, CAST(sum(l.amount) AS DECIMAL(38,18)) AS amount,
       CAST(sum(l.quantity) AS BIGINT) AS quantity
FROM ledger l LEFT JOIN track_names n ON l.isrc = n.isrc AND l.track_artist IS NOT DISTINCT FROM n.artist_name
WHERE l.isrc IS NOT NULL GROUP BY 1, 2, 3""")
