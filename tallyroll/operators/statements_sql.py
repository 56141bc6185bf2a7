"""DuckDB SQL stating what the statement operators return for the whole span of dated lines
(the default period), over the feed tables as views.  Builds on ``intake_sql``."""

from tallyroll.operators.intake_sql import INTAKE_CTES, TRACK_NAME_CTE

STATEMENT_CTE = """
period_income AS (SELECT * FROM ledger WHERE date IS NOT NULL),
period_expenses AS (SELECT * FROM expense_ledger WHERE date IS NOT NULL),
shares_fb AS (
  SELECT catalog_number, artist_name, share FROM shares
  UNION ALL
  SELECT catalog_number, artist_name, CAST(1 AS DECIMAL(5,4)) FROM catalog_one
  WHERE catalog_number NOT IN (SELECT catalog_number FROM shares)
),
version_targets AS (
  SELECT v.version_number, s.catalog_number, s.artist_name, s.share
  FROM versions v JOIN shares_fb s ON v.catalog_number = s.catalog_number
),
album_lines AS (
  SELECT i.*,
    CASE WHEN i.bundle_number IS NOT NULL THEN bl.version_number ELSE i.version_number END AS member,
    CASE WHEN i.bundle_number IS NOT NULL THEN
      CAST(sign(CAST(i.label_net * 100000000 AS HUGEINT)) *
           ((2 * abs(CAST(i.label_net * 100000000 AS HUGEINT)) * 10000000000 + bl.member_count)
            // (2 * bl.member_count)) AS HUGEINT) * 0.000000000000000001
      ELSE i.label_net END AS split_net
  FROM period_income i LEFT JOIN bundle_links bl ON i.bundle_number = bl.bundle_number
  WHERE i.type = 'album' AND i.medium <> 'master' AND (i.bundle_number IS NULL OR bl.version_number IS NOT NULL)
),
album_alloc AS (
  SELECT a.* REPLACE (a.member AS version_number), t.artist_name,
         CAST(a.split_net * t.share AS DECIMAL(30,18)) AS artist_net
  FROM album_lines a JOIN version_targets t ON a.member = t.version_number
),
income_alloc AS (
  SELECT 'income' AS transaction_type, artist_name, date, distributor, version_number, isrc,
         NULL::VARCHAR AS catalog_number, medium, quantity, customer, notes, NULL::VARCHAR AS description,
         NULL::VARCHAR AS item_type, NULL::VARCHAR AS expense_type, artist_net, city, region, country, type
  FROM album_alloc
  UNION ALL
  SELECT 'income', track_artist, date, distributor, version_number, isrc, NULL, medium, quantity, customer, notes,
         NULL, NULL, NULL, label_net, city, region, country, type
  FROM period_income WHERE (type <> 'album' AND medium <> 'master' AND isrc IS NOT NULL)
     OR (medium = 'master' AND isrc IS NOT NULL)
),
expense_alloc AS (
  SELECT DISTINCT * FROM (
    SELECT s.artist_name, e.catalog_number, e.date, e.vendor AS customer, e.description, e.item_type, e.expense_type,
           CAST(e.net * s.share AS DECIMAL(30,18)) AS artist_net
    FROM period_expenses e JOIN shares s ON e.catalog_number = s.catalog_number
    UNION ALL
    SELECT artist_name, NULL, date, vendor, description, item_type, expense_type, CAST(net AS DECIMAL(30,18))
    FROM period_expenses WHERE catalog_number IS NULL)
),
detail AS (
  SELECT * FROM income_alloc
  UNION ALL
  SELECT 'expense', artist_name, date, NULL, NULL, NULL, catalog_number, NULL, NULL, customer, NULL, description,
         item_type, expense_type, artist_net, NULL, NULL, NULL, NULL
  FROM expense_alloc
),
figures AS (
  SELECT artist_name,
    CAST(round(sum(artist_net) FILTER (WHERE transaction_type = 'income'), 2) AS DECIMAL(18,2)) AS sales,
    CAST(round(sum(artist_net) FILTER (WHERE transaction_type = 'expense' AND expense_type = 'advance'), 2) AS DECIMAL(18,2)) AS advances,
    CAST(round(sum(artist_net) FILTER (WHERE transaction_type = 'expense' AND expense_type = 'recoupable'), 2) AS DECIMAL(18,2)) AS recoupables,
    count(*) FILTER (WHERE transaction_type = 'income') AS n_income,
    count(*) FILTER (WHERE transaction_type = 'expense' AND expense_type = 'advance') AS n_advance,
    count(*) FILTER (WHERE transaction_type = 'expense' AND expense_type = 'recoupable') AS n_recoupable
  FROM detail WHERE artist_name IS NOT NULL GROUP BY 1
),
previous AS (
  SELECT artist_name, CAST(round(sum(balance_forward), 2) AS DECIMAL(18,2)) AS previous_balance
  FROM opening_feed WHERE artist_name IN (SELECT artist_name FROM artists) GROUP BY 1
),
summary AS (
  SELECT a.artist_name,
    coalesce(p.previous_balance, CAST(0 AS DECIMAL(18,2))) AS previous_balance,
    coalesce(f.sales, CAST(0 AS DECIMAL(18,2))) AS sales,
    coalesce(f.advances, CAST(0 AS DECIMAL(18,2))) AS advances,
    coalesce(f.recoupables, CAST(0 AS DECIMAL(18,2))) AS recoupables
  FROM artists a LEFT JOIN figures f USING (artist_name) LEFT JOIN previous p USING (artist_name)
),
settled AS (
  SELECT *, CAST(sales - recoupables AS DECIMAL(18,2)) AS total_to_split,
    CAST(round((sales - recoupables) * 0.5, 2) AS DECIMAL(18,2)) AS split,
    CAST(round(previous_balance + (sales - recoupables) * 0.5 - advances, 2) AS DECIMAL(18,2)) AS balance_forward
  FROM summary
),""" + TRACK_NAME_CTE.strip() + """,
editions AS (
  SELECT v.version_number, v.format, v.catalog_number, c.catalog_name
  FROM versions v LEFT JOIN catalog_one c ON v.catalog_number = c.catalog_number
)"""

STATEMENT_CTES = INTAKE_CTES + "," + STATEMENT_CTE


def with_statement(body: str) -> str:
    return "WITH " + STATEMENT_CTES + "\n" + body


STATEMENT_DETAIL_SQL = with_statement("SELECT * FROM detail")
SALES_BY_ARTIST_SQL = with_statement("SELECT artist_name, sales FROM figures WHERE n_income > 0")
ADVANCES_BY_ARTIST_SQL = with_statement("SELECT artist_name, advances FROM figures WHERE n_advance > 0")
RECOUPABLES_BY_ARTIST_SQL = with_statement("SELECT artist_name, recoupables FROM figures WHERE n_recoupable > 0")
STATEMENT_SUMMARY_SQL = with_statement("SELECT * FROM summary")
SETTLE_STATEMENT_SQL = with_statement("SELECT * FROM settled")
STATEMENT_TOTAL_SQL = with_statement(
    "SELECT CAST(coalesce(sum(balance_forward), 0) AS DECIMAL(18,2)) AS total FROM settled"
)

SPLIT_BUNDLES_SQL = with_statement("""
SELECT i.distributor, i.statement, i.date, i.order_id, i.upc,
  CASE WHEN i.bundle_number IS NOT NULL THEN bl.version_number ELSE i.version_number END AS version_number,
  i.bundle_number, i.quantity,
  CASE WHEN i.bundle_number IS NOT NULL THEN
    CAST(CAST(sign(CAST(i.label_net * 100000000 AS HUGEINT)) *
         ((2 * abs(CAST(i.label_net * 100000000 AS HUGEINT)) * 10000000000 + bl.member_count)
          // (2 * bl.member_count)) AS HUGEINT) * 0.000000000000000001 AS DECIMAL(30,18))
    ELSE i.label_net END AS label_net,
  i.type, i.medium
FROM period_income i LEFT JOIN bundle_links bl ON i.bundle_number = bl.bundle_number
WHERE i.bundle_number IS NULL OR bl.version_number IS NOT NULL""")

ARTIST_EXPENSES_SQL = with_statement("SELECT *, 'expense' AS transaction_type FROM expense_alloc")

ARTIST_RECOUPABLE_LINES_SQL = with_statement("""
SELECT artist_name, date, item_type, customer AS vendor, description, CAST(round(artist_net, 2) AS DECIMAL(18,2)) AS amount
FROM detail WHERE transaction_type = 'expense' AND expense_type = 'recoupable'""")

ARTIST_ADVANCE_LINES_SQL = with_statement("""
SELECT artist_name, date, item_type, customer AS vendor, description, CAST(round(artist_net, 2) AS DECIMAL(18,2)) AS amount
FROM detail WHERE transaction_type = 'expense' AND expense_type = 'advance'""")

ARTIST_ALBUM_SALES_SQL = with_statement("""
SELECT d.artist_name, e.catalog_name, d.version_number, e.format,
       CAST(round(sum(d.artist_net), 2) AS DECIMAL(18,2)) AS net, CAST(sum(d.quantity) AS BIGINT) AS quantity
FROM detail d LEFT JOIN editions e ON d.version_number = e.version_number
WHERE d.transaction_type = 'income' AND d.version_number IS NOT NULL GROUP BY 1, 2, 3, 4""")

ARTIST_TRACK_SALES_SQL = with_statement("""
SELECT d.artist_name, n.track_name, CAST(round(sum(d.artist_net), 2) AS DECIMAL(18,2)) AS net,
       CAST(sum(d.quantity) AS BIGINT) AS quantity
FROM detail d LEFT JOIN track_names n ON d.isrc = n.isrc AND d.artist_name IS NOT DISTINCT FROM n.artist_name
WHERE d.transaction_type = 'income' AND d.isrc IS NOT NULL AND coalesce(d.medium <> 'master', true) GROUP BY 1, 2""")

ARTIST_MASTER_SALES_SQL = with_statement("""
SELECT d.artist_name, n.track_name, d.notes, CAST(round(d.artist_net, 2) AS DECIMAL(18,2)) AS net
FROM detail d LEFT JOIN track_names n ON d.isrc = n.isrc AND d.artist_name IS NOT DISTINCT FROM n.artist_name
WHERE d.transaction_type = 'income' AND d.medium = 'master'""")

STATEMENT_VERSIONS_SQL = with_statement("""
SELECT s.version_number, e.format, e.catalog_name
FROM (SELECT DISTINCT version_number FROM detail WHERE transaction_type = 'income' AND version_number IS NOT NULL) s
LEFT JOIN editions e ON s.version_number = e.version_number""")

ARTIST_INCOME_BY_CATALOG_SQL = with_statement("""
, reached AS (
  SELECT d.artist_name, e.catalog_name, d.medium, d.artist_net
  FROM detail d JOIN editions e ON d.version_number = e.version_number
  WHERE d.transaction_type = 'income' AND d.version_number IS NOT NULL
  UNION ALL
  SELECT d.artist_name, c.catalog_name, d.medium, d.artist_net
  FROM detail d
  JOIN (SELECT DISTINCT isrc, artist_name, catalog_number FROM track_links) l
    ON d.isrc = l.isrc AND d.artist_name IS NOT DISTINCT FROM l.artist_name
  JOIN catalog_one c ON l.catalog_number = c.catalog_number
  WHERE d.transaction_type = 'income' AND d.isrc IS NOT NULL
)
SELECT artist_name, catalog_name,
  CAST(round(coalesce(sum(artist_net) FILTER (WHERE medium = 'digital'), 0), 2) AS DECIMAL(18,2)) AS digital,
  CAST(round(coalesce(sum(artist_net) FILTER (WHERE medium = 'physical'), 0), 2) AS DECIMAL(18,2)) AS physical,
  CAST(round(coalesce(sum(artist_net) FILTER (WHERE medium = 'master'), 0), 2) AS DECIMAL(18,2)) AS master,
  CAST(round(coalesce(sum(artist_net), 0), 2) AS DECIMAL(18,2)) AS combined
FROM reached GROUP BY 1, 2""")
