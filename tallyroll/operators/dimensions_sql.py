"""DuckDB SQL stating what the master-data operators return, over the feed tables as views.

Each constant is one query; the ``*_CTE`` fragments are shared ``WITH`` entries.  The SQL is
an independent statement of the rules in ``dimensions.py`` used to test the Spark plans.
"""


def title_case_sql(x: str) -> str:
    """Artist-name cleaning: typographic apostrophe to plain, then the first letter of every
    maximal run of letters upper-cased and the rest of the run lower-cased."""
    return (
        "array_to_string(list_transform(regexp_extract_all(replace(" + x + ", '’', ''''), "
        "'(\\p{L}+|\\P{L}+)'), lambda r: upper(r[1]) || lower(r[2:])), '')"
    )


ARTISTS_CTE = f"""
artists AS (
  SELECT DISTINCT {title_case_sql('name')} AS artist_name
  FROM (SELECT catalog_artist AS name FROM catalog_feed UNION ALL SELECT track_artist FROM track_feed)
  WHERE name IS NOT NULL
)"""

CATALOGS_CTE = f"""
catalogs AS (
  SELECT DISTINCT catalog_number, catalog_name, {title_case_sql('catalog_artist')} AS artist_name
  FROM catalog_feed WHERE catalog_artist IS NOT NULL
),
catalog_one AS (
  SELECT catalog_number, catalog_name, artist_name FROM (
    SELECT *, row_number() OVER (PARTITION BY catalog_number
      ORDER BY catalog_name NULLS LAST, artist_name NULLS LAST) AS rn FROM catalogs) WHERE rn = 1
)"""

VERSIONS_CTE = """
version_clean AS (
  SELECT CASE WHEN version_number = 'NULL' THEN NULL ELSE version_number END AS version_number,
         CASE WHEN version_name = 'NULL' THEN NULL ELSE version_name END AS version_name,
         CASE WHEN upc = 'NULL' THEN NULL ELSE upc END AS upc,
         CASE WHEN format = 'NULL' THEN NULL ELSE format END AS format,
         CASE WHEN catalog_number = 'NULL' THEN NULL ELSE catalog_number END AS catalog_number
  FROM version_feed
),
versions AS (
  SELECT version_number, version_name, upc, format, catalog_number FROM (
    SELECT *, row_number() OVER (PARTITION BY version_number
      ORDER BY upc NULLS LAST, version_name NULLS LAST, format NULLS LAST, catalog_number NULLS FIRST) AS rn
    FROM version_clean WHERE catalog_number IN (SELECT catalog_number FROM catalogs)) WHERE rn = 1
)"""

TRACKS_CTE = f"""
tracks AS (
  SELECT DISTINCT isrc, track_name, track_number, {title_case_sql('track_artist')} AS artist_name FROM track_feed
),
track_links AS (
  SELECT DISTINCT t.isrc, t.track_name, t.track_number, t.artist_name, l.catalog_number
  FROM tracks t JOIN (
    SELECT DISTINCT isrc, catalog_number FROM track_feed
    WHERE isrc IS NOT NULL AND catalog_number IN (SELECT catalog_number FROM catalogs)) l ON t.isrc = l.isrc
)"""

BUNDLES_CTE = """
bundles AS (SELECT DISTINCT bundle_number, bundle_name, upc FROM bundle_feed),
bundle_pairs AS (
  SELECT DISTINCT bundle_number, version_number FROM bundle_feed
  WHERE version_number IN (SELECT version_number FROM versions)
),
bundle_links AS (
  SELECT p.bundle_number, p.version_number, c.member_count FROM bundle_pairs p
  JOIN (SELECT bundle_number, CAST(count(*) AS BIGINT) AS member_count FROM bundle_pairs GROUP BY 1) c
    USING (bundle_number)
)"""

SHARES_CTE = """
share_counts AS (
  SELECT catalog_number, artist_name, count(*) AS a,
         sum(count(*)) OVER (PARTITION BY catalog_number) AS b
  FROM track_links GROUP BY catalog_number, artist_name
),
shares AS (
  SELECT catalog_number, artist_name,
         CAST(CAST((20000 * a + b) // (2 * b) AS BIGINT) * 0.0001 AS DECIMAL(5,4)) AS share
  FROM share_counts
)"""

MASTER_DATA_CTES = ",".join([ARTISTS_CTE, CATALOGS_CTE, VERSIONS_CTE, TRACKS_CTE, BUNDLES_CTE, SHARES_CTE])


def with_master_data(body: str) -> str:
    return "WITH " + MASTER_DATA_CTES + "\n" + body


REGISTER_ARTISTS_SQL = with_master_data("SELECT artist_name FROM artists")
LOAD_CATALOGS_SQL = with_master_data("SELECT catalog_number, catalog_name, artist_name FROM catalogs")
LOAD_VERSIONS_SQL = with_master_data("SELECT * FROM versions")
LOAD_TRACKS_SQL = with_master_data("SELECT * FROM tracks")
LINK_TRACKS_SQL = with_master_data("SELECT * FROM track_links")
LOAD_BUNDLES_SQL = with_master_data("SELECT * FROM bundles")
LINK_BUNDLES_SQL = with_master_data("SELECT * FROM bundle_links")
ARTIST_SHARES_SQL = with_master_data("SELECT * FROM shares")

KEY_VIOLATIONS_SQL = with_master_data("""
SELECT 'catalog_number' AS "check", catalog_number AS key_value, count(*) AS rows FROM catalogs
  WHERE catalog_number IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'catalog_name', catalog_name, count(*) FROM catalogs
  WHERE catalog_name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'version_upc', upc, count(*) FROM versions WHERE upc IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'bundle_number', bundle_number, count(*) FROM bundles
  WHERE bundle_number IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'bundle_upc', upc, count(*) FROM bundles WHERE upc IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'distributor_name', distributor_name, count(*) FROM fee_settings
  WHERE distributor_name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
""")

# The fixed distributor list, in id order.
DISTRIBUTORS_SQL_LIST = "('bandcamp', 'shopify', 'sdphysical', 'sddigital', 'quickbooks', 'sds', 'master')"

FEE_SCHEDULE_SQL = f"""
SELECT distributor_name, order_percentage, order_fee, order_limit FROM fee_settings
WHERE distributor_name IN {DISTRIBUTORS_SQL_LIST}
"""

LOAD_OPENING_BALANCES_SQL = with_master_data("""
SELECT o.artist_name, o.balance_forward, (a.artist_name IS NOT NULL) AS known
FROM opening_feed o LEFT JOIN artists a ON o.artist_name = a.artist_name
""")

UNMATCHED_OPENING_BALANCES_SQL = with_master_data("""
SELECT artist_name, balance_forward FROM opening_feed
WHERE artist_name NOT IN (SELECT artist_name FROM artists) OR artist_name IS NULL
""")

PREVIOUS_BALANCES_SQL = with_master_data("""
SELECT artist_name, CAST(round(sum(balance_forward), 2) AS DECIMAL(18,2)) AS previous_balance
FROM opening_feed WHERE artist_name IN (SELECT artist_name FROM artists) GROUP BY artist_name
""")
