"""Index of the DuckDB SQL that states what a query returns (see the ``*_sql`` modules
beside the operators), keyed by query name."""

from __future__ import annotations

from tallyroll.operators import dimensions_sql as d
from tallyroll.operators import intake_sql as i
from tallyroll.operators import statements_sql as s


def oracle_queries() -> dict[str, str]:
    return {
        "register_artists": d.REGISTER_ARTISTS_SQL,
        "load_catalogs": d.LOAD_CATALOGS_SQL,
        "load_versions": d.LOAD_VERSIONS_SQL,
        "load_tracks": d.LOAD_TRACKS_SQL,
        "link_tracks": d.LINK_TRACKS_SQL,
        "load_bundles": d.LOAD_BUNDLES_SQL,
        "link_bundles": d.LINK_BUNDLES_SQL,
        "artist_shares": d.ARTIST_SHARES_SQL,
        "key_violations": d.KEY_VIOLATIONS_SQL,
        "fee_schedule": d.FEE_SCHEDULE_SQL,
        "load_opening_balances": d.LOAD_OPENING_BALANCES_SQL,
        "unmatched_opening_balances": d.UNMATCHED_OPENING_BALANCES_SQL,
        "previous_balances": d.PREVIOUS_BALANCES_SQL,
        "ingest_digital_statements": i.INGEST_DIGITAL_STATEMENTS_SQL,
        "ingest_store_sales": i.INGEST_STORE_SALES_SQL,
        "ingest_shop_orders": i.INGEST_SHOP_ORDERS_SQL,
        "ingest_physical_statements": i.INGEST_PHYSICAL_STATEMENTS_SQL,
        "ingest_master_licences": i.INGEST_MASTER_LICENCES_SQL,
        "ingest_expenses": i.INGEST_EXPENSES_SQL,
        "match_staged_sales": i.MATCH_STAGED_SALES_SQL,
        "unmatched_albums": i.UNMATCHED_ALBUMS_SQL,
        "unmatched_tracks": i.UNMATCHED_TRACKS_SQL,
        "unpriced_orders": i.UNPRICED_ORDERS_SQL,
        "unmatched_sales_summary": i.UNMATCHED_SALES_SUMMARY_SQL,
        "unmatched_expense_artists": i.UNMATCHED_EXPENSE_ARTISTS_SQL,
        "unmatched_expense_catalogs": i.UNMATCHED_EXPENSE_CATALOGS_SQL,
        "unmatched_expense_types": i.UNMATCHED_EXPENSE_TYPES_SQL,
        "unmatched_expenses": i.UNMATCHED_EXPENSES_SQL,
        "allocate_order_fees": i.ALLOCATE_ORDER_FEES_SQL,
        "post_income": i.POST_INCOME_SQL,
        "post_expenses": i.POST_EXPENSES_SQL,
        "register_imports": i.REGISTER_IMPORTS_SQL,
        "pending_imports": i.PENDING_IMPORTS_SQL,
        "import_totals": i.IMPORT_TOTALS_SQL,
        "import_sales_by_version": i.IMPORT_SALES_BY_VERSION_SQL,
        "import_sales_by_track": i.IMPORT_SALES_BY_TRACK_SQL,
        "import_sales_by_bundle": i.IMPORT_SALES_BY_BUNDLE_SQL,
        "split_bundles": s.SPLIT_BUNDLES_SQL,
        "artist_expenses": s.ARTIST_EXPENSES_SQL,
        "generate_statement": s.STATEMENT_DETAIL_SQL,
        "statement_detail": s.STATEMENT_DETAIL_SQL,
        "sales_by_artist": s.SALES_BY_ARTIST_SQL,
        "advances_by_artist": s.ADVANCES_BY_ARTIST_SQL,
        "recoupables_by_artist": s.RECOUPABLES_BY_ARTIST_SQL,
        "statement_summary": s.STATEMENT_SUMMARY_SQL,
        "settle_statement": s.SETTLE_STATEMENT_SQL,
        "statement_total": s.STATEMENT_TOTAL_SQL,
        "close_period": s.SETTLE_STATEMENT_SQL,
        "artist_recoupable_lines": s.ARTIST_RECOUPABLE_LINES_SQL,
        "artist_advance_lines": s.ARTIST_ADVANCE_LINES_SQL,
        "artist_album_sales": s.ARTIST_ALBUM_SALES_SQL,
        "artist_track_sales": s.ARTIST_TRACK_SALES_SQL,
        "artist_master_sales": s.ARTIST_MASTER_SALES_SQL,
        "statement_versions": s.STATEMENT_VERSIONS_SQL,
        "artist_income_by_catalog": s.ARTIST_INCOME_BY_CATALOG_SQL,
    }
