"""Explicit schemas of every feed and of the staged tables.

Feeds are read with these schemas rather than inferred ones, so a file whose columns drift
fails at the read instead of mis-typing money or keys downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyroll.functions.money import AMOUNT, CENTS, PERCENT


def _schema(spec: str) -> StructType:
    """Build a StructType from ``name type, ...`` with a few short type names."""
    types = {
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "date": DateType(),
        "boolean": BooleanType(),
        "binary": BinaryType(),
        "array<string>": ArrayType(StringType()),
        "cents": CENTS,
        "amount": AMOUNT,
        "percent": PERCENT,
        "dec18_4": DecimalType(18, 4),
        "dec24_14": DecimalType(24, 14),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# Master-data sheets.
CATALOG_FEED = _schema("catalog_number string, catalog_name string, catalog_artist string")
VERSION_FEED = _schema(
    "version_number string, version_name string, upc string, format string, catalog_number string"
)
TRACK_FEED = _schema(
    "isrc string, track_artist string, track_name string, track_number int, catalog_number string"
)
BUNDLE_FEED = _schema("bundle_number string, version_number string, upc string, bundle_name string")
OPENING_FEED = _schema("artist_name string, balance_forward cents")
FEE_SETTINGS = _schema(
    "distributor_name string, order_percentage percent, order_fee cents, order_limit cents"
)

# Sales feeds, one per distributor layout.
DIST_DIGITAL = _schema(
    "source_file string, internal_invoice_number string, customer string, catalog_number string,"
    " title_description string, upc string, product_id string, artist string, product_title string,"
    " dsp_subdescription string, country_code string, transaction_type string, quantity int,"
    " gross_unit_price dec24_14, total_gross_income dec24_14, distribution_fee_total dec24_14,"
    " label_net_unit_price dec24_14, label_net_total dec24_14, date_paid_last string,"
    " date_processed_last string, flag_mech_obligation string, flag_radio_exclusion string,"
    " internal_serial_number string, label string, invoice_description string"
)
STORE_SALES = _schema(
    "source_file string, date string, paid_to string, item_type string, item_name string,"
    " artist string, currency string, item_price cents, quantity int, discount_code string,"
    " sub_total cents, tax cents, shipping cents, transaction_fee cents, item_total cents,"
    " bandcamp_transaction_id string, assessed_revenue_share cents, change_to_payout_balance cents,"
    " net_amount cents, package string, sku string, catalog_number string, upc string, isrc string,"
    " buyer_name string, buyer_email string, ship_to_country string, country string,"
    " country_code string, region_state string, city string, referrer string"
)
SHOP_SALES = _schema(
    "order_id bigint, sale_id bigint, source_file string, date string, order_name string,"
    " transaction_type string, sale_type string, sales_channel string, pos_location string,"
    " billing_country string, billing_region string, billing_city string, shipping_country string,"
    " shipping_region string, shipping_city string, product_type string, product_vendor string,"
    " product string, variant string, variant_sku string, net_quantity int, gross_sales cents,"
    " discounts cents, returns cents, net_sales cents, shipping cents, taxes cents, total_sales cents"
)
DIST_PHYSICAL = _schema(
    "source_file string, internal_invoice_number string, customer string, catalog_number string,"
    " upc string, title_description string, artist string, product_title string,"
    " customer_region string, country_code string, customer_classification string,"
    " digest_invoiceform string, signed_quantity int, gross_unit_price dec18_4,"
    " label_net_unit_price dec18_4, total_gross_income cents, distribution_fee_total cents,"
    " mnd_fee_total cents, label_net_total cents, date_paid_last string, date_processed_last string,"
    " flag_mech_obligation string, internal_serial_number string, label string,"
    " invoice_description string"
)
MASTER_LICENCES = _schema(
    "source_file string, isrc_id string, date string, order_id string, customer string,"
    " notes string, quantity int, amount cents"
)
EXPENSE_FEED = _schema(
    "source_file string, date date, artist_name string, catalog_number string, vendor string,"
    " expense_type string, description string, net cents, item_type string"
)

TRACK_EDITS = _schema(
    "edit_no bigint, isrc string, track_name string, new_isrc string, new_track_name string,"
    " new_track_number int, new_artist_name string"
)

VERSION_EDITS = _schema(
    "edit_no bigint, catalog_number string, version_number string, version_name string, upc string,"
    " format string"
)

CHANGE_REQUESTS = _schema(
    "edit_no bigint, subject string, action string, artist_name string, new_artist_name string, contact_no bigint,"
    " prenom string, middle string, surnom string, address string, phone string, bank_name string, bban string, notes string,"
    " bundle_number string, new_bundle_number string, new_bundle_name string, new_upc string, members array<string>,"
    " distributor string, statement string, order_id string, description string, new_code string, new_amount cents,"
    " new_value string"
)

CSV_UPLOADS = _schema("upload_id bigint, source string, file_name string, content binary")

FEEDS = {
    "catalog_feed": CATALOG_FEED,
    "version_feed": VERSION_FEED,
    "track_feed": TRACK_FEED,
    "bundle_feed": BUNDLE_FEED,
    "opening_feed": OPENING_FEED,
    "fee_settings": FEE_SETTINGS,
    "dist_digital": DIST_DIGITAL,
    "store_sales": STORE_SALES,
    "shop_sales": SHOP_SALES,
    "dist_physical": DIST_PHYSICAL,
    "master_licences": MASTER_LICENCES,
    "expense_feed": EXPENSE_FEED,
    "track_edits": TRACK_EDITS,
    "version_edits": VERSION_EDITS,
    "csv_uploads": CSV_UPLOADS,
    "change_requests": CHANGE_REQUESTS,
}

# The canonical staged sales row every sales layout is normalised to.
STAGED_SALES = _schema(
    "distributor string, statement string, date date, order_id string, upc_id string,"
    " isrc_id string, version_number string, catalog_id string, album_name string,"
    " artist_name string, track_name string, quantity int, amount amount, customer string,"
    " notes string, city string, region string, country string, type string, medium string,"
    " product string, description string"
)
STAGED_SALES_COLUMNS = [f.name for f in STAGED_SALES.fields]

# Staged expense row.
STAGED_EXPENSES = _schema(
    "statement string, date date, artist_name string, catalog_number string, vendor string,"
    " expense_type string, description string, net cents, item_type string"
)
STAGED_EXPENSE_COLUMNS = [f.name for f in STAGED_EXPENSES.fields]

# The income ledger.
INCOME_LEDGER = _schema(
    "distributor string, statement string, date date, order_id string, upc string, isrc string,"
    " version_number string, bundle_number string, track_artist string, quantity int,"
    " amount amount, label_fee cents, label_net amount, type string, medium string,"
    " customer string, notes string, city string, region string, country string,"
    " transaction_type string"
)
INCOME_LEDGER_COLUMNS = [f.name for f in INCOME_LEDGER.fields]

# The expense ledger.
EXPENSE_LEDGER = _schema(
    "statement string, date date, artist_name string, catalog_number string, vendor string,"
    " expense_type string, description string, net cents, item_type string,"
    " transaction_type string"
)
EXPENSE_LEDGER_COLUMNS = [f.name for f in EXPENSE_LEDGER.fields]

# The statement detail: every artist's allocated income and expense lines of a period.
STATEMENT_DETAIL = _schema(
    "transaction_type string, artist_name string, date date, distributor string,"
    " version_number string, isrc string, catalog_number string, medium string, quantity int,"
    " customer string, notes string, description string, item_type string, expense_type string,"
    " artist_net amount, city string, region string, country string, type string"
)
STATEMENT_DETAIL_COLUMNS = [f.name for f in STATEMENT_DETAIL.fields]

SUMMARY_COLUMNS = ["artist_name", "previous_balance", "sales", "advances", "recoupables"]
SETTLED_COLUMNS = SUMMARY_COLUMNS + ["total_to_split", "split", "balance_forward"]

# Import registry.
IMPORT_REGISTRY = _schema(
    "source string, statement string, kind string, start_date date, end_date date, rows bigint"
)
