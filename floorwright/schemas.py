"""Input table schemas and column groups shared across the library.

Timestamps are UTC and stored without a time zone. Amounts are in dollars; CPM is the cost per thousand impressions.
"""

PERCENTILE_LEVELS = list(range(10, 100, 10))
PRICE_COLUMNS = [f"p{level}" for level in PERCENTILE_LEVELS]
DECILES = dict(zip(PRICE_COLUMNS, PERCENTILE_LEVELS))

# The country field of a percentile record. The dot is part of the name, not a nested field separator.
COUNTRY_FIELD = "user.country"

APP_KEY = ["customer_id", "app_id"]

# A feed is one ad type in one app. Percentile files and requests each belong to a feed.
FEED = [*APP_KEY, "platform", "ad_type"]

# A market is one feed in one country: the grain at which prices are measured.
MARKET_KEY = [*FEED, "country"]

ARRAY_SETTING_COLUMNS = [
    "bid_floors",
    "ad_network_settings",
    "frequency_capping_settings",
]
SETTING_COLUMNS = ["name", "disabled", *ARRAY_SETTING_COLUMNS]
KNOWN_FIELDS = ["id", "platform", "ad_format", "package_name", *SETTING_COLUMNS]
DOCUMENT_COLUMNS = [*KNOWN_FIELDS, "extra_json"]
OPTIONAL_EXPERIMENT_FIELDS = [
    "bid_floors",
    "ad_network_settings",
    "disabled_ad_network_settings",
    "frequency_capping_settings",
    "segments",
    "banner_refresh_settings",
    "mrec_refresh_settings",
]

_BID_FLOORS_TYPE = "array<struct<country_group_name string, cpm string, countries struct<type string, values array<string>>>>"
_AD_NETWORKS_TYPE = (
    "array<struct<ad_network string, placement string, disabled boolean>>"
)
_FREQUENCY_CAPS_TYPE = "array<struct<cap_type string, max_ads int, minute_gap int>>"
_ARRAY_SETTINGS_DDL = f"bid_floors {_BID_FLOORS_TYPE}, ad_network_settings {_AD_NETWORKS_TYPE}, frequency_capping_settings {_FREQUENCY_CAPS_TYPE}"
_SETTINGS_DDL = f"name string, disabled boolean, {_ARRAY_SETTINGS_DDL}"

PRICE_FIELDS_DDL = ", ".join(f"{name} double" for name in PRICE_COLUMNS)
PERCENTILE_RECORD_SCHEMA = f"`{COUNTRY_FIELD}` string, {PRICE_FIELDS_DDL}"

UNIT_DOCUMENT_SCHEMA = f"id string, platform string, ad_format string, package_name string, {_SETTINGS_DDL}, extra_json string"

TENANTS_SCHEMA = "tenant_id bigint, customer_id bigint, app_id bigint, package_name string, platform string, ad_type string"

OBJECT_LISTING_SCHEMA = (
    "obj_key string, customer_id bigint, app_id bigint, last_modified timestamp_ntz"
)

STORE_OBJECTS_SCHEMA = f"{OBJECT_LISTING_SCHEMA}, body string"

AD_UNITS_SCHEMA = f"unit_pos bigint, customer_id bigint, {UNIT_DOCUMENT_SCHEMA}"

UNIT_EXPERIMENTS_SCHEMA = f"""
    ad_unit_id string, experiment_name string, disabled boolean, {_ARRAY_SETTINGS_DDL},
    disabled_ad_network_settings {_AD_NETWORKS_TYPE},
    segments array<struct<segment_name string, device_type string>>,
    banner_refresh_settings struct<interval_seconds int>, mrec_refresh_settings struct<interval_seconds int>
"""

UNIT_UPDATES_SCHEMA = f"""
    update_id bigint, ad_unit_id string, requested_at timestamp_ntz, received_at timestamp_ntz,
    supplied struct<{_SETTINGS_DDL}>, {_SETTINGS_DDL}
"""

UNIT_LOOKUPS_SCHEMA = (
    "lookup_id bigint, doc_kind string, ad_unit_id string, field_list array<string>"
)

AD_REQUESTS_SCHEMA = """
    request_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz,
    customer_id bigint, app_id bigint, platform string, ad_type string,
    ad_unit_id string, user_id bigint, country string, test_group string,
    floor_cpm double, ad_network string, revenue double
"""

COUNTRY_CODES_SCHEMA = "country string, sales_region string"

SERVICE_LISTINGS_SCHEMA = (
    "page_id bigint, customer_id bigint, stage string, status_code int, body string"
)

SERVICE_REPLIES_SCHEMA = "reply_id bigint, ad_unit_id string, attempt int, status_code int, body string, delay_ms int"
