"""Column names, schemas and constant values for the session tables."""

ROW_ID = "row_id"
VISITOR_ID = "fullVisitorId"
VISIT_ID = "visitId"
VISIT_NUMBER = "visitNumber"
VISIT_START_TIME = "visitStartTime"
DATE = "date"
SESSION_ID = "sessionId"
CHANNEL = "channelGrouping"
DATASET = "dataset"
MONTH = "visit_month"
LABEL = "label"

# Quarantine payload of a rejected row. Files of valid rows may include this column, but it is always null there.
REJECTED = "_rejected"

# Raw columns that hold one JSON object each, and the per-hit payload that no job parses.
JSON_COLUMNS = ("device", "geoNetwork", "totals", "trafficSource")
HITS_PAYLOAD = "hits"

BROWSER = "device_browser"
DEVICE_CATEGORY = "device_deviceCategory"
OPERATING_SYSTEM = "device_operatingSystem"
CITY = "geoNetwork_city"
REGION = "geoNetwork_region"
COUNTRY = "geoNetwork_country"
NETWORK_DOMAIN = "geoNetwork_networkDomain"
BOUNCES = "totals_bounces"
HITS = "totals_hits"
NEW_VISITS = "totals_newVisits"
PAGEVIEWS = "totals_pageviews"
TRANSACTIONS = "totals_transactions"
TIME_ON_SITE = "totals_timeOnSite"
REVENUE = "totals_transactionRevenue"
CAMPAIGN_CODE = "trafficSource_campaignCode"
KEYWORD = "trafficSource_keyword"
REFERRAL_PATH = "trafficSource_referralPath"
SOURCE = "trafficSource_source"
IS_TRUE_DIRECT = "trafficSource_isTrueDirect"
IS_VIDEO_AD = "trafficSource_adwordsClickInfo_isVideoAd"

# String fields flattened from the JSON columns. Each name is the field's JSON path joined with '_'.
STRING_FIELDS = (
    BROWSER,
    DEVICE_CATEGORY,
    OPERATING_SYSTEM,
    CITY,
    "geoNetwork_continent",
    COUNTRY,
    "geoNetwork_metro",
    NETWORK_DOMAIN,
    REGION,
    "geoNetwork_subContinent",
    "trafficSource_adContent",
    "trafficSource_campaign",
    KEYWORD,
    "trafficSource_medium",
    REFERRAL_PATH,
    SOURCE,
    "trafficSource_adwordsClickInfo_adNetworkType",
    "trafficSource_adwordsClickInfo_gclId",
    "trafficSource_adwordsClickInfo_page",
    "trafficSource_adwordsClickInfo_slot",
)
COUNT_COLUMNS = (BOUNCES, HITS, NEW_VISITS, PAGEVIEWS, TRANSACTIONS)
AMOUNT_COLUMNS = (TIME_ON_SITE, REVENUE)

# Defaults for missing flags. The export only includes a flag when it has the opposite value.
FLAG_DEFAULTS = {IS_TRUE_DIRECT: False, IS_VIDEO_AD: True}

CATEGORICAL_COLUMNS = (CHANNEL, *STRING_FIELDS, *FLAG_DEFAULTS)

# Placeholder strings that the export uses for unknown values.
PLACEHOLDERS = ("not available in demo dataset", "(not set)", "(not provided)")

# Fill value for a missing city, region or country.
UNKNOWN_LOCATION = "N/A"

# Raw schema of the current export format. Any unlisted raw column is a string.
EXPORT_TYPES = {
    VISITOR_ID: "string",
    VISIT_ID: "bigint",
    VISIT_NUMBER: "bigint",
    VISIT_START_TIME: "bigint",
    DATE: "int",
    CHANNEL: "string",
    "socialEngagementType": "string",
    **dict.fromkeys(JSON_COLUMNS, "string"),
    "customDimensions": "string",
    HITS_PAYLOAD: "string",
}

# Schema of a cleaned session table.
SESSION_TYPES = {
    ROW_ID: "bigint",
    **{
        name: EXPORT_TYPES[name]
        for name in (
            VISITOR_ID,
            VISIT_ID,
            VISIT_NUMBER,
            VISIT_START_TIME,
            DATE,
            CHANNEL,
        )
    },
    **dict.fromkeys(STRING_FIELDS, "string"),
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    **dict.fromkeys(AMOUNT_COLUMNS, "double"),
    **dict.fromkeys(FLAG_DEFAULTS, "boolean"),
}
