"""Column types and table schemas. Input schemas are always declared, never inferred."""

NOK = "NOK"

PRICE_TYPE = "decimal(10,2)"
MONEY_TYPE = "decimal(18,2)"
# The widest rate type whose product with a price, decimal(38,23), loses no precision in Spark.
RATE_TYPE = "decimal(27,21)"

PRICE_COLUMNS = (
    "id",
    "item",
    "price",
    "currency",
    "created_at",
    "updated_at",
    "system_timestamp",
)
CURRENCY_COLUMNS = ("code", "name", "symbol")
PAIR_COLUMNS = ("base_currency", "target_currency")
RATE_COLUMNS = (*PAIR_COLUMNS, "exchange_rate")

# Stored state.
CURRENCIES = "code string, name string, symbol string"
RATES = f"base_currency string, target_currency string, exchange_rate {RATE_TYPE}"
PRICES = (
    f"id string, item string, price {PRICE_TYPE}, currency string, "
    "created_at timestamp, updated_at timestamp, system_timestamp timestamp"
)
CHECKPOINTS = "id bigint, pipeline_name string, last_system_timestamp timestamp, updated_at timestamp"

# Raw input.
RAW_PRICES = ", ".join(f"{name} string" for name in PRICE_COLUMNS)
PRICE_CHANGES = f"line_id bigint, file_name string, {RAW_PRICES}"
PRICE_UPLOADS = (
    "upload_id bigint, file_name string, received_at timestamp, content string"
)
CURRENCY_RESPONSES = "run_id bigint, fetched_at timestamp, status int, body string"
RATE_RESPONSES = (
    "response_id bigint, run_id bigint, base_currency string, "
    "fetched_at timestamp, status int, body string"
)
