"""Keywords for question guardrails and classification, matched as lowercase substrings."""

# Small talk and general requests; off topic unless the question also contains a domain keyword.
OFF_TOPIC_KEYWORDS = (
    "weather",
    "joke",
    "president",
    "write an email",
    "write a letter",
    "recipe",
    "sports",
    "football",
    "cricket",
    "movie",
    "politics",
    "what is the capital",
    "sing a song",
    "poem",
    "coding",
    "python code",
    "translate",
    "who won",
    "how old are you",
    "who are you",
)
DOMAIN_KEYWORDS = (
    "stock",
    "inventory",
    "store",
    "product",
    "sku",
    "reorder",
    "replenish",
    "demand",
    "forecast",
    "risk",
    "sales",
    "basket",
    "customer",
    "category",
    "urgent",
    "attention",
)

# Data that the warehouse does not track.
UNTRACKED_DATA_KEYWORDS = (
    "expiry",
    "expiration",
    "shelf life",
    "expire",
    "supplier",
    "vendor",
    "lead time",
    "purchase order",
    "po number",
    "po tracking",
    "po #",
    "warehouse id",
    "warehouse quantity",
    "customer name",
    "customer email",
    "customer phone",
    "customer address",
    "credit card",
    "safety stock level",
    "current inventory on hand",
    "live stock balance",
    "real-time stock count",
)

# Keywords for the two intents that cannot be detected from an id or a single word.
BASKET_KEYWORDS = ("bought together", "frequently bought", "basket", "association")
RISK_KEYWORDS = (
    "stockout",
    "high risk",
    "at risk",
    "risky",
    "need attention",
    "products need",
)

# Keywords for each topic. Order matters: the first matching topic is used.
TOPIC_KEYWORDS = {
    "risk": (
        "why is product",
        "why is sku",
        "why risk",
        "at high risk",
        "at risk",
        "explain risk",
        "risk explanation",
    ),
    "reason": (
        "why was this reorder recommended",
        "why reorder recommended",
        "why recommendation",
        "why recommended",
    ),
    "quantity": (
        "how much should i reorder",
        "how much to reorder",
        "reorder quantity",
        "suggested reorder",
        "how much to order",
    ),
    "products": (
        "products need attention",
        "high risk products",
        "high-risk products",
        "high risk query",
        "high-risk query",
        "urgent recommendations",
        "urgent products",
    ),
    "stores": (
        "stores need attention",
        "which store needs attention",
        "store risk",
        "show stores",
    ),
    "customers": (
        "customer",
        "purchase behavior",
        "bought together",
        "frequently bought",
        "reorder behavior",
        "popular products",
        "market basket",
        "basket association",
    ),
}
DEFAULT_TOPIC = "detail"
