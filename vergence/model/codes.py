"""Codes used by the source systems."""

# Source-specific identifiers of the foreign salon and web shop, excluded from domestic metrics.
FOREIGN_SALONS = ("PRA",)
FOREIGN_TEAMS = ("eCZ", "PRA")
FOREIGN_SALON_LABELS = ("Praga",)
FOREIGN_TEAM_LABELS = ("POS Praga CZ", "eCommerce CZ")

# Terminal booking statuses.
DONE = "done"
CANCELED = "canceled"
ABSENT = "absent"

# Customer types; UNKNOWN is for clients whose profile is missing or has no customer type.
NEW = "NOWY"
RETURNING = "STARY"
UNKNOWN = "UNKNOWN"

FEMALE = "female"
MALE = "male"

# Lens designs.
PREMIUM = "Asfera"
STANDARD = "Sfera"

# Advertising platforms.
SOCIAL = "social"
SEARCH = "search"

# Traffic channel for unpaid web sessions.
ORGANIC = "organic"

# Ad report types. They break down the same spend, so summing across them double-counts it.
CAMPAIGN_REPORT = "campaign"
REGION_REPORT = "region"
REGION_90D_REPORT = "region_90d"
AUDIENCE_90D_REPORT = "audience_90d"

# Labels for grand total rows.
ALL = "ALL"
TOTAL = "TOTAL"

# Label for a period of user-selected months.
CUSTOM = "CUSTOM"

# Keyword that identifies brand search queries.
BRAND = "acme"
