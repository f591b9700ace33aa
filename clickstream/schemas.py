"""Column names, separators and table names of the clickstream data model.

Page-view logs are headerless text: one record per line, fields separated by
U+0001. Two fields are nested: ``page_info`` is a map (entries separated by
U+0003, key and value by U+0004) and ``page_links`` is a bag of such maps
(maps separated by U+0002). Missing values are blank text, never NULL.
"""

# The four separators of the log format: fields, maps of a bag, entries of a
# map, and key from value.
FIELD_SEP = "\x01"
BAG_SEP = "\x02"
MAP_SEP = "\x03"
KV_SEP = "\x04"

# Positional fields of a page-view line, in file order.
PAGE_VIEW_COLUMNS = [
    "user_name",
    "action",
    "timespent",
    "query_term",
    "ip_addr",
    "day_second",
    "estimated_revenue",
    "page_info",
    "page_links",
]

# The scalar (non-nested) page-view fields.
PAGE_VIEW_SCALARS = PAGE_VIEW_COLUMNS[:7]

# Positional fields of a user registration record.
USER_COLUMNS = ["name", "phone", "address", "city", "state", "zip"]

# The wide table holds two page views side by side; the second has suffix _1.
WIDE_COLUMNS = PAGE_VIEW_COLUMNS + [c + "_1" for c in PAGE_VIEW_COLUMNS]

# Wide-table fields loaded as doubles; every other wide field stays text.
WIDE_DOUBLE_COLUMNS = ["timespent", "estimated_revenue", "timespent_1", "estimated_revenue_1"]

# The fourteen scalar wide fields that form the grouping key of the wide report.
WIDE_KEY_COLUMNS = [c for c in WIDE_COLUMNS if not c.startswith(("page_info", "page_links"))]

# Second of the day that separates morning from afternoon.
NOON_SECOND = 43200

# Stored tables of a dataset root, each kept as ``<root>/<name>.parquet``.
PAGE_VIEWS = "page_views"
PAGE_VIEWS_SORTED = "page_views_sorted"
PAGE_VIEW_LINES = "page_view_lines"
USERS = "users"
USERS_SORTED = "users_sorted"
POWER_USERS = "power_users"
POWER_USERS_SAMPLES = "power_users_samples"
WIDEROW = "widerow"
WIDEGROUPBYDATA = "widegroupbydata"
TRACKS = "tracks"
RATINGS = "ratings"
