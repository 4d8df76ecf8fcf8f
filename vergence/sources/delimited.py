"""Reader and writer options for spreadsheet-compatible CSV (RFC 4180)."""

# Quoted fields escape quotes by doubling them and may span lines. Multiline files are not
# splittable, so a large export should be delivered as multiple files.
READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}

# Preserve leading and trailing whitespace, which Spark trims on write by default.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
