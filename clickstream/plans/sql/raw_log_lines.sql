-- The raw page-view log lines, unchanged.
SELECT value FROM page_view_lines
