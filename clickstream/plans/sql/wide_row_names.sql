-- Field 0 of every wide-table line.
SELECT split_part(value, chr(1), 1) AS name FROM widerow
