-- The complete bookings with a numeric patient id.
SELECT * FROM pediatric_bookings
WHERE COLUMNS(*)::VARCHAR NOT IN ('', 'nan') AND regexp_full_match(paid, ' *[+-]?\d+(\.\d+)? *')
