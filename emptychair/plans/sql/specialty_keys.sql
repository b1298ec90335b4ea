-- The key of each spelling of a specialty.
-- uses: appointments_all_sites
SELECT DISTINCT specialty,
  reverse(regexp_replace(reverse(
    translate(regexp_replace(lower(specialty), '[^a-zñáéíóú]', ' ', 'g'), 'áéíóú', 'aeiou')
  ), ' +', '')) AS specialty_key
FROM appointments_all_sites
