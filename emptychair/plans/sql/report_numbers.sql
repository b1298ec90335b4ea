-- Every element of every array in the latest reports; null unless it is a finite number.
-- uses: latest_reports
WITH arrays AS (
  SELECT study_id, kind, model_name, key, json_extract(report, '$."' || key || '"') AS elements
  FROM (SELECT *, unnest(json_keys(report)) AS key FROM latest_reports)),
elements AS (
  SELECT * EXCLUDE (elements), json_extract(elements, place) AS element
  FROM (SELECT *, unnest(range(json_array_length(elements)::INT))::INT AS place FROM arrays))
SELECT * EXCLUDE (element),
  CASE WHEN json_type(element) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast(element AS DOUBLE))
    THEN try_cast(element AS DOUBLE) END AS number
FROM elements
