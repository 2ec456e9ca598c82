-- Accept or reject each raw bid file whole: a non-blank line is bad if it is not
-- JSON, not an object, has a bid that is not an object, a truthy result that is
-- not an object, evaluations that are not an array of objects, or a key outside
-- the record schema in bid, result or any evaluation.
WITH lines AS (
  SELECT line_id, file_name, regexp_matches(line, '^\s*$') AS blank,
    CASE WHEN NOT regexp_matches(line, '^\s*$') AND json_valid(line) THEN line END AS j
  FROM record_lines
), parsed AS (
  SELECT *,
    json_type(j) AS top_type,
    json_type(j, '$.bid') AS bid_type,
    json_type(j, '$.result') AS result_type,
    json_type(j, '$.evaluations') AS evals_type
  FROM lines
), shaped AS (
  SELECT *,
    (top_type = 'OBJECT' AND (
       (bid_type IS NOT NULL AND bid_type <> 'OBJECT')
       OR (result_type IS NOT NULL AND result_type NOT IN ('OBJECT', 'NULL') AND NOT (
            (result_type = 'BOOLEAN' AND json_extract_string(j, '$.result') = 'false')
            OR (result_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.result') AS DOUBLE) = 0)
            OR (result_type = 'VARCHAR' AND json_extract_string(j, '$.result') = '')
            OR (result_type = 'ARRAY' AND json_array_length(j, '$.result') = 0)))
       OR (evals_type IS NOT NULL AND evals_type <> 'NULL' AND NOT (
            evals_type = 'ARRAY' AND list_bool_and(list_transform(
              json_extract(j, '$.evaluations[*]'), lambda e: json_type(e) = 'OBJECT')) IS NOT FALSE))
    )) AS bad_shape,
    (top_type = 'OBJECT' AND (
       (bid_type = 'OBJECT' AND len(list_filter(json_keys(j, '$.bid'), lambda k: NOT list_contains(
          ['bid_id', 'category', 'buyer', 'quantity', 'bid_value', 'award_date', 'detail_url', 'numeric_id',
           'title', 'uom', 'start_date', 'end_date', 'bid_url', 'result_url'], k))) > 0)
       OR (result_type = 'OBJECT' AND len(list_filter(json_keys(j, '$.result'), lambda k: NOT list_contains(
          ['bid_id', 'winner_name', 'winner_price', 'num_bidders', 'total_participants', 'result_date'], k))) > 0)
       OR (evals_type = 'ARRAY' AND list_bool_or(list_transform(json_extract(j, '$.evaluations[*]'),
          lambda e: len(list_filter(json_keys(e), lambda k: NOT list_contains(
          ['bid_id', 'vendor_name', 'vendor_rank', 'vendor_price', 'status_flag', 'remarks'], k))) > 0)) IS TRUE)
    )) AS unknown_field
  FROM parsed
)
SELECT
  file_name,
  CAST(count(*) AS BIGINT) AS lines,
  CAST(count_if(blank) AS BIGINT) AS blank_lines,
  CAST(count_if(NOT blank AND (top_type IS NULL OR top_type <> 'OBJECT' OR bad_shape OR unknown_field)) AS BIGINT) AS bad_lines,
  CASE WHEN count_if(NOT blank AND (top_type IS NULL OR top_type <> 'OBJECT' OR bad_shape OR unknown_field)) = 0
       THEN 'accepted' ELSE 'rejected' END AS status
FROM shaped
GROUP BY file_name
