-- A flat row is complete when none of its columns but the prices and names
-- (which cleaning never leaves null) is null; '' counts as present.
SELECT rec_seq, pos,
  (bid_id IS NOT NULL
    AND category IS NOT NULL
    AND buyer IS NOT NULL
    AND quantity IS NOT NULL
    AND bid_value IS NOT NULL
    AND award_date IS NOT NULL
    AND detail_url IS NOT NULL
    AND numeric_id IS NOT NULL
    AND title IS NOT NULL
    AND uom IS NOT NULL
    AND start_date IS NOT NULL
    AND end_date IS NOT NULL
    AND bid_url IS NOT NULL
    AND result_url IS NOT NULL
    AND num_bidders IS NOT NULL
    AND total_participants IS NOT NULL
    AND result_date IS NOT NULL
    AND vendor_rank IS NOT NULL
    AND status_flag IS NOT NULL
    AND remarks IS NOT NULL) AS is_complete
FROM (
WITH r AS (
  SELECT rec_seq, bid, result, evaluations,
         (result IS NULL OR (result.bid_id IS NULL AND result.winner_name IS NULL
          AND result.winner_price IS NULL AND result.num_bidders IS NULL
          AND result.total_participants IS NULL AND result.result_date IS NULL)) AS no_result
  FROM tender_records
), e AS (
  SELECT r.*, CAST(t.i - 1 AS INTEGER) AS pos, r.evaluations[t.i] AS ev, false AS placeholder
  FROM r, generate_series(1, len(r.evaluations)) AS t(i)
  WHERE r.evaluations IS NOT NULL AND len(r.evaluations) > 0
  UNION ALL
  SELECT r.*, CAST(0 AS INTEGER) AS pos, NULL AS ev, true AS placeholder
  FROM r WHERE r.evaluations IS NULL OR len(r.evaluations) = 0
)
SELECT
  rec_seq,
  pos,
  CASE WHEN bid IS NULL THEN '' ELSE bid.bid_id END AS bid_id,
  CASE WHEN bid IS NULL THEN '' ELSE bid.category END AS category,
  CASE WHEN bid IS NULL THEN '' ELSE bid.buyer END AS buyer,
  CASE WHEN bid IS NULL THEN '' ELSE bid.quantity END AS quantity,
  CASE WHEN bid IS NULL THEN '' ELSE bid.bid_value END AS bid_value,
  CASE WHEN bid IS NULL THEN '' ELSE bid.award_date END AS award_date,
  CASE WHEN bid IS NULL THEN '' ELSE bid.detail_url END AS detail_url,
  CASE WHEN bid IS NULL THEN '' ELSE bid.numeric_id END AS numeric_id,
  CASE WHEN bid IS NULL THEN '' ELSE bid.title END AS title,
  CASE WHEN bid IS NULL THEN '' ELSE bid.uom END AS uom,
  CASE WHEN bid IS NULL THEN '' ELSE bid.start_date END AS start_date,
  CASE WHEN bid IS NULL THEN '' ELSE bid.end_date END AS end_date,
  CASE WHEN bid IS NULL THEN '' ELSE bid.bid_url END AS bid_url,
  CASE WHEN bid IS NULL THEN '' ELSE bid.result_url END AS result_url,
  CASE WHEN no_result THEN '' ELSE result.winner_name END AS winner_name,
  CASE WHEN no_result THEN '' ELSE result.winner_price END AS winner_price,
  CASE WHEN no_result THEN CAST(0 AS BIGINT) ELSE result.num_bidders END AS num_bidders,
  CASE WHEN no_result THEN CAST(0 AS BIGINT) ELSE result.total_participants END AS total_participants,
  CASE WHEN no_result THEN '' ELSE result.result_date END AS result_date,
  CASE WHEN placeholder THEN '' ELSE ev.vendor_name END AS vendor_name,
  CASE WHEN placeholder THEN '' ELSE ev.vendor_rank END AS vendor_rank,
  CASE WHEN placeholder THEN '' ELSE ev.vendor_price END AS vendor_price,
  CASE WHEN placeholder THEN '' ELSE ev.status_flag END AS status_flag,
  CASE WHEN placeholder THEN '' ELSE ev.remarks END AS remarks
FROM e
) AS flat
