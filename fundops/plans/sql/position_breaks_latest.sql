WITH d AS (SELECT max(feed_date) AS d FROM fact_position_internal),
i AS (SELECT pool_id, security_id, CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS q
      FROM fact_position_internal WHERE feed_date = (SELECT d FROM d)),
c AS (SELECT pool_id, security_id, CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS q
      FROM fact_position_custodian WHERE feed_date = (SELECT d FROM d))
SELECT i.pool_id, i.security_id, i.q AS internal_qty, NULL::DOUBLE AS custodian_qty, 'MISSING_IN_CUSTODIAN' AS break_type
FROM i WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.pool_id = i.pool_id AND c.security_id = i.security_id)
UNION ALL
SELECT i.pool_id, i.security_id, i.q, c.q, 'QUANTITY_MISMATCH'
FROM i JOIN c ON c.pool_id = i.pool_id AND c.security_id = i.security_id
WHERE abs(i.q - c.q) > 0.01
UNION ALL
SELECT c.pool_id, c.security_id, NULL::DOUBLE, c.q, 'MISSING_IN_INTERNAL'
FROM c WHERE NOT EXISTS (SELECT 1 FROM i WHERE c.pool_id = i.pool_id AND c.security_id = i.security_id)
