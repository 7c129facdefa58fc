, latest AS (
  SELECT * FROM opportunity_updates
  QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY system_modstamp DESC) = 1),
snap AS (SELECT DISTINCT opportunity_id FROM opportunities),
j AS (SELECT coalesce(s.opportunity_id, l.opportunity_id) AS id, s.opportunity_id IS NOT NULL AS in_snap, l.is_deleted
      FROM snap s FULL OUTER JOIN latest l ON s.opportunity_id = l.opportunity_id)
SELECT CASE WHEN is_deleted IS NULL THEN 'unchanged' WHEN is_deleted AND in_snap THEN 'deleted'
            WHEN is_deleted THEN 'deleted_unknown' WHEN in_snap THEN 'updated' ELSE 'inserted' END AS outcome,
       count(*)::BIGINT AS records
FROM j GROUP BY 1
