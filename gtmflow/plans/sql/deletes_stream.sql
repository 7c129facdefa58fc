, v AS (SELECT DISTINCT opportunity_id, system_modstamp, is_deleted FROM opportunity_updates)
SELECT opportunity_id, count(*) FILTER (WHERE is_deleted)::BIGINT AS deletions,
       max(system_modstamp) FILTER (WHERE is_deleted) AS last_deleted_at,
       arg_max(is_deleted, system_modstamp) AS still_deleted
FROM v GROUP BY 1 HAVING count(*) FILTER (WHERE is_deleted) > 0
