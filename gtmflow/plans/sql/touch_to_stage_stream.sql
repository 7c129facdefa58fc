, versions AS (
  SELECT DISTINCT opportunity_id, system_modstamp, upper(trim(stage_name, ' ')) AS stage FROM opportunity_updates),
ordered AS (
  SELECT *, lag(stage) OVER w AS prev_stage, row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY opportunity_id ORDER BY system_modstamp)),
changes AS (
  SELECT opportunity_id, system_modstamp, CASE WHEN n > 1 THEN prev_stage END AS from_stage, stage AS to_stage
  FROM ordered WHERE n = 1 OR prev_stage IS DISTINCT FROM stage),
touches AS (SELECT DISTINCT lead_id, touched_at, replace(upper(trim(channel, ' ')), 'ẞ', 'SS') AS source_channel FROM lead_touches),
links AS (SELECT DISTINCT lead_id, converted_opportunity_id AS opportunity_id FROM fact_lead)
SELECT lead_id, touched_at,
       CASE WHEN source_channel IS NULL THEN NULL
            WHEN contains(source_channel, 'FACEBOOK') OR contains(source_channel, 'IG') THEN 'PAID_SOCIAL'
            WHEN contains(source_channel, 'COLD CALL') THEN 'OUTBOUND'
            WHEN contains(source_channel, 'MEDIA') THEN 'MEDIA'
            WHEN contains(source_channel, 'YOUTUBE') THEN 'VIDEO'
            WHEN contains(source_channel, 'GOOGLE') THEN 'SEARCH'
            WHEN contains(source_channel, 'REFERRAL') THEN 'REFERRAL'
            WHEN contains(source_channel, 'WORD OF MOUTH') THEN 'WOM'
            ELSE 'OTHER' END AS channel_group,
       opportunity_id, system_modstamp, to_stage
FROM touches JOIN links USING (lead_id) JOIN changes USING (opportunity_id)
WHERE epoch_us(system_modstamp) - epoch_us(touched_at) BETWEEN 0 AND 30 * 86400000000
