, touches AS (SELECT DISTINCT lead_id, touched_at, replace(upper(trim(channel, ' ')), 'ẞ', 'SS') AS source_channel FROM lead_touches),
marked AS (
  SELECT *, CASE WHEN touched_at - lag(touched_at) OVER (PARTITION BY lead_id ORDER BY touched_at) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM touches),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY lead_id ORDER BY touched_at) AS visit FROM marked),
visits AS (
  SELECT lead_id, min(touched_at) AS session_start, max(touched_at) AS session_end, count(*) AS touches, arg_min_null(source_channel, touched_at) AS source_channel
  FROM numbered GROUP BY lead_id, visit)
SELECT lead_id, session_start, session_end, touches,
       CASE WHEN source_channel IS NULL THEN NULL
            WHEN contains(source_channel, 'FACEBOOK') OR contains(source_channel, 'IG') THEN 'PAID_SOCIAL'
            WHEN contains(source_channel, 'COLD CALL') THEN 'OUTBOUND'
            WHEN contains(source_channel, 'MEDIA') THEN 'MEDIA'
            WHEN contains(source_channel, 'YOUTUBE') THEN 'VIDEO'
            WHEN contains(source_channel, 'GOOGLE') THEN 'SEARCH'
            WHEN contains(source_channel, 'REFERRAL') THEN 'REFERRAL'
            WHEN contains(source_channel, 'WORD OF MOUTH') THEN 'WOM'
            ELSE 'OTHER' END AS entry_channel
FROM visits
