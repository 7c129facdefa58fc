stg_leads AS (
  SELECT DISTINCT
    lead_id,
    CASE WHEN form_submission_date IS NULL THEN NULL
         ELSE strptime('20' || right(form_submission_date, 8), '%Y-%m-%d')::DATE END AS form_submission_date,
    sales_call_count, sales_text_count, sales_email_count,
    first_sales_call_date, first_text_sent_date, first_meeting_booked_date, last_sales_call_date,
    last_sales_activity_date, last_sales_email_date,
    CASE WHEN regexp_full_match(replace(predicted_sales_with_owner, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(replace(predicted_sales_with_owner, ',', '.') AS DOUBLE) END AS predicted_sales_with_owner,
    CASE WHEN marketplaces_used IS NULL OR lower(trim(marketplaces_used, ' ')) IN ('nan', 'null')
              OR regexp_replace(marketplaces_used, '\s', '', 'g') IN ('[]', '['''']') THEN []::VARCHAR[]
         ELSE coalesce(CASE
           WHEN json_type(j_marketplaces) = 'ARRAY' THEN from_json(j_marketplaces, '["VARCHAR"]')
           WHEN json_type(j_marketplaces) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN') THEN [json_extract_string(j_marketplaces, '$')]
           END, []::VARCHAR[]) END AS marketplaces_used,
    CASE WHEN online_ordering_used IS NULL OR lower(trim(online_ordering_used, ' ')) IN ('nan', 'null')
              OR regexp_replace(online_ordering_used, '\s', '', 'g') IN ('[]', '['''']') THEN []::VARCHAR[]
         ELSE coalesce(CASE
           WHEN json_type(j_online_ordering) = 'ARRAY' THEN from_json(j_online_ordering, '["VARCHAR"]')
           WHEN json_type(j_online_ordering) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN') THEN [json_extract_string(j_online_ordering, '$')]
           END, []::VARCHAR[]) END AS online_ordering_used,
    CASE WHEN cuisine_types IS NULL OR lower(trim(cuisine_types, ' ')) IN ('nan', 'null')
              OR regexp_replace(cuisine_types, '\s', '', 'g') IN ('[]', '['''']') THEN []::VARCHAR[]
         ELSE coalesce(CASE
           WHEN json_type(j_cuisine) = 'ARRAY' THEN from_json(j_cuisine, '["VARCHAR"]')
           WHEN json_type(j_cuisine) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN') THEN [json_extract_string(j_cuisine, '$')]
           END, []::VARCHAR[]) END AS cuisine_types,
    CASE WHEN regexp_full_match(location_count, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(TRY_CAST(location_count AS DECIMAL(38,0)) AS BIGINT) END AS location_count,
    connected_with_decision_maker,
    status,
    converted_opportunity_id
  FROM (
    SELECT *,
      CASE WHEN json_valid(replace(trim(marketplaces_used, ' '), '''', '"')) THEN replace(trim(marketplaces_used, ' '), '''', '"') END AS j_marketplaces,
      CASE WHEN json_valid(replace(trim(online_ordering_used, ' '), '''', '"')) THEN replace(trim(online_ordering_used, ' '), '''', '"') END AS j_online_ordering,
      CASE WHEN json_valid(replace(trim(cuisine_types, ' '), '''', '"')) THEN replace(trim(cuisine_types, ' '), '''', '"') END AS j_cuisine
    FROM leads) raw_leads
),
stg_opportunities AS (
  SELECT DISTINCT
    opportunity_id, stage_name, lost_reason_c, closed_lost_notes_c, business_issue_c,
    how_did_you_hear_about_us_c, created_date, demo_held,
    CASE WHEN demo_set_date IS NULL THEN NULL
         ELSE strptime('20' || right(demo_set_date, 8), '%Y-%m-%d')::DATE END AS demo_set_date,
    demo_time,
    CASE WHEN close_date IS NULL THEN NULL
         ELSE strptime('20' || right(close_date, 8), '%Y-%m-%d')::DATE END AS close_date,
    last_sales_call_date_time, account_id
  FROM opportunities
),
stg_expenses_advertising AS (
  SELECT
    strptime('01-' || left(month, 3) || '-20' || right(month, 2), '%d-%b-%Y')::DATE AS month,
    CASE WHEN regexp_full_match(replace(replace(replace(advertising, 'US$', ''), chr(160), ''), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(replace(replace(replace(advertising, 'US$', ''), chr(160), ''), ',', '.') AS DECIMAL(12,2)) END AS advertising
  FROM expenses_advertising
),
stg_expenses_salary AS (
  SELECT
    strptime('01-' || left(month, 3) || '-20' || right(month, 2), '%d-%b-%Y')::DATE AS month,
    CASE WHEN regexp_full_match(replace(replace(replace(outbound_sales_team, 'US$', ''), chr(160), ''), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(replace(replace(replace(outbound_sales_team, 'US$', ''), chr(160), ''), ',', '.') AS DECIMAL(12,2)) END AS outbound_sales_team,
    CASE WHEN regexp_full_match(replace(replace(replace(inbound_sales_team, 'US$', ''), chr(160), ''), ',', '.'), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(replace(replace(replace(inbound_sales_team, 'US$', ''), chr(160), ''), ',', '.') AS DECIMAL(12,2)) END AS inbound_sales_team
  FROM expenses_salary_and_commissions
),
stg2_leads AS (
  SELECT
    lead_id,
    CAST(form_submission_date AS TIMESTAMP) AS form_submission_ts,
    CAST(regexp_replace(first_meeting_booked_date, '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '\1') AS TIMESTAMP) AS first_meeting_booked_ts,
    CAST(regexp_replace(last_sales_activity_date, '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '\1') AS TIMESTAMP) AS last_sales_activity_ts,
    coalesce(predicted_sales_with_owner, 0.0) AS predicted_sales_with_owner,
    replace(upper(trim(status, ' ')), 'ẞ', 'SS') AS status,
    replace(upper(trim(CAST(connected_with_decision_maker AS VARCHAR), ' ')), 'ẞ', 'SS') AS connected_with_dm,
    replace(upper(to_json(marketplaces_used)), 'ẞ', 'SS') AS marketplaces_used_raw,
    replace(upper(to_json(online_ordering_used)), 'ẞ', 'SS') AS online_ordering_raw,
    replace(upper(to_json(cuisine_types)), 'ẞ', 'SS') AS cuisine_raw,
    coalesce(location_count, 1) AS location_count,
    converted_opportunity_id
  FROM stg_leads
),
stg2_opportunities AS (
  SELECT
    opportunity_id,
    replace(upper(trim(stage_name, ' ')), 'ẞ', 'SS') AS stage_name,
    replace(upper(trim(lost_reason_c, ' ')), 'ẞ', 'SS') AS lost_reason,
    replace(upper(trim(how_did_you_hear_about_us_c, ' ')), 'ẞ', 'SS') AS source_channel,
    CAST(regexp_replace(created_date, '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '\1') AS TIMESTAMP) AS created_ts,
    CAST(demo_set_date AS TIMESTAMP) AS demo_set_ts,
    CAST(regexp_replace(demo_time, '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '\1') AS TIMESTAMP) AS demo_held_ts,
    CAST(close_date AS TIMESTAMP) AS close_ts,
    account_id
  FROM stg_opportunities
),
stg2_spend AS (
  SELECT
    coalesce(a.month_date, c.month_date) AS month_date,
    coalesce(a.advertising, 0)::DECIMAL(12,2) AS advertising,
    coalesce(c.outbound_comp, 0)::DECIMAL(12,2) AS outbound_comp,
    coalesce(c.inbound_comp, 0)::DECIMAL(12,2) AS inbound_comp,
    (coalesce(a.advertising, 0) + coalesce(c.outbound_comp, 0) + coalesce(c.inbound_comp, 0))::DECIMAL(14,2) AS total_spend
  FROM (SELECT CAST(date_trunc('month', month) AS DATE) AS month_date, coalesce(advertising, 0) AS advertising
        FROM stg_expenses_advertising) a
  FULL OUTER JOIN (SELECT CAST(date_trunc('month', month) AS DATE) AS month_date,
                          coalesce(outbound_sales_team, 0) AS outbound_comp, coalesce(inbound_sales_team, 0) AS inbound_comp
                   FROM stg_expenses_salary) c
    ON a.month_date = c.month_date
),
dim_channel AS (
  SELECT DISTINCT
    source_channel AS channel_key,
    CASE
      WHEN contains(source_channel, 'FACEBOOK') OR contains(source_channel, 'IG') THEN 'PAID_SOCIAL'
      WHEN contains(source_channel, 'COLD CALL') THEN 'OUTBOUND'
      WHEN contains(source_channel, 'MEDIA') THEN 'MEDIA'
      WHEN contains(source_channel, 'YOUTUBE') THEN 'VIDEO'
      WHEN contains(source_channel, 'GOOGLE') THEN 'SEARCH'
      WHEN contains(source_channel, 'REFERRAL') THEN 'REFERRAL'
      WHEN contains(source_channel, 'WORD OF MOUTH') THEN 'WOM'
      ELSE 'OTHER'
    END AS channel_group
  FROM stg2_opportunities
  WHERE source_channel IS NOT NULL
),
dim_reason AS (
  SELECT DISTINCT
    lost_reason AS reason_key,
    CASE
      WHEN contains(lost_reason, 'NO DEMO HELD') THEN 'NO_SHOW'
      WHEN contains(lost_reason, 'NO DECISION') OR contains(lost_reason, 'NON-RESPONSIVE') THEN 'NO_DECISION'
      WHEN contains(lost_reason, 'PRICE') THEN 'PRICE'
      WHEN contains(lost_reason, 'POS') THEN 'POS_INTEGRATION'
      WHEN contains(lost_reason, 'MISSING FEATURES') THEN 'FEATURE_GAP'
      WHEN contains(lost_reason, 'NOT A DECISION MAKER') THEN 'NON_DM'
      WHEN contains(lost_reason, 'BAD FIT') THEN 'BAD_FIT'
      WHEN contains(lost_reason, 'LOST TO COMPETITOR') THEN 'COMPETITOR'
      ELSE 'OTHER'
    END AS reason_group
  FROM stg2_opportunities
  WHERE lost_reason IS NOT NULL
),
fact_lead AS (
  SELECT lead_id, CAST(form_submission_ts AS DATE) AS form_submission_date, status, connected_with_dm,
         location_count, predicted_sales_with_owner, converted_opportunity_id
  FROM stg2_leads
),
fact_opportunity AS (
  SELECT o.opportunity_id, o.account_id, o.stage_name, o.source_channel,
         CAST(o.created_ts AS DATE) AS created_date,
         CAST(o.demo_set_ts AS DATE) AS demo_set_date,
         CAST(o.demo_held_ts AS DATE) AS demo_held_date,
         CAST(o.close_ts AS DATE) AS close_date,
         coalesce(CAST(o.demo_set_ts AS DATE), CAST(o.created_ts AS DATE)) AS opp_start_date,
         coalesce(r.reason_group, 'OTHER') AS loss_reason_group
  FROM stg2_opportunities o LEFT JOIN dim_reason r ON o.lost_reason = r.reason_key
),
fact_gtm_spend AS (
  SELECT month_date, advertising, outbound_comp, inbound_comp, total_spend FROM stg2_spend
),
flagged AS (
  SELECT f.*, d.channel_group,
    CASE WHEN f.demo_set_date IS NOT NULL OR f.demo_held_date IS NOT NULL THEN 1 ELSE 0 END AS demo_set_flag,
    CASE WHEN f.demo_held_date IS NOT NULL AND coalesce(f.loss_reason_group, 'OTHER') <> 'NO_SHOW' THEN 1 ELSE 0 END AS demo_held_flag,
    CASE WHEN f.stage_name = 'CLOSED WON' THEN 1 ELSE 0 END AS closed_won_flag,
    CASE WHEN f.stage_name LIKE 'CLOSED LOST%' THEN 1 ELSE 0 END AS closed_lost_flag
  FROM fact_opportunity f LEFT JOIN dim_channel d ON f.source_channel = d.channel_key
),
funnel_daily AS (
  SELECT opp_start_date AS dt, channel_group,
         count(*)::BIGINT AS opp_created, sum(demo_set_flag)::BIGINT AS demos_set, sum(demo_held_flag)::BIGINT AS demos_held,
         sum(closed_won_flag)::BIGINT AS closed_won, sum(closed_lost_flag)::BIGINT AS closed_lost
  FROM flagged GROUP BY 1, 2
),
funnel_monthly AS (
  SELECT CAST(date_trunc('month', opp_start_date) AS DATE) AS month, channel_group,
         count(*)::BIGINT AS opp_created, sum(demo_set_flag)::BIGINT AS demos_set, sum(demo_held_flag)::BIGINT AS demos_held,
         sum(closed_won_flag)::BIGINT AS closed_won, sum(closed_lost_flag)::BIGINT AS closed_lost
  FROM flagged GROUP BY 1, 2
),
funnel_period AS (
  SELECT l.leads, o.opps, o.demos_set, o.demos_held, o.closed_won, o.closed_lost,
         CASE WHEN o.demos_held IS NULL OR o.demos_held = 0 THEN NULL
              ELSE o.closed_won::DOUBLE / o.demos_held::DOUBLE END AS win_rate_from_demo
  FROM (SELECT count(*)::BIGINT AS leads FROM stg2_leads
        WHERE CAST(form_submission_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30') l,
       (SELECT count(*)::BIGINT AS opps, sum(demo_set_flag)::BIGINT AS demos_set, sum(demo_held_flag)::BIGINT AS demos_held,
               sum(closed_won_flag)::BIGINT AS closed_won, sum(closed_lost_flag)::BIGINT AS closed_lost
        FROM flagged WHERE opp_start_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30') o
),
wins_by_source AS (
  SELECT channel_group, source_channel, count(*)::BIGINT AS wins
  FROM flagged
  WHERE stage_name = 'CLOSED WON' AND close_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  GROUP BY 1, 2
),
spend_cac AS (
  SELECT s.total_spend, w.wins,
         CASE WHEN w.wins = 0 OR s.total_spend IS NULL THEN NULL ELSE s.total_spend::DOUBLE / w.wins::DOUBLE END AS naive_cac
  FROM (SELECT sum(total_spend)::DECIMAL(24,2) AS total_spend FROM fact_gtm_spend
        WHERE month_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30') s,
       (SELECT count(*)::BIGINT AS wins FROM fact_opportunity
        WHERE stage_name = 'CLOSED WON' AND close_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30') w
),
won AS (
  SELECT CAST(date_trunc('month', f.close_date) AS DATE) AS month, d.channel_group, f.opportunity_id
  FROM fact_opportunity f LEFT JOIN dim_channel d ON f.source_channel = d.channel_key
  WHERE f.stage_name = 'CLOSED WON'
),
won_ltv AS (
  SELECT w.month, w.channel_group, w.opportunity_id, l.lead_id,
         500.0 + 0.05 * coalesce(l.predicted_sales_with_owner, 0.0) AS est_monthly_rev,
         12.0 * (500.0 + 0.05 * coalesce(l.predicted_sales_with_owner, 0.0)) AS est_ltv_12m
  FROM won w LEFT JOIN fact_lead l ON l.converted_opportunity_id = w.opportunity_id
),
cac_ltv AS (
  SELECT r.month, r.channel_group, count(*)::BIGINT AS wins, avg(r.est_ltv_12m) AS avg_ltv_12m,
         s.total_spend AS total_spend_month,
         CASE WHEN s.total_spend IS NULL THEN NULL ELSE s.total_spend::DOUBLE / count(*)::DOUBLE END AS naive_cac
  FROM won_ltv r LEFT JOIN fact_gtm_spend s ON s.month_date = r.month
  GROUP BY r.month, r.channel_group, s.total_spend
),
