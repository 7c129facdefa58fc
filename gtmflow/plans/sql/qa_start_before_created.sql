SELECT count(*) FILTER (WHERE opp_start_date < created_date)::BIGINT AS opp_start_lt_created FROM fact_opportunity
