SELECT (SELECT coalesce(sum(wins), 0)::BIGINT FROM wins_by_source) AS by_source, (SELECT wins FROM spend_cac) AS cac_wins,
       (SELECT coalesce(sum(wins), 0) FROM wins_by_source) = (SELECT wins FROM spend_cac) AS matches
