SELECT total_spend, wins, naive_cac AS naive_cac FROM spend_cac
