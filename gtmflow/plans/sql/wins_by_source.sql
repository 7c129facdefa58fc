SELECT * FROM wins_by_source ORDER BY wins DESC
