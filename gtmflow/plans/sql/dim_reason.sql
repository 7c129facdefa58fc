SELECT * FROM dim_reason
