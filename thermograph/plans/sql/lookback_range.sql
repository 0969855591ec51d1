SELECT DISTINCT CAST(requested_at AS DATE) AS as_of,
       CAST(CAST(requested_at AS DATE) - INTERVAL 91250 DAY AS DATE) AS start_date,
       CAST(requested_at AS DATE) AS end_date
FROM api_responses
