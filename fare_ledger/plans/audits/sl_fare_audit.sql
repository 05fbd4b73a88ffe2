WITH fares AS (
    SELECT started_at::DATE - INTERVAL 1 SECOND AS batch_cutoff,
           CASE WHEN regexp_full_match(fare_arg, '-?\d{0,16}(\.\d\d?)?')
                 AND regexp_matches(fare_arg, '\d') THEN fare_arg::DECIMAL(18, 2) END AS fare
    FROM export_runs WHERE exit_code = 0
    QUALIFY row_number() OVER (PARTITION BY started_at::DATE ORDER BY started_at, run_id) = 1
),
prices AS (
    SELECT batch_cutoff, base_id, coalesce(sum(credit_value), 0) AS price
    FROM (SELECT DISTINCT * FROM messages WHERE sl_ride AND base_id IS NOT NULL)
    GROUP BY ALL
)
SELECT batch_cutoff, fare, count(*) AS rides, sum(price)::DECIMAL(28, 2) AS billed_total,
       IF(fare IS NULL, NULL, count(*) FILTER (price <> fare)) AS mispriced_rides,
       sum(price - fare)::DECIMAL(28, 2) AS overbilled
FROM prices LEFT JOIN fares USING (batch_cutoff)
GROUP BY batch_cutoff, fare
