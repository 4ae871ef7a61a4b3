SELECT passenger_id, survived, (ntile(10) OVER (PARTITION BY survived ORDER BY passenger_id) - 1)::INT AS fold
FROM passengers
