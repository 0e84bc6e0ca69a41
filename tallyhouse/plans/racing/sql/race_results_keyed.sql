SELECT * REPLACE (season::VARCHAR AS season, race_round::VARCHAR AS race_round),
       season || '_' || race_round AS race_id
FROM race_results
