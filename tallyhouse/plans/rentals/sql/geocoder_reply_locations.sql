WITH judged AS (
    -- json_valid alone lets NaN, Infinity and trailing commas through, which are not JSON.
    SELECT *,
           json_valid(reply) AND NOT regexp_matches(
               regexp_replace(reply, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
           ) AS is_json
    FROM geocoder_replies
),
candidates AS (
    SELECT reply_id, zipcode,
           if(is_json, reply, NULL) -> '$[0].geometry.location.lat' AS lat,
           if(is_json, reply, NULL) -> '$[0].geometry.location.lng' AS lng
    FROM judged
)
SELECT reply_id, zipcode,
       if(json_type(lat) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), lat, NULL)::DOUBLE AS lat,
       if(json_type(lng) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), lng, NULL)::DOUBLE AS lng
FROM candidates
