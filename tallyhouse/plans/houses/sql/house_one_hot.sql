-- uses: house_fill_missing
WITH cells AS (
    SELECT house_id, column_name, level
    FROM (
        SELECT f.*, bldg_type, neighborhood FROM house_fill_missing f JOIN houses USING (house_id)
    )
    UNPIVOT (level FOR column_name IN (
        alley, bldg_type, bsmt_fin_type1, bsmt_fin_type2, electrical, fence, garage_finish,
        garage_type, mas_vnr_type, misc_feature, neighborhood
    ))
),
slots AS (
    SELECT house_id, (dense_rank() OVER (ORDER BY column_name, level) - 1)::INT AS slot FROM cells
)
SELECT house_id, (SELECT max(slot) + 1 FROM slots) AS width, list(slot ORDER BY slot) AS hot_slots
FROM slots
GROUP BY house_id
