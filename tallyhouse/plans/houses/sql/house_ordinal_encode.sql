-- uses: house_fill_missing
WITH places AS (
    SELECT house_id,
           list_position(['Po', 'FA', 'TA', 'Gd', 'Ex'], exter_qual) AS exter_qual,
           list_position(['Po', 'FA', 'TA', 'Gd', 'Ex'], exter_cond) AS exter_cond,
           list_position(['Po', 'FA', 'TA', 'Gd', 'Ex'], heating_qc) AS heating_qc,
           list_position(['Po', 'FA', 'TA', 'Gd', 'Ex'], kitchen_qual) AS kitchen_qual,
           list_position(['NP', 'FA', 'TA', 'Gd', 'Ex'], f.pool_qc) AS pool_qc,
           list_position(['NB', 'Po', 'FA', 'TA', 'Gd', 'Ex'], f.bsmt_qual) AS bsmt_qual,
           list_position(['NB', 'Po', 'FA', 'TA', 'Gd', 'Ex'], f.bsmt_cond) AS bsmt_cond,
           list_position(['NF', 'Po', 'FA', 'TA', 'Gd', 'Ex'], f.fireplace_qu) AS fireplace_qu,
           list_position(['NG', 'Po', 'FA', 'TA', 'Gd', 'Ex'], f.garage_qual) AS garage_qual,
           list_position(['NG', 'Po', 'FA', 'TA', 'Gd', 'Ex'], f.garage_cond) AS garage_cond,
           list_position(['NB', 'No', 'Mn', 'Av', 'Gd'], f.bsmt_exposure) AS bsmt_exposure
    FROM houses JOIN house_fill_missing f USING (house_id)
)
SELECT house_id, (coalesce(COLUMNS(* EXCLUDE (house_id)), 0) - 1)::INT FROM places
